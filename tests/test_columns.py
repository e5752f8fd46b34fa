import math

from pyspark.sql import functions as F

from loanlens.functions.columns import era, hash_uniform, parse_number, round_half_up
from loanlens.operators.metrics import _grid_bucket


def test_parse_number_accepts_only_finite_decimals(spark):
    texts = ["1", " 2.5 ", "-3", "1e3", ".5", "1.0", "NA", "Exempt", "NaN", "Infinity", "1d", "", None, "1e999", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["x"] for r in df.select(parse_number("t").alias("x")).collect()]
    assert got == [1.0, 2.5, -3.0, 1000.0, 0.5, 1.0, None, None, None, None, None, None, None, None, 0.0]


def test_hash_uniform_matches_known_value(spark):
    df = spark.createDataFrame([(7,)], "k bigint")
    u = df.select(hash_uniform("split", "k").alias("u")).collect()[0]["u"]
    assert math.isclose(u, 0.9192722001347191, rel_tol=0, abs_tol=1e-15)


def test_round_half_up_and_era(spark):
    df = spark.createDataFrame([(1.005, 2008), (2.5, 2013), (0.12345, 2019), (-1.5, 2024)], "x double, y int")
    out = df.select(round_half_up(F.col("x"), 2).alias("r"), era("y").alias("e")).collect()
    assert [r["e"] for r in out] == ["Post-Crisis", "Stabilization", "Schema Break", "New Normal"]
    assert [r["r"] for r in out][1:] == [2.5, 0.12, -1.5]


def test_grid_bucket_is_exact_at_edges(spark):
    vals = [k / 100 for k in range(101)] + [0.29, 0.57, 0.999999]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["b"] for r in df.select(_grid_bucket(F.col("x"), 100).alias("b")).collect()]
    assert got[:101] == list(range(101))
    assert got[101:] == [29, 57, 99]


def test_bracketed_percentiles_match_numpy(spark):
    import numpy as np

    from loanlens.functions.ranking import percentiles

    rnd = np.random.default_rng(0)
    rows = []
    for g, n in enumerate((5, 1000, 20000)):
        rows += [(g, float(v)) for v in np.round(rnd.lognormal(size=n), 2 if g == 2 else 6)]
    rows += [(3, 7.0), (4, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.01, 0.05, 0.5, 0.95, 0.99, 1.0]
    got = {r["g"]: r["q"] for r in percentiles(df, ["g"], "x", probs).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for g in got:
        vals = np.array([x for gg, x in rows if gg == g and x is not None])
        assert np.allclose(got[g], np.percentile(vals, [p * 100 for p in probs]), atol=1e-12)


def test_percentiles_fall_back_when_brackets_miss(spark):
    import numpy as np

    from loanlens.functions.ranking import percentiles

    rnd = np.random.default_rng(1)
    rows = [(g, float(v)) for g in (0, 1) for v in rnd.normal(size=3000)] + [(1, 0.5)] * 40
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.01, 0.25, 0.5, 0.99]
    # Zero slack and a one-entry sketch make the brackets miss, so every
    # group takes the full ranked pass.
    got = {r["g"]: r["q"] for r in percentiles(df, ["g"], "x", probs, slack=0.0, accuracy=1).collect()}
    for g in (0, 1):
        vals = np.array([x for gg, x in rows if gg == g])
        assert np.allclose(got[g], np.percentile(vals, [p * 100 for p in probs]), atol=1e-12)


def test_rank_by_uniform_with_many_buckets_matches_a_sort(spark):
    import numpy as np

    from loanlens.functions.ranking import rank_by_uniform

    rnd = np.random.default_rng(5)
    rows = [(g, int(k), float(rnd.random())) for g, n in ((0, 500), (1, 40), (2, 1)) for k in range(n)]
    rows += [(0, 1000 + k, 0.5) for k in range(6)]  # tied uniforms, broken by key
    df = spark.createDataFrame(rows, "g int, k bigint, u double")
    for kwargs in ({"n_buckets": 2, "rows_per_bucket": 7}, {"n_buckets": 2, "rows_per_bucket": 7, "max_rank": 30}):
        got = {(r["g"], r["k"]): (r["rank"], r["group_n"]) for r in rank_by_uniform(df, ["g"], "u", "k", **kwargs).collect()}
        want = {}
        for g in (0, 1, 2):
            members = sorted((u, k) for gg, k, u in rows if gg == g)
            for i, (u, k) in enumerate(members, start=1):
                if i <= kwargs.get("max_rank", len(members)):
                    want[(g, k)] = (i, len(members))
        assert got == want
