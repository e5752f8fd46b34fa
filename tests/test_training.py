"""Training of the challenger's networks and the search of their settings, on invented rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import challenger as CH
from loanlens.session import ship_package


def invented(spark, n=1200, seed=3):
    """Rows of two years whose label depends on a product, which no linear score can see."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-3 * X[:, 0] * X[:, 1] - X[:, 2]))).astype(int)
    ship_package(spark)
    return spark.createDataFrame(
        [(2008 + i % 2, i % 4 == 3 or i % 4 == 0, [float(v) for v in x], int(t)) for i, (x, t) in enumerate(zip(X, y))],
        "year int, validation boolean, x array<double>, label int",
    )


def trained(spark, rows, part_rows):
    bags = rows.where("not validation").select(F.col("year").cast("string").alias("gid"), "x", "label")
    configs = {y: CH.NetConfig(hidden=4, seed=int(y)) for y in ("2008", "2009")}
    return CH.train_networks(
        spark, bags, rows.where("validation").select("year", "x", "label"), configs, {y: 3 for y in configs}, {y: [y] for y in configs},
        settings=CH.TrainSettings(max_rounds=12), part_rows=part_rows,
    )


def test_networks_do_not_depend_on_how_rows_are_dealt(spark):
    rows = invented(spark)
    whole, history = trained(spark, rows, 50_000)
    # Four rows a part make more partial sums than one task adds up.
    parts, again = trained(spark, rows, 4)
    for year in whole:
        assert np.allclose(whole[year], parts[year], atol=1e-5)
    assert [h[:2] for h in history] == [h[:2] for h in again]
    assert max(auc for _, _, auc in history) > 0.75


def test_curvature_is_the_slope_of_the_gradient_for_a_linear_network():
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(30, 4)), (rng.random(30) < 0.5).astype(float)
    p = CH.init_params(4, CH.NetConfig(hidden=2, seed=1))
    full = CH.curvature_sums(p, X, rows=7)
    flat, eps = CH.flatten(p), 1e-6
    # Output weights, the linear path and the constant enter the logit linearly, so the curvature is exact there.
    for i in range(4 * 2 + 2, len(flat)):
        step = np.eye(len(flat))[i] * eps
        up, down = (CH.gradient_sums(CH.unflatten(flat + s, 4, 2), X, y)[1] for s in (step, -step))
        assert np.allclose((up - down)[10:] / (2 * eps), full[i, 10:], atol=1e-5)


def test_a_worse_point_is_not_taken():
    net = CH.Progress(np.zeros(2), level=3)
    steps = np.ones((len(CH.DAMPING), 2))
    assert net.judge(1.0, steps) and net.level == 3
    assert not net.judge(1.5, 2 * steps) and net.level == 4 and not net.params.any()
    assert net.judge(0.5, 2 * steps) and net.level == 3 and (net.params == 1).all()


def test_parts_are_packed_without_loss(spark):
    rng = np.random.default_rng(5)
    table = np.column_stack([rng.normal(size=(37, 2)), rng.random((37, 5)) < 0.3, np.zeros(37)])
    assert (CH.unpack_rows(*CH.pack_rows(table)) == table).all()
    bags = invented(spark, 400).select(F.col("year").cast("string").alias("gid"), "x", "label")
    packed = CH.dealt_parts(bags, part_rows=50).collect()
    # Rounds read one row per part, not one per application.
    assert len({(r["gid"], r["part"]) for r in packed}) == len(packed) <= 8
    assert sum(r["rows"] for r in packed) == 400


def test_scores_keep_the_columns_of_their_rows(spark):
    rows = invented(spark, 40).withColumn("app_id", F.monotonically_increasing_id())
    config = CH.NetConfig(hidden=2, seed=1)
    params = CH.flatten(CH.init_params(3, config))
    scored = CH.score_rows(rows, {"2008|1": params, "2009|1": params}, {"2008|1": (3, 2), "2009|1": (3, 2)}, {2008: ["2008|1"], 2009: ["2009|1"]}, keep=("label",))
    # Joining the scores with their rows again would shuffle both.
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    known = {r["app_id"]: r for r in rows.collect()}
    found = scored.collect()
    assert len(found) == 40
    for r in found:
        own = known[r["app_id"]]
        assert (r["year"], r["label"], r["n_members"], r["uncertainty"]) == (own["year"], own["label"], 1, 0.0)
        assert r["score"] == pytest.approx(CH.probability(CH.unflatten(params, 3, 2), np.array([own["x"]]))[0])
