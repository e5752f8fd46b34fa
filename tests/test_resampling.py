"""The one-pass bootstrap against refits on drawn rows, and bins with a peak against all partitions."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators import encoding as EN
from loanlens.operators import models as MD
from loanlens.operators import resampling as RS
from loanlens.plans import scorecard as SC

TERMS = ("a", "b", "intercept")


def test_poisson_weights_have_mean_and_variance_one():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, size=20_000)
    w = RS.poisson_weights(keys, 10)
    assert w.mean(axis=0) == pytest.approx(np.ones(10), abs=0.04) and w.var(axis=0) == pytest.approx(np.ones(10), abs=0.06)
    assert abs(np.corrcoef(w.T) - np.eye(10)).max() < 0.04
    assert (RS.poisson_weights(keys[5:9], 10) == w[5:9]).all()


def test_intervals_agree_with_refits(spark):
    rng = np.random.default_rng(5)
    n, l2 = 1500, 1 / 512
    X = np.column_stack([rng.normal(size=(n, 2)), np.ones(n)])
    y = (rng.random(n) < 1 / (1 + np.exp(-X @ [1.0, -0.5, 0.4]))).astype(float)
    train = spark.createDataFrame(
        [(2010, i, int(t), [float(v) for v in x]) for i, (x, t) in enumerate(zip(X, y))], f"year int, app_id bigint, {spec.TARGET} int, _x array<double>"
    )
    share = {r[spec.TARGET]: r["weight"] for r in MD.class_weights(train).collect()}
    w, pen = np.where(y == 1, share[1], share[0]), np.array([1.0, 1.0, 0.0])
    beta = MD.newton_numpy(X, y, w, l2, pen, np.zeros(3))
    coefs = spark.createDataFrame([(2010, t, float(v)) for t, v in zip(TERMS, beta)], "year int, term string, coef double")

    def slopes(rows):
        found = RS.resampled_slopes(spark, rows, coefs, TERMS, l2, b=2000).orderBy("b", "feature").collect()
        return np.reshape([r["slope"] for r in found], (2000, 2))

    one_pass = slopes(train)
    assert np.allclose(one_pass, slopes(train.repartition(7)), atol=1e-9)
    refits = []
    for _ in range(2000):
        i = rng.integers(0, n, n)
        refits.append(MD.newton_numpy(X[i], y[i], w[i], l2, pen, beta)[:2])
    ends = [np.percentile(s, [2.5, 50, 97.5], axis=0) for s in (one_pass, np.array(refits))]
    assert np.allclose(*ends, atol=0.03)


@pytest.mark.parametrize("seed", range(6))
def test_one_turn_equals_a_search_through_all_partitions(seed):
    rng = np.random.default_rng(seed)
    e, m = rng.integers(1, 40, 8).astype(float), rng.integers(1, 40, 8).astype(float)
    E, M, n = e.sum(), m.sum(), (e + m).sum()

    def value(bounds):
        be, bm = (np.add.reduceat(v, bounds[:-1]) for v in (e, m))
        ways = np.sign(np.diff(be / (be + bm)))
        ways = ways[ways != 0]
        if ((be + bm) < 0.05 * n).any() or (np.diff(ways) != 0).sum() > 1:
            return -1.0
        return float(((bm / M - be / E) * np.log((bm / M) / (be / E))).sum())

    every = [[0, *inner, 8] for k in range(8) for inner in combinations(range(1, 8), k)]
    found = EN.best_monotone_partition(e, m, E, M, 0.05, turns=1)
    assert value(found) == pytest.approx(max(map(value, every)))
    assert value(found) >= value(EN.best_monotone_partition(e, m, E, M, 0.05)) - 1e-12


def test_refits_never_broadcast_the_training_rows(spark):
    features = list(SC.FEATURES)
    inputs = F.array(*[(F.hash("id", F.lit(k)) % 3).cast("double") for k in range(len(features))], F.lit(1.0))
    train = spark.range(200).select(F.lit(2010).alias("year"), F.col("id").alias("app_id"), (F.hash("id") % 2 == 0).cast("int").alias("loan_status"), inputs.alias("_x"))
    coefs = spark.createDataFrame([(2010, t, 0.0) for t in SC.TERMS], "year int, term string, coef double")
    params = spark.createDataFrame([(2010, f, True) for f in features], "year int, feature string, kept boolean")
    refits = SC.bootstrap_coefficients(spark, train, coefs, params, b=3)
    found = refits.groupBy("b").agg(F.count("slope").alias("n"), F.max("resample_size").alias("size")).collect()
    assert {r["b"]: (r["n"], r["size"]) for r in found} == {b: (len(features), 200) for b in (1, 2, 3)}
    joins = [line for line in refits._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "app_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
