import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import challenger as CH
from loanlens.operators import models as MD


def test_class_weights_golden(spark):
    df = spark.createDataFrame([(2008, y) for y in (1, 1, 1, 0)], "year int, loan_status int")
    w = {r["loan_status"]: r for r in MD.class_weights(df).collect()}
    assert w[1]["weight"] == pytest.approx(2 / 3) and w[0]["weight"] == pytest.approx(2.0)
    assert w[1]["pos_weight"] == pytest.approx(1 / 3) and w[0]["pos_weight"] == pytest.approx(1 / 3)


def test_calibrate_golden(spark):
    s = spark.createDataFrame([(2008, "m", 0.75)], "year int, model string, score double")
    p = spark.createDataFrame([(2008, "m", 2.0, 0.0)], "year int, model string, a double, b double")
    assert MD.calibrate(s, p).collect()[0]["calibrated"] == pytest.approx(0.9)


def _data(n=600, d=4, seed=1):
    rng = np.random.default_rng(seed)
    X = np.column_stack([rng.normal(size=(n, d)), np.ones(n)])
    beta = np.array([1.0, -0.5, 0.25, 0.0, 0.3])[: d + 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-X @ beta))).astype(float)
    w = np.where(y == 1, 0.8, 1.3)
    return X, y, w


@pytest.mark.parametrize("d", [3, 5])
def test_distributed_newton_matches_in_memory_solution(spark, d):
    X, y, w = _data(d=d - 1)
    rows = spark.createDataFrame(
        [(2008, [float(v) for v in x], float(t), float(ww)) for x, t, ww in zip(X, y, w)],
        "year int, _x array<double>, _y double, weight double",
    ).repartition(4)
    pen = [True] * (d - 1) + [False]
    fit = MD.newton_logistic(spark, rows, ["year"], d, weight="weight", l2=1 / 512, penalized=pen)
    want = MD.newton_numpy(X, y, w, 1 / 512, np.array(pen, dtype=float), np.zeros(d))
    assert np.allclose(fit[(2008,)], want, atol=1e-8)


def test_platt_gradient_is_zero_at_fit(spark):
    rng = np.random.default_rng(4)
    p = rng.uniform(0.05, 0.95, 400)
    y = (rng.random(400) < p ** 1.5).astype(int)
    df = spark.createDataFrame([(2008, "m", float(a), int(b)) for a, b in zip(p, y)], "year int, model string, score double, label int")
    r = MD.fit_platt(spark, df).collect()[0]
    l = np.log(p / (1 - p))
    q = 1 / (1 + np.exp(-(r["a"] * l + r["b"])))
    assert abs(np.mean((q - y) * l)) < 1e-8 and abs(np.mean(q - y)) < 1e-8


def test_ensemble_score_golden(spark):
    df = spark.createDataFrame([(2008, 1, 1, 0.2), (2008, 1, 2, 0.6)], "year int, app_id bigint, member int, p double")
    r = CH.ensemble_score(df).collect()[0]
    assert r["score"] == pytest.approx(0.4) and r["uncertainty"] == pytest.approx(0.2) and r["n_members"] == 2


def test_early_stopping_walk(spark):
    aucs = [0.60, 0.65, 0.65, 0.64] + [0.60] * 12
    hist = spark.createDataFrame([(2008, 1, i + 1, a) for i, a in enumerate(aucs)], "year int, member int, round int, auc double")
    r = CH.early_stopping(hist, patience=10).collect()[0]
    assert (r["best_round"], r["best_auc"], r["stop_round"]) == (2, 0.65, 12)
    short = spark.createDataFrame([(2008, 1, 1, 0.5), (2008, 1, 2, 0.7)], "year int, member int, round int, auc double")
    r = CH.early_stopping(short, patience=10).collect()[0]
    assert (r["best_round"], r["stop_round"]) == (2, 2)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(20, 5))
    y = (rng.random(20) < 0.5).astype(float)
    p = CH.init_params(5, CH.NetConfig(hidden=3, seed=1))
    p["v"] = rng.normal(size=5)
    loss, g = CH.gradient_sums(p, X, y)
    vec = CH.flatten(p)
    eps = 1e-6
    for i in range(0, len(vec), 4):
        up, dn = vec.copy(), vec.copy()
        up[i] += eps
        dn[i] -= eps
        lu, _ = CH.gradient_sums(CH.unflatten(up, 5, 3), X, y)
        ld, _ = CH.gradient_sums(CH.unflatten(dn, 5, 3), X, y)
        assert (lu - ld) / (2 * eps) == pytest.approx(g[i], abs=1e-5)


def test_scorecard_fit_keeps_no_rows_in_memory(spark, monkeypatch):
    from loanlens.plans import scorecard as SC

    rows = [(2008, i % 3 % 2, [float(i % 5 == j) for j in range(len(SC.FEATURES))] + [1.0]) for i in range(200)]
    train = spark.createDataFrame(rows, "year int, loan_status int, _x array<double>")
    monkeypatch.setattr(type(train), "persist", lambda *_: pytest.fail("rows were kept in memory"))
    fitted = {r["term"]: r["coef"] for r in SC.fit_weighted_logistic(spark, train).collect()}
    assert set(fitted) == set(SC.TERMS) and all(map(math.isfinite, fitted.values()))
