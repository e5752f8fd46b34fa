import pytest

from loanlens.operators import metrics as M


def _scores(spark, labels, scores, year=2008, model="m"):
    return spark.createDataFrame([(year, model, l, s) for l, s in zip(labels, scores)], "year int, model string, label int, score double")


def test_golden_rank_metrics(spark):
    s = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    auc = M.auc_gini(s).collect()[0]
    assert auc["auc"] == pytest.approx(0.75) and auc["gini"] == pytest.approx(0.5)
    assert M.ks_statistic(s).collect()[0]["ks"] == pytest.approx(0.5)
    assert M.average_precision(s).collect()[0]["ap"] == pytest.approx(0.833333, abs=1e-6)
    assert all(r["ap"] == pytest.approx(0.833333, abs=1e-6) for r in M.pr_curve(s).collect())
    assert M.brier_score(s).collect()[0]["brier"] == pytest.approx(0.158125)
    f1 = M.best_f1_threshold(s).collect()[0]
    assert f1["threshold"] == pytest.approx(0.11) and f1["f1"] == pytest.approx(0.8)


def test_ties_and_one_class(spark):
    tied = _scores(spark, [0, 0, 1, 1], [0.5] * 4)
    assert M.auc_gini(tied).collect()[0]["auc"] == pytest.approx(0.5)
    assert M.ks_statistic(tied).collect()[0]["ks"] == 0.0
    one = _scores(spark, [1, 1, 1], [0.2, 0.5, 0.9])
    assert M.auc_gini(one).collect()[0]["auc"] is None
    assert M.ks_statistic(one).collect()[0]["ks"] == 0.0
    assert M.average_precision(_scores(spark, [0, 0], [0.2, 0.4])).collect()[0]["ap"] is None


def test_auc_matches_brute_force_across_buckets(spark):
    import random

    rnd = random.Random(3)
    labels = [rnd.randint(0, 1) for _ in range(400)]
    scores = [round(rnd.random(), 3) for _ in range(400)]
    s = _scores(spark, labels, scores).repartition(7)
    pos = [x for x, y in zip(scores, labels) if y == 1]
    neg = [x for x, y in zip(scores, labels) if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert M.auc_gini(s).collect()[0]["auc"] == pytest.approx(want, abs=1e-12)
    ks_want = max(
        abs(sum(p <= t for p in pos) / len(pos) - sum(n <= t for n in neg) / len(neg)) for t in set(scores)
    )
    assert M.ks_statistic(s).collect()[0]["ks"] == pytest.approx(ks_want, abs=1e-12)


def test_confusion_has_all_cells_and_reliability_closes_last_bin(spark):
    s = _scores(spark, [1, 1, 0], [0.9, 0.95, 1.0])
    cells = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion_matrix(s).collect()}
    assert cells == {(1, 1): 2, (1, 0): 0, (0, 1): 1, (0, 0): 0}
    bins = {r["bin"]: r["n"] for r in M.reliability_bins(s).collect()}
    assert bins == {9: 3}
    dens = M.score_density(s).collect()
    assert len(dens) == 2 * 49
    assert sum(r["count"] for r in dens) == 3


def test_roc_curve_has_origin_and_descending_points(spark):
    s = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    pts = sorted(M.roc_curve(s).collect(), key=lambda r: (r["threshold"] is not None, -(r["threshold"] or 0)))
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert [(r["fpr"], r["tpr"]) for r in pts[1:]] == [(0.0, 0.5), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_model_lift_and_trajectory(spark):
    auc = spark.createDataFrame(
        [(2008, "scorecard", 0.70), (2008, "challenger", 0.73), (2019, "scorecard", 0.75)], "year int, model string, auc double"
    )
    rows = {r["year"]: r for r in M.model_lift(auc).collect()}
    assert rows[2008]["lift_bp"] == pytest.approx(300.0) and rows[2008]["era"] == "Post-Crisis"
    assert rows[2019]["challenger_auc"] is None and rows[2019]["lift_bp"] is None


def test_auc_computes_the_scores_once(spark):
    s = _scores(spark, [0, 1, 1], [0.2, 0.5, 0.9])
    # Scores may come from a costly model, so no second branch of the plan may compute them again.
    costly = s.mapInPandas(lambda batches: batches, s.schema)
    plan = M.auc_gini(costly)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1
