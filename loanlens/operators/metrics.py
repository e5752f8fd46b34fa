"""Evaluation of scores: discrimination, calibration and threshold metrics.

Scores are a table with the grouping columns (``year``, ``model`` by
default), ``label`` (1 = approved) and ``score``. Rank metrics but the AUC share a
*score ladder*: one row per distinct score with its class counts and their
running sums. The ladder is built without sorting a whole group in one task:
distinct scores are aggregated, cut into score buckets, each bucket totalled,
the bucket totals prefix-summed on a small table and broadcast, and the
running sums finished with a window inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import round_half_up

BY = ("year", "model")
LADDER_BUCKETS = 1024


def _grid_bucket(x: Column, n: int) -> Column:
    """k such that k/n <= x < (k+1)/n, computed with exact comparisons.

    ``floor(x * n)`` alone can be off by one when ``x * n`` rounds across an
    integer; comparing against ``k / n`` as a double fixes that.
    """
    b0 = F.floor(x * F.lit(float(n)))
    return (
        F.when(x >= (b0 + 1) / F.lit(float(n)), b0 + 1)
        .when(x < b0 / F.lit(float(n)), b0 - 1)
        .otherwise(b0)
        .cast("int")
    )


def _score_bucket(n_buckets: int = LADDER_BUCKETS) -> Column:
    return F.least(F.greatest(F.floor(F.col("score") * n_buckets), F.lit(0)), F.lit(n_buckets - 1)).cast("int")


def _class_counts() -> list[Column]:
    return [F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")]


def score_ladder(scores: DataFrame, by: Sequence[str] = BY, n_buckets: int = LADDER_BUCKETS) -> DataFrame:
    """One row per (group, distinct score) with class counts and running sums.

    Columns: ``score``, ``pos``, ``neg`` (counts at the score), ``cum_pos``,
    ``cum_neg`` (counts with score <= it) and the group totals ``P``, ``N``.
    """
    by = list(by)
    tagged = scores.groupBy(*by, "score").agg(*_class_counts()).withColumn("_bucket", _score_bucket(n_buckets))
    totals = tagged.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    # groups x buckets rows at most: a bounded broadcast.
    joined = tagged.join(F.broadcast(offsets), on=[*by, "_bucket"], how="inner")
    run = Window.partitionBy(*by, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("_op") + F.sum("pos").over(run)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(run)).alias("cum_neg"),
        "P",
        "N",
    )


def auc_gini(scores: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """ROC AUC with half credit for ties, and Gini = 2 AUC - 1; null with one class.

    Unlike the ladder this needs no running sums over a whole group: each score
    bucket counts the pairs won inside it, and those won against lower buckets
    follow from the buckets' totals. So the scores are computed only once.
    """
    by = list(by)
    distinct = scores.dropna(subset=by).groupBy(*by, _score_bucket().alias("_bucket"), "score").agg(*_class_counts())
    inside = Window.partitionBy(*by, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(inside), F.lit(0))
    buckets = distinct.withColumn("_won", F.col("pos") * (below + F.col("neg") / F.lit(2.0))).groupBy(*by, "_bucket").agg(
        F.sum("_won").alias("_won"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_won") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0))
    agg = buckets.select(*by, won.alias("_num"), "pos", "neg").groupBy(*by).agg(F.sum("_num").alias("_num"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_num") / (F.col("P") * F.col("N")))
    return agg.select(*by, auc.alias("auc"), (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"))


def ks_statistic(scores: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Largest gap between the class CDFs at distinct scores; 0 with one class."""
    lad = score_ladder(scores, by)
    gap = F.abs(F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N"))
    agg = lad.groupBy(*by).agg(
        F.max(F.when((F.col("P") > 0) & (F.col("N") > 0), gap)).alias("_ks")
    )
    return agg.select(*by, F.coalesce(F.col("_ks"), F.lit(0.0)).alias("ks"))


def roc_curve(scores: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The origin and one (fpr, tpr) point per distinct score, descending."""
    lad = score_ladder(scores, by)
    pos_ge = F.col("P") - F.col("cum_pos") + F.col("pos")
    neg_ge = F.col("N") - F.col("cum_neg") + F.col("neg")
    points = lad.select(
        *by,
        F.col("score").alias("threshold"),
        F.try_divide(neg_ge.cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(pos_ge.cast("double"), F.col("P")).alias("tpr"),
    )
    origin = scores.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def pr_curve(scores: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Precision and recall at each distinct score, with average precision.

    ``ap = sum over thresholds of (recall increase) * precision``; the recall
    increase at a threshold is its approvals over P.
    """
    by = list(by)
    lad = score_ladder(scores, by)
    pos_ge = F.col("P") - F.col("cum_pos") + F.col("pos")
    rows_ge = pos_ge + F.col("N") - F.col("cum_neg") + F.col("neg")
    points = lad.select(
        *by,
        F.col("score").alias("threshold"),
        (pos_ge / rows_ge).alias("precision"),
        F.try_divide(pos_ge.cast("double"), F.col("P")).alias("recall"),
        F.try_divide(F.col("pos").cast("double"), F.col("P")).alias("_dr"),
        "P",
    )
    # A grouped sum, not a window over the group: the curve has a point per
    # distinct score, and the aggregate combines them before the shuffle.
    ap = points.groupBy(*by).agg(F.when(F.max("P") > 0, F.sum(F.col("_dr") * F.col("precision"))).alias("ap"))
    # One row per group: a bounded broadcast.
    return points.join(F.broadcast(ap), on=by, how="inner").select(*by, "threshold", "precision", "recall", "ap")


def average_precision(scores: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Average precision per group (null without approvals)."""
    lad = score_ladder(scores, by)
    pos_ge = F.col("P") - F.col("cum_pos") + F.col("pos")
    rows_ge = pos_ge + F.col("N") - F.col("cum_neg") + F.col("neg")
    agg = lad.groupBy(*by).agg(F.sum(F.col("pos") * pos_ge / rows_ge).alias("_s"), F.max("P").alias("P"))
    return agg.select(*by, F.when(F.col("P") > 0, F.col("_s") / F.col("P")).alias("ap"))


def _counts_at(scores: DataFrame, by: Sequence[str], threshold: float) -> DataFrame:
    approve = F.col("score") >= F.lit(threshold)
    return scores.groupBy(*by).agg(
        F.count_if((F.col("label") == 1) & approve).alias("tp"),
        F.count_if((F.col("label") == 0) & approve).alias("fp"),
        F.count_if((F.col("label") == 1) & ~approve).alias("fn"),
        F.count_if((F.col("label") == 0) & ~approve).alias("tn"),
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    den = F.lit(2) * tp + fp + fn
    return F.when(den > 0, (F.lit(2.0) * tp) / den).otherwise(F.lit(0.0))


def best_f1_threshold(
    scores: DataFrame, by: Sequence[str] = BY, lo: int = 5, hi: int = 94, steps: int = 100
) -> DataFrame:
    """Threshold k/100 (k = 5..94) maximizing F1; ties to the lowest threshold.

    Scores are counted into ``steps + 1`` threshold buckets per group, so the
    grid search runs on a table of at most 101 rows per group.
    """
    by = list(by)
    b = F.least(F.greatest(_grid_bucket(F.col("score"), steps), F.lit(0)), F.lit(steps))
    counts = scores.groupBy(*by, b.alias("k")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")
    )
    spine = scores.select(*by).distinct().withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    full = spine.join(counts, on=[*by, "k"], how="left").fillna(0, subset=["_pos", "_neg"])
    after = Window.partitionBy(*by).orderBy("k").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*by)
    sums = full.select(
        *by,
        "k",
        F.sum("_pos").over(after).alias("tp"),
        F.sum("_neg").over(after).alias("fp"),
        F.sum("_pos").over(whole).alias("P"),
    ).where((F.col("k") >= lo) & (F.col("k") <= hi))
    f1 = _f1(F.col("tp"), F.col("fp"), F.col("P") - F.col("tp"))
    scored = sums.withColumn("f1", f1)
    best = Window.partitionBy(*by).orderBy(F.col("f1").desc(), F.col("k").asc())
    top = scored.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    return top.select(*by, (F.col("k") / F.lit(float(steps))).alias("threshold"), "f1")


def confusion_matrix(scores: DataFrame, by: Sequence[str] = BY, threshold: float = 0.5) -> DataFrame:
    """All four (actual, predicted) cells with count, percent and accuracy."""
    by = list(by)
    c = _counts_at(scores, by, threshold)
    cells = F.array(
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
    )
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    exploded = c.select(
        *by,
        F.explode(cells).alias("_c"),
        total.alias("_total"),
        ((F.col("tp") + F.col("tn")) / total).alias("accuracy"),
    )
    return exploded.select(
        *by,
        F.col("_c.actual").cast("int").alias("actual"),
        F.col("_c.predicted").cast("int").alias("predicted"),
        F.col("_c.count").cast("bigint").alias("count"),
        (F.lit(100.0) * F.col("_c.count") / F.col("_total")).alias("pct"),
        "accuracy",
    )


def threshold_metrics(scores: DataFrame, by: Sequence[str] = BY, threshold: float = 0.5) -> DataFrame:
    """Accuracy and F1 of approving at ``score >= threshold``."""
    c = _counts_at(scores, list(by), threshold)
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(
        *by,
        ((F.col("tp") + F.col("tn")) / total).alias("accuracy"),
        _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def brier_score(scores: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean squared difference of score and label."""
    return scores.groupBy(*by).agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))


def scorecard_metrics(scores: DataFrame, by: Sequence[str] = BY, threshold: float = 0.5) -> DataFrame:
    """AUC, KS, Gini, accuracy and F1 at a threshold, to 4 places."""
    by = list(by)
    j = auc_gini(scores, by).join(ks_statistic(scores, by), on=by).join(threshold_metrics(scores, by, threshold), on=by)
    return j.select(
        *by,
        round_half_up(F.col("auc"), 4).alias("auc"),
        round_half_up(F.col("ks"), 4).alias("ks"),
        round_half_up(F.col("gini"), 4).alias("gini"),
        round_half_up(F.col("accuracy"), 4).alias("accuracy"),
        round_half_up(F.col("f1"), 4).alias("f1"),
        round_half_up(F.lit(float(threshold)), 2).alias("threshold"),
    )


def reliability_bins(scores: DataFrame, by: Sequence[str] = BY, bins: int = 10) -> DataFrame:
    """Mean score and observed approval rate per equal-width bin; last bin closed."""
    b = F.least(F.greatest(_grid_bucket(F.col("score"), bins), F.lit(0)), F.lit(bins - 1))
    return scores.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )


def score_density(scores: DataFrame, by: Sequence[str] = BY, edges: int = 50) -> DataFrame:
    """Per-class density on ``edges - 1`` equal bins over [0, 1], empty bins kept."""
    by = list(by)
    nb = edges - 1
    b = F.least(F.greatest(_grid_bucket(F.col("score"), nb), F.lit(0)), F.lit(nb - 1)) + F.lit(1)
    inside = (F.col("score") >= 0) & (F.col("score") <= 1)
    counts = scores.where(inside).groupBy(*by, "label", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    sizes = scores.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("_n"))
    spine = sizes.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(nb))))
    full = spine.join(counts, on=[*by, "label", "bin"], how="left").fillna(0, subset=["count"])
    return full.select(
        *by,
        F.col("label").cast("int"),
        F.col("bin").cast("int"),
        F.col("count").cast("bigint"),
        (F.col("count") / (F.col("_n") * F.lit(1.0 / nb))).alias("density"),
    )


def evaluation_report(scores: DataFrame, by: Sequence[str] = BY, threshold: float = 0.5) -> DataFrame:
    """One row per group: size, approval rate, rank, calibration and threshold metrics."""
    by = list(by)
    base = scores.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col("label").cast("double")).alias("approval_rate")
    )
    f1 = best_f1_threshold(scores, by).select(*by, F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"))
    parts = [
        auc_gini(scores, by),
        ks_statistic(scores, by),
        average_precision(scores, by),
        brier_score(scores, by),
        f1,
        threshold_metrics(scores, by, threshold).select(*by, "accuracy"),
    ]
    out = base
    for p in parts:
        out = out.join(p, on=by, how="left")
    return out.select(
        *by, "n", "approval_rate", "auc", "gini", "ks", "ap", "brier", "best_threshold", "best_f1", "accuracy"
    )


def model_lift(auc: DataFrame, baseline: str = "scorecard", challenger: str = "challenger") -> DataFrame:
    """Challenger minus baseline AUC in basis points per baseline year, with era."""
    from loanlens.functions.columns import era

    base = auc.where(F.col("model") == baseline).select("year", F.col("auc").alias("baseline_auc"))
    chal = auc.where(F.col("model") == challenger).select("year", F.col("auc").alias("challenger_auc"))
    j = base.join(chal, on="year", how="left")
    return j.select(
        F.col("year").cast("int"),
        "baseline_auc",
        "challenger_auc",
        ((F.col("challenger_auc") - F.col("baseline_auc")) * F.lit(10000.0)).alias("lift_bp"),
        era("year").alias("era"),
    )


def metric_trajectory(scores: DataFrame, baseline: str = "scorecard") -> DataFrame:
    """KS, Gini and Brier per (baseline year, model); null where a model has no scores."""
    by = ["year", "model"]
    m = ks_statistic(scores, by).join(auc_gini(scores, by), on=by).join(brier_score(scores, by), on=by)
    years = scores.where(F.col("model") == baseline).select("year").distinct()
    # Model names are a handful of labels; the spine repeats them per baseline year.
    models = sorted(r["model"] for r in scores.select("model").distinct().collect())
    spine = years.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    return spine.join(m, on=by, how="left").select(F.col("year").cast("int"), "model", "ks", "gini", "brier")
