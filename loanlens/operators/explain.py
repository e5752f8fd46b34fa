"""Explanations of model scores and summaries of them.

Attributions are a long table ``(year, app_id, feature, value, attribution)``.
For a logistic model the integrated gradient along the straight path has a
closed form, ``w_j (x_j - x0_j) (s(z) - s(z0)) / (z - z0)``, so it is plain
column arithmetic. Shapley values of a model over a few features are exact
averages over coalitions against a capped background sample, which is
broadcast as one array per year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.session import ship_package
from loanlens.functions.columns import sigmoid
from loanlens.functions.ranking import percentiles

ATTR_COLUMNS = ("year", "app_id", "feature", "value", "attribution")


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Wide columns to long (id..., name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*ids, F.explode(pairs).alias("_kv")).select(*ids, f"_kv.{name}", f"_kv.{value}")


def reference_point(
    sample: DataFrame,
    numeric: Sequence[str] = spec.BINNED_FEATURES,
    categorical: Sequence[str] = spec.CATEGORICAL_FEATURES,
    by: Sequence[str] = ("year",),
) -> DataFrame:
    """Per-feature baseline: median of numerics, most frequent category.

    Category ties go to the smallest text. Returns ``(year, feature,
    numeric_value, category_value)``.
    """
    by = list(by)
    parts = []
    if numeric:
        num_long = unpivot(sample, by, numeric)
        med = percentiles(num_long, [*by, "feature"], "value", [0.5], out_col="_q")
        feats = sample.select(*by).distinct().withColumn("feature", F.explode(F.array(*[F.lit(c) for c in numeric])))
        parts.append(
            feats.join(med, on=[*by, "feature"], how="left").select(
                *by, "feature", F.col("_q")[0].alias("numeric_value"), F.lit(None).cast("string").alias("category_value")
            )
        )
    if categorical:
        cats = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v")) for c in categorical])
        cat_long = sample.select(*by, F.explode(cats).alias("_kv")).select(*by, "_kv.feature", "_kv.v")
        counts = cat_long.where(F.col("v").isNotNull()).groupBy(*by, "feature", "v").agg(F.count(F.lit(1)).alias("n"))
        best = Window.partitionBy(*by, "feature").orderBy(F.col("n").desc(), F.col("v").asc())
        mode = counts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
        cfeats = sample.select(*by).distinct().withColumn("feature", F.explode(F.array(*[F.lit(c) for c in categorical])))
        parts.append(
            cfeats.join(mode, on=[*by, "feature"], how="left").select(
                *by, "feature", F.lit(None).cast("double").alias("numeric_value"), F.col("v").alias("category_value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _logistic_path_factor(z: Column, z0: Column) -> Column:
    """(s(z) - s(z0)) / (z - z0), or the slope between them where they are too close to divide."""
    s, s0, middle = sigmoid(z), sigmoid(z0), sigmoid((z + z0) / 2)
    return F.when(F.abs(z - z0) < 1e-6, middle * (F.lit(1.0) - middle)).otherwise((s - s0) / (z - z0))


def linear_integrated_gradients(
    rows: DataFrame,
    weights: Mapping[str, float],
    intercept: float,
    baseline: DataFrame,
    centers: Mapping[str, float] | None = None,
    fill: Mapping[str, float] | None = None,
    by: Sequence[str] = ("year",),
    key: str = "app_id",
) -> DataFrame:
    """Integrated gradients of a logistic model's probability, in closed form.

    ``z = intercept + sum_j w_j (x_j - c_j)``; ``baseline`` has one row per
    group with a column per feature (the reference point). Nulls are replaced
    by ``fill`` on both sides. Attributions of a row sum to s(z) - s(z0).
    """
    by = list(by)
    centers = centers or {}
    fill = fill or {}
    feats = list(weights)
    base = baseline.select(*by, *[F.col(f).alias(f"_x0_{f}") for f in feats])
    # One baseline row per group (year): a bounded broadcast.
    j = rows.join(F.broadcast(base), on=by, how="inner")

    def filled(c: Column, f: str) -> Column:
        return F.coalesce(c, F.lit(float(fill[f]))) if f in fill else c

    x = {f: filled(F.col(f), f) for f in feats}
    x0 = {f: filled(F.col(f"_x0_{f}"), f) for f in feats}
    z = F.lit(float(intercept))
    z0 = F.lit(float(intercept))
    for f in feats:
        z = z + F.lit(float(weights[f])) * (x[f] - F.lit(float(centers.get(f, 0.0))))
        z0 = z0 + F.lit(float(weights[f])) * (x0[f] - F.lit(float(centers.get(f, 0.0))))
    factor = _logistic_path_factor(z, z0)
    attrs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
                (F.lit(float(weights[f])) * (x[f] - x0[f]) * factor).alias("attribution"),
            )
            for f in feats
        ]
    )
    return j.select(*by, key, F.explode(attrs).alias("_a")).select(*by, key, "_a.feature", "_a.value", "_a.attribution")


def shapley_weights(d: int) -> dict[int, float]:
    """Shapley weight of a coalition of size s out of d - 1 other features."""
    return {s: factorial(s) * factorial(d - s - 1) / factorial(d) for s in range(d)}


def exact_shapley(
    explained: DataFrame,
    background: DataFrame,
    features: Sequence[str],
    score_of: "callable",
    by: Sequence[str] = ("year",),
    key: str = "app_id",
) -> DataFrame:
    """Exact Shapley values of ``score_of`` over ``features`` against a background.

    ``v(S)`` is the mean, over background rows, of the score with the
    features in S taken from the explained row and the rest from the
    background row. The background (a capped sample) is collected into one
    array per group and broadcast, so each explained row evaluates all
    coalitions map-side without a pairwise join. ``score_of`` maps a dict of
    feature columns to a score column. Returns per (row, feature) the value
    and ``base`` = mean background score.
    """
    by = list(by)
    feats = list(features)
    d = len(feats)
    bg = background.groupBy(*by).agg(F.collect_list(F.struct(*[F.col(f).alias(f) for f in feats])).alias("_bg"))
    # Background is capped per group (a sampling parameter), so this is bounded.
    j = explained.join(F.broadcast(bg), on=by, how="inner")

    def v(coalition: frozenset) -> Column:
        def one(b: Column) -> Column:
            cols = {f: (F.col(f) if f in coalition else b[f]) for f in feats}
            return score_of(cols)

        total = F.aggregate(F.transform("_bg", one), F.lit(0.0), lambda acc, s: acc + s)
        return total / F.size("_bg")

    values = {}
    for s in range(d + 1):
        for c in combinations(feats, s):
            values[frozenset(c)] = v(frozenset(c))
    w = shapley_weights(d)
    phis = {}
    for f in feats:
        others = [g for g in feats if g != f]
        phi = F.lit(0.0)
        for s in range(d):
            for c in combinations(others, s):
                fs = frozenset(c)
                phi = phi + F.lit(w[s]) * (values[fs | {f}] - values[fs])
        phis[f] = phi
    out = j.select(
        *by,
        key,
        values[frozenset()].alias("base"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), phis[f].alias("attribution")) for f in feats])).alias("_a"),
    )
    return out.select(*by, key, "_a.feature", "_a.attribution", "base")


_IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)


def _importance_fn(b: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        year = int(pdf["year"].iloc[0])
        wide = pdf.pivot_table(index="app_id", columns="feature", values="abs_attr", aggfunc="first").sort_index()
        feats = list(wide.columns)
        vals = wide.fillna(0.0).to_numpy()
        n = vals.shape[0]
        rng = np.random.default_rng([seed, year])
        times = rng.multinomial(n, np.full(n, 1.0 / n), size=b)
        means = times @ vals / n
        reps = np.repeat(np.arange(1, b + 1), len(feats))
        return pd.DataFrame(
            {"year": year, "b": reps, "feature": np.tile(feats, b), "importance": means.reshape(-1)}
        )

    return run


def bootstrap_importance(attr: DataFrame, b: int = 200, seed: int = spec.SEED) -> DataFrame:
    """Mean |attribution| per feature on each of ``b`` resamples of applicants.

    One multinomial resample of the year's explained rows is shared by all
    features. The explained rows of a year are a capped sample, so each
    year's group is bounded by that cap.
    """
    ship_package(attr.sparkSession)
    rows = attr.select(F.col("year").cast("int"), "app_id", "feature", F.abs("attribution").alias("abs_attr"))
    return rows.groupBy("year").applyInPandas(_importance_fn(b, seed), _IMPORTANCE_SCHEMA)


def display_labels(features: DataFrame, labels: DataFrame, feature: str = "feature") -> DataFrame:
    """Display name and description per feature, with fallbacks.

    Missing display names become the feature name with underscores as spaces
    in title case; missing descriptions become empty text.
    """
    lab = labels.select(F.col("feature").alias("_f"), "display_name", "description")
    # The label table is a short dictionary of feature names.
    j = features.join(F.broadcast(lab), F.col(feature) == F.col("_f"), how="left")
    fallback = F.initcap(F.lower(F.regexp_replace(F.col(feature), "_", " ")))
    return j.drop("_f").withColumn("display_name", F.coalesce(F.col("display_name"), fallback)).withColumn(
        "description", F.coalesce(F.col("description"), F.lit(""))
    )


def importance_summary(replicates: DataFrame, attr: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Mean of the bootstrap importances, their 2.5/97.5 percentiles and the signed mean."""
    rep = replicates.groupBy("year", "feature").agg(
        F.avg("importance").alias("mean_abs_attribution"),
        F.percentile("importance", F.array(F.lit(0.025), F.lit(0.975))).alias("_ci"),
    )
    signed = attr.groupBy("year", "feature").agg(F.avg("attribution").alias("signed_mean"))
    j = rep.join(signed, on=["year", "feature"], how="left")
    if labels is not None:
        j = display_labels(j, labels).withColumnRenamed("display_name", "feature_display")
    else:
        j = j.withColumn("feature_display", F.col("feature"))
    return j.select(
        F.col("year").cast("int"),
        "feature",
        "feature_display",
        "mean_abs_attribution",
        F.col("_ci")[0].alias("ci_lo"),
        F.col("_ci")[1].alias("ci_hi"),
        "signed_mean",
    )


def global_importance(attr: DataFrame, k: int = 10, exclude: Sequence[str] = ()) -> DataFrame:
    """Features ranked by mean |attribution| (above 1e-6), with direction, top k."""
    rows = attr.where(~F.col("feature").isin(list(exclude))) if exclude else attr
    agg = rows.groupBy("year", "feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs"), F.avg("attribution").alias("_mean")
    ).where(F.col("mean_abs") > F.lit(1e-6))
    order = Window.partitionBy("year").orderBy(F.col("mean_abs").desc(), F.col("feature"))
    ranked = agg.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        F.col("year").cast("int"),
        "feature",
        "mean_abs",
        F.when(F.col("_mean") > 0, F.lit("raises")).otherwise(F.lit("lowers")).alias("direction"),
        "rank",
    )


def local_examples(attr: DataFrame, labels: DataFrame, n: int = 5) -> DataFrame:
    """Attributions of the n smallest app_ids per (year, loan_status)."""
    j = attr.join(labels.select("year", "app_id", spec.TARGET), on=["year", "app_id"], how="inner")
    ids = j.select("year", "app_id", spec.TARGET).distinct()
    order = Window.partitionBy("year", spec.TARGET).orderBy("app_id")
    chosen = ids.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")
    return j.join(chosen, on=["year", "app_id", spec.TARGET], how="left_semi").select(
        F.col("year").cast("int"), "app_id", spec.TARGET, "feature", "attribution"
    )


def top_reasons(attr: DataFrame, k: int = 10) -> DataFrame:
    """Per applicant, features ranked by |attribution|, ties by name, top k."""
    order = Window.partitionBy("year", "app_id").orderBy(F.abs(F.col("attribution")).desc(), F.col("feature"))
    r = attr.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return r.select(F.col("year").cast("int"), "app_id", "rank", "feature", "attribution")


def strongest_denial(shap: DataFrame, labels: DataFrame) -> DataFrame:
    """Per year, the denied applicant with the lowest attribution sum."""
    j = shap.join(labels.select("year", "app_id", spec.TARGET), on=["year", "app_id"], how="inner").where(
        F.col(spec.TARGET) == 0
    )
    per = j.groupBy("year", "app_id").agg(F.sum("attribution").alias("total"), F.max("base").alias("base"))
    pick = per.groupBy("year").agg(F.min_by(F.struct("app_id", "total", "base"), F.struct("total", "app_id")).alias("_p"))
    return pick.select(
        F.col("year").cast("int"),
        F.col("_p.app_id").alias("app_id"),
        F.col("_p.total").alias("total"),
        F.col("_p.base").alias("base"),
        (F.col("_p.base") + F.col("_p.total")).alias("prediction"),
    )


def attribution_points(attr: DataFrame, k: int = 14) -> DataFrame:
    """Value beside attribution for every row, for each year's top-k features."""
    top = global_importance(attr, k=k).select("year", "feature")
    return attr.join(F.broadcast(top), on=["year", "feature"], how="left_semi").select(
        F.col("year").cast("int"), "app_id", "feature", "value", "attribution"
    )
