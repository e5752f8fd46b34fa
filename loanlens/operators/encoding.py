"""Feature encoders fitted on training rows.

Weight-of-evidence (WOE) encoding for the scorecard and median imputation,
standardization and category indexing for the challenger. Every encoder is a
small parameter table (per year and feature) computed by one grouped
aggregate over the training rows; applying it is a broadcast join of those
parameters followed by column arithmetic, so encoding never shuffles rows.

Within a bin or category ``e`` and ``m`` count approvals and denials, and
``E`` and ``M`` are the year's training totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens import spec
from loanlens.functions.ranking import column_percentiles
from loanlens.session import ship_package

UNKNOWN = "__UNKNOWN__"
MISSING = "__MISSING__"


# ------------------------------------------------------------------ totals


def class_totals(train: DataFrame, by: Sequence[str] = ("year",), label: str = spec.TARGET) -> DataFrame:
    """Approvals ``E`` and denials ``M`` of each year's training rows."""
    return train.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("tot_e"), F.count_if(F.col(label) == 0).alias("tot_m")
    )


# ------------------------------------------------------------------ numeric bins


def prebin_cuts(train: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES, steps: int = 20) -> DataFrame:
    """Candidate cut points: distinct interpolated 5%..95% percentiles per feature.

    The percentiles are exact and their memory is bounded, see ``column_percentiles``.
    """
    q = column_percentiles(train, features, [k / steps for k in range(1, steps)], out_col="_q")
    cuts = q.select("year", "feature", F.array_distinct(F.array_sort("_q")).alias("cuts"))
    spine = train.select("year").distinct().withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))
    out = spine.join(cuts, on=["year", "feature"], how="left")
    return out.withColumn("cuts", F.coalesce(F.col("cuts"), F.array().cast("array<double>")))


def _bin_index(edges: Column, x: Column) -> Column:
    """Number of edges <= x (0-based interval index for sorted edges)."""
    return F.size(F.filter(edges, lambda e: e <= x))


def _wide_params(params: DataFrame, features: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per year with a struct column per feature (bounded: years).

    Each (year, feature) has one parameter row, so the first non-null value
    per feature is that row.
    """
    aggs = [
        F.first(F.when(F.col("feature") == f, F.struct(*[F.col(c) for c in cols])), ignorenulls=True).alias(f"_p{i}")
        for i, f in enumerate(features)
    ]
    return params.groupBy("year").agg(*aggs)


_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in ("count", "e", "m")],
    ]
)


def _bin_counts(train: DataFrame, edges: DataFrame, col: str, features: Sequence[str], label: str) -> DataFrame:
    """Rows, approvals and denials per (year, feature, bin): 0 for nulls, else one more than the edges <= the value.

    ``edges`` has a row per year and feature with its sorted edges in ``col``, so
    it is sent to every task. Each task counts its batches by columns, and only
    its totals are shuffled.
    """
    bounds: dict[int, dict[str, np.ndarray]] = {}
    for r in edges.select("year", "feature", col).collect():
        bounds.setdefault(int(r["year"]), {})[r["feature"]] = np.array(r[col], dtype=float)
    arrow, features = to_arrow_schema(_COUNTS_SCHEMA), list(features)

    def counted(batches):
        totals: dict[tuple[int, str], np.ndarray] = {}
        for batch in batches:
            years = batch.column("_year").to_numpy(zero_copy_only=False)
            labels = batch.column("_label").to_numpy(zero_copy_only=False)
            values = [(f, batch.column(f).to_numpy(zero_copy_only=False), batch.column(f).is_null().to_numpy(zero_copy_only=False)) for f in features]
            for year in bounds.keys() & set(np.unique(years).tolist()):
                rows = years == year
                y = labels[rows]
                for f, x, missing in values:
                    cuts = bounds[year].get(f, np.empty(0))
                    at = np.where(missing[rows], 0, np.searchsorted(cuts, x[rows], side="right") + 1)
                    found = np.array([np.bincount(at[which], minlength=len(cuts) + 2) for which in (slice(None), y == 1, y == 0)])
                    totals[year, f] = totals.get((year, f), 0) + found
        out = [(year, f, k, *n) for (year, f), found in totals.items() for k, n in enumerate(found.T.tolist()) if n[0]]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*out), arrow)], schema=arrow)

    known = train.where(F.col("year").isNotNull()).select(
        F.col("year").cast("int").alias("_year"), F.coalesce(F.col(label).cast("int"), F.lit(-1)).alias("_label"), *[F.col(f).cast("double").alias(f) for f in features]
    )
    return known.mapInArrow(counted, _COUNTS_SCHEMA).groupBy("year", "feature", "bin").agg(*[F.sum(c).alias(c) for c in ("count", "e", "m")])


def prebin_counts(train: DataFrame, cuts: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES, label: str = spec.TARGET) -> DataFrame:
    """Approvals and denials per (year, feature, pre-bin) of non-null values."""
    counts = _bin_counts(train, cuts, "cuts", features, label)
    return counts.where(F.col("bin") > 0).select("year", "feature", (F.col("bin") - 1).alias("prebin"), "e", "m")


def _iv_term(e: np.ndarray, m: np.ndarray, E: float, M: float) -> np.ndarray:
    """Per-bin IV (m/M - e/E) ln((m/M)/(e/E)); 0 where a class is absent."""
    with np.errstate(divide="ignore", invalid="ignore"):
        pm = m / M if M > 0 else np.zeros_like(m)
        pe = e / E if E > 0 else np.zeros_like(e)
        iv = (pm - pe) * np.log(pm / pe)
    return np.where((e > 0) & (m > 0) & np.isfinite(iv), iv, 0.0)


def best_monotone_partition(e: np.ndarray, m: np.ndarray, E: float, M: float, min_share: float = 0.05, turns: int = 0) -> list[int]:
    """Boundaries of the IV-maximizing monotone merge of ordered pre-bins.

    Bins are runs of consecutive pre-bins holding at least ``min_share`` of
    the rows; event rates must be non-decreasing or non-increasing, or change
    direction up to ``turns`` times: once allows a peak or a valley. Dynamic
    programming over (last bin start, last bin end, turns taken) is exact; ties
    in IV go to fewer bins. Returns boundary positions ``[0, b1, ..., P]``.
    """
    P = len(e)
    n = float(e.sum() + m.sum())
    ce = np.concatenate([[0.0], np.cumsum(e)])
    cm = np.concatenate([[0.0], np.cumsum(m)])
    # Counts, IV and event rate of every candidate bin [i, j), computed at once.
    be = ce[None, :] - ce[:, None]
    bm = cm[None, :] - cm[:, None]
    cnt = be + bm
    iv_mat = _iv_term(be, bm, E, M)
    with np.errstate(divide="ignore", invalid="ignore"):
        rate_mat = np.where(cnt > 0, be / np.where(cnt > 0, cnt, 1.0), 0.0)
    valid = (cnt >= min_share * n) & ((cnt > 0) | (n == 0))
    ivs = iv_mat.tolist()
    rates = rate_mat.tolist()
    ok = valid.tolist()
    best_overall: tuple[float, int, list[int]] | None = None
    for direction in (1, -1):
        # state[(i, j, turned)] = (iv, bins, path) for a prefix ending with bin [i, j)
        state: dict[tuple[int, int, int], tuple[float, int, list[int]]] = {}
        for j in range(1, P + 1):
            for i in range(0, j):
                if not ok[i][j]:
                    continue
                iv = ivs[i][j]
                rate = rates[i][j]
                if i == 0:
                    state[(i, j, 0)] = (iv, 1, [0, j])
                    continue
                for turned in range(turns + 1):
                    way = direction if turned % 2 == 0 else -direction
                    cand = None
                    for h in range(0, i):
                        if way * (rate - rates[h][i]) < 0:
                            continue
                        for before in range(max(turned - 1, 0), turned + 1):
                            prev = state.get((h, i, before))
                            if prev is None:
                                continue
                            c = (prev[0] + iv, prev[1] + 1, prev[2] + [j])
                            if cand is None or _better(c, cand):
                                cand = c
                    if cand is not None:
                        state[(i, j, turned)] = cand
        for (i, j, _), val in state.items():
            if j == P and (best_overall is None or _better(val, best_overall)):
                best_overall = val
    if best_overall is None:
        return [0, P]
    return best_overall[2]


def _better(a: tuple, b: tuple, tol: float = 1e-12) -> bool:
    if a[0] > b[0] + tol:
        return True
    if abs(a[0] - b[0]) <= tol:
        return a[1] < b[1]
    return False


_BINS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)


def _solve_bins(min_share: float, turns: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        year = int(pdf["year"].iloc[0])
        feature = str(pdf["feature"].iloc[0])
        cuts = list(pdf["cuts"].iloc[0]) if pdf["cuts"].iloc[0] is not None else []
        E, M = float(pdf["tot_e"].iloc[0]), float(pdf["tot_m"].iloc[0])
        P = len(cuts) + 1
        e = np.zeros(P)
        m = np.zeros(P)
        for pb, ee, mm in zip(pdf["prebin"], pdf["e"], pdf["m"]):
            if pd.notna(pb):
                e[int(pb)] += ee
                m[int(pb)] += mm
        bounds = best_monotone_partition(e, m, E, M, min_share, turns)
        rows = []
        for t in range(1, len(bounds)):
            a, b = bounds[t - 1], bounds[t]
            lo = cuts[a - 1] if a > 0 else None
            hi = cuts[b - 1] if b < P else None
            rows.append((year, feature, t, lo, hi))
        return pd.DataFrame(rows, columns=["year", "feature", "bin", "lo", "hi"])

    return run


def monotonic_bins(
    train: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES, min_share: float = 0.05, label: str = spec.TARGET, turns: int = 0
) -> DataFrame:
    """Monotone, IV-maximizing bins with at least ``min_share`` of rows each.

    Pre-bins come from the 5%..95% percentile cuts; their class counts are
    one aggregate, and the exact merge runs per (year, feature) on that
    count table (at most 20 rows per group). Bins are ``[lo, hi)`` with null
    for infinite ends. With ``turns=1`` event rates may also have one peak or
    valley, as for loan sizes that are refused when very small or very large.
    """
    ship_package(train.sparkSession)
    cuts = prebin_cuts(train, features)
    counts = prebin_counts(train, cuts, features, label)
    totals = class_totals(train, label=label)
    spine = cuts.join(totals, on="year", how="inner")
    groups = spine.join(counts, on=["year", "feature"], how="left").select(
        F.col("year").cast("int"), "feature", "cuts", "tot_e", "tot_m", "prebin", "e", "m"
    )
    return groups.groupBy("year", "feature").applyInPandas(_solve_bins(min_share, turns), _BINS_SCHEMA)


def bin_edges(bins: DataFrame) -> DataFrame:
    """Per (year, feature): sorted inner edges (the finite ``hi`` values)."""
    return bins.groupBy("year", "feature").agg(
        F.array_sort(F.collect_list(F.col("hi"))).alias("edges"), F.max("bin").alias("n_bins")
    )


def _woe_expr(e: Column, m: Column, E: Column, M: Column) -> Column:
    return F.when((e > 0) & (m > 0), F.log((m / M) / (e / E)))


def bin_table(train: DataFrame, bins: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES, label: str = spec.TARGET) -> DataFrame:
    """Per (year, feature, bin): count, share, e, m, event rate, WOE and IV.

    Nulls form bin 0 ('Missing'), omitted when empty. WOE is
    ``ln((m/M)/(e/E))`` and IV ``(m/M - e/E) * WOE``, both null when the bin
    lacks a class.
    """
    counts = _bin_counts(train, bin_edges(bins), "edges", features, label)
    # Bins without rows are kept, and so is the bin of nulls, which ``bins`` doesn't list. One join, so rows are counted once.
    spine = bins.select("year", "feature", "bin", F.lit(True).alias("_listed"))
    full = spine.join(counts, on=["year", "feature", "bin"], how="full").where(F.col("_listed") | (F.col("bin") == 0))
    full = full.fillna(0, subset=["count", "e", "m"])
    totals = class_totals(train, label=label)
    t = full.join(F.broadcast(totals), on="year", how="inner")
    woe = _woe_expr(F.col("e"), F.col("m"), F.col("tot_e"), F.col("tot_m"))
    iv = F.when(woe.isNotNull(), (F.col("m") / F.col("tot_m") - F.col("e") / F.col("tot_e")) * woe)
    return t.select(
        F.col("year").cast("int"),
        "feature",
        F.col("bin").cast("int"),
        F.col("count").cast("bigint"),
        (F.col("count") / (F.col("tot_e") + F.col("tot_m"))).alias("share"),
        F.col("e").cast("bigint"),
        F.col("m").cast("bigint"),
        F.when(F.col("count") > 0, F.col("e") / F.col("count")).alias("event_rate"),
        woe.alias("woe"),
        iv.alias("iv"),
    )


# ------------------------------------------------------------------ categories


def category_counts(train: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, label: str = spec.TARGET) -> DataFrame:
    """Approvals and denials per (year, feature, non-null value)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    long = train.select("year", F.col(label).alias("_y"), F.explode(pairs).alias("_p")).select("year", "_y", "_p.feature", "_p.value")
    return long.where(F.col("value").isNotNull()).groupBy("year", "feature", "value").agg(
        F.count_if(F.col("_y") == 1).alias("e"), F.count_if(F.col("_y") == 0).alias("m")
    )


def category_woe(train: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, label: str = spec.TARGET) -> DataFrame:
    """Smoothed WOE ``ln(((e+1)/(E+2)) / ((m+1)/(M+2)))``; single-row values get 0."""
    c = category_counts(train, features, label).join(F.broadcast(class_totals(train, label=label)), on="year")
    woe = F.log(((F.col("e") + 1) / (F.col("tot_e") + 2)) / ((F.col("m") + 1) / (F.col("tot_m") + 2)))
    return c.select(
        F.col("year").cast("int"),
        "feature",
        "value",
        F.col("e").cast("bigint"),
        F.col("m").cast("bigint"),
        F.when(F.col("e") + F.col("m") == 1, F.lit(0.0)).otherwise(woe).alias("woe"),
    )


def category_iv(train: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, label: str = spec.TARGET) -> DataFrame:
    """IV ``sum (b - a) ln(b/a)`` with a = (e+.5)/(E+1), b = (m+.5)/(M+1); 0 with one class."""
    totals = class_totals(train, label=label)
    c = category_counts(train, features, label).join(F.broadcast(totals), on="year")
    a = (F.col("e") + 0.5) / (F.col("tot_e") + 1)
    b = (F.col("m") + 0.5) / (F.col("tot_m") + 1)
    per = c.groupBy("year", "feature").agg(F.sum((b - a) * F.log(b / a)).alias("_iv"))
    spine = totals.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))
    j = spine.join(per, on=["year", "feature"], how="left")
    one_class = (F.col("tot_e") == 0) | (F.col("tot_m") == 0)
    iv = F.when(one_class, F.lit(0.0)).otherwise(F.coalesce(F.col("_iv"), F.lit(0.0)))
    return j.select(F.col("year").cast("int"), "feature", iv.alias("iv"))


def select_by_iv(bin_tab: DataFrame, cat_iv: DataFrame, threshold: float = 0.02) -> DataFrame:
    """IV of every feature per year and whether it reaches the cut."""
    num = bin_tab.groupBy("year", "feature").agg(F.coalesce(F.sum("iv"), F.lit(0.0)).alias("iv"))
    both = num.unionByName(cat_iv.select("year", "feature", "iv"))
    return both.select(F.col("year").cast("int"), "feature", "iv", (F.col("iv") >= F.lit(threshold)).alias("kept"))


# ------------------------------------------------------------------ WOE encoder


class NoFeatureKept(ValueError):
    """A year has no feature with information value at the cut."""


def woe_parameters(bin_tab: DataFrame, bins: DataFrame, cat_woe: DataFrame, selection: DataFrame) -> DataFrame:
    """The fitted WOE encoder: one row per (year, feature).

    Numeric features carry sorted inner ``edges`` and per-bin ``woes``;
    categorical ones a ``value -> woe`` map. ``kept`` marks selection.
    """
    edges = bin_edges(bins)
    per_bin = bin_tab.where(F.col("bin") > 0).groupBy("year", "feature").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("bin", F.coalesce(F.col("woe"), F.lit(0.0)).alias("w")))),
            lambda s: s["w"],
        ).alias("woes")
    )
    num = edges.join(per_bin, on=["year", "feature"], how="left").select(
        "year", "feature", "edges", "woes", F.lit(None).cast("map<string,double>").alias("cat_map")
    )
    cat = cat_woe.groupBy("year", "feature").agg(F.map_from_entries(F.collect_list(F.struct("value", "woe"))).alias("cat_map"))
    cat = cat.select(
        "year", "feature", F.lit(None).cast("array<double>").alias("edges"), F.lit(None).cast("array<double>").alias("woes"), "cat_map"
    )
    params = num.unionByName(cat)
    return params.join(selection.select("year", "feature", "kept"), on=["year", "feature"], how="left").withColumn(
        "kept", F.coalesce(F.col("kept"), F.lit(False))
    )


def woe_columns(
    rows: DataFrame,
    params: DataFrame,
    numeric: Sequence[str] = spec.BINNED_FEATURES,
    categorical: Sequence[str] = spec.CATEGORICAL_FEATURES,
    prefix: str = "woe_",
) -> DataFrame:
    """Add a WOE column per feature (0 when not kept, null value or unseen)."""
    feats = [*numeric, *categorical]
    wide = _wide_params(params, feats, ["edges", "woes", "cat_map", "kept"])
    # One parameter row per year: a bounded broadcast.
    j = rows.join(F.broadcast(wide), on="year", how="inner")
    cols = {}
    for i, f in enumerate(feats):
        p = F.col(f"_p{i}")
        if f in numeric:
            x = F.col(f).cast("double")
            w = F.try_element_at(p["woes"], _bin_index(p["edges"], x) + 1)
        else:
            w = F.try_element_at(p["cat_map"], F.col(f).cast("string"))
        cols[f"{prefix}{f}"] = F.when(F.coalesce(p["kept"], F.lit(False)), F.coalesce(w, F.lit(0.0))).otherwise(F.lit(0.0))
    return j.withColumns(cols).drop(*[f"_p{i}" for i in range(len(feats))])


def kept_features(params: DataFrame) -> DataFrame:
    return params.where(F.col("kept")).select("year", "feature")


def require_features(params: DataFrame) -> None:
    """Fail when some year keeps no feature."""
    per_year = params.groupBy("year").agg(F.count_if(F.col("kept")).alias("k")).where(F.col("k") == 0).collect()
    if per_year:
        raise NoFeatureKept("no feature kept in years " + ", ".join(str(r["year"]) for r in per_year))


def woe_long(encoded: DataFrame, params: DataFrame, features: Sequence[str] = spec.MODEL_FEATURES, prefix: str = "woe_") -> DataFrame:
    """(year, app_id, feature, woe) rows for each kept feature, numerics first."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{prefix}{f}").alias("woe")) for f in features])
    long = encoded.select("year", "app_id", F.explode(pairs).alias("_p")).select("year", "app_id", "_p.feature", "_p.woe")
    # Kept features are at most years x features rows: a bounded broadcast.
    return long.join(F.broadcast(kept_features(params)), on=["year", "feature"], how="left_semi")


# ------------------------------------------------------------------ challenger encoders


def impute_parameters(train: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES) -> DataFrame:
    """Per (year, feature): interpolated training median, 0 if all missing."""
    med = column_percentiles(train, features, [0.5], out_col="_q")
    spine = train.select("year").distinct().withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))
    out = spine.join(med, on=["year", "feature"], how="left")
    return out.select(F.col("year").cast("int"), "feature", F.coalesce(F.col("_q")[0], F.lit(0.0)).alias("median"))


def impute_columns(rows: DataFrame, medians: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES) -> DataFrame:
    """Replace nulls by the year's training median (wide)."""
    wide = _wide_params(medians, features, ["median"])
    j = rows.join(F.broadcast(wide), on="year", how="inner")
    cols = {f: F.coalesce(F.col(f).cast("double"), F.col(f"_p{i}.median"), F.lit(0.0)) for i, f in enumerate(features)}
    return j.withColumns(cols).drop(*[f"_p{i}" for i in range(len(features))])


def standardize_parameters(imputed_train: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES) -> DataFrame:
    """Per (year, feature): training mean and population sd (0 counts as 1)."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f)).alias(f"_a{i}"), F.stddev_pop(F.col(f)).alias(f"_s{i}")]
    wide = imputed_train.groupBy("year").agg(*aggs)

    def sd(i: int) -> Column:
        return F.when(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))

    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_a{i}").alias("mean"), sd(i).alias("sd")) for i, f in enumerate(features)])
    return wide.select("year", F.explode(pairs).alias("_p")).select(F.col("year").cast("int"), "_p.feature", "_p.mean", "_p.sd")


def standardize_columns(rows: DataFrame, params: DataFrame, features: Sequence[str] = spec.BINNED_FEATURES, prefix: str = "z_") -> DataFrame:
    wide = _wide_params(params, features, ["mean", "sd"])
    j = rows.join(F.broadcast(wide), on="year", how="inner")
    cols = {f"{prefix}{f}": (F.col(f) - F.col(f"_p{i}.mean")) / F.col(f"_p{i}.sd") for i, f in enumerate(features)}
    return j.withColumns(cols).drop(*[f"_p{i}" for i in range(len(features))])


def category_vocabulary(train: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES) -> DataFrame:
    """Per (year, feature): distinct training values plus the two sentinels,
    coded by position in code-point order."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    seen = train.select("year", F.explode(pairs).alias("_p")).select("year", "_p.feature", "_p.value").where(F.col("value").isNotNull()).distinct()
    years = train.select("year").distinct()
    sentinels = years.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features]))).withColumn(
        "value", F.explode(F.array(F.lit(UNKNOWN), F.lit(MISSING)))
    )
    vocab = seen.unionByName(sentinels).distinct()
    order = Window.partitionBy("year", "feature").orderBy("value")
    return vocab.select(F.col("year").cast("int"), "feature", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def index_columns(rows: DataFrame, vocab: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, prefix: str = "idx_") -> DataFrame:
    """Each value's code; null is '__MISSING__', unseen values '__UNKNOWN__'."""
    maps = vocab.groupBy("year", "feature").agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("codes"))
    wide = _wide_params(maps, features, ["codes"])
    # Vocabularies are label lists per year and feature: bounded.
    j = rows.join(F.broadcast(wide), on="year", how="inner")
    cols = {}
    for i, f in enumerate(features):
        m = F.col(f"_p{i}.codes")
        v = F.col(f).cast("string")
        cols[f"{prefix}{f}"] = F.when(v.isNull(), F.try_element_at(m, F.lit(MISSING))).otherwise(
            F.coalesce(F.try_element_at(m, v), F.try_element_at(m, F.lit(UNKNOWN)))
        )
    return j.withColumns(cols).drop(*[f"_p{i}" for i in range(len(features))])


def feature_summary(vocab: DataFrame, years: DataFrame, numeric: Sequence[str] = spec.BINNED_FEATURES) -> DataFrame:
    """Roles and vocabulary sizes (with both sentinels) per year and feature."""
    card = vocab.groupBy("year", "feature").agg(F.count(F.lit(1)).cast("int").alias("cardinality"))
    cat = card.select("year", "feature", F.lit("categorical").alias("role"), "cardinality")
    num = years.select(F.col("year").cast("int")).withColumn("feature", F.explode(F.array(*[F.lit(f) for f in numeric]))).select(
        "year", "feature", F.lit("numeric").alias("role"), F.lit(None).cast("int").alias("cardinality")
    )
    return num.unionByName(cat)
