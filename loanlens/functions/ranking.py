"""Order-dependent work without a single-partition window.

A window partitioned by year alone would sort a whole year's rows in one
task. The helpers here cut the ordering value into buckets, count each bucket
with a partial aggregate, prefix-sum those counts on a table of
``groups x buckets`` rows, and then number rows with a window partitioned by
``(group, bucket)``. The per-task sort is one bucket, and the only broadcast is
the bucket-offset table, whose size is fixed by the number of groups and
buckets, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 256
# Target rows per bucket: a group larger than DEFAULT_BUCKETS times this
# gets more buckets, so no task sorts more than about this many rows.
ROWS_PER_BUCKET = 1_000_000
# Buckets in which rows are counted to find those at a few ranks.
RANK_BUCKETS = 1024


def rank_by_uniform(
    df: DataFrame,
    group_cols: Sequence[str],
    u_col: str,
    tie_col: str,
    n_buckets: int = DEFAULT_BUCKETS,
    max_rank: int | Column | None = None,
    rank_col: str = "rank",
    size_col: str = "group_n",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Number rows 1..n within each group in ``(u_col, tie_col)`` order.

    ``u_col`` must lie in [0, 1) (a hashed uniform), so equal-width buckets
    hold about the same number of rows. Adds ``rank_col`` and the group size
    ``size_col``. With ``max_rank`` only rows that can rank at or below it are
    kept, and buckets wholly beyond it are dropped before the sort. Each
    group gets at least ``n_buckets`` buckets, more when it holds over
    ``n_buckets * rows_per_bucket`` rows, so a group holding most of the data
    still sorts about ``rows_per_bucket`` rows per task. The caller keeps the
    number of groups small (years, years x classes): the offset table has
    about ``groups x n_buckets + rows / rows_per_bucket`` rows.
    """
    group_cols = list(group_cols)
    nb = F.greatest(F.lit(int(n_buckets)), F.ceil(F.col("_gn") / F.lit(float(rows_per_bucket)))).cast("int")
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_gn")).select(*group_cols, nb.alias("_nb"))
    # One row per group: a bounded broadcast.
    tagged = df.join(F.broadcast(sizes), on=group_cols, how="inner")
    bucket = F.least(F.floor(F.col(u_col) * F.col("_nb")), F.col("_nb") - 1).cast("int")
    tagged = tagged.withColumn("_bucket", bucket).drop("_nb")
    aggs = [F.count(F.lit(1)).alias("_bucket_n")]
    if max_rank is not None:
        # A column limit must be constant within a group (a per-stratum quota).
        limit = max_rank if isinstance(max_rank, Column) else F.lit(int(max_rank))
        aggs.append(F.min(limit).alias("_limit"))
    counts = tagged.groupBy(*group_cols, "_bucket").agg(*aggs)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(whole).alias(size_col),
        *([F.col("_limit")] if max_rank is not None else []),
    )
    if max_rank is not None:
        offsets = offsets.where(F.col("_offset") < F.col("_limit"))
    if size_col in tagged.columns:
        tagged = tagged.drop(size_col)
    # Bounded by groups x buckets rows, so broadcasting it is safe.
    joined = tagged.join(F.broadcast(offsets), on=[*group_cols, "_bucket"], how="inner")
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(u_col), F.col(tie_col))
    ranked = joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_col) <= F.col("_limit")).drop("_limit")
    return ranked.drop("_bucket", "_offset")


def rows_at_ranks(
    df: DataFrame, group_cols: Sequence[str], u_col: str, tie_col: str, ranks: Mapping[str, Callable[[Column], Column]], n_buckets: int = RANK_BUCKETS
) -> DataFrame:
    """Per group, the ``(u_col, tie_col)`` struct of the rows at some ranks.

    ``ranks`` maps each output column to a function from the group's size to a
    rank, counted from 1 in ``(u_col, tie_col)`` order; rank 0 gives null.
    Rows are only counted per bucket of ``u_col``, which lies in [0, 1), and just
    the buckets that hold a wanted rank are sorted. Comparing rows with the
    result splits a table by rank without shuffling it. The caller keeps the
    number of groups small.
    """
    group_cols = list(group_cols)
    keyed = df.select(*group_cols, F.col(u_col).alias("_u"), F.col(tie_col).alias("_t"), F.floor(F.col(u_col) * n_buckets).alias("_bucket"))
    whole = Window.partitionBy(*group_cols)
    upto = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.select(*group_cols, "_bucket", "_c", F.sum("_c").over(upto).alias("_upto"), F.sum("_c").over(whole).alias("_n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rank(F.col("_n")).alias("rank")) for name, rank in ranks.items()])
    held = counts.select(*group_cols, "_bucket", (F.col("_upto") - F.col("_c")).alias("_before"), "_upto", F.explode(wanted).alias("_w"))
    held = held.where((F.col("_w.rank") > F.col("_before")) & (F.col("_w.rank") <= F.col("_upto")))
    # A row per group and rank: a bounded broadcast.
    near = keyed.join(F.broadcast(held.drop("_upto")), on=[*group_cols, "_bucket"], how="inner")
    order = Window.partitionBy(*group_cols, "_w").orderBy("_u", "_t")
    found = near.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == F.col("_w.rank") - F.col("_before"))
    row = F.struct("_u", "_t")
    return (
        df.select(*group_cols)
        .distinct()
        .join(found.groupBy(*group_cols).agg(*[F.max(F.when(F.col("_w.name") == name, row)).alias(name) for name in ranks]), on=group_cols, how="left")
    )


def _interpolated(ranked: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Per group, the array of k interpolated order statistics.

    ``ranked`` holds distinct candidate values with the target index ``_i``,
    its position ``_pos`` = p*(n-1), the ranks ``_lo`` and ``_hi`` to read
    (floor and ceiling of the position, shifted to the rows at hand), how many
    rows hold the value, ``_w``, and how many hold it or a smaller one, ``_upto``.
    At most two values per target survive the filter, so the grouped result is
    k values per group. A target whose rank is not among the rows gives null.
    """

    def at(rank: str) -> Column:
        return (F.col(rank) >= F.col("_upto") - F.col("_w")) & (F.col(rank) < F.col("_upto"))

    picked = (
        ranked.where(at("_lo") | at("_hi"))
        .groupBy(*group_cols, "_i")
        .agg(
            F.first("_pos").alias("_pos"),
            F.max(F.when(at("_lo"), F.col("_x"))).alias("_vlo"),
            F.max(F.when(at("_hi"), F.col("_x"))).alias("_vhi"),
        )
    )
    q = F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo"))
    per_group = picked.groupBy(*group_cols).agg(F.map_from_entries(F.collect_list(F.struct("_i", q.alias("_q")))).alias("_m"))
    return per_group.select(*group_cols, F.array(*[F.try_element_at("_m", F.lit(i)) for i in range(k)]).alias("_arr"))


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    out_col: str = "q",
    slack: float = 0.002,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact linearly interpolated percentiles (position p*(n-1)) of non-null values.

    Returns one row per group with ``out_col`` an array aligned with
    ``probs``. Memory stays bounded however large a group is: a sketch
    (``percentile_approx``) brackets each target rank by its values at
    p -/+ ``slack``, one pass counts the rows below each bracket, and only the
    distinct values inside a bracket are ranked, by running sums of their row
    counts, to read the exact order statistics. Tied rows are counted before
    the shuffle, so a flag held by a whole group costs a row per task. A
    bracket that misses its target rank, which the sketch's error bound makes
    rare, sends that group alone to a full ranked pass. The bracketed pass
    runs when this is called; the returned table is small and in memory.
    """
    group_cols = list(group_cols)
    probs = [float(p) for p in probs]
    k = len(probs)
    rows = df.select(*group_cols, F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    grid = []
    for p in probs:
        grid += [max(p - slack, 0.0), min(p + slack, 1.0)]
    sketch = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", F.array(*[F.lit(g) for g in grid]), accuracy).alias("_b"),
    )
    # One sketch row per group; callers group by years and features, so it is small.
    tagged = rows.join(F.broadcast(sketch), on=group_cols, how="inner")
    below = tagged.groupBy(*group_cols).agg(
        *[F.sum(F.when(F.col("_x") < F.col("_b")[2 * i], 1).otherwise(0)).alias(f"_c{i}") for i in range(k)]
    )
    inside = F.array(
        *[F.when((F.col("_x") >= F.col("_b")[2 * i]) & (F.col("_x") <= F.col("_b")[2 * i + 1]), F.lit(i)) for i in range(k)]
    )
    # Plain comparisons drop the many rows outside all brackets before arrays are built for the others.
    near = reduce(or_, [F.col("_x").between(F.col("_b")[2 * i], F.col("_b")[2 * i + 1]) for i in range(k)])
    bracket = tagged.where(near).select(*group_cols, "_x", F.explode(F.filter(inside, lambda v: v.isNotNull())).alias("_i"))
    bracket = bracket.groupBy(*group_cols, "_i", "_x").agg(F.count(F.lit(1)).alias("_w"))
    sizes = sketch.select(*group_cols, "_n").join(below, on=group_cols, how="inner")
    pos = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1) * (F.col("_n") - 1)
    c_of = F.element_at(F.array(*[F.col(f"_c{i}") for i in range(k)]), F.col("_i") + 1)
    # Values of a bracket are ranked by a window per (group, bracket); the rank
    # in the whole group is the count below plus that.
    within = Window.partitionBy(*group_cols, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One size row per group: a bounded broadcast.
    ranked = bracket.join(F.broadcast(sizes), on=group_cols, how="inner").select(
        *group_cols,
        "_i",
        "_x",
        pos.alias("_pos"),
        (F.floor(pos) - c_of).cast("bigint").alias("_lo"),
        (F.ceil(pos) - c_of).cast("bigint").alias("_hi"),
        "_w",
        F.sum("_w").over(within).alias("_upto"),
    )
    exact = sketch.select(*group_cols).join(_interpolated(ranked, group_cols, k), on=group_cols, how="left")
    # The result has one row of k values per group (years, years x features),
    # so it is read once on the Spark driver: groups whose bracket missed are
    # found there, and only they take a second pass.
    spark = df.sparkSession
    key_fields = [exact.schema[c] for c in group_cols]
    schema = T.StructType([*key_fields, T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    done, missed = [], []
    for r in exact.collect():
        arr = r["_arr"]
        if arr is not None and all(v is not None for v in arr):
            done.append((*[r[c] for c in group_cols], [float(v) for v in arr]))
        else:
            missed.append(tuple(r[c] for c in group_cols))
    result = spark.createDataFrame(done, schema)
    if not missed:
        return result
    # Groups whose bracket missed are ranked over all their distinct values.
    # The sort spills, so even then memory stays bounded.
    missing = spark.createDataFrame(missed, T.StructType(key_fields))
    redo = rows.join(F.broadcast(missing.join(sketch.select(*group_cols, "_n"), on=group_cols)), on=group_cols, how="inner")
    redo = redo.groupBy(*group_cols, "_n", "_x").agg(F.count(F.lit(1)).alias("_w"))
    whole = Window.partitionBy(*group_cols).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    targets = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("_n") - 1)).alias("pos")) for i, p in enumerate(probs)])
    full = (
        redo.withColumn("_upto", F.sum("_w").over(whole))
        .select(*group_cols, "_x", "_w", "_upto", F.explode(targets).alias("_t"))
        .select(
            *group_cols,
            "_x",
            "_w",
            "_upto",
            F.col("_t.i").alias("_i"),
            F.col("_t.pos").alias("_pos"),
            F.floor("_t.pos").cast("bigint").alias("_lo"),
            F.ceil("_t.pos").cast("bigint").alias("_hi"),
        )
    )
    redone = _interpolated(full, group_cols, k).withColumnRenamed("_arr", out_col)
    return result.unionByName(redone)


_BAND_SCHEMA = "year int, feature string, band bigint, w bigint"
_VALUE_SCHEMA = "year int, feature string, band bigint, x double, w bigint"
#: Bits that values of one band may differ in: the last 44 of a double, so a band is 0.2 to 0.4 % wide.
BAND_BITS = 44


def column_percentiles(df: DataFrame, features: Sequence[str], probs: Sequence[float], out_col: str = "q") -> DataFrame:
    """Exact percentiles, as ``percentiles`` gives them, of several numeric columns per year.

    One pass counts the rows in narrow bands of values, which tells the bands
    that hold the wanted ranks. Another counts the distinct values of these
    bands alone, and running sums of these counts give the exact order
    statistics. Both passes work on whole columns and send only counts on.
    Returns (year, feature, ``out_col``), a row per year and feature with values.
    """
    features, probs = list(features), [float(p) for p in probs]

    def columns(batches):
        """(year, feature, values, bands) of the non-null values in each batch."""
        for batch in batches:
            years = batch.column("_year").to_numpy(zero_copy_only=False)
            for f in features:
                known = batch.column(f).is_valid().to_numpy(zero_copy_only=False)
                # Adding 0 turns -0.0 into 0.0.
                values, of = batch.column(f).to_numpy(zero_copy_only=False)[known] + 0.0, years[known]
                bits = values.view(np.int64)
                # Negative doubles have descending bits.
                bands = np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits) >> BAND_BITS
                for year in np.unique(of).tolist():
                    yield year, f, values[of == year], bands[of == year]

    def banded(batches):
        totals: dict[tuple[int, str], tuple[np.ndarray, np.ndarray]] = {}
        for year, f, _, bands in columns(batches):
            found, n = np.unique(bands, return_counts=True)
            if (year, f) in totals:
                both, at = np.unique(np.concatenate([totals[year, f][0], found]), return_inverse=True)
                found, n = both, np.bincount(at, np.concatenate([totals[year, f][1], n])).astype(np.int64)
            totals[year, f] = found, n
        for (year, f), (found, n) in totals.items():
            yield pa.RecordBatch.from_pydict({"year": pa.array([year] * len(n), pa.int32()), "feature": [f] * len(n), "band": found, "w": n})

    numbers = df.where(F.col("year").isNotNull()).select(F.col("year").cast("int").alias("_year"), *[F.col(f).cast("double").alias(f) for f in features])
    key = ["year", "feature"]
    whole = Window.partitionBy(*key)
    upto = whole.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = numbers.mapInArrow(banded, _BAND_SCHEMA).groupBy(*key, "band").agg(F.sum("w").alias("w"))
    counts = counts.select(*key, "band", "w", F.sum("w").over(upto).alias("_upto"), F.sum("w").over(whole).alias("_n"))
    ranks = F.array(*[F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos")) for i, p in enumerate(probs)])
    before = F.col("_upto") - F.col("w")
    held = counts.select(*key, "band", before.alias("_before"), "_upto", F.explode(ranks).alias("_t")).select(*key, "band", "_before", "_upto", "_t.*")
    held = held.where((F.ceil("_pos") >= F.col("_before")) & (F.floor("_pos") < F.col("_upto"))).drop("_upto")
    # At most two bands per year, feature and percentile.
    targets = df.sparkSession.createDataFrame(held.collect(), held.schema)
    wanted: dict[tuple[int, str], np.ndarray] = {}
    for r in targets.groupBy(*key).agg(F.collect_set("band").alias("bands")).collect():
        wanted[r["year"], r["feature"]] = np.array(r["bands"])

    def valued(batches):
        for year, f, values, bands in columns(batches):
            inside = np.isin(bands, wanted[year, f])
            x, first, n = np.unique(values[inside], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"year": pa.array([year] * len(n), pa.int32()), "feature": pa.array([f] * len(n), pa.string()), "band": bands[inside][first], "x": x, "w": n})

    values = numbers.mapInArrow(valued, _VALUE_SCHEMA).groupBy(*key, "band", "x").agg(F.sum("w").alias("_w"))
    within = Window.partitionBy(*key, "band").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("_in", F.sum("_w").over(within)).join(F.broadcast(targets), on=[*key, "band"]).select(
        *key, "_i", F.col("x").alias("_x"), "_pos", F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi"), "_w", (F.col("_before") + F.col("_in")).alias("_upto")
    )
    found = _interpolated(ranked, key, len(probs)).withColumnRenamed("_arr", out_col)
    # A row per year and feature, which callers read more than once.
    return df.sparkSession.createDataFrame(found.collect(), found.schema)
