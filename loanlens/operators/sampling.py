"""Deterministic splits, samples, bags and bootstrap resamples.

Membership never depends on partitioning or row order: every decision comes
from a uniform hashed from (seed, purpose, app_id), and positions inside a
group come from the bucketed ranking in ``loanlens.functions.ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import hash_uniform, hash_uniform_parts
from loanlens.functions.ranking import rank_by_uniform, rows_at_ranks


def _ceil_div(a, b: int):
    return F.floor((a + F.lit(b - 1)) / F.lit(b)).cast("bigint")


def stratified_split(
    df: DataFrame,
    by: Sequence[str] = ("year",),
    label: str = spec.TARGET,
    key: str = "app_id",
    seed: int = spec.SEED,
) -> DataFrame:
    """70/20/10 train/test/calibration within each (year, label) stratum.

    Rows are ordered by ``u = hash(seed, 'split', key)`` then key. With ``n``
    rows in a stratum, ``r = ceil(3n/10)`` and ``c = ceil(r/3)``: the first
    ``n - r`` rows train, the next ``r - c`` test, the last ``c`` calibrate.
    The first ``ceil(t/10)`` train rows (``t`` train rows) are flagged
    ``validation`` for early stopping. Adds ``split`` and ``validation``. Only
    the rows where a part ends are looked for, so the table isn't shuffled, and
    rows that share a key stay together.
    """
    groups = [*by, label]

    def train_size(n: Column) -> Column:
        return n - _ceil_div(F.lit(3) * n, 10)

    ends = {
        "_validation": lambda n: _ceil_div(train_size(n), 10),
        "_train": train_size,
        "_test": lambda n: n - _ceil_div(_ceil_div(F.lit(3) * n, 10), 3),
    }
    u = df.withColumn("_u", hash_uniform("split", key, seed))
    # One row per stratum: a bounded broadcast.
    placed = u.join(F.broadcast(rows_at_ranks(u, groups, "_u", key, ends)), on=groups, how="inner")
    own = F.struct(F.col("_u"), F.col(key).alias("_t"))
    split = F.when(own <= F.col("_train"), F.lit("train")).when(own <= F.col("_test"), F.lit("test")).otherwise(F.lit("calibration"))
    validation = F.coalesce(own <= F.col("_validation"), F.lit(False))
    return placed.withColumn("split", split).withColumn("validation", validation).drop("_u", *ends)


def sample_rows(
    df: DataFrame,
    n: int = 20_000,
    balanced: bool = False,
    per_class: int = 250,
    by: Sequence[str] = ("year",),
    label: str = spec.TARGET,
    key: str = "app_id",
    seed: int = spec.SEED,
) -> DataFrame:
    """Deterministic capped sample: the rows smallest in ``(u, key)`` per year,
    or per (year, label) when balanced. Adds ``sample_rank`` (1-based)."""
    groups = [*by, label] if balanced else list(by)
    cap = per_class if balanced else n
    u = df.withColumn("_u", hash_uniform("sample", key, seed))
    ranked = rank_by_uniform(u, groups, "_u", key, max_rank=cap, rank_col="sample_rank", size_col="_n")
    return ranked.drop("_u", "_n")


def stratified_bags(
    train: DataFrame,
    k: int = 5,
    fraction: float = 0.15,
    floor: int = 1000,
    by: Sequence[str] = ("year",),
    label: str = spec.TARGET,
    key: str = "app_id",
    seed: int = spec.SEED,
) -> DataFrame:
    """``k`` stratified subsamples without replacement, one per ensemble member.

    Each bag of a year holds ``m = min(n, max(floor(fraction * n), floor))``
    rows, split over the label strata in proportion (rounded per stratum), and
    drawn by a uniform hashed with the bag number, so bags differ and reruns
    repeat. Adds ``bag`` (1..k); a row appears at most once per bag.
    """
    by = list(by)
    strata = train.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_ns"))
    totals = strata.groupBy(*by).agg(F.sum("_ns").alias("_n"))
    m = F.least(F.col("_n"), F.greatest(F.floor(F.col("_n") * F.lit(fraction)), F.lit(floor)))
    quota = strata.join(totals, on=by).select(
        *by, label, F.floor(m * F.col("_ns") / F.col("_n") + F.lit(0.5)).cast("bigint").alias("_quota")
    )
    # One row per (year, label): broadcast is bounded by years x 2.
    rows = train.join(F.broadcast(quota), on=[*by, label], how="inner")
    bagged = rows.withColumn("bag", F.explode(F.sequence(F.lit(1), F.lit(k)))).withColumn(
        "_u", hash_uniform_parts(seed, F.lit("bag"), F.col("bag"), F.col(key))
    )
    ranked = rank_by_uniform(
        bagged, [*by, label, "bag"], "_u", key, max_rank=F.col("_quota"), rank_col="_rank", size_col="_ns"
    )
    return ranked.drop("_u", "_rank", "_ns", "_quota")


def row_index(df: DataFrame, by: Sequence[str] = ("year",), key: str = "app_id", seed: int = spec.SEED) -> DataFrame:
    """Dense 1-based row index per group, in hashed order, plus the group size."""
    u = df.withColumn("_u", hash_uniform("index", key, seed))
    return rank_by_uniform(u, list(by), "_u", key, rank_col="row_idx", size_col="group_n").drop("_u")


def bootstrap_resample(
    df: DataFrame,
    b: int = 200,
    cap: int | None = 100_000,
    by: Sequence[str] = ("year",),
    key: str = "app_id",
    seed: int = spec.SEED,
    partitions: int | None = None,
) -> DataFrame:
    """``b`` resamples with replacement per group, as multiplicities per row.

    Each resample draws ``s = min(n, cap)`` row positions uniformly (hashed
    from seed, group, replicate and draw number), counts them, and joins the
    counts to a dense row index. Work is ``b * s`` draws per group, bounded by
    the cap rather than the data. Draws are dealt by row position once, for both
    the count and the join, and the index, which is as long as the data, is
    never broadcast. Returns ``(by..., b, key, times)``.
    """
    by = list(by)
    indexed = row_index(df.select(*by, key), by, key, seed)
    sizes = indexed.groupBy(*by).agg(F.max("group_n").alias("_n"))
    s = F.col("_n") if cap is None else F.least(F.col("_n"), F.lit(int(cap)))
    reps = sizes.select(*by, "_n", s.alias("_s")).withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(int(b)))))
    if partitions:
        reps = reps.repartition(partitions)
    draws = reps.select(*by, "b", "_n", F.explode(F.sequence(F.lit(1), F.col("_s"))).alias("_j"))
    u = hash_uniform_parts(seed, F.lit("draw"), *[F.col(c) for c in by], F.col("b"), F.col("_j"))
    pos = draws.select(*by, "b", (F.floor(u * F.col("_n")) + F.lit(1)).cast("bigint").alias("row_idx"))
    counts = pos.repartition(*by, "row_idx").groupBy(*by, "b", "row_idx").agg(F.count(F.lit(1)).alias("times"))
    out = counts.join(indexed.select(*by, "row_idx", key).hint("merge"), on=[*by, "row_idx"], how="inner")
    return out.select(*by, F.col("b").cast("int"), key, F.col("times").cast("bigint"))
