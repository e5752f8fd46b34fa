"""Profiles of the data: histograms and missingness by outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import finite
from loanlens.functions.ranking import percentiles


def feature_histogram(
    df: DataFrame, col: str = "applicant_income_000s", below: float | None = 500.0, bins: int = 100, by: Sequence[str] = ("year",)
) -> DataFrame:
    """Equal-width histogram of ``col`` per year, with unfiltered mean and median.

    The histogram covers finite values below ``below`` (all finite values
    when None), with ``bins`` bins between their min and max and the last bin
    closed. Mean and median use every non-null value, ignoring the limit.
    """
    by = list(by)
    x = finite(F.col(col).cast("double"))
    rows = df.select(*by, x.alias("_x"))
    kept = rows.where(F.col("_x").isNotNull())
    if below is not None:
        kept = kept.where(F.col("_x") < F.lit(float(below)))
    rng = kept.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # One range row per year: a bounded broadcast.
    tagged = kept.join(F.broadcast(rng), on=by)
    b = F.when(width > 0, F.floor((F.col("_x") - F.col("_lo")) / width) + 1).otherwise(F.lit(1))
    counts = tagged.groupBy(*by, F.least(F.greatest(b, F.lit(1)), F.lit(bins)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    stats = rows.groupBy(*by).agg(F.avg("_x").alias("mean"))
    med = percentiles(rows, by, "_x", [0.5], out_col="_m").select(*by, F.col("_m")[0].alias("median"))
    spine = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = spine.join(counts, on=[*by, "bin"], how="left").join(stats, on=by, how="left").join(med, on=by, how="left")
    return out.select(
        *[F.col(c).cast("int") if c == "year" else F.col(c) for c in by],
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("_lo") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "median",
    )


def missingness_by_outcome(labelled: DataFrame, source: str, columns: Sequence[str] | None = None, by: Sequence[str] = ("year",)) -> DataFrame:
    """Null rate of each text column among denials and approvals, and their ratio.

    One wide aggregate counts nulls of every column per (year, label); the
    small result is then unpivoted. Text such as 'NA' is not null here.
    """
    by = list(by)
    if columns is None:
        columns = [c for c, t in labelled.dtypes if t == "string"]
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    wide = labelled.groupBy(*by, spec.TARGET).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("k")) for i, c in enumerate(columns)])
    long = wide.select(*by, spec.TARGET, "_n", F.explode(pairs).alias("_p")).select(
        *by, spec.TARGET, "_n", "_p.column_name", "_p.k"
    )
    rate = F.col("k") / F.col("_n")
    piv = long.groupBy(*by, "column_name").agg(
        F.max(F.when(F.col(spec.TARGET) == 0, rate)).alias("null_rate_denied"),
        F.max(F.when(F.col(spec.TARGET) == 1, rate)).alias("null_rate_approved"),
    )
    return piv.select(
        F.lit(source).alias("source"),
        F.col("year").cast("int"),
        "column_name",
        "null_rate_denied",
        "null_rate_approved",
        F.when(F.col("null_rate_approved") > 0, F.col("null_rate_denied") / F.col("null_rate_approved")).alias("ratio"),
    )


def label_breaks(model: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, new_layout: int = 2018) -> DataFrame:
    """How each category label's share moves when the register's layout changes.

    A label 'vanished' or is 'new' if it occurs on one side of ``new_layout``
    only. It made a 'jump' if its share changed more than between any other
    neighbouring years, else it is 'steady'. Null counts as a label, and years
    without rows take no part. Everything after the first count works on a few
    rows per feature.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features]))
    counts = model.select("year", labels.alias("l")).groupBy("year", "l.feature", "l.value").agg(F.count("*").alias("n"))
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "n")))
    totals = counts.groupBy("feature", "year").agg(F.sum("n").alias("n")).groupBy("feature").agg(by_year.alias("rows"))
    found = counts.groupBy("feature", "value").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), by_year.alias("held"))

    def share(year: Column) -> Column:
        return F.coalesce(F.try_element_at("held", year), F.lit(0)) / F.try_element_at("rows", year)

    others = F.filter(F.map_keys("rows"), lambda y: F.map_contains_key("rows", y - 1) & (y != new_layout))
    out = found.join(totals, "feature").select(
        "feature",
        "value",
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        share(F.lit(new_layout - 1)).alias("share_before"),
        share(F.lit(new_layout)).alias("share_after"),
        F.array_max(F.transform(others, lambda y: F.abs(share(y) - share(y - 1)))).alias("usual_change"),
    )
    jumped = F.abs(F.col("share_after") - F.col("share_before")) > F.col("usual_change")
    return out.withColumn(
        "verdict",
        F.when(F.col("last_year") < new_layout, "vanished").when(F.col("first_year") >= new_layout, "new").when(jumped, "jump").when(~jumped, "steady"),
    )
