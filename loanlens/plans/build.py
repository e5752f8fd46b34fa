"""Yearly build: raw registers to the model and protected tables.

The build is incremental. Years with a successful ``build`` run in the ledger
are skipped unless forced; the rest are rebuilt together as one plan and
written with dynamic partition overwrite, so a rerun after a failure replaces
only the years it rebuilt. Harmonized rows are staged once as Parquet, which
cuts the lineage back to the raw scan before the percentile aggregate and the
row funnel both read them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators import prepare as P
from loanlens.sources import ledger
from loanlens.sources.tables import write_partitioned

#: Characters of an error's text that the ledger keeps.
ERROR_CHARS = 2000


@dataclass(frozen=True)
class BuildPaths:
    root: str

    @property
    def harmonized(self) -> str:
        return f"{self.root}/staging/harmonized"

    @property
    def model(self) -> str:
        return f"{self.root}/model_table"

    @property
    def protected(self) -> str:
        return f"{self.root}/protected_table"

    @property
    def funnel(self) -> str:
        return f"{self.root}/row_funnel"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def row_funnel(harmonized: DataFrame, model: DataFrame) -> DataFrame:
    """Rows per year through loading, the decision filter and the completeness filter."""
    loaded = harmonized.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("action_taken").isin(1, 3)).alias("rows_after_action_filter"),
    )
    final = model.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows_after_dropna"),
        F.count_if(F.col(spec.TARGET) == 1).alias("n_approved"),
        F.count_if(F.col(spec.TARGET) == 0).alias("n_denied"),
    )
    j = loaded.join(final, on="year", how="left").fillna(0, subset=["rows_after_dropna", "n_approved", "n_denied"])
    return j.select(
        F.col("year").cast("int"),
        F.col("rows_loaded").cast("bigint"),
        F.col("rows_after_action_filter").cast("bigint"),
        F.col("rows_after_dropna").cast("bigint"),
        (F.col("rows_loaded") - F.col("rows_after_action_filter")).cast("bigint").alias("rows_dropped_action_filter"),
        (F.col("rows_after_action_filter") - F.col("rows_after_dropna")).cast("bigint").alias("rows_dropped_na"),
        F.col("n_approved").cast("bigint"),
        F.col("n_denied").cast("bigint"),
    )


class BuildError(RuntimeError):
    """Some years could not be built; the others are written."""


def build_years(spark: SparkSession, legacy_raw: DataFrame, modern_raw: DataFrame, codebook: DataFrame, paths: BuildPaths, years: list[int]) -> dict[int, int]:
    """Write the tables of ``years`` as one plan; returns the model rows per year."""
    chosen = F.col("year").isin(years)
    write_partitioned(P.latest_harmonized(legacy_raw.where(chosen), modern_raw.where(chosen), codebook), paths.harmonized)
    harmonized = spark.read.parquet(paths.harmonized).where(chosen)
    model, protected = P.separate_protected(P.clean(harmonized))
    P.leakage_guard(model)
    write_partitioned(model, paths.model)
    write_partitioned(protected, paths.protected)
    # The schema is given because years without a complete row leave no file to take it from.
    written = spark.read.schema(model.schema).parquet(paths.model).where(chosen)
    write_partitioned(row_funnel(harmonized, written), paths.funnel)
    return {r["year"]: r["rows_after_dropna"] for r in spark.read.parquet(paths.funnel).where(chosen).collect()}


def build_model_tables(
    spark: SparkSession,
    legacy_raw: DataFrame,
    modern_raw: DataFrame,
    codebook: DataFrame,
    out_root: str,
    years: Iterable[int] | None = None,
    force: bool = False,
) -> BuildPaths:
    """Build the model, protected and funnel tables for the years still to do.

    All years run as one plan. If it fails, each runs alone, so that a broken
    year stops no other; ``BuildError`` then names the broken ones. The ledger
    has a row for every year tried, failures with their error, and the next
    call builds only what is left.
    """
    paths = BuildPaths(out_root)
    if years is None:
        found = legacy_raw.select("year").union(modern_raw.select("year")).distinct().collect()
        years = [r["year"] for r in found if r["year"] is not None]
    years = sorted(set(int(y) for y in years))
    runs = ledger.read_runs(spark, paths.ledger)
    plan = ledger.pending_stage_years(spark, runs, years=years, stages=["build"], force=force)
    todo = sorted(int(r["year"]) for r in plan.where("todo").select("year").collect())
    batches, failed = [todo] if todo else [], {}
    while batches:
        batch, started = batches.pop(0), ledger.now()
        try:
            counts = build_years(spark, legacy_raw, modern_raw, codebook, paths, batch)
        except Exception as error:
            if len(batch) > 1:
                batches = [[year] for year in batch]
                continue
            failed[batch[0]] = error
            rows = [ledger.run_row("build", batch[0], "failed", started, ledger.now(), params={"force": force, "error": str(error)[:ERROR_CHARS]})]
        else:
            rows = [
                ledger.run_row("build", y, "ok", started, ledger.now(), counts.get(y, 0), params={"force": force}, metrics={"rows_out": counts.get(y, 0)})
                for y in batch
            ]
        ledger.record_runs(spark, paths.ledger, rows)
    if failed:
        raise BuildError(f"years not built: {sorted(failed)}") from next(iter(failed.values()))
    return paths


def read_model_table(spark: SparkSession, paths: BuildPaths) -> DataFrame:
    return spark.read.parquet(paths.model).select(*P.MODEL_COLUMNS)


def read_protected_table(spark: SparkSession, paths: BuildPaths) -> DataFrame:
    return spark.read.parquet(paths.protected).select(*spec.KEY, *spec.PROTECTED_COLUMNS)
