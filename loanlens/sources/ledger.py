"""The run ledger: one row per run of a yearly stage.

Each stage appends a row when a year finishes or fails, with its parameters
and metrics as lists of (name, value). A restart reads the ledger to decide
which (stage, year) pairs still need work; reports read the latest
successful run of each pair.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField(
            "params",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField(
            "metrics",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])),
        ),
    ]
)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, or an empty ledger if none was written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as exc:  # a missing folder is an empty ledger
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def _latest(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    order = F.struct(F.col("started_at"), F.col("run_id"))
    return runs.groupBy(*by).agg(F.max_by(F.struct(*runs.columns), order).alias("_run")).select(
        *by, *[F.col(f"_run.{c}").alias(c) for c in runs.columns if c not in by]
    )


def latest_entries(runs: DataFrame) -> DataFrame:
    """The most recent entry of each (stage, year), whatever its status."""
    return _latest(runs, ["stage", "year"])


def latest_runs(runs: DataFrame) -> DataFrame:
    """Latest ``ok`` run per (stage, year), one row per metric entry.

    A run without metrics gives one row with null metric and value; repeated
    metric names give repeated rows.
    """
    ok = runs.where(F.col("status") == "ok")
    latest = latest_entries(ok)
    exploded = latest.select(
        "stage", "year", "run_id", "started_at", "rows_out", F.explode_outer("metrics").alias("_m")
    )
    return exploded.select(
        "stage",
        "year",
        "run_id",
        "started_at",
        "rows_out",
        F.col("_m.name").alias("metric"),
        F.col("_m.value").cast("double").alias("value"),
    )


def pending_stage_years(
    spark: SparkSession,
    runs: DataFrame,
    years: Iterable[int] = spec.DEFAULT_YEARS,
    stages: Iterable[str] = spec.STAGES,
    force: bool = False,
) -> DataFrame:
    """Which requested (stage, year) pairs still need a run.

    ``last_status`` is the status of the pair's most recent run (greatest
    started_at, then run_id). A pair is to do when forced or when none of its
    runs succeeded, so a failed year never blocks later years.
    """
    wanted = spark.createDataFrame(
        [(s, int(y)) for s in stages for y in years],
        T.StructType([T.StructField("stage", T.StringType()), T.StructField("year", T.IntegerType())]),
    )
    order = F.struct(F.col("started_at"), F.col("run_id"))
    summary = runs.groupBy("stage", "year").agg(
        F.max_by(F.col("status"), order).alias("last_status"),
        F.max(F.when(F.col("status") == "ok", F.lit(1)).otherwise(F.lit(0))).alias("_any_ok"),
    )
    joined = wanted.join(summary, on=["stage", "year"], how="left")
    todo = F.lit(True) if force else (F.coalesce(F.col("_any_ok"), F.lit(0)) == 0)
    return joined.select("stage", "year", "last_status", todo.alias("todo"))


def run_row(
    stage: str,
    year: int,
    status: str,
    started_at: dt.datetime,
    finished_at: dt.datetime | None = None,
    rows_out: int | None = None,
    params: Mapping[str, object] | None = None,
    metrics: Mapping[str, float] | Sequence[tuple[str, float]] | None = None,
    run_id: int | None = None,
) -> tuple:
    """One ledger row as a tuple in ``LEDGER_SCHEMA`` order."""
    if run_id is None:
        run_id = secrets.randbits(63)
    p = [(str(k), None if v is None else str(v)) for k, v in (params or {}).items()]
    items = metrics.items() if isinstance(metrics, Mapping) else (metrics or [])
    m = [(str(k), None if v is None else float(v)) for k, v in items]
    return (int(run_id), stage, int(year), status, started_at, finished_at, rows_out, p, m)


def record_runs(spark: SparkSession, path: str, rows: Sequence[tuple]) -> None:
    """Append ledger rows (from ``run_row``) to the ledger at ``path``."""
    if not rows:
        return
    spark.createDataFrame(list(rows), LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
