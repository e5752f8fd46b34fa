"""Table sinks and scans: yearly Parquet tables and report files.

Tables are partitioned by ``year`` so a read of chosen years prunes whole
folders, and writes use dynamic partition overwrite so rebuilding one year
leaves the others in place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Partition folders that a task writes to at once; it sorts the rows of any beyond these.
OPEN_FOLDERS = 64
_OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_folders(spark: SparkSession, n: int = OPEN_FOLDERS) -> Iterator[None]:
    """Let tasks keep the files of ``n`` partition folders open while they write.

    By default a task first sorts its rows by folder. A task of some million
    rows spills them to disk for that, though a table has only a few years.
    """
    before = spark.conf.get(_OPEN_FOLDERS)
    spark.conf.set(_OPEN_FOLDERS, str(n))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FOLDERS, before)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("year",)) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    with open_folders(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(path)
        )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a whole result table, replacing what was there.

    Unlike ``write_partitioned`` this replaces every partition, and the
    committed folder carries a ``_SUCCESS`` marker that readers can test.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with open_folders(df.sparkSession):
        w.parquet(path)


def read_processed(
    spark: SparkSession, path: str, years: Sequence[int] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the model table back for chosen years and columns.

    The year filter prunes partitions and the projection prunes Parquet
    columns. Unknown years give no rows; unknown columns raise.
    """
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    cols = ["year", "app_id"]
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError("unknown columns: " + ", ".join(missing))
        cols += [c for c in columns if c not in cols]
    return df.select(*cols)


REPORT_FORMATS = ("csv", "json", "parquet")


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an audit or score table as CSV (with header), JSON lines or Parquet."""
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"unknown report format {fmt!r}")
    w = df.write.mode("overwrite")
    if fmt == "csv":
        # An explicit null marker keeps null apart from empty text, and full
        # precision keeps doubles exact through text.
        w.option("header", True).option("nullValue", "\\N").option("emptyValue", '""').csv(path)
    elif fmt == "json":
        w.option("ignoreNullFields", False).json(path)
    else:
        w.parquet(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a report written by ``write_report`` with a declared schema."""
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"unknown report format {fmt!r}")
    r = spark.read.schema(schema)
    if fmt == "csv":
        return r.option("header", True).option("nullValue", "\\N").option("mode", "FAILFAST").csv(path)
    if fmt == "json":
        return r.option("mode", "FAILFAST").json(path)
    return r.parquet(path)
