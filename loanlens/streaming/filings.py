"""Latest filing per application, kept current as new register batches land.

Registers are restated: an application may be filed again later with a
changed decision or amount, and files repeat rows. The state kept here is the
set of distinct records per (source, app_id), each with a SHA-256 digest of
its values. Merging a batch is a union followed by de-duplication on
(source, app_id, digest), so merging batch by batch gives exactly the state of
one run over the union of inputs. The latest-filing view is an aggregate over
that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SEP = "\u001f"
#: Stands for null in a record's digest, so that null and empty text differ.
_NULL = "\u0000"

AMOUNT_COLUMN = {"legacy": "loan_amount_000s", "modern": "loan_amount"}

STATE_COLUMNS = ("source", "app_id", "digest", "year", "filed_at", "action_taken", "amount_text")


def row_digest(df: DataFrame, null: str = "") -> F.Column:
    """SHA-256 of all values as text, joined by a unit separator, nulls as ``null``."""
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(null)) for c in df.columns]
    return F.sha2(F.concat_ws(_SEP, *parts), 256)


def filing_records(raw: DataFrame, source: str) -> DataFrame:
    """Distinct records of one register, reduced to what the latest view needs."""
    amount = AMOUNT_COLUMN[source]
    return raw.select(
        F.lit(source).alias("source"),
        F.col("app_id").cast("bigint").alias("app_id"),
        row_digest(raw, _NULL).alias("digest"),
        F.col("year").cast("int").alias("year"),
        F.col("filed_at"),
        F.col("action_taken").cast("string").alias("action_taken"),
        F.col(amount).cast("string").alias("amount_text"),
    ).dropDuplicates(["source", "app_id", "digest"])


def merge_records(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of records into the state by (source, app_id, digest)."""
    if existing is None:
        return batch.dropDuplicates(["source", "app_id", "digest"])
    return existing.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS)).dropDuplicates(
        ["source", "app_id", "digest"]
    )


def latest_filings(records: DataFrame) -> DataFrame:
    """One row per (source, app_id): the latest record and how many there were.

    The kept record has the greatest ``filed_at``; ties go to the greater
    action text, then the greater amount text, then the greater digest.
    """
    order = F.struct("filed_at", "action_taken", "amount_text", "digest")
    kept = F.max_by(F.struct("year", "filed_at", "action_taken"), order)
    agg = records.groupBy("source", "app_id").agg(kept.alias("_k"), F.count(F.lit(1)).alias("n_records"))
    return agg.select(
        "source",
        "app_id",
        F.col("_k.year").alias("year"),
        F.col("_k.filed_at").alias("filed_at"),
        F.col("_k.action_taken").alias("action_taken"),
        F.col("n_records").cast("bigint"),
        (F.col("n_records") > 1).alias("restated"),
    )


def committed_batches(spark: SparkSession, state_root: str) -> list[str]:
    """Folders of the batches under ``state_root`` that finished writing."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{state_root}/stream=*/batch=*/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found)


def read_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Distinct records of all committed batches, or None before the first."""
    batches = committed_batches(spark, state_root)
    return merge_records(None, spark.read.parquet(*batches)) if batches else None


def merge_batch_into(spark: SparkSession, state_root: str, batch: DataFrame, batch_id: int, stream: str) -> DataFrame:
    """Add the records of ``batch`` to the state and return the state.

    A batch writes only its own records, into a folder named by its stream and
    id, so streams share a state without touching each other's batches and the
    cost of a merge follows the batch. A batch that failed part way has no
    ``_SUCCESS`` marker and is written again; one that is committed stays.
    """
    folder = f"stream={stream}/batch={batch_id}"
    if not any(path.endswith(f"/{folder}") for path in committed_batches(spark, state_root)):
        batch.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{state_root}/{folder}")
    return read_state(spark, state_root)


def stream_register(
    spark: SparkSession,
    landing_path: str,
    schema,
    source: str,
    state_root: str,
    checkpoint_path: str,
):
    """Structured Streaming: merge each newly landed register file into the state.

    Files dropped into ``landing_path`` (Parquet with ``schema``) are read as
    a stream; each micro-batch is reduced to records and committed with
    ``merge_batch_into``. The stream's checkpoint makes the merge resume after
    a failure without reprocessing finished files. It also holds the stream's
    id, so one that starts afresh adds to the state under a new name. Returns
    the started query.
    """
    stream = spark.readStream.schema(schema).parquet(landing_path)

    def _merge(batch_df: DataFrame, batch_id: int) -> None:
        name = spark.read.json(f"{checkpoint_path}/metadata").first()["id"]
        merge_batch_into(spark, state_root, filing_records(batch_df, source), batch_id, name)

    return (
        stream.writeStream.foreachBatch(_merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def fingerprint(raw: DataFrame, source: str) -> DataFrame:
    """Order-independent fingerprint per year: row count and a hash sum.

    digest = sum over rows of the first 15 hex digits of the row's SHA-256
    read as an integer, as decimal text. A sum does not depend on row order
    or partitioning, and any changed value changes it almost surely.
    """
    h = F.conv(F.substring(row_digest(raw), 1, 15), 16, 10).cast("decimal(20,0)")
    agg = raw.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(h).alias("_sum")
    )
    return agg.select(
        F.lit(source).alias("source"),
        "year",
        F.col("n_rows").cast("bigint"),
        F.col("_sum").cast("decimal(38,0)").cast("string").alias("digest"),
    )
