"""Shared helpers of the text operators: words, bounded Arrow batches, staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.session import checkpoint_root, ship_package

#: Characters between words: ASCII other than digits and letters.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII white space.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: UTF-8 bytes to lower-cased word bytes, with a blank for every other ASCII character.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

#: Setting by which Spark removes a query's shuffle files when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Characters of text that one Python step works on at a time.
STEP_CHARS = 4_000_000


def words_of(text: str) -> list[bytes]:
    """Lower-cased words as UTF-8; bytes of non-ASCII characters belong to words."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def map_texts(
    docs: DataFrame,
    schema: StructType,
    start: Callable[[], Callable[[list, list[str]], dict[str, list]]],
    id_col: str = "doc_id",
    text_col: str = "text",
    step_chars: int | None = None,
) -> DataFrame:
    """Run a Python function over ids and whole texts, a bounded slice at a time.

    ``start`` runs once per task and returns the function, which takes the ids
    and texts of a slice (null texts as empty ones) and returns its output
    columns. A slice ends once it holds ``step_chars`` characters, so memory
    follows the longest text and not the Arrow batch. Only the two named
    columns are read; others, whatever their names, play no part. The text
    column may also hold arrays, such as token ids, which come as lists.
    """
    ship_package(docs.sparkSession)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for ids, texts in slices(batch, step_chars):
                out = work(ids, texts)
                yield pa.RecordBatch.from_arrays([as_array(out[f.name], f.type) for f in arrow], schema=arrow)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def as_array(values: object, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def slices(batch: pa.RecordBatch, step_chars: int | None = None) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch in runs of about ``step_chars`` characters, ``STEP_CHARS`` by default."""
    step_chars = step_chars or STEP_CHARS
    ids: list = []
    texts: list[str] = []
    size = 0
    for key, text in zip(batch.column(0), batch.column(1)):
        text = text.as_py() or ""
        ids.append(key.as_py())
        texts.append(text)
        size += len(text)
        if size >= step_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run's tables, in the session's shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query that ends in here, instead of keeping them for a later reuse."""
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stored(df: DataFrame, path: str, group_bytes: int = 128 << 20) -> DataFrame:
    """``df`` written to ``path`` and read back, which cuts its lineage.

    The shuffle files behind it are then of no more use. They are removed at once, so
    a job of many steps needs disk for its largest step and not for all of them.
    A task keeps up to ``group_bytes`` in memory before it writes them.
    """
    with shuffles_dropped(df.sparkSession):
        df.write.mode("overwrite").option("parquet.block.size", group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
