"""Token totals that follow a changing corpus.

Totals by source, language and tokenizer version are kept as sums of signed
rows. A batch of changes adds a row for every inserted document, takes back the
rows of deleted ones, and does both for revised texts, so a batch costs as much
as it changes and not as much as the corpus holds. Batches have names: one that
was committed before is left alone, so a job may be run again after any failure.
"""

from __future__ import annotations

import base64

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.text import map_texts

#: How the rank files' tokenizers split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "version")
LEDGER = "doc_id long, source string, lang string, version string, sign int, tokens long"
TOTALS = "source string, lang string, version string, documents long, tokens long"
#: Pieces of text whose token count a task remembers.
REMEMBERED = 500_000


def rank_encoder(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, versions: dict[str, str]) -> DataFrame:
    """``doc_id`` and the token count of its whole text under each version.

    ``versions`` maps names to rank files, which are sent to all executors.
    """
    for path in versions.values():
        docs.sparkSession.sparkContext.addFile(path)
    names = {version: path.rpartition("/")[2] for version, path in versions.items()}
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("counts", T.MapType(T.StringType(), T.LongType()))])

    def start():
        encoders = {version: rank_encoder(SparkFiles.get(name)) for version, name in names.items()}

        def work(ids: list, texts: list[str]) -> dict[str, list]:
            return {"doc_id": ids, "counts": [{v: len(e.encode_ordinary(text)) for v, e in encoders.items()} for text in texts]}

        return work

    return map_texts(docs, schema, start)


class TokenRollup:
    """Totals in one folder. Only one writer at a time may commit to it."""

    def __init__(self, spark: SparkSession, folder: str, versions: dict[str, str]):
        self.spark, self.folder, self.versions = spark, folder.rstrip("/"), versions

    def committed(self) -> list[str]:
        """Names of the batches whose totals were written in full."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/totals")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")) or []
        return sorted(f.getPath().getParent().getName() for f in found)

    def _read(self, part: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/{part}/{name}" for name in self.committed()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Apply one batch of changes: ``doc_id``, ``source``, ``lang``, ``text`` and ``deleted``.

        A row that isn't deleted inserts its document or revises it; within a
        batch, one row per document counts (a deletion if there is one). A null
        text has no tokens. Rows without an id are left out. Deleting an unknown
        document changes nothing.
        """
        if batch in self.committed():
            return
        own = changes.select("doc_id", "source", "lang", "text", F.coalesce("deleted", F.lit(False)).alias("deleted")).where(F.col("doc_id").isNotNull())
        rest = ("source", "lang", "deleted")
        counted = count_tokens(own.where(~F.col("deleted")), self.versions)
        touched = own.groupBy("doc_id").agg(F.max(F.struct("deleted", "source", "lang")).alias("row")).select("doc_id", *[F.col(f"row.{c}").alias(c) for c in rest])
        before = self._read("ledger", LEDGER).join(touched.select("doc_id"), "doc_id", "left_semi")
        back = before.groupBy("doc_id", *KEYS, "tokens").agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0").withColumn("sign", -F.col("sign"))
        counts = counted.select("doc_id", F.explode("counts").alias("version", "tokens")).groupBy("doc_id", "version").agg(F.max("tokens").alias("tokens"))
        new = touched.where(~F.col("deleted")).join(counts, "doc_id").withColumn("sign", F.lit(1))
        columns = [f.split()[0] for f in LEDGER.split(", ")]
        back.select(columns).unionByName(new.select(columns)).write.mode("overwrite").parquet(f"{self.folder}/ledger/{batch}")
        delta = self.spark.read.schema(LEDGER).parquet(f"{self.folder}/ledger/{batch}")
        totals = delta.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        totals.write.mode("overwrite").parquet(f"{self.folder}/totals/{batch}")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version."""
        sums = self._read("totals", TOTALS).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0")
