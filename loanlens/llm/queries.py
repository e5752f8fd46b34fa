"""Named queries over the corpus tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontaminate, fill_in_middle, license_notices, line_dedup, minhash, parity_join, permutation_index, secret_parts, sentence_pieces, token_alignment, token_rollup, toxicity
from loanlens.llm.text import work_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def license_notice_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and near-exact notices in every document."""
    return license_notices.find_licenses(table(spark, data_dir, "documents"))


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with credential parts linked by nearness."""
    return secret_parts.find_secrets(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a grammar learned outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    grammar = toxicity.fit(docs, table(spark, data_dir, "labels"))
    scores = toxicity.score_toxicity(docs, grammar)
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "n_clauses")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document loses because an earlier document holds them."""
    return line_dedup.line_report(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return parity_join.near_duplicates(table(spark, data_dir, "documents"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest other vectors of every fiftieth embedding."""
    return permutation_index.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def change_batches(docs: DataFrame) -> list[tuple[str, DataFrame]]:
    """Named batches of changes that end at ``docs``.

    A tenth of the documents arrives as drafts that are revised later, a tenth
    is deleted and comes back, and a tenth arrives late. The batch with the
    revisions and deletions comes twice, as after a failed job.
    """
    tenth = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    draft = F.when(tenth == 1, F.expr("left(text, char_length(text) div 2)")).otherwise(F.col("text"))
    first = docs.where(tenth > 0).withColumn("text", draft).withColumn("deleted", F.lit(False))
    changes = docs.where(tenth < 3).withColumn("deleted", tenth == 2)
    back = docs.where(tenth == 2).withColumn("deleted", F.lit(False))
    return [("first", first), ("changes", changes), ("changes", changes), ("back", back)]


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new rollup that follows batches of changes."""
    folder = os.environ["TOKENIZER_DIR"]
    versions = {name: f"{folder}/{name}.tiktoken" for name in ("byte_bpe_50k", "byte_bpe_multi_50k")}
    rollup = token_rollup.TokenRollup(spark, work_folder(spark, "token-rollup"), versions)
    for name, changes in change_batches(table(spark, data_dir, "documents")):
        rollup.commit(name, changes)
    return rollup.totals()


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece token ids of every document, checked by decoding them."""
    return sentence_pieces.encode_texts(table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each to keep."""
    return minhash.deduplicate(table(spark, data_dir, "documents"), size=2, percent=80)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the output and of the text restored from it."""
    return fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"), with_text=False)


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's byte-level tokens line up with its SentencePiece tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")[0]
