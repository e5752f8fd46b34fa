"""Exact line deduplication across documents, as keep bitmaps.

Lines repeated from document to document (menus, footers, disclaimers) stay in
one document only. Line hashes are range-partitioned and sorted by hash,
document and position, so the first holder of a line is read off the start of
its run in one pass. What comes back is a small bitmap per document, not text;
the text is touched again only to apply it.

Lines shared by very many documents would all land in one task. They are few
(at most the number of lines over ``frequent``), so their first holder is
found by a pre-aggregated minimum and sent to every task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.text import BLANKS, ascii_lower, stored, work_folder

#: Shorter line keys, in code points, are never dropped.
LEAST_LENGTH = 10
#: Occurrences from which a line counts as frequent.
FREQUENT = 100_000
#: Most frequent lines that are sent to every task.
MOST_SENT = 1_000_000


def lines_of(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, id_col: str, text_col: str, least_length: int) -> DataFrame:
    """A row per line that may be dropped: 128-bit hash, document and position."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
    keys = lines.where(F.col("doc_id").isNotNull()).select("doc_id", "pos", ascii_lower(F.btrim("line", F.lit(BLANKS))).alias("key"))
    return keys.where(F.char_length("key") >= least_length).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos"
    )


def dropped_lines(keys: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Document and position of every line whose key an earlier document holds."""
    counts = keys.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
    common = counts.where(F.col("n") >= frequent).select("h1", "h2", "first_doc")
    if common.count() <= MOST_SENT:
        common = F.broadcast(common)
    known = keys.join(common, ["h1", "h2"], "left")
    by_key = Window.partitionBy("h1", "h2").orderBy("doc_id", "pos")
    ranged = known.where(F.col("first_doc").isNull()).drop("first_doc").repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2", "doc_id", "pos")
    streamed = ranged.withColumn("first_doc", F.first("doc_id").over(by_key))
    both = known.where(F.col("first_doc").isNotNull()).select("doc_id", "pos", "first_doc").unionByName(streamed.select("doc_id", "pos", "first_doc"))
    return both.where(F.col("doc_id") > F.col("first_doc")).select("doc_id", "pos")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = LEAST_LENGTH, frequent: int = FREQUENT) -> DataFrame:
    """Compressed keep bitmap of every document that loses lines.

    ``keep`` maps a word number to 64 bits, one per line, set where the line
    stays; words of kept lines only are left out. Documents that lose nothing
    have no row. Lines lose out to those with an equal key (surrounding white
    space and ASCII case apart) in the document of the smallest id; repeats
    within that document stay. Rows without an id neither lose nor cost lines,
    and repeated rows count as one document.
    """
    keys = stored(line_keys(docs, id_col, text_col, least_length), work_folder(docs.sparkSession, "line-dedup"))
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = dropped_lines(keys, frequent).repartition("doc_id").groupBy("doc_id", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """``lines`` whose bit in ``keep`` is set; all of them where ``keep`` is null."""
    last = F.array_max(F.map_keys(keep))
    words = F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(F.try_element_at(keep, w), F.lit(-1).cast("long")))
    flagged = F.zip_with(lines, F.flatten(F.transform(words, word_bits)), lambda line, bit: F.when(F.coalesce(bit, F.lit(True)), line))
    return F.when(keep.isNull(), lines).otherwise(F.filter(flagged, lambda line: line.isNotNull()))


def word_bits(word: Column) -> Column:
    """The 64 bits of a word as booleans, lowest first."""
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(word, i) == 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated lines taken out of the text column; null texts stay null."""
    bitmaps = keep_bitmaps(docs, id_col, text_col, **options)
    text, keep = F.col(f"d.`{text_col}`"), F.col("b.keep")
    cleaned = F.when(keep.isNull(), text).otherwise(F.array_join(kept_lines(lines_of(text), keep), "\n"))
    joined = docs.alias("d").join(bitmaps.alias("b"), F.col(f"d.`{id_col}`") == F.col("b.doc_id"), "left")
    return joined.select([cleaned.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Lines before, lines dropped and digest of the text that stays, per input row."""
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = own.join(keep_bitmaps(own, **options), "doc_id", "left").select("doc_id", "keep", lines_of(F.col("text")).alias("lines"))
    found = found.select("doc_id", "lines", kept_lines(F.col("lines"), F.col("keep")).alias("kept"))
    return found.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
