"""Benchmark decontamination: find and remove test passages in training text.

Benchmark items are cut into windows of ten normalised words, whose hashes make
a set small enough to stand in every task's memory. Training documents slide
the same window over their words and look each one up, without a shuffle;
a hit counts once the words themselves agree. Only hits are ever grouped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import WORD_BREAKS, ascii_lower

#: Characters between words before lower-casing, for a character class.
RAW_BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Words in a window.
WINDOW = 10
#: Most benchmark windows that are sent to every task (some 200 bytes each).
MOST_SENT = 1_000_000


def words_column(text: Column) -> Column:
    """Lower-cased words of a text; none for a null or empty text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BREAKS))
    return F.when(F.char_length(inner) > 0, F.split(ascii_lower(inner), WORD_BREAKS, -1)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BREAKS))
    return F.when(F.char_length(inner) > 0, F.size(F.split(inner, f"[{RAW_BREAKS}]+", -1))).otherwise(0).cast("long")


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Each distinct window with its length, and the items that hold it.

    An item shorter than a window is one window of its own length.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_column(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - width + 1))
    windows = items.select("item", "words", width.alias("width"), starts.alias("at")).select("item", "width", F.slice("words", F.col("at"), F.col("width")).alias("window"))
    return windows.groupBy("width", "window").agg(F.collect_set("item").alias("items"))


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """Every place where a benchmark window occurs: ``doc_id``, word position, width and items.

    Two details keep the scan cheap. Texts too short for a window give one row
    without a position, since filtering them would split every text twice. And
    words are compared by two inequalities: an equality would become part of the
    join key, to be built for every window and not for hits alone.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, size)
    facts = windows.groupBy("width").count().collect()
    words = docs.select(F.col(id_col).alias("doc_id"), words_column(F.col(text_col)).alias("words")).where(F.col("doc_id").isNotNull())
    small = sum(r["count"] for r in facts) <= MOST_SENT
    parts = []
    for width in sorted(r["width"] for r in facts):
        own = windows.where(F.col("width") == width).select(F.xxhash64(*[F.get("window", F.lit(i)) for i in range(width)]).alias("key"), "window", "items")
        starts = F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width))
        places = words.select("doc_id", "words", F.explode_outer(starts).alias("at"))
        keyed = places.withColumn("key", F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(width)]))
        keyed = keyed.where(F.col("at").isNotNull())
        if not small:
            keyed = keyed.withColumn("words", F.slice("words", F.col("at") + 1, width)).withColumn("start", F.lit(1))
        else:
            keyed, own = keyed.withColumn("start", F.col("at") + 1), F.broadcast(own)
        found = F.slice("words", F.col("start"), width)
        hits = keyed.join(own, "key").where((found <= F.col("window")) & (found >= F.col("window")))
        parts.append(hits.select("doc_id", "at", F.lit(width).alias("width"), "items"))
    if not parts:
        return docs.sparkSession.createDataFrame([], "doc_id long, at int, width int, items array<string>")
    return reduce(DataFrame.unionByName, parts)


def hit_words(hits: DataFrame) -> DataFrame:
    """Per document with hits: the sorted positions of hit words, the sorted items, and the widest hit.

    The first two are bounded by the document's own length and the benchmark's size.
    """
    own = hits.groupBy("doc_id").agg(F.collect_set(F.struct("at", "width")).alias("places"), F.collect_set("items").alias("items"), F.max("width").alias("widest"))
    words = F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["width"] - 1)))
    return own.select("doc_id", F.array_sort(F.array_distinct(words)).alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("found"), "widest")


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Hit words and items of every document.

    One row per input row. A null or empty text has no words and no hits; a
    row without an id is never hit. Null benchmark texts are skipped.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    found = hit_words(find_hits(docs, benchmark, **options))
    sizes = docs.select(F.col(id_col).alias("doc_id"), word_count(F.col(text_col)).alias("n_words"))
    items = F.coalesce("found", F.array().cast("array<string>"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("hit").isNull(), F.lit(0)).otherwise(F.size("hit")).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, spans: bool = False, least: int = 1, **options) -> DataFrame:
    """``docs`` without contaminated documents, or with only their hit words cut out.

    A document is dropped for a hit of at least ``least`` words. Shorter hits,
    of items that may be common words, are cut out of it; with ``spans`` all are.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    found = hit_words(find_hits(docs, benchmark, **options))
    same = F.col(f"d.`{id_col}`") == F.col("h.doc_id")
    if not spans and least <= 1:
        return docs.alias("d").join(found.select("doc_id").alias("h"), same, "left_anti")
    text = F.col(f"d.`{text_col}`")
    pieces = F.regexp_extract_all(text, F.lit(f"[{RAW_BREAKS}]*[^{RAW_BREAKS}]+"), F.lit(0))
    stay = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col("h.hit"))
    cut = F.concat(F.array_join(F.transform(stay, lambda i: F.get(pieces, i)), ""), F.regexp_extract(text, f"[{RAW_BREAKS}]*$", 0))
    joined = docs.alias("d").join(found.alias("h"), same, "left")
    if not spans:
        joined = joined.where(F.coalesce("h.widest", F.lit(0)) < least)
    return joined.select([F.when(F.col("h.hit").isNull(), text).otherwise(cut).alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])
