"""Near-duplicate documents by an exact Jaccard join over parity sketches.

A document is a set of word n-grams. Each n-gram flips one bit of a long bit
sketch, so two sketches differ in at most as many bits as the sets differ in
n-grams. Documents similar enough to link have sets that differ in at most D
n-grams, D following from their size. A sketch cut into D + 1 blocks therefore
has at least one block equal to that of any partner (the pigeonhole principle),
and a join on blocks finds every link. Candidates are then verified on the
sets themselves.

Groups of copies can be huge, so pairs are never listed within a group.
Documents with equal sets are one node from the start. Members of a bucket of
equal blocks stream past in order, each tied to the first, which gives families of
look-alikes that hold every possible link. Popular passages tie many documents
that are not alike, so within families only documents that share one of their
rarest n-grams are compared, as linked sets always do. They meet in the group of
the first document that holds the n-gram. Groups overlap instead of growing into
one, and large ones are settled in parts of bounded size, which return just the
links that join them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.components import connected_components
from loanlens.llm.text import map_texts, stored, work_folder

#: Ratio of the largest to the smallest set size in a band.
BAND = 1.25
#: N-grams of a family of look-alikes that one side of a comparison holds.
CHUNK = 1_000_000
#: Most document ids that are sent to every task.
MOST_SENT = 1_000_000
#: Most popular n-grams that are told from rare ones; the others count as rare.
MOST_POPULAR = 500_000
#: Word hashes that a task remembers.
REMEMBERED = 1_000_000

UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

SKETCHES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("k1", T.LongType()),
        T.StructField("k2", T.LongType()),
        T.StructField("blocks", T.ArrayType(T.LongType())),
    ]
)
SETS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text.

    Words end at white space. A text of fewer than ``size`` words is one
    n-gram, and one without words is the empty set.
    """
    words = text.encode("utf-8", "replace").translate(UPPER_TO_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(h))
    found = np.full(len(h) - width + 1, len(h) if len(h) < size else 0, np.uint64)
    for i in range(width):
        found = mixed(found + h[i : len(h) - width + 1 + i] + np.uint64(i + 1))
    return np.unique(found)


def band_tops(largest: int) -> list[int]:
    """Largest set size of each band, until ``largest`` is covered."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND)))
    return tops


def sketch_blocks(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch blocks under which a set is posted.

    A set goes to its own band, and to those above whose smallest sets could
    still link with it. In a band of sets up to ``top``, linked sets differ in
    at most ``2 * top * (100 - percent) / (100 + percent)`` n-grams. A block's
    key is the exclusive or of the hashed positions of its bits, in which bits
    flipped twice cancel out.

    Blocks of few n-grams are often equal by chance, the empty ones above all.
    There are therefore some blocks to spare, and a set leaves out as many of
    its lightest. Linked sets have more equal blocks than either leaves out, and
    equal blocks weigh the same, so one that both have posted remains.
    """
    n = len(found)
    tops = band_tops(100 * n // percent + 1)
    keys = []
    flips = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mixed(found))])
    for band, top in enumerate(tops):
        if top < n or band and 100 * n < percent * (tops[band - 1] + 1) and top > n and tops[band - 1] >= n:
            continue
        most = 2 * top * (100 - percent) // (100 + percent)
        if not most:
            continue
        spare = most // 3 + 1
        blocks = most + 1 + spare
        edges = np.arange(1, blocks, dtype=np.uint64) * np.uint64(2**64 // blocks)
        cuts = np.concatenate([[0], np.searchsorted(found, edges), [n]])
        parity = flips[cuts[1:]] ^ flips[cuts[:-1]]
        named = mixed(parity + mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32) + np.uint64(1)))
        sizes = np.diff(cuts)
        keys.append(named[sizes >= np.partition(sizes, spare)[spare]])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, 128-bit digest of the set and sketch blocks of every document."""

    def start():
        hashes = WordHashes()

        def work(ids: list, texts: list[str]) -> dict[str, object]:
            sets = [shingle_set(text, size, hashes) for text in texts]
            digests = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets])
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets], "k1": digests[:, 0], "k2": digests[:, 1], "blocks": list_array([sketch_blocks(s, percent) if len(s) else s for s in sets])}

        return work

    return map_texts(docs, SKETCHES, start)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def start():
        hashes = WordHashes()
        return lambda ids, texts: {"doc_id": ids, "shingles": list_array([shingle_set(text, size, hashes) for text in texts])}

    return map_texts(docs, SETS, start)


def group_links(node: np.ndarray, chunk: np.ndarray, flat: np.ndarray, ends: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up everything linked within a group of look-alikes.

    A member is compared with all others at once. Once most are in one
    component, only those outside it still have to be compared, so a large
    group of copies is settled after a few steps. Of two chunks, only links
    from one to the other are sought.
    """
    sizes = np.diff(ends)
    order = np.argsort(flat, kind="stable")
    values, owners = flat[order], np.repeat(np.arange(len(node)), sizes)[order]
    label, done, found = np.arange(len(node)), np.zeros(len(node), bool), []
    split = chunk.min() < chunk.max()
    while True:
        todo = ~done & (label != np.bincount(label).argmax())
        if not todo.any():
            return found
        x = int(todo.argmax())
        done[x] = True
        own = flat[ends[x] : ends[x + 1]]
        lo, hi = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        held = np.repeat(lo - np.concatenate([[0], np.cumsum(hi - lo)[:-1]]), hi - lo) + np.arange((hi - lo).sum())
        both = np.bincount(owners[held], minlength=len(node))
        linked = (100 * both >= percent * (sizes[x] + sizes - both)) & (label != label[x])
        if split:
            linked &= chunk != chunk[x]
        others, first = np.unique(label[linked], return_index=True)
        found += [(int(node[x]), int(node[y])) for y in np.flatnonzero(linked)[first]]
        label[np.isin(label, others)] = label[x]


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, marked for sending to every task if there are at most ``MOST_SENT``."""
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def tied(posts: DataFrame) -> DataFrame:
    """Ties (a, b) from the first document ``b`` of every ``block`` to the others."""
    first = F.first("b").over(Window.partitionBy("block").orderBy("b"))
    return posts.withColumn("a", first).where("a < b").select("a", "b")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of every set, as many as it takes for linked sets to share one.

    A set of n shares at least ``percent`` of its n-grams with a partner. With
    all sets in one common order, the first n - n * percent / 100 + 1 of each
    therefore meet. Any order gives that; rarest first keeps popular passages out.
    Half of an n-gram's hash is enough to count it by, and takes less to shuffle.
    """
    halves = F.transform("shingles", lambda s: F.shiftright(s, 32).cast("int"))
    counts = sets.select(F.explode(halves).alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 2")
    top = counts.orderBy(F.desc("n"), "shingle").limit(MOST_POPULAR).toArrow().sort_by("shingle")
    popular, times = np.append(top["shingle"].to_numpy(), 0), np.append(top["n"].to_numpy(), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, flat = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy()
            at = np.searchsorted(popular[:-1], flat >> 32)
            seen = np.where(popular[at] == flat >> 32, times[at], 0)
            kept = []
            for a, b in zip(ends, ends[1:]):
                most = b - a - ((b - a) * percent + 99) // 100 + 1
                kept.append(flat[a:b][np.lexsort((flat[a:b], seen[a:b]))[:most]])
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(kept)], ["doc_id", "shingles"])

    return sets.select("doc_id", "shingles").mapInArrow(run, SETS)


def verified_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within groups of look-alikes, checked on the sets themselves.

    ``members`` has ``doc_id``, ``family`` and ``n_shingles``; a document may be
    in several families. A family is dealt
    into chunks of bounded size, and each pair of its chunks is one group. Ids of
    members go to the sets while they are few, and past that both are shuffled.
    """
    chunks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("chunks"))
    dealt = members.join(chunks, "family").select("doc_id", "family", "chunks", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int").alias("chunk"))
    rows = sets.join(sent_if_few(dealt.distinct()), "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rows = rows.select("family", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "chunk", "doc_id", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        ends = shingles.offsets.to_numpy()
        found = group_links(group.column("doc_id").to_numpy(), group.column("chunk").to_numpy(), shingles.values.to_numpy(), ends, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def members_of(components: DataFrame) -> DataFrame:
    return components.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Set size and component of every document.

    Documents link when ``100 * |A and B| >= percent * |A or B|``;
    ``component_id`` is the smallest id that links lead to. Texts without words
    are alone. Rows without an id are left out. Every other row gives one row,
    and rows that repeat an id should repeat its text.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("doc_id").isNotNull())
    made = stored(sketches(own, size, percent), f"{folder}/sketches")
    nodes = made.where("n_shingles > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("node"))
    copies = stored(made.where("n_shingles > 0").select("doc_id", "n_shingles", "k1", "k2").join(nodes, ["k1", "k2"]).select("doc_id", "n_shingles", "node"), f"{folder}/copies")
    extra = sent_if_few(copies.where("doc_id <> node").select("doc_id"))
    posts = made.join(extra, "doc_id", "left_anti").select(F.explode("blocks").alias("block"), F.col("doc_id").alias("b"))
    families = sent_if_few(members_of(connected_components(tied(posts), f"{folder}/families")))
    sets = stored(shingle_sets(own.join(families, "doc_id", "left_semi"), size), f"{folder}/sets")
    rare = rarest_shingles(sets, percent).join(families, "doc_id").select("family", F.explode("shingles").alias("shingle"), F.col("doc_id").alias("b"))
    ties = stored(tied(rare.select(F.xxhash64("family", "shingle").alias("block"), "b")).distinct(), f"{folder}/alike")
    alike = ties.select(F.col("a").alias("family"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = stored(made.select("doc_id", "n_shingles").join(alike, "doc_id"), f"{folder}/members")
    joined = connected_components(verified_links(members, sets, percent), f"{folder}/components")

    grouped = made.select("doc_id", "n_shingles").join(copies.groupBy("doc_id").agg(F.min("node").alias("node")), "doc_id", "left").withColumn("node", F.coalesce("node", "doc_id"))
    return grouped.join(joined, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the first document of each component."""
    found = near_duplicates(docs, id_col=id_col, **options).where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("f")).distinct()
    # While few documents go, their ids are sent to the texts instead of shuffling those.
    extra = sent_if_few(stored(found, work_folder(docs.sparkSession, "extra-documents")))
    return docs.alias("d").join(extra, F.col(f"d.`{id_col}`") == F.col("f"), "left_anti")
