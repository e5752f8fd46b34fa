"""Near-duplicate documents by MinHash sketches of one permutation.

All n-grams of a document are hashed once. The range of hashes is cut into bins,
and the smallest hash of each bin is one value of the sketch. An empty bin takes the value
of the first full one in a random order of its own, which similar documents mostly share.
Documents with J of their n-grams in common agree in a value with probability J.

Values are joined into bands. Documents that agree in a whole band meet in a
bucket, where each is tied to the bucket's first one only, so a bucket costs as
many ties as it has members. The ties around one document make a group, within
which links are confirmed on the whole sets. A pair that meets in a bucket is in
that bucket's group together, so no such link is lost to the star shape.

The default bands miss a link at 80 % about twice in a million.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.components import connected_components
from loanlens.llm.parity_join import WordHashes, list_array, mixed, sent_if_few, shingle_set, shingle_sets, verified_links
from loanlens.llm.text import map_texts, stored, work_folder

#: Values that must agree for two documents to meet, and how many such chances they have.
BAND_VALUES, BANDS = 8, 72

SKETCHES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("k1", T.LongType()),
        T.StructField("k2", T.LongType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ]
)


@lru_cache(maxsize=2)
def donor_ranks(bins: int) -> np.ndarray:
    """For each bin, its own random order of all bins, as ranks."""
    return np.random.default_rng(bins).random((bins, bins)).argsort(axis=1).astype(np.int16)


def sketch(found: np.ndarray, bins: int) -> np.ndarray:
    """Smallest hash of each bin of a sorted set, with empty bins filled from full ones."""
    edges = np.searchsorted(found, np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins))
    full = np.diff(np.append(edges, len(found))) > 0
    values = np.empty(bins, np.uint64)
    values[full] = found[edges[full]]
    donors = np.flatnonzero(full)
    values[~full] = values[donors[donor_ranks(bins)[np.ix_(~full, full)].argmin(axis=1)]]
    return values


def bucket_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of a sketch."""
    places = np.arange(len(values), dtype=np.uint64)
    return mixed(mixed(values + mixed(places + np.uint64(1))).reshape(bands, -1).sum(axis=1, dtype=np.uint64))


def sketches(docs: DataFrame, size: int, band_values: int, bands: int) -> DataFrame:
    """Set size, 128-bit digest of the set and bucket keys of every document."""

    def start():
        hashes = WordHashes()

        def work(ids: list, texts: list[str]) -> dict[str, object]:
            sets = [shingle_set(text, size, hashes) for text in texts]
            digests = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets])
            keys = [bucket_keys(sketch(s, band_values * bands), bands) if len(s) else s for s in sets]
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets], "k1": digests[:, 0], "k2": digests[:, 1], "buckets": list_array(keys)}

        return work

    return map_texts(docs, SKETCHES, start)


def star_groups(posts: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of all that share a ``bucket`` with the family's first document."""
    first = posts.groupBy("bucket").agg(F.min("doc_id").alias("family"), F.max("doc_id").alias("last")).where("family < last")
    ties = posts.join(first, "bucket").select("family", "doc_id")
    return ties.distinct()


def deduplicate(docs: DataFrame, size: int = 5, percent: int = 80, band_values: int = BAND_VALUES, bands: int = BANDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size and component of every document, and whether it is the one to keep.

    Documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of
    ``size``-word n-grams; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks that document. Texts without words are alone. Rows without an id are
    left out. Every other row gives one row, and rows that repeat an id should
    repeat its text. For a lower ``percent``, use fewer ``band_values`` or more ``bands``.
    """
    folder = work_folder(docs.sparkSession, "minhash")
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("doc_id").isNotNull())
    made = stored(sketches(own, size, band_values, bands), f"{folder}/sketches")
    sizes = made.select("doc_id", "n_shingles", "k1", "k2")
    first = sizes.where("n_shingles > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")).where("node < last")
    copies = stored(sizes.join(first, ["k1", "k2"]).where("doc_id <> node").select("doc_id", "node").distinct(), f"{folder}/copies")
    alone = made.join(sent_if_few(copies.select("doc_id")), "doc_id", "left_anti")
    groups = stored(star_groups(alone.select("doc_id", F.explode("buckets").alias("bucket"))), f"{folder}/groups")
    members = groups.join(sizes.select("doc_id", "n_shingles").distinct(), "doc_id")
    sets = stored(shingle_sets(own.join(sent_if_few(groups.select("doc_id").distinct()), "doc_id", "left_semi"), size), f"{folder}/sets")
    joined = connected_components(verified_links(members, sets, percent), f"{folder}/components")

    named = sizes.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("node", F.coalesce("node", "doc_id"))
    component = F.coalesce("component", "node")
    return named.join(joined, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
