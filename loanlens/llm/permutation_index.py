"""Approximate nearest neighbours by a permutation index.

Vectors that see the same landmarks in the same order are close. Each vector is
represented by its nearest pivots in order of distance and posted in the
inverted file of each of them. A query walks the files of its own pivots, which
adds up the footrule distance between the two orders for every vector met; the
best share of them is then ranked by exact cosine.

The index is kept in segments of bounded size, and queries come in blocks of
bounded size, so each group of work is one segment under one block. Equal
vectors are indexed once, with the smallest ids that hold them: however many
copies there are, no answer needs more of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.text import stored, work_folder
from loanlens.session import ship_package

PIVOTS, PREFIX = 128, 64
#: Share of a segment whose exact distance is taken; recall rises with it.
RERANKED = 0.2
#: Distinct vectors in a segment, and queries in a block.
SEGMENT, BLOCK = 10_000, 5_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def spread(unit: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the vectors, none close to another: near copies see nothing new."""
    close = unit @ unit.T > 0.8
    free, chosen = np.ones(len(unit), bool), []
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= ~close[chosen[-1]]
        free[chosen[-1]] = False
    return unit[chosen]


class Segment:
    """Inverted files of one set of vectors, which are in the order of their ids."""

    def __init__(self, vectors: np.ndarray, pivots: int, prefix: int):
        self.vectors, self.norms = vectors, np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / self.norms[:, None]
        self.pivots = spread(unit[np.linspace(0, len(unit) - 1, min(8 * pivots, len(unit))).astype(int)], pivots)
        self.prefix = min(prefix, len(self.pivots))
        orders = self.order(unit)
        flat, rows = orders.ravel(), np.repeat(np.arange(len(unit)), self.prefix)
        places = np.tile(np.arange(self.prefix), len(unit))
        by_pivot = np.argsort(flat, kind="stable")
        cuts = np.searchsorted(flat[by_pivot], np.arange(1, len(self.pivots)))
        self.files = list(zip(np.split(rows[by_pivot], cuts), np.split(places[by_pivot], cuts)))

    def order(self, unit: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(unit @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def search(self, query: np.ndarray, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest; of equals, those of smaller ids."""
        agreed = np.zeros(len(self.vectors), np.int64)
        for place, pivot in enumerate(order):
            rows, places = self.files[pivot]
            agreed[rows] += self.prefix - np.maximum(places, place)
        n = len(agreed)
        best = np.arange(n)
        if (wanted := max(20 * k, int(share * n))) < n:
            best = np.sort(np.argpartition(np.arange(n) - agreed * n, wanted)[:wanted])
        scores = (self.vectors[best] * query).sum(axis=1) / (self.norms[best] * np.sqrt((query * query).sum()))
        top = np.lexsort((best, -scores))[:k]
        return best[top], scores[top]


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", share: float = RERANKED) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds.

    Nearness is the cosine in double precision; ties go to the smaller id. Rows
    whose vector is null, zero or not finite, or whose id is null, take no part,
    and vectors are compared with those of their own length. Rows that repeat an
    id and a vector count once. A query without candidates has no rows.
    """
    ship_package(vectors.sparkSession)
    folder = work_folder(vectors.sparkSession, "permutation-index")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    rows = rows.dropDuplicates(["id", "vector"])
    lowest = Window.partitionBy("vector").orderBy("id")
    held = stored(rows.select("id", "vector").withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= k + 1), f"{folder}/held")
    nodes = held.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids"))
    nodes = stored(nodes.withColumn("size", F.size("vector")), f"{folder}/nodes")
    asked = stored(rows.where("asked").select("id", "vector").join(nodes.select("vector", "node"), "vector").select(F.col("id").alias("query_id"), "node"), f"{folder}/asked")
    askers = vectors.sparkSession.read.parquet(f"{folder}/nodes").join(asked.select("node").distinct(), "node", "left_semi")
    segments, blocks = -(-nodes.count() // SEGMENT) or 1, -(-askers.count() // BLOCK) or 1
    index = nodes.select("size", F.pmod(F.xxhash64("node"), F.lit(segments)).alias("segment"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "node", "vector")
    posed = askers.select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))).alias("segment"), F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"), "node", "vector")

    def look_up(own: pa.Table, wanted: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if own.num_rows and wanted.num_rows:
            own = own.sort_by("node")
            ids = own.column("node").to_numpy()
            segment = Segment(matrix(own), PIVOTS, PREFIX)
            asking = matrix(wanted)
            orders = segment.order(asking / np.sqrt((asking * asking).sum(axis=1))[:, None])
            for query, vector, order in zip(wanted.column("node").to_pylist(), asking, orders):
                at, scores = segment.search(vector, order, k + 1, share)
                found[0].extend([query] * len(at))
                found[1].extend(ids[at].tolist())
                found[2].extend(scores.tolist())
        return pa.table({"query_node": pa.array(found[0], pa.int64()), "node": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    keys = ("size", "segment", "block")
    near = index.groupBy(*keys).cogroup(posed.groupBy(*keys)).applyInArrow(look_up, "query_node long, node long, score double")
    best = Window.partitionBy("query_node").orderBy(F.desc("score"), "node")
    near = stored(near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1), f"{folder}/near")
    answers = near.join(nodes.select("node", "ids"), "node").select("query_node", "score", F.explode("ids").alias(id_col))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    per_query = asked.join(answers, asked.node == answers.query_node).where(F.col("query_id") != F.col(id_col))
    return per_query.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table, all of one length, as rows."""
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
