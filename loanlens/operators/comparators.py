"""Approved applicants who looked no better than a denied one, at the same lender.

Fair-lending examiners compare files: for a denied minority applicant, were there
majority applicants whom the same lender approved for the same kind of loan with no
more income and no smaller a loan? Listing such pairs would grow with the square of a lender,
so they are only counted, and the clearest comparator is named.

Applications that differ in nothing but their id are summed first. Within a lender and
kind of loan, the rest is a count of points below one bound and above
another, which a counting tree answers for all denied applicants at once.
A lender too large for one task is cut into strips of income. A strip needs every lower one
only as totals by loan amount, because incomes there are lower throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.session import ship_package
from loanlens.sources.tables import write_table

#: What a comparator must have in common, besides year and lender.
SAME_LABELS = ("loan_purpose_name", "loan_type_name", "lien_status_name", "property_type_name", "owner_occupancy_name")
#: Points of a lender and kind of loan, and of a task, that are worked on together.
STRIP_POINTS, TASK_POINTS = 200_000, 400_000

CELL = ("attribute", "majority_group", "minority_group", "year", "lender", "labels")
FOUND = "attribute string, minority_group string, year int, app_id long, lender string, n_comparators long, comparator_id long, comparator_income double, comparator_amount double"


def count_at_least(levels: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Total weight of ``levels[starts:stops] >= least``, for many ranges at once.

    Goes through the levels' bits from the highest. Each step parts the points by
    one bit, keeping their order, and follows every range into the half that
    its bound lies in. Points in the upper half of a bound in the lower one all count.
    """
    found = np.zeros(len(least), np.int64)
    starts, stops = starts.copy(), stops.copy()
    for bit in reversed(range(max(1, int(levels.max(initial=0)).bit_length(), int(least.max(initial=0)).bit_length()))):
        high = (levels >> bit & 1).astype(bool)
        ones = np.concatenate([[0], np.cumsum(high)])
        sums = np.concatenate([[0], np.cumsum(weights * high)])
        up = (least >> bit & 1).astype(bool)
        found += np.where(up, 0, sums[stops] - sums[starts])
        zeros = len(levels) - ones[-1]
        starts = np.where(up, zeros + ones[starts], starts - ones[starts])
        stops = np.where(up, zeros + ones[stops], stops - ones[stops])
        order = np.concatenate([np.flatnonzero(~high), np.flatnonzero(high)])
        levels, weights = levels[order], weights[order]
    return found + np.concatenate([[0], np.cumsum(weights)])[stops] - np.concatenate([[0], np.cumsum(weights)])[starts]


def compare(cell: np.ndarray, income: np.ndarray, amount: np.ndarray, n: np.ndarray, best: tuple[np.ndarray, ...], q_cell: np.ndarray, q_income: np.ndarray, q_amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of comparators of every query, and the row of the best one or -1.

    Points and queries belong to cells. ``best`` holds the income, amount and id by
    which points are preferred. The best point of all with a large enough amount
    is a comparator if any is, since it has the lowest income.
    """
    order = np.lexsort((income, cell))
    values = np.unique(np.concatenate([amount, q_amount]))
    levels = np.searchsorted(values, amount[order])
    # Sorting points and queries together finds each query's place behind the incomes that it covers.
    both = np.lexsort((np.repeat([0, 1], [len(cell), len(q_cell)]), np.concatenate([income, q_income]), np.concatenate([cell, q_cell])))
    points_before = np.cumsum(both < len(cell))
    stops = np.empty(len(q_cell), np.int64)
    stops[both[both >= len(cell)] - len(cell)] = points_before[both >= len(cell)]
    starts = np.searchsorted(cell[order], q_cell)
    counts = count_at_least(levels, n[order], starts, stops, np.searchsorted(values, q_amount))

    rank = np.empty(len(cell), np.int64)
    preferred = np.lexsort((best[2], -best[1], best[0]))
    rank[preferred] = np.arange(len(cell))
    down = np.lexsort((-amount, cell))
    # Within a cell, by falling amount, the lowest rank so far; cells are kept apart by an offset that falls.
    offset = (cell.max(initial=0) - cell[down]) * (len(cell) + 1)
    lowest = np.minimum.accumulate(rank[down] + offset) - offset
    merged = np.lexsort((np.repeat([0, 1], [len(cell), len(q_cell)]), -np.concatenate([amount, q_amount]), np.concatenate([cell, q_cell])))
    seen = np.cumsum(merged < len(cell))
    last = np.empty(len(q_cell), np.int64)
    last[merged[merged >= len(cell)] - len(cell)] = seen[merged >= len(cell)] - 1
    row = np.full(len(q_cell), -1)
    some = counts > 0
    row[some] = preferred[lowest[last[some]]]
    return counts, row


def answered(group: pa.Table) -> pa.Table:
    """Comparators of all denied applications of one task."""
    column = {name: group.column(name).to_numpy() for name in ("cell", "income", "amount", "n", "best_income", "best_amount", "best_id", "app_id")}
    cell = np.unique(column["cell"], return_inverse=True)[1]
    asked = column["n"] == 0
    has = ~asked
    best = tuple(column[name][has] for name in ("best_income", "best_amount", "best_id"))
    counts, row = compare(cell[has], column["income"][has], column["amount"][has], column["n"][has], best, cell[asked], column["income"][asked], column["amount"][asked])
    take = pa.array(row, mask=row < 0)
    out = group.filter(pa.array(asked)).select(["attribute", "minority_group", "year", "app_id", "lender"])
    out = out.append_column("n_comparators", pa.array(counts))
    for name, values in zip(("comparator_id", "comparator_income", "comparator_amount"), (best[2].astype(np.int64), best[0], best[1])):
        out = out.append_column(name, pa.array(values).take(take))
    return out


def roles(model: DataFrame, protected: DataFrame, filings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Denied applications of each pair's minority and approved ones of its majority, by cell."""
    own = filings.where(F.col("lender_key").isNotNull()).select(*spec.KEY, F.col("lender_key").alias("lender"))
    labels = [part for c in SAME_LABELS for part in (F.upper(F.trim(c)), F.lit("|"))]
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(c).alias("value")) for a, c in spec.ATTRIBUTE_COLUMNS.items()])
    rows = model.join(own, on=list(spec.KEY)).join(protected, on=list(spec.KEY)).select(
        F.col("year").cast("int").alias("year"),
        "app_id",
        "lender",
        # A missing label makes the whole text null; such an application matches none but itself.
        F.coalesce(F.concat(*labels), F.col("app_id").cast("string")).alias("labels"),
        F.col("applicant_income_000s").cast("double").alias("income"),
        F.col("loan_amount_000s").cast("double").alias("amount"),
        (F.col(spec.TARGET) == 0).alias("denied"),
        F.inline(values),
    )
    sought = F.when(F.col("denied"), F.col("minority_group")).otherwise(F.col("majority_group"))
    # The pairs table is a short list of comparisons.
    return rows.join(F.broadcast(pairs), on="attribute").where(F.col("value") == sought).drop("value")


def comparable_files(model: DataFrame, protected: DataFrame, filings: DataFrame, pairs: DataFrame, folder: str, strip_points: int = STRIP_POINTS) -> DataFrame:
    """One row per compared pair of groups and denied application of its minority.

    ``filings`` comes from ``latest_filing_lenders``; applications without a lender are
    left out. ``n_comparators`` approved applications of the majority have the
    same year, lender and loan labels, an income no higher and an amount no
    lower. ``comparator_id`` is the one with the lowest income, then the highest
    amount, then the smallest id. Intermediate tables go to ``folder``.
    """
    spark = model.sparkSession
    ship_package(spark)
    write_table(roles(model, protected, filings, pairs), f"{folder}/roles")
    cast = spark.read.parquet(f"{folder}/roles")
    points = cast.where("NOT denied").groupBy(*CELL, "income", "amount").agg(F.count("*").alias("n"), F.min("app_id").alias("id"))
    write_table(points, f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    # One row for every strip_points points at most, so the list of large cells is short.
    large = points.groupBy(*CELL).agg(F.count("*").alias("size")).where(F.col("size") > strip_points)
    cut = points.join(F.broadcast(large), on=list(CELL))
    strips = -(-(large.agg(F.max("size")).first()[0] or 1) // strip_points)
    edges = sorted(set(cut.approxQuantile("income", [k / strips for k in range(1, strips)], 0.1 / strips))) if strips > 1 else []

    def in_strips(rows: DataFrame) -> DataFrame:
        if not edges:
            return rows.withColumn("strip", F.lit(0))
        at = sum(((F.col("income") > edge).cast("int") for edge in edges), F.lit(0))
        return rows.join(F.broadcast(large), on=list(CELL), how="left").withColumn("strip", F.when(F.col("size").isNotNull(), at).otherwise(-1)).drop("size")

    best = F.struct(F.col("income").alias("best_income"), (-F.col("amount")).alias("minus"), F.col("id").alias("best_id"))
    sides = in_strips(points).select(*CELL, "strip", "income", "amount", "n", best.alias("best"))
    if edges:
        above = sides.where((F.col("strip") >= 0) & (F.col("strip") < len(edges))).withColumn("strip", F.explode(F.sequence(F.col("strip") + 1, F.lit(len(edges)))))
        below = above.groupBy(*CELL, "strip", "amount").agg(F.sum("n").alias("n"), F.min("best").alias("best"))
        sides = sides.unionByName(below.withColumn("income", F.lit(float("-inf"))))
    asked = in_strips(cast.where("denied")).withColumn("n", F.lit(0).cast("long"))
    rows = sides.select("*", "best.*").withColumn("best_amount", -F.col("minus")).drop("best", "minus").unionByName(asked.drop("denied"), allowMissingColumns=True)
    tasks = 1 + cast.count() // TASK_POINTS
    cell = F.xxhash64(*CELL, "strip")
    dealt = rows.select("attribute", "minority_group", "year", "lender", "app_id", "income", "amount", "n", "best_income", "best_amount", "best_id", cell.alias("cell"))
    return dealt.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(answered, FOUND)
