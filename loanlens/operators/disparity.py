"""Approval gaps within single lenders, tested against chance.

A market-wide gap can come from where people apply. This screen compares the
groups among one lender's own applications of a year. Rows are counted per
lender and group first, so a lender with a large share of all filings is
combined before the shuffle, and the exact tests run on counts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators.drift import bh_adjust
from loanlens.operators.fairness import adverse_impact
from loanlens.operators.lenders import lender_directory
from loanlens.session import ship_package


def fisher_two_sided(ok_a: int, n_a: int, ok_b: int, n_b: int) -> float:
    """Two-sided Fisher exact test of approvals ``ok`` out of ``n`` in two groups.

    Sums the probabilities of all tables with the same margins that are no
    likelier than the observed one, up to a relative 1e-7.
    """
    ok = ok_a + ok_b
    least = max(0, ok - n_b)
    k = np.arange(least, min(ok, n_a), dtype=float)
    steps = np.log((n_a - k) * (ok - k)) - np.log((k + 1) * (n_b - ok + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    p = np.exp(logs - logs.max())
    return min(1.0, float(p[logs <= logs[ok_a - least] + 1e-7].sum() / p.sum()))


def with_fisher(cells: DataFrame) -> DataFrame:
    """``cells`` with the Fisher test of each row's counts as ``p_raw``."""
    ship_package(cells.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            counts = zip(part.ok_minority, part.n_minority, part.ok_majority, part.n_majority)
            yield part.assign(p_raw=np.array([fisher_two_sided(*map(int, c)) for c in counts], float))

    return cells.mapInPandas(run, cells.withColumn("p_raw", F.lit(0.0)).schema)


def lender_disparity(model: DataFrame, protected: DataFrame, filings: DataFrame, lenders: DataFrame, pairs: DataFrame, q: float = 0.05, least_air: float = 0.8) -> DataFrame:
    """One row per year, lender and compared pair of groups that both applied there.

    ``filings`` comes from ``latest_filing_lenders``; applications without a
    lender are left out. P-values are adjusted over the lenders of one year and
    pair. ``flagged`` lenders have a gap that is significant and large.
    """
    own = filings.where(F.col("lender_key").isNotNull()).select("source", *spec.KEY, "lender_key")
    decided = model.select(*spec.KEY, F.col(spec.TARGET).alias("score")).join(own, on=list(spec.KEY))
    cells = adverse_impact(decided, protected, pairs, by=("year", "source", "lender_key"))
    cells = cells.where("n_majority > 0 AND n_minority > 0").withColumn("feature", F.concat_ws(":", "source", "lender_key"))
    # Adjusting reads the tests twice, on one row per year, lender and pair.
    tested = bh_adjust(with_fisher(cells), q, by=("year", "attribute", "majority_group", "minority_group"))
    named = tested.join(lender_directory(lenders), on=["source", "lender_key"], how="left")
    return named.select(
        F.col("year").cast("int"),
        F.col("lender_key").alias("lender"),
        F.col("stored_name").alias("lender_name"),
        "attribute",
        "minority_group",
        "n_majority",
        "n_minority",
        "air",
        "p_raw",
        "p_bh",
        (F.col("drifted") & (F.col("air") < least_air)).alias("flagged"),
    )
