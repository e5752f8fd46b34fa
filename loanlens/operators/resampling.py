"""Bootstrap of a logistic regression over any number of rows, in one pass.

A row appears in each resample as often as a Poisson draw of mean 1 says, hashed
from the row's key, so resamples need no row positions, no table of draws and no
cap, and are the same however the rows are partitioned. For each resample only the
gradient at the fitted coefficients is summed. One Newton step from there gives the
refitted coefficients up to an error that shrinks with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators import models as MD
from loanlens.session import ship_package

#: Probability that a Poisson draw of mean 1 is at most 0, 1, 2, ...
POISSON_UP_TO = np.cumsum([exp(-1) / factorial(k) for k in range(18)])
#: Rows that are weighted at a time.
SLICE_ROWS = 4096


def poisson_weights(keys: np.ndarray, b: int, seed: int = spec.SEED) -> np.ndarray:
    """How often each row, named by a hashed 64-bit key, appears in each of ``b`` resamples."""
    draws = np.random.default_rng(seed).integers(0, 2**63, size=b, dtype=np.uint64)
    h = keys.astype(np.int64).view(np.uint64)[:, None] ^ draws
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(POISSON_UP_TO, (h >> np.uint64(11)) / 2.0**53, side="right").astype(float)


def resampled_slopes(
    spark: SparkSession, train: DataFrame, coefs: DataFrame, terms: Sequence[str], l2: float, b: int = 200, seed: int = spec.SEED
) -> DataFrame:
    """Slopes (year, b, feature, slope) of the class-weighted regression on ``b`` resamples of each year.

    ``train`` holds ``year``, ``app_id``, the label and the inputs ``_x`` in the order of
    ``terms``, the last of them the constant; ``coefs`` the fit on all rows. Class weights are those of all rows.
    """
    ship_package(spark)
    d = len(terms)
    fitted: dict[tuple, np.ndarray] = {}
    for r in coefs.collect():
        fitted.setdefault((int(r["year"]),), np.zeros(d))[terms.index(r["term"])] = r["coef"]
    weights = MD.class_weights(train).select("year", spec.TARGET, "weight")
    # Two weights per year: a bounded broadcast.
    rows = train.join(F.broadcast(weights), on=["year", spec.TARGET]).select(
        F.col("year").cast("int"), F.xxhash64("year", "app_id").alias("key"), "_x", F.col(spec.TARGET).cast("double").alias("_y"), "weight"
    )
    curvature = {g[0]: total / weight for g, (weight, _, total) in MD.moment_sums(rows, ["year"], d, "_x", "_y", "weight", fitted, set(fitted)).items()}
    penalty = l2 * np.array([1.0] * (d - 1) + [0.0])

    def summed(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(0, len(batch), SLICE_ROWS):
                for year, pdf in batch.iloc[i : i + SLICE_ROWS].groupby("year"):
                    X, w = np.vstack(pdf["_x"].to_numpy()), pdf["weight"].to_numpy()
                    q = 1 / (1 + np.exp(-np.clip(X @ fitted[(year,)], -500, 500)))
                    sums = np.column_stack([w, X * (w * (q - pdf["_y"].to_numpy()))[:, None]])
                    total[year] = total.get(year, 0.0) + poisson_weights(pdf["key"].to_numpy(), b, seed).T @ sums
        for year, sums in total.items():
            yield pd.DataFrame({"year": year, "b": range(1, b + 1), "sums": list(sums)})

    def stepped(pdf: pd.DataFrame) -> pd.DataFrame:
        year, sums = int(pdf["year"].iloc[0]), np.vstack(pdf["sums"].to_numpy())
        slopes = sums[:, 1:] / sums[:, :1] + penalty * fitted[(year,)]
        steps = np.linalg.solve(curvature[year] + np.diag(penalty + 1e-12), slopes.T).T
        refitted = fitted[(year,)] - steps
        return pd.DataFrame({"year": year, "b": np.repeat(pdf["b"].to_numpy(), d - 1), "feature": list(terms[:-1]) * len(pdf), "slope": refitted[:, :-1].ravel()})

    parts = rows.mapInPandas(summed, "year int, b int, sums array<double>")
    added = parts.groupBy("year", "b").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(d + 1)]).alias("sums"))
    # A resample without any weight, possible for a year of very few rows, has no slopes.
    return added.where(F.col("sums")[0] > 0).groupBy("year").applyInPandas(stepped, "year int, b int, feature string, slope double")
