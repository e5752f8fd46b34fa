"""Batch scoring with given coefficients.

Scoring is map-only: the coefficients are a handful of numbers, applied as
column arithmetic inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import sigmoid

SCORE_COLUMNS = ("year", "app_id", "model", "split", "label", "score", "approve")

# The fixed stand-in scorecard, z = 1 + log income - log loan amount +
# 0.01 * (tract income % - 100): a transparent model with known attributions
# that evaluation and audit queries can be checked against.
FIXED_INTERCEPT = 1.0
FIXED_WEIGHTS = {"log_income": 1.0, "log_loan_amount": -1.0, "tract_to_msamd_income": 0.01}
FIXED_CENTERS = {"tract_to_msamd_income": 100.0}


def fixed_logit(df: DataFrame | None = None):
    """z of the fixed scorecard; a null tract term counts as 0."""
    tract = F.coalesce(F.lit(0.01) * (F.col("tract_to_msamd_income") - F.lit(100.0)), F.lit(0.0))
    return F.lit(FIXED_INTERCEPT) + F.col("log_income") - F.col("log_loan_amount") + tract


def fixed_score_of(cols: dict) -> F.Column:
    """Fixed scorecard probability from a dict of input columns."""
    tract = F.coalesce(cols["tract_to_msamd_income"], F.lit(100.0))
    z = F.lit(FIXED_INTERCEPT) + cols["log_income"] - cols["log_loan_amount"] + F.lit(0.01) * (tract - F.lit(100.0))
    return sigmoid(z)


def fixed_scores(rows: DataFrame, threshold: float = 0.5, model: str = "fixed") -> DataFrame:
    """Score prepared rows (with ``split``) by the fixed scorecard."""
    score = sigmoid(fixed_logit())
    return rows.select(
        "year",
        "app_id",
        F.lit(model).alias("model"),
        "split",
        F.col(spec.TARGET).cast("int").alias("label"),
        score.alias("score"),
        (score >= F.lit(threshold)).alias("approve"),
    )
