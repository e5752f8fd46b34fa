"""Concentration of filings by lender.

A year whose register is dominated by one filer is a weak base for a model
of lending decisions in general: the model learns that lender's policy. This
operator reports each lender's share of a year's applications and approvals,
its rank, and the year's Herfindahl-Hirschman index (HHI) of application
shares, so such years stand out.

Each application counts once, by its latest filing. Counts are aggregated per
(year, lender key) before any join, so the partial aggregate absorbs a hot
lender map-side and the join only sees years x lenders rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators.prepare import action_code, latest_records

# An HHI above this, on the 0-10,000 scale, marks a highly concentrated
# market (the 2010 US horizontal merger guidelines).
HIGHLY_CONCENTRATED_HHI = 2500.0

CONCENTRATION_COLUMNS = (
    "year",
    "source",
    "lender_key",
    "lender_id",
    "lender_name",
    "applications",
    "approvals",
    "denials",
    "approval_rate",
    "application_share",
    "approval_share",
    "lender_rank",
    "lenders_in_year",
    "hhi",
    "highly_concentrated",
)


def latest_filing_lenders(legacy_raw: DataFrame, modern_raw: DataFrame) -> DataFrame:
    """(source, year, app_id, action, lender_key) of each application's latest filing.

    Legacy filings name the lender by ``respondent_id``, modern ones by
    ``lei``. Ties in filing time go to the greater action text, then loan
    amount text, then lender key.
    """
    leg = legacy_raw.select(
        "year", "app_id", "filed_at", "action_taken", "loan_amount_000s", F.col("respondent_id").alias("lender_key")
    )
    mod = modern_raw.select(
        "year", "app_id", "filed_at", "action_taken", F.col("loan_amount").alias("loan_amount_000s"), F.col("lei").alias("lender_key")
    )
    out = None
    for source, df in (("legacy", leg), ("modern", mod)):
        latest = latest_records(df, spec.KEY, ["filed_at", "action_taken", "loan_amount_000s"])
        part = latest.select(
            F.lit(source).alias("source"), "year", "app_id", action_code("action_taken").alias("action"), "lender_key"
        )
        out = part if out is None else out.unionByName(part)
    return out


def lender_directory(lenders: DataFrame) -> DataFrame:
    """(source, lender_key, lender_id, lender_name, stored_name), one row per key.

    A key shared by several lender rows maps to the smallest ``lender_id``,
    so joining counts to the directory never duplicates them. ``lender_name``
    is trimmed, ``stored_name`` is not.
    """
    out = None
    for source, key in (("legacy", "respondent_id"), ("modern", "lei")):
        part = (
            lenders.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("lender_key"))
            .agg(F.min(F.struct("lender_id", "lender_name")).alias("_l"))
            .select(F.lit(source).alias("source"), "lender_key", "_l.lender_id", F.trim("_l.lender_name").alias("lender_name"), F.col("_l.lender_name").alias("stored_name"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def lender_concentration(filings: DataFrame, lenders: DataFrame) -> DataFrame:
    """Per year and lender: counts, shares, rank, and the year's HHI.

    ``filings`` comes from ``latest_filing_lenders``. Filings without a
    lender key form one group with null lender. Shares are of the year's
    applications (approvals) over both registers; ``lender_rank`` orders a
    year's lenders by applications, then key.
    """
    counts = filings.groupBy("year", "source", "lender_key").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("action") == 1).alias("approvals"),
        F.count_if(F.col("action") == 3).alias("denials"),
    )
    # Both sides hold years x lenders rows at most; the planner picks the join.
    named = counts.join(lender_directory(lenders), on=["source", "lender_key"], how="left")
    year = Window.partitionBy("year")
    share = F.col("applications") / F.sum("applications").over(year)
    approvals_in_year = F.sum("approvals").over(year)
    ranked = named.select(
        "*",
        share.alias("application_share"),
        F.when(approvals_in_year > 0, F.col("approvals") / approvals_in_year).alias("approval_share"),
        F.row_number().over(year.orderBy(F.desc("applications"), F.asc_nulls_last("lender_key"))).alias("lender_rank"),
        F.count(F.lit(1)).over(year).alias("lenders_in_year"),
    )
    hhi = F.sum(F.pow(F.col("application_share") * F.lit(100.0), F.lit(2.0))).over(year)
    out = ranked.select(
        "*",
        (F.col("approvals") / F.col("applications")).alias("approval_rate"),
        hhi.alias("hhi"),
    ).withColumn("highly_concentrated", F.col("hhi") > F.lit(HIGHLY_CONCENTRATED_HHI))
    return out.select(
        F.col("year").cast("int"),
        "source",
        "lender_key",
        F.col("lender_id").cast("bigint"),
        "lender_name",
        F.col("applications").cast("bigint"),
        F.col("approvals").cast("bigint"),
        F.col("denials").cast("bigint"),
        "approval_rate",
        "application_share",
        "approval_share",
        F.col("lender_rank").cast("int"),
        F.col("lenders_in_year").cast("bigint"),
        "hhi",
        "highly_concentrated",
    )


# Reference SQL (DuckDB) for the same table, over views named after the
# input tables; the tests compare the Spark plan with it.
LENDER_CONCENTRATION_SQL = f"""
WITH filings AS (
    SELECT 'legacy' AS source, year, app_id, filed_at, action_taken, loan_amount_000s AS amt, respondent_id AS lender_key
    FROM lar_legacy
    UNION ALL
    SELECT 'modern', year, app_id, filed_at, action_taken, loan_amount, lei FROM lar_modern
), latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, year, app_id
        ORDER BY filed_at DESC NULLS LAST, action_taken DESC NULLS LAST, amt DESC NULLS LAST, lender_key DESC NULLS LAST
    ) AS rn
    FROM filings
), coded AS (
    SELECT source, year, lender_key, TRY_CAST(trim(action_taken) AS DOUBLE) AS a FROM latest WHERE rn = 1
), counts AS (
    SELECT year, source, lender_key, count(*) AS applications,
           count(*) FILTER (WHERE a = 1) AS approvals, count(*) FILTER (WHERE a = 3) AS denials
    FROM coded GROUP BY year, source, lender_key
), directory AS (
    SELECT 'legacy' AS source, respondent_id AS lender_key, min(lender_id) AS lender_id FROM lenders
    WHERE respondent_id IS NOT NULL GROUP BY respondent_id
    UNION ALL
    SELECT 'modern', lei, min(lender_id) FROM lenders WHERE lei IS NOT NULL GROUP BY lei
), named AS (
    SELECT c.*, d.lender_id, trim(l.lender_name) AS lender_name
    FROM counts c
    LEFT JOIN directory d ON d.source = c.source AND d.lender_key = c.lender_key
    LEFT JOIN lenders l ON l.lender_id = d.lender_id
), shares AS (
    SELECT *,
        applications / sum(applications) OVER (PARTITION BY year) AS application_share,
        CASE WHEN sum(approvals) OVER (PARTITION BY year) > 0
             THEN approvals / sum(approvals) OVER (PARTITION BY year) END AS approval_share,
        row_number() OVER (PARTITION BY year ORDER BY applications DESC, lender_key ASC NULLS LAST) AS lender_rank,
        count(*) OVER (PARTITION BY year) AS lenders_in_year
    FROM named
)
SELECT CAST(year AS INTEGER) AS year, source, lender_key, CAST(lender_id AS BIGINT) AS lender_id, lender_name,
    applications, approvals, denials, approvals / applications AS approval_rate,
    application_share, approval_share, CAST(lender_rank AS INTEGER) AS lender_rank, lenders_in_year,
    sum(pow(application_share * 100.0, 2.0)) OVER (PARTITION BY year) AS hhi,
    sum(pow(application_share * 100.0, 2.0)) OVER (PARTITION BY year) > {HIGHLY_CONCENTRATED_HHI} AS highly_concentrated
FROM shares
"""
