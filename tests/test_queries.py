"""Named queries on the smallest data folder, checked against reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import SMALL
from loanlens.plans import sql_text as SQL


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def test_latest_filings_merge_equals_one_shot(spark):
    from loanlens.sources.registers import load_table
    from loanlens.streaming import filings as FL

    leg = load_table(spark, SMALL, "lar_legacy")
    recs = FL.filing_records(leg, "legacy")
    first = FL.merge_records(None, FL.filing_records(leg.where("year < 2012"), "legacy"))
    merged = FL.merge_records(first, FL.filing_records(leg.where("year >= 2011"), "legacy"))
    a = {tuple(r) for r in FL.latest_filings(merged).collect()}
    b = {tuple(r) for r in FL.latest_filings(recs).collect()}
    assert a == b
    restated = FL.latest_filings(recs).where("restated").count()
    assert restated > 0


def test_fingerprint_ignores_order_and_sees_changes(spark):
    from loanlens.sources.registers import load_table
    from loanlens.streaming import filings as FL

    leg = load_table(spark, SMALL, "lar_legacy")
    a = {tuple(r) for r in FL.fingerprint(leg, "legacy").collect()}
    b = {tuple(r) for r in FL.fingerprint(leg.repartition(5).orderBy(F.rand(1)), "legacy").collect()}
    assert a == b
    changed = leg.withColumn("state_code", F.when(F.col("app_id") == F.lit(leg.first()["app_id"]), F.lit("ZZ")).otherwise(F.col("state_code")))
    c = {tuple(r) for r in FL.fingerprint(changed, "legacy").collect()}
    assert c != a
