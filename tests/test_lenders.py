"""Lender concentration on small hand-built registers."""

from datetime import datetime

import pytest

from loanlens.operators import lenders as LD

LEGACY = "app_id bigint, year int, filed_at timestamp, action_taken string, loan_amount_000s string, respondent_id string"
MODERN = "app_id bigint, year int, filed_at timestamp, action_taken string, loan_amount string, lei string"
LENDERS = "lender_id bigint, respondent_id string, lei string, lender_name string"


def _t(day):
    return datetime(2009, 1, day)


@pytest.fixture(scope="module")
def result(spark):
    legacy = spark.createDataFrame(
        [
            (1, 2008, _t(1), "1", "100", "A"),
            (1, 2008, _t(1), "1", "100", "A"),  # exact duplicate
            (2, 2008, _t(1), "3", "90", "A"),
            (2, 2008, _t(9), "1", "90", "B"),  # restated later, by another lender
            (3, 2008, _t(2), "1.0", "50", "B"),
            (4, 2008, _t(2), "4", "50", None),  # no lender key
            (5, 2009, _t(3), "3", "70", "A"),
        ],
        LEGACY,
    )
    modern = spark.createDataFrame(
        [(10, 2018, _t(4), "1", "200000", "L1"), (11, 2018, _t(4), "3", "150000", "L1"), (12, 2018, _t(5), "1", "90000", "L2")],
        MODERN,
    )
    lenders = spark.createDataFrame(
        [
            (7, "A", None, "  Alpha Bank "),
            (3, "B", "L1", "Beta"),
            (9, "B", None, "Beta Copy"),  # the same key twice: the smaller id wins
            (4, None, "L2", "Gamma"),
        ],
        LENDERS,
    )
    out = LD.lender_concentration(LD.latest_filing_lenders(legacy, modern), lenders)
    return {(r["year"], r["source"], r["lender_key"]): r for r in out.collect()}


def test_each_application_counts_once_by_its_latest_filing(result):
    a = result[(2008, "legacy", "A")]
    b = result[(2008, "legacy", "B")]
    none = result[(2008, "legacy", None)]
    assert (a["applications"], a["approvals"], a["denials"]) == (1, 1, 0)
    assert (b["applications"], b["approvals"], b["denials"]) == (2, 2, 0)
    assert (none["applications"], none["approvals"], none["lender_id"]) == (1, 0, None)


def test_directory_never_duplicates_counts(result):
    b = result[(2008, "legacy", "B")]
    assert (b["lender_id"], b["lender_name"]) == (3, "Beta")
    assert result[(2008, "legacy", "A")]["lender_name"] == "Alpha Bank"
    assert len([k for k in result if k[0] == 2008]) == 3


def test_shares_rank_and_hhi(result):
    rows = [r for k, r in result.items() if k[0] == 2008]
    assert sum(r["application_share"] for r in rows) == pytest.approx(1.0)
    assert sum(r["approval_share"] for r in rows) == pytest.approx(1.0)
    assert result[(2008, "legacy", "B")]["lender_rank"] == 1
    # 2/4, 1/4 and 1/4 of applications: HHI 50^2 + 25^2 + 25^2.
    assert rows[0]["hhi"] == pytest.approx(3750.0)
    assert all(r["highly_concentrated"] for r in rows)
    only = result[(2009, "legacy", "A")]
    assert (only["hhi"], only["approval_share"], only["lenders_in_year"]) == (pytest.approx(10000.0), None, 1)
    m = result[(2018, "modern", "L1")]
    assert (m["applications"], m["approval_rate"], m["lender_id"]) == (2, 0.5, 3)
