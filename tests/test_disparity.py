"""The lender screen and the label audit on small hand-built rows."""

from math import comb

import pytest

from loanlens.operators import disparity as DS
from loanlens.operators import profile as PR


def exact_fisher(ok_a, n_a, ok_b, n_b):
    ok = ok_a + ok_b
    ways = {k: comb(n_a, k) * comb(n_b, ok - k) for k in range(max(0, ok - n_b), min(ok, n_a) + 1)}
    return sum(w for w in ways.values() if w <= ways[ok_a] * (1 + 1e-7)) / sum(ways.values())


def test_fisher_equals_exact_counting():
    tables = [(a, n, b, m) for n in (1, 4, 9) for m in (1, 5, 30) for a in range(n + 1) for b in range(0, m + 1, 3)]
    for table in tables:
        assert DS.fisher_two_sided(*table) == pytest.approx(exact_fisher(*table), abs=1e-12), table


def test_lenders_with_a_gap_are_flagged(spark):
    model, protected, filings = [], [], []
    # Lender A approves 20 of 20 and 5 of 20; lender B approves everyone; C has one group only.
    for lender, group, approved, n in (("A", "White", 20, 20), ("A", "Black", 5, 20), ("B", "White", 9, 9), ("B", "Black", 3, 3), ("C", "White", 4, 4), (None, "Black", 0, 7)):
        for i in range(n):
            app = len(model)
            model.append((2010, app, int(i < approved)))
            protected.append((2010, app, group, None, None))
            filings.append(("legacy", 2010, app, lender))
    out = DS.lender_disparity(
        spark.createDataFrame(model, "year int, app_id long, loan_status int"),
        spark.createDataFrame(protected, "year int, app_id long, applicant_race_name_1 string, applicant_ethnicity_name string, applicant_sex_name string"),
        spark.createDataFrame(filings, "source string, year int, app_id long, lender_key string"),
        spark.createDataFrame([(2, "A", None, " Alpha "), (5, "A", None, "Other")], "lender_id long, respondent_id string, lei string, lender_name string"),
        spark.createDataFrame([("race", "White", "Black")], "attribute string, majority_group string, minority_group string"),
    )
    found = {r["lender"]: r for r in out.collect()}
    assert set(found) == {"A", "B"}
    a, b = found["A"], found["B"]
    assert (a["lender_name"], a["n_majority"], a["n_minority"], a["air"], a["flagged"]) == (" Alpha ", 20, 20, 0.25, True)
    assert a["p_raw"] == pytest.approx(exact_fisher(5, 20, 20, 20)) and a["p_bh"] == pytest.approx(2 * a["p_raw"])
    assert (b["lender_name"], b["p_raw"], b["flagged"]) == (None, pytest.approx(1.0), False)


def test_labels_that_change_with_the_layout(spark):
    years = {2015: "oooon", 2016: "oooss", 2017: "ooosn", 2018: "wwsnn", 2019: "wwwsn"}
    names = {"o": "old", "w": "new", "s": "same", "n": None}
    model = spark.createDataFrame([(y, names[c]) for y, text in years.items() for c in text], "year int, kind string")
    found = {r["value"]: r for r in PR.label_breaks(model, ["kind"]).collect()}
    assert {k: r["verdict"] for k, r in found.items()} == {"old": "vanished", "new": "new", "same": "steady", None: "steady"}
    assert (found["old"]["first_year"], found["old"]["last_year"], found["old"]["share_after"]) == (2015, 2017, 0.0)
    assert found["old"]["usual_change"] == pytest.approx(0.2)
    assert sum(r["share_before"] for r in found.values()) == pytest.approx(1.0)
    assert sum(r["share_after"] for r in found.values()) == pytest.approx(1.0)
