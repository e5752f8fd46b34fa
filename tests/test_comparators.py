"""Comparable files of denied applicants against a plain search through all pairs."""

import random

import numpy as np
import pytest

from loanlens import spec
from loanlens.operators import comparators as CF


def test_counting_tree_equals_counting():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 300):
        levels, weights = rng.integers(0, 40, n), rng.integers(1, 5, n)
        starts = rng.integers(0, n + 1, 50)
        stops = np.minimum(n, starts + rng.integers(0, 200, 50))
        least = rng.integers(0, 45, 50)
        want = [weights[a:b][levels[a:b] >= x].sum() for a, b, x in zip(starts, stops, least)]
        assert CF.count_at_least(levels, weights, starts, stops, least).tolist() == want


def applications():
    """Invented applications, over half of them at one lender with one kind of loan."""
    rng = random.Random(6)
    out = []
    for i in range(900):
        big = rng.random() < 0.6
        out.append(
            {
                "year": 2012 if big else rng.choice([2012, 2019]),
                "app_id": i,
                "lender": "big" if big else rng.choice(["a", "A", None]),
                "label": "Purchase" if big else rng.choice([" purchase ", "PURCHASE", "Other", None]),
                "income": float(rng.randint(1, 60)),
                "amount": float(rng.randint(1, 60)),
                "approved": rng.random() < 0.6,
                "race": rng.choice(["White", "White", "Black", "Asian"]),
                "sex": rng.choice(["Male", "Female", None]),
            }
        )
    return out


PAIRS = [("race", "White", "Black"), ("race", "White", "Asian"), ("sex", "Male", "Female")]


def searched(rows):
    found = []
    for attribute, majority, minority in PAIRS:
        for q in rows:
            if q["approved"] or q[attribute] != minority or q["lender"] is None:
                continue
            fit = [
                p
                for p in rows
                if p["approved"] and p[attribute] == majority and (p["year"], p["lender"]) == (q["year"], q["lender"])
                and p["label"] and q["label"] and p["label"].strip().lower() == q["label"].strip().lower()
                and p["income"] <= q["income"] and p["amount"] >= q["amount"]
            ]
            best = min(fit, key=lambda p: (p["income"], -p["amount"], p["app_id"]), default={})
            found.append((attribute, minority, q["year"], q["app_id"], q["lender"], len(fit), best.get("app_id"), best.get("income"), best.get("amount")))
    return sorted(found)


@pytest.mark.parametrize("strip_points", [200_000, 25])
def test_comparable_files(spark, tmp_path, strip_points):
    rows = applications()
    labels = ", ".join(f"{c} string" for c in CF.SAME_LABELS)
    model = spark.createDataFrame(
        [(r["year"], r["app_id"], r["income"], r["amount"], int(r["approved"]), r["label"], "x", "x", "x", "x") for r in rows],
        f"year int, app_id long, applicant_income_000s double, loan_amount_000s double, {spec.TARGET} int, {labels}",
    )
    protected = spark.createDataFrame(
        [(r["year"], r["app_id"], r["race"], None, r["sex"]) for r in rows],
        "year int, app_id long, applicant_race_name_1 string, applicant_ethnicity_name string, applicant_sex_name string",
    )
    filings = spark.createDataFrame([("legacy", r["year"], r["app_id"], r["lender"]) for r in rows], "source string, year int, app_id long, lender_key string")
    pairs = spark.createDataFrame(PAIRS, "attribute string, majority_group string, minority_group string")
    got = CF.comparable_files(model, protected, filings, pairs, str(tmp_path), strip_points)
    want = searched(rows)
    assert sorted(map(tuple, got.collect())) == want
    assert max(w[5] for w in want) > 50 and min(w[5] for w in want) == 0
    assert not CF.comparable_files(model.limit(0), protected, filings, pairs, f"{tmp_path}/none").collect()
