import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import encoding as EN


def test_category_woe_and_iv_golden(spark):
    rows = [(2008, "A", 1)] * 3 + [(2008, "A", 0)] + [(2008, "B", 1)] + [(2008, "B", 0)] * 3
    df = spark.createDataFrame(rows, "year int, cat string, loan_status int")
    woe = {r["value"]: r["woe"] for r in EN.category_woe(df, ["cat"]).collect()}
    assert woe["A"] == pytest.approx(np.log(2)) and woe["B"] == pytest.approx(-np.log(2))
    iv = EN.category_iv(df, ["cat"]).collect()[0]["iv"]
    assert iv == pytest.approx(0.677838, abs=1e-6)


def _brute_force(e, m, E, M, share):
    P = len(e)
    n = e.sum() + m.sum()
    best = None
    for k in range(P):
        for cuts in itertools.combinations(range(1, P), k):
            b = [0, *cuts, P]
            be = np.array([e[b[i]:b[i + 1]].sum() for i in range(len(b) - 1)])
            bm = np.array([m[b[i]:b[i + 1]].sum() for i in range(len(b) - 1)])
            cnt = be + bm
            if (cnt < share * n).any():
                continue
            rate = be / cnt
            d = np.diff(rate)
            if not ((d >= 0).all() or (d <= 0).all()):
                continue
            iv = EN._iv_term(be, bm, E, M).sum()
            cand = (iv, len(b) - 1)
            if best is None or cand[0] > best[0] + 1e-12 or (abs(cand[0] - best[0]) <= 1e-12 and cand[1] < best[1]):
                best = cand
    return best


def test_monotone_partition_matches_brute_force():
    rnd = random.Random(11)
    for _ in range(25):
        P = rnd.randint(2, 9)
        e = np.array([rnd.randint(0, 30) for _ in range(P)], dtype=float)
        m = np.array([rnd.randint(0, 30) for _ in range(P)], dtype=float)
        E, M = e.sum() + 5, m.sum() + 5
        b = EN.best_monotone_partition(e, m, E, M, 0.05)
        be = np.array([e[b[i]:b[i + 1]].sum() for i in range(len(b) - 1)])
        bm = np.array([m[b[i]:b[i + 1]].sum() for i in range(len(b) - 1)])
        want = _brute_force(e, m, E, M, 0.05)
        assert EN._iv_term(be, bm, E, M).sum() == pytest.approx(want[0], abs=1e-12)
        assert len(b) - 1 == want[1]


def test_bins_respect_size_and_trend(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(2000):
        x = rnd.gauss(0, 1)
        rows.append((2008, x if i % 50 else None, int(rnd.random() < 1 / (1 + np.exp(-2 * x)))))
    df = spark.createDataFrame(rows, "year int, f double, loan_status int")
    bins = EN.monotonic_bins(df, ["f"])
    table = EN.bin_table(df, bins, ["f"]).where("bin > 0").orderBy("bin").collect()
    n = sum(r["count"] for r in table)
    assert all(r["count"] >= 0.05 * n for r in table)
    rates = [r["event_rate"] for r in table]
    assert rates == sorted(rates) or rates == sorted(rates, reverse=True)
    assert len(table) >= 3


def test_impute_and_standardize_golden(spark):
    df = spark.createDataFrame([(2008, v) for v in (1.0, 2.0, 4.0, 10.0, None)], "year int, f double")
    med = EN.impute_parameters(df, ["f"]).collect()[0]["median"]
    assert med == 3.0
    filled = EN.impute_columns(df, EN.impute_parameters(df, ["f"]), ["f"])
    assert sorted(r["f"] for r in filled.collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]
    four = spark.createDataFrame([(2008, v) for v in (1.0, 2.0, 4.0, 10.0)], "year int, f double")
    p = EN.standardize_parameters(four, ["f"]).collect()[0]
    assert p["mean"] == pytest.approx(4.25) and p["sd"] == pytest.approx(3.491060, abs=1e-6)


def test_index_codes_with_sentinels(spark):
    train = spark.createDataFrame([(2008, "b"), (2008, "a"), (2008, None)], "year int, c string")
    vocab = EN.category_vocabulary(train, ["c"])
    codes = {r["value"]: r["code"] for r in vocab.collect()}
    assert codes == {"__MISSING__": 0, "__UNKNOWN__": 1, "a": 2, "b": 3}
    rows = spark.createDataFrame([(2008, "a"), (2008, "zzz"), (2008, None)], "year int, c string")
    got = [r["idx_c"] for r in EN.index_columns(rows, vocab, ["c"]).collect()]
    assert got == [2, 1, 0]


def test_bins_are_counted_in_one_pass(spark):
    """Nulls, values on an edge, a bin without rows and a year that the bins don't know; the rows are read once for all counts."""
    rows = [(2008, x, y) for x, y in [(None, 1), (None, 0), (1.0, 1), (2.0, 0), (2.5, 1), (float("nan"), 0)]] + [(2009, 1.0, 1)]
    train = spark.createDataFrame(rows, "year int, amount double, loan_status int")
    bins = spark.createDataFrame(
        [(2008, "amount", 1, None, 2.0), (2008, "amount", 2, 2.0, 3.0), (2008, "amount", 3, 3.0, 4.0), (2008, "amount", 4, 4.0, None)],
        "year int, feature string, bin int, lo double, hi double",
    )
    table = EN.bin_table(train, bins, features=["amount"])
    found = {r["bin"]: (r["count"], r["e"], r["m"]) for r in table.collect()}
    assert found == {0: (2, 1, 1), 1: (1, 1, 0), 2: (2, 1, 1), 3: (0, 0, 0), 4: (1, 0, 1)}
    assert table._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
