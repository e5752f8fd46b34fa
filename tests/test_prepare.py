import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from loanlens.operators import prepare as P
from loanlens.plans import sql_text
from loanlens.sources.registers import load_table, read_modern


def test_winsor_bounds_golden(spark):
    df = spark.createDataFrame([(2008, r) for r in (1.0, 2.0, 4.0, 10.0)], "year int, ratio double")
    b = P.ratio_bounds(df, "ratio").collect()[0]
    assert b["lo"] == pytest.approx(1.03) and b["hi"] == pytest.approx(9.82)


def test_prepared_rows_match_reference_sql(spark, duck):
    got = P.prepare(*[load_table(spark, SMALL, n) for n in ("lar_legacy", "lar_modern", "codebook")]).toPandas()
    want = duck.execute(sql_text.PREPARED_SQL).df()
    assert len(got) == len(want) > 0
    key = ["year", "app_id"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    for c in g.columns:
        if g[c].dtype.kind == "f":
            assert ((g[c] - w[c]).abs().fillna(0) < 1e-9).all(), c
            assert (g[c].isna() == w[c].isna()).all(), c
        else:
            assert ((g[c] == w[c]) | (g[c].isna() & w[c].isna())).all(), c


def test_odd_rows_prepare_to_unique_keys(spark):
    prep = P.prepare(*[load_table(spark, ODD, n) for n in ("lar_legacy", "lar_modern", "codebook")])
    n = prep.count()
    assert n > 0
    assert prep.select("year", "app_id").distinct().count() == n
    assert prep.where(F.col("loan_to_income").isNull() | F.col("loan_amount_000s").isNull()).count() == 0


def test_codes_and_co_applicant_rules(spark):
    # Made-up modern rows covering padded, decimal and unknown codes.
    rows = [
        (2019, 1, " 1.0", "5", None, "Single Family (1-4 Units):Site-Built"),
        (2019, 2, "31", None, "2", "Multifamily:Manufactured"),
        (2019, 3, "7", None, None, "unknown text"),
    ]
    df = spark.createDataFrame(rows, "year int, app_id bigint, loan_purpose string, co_applicant_sex string, coapplicant_sex string, derived_dwelling_category string")
    codebook = load_table(spark, SMALL, "codebook")
    for c in ("lien_status", "occupancy_type", "loan_type", "preapproval"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = P.decode(df, codebook).withColumn("co", P.co_applicant_flag_modern(F.coalesce("co_applicant_sex", "coapplicant_sex")))
    got = {r["app_id"]: (r["loan_purpose_name"], r["property_type_name"], r["co"]) for r in out.collect()}
    assert got[1] == ("Home purchase", "One-to-four family dwelling (other than manufactured housing)", 0)
    assert got[2] == ("Refinancing", "Multifamily dwelling", 1)
    assert got[3] == (None, None, 0)
    legacy = spark.createDataFrame([("No co-applicant",), ("Female",), (None,)], "t string")
    assert [r["f"] for r in legacy.select(P.co_applicant_flag_legacy("t").alias("f")).collect()] == [0, 1, 1]


def test_modern_read_requires_a_co_applicant_header(spark):
    df = spark.createDataFrame([(2019, 1)], "year int, app_id bigint")
    with pytest.raises(ValueError):
        read_modern(df)


def test_leakage_guard(spark):
    df = spark.createDataFrame([(1, 2.0)], "app_id bigint, rate_spread double")
    with pytest.raises(P.LeakageError):
        P.leakage_guard(df)
    assert P.leaked_columns(["a", "interest_rate", "loan_term"]) == ["loan_term", "interest_rate"]


def test_latest_records_are_not_sorted_before_the_shuffle(spark):
    rows = spark.createDataFrame([(2010, 1, 5, "a"), (2010, 1, 7, "b"), (2010, 2, 5, "c"), (2010, 2, 5, "c")], "year int, app_id long, filed_at int, text string")
    latest = P.latest_records(rows, ["year", "app_id"], ["filed_at"])
    assert sorted(tuple(r) for r in latest.collect()) == [(2010, 1, 7, "b"), (2010, 2, 5, "c")]
    below = P.latest_records(rows, ["year", "app_id"], ["filed_at"])._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Sort" not in below


def test_tasks_that_sort_filings_follow_the_number_of_rows(spark, monkeypatch):
    rows = spark.range(90).selectExpr("2010 AS year", "id AS app_id", "1 AS filed_at", "'same text in every row' AS text")
    monkeypatch.setattr(P, "ROWS_PER_SORT", 3)
    latest = P.latest_records(rows, ["year", "app_id"], ["filed_at"])
    assert latest.count() == 90
    # A number given for the shuffle keeps Spark from joining parts that are small only while compressed.
    assert "30), REPARTITION_BY_NUM" in latest._jdf.queryExecution().executedPlan().toString()
