import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.operators import explain as E
from loanlens.operators.scoring import fixed_score_of


def _pairs(spark):
    return spark.createDataFrame([("a_vs_b", 2008, 2024)], "comparison string, year_a int, year_b int")


def test_integrated_gradients_and_shapley_add_up(spark):
    rows = [(2008, i, float(3 + i % 5), float(4 + i % 3), None if i % 4 == 0 else float(80 + 5 * i)) for i in range(40)]
    df = spark.createDataFrame(rows, "year int, app_id bigint, log_income double, log_loan_amount double, tract_to_msamd_income double")
    base = spark.createDataFrame([(2008, 4.0, 5.0, 100.0)], "year int, log_income double, log_loan_amount double, tract_to_msamd_income double")
    w = {"log_income": 1.0, "log_loan_amount": -1.0, "tract_to_msamd_income": 0.01}
    ig = E.linear_integrated_gradients(df, w, 1.0, base, centers={"tract_to_msamd_income": 100.0}, fill={"tract_to_msamd_income": 100.0})
    sums = ig.groupBy("app_id").agg(F.sum("attribution").alias("s"))
    feats = {f: F.col(f) for f in w}
    target = df.select("app_id", (fixed_score_of(feats) - fixed_score_of({"log_income": F.lit(4.0), "log_loan_amount": F.lit(5.0), "tract_to_msamd_income": F.lit(100.0)})).alias("t"))
    for r in sums.join(target, "app_id").collect():
        assert r["s"] == pytest.approx(r["t"], abs=1e-12)
    shap = E.exact_shapley(df.where("app_id < 10"), df.where("app_id >= 30").drop("app_id"), list(w), fixed_score_of)
    tot = shap.groupBy("app_id").agg((F.sum("attribution") + F.max("base")).alias("s"))
    score = df.select("app_id", fixed_score_of(feats).alias("f"))
    for r in tot.join(score, "app_id").collect():
        assert r["s"] == pytest.approx(r["f"], abs=1e-12)


def test_top_reasons_and_global_importance(spark):
    rows = [(2008, 1, "a", 1.0, 0.1), (2008, 1, "b", 1.0, -0.3), (2008, 1, "c", 1.0, 0.3), (2008, 2, "a", 1.0, 0.0)]
    attr = spark.createDataFrame(rows, "year int, app_id bigint, feature string, value double, attribution double")
    top = [(r["rank"], r["feature"]) for r in E.top_reasons(attr, k=2).where("app_id = 1").orderBy("rank").collect()]
    assert top == [(1, "b"), (2, "c")]
    g = {r["feature"]: (r["rank"], r["direction"]) for r in E.global_importance(attr).collect()}
    assert g["b"] == (1, "lowers") and g["c"] == (2, "raises") and g["a"] == (3, "raises")
