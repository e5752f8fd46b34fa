import math

from pyspark.sql import functions as F

from loanlens.operators import sampling as S


def _rows(spark, n_pos, n_neg, year=2008):
    data = [(year, i, 1) for i in range(n_pos)] + [(year, 10_000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(data, "year int, app_id bigint, loan_status int")


def test_split_sizes_follow_the_ceilings(spark):
    df = _rows(spark, 37, 11).repartition(5)
    out = S.stratified_split(df).collect()
    assert len(out) == 48
    for label, n in ((1, 37), (0, 11)):
        part = [r for r in out if r["loan_status"] == label]
        r = math.ceil(3 * n / 10)
        c = math.ceil(r / 3)
        assert sum(x["split"] == "train" for x in part) == n - r
        assert sum(x["split"] == "test" for x in part) == r - c
        assert sum(x["split"] == "calibration" for x in part) == c
        assert sum(x["validation"] for x in part) == math.ceil((n - r) / 10)
        assert all(x["split"] == "train" for x in part if x["validation"])


def test_split_does_not_depend_on_partitioning(spark):
    df = _rows(spark, 60, 40)
    a = {(r["app_id"], r["split"], r["validation"]) for r in S.stratified_split(df.repartition(1)).collect()}
    b = {(r["app_id"], r["split"], r["validation"]) for r in S.stratified_split(df.repartition(9)).collect()}
    assert a == b


def test_sample_cap_and_balance(spark):
    df = _rows(spark, 300, 20)
    assert S.sample_rows(df, n=50).count() == 50
    bal = S.sample_rows(df, balanced=True, per_class=25).groupBy("loan_status").count().collect()
    assert {r["loan_status"]: r["count"] for r in bal} == {1: 25, 0: 20}


def test_bags_hold_quota_without_repeats(spark):
    df = _rows(spark, 800, 400)
    bags = S.stratified_bags(df, k=3, fraction=0.15, floor=100)
    sizes = {r["bag"]: r["count"] for r in bags.groupBy("bag").count().collect()}
    assert set(sizes) == {1, 2, 3}
    assert all(abs(v - 180) <= 2 for v in sizes.values())
    assert bags.select("bag", "app_id").distinct().count() == bags.count()
    first = {r["app_id"] for r in bags.where("bag = 1").collect()}
    second = {r["app_id"] for r in bags.where("bag = 2").collect()}
    assert first != second


def test_bootstrap_sizes_and_mean_share(spark):
    df = _rows(spark, 70, 30)
    reps = S.bootstrap_resample(df.select("year", "app_id"), b=50, cap=60)
    per_b = {r["b"]: r["s"] for r in reps.groupBy("b").agg(F.sum("times").alias("s")).collect()}
    assert set(per_b) == set(range(1, 51)) and set(per_b.values()) == {60}
    mean_times = reps.groupBy("app_id").agg((F.sum("times") / 50).alias("m")).agg(F.avg("m")).collect()[0][0]
    assert mean_times > 0


def test_resamples_never_broadcast_the_rows(spark):
    reps = S.bootstrap_resample(_rows(spark, 70, 30).select("year", "app_id"), b=5, cap=60)
    assert reps.agg(F.sum("times")).first()[0] == 300
    last_join = next(line for line in reps._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "SortMergeJoin" in last_join and "row_idx" in last_join


def test_split_looks_for_the_ends_of_its_parts_without_shuffling_the_table(spark):
    plan = S.stratified_split(_rows(spark, 70, 30))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan.split("BroadcastExchange")[0]


def test_split_keeps_rows_without_a_key(spark):
    rows = _rows(spark, 9, 5).unionByName(spark.createDataFrame([(2008, None, 1)], "year int, app_id bigint, loan_status int"))
    assert sorted(r["split"] for r in S.stratified_split(rows).collect()) == ["calibration"] * 2 + ["test"] * 3 + ["train"] * 10
