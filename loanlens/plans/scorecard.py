"""Scorecard job: WOE-encode, fit, calibrate and score every year at once.

Per year: monotone bins and category WOE are fitted on the training split,
features below the IV cut are dropped, a class-weighted L2 logistic
regression is fitted on the WOE design by distributed Newton steps, Platt
scaling is fitted on the calibration split, and every row is scored with the
calibrated approval probability. All fitted state is written as small
Parquet tables under the job folder, so later scoring needs no refit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.functions.columns import sigmoid
from loanlens.operators import encoding as EN
from loanlens.operators import metrics as M
from loanlens.operators import models as MD
from loanlens.operators.prepare import leakage_guard
from loanlens.session import ship_package
from loanlens.sources import ledger
from loanlens.sources.tables import write_table

L2 = 1.0 / 512.0
FEATURES = spec.MODEL_FEATURES
TERMS = (*FEATURES, "intercept")


@dataclass(frozen=True)
class ScorecardPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def design(encoded: DataFrame, prefix: str = "woe_") -> DataFrame:
    """Rows with ``_x`` = the 15 WOE values (0 when not kept) and a constant 1."""
    return encoded.withColumn("_x", F.array(*[F.col(f"{prefix}{f}") for f in FEATURES], F.lit(1.0)))


def fit_weighted_logistic(spark: SparkSession, train_design: DataFrame, l2: float = L2, tol: float = 1e-10) -> DataFrame:
    """Class-weighted L2 logistic regression per year; returns (year, term, coef) for all terms.

    Each step reads ``train_design`` again. A stored design is a few bytes a row,
    while rows kept in memory would be many times that in every task.
    """
    weights = MD.class_weights(train_design).select("year", spec.TARGET, "weight")
    # Two rows per year, so that no step counts the classes again.
    weights = spark.createDataFrame(weights.collect(), weights.schema)
    rows = train_design.join(F.broadcast(weights), on=["year", spec.TARGET]).select(
        "year", "_x", F.col(spec.TARGET).cast("double").alias("_y"), "weight"
    )
    d = len(TERMS)
    fit = MD.newton_logistic(spark, rows, ["year"], d, weight="weight", l2=l2, penalized=[True] * (d - 1) + [False], tol=tol)
    schema = T.StructType(
        [T.StructField("year", T.IntegerType()), T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType())]
    )
    data = [(int(g[0]), t, float(b)) for g, beta in fit.items() for t, b in zip(TERMS, beta)]
    return spark.createDataFrame(data, schema)


def coefficient_rows(coefs: DataFrame, params: DataFrame) -> DataFrame:
    """Coefficients of the intercept and the kept features only."""
    kept = EN.kept_features(params).withColumnRenamed("feature", "term")
    slopes = coefs.join(F.broadcast(kept), on=["year", "term"], how="left_semi")
    return coefs.where(F.col("term") == "intercept").unionByName(slopes)


def raw_scores(design_rows: DataFrame, coefs: DataFrame) -> DataFrame:
    """Uncalibrated probability ``s(w . x)`` with the year's coefficients."""
    vec = coefs.groupBy("year").agg(
        F.array(*[F.coalesce(F.max(F.when(F.col("term") == t, F.col("coef"))), F.lit(0.0)) for t in TERMS]).alias("_beta")
    )
    # One coefficient vector per year: a bounded broadcast.
    j = design_rows.join(F.broadcast(vec), on="year", how="inner")
    z = F.lit(0.0)
    for i in range(len(TERMS)):
        z = z + F.col("_x")[i] * F.col("_beta")[i]
    return j.withColumn("raw_score", sigmoid(z)).drop("_beta")


def fit_and_score(spark: SparkSession, modeled: DataFrame, out_root: str, l2: float = L2, iv_cut: float = 0.02) -> ScorecardPaths:
    """Write bins, WOE, selection, coefficients, calibrator and scores of every year."""
    paths = ScorecardPaths(out_root)
    leakage_guard(modeled)
    train = modeled.where(F.col("split") == "train")

    write_table(EN.monotonic_bins(train), paths.bins)
    bins = spark.read.parquet(paths.bins)
    write_table(EN.bin_table(train, bins), paths.bin_table)
    bin_tab = spark.read.parquet(paths.bin_table)
    write_table(EN.category_woe(train), paths.category_woe)
    cat_woe = spark.read.parquet(paths.category_woe)
    cat_iv = EN.category_iv(train)
    write_table(EN.select_by_iv(bin_tab, cat_iv, iv_cut), paths.selection)
    selection = spark.read.parquet(paths.selection)
    write_table(EN.woe_parameters(bin_tab, bins, cat_woe, selection), paths.woe_parameters)
    params = spark.read.parquet(paths.woe_parameters)
    EN.require_features(params)

    encoded = design(EN.woe_columns(modeled, params))
    write_table(encoded.select("year", "app_id", "split", "validation", spec.TARGET, "_x"), paths.design, ["year"])
    rows = spark.read.parquet(paths.design)

    coefs = fit_weighted_logistic(spark, rows.where(F.col("split") == "train"), l2)
    write_table(coefs, paths.coefficients_all)
    write_table(coefficient_rows(spark.read.parquet(paths.coefficients_all), params), paths.coefficients)

    scored = raw_scores(rows, spark.read.parquet(paths.coefficients_all)).select(
        "year", "app_id", "split", F.col(spec.TARGET).alias("label"), F.lit("scorecard").alias("model"), F.col("raw_score").alias("score")
    )
    write_table(scored, paths.raw_scores, ["year"])
    raw = spark.read.parquet(paths.raw_scores)
    platt = MD.fit_platt(spark, raw.where(F.col("split") == "calibration"))
    write_table(platt, paths.calibrator)
    calibrated = MD.calibrate(raw, spark.read.parquet(paths.calibrator)).select(
        "year", "app_id", "model", "split", "label", F.col("calibrated").alias("score"), F.col("score").alias("raw_score")
    )
    write_table(calibrated, paths.scores, ["year"])
    return paths


def score_stored(rows: DataFrame, params: DataFrame, coefs: DataFrame, platt: DataFrame) -> DataFrame:
    """``rows`` with the calibrated ``score`` of the stored scorecard of their ``year``."""
    raw = raw_scores(design(EN.woe_columns(rows, params)), coefs).drop("_x").withColumnRenamed("raw_score", "score")
    return MD.calibrate(raw.withColumn("model", F.lit("scorecard")), platt).drop("score", "model").withColumnRenamed("calibrated", "score")


def scorecard_job(spark: SparkSession, modeled: DataFrame, out_root: str, l2: float = L2, iv_cut: float = 0.02) -> ScorecardPaths:
    """Fit and score every year, and record its test metrics in the job's ledger."""
    started = ledger.now()
    paths = fit_and_score(spark, modeled, out_root, l2, iv_cut)
    test = spark.read.parquet(paths.scores).where(F.col("split") == "test")
    report = M.auc_gini(test).join(M.ks_statistic(test), on=["year", "model"]).collect()
    finished = ledger.now()
    ledger.record_runs(
        spark,
        paths.ledger,
        [
            ledger.run_row(
                "scorecard", int(r["year"]), "ok", started, finished,
                params={"l2": l2, "iv_cut": iv_cut}, metrics={"auc": r["auc"], "ks": r["ks"]},
            )
            for r in report
        ],
    )
    return paths


def bootstrap_coefficients(
    spark: SparkSession, design_train: DataFrame, coefs_all: DataFrame, params: DataFrame, b: int = 100, cap: int = 100_000, l2: float = L2
) -> DataFrame:
    """Refit the slopes on ``b`` resamples of each year's training rows.

    Resamples come from ``bootstrap_resample`` (size min(n, cap)); each
    (year, b) group holds at most ``cap`` distinct rows, and its refit is a
    warm-started Newton solve on those rows with class weights recomputed
    from the resample. Only kept features are returned.
    """
    from loanlens.operators.sampling import bootstrap_resample

    ship_package(spark)
    draws = bootstrap_resample(design_train.select("year", "app_id"), b=b, cap=cap, partitions=spark.sparkContext.defaultParallelism)
    inputs = design_train.select("year", "app_id", F.col(spec.TARGET).alias("label"), F.slice("_x", 1, len(FEATURES)).alias("x"))
    # Training rows grow with the data, so they are never broadcast.
    rows = draws.join(inputs.hint("merge"), on=["year", "app_id"])
    init = {}
    for r in coefs_all.collect():
        init.setdefault(int(r["year"]), {})[r["term"]] = float(r["coef"])
    init_vec = {y: [d.get(t, 0.0) for t in TERMS] for y, d in init.items()}
    schema = T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("b", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("slope", T.DoubleType()),
            T.StructField("resample_size", T.LongType()),
        ]
    )
    fitted = rows.select(F.col("year").cast("int"), "b", "times", "label", "x").groupBy("year", "b").applyInPandas(
        MD.bootstrap_slopes_fn(FEATURES, l2, init_vec), schema
    )
    return fitted.join(F.broadcast(EN.kept_features(params)), on=["year", "feature"], how="left_semi")


def coefficient_stability(replicates: DataFrame) -> DataFrame:
    """Median, quartiles, 1.5 IQR whiskers and 95% interval of bootstrap slopes."""
    q = replicates.groupBy("year", "feature").agg(
        F.percentile("slope", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.025, 0.975)])).alias("_q")
    )
    j = replicates.join(q, on=["year", "feature"])
    iqr = F.col("_q")[2] - F.col("_q")[0]
    lo_fence = F.col("_q")[0] - F.lit(1.5) * iqr
    hi_fence = F.col("_q")[2] + F.lit(1.5) * iqr
    agg = j.groupBy("year", "feature", "_q").agg(
        F.min(F.when(F.col("slope") >= lo_fence, F.col("slope"))).alias("whisker_lo"),
        F.max(F.when(F.col("slope") <= hi_fence, F.col("slope"))).alias("whisker_hi"),
    )
    med = F.col("_q")[1]
    return agg.select(
        F.col("year").cast("int"),
        "feature",
        med.alias("median"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[2].alias("q3"),
        "whisker_lo",
        "whisker_hi",
        F.col("_q")[3].alias("ci_lo"),
        F.col("_q")[4].alias("ci_hi"),
        F.signum(med).cast("int").alias("sign"),
        ((F.col("_q")[3] > 0) | (F.col("_q")[4] < 0)).alias("excludes_zero"),
    )
