"""Named queries over one data folder.

Each function takes ``(spark, data_dir)``, reads the folder's tables (or the
stages the library builds from them) and returns a DataFrame without
collecting it. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.functions.columns import parse_number
from loanlens.operators import challenger as CH
from loanlens.operators import comparators as CF
from loanlens.operators import disparity as DS
from loanlens.operators import encoding as EN
from loanlens.operators import explain as E
from loanlens.operators import lenders as LD
from loanlens.operators import metrics as M
from loanlens.operators import models as MD
from loanlens.operators import prepare as P
from loanlens.operators import profile as PR
from loanlens.operators import resampling as RS
from loanlens.operators import sampling as S
from loanlens.plans import challenger as CJ
from loanlens.plans import full_audit as FA
from loanlens.plans import scorecard as SC
from loanlens.plans import stages as ST
from loanlens.plans.context import Context, materialize
from loanlens.sources import ledger
from loanlens.sources import registers as R
from loanlens.sources.tables import read_processed as _read_processed
from loanlens.sources.tables import write_table
from loanlens.streaming import filings as FL

# ---------------------------------------------------------------- scans


def read_legacy_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows as stored text: year, app_id and the 15 wanted columns."""
    return R.read_legacy(Context(spark, data_dir).legacy)


def read_modern_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern rows as stored text, with the two co-applicant headers unified."""
    return R.read_modern(Context(spark, data_dir).modern)


def read_typed_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-width legacy scan with declared column types."""
    return R.read_typed(Context(spark, data_dir).legacy)


def input_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent hash sum per register and year."""
    ctx = Context(spark, data_dir)
    return FL.fingerprint(ctx.legacy, "legacy").unionByName(FL.fingerprint(ctx.modern, "modern"))


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest submitted record per (source, app_id) with its restatement count."""
    ctx = Context(spark, data_dir)
    state = f"{ctx.root}/filings"
    FL.merge_batch_into(spark, state, FL.filing_records(ctx.legacy, "legacy"), 0, "legacy")
    return FL.latest_filings(FL.merge_batch_into(spark, state, FL.filing_records(ctx.modern, "modern"), 0, "modern"))


def lender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's share of a year's applications and approvals, with the year's HHI."""
    ctx = Context(spark, data_dir)
    filings = LD.latest_filing_lenders(ctx.legacy, ctx.modern)
    return LD.lender_concentration(filings, ctx.table("lenders"))


def lender_disparity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval gaps of each lender's own decisions that chance doesn't explain."""
    ctx = Context(spark, data_dir)
    filings = LD.latest_filing_lenders(ctx.legacy, ctx.modern)
    return DS.lender_disparity(ctx.model(), ctx.protected(), filings, ctx.table("lenders"), ctx.group_pairs())


def comparative_file_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every denied minority applicant, the same lender's approved majority applicants with no better finances."""
    ctx = Context(spark, data_dir)
    filings = LD.latest_filing_lenders(ctx.legacy, ctx.modern)
    return CF.comparable_files(ctx.model(), ctx.protected(), filings, ctx.group_pairs(), f"{ctx.root}/comparable_files")


def challenger_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the 15 features adds to the challenger's score of every test application."""
    return Context(spark, data_dir).challenger_attributions()


def label_break_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels that appear, vanish or jump in share when the layout changes."""
    return PR.label_breaks(Context(spark, data_dir).model())


# ---------------------------------------------------------------- preparation


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern numeric text parsed to doubles; junk becomes null."""
    m = Context(spark, data_dir).modern
    return m.select("app_id", *[parse_number(c).alias(c) for c in P.MODERN_NUMBERS])


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern codes mapped to legacy labels through the codebook."""
    ctx = Context(spark, data_dir)
    decoded = P.decode(ctx.modern, ctx.codebook)
    return decoded.select(
        "app_id",
        "loan_purpose_name",
        "lien_status_name",
        "owner_occupancy_name",
        "loan_type_name",
        "preapproval_name",
        "property_type_name",
    )


def co_applicant_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-applicant flag of every row of both registers."""
    ctx = Context(spark, data_dir)
    leg = ctx.legacy.select(
        F.lit("legacy").alias("source"), "app_id", P.co_applicant_flag_legacy("co_applicant_sex_name").alias("has_co_applicant")
    )
    mod = R.read_modern(ctx.modern).select(
        F.lit("modern").alias("source"), "app_id", P.co_applicant_flag_modern("co_applicant_sex").alias("has_co_applicant")
    )
    return leg.unionByName(mod)


def _harmonized_all(ctx: Context) -> DataFrame:
    return P.harmonize(R.read_legacy(ctx.legacy), R.read_modern(ctx.modern), ctx.codebook)


def harmonize_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register row under one schema with legacy names and units."""
    h = _harmonized_all(Context(spark, data_dir))
    return h.select(
        "year", "app_id", "action_taken", "loan_amount_000s", "applicant_income_000s", "loan_purpose_name", "applicant_race_name_1"
    )


def label_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved or denied rows of both registers with the binary target."""
    ctx = Context(spark, data_dir)
    out = None
    for source, df in (("legacy", ctx.legacy), ("modern", ctx.modern)):
        part = P.label_decisions(df.select("year", "app_id", "action_taken")).select(
            F.lit(source).alias("source"), "year", "app_id", spec.TARGET
        )
        out = part if out is None else out.unionByName(part)
    return out


def _complete(ctx: Context) -> DataFrame:
    return P.complete_cases(P.label_decisions(_harmonized_all(ctx)))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized, labelled rows with every required value present."""
    return _complete(Context(spark, data_dir)).select("year", "app_id")


def winsorized_loan_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-to-income clipped to each year's 1st and 99th percentiles.

    The complete rows are written once before the percentile passes read
    them, so the raw scan and code lookups run once, not once per pass.
    """
    ctx = Context(spark, data_dir)
    complete = materialize(spark, f"{ctx.root}/complete_cases", lambda: _complete(ctx))
    out = P.winsorized_loan_to_income(complete)
    return out.select("year", "app_id", "loan_to_income", "lo", "hi")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log amount, income and area income of every harmonized row."""
    out = P.log_features(_harmonized_all(Context(spark, data_dir)))
    return out.select("year", "app_id", "log_loan_amount", "log_income", "log_area_median_income")


def dti_band_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt-to-income text cleaned to numbers (band midpoints or values)."""
    ctx = Context(spark, data_dir)
    return P.dti_midpoints(ctx.modern.select("year", "app_id", "debt_to_income_ratio"), ctx.codebook).select(
        "year", "app_id", "dti"
    )


def leakage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-decision columns present in the raw modern register."""
    cols = Context(spark, data_dir).modern.columns
    leaked = P.leaked_columns(cols)
    schema = T.StructType([T.StructField("column_name", T.StringType())])
    return spark.createDataFrame([(c,) for c in leaked], schema)


def build_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or reuse) the model and protected tables; return them joined."""
    ctx = Context(spark, data_dir)
    return ctx.model().join(ctx.protected(), on=list(spec.KEY), how="inner").select(*P.PREPARED_COLUMNS)


def separate_protected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The protected table written beside the model table."""
    return Context(spark, data_dir).protected()


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year through loading, the decision filter and completeness."""
    return Context(spark, data_dir).funnel().select(
        F.col("year").cast("int"),
        "rows_loaded",
        "rows_after_action_filter",
        "rows_after_dropna",
        "rows_dropped_action_filter",
        "rows_dropped_na",
        "n_approved",
        "n_denied",
    )


def read_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table read back for all register years, with the target."""
    ctx = Context(spark, data_dir)
    path = ctx.build_paths.model
    years = sorted(r["year"] for r in ctx.model().select("year").distinct().collect())
    return _read_processed(spark, path, years=years, columns=[spec.TARGET]).select(
        F.col("year").cast("int"), "app_id", spec.TARGET
    )


# ---------------------------------------------------------------- ledger


def pending_stage_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and year pairs still to run, from the ledger of earlier runs."""
    runs = Context(spark, data_dir).table("stage_runs")
    return ledger.pending_stage_years(spark, runs)


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful run per stage and year, one row per metric."""
    return ledger.latest_runs(Context(spark, data_dir).table("stage_runs"))


# ---------------------------------------------------------------- splits and samples


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/20/10 split of the model table within (year, label)."""
    return Context(spark, data_dir).modeled().select("year", "app_id", spec.TARGET, "split", "validation")


def population_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes, total and approval rate per year."""
    m = Context(spark, data_dir).modeled()
    return m.groupBy("year").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"),
        F.count_if(F.col("split") == "calibration").cast("bigint").alias("n_calibration"),
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
        F.avg(F.col(spec.TARGET).cast("double")).alias("approval_rate"),
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform capped sample per year (20,000 rows) for explanations."""
    m = Context(spark, data_dir).model()
    return S.sample_rows(m.select("year", "app_id", spec.TARGET)).select("year", "app_id", spec.TARGET)


def stratified_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified 15% bags of each year's training rows."""
    m = Context(spark, data_dir).modeled()
    train = m.where((F.col("split") == "train") & ~F.col("validation")).select("year", "app_id", spec.TARGET)
    return S.stratified_bags(train).select("year", F.col("bag").cast("int"), "app_id", spec.TARGET)


def bootstrap_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 resamples with replacement of each year's training rows."""
    m = Context(spark, data_dir).modeled()
    train = m.where(F.col("split") == "train").select("year", "app_id")
    return S.bootstrap_resample(train, b=200, cap=100_000, partitions=spark.sparkContext.defaultParallelism)


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed stand-in scorecard scores for every model row."""
    return Context(spark, data_dir).fixed_scores()


# ---------------------------------------------------------------- evaluation


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and Gini of test scores per year and model."""
    return M.auc_gini(Context(spark, data_dir).test_scores())


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS separation of test scores per year and model."""
    return M.ks_statistic(Context(spark, data_dir).test_scores())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of test scores."""
    return M.roc_curve(Context(spark, data_dir).test_scores())


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points and average precision of test scores."""
    return M.pr_curve(Context(spark, data_dir).test_scores())


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1-maximizing grid threshold of test scores."""
    return M.best_f1_threshold(Context(spark, data_dir).test_scores())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of test decisions at 0.5."""
    return M.confusion_matrix(Context(spark, data_dir).test_scores())


def scorecard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of test scores, rounded."""
    return M.scorecard_metrics(Context(spark, data_dir).test_scores())


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration table of test scores in ten bins."""
    return M.reliability_bins(Context(spark, data_dir).test_scores())


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of test scores."""
    return M.brier_score(Context(spark, data_dir).test_scores())


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class density of test scores on 49 bins."""
    return M.score_density(Context(spark, data_dir).test_scores())


def fit_platt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt parameters fitted on the calibration split per year and model."""
    ctx = Context(spark, data_dir)
    cal = ctx.fixed_scores().where(F.col("split") == "calibration")
    return MD.fit_platt(spark, cal)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after Platt scaling with the calibration-split parameters."""
    ctx = Context(spark, data_dir)
    scores = ctx.fixed_scores()
    params = MD.fit_platt(spark, scores.where(F.col("split") == "calibration"))
    return MD.calibrate(scores, params).select("year", "app_id", "calibrated")


# ---------------------------------------------------------------- fairness


# ---------------------------------------------------------------- drift


def _abs_attr(ctx: Context) -> DataFrame:
    return ctx.fixed_attributions().select("year", "feature", F.abs("attribution").alias("x"))


# ---------------------------------------------------------------- explanations


def reference_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year medians and modal categories of the explanation sample."""
    ref = E.reference_point(Context(spark, data_dir).sample())
    return ref.select(F.col("year").cast("int"), "feature", "numeric_value", "category_value")


def integrated_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated gradients of the fixed scorecard for every sampled row."""
    return Context(spark, data_dir).fixed_attributions().withColumn("year", F.col("year").cast("int"))


def bootstrap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean |attribution| per feature on 200 resamples of explained rows."""
    return E.bootstrap_importance(Context(spark, data_dir).fixed_attributions())


def importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance with bootstrap interval, direction and display names."""
    ctx = Context(spark, data_dir)
    attr = ctx.fixed_attributions()
    return E.importance_summary(E.bootstrap_importance(attr), attr, ctx.table("feature_labels"))


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of the fixed scorecard against a background sample."""
    s = Context(spark, data_dir).fixed_shapley()
    return s.select(F.col("year").cast("int"), "app_id", "feature", "attribution", "base")


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top features by mean |attribution| per year."""
    return E.global_importance(Context(spark, data_dir).fixed_attributions())


def local_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of the first five denied and approved applicants per year."""
    ctx = Context(spark, data_dir)
    return E.local_examples(ctx.fixed_attributions(), ctx.model())


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason codes: each applicant's largest attributions."""
    return E.top_reasons(Context(spark, data_dir).fixed_attributions())


def strongest_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denied applicant pushed hardest toward denial, per year."""
    ctx = Context(spark, data_dir)
    return E.strongest_denial(ctx.fixed_shapley(), ctx.model())


def attribution_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value beside attribution for the top features of each year."""
    return E.attribution_points(Context(spark, data_dir).fixed_attributions())


# ---------------------------------------------------------------- profiles


def feature_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names and descriptions of the 15 model features."""
    ctx = Context(spark, data_dir)
    labels = ctx.table("feature_labels")
    names = spark.createDataFrame([(f,) for f in spec.MODEL_FEATURES], "feature string")
    return E.display_labels(names, labels).select("feature", "display_name", "description")


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of applicant income below 500 per year."""
    return PR.feature_histogram(Context(spark, data_dir).model())


def missingness_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rates of raw text columns among denials and approvals."""
    ctx = Context(spark, data_dir)
    out = None
    for source, df in (("legacy", ctx.legacy), ("modern", ctx.modern)):
        part = PR.missingness_by_outcome(P.label_decisions(df), source)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- scorecard


def _train(ctx: Context) -> DataFrame:
    return ctx.modeled().where(F.col("split") == "train")


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone IV-maximizing bins of the numeric features per year."""
    ctx = Context(spark, data_dir)
    return ctx.read(ctx.scorecard.bins).select(F.col("year").cast("int"), "feature", "bin", "lo", "hi")


def turning_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of the numeric features whose approval rates may have one peak or valley, with their rates and information values."""
    ctx = Context(spark, data_dir)
    train = ctx.modeled().where(F.col("split") == "train")
    bins = materialize(spark, f"{ctx.root}/turning_bins", lambda: EN.monotonic_bins(train, turns=1), partition_by=())
    return EN.bin_table(train, bins).join(bins, on=["year", "feature", "bin"], how="left").select(
        "year", "feature", "bin", "lo", "hi", "count", "event_rate", "woe", "iv"
    )


def bin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, WOE and IV per numeric bin on training rows."""
    ctx = Context(spark, data_dir)
    return ctx.read(ctx.scorecard.bin_table)


def category_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed WOE per category value on training rows."""
    ctx = Context(spark, data_dir)
    return ctx.read(ctx.scorecard.category_woe)


def category_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of each categorical feature on training rows."""
    return EN.category_iv(_train(Context(spark, data_dir)))


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV of every feature and whether it reaches 0.02."""
    ctx = Context(spark, data_dir)
    return ctx.read(ctx.scorecard.selection).select("year", "feature", "iv", "kept")


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE of each kept feature for every model row."""
    ctx = Context(spark, data_dir)
    params = ctx.read(ctx.scorecard.woe_parameters)
    EN.require_features(params)
    encoded = EN.woe_columns(ctx.model(), params)
    return EN.woe_long(encoded, params).select(F.col("year").cast("int"), "app_id", "feature", "woe")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights and positive weight per year."""
    return MD.class_weights(_train(Context(spark, data_dir)))


def fit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard coefficients (intercept and kept features) per year."""
    ctx = Context(spark, data_dir)
    return ctx.read(ctx.scorecard.coefficients).select(F.col("year").cast("int"), "term", "coef")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted training log loss of the scorecard with its L2 term."""
    ctx = Context(spark, data_dir)
    sc = ctx.scorecard
    raw = ctx.read(sc.raw_scores).where(F.col("split") == "train")
    weights = MD.class_weights(raw.withColumnRenamed("label", spec.TARGET))
    loss = MD.weighted_log_loss(raw, weights, ctx.read(sc.coefficients))
    return loss.select(F.col("year").cast("int"), "loss")


def bootstrap_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard slopes refitted on 100 resamples of each year's training rows."""
    ctx = Context(spark, data_dir)
    sc = ctx.scorecard
    path = f"{sc.root}/bootstrap_coefficients"

    def make() -> DataFrame:
        train = ctx.read(sc.design).where(F.col("split") == "train")
        return SC.bootstrap_coefficients(spark, train, ctx.read(sc.coefficients_all), ctx.read(sc.woe_parameters))

    return materialize(spark, path, make, partition_by=()).select("year", "b", "feature", "slope", "resample_size")


def slope_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the scorecard's slopes over 200 resamples of all training rows, in one pass over them."""
    ctx = Context(spark, data_dir)
    sc = ctx.scorecard
    train = ctx.read(sc.design).where(F.col("split") == "train")
    slopes = RS.resampled_slopes(spark, train, ctx.read(sc.coefficients_all), SC.TERMS, SC.L2)
    kept = slopes.join(F.broadcast(EN.kept_features(ctx.read(sc.woe_parameters))), on=["year", "feature"], how="left_semi")
    return SC.coefficient_stability(materialize(spark, f"{sc.root}/resampled_slopes", lambda: kept, partition_by=()))


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the bootstrap slopes per year and feature."""
    return SC.coefficient_stability(bootstrap_coefficients(spark, data_dir))


def scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated scorecard score for every model row."""
    ctx = Context(spark, data_dir)
    return ctx.scorecard_scores().select(F.col("year").cast("int"), "app_id", "split", "label", "score")


# ---------------------------------------------------------------- challenger encoders


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with nulls filled by the year's training median."""
    ctx = Context(spark, data_dir)
    med = EN.impute_parameters(_train(ctx))
    filled = EN.impute_columns(ctx.model(), med)
    return E.unpivot(filled, ["year", "app_id"], spec.BINNED_FEATURES).select(F.col("year").cast("int"), "app_id", "feature", "value")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numeric features standardized with training mean and sd."""
    ctx = Context(spark, data_dir)
    m = ctx.modeled()
    med = EN.impute_parameters(m.where(F.col("split") == "train"))
    filled = EN.impute_columns(m, med)
    params = EN.standardize_parameters(filled.where(F.col("split") == "train"))
    z = EN.standardize_columns(filled, params, prefix="z_")
    long = E.unpivot(z, ["year", "app_id"], [f"z_{f}" for f in spec.BINNED_FEATURES], value="z")
    return long.select(F.col("year").cast("int"), "app_id", F.regexp_replace("feature", "^z_", "").alias("feature"), "z")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based category codes learned on training rows, with sentinels."""
    ctx = Context(spark, data_dir)
    vocab = EN.category_vocabulary(_train(ctx))
    idx = EN.index_columns(ctx.model(), vocab, prefix="idx_")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"idx_{f}").alias("code")) for f in spec.CATEGORICAL_FEATURES])
    return idx.select(F.col("year").cast("int"), "app_id", F.explode(pairs).alias("_p")).select("year", "app_id", "_p.feature", "_p.code")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature roles and vocabulary sizes per year."""
    train = _train(Context(spark, data_dir))
    return EN.feature_summary(EN.category_vocabulary(train), train.select("year").distinct())


# ---------------------------------------------------------------- challenger


def challenger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble score and member spread for every model row."""
    s = Context(spark, data_dir).challenger_scores()
    return s.select(F.col("year").cast("int"), "app_id", "split", "label", "score", "uncertainty")


def fit_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted members: size, seed, settings and selected round per year."""
    ctx = Context(spark, data_dir)
    paths = ctx.challenger
    members = ctx.read(paths.members).select(
        "year", "member", "d", "hidden", "seed", "damping", "weight_decay", F.size("params").alias("n_params")
    )
    stops = CH.early_stopping(ctx.read(paths.history))
    return members.join(stops, on=["year", "member"], how="left")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round, best validation AUC and stopping round of each member."""
    ctx = Context(spark, data_dir)
    return CH.early_stopping(ctx.read(ctx.challenger.history))


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble score from the long table of member probabilities."""
    ctx = Context(spark, data_dir)
    paths = ctx.challenger
    params, dims, by_year = CJ.load_members(spark, paths.members)
    design = ctx.read(paths.design)
    member_rows = CH.member_probabilities(design, params, dims, by_year)
    return CH.ensemble_score(member_rows).select(F.col("year").cast("int"), "app_id", "score", "uncertainty", "n_members")


def _two_models(ctx: Context) -> DataFrame:
    cols = ["year", "app_id", "model", "split", "label", "score"]
    return ctx.scorecard_scores().select(*cols).unionByName(ctx.challenger_scores().select(*cols))


def model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger minus scorecard test AUC in basis points per year, with era."""
    test = _two_models(Context(spark, data_dir)).where(F.col("split") == "test")
    return M.model_lift(M.auc_gini(test))


def metric_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS, Gini and Brier of both models per scorecard year."""
    test = _two_models(Context(spark, data_dir)).where(F.col("split") == "test")
    return M.metric_trajectory(test)


def _challenger_attributions(ctx: Context) -> DataFrame:
    """Integrated gradients of the challenger on the capped explanation sample."""
    paths = ctx.challenger
    return materialize(ctx.spark, f"{paths.root}/attributions", lambda: CJ.explain_sample(ctx.spark, paths, ctx.sample()), partition_by=())


def explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger explanations: importance with intervals; writes replicates and local examples."""
    ctx = Context(spark, data_dir)
    attr = _challenger_attributions(ctx)
    root = f"{ctx.challenger.root}/explanations"
    write_table(E.bootstrap_importance(attr), f"{root}/replicates")
    reps = spark.read.parquet(f"{root}/replicates")
    write_table(E.local_examples(attr, ctx.model()), f"{root}/local_examples")
    write_table(E.importance_summary(reps, attr, ctx.table("feature_labels")), f"{root}/importance")
    return spark.read.parquet(f"{root}/importance")


def full_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage of the audit for every year, in a new folder; returns each pair's latest ledger entry."""
    ctx = Context(spark, data_dir)
    store = ST.StageStore(spark, f"{ctx.root}/audits/{secrets.token_hex(8)}")
    FA.run_audit(store, ctx.legacy, ctx.modern, ctx.codebook, ctx.table("feature_labels"), ctx.year_pairs(), ctx.group_pairs())
    return FA.audit_report(store)
