"""From raw register text to the cleaned, labelled model table.

The stages are small column-level operators composed into one lazy plan over
all years. Only two steps shuffle: keeping each application's latest filing
(grouped by key) and the per-year percentile bounds of the loan-to-income
ratio (a grouped aggregate whose one-row-per-year result is broadcast back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import log1p_floor, parse_number
from loanlens.functions.ranking import percentiles
from loanlens.sources.registers import read_legacy, read_modern

# Numeric text columns of each layout.
LEGACY_NUMBERS = (
    "loan_amount_000s",
    "applicant_income_000s",
    "tract_to_msamd_income",
    "hud_median_family_income",
)
MODERN_NUMBERS = (
    "loan_amount",
    "income",
    "tract_to_msa_income_percentage",
    "ffiec_msa_md_median_family_income",
)


def coerce_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace numeric text columns by doubles; junk (NA, Exempt, NaN) is null."""
    return df.withColumns({c: parse_number(c) for c in cols})


def code_number(c: str | Column) -> Column:
    """A code read as a number, so '1.0' and ' 1' both equal 1."""
    return parse_number(c)


def _code_table(codebook: DataFrame, field: str, key: str, label: str, by_text: bool) -> DataFrame:
    rows = codebook.where(F.col("field") == field)
    k = F.col("code") if by_text else code_number("code")
    # The codebook may repeat rows; distinct keeps each lookup one-to-one.
    return rows.select(k.alias(key), F.col("label").alias(label)).where(F.col(key).isNotNull()).distinct()


def decode(df: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add legacy-label columns for the modern code columns.

    Codes are trimmed and read as numbers before the lookup under their field;
    the dwelling text is looked up as is. Unmapped or null codes give null.
    Each lookup is an equi-join against a small distinct code table, which
    the planner broadcasts from its size estimate.
    """
    out = df
    for field, legacy_name in spec.CODED_FIELDS:
        key = f"_code_{field}"
        out = out.withColumn(key, code_number(field)).join(
            _code_table(codebook, field, key, legacy_name, by_text=False), on=key, how="left"
        ).drop(key)
    field, legacy_name = spec.DWELLING_FIELD
    key = f"_code_{field}"
    out = out.withColumn(key, F.col(field)).join(
        _code_table(codebook, field, key, legacy_name, by_text=True), on=key, how="left"
    ).drop(key)
    return out


def co_applicant_flag_legacy(text: str | Column = "co_applicant_sex_name") -> Column:
    """0 if the label mentions 'no co-applicant' in either case, else 1 (null gives 1)."""
    t = F.col(text) if isinstance(text, str) else text
    # Lower-casing whole labels by the rules of Unicode costs more than all other steps of a row.
    return F.when(t.rlike("(?i)no co-applicant"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def co_applicant_flag_modern(code: str | Column = "co_applicant_sex") -> Column:
    """1 if a co-applicant code is present and, read as a number, is not 5."""
    c = F.col(code) if isinstance(code, str) else code
    num = code_number(c)
    present = c.isNotNull() & (num.isNull() | (num != 5))
    return F.when(present, F.lit(1)).otherwise(F.lit(0)).cast("int")


def action_code(c: str | Column = "action_taken") -> Column:
    """The action code as an integer, or null when it is not a whole number."""
    x = code_number(c)
    return F.when(x == F.floor(x), x).cast("int")


HARMONIZED_COLUMNS = (
    "source",
    "year",
    "app_id",
    "action_taken",
    "loan_amount_000s",
    "applicant_income_000s",
    "tract_to_msamd_income",
    "hud_median_family_income",
    "has_co_applicant",
    *spec.CATEGORICAL_FEATURES,
    *spec.PROTECTED_COLUMNS,
)


def harmonize_legacy(legacy_text: DataFrame) -> DataFrame:
    """Legacy rows under the common schema: numbers parsed, labels unchanged."""
    return legacy_text.select(
        F.lit("legacy").alias("source"),
        "year",
        "app_id",
        action_code("action_taken").alias("action_taken"),
        *[parse_number(c).alias(c) for c in LEGACY_NUMBERS],
        co_applicant_flag_legacy("co_applicant_sex_name").alias("has_co_applicant"),
        *spec.CATEGORICAL_FEATURES,
        *spec.PROTECTED_COLUMNS,
    )


def harmonize_modern(modern_text: DataFrame, codebook: DataFrame) -> DataFrame:
    """Modern rows under legacy names and units.

    Loan amount is in dollars and becomes thousands; income is already in
    thousands. Codes become legacy labels through the codebook.
    """
    decoded = decode(modern_text, codebook)
    return decoded.select(
        F.lit("modern").alias("source"),
        "year",
        "app_id",
        action_code("action_taken").alias("action_taken"),
        (parse_number("loan_amount") / F.lit(1000.0)).alias("loan_amount_000s"),
        parse_number("income").alias("applicant_income_000s"),
        parse_number("tract_to_msa_income_percentage").alias("tract_to_msamd_income"),
        parse_number("ffiec_msa_md_median_family_income").alias("hud_median_family_income"),
        co_applicant_flag_modern("co_applicant_sex").alias("has_co_applicant"),
        *spec.CATEGORICAL_FEATURES,
        F.col("derived_sex").alias("applicant_sex_name"),
        F.col("derived_race").alias("applicant_race_name_1"),
        F.col("derived_ethnicity").alias("applicant_ethnicity_name"),
    )


def harmonize(legacy_text: DataFrame, modern_text: DataFrame, codebook: DataFrame) -> DataFrame:
    """Both layouts in one schema with legacy names and units (union by name)."""
    return harmonize_legacy(legacy_text).unionByName(harmonize_modern(modern_text, codebook))


#: Rows of wide text that one task sorts.
ROWS_PER_SORT = 400_000


def latest_records(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the record greatest in ``order``, then in all other columns.

    A grouped ``max`` over a struct compares field by field, so the first
    fields decide and the rest only break exact ties deterministically. Exact
    duplicates collapse for free. Rows are shuffled by key first: text in the
    struct makes Spark sort whole rows for the aggregate, and since few keys
    repeat, sorting them before the shuffle too would only spill. That sort
    compares the last key column first: ids tell rows apart, years hardly do.
    The number of tasks follows the number of rows. Left to Spark, it would
    follow compressed bytes, and text that compresses well unpacks to far more
    than a task can sort in memory.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    tasks = max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_SORT))
    agg = df.repartition(tasks, *key).groupBy(*reversed(key)).agg(F.max(ordered).alias("_latest"))
    return agg.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def latest_legacy(legacy_text: DataFrame) -> DataFrame:
    """Latest legacy filing per (year, app_id); ties by action, then amount text."""
    return latest_records(legacy_text, spec.KEY, ["filed_at", "action_taken", "loan_amount_000s"])


def latest_modern(modern_text: DataFrame) -> DataFrame:
    """Latest modern filing per (year, app_id); ties by action, then amount text."""
    return latest_records(modern_text, spec.KEY, ["filed_at", "action_taken", "loan_amount"])


def label_decisions(df: DataFrame, action_col: str = "action_taken") -> DataFrame:
    """Keep approved (1) and denied (3) applications; loan_status 1 if approved."""
    a = F.col(action_col)
    if dict(df.dtypes)[action_col] == "string":
        a = action_code(a)
    return df.where(a.isin(1, 3)).withColumn(spec.TARGET, F.when(a == 1, F.lit(1)).otherwise(F.lit(0)).cast("int"))


REQUIRED_COLUMNS = ("loan_amount_000s", "applicant_income_000s", "has_co_applicant", spec.TARGET, *spec.PROTECTED_COLUMNS)


def complete_cases(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing any required feature, protected attribute or target."""
    return df.dropna(how="any", subset=list(required))


def loan_to_income_ratio(amount: str = "loan_amount_000s", income: str = "applicant_income_000s") -> Column:
    """Loan amount over income, null when income is 0; negative incomes kept."""
    return F.try_divide(F.col(amount), F.when(F.col(income) != 0, F.col(income)))


def ratio_bounds(df: DataFrame, ratio_col: str, by: Sequence[str] = ("year",), lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Per-group interpolated ``lo`` and ``hi`` percentiles of non-null ratios."""
    q = percentiles(df, by, ratio_col, [lo, hi], out_col="_q")
    return q.select(*by, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def winsorize(df: DataFrame, col: str, bounds: DataFrame, by: Sequence[str] = ("year",), out_col: str | None = None) -> DataFrame:
    """Clip ``col`` into each group's [lo, hi]; null stays null.

    ``bounds`` has one row per group (years), so it is broadcast.
    """
    out_col = out_col or col
    x = F.col(col)
    clipped = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.col("lo")), F.col("hi"))
    )
    return df.join(F.broadcast(bounds), on=list(by), how="left").withColumn(out_col, clipped)


def winsorized_loan_to_income(df: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Add ``loan_to_income`` clipped to each year's 1st and 99th percentiles.

    Also returns the ``lo`` and ``hi`` bounds used. Bounds may be supplied
    (for scoring new rows with a fitted year's bounds).
    """
    with_ratio = df.withColumn("_ratio", loan_to_income_ratio())
    if bounds is None:
        bounds = ratio_bounds(with_ratio, "_ratio")
    return winsorize(with_ratio, "_ratio", bounds, out_col="loan_to_income").drop("_ratio")


def log_features(df: DataFrame) -> DataFrame:
    """ln(1 + max(x, 0)) of amount, income and area income."""
    return df.withColumns(
        {
            "log_loan_amount": log1p_floor("loan_amount_000s"),
            "log_income": log1p_floor("applicant_income_000s"),
            "log_area_median_income": log1p_floor("hud_median_family_income"),
        }
    )


def dti_midpoints(df: DataFrame, codebook: DataFrame, col: str = "debt_to_income_ratio", out_col: str = "dti") -> DataFrame:
    """Debt-to-income text to a number: band midpoints from the codebook,
    plain numbers kept, anything else null."""
    bands = _code_table(codebook, "debt_to_income_ratio", "_dti_code", "_dti_label", by_text=True)
    keyed = df.withColumn("_dti_code", F.trim(F.col(col)))
    joined = keyed.join(bands, on="_dti_code", how="left")
    value = F.coalesce(parse_number("_dti_label"), parse_number(col))
    return joined.withColumn(out_col, value).drop("_dti_code", "_dti_label")


MODEL_COLUMNS = (
    "year",
    "app_id",
    *spec.NUMERIC_FEATURES[:4],
    "loan_to_income",
    "log_loan_amount",
    "log_income",
    "log_area_median_income",
    "has_co_applicant",
    *spec.CATEGORICAL_FEATURES,
    spec.TARGET,
)
PREPARED_COLUMNS = (*MODEL_COLUMNS, *spec.PROTECTED_COLUMNS)


#: Made-up record ids hold the years since this one in seven bits.
FIRST_ID_YEAR = 1990


def dated(raw: DataFrame) -> DataFrame:
    """``raw`` with a null ``filed_at`` where the register has none."""
    return raw if "filed_at" in raw.columns else raw.withColumn("filed_at", F.lit(None).cast("timestamp_ntz"))


def latest_harmonized(legacy_raw: DataFrame, modern_raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Harmonized rows after keeping each application's latest filing.

    Nothing links the filings of a register without ``app_id``: each of its
    records counts and gets an id of its own, odd in the modern layout and even
    in the legacy one, with the year in its upper bits: years built apart share
    no id. Write the result before reading it twice. Without ``filed_at``, all
    filings count as equally late.
    """
    leg, mod = read_legacy(dated(legacy_raw), keep=["filed_at"]), read_modern(dated(modern_raw), keep=["filed_at"])
    own_id = F.shiftleft((F.col("year") - FIRST_ID_YEAR).cast("bigint"), 56) + F.monotonically_increasing_id() * 2
    leg = latest_legacy(leg) if "app_id" in legacy_raw.columns else leg.withColumn("app_id", own_id)
    mod = latest_modern(mod) if "app_id" in modern_raw.columns else mod.withColumn("app_id", own_id + 1)
    return harmonize_legacy(leg).unionByName(harmonize_modern(mod, codebook))


def clean(harmonized: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Label, drop incomplete rows, derive ratio and logs, drop null ratios."""
    labelled = label_decisions(harmonized)
    complete = complete_cases(labelled)
    derived = log_features(winsorized_loan_to_income(complete, bounds))
    return derived.where(F.col("loan_to_income").isNotNull()).select(*PREPARED_COLUMNS)


def prepare(legacy_raw: DataFrame, modern_raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Raw registers to prepared rows: model features, target and protected text."""
    return clean(latest_harmonized(legacy_raw, modern_raw, codebook))


def separate_protected(prepared: DataFrame, key: Sequence[str] = spec.KEY) -> tuple[DataFrame, DataFrame]:
    """Split prepared rows into the model table and the keyed protected table."""
    model = prepared.select(*MODEL_COLUMNS)
    protected = prepared.select(*key, *spec.PROTECTED_COLUMNS)
    return model, protected


class LeakageError(ValueError):
    """A post-decision column reached a table handed to a model."""


def leaked_columns(columns: Sequence[str], denylist: Sequence[str] = spec.POST_DECISION_COLUMNS) -> list[str]:
    """Denylisted column names present, in denylist order."""
    present = set(columns)
    return [c for c in denylist if c in present]


def leakage_guard(df: DataFrame, denylist: Sequence[str] = spec.POST_DECISION_COLUMNS) -> DataFrame:
    """Fail when a post-decision column is present; return the table unchanged."""
    leaked = leaked_columns(df.columns, denylist)
    if leaked:
        raise LeakageError("post-decision columns would enter the model: " + ", ".join(leaked))
    return df
