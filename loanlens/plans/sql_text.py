"""Reference SQL (DuckDB dialect) for the preparation stages.

These statements restate what the preparation operators compute, over views
named after the input tables, so tests can compare the Spark plans with an
independent engine. They are built from small text helpers so each rule
(what counts as a number, how a code is read) is written once.
"""

from __future__ import annotations

from loanlens import spec
from loanlens.functions.columns import NUMBER_PATTERN


def num(x: str) -> str:
    """DuckDB: trimmed text to a finite double, else null."""
    t = f"trim(CAST({x} AS VARCHAR))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def action(x: str) -> str:
    n = num(x)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS INTEGER) END)"


def log1p_floor(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE ln(1 + greatest({x}, 0)) END)"


def _code_join(field: str, legacy_name: str, by_text: bool) -> tuple[str, str]:
    alias = f"cb_{field}"
    key = f"m.{field}" if by_text else num(f"m.{field}")
    code = "code" if by_text else num("code")
    join = (
        f"LEFT JOIN (SELECT DISTINCT {code} AS k, label FROM codebook WHERE field = '{field}' "
        f"AND {code} IS NOT NULL) {alias} ON {alias}.k = {key}"
    )
    return join, f"{alias}.label AS {legacy_name}"


def _modern_decoded() -> str:
    joins, labels = [], []
    for field, legacy_name in spec.CODED_FIELDS:
        j, lab = _code_join(field, legacy_name, by_text=False)
        joins.append(j)
        labels.append(lab)
    j, lab = _code_join(*spec.DWELLING_FIELD, by_text=True)
    joins.append(j)
    labels.append(lab)
    co = "coalesce(m.co_applicant_sex, m.coapplicant_sex)"
    return f"""
    SELECT 'modern' AS source, m.year, m.app_id, {action('m.action_taken')} AS action_taken,
           {num('m.loan_amount')} / 1000.0 AS loan_amount_000s,
           {num('m.income')} AS applicant_income_000s,
           {num('m.tract_to_msa_income_percentage')} AS tract_to_msamd_income,
           {num('m.ffiec_msa_md_median_family_income')} AS hud_median_family_income,
           CASE WHEN {co} IS NOT NULL AND ({num(co)} IS NULL OR {num(co)} <> 5) THEN 1 ELSE 0 END AS has_co_applicant,
           {', '.join(labels)},
           m.derived_sex AS applicant_sex_name, m.derived_race AS applicant_race_name_1,
           m.derived_ethnicity AS applicant_ethnicity_name
    FROM latest_modern m {' '.join(joins)}"""


def _legacy_harmonized() -> str:
    return f"""
    SELECT 'legacy' AS source, l.year, l.app_id, {action('l.action_taken')} AS action_taken,
           {num('l.loan_amount_000s')} AS loan_amount_000s,
           {num('l.applicant_income_000s')} AS applicant_income_000s,
           {num('l.tract_to_msamd_income')} AS tract_to_msamd_income,
           {num('l.hud_median_family_income')} AS hud_median_family_income,
           CASE WHEN contains(lower(l.co_applicant_sex_name), 'no co-applicant') THEN 0 ELSE 1 END AS has_co_applicant,
           {', '.join('l.' + c for c in spec.CATEGORICAL_FEATURES)},
           {', '.join('l.' + c for c in spec.PROTECTED_COLUMNS)}
    FROM latest_legacy l"""


# Latest filing per (year, app_id), harmonized under legacy names.
HARMONIZED_SQL = f"""
WITH latest_legacy AS (
    SELECT * FROM lar_legacy
    QUALIFY row_number() OVER (PARTITION BY year, app_id
        ORDER BY filed_at DESC NULLS LAST, action_taken DESC NULLS LAST, loan_amount_000s DESC NULLS LAST) = 1
), latest_modern AS (
    SELECT * FROM lar_modern
    QUALIFY row_number() OVER (PARTITION BY year, app_id
        ORDER BY filed_at DESC NULLS LAST, action_taken DESC NULLS LAST, loan_amount DESC NULLS LAST) = 1
)
{_legacy_harmonized()}
UNION ALL BY NAME
{_modern_decoded()}
"""

_MODEL_COLS = ", ".join(
    [
        "year",
        "app_id",
        "loan_amount_000s",
        "applicant_income_000s",
        "tract_to_msamd_income",
        "hud_median_family_income",
        "loan_to_income",
        "log_loan_amount",
        "log_income",
        "log_area_median_income",
        "has_co_applicant",
        *spec.CATEGORICAL_FEATURES,
        "loan_status",
        *spec.PROTECTED_COLUMNS,
    ]
)

# The prepared rows: labelled, complete, with clipped ratio and log features.
PREPARED_SQL = f"""
WITH harmonized AS ({HARMONIZED_SQL}),
labelled AS (
    SELECT *, CASE WHEN action_taken = 1 THEN 1 ELSE 0 END AS loan_status
    FROM harmonized WHERE action_taken IN (1, 3)
),
complete AS (
    SELECT *, CASE WHEN applicant_income_000s <> 0 THEN loan_amount_000s / applicant_income_000s END AS ratio
    FROM labelled
    WHERE loan_amount_000s IS NOT NULL AND applicant_income_000s IS NOT NULL AND has_co_applicant IS NOT NULL
      AND applicant_sex_name IS NOT NULL AND applicant_race_name_1 IS NOT NULL AND applicant_ethnicity_name IS NOT NULL
),
bounds AS (
    SELECT year, quantile_cont(ratio, 0.01) AS lo, quantile_cont(ratio, 0.99) AS hi
    FROM complete WHERE ratio IS NOT NULL GROUP BY year
),
derived AS (
    SELECT c.*, CASE WHEN c.ratio IS NULL THEN NULL ELSE least(greatest(c.ratio, b.lo), b.hi) END AS loan_to_income,
           {log1p_floor('c.loan_amount_000s')} AS log_loan_amount,
           {log1p_floor('c.applicant_income_000s')} AS log_income,
           {log1p_floor('c.hud_median_family_income')} AS log_area_median_income
    FROM complete c LEFT JOIN bounds b USING (year)
)
SELECT {_MODEL_COLS} FROM derived WHERE loan_to_income IS NOT NULL
"""


def _u(tag: str, key: str) -> str:
    """DuckDB: the hashed uniform of ``loanlens.functions.columns.hash_uniform``."""
    return f"(('0x' || substr(md5('42:{tag}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496e0)"


# Prepared rows with their 70/20/10 split and validation flag.
SPLIT_SQL = f"""
WITH prepared AS ({PREPARED_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, loan_status ORDER BY {_u('split', 'app_id')}, app_id) AS rk,
           count(*) OVER (PARTITION BY year, loan_status) AS n
    FROM prepared
),
cuts AS (
    SELECT *, CAST(ceil(3 * n / 10.0) AS BIGINT) AS r FROM ranked
),
labelled AS (
    SELECT *, CAST(ceil(r / 3.0) AS BIGINT) AS c, n - r AS t FROM cuts
)
SELECT year, app_id, loan_status,
       CASE WHEN rk <= n - r THEN 'train' WHEN rk <= n - c THEN 'test' ELSE 'calibration' END AS split,
       (rk <= n - r AND rk <= CAST(ceil(t / 10.0) AS BIGINT)) AS validation
FROM labelled
"""

# Split sizes and approval rate per year.
POPULATION_SQL = f"""
WITH s AS ({SPLIT_SQL})
SELECT year, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split = 'calibration') AS n_calibration, count(*) AS n_total,
       avg(loan_status::DOUBLE) AS approval_rate
FROM s GROUP BY year
"""

# Fixed stand-in scorecard scores for every prepared row.
FIXED_SCORES_SQL = f"""
WITH p AS ({PREPARED_SQL}), s AS ({SPLIT_SQL})
SELECT p.year, p.app_id, 'fixed' AS model, s.split, p.loan_status AS label,
       1 / (1 + exp(-least(greatest(1 + p.log_income - p.log_loan_amount
            + coalesce(0.01 * (p.tract_to_msamd_income - 100), 0), -500), 500))) AS score,
       1 / (1 + exp(-least(greatest(1 + p.log_income - p.log_loan_amount
            + coalesce(0.01 * (p.tract_to_msamd_income - 100), 0), -500), 500))) >= 0.5 AS approve
FROM p JOIN s USING (year, app_id)
"""

# ROC AUC with half credit for ties, and Gini, of the fixed test scores.
AUC_GINI_SQL = f"""
WITH t AS (SELECT * FROM ({FIXED_SCORES_SQL}) WHERE split = 'test'),
pairs AS (
    SELECT a.year, a.model,
           sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS num
    FROM t a JOIN t b ON a.year = b.year AND a.model = b.model AND a.label = 1 AND b.label = 0
    GROUP BY a.year, a.model
),
sizes AS (SELECT year, model, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM t GROUP BY ALL)
SELECT s.year, s.model, CASE WHEN p > 0 AND n > 0 THEN num / (p * n) END AS auc,
       CASE WHEN p > 0 AND n > 0 THEN 2 * num / (p * n) - 1 END AS gini
FROM sizes s LEFT JOIN pairs USING (year, model)
"""

# Brier score of the fixed test scores.
BRIER_SQL = f"""
SELECT year, model, avg((score - label) * (score - label)) AS brier
FROM ({FIXED_SCORES_SQL}) WHERE split = 'test' GROUP BY year, model
"""

# Confusion cells at 0.5 for the fixed test scores.
CONFUSION_SQL = f"""
WITH t AS (SELECT * FROM ({FIXED_SCORES_SQL}) WHERE split = 'test'),
cells AS (SELECT DISTINCT year, model, a.actual, p.predicted FROM t, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
counts AS (SELECT year, model, label AS actual, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted, count(*) AS cnt FROM t GROUP BY ALL),
tot AS (SELECT year, model, count(*) AS total, count(*) FILTER (WHERE (score >= 0.5) = (label = 1)) AS correct FROM t GROUP BY ALL)
SELECT c.year, c.model, c.actual, c.predicted, coalesce(k.cnt, 0)::BIGINT AS count,
       100.0 * coalesce(k.cnt, 0) / tot.total AS pct, tot.correct / tot.total::DOUBLE AS accuracy
FROM cells c JOIN tot USING (year, model) LEFT JOIN counts k USING (year, model, actual, predicted)
"""

# Adverse impact ratios of the fixed test decisions.
ADVERSE_IMPACT_SQL = f"""
WITH t AS (SELECT * FROM ({FIXED_SCORES_SQL}) WHERE split = 'test'),
p AS ({PREPARED_SQL}),
rows AS (
    SELECT t.year, t.model, t.score >= 0.5 AS ok, p.applicant_race_name_1 AS race,
           p.applicant_ethnicity_name AS ethnicity, p.applicant_sex_name AS sex
    FROM t JOIN p USING (year, app_id)
),
long AS (
    SELECT year, model, 'race' AS attribute, race AS value, ok FROM rows
    UNION ALL SELECT year, model, 'ethnicity', ethnicity, ok FROM rows
    UNION ALL SELECT year, model, 'sex', sex, ok FROM rows
),
gp AS (SELECT DISTINCT attribute, majority_group, minority_group FROM group_pairs),
ym AS (SELECT DISTINCT year, model FROM t),
cells AS (
    SELECT ym.year, ym.model, gp.attribute, gp.minority_group,
           count(l.value) FILTER (WHERE l.value = gp.majority_group) AS n_majority,
           count(l.value) FILTER (WHERE l.value = gp.majority_group AND l.ok) AS ok_majority,
           count(l.value) FILTER (WHERE l.value = gp.minority_group) AS n_minority,
           count(l.value) FILTER (WHERE l.value = gp.minority_group AND l.ok) AS ok_minority
    FROM ym CROSS JOIN gp LEFT JOIN long l ON l.year = ym.year AND l.model = ym.model AND l.attribute = gp.attribute
    GROUP BY ALL
)
SELECT year, model, attribute, minority_group,
       CASE WHEN n_majority > 0 AND n_minority > 0
            THEN (ok_minority / n_minority::DOUBLE) / greatest(ok_majority / n_majority::DOUBLE, 1e-9) END AS air,
       n_majority::BIGINT AS n_majority, n_minority::BIGINT AS n_minority
FROM cells
"""

# Row funnel per year of the build.
ROW_FUNNEL_SQL = f"""
WITH h AS ({HARMONIZED_SQL}), p AS ({PREPARED_SQL}),
a AS (SELECT year, count(*) AS rows_loaded, count(*) FILTER (WHERE action_taken IN (1, 3)) AS rows_after_action_filter FROM h GROUP BY year),
b AS (SELECT year, count(*) AS rows_after_dropna, count(*) FILTER (WHERE loan_status = 1) AS n_approved,
             count(*) FILTER (WHERE loan_status = 0) AS n_denied FROM p GROUP BY year)
SELECT year, rows_loaded, rows_after_action_filter, coalesce(rows_after_dropna, 0) AS rows_after_dropna,
       rows_loaded - rows_after_action_filter AS rows_dropped_action_filter,
       rows_after_action_filter - coalesce(rows_after_dropna, 0) AS rows_dropped_na,
       coalesce(n_approved, 0) AS n_approved, coalesce(n_denied, 0) AS n_denied
FROM a LEFT JOIN b USING (year)
"""

# Modern numeric text parsed to doubles.
COERCE_NUMBERS_SQL = f"""
SELECT app_id, {num('loan_amount')} AS loan_amount, {num('income')} AS income,
       {num('tract_to_msa_income_percentage')} AS tract_to_msa_income_percentage,
       {num('ffiec_msa_md_median_family_income')} AS ffiec_msa_md_median_family_income
FROM lar_modern
"""

# Approved or denied rows of both registers.
LABEL_DECISIONS_SQL = f"""
SELECT 'legacy' AS source, year, app_id, CASE WHEN {action('action_taken')} = 1 THEN 1 ELSE 0 END AS loan_status
FROM lar_legacy WHERE {action('action_taken')} IN (1, 3)
UNION ALL
SELECT 'modern', year, app_id, CASE WHEN {action('action_taken')} = 1 THEN 1 ELSE 0 END
FROM lar_modern WHERE {action('action_taken')} IN (1, 3)
"""

# Debt-to-income text cleaned to numbers.
DTI_SQL = f"""
SELECT m.year, m.app_id, coalesce({num('b.label')}, {num('m.debt_to_income_ratio')}) AS dti
FROM lar_modern m LEFT JOIN (SELECT DISTINCT code, label FROM codebook WHERE field = 'debt_to_income_ratio') b
  ON b.code = trim(m.debt_to_income_ratio)
"""

# Latest successful run per stage and year, one row per metric.
LATEST_RUNS_SQL = """
WITH ok AS (
    SELECT * FROM stage_runs WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY stage, year ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT stage, year, run_id, started_at, rows_out, m.name AS metric, m.value AS value
FROM ok, unnest(CASE WHEN len(metrics) = 0 OR metrics IS NULL THEN [NULL] ELSE metrics END) AS u(m)
"""

# Stage and year pairs still to run (default years and stages, no force).
PENDING_SQL = """
WITH wanted AS (
    SELECT s.stage, y.year FROM (VALUES ('build'), ('scorecard'), ('challenger'), ('explain'), ('audit')) s(stage),
           range(2008, 2025) y(year)
),
last AS (
    SELECT stage, year, status AS last_status FROM stage_runs
    QUALIFY row_number() OVER (PARTITION BY stage, year ORDER BY started_at DESC, run_id DESC) = 1
),
anyok AS (SELECT stage, year, bool_or(status = 'ok') AS ok FROM stage_runs GROUP BY ALL)
SELECT w.stage, w.year::INTEGER AS year, l.last_status, NOT coalesce(a.ok, false) AS todo
FROM wanted w LEFT JOIN last l USING (stage, year) LEFT JOIN anyok a USING (stage, year)
"""
