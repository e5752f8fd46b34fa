"""Column roles, code domains and fixed constants of the lending audit.

Everything here is plain data: the names of the columns each stage reads and
writes, and the handful of published constants (era boundaries, the
post-decision denylist, compliance cuts) that results must agree on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 15 columns read from a legacy-layout register (filings before 2018).
LEGACY_WANTED = (
    "action_taken",
    "loan_amount_000s",
    "applicant_income_000s",
    "loan_purpose_name",
    "lien_status_name",
    "property_type_name",
    "owner_occupancy_name",
    "loan_type_name",
    "preapproval_name",
    "co_applicant_sex_name",
    "tract_to_msamd_income",
    "hud_median_family_income",
    "applicant_sex_name",
    "applicant_race_name_1",
    "applicant_ethnicity_name",
)

# The 15 columns read from a modern-layout register (filings from 2018 on).
MODERN_WANTED = (
    "action_taken",
    "loan_amount",
    "income",
    "loan_purpose",
    "lien_status",
    "occupancy_type",
    "derived_dwelling_category",
    "loan_type",
    "preapproval",
    "co_applicant_sex",
    "tract_to_msa_income_percentage",
    "ffiec_msa_md_median_family_income",
    "derived_sex",
    "derived_race",
    "derived_ethnicity",
)

# Modern columns that may be missing from a year's file; they read as null.
MODERN_OPTIONAL = (
    "preapproval",
    "tract_to_msa_income_percentage",
    "ffiec_msa_md_median_family_income",
)

# The two spellings of the modern co-applicant header, preferred first.
CO_APPLICANT_HEADERS = ("co_applicant_sex", "coapplicant_sex", "co-applicant_sex")

# Modern code columns decoded through the codebook, with their legacy names.
CODED_FIELDS = (
    ("loan_purpose", "loan_purpose_name"),
    ("lien_status", "lien_status_name"),
    ("occupancy_type", "owner_occupancy_name"),
    ("loan_type", "loan_type_name"),
    ("preapproval", "preapproval_name"),
)
# Modern text column decoded by exact text.
DWELLING_FIELD = ("derived_dwelling_category", "property_type_name")

# Columns recorded only after the lending decision. They predict the label
# perfectly and must never reach a model.
POST_DECISION_COLUMNS = (
    "debt_to_income_ratio",
    "loan_to_value_ratio",
    "loan_term",
    "interest_rate",
    "rate_spread",
    "total_loan_costs",
    "origination_charges",
    "discount_points",
    "hoepa_status_name",
)

# Model-table feature roles.
NUMERIC_FEATURES = (
    "loan_amount_000s",
    "applicant_income_000s",
    "tract_to_msamd_income",
    "hud_median_family_income",
    "loan_to_income",
    "log_loan_amount",
    "log_income",
    "log_area_median_income",
)
BINARY_FEATURES = ("has_co_applicant",)
CATEGORICAL_FEATURES = (
    "loan_purpose_name",
    "lien_status_name",
    "property_type_name",
    "owner_occupancy_name",
    "loan_type_name",
    "preapproval_name",
)
PROTECTED_COLUMNS = (
    "applicant_sex_name",
    "applicant_race_name_1",
    "applicant_ethnicity_name",
)
TARGET = "loan_status"
KEY = ("year", "app_id")

# Features the scorecard bins as numbers: the numerics plus the binary flag.
BINNED_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES
MODEL_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES + CATEGORICAL_FEATURES

# Protected attribute names used by comparison tables, mapped to columns.
ATTRIBUTE_COLUMNS = {
    "race": "applicant_race_name_1",
    "ethnicity": "applicant_ethnicity_name",
    "sex": "applicant_sex_name",
}

# Eras of the register history, as (first year, last year, label).
ERAS = (
    (2008, 2012, "Post-Crisis"),
    (2013, 2017, "Stabilization"),
    (2018, 2021, "Schema Break"),
    (2022, 2024, "New Normal"),
)

# First year filed in the modern layout.
SCHEMA_BREAK_YEAR = 2018

# Adverse impact compliance cuts: the four-fifths rule and the stricter
# best-practice level.
FOUR_FIFTHS = 0.8
BEST_PRACTICE = 0.9

# Stages of the yearly pipeline, in run order.
STAGES = ("build", "scorecard", "challenger", "explain", "audit")
DEFAULT_YEARS = tuple(range(2008, 2025))

# Seed shared by every hashed uniform and resample.
SEED = 42


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the model-table columns, so operators take names, not literals."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    binary: tuple[str, ...] = BINARY_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    protected: tuple[str, ...] = PROTECTED_COLUMNS
    target: str = TARGET
    key: tuple[str, ...] = KEY
    denylist: tuple[str, ...] = field(default=POST_DECISION_COLUMNS)

    @property
    def binned(self) -> tuple[str, ...]:
        return self.numeric + self.binary

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.binary + self.categorical


DEFAULT_SPEC = FeatureSpec()
