"""Scans of the raw application registers.

Registers arrive as yearly delimited files whose headers changed over time.
Everything is read as text; nothing is parsed here, so later stages decide
what counts as a number or a missing value. Columns are selected by name:
a wanted column missing from the input reads as all-null text, and extra
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import parse_number

_KEY_TYPES = (("year", "int"), ("app_id", "bigint"))


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def find_register_files(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """The files or folders named ``year_<Y>*`` right below ``folder``, by year."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/year_*")
    found: dict[int, list[str]] = {}
    for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []:
        year = re.match(r"year_(\d{4})(?!\d)", status.getPath().getName())
        if year:
            found.setdefault(int(year[1]), []).append(status.getPath().toString())
    return found


def read_register_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Yearly CSV files or folders (``year_<Y>.csv``) as all-text columns plus ``year``.

    Every column is read as a string (no inference: a partial schema binds by
    position), and the filing year comes from the name under which Spark lists
    the path. Headers may differ between paths: columns are matched by name,
    and one that a path lacks is null there. An empty field is null; all other
    text stays as it is.
    """
    out = None
    for path in [paths] if isinstance(paths, str) else paths:
        raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
        year = F.regexp_extract(F.col("_metadata.file_path"), r"year_(\d{4})", 1).cast("int")
        part = raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns if c != "year"], year.alias("year"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def _text_or_null(df: DataFrame, name: str):
    if name in df.columns:
        return F.col(name).cast("string").alias(name)
    return F.lit(None).cast("string").alias(name)


def _key_cols(df: DataFrame):
    out = []
    for name, dtype in _KEY_TYPES:
        if name in df.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return out


def read_legacy(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Legacy-layout rows: year, app_id and the 15 wanted columns as text.

    ``keep`` names extra columns to carry along unchanged (for example
    ``filed_at`` for de-duplication).
    """
    extra = [F.col(c) for c in keep if c in df.columns]
    return df.select(*_key_cols(df), *[_text_or_null(df, c) for c in spec.LEGACY_WANTED], *extra)


def co_applicant_code(df: DataFrame):
    """The co-applicant code from whichever header spellings the input has."""
    present = [c for c in spec.CO_APPLICANT_HEADERS if c in df.columns]
    if not present:
        raise ValueError(
            "modern register has no co-applicant column; expected one of "
            + ", ".join(spec.CO_APPLICANT_HEADERS)
        )
    if len(present) == 1:
        return F.col(f"`{present[0]}`").cast("string")
    return F.coalesce(*[F.col(f"`{c}`").cast("string") for c in present])


def read_modern(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Modern-layout rows: year, app_id and the 15 wanted columns as text.

    The co-applicant code comes from ``co_applicant_sex`` where set, else the
    older ``coapplicant_sex`` header; the read fails when neither exists.
    Optional columns absent from the input read as null.
    """
    cols = []
    for c in spec.MODERN_WANTED:
        if c == "co_applicant_sex":
            cols.append(co_applicant_code(df).alias(c))
        else:
            cols.append(_text_or_null(df, c))
    extra = [F.col(c) for c in keep if c in df.columns]
    return df.select(*_key_cols(df), *cols, *extra)


# Declared types of the full-width legacy scan; other columns stay text.
LEGACY_TYPES = {
    "app_id": "bigint",
    "year": "int",
    "action_taken": "int",
    "loan_amount_000s": "float",
    "applicant_income_000s": "float",
    "tract_to_msamd_income": "float",
    "hud_median_family_income": "float",
    "rate_spread": "float",
}


def read_typed(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Full-width scan with declared types; bad values become null.

    Numbers are parsed from trimmed text and must be finite; integers must
    also be whole. Column names and order are kept.
    """
    types = LEGACY_TYPES if types is None else types
    cols = []
    for name, dtype in zip(df.columns, df.dtypes):
        target = types.get(name)
        if target is None:
            cols.append(F.col(name))
            continue
        if dtype[1] == target:
            cols.append(F.col(name))
            continue
        x = parse_number(F.col(name).cast("string"))
        if target in ("int", "bigint", "smallint", "tinyint"):
            cols.append(F.when(x == F.floor(x), x).try_cast(target).alias(name))
        else:
            cols.append(x.cast(target).alias(name))
    return df.select(*cols)
