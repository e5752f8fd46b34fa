"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens import spec

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Rejects NaN, Infinity and Spark's
# lenient forms such as "1d".
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double: trimmed text that reads as a finite number, else null."""
    t = F.trim(col_(c))
    x = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when((x < _INF) & (x > -_INF), x)


def finite(c: str | Column) -> Column:
    """The value if it is a finite double, else null (NaN and infinities)."""
    x = col_(c)
    return F.when(~F.isnan(x) & (x < _INF) & (x > -_INF), x)


def log1p_floor(c: str | Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    x = col_(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double")))
    )


def hash_uniform(tag: str, key: str | Column, seed: int = spec.SEED) -> Column:
    """Deterministic uniform in [0, 1) from (seed, tag, key).

    The first 13 hex digits (52 bits) of md5('<seed>:<tag>:<key>') read as an
    integer and divided by 2^52. It depends only on the key, so every split,
    sample and bag is the same however the data is partitioned.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:{tag}:"), col_(key).cast("string"))), 1, 13)
    return F.conv(h, 16, 10).cast("bigint") / F.lit(4503599627370496.0)


def hash_uniform_parts(seed: int, *parts: Column) -> Column:
    """Uniform in [0, 1) from several key parts, for generated draws."""
    h = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])), 1, 13)
    return F.conv(h, 16, 10).cast("bigint") / F.lit(4503599627370496.0)


def sigmoid(z: Column) -> Column:
    """Logistic function with the argument clipped to [-500, 500]."""
    zc = F.least(F.greatest(z, F.lit(-500.0)), F.lit(500.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def clip_probability(p: Column, eps: float = 1e-9) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def round_half_up(c: Column, places: int) -> Column:
    """floor(x * 10^k + 0.5) / 10^k, identical in every SQL engine."""
    k = float(10**places)
    return F.floor(c * F.lit(k) + F.lit(0.5)) / F.lit(k)


def era(year: str | Column) -> Column:
    """Era label of a filing year."""
    y = col_(year)
    out = None
    for lo, hi, label in spec.ERAS:
        cond = (y >= lo) & (y <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def null_if_nan(c: str | Column) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)
