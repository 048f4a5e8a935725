"""Null-, NaN- and infinity-aware scalar expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def as_col(c: str | Column) -> Column:
    """A column reference; names are quoted so spaces and symbols are safe."""
    if isinstance(c, Column):
        return c
    return F.col(f"`{c}`") if not c.startswith("`") else F.col(c)


def clean(c: str | Column) -> Column:
    """Double value with NaN replaced by NULL (NULL stays NULL)."""
    c = as_col(c).cast("double")
    return F.when(~F.isnan(c), c)


def ieee_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as floating point division, with missing for undefined results.

    * either operand missing -> missing
    * ``b != 0`` -> the quotient (NaN from inf/inf becomes missing)
    * nonzero ``a`` over a zero ``b`` -> infinity signed like the IEEE quotient,
      so a stored ``-0.0`` denominator flips the sign
    * ``0 / 0`` -> missing

    ``try_divide`` keeps the expression safe under ANSI mode.
    """
    a = as_col(a).cast("double")
    b = as_col(b).cast("double")
    # The sign of a zero denominator: -0.0 prints with a leading minus.
    zero_sign = F.when(b.cast("string").startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    q = (F.when(b != 0, F.try_divide(a, b))
         .when(a.isNotNull() & b.isNotNull() & (a != 0) & ~F.isnan(a),
               F.signum(a) * zero_sign * F.lit(INF)))
    return F.when(~F.isnan(q), q)


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0; a missing comparison gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clamp_positive(c: str | Column) -> Column:
    """``c`` when positive, 0 when zero or negative, missing stays missing."""
    c = as_col(c)
    return F.when(c <= 0, F.lit(0.0)).otherwise(c.cast("double"))


def null_if(c: str | Column, value) -> Column:
    """``c`` with one sentinel value replaced by missing (type kept)."""
    c = as_col(c)
    return F.when(~(c == F.lit(value)) | c.isNull(), c)


_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def safe_name(name: str) -> str:
    """Column name reduced to letters, digits and underscores."""
    return _UNSAFE.sub("", name)
