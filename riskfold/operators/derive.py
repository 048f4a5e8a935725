"""Scalar feature operators: ratios, sums and differences, products, flags, delays, interest.

Each takes a frame and a small declarative spec and adds the derived columns in
one projection (never a column-by-column loop of plan rewrites).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.arith import as_col, clamp_positive, flag, ieee_div
from riskfold.functions.rowwise import row_kurtosis, row_max, row_mean, row_median, row_min, row_sum, row_var


def ratio_features(df: DataFrame, specs: Mapping[str, tuple[str, str, float]], on_zero: str = "null") -> DataFrame:
    """``out = a / (b + k)`` for each ``out: (a, b, k)``.

    ``on_zero='inf'`` follows IEEE division (signed infinity, 0/0 missing);
    ``'null'`` gives missing for any zero denominator.
    """
    out = {}
    for name, (a, b, k) in specs.items():
        den = as_col(b).cast("double") + F.lit(float(k))
        out[name] = ieee_div(a, den) if on_zero == "inf" else F.try_divide(as_col(a).cast("double"), den)
    return df.withColumns(out)


def linear_features(df: DataFrame, specs: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Weighted sums ``out = sum(w * col)``; any missing input gives missing."""
    out = {}
    for name, weights in specs.items():
        expr = None
        for c, w in weights.items():
            term = as_col(c).cast("double") * F.lit(float(w))
            expr = term if expr is None else expr + term
        out[name] = expr
    return df.withColumns(out)


def interaction_features(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                         squares: bool = True, pairs: bool = True, full: bool = False) -> DataFrame:
    """Squares, pairwise products, the full product, and products with each ``by`` column."""
    x = {c: as_col(c).cast("double") for c in cols}
    out: dict[str, Column] = {}
    if squares:
        out.update({f"{c}2": x[c] * x[c] for c in cols})
    if pairs:
        out.update({f"{a}{b}": x[a] * x[b] for i, a in enumerate(cols) for b in cols[i + 1:]})
    if full and cols:
        prod = x[cols[0]]
        for c in cols[1:]:
            prod = prod * x[c]
        out["".join(cols) + "_PROD"] = prod
    for b in by:
        out.update({f"{c}{b}": x[c] * as_col(b).cast("double") for c in cols})
    return df.withColumns(out)


ROW_STATS = {"sum": row_sum, "min": row_min, "max": row_max, "mean": row_mean, "median": row_median,
             "var": row_var, "kurt": row_kurtosis}


def row_stats(df: DataFrame, cols: Sequence[str], stats: Sequence[str], prefix: str) -> DataFrame:
    """Statistics across ``cols`` of each row, named ``<prefix><STAT>``."""
    return df.withColumns({f"{prefix}{s.upper()}": ROW_STATS[s](cols) for s in stats})


def flag_features(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """0/1 columns for threshold, band, equality or combined conditions (missing gives 0)."""
    return df.withColumns({name: flag(cond) for name, cond in conditions.items()})


def delay_features(df: DataFrame, due: str, actual: str, late: str = "DPD", early: str = "DBD") -> DataFrame:
    """Days late and days early of ``actual`` against ``due``, each clamped at 0 (missing stays)."""
    gap = as_col(actual) - as_col(due)
    return df.withColumns({late: clamp_positive(gap), early: clamp_positive(-gap)})


def combine_flags(df: DataFrame, cols: Sequence[str], name: str, yes: str = "Y", no: str = "N") -> DataFrame:
    """Bit code of Y/N columns (first counts 1, second 2, ...); any other value gives missing."""
    valid = F.lit(True)
    code = F.lit(0)
    for i, c in enumerate(cols):
        valid = valid & as_col(c).isin(yes, no)
        code = code + flag(as_col(c) == yes) * (2 ** i)
    return df.withColumn(name, F.when(valid, code))


def offset_years(df: DataFrame, cols: Sequence[str], sign: str = "negate", suffix: str = "_YEARS") -> DataFrame:
    """Day offsets as 365-day years: ``signed``, ``negate`` or ``abs``."""
    def conv(c):
        y = as_col(c).cast("double") / 365
        return {"signed": y, "negate": -y, "abs": F.abs(y)}[sign]
    return df.withColumns({f"{c}{suffix}": conv(c) for c in cols})


def interest_features(df: DataFrame, principal: str, payment: str, term: str) -> DataFrame:
    """Simple rate, interest amount, interest share and annualised rate of a loan."""
    p, a, n = as_col(principal).cast("double"), as_col(payment).cast("double"), as_col(term).cast("double")
    interest = a * n - p
    simple = ieee_div(ieee_div(a * n, p) - 1, n)
    return df.withColumns({
        "SIMPLE_INTERESTS": simple,
        "AMT_INTEREST": interest,
        "INTEREST_SHARE": ieee_div(interest, p + 0.00001),
        "INTEREST_RATE": ieee_div(interest * 24, p * (n + 1)),
    })
