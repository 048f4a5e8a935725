"""External loans reported by other lenders and their monthly statuses.

Grain: ``bureau`` has one row per external loan (``SK_ID_BUREAU``) of an
applicant (``SK_ID_CURR``); ``bureau_balance`` one row per loan and month.
Everything per applicant is computed by a single ``groupBy(SK_ID_CURR)`` whose
conditional aggregates cover all segments (overall, active, closed, loan types,
horizons), so the loan table is shuffled once for the whole block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.arith import flag, ieee_div, safe_name
from riskfold.operators.aggregate import Segment, agg_columns, recent_segments, stat_expr
from riskfold.operators.sequence import with_group_stats
from riskfold.operators.setops import top_k
from riskfold.session import cut_lineage
from riskfold.plans.specs import (
    BUREAU_ACTIVE_AGG, BUREAU_AGG, BUREAU_CLOSED_AGG, BUREAU_LENGTH_GROUP_FEATURES,
    BUREAU_LOAN_TYPE_AGG, BUREAU_LOAN_TYPES, BUREAU_TIME_AGG,
)

KEY = "SK_ID_CURR"
LOAN = "SK_ID_BUREAU"
# The bureau table holds each external loan once, so distinct loan counts are row counts.
UNIQUE = (LOAN,)
# Monthly status codes: 0 no arrears, 1-5 rising arrears, C closed, X unknown.
STATUSES = ["0", "1", "2", "3", "4", "5", "C", "X"]
# Day offsets further than fifty years from the application are implausible.
DAY_LIMIT = 18250
DAY_COLUMNS = ["DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "DAYS_CREDIT_UPDATE"]


def row_columns() -> dict[str, Column]:
    """Day gaps and amount differences and ratios of one external loan."""
    c = F.col
    return {
        "CREDIT_DURATION": c("DAYS_CREDIT_ENDDATE") - c("DAYS_CREDIT"),
        "ENDDATE_DIF": c("DAYS_CREDIT_ENDDATE") - c("DAYS_ENDDATE_FACT"),
        "DCREDIT_DOVERDUE_DIFF": c("DAYS_CREDIT") - c("CREDIT_DAY_OVERDUE"),
        "DCREDIT_DENDFACT_DIFF": c("DAYS_CREDIT") - c("DAYS_ENDDATE_FACT"),
        "DUPDATE_DENDATE_DIFF": c("DAYS_CREDIT_UPDATE") - c("DAYS_CREDIT_ENDDATE"),
        # Credit over debt, despite the name.
        "DEBT_PERCENTAGE": ieee_div("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"),
        "CREDIT_TO_ANNUITY_RATIO": ieee_div("AMT_CREDIT_SUM", "AMT_ANNUITY"),
        "DEBT_CREDIT_DIFF": c("AMT_CREDIT_SUM") - c("AMT_CREDIT_SUM_DEBT"),
        "DEBT_CREDIT_LIMIT_DIFF": c("AMT_CREDIT_SUM") - c("AMT_CREDIT_SUM_LIMIT"),
        "DEBT_CREDIT_OVERDUE_DIFF": c("AMT_CREDIT_SUM") - c("AMT_CREDIT_SUM_OVERDUE"),
    }


def null_far_days(bureau: DataFrame, limit: int = DAY_LIMIT) -> DataFrame:
    """Day offsets outside [-limit, limit] become null; rows are kept."""
    return bureau.withColumns({
        c: F.when(F.col(c).between(-limit, limit), F.col(c)).otherwise(F.lit(None).cast(
            bureau.schema[c].dataType)) for c in DAY_COLUMNS})


def balance_features(balance: DataFrame) -> DataFrame:
    """Per external loan: share of each monthly status and span of its history.

    Every row counts (repeated rows and months included).
    """
    shares = [F.avg(flag(F.col("STATUS") == s).cast("double")).alias(f"STATUS_{s}") for s in STATUSES]
    return balance.groupBy(LOAN).agg(
        *shares,
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.avg("MONTHS_BALANCE").alias("MONTHS_BALANCE_MEAN"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
    )


def category_flags(values: dict[str, list[str]]) -> dict[str, Column]:
    """0/1 indicator columns ``<col>_<value>`` (safe names) for the given categories."""
    return {safe_name(f"{col}_{v}"): flag(F.col(col) == F.lit(v)).cast("double")
            for col, vs in values.items() for v in vs}


def loans(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """External loans with row features, monthly summaries and length-group means.

    Monthly summaries are left-joined (null for a loan without months);
    ``STATUS_12345`` is the summed share of arrears months.  ``LL_<col>`` is the
    mean of ``col`` over all applicants' loans with the same number of months;
    the group table has one row per distinct history length, so it is tiny and
    adaptive execution broadcasts it.
    """
    # One row per loan, reused by the loan rows and the length-group means, so the
    # monthly table is scanned and aggregated once.
    months = cut_lineage(balance_features(balance).select(
        LOAN, *[f"STATUS_{s}" for s in STATUSES], "MONTHS_BALANCE_MEAN",
        F.col("MONTHS_BALANCE_SIZE").cast("double").alias("MONTHS_BALANCE_SIZE")))
    df = bureau.withColumns(row_columns()).join(months, LOAN, "left")
    df = df.withColumn("STATUS_12345", sum((F.col(f"STATUS_{i}") for i in range(1, 6)), F.lit(0.0)))
    df = df.withColumns(category_flags({
        "CREDIT_ACTIVE": ["Active", "Closed", "Sold"],
        "CREDIT_TYPE": list(BUREAU_LOAN_TYPES),
    }))
    ll = [(f"LL_{c}", "mean", c) for c in BUREAU_LENGTH_GROUP_FEATURES]
    return with_group_stats(df, ["MONTHS_BALANCE_SIZE"], ll, null_is_group=False)


def active(col: str = "CREDIT_ACTIVE") -> Column:
    return F.col(col) == F.lit("Active")


def closed(col: str = "CREDIT_ACTIVE") -> Column:
    return F.col(col) == F.lit("Closed")


def latest_overdue_column() -> Column:
    """Max overdue of the most recently opened loan reporting one (ties: larger loan id)."""
    return stat_expr(F.col("AMT_CREDIT_MAX_OVERDUE"), "last",
                     order=F.struct(F.col("DAYS_CREDIT"), F.col(LOAN))).alias(
        "BUREAU_LAST_LOAN_MAX_OVERDUE")


def debt_over_credit_columns() -> list[Column]:
    """Summed debt over summed credit, overall and over active loans."""
    def total(c, seg=None):
        return stat_expr(F.col(c), "sum", seg)
    n_active = F.count(F.when(active(), F.lit(1)))
    return [
        ieee_div(total("AMT_CREDIT_SUM_DEBT"), total("AMT_CREDIT_SUM")).alias("BUREAU_DEBT_OVER_CREDIT"),
        F.when(n_active > 0, ieee_div(total("AMT_CREDIT_SUM_DEBT", active()),
                                      total("AMT_CREDIT_SUM", active())))
        .alias("BUREAU_ACTIVE_DEBT_OVER_CREDIT"),
    ]


def segments() -> list[Segment]:
    segs = [
        Segment("BUREAU_", BUREAU_AGG),
        Segment("BUREAU_ACTIVE_", BUREAU_ACTIVE_AGG, active()),
        Segment("BUREAU_CLOSED_", BUREAU_CLOSED_AGG, closed()),
    ]
    segs += [Segment(prefix, BUREAU_LOAN_TYPE_AGG, F.col("CREDIT_TYPE") == F.lit(t))
             for t, prefix in BUREAU_LOAN_TYPES.items()]
    segs += recent_segments("DAYS_CREDIT", [6, 12], BUREAU_TIME_AGG, "BUREAU_LAST{}M_", scale=30)
    return segs


def bureau_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """About 170 features per applicant from external loans, in one aggregation."""
    df = loans(bureau, balance)
    cols = [c for s in segments() for c in agg_columns(df.columns, s.spec, s.prefix, s.where, unique=UNIQUE)]
    cols += [latest_overdue_column(), *debt_over_credit_columns()]
    return df.groupBy(KEY).agg(*cols)


def segment_block(bureau: DataFrame, balance: DataFrame, segs: list[Segment]) -> DataFrame:
    df = loans(bureau, balance)
    return df.groupBy(KEY).agg(*[c for s in segs
                                 for c in agg_columns(df.columns, s.spec, s.prefix, s.where, unique=UNIQUE)])


def balance_rollup(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per applicant: statistics of its loans' monthly-history summaries."""
    months = balance_features(balance)
    df = bureau.select(KEY, LOAN).join(months, LOAN, "left").withColumn(
        "STATUS_12345", sum((F.col(f"STATUS_{i}") for i in range(1, 6)), F.lit(0.0)))
    x = F.col
    return df.groupBy(KEY).agg(
        stat_expr(x("MONTHS_BALANCE_MEAN"), "mean").alias("BUREAU_MONTHS_BALANCE_MEAN_MEAN"),
        stat_expr(x("MONTHS_BALANCE_MEAN"), "var").alias("BUREAU_MONTHS_BALANCE_MEAN_VAR"),
        stat_expr(x("MONTHS_BALANCE_SIZE").cast("double"), "mean").alias("BUREAU_MONTHS_BALANCE_SIZE_MEAN"),
        stat_expr(x("MONTHS_BALANCE_SIZE").cast("double"), "sum").alias("BUREAU_MONTHS_BALANCE_SIZE_SUM"),
        stat_expr(x("STATUS_12345"), "mean").alias("BUREAU_STATUS_12345_MEAN"),
    )


def largest_overdue(bureau: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` loans with the largest current overdue amount (ties: smaller loan id)."""
    order = [F.col("AMT_CREDIT_SUM_OVERDUE").desc(), F.col(LOAN).asc()]
    return top_k(bureau.where(F.col("AMT_CREDIT_SUM_OVERDUE").isNotNull()), order, k)
