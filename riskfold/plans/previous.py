"""Earlier applications with this lender and the payments made on them.

Grain: ``previous_application`` has one row per earlier application
(``SK_ID_PREV``, unique) of an applicant; ``installments_payments`` one row per
payment.  Payments are summarised per loan in one pass (amounts due and paid,
any late payment) and joined to the applications; the whole per-applicant block
is then a single ``groupBy(SK_ID_CURR)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.arith import flag, ieee_div
from riskfold.operators.aggregate import Segment, agg_columns, recent_segments, share_columns
from riskfold.operators.encode import fit_vocabulary
from riskfold.plans.specs import (
    PREVIOUS_ACTIVE_AGG, PREVIOUS_AGG, PREVIOUS_APPROVED_AGG, PREVIOUS_DAY_COLUMNS,
    PREVIOUS_LATE_PAYMENTS_AGG, PREVIOUS_LOAN_TYPE_AGG, PREVIOUS_LOAN_TYPES, PREVIOUS_REFUSED_AGG,
    PREVIOUS_SHARE_COLUMNS, PREVIOUS_TIME_AGG,
)
from riskfold.session import spread

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
# previous_application holds each earlier application once: distinct counts are row counts.
UNIQUE = (LOAN,)
# Day value meaning "not yet / still open".
OPEN_SENTINEL = 365243
CONTRACT_TYPES = ["Consumer loans", "Cash loans", "Revolving loans"]


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def row_columns() -> dict[str, Column]:
    """Amount gaps and ratios, return day and interest measures (from raw day values)."""
    c = F.col
    p, a, n = c("AMT_CREDIT"), c("AMT_ANNUITY"), c("CNT_PAYMENT")
    interest = a * n - p
    return {
        "APPLICATION_CREDIT_DIFF": c("AMT_APPLICATION") - p,
        "APPLICATION_CREDIT_RATIO": ieee_div("AMT_APPLICATION", p),
        "NEW_CREDIT_GOODS_RATE": ieee_div(p, "AMT_GOODS_PRICE"),
        "NEW_RETURN_DAY": c("DAYS_DECISION") + n * 30,
        "CREDIT_TO_ANNUITY_RATIO": ieee_div(p, a),
        "DOWN_PAYMENT_TO_CREDIT": ieee_div("AMT_DOWN_PAYMENT", p),
        "SIMPLE_INTERESTS": ieee_div(_no_nan(ieee_div(a * n, p) - 1), n),
        "AMT_INTEREST": interest,
        "INTEREST_SHARE": ieee_div(interest, p + 0.00001),
        "INTEREST_RATE": ieee_div(24 * interest, p * (n + 1)),
        "NEW_DAYS_DUE_DIFF": _no_nan(c("DAYS_LAST_DUE_1ST_VERSION") - c("DAYS_FIRST_DUE")),
        "NEW_END_DIFF": _no_nan(c("DAYS_TERMINATION") - c("DAYS_LAST_DUE")),
    }


def null_open_days(prev: DataFrame, keep_raw: bool = False) -> DataFrame:
    """365243 becomes null in the five day columns; ``keep_raw`` keeps ``<col>_RAW`` copies."""
    raw = {f"{c}_RAW": F.col(c) for c in PREVIOUS_DAY_COLUMNS} if keep_raw else {}
    cleaned = {c: F.when(F.col(c) != OPEN_SENTINEL, F.col(c)) for c in PREVIOUS_DAY_COLUMNS}
    return prev.withColumns(raw).withColumns(cleaned)


def with_row_features(prev: DataFrame) -> DataFrame:
    """Row features, then sentinel nulling, then the due-date gap of the cleaned values."""
    df = null_open_days(prev.withColumns(row_columns()), keep_raw=True)
    return df.withColumn("DAYS_LAST_DUE_DIFF",
                         _no_nan(F.col("DAYS_LAST_DUE_1ST_VERSION") - F.col("DAYS_LAST_DUE")))


def approved() -> Column:
    return F.col("NAME_CONTRACT_STATUS") == F.lit("Approved")


def refused() -> Column:
    return F.col("NAME_CONTRACT_STATUS") == F.lit("Refused")


def active(raw_last_due: str = "DAYS_LAST_DUE_RAW") -> Column:
    """Approved and still open: the raw last due day is the open sentinel."""
    return approved() & (F.col(raw_last_due) == OPEN_SENTINEL)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per earlier loan, in one pass over the payments.

    AMT_INSTALMENT and AMT_PAYMENT summed over every row (0 when all values are
    null); IS_LATE = 1 when any payment was entered after its due day.
    """
    late = flag(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"))
    return payments.groupBy(LOAN).agg(
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("AMT_INSTALMENT"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT"),
        F.max(late).alias("IS_LATE"),
    )


def repayment_columns() -> dict[str, Column]:
    c = F.col
    return {
        "INSTALMENT_PAYMENT_DIFF": c("AMT_INSTALMENT") - c("AMT_PAYMENT"),
        "REMAINING_DEBT": c("AMT_CREDIT") - c("AMT_PAYMENT"),
        "REPAYMENT_RATIO": ieee_div(c("AMT_PAYMENT"), c("AMT_CREDIT")),
    }


def with_payments(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """Applications with their loan's payment summary (null for a loan without payments)."""
    return (prev.join(payment_summary(payments), LOAN, "left")
            .withColumns(repayment_columns())
            .withColumn("IS_LATE", F.coalesce(F.col("IS_LATE"), F.lit(0))))


def active_repayment(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per active loan with what was due and paid, remaining debt and ratio.

    Payments are first semi-joined to the active loans, so only their rows are
    aggregated.
    """
    loans = prev.where(active("DAYS_LAST_DUE"))
    pays = payments.join(loans.select(LOAN), LOAN, "left_semi")
    return loans.join(payment_summary(pays).drop("IS_LATE"), LOAN, "left").withColumns(repayment_columns())


RAW_DAYS = {c: f"{c}_RAW" for c in PREVIOUS_DAY_COLUMNS}


def active_segment() -> Segment:
    return Segment("PREV_ACTIVE_", PREVIOUS_ACTIVE_AGG, active(), source=RAW_DAYS)


def total_repayment_ratio() -> Column:
    """Total paid over total credit of the applicant's active loans."""
    seg = active()
    n = F.count(F.when(seg, F.lit(1)))
    paid = F.coalesce(F.sum(F.when(seg, F.col("AMT_PAYMENT"))), F.lit(0.0))
    credit = F.coalesce(F.sum(F.when(seg, F.col("AMT_CREDIT"))), F.lit(0.0))
    return F.when(n > 0, ieee_div(paid, credit)).alias("TOTAL_REPAYMENT_RATIO")


def late_segment() -> Segment:
    return Segment("PREV_LATE_", PREVIOUS_LATE_PAYMENTS_AGG, F.col("IS_LATE") == 1)


def segments(vocab: dict[str, list[str]]) -> list[Segment]:
    """Every per-applicant segment; approved and active read the raw day values."""
    shares = tuple(c for col in PREVIOUS_SHARE_COLUMNS
                   for c in share_columns(col, vocab.get(col, []), "PREV_"))
    segs = [Segment("PREV_", PREVIOUS_AGG, extra=shares), active_segment(),
            Segment("APPROVED_", PREVIOUS_APPROVED_AGG, approved(),
                    source={**RAW_DAYS, "DAYS_LAST_DUE_DIFF": "DAYS_LAST_DUE_DIFF_RAW"}),
            Segment("REFUSED_", PREVIOUS_REFUSED_AGG, refused())]
    segs += [Segment(prefix, PREVIOUS_LOAN_TYPE_AGG, F.col("NAME_CONTRACT_TYPE") == F.lit(t))
             for t, prefix in PREVIOUS_LOAN_TYPES.items()]
    segs.append(late_segment())
    segs += recent_segments("DAYS_DECISION", [12, 24], PREVIOUS_TIME_AGG, "PREV_LAST{}M_", scale=30)
    return segs


def contract_type_flags() -> dict[str, Column]:
    return {f"NAME_CONTRACT_TYPE_{t.replace(' ', '')}": flag(F.col("NAME_CONTRACT_TYPE") == t)
            .cast("double") for t in CONTRACT_TYPES}


def prepared(prev: DataFrame, payments: DataFrame | None = None) -> DataFrame:
    df = with_row_features(prev).withColumns(contract_type_flags())
    df = df.withColumn("DAYS_LAST_DUE_DIFF_RAW",
                       _no_nan(F.col("DAYS_LAST_DUE_1ST_VERSION_RAW") - F.col("DAYS_LAST_DUE_RAW")))
    if payments is not None:
        df = with_payments(df, payments)
    return df


def segment_block(df: DataFrame, segs: list[Segment], extra: list[Column] = ()) -> DataFrame:
    cols = [c for s in segs for c in agg_columns(df.columns, s.spec, s.prefix, s.where, s.order,
                                                  source=s.source, unique=UNIQUE)]
    cols += [c for s in segs for c in s.extra] + list(extra)
    return df.groupBy(KEY).agg(*cols)


def previous_application_features(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """About 190 features and category shares per applicant, in one aggregation."""
    vocab = fit_vocabulary(prev, PREVIOUS_SHARE_COLUMNS)
    rows = prev.count()
    # Rows are narrower than half-finished statistics, so they travel to their applicant first.
    df = spread(prepared(spread(prev, [LOAN], rows), payments), [KEY], rows)
    return segment_block(df, segments(vocab), [total_repayment_ratio()])


def active_loan_features(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """Active-loan block per applicant: repaid amounts, remaining debt, repayment ratios."""
    df = prepared(prev, payments).where(active())
    return segment_block(df, [Segment("PREV_ACTIVE_", PREVIOUS_ACTIVE_AGG, source=RAW_DAYS)],
                         [total_repayment_ratio()])


def late_loan_features(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """Per applicant with a late loan: statistics of its loans with a late payment."""
    late_ids = (payments.where(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"))
                .select(LOAN).distinct())
    df = prepared(prev).join(late_ids, LOAN, "left_semi")
    return segment_block(df, [Segment("PREV_LATE_", PREVIOUS_LATE_PAYMENTS_AGG)])


def fill_gaps(prev: DataFrame) -> DataFrame:
    """Missing granted amount becomes 0; missing product combination the most frequent value."""
    from riskfold.operators.clean import fill_constant, fill_mode
    return fill_mode(fill_constant(prev, {"AMT_CREDIT": 0.0}), ["PRODUCT_COMBINATION"])
