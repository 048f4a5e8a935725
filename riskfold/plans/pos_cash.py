"""Monthly snapshots of point-of-sale and cash loans.

Grain: one row per loan (``SK_ID_PREV``) and month.  Series order within a loan
is explicit: month, then the remaining and total instalment counts descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.arith import flag, ieee_div
from riskfold.operators.aggregate import agg_columns, share_columns, stat_expr
from riskfold.operators.encode import fit_vocabulary
from riskfold.operators.sequence import ewm_mean
from riskfold.plans.specs import POS_CASH_AGG, POS_DROPPED_STATUSES
from riskfold.session import spread

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
ALPHA = 0.6
SMOOTHED = ["CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"]


def series_order() -> list[Column]:
    return [F.col("MONTHS_BALANCE").asc(), F.col("CNT_INSTALMENT_FUTURE").desc_nulls_last(),
            F.col("CNT_INSTALMENT").desc_nulls_last()]


def with_smoothed(pos: DataFrame) -> DataFrame:
    """Exponentially weighted running means (alpha 0.6) of term and remaining instalments."""
    return ewm_mean(spread(pos, [LOAN], pos.count()), [LOAN], series_order(), SMOOTHED, ALPHA,
                    [f"EXP_{c}" for c in SMOOTHED], row_number="_pos")


def applicant_order() -> Column:
    return F.struct(F.col("MONTHS_BALANCE"), F.col(LOAN), F.col("_pos"))


def smoothed_last(df: DataFrame) -> list[Column]:
    return [stat_expr(F.col(f"EXP_{c}"), "last", order=applicant_order()).alias(f"POS_EXP_{c}_LAST")
            for c in SMOOTHED]


def prepared(pos: DataFrame) -> DataFrame:
    return with_smoothed(pos).withColumn("LATE_PAYMENT", flag(F.col("SK_DPD") > 0))


def status_vocabulary(pos: DataFrame) -> list[str]:
    vocab = fit_vocabulary(pos, ["NAME_CONTRACT_STATUS"])["NAME_CONTRACT_STATUS"]
    return [v for v in vocab if v not in POS_DROPPED_STATUSES]


def snapshot_aggregates(df: DataFrame, statuses: list[str] | None = None) -> list[Column]:
    spec = {k: v for k, v in POS_CASH_AGG.items() if not k.startswith("EXP_")}
    cols = agg_columns(df.columns, spec, "POS_")
    cols += [stat_expr(F.col(f"EXP_{c}"), "last", order=applicant_order()).alias(f"POS_EXP_{c}_LAST")
             for c in SMOOTHED]
    if statuses is not None:
        cols += share_columns("NAME_CONTRACT_STATUS", statuses, "POS_")
    return cols


def loan_summary(pos: DataFrame) -> DataFrame:
    """Per loan: completion share, first and last term, last remaining count, late months."""
    m, inst, fut = F.col("MONTHS_BALANCE"), F.col("CNT_INSTALMENT"), F.col("CNT_INSTALMENT_FUTURE")

    def first(x):
        return F.min_by(x, F.when(x.isNotNull(), F.struct(m, -x)))

    def last(x):
        return F.max_by(x, F.when(x.isNotNull(), F.struct(m, x)))

    return spread(pos, [LOAN], pos.count()).groupBy(KEY, LOAN).agg(
        F.avg(flag(F.col("NAME_CONTRACT_STATUS") == "Completed").cast("double")).alias("completed"),
        first(inst).alias("first_inst"), last(inst).alias("last_inst"), last(fut).alias("last_fut"),
        F.count(F.when(F.col("SK_DPD") > 0, F.lit(1))).alias("late"),
        F.max(m).alias("last_month"),
    )


def completion(loans: DataFrame) -> DataFrame:
    """Sums over each applicant's loans of completion, early completion and remaining counts."""
    early = flag((F.col("completed") > 0) & (F.col("first_inst") > F.col("last_inst")))
    ratio = ieee_div("last_fut", "last_inst")

    def total(x):
        return F.coalesce(F.sum(x), F.lit(0.0))
    return loans.groupBy(KEY).agg(
        total(F.col("completed")).alias("POS_LOAN_COMPLETED_MEAN"),
        total(early.cast("double")).alias("POS_COMPLETED_BEFORE_MEAN"),
        total(F.col("last_fut")).alias("POS_REMAINING_INSTALMENTS"),
        F.when(~F.isnan(total(ratio)), total(ratio)).alias("POS_REMAINING_INSTALMENTS_RATIO"),
    )


def recent_lateness(loans: DataFrame, n: int = 3) -> DataFrame:
    """Mean late-month count over each applicant's ``n`` most recently active loans.

    The window runs over the loan summary (one row per loan), not over snapshots.
    """
    w = Window.partitionBy(KEY).orderBy(F.col("last_month").desc(), F.col(LOAN).desc())
    top = loans.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy(KEY).agg(F.avg(F.col("late").cast("double")).alias("LATE_PAYMENT_SUM"))


def last_known(pos: DataFrame) -> DataFrame:
    """Per loan, each column's non-null value at its newest month (ties: largest value)."""
    m = F.col("MONTHS_BALANCE")

    def last(c):
        x = F.col(c)
        return F.max_by(x, F.when(x.isNotNull(), F.struct(m, x))).alias(c)
    return pos.groupBy(LOAN, KEY).agg(last("NAME_CONTRACT_STATUS"), last("SK_DPD_DEF"),
                                      last("CNT_INSTALMENT_FUTURE"))


def status_counts(pos: DataFrame) -> DataFrame:
    """Distribution of per-applicant completed and past-due loan counts.

    One row per (measure, n): applicants with that count and the loans they hold.
    """
    loans = last_known(pos).withColumns({
        "completed": flag(F.col("NAME_CONTRACT_STATUS") == "Completed"),
        "past_due": flag((F.col("SK_DPD_DEF") > 0) & (F.col("CNT_INSTALMENT_FUTURE") > 0)),
    })
    per_applicant = loans.groupBy(KEY).agg(
        F.sum("completed").cast("int").alias("n_completed"),
        F.sum("past_due").cast("int").alias("n_past_due"),
        F.count(F.lit(1)).alias("loans"))
    pairs = per_applicant.select(F.explode(F.array(
        F.struct(F.lit("completed").alias("measure"), F.col("n_completed").alias("n"), F.col("loans")),
        F.struct(F.lit("past_due").alias("measure"), F.col("n_past_due").alias("n"), F.col("loans")),
    )).alias("p")).select("p.*")
    return pairs.groupBy("measure", "n").agg(F.count(F.lit(1)).alias("applicants"),
                                             F.sum("loans").alias("loans"))


def top_status_counts(counts: DataFrame) -> DataFrame:
    """Three most common completed counts and the most common nonzero past-due count."""
    w = Window.partitionBy("measure").orderBy(F.col("loans").desc(), F.col("n").asc())
    ranked = (counts.where((F.col("measure") == "completed") | (F.col("n") != 0))
              .withColumn("rank", F.row_number().over(w)))
    keep = ((F.col("measure") == "completed") & (F.col("rank") <= 3)) | \
           ((F.col("measure") == "past_due") & (F.col("rank") <= 1))
    return ranked.where(keep)


def loan_block(loans: DataFrame, n: int = 3) -> DataFrame:
    """Completion sums and recent-loan lateness from one pass over the loan summary."""
    w = Window.partitionBy(KEY).orderBy(F.col("last_month").desc(), F.col(LOAN).desc())
    ranked = loans.withColumn("_r", F.row_number().over(w))
    early = flag((F.col("completed") > 0) & (F.col("first_inst") > F.col("last_inst")))
    ratio = ieee_div("last_fut", "last_inst")

    def total(x):
        return F.coalesce(F.sum(x), F.lit(0.0))
    return ranked.groupBy(KEY).agg(
        total(F.col("completed")).alias("POS_LOAN_COMPLETED_MEAN"),
        total(early.cast("double")).alias("POS_COMPLETED_BEFORE_MEAN"),
        total(F.col("last_fut")).alias("POS_REMAINING_INSTALMENTS"),
        F.when(~F.isnan(total(ratio)), total(ratio)).alias("POS_REMAINING_INSTALMENTS_RATIO"),
        F.avg(F.when(F.col("_r") <= n, F.col("late").cast("double"))).alias("LATE_PAYMENT_SUM"),
    )


def pos_cash_features(pos: DataFrame) -> DataFrame:
    """About 23 features plus status shares per applicant."""
    statuses = status_vocabulary(pos)
    df = prepared(pos)
    block = spread(df, [KEY], pos.count()).groupBy(KEY).agg(*snapshot_aggregates(df, statuses))
    return block.join(loan_block(loan_summary(pos)), KEY, "left")
