"""An applicant's history as one sequence of dated entries, and what its order tells.

Counts per table cannot say whether a loan was refused while another was overdue, or whether
a refused applicant borrowed elsewhere next; these features read all tables in time order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of entries, in the order in which those of one day count.
REPAYMENT, APPLICATION, OUTSIDE_LOAN, APPLICANT = range(4)
ORDER = ["day", "kind", "entry"]
DAYS_PER_MONTH = 30
OVERDUE_STATUSES = ["1", "2", "3", "4", "5"]
SEQUENCE_SCHEMA = ("SK_ID_CURR bigint, applications bigint, approved_share double, longest_refusal_run bigint, "
                   "longest_overdue_run bigint, refused_while_overdue bigint, outside_loans_after_refusal bigint")


def timeline(applicants: DataFrame, bureau: DataFrame, bureau_balance: DataFrame, previous: DataFrame,
             installments: DataFrame, pos_cash: DataFrame, credit_card: DataFrame) -> DataFrame:
    """Entries of all applicants: ``SK_ID_CURR, day, kind, entry, overdue, approved, refused``.

    Payments and monthly statuses are first reduced to one entry per applicant and day, ``overdue``
    if anything was: an applicant with very many of them has no more entries than days.  An
    instalment counts on its due day and is overdue if paid later or never.  Every applicant has
    an entry of its own, without a day; rows of unknown applicants are left out.
    """
    month = (F.col("MONTHS_BALANCE") * DAYS_PER_MONTH).alias("day")
    external = bureau_balance.join(bureau.select("SK_ID_BUREAU", "SK_ID_CURR"), "SK_ID_BUREAU")
    paid_late = F.col("DAYS_ENTRY_PAYMENT").isNull() | (F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"))
    records = [
        external.select("SK_ID_CURR", month, F.col("STATUS").isin(OVERDUE_STATUSES).alias("overdue")),
        installments.select("SK_ID_CURR", F.col("DAYS_INSTALMENT").cast("int").alias("day"), paid_late.alias("overdue")),
        *[t.select("SK_ID_CURR", month, (F.col("SK_DPD") > 0).alias("overdue")) for t in (pos_cash, credit_card)]]
    days = (reduce(DataFrame.unionByName, records).groupBy("SK_ID_CURR", "day")
            .agg(F.coalesce(F.max("overdue"), F.lit(False)).alias("overdue")))

    def entries(df: DataFrame, kind: int, day: str | None = None, entry: str | None = None, **flags) -> DataFrame:
        return df.select(
            "SK_ID_CURR", (F.col(day) if day else F.lit(None)).cast("int").alias("day"), F.lit(kind).alias("kind"),
            (F.col(entry) if entry else F.lit(0)).cast("long").alias("entry"),
            *[F.coalesce(flags.get(f, F.lit(False)), F.lit(False)).alias(f) for f in ("overdue", "approved", "refused")])

    status = F.col("NAME_CONTRACT_STATUS")
    history = (entries(days, REPAYMENT, "day", overdue=F.col("overdue"))
               .unionByName(entries(previous, APPLICATION, "DAYS_DECISION", "SK_ID_PREV",
                                    approved=status == "Approved", refused=status == "Refused"))
               .unionByName(entries(bureau, OUTSIDE_LOAN, "DAYS_CREDIT", "SK_ID_BUREAU")))
    known = applicants.select("SK_ID_CURR").distinct()
    return history.join(known, "SK_ID_CURR", "left_semi").unionByName(entries(known, APPLICANT))


def runs(flags: np.ndarray, before: int) -> tuple[int, int]:
    """The longest run of true values and the one at the end, after ``before`` earlier ones."""
    breaks = np.concatenate([[-1 - before], np.flatnonzero(~flags), [len(flags)]])
    lengths = np.diff(breaks) - 1
    return int(lengths.max()), int(lengths[-1])


def latest(flags: np.ndarray, known: np.ndarray, before: bool) -> np.ndarray:
    """For each row the flag of the last known row up to it, or ``before``."""
    at = np.maximum.accumulate(np.where(known, np.arange(len(known)), -1))
    return np.where(at < 0, before, flags[at])


def sequence_features(batches: Iterator[dict[str, np.ndarray]]) -> tuple:
    """One row of ``SEQUENCE_SCHEMA`` from one applicant's entries, which come in time order."""
    applications = approved = while_overdue = after_refusal = 0
    refusals = overdue_days = longest_refusals = longest_overdue = 0
    is_overdue = was_refused = False
    applicant = None
    for batch in batches:
        applicant = int(batch["SK_ID_CURR"][0])
        kind, overdue, refused = (batch[c] for c in ("kind", "overdue", "refused"))
        asked, paid = kind == APPLICATION, kind == REPAYMENT
        applications += int(asked.sum())
        approved += int(batch["approved"].sum())
        best, refusals = runs(refused[asked], refusals)
        longest_refusals = max(longest_refusals, best)
        best, overdue_days = runs(overdue[paid], overdue_days)
        longest_overdue = max(longest_overdue, best)
        overdue_then, refused_then = latest(overdue, paid, is_overdue), latest(refused, asked, was_refused)
        while_overdue += int((refused & overdue_then).sum())
        after_refusal += int(((kind == OUTSIDE_LOAN) & refused_then).sum())
        is_overdue, was_refused = bool(overdue_then[-1]), bool(refused_then[-1])
    share = approved / applications if applications else None
    return applicant, applications, share, longest_refusals, longest_overdue, while_overdue, after_refusal
