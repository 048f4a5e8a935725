"""The wide per-applicant feature matrix and its cross-table ratios."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfold.functions.arith import ieee_div
from riskfold.operators.relate import join_features
from riskfold.plans import application as app
from riskfold.plans import bureau as bu
from riskfold.plans import credit_card as cc
from riskfold.plans import installments as ins
from riskfold.plans import pos_cash as pc
from riskfold.plans import previous as pv

KEY = "SK_ID_CURR"

# Cross-table ratios: (output, numerator, denominator).
CROSS_RATIOS = [
    ("BUREAU_INCOME_CREDIT_RATIO", "BUREAU_AMT_CREDIT_SUM_MEAN", "AMT_INCOME_TOTAL"),
    ("BUREAU_ACTIVE_CREDIT_TO_INCOME_RATIO", "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM", "AMT_INCOME_TOTAL"),
    ("CURRENT_TO_APPROVED_CREDIT_MIN_RATIO", "APPROVED_AMT_CREDIT_MIN", "AMT_CREDIT"),
    ("CURRENT_TO_APPROVED_CREDIT_MAX_RATIO", "APPROVED_AMT_CREDIT_MAX", "AMT_CREDIT"),
    ("CURRENT_TO_APPROVED_CREDIT_MEAN_RATIO", "APPROVED_AMT_CREDIT_MEAN", "AMT_CREDIT"),
    ("CURRENT_TO_APPROVED_ANNUITY_MAX_RATIO", "APPROVED_AMT_ANNUITY_MAX", "AMT_ANNUITY"),
    ("CURRENT_TO_APPROVED_ANNUITY_MEAN_RATIO", "APPROVED_AMT_ANNUITY_MEAN", "AMT_ANNUITY"),
    ("PAYMENT_MIN_TO_ANNUITY_RATIO", "INS_AMT_PAYMENT_MIN", "AMT_ANNUITY"),
    ("PAYMENT_MAX_TO_ANNUITY_RATIO", "INS_AMT_PAYMENT_MAX", "AMT_ANNUITY"),
    ("PAYMENT_MEAN_TO_ANNUITY_RATIO", "INS_AMT_PAYMENT_MEAN", "AMT_ANNUITY"),
    ("CTA_CREDIT_TO_ANNUITY_MAX_RATIO", "APPROVED_CREDIT_TO_ANNUITY_RATIO_MAX", "CREDIT_TO_ANNUITY_RATIO"),
    ("CTA_CREDIT_TO_ANNUITY_MEAN_RATIO", "APPROVED_CREDIT_TO_ANNUITY_RATIO_MEAN", "CREDIT_TO_ANNUITY_RATIO"),
    ("DAYS_DECISION_MEAN_TO_BIRTH", "APPROVED_DAYS_DECISION_MEAN", "DAYS_BIRTH"),
    ("DAYS_CREDIT_MEAN_TO_BIRTH", "BUREAU_DAYS_CREDIT_MEAN", "DAYS_BIRTH"),
    ("DAYS_DECISION_MEAN_TO_EMPLOYED", "APPROVED_DAYS_DECISION_MEAN", "DAYS_EMPLOYED"),
    ("DAYS_CREDIT_MEAN_TO_EMPLOYED", "BUREAU_DAYS_CREDIT_MEAN", "DAYS_EMPLOYED"),
]


def cross_ratio_columns() -> dict[str, Column]:
    return {out: ieee_div(num, den) for out, num, den in CROSS_RATIOS}


def cross_table_ratios(train: DataFrame, test: DataFrame, bureau: DataFrame, prev: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """The sixteen ratios, computing only the history aggregates they need."""
    base = app.null_application_sentinels(app.stack_applicants(train, test)).select(
        KEY, "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED",
        app.credit_ratio_columns()["CREDIT_TO_ANNUITY_RATIO"].alias("CREDIT_TO_ANNUITY_RATIO"))
    from riskfold.operators.aggregate import agg_columns, stat_expr
    b = bureau.groupBy(KEY).agg(
        stat_expr(F.col("AMT_CREDIT_SUM"), "mean").alias("BUREAU_AMT_CREDIT_SUM_MEAN"),
        stat_expr(F.col("DAYS_CREDIT"), "mean").alias("BUREAU_DAYS_CREDIT_MEAN"),
        *agg_columns(bureau.columns, {"AMT_CREDIT_SUM": ["sum"]}, "BUREAU_ACTIVE_", bu.active()))
    p = pv.prepared(prev)
    p = p.groupBy(KEY).agg(*agg_columns(p.columns, {
        "AMT_CREDIT": ["min", "max", "mean"], "AMT_ANNUITY": ["max", "mean"],
        "CREDIT_TO_ANNUITY_RATIO": ["max", "mean"], "DAYS_DECISION": ["mean"]}, "APPROVED_", pv.approved()))
    i = payments.groupBy(KEY).agg(*agg_columns(payments.columns, {"AMT_PAYMENT": ["min", "max", "mean"]}, "INS_"))
    df = join_features(base, [b, p, i], KEY)
    return df.select(KEY, *[c.alias(n) for n, c in cross_ratio_columns().items()])


def feature_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per applicant of both applicant tables with every feature block.

    Blocks: application, external loans, earlier applications (active and late
    loans included), point-of-sale loans, instalments and cards, then the
    cross-table ratios.
    """
    base = app.application_features(tables["application_train"], tables["application_test"])
    blocks = {
        "bureau": bu.bureau_features(tables["bureau"], tables["bureau_balance"]),
        "previous": pv.previous_application_features(tables["previous_application"], tables["installments_payments"]),
        "pos": pc.pos_cash_features(tables["pos_cash_balance"]),
        "installments": ins.installment_features(tables["installments_payments"]),
        "card": cc.credit_card_features(tables["credit_card_balance"]),
    }
    origin = {c: block for block, df in blocks.items() for c in df.columns} | dict.fromkeys(cross_ratio_columns(), "cross")
    origin |= dict.fromkeys(base.columns, "application")
    matrix = join_features(base, list(blocks.values()), KEY).withColumns(cross_ratio_columns())
    return matrix.select(*[F.col(f.name).alias(f.name, metadata={**(f.metadata or {}), "block": origin[f.name]})
                           for f in matrix.schema.fields])


# Columns of each block besides its category shares, whose number depends on the data.
BLOCK_COLUMNS = {"application": 123, "bureau": 172, "previous": 201, "pos": 23, "installments": 96, "card": 122, "cross": 16}


class IncompleteMatrix(ValueError):
    """A stored feature matrix lacks columns of a block or has some too many."""


def column_catalogue(schema: StructType, shares: dict[str, dict[str, list[str]]]) -> list[tuple]:
    """(column, block, source column, source value) of every column of a stored matrix.

    Each column carries its origin as metadata.  ``shares`` holds, by block and source column, the
    values that must have a share column; anything else than these and ``BLOCK_COLUMNS`` raises
    :class:`IncompleteMatrix`.
    """
    rows = [(f.name, f.metadata.get("block"), f.metadata.get("source_column"), f.metadata.get("source_value"))
            for f in schema.fields]
    fixed = Counter(block for _, block, source, _ in rows if source is None)
    found = Counter((block, source, value) for _, block, source, value in rows if source is not None)
    wanted = Counter((block, col, v) for block, cols in shares.items() for col, values in cols.items() for v in values)
    problems = [f"{block}: {fixed[block]} columns, not {BLOCK_COLUMNS.get(block, 0)}"
                for block in sorted(fixed.keys() | BLOCK_COLUMNS.keys(), key=str) if fixed[block] != BLOCK_COLUMNS.get(block, 0)]
    problems += [f"no share of {x}" for x in wanted - found] + [f"unexpected share of {x}" for x in found - wanted]
    if problems:
        raise IncompleteMatrix("; ".join(problems[:10]))
    return rows
