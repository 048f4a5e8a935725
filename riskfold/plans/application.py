"""Applicant-level features: the current application of every applicant.

The labelled (``application_train``) and unlabelled (``application_test``)
applicants are stacked into one frame; every function here adds columns to that
frame and keeps one row per applicant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.arith import as_col, flag, ieee_div, null_if
from riskfold.functions.rowwise import (
    row_kurtosis, row_max, row_mean, row_median, row_min, row_sum, row_var,
)
from riskfold.operators.encode import apply_target_encoding, bin_quantiles, fit_target_encoding
from riskfold.operators.sequence import with_group_stats
from riskfold.operators.setops import stack_tables
from riskfold.session import cut_lineage
from riskfold.plans.specs import (
    AGE_RANGE_LIMITS, APPLICATION_COHORT, APPLICATION_DROP_COLUMNS, APPLICATION_KEPT_DOCUMENTS,
    INCOME_BAND_EDGES,
)

KEY = "SK_ID_CURR"
LABEL = "TARGET"
DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
EXT = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def stack_applicants(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and unlabelled applicants in one frame; test rows have a null label."""
    return stack_tables([train, test])


def null_application_sentinels(df: DataFrame) -> DataFrame:
    """DAYS_EMPLOYED 365243 (not employed) and DAYS_LAST_PHONE_CHANGE 0 (unknown) become null."""
    return df.withColumns({
        "DAYS_EMPLOYED": null_if("DAYS_EMPLOYED", 365243),
        "DAYS_LAST_PHONE_CHANGE": null_if("DAYS_LAST_PHONE_CHANGE", 0),
    })


def document_columns() -> dict[str, Column]:
    return {
        "DOCUMENT_COUNT": row_sum(DOCUMENT_FLAGS).cast("int"),
        "NEW_DOC_KURT": row_kurtosis(DOCUMENT_FLAGS),
    }


def ext_source_columns() -> dict[str, Column]:
    e1, e2, e3 = (F.col(c) for c in EXT)
    weighted = e1 * 2 + e2 + e3 * 3
    return {
        "EXT_SOURCES_PROD": e1 * e2 * e3,
        "EXT_SOURCES_WEIGHTED": weighted,
        # The divisor 3 is part of the feature definition (the weights total 6).
        "EXT_SOURCES_WEIGHTED_AVG": weighted / 3,
        "EXT_SOURCES_MIN": row_min(EXT),
        "EXT_SOURCES_MAX": row_max(EXT),
        "EXT_SOURCES_MEAN": row_mean(EXT),
        "EXT_SOURCES_MEDIAN": row_median(EXT),
        "EXT_SOURCES_VAR": row_var(EXT),
    }


def credit_ratio_columns() -> dict[str, Column]:
    """Eleven ratios; expects sentinels already nulled."""
    return {
        "CREDIT_TO_ANNUITY_RATIO": ieee_div("AMT_CREDIT", "AMT_ANNUITY"),
        "CREDIT_TO_GOODS_RATIO": ieee_div("AMT_CREDIT", "AMT_GOODS_PRICE"),
        "CREDIT_TO_INCOME_RATIO": ieee_div("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_TO_INCOME_RATIO": ieee_div("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "INCOME_TO_EMPLOYED_RATIO": ieee_div("AMT_INCOME_TOTAL", "DAYS_EMPLOYED"),
        "INCOME_TO_BIRTH_RATIO": ieee_div("AMT_INCOME_TOTAL", "DAYS_BIRTH"),
        "EMPLOYED_TO_BIRTH_RATIO": ieee_div("DAYS_EMPLOYED", "DAYS_BIRTH"),
        "ID_TO_BIRTH_RATIO": ieee_div("DAYS_ID_PUBLISH", "DAYS_BIRTH"),
        "CAR_TO_BIRTH_RATIO": ieee_div("OWN_CAR_AGE", "DAYS_BIRTH"),
        "CAR_TO_EMPLOYED_RATIO": ieee_div("OWN_CAR_AGE", "DAYS_EMPLOYED"),
        "PHONE_TO_BIRTH_RATIO": ieee_div("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH"),
    }


def ext_interaction_columns() -> dict[str, Column]:
    """Squares, products and ratios of the scores; expects sentinels already nulled."""
    e = {i: F.col(f"EXT_SOURCE_{i}").cast("double") for i in (1, 2, 3)}
    cols = {
        "EXT_SOURCE_12": e[1] * e[1],
        "EXT_SOURCE_22": e[2] * e[2],
        "EXT_SOURCE_32": e[3] * e[3],
        "EXT_SOURCE_1EXT_SOURCE_2": e[1] * e[2],
        "EXT_SOURCE_1EXT_SOURCE_3": e[1] * e[3],
        "EXT_SOURCE_2EXT_SOURCE_3": e[2] * e[3],
        "PHONE_TO_EMPLOY_RATIO": ieee_div("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED"),
        "APP_SCORE1_TO_FAM_CNT_RATIO": ieee_div(e[1], "CNT_FAM_MEMBERS"),
        "APP_SCORE1_TO_GOODS_RATIO": ieee_div(e[1], "AMT_GOODS_PRICE"),
        "APP_SCORE1_TO_CREDIT_RATIO": ieee_div(e[1], "AMT_CREDIT"),
        "APP_SCORE1_TO_SCORE2_RATIO": ieee_div(e[1], e[2]),
        "APP_SCORE1_TO_SCORE3_RATIO": ieee_div(e[1], e[3]),
        "APP_SCORE2_TO_CREDIT_RATIO": ieee_div(e[2], "AMT_CREDIT"),
        "APP_SCORE2_TO_CITY_RATING_RATIO": ieee_div(e[2], "REGION_RATING_CLIENT_W_CITY"),
        "APP_SCORE2_TO_POP_RATIO": ieee_div(e[2], "REGION_POPULATION_RELATIVE"),
        "APP_SCORE2_TO_PHONE_CHANGE_RATIO": ieee_div(e[2], "DAYS_LAST_PHONE_CHANGE"),
    }
    for i in (1, 2, 3):
        cols[f"EXT_SOURCE_{i}DAYS_EMPLOYED"] = e[i] * F.col("DAYS_EMPLOYED").cast("double")
    for i in (1, 2, 3):
        cols[f"EXT_SOURCE_{i}DAYS_BIRTH"] = ieee_div(e[i], "DAYS_BIRTH")
    return cols


def household_columns() -> dict[str, Column]:
    kids = F.col("CNT_CHILDREN").cast("double")
    family = F.col("CNT_FAM_MEMBERS").cast("double")
    non_child = family - kids
    return {
        "CHILDRE_RATIO": ieee_div(kids, family),
        "INCOME_PER_CHILD": ieee_div("AMT_INCOME_TOTAL", 1 + kids),
        "INCOME_PER_PERSON": ieee_div("AMT_INCOME_TOTAL", family),
        "INCOME_CREDIT_PERCENTAGE": ieee_div("AMT_INCOME_TOTAL", "AMT_CREDIT"),
        "PAYMENT_RATE": ieee_div("AMT_ANNUITY", "AMT_CREDIT"),
        "CNT_NON_CHILD": non_child,
        "CHILD_TO_NON_CHILD_RATIO": ieee_div(kids, non_child),
        "INCOME_PER_NON_CHILD": ieee_div("AMT_INCOME_TOTAL", non_child),
        "CREDIT_PER_PERSON": ieee_div("AMT_CREDIT", family),
        "CREDIT_PER_CHILD": ieee_div("AMT_CREDIT", 1 + kids),
        "CREDIT_PER_NON_CHILD": ieee_div("AMT_CREDIT", non_child),
    }


def age_range(days_birth: str | Column = "DAYS_BIRTH") -> Column:
    """1..5 for ages under 27, 40, 50, 65, 99 years (365-day years); otherwise 0."""
    years = -as_col(days_birth).cast("double") / 365
    expr = None
    for label, limit in enumerate(AGE_RANGE_LIMITS, start=1):
        expr = F.when(years < limit, F.lit(label)) if expr is None else expr.when(years < limit, F.lit(label))
    return expr.otherwise(F.lit(0))


def income_band(income: str | Column = "AMT_INCOME_TOTAL") -> Column:
    """Left-closed income band 1..10; the last band is open above; negative or missing is null."""
    x = as_col(income)
    expr = F.when(x.isNull() | (x < INCOME_BAND_EDGES[0]), F.lit(None).cast("int"))
    for label in range(len(INCOME_BAND_EDGES), 0, -1):
        expr = expr.when(x >= INCOME_BAND_EDGES[label - 1], F.lit(label))
    return expr


def band_columns() -> dict[str, Column]:
    """Expects DAYS_EMPLOYED with its sentinel nulled."""
    return {
        "AGE_RANGE": age_range(),
        "RETIREMENT_AGE": flag(F.col("DAYS_BIRTH") < -14000),
        "LONG_EMPLOYMENT": flag(F.col("DAYS_EMPLOYED") < -2000),
        "INCOME_BAND": income_band(),
    }


def asset_flag(car: str | Column = "FLAG_OWN_CAR", realty: str | Column = "FLAG_OWN_REALTY") -> Column:
    """Car counts 1 and realty 2 when both flags are exactly Y or N; otherwise null."""
    car, realty = as_col(car), as_col(realty)
    valid = car.isin("Y", "N") & realty.isin("Y", "N")
    return F.when(valid, flag(car == "Y") + 2 * flag(realty == "Y"))


def with_birth_quintile(df: DataFrame, col: str = "DAYS_BIRTH",
                        out: str = "DAYS_BIRTH_QCUT") -> DataFrame:
    return bin_quantiles(df, col, 5, out)


def with_income_by_organization(df: DataFrame, organization: str = "ORGANIZATION_TYPE") -> DataFrame:
    """Median income of the applicant's exact organisation type (null is its own group)."""
    return with_group_stats(df, [organization],
                            [("NEW_INC_BY_ORG", "median", "AMT_INCOME_TOTAL")])


def with_cohort_stats(df: DataFrame, cohort: Sequence[str] = APPLICATION_COHORT) -> DataFrame:
    """Score, income, credit and annuity statistics of the applicant's cohort.

    Needs ``EXT_SOURCES_MEAN``, ``CREDIT_TO_ANNUITY_RATIO`` and ``AGE_RANGE``.
    """
    return with_group_stats(df, list(cohort), [
        ("GROUP_EXT_SOURCES_MEDIAN", "median", "EXT_SOURCES_MEAN"),
        ("GROUP_EXT_SOURCES_STD", "std", "EXT_SOURCES_MEAN"),
        ("GROUP_INCOME_MEAN", "mean", "AMT_INCOME_TOTAL"),
        ("GROUP_INCOME_STD", "std", "AMT_INCOME_TOTAL"),
        ("GROUP_CREDIT_TO_ANNUITY_MEAN", "mean", "CREDIT_TO_ANNUITY_RATIO"),
        ("GROUP_CREDIT_TO_ANNUITY_STD", "std", "CREDIT_TO_ANNUITY_RATIO"),
        ("GROUP_CREDIT_MEAN", "mean", "AMT_CREDIT"),
        ("GROUP_ANNUITY_MEAN", "mean", "AMT_ANNUITY"),
        ("GROUP_ANNUITY_STD", "std", "AMT_ANNUITY"),
    ])


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


def application_features(train: DataFrame, test: DataFrame, encode: bool = True) -> DataFrame:
    """The application feature block, one row per applicant of both tables.

    Text columns are target-encoded (fitted on labelled rows only); the asset code
    is derived from the raw Y/N flags before encoding, so it carries information, and
    organisations and cohorts are told apart by their texts, since encodings can be equal.
    Sentinels are nulled, then document, score, ratio, household, band, quantile,
    organisation and cohort features are added, and low-value columns dropped.
    """
    df = stack_applicants(train, test).withColumn("FLAG_ASSET", asset_flag())
    groups = {c: f"_text_{c}" for c in APPLICATION_COHORT if c in train.columns}
    df = df.withColumns({text: F.col(c) for c, text in groups.items()})
    if encode:
        texts = string_columns(train, exclude=[KEY, LABEL])
        table = fit_target_encoding(train, texts, LABEL)
        df = apply_target_encoding(df, table, texts)
    df = null_application_sentinels(df)
    df = df.withColumns(document_columns())
    df = df.withColumns({"AGE_RANGE": age_range()})
    df = df.withColumns(ext_source_columns())
    df = df.withColumns(credit_ratio_columns())
    df = df.withColumns(ext_interaction_columns())
    df = df.withColumns(household_columns())
    bands = band_columns()
    df = df.withColumns({k: bands[k] for k in ("RETIREMENT_AGE", "LONG_EMPLOYMENT", "INCOME_BAND")})
    # The encoded, derived rows feed three group-statistics fits and the final
    # projection; materialising them once keeps those plans short.
    df = cut_lineage(df)
    df = with_income_by_organization(df, groups["ORGANIZATION_TYPE"])
    df = with_birth_quintile(df)
    df = with_cohort_stats(df, [groups.get(c, c) for c in APPLICATION_COHORT]).drop(*groups.values())
    kept = {f"FLAG_DOCUMENT_{i}" for i in APPLICATION_KEPT_DOCUMENTS}
    drop = list(APPLICATION_DROP_COLUMNS) + [c for c in DOCUMENT_FLAGS if c not in kept]
    return df.drop(*drop)
