"""Runnable jobs: one function per named job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the source tables as ``<table>.parquet``.
Each job reads what it needs, builds its plan from :mod:`riskfold.plans` and
returns the result DataFrame (lazy unless the job has to fit statistics first).
Output columns are fixed per job by :func:`conform`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import shared_folder, spread
from riskfold.sources import ddl_schema, load
from riskfold.plans import application as app


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to the declared types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                       for f in ddl_schema(ddl).fields])


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return app.stack_applicants(load(spark, data_dir, "application_train"),
                                load(spark, data_dir, "application_test"))


# --------------------------------------------------------------------------- applicants

def ext_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, weighted sums and row statistics of the three external scores."""
    df = _applicants(spark, data_dir).withColumns(app.ext_source_columns())
    return conform(df, "SK_ID_CURR bigint, EXT_SOURCES_PROD double, EXT_SOURCES_WEIGHTED double, "
                       "EXT_SOURCES_WEIGHTED_AVG double, EXT_SOURCES_MIN double, EXT_SOURCES_MAX double, "
                       "EXT_SOURCES_MEAN double, EXT_SOURCES_MEDIAN double, EXT_SOURCES_VAR double")


def document_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of supplied documents and the kurtosis of the twenty document flags."""
    df = _applicants(spark, data_dir).withColumns(app.document_columns())
    return conform(df, "SK_ID_CURR bigint, DOCUMENT_COUNT int, NEW_DOC_KURT double")


def application_credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios between loan amounts, income and day offsets of the current application."""
    df = app.null_application_sentinels(_applicants(spark, data_dir))
    df = df.withColumns(app.credit_ratio_columns())
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(
        f"{c} double" for c in app.credit_ratio_columns()))


def ext_source_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares, products and ratios of the external scores."""
    df = app.null_application_sentinels(_applicants(spark, data_dir))
    cols = app.ext_interaction_columns()
    return conform(df.withColumns(cols), "SK_ID_CURR bigint, " + ", ".join(f"{c} double" for c in cols))


def household_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children, adults and income and credit per person, child and adult."""
    cols = app.household_columns()
    df = _applicants(spark, data_dir).withColumns(cols)
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(f"{c} double" for c in cols))


def age_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age range, income band, retirement-age and long-employment flags."""
    df = app.null_application_sentinels(_applicants(spark, data_dir))
    df = df.withColumns(app.band_columns())
    return conform(df, "SK_ID_CURR bigint, AGE_RANGE int, RETIREMENT_AGE int, "
                       "LONG_EMPLOYMENT int, INCOME_BAND int")


def birth_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency quintile of the birth offset over both applicant tables."""
    df = _applicants(spark, data_dir).select("SK_ID_CURR", "DAYS_BIRTH")
    return conform(app.with_birth_quintile(df), "SK_ID_CURR bigint, DAYS_BIRTH_QCUT int")


def income_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median income of all applicants sharing the organisation type."""
    df = _applicants(spark, data_dir).select("SK_ID_CURR", "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    return conform(app.with_income_by_organization(df), "SK_ID_CURR bigint, NEW_INC_BY_ORG double")


def cohort_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort statistics of scores, income, credit and annuity for every applicant."""
    df = _applicants(spark, data_dir).withColumns({
        "AGE_RANGE": app.age_range(),
        "EXT_SOURCES_MEAN": app.ext_source_columns()["EXT_SOURCES_MEAN"],
        "CREDIT_TO_ANNUITY_RATIO": app.credit_ratio_columns()["CREDIT_TO_ANNUITY_RATIO"],
    })
    return conform(app.with_cohort_stats(df),
                   "SK_ID_CURR bigint, GROUP_EXT_SOURCES_MEDIAN double, GROUP_EXT_SOURCES_STD double, "
                   "GROUP_INCOME_MEAN double, GROUP_INCOME_STD double, "
                   "GROUP_CREDIT_TO_ANNUITY_MEAN double, GROUP_CREDIT_TO_ANNUITY_STD double, "
                   "GROUP_CREDIT_MEAN double, GROUP_ANNUITY_MEAN double, GROUP_ANNUITY_STD double")


def asset_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car and realty ownership coded as one number (car 1, realty 2)."""
    df = _applicants(spark, data_dir).withColumn("FLAG_ASSET", app.asset_flag())
    return conform(df, "SK_ID_CURR bigint, FLAG_ASSET int")


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed default-rate encoding of every text column, fitted on labelled applicants."""
    from riskfold.operators.encode import fit_target_encoding
    train = load(spark, data_dir, "application_train")
    table = fit_target_encoding(train, app.string_columns(train, exclude=["SK_ID_CURR", "TARGET"]),
                                "TARGET")
    return conform(table, "column_name string, value string, n bigint, positive_mean double, "
                          "encoded double")


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded, stacked and cleaned application feature block."""
    return app.application_features(load(spark, data_dir, "application_train"),
                                    load(spark, data_dir, "application_test"))


# --------------------------------------------------------------------------- external loans

def _bureau(spark, data_dir):
    return load(spark, data_dir, "bureau"), load(spark, data_dir, "bureau_balance")


def bureau_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day gaps and amount differences and ratios of every external loan."""
    from riskfold.plans import bureau as bu
    df = load(spark, data_dir, "bureau").withColumns(bu.row_columns())
    return conform(df, "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_DURATION double, "
                       "ENDDATE_DIF double, DCREDIT_DOVERDUE_DIFF int, DCREDIT_DENDFACT_DIFF double, "
                       "DUPDATE_DENDATE_DIFF double, DEBT_PERCENTAGE double, CREDIT_TO_ANNUITY_RATIO double, "
                       "DEBT_CREDIT_DIFF double, DEBT_CREDIT_LIMIT_DIFF double, DEBT_CREDIT_OVERDUE_DIFF double")


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly status and span of the monthly history of every external loan."""
    from riskfold.plans import bureau as bu
    df = bu.balance_features(load(spark, data_dir, "bureau_balance"))
    return conform(df, "SK_ID_BUREAU bigint, " + ", ".join(f"STATUS_{s} double" for s in bu.STATUSES)
                   + ", MONTHS_BALANCE_MIN int, MONTHS_BALANCE_MAX int, MONTHS_BALANCE_MEAN double, "
                     "MONTHS_BALANCE_SIZE bigint")


def _spec_ddl(prefix, spec, types):
    from riskfold.functions.arith import safe_name
    return ", ".join(f"{prefix}{safe_name(c)}_{s.upper()} {types.get((c, s), 'double')}"
                     for c, stats in spec.items() for s in stats)


def bureau_active_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each applicant's active external loans."""
    from riskfold.operators.aggregate import Segment
    from riskfold.plans import bureau as bu
    from riskfold.plans.specs import BUREAU_ACTIVE_AGG
    df = bu.segment_block(*_bureau(spark, data_dir),
                          [Segment("BUREAU_ACTIVE_", BUREAU_ACTIVE_AGG, bu.active())])
    types = {("DAYS_CREDIT", "max"): "int", ("DAYS_CREDIT_UPDATE", "min"): "int"}
    return conform(df, "SK_ID_CURR bigint, " + _spec_ddl("BUREAU_ACTIVE_", BUREAU_ACTIVE_AGG, types))


def bureau_recent_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of external loans opened in the last 6 and 12 months."""
    from riskfold.operators.aggregate import recent_segments
    from riskfold.plans import bureau as bu
    from riskfold.plans.specs import BUREAU_TIME_AGG
    segs = recent_segments("DAYS_CREDIT", [6, 12], BUREAU_TIME_AGG, "BUREAU_LAST{}M_", scale=30)
    df = bu.segment_block(*_bureau(spark, data_dir), segs)
    ddl = ", ".join(_spec_ddl(f"BUREAU_LAST{h}M_", BUREAU_TIME_AGG, {}) for h in (6, 12))
    return conform(df, "SK_ID_CURR bigint, " + ddl)


def bureau_latest_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max overdue amount of the most recently opened external loan reporting one."""
    from riskfold.plans import bureau as bu
    df = load(spark, data_dir, "bureau").groupBy("SK_ID_CURR").agg(bu.latest_overdue_column())
    return conform(df, "SK_ID_CURR bigint, BUREAU_LAST_LOAN_MAX_OVERDUE double")


def bureau_debt_over_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total external debt over total external credit, overall and for active loans."""
    from riskfold.plans import bureau as bu
    df = load(spark, data_dir, "bureau").groupBy("SK_ID_CURR").agg(*bu.debt_over_credit_columns())
    return conform(df, "SK_ID_CURR bigint, BUREAU_DEBT_OVER_CREDIT double, "
                       "BUREAU_ACTIVE_DEBT_OVER_CREDIT double")


def bureau_duration_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means over all loans with the same monthly-history length, on every loan."""
    from riskfold.plans import bureau as bu
    df = bu.loans(*_bureau(spark, data_dir))
    return conform(df, "SK_ID_BUREAU bigint, SK_ID_CURR bigint, MONTHS_BALANCE_SIZE bigint, "
                       "LL_AMT_CREDIT_SUM_OVERDUE double, LL_DEBT_CREDIT_DIFF double, "
                       "LL_STATUS_12345 double")


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's external loans in each status and loan type."""
    from riskfold.operators.aggregate import category_shares_long
    bureau = load(spark, data_dir, "bureau")
    cols = ["CREDIT_ACTIVE", "CREDIT_TYPE"]
    df = category_shares_long(bureau, "SK_ID_CURR", cols)
    return conform(df, "SK_ID_CURR bigint, column_name string, value string, share double")


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, statistics of its external loans' monthly-history summaries."""
    from riskfold.plans import bureau as bu
    df = bu.balance_rollup(*_bureau(spark, data_dir))
    return conform(df, "SK_ID_CURR bigint, BUREAU_MONTHS_BALANCE_MEAN_MEAN double, "
                       "BUREAU_MONTHS_BALANCE_MEAN_VAR double, BUREAU_MONTHS_BALANCE_SIZE_MEAN double, "
                       "BUREAU_MONTHS_BALANCE_SIZE_SUM double, BUREAU_STATUS_12345_MEAN double")


def bureau_date_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """External-loan day offsets beyond fifty years blanked, every row kept."""
    from riskfold.plans import bureau as bu
    df = bu.null_far_days(load(spark, data_dir, "bureau"))
    return conform(df, "SK_ID_BUREAU bigint, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, "
                       "DAYS_CREDIT_UPDATE int")


def largest_overdue_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten external loans with the largest amount currently overdue."""
    from riskfold.plans import bureau as bu
    df = bu.largest_overdue(load(spark, data_dir, "bureau"))
    return conform(df, "rank int, SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_TYPE string, "
                       "CREDIT_ACTIVE string, AMT_CREDIT_SUM_OVERDUE double")


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 170 features per applicant from external loans and their monthly statuses."""
    from riskfold.plans import bureau as bu
    return bu.bureau_features(*_bureau(spark, data_dir))


# --------------------------------------------------------------------------- earlier applications

def _prev(spark, data_dir):
    return load(spark, data_dir, "previous_application"), load(spark, data_dir, "installments_payments")


def previous_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount gaps and ratios, return day, interest measures and due-date gaps per application."""
    from riskfold.plans import previous as pv
    df = pv.with_row_features(load(spark, data_dir, "previous_application"))
    return conform(df, "SK_ID_PREV bigint, SK_ID_CURR bigint, APPLICATION_CREDIT_DIFF double, "
                       "APPLICATION_CREDIT_RATIO double, NEW_CREDIT_GOODS_RATE double, NEW_RETURN_DAY double, "
                       "CREDIT_TO_ANNUITY_RATIO double, DOWN_PAYMENT_TO_CREDIT double, "
                       "SIMPLE_INTERESTS double, AMT_INTEREST double, INTEREST_SHARE double, "
                       "INTEREST_RATE double, NEW_DAYS_DUE_DIFF double, NEW_END_DIFF double, "
                       "DAYS_LAST_DUE_DIFF double")


def active_loan_repayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due, paid, remaining debt and repayment ratio of every approved loan still open."""
    from riskfold.plans import previous as pv
    df = pv.active_repayment(*_prev(spark, data_dir))
    return conform(df, "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_INSTALMENT double, AMT_PAYMENT double, "
                       "INSTALMENT_PAYMENT_DIFF double, REMAINING_DEBT double, REPAYMENT_RATIO double")


def active_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: statistics of approved, still-open earlier loans and their repayment."""
    from riskfold.plans import previous as pv
    return pv.active_loan_features(*_prev(spark, data_dir))


def late_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: statistics of earlier loans with at least one late payment."""
    from riskfold.plans import previous as pv
    from riskfold.plans.specs import PREVIOUS_LATE_PAYMENTS_AGG
    df = pv.late_loan_features(*_prev(spark, data_dir))
    types = {("DAYS_DECISION", "min"): "int", ("DAYS_DECISION", "max"): "int"}
    return conform(df, "SK_ID_CURR bigint, " + _spec_ddl("PREV_LATE_", PREVIOUS_LATE_PAYMENTS_AGG, types))


def approved_refused_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: statistics of approved and of refused earlier applications."""
    from riskfold.operators.aggregate import Segment
    from riskfold.plans import previous as pv
    from riskfold.plans.specs import PREVIOUS_REFUSED_AGG
    approved_spec = {"SK_ID_PREV": ["nunique"], "AMT_ANNUITY": ["min", "max", "mean"],
                     "AMT_CREDIT": ["min", "max", "mean"], "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
                     "DAYS_DECISION": ["min", "mean"]}
    df = pv.segment_block(pv.prepared(load(spark, data_dir, "previous_application")), [
        Segment("APPROVED_", approved_spec, pv.approved()),
        Segment("REFUSED_", PREVIOUS_REFUSED_AGG, pv.refused())])
    types = {("SK_ID_PREV", "nunique"): "bigint", ("DAYS_DECISION", "min"): "int",
             ("DAYS_DECISION", "max"): "int"}
    return conform(df, "SK_ID_CURR bigint, " + _spec_ddl("APPROVED_", approved_spec, types) + ", "
                   + _spec_ddl("REFUSED_", PREVIOUS_REFUSED_AGG, types))


def previous_recent_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: statistics of earlier applications decided in the last 12 and 24 months."""
    from riskfold.operators.aggregate import recent_segments
    from riskfold.plans import previous as pv
    from riskfold.plans.specs import PREVIOUS_TIME_AGG
    segs = recent_segments("DAYS_DECISION", [12, 24], PREVIOUS_TIME_AGG, "PREV_LAST{}M_", scale=30)
    df = pv.segment_block(pv.prepared(load(spark, data_dir, "previous_application")), segs)
    types = {("DAYS_DECISION", "min"): "int"}
    ddl = ", ".join(_spec_ddl(f"PREV_LAST{h}M_", PREVIOUS_TIME_AGG, types) for h in (12, 24))
    return conform(df, "SK_ID_CURR bigint, " + ddl)


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's earlier applications in each value of eight categorical columns."""
    from riskfold.operators.aggregate import category_shares_long
    from riskfold.plans.specs import PREVIOUS_SHARE_COLUMNS
    prev = load(spark, data_dir, "previous_application")
    df = category_shares_long(prev, "SK_ID_CURR", PREVIOUS_SHARE_COLUMNS)
    return conform(df, "SK_ID_CURR bigint, column_name string, value string, share double")


def previous_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing granted amounts set to 0 and missing product combinations to the most frequent."""
    from riskfold.plans import previous as pv
    df = pv.fill_gaps(load(spark, data_dir, "previous_application"))
    return conform(df, "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_CREDIT double, PRODUCT_COMBINATION string")


def previous_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same gap filling, keyed by earlier application only."""
    from riskfold.plans import previous as pv
    df = pv.fill_gaps(load(spark, data_dir, "previous_application"))
    return conform(df, "SK_ID_PREV bigint, AMT_CREDIT double, PRODUCT_COMBINATION string")


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 190 features and category shares per applicant from earlier applications."""
    from riskfold.plans import previous as pv
    return pv.previous_application_features(*_prev(spark, data_dir))


# --------------------------------------------------------------------------- instalments

INSTALLMENT_ROW_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, "
    "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double, AMT_PAYMENT_GROUPED double, "
    "PAYMENT_DIFFERENCE double, PAYMENT_RATIO double, PAID_OVER_AMOUNT double, PAID_OVER int, "
    "DPD double, DBD double, LATE_PAYMENT int, LATE_PAYMENT_RATIO double, SIGNIFICANT_LATE_PAYMENT int, "
    "DPD_7 int, DPD_15 int, INS_IS_DPD_UNDER_120 int, INS_IS_DPD_OVER_120 int")


def installment_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortfall, delay and lateness columns of every instalment payment."""
    from riskfold.plans import installments as ins
    return conform(ins.row_features(load(spark, data_dir, "installments_payments")), INSTALLMENT_ROW_DDL)


def _ins_types(spec):
    types = {}
    for c, stats in spec.items():
        for s in stats:
            if s in ("size", "nunique"):
                types[(c, s)] = "bigint"
            elif s == "sum" and c in ("LATE_PAYMENT", "SIGNIFICANT_LATE_PAYMENT", "INS_IS_DPD_UNDER_120",
                                      "INS_IS_DPD_OVER_120"):
                types[(c, s)] = "bigint"
    return types


def installment_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: statistics of instalment payments and their derived columns."""
    from riskfold.operators.aggregate import Segment
    from riskfold.plans import installments as ins
    from riskfold.plans.specs import INSTALLMENTS_AGG
    df = ins.aggregates(ins.row_features(load(spark, data_dir, "installments_payments")),
                        [Segment("INS_", INSTALLMENTS_AGG)])
    return conform(df, "SK_ID_CURR bigint, " + _spec_ddl("INS_", INSTALLMENTS_AGG, _ins_types(INSTALLMENTS_AGG)))


def installment_horizon_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: instalment statistics of loans still scheduled in the last 36 and 60 months."""
    from riskfold.plans import installments as ins
    from riskfold.plans.specs import INSTALLMENTS_TIME_AGG
    df = ins.aggregates(ins.prepared(load(spark, data_dir, "installments_payments")), ins.horizon_segments())
    types = _ins_types(INSTALLMENTS_TIME_AGG)
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(
        _spec_ddl(f"INS_{h}M_", INSTALLMENTS_TIME_AGG, types) for h in ins.HORIZONS))


def last_loan_installment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: delay and overpayment statistics of the loan with the newest instalment."""
    from riskfold.plans import installments as ins
    df = ins.last_loan(ins.row_features(ins.by_loan(load(spark, data_dir, "installments_payments"))))
    return conform(df, "SK_ID_CURR bigint, LAST_LOAN_SK_ID_PREV bigint, LAST_LOAN_DPD_sum double, "
                       "LAST_LOAN_DPD_mean double, LAST_LOAN_DPD_max double, LAST_LOAN_DPD_std double, "
                       "LAST_LOAN_LATE_PAYMENT_count bigint, LAST_LOAN_LATE_PAYMENT_mean double, "
                       "LAST_LOAN_PAID_OVER_AMOUNT_sum double, LAST_LOAN_PAID_OVER_AMOUNT_mean double, "
                       "LAST_LOAN_PAID_OVER_AMOUNT_max double, LAST_LOAN_PAID_OVER_AMOUNT_min double, "
                       "LAST_LOAN_PAID_OVER_AMOUNT_std double, LAST_LOAN_PAID_OVER_count bigint, "
                       "LAST_LOAN_PAID_OVER_mean double")


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 96 features per applicant from instalment payments."""
    from riskfold.plans import installments as ins
    return ins.installment_features(load(spark, data_dir, "installments_payments"))


# --------------------------------------------------------------------------- point-of-sale loans

def pos_ewm_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted running mean of each loan's term and remaining instalments."""
    from riskfold.plans import pos_cash as pc
    df = pc.with_smoothed(load(spark, data_dir, "pos_cash_balance"))
    return conform(df, "SK_ID_PREV bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
                       "CNT_INSTALMENT_FUTURE double, EXP_CNT_INSTALMENT double, EXP_CNT_INSTALMENT_FUTURE double")


def pos_ewm_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: latest smoothed term and remaining instalments across its loans."""
    from riskfold.plans import pos_cash as pc
    pos = load(spark, data_dir, "pos_cash_balance")
    df = pc.with_smoothed(pos)
    df = spread(df, ["SK_ID_CURR"], pos.count()).groupBy("SK_ID_CURR").agg(*pc.smoothed_last(df))
    return conform(df, "SK_ID_CURR bigint, POS_EXP_CNT_INSTALMENT_LAST double, "
                       "POS_EXP_CNT_INSTALMENT_FUTURE_LAST double")


def pos_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: arrears, term and month statistics of loan snapshots."""
    from riskfold.operators.aggregate import agg_columns
    from riskfold.functions.arith import flag
    from riskfold.plans.specs import POS_CASH_AGG
    pos = load(spark, data_dir, "pos_cash_balance").withColumn("LATE_PAYMENT", flag(F.col("SK_DPD") > 0))
    spec = {k: v for k, v in POS_CASH_AGG.items() if not k.startswith("EXP_")}
    df = pos.groupBy("SK_ID_CURR").agg(*agg_columns(pos.columns, spec, "POS_"))
    types = {("SK_ID_PREV", "nunique"): "bigint", ("MONTHS_BALANCE", "min"): "int",
             ("MONTHS_BALANCE", "max"): "int", ("MONTHS_BALANCE", "size"): "bigint",
             ("SK_DPD", "max"): "int", ("SK_DPD", "sum"): "bigint", ("SK_DPD_DEF", "max"): "int",
             ("SK_DPD_DEF", "sum"): "bigint"}
    return conform(df, "SK_ID_CURR bigint, " + _spec_ddl("POS_", spec, types))


def pos_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: share of snapshot months in each contract status."""
    from riskfold.operators.aggregate import category_shares_long
    from riskfold.plans import pos_cash as pc
    pos = load(spark, data_dir, "pos_cash_balance")
    df = category_shares_long(pos, "SK_ID_CURR", ["NAME_CONTRACT_STATUS"],
                              {"NAME_CONTRACT_STATUS": pc.status_vocabulary(pos)},
                              names=("_c", "NAME_CONTRACT_STATUS", "share"))
    return conform(df, "SK_ID_CURR bigint, NAME_CONTRACT_STATUS string, share double")


def pos_loan_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: completion, early completion and remaining instalments summed over loans."""
    from riskfold.plans import pos_cash as pc
    df = pc.completion(pc.loan_summary(load(spark, data_dir, "pos_cash_balance")))
    return conform(df, "SK_ID_CURR bigint, POS_LOAN_COMPLETED_MEAN double, POS_COMPLETED_BEFORE_MEAN double, "
                       "POS_REMAINING_INSTALMENTS double, POS_REMAINING_INSTALMENTS_RATIO double")


def pos_recent_loans_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean late-month count over its three most recently active loans."""
    from riskfold.plans import pos_cash as pc
    df = pc.recent_lateness(pc.loan_summary(load(spark, data_dir, "pos_cash_balance")))
    return conform(df, "SK_ID_CURR bigint, LATE_PAYMENT_SUM double")


def contract_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of per-applicant completed and past-due loan counts."""
    from riskfold.plans import pos_cash as pc
    df = pc.status_counts(load(spark, data_dir, "pos_cash_balance"))
    return conform(df, "measure string, n int, applicants bigint, loans bigint")


def top_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent completed-loan counts and nonzero past-due count."""
    from riskfold.plans import pos_cash as pc
    df = pc.top_status_counts(pc.status_counts(load(spark, data_dir, "pos_cash_balance")))
    return conform(df, "measure string, rank int, n int, loans bigint, applicants bigint")


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 23 features plus status shares per applicant from loan snapshots."""
    from riskfold.plans import pos_cash as pc
    return pc.pos_cash_features(load(spark, data_dir, "pos_cash_balance"))


# --------------------------------------------------------------------------- credit cards

def card_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation, drawing, minimum-payment and arrears ratios of every card snapshot."""
    from riskfold.plans import credit_card as cc
    df = cc.with_row_features(load(spark, data_dir, "credit_card_balance"))
    return conform(df, "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, LIMIT_USE double, "
                       "PAYMENT_DIV_MIN double, LATE_PAYMENT int, DRAWING_LIMIT_RATIO double, "
                       "AMT_DRAWING_SUM double, CNT_DRAWING_SUM double, BALANCE_LIMIT_RATIO double, "
                       "MIN_PAYMENT_RATIO double, PAYMENT_MIN_DIFF double, MIN_PAYMENT_TOTAL_RATIO double, "
                       "AMT_INTEREST_RECEIVABLE double, SK_DPD_RATIO double")


def card_ewm_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: latest smoothed value of thirteen card series."""
    from riskfold.plans import credit_card as cc
    from riskfold.plans.specs import CARD_SMOOTHED_SERIES
    df = cc.ewm_last(load(spark, data_dir, "credit_card_balance"))
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(f"CC_EXP_{s}_LAST double" for s in CARD_SMOOTHED_SERIES))


def card_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean and max of each card's balance in its newest month."""
    from riskfold.plans import credit_card as cc
    df = cc.latest_balance(load(spark, data_dir, "credit_card_balance"))
    return conform(df, "SK_ID_CURR bigint, CC_LAST_AMT_BALANCE_MEAN double, CC_LAST_AMT_BALANCE_MAX double")


def card_horizon_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: card statistics over cards with a snapshot in the last 12, 24 and 48 months."""
    from riskfold.functions.arith import safe_name
    from riskfold.plans import credit_card as cc
    from riskfold.plans.specs import CREDIT_CARD_TIME_AGG
    df = cc.horizons(load(spark, data_dir, "credit_card_balance"))
    types = {("SK_DPD", "max"): "int", ("SK_DPD", "sum"): "bigint"}
    ddl = ", ".join(f"INS_{h}M_{safe_name(c)}_{s.upper()} {types.get((c, s), 'double')}"
                    for h in cc.HORIZONS for c, stats in CREDIT_CARD_TIME_AGG.items() for s in stats)
    return conform(df, "SK_ID_CURR bigint, " + ddl)


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 122 features per applicant from card snapshots."""
    from riskfold.plans import credit_card as cc
    return cc.credit_card_features(load(spark, data_dir, "credit_card_balance"))


# --------------------------------------------------------------------------- feature matrix

def _credit_tables(spark, data_dir):
    from riskfold.sources import CREDIT_TABLES
    return {t: load(spark, data_dir, t) for t in CREDIT_TABLES}


def cross_table_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of history aggregates to the applicant's current amounts and day offsets."""
    from riskfold.plans import matrix
    t = _credit_tables(spark, data_dir)
    return matrix.cross_table_ratios(t["application_train"], t["application_test"], t["bureau"],
                                     t["previous_application"], t["installments_payments"])


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide feature matrix as a lazy plan."""
    from riskfold.plans import matrix
    return matrix.feature_matrix(_credit_tables(spark, data_dir))


def write_feature_matrix(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Build the feature matrix and write it to a path that must not exist yet."""
    from riskfold.sources import write_features
    write_features(build_feature_matrix(spark, data_dir), out_path)


def _matrix_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the matrices built from ``data_dir`` are kept in the shared folder."""
    import hashlib
    import os
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "feature_matrix", name)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-applicant feature table, written to the shared folder for modeling.

    Every run writes a new copy, which :func:`stored_features` then reads, in later sessions too.
    """
    import os
    from riskfold.sources import run_folder
    path = os.path.join(run_folder(_matrix_folder(spark, data_dir)), "features")
    write_feature_matrix(spark, data_dir, path)
    return spark.read.parquet(path)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored feature matrix; it is built first if there is none or a table changed since."""
    import os
    from riskfold.sources import CREDIT_TABLES, current_run, table_path
    tables = [table_path(data_dir, t) for t in CREDIT_TABLES]
    run = current_run(spark, _matrix_folder(spark, data_dir), "features", tables)
    return spark.read.parquet(os.path.join(run, "features")) if run else feature_matrix(spark, data_dir)


def feature_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the stored feature matrix with its block and, for a category share, its column and value.

    The matrix is stored and read back; a missing or additional column fails the job.
    """
    from riskfold.operators.encode import fit_vocabulary
    from riskfold.plans.matrix import column_catalogue
    from riskfold.plans.pos_cash import status_vocabulary
    from riskfold.plans.specs import PREVIOUS_SHARE_COLUMNS
    shares = {"previous": fit_vocabulary(load(spark, data_dir, "previous_application"), PREVIOUS_SHARE_COLUMNS),
              "pos": {"NAME_CONTRACT_STATUS": status_vocabulary(load(spark, data_dir, "pos_cash_balance"))}}
    return spark.createDataFrame(column_catalogue(feature_matrix(spark, data_dir).schema, shares),
                                 "column_name string, block string, source_column string, source_value string")


def compact_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the feature matrix with the narrowest types that change no value, and reports them.

    The stored copy is read back; a changed value or row fails the job.
    """
    import os
    from riskfold.operators.clean import column_ranges
    from riskfold.sources import run_folder, write_table
    matrix = stored_features(spark, data_dir)
    ranges = column_ranges(matrix).collect()
    types = {r["column_name"]: r["stored_type"] for r in ranges}
    path = os.path.join(run_folder(os.path.join(shared_folder(spark), "compact_features")), "features")
    # Adding zero turns -0.0 into 0; NaN becomes missing.
    known = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c) + F.lit(0)) for c in matrix.columns}
    write_table(matrix.select(*[known[c].cast(types[c]).alias(c) for c in matrix.columns]), path)

    def content(df: DataFrame, columns: dict) -> tuple:
        row = F.xxhash64(*[F.coalesce(columns[c].cast("double"), F.lit(float("nan"))) for c in matrix.columns])
        return tuple(df.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first())

    stored = spark.read.parquet(path)
    if content(stored, {c: F.col(c) for c in stored.columns}) != content(matrix, known):
        raise ValueError("the compact feature matrix differs from the one it was made of")
    return spark.createDataFrame(ranges, "column_name string, stored_type string, missing bigint, lowest double, highest double")


# --------------------------------------------------------------------------- profiling

def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the eight source tables."""
    from riskfold.operators.profile import profile_schema as schema
    t = _credit_tables(spark, data_dir)
    return conform(_union([schema(df, name) for name, df in t.items()]),
                   "table_name string, column_name string, data_type string, rows bigint, non_null bigint")


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count, percent and rank of every column with missing values."""
    from riskfold.operators.profile import profile_missing as missing
    t = _credit_tables(spark, data_dir)
    return conform(_union([missing(df, name) for name, df in t.items()]),
                   "table_name string, column_name string, missing bigint, percent double, rank int")


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of every column, with and without null as a value."""
    from riskfold.operators.profile import profile_cardinality as card
    t = _credit_tables(spark, data_dir)
    return conform(_union([card(df, name) for name, df in t.items()]),
                   "table_name string, column_name string, distinct bigint, distinct_with_null bigint")


# Key subsets whose repetition the monthly tables are checked for.
MONTHLY_KEYS = {
    "bureau_balance": ["SK_ID_BUREAU", "MONTHS_BALANCE"],
    "pos_cash_balance": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "credit_card_balance": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "installments_payments": ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER"],
}


def monthly_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating a whole row or a monthly key in the monthly history tables."""
    from riskfold.operators.profile import count_duplicates
    parts = []
    for table, keys in MONTHLY_KEYS.items():
        df = load(spark, data_dir, table)
        for name, subset in (("all", None), (",".join(keys), keys)):
            parts.append(count_duplicates(df, subset).select(
                F.lit(table).alias("table_name"), F.lit(name).alias("subset_name"), "*"))
    return conform(_union(parts), "table_name string, subset_name string, rows bigint, duplicates bigint, "
                                  "groups bigint")


def column_type_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and narrowest integer type of every integer column of the source tables."""
    from riskfold.operators.clean import integer_ranges
    rows = []
    for name, df in _credit_tables(spark, data_dir).items():
        rows += [(name, c, lo, hi, t) for c, lo, hi, t in integer_ranges(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, min bigint, max bigint, "
                                       "narrow_type string")


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the eight tables with declared schemas, write typed copies, report what each holds.

    A file lacking a declared column or storing it with another type fails the
    job.  Every run writes a complete set of copies into its own new folder
    under ``out_dir``.  The report, computed from the copies just written, comes
    last and marks the set as complete: ``current_run(spark, out_dir, "report")``
    finds the newest such set, so a rerun replaces what a stopped run left.
    """
    import os
    from riskfold.operators.profile import count_duplicates
    from riskfold.sources import CREDIT_TABLES, read_table, run_folder, table_path, table_schema, write_table
    out_dir = run_folder(out_dir)
    parts = []
    for name in CREDIT_TABLES:
        schema = table_schema(name)
        df = read_table(spark, table_path(data_dir, name), schema=schema, nan_as_null=False)
        target = os.path.join(out_dir, f"{name}.parquet")
        write_table(df, target)
        copy = spark.read.schema(schema).parquet(target)
        keys = [c for c in copy.columns if c.startswith("SK_ID_")]
        null_keys = F.count_if(F.greatest(*[F.col(k).isNull() for k in keys])) if len(keys) > 1 else \
            F.count_if(F.col(keys[0]).isNull())
        stats = copy.agg(F.count(F.lit(1)).alias("rows"), null_keys.alias("null_keys"))
        dups = count_duplicates(copy).select(F.col("duplicates").alias("repeated_rows"))
        r, d = stats.first(), dups.first()
        parts.append((name, r["rows"], len(schema.fields), r["null_keys"], d["repeated_rows"]))
    report = spark.createDataFrame(parts, "table string, rows bigint, columns int, null_keys bigint, "
                                          "repeated_rows bigint")
    write_table(report, os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def ingest_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the eight source tables in the shared folder, and their report."""
    import os
    return ingest_tables(spark, data_dir, os.path.join(shared_folder(spark), "typed_sources"))


def _train(spark, data_dir):
    return load(spark, data_dir, "application_train")


def category_counts_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of every text value of labelled applicants within each default class."""
    from riskfold.operators.profile import text_columns, value_counts
    train = _train(spark, data_dir)
    df = value_counts(train, text_columns(train), by="TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"),
                   "column_name string, value string, target int, count bigint, percent double")


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and default rate of every text value of labelled applicants."""
    from riskfold.operators.profile import target_rate, text_columns
    train = _train(spark, data_dir)
    return conform(target_rate(train, text_columns(train), "TARGET"),
                   "column_name string, value string, count bigint, share double, rate double, rank int")


def organization_rare_lumped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation type frequencies with types under 2% pooled as other."""
    from riskfold.operators.profile import lump_rare
    return conform(lump_rare(_train(spark, data_dir), "ORGANIZATION_TYPE"),
                   "value string, count bigint, percent double")


def numeric_summary_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column per default class."""
    from riskfold.operators.profile import describe_numeric, numeric_columns
    train = _train(spark, data_dir)
    df = describe_numeric(train, numeric_columns(train, ["SK_ID_CURR", "TARGET"]), by="TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"),
                   "column_name string, target int, count bigint, mean double, std double, min double, "
                   "q25 double, median double, q75 double, max double")


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histograms of income, credit, annuity and age per default class."""
    from riskfold.operators.profile import histogram
    cols = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH"]
    df = histogram(_train(spark, data_dir), cols, 50, by="TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"),
                   "column_name string, target int, bin int, lower double, upper double, count bigint")


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of applicant amounts per default class."""
    from riskfold.operators.profile import box_stats
    cols = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
    df = box_stats(_train(spark, data_dir), cols, by="TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"),
                   "column_name string, target int, n bigint, q1 double, median double, q3 double, "
                   "lower_whisker double, upper_whisker double, outliers bigint")


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each external score per default class."""
    from riskfold.operators.profile import density
    df = density(_train(spark, data_dir), ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"], by="TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"),
                   "column_name string, target int, point int, x double, density double")


def age_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of applicant age in days, one row per distinct value."""
    from riskfold.operators.profile import ecdf
    return conform(ecdf(_train(spark, data_dir), "DAYS_BIRTH"),
                   "value bigint, count bigint, first_position double, last_position double")


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric applicant columns, label included."""
    from riskfold.operators.profile import correlation_matrix, numeric_columns
    train = _train(spark, data_dir)
    return conform(correlation_matrix(train, numeric_columns(train, ["SK_ID_CURR"])),
                   "column_a string, column_b string, n bigint, r double")


def previous_status_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of earlier applications by contract type and status, with row percents."""
    from riskfold.operators.profile import crosstab_percent
    df = crosstab_percent(load(spark, data_dir, "previous_application"), "NAME_CONTRACT_TYPE",
                          "NAME_CONTRACT_STATUS")
    return conform(df.select(F.col("_r").alias("contract_type"), F.col("_c").alias("contract_status"),
                             "count", "percent"),
                   "contract_type string, contract_status string, count bigint, percent double")


def age_band_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean age in ten five-year age bands of labelled applicants."""
    from riskfold.operators.profile import binned_means
    train = _train(spark, data_dir)
    age = -F.col("DAYS_BIRTH").cast("double") / 365
    lower = F.when((age > 20) & (age <= 70), (F.ceil(age / 5) - 1) * 5)
    df = binned_means(train, lower, list(range(20, 70, 5)),
                      [("target_rate", F.col("TARGET").cast("double")), ("mean_age", age)])
    return conform(df.select(F.col("bin").cast("double").alias("lower"), (F.col("bin") + 5).alias("upper"),
                             "rows", "target_rate", "mean_age"),
                   "lower double, upper double, rows bigint, target_rate double, mean_age double")


def income_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income, children and default rate in ten fixed income bands."""
    from riskfold.operators.profile import binned_means
    train = _train(spark, data_dir)
    df = binned_means(train, app.income_band(), list(range(1, 11)), [
        ("mean_income", F.col("AMT_INCOME_TOTAL")), ("mean_children", F.col("CNT_CHILDREN").cast("double")),
        ("target_rate", F.col("TARGET").cast("double"))])
    return conform(df.withColumnRenamed("bin", "band"),
                   "band int, rows bigint, mean_income double, mean_children double, target_rate double")


# Region and city mismatch flags profiled with the FLAG_ columns.
REGION_FLAGS = ["REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION", "LIVE_REGION_NOT_WORK_REGION",
                "REG_CITY_NOT_LIVE_CITY", "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY"]


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of ones and zeros in every 0/1 flag column of labelled applicants."""
    from riskfold.operators.profile import flag_prevalence as prevalence
    train = _train(spark, data_dir)
    cols = [f.name for f in train.schema.fields
            if f.name.startswith("FLAG_") and f.dataType.simpleString() == "int"] + REGION_FLAGS
    return conform(prevalence(train, cols), "column_name string, n bigint, percent_one double, "
                                            "percent_zero double")


def employment_sentinel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per default class: applicants carrying the not-employed sentinel, and default rates."""
    train = _train(spark, data_dir)
    sentinel = F.col("DAYS_EMPLOYED") == 365243
    y = F.col("TARGET").cast("double")
    rates = train.agg(F.avg(F.when(sentinel, y)).alias("w"), F.avg(F.when(~sentinel, y)).alias("wo")).first()
    df = train.groupBy(F.col("TARGET").alias("target")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sentinel).alias("sentinel_rows"))
    df = df.withColumns({"share": F.col("sentinel_rows") / F.col("rows"),
                         "target_rate_with": F.lit(rates["w"]).cast("double"),
                         "target_rate_without": F.lit(rates["wo"]).cast("double")})
    return conform(df, "target int, rows bigint, sentinel_rows bigint, share double, "
                       "target_rate_with double, target_rate_without double")


def credit_goods_joint_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint distribution of credit amount and goods price on a 30 x 30 grid per default class."""
    from riskfold.operators.profile import joint_histogram
    df = joint_histogram(_train(spark, data_dir), "AMT_CREDIT", "AMT_GOODS_PRICE", 30, by="TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"), "target int, x_bin int, y_bin int, count bigint")


def previous_status_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by earlier-application status, weighted by application rows."""
    from riskfold.operators.relate import attach_label
    prev = load(spark, data_dir, "previous_application").select("SK_ID_CURR", "NAME_CONTRACT_STATUS")
    rows = attach_label(prev, _train(spark, data_dir), "SK_ID_CURR").where(
        F.col("NAME_CONTRACT_STATUS").isNotNull())
    g = rows.groupBy("NAME_CONTRACT_STATUS").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.avg(F.col("TARGET").cast("double")).alias("positive_rate"))
    from pyspark.sql import Window
    df = g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
    return conform(df, "NAME_CONTRACT_STATUS string, rows bigint, share double, positive_rate double")


def payment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of paid instalment amounts (rank error well under 0.1%)."""
    probs = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    pays = load(spark, data_dir, "installments_payments").select("AMT_PAYMENT")
    r = pays.agg(F.count("AMT_PAYMENT").alias("n"),
                 F.percentile_approx("AMT_PAYMENT", probs, 10000).alias("q"))
    df = r.select("n", F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "n", "value")
    return conform(df, "p double, n bigint, value double")


def label_profile_report(spark: SparkSession, data_dir: str, table: str = "previous_application") -> DataFrame:
    """The analysts' profile of one source table after attaching the default label.

    Long form (section, column_name, item, metric, value): column types and
    non-null counts, missing shares, duplicate rows, numeric summaries,
    category frequencies, default rates per category weighted by child rows,
    histograms of numeric columns (``item`` is the lower bound of a bin) and
    correlations of all pairs of numeric columns, the label included.
    """
    from riskfold.operators import profile as P
    from riskfold.operators.relate import attach_label
    df = load(spark, data_dir, table)
    labels = _train(spark, data_dir)
    if "SK_ID_CURR" in df.columns:
        labelled = attach_label(df, labels, "SK_ID_CURR")
    else:
        bridge = load(spark, data_dir, "bureau").select("SK_ID_BUREAU", "SK_ID_CURR")
        labelled = attach_label(df, labels, "SK_ID_CURR", bridge=bridge, bridge_key="SK_ID_BUREAU")
    texts = P.text_columns(df)
    nums = P.numeric_columns(df, [c for c in df.columns if c.startswith("SK_ID_")])
    parts = [
        P.profile_schema(df, table).select(F.lit("schema").alias("section"), "column_name",
                                           F.col("data_type").alias("item"), F.lit("non_null").alias("metric"),
                                           F.col("non_null").cast("double").alias("value")),
        P.profile_missing(df, table).select(F.lit("missing").alias("section"), "column_name",
                                            F.lit("").alias("item"), F.lit("percent").alias("metric"),
                                            F.col("percent").alias("value")),
        P.count_duplicates(df).select(F.lit("duplicates").alias("section"), F.lit("*").alias("column_name"),
                                      F.lit("").alias("item"), F.lit("duplicates").alias("metric"),
                                      F.col("duplicates").cast("double").alias("value")),
    ]
    if nums:
        summary = P.describe_numeric(df, nums)
        stats = ["count", "mean", "std", "min", "q25", "median", "q75", "max"]
        parts.append(summary.select(F.lit("numeric").alias("section"), "column_name", F.lit("").alias("item"),
                                    F.explode(F.array(*[F.struct(F.lit(s).alias("metric"),
                                                                 F.col(s).cast("double").alias("value"))
                                                        for s in stats])).alias("e"))
                     .select("section", "column_name", "item", "e.metric", "e.value"))
        parts.append(P.histogram(df, nums, 20).select(
            F.lit("distribution").alias("section"), "column_name", F.col("lower").cast("string").alias("item"),
            F.lit("count").alias("metric"), F.col("count").cast("double").alias("value")))
        parts.append(P.correlation_matrix(labelled, [*nums, "TARGET"]).select(
            F.lit("correlation").alias("section"), F.col("column_a").alias("column_name"),
            F.col("column_b").alias("item"), F.lit("r").alias("metric"), F.col("r").alias("value")))
    if texts:
        vc = P.value_counts(df, texts)
        parts.append(vc.select(F.lit("frequency").alias("section"), "column_name", F.col("value").alias("item"),
                               F.lit("percent").alias("metric"), F.col("percent").alias("value")))
        tr = P.target_rate(labelled, texts, "TARGET")
        parts.append(tr.select(F.lit("default_rate").alias("section"), "column_name",
                               F.col("value").alias("item"), F.lit("rate").alias("metric"),
                               F.col("rate").alias("value")))
    return _union(parts)


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of every text column of earlier applications, as the numbers of those that are 1.

    The list of indicators (number, column, value) is written to the shared folder.
    """
    import os
    from riskfold.operators.encode import indicator_numbers, sparse_indicators
    from riskfold.operators.profile import text_columns
    from riskfold.sources import run_folder, write_table
    prev = load(spark, data_dir, "previous_application")
    path = os.path.join(run_folder(os.path.join(shared_folder(spark), "category_indicators")), "numbers")
    write_table(indicator_numbers(prev, text_columns(prev)), path)
    return sparse_indicators(prev, "SK_ID_PREV", text_columns(prev), spark.read.parquet(path))


# --------------------------------------------------------------------------- modeling

def _clip_frame(spark, data_dir):
    from riskfold.operators import model as M
    from riskfold.plans.modeling import AMOUNT_COLUMNS
    train = _train(spark, data_dir)
    both = _applicants(spark, data_dir)
    return M, AMOUNT_COLUMNS, train, both


def continuous_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant columns with more than 500 distinct values."""
    from riskfold.operators.profile import profile_cardinality as card
    both = _applicants(spark, data_dir)
    df = card(both, "application", [c for c in both.columns if c != "SK_ID_CURR"])
    return conform(df.where(F.col("distinct") > 500), "column_name string, distinct bigint")


def clip_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight applicant columns clipped to 3 deviations around the labelled mean."""
    M, cols, train, both = _clip_frame(spark, data_dir)
    df = M.clip_sigma(both, M.clip_bounds(train, cols))
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(f"{c} double" for c in cols))


def clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip bounds and the percent of applicants at or past each bound."""
    M, cols, train, both = _clip_frame(spark, data_dir)
    return conform(M.clip_report(both, M.clip_bounds(train, cols)),
                   "column_name string, lower double, upper double, pct_low double, pct_high double")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible validation flag for about a quarter of labelled applicants."""
    from riskfold.operators.model import holdout_flag
    df = _train(spark, data_dir).select("SK_ID_CURR", holdout_flag("SK_ID_CURR", seed).alias("is_validation"))
    return conform(df, "SK_ID_CURR bigint, is_validation boolean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing scores and amounts filled with the labelled applicants' medians."""
    from riskfold.operators import model as M
    from riskfold.plans.modeling import IMPUTED_COLUMNS
    df = M.impute_median(_applicants(spark, data_dir), M.fit_medians(_train(spark, data_dir), IMPUTED_COLUMNS))
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(f"{c} double" for c in IMPUTED_COLUMNS))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight applicant columns standardised by the labelled mean and population deviation."""
    M, cols, train, both = _clip_frame(spark, data_dir)
    df = M.standardize(both, M.fit_moments(train, cols))
    return conform(df, "SK_ID_CURR bigint, " + ", ".join(f"{c} double" for c in cols))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of an L2 logistic regression of default on standardised applicant columns."""
    M, cols, train, _ = _clip_frame(spark, data_dir)
    df = M.impute_median(train, M.fit_medians(train, cols))
    df = M.standardize(df, M.fit_moments(df, cols)).withColumn("intercept", F.lit(1.0))
    features = [*cols, "intercept"]
    coef = M.fit_logistic_newton(df, features, "TARGET", C=0.01)
    return spark.createDataFrame(list(zip(features, [float(c) for c in coef])),
                                 "feature string, coefficient double")


def ext_source_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each negated external score and of their row mean."""
    from riskfold.operators.profile import roc_auc
    train = _train(spark, data_dir).withColumn("EXT_MEAN", app.ext_source_columns()["EXT_SOURCES_MEAN"])
    rows = []
    for s in ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "EXT_MEAN"]:
        n, pos, auc = roc_auc(train.withColumn("_s", -F.col(s)), "TARGET", "_s")
        rows.append((s, n, pos, auc))
    return spark.createDataFrame(rows, "score_name string, n bigint, positives bigint, auc double")


def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the matrix with their averaged boosted-tree importance and keep flag."""
    from riskfold.operators import model as M
    from riskfold.operators.wide import vectors
    from riskfold.plans.modeling import training_rows
    train, features = training_rows(stored_features(spark, data_dir))
    train = vectors(train, lambda x: x)
    return M.select_by_importance(train, features, "TARGET")


def grid_search_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated ROC AUC per regularisation strength; the best one is refitted."""
    from riskfold.operators import model as M
    from riskfold.plans.modeling import training_rows
    train, features = training_rows(stored_features(spark, data_dir), scaled=True)
    grid = [0.003, 0.01, 0.03]
    _, metrics = M.cross_validate(train, features, "TARGET", grid)
    best = max(metrics, key=lambda m: m[1])[0]
    return spark.createDataFrame([(c, float(a), c == best) for c, a in metrics],
                                 "C double, mean_auc double, chosen boolean")


def _run_folder_of(spark: SparkSession, data_dir: str) -> str:
    """Where training runs on ``data_dir`` are kept in the shared folder."""
    import os
    return os.path.join(shared_folder(spark), "risk_models", os.path.basename(_matrix_folder(spark, data_dir)))


def _training_run(spark: SparkSession, data_dir: str) -> str:
    """Fits the model once and writes what came of it into a new folder, which it returns.

    ``model`` holds all fitted steps, ``scores`` the unlabelled applicants, ``out_of_fold`` the labelled
    ones, each scored by a model that never saw it, and ``report`` what was clipped and dropped.
    """
    import os
    from riskfold.plans.modeling import train_and_score as fit_and_score
    from riskfold.sources import run_folder, write_scores, write_table
    scores, report, model = fit_and_score(stored_features(spark, data_dir))
    run = run_folder(_run_folder_of(spark, data_dir))
    model.save(spark, os.path.join(run, "model"))
    write_scores(conform(scores, "SK_ID_CURR bigint, TARGET double"), "SK_ID_CURR", "TARGET", os.path.join(run, "scores"))
    write_table(report.out_of_fold, os.path.join(run, "out_of_fold"))
    write_table(report.table(spark), os.path.join(run, "report"))
    return run


def stored_training_run(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest complete training run; one is made first if there is none or a table changed since."""
    from riskfold.sources import CREDIT_TABLES, current_run, table_path
    tables = [table_path(data_dir, t) for t in CREDIT_TABLES]
    return (current_run(spark, _run_folder_of(spark, data_dir), "report", tables)
            or _training_run(spark, data_dir))


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability for every unlabelled applicant from the full feature matrix.

    Scores and the report of the run are written to the shared folder.
    """
    return spark.read.parquet(f"{_training_run(spark, data_dir)}/scores")


def train_and_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one training run did: clip bounds and shares, dropped features, cross-validated AUC.

    It reports the newest run on these tables, whose model and scores are written beside it.
    """
    return spark.read.parquet(f"{stored_training_run(spark, data_dir)}/report")


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every unlabelled applicant by the stored model, and what speaks most against each.

    Nothing is fitted, and no labelled applicant is read; a feature that the model needs must be there.
    """
    from riskfold.plans.modeling import RiskModel, prepare_matrix
    model = RiskModel.load(spark, f"{stored_training_run(spark, data_dir)}/model")
    applicants = stored_features(spark, data_dir).where(F.col("TARGET").isNull())
    return model.explain(prepare_matrix(applicants))


def score_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of defaulters that each tenth of labelled applicants catches, scored by models that never saw them."""
    from riskfold.plans.modeling import score_bands
    scores = spark.read.parquet(f"{stored_training_run(spark, data_dir)}/out_of_fold")
    return conform(score_bands(scores), "band int, applicants bigint, defaulters bigint, lowest_score double, "
                                        "mean_score double, highest_score double, captured double")


def score_applicants(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Fit, score and write the two-column score table."""
    from riskfold.sources import write_scores
    write_scores(train_and_score(spark, data_dir), "SK_ID_CURR", "TARGET", out_path)


# --------------------------------------------------------------------------- user functions per group

def apply_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over each applicant's whole history in time order, one row per applicant.

    The function of :mod:`riskfold.plans.timeline` measures runs of refusals and of overdue days,
    refusals while something was overdue, and outside loans taken after a refusal.
    An applicant without applications has no approval share.
    """
    from riskfold.operators.grouped import apply_per_group as per_group
    from riskfold.plans import timeline as tl
    applicants = load(spark, data_dir, "application_train", ["SK_ID_CURR"]).unionByName(
        load(spark, data_dir, "application_test", ["SK_ID_CURR"]))
    history = [load(spark, data_dir, t) for t in (
        "bureau", "bureau_balance", "previous_application", "installments_payments", "pos_cash_balance",
        "credit_card_balance")]
    return per_group(tl.timeline(applicants, *history), ["SK_ID_CURR"], tl.sequence_features, tl.SEQUENCE_SCHEMA, tl.ORDER,
                     arrays=True)


# --------------------------------------------------------------------------- label comparisons of history rows

def card_low_utilisation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per default class: card snapshots of labelled applicants and the share using at most 20% of the limit.

    Snapshots are attached to the label by applicant (inner join) and weighted
    by row, the way the card analysis compares the two classes.
    """
    from riskfold.operators.profile import condition_rate
    from riskfold.operators.relate import attach_label
    from riskfold.plans import credit_card as cc
    cards = cc.with_row_features(load(spark, data_dir, "credit_card_balance")).select(
        "SK_ID_CURR", "BALANCE_LIMIT_RATIO")
    rows = attach_label(cards, _train(spark, data_dir), "SK_ID_CURR")
    df = condition_rate(rows, F.col("BALANCE_LIMIT_RATIO") <= 0.2, "TARGET")
    return conform(df.withColumnRenamed("TARGET", "target"),
                   "target int, rows bigint, condition_rows bigint, share double")


def installment_delay_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per default class: payment rows, mean days past due and shares 7+, 15+ and 120+ days late.

    Payments reach the label through their earlier application (payment ->
    SK_ID_PREV -> SK_ID_CURR -> TARGET), inner joins, weighted by payment row.
    """
    from riskfold.operators.relate import attach_label
    from riskfold.plans import installments as ins
    pays = ins.row_features(load(spark, data_dir, "installments_payments")).select(
        "SK_ID_PREV", "DPD", "DPD_7", "DPD_15", "INS_IS_DPD_OVER_120")
    bridge = load(spark, data_dir, "previous_application").select("SK_ID_PREV", "SK_ID_CURR")
    rows = attach_label(pays, _train(spark, data_dir), "SK_ID_CURR", bridge=bridge, bridge_key="SK_ID_PREV")
    df = rows.groupBy(F.col("TARGET").alias("target")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("DPD").alias("dpd_mean"),
        F.avg(F.col("DPD_7").cast("double")).alias("share_dpd_7"),
        F.avg(F.col("DPD_15").cast("double")).alias("share_dpd_15"),
        F.avg(F.col("INS_IS_DPD_OVER_120").cast("double")).alias("share_dpd_120"))
    return conform(df, "target int, rows bigint, dpd_mean double, share_dpd_7 double, share_dpd_15 double, "
                       "share_dpd_120 double")
