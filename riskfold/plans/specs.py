"""Aggregation lists of the credit feature pipelines.

Each maps a column to the statistics kept for it; the output name is
``<prefix><column>_<STAT>``.  One-hot entries name a column and a category
(``"CREDIT_TYPE_Car loan"``); they resolve to the share-of-rows flag of that
category.  These lists define the feature set, so they are stated as data.
"""

from __future__ import annotations

# Statistics over all external loans of an applicant.
BUREAU_AGG = {
    "SK_ID_BUREAU": ["nunique"],
    "DAYS_CREDIT": ["min", "max", "mean"],
    "DAYS_CREDIT_ENDDATE": ["min", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean", "sum"],
    "AMT_ANNUITY": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean", "sum"],
    "MONTHS_BALANCE_MEAN": ["mean", "var"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
    "STATUS_0": ["mean"],
    "STATUS_1": ["mean"],
    "STATUS_12345": ["mean"],
    "STATUS_C": ["mean"],
    "STATUS_X": ["mean"],
    "CREDIT_ACTIVE_Active": ["mean"],
    "CREDIT_ACTIVE_Closed": ["mean"],
    "CREDIT_ACTIVE_Sold": ["mean"],
    "CREDIT_TYPE_Consumer credit": ["mean"],
    "CREDIT_TYPE_Credit card": ["mean"],
    "CREDIT_TYPE_Car loan": ["mean"],
    "CREDIT_TYPE_Mortgage": ["mean"],
    "CREDIT_TYPE_Microloan": ["mean"],
    "LL_AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "LL_DEBT_CREDIT_DIFF": ["mean"],
    "LL_STATUS_12345": ["mean"],
}

# External loans with CREDIT_ACTIVE = Active.
BUREAU_ACTIVE_AGG = {
    "DAYS_CREDIT": ["max", "mean"],
    "DAYS_CREDIT_ENDDATE": ["min", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM": ["max", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean"],
    "DAYS_CREDIT_UPDATE": ["min", "mean"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean"],
    "MONTHS_BALANCE_MEAN": ["mean", "var"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# External loans with CREDIT_ACTIVE = Closed.
BUREAU_CLOSED_AGG = {
    "DAYS_CREDIT": ["max", "var"],
    "DAYS_CREDIT_ENDDATE": ["max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "sum"],
    "DAYS_CREDIT_UPDATE": ["max"],
    "ENDDATE_DIF": ["mean"],
    "DCREDIT_DOVERDUE_DIFF": ["mean"],
    "DCREDIT_DENDFACT_DIFF": ["mean"],
    "DUPDATE_DENDATE_DIFF": ["mean"],
    "STATUS_12345": ["mean"],
}

# Per main external loan type.
BUREAU_LOAN_TYPE_AGG = {
    "DAYS_CREDIT": ["mean", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean", "max"],
    "AMT_CREDIT_SUM": ["mean", "max"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "max"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "DAYS_CREDIT_ENDDATE": ["max"],
    "DEBT_CREDIT_LIMIT_DIFF": ["mean"],
    "DEBT_CREDIT_OVERDUE_DIFF": ["mean"],
}

# External loans opened within the last 6 / 12 months.
BUREAU_TIME_AGG = {
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "STATUS_0": ["mean"],
    "STATUS_12345": ["mean"],
    "DEBT_CREDIT_LIMIT_DIFF": ["mean"],
    "DEBT_CREDIT_OVERDUE_DIFF": ["mean"],
}

# Main external loan types and their output prefixes.
BUREAU_LOAN_TYPES = {
    "Consumer credit": "BUREAU_CONSUMER_",
    "Credit card": "BUREAU_CREDIT_",
    "Mortgage": "BUREAU_MORTGAGE_",
    "Car loan": "BUREAU_CAR_",
    "Microloan": "BUREAU_MICROLOAN_",
}

# Columns averaged within groups of loans with equal monthly-history length.
BUREAU_LENGTH_GROUP_FEATURES = [
    "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM",
    "AMT_CREDIT_SUM_DEBT", "DEBT_PERCENTAGE", "DEBT_CREDIT_DIFF", "STATUS_0", "STATUS_12345",
]

# Statistics over all earlier applications.
PREVIOUS_AGG = {
    "SK_ID_PREV": ["nunique"],
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "DAYS_TERMINATION": ["max"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "APPLICATION_CREDIT_DIFF": ["min", "max", "mean"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean", "var"],
    "DOWN_PAYMENT_TO_CREDIT": ["mean"],
    "NEW_CREDIT_GOODS_RATE": ["mean", "max", "var", "min"],
    "NEW_END_DIFF": ["min", "max"],
    "NEW_DAYS_DUE_DIFF": ["min", "max"],
    "NEW_RETURN_DAY": ["min", "max"],
}

# Approved earlier loans that are still open.
PREVIOUS_ACTIVE_AGG = {
    "SK_ID_PREV": ["nunique"],
    "SIMPLE_INTERESTS": ["mean"],
    "AMT_ANNUITY": ["max", "sum"],
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["sum"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["min", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "AMT_PAYMENT": ["sum"],
    "INSTALMENT_PAYMENT_DIFF": ["mean", "max"],
    "REMAINING_DEBT": ["max", "mean", "sum"],
    "REPAYMENT_RATIO": ["mean"],
}

# Approved earlier applications.
PREVIOUS_APPROVED_AGG = {
    "SK_ID_PREV": ["nunique"],
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["max"],
    "AMT_GOODS_PRICE": ["max"],
    "HOUR_APPR_PROCESS_START": ["min", "max"],
    "DAYS_DECISION": ["min", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "DAYS_TERMINATION": ["mean"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "APPLICATION_CREDIT_DIFF": ["max"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "DAYS_FIRST_DRAWING": ["max", "mean"],
    "DAYS_FIRST_DUE": ["min", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "DAYS_LAST_DUE": ["max", "mean"],
    "DAYS_LAST_DUE_DIFF": ["min", "max", "mean"],
    "SIMPLE_INTERESTS": ["min", "max", "mean"],
    "AMT_INTEREST": ["min", "max", "mean"],
    "INTEREST_SHARE": ["min", "max", "mean"],
    "INTEREST_RATE": ["min", "max", "mean"],
}

# Refused earlier applications.
PREVIOUS_REFUSED_AGG = {
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["min", "max"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min", "max", "mean", "var"],
    "APPLICATION_CREDIT_RATIO": ["min", "mean"],
    "NAME_CONTRACT_TYPE_Consumer loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving loans": ["mean"],
}

# Earlier loans with at least one payment after its due day.
PREVIOUS_LATE_PAYMENTS_AGG = {
    "DAYS_DECISION": ["min", "max", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min"],
    "NAME_CONTRACT_TYPE_Consumer loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving loans": ["mean"],
}

# Per earlier-application contract type.
PREVIOUS_LOAN_TYPE_AGG = {
    "AMT_CREDIT": ["sum"],
    "AMT_ANNUITY": ["mean", "max"],
    "SIMPLE_INTERESTS": ["min", "mean", "max", "var"],
    "APPLICATION_CREDIT_DIFF": ["min", "var"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "DAYS_DECISION": ["max"],
    "DAYS_LAST_DUE_1ST_VERSION": ["max", "mean"],
    "CNT_PAYMENT": ["mean"],
}

# Earlier applications decided within the last 12 / 24 months.
PREVIOUS_TIME_AGG = {
    "AMT_CREDIT": ["sum"],
    "AMT_ANNUITY": ["mean", "max"],
    "SIMPLE_INTERESTS": ["mean", "max"],
    "DAYS_DECISION": ["min", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "NAME_CONTRACT_TYPE_Consumer loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving loans": ["mean"],
}

# Contract types with their own earlier-application block, and their prefixes.
PREVIOUS_LOAN_TYPES = {"Consumer loans": "PREV_Consumer_", "Cash loans": "PREV_Cash_"}

# Categorical columns of earlier applications summarised as shares.
PREVIOUS_SHARE_COLUMNS = [
    "NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE", "CHANNEL_TYPE", "NAME_TYPE_SUITE",
    "NAME_YIELD_GROUP", "PRODUCT_COMBINATION", "NAME_PRODUCT_TYPE", "NAME_CLIENT_TYPE",
]

# Day columns of earlier applications where 365243 means "not yet / open".
PREVIOUS_DAY_COLUMNS = [
    "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
]

# Point-of-sale and cash loan monthly snapshots.
POS_CASH_AGG = {
    "SK_ID_PREV": ["nunique"],
    "MONTHS_BALANCE": ["min", "max", "size"],
    "SK_DPD": ["max", "mean", "sum", "var"],
    "SK_DPD_DEF": ["max", "mean", "sum"],
    "LATE_PAYMENT": ["mean"],
    "EXP_CNT_INSTALMENT": ["last"],
    "EXP_CNT_INSTALMENT_FUTURE": ["last"],
    "CNT_INSTALMENT": ["min", "max"],
    "CNT_INSTALMENT_FUTURE": ["min", "max"],
}

# Statuses whose share is not kept in the point-of-sale block.
POS_DROPPED_STATUSES = ["Canceled", "Amortized debt", "XNA"]

# Instalment payments.
INSTALLMENTS_AGG = {
    "SK_ID_PREV": ["size", "nunique"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["min", "max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DPD": ["max", "mean", "var"],
    "DBD": ["max", "mean", "var"],
    "PAYMENT_DIFFERENCE": ["mean"],
    "PAYMENT_RATIO": ["mean"],
    "LATE_PAYMENT": ["mean", "sum"],
    "SIGNIFICANT_LATE_PAYMENT": ["mean", "sum"],
    "LATE_PAYMENT_RATIO": ["mean"],
    "DPD_7": ["mean"],
    "DPD_15": ["mean"],
    "PAID_OVER": ["mean"],
    "INS_IS_DPD_UNDER_120": ["mean", "sum"],
    "INS_IS_DPD_OVER_120": ["mean", "sum"],
}

# Instalments of loans scheduled within the last 36 / 60 months.
INSTALLMENTS_TIME_AGG = {
    "SK_ID_PREV": ["size"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["min", "max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DPD": ["max", "mean", "var"],
    "DBD": ["max", "mean", "var"],
    "PAYMENT_DIFFERENCE": ["mean"],
    "PAYMENT_RATIO": ["mean"],
    "LATE_PAYMENT": ["mean"],
    "SIGNIFICANT_LATE_PAYMENT": ["mean"],
    "LATE_PAYMENT_RATIO": ["mean"],
    "DPD_7": ["mean"],
    "DPD_15": ["mean"],
}

# Credit card monthly snapshots.
CREDIT_CARD_AGG = {
    "MONTHS_BALANCE": ["min"],
    "AMT_BALANCE": ["sum", "min", "max"],
    "AMT_CREDIT_LIMIT_ACTUAL": ["max", "sum", "min"],
    "AMT_DRAWINGS_ATM_CURRENT": ["min", "max", "sum", "mean"],
    "AMT_DRAWINGS_CURRENT": ["max", "sum"],
    "AMT_DRAWINGS_POS_CURRENT": ["max", "sum"],
    "AMT_INST_MIN_REGULARITY": ["max", "mean", "min"],
    "AMT_PAYMENT_TOTAL_CURRENT": ["max", "mean", "sum", "var"],
    "AMT_TOTAL_RECEIVABLE": ["max", "mean", "sum"],
    "CNT_DRAWINGS_ATM_CURRENT": ["max", "mean", "sum"],
    "CNT_DRAWINGS_CURRENT": ["max", "mean", "sum"],
    "CNT_DRAWINGS_POS_CURRENT": ["mean", "sum", "max"],
    "SK_DPD": ["mean", "max", "sum"],
    "SK_DPD_DEF": ["max", "sum"],
    "LIMIT_USE": ["max", "mean"],
    "PAYMENT_DIV_MIN": ["min", "mean"],
    "LATE_PAYMENT": ["max", "sum"],
    "AMT_DRAWING_SUM": ["sum", "max"],
    "BALANCE_LIMIT_RATIO": ["mean", "max", "min"],
    "CNT_DRAWING_SUM": ["sum", "max"],
    "MIN_PAYMENT_RATIO": ["min", "mean"],
    "PAYMENT_MIN_DIFF": ["min", "mean"],
    "MIN_PAYMENT_TOTAL_RATIO": ["min", "mean"],
    "AMT_INTEREST_RECEIVABLE": ["min", "mean"],
    "SK_DPD_RATIO": ["max", "mean"],
    "EXP_AMT_BALANCE": ["last"],
    "EXP_AMT_CREDIT_LIMIT_ACTUAL": ["last"],
    "EXP_AMT_RECEIVABLE_PRINCIPAL": ["last"],
    "EXP_AMT_RECEIVABLE": ["last"],
    "EXP_AMT_TOTAL_RECEIVABLE": ["last"],
    "EXP_AMT_DRAWING_SUM": ["last"],
    "EXP_BALANCE_LIMIT_RATIO": ["last"],
    "EXP_CNT_DRAWING_SUM": ["last"],
    "EXP_MIN_PAYMENT_RATIO": ["last"],
    "EXP_PAYMENT_MIN_DIFF": ["last"],
    "EXP_MIN_PAYMENT_TOTAL_RATIO": ["last"],
    "EXP_AMT_INTEREST_RECEIVABLE": ["last"],
    "EXP_SK_DPD_RATIO": ["last"],
}

# Cards with a snapshot within the last 12 / 24 / 48 months.
CREDIT_CARD_TIME_AGG = {
    "CNT_DRAWINGS_ATM_CURRENT": ["mean"],
    "SK_DPD": ["max", "sum"],
    "AMT_BALANCE": ["mean", "max"],
    "LIMIT_USE": ["max", "mean"],
    "EXP_AMT_DRAWING_SUM": ["last"],
    "EXP_BALANCE_LIMIT_RATIO": ["last"],
    "EXP_CNT_DRAWING_SUM": ["last"],
    "EXP_MIN_PAYMENT_RATIO": ["last"],
    "EXP_PAYMENT_MIN_DIFF": ["last"],
    "EXP_MIN_PAYMENT_TOTAL_RATIO": ["last"],
    "EXP_AMT_INTEREST_RECEIVABLE": ["last"],
    "EXP_SK_DPD_RATIO": ["last"],
}

# Card series smoothed by an exponential mean (alpha 0.7), in output order.
CARD_SMOOTHED_SERIES = [
    "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_RECEIVABLE_PRINCIPAL", "AMT_RECEIVABLE",
    "AMT_TOTAL_RECEIVABLE", "AMT_DRAWING_SUM", "BALANCE_LIMIT_RATIO", "CNT_DRAWING_SUM",
    "MIN_PAYMENT_RATIO", "PAYMENT_MIN_DIFF", "MIN_PAYMENT_TOTAL_RATIO", "AMT_INTEREST_RECEIVABLE",
    "SK_DPD_RATIO",
]

# Application columns dropped after feature derivation.
APPLICATION_DROP_COLUMNS = [
    "CNT_CHILDREN", "CNT_FAM_MEMBERS", "HOUR_APPR_PROCESS_START",
    "FLAG_EMP_PHONE", "FLAG_MOBIL", "FLAG_CONT_MOBILE", "FLAG_EMAIL", "FLAG_PHONE",
    "FLAG_OWN_REALTY", "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION",
    "REG_CITY_NOT_WORK_CITY", "OBS_30_CNT_SOCIAL_CIRCLE", "OBS_60_CNT_SOCIAL_CIRCLE",
    "AMT_REQ_CREDIT_BUREAU_DAY", "AMT_REQ_CREDIT_BUREAU_MON", "AMT_REQ_CREDIT_BUREAU_YEAR",
    "COMMONAREA_MODE", "NONLIVINGAREA_MODE", "ELEVATORS_MODE", "NONLIVINGAREA_AVG",
    "FLOORSMIN_MEDI", "LANDAREA_MODE", "NONLIVINGAREA_MEDI", "LIVINGAPARTMENTS_MODE",
    "FLOORSMIN_AVG", "LANDAREA_AVG", "FLOORSMIN_MODE", "LANDAREA_MEDI",
    "COMMONAREA_MEDI", "YEARS_BUILD_AVG", "COMMONAREA_AVG", "BASEMENTAREA_AVG",
    "BASEMENTAREA_MODE", "NONLIVINGAPARTMENTS_MEDI", "BASEMENTAREA_MEDI",
    "LIVINGAPARTMENTS_AVG", "ELEVATORS_AVG", "YEARS_BUILD_MEDI", "ENTRANCES_MODE",
    "NONLIVINGAPARTMENTS_MODE", "LIVINGAREA_MODE", "LIVINGAPARTMENTS_MEDI",
    "YEARS_BUILD_MODE", "YEARS_BEGINEXPLUATATION_AVG", "ELEVATORS_MEDI", "LIVINGAREA_MEDI",
    "YEARS_BEGINEXPLUATATION_MODE", "NONLIVINGAPARTMENTS_AVG", "HOUSETYPE_MODE",
    "FONDKAPREMONT_MODE", "EMERGENCYSTATE_MODE",
]

# Document flags kept in the application block; the other seventeen are dropped.
APPLICATION_KEPT_DOCUMENTS = [3, 8, 18]

# Cohort defining columns for group statistics of applicants.
APPLICATION_COHORT = [
    "ORGANIZATION_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "AGE_RANGE", "CODE_GENDER",
]

# Lower edges of the ten income bands (the last band is open above).
INCOME_BAND_EDGES = [0, 30000, 65000, 95000, 130000, 160000, 190880, 220000, 275000, 325000]

# Upper age limits (years, exclusive) of age ranges 1 to 5; older or missing is 0.
AGE_RANGE_LIMITS = [27, 40, 50, 65, 99]
