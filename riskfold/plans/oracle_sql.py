"""DuckDB SQL stating what the deterministic jobs return.

Each constant is a self-contained query over the source tables registered as
views under their own names; the test-suite runs it next to the Spark job and
compares the results.  Floating NaN from DuckDB's IEEE division counts as NULL.
"""

from __future__ import annotations

from riskfold.sources.schemas import table_schema



def _div(a: str, b: str) -> str:
    """IEEE division with 0 / 0 (and other NaN results) as NULL."""
    return f"(CASE WHEN isnan(({a})::DOUBLE / ({b})) THEN NULL ELSE ({a})::DOUBLE / ({b}) END)"


APPLICANTS = ("(SELECT * FROM application_train UNION ALL BY NAME "
              "SELECT * FROM application_test)")

EXT_SOURCE_FEATURES_SQL = f"""
SELECT SK_ID_CURR,
  EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS EXT_SOURCES_PROD,
  2 * EXT_SOURCE_1 + EXT_SOURCE_2 + 3 * EXT_SOURCE_3 AS EXT_SOURCES_WEIGHTED,
  (2 * EXT_SOURCE_1 + EXT_SOURCE_2 + 3 * EXT_SOURCE_3) / 3 AS EXT_SOURCES_WEIGHTED_AVG,
  list_min(l) AS EXT_SOURCES_MIN, list_max(l) AS EXT_SOURCES_MAX, list_avg(l) AS EXT_SOURCES_MEAN,
  CASE WHEN len(l) = 3 THEN list_median(l) END AS EXT_SOURCES_MEDIAN,
  list_var_pop(l) AS EXT_SOURCES_VAR
FROM (SELECT *, list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL) AS l
      FROM {APPLICANTS})
"""

_DOCS = ", ".join(f"FLAG_DOCUMENT_{i}" for i in range(2, 22))
DOCUMENT_FLAG_FEATURES_SQL = f"""
SELECT SK_ID_CURR, list_sum(l)::INT AS DOCUMENT_COUNT,
  CASE WHEN len(l) < 4 THEN NULL WHEN list_min(l) = list_max(l) THEN 0.0
       ELSE list_aggregate(l, 'kurtosis') END AS NEW_DOC_KURT
FROM (SELECT SK_ID_CURR, list_filter([{_DOCS}], lambda x: x IS NOT NULL)::DOUBLE[] AS l FROM {APPLICANTS})
"""

_CLEAN_APPLICANTS = (f"(SELECT * REPLACE (nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED, "
                     f"nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE) FROM {APPLICANTS})")

APPLICATION_CREDIT_RATIOS_SQL = f"""
SELECT SK_ID_CURR,
  AMT_CREDIT::DOUBLE / AMT_ANNUITY AS CREDIT_TO_ANNUITY_RATIO,
  AMT_CREDIT::DOUBLE / AMT_GOODS_PRICE AS CREDIT_TO_GOODS_RATIO,
  AMT_CREDIT::DOUBLE / AMT_INCOME_TOTAL AS CREDIT_TO_INCOME_RATIO,
  AMT_ANNUITY::DOUBLE / AMT_INCOME_TOTAL AS ANNUITY_TO_INCOME_RATIO,
  AMT_INCOME_TOTAL::DOUBLE / DAYS_EMPLOYED AS INCOME_TO_EMPLOYED_RATIO,
  AMT_INCOME_TOTAL::DOUBLE / DAYS_BIRTH AS INCOME_TO_BIRTH_RATIO,
  DAYS_EMPLOYED::DOUBLE / DAYS_BIRTH AS EMPLOYED_TO_BIRTH_RATIO,
  DAYS_ID_PUBLISH::DOUBLE / DAYS_BIRTH AS ID_TO_BIRTH_RATIO,
  OWN_CAR_AGE::DOUBLE / DAYS_BIRTH AS CAR_TO_BIRTH_RATIO,
  OWN_CAR_AGE::DOUBLE / DAYS_EMPLOYED AS CAR_TO_EMPLOYED_RATIO,
  DAYS_LAST_PHONE_CHANGE::DOUBLE / DAYS_BIRTH AS PHONE_TO_BIRTH_RATIO
FROM {_CLEAN_APPLICANTS}
"""

EXT_SOURCE_INTERACTIONS_SQL = f"""
SELECT SK_ID_CURR,
  EXT_SOURCE_1 * EXT_SOURCE_1 AS EXT_SOURCE_12, EXT_SOURCE_2 * EXT_SOURCE_2 AS EXT_SOURCE_22,
  EXT_SOURCE_3 * EXT_SOURCE_3 AS EXT_SOURCE_32,
  EXT_SOURCE_1 * EXT_SOURCE_2 AS EXT_SOURCE_1EXT_SOURCE_2, EXT_SOURCE_1 * EXT_SOURCE_3 AS EXT_SOURCE_1EXT_SOURCE_3,
  EXT_SOURCE_2 * EXT_SOURCE_3 AS EXT_SOURCE_2EXT_SOURCE_3,
  DAYS_LAST_PHONE_CHANGE::DOUBLE / DAYS_EMPLOYED AS PHONE_TO_EMPLOY_RATIO,
  EXT_SOURCE_1 / CNT_FAM_MEMBERS AS APP_SCORE1_TO_FAM_CNT_RATIO,
  EXT_SOURCE_1 / AMT_GOODS_PRICE AS APP_SCORE1_TO_GOODS_RATIO,
  EXT_SOURCE_1 / AMT_CREDIT AS APP_SCORE1_TO_CREDIT_RATIO,
  EXT_SOURCE_1 / EXT_SOURCE_2 AS APP_SCORE1_TO_SCORE2_RATIO,
  EXT_SOURCE_1 / EXT_SOURCE_3 AS APP_SCORE1_TO_SCORE3_RATIO,
  EXT_SOURCE_2 / AMT_CREDIT AS APP_SCORE2_TO_CREDIT_RATIO,
  EXT_SOURCE_2 / REGION_RATING_CLIENT_W_CITY::DOUBLE AS APP_SCORE2_TO_CITY_RATING_RATIO,
  EXT_SOURCE_2 / REGION_POPULATION_RELATIVE AS APP_SCORE2_TO_POP_RATIO,
  EXT_SOURCE_2 / DAYS_LAST_PHONE_CHANGE AS APP_SCORE2_TO_PHONE_CHANGE_RATIO,
  EXT_SOURCE_1 * DAYS_EMPLOYED AS EXT_SOURCE_1DAYS_EMPLOYED,
  EXT_SOURCE_2 * DAYS_EMPLOYED AS EXT_SOURCE_2DAYS_EMPLOYED,
  EXT_SOURCE_3 * DAYS_EMPLOYED AS EXT_SOURCE_3DAYS_EMPLOYED,
  EXT_SOURCE_1 / DAYS_BIRTH::DOUBLE AS EXT_SOURCE_1DAYS_BIRTH,
  EXT_SOURCE_2 / DAYS_BIRTH::DOUBLE AS EXT_SOURCE_2DAYS_BIRTH,
  EXT_SOURCE_3 / DAYS_BIRTH::DOUBLE AS EXT_SOURCE_3DAYS_BIRTH
FROM {_CLEAN_APPLICANTS}
"""

HOUSEHOLD_RATIOS_SQL = f"""
SELECT SK_ID_CURR,
  CNT_CHILDREN::DOUBLE / CNT_FAM_MEMBERS AS CHILDRE_RATIO,
  AMT_INCOME_TOTAL / (1 + CNT_CHILDREN::DOUBLE) AS INCOME_PER_CHILD,
  AMT_INCOME_TOTAL / CNT_FAM_MEMBERS AS INCOME_PER_PERSON,
  AMT_INCOME_TOTAL / AMT_CREDIT AS INCOME_CREDIT_PERCENTAGE,
  AMT_ANNUITY / AMT_CREDIT AS PAYMENT_RATE,
  CNT_FAM_MEMBERS - CNT_CHILDREN AS CNT_NON_CHILD,
  CNT_CHILDREN / (CNT_FAM_MEMBERS - CNT_CHILDREN) AS CHILD_TO_NON_CHILD_RATIO,
  AMT_INCOME_TOTAL / (CNT_FAM_MEMBERS - CNT_CHILDREN) AS INCOME_PER_NON_CHILD,
  AMT_CREDIT / CNT_FAM_MEMBERS AS CREDIT_PER_PERSON,
  AMT_CREDIT / (1 + CNT_CHILDREN::DOUBLE) AS CREDIT_PER_CHILD,
  AMT_CREDIT / (CNT_FAM_MEMBERS - CNT_CHILDREN) AS CREDIT_PER_NON_CHILD
FROM {APPLICANTS}
"""

_AGE_RANGE = ("CASE WHEN -DAYS_BIRTH / 365.0 < 27 THEN 1 WHEN -DAYS_BIRTH / 365.0 < 40 THEN 2 "
              "WHEN -DAYS_BIRTH / 365.0 < 50 THEN 3 WHEN -DAYS_BIRTH / 365.0 < 65 THEN 4 "
              "WHEN -DAYS_BIRTH / 365.0 < 99 THEN 5 ELSE 0 END")
_INCOME_BAND = ("CASE WHEN AMT_INCOME_TOTAL IS NULL OR AMT_INCOME_TOTAL < 0 THEN NULL "
                "WHEN AMT_INCOME_TOTAL >= 325000 THEN 10 WHEN AMT_INCOME_TOTAL >= 275000 THEN 9 "
                "WHEN AMT_INCOME_TOTAL >= 220000 THEN 8 WHEN AMT_INCOME_TOTAL >= 190880 THEN 7 "
                "WHEN AMT_INCOME_TOTAL >= 160000 THEN 6 WHEN AMT_INCOME_TOTAL >= 130000 THEN 5 "
                "WHEN AMT_INCOME_TOTAL >= 95000 THEN 4 WHEN AMT_INCOME_TOTAL >= 65000 THEN 3 "
                "WHEN AMT_INCOME_TOTAL >= 30000 THEN 2 ELSE 1 END")

AGE_INCOME_BANDS_SQL = f"""
SELECT SK_ID_CURR, {_AGE_RANGE} AS AGE_RANGE,
  CASE WHEN DAYS_BIRTH < -14000 THEN 1 ELSE 0 END AS RETIREMENT_AGE,
  CASE WHEN DAYS_EMPLOYED < -2000 THEN 1 ELSE 0 END AS LONG_EMPLOYMENT,
  {_INCOME_BAND} AS INCOME_BAND
FROM {_CLEAN_APPLICANTS}
"""

ASSET_FLAG_SQL = f"""
SELECT SK_ID_CURR,
  CASE WHEN FLAG_OWN_CAR IN ('Y', 'N') AND FLAG_OWN_REALTY IN ('Y', 'N')
       THEN (FLAG_OWN_CAR = 'Y')::INT + 2 * (FLAG_OWN_REALTY = 'Y')::INT END AS FLAG_ASSET
FROM {APPLICANTS}
"""

BIRTH_QUINTILE_SQL = f"""
WITH a AS {APPLICANTS}, e AS (SELECT quantile_cont(DAYS_BIRTH, [0.2, 0.4, 0.6, 0.8]) AS q FROM a)
SELECT SK_ID_CURR,
  CASE WHEN DAYS_BIRTH IS NOT NULL THEN (DAYS_BIRTH > q[1])::INT + (DAYS_BIRTH > q[2])::INT
       + (DAYS_BIRTH > q[3])::INT + (DAYS_BIRTH > q[4])::INT END AS DAYS_BIRTH_QCUT
FROM a, e
"""

INCOME_BY_ORGANIZATION_SQL = f"""
WITH a AS {APPLICANTS},
g AS (SELECT ORGANIZATION_TYPE, median(AMT_INCOME_TOTAL) AS m FROM a GROUP BY ORGANIZATION_TYPE)
SELECT a.SK_ID_CURR, g.m AS NEW_INC_BY_ORG
FROM a LEFT JOIN g ON a.ORGANIZATION_TYPE IS NOT DISTINCT FROM g.ORGANIZATION_TYPE
"""

_COHORT = ["ORGANIZATION_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "AGE_RANGE", "CODE_GENDER"]
COHORT_GROUP_STATS_SQL = f"""
WITH a AS (SELECT *, {_AGE_RANGE} AS AGE_RANGE,
             list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS ESM,
             {_div("AMT_CREDIT", "AMT_ANNUITY")} AS CTA FROM {APPLICANTS}),
g AS (SELECT {", ".join(_COHORT)},
        median(ESM) AS GROUP_EXT_SOURCES_MEDIAN, stddev_samp(ESM) AS GROUP_EXT_SOURCES_STD,
        avg(AMT_INCOME_TOTAL) AS GROUP_INCOME_MEAN, stddev_samp(AMT_INCOME_TOTAL) AS GROUP_INCOME_STD,
        avg(CTA) AS GROUP_CREDIT_TO_ANNUITY_MEAN, stddev_samp(CTA) AS GROUP_CREDIT_TO_ANNUITY_STD,
        avg(AMT_CREDIT) AS GROUP_CREDIT_MEAN, avg(AMT_ANNUITY) AS GROUP_ANNUITY_MEAN,
        stddev_samp(AMT_ANNUITY) AS GROUP_ANNUITY_STD
      FROM a GROUP BY {", ".join(_COHORT)})
SELECT a.SK_ID_CURR, g.* EXCLUDE ({", ".join(_COHORT)})
FROM a LEFT JOIN g ON {" AND ".join(f"a.{c} IS NOT DISTINCT FROM g.{c}" for c in _COHORT)}
"""

_TRAIN_TEXT = [f.name for f in table_schema("application_train").fields if f.dataType.simpleString() == "string"]
TARGET_ENCODING_FIT_SQL = f"""
WITH t AS (SELECT TARGET, {", ".join(_TRAIN_TEXT)} FROM application_train),
p AS (SELECT avg(TARGET) AS prior FROM t),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_TRAIN_TEXT)}))),
s AS (SELECT column_name, value, count(*) AS n, avg(TARGET) AS positive_mean FROM u GROUP BY ALL)
SELECT column_name, value, n, positive_mean,
  CASE WHEN n = 1 THEN prior
       ELSE prior * (1 - 1 / (1 + exp(-(n - 20) / 10.0))) + positive_mean / (1 + exp(-(n - 20) / 10.0)) END
    AS encoded
FROM s, p
"""

# --------------------------------------------------------------------------- external loans

BUREAU_ROW_FEATURES_SQL = """
SELECT SK_ID_BUREAU, SK_ID_CURR,
  DAYS_CREDIT_ENDDATE - DAYS_CREDIT AS CREDIT_DURATION,
  DAYS_CREDIT_ENDDATE - DAYS_ENDDATE_FACT AS ENDDATE_DIF,
  DAYS_CREDIT - CREDIT_DAY_OVERDUE AS DCREDIT_DOVERDUE_DIFF,
  DAYS_CREDIT - DAYS_ENDDATE_FACT AS DCREDIT_DENDFACT_DIFF,
  DAYS_CREDIT_UPDATE - DAYS_CREDIT_ENDDATE AS DUPDATE_DENDATE_DIFF,
  AMT_CREDIT_SUM / AMT_CREDIT_SUM_DEBT AS DEBT_PERCENTAGE,
  AMT_CREDIT_SUM / AMT_ANNUITY AS CREDIT_TO_ANNUITY_RATIO,
  AMT_CREDIT_SUM - AMT_CREDIT_SUM_DEBT AS DEBT_CREDIT_DIFF,
  AMT_CREDIT_SUM - AMT_CREDIT_SUM_LIMIT AS DEBT_CREDIT_LIMIT_DIFF,
  AMT_CREDIT_SUM - AMT_CREDIT_SUM_OVERDUE AS DEBT_CREDIT_OVERDUE_DIFF
FROM bureau
"""

_BB = """(SELECT SK_ID_BUREAU,
  avg((STATUS = '0')::INT) AS STATUS_0, avg((STATUS = '1')::INT) AS STATUS_1,
  avg((STATUS = '2')::INT) AS STATUS_2, avg((STATUS = '3')::INT) AS STATUS_3,
  avg((STATUS = '4')::INT) AS STATUS_4, avg((STATUS = '5')::INT) AS STATUS_5,
  avg((STATUS = 'C')::INT) AS STATUS_C, avg((STATUS = 'X')::INT) AS STATUS_X,
  min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
  avg(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN, count(*) AS MONTHS_BALANCE_SIZE
FROM bureau_balance GROUP BY SK_ID_BUREAU)"""

BUREAU_BALANCE_FEATURES_SQL = f"SELECT * FROM {_BB}"

_LOANS = f"""(SELECT b.*, {_div("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT")} AS DEBT_PERCENTAGE,
  {_div("AMT_CREDIT_SUM", "AMT_ANNUITY")} AS CREDIT_TO_ANNUITY_RATIO,
  AMT_CREDIT_SUM - AMT_CREDIT_SUM_DEBT AS DEBT_CREDIT_DIFF,
  AMT_CREDIT_SUM - AMT_CREDIT_SUM_LIMIT AS DEBT_CREDIT_LIMIT_DIFF,
  AMT_CREDIT_SUM - AMT_CREDIT_SUM_OVERDUE AS DEBT_CREDIT_OVERDUE_DIFF,
  m.STATUS_0, m.STATUS_1 + m.STATUS_2 + m.STATUS_3 + m.STATUS_4 + m.STATUS_5 AS STATUS_12345,
  m.MONTHS_BALANCE_MEAN, m.MONTHS_BALANCE_SIZE::DOUBLE AS MONTHS_BALANCE_SIZE
FROM bureau b LEFT JOIN {_BB} m USING (SK_ID_BUREAU))"""


def _seg(expr: str, cond: str) -> str:
    return f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN {expr} END"


def _stat(col: str, stat: str, cond: str) -> str:
    f = {"min": "min", "max": "max", "mean": "avg", "var": "var_samp", "sum": "sum"}[stat]
    inner = f"{f}({col}) FILTER (WHERE {cond})"
    if stat == "sum":
        inner = f"coalesce({inner}, 0)"
    return _seg(inner, cond)


_ACTIVE_SPEC = [("DAYS_CREDIT", "max"), ("DAYS_CREDIT", "mean"), ("DAYS_CREDIT_ENDDATE", "min"),
                ("DAYS_CREDIT_ENDDATE", "max"), ("AMT_CREDIT_MAX_OVERDUE", "max"),
                ("AMT_CREDIT_MAX_OVERDUE", "mean"), ("AMT_CREDIT_SUM", "max"), ("AMT_CREDIT_SUM", "sum"),
                ("AMT_CREDIT_SUM_DEBT", "mean"), ("AMT_CREDIT_SUM_DEBT", "sum"),
                ("AMT_CREDIT_SUM_OVERDUE", "max"), ("AMT_CREDIT_SUM_OVERDUE", "mean"),
                ("DAYS_CREDIT_UPDATE", "min"), ("DAYS_CREDIT_UPDATE", "mean"), ("DEBT_PERCENTAGE", "mean"),
                ("DEBT_CREDIT_DIFF", "mean"), ("CREDIT_TO_ANNUITY_RATIO", "mean"),
                ("MONTHS_BALANCE_MEAN", "mean"), ("MONTHS_BALANCE_MEAN", "var"),
                ("MONTHS_BALANCE_SIZE", "mean"), ("MONTHS_BALANCE_SIZE", "sum")]
_ACTIVE = "CREDIT_ACTIVE = 'Active'"
BUREAU_ACTIVE_AGGREGATES_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"{_stat(c, s, _ACTIVE)} AS BUREAU_ACTIVE_{c}_{s.upper()}"
    for c, s in _ACTIVE_SPEC) + f" FROM {_LOANS} GROUP BY SK_ID_CURR"

_TIME_SPEC = [("AMT_CREDIT_MAX_OVERDUE", "max"), ("AMT_CREDIT_MAX_OVERDUE", "mean"),
              ("AMT_CREDIT_SUM_OVERDUE", "mean"), ("AMT_CREDIT_SUM", "max"), ("AMT_CREDIT_SUM", "sum"),
              ("AMT_CREDIT_SUM_DEBT", "mean"), ("AMT_CREDIT_SUM_DEBT", "sum"), ("DEBT_PERCENTAGE", "mean"),
              ("DEBT_CREDIT_DIFF", "mean"), ("STATUS_0", "mean"), ("STATUS_12345", "mean"),
              ("DEBT_CREDIT_LIMIT_DIFF", "mean"), ("DEBT_CREDIT_OVERDUE_DIFF", "mean")]
BUREAU_RECENT_AGGREGATES_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"{_stat(c, s, f'DAYS_CREDIT >= {-30 * h}')} AS BUREAU_LAST{h}M_{c}_{s.upper()}"
    for h in (6, 12) for c, s in _TIME_SPEC) + f" FROM {_LOANS} GROUP BY SK_ID_CURR"

BUREAU_LATEST_OVERDUE_SQL = """
SELECT c.SK_ID_CURR, l.AMT_CREDIT_MAX_OVERDUE AS BUREAU_LAST_LOAN_MAX_OVERDUE
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) c
LEFT JOIN (SELECT SK_ID_CURR, AMT_CREDIT_MAX_OVERDUE FROM bureau WHERE AMT_CREDIT_MAX_OVERDUE IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU DESC) = 1) l
USING (SK_ID_CURR)
"""

BUREAU_DEBT_OVER_CREDIT_SQL = """
SELECT SK_ID_CURR,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) / coalesce(sum(AMT_CREDIT_SUM), 0) AS BUREAU_DEBT_OVER_CREDIT,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN
    coalesce(sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0)
    / coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END
    AS BUREAU_ACTIVE_DEBT_OVER_CREDIT
FROM bureau GROUP BY SK_ID_CURR
"""

BUREAU_DURATION_GROUP_MEANS_SQL = f"""
WITH l AS {_LOANS},
g AS (SELECT MONTHS_BALANCE_SIZE, avg(AMT_CREDIT_SUM_OVERDUE) AS a, avg(DEBT_CREDIT_DIFF) AS b,
        avg(STATUS_12345) AS c FROM l WHERE MONTHS_BALANCE_SIZE IS NOT NULL GROUP BY 1)
SELECT l.SK_ID_BUREAU, l.SK_ID_CURR, l.MONTHS_BALANCE_SIZE::BIGINT AS MONTHS_BALANCE_SIZE,
  g.a AS LL_AMT_CREDIT_SUM_OVERDUE, g.b AS LL_DEBT_CREDIT_DIFF, g.c AS LL_STATUS_12345
FROM l LEFT JOIN g USING (MONTHS_BALANCE_SIZE)
"""

BUREAU_CATEGORY_SHARES_SQL = """
WITH v AS (SELECT DISTINCT 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS value FROM bureau
           WHERE CREDIT_ACTIVE IS NOT NULL
           UNION ALL SELECT DISTINCT 'CREDIT_TYPE', CREDIT_TYPE FROM bureau WHERE CREDIT_TYPE IS NOT NULL),
a AS (SELECT DISTINCT SK_ID_CURR FROM bureau)
SELECT a.SK_ID_CURR, v.column_name, v.value,
  (SELECT avg(CASE WHEN (CASE v.column_name WHEN 'CREDIT_ACTIVE' THEN b.CREDIT_ACTIVE ELSE b.CREDIT_TYPE END)
                        = v.value THEN 1.0 ELSE 0.0 END)
   FROM bureau b WHERE b.SK_ID_CURR = a.SK_ID_CURR) AS share
FROM a, v
"""

BUREAU_BALANCE_ROLLUP_SQL = f"""
WITH l AS (SELECT b.SK_ID_CURR, m.MONTHS_BALANCE_MEAN, m.MONTHS_BALANCE_SIZE,
             m.STATUS_1 + m.STATUS_2 + m.STATUS_3 + m.STATUS_4 + m.STATUS_5 AS S
           FROM bureau b LEFT JOIN {_BB} m USING (SK_ID_BUREAU))
SELECT SK_ID_CURR, avg(MONTHS_BALANCE_MEAN) AS BUREAU_MONTHS_BALANCE_MEAN_MEAN,
  var_samp(MONTHS_BALANCE_MEAN) AS BUREAU_MONTHS_BALANCE_MEAN_VAR,
  avg(MONTHS_BALANCE_SIZE) AS BUREAU_MONTHS_BALANCE_SIZE_MEAN,
  coalesce(sum(MONTHS_BALANCE_SIZE), 0)::DOUBLE AS BUREAU_MONTHS_BALANCE_SIZE_SUM,
  avg(S) AS BUREAU_STATUS_12345_MEAN
FROM l GROUP BY SK_ID_CURR
"""

BUREAU_DATE_OUTLIERS_SQL = """
SELECT SK_ID_BUREAU,
  CASE WHEN DAYS_CREDIT_ENDDATE BETWEEN -18250 AND 18250 THEN DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
  CASE WHEN DAYS_ENDDATE_FACT BETWEEN -18250 AND 18250 THEN DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT,
  CASE WHEN DAYS_CREDIT_UPDATE BETWEEN -18250 AND 18250 THEN DAYS_CREDIT_UPDATE END AS DAYS_CREDIT_UPDATE
FROM bureau
"""

LARGEST_OVERDUE_LOANS_SQL = """
SELECT row_number() OVER (ORDER BY AMT_CREDIT_SUM_OVERDUE DESC, SK_ID_BUREAU ASC)::INT AS rank,
  SK_ID_BUREAU, SK_ID_CURR, CREDIT_TYPE, CREDIT_ACTIVE, AMT_CREDIT_SUM_OVERDUE
FROM bureau WHERE AMT_CREDIT_SUM_OVERDUE IS NOT NULL
ORDER BY AMT_CREDIT_SUM_OVERDUE DESC, SK_ID_BUREAU ASC LIMIT 10
"""

# --------------------------------------------------------------------------- earlier applications

_PREV_DAYS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
              "DAYS_TERMINATION"]
_PREV_ROW = f"""(SELECT *,
  AMT_APPLICATION - AMT_CREDIT AS APPLICATION_CREDIT_DIFF,
  {_div("AMT_APPLICATION", "AMT_CREDIT")} AS APPLICATION_CREDIT_RATIO,
  {_div("AMT_CREDIT", "AMT_GOODS_PRICE")} AS NEW_CREDIT_GOODS_RATE,
  DAYS_DECISION + CNT_PAYMENT * 30 AS NEW_RETURN_DAY,
  {_div("AMT_CREDIT", "AMT_ANNUITY")} AS CREDIT_TO_ANNUITY_RATIO,
  {_div("AMT_DOWN_PAYMENT", "AMT_CREDIT")} AS DOWN_PAYMENT_TO_CREDIT,
  {_div(_div("AMT_ANNUITY * CNT_PAYMENT", "AMT_CREDIT") + " - 1", "CNT_PAYMENT")} AS SIMPLE_INTERESTS,
  AMT_ANNUITY * CNT_PAYMENT - AMT_CREDIT AS AMT_INTEREST,
  {_div("AMT_ANNUITY * CNT_PAYMENT - AMT_CREDIT", "AMT_CREDIT + 0.00001")} AS INTEREST_SHARE,
  {_div("24 * (AMT_ANNUITY * CNT_PAYMENT - AMT_CREDIT)", "AMT_CREDIT * (CNT_PAYMENT + 1)")} AS INTEREST_RATE,
  DAYS_LAST_DUE_1ST_VERSION - DAYS_FIRST_DUE AS NEW_DAYS_DUE_DIFF,
  DAYS_TERMINATION - DAYS_LAST_DUE AS NEW_END_DIFF,
  nullif(DAYS_LAST_DUE_1ST_VERSION, 365243) - nullif(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE_DIFF
FROM previous_application)"""
_PREV_CLEAN = ("(SELECT * REPLACE (" + ", ".join(f"nullif({c}, 365243) AS {c}" for c in _PREV_DAYS)
               + f") FROM {_PREV_ROW})")

PREVIOUS_ROW_FEATURES_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, APPLICATION_CREDIT_DIFF, APPLICATION_CREDIT_RATIO, NEW_CREDIT_GOODS_RATE,
  NEW_RETURN_DAY, CREDIT_TO_ANNUITY_RATIO, DOWN_PAYMENT_TO_CREDIT, SIMPLE_INTERESTS, AMT_INTEREST,
  INTEREST_SHARE, INTEREST_RATE, NEW_DAYS_DUE_DIFF, NEW_END_DIFF, DAYS_LAST_DUE_DIFF
FROM {_PREV_ROW}
"""

ACTIVE_LOAN_REPAYMENT_SQL = """
WITH a AS (SELECT * FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved' AND DAYS_LAST_DUE = 365243),
p AS (SELECT SK_ID_PREV, coalesce(sum(AMT_INSTALMENT), 0) AS AMT_INSTALMENT,
        coalesce(sum(AMT_PAYMENT), 0) AS AMT_PAYMENT FROM installments_payments GROUP BY SK_ID_PREV)
SELECT a.SK_ID_PREV, a.SK_ID_CURR, p.AMT_INSTALMENT, p.AMT_PAYMENT,
  p.AMT_INSTALMENT - p.AMT_PAYMENT AS INSTALMENT_PAYMENT_DIFF,
  a.AMT_CREDIT - p.AMT_PAYMENT AS REMAINING_DEBT, p.AMT_PAYMENT / a.AMT_CREDIT AS REPAYMENT_RATIO
FROM a LEFT JOIN p USING (SK_ID_PREV)
"""

_TYPES3 = [("Consumer loans", "Consumerloans"), ("Cash loans", "Cashloans"), ("Revolving loans", "Revolvingloans")]

LATE_LOAN_FEATURES_SQL = f"""
WITH late AS (SELECT DISTINCT SK_ID_PREV FROM installments_payments WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT),
p AS (SELECT * FROM {_PREV_CLEAN} WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM late))
SELECT SK_ID_CURR, min(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MIN, max(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MAX,
  avg(DAYS_DECISION) AS PREV_LATE_DAYS_DECISION_MEAN,
  min(DAYS_LAST_DUE_1ST_VERSION) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MIN,
  max(DAYS_LAST_DUE_1ST_VERSION) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MAX,
  avg(DAYS_LAST_DUE_1ST_VERSION) AS PREV_LATE_DAYS_LAST_DUE_1ST_VERSION_MEAN,
  min(APPLICATION_CREDIT_DIFF) AS PREV_LATE_APPLICATION_CREDIT_DIFF_MIN,
  {", ".join(f"avg(CASE WHEN NAME_CONTRACT_TYPE = '{t}' THEN 1.0 ELSE 0.0 END) AS PREV_LATE_NAME_CONTRACT_TYPE_{n}_MEAN" for t, n in _TYPES3)}
FROM p GROUP BY SK_ID_CURR
"""


def _share(cond: str, seg: str, name: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {seg}) > 0 THEN "
            f"avg(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END) FILTER (WHERE {seg}) END AS {name}")


_APPROVED = "NAME_CONTRACT_STATUS = 'Approved'"
_REFUSED = "NAME_CONTRACT_STATUS = 'Refused'"
_APPROVED_SPEC = [("AMT_ANNUITY", "min"), ("AMT_ANNUITY", "max"), ("AMT_ANNUITY", "mean"), ("AMT_CREDIT", "min"),
                  ("AMT_CREDIT", "max"), ("AMT_CREDIT", "mean"), ("CREDIT_TO_ANNUITY_RATIO", "mean"),
                  ("CREDIT_TO_ANNUITY_RATIO", "max"), ("DAYS_DECISION", "min"), ("DAYS_DECISION", "mean")]
_REFUSED_SPEC = [("AMT_APPLICATION", "max"), ("AMT_APPLICATION", "mean"), ("AMT_CREDIT", "min"),
                 ("AMT_CREDIT", "max"), ("DAYS_DECISION", "min"), ("DAYS_DECISION", "max"),
                 ("DAYS_DECISION", "mean"), ("CNT_PAYMENT", "max"), ("CNT_PAYMENT", "mean"),
                 ("APPLICATION_CREDIT_DIFF", "min"), ("APPLICATION_CREDIT_DIFF", "max"),
                 ("APPLICATION_CREDIT_DIFF", "mean"), ("APPLICATION_CREDIT_DIFF", "var"),
                 ("APPLICATION_CREDIT_RATIO", "min"), ("APPLICATION_CREDIT_RATIO", "mean")]
APPROVED_REFUSED_AGGREGATES_SQL = (
    "SELECT SK_ID_CURR, "
    + _seg(f"count(DISTINCT SK_ID_PREV) FILTER (WHERE {_APPROVED})", _APPROVED) + " AS APPROVED_SK_ID_PREV_NUNIQUE, "
    + ", ".join(f"{_stat(c, s, _APPROVED)} AS APPROVED_{c}_{s.upper()}" for c, s in _APPROVED_SPEC) + ", "
    + ", ".join(f"{_stat(c, s, _REFUSED)} AS REFUSED_{c}_{s.upper()}" for c, s in _REFUSED_SPEC) + ", "
    + ", ".join(_share(f"NAME_CONTRACT_TYPE = '{t}'", _REFUSED, f"REFUSED_NAME_CONTRACT_TYPE_{n}_MEAN")
                for t, n in _TYPES3)
    + f" FROM {_PREV_ROW} GROUP BY SK_ID_CURR")

_PTIME = [("AMT_CREDIT", "sum"), ("AMT_ANNUITY", "mean"), ("AMT_ANNUITY", "max"), ("SIMPLE_INTERESTS", "mean"),
          ("SIMPLE_INTERESTS", "max"), ("DAYS_DECISION", "min"), ("DAYS_DECISION", "mean"),
          ("DAYS_LAST_DUE_1ST_VERSION", "min"), ("DAYS_LAST_DUE_1ST_VERSION", "max"),
          ("DAYS_LAST_DUE_1ST_VERSION", "mean"), ("APPLICATION_CREDIT_DIFF", "min"),
          ("APPLICATION_CREDIT_RATIO", "min"), ("APPLICATION_CREDIT_RATIO", "max"),
          ("APPLICATION_CREDIT_RATIO", "mean")]
PREVIOUS_RECENT_AGGREGATES_SQL = (
    "SELECT SK_ID_CURR, " + ", ".join(
        ", ".join([f"{_stat(c, s, f'DAYS_DECISION >= {-30 * h}')} AS PREV_LAST{h}M_{c}_{s.upper()}"
                   for c, s in _PTIME]
                  + [_share(f"NAME_CONTRACT_TYPE = '{t}'", f"DAYS_DECISION >= {-30 * h}",
                            f"PREV_LAST{h}M_NAME_CONTRACT_TYPE_{n}_MEAN") for t, n in _TYPES3])
        for h in (12, 24))
    + f" FROM {_PREV_CLEAN} GROUP BY SK_ID_CURR")

_SHARE_COLS = ["NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE", "CHANNEL_TYPE", "NAME_TYPE_SUITE",
               "NAME_YIELD_GROUP", "PRODUCT_COMBINATION", "NAME_PRODUCT_TYPE", "NAME_CLIENT_TYPE"]
PREVIOUS_CATEGORY_SHARES_SQL = f"""
WITH t AS (SELECT SK_ID_CURR, SK_ID_PREV, {", ".join(_SHARE_COLS)} FROM previous_application),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_SHARE_COLS)}))),
v AS (SELECT DISTINCT column_name, value FROM u WHERE value IS NOT NULL),
n AS (SELECT SK_ID_CURR, count(*) AS rows FROM previous_application GROUP BY 1),
c AS (SELECT SK_ID_CURR, column_name, value, count(*) AS k FROM u WHERE value IS NOT NULL GROUP BY ALL)
SELECT n.SK_ID_CURR, v.column_name, v.value, coalesce(c.k, 0) / n.rows AS share
FROM n CROSS JOIN v LEFT JOIN c ON c.SK_ID_CURR = n.SK_ID_CURR AND c.column_name = v.column_name AND c.value = v.value
"""

_MODE = """(SELECT PRODUCT_COMBINATION FROM previous_application WHERE PRODUCT_COMBINATION IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, PRODUCT_COMBINATION ASC LIMIT 1)"""
PREVIOUS_FILL_MISSING_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, coalesce(AMT_CREDIT, 0) AS AMT_CREDIT,
  coalesce(PRODUCT_COMBINATION, {_MODE}) AS PRODUCT_COMBINATION FROM previous_application
"""
PREVIOUS_GAP_FILL_SQL = f"""
SELECT SK_ID_PREV, coalesce(AMT_CREDIT, 0) AS AMT_CREDIT,
  coalesce(PRODUCT_COMBINATION, {_MODE}) AS PRODUCT_COMBINATION FROM previous_application
"""

PREVIOUS_STATUS_BY_TYPE_SQL = """
WITH t AS (SELECT DISTINCT NAME_CONTRACT_TYPE AS contract_type FROM previous_application),
s AS (SELECT DISTINCT NAME_CONTRACT_STATUS AS contract_status FROM previous_application
      WHERE NAME_CONTRACT_STATUS IS NOT NULL),
c AS (SELECT NAME_CONTRACT_TYPE AS contract_type, NAME_CONTRACT_STATUS AS contract_status, count(*) AS k
      FROM previous_application GROUP BY ALL),
g AS (SELECT t.contract_type, s.contract_status, coalesce(c.k, 0) AS count
      FROM t CROSS JOIN s LEFT JOIN c ON c.contract_type IS NOT DISTINCT FROM t.contract_type
        AND c.contract_status = s.contract_status)
SELECT contract_type, contract_status, count, 100.0 * count / sum(count) OVER (PARTITION BY contract_type) AS percent
FROM g WHERE contract_type IS NOT NULL
"""

PREVIOUS_STATUS_TARGET_RATE_SQL = """
WITH r AS (SELECT p.NAME_CONTRACT_STATUS, t.TARGET FROM previous_application p
           JOIN application_train t USING (SK_ID_CURR) WHERE p.NAME_CONTRACT_STATUS IS NOT NULL)
SELECT NAME_CONTRACT_STATUS, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
  avg(TARGET) AS positive_rate FROM r GROUP BY 1
"""

# --------------------------------------------------------------------------- instalments

_INS_ROW = f"""(SELECT *,
  AMT_INSTALMENT - AMT_PAYMENT_GROUPED AS PAYMENT_DIFFERENCE,
  {_div("AMT_INSTALMENT", "AMT_PAYMENT_GROUPED")} AS PAYMENT_RATIO,
  coalesce(PAID_OVER_AMOUNT > 0, false)::INT AS PAID_OVER,
  coalesce(DBD > 0, false)::INT AS LATE_PAYMENT,
  CASE WHEN DBD > 0 THEN {_div("AMT_PAYMENT", "AMT_INSTALMENT")} ELSE 0.0 END AS LATE_PAYMENT_RATIO,
  coalesce(CASE WHEN DBD > 0 THEN {_div("AMT_PAYMENT", "AMT_INSTALMENT")} ELSE 0.0 END > 0.05, false)::INT
    AS SIGNIFICANT_LATE_PAYMENT,
  coalesce(DPD >= 7, false)::INT AS DPD_7, coalesce(DPD >= 15, false)::INT AS DPD_15,
  coalesce(DPD > 0 AND DPD < 120, false)::INT AS INS_IS_DPD_UNDER_120,
  coalesce(DPD >= 120, false)::INT AS INS_IS_DPD_OVER_120
FROM (SELECT *,
  coalesce(sum(AMT_PAYMENT) OVER (PARTITION BY SK_ID_PREV, NUM_INSTALMENT_NUMBER), 0) AS AMT_PAYMENT_GROUPED,
  AMT_PAYMENT - AMT_INSTALMENT AS PAID_OVER_AMOUNT,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD,
  CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT <= 0 THEN 0.0 ELSE DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT END AS DBD
  FROM installments_payments))"""

INSTALLMENT_ROW_FEATURES_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT,
  AMT_PAYMENT, AMT_PAYMENT_GROUPED, PAYMENT_DIFFERENCE, PAYMENT_RATIO, PAID_OVER_AMOUNT, PAID_OVER, DPD, DBD,
  LATE_PAYMENT, LATE_PAYMENT_RATIO, SIGNIFICANT_LATE_PAYMENT, DPD_7, DPD_15, INS_IS_DPD_UNDER_120,
  INS_IS_DPD_OVER_120
FROM {_INS_ROW}
"""

_INS_SPEC = [("DAYS_ENTRY_PAYMENT", "min"), ("DAYS_ENTRY_PAYMENT", "max"), ("DAYS_ENTRY_PAYMENT", "mean"),
             ("AMT_INSTALMENT", "min"), ("AMT_INSTALMENT", "max"), ("AMT_INSTALMENT", "mean"),
             ("AMT_INSTALMENT", "sum"), ("AMT_PAYMENT", "min"), ("AMT_PAYMENT", "max"), ("AMT_PAYMENT", "mean"),
             ("AMT_PAYMENT", "sum"), ("DPD", "max"), ("DPD", "mean"), ("DPD", "var"), ("DBD", "max"),
             ("DBD", "mean"), ("DBD", "var"), ("PAYMENT_DIFFERENCE", "mean"), ("PAYMENT_RATIO", "mean")]
INSTALLMENT_AGGREGATES_SQL = (
    "SELECT SK_ID_CURR, count(*) AS INS_SK_ID_PREV_SIZE, count(DISTINCT SK_ID_PREV) AS INS_SK_ID_PREV_NUNIQUE, "
    + ", ".join(f"{_stat(c, s, 'true')} AS INS_{c}_{s.upper()}" for c, s in _INS_SPEC) + ", "
    + ", ".join(f"{_stat(c, s, 'true')} AS INS_{c}_{s.upper()}" for c, s in [
        ("LATE_PAYMENT", "mean"), ("LATE_PAYMENT", "sum"), ("SIGNIFICANT_LATE_PAYMENT", "mean"),
        ("SIGNIFICANT_LATE_PAYMENT", "sum"), ("LATE_PAYMENT_RATIO", "mean"), ("DPD_7", "mean"),
        ("DPD_15", "mean"), ("PAID_OVER", "mean"), ("INS_IS_DPD_UNDER_120", "mean"),
        ("INS_IS_DPD_UNDER_120", "sum"), ("INS_IS_DPD_OVER_120", "mean"), ("INS_IS_DPD_OVER_120", "sum")])
    + f" FROM {_INS_ROW} GROUP BY SK_ID_CURR")

INSTALLMENT_HORIZON_AGGREGATES_SQL = (
    "SELECT SK_ID_CURR, " + ", ".join(
        ", ".join([_seg(f"count(*) FILTER (WHERE L >= {-30 * h})", f"L >= {-30 * h}") + f" AS INS_{h}M_SK_ID_PREV_SIZE"]
                  + [f"{_stat(c, s, f'L >= {-30 * h}')} AS INS_{h}M_{c}_{s.upper()}" for c, s in _INS_SPEC + [
                      ("LATE_PAYMENT", "mean"), ("SIGNIFICANT_LATE_PAYMENT", "mean"),
                      ("LATE_PAYMENT_RATIO", "mean"), ("DPD_7", "mean"), ("DPD_15", "mean")]])
        for h in (36, 60))
    + f" FROM (SELECT *, max(DAYS_INSTALMENT) OVER (PARTITION BY SK_ID_PREV) AS L FROM {_INS_ROW}) GROUP BY SK_ID_CURR")

LAST_LOAN_INSTALLMENT_STATS_SQL = f"""
WITH r AS {_INS_ROW},
l AS (SELECT SK_ID_CURR, SK_ID_PREV AS LAST_LOAN_SK_ID_PREV FROM r
      QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_INSTALMENT DESC, SK_ID_PREV DESC) = 1)
SELECT l.SK_ID_CURR, l.LAST_LOAN_SK_ID_PREV,
  coalesce(sum(DPD), 0) AS LAST_LOAN_DPD_sum, avg(DPD) AS LAST_LOAN_DPD_mean, max(DPD) AS LAST_LOAN_DPD_max,
  stddev_samp(DPD) AS LAST_LOAN_DPD_std, count(LATE_PAYMENT) AS LAST_LOAN_LATE_PAYMENT_count,
  avg(LATE_PAYMENT) AS LAST_LOAN_LATE_PAYMENT_mean, coalesce(sum(PAID_OVER_AMOUNT), 0) AS LAST_LOAN_PAID_OVER_AMOUNT_sum,
  avg(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_mean, max(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_max,
  min(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_min, stddev_samp(PAID_OVER_AMOUNT) AS LAST_LOAN_PAID_OVER_AMOUNT_std,
  count(PAID_OVER) AS LAST_LOAN_PAID_OVER_count, avg(PAID_OVER) AS LAST_LOAN_PAID_OVER_mean
FROM l JOIN r ON r.SK_ID_CURR = l.SK_ID_CURR AND r.SK_ID_PREV = l.LAST_LOAN_SK_ID_PREV
GROUP BY l.SK_ID_CURR, l.LAST_LOAN_SK_ID_PREV
"""

# --------------------------------------------------------------------------- point-of-sale loans

POS_AGGREGATES_SQL = (
    "SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS POS_SK_ID_PREV_NUNIQUE, "
    "min(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX, "
    "count(*) AS POS_MONTHS_BALANCE_SIZE, max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN, "
    "coalesce(sum(SK_DPD), 0) AS POS_SK_DPD_SUM, var_samp(SK_DPD) AS POS_SK_DPD_VAR, "
    "max(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN, "
    "coalesce(sum(SK_DPD_DEF), 0) AS POS_SK_DPD_DEF_SUM, avg(coalesce(SK_DPD > 0, false)::INT) AS POS_LATE_PAYMENT_MEAN, "
    "min(CNT_INSTALMENT) AS POS_CNT_INSTALMENT_MIN, max(CNT_INSTALMENT) AS POS_CNT_INSTALMENT_MAX, "
    "min(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MIN, "
    "max(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MAX "
    "FROM pos_cash_balance GROUP BY SK_ID_CURR")

POS_STATUS_SHARES_SQL = """
WITH v AS (SELECT DISTINCT NAME_CONTRACT_STATUS FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL
           AND NAME_CONTRACT_STATUS NOT IN ('Canceled', 'Amortized debt', 'XNA')),
n AS (SELECT SK_ID_CURR, count(*) AS rows FROM pos_cash_balance GROUP BY 1),
c AS (SELECT SK_ID_CURR, NAME_CONTRACT_STATUS, count(*) AS k FROM pos_cash_balance GROUP BY ALL)
SELECT n.SK_ID_CURR, v.NAME_CONTRACT_STATUS, coalesce(c.k, 0) / n.rows AS share
FROM n CROSS JOIN v LEFT JOIN c ON c.SK_ID_CURR = n.SK_ID_CURR AND c.NAME_CONTRACT_STATUS = v.NAME_CONTRACT_STATUS
"""

_POS_LOANS = """(SELECT SK_ID_CURR, SK_ID_PREV,
  avg((NAME_CONTRACT_STATUS = 'Completed')::INT) AS completed,
  arg_min(CNT_INSTALMENT, (MONTHS_BALANCE, -CNT_INSTALMENT)) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS first_inst,
  arg_max(CNT_INSTALMENT, (MONTHS_BALANCE, CNT_INSTALMENT)) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS last_inst,
  arg_max(CNT_INSTALMENT_FUTURE, (MONTHS_BALANCE, CNT_INSTALMENT_FUTURE))
    FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS last_fut,
  count(*) FILTER (WHERE SK_DPD > 0) AS late, max(MONTHS_BALANCE) AS last_month
FROM pos_cash_balance GROUP BY SK_ID_CURR, SK_ID_PREV)"""

POS_LOAN_COMPLETION_SQL = f"""
SELECT SK_ID_CURR, coalesce(sum(completed), 0) AS POS_LOAN_COMPLETED_MEAN,
  coalesce(sum(CASE WHEN completed > 0 AND first_inst > last_inst THEN 1.0 ELSE 0.0 END), 0) AS POS_COMPLETED_BEFORE_MEAN,
  coalesce(sum(last_fut), 0) AS POS_REMAINING_INSTALMENTS,
  coalesce(sum(CASE WHEN isnan(last_fut / last_inst) THEN NULL ELSE last_fut / last_inst END), 0)
    AS POS_REMAINING_INSTALMENTS_RATIO
FROM {_POS_LOANS} GROUP BY SK_ID_CURR
"""

POS_RECENT_LOANS_LATENESS_SQL = f"""
SELECT SK_ID_CURR, avg(late) AS LATE_PAYMENT_SUM FROM (SELECT * FROM {_POS_LOANS}
  QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY last_month DESC, SK_ID_PREV DESC) <= 3)
GROUP BY SK_ID_CURR
"""

CONTRACT_STATUS_COUNTS_SQL = """
WITH l AS (SELECT SK_ID_PREV, SK_ID_CURR,
  arg_max(NAME_CONTRACT_STATUS, (MONTHS_BALANCE, NAME_CONTRACT_STATUS)) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL) AS st,
  arg_max(SK_DPD_DEF, (MONTHS_BALANCE, SK_DPD_DEF)) FILTER (WHERE SK_DPD_DEF IS NOT NULL) AS dpd,
  arg_max(CNT_INSTALMENT_FUTURE, (MONTHS_BALANCE, CNT_INSTALMENT_FUTURE)) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS fut
  FROM pos_cash_balance GROUP BY ALL),
a AS (SELECT SK_ID_CURR, sum(coalesce(st = 'Completed', false)::INT) AS c,
        sum(coalesce(dpd > 0 AND fut > 0, false)::INT) AS p, count(*) AS loans FROM l GROUP BY 1)
SELECT 'completed' AS measure, c::INT AS n, count(*) AS applicants, sum(loans)::BIGINT AS loans FROM a GROUP BY 1, 2
UNION ALL
SELECT 'past_due', p::INT, count(*), sum(loans)::BIGINT FROM a GROUP BY 1, 2
"""

TOP_STATUS_COUNTS_SQL = f"""
WITH c AS ({CONTRACT_STATUS_COUNTS_SQL}),
r AS (SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY loans DESC, n ASC)::INT AS rank, n, loans,
        applicants FROM c WHERE measure = 'completed' OR n <> 0)
SELECT * FROM r WHERE (measure = 'completed' AND rank <= 3) OR (measure = 'past_due' AND rank <= 1)
"""

# --------------------------------------------------------------------------- credit cards

CARD_ROW_FEATURES_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
  AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL AS LIMIT_USE,
  AMT_PAYMENT_CURRENT / AMT_INST_MIN_REGULARITY AS PAYMENT_DIV_MIN,
  coalesce(SK_DPD > 0, false)::INT AS LATE_PAYMENT,
  AMT_DRAWINGS_ATM_CURRENT / AMT_CREDIT_LIMIT_ACTUAL AS DRAWING_LIMIT_RATIO,
  AMT_DRAWINGS_ATM_CURRENT + AMT_DRAWINGS_CURRENT + AMT_DRAWINGS_OTHER_CURRENT + AMT_DRAWINGS_POS_CURRENT
    AS AMT_DRAWING_SUM,
  CNT_DRAWINGS_ATM_CURRENT + CNT_DRAWINGS_CURRENT + CNT_DRAWINGS_OTHER_CURRENT + CNT_DRAWINGS_POS_CURRENT
    + CNT_INSTALMENT_MATURE_CUM AS CNT_DRAWING_SUM,
  AMT_BALANCE / (AMT_CREDIT_LIMIT_ACTUAL + 0.00001) AS BALANCE_LIMIT_RATIO,
  AMT_PAYMENT_CURRENT / (AMT_INST_MIN_REGULARITY + 0.0001) AS MIN_PAYMENT_RATIO,
  AMT_PAYMENT_TOTAL_CURRENT - AMT_INST_MIN_REGULARITY AS PAYMENT_MIN_DIFF,
  AMT_PAYMENT_TOTAL_CURRENT / (AMT_INST_MIN_REGULARITY + 0.00001) AS MIN_PAYMENT_TOTAL_RATIO,
  AMT_TOTAL_RECEIVABLE - AMT_RECEIVABLE_PRINCIPAL AS AMT_INTEREST_RECEIVABLE,
  SK_DPD / (SK_DPD_DEF + 0.00001) AS SK_DPD_RATIO
FROM credit_card_balance
"""

CARD_LATEST_BALANCE_SQL = """
SELECT SK_ID_CURR, avg(AMT_BALANCE) AS CC_LAST_AMT_BALANCE_MEAN, max(AMT_BALANCE) AS CC_LAST_AMT_BALANCE_MAX
FROM (SELECT * FROM credit_card_balance
      QUALIFY row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC, AMT_BALANCE DESC NULLS LAST) = 1)
GROUP BY SK_ID_CURR
"""

# --------------------------------------------------------------------------- profiling

_TRAIN_NUMERIC = [f.name for f in table_schema("application_train").fields
                  if f.dataType.simpleString() in ("int", "bigint", "double") and f.name not in ("SK_ID_CURR", "TARGET")]

CATEGORY_COUNTS_BY_TARGET_SQL = f"""
WITH u AS (UNPIVOT (SELECT TARGET, {", ".join(_TRAIN_TEXT)} FROM application_train)
           ON {", ".join(_TRAIN_TEXT)} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, TARGET AS target, count(*) AS count FROM u GROUP BY ALL)
SELECT column_name, value, target, count,
  100.0 * count / sum(count) OVER (PARTITION BY column_name, target) AS percent FROM c
"""

CATEGORY_DEFAULT_RATES_SQL = f"""
WITH u AS (UNPIVOT (SELECT TARGET, {", ".join(_TRAIN_TEXT)} FROM application_train)
           ON {", ".join(_TRAIN_TEXT)} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS count, avg(TARGET) AS rate FROM u GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share, rate,
  row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, count DESC, value ASC)::INT AS rank FROM c
"""

ORGANIZATION_RARE_LUMPED_SQL = """
WITH c AS (SELECT ORGANIZATION_TYPE AS value, count(*) AS count FROM application_train
           WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1),
p AS (SELECT value, count, 100.0 * count / sum(count) OVER () AS percent FROM c)
SELECT value, count, percent FROM p WHERE percent >= 2
UNION ALL
SELECT 'other', coalesce(sum(count) FILTER (WHERE percent < 2), 0), coalesce(sum(percent) FILTER (WHERE percent < 2), 0)
FROM p
"""

NUMERIC_SUMMARY_BY_TARGET_SQL = f"""
WITH t AS (SELECT TARGET, {", ".join(f"{c}::DOUBLE AS {c}" for c in _TRAIN_NUMERIC)} FROM application_train),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_TRAIN_NUMERIC)})))
SELECT column_name, TARGET AS target, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM u GROUP BY ALL
"""

_AMOUNTS4 = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
AMOUNT_BOX_STATS_SQL = f"""
WITH u AS (UNPIVOT (SELECT TARGET, {", ".join(_AMOUNTS4)} FROM application_train)
           ON {", ".join(_AMOUNTS4)} INTO NAME column_name VALUE value),
q AS (SELECT column_name, TARGET, count(*) AS n, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM u GROUP BY ALL),
w AS (SELECT q.column_name, q.TARGET, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lw,
        max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS uw FROM u JOIN q USING (column_name, TARGET)
      GROUP BY ALL)
SELECT q.column_name, q.TARGET AS target, n, q1, median, q3, lw AS lower_whisker, uw AS upper_whisker,
  (SELECT count(*) FROM u WHERE u.column_name = q.column_name AND u.TARGET = q.TARGET
     AND (u.value < lw OR u.value > uw)) AS outliers
FROM q JOIN w USING (column_name, TARGET)
"""

AGE_ECDF_SQL = """
WITH c AS (SELECT DAYS_BIRTH AS value, count(*) AS count FROM application_train WHERE DAYS_BIRTH IS NOT NULL GROUP BY 1),
r AS (SELECT value, count, coalesce(sum(count) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
        sum(count) OVER () AS n FROM c)
SELECT value, count, CASE WHEN n > 1 THEN b / (n - 1) ELSE 0.0 END AS first_position,
  CASE WHEN n > 1 THEN (b + count - 1) / (n - 1) ELSE 0.0 END AS last_position FROM r
"""

_FLAG_COLS = [f.name for f in table_schema("application_train").fields
              if f.name.startswith("FLAG_") and f.dataType.simpleString() == "int"] + [
    "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION", "LIVE_REGION_NOT_WORK_REGION",
    "REG_CITY_NOT_LIVE_CITY", "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY"]
FLAG_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, "
    f"CASE WHEN count({c}) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} = 1) / count({c}) END AS percent_one, "
    f"CASE WHEN count({c}) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} = 0) / count({c}) END AS percent_zero "
    f"FROM application_train" for c in _FLAG_COLS)

EMPLOYMENT_SENTINEL_RATE_SQL = """
SELECT TARGET AS target, count(*) AS rows, count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS sentinel_rows,
  count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) / count(*) AS share,
  (SELECT avg(TARGET) FROM application_train WHERE DAYS_EMPLOYED = 365243) AS target_rate_with,
  (SELECT avg(TARGET) FROM application_train WHERE DAYS_EMPLOYED <> 365243) AS target_rate_without
FROM application_train GROUP BY TARGET
"""

AGE_BAND_DEFAULT_RATE_SQL = """
WITH b AS (SELECT range::DOUBLE AS lower FROM range(20, 70, 5)),
a AS (SELECT -DAYS_BIRTH / 365.0 AS age, TARGET FROM application_train)
SELECT b.lower, b.lower + 5 AS upper, count(a.age) AS rows, avg(a.TARGET) AS target_rate, avg(a.age) AS mean_age
FROM b LEFT JOIN a ON a.age > b.lower AND a.age <= b.lower + 5 GROUP BY b.lower
"""

INCOME_BAND_MEANS_SQL = f"""
WITH b AS (SELECT range::INT AS band FROM range(1, 11)),
a AS (SELECT {_INCOME_BAND} AS band, AMT_INCOME_TOTAL, CNT_CHILDREN, TARGET FROM application_train)
SELECT b.band, count(a.band) AS rows, avg(AMT_INCOME_TOTAL) AS mean_income, avg(CNT_CHILDREN) AS mean_children,
  avg(TARGET) AS target_rate FROM b LEFT JOIN a USING (band) GROUP BY b.band
"""

CREDIT_GOODS_JOINT_HISTOGRAM_SQL = """
WITH d AS (SELECT * FROM application_train WHERE AMT_CREDIT IS NOT NULL AND AMT_GOODS_PRICE IS NOT NULL),
r AS (SELECT min(AMT_CREDIT) xl, max(AMT_CREDIT) xh, min(AMT_GOODS_PRICE) yl, max(AMT_GOODS_PRICE) yh FROM d)
SELECT TARGET AS target,
  CASE WHEN xh = xl THEN 1 ELSE least(floor((AMT_CREDIT - xl) / ((xh - xl) / 30))::INT + 1, 30) END AS x_bin,
  CASE WHEN yh = yl THEN 1 ELSE least(floor((AMT_GOODS_PRICE - yl) / ((yh - yl) / 30))::INT + 1, 30) END AS y_bin,
  count(*) AS count
FROM d, r GROUP BY ALL
"""

MONTHLY_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{name}' AS subset_name, sum(k) AS rows, sum(k) - count(*) AS duplicates, "
    f"count(*) FILTER (WHERE k > 1) AS groups FROM (SELECT count(*) AS k FROM {t} GROUP BY {cols})"
    for t, keys, allcols in [
        (t, k, ", ".join(f.name for f in table_schema(t).fields)) for t, k in [
            ("bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE"]),
            ("pos_cash_balance", ["SK_ID_PREV", "MONTHS_BALANCE"]),
            ("credit_card_balance", ["SK_ID_PREV", "MONTHS_BALANCE"]),
            ("installments_payments", ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER"])]]
    for name, cols in (("all", allcols), (",".join(keys), ", ".join(keys))))

_CLIP8 = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH", "DAYS_EMPLOYED",
          "DAYS_REGISTRATION", "DAYS_ID_PUBLISH"]
_BOUNDS = ("(SELECT " + ", ".join(f"avg({c}) - 3 * stddev_samp({c}) AS lo_{c}, avg({c}) + 3 * stddev_samp({c}) AS hi_{c}"
                                  for c in _CLIP8) + " FROM application_train)")
CLIP_SIGMA_SQL = ("SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE {c}::DOUBLE END AS {c}" for c in _CLIP8)
                  + f" FROM {APPLICANTS}, {_BOUNDS}")
CLIP_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, lo_{c} AS lower, hi_{c} AS upper, "
    f"100.0 * count(*) FILTER (WHERE {c} <= lo_{c}) / count(*) AS pct_low, "
    f"100.0 * count(*) FILTER (WHERE {c} >= hi_{c}) / count(*) AS pct_high "
    f"FROM {APPLICANTS}, {_BOUNDS} GROUP BY ALL" for c in _CLIP8)

STANDARDIZE_SQL = ("SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN sd_{c} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - m_{c}) / sd_{c} END AS {c}"
    for c in _CLIP8) + f" FROM {APPLICANTS}, (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS sd_{c}" for c in _CLIP8) + " FROM application_train)")

_IMPUTED = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE",
            "CNT_FAM_MEMBERS", "DAYS_LAST_PHONE_CHANGE"]
IMPUTE_MEDIAN_SQL = ("SELECT SK_ID_CURR, " + ", ".join(f"coalesce({c}, md_{c}) AS {c}" for c in _IMPUTED)
                     + f" FROM {APPLICANTS}, (SELECT " + ", ".join(f"median({c}) AS md_{c}" for c in _IMPUTED)
                     + " FROM application_train)")

EXT_SOURCE_AUC_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS score_name, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE TARGET = 1) > 0 AND count(*) FILTER (WHERE TARGET <> 1) > 0 THEN
    (sum(r) FILTER (WHERE TARGET = 1) - count(*) FILTER (WHERE TARGET = 1) * (count(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE TARGET = 1) * count(*) FILTER (WHERE TARGET <> 1)) END AS auc
FROM (SELECT TARGET, (rank() OVER (ORDER BY s) + rank() OVER (ORDER BY s) + count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r
      FROM (SELECT TARGET, -({expr}) AS s FROM application_train) WHERE s IS NOT NULL)"""
    for name, expr in [("EXT_SOURCE_1", "EXT_SOURCE_1"), ("EXT_SOURCE_2", "EXT_SOURCE_2"), ("EXT_SOURCE_3", "EXT_SOURCE_3"),
                       ("EXT_MEAN", "list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL))")])

CONTINUOUS_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}{' + 0.0' if t == 'double' else ''}) AS distinct FROM {APPLICANTS} "
    f"HAVING count(DISTINCT {c}) > 500"
    for c, t in [(f.name, f.dataType.simpleString()) for f in table_schema("application_train").fields]
    if c != "SK_ID_CURR")

CARD_LOW_UTILISATION_RATE_SQL = f"""
SELECT t.TARGET AS target, count(*) AS rows,
  count(*) FILTER (WHERE {_div("c.AMT_BALANCE", "c.AMT_CREDIT_LIMIT_ACTUAL + 0.00001")} <= 0.2) AS condition_rows,
  count(*) FILTER (WHERE {_div("c.AMT_BALANCE", "c.AMT_CREDIT_LIMIT_ACTUAL + 0.00001")} <= 0.2) / count(*) AS share
FROM credit_card_balance c JOIN application_train t USING (SK_ID_CURR) GROUP BY t.TARGET
"""

INSTALLMENT_DELAY_BY_TARGET_SQL = f"""
SELECT t.TARGET AS target, count(*) AS rows, avg(r.DPD) AS dpd_mean, avg(r.DPD_7) AS share_dpd_7,
  avg(r.DPD_15) AS share_dpd_15, avg(r.INS_IS_DPD_OVER_120) AS share_dpd_120
FROM {_INS_ROW} r JOIN previous_application p ON p.SK_ID_PREV = r.SK_ID_PREV
JOIN application_train t ON t.SK_ID_CURR = p.SK_ID_CURR GROUP BY t.TARGET
"""

ORACLE_SQL: dict[str, str] = {
    "card_low_utilisation_rate": CARD_LOW_UTILISATION_RATE_SQL,
    "installment_delay_by_target": INSTALLMENT_DELAY_BY_TARGET_SQL,
    "ext_source_features": EXT_SOURCE_FEATURES_SQL,
    "document_flag_features": DOCUMENT_FLAG_FEATURES_SQL,
    "application_credit_ratios": APPLICATION_CREDIT_RATIOS_SQL,
    "ext_source_interactions": EXT_SOURCE_INTERACTIONS_SQL,
    "household_ratios": HOUSEHOLD_RATIOS_SQL,
    "age_income_bands": AGE_INCOME_BANDS_SQL,
    "asset_flag": ASSET_FLAG_SQL,
    "birth_quintile": BIRTH_QUINTILE_SQL,
    "income_by_organization": INCOME_BY_ORGANIZATION_SQL,
    "cohort_group_stats": COHORT_GROUP_STATS_SQL,
    "target_encoding_fit": TARGET_ENCODING_FIT_SQL,
    "bureau_row_features": BUREAU_ROW_FEATURES_SQL,
    "bureau_balance_features": BUREAU_BALANCE_FEATURES_SQL,
    "bureau_active_aggregates": BUREAU_ACTIVE_AGGREGATES_SQL,
    "bureau_recent_aggregates": BUREAU_RECENT_AGGREGATES_SQL,
    "bureau_latest_overdue": BUREAU_LATEST_OVERDUE_SQL,
    "bureau_debt_over_credit": BUREAU_DEBT_OVER_CREDIT_SQL,
    "bureau_duration_group_means": BUREAU_DURATION_GROUP_MEANS_SQL,
    "bureau_category_shares": BUREAU_CATEGORY_SHARES_SQL,
    "bureau_balance_rollup": BUREAU_BALANCE_ROLLUP_SQL,
    "bureau_date_outliers": BUREAU_DATE_OUTLIERS_SQL,
    "largest_overdue_loans": LARGEST_OVERDUE_LOANS_SQL,
    "previous_row_features": PREVIOUS_ROW_FEATURES_SQL,
    "active_loan_repayment": ACTIVE_LOAN_REPAYMENT_SQL,
    "late_loan_features": LATE_LOAN_FEATURES_SQL,
    "approved_refused_aggregates": APPROVED_REFUSED_AGGREGATES_SQL,
    "previous_recent_aggregates": PREVIOUS_RECENT_AGGREGATES_SQL,
    "previous_category_shares": PREVIOUS_CATEGORY_SHARES_SQL,
    "previous_fill_missing": PREVIOUS_FILL_MISSING_SQL,
    "previous_gap_fill": PREVIOUS_GAP_FILL_SQL,
    "previous_status_by_type": PREVIOUS_STATUS_BY_TYPE_SQL,
    "previous_status_target_rate": PREVIOUS_STATUS_TARGET_RATE_SQL,
    "installment_row_features": INSTALLMENT_ROW_FEATURES_SQL,
    "installment_aggregates": INSTALLMENT_AGGREGATES_SQL,
    "installment_horizon_aggregates": INSTALLMENT_HORIZON_AGGREGATES_SQL,
    "last_loan_installment_stats": LAST_LOAN_INSTALLMENT_STATS_SQL,
    "pos_aggregates": POS_AGGREGATES_SQL,
    "pos_status_shares": POS_STATUS_SHARES_SQL,
    "pos_loan_completion": POS_LOAN_COMPLETION_SQL,
    "pos_recent_loans_lateness": POS_RECENT_LOANS_LATENESS_SQL,
    "contract_status_counts": CONTRACT_STATUS_COUNTS_SQL,
    "top_status_counts": TOP_STATUS_COUNTS_SQL,
    "card_row_features": CARD_ROW_FEATURES_SQL,
    "card_latest_balance": CARD_LATEST_BALANCE_SQL,
    "category_counts_by_target": CATEGORY_COUNTS_BY_TARGET_SQL,
    "category_default_rates": CATEGORY_DEFAULT_RATES_SQL,
    "organization_rare_lumped": ORGANIZATION_RARE_LUMPED_SQL,
    "numeric_summary_by_target": NUMERIC_SUMMARY_BY_TARGET_SQL,
    "amount_box_stats": AMOUNT_BOX_STATS_SQL,
    "age_ecdf": AGE_ECDF_SQL,
    "flag_prevalence": FLAG_PREVALENCE_SQL,
    "employment_sentinel_rate": EMPLOYMENT_SENTINEL_RATE_SQL,
    "age_band_default_rate": AGE_BAND_DEFAULT_RATE_SQL,
    "income_band_means": INCOME_BAND_MEANS_SQL,
    "credit_goods_joint_histogram": CREDIT_GOODS_JOINT_HISTOGRAM_SQL,
    "monthly_key_duplicates": MONTHLY_KEY_DUPLICATES_SQL,
    "clip_sigma": CLIP_SIGMA_SQL,
    "clip_report": CLIP_REPORT_SQL,
    "standardize": STANDARDIZE_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "ext_source_auc": EXT_SOURCE_AUC_SQL,
    "continuous_columns": CONTINUOUS_COLUMNS_SQL,
}
