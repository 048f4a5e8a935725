"""What jobs of :mod:`riskfold.monitoring` return, stated as DuckDB SQL over the source tables."""

STATUS_ROLL_RATES_SQL = """
WITH t AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance)
SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS moves,
  count(DISTINCT a.SK_ID_BUREAU) AS loans, count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS share
FROM t a JOIN t b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
GROUP BY a.STATUS, b.STATUS
"""

_TO_APPLICANT = """
SELECT '{table}' AS child_table, 'SK_ID_CURR' AS key_column, 'applicants' AS parent_table, count(*) AS rows,
  count(*) FILTER (o) AS orphan_rows, count(DISTINCT SK_ID_CURR) FILTER (o) AS orphan_keys, 0 AS conflict_rows
FROM (SELECT SK_ID_CURR, SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train
  UNION ALL SELECT SK_ID_CURR FROM application_test) AS o FROM {table})
"""
_TO_LOAN = """
SELECT '{table}' AS child_table, 'SK_ID_PREV' AS key_column, 'previous_application' AS parent_table, count(*) AS rows,
  count(*) FILTER (p.SK_ID_PREV IS NULL) AS orphan_rows,
  count(DISTINCT c.SK_ID_PREV) FILTER (p.SK_ID_PREV IS NULL) AS orphan_keys,
  count(*) FILTER (p.SK_ID_CURR <> c.SK_ID_CURR) AS conflict_rows
FROM {table} c LEFT JOIN (SELECT DISTINCT SK_ID_PREV, SK_ID_CURR FROM previous_application) p USING (SK_ID_PREV)
"""
_WITH_LOANS = ["installments_payments", "pos_cash_balance", "credit_card_balance"]
HISTORY_LINK_CHECK_SQL = " UNION ALL ".join(
    [_TO_APPLICANT.format(table=t) for t in ["bureau", "previous_application", *_WITH_LOANS]]
    + [_TO_LOAN.format(table=t) for t in _WITH_LOANS]
    + ["""
SELECT 'bureau_balance', 'SK_ID_BUREAU', 'bureau', count(*), count(*) FILTER (o),
  count(DISTINCT SK_ID_BUREAU) FILTER (o), 0
FROM (SELECT SK_ID_BUREAU, SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau) AS o FROM bureau_balance)
"""])

_SHAPE = """count({c}) AS {c}_count, median({c}) AS {c}_median,
  CASE WHEN count({c}) = count(*) THEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS {c}_iqr,
  CASE WHEN count({c}) = count(*) AND min({c}) < max({c}) THEN avg(({c} - {c}_m) ** 3) / avg(({c} - {c}_m) ** 2) ** 1.5
    END AS {c}_skew,
  CASE WHEN count({c}) = count(*) AND min({c}) < max({c}) THEN avg(({c} - {c}_m) ** 4) / avg(({c} - {c}_m) ** 2) ** 2 - 3
    END AS {c}_kurt"""
INSTALLMENT_SHAPE_STATS_SQL = f"""
WITH v AS (SELECT SK_ID_CURR, CASE WHEN DAYS_ENTRY_PAYMENT < DAYS_INSTALMENT THEN 0
    ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD, AMT_PAYMENT - AMT_INSTALMENT AS PAID_OVER_AMOUNT
  FROM installments_payments),
m AS (SELECT *, avg(DPD) OVER g AS DPD_m, avg(PAID_OVER_AMOUNT) OVER g AS PAID_OVER_AMOUNT_m
  FROM v WINDOW g AS (PARTITION BY SK_ID_CURR))
SELECT SK_ID_CURR, {_SHAPE.format(c='DPD')}, {_SHAPE.format(c='PAID_OVER_AMOUNT')} FROM m GROUP BY SK_ID_CURR
"""

PREVIOUS_DAY_HISTOGRAMS_SQL = """
WITH v AS (
  SELECT column_name, TARGET AS target, value FROM (
    SELECT TARGET, p.DAYS_DECISION::DOUBLE AS DAYS_DECISION, p.DAYS_FIRST_DRAWING, p.DAYS_FIRST_DUE, p.DAYS_LAST_DUE,
      p.DAYS_LAST_DUE_1ST_VERSION, p.DAYS_TERMINATION
    FROM previous_application p JOIN application_train t USING (SK_ID_CURR))
  UNPIVOT (value FOR column_name IN (DAYS_DECISION, DAYS_FIRST_DRAWING, DAYS_FIRST_DUE, DAYS_LAST_DUE,
    DAYS_LAST_DUE_1ST_VERSION, DAYS_TERMINATION))
  WHERE value <> 365243),
s AS (SELECT column_name, target, count(*) AS n, min(value) AS low, max(value) - min(value) AS r,
    quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM v GROUP BY ALL),
b AS (SELECT *, CASE WHEN r = 0 THEN 1 ELSE ceil(greatest(log2(n) + 1,
    CASE WHEN iqr > 0 THEN r * n ** (1 / 3) / (2 * iqr) ELSE 0 END)) END::BIGINT AS bins FROM s),
x AS (SELECT column_name, target, bins, low, r, CASE WHEN r = 0 THEN 1
    ELSE least(floor((value - low) * bins / r) + 1, bins) END::BIGINT AS bin FROM v JOIN b USING (column_name, target))
SELECT column_name, target, bin, bins, low + (bin - 1) * r / bins AS lower, low + bin * r / bins AS upper,
  count(*) AS count FROM x GROUP BY ALL
"""
