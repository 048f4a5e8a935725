"""Values of the per-applicant feature blocks against plain pandas over the same tables."""

import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from riskfold import jobs

D = data_dir("0.001")
OPEN = 365243


def table(name):
    return pd.read_parquet(os.path.join(D, f"{name}.parquet"))


def approved_loans():
    prev = table("previous_application")
    return prev[prev.NAME_CONTRACT_STATUS == "Approved"]


def with_paid(loans):
    paid = table("installments_payments").groupby("SK_ID_PREV")["AMT_PAYMENT"].sum()
    return loans.assign(AMT_PAYMENT=loans.SK_ID_PREV.map(paid))


def assert_equal(found, **columns):
    """Each named column equals the series of wanted values; applicants without one have no value."""
    found = found.toPandas().set_index("SK_ID_CURR")
    for name, want in columns.items():
        assert want.notna().any(), name
        assert set(want.dropna().index) <= set(found.index), name
        np.testing.assert_allclose(found[name].astype(float), want.astype(float).reindex(found.index), rtol=1e-9, err_msg=name)


@pytest.mark.parametrize("job", [jobs.active_loan_features, jobs.previous_application_features])
def test_active_loans(spark, job):
    loans = approved_loans()
    loans = with_paid(loans[loans.DAYS_LAST_DUE == OPEN])
    loans["REMAINING_DEBT"] = loans.AMT_CREDIT - loans.AMT_PAYMENT
    g = loans.groupby("SK_ID_CURR")
    credit = g.AMT_CREDIT.sum()
    assert_equal(job(spark, D), PREV_ACTIVE_AMT_CREDIT_SUM=credit, PREV_ACTIVE_DAYS_DECISION_MIN=g.DAYS_DECISION.min(),
                 PREV_ACTIVE_REMAINING_DEBT_MAX=g.REMAINING_DEBT.max(),
                 TOTAL_REPAYMENT_RATIO=(g.AMT_PAYMENT.sum() / credit))


def test_approved_loans(spark):
    g = approved_loans().groupby("SK_ID_CURR")
    assert_equal(jobs.previous_application_features(spark, D), APPROVED_AMT_CREDIT_MIN=g.AMT_CREDIT.min(),
                 APPROVED_AMT_CREDIT_MEAN=g.AMT_CREDIT.mean(), APPROVED_AMT_ANNUITY_MAX=g.AMT_ANNUITY.max())


def test_point_of_sale_loans(spark):
    pos = table("pos_cash_balance")
    g = pos.groupby("SK_ID_CURR")
    loans = pos.assign(late=pos.SK_DPD > 0).groupby(["SK_ID_CURR", "SK_ID_PREV"]).agg(
        late=("late", "sum"), last=("MONTHS_BALANCE", "max")).reset_index()
    newest = loans.sort_values(["last", "SK_ID_PREV"], ascending=False).groupby("SK_ID_CURR").head(3)
    assert_equal(jobs.pos_cash_features(spark, D), POS_SK_DPD_MAX=g.SK_DPD.max(), POS_SK_DPD_VAR=g.SK_DPD.var(),
                 POS_MONTHS_BALANCE_SIZE=g.size(), LATE_PAYMENT_SUM=newest.groupby("SK_ID_CURR").late.mean())


def test_credit_cards(spark):
    cards = table("credit_card_balance")
    g = cards.groupby("SK_ID_CURR")
    newest = cards.sort_values(["MONTHS_BALANCE", "AMT_BALANCE"], na_position="first").groupby("SK_ID_PREV").tail(1)
    assert_equal(jobs.credit_card_features(spark, D), CC_AMT_BALANCE_SUM=g.AMT_BALANCE.sum(),
                 CC_AMT_DRAWINGS_ATM_CURRENT_MEAN=g.AMT_DRAWINGS_ATM_CURRENT.mean(),
                 CC_LAST_AMT_BALANCE_MEAN=newest.groupby("SK_ID_CURR").AMT_BALANCE.mean())


def test_ratios_across_tables(spark):
    applicants = pd.concat([table("application_train"), table("application_test")]).set_index("SK_ID_CURR")
    credit = approved_loans().groupby("SK_ID_CURR").AMT_CREDIT
    paid = table("installments_payments").groupby("SK_ID_CURR").AMT_PAYMENT
    opened = table("bureau").groupby("SK_ID_CURR").DAYS_CREDIT
    assert_equal(jobs.cross_table_ratios(spark, D), CURRENT_TO_APPROVED_CREDIT_MIN_RATIO=credit.min() / applicants.AMT_CREDIT,
                 PAYMENT_MAX_TO_ANNUITY_RATIO=paid.max() / applicants.AMT_ANNUITY,
                 DAYS_CREDIT_MEAN_TO_BIRTH=opened.mean() / applicants.DAYS_BIRTH)


def test_missing_values(spark):
    found = jobs.profile_missing(spark, D).toPandas()
    for name in ("bureau", "installments_payments"):
        missing = table(name).isna().sum()
        rows = found[found.table_name == name].sort_values("rank")
        assert dict(zip(rows.column_name, rows.missing)) == missing[missing > 0].to_dict()
        assert rows.missing.is_monotonic_decreasing
        assert np.allclose(rows.percent, rows.missing * 100 / len(table(name)))
