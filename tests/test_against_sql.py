"""Every job with reference SQL returns what the SQL returns (sf0.01 and the odd-rows tables)."""

import os

import pytest

from conftest import DATA_ROOT, data_dir
from oracle import compare, duck_frame
from riskfold import jobs
from riskfold.plans.oracle_sql import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name):
    d = data_dir("0.01")
    got = getattr(jobs, name)(spark, d).toPandas()
    assert compare(got, duck_frame(ORACLE_SQL[name], d)) == []


ODD = os.path.join(DATA_ROOT, "..", "odd") if not os.path.isdir(os.path.join(DATA_ROOT, "odd")) else \
    os.path.join(DATA_ROOT, "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="odd-rows tables not present")
@pytest.mark.parametrize("name", ["bureau_active_aggregates", "installment_aggregates", "previous_row_features",
                                  "pos_loan_completion", "card_row_features", "target_encoding_fit",
                                  "previous_category_shares", "monthly_key_duplicates"])
def test_job_matches_sql_on_odd_rows(spark, name):
    got = getattr(jobs, name)(spark, ODD).toPandas()
    assert compare(got, duck_frame(ORACLE_SQL[name], ODD)) == []
