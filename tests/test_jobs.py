"""Jobs without reference SQL, checked against brute-force pandas versions or laws."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from riskfold import jobs

D = data_dir("0.01")


def table(name):
    return pd.read_parquet(os.path.join(D, f"{name}.parquet"))


def _ewm_brute(values, alpha):
    return pd.Series(values, dtype="float64").replace([np.inf, -np.inf], np.nan).ewm(alpha=alpha).mean().to_numpy()


def test_pos_ewm_matches_pandas(spark):
    pos = table("pos_cash_balance")
    got = jobs.pos_ewm_instalments(spark, D).toPandas()
    assert len(got) == len(pos)
    order = (["MONTHS_BALANCE", "CNT_INSTALMENT_FUTURE", "CNT_INSTALMENT"], [True, False, False])
    pos = pos.sort_values(["SK_ID_PREV"] + order[0], ascending=[True] + order[1], na_position="last")
    got = got.sort_values(["SK_ID_PREV"] + order[0], ascending=[True] + order[1], na_position="last")
    by_loan = dict(tuple(got.groupby("SK_ID_PREV", sort=False)))
    for prev, g in pos.groupby("SK_ID_PREV", sort=False):
        s = by_loan[prev]
        for col in ["CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"]:
            want = _ewm_brute(g[col].to_numpy(), 0.6)
            assert np.allclose(s[f"EXP_{col}"].to_numpy(dtype="float64"), want, rtol=1e-9, equal_nan=True)


def test_card_ewm_last_matches_pandas(spark):
    cc = table("credit_card_balance").rename(columns={"AMT_RECIVABLE": "AMT_RECEIVABLE"})
    got = jobs.card_ewm_last(spark, D).toPandas().set_index("SK_ID_CURR")
    for series in ["AMT_BALANCE", "AMT_RECEIVABLE"]:
        rows = []
        for (curr, prev), g in cc.groupby(["SK_ID_CURR", "SK_ID_PREV"]):
            g = g.sort_values(["MONTHS_BALANCE", series], ascending=[True, False], na_position="last")
            e = _ewm_brute(g[series].to_numpy(), 0.7)
            rows += [(curr, m, prev, i, v) for i, (m, v) in enumerate(zip(g["MONTHS_BALANCE"], e))]
        r = pd.DataFrame(rows, columns=["c", "m", "p", "i", "v"]).dropna(subset=["v"])
        last = r.sort_values(["c", "m", "p", "i"]).groupby("c")["v"].last()
        col = got[f"CC_EXP_{series}_LAST"]
        assert np.allclose(col.loc[last.index].to_numpy(), last.to_numpy(), rtol=1e-9)


def test_feature_blocks_have_one_row_per_applicant(spark):
    b = jobs.bureau_features(spark, D)
    assert b.count() == b.select("SK_ID_CURR").distinct().count() == table("bureau")["SK_ID_CURR"].nunique()
    assert len(b.columns) > 170
    ins = jobs.installment_features(spark, D)
    assert len(ins.columns) == 97
    assert ins.count() == table("installments_payments")["SK_ID_CURR"].nunique()


def test_holdout_split_is_reproducible_and_sized(spark):
    a = jobs.holdout_split(spark, D).toPandas().set_index("SK_ID_CURR")["is_validation"]
    b = jobs.holdout_split(spark, D).toPandas().set_index("SK_ID_CURR")["is_validation"]
    n = len(a)
    assert (a == b.loc[a.index]).all()
    assert abs(a.sum() - 0.25 * n) <= 4 * math.sqrt(0.1875 * n) + 1


def test_fit_logistic_matches_newton_solution(spark):
    train = table("application_train")
    cols = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH", "DAYS_EMPLOYED",
            "DAYS_REGISTRATION", "DAYS_ID_PUBLISH"]
    x = train[cols].astype("float64")
    x = x.fillna(x.median())
    x = (x - x.mean()) / x.std(ddof=0)
    X = np.column_stack([x.to_numpy(), np.ones(len(x))])
    y = np.where(train["TARGET"].to_numpy() == 1, 1.0, -1.0)
    w = np.zeros(X.shape[1])
    C = 0.01
    for _ in range(50):
        z = y * (X @ w)
        p = 1 / (1 + np.exp(z))
        grad = w - C * X.T @ (y * p)
        hess = np.eye(len(w)) + C * (X.T * (p * (1 - p))) @ X
        w = w - np.linalg.solve(hess, grad)
    got = jobs.fit_logistic(spark, D).toPandas().set_index("feature")["coefficient"]
    for name, coef in zip(cols + ["intercept"], w):
        assert abs(got[name] - coef) <= max(1e-6, 1e-3 * abs(coef))


def test_payment_quantiles_within_rank_tolerance(spark):
    v = np.sort(table("installments_payments")["AMT_PAYMENT"].dropna().to_numpy())
    n = len(v)
    for r in jobs.payment_amount_quantiles(spark, D).collect():
        assert r["n"] == n
        ranks = np.nonzero(v == r["value"])[0] + 1
        assert any(abs(k - r["p"] * n) <= 0.001 * n + 1 for k in ranks)


def test_score_density_matches_numpy(spark):
    train = table("application_train")
    got = jobs.score_density(spark, D).toPandas()
    vals = train.loc[train["TARGET"] == 0, "EXT_SOURCE_2"].dropna().to_numpy()
    h = vals.std(ddof=1) * len(vals) ** -0.2
    grid = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
    want = np.exp(-(grid[:, None] - vals[None, :]) ** 2 / (2 * h * h)).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    g = got[(got.column_name == "EXT_SOURCE_2") & (got.target == 0)].sort_values("point")
    assert np.allclose(g["x"].to_numpy(), grid) and np.allclose(g["density"].to_numpy(), want, rtol=1e-9)


def test_histograms_match_numpy(spark):
    train = table("application_train")
    got = jobs.amount_histograms(spark, D).toPandas()
    v = train["AMT_CREDIT"].dropna().to_numpy()
    edges = np.linspace(v.min(), v.max(), 51)
    for t in (0, 1):
        counts, _ = np.histogram(train.loc[train["TARGET"] == t, "AMT_CREDIT"].dropna(), bins=edges)
        g = got[(got.column_name == "AMT_CREDIT") & (got.target == t)].sort_values("bin")
        assert g["count"].tolist() == counts.tolist()


def test_profiles_match_pandas(spark):
    bureau = table("bureau")
    schema = jobs.profile_schema(spark, D).toPandas()
    s = schema[schema.table_name == "bureau"].set_index("column_name")
    assert (s["non_null"] == bureau.count()).all() and (s["rows"] == len(bureau)).all()
    card = jobs.profile_cardinality(spark, D).toPandas()
    c = card[card.table_name == "bureau"].set_index("column_name")
    assert (c["distinct"] == bureau.nunique()).all()
    ints = jobs.column_type_compaction(spark, D).toPandas()
    row = ints[(ints.table_name == "bureau") & (ints.column_name == "DAYS_CREDIT")].iloc[0]
    assert row["min"] == bureau["DAYS_CREDIT"].min() and row["narrow_type"] == "smallint"


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_history_sequences_match_plain_loop(spark, batch_rows):
    """Every applicant's entries walked one by one, whatever the batches a group comes in."""
    bureau, previous = table("bureau"), table("previous_application")
    entries = []
    months = table("bureau_balance").merge(bureau[["SK_ID_BUREAU", "SK_ID_CURR"]])
    entries += zip(months.SK_ID_CURR, months.MONTHS_BALANCE * 30, months.STATUS.isin(list("12345")))
    paid = table("installments_payments")
    entries += zip(paid.SK_ID_CURR, paid.DAYS_INSTALMENT, ~(paid.DAYS_ENTRY_PAYMENT <= paid.DAYS_INSTALMENT))
    for name in ("pos_cash_balance", "credit_card_balance"):
        t = table(name)
        entries += zip(t.SK_ID_CURR, t.MONTHS_BALANCE * 30, t.SK_DPD > 0)
    days, history = {}, {}
    for who, day, overdue in entries:
        days[who, day] = days.get((who, day), False) or bool(overdue)
    for (who, day), overdue in days.items():
        history.setdefault(who, []).append((day, 0, 0, overdue))
    for who, day, loan, status in zip(previous.SK_ID_CURR, previous.DAYS_DECISION, previous.SK_ID_PREV,
                                      previous.NAME_CONTRACT_STATUS):
        history.setdefault(who, []).append((day, 1, loan, status))
    for who, day, loan in zip(bureau.SK_ID_CURR, bureau.DAYS_CREDIT, bureau.SK_ID_BUREAU):
        history.setdefault(who, []).append((day, 2, loan, None))

    want = {}
    for who in [*table("application_train").SK_ID_CURR, *table("application_test").SK_ID_CURR]:
        n = approved = refusals = late = most_refusals = most_late = while_overdue = after_refusal = 0
        for _, kind, _, what in sorted(history.get(who, []), key=lambda e: e[:3]):
            if kind == 0:
                late = late + 1 if what else 0
            elif kind == 1:
                n, approved = n + 1, approved + (what == "Approved")
                refusals = refusals + 1 if what == "Refused" else 0
                while_overdue += what == "Refused" and late > 0
            else:
                after_refusal += refusals > 0
            most_refusals, most_late = max(most_refusals, refusals), max(most_late, late)
        want[who] = (n, approved / n if n else None, most_refusals, most_late, while_overdue, after_refusal)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, batch_rows)
    try:
        assert {r[0]: tuple(r)[1:] for r in jobs.apply_per_group(spark, D).collect()} == want
    finally:
        spark.conf.unset(setting)


def test_ingest_rejects_mistyped_column(spark):
    from riskfold.sources import SchemaMismatch, read_table
    from riskfold.sources.schemas import ddl_schema
    with pytest.raises(SchemaMismatch):
        read_table(spark, os.path.join(D, "bureau_balance.parquet"),
                   schema=ddl_schema("SK_ID_BUREAU bigint, MONTHS_BALANCE double, STATUS string"))


def test_training_run_laws(spark):
    report = jobs.train_and_score_report(spark, D)
    run = os.path.dirname(os.path.dirname(report.inputFiles()[0]))
    got = spark.read.parquet(os.path.join(run, "scores")).toPandas()
    test_ids = set(table("application_test")["SK_ID_CURR"])
    assert len(got) == len(test_ids) and set(got["SK_ID_CURR"]) == test_ids
    assert got["TARGET"].notna().all() and got["TARGET"].between(0, 1).all()
    found = {(r["section"], r["item"], r["metric"]): r["value"] for r in report.collect()}
    assert found["model", "all", "cv_auc"] > 0.6
    for want in jobs.clip_report(spark, D).where("column_name in ('AMT_INCOME_TOTAL', 'AMT_CREDIT')").collect():
        for metric in ("lower", "upper", "pct_low", "pct_high"):
            if ("clip", want["column_name"], metric) in found:
                assert found["clip", want["column_name"], metric] == pytest.approx(want[metric])
    assert any(section == "dropped" for section, _, _ in found)


def test_modeling_reads_the_stored_matrix(spark):
    made = jobs.feature_matrix(spark, D)
    assert sorted(jobs.stored_features(spark, D).inputFiles()) == sorted(made.inputFiles())


def test_application_features_group_on_texts(spark):
    block = jobs.application_features(spark, D).toPandas().set_index("SK_ID_CURR").sort_index()
    for job in (jobs.income_by_organization, jobs.cohort_group_stats):
        want = job(spark, D).toPandas().set_index("SK_ID_CURR").sort_index()
        for c in [c for c in want.columns if c in block.columns]:
            assert np.allclose(block[c].astype(float), want[c].astype(float), rtol=1e-9, equal_nan=True), c


def test_label_profile_through_loans(spark):
    got = jobs.label_profile_report(spark, D, "bureau_balance").toPandas()
    months = table("bureau_balance")
    assert {"schema", "numeric", "frequency", "default_rate", "distribution", "correlation"} <= set(got["section"])
    counted = got[(got["section"] == "distribution") & (got["column_name"] == "MONTHS_BALANCE")]
    assert counted["value"].sum() == len(months)
    rows = (months.merge(table("bureau")[["SK_ID_BUREAU", "SK_ID_CURR"]].drop_duplicates(), on="SK_ID_BUREAU")
            .merge(table("application_train")[["SK_ID_CURR", "TARGET"]], on="SK_ID_CURR"))
    r = got.loc[got["section"] == "correlation", "value"].iloc[0]
    assert np.isclose(r, rows["MONTHS_BALANCE"].corr(rows["TARGET"]))
