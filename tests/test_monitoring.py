import glob
import os

import numpy as np
import pandas as pd
import pytest

from conftest import DATA_ROOT, data_dir
from oracle import compare, duck_frame
from riskfold import monitoring
from riskfold import monitoring_sql as sql

ODD = os.path.join(DATA_ROOT, "odd")
FOLDERS = [data_dir("0.01"), pytest.param(ODD, marks=pytest.mark.skipif(
    not os.path.isdir(ODD), reason="odd-rows tables not present"))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, text", [
    (monitoring.status_roll_rates, sql.STATUS_ROLL_RATES_SQL),
    (monitoring.history_link_check, sql.HISTORY_LINK_CHECK_SQL),
    (monitoring.installment_shape_stats, sql.INSTALLMENT_SHAPE_STATS_SQL),
    (monitoring.previous_day_histograms, sql.PREVIOUS_DAY_HISTOGRAMS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, job, text, folder):
    assert compare(job(spark, folder).toPandas(), duck_frame(text, folder)) == []


def test_quarantine_holds_every_broken_row(spark, tmp_path):
    report = monitoring.check_links(spark, data_dir("0.01"), str(tmp_path / "q")).toPandas()
    broken = report[report.child_table == "bureau_balance"].orphan_rows.sum()
    rows = spark.read.parquet(str(tmp_path / "q" / "bureau_balance.parquet"))
    assert rows.count() == broken > 0
    assert [r.reasons for r in rows.select("reasons").distinct().collect()] == [["SK_ID_BUREAU is not in bureau"]]
    assert len(glob.glob(str(tmp_path / "q" / "*.parquet"))) == 6


def test_drift_matches_brute_force(spark):
    got = monitoring.applicant_drift(spark, data_dir("0.01")).toPandas().set_index("column_name")
    a, b = (pd.read_parquet(os.path.join(data_dir("0.01"), f"application_{t}.parquet")) for t in ("train", "test"))
    assert set(got.index) == set(b.columns) - {"SK_ID_CURR"}
    for c in got.index:
        x, y = a[c].dropna(), b[c].dropna()
        assert got.missing_labelled[c] == pytest.approx(a[c].isna().mean())
        assert got.missing_scored[c] == pytest.approx(b[c].isna().mean())
        if x.dtype.kind in "if":
            at = np.union1d(x, y)
            share = [np.searchsorted(np.sort(s), at, "right") / len(s) for s in (x, y)]
            want = np.abs(share[0] - share[1]).max()
        else:
            want = x.value_counts(normalize=True).sub(y.value_counts(normalize=True), fill_value=0).abs().sum() / 2
        assert got.distance[c] == pytest.approx(want, abs=1e-9), c


def test_drift_without_values(spark):
    schema = "x double, t string"
    full = spark.createDataFrame([(1.0, "a"), (None, "a ")], schema)
    got = {r.column_name: r for r in monitoring.table_drift(full, spark.createDataFrame([(None, None)], schema)).collect()}
    assert got["x"].distance is None and got["t"].distance is None
    assert (got["x"].missing_labelled, got["x"].missing_scored) == (0.5, 1.0)
    got = monitoring.table_drift(full, spark.createDataFrame([], schema)).collect()
    assert all(r.distance is None and r.missing_scored is None for r in got) and len(got) == 2
