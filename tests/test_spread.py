"""Steps that hold their rows in memory get more tasks as tables grow, and small groups share their batches."""

import numpy as np
from pyspark.sql import functions as F

from riskfold import session
from riskfold.operators.grouped import apply_per_group
from riskfold.plans import pos_cash as pc


def test_loans_are_dealt_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    pos = spark.range(3000).select(
        (F.col("id") % 70).alias("SK_ID_CURR"), (F.col("id") % 300).alias("SK_ID_PREV"), (-F.col("id") % 90).cast("int").alias("MONTHS_BALANCE"),
        F.lit(12.0).alias("CNT_INSTALMENT"), F.lit(3.0).alias("CNT_INSTALMENT_FUTURE"))
    smoothed = pc.with_smoothed(pos)
    assert smoothed.rdd.getNumPartitions() == 30
    assert smoothed.where("abs(EXP_CNT_INSTALMENT - 12) + abs(EXP_CNT_INSTALMENT_FUTURE - 3) < 1e-9").count() == 3000


def test_arrays_per_group_in_order(spark):
    """Groups come whole and in order, the one without a key too, wherever batches end."""
    rows = [(None if k == 0 else k, i) for k in range(40) for i in range(k % 7 + 1)]
    df = spark.createDataFrame(rows[::-1], "k long, i long").repartition(3)

    def func(parts):
        parts = list(parts)
        key, i = parts[0]["k"][0], np.concatenate([p["i"] for p in parts])
        return (None if np.isnan(key) else int(key)), len(i), bool((np.diff(i) == 1).all())

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, 3)
    try:
        got = apply_per_group(df, ["k"], func, "k long, n long, ordered boolean", ["i"], arrays=True).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(map(tuple, got), key=str) == sorted([(k or None, k % 7 + 1, True) for k in range(40)], key=str)
