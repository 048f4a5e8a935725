"""Column helpers against hand-computed values."""

import math

from pyspark.sql import functions as F

from riskfold.functions import ieee_div
from riskfold.operators.sequence import ewm_mean

INF = float("inf")


def test_ieee_division(spark):
    rows = [(1.0, 0.0), (1.0, -0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (INF, INF), (2.0, 4.0), (3.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(ieee_div("a", "b")).collect()]
    assert got == [INF, -INF, -INF, None, None, None, 0.5, None]


def test_ewm_skips_missing_and_infinite_values(spark):
    values = [None, 1.0, None, 3.0, INF, 5.0]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "k int, t int, x double")
    got = [r["e"] for r in ewm_mean(df, ["k"], [F.col("t")], ["x"], 0.6, ["e"]).orderBy("t").collect()]
    expected = [None, 1.0, 1.0, 2.724138, 2.724138, 4.643725]
    for g, e in zip(got, expected):
        assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-6)


def test_ewm_matches_pandas_on_long_series(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    x[rng.random(300) < 0.2] = np.nan
    df = spark.createDataFrame([(1, i, None if np.isnan(v) else float(v)) for i, v in enumerate(x)],
                               "k int, t int, x double")
    got = np.array([r["e"] if r["e"] is not None else np.nan
                    for r in ewm_mean(df, ["k"], [F.col("t")], ["x"], 0.7, ["e"]).orderBy("t").collect()])
    want = pd.Series(x).ewm(alpha=0.7).mean().to_numpy()
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12, equal_nan=True)


def test_ewm_keeps_a_huge_old_value(spark):
    import pandas as pd
    from riskfold.operators.sequence import ewm_final
    x = [1e30] + [0.0] * 50 + [None] * 400 + [0.0] * 3
    df = spark.createDataFrame(list(enumerate(x)), "t int, x double").withColumn("k", F.lit(1))
    want = pd.Series(x, dtype="float64").ewm(alpha=0.7).mean().to_numpy()
    got = [r.e for r in ewm_mean(df, ["k"], [F.col("t")], ["x"], 0.7, ["e"]).orderBy("t").collect()]
    assert all(math.isclose(g, e, rel_tol=1e-6) for g, e in zip(got[:451], want[:451]))
    last = ewm_final(df.where("t <= 450"), ["k"], "t", ["x"], 0.7, ["e"], newest="t").first()
    assert last.t == 450 and math.isclose(last.e, want[450], rel_tol=1e-6)
