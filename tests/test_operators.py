"""Operators on small frames built here, including awkward rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators.aggregate import Segment, aggregate_segments, aggregate_spec, category_shares_long
from riskfold.operators.encode import DuplicateEdges, bin_edges, bin_quantiles, fit_target_encoding
from riskfold.operators.profile import correlation_matrix, ecdf, histogram, roc_auc
from riskfold.operators.sequence import aggregate_latest_entity, latest_row

INF = float("inf")


def test_aggregate_rules(spark):
    rows = [(1, None), (1, None), (2, 1.0), (2, None), (3, 1.0), (3, INF), (3, 2.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "k int, x double")
    spec = {"x": ["sum", "mean", "size", "count", "nunique", "var", "max"]}
    got = {r["k"]: r for r in aggregate_spec(df, "k", spec).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["x_SUM"], got[1]["x_MEAN"], got[1]["x_SIZE"], got[1]["x_COUNT"], got[1]["x_NUNIQUE"]) == \
        (0.0, None, 2, 0, 0)
    assert got[2]["x_VAR"] is None
    assert got[3]["x_SUM"] == INF and got[3]["x_MEAN"] == INF and got[3]["x_MAX"] == INF and got[3]["x_VAR"] is None


def test_segment_without_rows_is_missing(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "b", 3.0)], "k int, s string, x double")
    out = aggregate_segments(df, "k", [Segment("A_", {"x": ["sum", "size"]}, F.col("s") == "a")])
    got = {r["k"]: (r["A_x_SUM"], r["A_x_SIZE"]) for r in out.collect()}
    assert got == {1: (1.0, 1), 2: (None, None)}


def test_last_skips_missing_values(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, None)], "k int, t int, x double")
    got = aggregate_spec(df, "k", {"x": ["last"]}, order=F.col("t")).first()["x_LAST"]
    assert got == 1.0


def test_quantile_bins_and_duplicate_edges(spark):
    vals = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x int")
    got = [r["q"] for r in bin_quantiles(df, "x", 5, "q").orderBy("i").collect()]
    assert got == [0, 0, 0, 0, 2, 2, 3, 3, 4, 4]
    dup = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 1, 1, 2])], "i int, x int")
    with pytest.raises(DuplicateEdges):
        bin_quantiles(dup, "x", 5, "q")


def test_fixed_bins_are_closed_on_the_chosen_side(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (20.0,), (None,)], "x double")
    left = [r[0] for r in df.select(bin_edges("x", [0, 10, 20], [1, 2], "left")).collect()]
    right = [r[0] for r in df.select(bin_edges("x", [0, 10, 20], [1, 2], "right")).collect()]
    assert left == [1, 2, None, None]
    assert right == [None, 1, 2, None]


def test_target_encoding_smoothing(spark):
    # Made-up labels: value "a" seen 30 times, "b" once, plus missing values.
    rows = [("a", i % 2) for i in range(30)] + [("b", 1)] + [(None, 0)] * 3
    df = spark.createDataFrame(rows, "c string, y int")
    got = {r["value"]: r for r in fit_target_encoding(df, ["c"], "y").collect()}
    prior = 16 / 34
    w = 1 / (1 + math.exp(-(30 - 20) / 10))
    assert math.isclose(got["a"]["encoded"], w * 0.5 + (1 - w) * prior)
    assert math.isclose(got["b"]["encoded"], prior)
    assert got[None]["n"] == 3


def test_latest_row_and_latest_entity(spark):
    df = spark.createDataFrame([(1, 10, 5, 1.0), (1, 11, 5, 2.0), (1, 10, 3, 7.0), (2, 20, 1, None)],
                               "k int, e int, t int, x double")
    assert {r["k"]: r["x"] for r in latest_row(df, ["k"], ["t", "e"], ["e", "x"]).collect()} == {1: 2.0, 2: None}
    out = aggregate_latest_entity(df, "k", "e", "t", [F.sum("x").alias("s")], entity_out="E")
    assert {r["k"]: (r["E"], r["s"]) for r in out.collect()} == {1: (11, 2.0), 2: (20, None)}


def test_category_shares_long_keeps_zero_shares(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (2, "y")], "k int, c string")
    got = {(r["k"], r["value"]): r["share"] for r in
           category_shares_long(df, "k", ["c"], {"c": ["x", "y"]}).collect()}
    assert got == {(1, "x"): 0.5, (1, "y"): 0.0, (2, "x"): 0.0, (2, "y"): 1.0}


def test_ecdf_and_auc_match_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 300, 2000)
    y = (rng.random(2000) < 0.3).astype(int)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(x, y)], "x long, y int")
    n = len(x)
    s = np.sort(x)
    for r in ecdf(df, "x").collect():
        pos = np.nonzero(s == r["value"])[0]
        assert r["count"] == len(pos)
        assert math.isclose(r["first_position"], pos[0] / (n - 1))
        assert math.isclose(r["last_position"], pos[-1] / (n - 1))
    _, _, auc = roc_auc(df, "y", "x")
    pos_s, neg_s = x[y == 1], x[y == 0]
    brute = ((pos_s[:, None] > neg_s[None, :]).sum() + 0.5 * (pos_s[:, None] == neg_s[None, :]).sum()) / (
        len(pos_s) * len(neg_s))
    assert math.isclose(auc, brute, rel_tol=1e-12)


def test_correlation_matches_pandas_pairwise(spark):
    import pandas as pd
    rng = np.random.default_rng(1)
    a = rng.normal(size=500)
    b = a * 0.5 + rng.normal(size=500)
    c = np.full(500, 3.0)
    a[::7] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in pdf.to_numpy()],
                               "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got[("a", "b")], pdf["a"].corr(pdf["b"]), rel_tol=1e-9)
    assert got[("a", "c")] is None and got[("b", "c")] is None


def test_histogram_includes_empty_bins(spark):
    df = spark.createDataFrame([(0.0, 0), (10.0, 0), (10.0, 1)], "x double, y int")
    rows = histogram(df, ["x"], 5, by="y").collect()
    assert len(rows) == 10
    assert sum(r["count"] for r in rows if r["y"] == 0) == 2
    assert [r["count"] for r in rows if r["y"] == 1 and r["bin"] == 5] == [1]


def test_derive_operators(spark):
    from riskfold.operators.derive import (
        combine_flags, delay_features, interest_features, linear_features, ratio_features,
    )
    df = spark.createDataFrame([(1.0, 0.0, "Y", "N", 10.0, 3.0), (0.0, 0.0, "N", "x", None, 5.0)],
                               "a double, b double, car string, home string, due double, paid double")
    r = ratio_features(df, {"q": ("a", "b", 0.0)}, on_zero="inf").select("q").collect()
    assert [x[0] for x in r] == [INF, None]
    lin = linear_features(df, {"s": {"a": 2, "due": 1}}).select("s").collect()
    assert [x[0] for x in lin] == [12.0, None]
    flags = combine_flags(df, ["car", "home"], "code").select("code").collect()
    assert [x[0] for x in flags] == [1, None]
    d = delay_features(df, "due", "paid").select("DPD", "DBD").collect()
    assert tuple(d[0]) == (0.0, 7.0) and tuple(d[1]) == (None, None)
    loan = spark.createDataFrame([(1000.0, 110.0, 10.0)], "p double, a double, n double")
    i = interest_features(loan, "p", "a", "n").first()
    assert math.isclose(i["AMT_INTEREST"], 100.0) and math.isclose(i["SIMPLE_INTERESTS"], 0.01)


def test_top_k_and_split(spark):
    from riskfold.operators.setops import split_labelled, stack_tables, top_k
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 7.0), (4, None)], "k int, v double")
    got = top_k(df.where("v is not null"), [F.col("v").desc(), F.col("k").asc()], 2).collect()
    assert [(r["k"], r["rank"]) for r in got] == [(2, 1), (3, 2)]
    both = stack_tables([spark.createDataFrame([(1, 1)], "k int, y int"), spark.createDataFrame([(2,)], "k int")])
    lab, unlab, feats = split_labelled(both, "y", "k")
    assert lab.count() == 1 and unlab.count() == 1 and feats == []


def test_shares_of_very_many_categories(spark):
    df = spark.range(120_000).selectExpr("id % 2 as k", "cast(id as string) as c")
    got = category_shares_long(df, "k", ["c"]).selectExpr("count(*)", "count_if(share > 0)", "sum(share)").first()
    assert got[:2] == (240_000, 120_000) and abs(got[2] - 2) < 1e-6


def test_large_encodings_equal_small_ones(spark, monkeypatch):
    from riskfold.operators import encode
    df = spark.createDataFrame([("a", 1), ("a", 0), (None, 1), ("b", 0)] * 15 + [("c", 1)], "c string, y int")
    table = encode.fit_target_encoding(df, ["c"], "y")
    seen = df.unionByName(spark.createDataFrame([("new", 0)], df.schema))
    want = sorted(r[0] for r in encode.apply_target_encoding(seen, table, ["c"]).collect())
    monkeypatch.setattr(encode, "LITERAL_LEVELS", 1)
    assert sorted(r[0] for r in encode.apply_target_encoding(seen, table, ["c"]).collect()) == pytest.approx(want)
