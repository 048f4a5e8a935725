"""Indicators, share names, column ranges and CSV input, on small made-up tables."""

import math
import random

import pytest
from pyspark.sql.types import StructType

from riskfold.operators.aggregate import share_names
from riskfold.operators.encode import indicator_numbers, sparse_indicators
from riskfold.plans.matrix import BLOCK_COLUMNS, IncompleteMatrix, column_catalogue
from riskfold.sources import SchemaMismatch
from riskfold.sources.csv_records import read_records


@pytest.mark.parametrize("frequent", [10_000, 3])
def test_sparse_indicators(spark, frequent):
    rng = random.Random(2)
    values = ["a", "A", "a ", "", "é", "é", "漢", "\U0001f600", "￿", None] + [f"v{i}" for i in range(3000)]
    rows = [(i, rng.choice(values[:10]), rng.choice(values), "same") for i in range(4000)] + [(7, "a", None, "same")]
    df = spark.createDataFrame(rows, "k long, `a b` string, b string, c string").repartition(5)
    cols = ["a b", "b", "c"]
    numbers = indicator_numbers(df, cols)
    expected = []
    for i, c in enumerate(cols, 1):
        expected += [(c, v) for v in sorted({r[i] for r in rows} - {None}, key=str.encode)] + [(c, None)]
    assert [(r.column_name, r.value) for r in numbers.orderBy("number").collect()] == expected
    number = {pair: i for i, pair in enumerate(expected)}
    found = sparse_indicators(df, "k", cols, numbers, frequent).collect()
    assert {r["size"] for r in found} == {len(expected)}
    assert sorted((r.k, r.positions) for r in found) == sorted(
        (r[0], [number[c, v] for c, v in zip(cols, r[1:])]) for r in rows)


def test_share_names_are_distinct():
    values = ["Family", "family", "Family ", "Other_A", "Other A", "x"]
    names = share_names("NAME_TYPE_SUITE", values, "PREV_")
    assert len({n.lower() for n in names}) == len(values)
    assert names[0] == "PREV_NAME_TYPE_SUITE_Family_MEAN" and names[-1] == "PREV_NAME_TYPE_SUITE_x_MEAN"
    assert share_names("NAME_TYPE_SUITE", values[::-1], "PREV_") == names[::-1]


def test_column_catalogue_misses_nothing():
    schema = StructType()
    for block, n in BLOCK_COLUMNS.items():
        for i in range(n):
            schema.add(f"{block}{i}", "double", metadata={"block": block})
    schema.add("share", "double", metadata={"block": "pos", "source_column": "S", "source_value": "v"})
    assert column_catalogue(schema, {"pos": {"S": ["v"]}})[-1] == ("share", "pos", "S", "v")
    for wrong, shares in ((schema, {"pos": {"S": ["v", "w"]}}), (schema, {}), (StructType(schema.fields[1:]), {"pos": {"S": ["v"]}})):
        with pytest.raises(IncompleteMatrix):
            column_catalogue(wrong, shares)


def test_broken_csv_records(spark, tmp_path):
    """Good rows come back exactly; each deliberately broken record is kept with its text."""
    good = ['1,"a,b",0.1', '2,"say ""hi""\r\nthere ",', '3,"",1.0E300', '4,,-5', '1,"a,b",0.1']
    bad = {'5,"x"': "too_short", '6,"x,y",1.5,x': "too_long", '7,"a\nb",12x': "wrong_type", '8x,"q",1': "wrong_type"}
    (tmp_path / "t.csv").write_bytes("\n".join(["n,text,x", *good[:3], *bad, *good[3:]]).encode() + b"\n")
    schema = StructType.fromDDL("n bigint, text string, x double")
    rows, broken = read_records(spark, str(tmp_path / "t.csv"), schema)
    assert rows.schema.simpleString() == schema.simpleString()
    assert sorted(map(tuple, rows.collect())) == [(1, "a,b", 0.1), (1, "a,b", 0.1), (2, 'say "hi"\r\nthere ', None), (3, "", 1e300),
                                                  (4, None, -5.0)]
    assert {r.record: r.reason for r in broken.collect()} == bad
    with pytest.raises(SchemaMismatch, match="missing column y"):
        read_records(spark, str(tmp_path / "t.csv"), StructType.fromDDL("n bigint, y int"))
