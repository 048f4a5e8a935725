"""Readers for the source tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from riskfold.functions.arith import clean
from riskfold.sources.schemas import CREDIT_TABLES, table_schema


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with another type."""


def check_schema(found: StructType, declared: StructType, label: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present as declared."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               columns: Sequence[str] | None = None, limit: int | None = None,
               fmt: str = "parquet", nan_as_null: bool = True) -> DataFrame:
    """Scan one table.

    * ``schema``: declared types; the file is checked against it and read with it,
      so nothing is inferred and a mistyped column fails the read.
    * ``columns``: projection, pushed into the scan.
    * ``limit``: optional row cap for quick looks (never used by the jobs).
    * ``nan_as_null``: floating NaN becomes NULL so every statistic skips it.
    * ``fmt``: ``parquet`` or ``csv`` (headered).
    """
    if fmt == "csv":
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        df = reader.csv(path)
    else:
        if schema is not None:
            check_schema(spark.read.parquet(path).schema, schema, path)
            df = spark.read.schema(schema).parquet(path)
        else:
            df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    if nan_as_null:
        df = df.select(*[
            clean(f.name).cast(f.dataType).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ])
    if limit is not None:
        df = df.limit(limit)
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str,
         columns: Sequence[str] | None = None) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared schema."""
    schema = table_schema(name) if name in CREDIT_TABLES else None
    return read_table(spark, table_path(data_dir, name), schema=schema, columns=columns)
