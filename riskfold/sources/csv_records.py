"""CSV input that may hold broken records: typed rows from the good ones, the rest kept apart."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskfold.session import cut_lineage
from riskfold.sources.tables import SchemaMismatch

# Quotes are doubled inside quoted text; an unquoted empty field is null, a quoted one is empty text.
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
BROKEN = "_broken_record"


def count_fields(record: Column | str) -> Column:
    """Number of fields of a record's text: separators outside quotes, and one."""
    return F.length(F.regexp_replace(F.regexp_replace(record, '"[^"]*+"', ""), "[^,]++", "")) + 1


def read_records(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Good rows of a CSV table with the declared types, and ``reason, record`` of all others.

    A record is good if it has as many fields as the header and each is null or of its column's type.
    The reasons are ``too_short``, ``too_long`` and ``wrong_type``; ``record`` is the unchanged text.
    Columns are matched by the header's names; one that lacks a declared column raises
    :class:`SchemaMismatch`.  Text may hold separators, quotes and line breaks, so each file is read by
    one task: write large tables as many files.
    """
    header = spark.read.options(**CSV_FORMAT).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise SchemaMismatch(f"{path}: missing column {', '.join(missing)}")
    declared = {f.name: f for f in schema.fields}
    found = StructType([StructField(c, declared[c].dataType if c in declared else StringType()) for c in header])
    # The parsed table is written once: both results and every count read the same rows.
    # Spark tells a null field from empty text only if null has a text of its own, which no field has.
    parsed = cut_lineage(spark.read.options(**CSV_FORMAT, columnNameOfCorruptRecord=BROKEN, nullValue=f"null {uuid.uuid4()}")
                         .schema(found.add(BROKEN, "string")).csv(path))
    fields = count_fields(BROKEN)
    reason = F.when(fields < len(header), "too_short").when(fields > len(header), "too_long").otherwise("wrong_type")
    return (parsed.where(F.col(BROKEN).isNull()).select(*[F.col(f"`{c}`") for c in schema.names]),
            parsed.where(F.col(BROKEN).isNotNull()).select(reason.alias("reason"), F.col(BROKEN).alias("record")))


def ingest_csv(spark: SparkSession, name: str, path: str, schema: StructType, out_dir: str) -> DataFrame:
    """Writes a CSV table's good rows to ``out_dir/name`` and the others to ``out_dir/quarantine/name``.

    Returns one row with the counts of all kinds of records, and the non-null values and characters of
    text in the good ones, from the written tables.
    """
    good, bad = read_records(spark, path, schema)
    good.write.parquet(f"{out_dir}/{name}")
    bad.select(F.lit(name).alias("table_name"), "*").write.parquet(f"{out_dir}/quarantine/{name}")
    good, bad = spark.read.parquet(f"{out_dir}/{name}"), spark.read.parquet(f"{out_dir}/quarantine/{name}")
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]

    def total(cells: list[Column]) -> Column:
        return F.coalesce(F.sum(sum(cells, F.lit(0).cast("long"))), F.lit(0))

    held = good.agg(F.count("*").alias("good"), total([F.col(c).isNotNull().cast("long") for c in schema.names]).alias("non_null"),
                    total([F.coalesce(F.char_length(c), F.lit(0)) for c in texts]).alias("characters"))
    reasons = bad.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in ("too_short", "too_long", "wrong_type")])
    g, b = held.first().asDict(), reasons.first().asDict()
    row = (name, g["good"] + sum(b.values()), g["good"], *b.values(), g["non_null"], g["characters"])
    return spark.createDataFrame([row], "table_name string, records long, good long, too_short long, too_long long, "
                                        "wrong_type long, non_null long, characters long")
