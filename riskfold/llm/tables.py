"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the membership table: 8 MB whatever the corpus size.
FILTER_BITS = 1 << 26


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def flag_maybe_in(df: DataFrame, keys: list[str], wanted: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: false only where ``keys`` certainly do not occur in ``wanted``.

    ``wanted`` becomes a bit table of fixed size (``FILTER_BITS``), so it can be broadcast
    for any input; different keys that share a bit are flagged too.  An exact join should
    follow: this step only keeps long texts that nobody needs out of its shuffle.
    """
    names = df.columns
    spot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(FILTER_BITS))
    bits = (wanted.select(spot.alias("_spot"))
            .groupBy(F.bitmap_bucket_number("_spot").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_position div 8 as int) + 1, 1)")), 16, 10)
    found = byte.cast("int").bitwiseAND(F.expr("shiftleft(1, cast(_position % 8 as int))")) != 0
    return (df.withColumn("_bucket", F.bitmap_bucket_number(spot))
            .withColumn("_position", F.bitmap_bit_position(spot))
            .join(F.broadcast(bits), "_bucket", "left")
            .select(*names, F.coalesce(found, F.lit(False)).alias(flag)))


def maybe_in(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``keys`` may occur in ``wanted`` (see :func:`flag_maybe_in`)."""
    return flag_maybe_in(df, keys, wanted, "_found").where("_found").drop("_found")


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``gone``; only rows in doubt are shuffled."""
    ids = gone.select(F.col("doc_id").alias("_gone"))
    flagged = flag_maybe_in(docs, ["doc_id"], gone, "_doubtful")
    sure = flagged.where("not _doubtful").drop("_doubtful")
    doubtful = flagged.where("_doubtful").drop("_doubtful")
    return sure.unionByName(doubtful.join(ids, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti"))
