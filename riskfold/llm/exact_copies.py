"""Exact duplicates by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import flag_maybe_in, maybe_in, text_or_empty, without
from riskfold.session import cut_lineage

PREFIX_CHARS = 64
# Groups above this share of all rows are looked up by broadcast: at most 1 / LARGE_GROUP of them.
LARGE_GROUP = 0.001


def find_copies(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    Texts are grouped by byte length, then by a hash of their first characters; only texts
    that still share a group are hashed whole (SHA-256).  Of equal texts, the row with the
    largest ``doc_id`` stays; of rows that repeat this id too, one.  Null counts as empty
    text, and a null ``doc_id`` is smaller than any other.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, digest``.  ``digest``
    is null for texts that were never read whole, unless ``digest_all`` asks for every one.
    """
    marked = docs.select(
        "doc_id", text_or_empty().alias("text"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
        F.xxhash64(F.substring(text_or_empty(), 1, PREFIX_CHARS)).alias("prefix_hash"))
    slim = cut_lineage(marked.select("n_bytes", "prefix_hash"))
    lengths = slim.groupBy("n_bytes").count().where("count > 1")
    shared = (maybe_in(slim, ["n_bytes"], lengths)
              .groupBy("n_bytes", "prefix_hash").count().where("count > 1"))

    flagged = flag_maybe_in(marked, ["n_bytes", "prefix_hash"], shared, "shared")
    whole = F.lit(True) if digest_all else F.col("shared")
    rows = cut_lineage(flagged.select(
        "doc_id", "shared", F.when(whole, F.sha2("text", 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    candidates = rows.where("shared")
    groups = cut_lineage(candidates.groupBy("digest")
                         .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
                         .where("group_size > 1"))
    # The copies of a very common text stay where they are; only small groups meet by digest.
    is_large = F.col("group_size") > rows.count() * LARGE_GROUP
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    alone = {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    matched = candidates.join(large, "digest").unionByName(
        candidates.join(large, "digest", "left_anti").join(small, "digest", "left"))
    grouped = matched.select(
        "doc_id",
        F.when(F.col("keep").isNull(), alone["keep_id"]).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", alone["group_size"]).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), alone["kept"]).alias("kept"), "digest")
    unique = rows.where("not shared").select(
        "doc_id", *[value.alias(name) for name, value in alone.items()], "digest")
    return grouped.unionByName(unique)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns and other rows as they were.

    Rows that repeat both the id and the text of the row that stays are reduced to one of them.
    """
    found = cut_lineage(find_copies(docs))
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = without(docs, found.where("not kept").select("doc_id").unionByName(repeated))
    # An id that occurs twice may belong to different texts: these few rows are matched by text.
    ids = repeated.select(F.col("doc_id").alias("_again"))
    same = F.col("doc_id").eqNullSafe(F.col("_again"))
    winners = (found.where("kept").join(ids, same, "left_semi")
               .select(F.col("doc_id").alias("_stay"), F.col("digest").alias("_digest")))
    one_each = (maybe_in(docs, ["doc_id"], repeated).join(ids, same, "left_semi").withColumn("_text", F.sha2(text_or_empty(), 256))
                .join(winners, F.col("doc_id").eqNullSafe(F.col("_stay"))
                      & (F.col("_digest").isNull() | (F.col("_digest") == F.col("_text"))), "left_semi")
                .dropDuplicates(["doc_id", "_text"]).drop("_text"))
    return others.unionByName(one_each)
