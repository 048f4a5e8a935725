"""Shards of nearly equal size from a k-d tree over document metadata."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import text_or_empty
from riskfold.session import cut_lineage

# Buckets of one histogram pass over a node; what reaches the driver is nodes x BUCKETS rows.
BUCKETS = 4096
# Copies of one text that outweigh this share of a shard are placed before the tree is built.
LARGE_GROUP = 0.01
# A split may miss its share by this part of a shard.
TOLERANCE = 0.001
ROWS_PER_RUN = 50_000
GROUP = ["text_hash", "text_crc32", "size"]
DIMENSIONS = ["by_source", "by_lang", "by_length", "by_id"]


@dataclass
class Node:
    """The shards below a node, and where its rows are split."""

    shards: list[int]
    number: int
    dimension: str | None = None
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def place(self, of_node: bool) -> Column:
        """Node number (``of_node``) or shard of a row, as one nested condition."""
        if self.dimension is None:
            return F.lit(self.number if of_node else self.shards[0])
        return (F.when(F.col(self.dimension) < F.lit(self.cut), self.left.place(of_node))
                .otherwise(self.right.place(of_node)))

    def leaves(self) -> list[Node]:
        return [self] if self.dimension is None else self.left.leaves() + self.right.leaves()


def _groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text with its total bytes and its place in every dimension.

    A place is a 62-bit number: the metadata value above, the text's hash below, so that no
    two texts tie and a source that holds most rows can still be cut.
    """
    ids = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = (ids[0] or 0), (ids[1] or 0)
    top = (1 << 30) - 1
    spread = lambda c: F.pmod(F.xxhash64(c), F.lit(top))
    since = (F.coalesce(F.col("first_id"), F.lit(low)) - F.lit(low)).cast("double") / max(1.0, float(high) - low)
    places = {
        "by_source": spread("first_source"), "by_lang": spread("first_lang"),
        "by_length": (F.log2(F.col("size").cast("double")) / 40 * top).cast("long"),
        "by_id": (since * top).cast("long"),
    }
    below = F.shiftrightunsigned("text_hash", 32)
    groups = rows.groupBy(*GROUP).agg(
        F.sum("size").alias("bytes"), F.min("source").alias("first_source"),
        F.min("lang").alias("first_lang"), F.min("doc_id").alias("first_id"))
    return groups.select(*GROUP, "bytes", *[
        (F.shiftleft(value, 32) + below).alias(name) for name, value in places.items()])


def _place_large(large: list, target: float, n_shards: int) -> tuple[dict, list[float]]:
    """Largest group first, each to the emptiest shard; a group beyond a whole shard is cut up."""
    pieces = []
    for row in large:
        n = math.ceil(row["bytes"] / target)
        pieces += [(row["bytes"] / n, tuple(row[k] for k in GROUP), i, n) for i in range(n)]
    load, placed = [0.0] * n_shards, {}
    for weight, key, i, n in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        shard = min(range(n_shards), key=lambda s: (load[s], s))
        load[shard] += weight
        placed.setdefault(key, {})[i] = shard
    return placed, load


def _cuts(groups: DataFrame, root: Node, nodes: list[Node], room: list[float], tolerance: float) -> None:
    """Cut each node where its bytes divide like the room left in the shards of either side."""
    at = groups.withColumn("node", root.place(of_node=True))
    widths = at.groupBy("node").agg(F.sum("bytes").alias("total"), *[
        f(d).alias(f"{d}_{f.__name__}") for d in DIMENSIONS for f in (F.min, F.max)])
    found = {r["node"]: r for r in widths.collect()}
    open_, chosen = {}, {}
    for node in nodes:
        half = len(node.shards) // 2
        row = found.get(node.number)
        parts = [sum(room[s] for s in side) for side in (node.shards[:half], node.shards[half:])]
        if row is None:
            chosen[node.number] = (DIMENSIONS[0], 0)
            continue
        widest = max(DIMENSIONS, key=lambda d: row[f"{d}_max"] - row[f"{d}_min"])
        share = parts[0] / sum(parts) if sum(parts) > 0 else 0.5
        # dimension, first place, places covered, bytes wanted on the left of what is covered
        open_[node.number] = (widest, row[f"{widest}_min"], row[f"{widest}_max"] - row[f"{widest}_min"] + 1,
                              row["total"] * share)
    while open_:
        where, bucket = F.lit(False), F.lit(None).cast("long")
        for number, (d, low, span, _) in open_.items():
            step = -(-span // BUCKETS)
            inside = (F.col("node") == number) & (F.col(d) >= low) & (F.col(d) < low + span)
            where = where | inside
            bucket = F.when(inside, F.expr(f"({d} - {low}L) div {step}L")).otherwise(bucket)
        counts: dict[int, list] = {}
        for r in (at.where(where).groupBy("node", bucket.alias("bucket"))
                  .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts")).collect()):
            counts.setdefault(r["node"], []).append((r["bucket"], r["bytes"], r["texts"]))
        for number, (d, low, span, wanted) in list(open_.items()):
            step = -(-span // BUCKETS)
            for bucket_no, size, texts in sorted(counts[number]):
                if wanted <= size:
                    break
                wanted -= size
            start = low + bucket_no * step
            if step > 1 and texts > 1 and min(wanted, size - wanted) > tolerance:
                open_[number] = (d, start, step, wanted)
            else:
                chosen[number] = (d, start if wanted < size - wanted else start + step)
                del open_[number]
    for node in nodes:
        node.dimension, node.cut = chosen[node.number]
        half = len(node.shards) // 2
        node.left = Node(node.shards[:half], 2 * node.number)
        node.right = Node(node.shards[half:], 2 * node.number + 1)


def shard_by_bytes(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Deals documents to shards of nearly equal bytes, keeping neighbours and copies together.

    The distinct texts, weighted by the bytes of all their copies, are split again and again
    at the weighted median of the dimension (source, language, length or id) in which a node
    is widest, until a leaf has one shard's bytes.  Medians come from histograms that the
    executors sum.  Equal texts share a shard, unless their copies outweigh a whole one: these
    are cut into pieces by id.  ``size`` is the text's UTF-8 bytes plus 1, so empty and null texts
    weigh 1 and count as equal.  Inside a shard, rows get a gapless ``slot`` from 0 in hashed order.
    Rows that repeat an id or a whole row are dealt like any others.

    Returns one row per input row: ``doc_id, size, text_crc32, shard, slot``.
    """
    text = text_or_empty()
    rows = cut_lineage(docs.select(
        "doc_id", "source", "lang", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    groups = cut_lineage(_groups(rows))
    total, n_rows = rows.agg(F.sum("size"), F.count("*")).first()
    target = (total or 0) / n_shards
    # At most n_shards / LARGE_GROUP groups can be this large.
    large = groups.where(F.col("bytes") > target * LARGE_GROUP).select(*GROUP, "bytes").collect()
    placed, load = _place_large(large, target, n_shards) if total else ({}, [0.0] * n_shards)
    small = groups.where(F.col("bytes") <= target * LARGE_GROUP)

    root = Node(list(range(n_shards)), 1)
    while nodes := [n for n in root.leaves() if len(n.shards) > 1]:
        _cuts(small, root, nodes, [max(0.0, target - x) for x in load], target * TOLERANCE)
    tail = rows.join(small.select(*GROUP, root.place(of_node=False).alias("shard")), GROUP)

    entries = [F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(GROUP, key)],
                        F.array(*[F.lit(at[i]) for i in range(len(at))]).alias("_shards"))
               for key, at in placed.items()]
    spark = docs.sparkSession
    fixed = spark.range(1).select(F.inline(F.array(*entries))) if entries else None
    dealt = tail.select("doc_id", "size", "text_crc32", "shard")
    if fixed is not None:
        piece = F.pmod(F.xxhash64("doc_id"), F.size("_shards")).cast("int")
        dealt = dealt.unionByName(rows.join(F.broadcast(fixed), GROUP).select(
            "doc_id", "size", "text_crc32", F.get("_shards", piece).alias("shard")))
    return number_slots(dealt, n_rows)


def number_slots(dealt: DataFrame, n_rows: int) -> DataFrame:
    """Adds a gapless ``slot`` per shard: rows are numbered in short hashed runs, then shifted."""
    from pyspark.sql import Window

    runs = n_rows // ROWS_PER_RUN + 1
    dealt = cut_lineage(dealt.withColumn("_run", F.pmod(F.xxhash64("doc_id"), F.lit(runs))))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_run").count()
              .select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_run").orderBy("doc_id", "text_crc32")
    return (dealt.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "_run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place")).alias("slot")))
