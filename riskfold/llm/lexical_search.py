"""Ranked lexical search of every text for each of a set of items, as blocked matrix products."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from riskfold.llm.text_arrays import LOWER, PrefixHashes, slices, word_bounds
from riskfold.session import cut_lineage

# Items are searched for in blocks of about this much text; each block is one more pass over the documents.
ITEM_BYTES = 8 << 20
# Sides of the tiles that are multiplied: documents, terms and items.  A tile product sums at most
# TERMS weights of under 2^17 times impacts of under 2^20, so every partial sum is exact in float64.
DOCS, TERMS, ITEMS = 2048, 2048, 256

_APART = np.ones(256, bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased runs of letters and digits, and each text's first one."""
    start, end, first = word_bounds(data, offsets, _APART)
    return PrefixHashes(LOWER[data]).of(start, end), first


@dataclass
class ItemTerms:
    """The distinct terms of a block of items: ``terms[of[starts[i]:starts[i + 1]]]`` are those of item ``i``."""

    item_ids: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    of: np.ndarray


def item_terms(items: pa.Table) -> ItemTerms:
    texts = [(t or "").encode() for t in items.column("text").to_pylist()]
    hashed, first = term_hashes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    terms, of = np.unique(hashed, return_inverse=True)
    item = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = np.unique(item * max(len(terms), 1) + of)
    return ItemTerms(items.column("item_id").combine_chunks(), terms,
                     np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(terms), 1)), pairs % max(len(terms), 1))


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, found, counts``: length of each text, and how often it holds each of ``terms``."""
    schema = docs.select("doc_id").schema.add("n_terms", "long")
    for name in ("found", "counts"):
        schema = schema.add(name, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            hashed, first = term_hashes(data, offsets)
            at = np.minimum(np.searchsorted(terms, hashed), max(len(terms) - 1, 0))
            known = terms[at] == hashed if len(terms) else np.zeros(len(hashed), bool)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            pair, count = np.unique((owner * len(terms) + at)[known], return_counts=True)
            places = pa.array(np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(places, pa.array(x, pa.int32()))
                     for x in (pair % max(len(terms), 1), count)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), *lists],
                                             names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _tiles(items: ItemTerms) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """For each range of items its tiles: their own terms, and the (term, item) places that hold a weight."""
    for low in range(0, len(items.starts) - 1, ITEMS):
        high = min(low + ITEMS, len(items.starts) - 1)
        of = items.of[items.starts[low]:items.starts[high]]
        item = np.repeat(np.arange(high - low), np.diff(items.starts[low:high + 1]))
        vocabulary, place = np.unique(of, return_inverse=True)
        inside = [(a, (place >= a) & (place < a + TERMS)) for a in range(0, len(vocabulary), TERMS)]
        yield low, high, [(vocabulary[a:a + TERMS], place[here] - a, item[here]) for a, here in inside]


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` highest scores, equal ones by smaller document."""
    order = np.lexsort((doc, -score, item))
    place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return order[place < k]


def _score(counted: DataFrame, items: ItemTerms, item_id: StructField, weights: np.ndarray, n_docs: int, n_all: int,
           k: int) -> DataFrame:
    """Each task's ``k`` best documents for every item: ``item, item_id, doc_id, score``."""
    tiles = list(_tiles(items))
    last = np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        # The k-th highest score so far: lower ones cannot enter, equal ones may by their document.
        bar = np.ones(len(items.item_ids), np.int64)
        for whole in batches:
            for batch in (whole.slice(i, DOCS) for i in range(0, whole.num_rows, DOCS)):
                ids = batch.column("doc_id").cast(pa.int64()).fill_null(last).to_numpy(zero_copy_only=False)
                found, counts = batch.column("found"), batch.column("counts")
                owner = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy(zero_copy_only=False))
                term, tf = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (found, counts))
                # Python numbers: the product may exceed 64 bits in a very large corpus.
                m = np.array([10 + 90 * n * n_docs // n_all for n in batch.column("n_terms").to_pylist()], np.int64)
                impact = (1_000_000_000 * tf) // (1000 * tf + 8 * m[owner])
                column = np.full(len(items.terms), -1)
                better = [(item, score, doc)]
                for low, high, parts in tiles:
                    total = np.zeros((len(ids), high - low), np.int64)
                    for vocabulary, at, of in parts:
                        column[vocabulary] = np.arange(len(vocabulary))
                        here = column[term]
                        column[vocabulary] = -1
                        held = here >= 0
                        impacts = np.zeros((len(ids), len(vocabulary)))
                        impacts[owner[held], here[held]] = impact[held]
                        tile = np.zeros((len(vocabulary), high - low))
                        tile[at, of] = weights[vocabulary[at]]
                        total += (impacts @ tile).astype(np.int64)
                    row, new = np.nonzero(total >= bar[low:high])
                    better.append((low + new, total[row, new], ids[row]))
                item, score, doc = (np.concatenate(x) for x in zip(*better))
                best = _best(item, score, doc, k)
                item, score, doc = item[best], score[best], doc[best]
                full = np.flatnonzero(np.bincount(item, minlength=len(bar)) == k)
                bar[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), items.item_ids.take(pa.array(item)), pa.array(doc, mask=doc == last), pa.array(score)],
            names=["item", "item_id", "doc_id", "score"])

    schema = StructType().add("item", "long").add(item_id).add("doc_id", "long").add("score", "long")
    return counted.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best, by the weights of the terms that they share.

    Terms are runs of letters and digits of the whole text, A-Z lower-cased.  A rare term weighs more,
    a repeated one less each time, and long documents less than short ones.  All scores are whole
    numbers, so any order of summing gives the same ones; equal scores rank by ascending ``doc_id``.

    Each text is read once per block of ``ITEM_BYTES`` of items and reduced to its counts of the items'
    terms.  Tasks multiply tiles of these with tiles of the items' weights and pass on only their own
    best ``k`` for each item.

    Every row of ``items`` is an item, also if its id repeats.  Null and empty texts have no terms and
    match nothing; a null ``doc_id`` ranks after its ties.  Returns ``item_id, rank, doc_id, score`` for
    scores above 0.
    """
    items = items.select("item_id", "text")
    parts = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    best = None
    for i in range(parts):
        block = item_terms(items.where(part == i).toArrow())
        counted = cut_lineage(count_terms(docs, block.terms))
        n_docs, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = np.zeros(len(block.terms), np.int64)
        for term, n in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])
        found = _score(counted.where("size(found) > 0"), block, items.schema["item_id"], weights, n_docs, n_all, k).withColumn("part", F.lit(i))
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("part", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
