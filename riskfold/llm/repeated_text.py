"""Long strings that repeat anywhere in a corpus, found with run-length suffix indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import flag_maybe_in, maybe_in, text_or_empty
from riskfold.llm.text_arrays import PrefixHashes, mix, slices
from riskfold.session import cut_lineage

LENGTH = 100
# Each string of LENGTH bytes is filed under one of the ANCHOR-byte strings inside it.
ANCHOR = 36
_WINDOW = LENGTH - ANCHOR + 1
# Text of one index, and different surroundings of an anchor from which it is spread over several.
INDEX_BYTES = 2 << 20
SPREAD_FROM = 4000

PASSAGES = "anchor long, passage long, doc_id long, start long, n int"


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    n = len(keys) - width + 1
    rows = -(-len(keys) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(rows, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def anchored_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts texts into passages whose strings of ``LENGTH`` bytes share an anchor.

    The anchor of a string is the ``ANCHOR``-byte string inside it with the smallest hash, the
    first of equals, so equal strings have equal anchors at equal places.  Returns, for each
    passage, anchor hash, passage hash, text number, start in the text and number of strings.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    kmer = hashes.of(at, at + ANCHOR)
    keys = (kmer & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (_smallest(keys, _WINDOW) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
    new = inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    start = np.flatnonzero(new)
    group = np.cumsum(new)[inside] - 1
    n = np.bincount(group, minlength=len(start))
    middle = anchor[start]
    passage = mix(hashes.of(start, start + n + LENGTH - 1) + (middle - start).astype(np.uint64))
    return kmer[middle], passage, text[start], start - offsets[text[start]], n


def _passages(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            anchor, passage, text, start, n = anchored_passages(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(passage.view(np.int64)),
                 batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(n, pa.int32())],
                names=[c.split()[0] for c in PASSAGES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PASSAGES)


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes in order; ``left`` has the bytes to the end of the own passage, where each stops.

    Of suffixes equal up to their ends, the earlier comes first.
    """
    n = len(data)
    value = np.zeros(n + 8, np.int64)
    value[:n] = data.astype(np.int64) + 1
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = (key << 9) | np.where(left > i, value[i:i + n], 0)
    width = 7
    while True:
        last = width >= left.max()
        order = np.argsort(key, kind="stable" if last else None)
        if last:
            return order
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.concatenate(([1], 1 + np.cumsum(key[order][1:] != key[order][:-1])))
        follower = np.where(left > width, rank[np.minimum(np.arange(n) + width, n - 1)], 0)
        key = rank[:n] * (n + 2) + follower
        width *= 2


def repeated_classes(data: np.ndarray, lengths: np.ndarray, least: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and which of them begin a class of equal strings of ``least`` bytes.

    The Burrows-Wheeler transform of the passages is kept as runs of equal letters.  Only at
    the head of a run is the match with the neighbouring suffix measured; these samples give the
    matching statistics of all other places, where a match is one shorter than one place before.
    """
    ends = np.cumsum(lengths)
    at = np.arange(len(data))
    left = np.repeat(ends, lengths) - at
    order = suffix_order(data, left)
    letter = np.where(np.isin(order, ends - lengths), -1 - order, data[order - 1].astype(np.int64))
    heads = np.flatnonzero(np.concatenate(([True], letter[1:] != letter[:-1])) | (letter < 0))
    one, two = order[heads], order[np.maximum(heads - 1, 0)]
    hashes = PrefixHashes(data)
    low, high = np.zeros(len(heads), np.int64), np.minimum(left[one], left[two])
    high[heads == 0] = 0
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(one, one + middle) == hashes.of(two, two + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    reach = np.zeros(len(data), np.int64)
    reach[one] = one + low
    match = np.maximum.accumulate(reach) - at
    return order, match[order] < least


MARKS = "doc_id long, start long, stop long, string long, other long"


def mark_repeats(passages: pd.DataFrame) -> pd.DataFrame:
    """Indexes ``passages`` and returns what occurs in them before: ``doc_id, start, stop``.

    For an anchor that is spread over several indexes, each first occurrence is returned too,
    with two hashes of its string, to be compared with those of the other indexes.
    """
    lengths = passages["bytes"].str.len().to_numpy(np.int64)
    data = np.frombuffer(b"".join(passages["bytes"]), np.uint8)
    order, new = repeated_classes(data, lengths)
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    ids = passages["doc_id"].to_numpy(np.int64)
    _, rank = np.unique(ids, return_inverse=True)
    start = passages["start"].to_numpy(np.int64)[owner] + np.arange(len(data)) - begin[owner]
    key = (rank[owner] << 40) | start
    first = np.minimum.reduceat(key[order], np.flatnonzero(new))
    repeated = np.empty(len(data), bool)
    repeated[order] = key[order] > first[np.cumsum(new) - 1]
    whole = np.arange(len(data)) + LENGTH <= (begin + lengths)[owner]
    repeated &= whole
    edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
    # Strings of two passages are never in one run, because the last bytes of a passage start none.
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    found = pd.DataFrame({"doc_id": ids[owner[a]], "start": start[a], "stop": start[b - 1] + LENGTH,
                          "string": pd.array([None] * len(a), "Int64"), "other": pd.array([None] * len(a), "Int64")})
    spread = np.flatnonzero(whole & ~repeated & (passages["parts"].to_numpy() > 1)[owner])
    if not len(spread):
        return found
    hashes = PrefixHashes(data)
    firsts = pd.DataFrame({
        "doc_id": ids[owner[spread]], "start": start[spread], "stop": start[spread] + LENGTH,
        "string": pd.array(hashes.of(spread, spread + LENGTH).view(np.int64), "Int64"),
        "other": pd.array(hashes.of(spread, spread + LENGTH // 2).view(np.int64), "Int64")})
    return pd.concat([found, firsts])


def find_repeats(docs: DataFrame) -> DataFrame:
    """Pieces of documents covered by strings of ``LENGTH`` bytes that start earlier elsewhere.

    Earlier means in a document with a smaller id, or before in the same one.  Strings are filed
    under anchors, so those that can be equal meet in one suffix index of bounded size and only
    repeated anchors are looked at.  Passages that are equal as a whole are indexed once.
    Returns ``doc_id, start, stop`` in bytes; pieces may overlap.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    passages = _passages(docs)
    again = cut_lineage(passages.groupBy("anchor").count().where("count > 1").select("anchor"))
    passages = cut_lineage(maybe_in(passages, ["anchor"], again))

    place = F.struct("doc_id", "start")
    different = cut_lineage(passages.groupBy("anchor", "passage").agg(
        F.min(place).alias("first"), F.first("n").alias("n"), F.count("*").alias("copies")))
    copies = (passages.join(different.where("copies > 1").select("anchor", "passage", "first"), ["anchor", "passage"])
              .where(place > F.col("first"))
              .select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop")))

    rivals = different.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    wanted = cut_lineage(different.join(rivals, "anchor").select(
        "anchor", "first.doc_id", "first.start", "n",
        F.floor(F.col("rivals") / SPREAD_FROM + 1).cast("int").alias("parts")))
    texts = maybe_in(docs, ["doc_id"], wanted).select("doc_id", F.col("text").cast("binary").alias("text"))
    indexes = int((wanted.agg(F.sum(F.col("n") + LENGTH)).first()[0] or 0) // INDEX_BYTES) + 1
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))).otherwise(0)
    cut = texts.join(wanted, "doc_id").select(
        F.pmod(F.xxhash64("anchor", part), F.lit(indexes)).alias("index"), "doc_id", "start", "parts",
        F.expr(f"substring(text, cast(start + 1 as int), n + {LENGTH - 1})").alias("bytes"))
    marked = cut_lineage(cut.groupBy("index").applyInPandas(
        lambda group: mark_repeats(group.sort_values(["doc_id", "start"])), MARKS))

    firsts = marked.where("string is not null")
    earliest = firsts.groupBy("string", "other").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = firsts.join(earliest, ["string", "other"]).where(place > F.col("first"))
    columns = ["doc_id", "start", "stop"]
    return copies.unionByName(marked.where("string is null").select(*columns)).unionByName(later.select(*columns))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a string of 100 bytes that also starts earlier in the corpus.

    Whole texts are judged as they came, as UTF-8, and the bytes that stay are joined.  A null
    text is empty, and a text with a null id keeps everything.  Of rows that share an id, each
    loses the places found in any of them.

    Returns one row per document: ``doc_id, n_bytes, n_removed, n_spans`` (unbroken removed
    pieces) and ``kept_sha256``.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    pieces = cut_lineage(find_repeats(texts).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("pieces"))
        .select("doc_id", F.col("pieces.start").alias("starts"), F.col("pieces.stop").alias("stops")))
    flagged = flag_maybe_in(texts, ["doc_id"], pieces, "touched")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    whole = flagged.where("not touched").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if batch.column("starts")[i].is_valid:
                    for name, step in (("starts", 1), ("stops", -1)):
                        places = np.minimum(np.asarray(batch.column(name)[i].values), len(text))
                        np.add.at(change, places, step)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(text), int(gone.sum()), spans,
                             hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    touched = flagged.where("touched").join(pieces, "doc_id", "left").select("doc_id", "text", "starts", "stops")
    return whole.unionByName(touched.mapInArrow(run, schema))
