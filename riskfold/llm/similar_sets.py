"""Documents whose sets of word runs are alike, by a prefix-filtered Jaccard join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.tables import maybe_in
from riskfold.llm.text_arrays import mix, shingles, slices, word_hashes
from riskfold.session import cut_lineage

WORDS = 5
LEAST_PERCENT = 80
# Shingles are counted in bins of their hash; the counts only set the order, so sharing one is harmless.
BIN_BITS = 18
BIN_PART = 1 << 12
# In a large corpus every bin is full.  Shingles of prefixes that bring together more sets than COMMON_SETS are
# therefore counted exactly and moved to the end of the order, at most COMMON_MOST in each of COMMON_STEPS steps.
COMMON_SETS = 1000
COMMON_MOST = 1_000_000
COMMON_STEPS = 3
# Smallest hashes under so many orders find most links of large groups before the full join.
FIRSTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_CUTS = (np.arange(1, 16, dtype=np.uint64) << np.uint64(60))

SCANNED = "doc_id long, n_shingles long, set_key string, firsts array<long>, part int, counts array<int>"


def _bins(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _scan(docs: DataFrame) -> DataFrame:
    """Size and digest of every document's set, and at each task's end its counts of shingle bins."""
    names = [c.split()[0] for c in SCANNED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BIN_BITS, np.int32)
        for batch, data, offsets in slices(batches):
            words, first = word_hashes(data, offsets)
            sets = [shingles(words[a:b], WORDS) for a, b in zip(first[:-1], first[1:])]
            counts += np.bincount(_bins(np.concatenate(sets)), minlength=1 << BIN_BITS).astype(np.int32)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets]
            firsts = [[int(mix(s ^ f).min().view(np.int64)) for f in FIRSTS] if len(s) else None for s in sets]
            nulls = [None] * len(sets)
            columns = [batch.column("doc_id"), [len(s) for s in sets], keys, firsts, nulls, nulls]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t)
                                              for c, t in zip(columns, types)], names=names)
        parts = counts.reshape(-1, BIN_PART)
        nulls = [None] * len(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([nulls, nulls, nulls, nulls, range(len(parts)), list(parts)], types)],
            names=names)

    return docs.select("doc_id", "text").mapInArrow(run, SCANNED)


def _bin_counts(scanned: DataFrame) -> np.ndarray:
    """Sums of all tasks' counts: an array of fixed size."""
    summed = (scanned.where("part is not null").select("part", F.posexplode("counts"))
              .where("col > 0").groupBy("part", "pos").agg(F.sum("col").alias("n")).toPandas())
    counts = np.zeros(1 << BIN_BITS, np.int64)
    counts[summed["part"].to_numpy(np.int64) * BIN_PART + summed["pos"].to_numpy(np.int64)] = summed["n"]
    return counts


def rare_first(found: np.ndarray, counts: np.ndarray, common: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Order of shingles from rare to frequent; the sorted ``common`` ones come last, by the ``sets`` that have them."""
    keys = [found, counts[_bins(found)]]
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        keys.append(np.where(common[at] == found, sets[at], 0))
    return np.lexsort(keys)


def _prefixes(docs: DataFrame, counts: np.ndarray, common: pd.Series) -> DataFrame:
    """The rarest shingles of each set: two sets that are alike share one of them."""
    tokens = common.index.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    shared = docs.sparkSession.sparkContext.broadcast((counts, tokens[order], common.to_numpy(np.int64)[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words, first = word_hashes(data, offsets)
            sizes, tokens = [], []
            for a, b in zip(first[:-1], first[1:]):
                found = shingles(words[a:b], WORDS)
                n = len(found)
                sizes.append(n)
                length = n - (LEAST_PERCENT * n + 99) // 100 + 1 if n else 0
                tokens.append(found[rare_first(found, *shared.value)[:length]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(tokens, pa.list_(pa.int64()))],
                names=["doc_id", "n", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n int, tokens array<long>")


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Exact test of two sorted sets; most that fail are seen from how their hashes are spread."""
    need = LEAST_PERCENT * (len(a) + len(b)) / (100 + LEAST_PERCENT)
    if min(len(a), len(b)) < need:
        return False
    spread = [np.diff(np.concatenate(([0], np.searchsorted(s, _CUTS), [len(s)]))) for s in (a, b)]
    if np.minimum(*spread).sum() < need:
        return False
    both = np.concatenate((a, b))
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= LEAST_PERCENT * (len(both) - common)


def _verify(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are alike.  Only texts that a pair names are moved."""
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    texts = maybe_in(docs.select("doc_id", "text"), ["doc_id"], ids)
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch, data, offsets in slices(batches, "text_b"):
            words, first = word_hashes(data, offsets)
            keep = []
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_buffer()
                if last[0] is None or not text.equals(last[0]):
                    raw = np.frombuffer(text, np.uint8)
                    last = (text, shingles(word_hashes(raw, np.array([0, len(raw)]))[0], WORDS))
                keep.append(alike(last[1], shingles(words[first[i]:first[i + 1]], WORDS)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return cut_lineage(both.mapInArrow(run, "a long, b long"))


def _first_pairs(classes: DataFrame) -> DataFrame:
    """Each set with the smallest id that shares one of its first hashes."""
    firsts = classes.select("rep", F.posexplode("firsts").alias("slot", "token"))
    centres = firsts.groupBy("slot", "token").agg(F.min("rep").alias("a"), F.max("rep").alias("last")).where("a < last")
    return (firsts.join(centres, ["slot", "token"]).where("a != rep")
            .select("a", F.col("rep").alias("b")).distinct())


def _meetings(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places in prefixes of the tokens that two groups share, and these tokens.

    ``prefixes`` has ``rep, label, n, tokens``.  Each token comes with its ``main`` group, which has most
    sets there, the ``least`` size of a set, and the number of sets of ``others`` than the main group.
    """
    rows = prefixes.select("rep", "label", "n", F.posexplode("tokens").alias("at", "token"))
    shared = rows.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    shared = cut_lineage(shared.select("token"))
    rows = cut_lineage(maybe_in(rows, ["token"], shared).join(shared, "token"))
    tokens = (rows.groupBy("token", "label").agg(F.count("*").alias("count"), F.min("n").alias("least"))
              .groupBy("token").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.min("least").alias("least"),
                                    (F.sum("count") - F.max("count")).alias("others")))
    return rows, cut_lineage(tokens)


def _rare_meetings(docs: DataFrame, counts: np.ndarray, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`_meetings` of the sets in ``labelled``, after common shingles left the prefixes where others can stand in.

    Only sets with a newly found common shingle in their prefix get a new one: in all others no
    shingle of the prefix changes its place.
    """
    common = pd.Series(dtype=np.int64)

    def prefixes_of(texts: DataFrame) -> DataFrame:
        return (_prefixes(texts, counts, common).where("n > 0").join(labelled, F.col("doc_id") == F.col("rep"))
                .select("rep", "label", "n", "tokens"))

    prefixes = cut_lineage(prefixes_of(docs))
    rows, tokens = _meetings(prefixes)
    for _ in range(COMMON_STEPS):
        # No more than COMMON_MOST tokens can have so large a share of all rows.
        often = tokens.where(F.col("others") > max(COMMON_SETS, rows.count() // COMMON_MOST)).select("token", "others")
        new = often.toPandas().set_index("token")["others"]
        new = new[~new.index.isin(common.index)]
        if new.empty:
            break
        common = pd.concat([common, new])
        found = docs.sparkSession.createDataFrame(pd.DataFrame({"token": new.index}), "token long")
        again = cut_lineage(rows.join(F.broadcast(found), "token").select("rep").distinct())
        redone = prefixes_of(maybe_in(docs, ["doc_id"], again.select(F.col("rep").alias("doc_id")))).join(again, "rep")
        prefixes = cut_lineage(prefixes.join(again, "rep", "left_anti").unionByName(redone))
        rows, tokens = _meetings(prefixes)
    return rows, tokens


def _other_pairs(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Pairs of different groups that may still be alike, each once, from what :func:`_meetings` returns.

    The group with most sets at a token is never paired with itself, so a large group costs one
    pass and no square.  Before its first common token a pair has nothing in common, so what is
    left of both sets from there on must be enough; a set that falls short of that even with the
    smallest set at a token is not joined there.  A pair's common tokens and the last place they
    reach bound its overlap.
    """
    rows = (rows.join(tokens.drop("others"), "token")
            .where(f"{100 + LEAST_PERCENT} * (n - at) >= {LEAST_PERCENT} * (n + least)"))
    one, two = rows.where("label != main").alias("one"), rows.alias("two")
    fits = (F.expr("one.token = two.token and one.label != two.label")
            & F.expr("two.label = two.main or one.rep < two.rep")
            & F.expr(f"100 * least(one.n, two.n) >= {LEAST_PERCENT} * greatest(one.n, two.n)")
            & F.expr(f"{100 + LEAST_PERCENT} * least(one.n - one.at, two.n - two.at) >= {LEAST_PERCENT} * (one.n + two.n)"))
    met = one.join(two, fits).select(
        F.least("one.rep", "two.rep").alias("a"), F.greatest("one.rep", "two.rep").alias("b"),
        F.expr("one.n + two.n").alias("n"),
        F.expr("least(one.n - one.at, two.n - two.at) - 1").alias("left"))
    return (met.groupBy("a", "b").agg(F.count("*").alias("common"), F.min("left").alias("left"), F.first("n").alias("n"))
            .where(f"{100 + LEAST_PERCENT} * (common + left) >= {LEAST_PERCENT} * n").select("a", "b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their word runs.

    A text is lower-cased (A-Z) and cut at ASCII white space; its set holds all distinct runs of
    five words, or the whole text if it has fewer.  Texts without words are linked with nothing.
    Equal sets are one class and compared once.  Links inside large groups are found first, from
    the smallest hashes of the sets.  Then sets of different groups are joined on their rarest
    shingles, filtered by length, place and spread, and each remaining pair is verified once.  No
    pair of groups that could be linked is left out.

    Returns one row per document: ``doc_id, n_shingles, component_id`` (the smallest id that can be
    reached by links, its own included) and ``set_key``, equal for equal sets.  A null id has no links.
    """
    docs = docs.select("doc_id", "text")
    scanned = cut_lineage(_scan(docs))
    rows = scanned.where("part is null").select("doc_id", "n_shingles", "set_key", "firsts")
    classes = cut_lineage(rows.where("set_key is not null and doc_id is not null").groupBy("set_key")
                          .agg(F.min("doc_id").alias("rep"), F.first("firsts").alias("firsts")))
    tried = cut_lineage(_first_pairs(classes))
    links = _verify(docs, tried)
    groups = cut_lineage(connected_components(links))
    labelled = (classes.join(groups, F.col("rep") == F.col("node"), "left")
                .select("rep", F.coalesce("root", "rep").alias("label")))
    pairs = _other_pairs(*_rare_meetings(docs, _bin_counts(scanned), labelled)).join(tried, ["a", "b"], "left_anti")
    links = links.unionByName(_verify(docs, cut_lineage(pairs)))
    roots = connected_components(links)
    final = (classes.join(roots, F.col("rep") == F.col("node"), "left")
             .select("set_key", F.coalesce("root", "rep").alias("component_id")))
    return rows.join(final, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"), "set_key")
