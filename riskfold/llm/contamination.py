"""Training texts that contain benchmark items, found with a BM25 index of the items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfold.llm.text_arrays import LOWER, PrefixHashes, run_hashes, shingles, slices, word_bounds
from riskfold.session import cut_lineage

K1, B = 1.2, 0.75
# Scores and postings held at once while passages are compared with items; one passage may need more.
PASSAGE_SCORES = 1 << 20
BLOCK_ITEMS = 32
# One index holds so many bytes of item texts; more items make more indexes, each run over all texts.
INDEX_BYTES = 16 << 20
# A question of fewer than RUN_WORDS words counts only where the passage scores this share of what the item itself would.
LEAST_SCORE = 0.35
# Share of the question's or the answer's word runs that must be in the passage.
LEAST_OVERLAP = 0.5
RUN_WORDS = 5
# An answer with fewer words proves nothing alone.
LEAST_ANSWER_WORDS = 8

_APART = np.ones(256, bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words without punctuation, and each text's first word."""
    start, end, first = word_bounds(data, offsets, _APART)
    return PrefixHashes(LOWER[data]).of(start, end), first


def _postings(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all postings of ``terms``, and which of ``terms`` each belongs to."""
    n = starts[terms + 1] - starts[terms]
    owner = np.repeat(np.arange(len(terms)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + starts[terms][owner], owner


@dataclass
class PartRuns:
    """Distinct word runs of the parts of items, and the parts that have each; ``sizes`` are the run lengths in use."""

    hashes: np.ndarray
    starts: np.ndarray
    parts: np.ndarray
    per_part: np.ndarray
    sizes: list[int]


def _part_runs(parts: list[np.ndarray]) -> PartRuns:
    found = [shingles(part, RUN_WORDS) for part in parts]
    per_part = np.array([len(f) for f in found])
    runs, part = np.concatenate(found), np.repeat(np.arange(len(parts)), per_part)
    order = np.argsort(runs, kind="stable")
    hashes, starts = np.unique(runs[order], return_index=True)
    return PartRuns(hashes, np.append(starts, len(runs)), part[order], per_part,
                    sorted({min(RUN_WORDS, len(part)) for part in parts if len(part)}))


@dataclass
class ItemIndex:
    """Inverted index; weights are shares of ``least``, the lowest score at which an item can be found in a passage.

    ``least`` itself is a share of the score that the item gives itself.  Terms are in ascending
    order of ``heaviest``, their largest weight in any item.  Items have two parts each, question and
    answer, numbered ``2 * item`` and ``2 * item + 1``; ``runs`` lists the parts of every word run.
    """

    item_ids: np.ndarray
    lengths: np.ndarray
    answer_from: np.ndarray
    terms: np.ndarray
    term_order: np.ndarray
    heaviest: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    least: np.ndarray
    runs: PartRuns
    passage_words: int


def _least_of_half(part: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> float:
    """No passage with ``LEAST_OVERLAP`` of the part's runs scores less; ``terms`` are sorted.

    Each word's weight is dealt evenly to the runs it is in, so any set of runs weighs no more than
    its words do together.
    """
    places = np.arange(len(part) - RUN_WORDS + 1)[:, None] + np.arange(RUN_WORDS)
    runs = np.sort(np.unique(np.searchsorted(terms, part)[places], axis=0), axis=1)
    new = np.concatenate((np.ones((len(runs), 1), bool), runs[:, 1:] != runs[:, :-1]), axis=1)
    shares = weights / np.maximum(np.bincount(runs[new], minlength=len(terms)), 1)
    dealt = np.sort(np.where(new, shares[runs], 0).sum(axis=1))
    return float(dealt[:int(np.ceil(LEAST_OVERLAP * len(runs)))].sum())


@dataclass
class ItemCounts:
    """In how many items each word occurs, how many items have words, and how many words they and the longest have."""

    terms: np.ndarray
    with_term: np.ndarray
    items: int
    words: int
    longest: int


def count_items(parts: Iterable[pd.DataFrame]) -> ItemCounts:
    """Counts over all items, which come in parts of bounded size."""
    total = pd.Series(dtype=np.int64)
    n_items = n_words = longest = 0
    for items in parts:
        texts = [t.encode() for t in items["text"].fillna("")]
        words, first = _words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        item = np.repeat(np.arange(len(texts)), np.diff(first))
        once = pd.DataFrame({"word": words, "item": item}).drop_duplicates()["word"].value_counts()
        total = total.add(once, fill_value=0)
        n_items, n_words = n_items + int((np.diff(first) > 0).sum()), n_words + len(words)
        longest = max(longest, *np.diff(first), 0)
    total = total.sort_index()
    return ItemCounts(total.index.to_numpy(np.uint64), total.to_numpy(np.int64), n_items, n_words, int(longest))


def build_index(items: pd.DataFrame, least: float = LEAST_SCORE, counts: ItemCounts | None = None) -> ItemIndex | None:
    """Indexes ``item_id, text``; items without words are left out, and without any there is no index.

    ``counts`` covers all items where ``items`` is only a part of them.  The last sentence of an item
    counts as its answer; an item of one sentence is halved.
    """
    counts = counts or count_items([items])
    texts = [(i, t.encode()) for i, t in zip(items["item_id"], items["text"].fillna(""))]
    hashed = []
    for item, text in texts:
        data = np.frombuffer(text, np.uint8)
        words, _ = _words(data, np.array([0, len(data)]))
        stops = [i for i, c in enumerate(text.rstrip(b" .!?\n")) if c in b".!?\n"]
        before = len(_words(data[:stops[-1]], np.array([0, stops[-1]]))[0]) if stops else 0
        if len(words):
            hashed.append((item, words, before or (len(words) + 1) // 2))
    if not hashed:
        return None
    lengths = np.array([len(w) for _, w, _ in hashed])
    # Items of like length share a block, which keeps the bounds of blocks close.
    hashed = [hashed[i] for i in np.argsort(lengths, kind="stable")]
    lengths = np.sort(lengths, kind="stable")
    item_of = np.repeat(np.arange(len(hashed)), lengths)
    terms, term_of = np.unique(np.concatenate([w for _, w, _ in hashed]), return_inverse=True)
    pairs, count = np.unique(term_of * len(hashed) + item_of, return_counts=True)
    term, item = np.divmod(pairs, len(hashed))
    with_term = counts.with_term[np.searchsorted(counts.terms, terms)]
    idf = np.log(1 + (counts.items - with_term + 0.5) / (with_term + 0.5))
    weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] * counts.items / counts.words))
    weight /= np.bincount(item, weight, len(hashed))[item]
    lowest = np.empty(len(hashed))
    by_item = np.argsort(item, kind="stable")
    for i, own in enumerate(np.split(by_item, np.searchsorted(item[by_item], np.arange(1, len(hashed))))):
        _, words, cut = hashed[i]
        bounds = [_least_of_half(part, terms[term[own]], weight[own])
                  for part, enough in ((words[:cut], RUN_WORDS), (words[cut:], LEAST_ANSWER_WORDS)) if len(part) >= enough]
        if cut < RUN_WORDS:
            bounds.append(least)
        # Slightly lower, as sums of weights are rounded.
        lowest[i] = min(bounds) * (1 - 1e-9)
    weight /= lowest[item]
    heaviest = np.maximum.reduceat(weight, np.searchsorted(term, np.arange(len(terms))))
    by_weight = np.argsort(heaviest, kind="stable")
    term_order = np.empty(len(terms), np.int64)
    term_order[by_weight] = np.arange(len(terms))
    order = np.lexsort((item, term_order[term]))
    term, item, weight = term_order[term][order], item[order], weight[order]
    n_blocks = (len(hashed) - 1) // BLOCK_ITEMS + 1
    in_block, at = np.unique(term * n_blocks + item // BLOCK_ITEMS, return_index=True)
    every = np.arange(len(terms) + 1)
    return ItemIndex(
        np.array([i for i, _, _ in hashed]), lengths, np.array([a for _, _, a in hashed]), terms, term_order,
        heaviest[by_weight], np.searchsorted(term, every), item, weight, np.searchsorted(in_block // n_blocks, every),
        in_block % n_blocks, np.maximum.reduceat(weight, at), lowest,
        _part_runs([part for _, words, cut in hashed for part in (words[:cut], words[cut:])]), 2 * counts.longest)


def _passages(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of passages of ``size`` words that overlap by half, so that each item fits into one."""
    half = size // 2
    count = np.maximum(1, -(-np.diff(first) // half) - 1)
    text = np.repeat(np.arange(len(count)), count)
    start = first[text] + half * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return text, start, np.minimum(start + 2 * half, first[text + 1])


def _shares(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cuts a row of things into slices whose ``sizes`` add up to about ``most``."""
    total = np.cumsum(sizes)
    cuts = np.flatnonzero(np.diff(total // most)) + 1
    return (slice(i, j) for i, j in zip([0, *cuts], [*cuts, len(sizes)]) if i < j)


def _members(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each ``start`` to its ``end``, and which of the ranges each belongs to."""
    size = end - start
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) + np.repeat(start - np.cumsum(size) + size, size), owner


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))]


def score_passages(index: ItemIndex, owner: np.ndarray, term: np.ndarray, n_passages: int) -> np.ndarray:
    """Scores of passages with all items that can reach 1; of others, any number below 1.

    ``owner, term`` are the distinct terms of each passage, lightest first.  Up to its pivot, a
    passage's terms weigh less than 1 together, so an item needs one from there on: only those terms
    look for blocks of items, and the lighter ones count in full.  Blocks that stay below 1 even with
    the largest weight of each term are skipped.
    """
    n_blocks, n_items = int(index.blocks.max()) + 1, len(index.item_ids)
    total = np.cumsum(index.heaviest[term])
    begin = np.searchsorted(owner, np.arange(n_passages + 1))
    before = np.concatenate(([0.0], total))[begin[:-1]]
    # Slightly lower, as sums over all passages are rounded.
    light = total - before[owner] < 1 - 1e-6
    spare = np.bincount(owner[light], index.heaviest[term[light]], n_passages)
    spot, of = _postings(index.block_starts, term[~light])
    bound = np.bincount(owner[~light][of] * n_blocks + index.blocks[spot], index.block_weights[spot], n_passages * n_blocks)
    bound = bound.reshape(-1, n_blocks)
    reach = (bound > 0) & (bound + spare[:, None] >= 1 - 1e-9)
    some = reach.any(axis=1)[owner]
    spot, of = _postings(index.starts, term[some])
    passage, item = owner[some][of], index.items[spot]
    if not reach.all():
        inside = reach[passage, item // BLOCK_ITEMS]
        passage, item, spot = passage[inside], item[inside], spot[inside]
    return np.bincount(passage * n_items + item, index.weights[spot], n_passages * n_items).reshape(-1, n_items)


def retrieve(index: ItemIndex, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts and items where a passage scores enough to have the item, with the share of its word runs there.

    ``first`` has the place of each text's first word.  Every passage of every text queries the
    index.  Yields arrays of text, item, score, and the shares of the question's and of the answer's
    runs in the passage; retrieved items of which the passage has no run are left out.
    """
    at = np.searchsorted(index.terms, words)
    at[at == len(index.terms)] = 0
    known = index.terms[at] == words
    at = index.term_order[at]
    places, runs, ends = [], [], []
    for size in index.runs.sizes:
        # Only where all words of a run are known can it be one of an item.
        all_known = known[:max(len(words) - size + 1, 0)].copy()
        for i in range(1, size):
            all_known &= known[i:i + len(all_known)]
        place = np.flatnonzero(all_known)
        hashes = run_hashes(words, place, size)
        run = np.minimum(np.searchsorted(index.runs.hashes, hashes), len(index.runs.hashes) - 1)
        same = index.runs.hashes[run] == hashes
        places.append(place[same])
        runs.append(run[same])
        ends.append(place[same] + size)
    order = np.argsort(np.concatenate(places), kind="stable")
    place, run, run_end = (np.concatenate(x)[order] for x in (places, runs, ends))

    text, start, end = _passages(first, index.passage_words)
    n_terms, n_items, n_runs = len(index.terms), len(index.item_ids), len(index.runs.hashes)
    # A word brings as many postings as there are items that have it.
    postings = np.concatenate(([0], np.cumsum(np.where(known, np.diff(index.starts)[at], 0))))
    for k in _shares(postings[end] - postings[start] + n_items, PASSAGE_SCORES):
        n = len(text[k])
        spot, owner = _members(start[k], end[k])
        spot, owner = spot[known[spot]], owner[known[spot]]
        owner, term = np.divmod(_distinct(owner * n_terms + at[spot]), n_terms)
        scores = score_passages(index, owner, term, n)
        enough = scores >= 1

        spot, owner = _members(np.searchsorted(place, start[k]), np.searchsorted(place, end[k]))
        inside = (run_end[spot] <= end[k][owner]) & enough.any(axis=1)[owner]
        owner, there = np.divmod(_distinct(owner[inside] * n_runs + run[spot[inside]]), n_runs)
        spot, of = _postings(index.runs.starts, there)
        shared = np.bincount(owner[of] * 2 * n_items + index.runs.parts[spot], minlength=2 * n * n_items).reshape(n, n_items, 2)
        passage, item = np.nonzero(enough & shared.any(axis=2))
        shares = shared[passage, item] / np.maximum(index.runs.per_part.reshape(-1, 2)[item], 1)
        yield text[k][passage], item, scores[passage, item] * index.least[item], shares[:, 0], shares[:, 1]


FOUND = "contaminated boolean, item_ids array<long>, score double, question_overlap double, answer_overlap double"


def _scan(docs: DataFrame, index: ItemIndex | None, least: float) -> DataFrame:
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(FOUND)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words, first = _words(data, offsets)
            items: dict[int, set] = {}
            best = np.zeros((batch.num_rows, 3))
            for text, item, *measures in retrieve(index, words, first) if index else ():
                score, question, answer = measures
                long_answer = index.lengths[item] - index.answer_from[item] >= LEAST_ANSWER_WORDS
                telling = (index.answer_from[item] >= RUN_WORDS) | (score >= least)
                has = (telling & (question >= LEAST_OVERLAP)) | (long_answer & (answer >= LEAST_OVERLAP))
                for i in np.flatnonzero(has):
                    items.setdefault(int(text[i]), set()).add(int(index.item_ids[item[i]]))
                    best[text[i]] = max(tuple(best[text[i]]), tuple(m[i] for m in measures))
            found = [sorted(items.get(i, ())) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([bool(x) for x in found]), pa.array(found, pa.list_(pa.int64())),
                 *[pa.array(x) for x in best.T]], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def find_contamination(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Which documents contain benchmark items, and which ones.

    A document is contaminated when half of the runs of five words of an item's question, or of an
    answer long enough to tell, are in one passage.  Every passage of every text queries a BM25
    index of the items, and those that score as much as half of such runs must are checked word by
    word.  A question of fewer than five words also needs ``least`` of the item's own full score, as
    it may be anywhere.  Items are indexed in parts of bounded size, so any number will do.  Null and
    empty texts and items match nothing.

    Returns one row per document: ``doc_id, contaminated, item_ids`` and, for the best match,
    ``score, question_overlap, answer_overlap``.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    parts = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    if parts == 1:
        return _scan(docs, build_index(items.toPandas(), least), least)
    counts = count_items(items.where(part == i).toPandas() for i in range(parts))
    # Rows are told apart by a number that stays the same while each part scans them.
    rows = cut_lineage(docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text"))
    every = None
    for i in range(parts):
        scan = _scan(rows, build_index(items.where(part == i).toPandas(), least, counts), least)
        every = scan if every is None else every.unionByName(scan)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap"))
    return (every.groupBy("doc_id")
            .agg(F.max("contaminated").alias("contaminated"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"), best.alias("_b"))
            .select("doc_id.doc_id", "contaminated", "item_ids", "_b.*"))
