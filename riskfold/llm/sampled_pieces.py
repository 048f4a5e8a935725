"""Sampled SentencePiece segmentations that a row key makes reproducible, and their decoding."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from riskfold.llm.text_arrays import PrefixHashes, mix, slices

SPACE_MARK = "▁"
SPACE = 32
# Log weight of a byte piece, which is only likely where no other piece fits.
BYTE_WEIGHT = -25.0
# A lattice takes far more memory than its text, so fewer bytes are worked on at once.
LATTICE_BYTES = 1 << 17
SLICE_BYTES = 1 << 20
# Longer stretches without a space are walked through place by place.
LONG_UNIT = 256
LONG_BLOCK = 1 << 15


@dataclass
class Pieces:
    """A vocabulary: the bytes of every piece, its log weight, and a trie over all of them.

    A space stands for the mark that pieces write for it.  The state after ``state`` and a byte is
    ``base[state] + byte`` if ``parent`` there names ``state``; ``ends[state]`` is the piece that ends
    there or -1.
    """

    data: np.ndarray
    starts: np.ndarray
    weights: np.ndarray
    byte_pieces: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    ends: np.ndarray
    longest: int


def read_vocabulary(model_path: str) -> list[tuple[str, bool, bool]]:
    """Piece, whether it is a byte, and whether it is a control sign, by id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.is_byte(i), model.is_control(i) or model.is_unknown(i))
            for i in range(model.get_piece_size())]


def _pack(children: list[dict[int, int]], piece: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie as ``base``, ``parent`` and ``ends``, its states interleaved so that few places stay unused."""
    free = np.ones(256 * 8 + 2 * len(children), bool)
    free[0] = False
    place, base = np.zeros(len(children), np.int64), np.zeros(len(free), np.int32)
    parent, ends = np.full(len(free), -1, np.int32), np.full(len(free), -1, np.int32)
    lowest = 1
    # Parents come before their children in the list, so a state has its place when its turn comes.
    for state, after in enumerate(children):
        ends[place[state]] = piece[state]
        if not after:
            continue
        while not free[lowest]:
            lowest += 1
        steps = np.fromiter(after, np.int64)
        begin, width = max(lowest - int(steps.min()), 0), 256
        while True:
            if begin + width + 256 > len(free):
                grow = len(free)
                free = np.concatenate((free, np.ones(grow, bool)))
                base = np.concatenate((base, np.zeros(grow, np.int32)))
                parent, ends = (np.concatenate((x, np.full(grow, -1, np.int32))) for x in (parent, ends))
            fits = np.logical_and.reduce([free[begin + s:begin + s + width] for s in steps])
            if fits.any():
                break
            begin, width = begin + width, 2 * width
        base[place[state]] = begin = begin + int(fits.argmax())
        free[begin + steps] = False
        parent[begin + steps] = place[state]
        place[list(after.values())] = begin + steps
    return base, parent, ends


def build_pieces(vocabulary: list[tuple[str, bool, bool]], sharpness: float = 1.0) -> Pieces:
    """Weights follow the pieces' rank: the n-th merge counts as often as the n-th word of a language.

    A larger ``sharpness`` prefers few, frequent pieces; 0 makes all segmentations equally likely.
    """
    texts, byte_pieces, children, ends, longest = [], np.zeros(256, np.int32), [{}], [-1], 1
    weights = np.zeros(len(vocabulary))
    rank = 0
    for i, (piece, is_byte, is_control) in enumerate(vocabulary):
        text = bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace(SPACE_MARK, " ").encode()
        texts.append(b"" if is_control else text)
        if is_byte:
            byte_pieces[text[0]] = i
            weights[i] = BYTE_WEIGHT
        elif not is_control:
            rank += 1
            weights[i] = -sharpness * np.log(rank + 50.0)
            state = 0
            for c in text:
                if c not in children[state]:
                    children[state][c] = len(children)
                    children.append({})
                    ends.append(-1)
                state = children[state][c]
            ends[state] = i
            longest = max(longest, len(text))
    return Pieces(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), weights, byte_pieces,
                  *_pack(children, ends), longest)


def _edges(pieces: Pieces, text: np.ndarray, unit_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece of every piece found in the units, in order of the end."""
    at = np.arange(len(text), dtype=np.int32)
    found = [(at, at + 1, pieces.byte_pieces[text])]
    state = np.zeros(len(text), np.int32)
    for length in range(1, pieces.longest + 1):
        after = pieces.base[state] + text[at + (length - 1)]
        alive = np.flatnonzero(pieces.parent[after] == state)
        at, state = at[alive], after[alive]
        piece = pieces.ends[state]
        whole = np.flatnonzero(piece >= 0)
        found.append((at[whole], at[whole] + length, piece[whole]))
        more = np.flatnonzero(at + length < unit_end[at])
        at, state = at[more], state[more]
        if not len(at):
            break
    start, end, piece = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(end, kind="stable")
    return start[order], end[order], piece[order]


def _running_shares(share: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``share`` over edges into the same end up to each; the last one is 1, which no draw reaches."""
    running = np.cumsum(share)
    new = np.concatenate(([True], end[1:] != end[:-1]))
    before = (running - share)[new]
    running -= np.repeat(before, np.diff(np.append(np.flatnonzero(new), len(end))))
    running[np.append(new[1:], True)] = 1.0
    return np.minimum(running, 1.0)


def _backward_choices(pieces: Pieces, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Filters forwards through the lattice of every unit.

    Returns the edges and, for each, its end plus the summed probability of the edges into the
    same end up to it, so that one sorted search draws the last piece before any place.
    """
    unit = np.repeat(np.arange(len(starts)), ends - starts)
    start, end, piece = _edges(pieces, text, ends[unit])
    weight = pieces.weights[piece]
    depth = end - starts[unit[end - 1]]
    # Numbers of 16 bits are sorted faster.
    by_depth = np.argsort(depth.astype(np.int16), kind="stable")
    cuts = np.searchsorted(depth[by_depth], np.arange(1, int(depth.max()) + 2))
    # Scores of places: a unit's start has 0; the others are reached one depth at a time.
    place = np.zeros(len(text) + 1)
    share = np.empty(len(start))
    first = starts[unit]
    for a, b in zip(cuts[:-1], cuts[1:]):
        edge = by_depth[a:b]
        s, e = start[edge], end[edge]
        score = np.where(s == first[e - 1], 0.0, place[s]) + weight[edge]
        new = np.flatnonzero(np.concatenate(([True], e[1:] != e[:-1])))
        best = np.maximum.reduceat(score, new)
        size = np.diff(np.append(new, len(e)))
        p = np.exp(score - np.repeat(best, size))
        total = np.add.reduceat(p, new)
        place[e[new]] = best + np.log(total)
        share[edge] = p / np.repeat(total, size)
    return start, piece, end + _running_shares(share, end)


def _draws(row_key: np.ndarray | np.uint64, place: np.ndarray) -> np.ndarray:
    """A number from 0 to just below 1 for each place of a text."""
    return (mix(row_key + place.astype(np.uint64)) >> np.uint64(12)) / float(1 << 52)


def _sample_units(pieces: Pieces, text: np.ndarray, start: np.ndarray, end: np.ndarray, row_key: np.ndarray,
                  text_start: np.ndarray) -> np.ndarray:
    """The piece drawn at each place of ``text`` where one begins, else -1; equal units share one lattice."""
    _, one, unit_of = np.unique(PrefixHashes(text).of(start, end), return_index=True, return_inverse=True)
    length = (end - start)[one]
    unit_end = np.cumsum(length)
    unit_start = unit_end - length
    source = np.repeat(start[one] - unit_start, length) + np.arange(unit_end[-1])
    edge_start, edge_piece, edge_mark = _backward_choices(pieces, text[source], unit_start, unit_end)
    shift = start - unit_start[unit_of]
    here, floor = unit_end[unit_of], unit_start[unit_of]
    drawn = np.full(len(text), -1, np.int32)
    while len(here):
        # Far into a slice the sum can round up to here + 1, where the edges into the next end begin.
        mark = np.minimum(here + _draws(row_key, here + shift - 1 - text_start), np.nextafter(here + 1.0, 0))
        edge = np.searchsorted(edge_mark, mark, "right")
        here = edge_start[edge].astype(np.int64)
        drawn[here + shift] = edge_piece[edge]
        more = here > floor
        here, floor, shift, row_key, text_start = (x[more] for x in (here, floor, shift, row_key, text_start))
    return drawn


def _block_edges(pieces: Pieces, text: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of one unit that end after ``low`` and at most at ``high``."""
    begin = max(low - pieces.longest, 0)
    start, end, piece = _edges(pieces, text[begin:high], np.full(high - begin, high - begin))
    inside = slice(int(np.searchsorted(end, low - begin, "right")), None)
    return start[inside] + begin, end[inside] + begin, piece[inside]


def _sample_long_unit(pieces: Pieces, text: np.ndarray, row_key: np.uint64, place: np.ndarray) -> np.ndarray:
    """Like :func:`_sample_units` for one unit of any length.

    Only the score of every place is kept; edges are found once more, block by block, on the way back.
    """
    scores = np.zeros(len(text) + 1)
    blocks = [(low, min(low + LONG_BLOCK, len(text))) for low in range(0, len(text), LONG_BLOCK)]
    for low, high in blocks:
        start, end, piece = _block_edges(pieces, text, low, high)
        begin = max(low - pieces.longest, 0)
        score = scores[begin:high + 1].tolist()
        into = np.searchsorted(end, np.arange(low + 1, high + 2)).tolist()
        start, weight = (start - begin).tolist(), pieces.weights[piece].tolist()
        for here, a, b in zip(range(low + 1 - begin, high + 1 - begin), into[:-1], into[1:]):
            paths = [score[start[i]] + weight[i] for i in range(a, b)]
            best = max(paths)
            score[here] = best + log(sum([exp(p - best) for p in paths])) if b > a + 1 else best
        scores[begin:high + 1] = score
    drawn, here = np.full(len(text), -1, np.int32), len(text)
    for low, high in reversed(blocks):
        start, end, piece = _block_edges(pieces, text, low, high)
        share = _running_shares(np.exp(scores[start] + pieces.weights[piece] - scores[end]), end).tolist()
        into = np.searchsorted(end, np.arange(low + 1, high + 2)).tolist()
        draw = _draws(row_key, place[low:high]).tolist()
        while here > low:
            edge = bisect_right(share, draw[here - low - 1], into[here - low - 1], into[here - low])
            here = int(start[edge])
            drawn[here] = piece[edge]
    return drawn


def sample_pieces(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts end to end, and the offset of each text's first.

    Texts are cut before every run of spaces: no piece crosses there, so each cut has a lattice of its
    own and a few are worked on at once.  The draw at a place depends on the text's key, the seed and
    the place alone.
    """
    n = len(offsets) - 1
    # A space goes before every text, as the vocabulary expects.
    text = np.insert(data, offsets[:-1], SPACE) if n else data
    offsets = offsets + np.arange(n + 1)
    if not len(text):
        return np.zeros(0, np.int32), np.zeros(n + 1, np.int64)
    begins = text == SPACE
    begins[1:] &= ~begins[:-1]
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(text))
    owner = np.searchsorted(offsets, start, "right") - 1
    row_key = mix(keys.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    drawn = np.full(len(text), -1, np.int32)
    is_long = end - start > LONG_UNIT
    for i in np.flatnonzero(is_long):
        a, b, text_no = start[i], end[i], owner[i]
        drawn[a:b] = _sample_long_unit(pieces, text[a:b], row_key[text_no], np.arange(a, b) - offsets[text_no])
    start, end, owner = start[~is_long], end[~is_long], owner[~is_long]
    i = 0
    while i < len(start):
        a = start[i]
        k = max(int(np.searchsorted(end, a + LATTICE_BYTES, "right")), i + 1)
        b, text_no = end[k - 1], owner[i:k]
        found = _sample_units(pieces, text[a:b], start[i:k] - a, end[i:k] - a, row_key[text_no], offsets[text_no] - a)
        # Long units in between have their pieces already.
        drawn[a:b] = np.maximum(drawn[a:b], found)
        i = k
    chosen = np.flatnonzero(drawn >= 0)
    return drawn[chosen], np.searchsorted(chosen, offsets)


def join_pieces(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and their offsets: the exact inverse of :func:`sample_pieces`."""
    length = pieces.starts[ids + 1] - pieces.starts[ids]
    ends = np.concatenate(([0], np.cumsum(length)))
    source = np.repeat(pieces.starts[ids] - ends[:-1], length) + np.arange(ends[-1])
    text, places = pieces.data[source], ends[offsets]
    filled = places[:-1][np.diff(places) > 0]
    removed = np.concatenate(([0], np.cumsum(np.diff(places) > 0)))
    return np.delete(text, filled), places - removed


def encode_texts(docs: DataFrame, model_path: str, key: str = "doc_id", seed: int = 0,
                 sharpness: float = 1.0) -> DataFrame:
    """Encodes each text as one segmentation drawn from all that the vocabulary allows.

    Segmentations are drawn by forward filtering and backward sampling over the lattice of pieces.
    Equal key, text and seed give equal pieces on any cluster.  Bytes without a piece become byte
    pieces, so :func:`decode_pieces` restores every text; ``lossless`` says that it was tried.  A
    null text has no pieces, an empty one only the leading space; a null key counts as 0.

    Returns one row per document: ``key, piece_ids, n_pieces, lossless``.
    """
    pieces = build_pieces(read_vocabulary(model_path), sharpness)
    schema = docs.select(key).schema.add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "long").add("lossless", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, max_bytes=SLICE_BYTES):
            column = batch.column(0)
            keys = column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            ids, places = sample_pieces(pieces, data, offsets, keys, seed)
            back, ends = join_pieces(pieces, ids, places)
            same = np.concatenate(([0], np.cumsum(back != data))) if len(back) == len(data) else None
            intact = ((same[offsets[1:]] == same[offsets[:-1]]) & (ends[1:] == offsets[1:])
                      if same is not None else np.diff(ends) == -1)
            missing = batch.column(1).is_null()
            lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids, pa.int32()))
            empty = pa.scalar(None, lists.type)
            yield pa.RecordBatch.from_arrays(
                [column, pa.compute.if_else(missing, empty, lists),
                 pa.compute.if_else(missing, 0, pa.array(np.diff(places), pa.int64())), pa.array(intact)],
                names=schema.names)

    return docs.select(key, "text").mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """The texts of ``piece_ids``: ``key, text``.  Null ids give a null text."""
    pieces = build_pieces(read_vocabulary(model_path))
    schema = encoded.select(key).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column(1):
                if not ids.is_valid:
                    texts.append(None)
                    continue
                values = np.asarray(ids.values, np.int64)
                text, _ = join_pieces(pieces, values, np.array([0, len(values)]))
                texts.append(text.tobytes().decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(key, "piece_ids").mapInArrow(run, schema)
