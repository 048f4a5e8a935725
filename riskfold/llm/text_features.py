"""Dense measures of a text that quality and toxicity models learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskfold.llm.text_arrays import LOWER, PrefixHashes, group_sums, slices, word_bounds

MEASURES = [
    "log_words", "word_length", "capitals", "symbols", "exclamations", "digits", "bars", "line_breaks",
    "repeated_word", "distinct_words", "obfuscated", "lexicon", "lexicon_any", "near_you", "unmarked_words",
]

# Forms of "you" and "your" in English, French, German and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "tu", "te", "toi", "ton", "ta", "vous", "votre", "du", "dich",
                 "dir", "dein", "deine", "ihr", "euch", "ti", "tus", "usted", "ustedes", "vosotros"]
# A lexicon hit counts as aimed at the reader within this many words of such a form.
NEAR_WORDS = 5
# Entries of a lexicon are hashes of whole words or of their first bytes, up to these lengths.
STEM_BYTES = (3, 4, 5, 6, 7)

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#$%&*@^~<>{}[]\\=+_"]] = True
_APART = ~_LETTER


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of each run of letters, whole and cut to each stem length, and each text's first word."""
    start, end, first = word_bounds(data, offsets, _APART)
    hashes = PrefixHashes(LOWER[data])
    stems = [hashes.of(start, np.minimum(end, start + n)) for n in STEM_BYTES]
    return [hashes.of(start, end), *stems], first


def hashed_words(words: list[str]) -> np.ndarray:
    """The codes of whole words, as :func:`word_codes` gives them."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.unique(word_codes(data, np.array([0, len(data)]))[0][0])


def _in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def measure(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per text; rates are 0 for a text without words."""
    n_bytes = np.maximum(np.diff(offsets), 1)
    share = lambda marked: group_sums(marked, offsets) / n_bytes
    start, end, first = word_bounds(data, offsets)
    n = np.diff(first)
    per_word = np.maximum(n, 1)
    hashes = PrefixHashes(LOWER[data])
    words = hashes.of(start, end)
    again = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    again[first[:-1][n > 0]] = False
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], float)

    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    has_letter = letters[end] - letters[start]
    # A word whose inside, without its last three bytes, mixes letters with other signs.
    inner = np.maximum(start, end - 3)
    mixed = (has_letter > 0) & (letters[inner] - letters[start] < inner - start)
    capitals = np.concatenate(([0], np.cumsum((data >= 65) & (data <= 90))))
    loud = capitals[end] - capitals[start] > 1

    codes, first_code = word_codes(data, offsets)
    hit = np.zeros(len(codes[0]), bool)
    for code in codes:
        hit |= _in(code, lexicon)
    you = np.flatnonzero(_in(codes[0], _YOU))
    hits = np.flatnonzero(hit)
    near = np.zeros(len(hit), bool)
    if len(you) and len(hits):
        k = np.searchsorted(you, hits)
        gap = np.minimum(np.abs(you[np.minimum(k, len(you) - 1)] - hits), np.abs(you[np.maximum(k - 1, 0)] - hits))
        near[hits] = gap <= NEAR_WORDS
    n_codes = np.maximum(np.diff(first_code), 1)
    lexicon_hits = group_sums(hit, first_code)
    plain = group_sums(~mixed & (has_letter > 0) & ~loud, first)
    return np.column_stack([
        np.log1p(n), group_sums(end - start, first) / per_word, group_sums(loud, first) / per_word,
        share(_SYMBOL[data]), share(data == 33), share(_DIGIT[data]), share(data == 124), share(data == 10),
        group_sums(again, first) / per_word, distinct / per_word, group_sums(mixed, first) / per_word,
        lexicon_hits / n_codes, np.minimum(lexicon_hits, 5), group_sums(near, first_code) / n_codes,
        plain / per_word,
    ])


_YOU = hashed_words(SECOND_PERSON)


def with_measures(docs: DataFrame, keep: list[str], lexicon: np.ndarray | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` and all ``MEASURES`` of its whole texts.

    ``lexicon`` holds sorted word codes; without one, its measures are 0.  A null text
    measures like an empty one.
    """
    wanted = np.zeros(0, np.uint64) if lexicon is None else np.sort(lexicon)
    kept = docs.select(*keep, "text")
    schema = kept.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            values = measure(data, offsets, wanted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(v) for v in values.T], names=[*keep, *MEASURES])

    return kept.mapInArrow(run, schema)
