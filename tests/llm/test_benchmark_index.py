"""The index of benchmark items against plain loops over made-up texts and items."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskfold.llm import contamination as c

_random = random.Random(21)
WORDS = ["".join(_random.choices("abcdefghiklmnoprstu", k=_random.randint(2, 7))) for _ in range(4000)]


def prose(rng, n):
    # Some words are far more frequent than others.
    return " ".join(WORDS[int(len(WORDS) * rng.random() ** 3)] for _ in range(n)) + "."


def split(text):
    return re.findall(r"[0-9a-z]+", (text or "").lower())


@pytest.fixture(scope="module")
def items():
    rng = random.Random(22)
    return [(i, f"{prose(rng, rng.randint(2, 25))} {prose(rng, rng.randint(1, 14))}") for i in range(150)]


@pytest.fixture(scope="module")
def rows(items):
    """Texts with whole items, parts of them and nothing, a very long one, repeated rows and ids, null and empty."""
    rng = random.Random(23)
    found = []
    for i, (_, text) in enumerate(items):
        words = text.split()
        at = rng.randrange(len(words))
        part = words[at:at + rng.randint(1, 30)] if i % 3 else words
        found.append((i, f"{prose(rng, rng.randint(1, 150))} {' '.join(part)} {prose(rng, rng.randint(1, 150))}"))
    long = " ".join(f"{prose(rng, 300)} {text}" for _, text in items[:40])
    return found + found[:5] + [(3, prose(rng, 60)), (500, long), (501, None), (502, ""), (503, " ."), (None, items[9][1])]


def passages(words, size):
    half = size // 2
    starts = range(0, max(len(words) - half, 1), half)
    return [words[s:s + 2 * half] for s in starts]


def runs(words, size):
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def shares(items):
    """For each item, what share of its own BM25 score each of its words gives."""
    counts = {i: Counter(split(t)) for i, t in items}
    n, mean = len(items), sum(sum(k.values()) for k in counts.values()) / len(items)
    df = Counter(w for k in counts.values() for w in k)
    found = {}
    for i, k in counts.items():
        norm = c.K1 * (1 - c.B + c.B * sum(k.values()) / mean)
        weight = {w: math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * tf * (c.K1 + 1) / (tf + norm) for w, tf in k.items()}
        found[i] = {w: x / sum(weight.values()) for w, x in weight.items()}
    return found


def test_every_item_above_its_threshold_is_retrieved(items, rows):
    index = c.build_index(pd.DataFrame(items, columns=["item_id", "text"]))
    weights = shares(items)
    queries = [set(p) for _, text in rows for p in passages(split(text), index.passage_words)]
    number = {word: index.term_order[np.searchsorted(index.terms, c._words(np.frombuffer(word.encode(), np.uint8),
                                                                         np.array([0, len(word)]))[0][0])]
              for word in {w for k in weights.values() for w in k}}
    pairs = sorted((i, number[w]) for i, q in enumerate(queries) for w in q if w in number)
    owner, term = np.array(pairs).T
    scores = c.score_passages(index, owner, term, len(queries))
    above = 0
    for place, item in enumerate(index.item_ids):
        for i, query in enumerate(queries):
            expected = sum(x for w, x in weights[item].items() if w in query) / index.least[place]
            if expected >= 1 + 1e-9:
                above += 1
                assert scores[i, place] == pytest.approx(expected)
            elif expected < 1 - 1e-9:
                assert scores[i, place] < 1
    assert 1000 < above < len(queries) * len(items) / 2


def test_memory_stays_bounded_where_items_share_their_words():
    """Made-up items and texts of few different words: nearly every word of a text leads to every item."""
    rng = random.Random(24)
    items = pd.DataFrame([(i, " ".join(rng.choices(WORDS[:60], k=40)) + ".") for i in range(200)], columns=["item_id", "text"])
    index = c.build_index(items)
    texts = [" ".join(rng.choices(WORDS[:60], k=80)).encode() for _ in range(4000)] + [items["text"][7].encode()]
    words, first = c._words(np.frombuffer(b" ".join(texts), np.uint8), np.cumsum([0, *(len(t) + 1 for t in texts[:-1]), len(texts[-1])]))
    tracemalloc.start()
    found = {(int(t), int(index.item_ids[i])) for text, item, *_, question, _ in c.retrieve(index, words, first)
             for t, i, q in zip(text, item, question) if q == 1}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (4000, 7) in found and peak < 200e6


def test_texts_with_items_are_those_of_a_plain_search(spark, items, rows):
    """A plain search looks at all pairs of passages and items, without any index."""
    size = 2 * max(len(split(t)) for _, t in items)
    weights = shares(items)
    parts = {}
    for i, text in items:
        sentences = text.split(". ")
        parts[i] = split(sentences[0]), split(sentences[1])

    def has(passage, item):
        question, answer = parts[item]
        share = [len(runs(p, c.RUN_WORDS) & runs(passage, min(c.RUN_WORDS, len(p)))) / len(runs(p, c.RUN_WORDS))
                 for p in (question, answer)]
        score = sum(x for w, x in weights[item].items() if w in set(passage))
        telling = len(question) >= c.RUN_WORDS or score >= c.LEAST_SCORE
        return (telling and share[0] >= 0.5) or (len(answer) >= c.LEAST_ANSWER_WORDS and share[1] >= 0.5)

    expected = [(str(i), sorted({k for p in passages(split(t), size) for k in parts if has(p, k)})) for i, t in rows]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    found = c.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.item_ids) for r in found) == sorted(expected)
    assert sum(bool(k) for _, k in expected) > 60


def test_empty_tables(spark, items, rows):
    docs, none = "doc_id long, text string", spark.createDataFrame([], "item_id long, text string")
    assert c.find_contamination(spark.createDataFrame([], docs), spark.createDataFrame(items, none.schema)).count() == 0
    assert not any(r.contaminated for r in c.find_contamination(spark.createDataFrame(rows, docs), none).collect())
