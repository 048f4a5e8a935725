"""Lexical search, resampling and secret scans against brute force.

All texts, passwords and keys here are made up for the tests.
"""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from riskfold.llm import importance, lexical_search, secrets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# "score" and "rank" clash with columns that the operators make themselves.
DOCS = "doc_id long, text string, score string, rank string"
ITEMS = "item_id long, text string, doc_id string"


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéZ7漢", k=rng.randint(1, 9))) for _ in range(150)] + ["q" * 49, "Ü" * 70]
    found = [None, "", " -- ", "One", "one ONE", "w " * 30000]
    found += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    return found + found[10:40] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(1000 - i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def items(spark, texts):
    return spark.createDataFrame([(1, texts[12], "x"), (2, texts[13] + " one", "x"), (3, "unknown", "x"), (4, None, "x"),
                                  (5, "", "x"), (6, " ".join(t or "" for t in texts[:60]), "x")], ITEMS)


@pytest.mark.parametrize("sides", [(2048, 2048, 256, 8 << 20), (7, 5, 2, 30_000)])
def test_search(spark, docs, items, monkeypatch, sides):
    """Small tiles and several blocks of items give the same result as large ones."""
    for name, value in zip(("DOCS", "TERMS", "ITEMS", "ITEM_BYTES"), sides):
        monkeypatch.setattr(lexical_search, name, value)
    counts = {r.doc_id: Counter(words(r.text)) for r in docs.collect()}
    held = Counter(t for c in counts.values() for t in c)
    n_docs, n_all = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    expected = set()
    for item in items.collect():
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(item.text)) if c[t])
            scores += [(-score, doc)] * (score > 0)
        expected |= {(item.item_id, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:10])}
    found = lexical_search.search(docs, items).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) >= 30


def test_search_ranks_every_repeated_row(spark):
    docs = spark.createDataFrame([(None, "a b")] + [(7, "a b")] * 3 + [(9, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [
        (1, 7), (2, 7), (3, 7), (4, None)]


def test_word_run_buckets(texts):
    data = [(t or "").encode() for t in texts]
    buckets, owners, n_words = importance.run_buckets(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for i, text in enumerate(texts):
        w = words(text)
        assert n_words[i] == len(w)
        for size, bucket, owner in zip((1, 2, 3), buckets, owners):
            runs = [" ".join(w[k:k + size]) for k in range(len(w) - size + 1)]
            assert bucket[owner == i].tolist() == [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]


def test_draw_like(docs, items):
    def runs(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[k:k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(w) - n + 1)]

    texts = {r.doc_id: r.text for r in docs.collect()}
    corpus = Counter(b for t in texts.values() for b in runs(t))
    target = Counter(b for r in items.collect() for b in runs(r.text))
    sizes = corpus.total() + 10000, target.total() + 10000
    gain = [math.floor(1000 * math.log((target[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in range(10000)]
    rows = {}
    for doc, text in texts.items():
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs(text))
        rows[doc] = len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((-rows[doc][2], doc) for doc, text in texts.items() if len(words(text)) >= 20)
    place = {doc: k + 1 for k, (_, doc) in enumerate(able[:len(able) * 30 // 100])}
    found = importance.draw_like(docs, items, percent=30)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {doc: (*row, place.get(doc)) for doc, row in rows.items()}


def test_draw_like_settles_ties_and_repeated_rows(spark, monkeypatch):
    """All scores are equal, so the smallest ids are drawn, and one of two equal rows at the end."""
    monkeypatch.setattr(importance, "gumbel_noise", lambda key="doc_id", seed=42: importance.F.lit(0).cast("long"))
    rows = [(i // 2, "same words " * 20) for i in range(40)] + [(None, "same words " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = importance.draw_like(docs, docs, percent=13).where("rank is not null").orderBy("rank")
    assert [(r["rank"], r.doc_id) for r in drawn.collect()] == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)]


def test_secrets_of_known_forms(spark):
    rng = random.Random(9)
    parts = ["secret=token: ", "abcdefgh", "password", "API_KEY", "apikey", ' = "', "'", ":", " ", "é漢", "AKIA", "B7" * 9, "AKIA" + "C3" * 8,
             "0a1b2c3d4e5f" * 2, "f", "\n", "x_-/+.=", "toKen", "=", "zz"]
    texts = [None, "", "no secret here"] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    texts.append("token=abcdef " * 3000)
    patterns = [(secrets.ASSIGNED, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    expected = {i: sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(patterns)
                          for m in re.finditer(pattern, text or "") if len(m[group]) >= least) for i, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: [tuple(s) for s in r.spans if s.kind < 3] for r in found} == expected


def test_random_strings_among_ordinary_ones(spark):
    rng = random.Random(3)
    names = "quick brown fox over lazy with international configuration management service handler factory".split()
    rows = []
    for i in range(300):
        random_one = base64.b64encode(rng.randbytes(rng.choice([30, 48, 3000]))).decode().replace("/", "_")
        ordinary = rng.choice(["".join(rng.choice(names).title() for _ in range(6)), "/".join(rng.choices(names, k=6)),
                               "0123456789" * 2, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijkl", "x" * 5000])
        rows.append((i, f"é {random_one if i % 3 == 0 else ordinary}."))
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    right = [[tuple(s) for s in found[i]] == ([(2, 3, len(text) - 1)] if i % 3 == 0 else []) for i, text in rows]
    assert np.mean(right) > 0.98


def test_discovery_limits_are_those_of_sorting(spark):
    rng = random.Random(1)
    rows = [(g, rng.random() ** (5 * g + 1)) for g in range(4) for _ in range(200)]
    limits = secrets.discovery_limits(spark.createDataFrame(rows, "group int, p double"), 0.1)
    for g in range(4):
        p = sorted(x for h, x in rows if h == g)
        n = max((k + 1 for k, x in enumerate(p) if x <= 0.1 * (k + 1) / len(p)), default=0)
        assert sum(x <= limits[g] for x in p) == n


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some_docs, some_items = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert secrets.find_secrets(docs).count() == 0
    for d, i, drawn in ((docs, items, 0), (docs, some_items, 0), (some_docs, items, 1)):
        assert lexical_search.search(d, i).count() == 0
        assert importance.draw_like(d, i).count() == drawn
