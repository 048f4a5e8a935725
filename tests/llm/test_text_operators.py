"""Text operators against brute force, exact round trips and held-out labels.

All texts, labels and addresses here are made up for the tests.
"""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskfold.llm import (
    archives,
    contamination,
    exact_copies,
    licenses,
    quality,
    repeated_text,
    sampled_pieces,
    shards,
    similar_sets,
    toxicity,
)
from riskfold.llm.license_texts import LICENSE_TEXTS, whole_texts
from riskfold.llm.text_arrays import slices
from riskfold.llm.text_features import measure

DOCS = "doc_id long, text string, lang string, source string, size string"
_random = random.Random(5)
WORDS = ["".join(_random.choices("abcdefghiklmnoprstu", k=_random.randint(2, 8))) for _ in range(600)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, tiny and very long texts, copies, near copies and a shared passage."""
    rng = random.Random(1)
    base, passage = prose(rng, 120), prose(rng, 40)
    found = [None, "", "  \n", "One", "one", base, base, prose(rng, 12000), "é漢字▁ x\x00", passage + passage]
    for _ in range(25):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        found.append(" ".join(words))
    found += [prose(rng, 20) + " " + passage + " " + prose(rng, rng.randint(5, 60)) for _ in range(10)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "size" clashes with a column that an operator makes itself.
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies(docs, texts):
    last = {}
    for i, t in enumerate(texts):
        last[t or ""] = i
    rows = exact_copies.find_copies(docs, digest_all=True).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {i: last[t or ""] for i, t in enumerate(texts)}
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(last.values())
    assert all(r.digest == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
    left = exact_copies.drop_copies(docs.unionByName(docs.where("doc_id in (6, 7)")))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(last.values())


@pytest.mark.parametrize("full_bins", [False, True])
def test_similar_documents(docs, texts, full_bins, monkeypatch):
    """Also where bins tell nothing, as in a very large corpus, and common shingles are found in the prefixes."""
    moved, prefixes = [], similar_sets._prefixes
    monkeypatch.setattr(similar_sets, "_prefixes", lambda d, n, common: moved.append(len(common)) or prefixes(d, n, common))
    if full_bins:
        monkeypatch.setattr(similar_sets, "COMMON_SETS", 3)
        monkeypatch.setattr(similar_sets, "_bin_counts", lambda _: np.ones(1 << similar_sets.BIN_BITS, np.int64))
    sets = []
    for t in texts:
        w = "".join(c.lower() if c < "\x80" else c for c in t or "").split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = similar_sets.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert (max(moved) > 0) == full_bins


@pytest.mark.parametrize("spread", [4000, 1])
def test_repeated_text(docs, texts, spread, monkeypatch):
    monkeypatch.setattr(repeated_text, "SPREAD_FROM", spread)
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    rows = repeated_text.remove_repeats(docs).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(1, 80)), None, f"s{min(i % 9, 3)}", "x") for i in range(3000)]
    rows += [(5000 + i, "copied text", "en", "s1", "x") for i in range(500)]
    found = shards.shard_by_bytes(spark.createDataFrame(rows, DOCS), 16).toPandas()
    size = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(size) == 16 and size.max() < 1.02 * size.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert found[found.doc_id >= 5000]["shard"].nunique() == 1


@pytest.mark.parametrize("copies, n_shards", [(150, 1), (500, 3)])
def test_copies_share_a_shard_that_can_hold_them(spark, copies, n_shards):
    """Four shards: the copies weigh 0.5 to 0.8 of one, then more than two."""
    rows = [(i, f"{i:099d}", "en", "s1", "x") for i in range(650 if copies == 150 else 300)]
    rows += [(5000 + i, "c" * 99, "en", "s1", "x") for i in range(copies)] + [(5000, "c" * 99, "en", "s1", "x"), (9000, None, None, None, None)]
    found = shards.shard_by_bytes(spark.createDataFrame(rows, DOCS), 4).toPandas()
    assert len(found) == len(rows)
    assert found[(found.doc_id >= 5000) & (found.doc_id < 9000)]["shard"].nunique() == n_shards
    last = found[found.doc_id == 9000].iloc[0]
    assert (last["size"], last["text_crc32"]) == (1, 0)


def test_licenses(spark):
    mit = LICENSE_TEXTS["MIT"][0]
    rows = [(1, "Copyright (c) 2020 Made-up Name\n\n" + mit.upper().replace(",", " ;")), (2, mit + " More."), (3, None),
            (4, ""), (5, "Licensed under the Apache Licence, version 2.0")]
    found = licenses.match_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    assert {r.doc_id: r.license_id for r in found.collect()} == {1: "MIT", 2: None, 3: None, 4: None, 5: "Apache-2.0"}


def test_whole_license_texts(spark):
    whole = whole_texts()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(whole)
    names = sorted(whole)
    rows = [(i, whole[name][0]) for i, name in enumerate(names)]
    rows.append((100, whole["Apache-2.0"][0].replace("[yyyy] [name of copyright owner]", "2020 Made-up Name")))
    rows.append((101, whole["GPL-3.0-only"][0][:9000]))
    found = licenses.match_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    assert {r.doc_id: r.license_id for r in found.collect()} == {**dict(enumerate(names)), 100: "Apache-2.0", 101: None}


def test_license_notices(spark):
    """The holders are made up."""
    mit, bsd = LICENSE_TEXTS["MIT"][0], LICENSE_TEXTS["BSD-2-Clause"][0]
    flat = " ".join(mit.split())
    texts = {
        "MIT": ["Copyright (c) 2020 Made-up Name\n\n" + mit, "Copyright (c) 2020 Made-up Name " + flat,
                "MIT License Copyright (c) 2020 Made-up Name " + flat, "Copyright Made-up Name 2020\n\n" + mit,
                "Copyright Made-up Name and other contributors\n" + mit, "Copyright Made-up Name 2020. " + flat,
                "© 2020 Made-up Name\nAll rights reserved.\n" + mit],
        "BSD-2-Clause": ["Copyright (c) 2020, Made-up Name. All rights reserved. " + " ".join(bsd.split()),
                         # Every word on its own line: lines that begin with "copyright" are not notices here.
                         "\n".join(bsd.split()), bsd.replace(" copyright ", "\ncopyright ").replace(" COPYRIGHT ", "\nCOPYRIGHT ")],
        "GPL-3.0-only": [" ".join(whole_texts()["GPL-3.0-only"][0].split())],
        None: ["Copyright Made-up Name 2020", "Copyright (c) 2020 Made-up Name. " + flat + " More."],
    }
    rows = [(name, text.replace("\n", end)) for name, found in texts.items() for text in found for end in ("\n", "\r\n", "\r")]
    found = licenses.match_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"),
                                    licenses.known_licenses(spark))
    assert {r.doc_id: r.license_id for r in found.collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_pieces_round_trip(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sampled_pieces.encode_texts(docs, model)
    first = {r.doc_id: r for r in encoded.collect()}
    again = {r.doc_id: r.piece_ids for r in sampled_pieces.encode_texts(docs.repartition(5), model).collect()}
    assert all(r.lossless and r.piece_ids == again[i] for i, r in first.items())
    assert first[5].piece_ids != first[6].piece_ids  # equal texts, different keys
    assert {r.doc_id: r.text for r in sampled_pieces.decode_pieces(encoded, model).collect()} == dict(enumerate(texts))


def test_pieces_of_largest_draws(monkeypatch):
    """All draws are (2^52 - 1) / 2^52, also at places above 100000."""
    monkeypatch.setattr(sampled_pieces, "mix", lambda x: np.full_like(x, (1 << 64) - 1))
    vocabulary = [(f"<0x{i:02X}>", True, False) for i in range(256)] + [(p, False, False) for p in ("▁0", "00", "0", "1", "f")]
    data = np.frombuffer(" ".join(f"{i:06x}" for i in range(16000)).encode(), np.uint8)
    pieces = sampled_pieces.build_pieces(vocabulary)
    ids, places = sampled_pieces.sample_pieces(pieces, data, np.array([0, len(data)]), np.array([7]))
    assert np.array_equal(sampled_pieces.join_pieces(pieces, ids, places)[0], data)


def test_contamination(spark):
    rng = random.Random(3)
    items = [(i, f"{prose(rng, 25)} {prose(rng, 10)}") for i in range(80)] + [(900, None), (901, "")]
    rows = [(i, prose(rng, 300) + (" " + items[i][1].upper() if i % 4 == 0 else "") + " " + prose(rng, 50))
            for i in range(80)] + [(100, None), (101, "")]
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_ids for r in found} == {i: [i] if i < 80 and i % 4 == 0 else [] for i, _ in rows}


def test_contamination_by_parts_of_items(spark):
    """A question alone, a long answer alone and half a question are each enough; a short question alone is not."""
    rng = random.Random(8)
    asked = [(prose(rng, 24), prose(rng, 9)) for _ in range(60)] + [("Zorkel?", prose(rng, 30))]
    parts = {0: asked[0][0], 1: asked[1][1], 2: " ".join(asked[2][0].split()[:14]), 3: " ".join(asked[3][0].split()[-14:]),
             60: "zorkel"}
    rows = [(i, f"{prose(rng, 200)} {part} {prose(rng, 90)}") for i, part in parts.items()]
    found = contamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, f"{q} {a}") for i, (q, a) in enumerate(asked)], "item_id long, text string")).collect()
    assert {r.doc_id: r.item_ids for r in found} == {0: [0], 1: [1], 2: [2], 3: [3], 60: []}


def test_archives(spark, tmp_path):
    page = "<p>" + "long page \r\n\r\nWARC/1.1 " * 60
    rows = [(1, "http://www.b.example/x", page), (2, "http://a.example/", page), (3, None, None), (4, "http://[bad", "short"),
            (5, "http://a.example/", "short"), (6, "http://a.example/", page + "é")]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = archives.read_captures(spark, str(tmp_path / "w")).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in found} == {
        i: ("revisit", 2) if i == 1 else ("response", None) for i in range(1, 7)}
    assert all((r.payload_bytes, r.payload_digest) == (len(h), hashlib.sha1(h).hexdigest())
               for r in found for h in [(rows[r.page_id - 1][2] or "").encode()])
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys)
    for r in found:
        with open(tmp_path / "w" / r.archive, "rb") as file:
            file.seek(r.record_offset)
            record = archives.unpack(file.read())[0].decode()
        assert f"WARC-Record-ID: <{archives.RECORD_URN}{r.page_id}>" in record
        assert r.record_type == "revisit" or record.endswith("\r\n\r\n" + (rows[r.page_id - 1][2] or ""))


def test_archives_of_repeated_and_missing_ids(spark, tmp_path):
    schema = "page_id long, url string, html string, record_type string"
    rows = [(None, "http://a.example/", "x", "clash"), (7, "http://a.example/", "y" * 2000, None),
            (7, "http://a.example/", "y" * 2000, None), (8, "http://a.example/", None, None)]
    archives.write_archives(spark.createDataFrame(rows, schema), str(tmp_path / "w"))
    found = archives.read_captures(spark, str(tmp_path / "w")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type) for r in found) == [
        (0, 1, "response"), (7, 2000, "response"), (7, 2000, "response"), (8, 0, "response")]
    archives.write_archives(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert archives.read_captures(spark, str(tmp_path / "none")).count() == 0


def test_loser_tree_merges():
    rng = random.Random(4)
    for k in range(8):
        runs = [sorted(rng.randint(0, 50) for _ in range(rng.randint(0, 9))) for _ in range(k)]
        assert list(archives.LoserTree(runs, lambda x: x)) == sorted(sum(runs, []))


def test_quality_and_toxicity(spark):
    """The two classes are made up: bad texts shout, toxic ones call the reader a zorkel."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        text, bad, toxic = prose(rng, 60), i % 5 == 0, i % 4 == 1
        if toxic:
            text = text.replace(" ", " you zorkel ", 3)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, "en", f"s{i % 3}", "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows + [(1000, None, None, None, None), (1001, "", "en", "s9", "x")], DOCS)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = known.where(F.col("doc_id") % 3 != 0)
    keep = {r.doc_id: r.keep for r in quality.score_quality(docs, train).collect()}
    assert keep == {**{i: bool(q) for i, q, _ in labels}, 1000: False, 1001: False}
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, train).collect()}
    assert len(scores) == 602
    assert np.mean([scores[i] == t for i, _, t in labels if i % 3 == 0]) > 0.97


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in [exact_copies.find_copies(none), similar_sets.similar_documents(none), repeated_text.remove_repeats(none),
                  shards.shard_by_bytes(none), quality.score_quality(none, labels), toxicity.score_toxicity(none, labels)]:
        assert found.count() == 0


def test_contamination_does_not_depend_on_parts_of_items(spark, monkeypatch):
    """Several small indexes find what one finds, row by row, also where ids repeat or are missing."""
    rng = random.Random(10)
    asked = [(i, f"{prose(rng, rng.randint(3, 30))} {prose(rng, rng.randint(2, 15))}") for i in range(80)]
    items = spark.createDataFrame(asked + [(90, None), (91, "")], "item_id long, text string")
    rows = [(i // 2 if i % 9 else None, prose(rng, 50) + " " + " ".join(asked[i % 80][1].split()[:rng.randint(2, 40)])
             + " " + prose(rng, 50)) for i in range(160)] + [(7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for size in (contamination.INDEX_BYTES, 3000):
        monkeypatch.setattr(contamination, "INDEX_BYTES", size)
        found.append(sorted((str(r.doc_id), r.item_ids, round(r.score, 9)) for r in
                            contamination.find_contamination(docs, items).collect()))
    assert found[0] == found[1] and len(found[0]) == len(rows) and sum(bool(r[1]) for r in found[0]) > 50


def test_long_copyright_notices(spark):
    """A notice with any number of (made-up) holders is seen through, on its own line or before the licence."""
    mit = LICENSE_TEXTS["MIT"][0]
    holders = "Copyright (c) 2020 " + ", ".join(f"Holder{i} Name" for i in range(500))
    rows = [(1, f"{holders}\n\n{mit}"), (2, f"{holders} {' '.join(mit.split())}"), (3, "x copyright (c) 2020 " * 20000)]
    found = licenses.match_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    assert {r.doc_id: r.license_id for r in found.collect()} == {1: "MIT", 2: "MIT", 3: None}


def test_dropping_copies_moves_only_texts_whose_id_repeats(spark, monkeypatch):
    filtered, keep = [], exact_copies.maybe_in
    monkeypatch.setattr(exact_copies, "maybe_in", lambda df, keys, wanted: filtered.append(df.columns) or keep(df, keys, wanted))
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "c"), (None, "c"), (2, "d")], "doc_id long, text string")
    left = exact_copies.drop_copies(docs).collect()
    assert sorted(map(tuple, left), key=str) == [(2, "a"), (2, "d"), (3, "b"), (None, "c")] and ["doc_id", "text"] in filtered


def test_measuring_texts_takes_little_memory():
    """The arrays made of a slice of texts fit beside those of other tasks."""
    texts = pa.RecordBatch.from_pydict({"text": ["some words of a text, " * 50] * 4000})
    tracemalloc.start()
    try:
        n = sum(len(measure(data, offsets, np.zeros(0, np.uint64))) for _, data, offsets in slices(iter([texts])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 4000 and peak < 100 << 20
