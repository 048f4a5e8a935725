"""The corpus pipeline's stages on made-up tables, and the sampling of pieces that ends it."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from riskfold.llm import sampled_pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep string"
_rng = random.Random(12)
WORDS = ["".join(_rng.choices("abcdefghiklmnoprstu", k=_rng.randint(2, 8))) for _ in range(500)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents, copies, near copies, a leaked item, odd texts and repeated rows."""
    rng = random.Random(7)
    good = [prose(rng, 80) for _ in range(300)]
    item = prose(rng, 20) + " " + prose(rng, 12)
    texts = dict(enumerate(good))
    texts |= {300 + i: prose(rng, 60).upper().replace(" ", "!! ") for i in range(100)}
    texts |= {400: good[0], 401: good[1].replace(good[1].split()[40], "changed", 1), 402: good[2] + " " + item,
              403: None, 404: "", 405: prose(rng, 30000), 406: "x" * 50000}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in texts.items()]
    rows += [rows[3], (None, good[4] + " " + prose(rng, 60), None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(400)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        if name != "pieces":
            assert docs.columns == before.columns
            kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert not set(range(300, 400)) & set(kept["quality"]) and set(range(300)) <= set(kept["quality"])
    gone = {a: set(kept[a]) - set(kept[b]) for a, b in zip(kept, list(kept)[1:])}
    assert gone["exact copies"] == {401} and gone["similar documents"] == {402}
    assert 0 in set(kept["quality"]) - set(kept["exact copies"]) and kept["exact copies"][3] == 1
    encoded = docs.collect()
    assert all(r.lossless for r in encoded) and Counter(r.doc_id for r in encoded) == kept["benchmark items"]


def test_stages_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.fixture(scope="module")
def pieces():
    made_up = ["▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab", "bab"]
    bytes_ = [(f"<0x{b:02X}>", True, False) for b in range(256)]
    return sampled_pieces.build_pieces([("<s>", False, True), *bytes_, *[(p, False, False) for p in made_up]])


@pytest.mark.parametrize("long_unit", [256, 0])
def test_segmentations_are_drawn_by_their_weight(pieces, monkeypatch, long_unit):
    """Both ways of sampling draw every segmentation as often as its pieces' weights say."""
    monkeypatch.setattr(sampled_pieces, "LONG_UNIT", long_unit)
    monkeypatch.setattr(sampled_pieces, "LONG_BLOCK", 2)
    text, n = b" ababa", 6000
    spelled = {i: pieces.data[pieces.starts[i]:pieces.starts[i + 1]].tobytes() for i in range(1, len(pieces.weights))}

    def every(at):
        if at == len(text):
            yield (), 0.0
        for i, piece in spelled.items():
            if text.startswith(piece, at):
                yield from (((i, *rest), pieces.weights[i] + w) for rest, w in every(at + len(piece)))

    weight = {ids: math.exp(w) for ids, w in every(0)}
    total = sum(weight.values())
    data = np.frombuffer(text[1:] * n, np.uint8)
    ids, places = sampled_pieces.sample_pieces(pieces, data, np.arange(n + 1) * 5, np.arange(n))
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(places[:-1], places[1:]))
    assert set(seen) <= set(weight)
    for segmentation, w in weight.items():
        p = w / total
        assert abs(seen[segmentation] - n * p) < 5 * math.sqrt(n * p) + 1


def test_pieces_do_not_depend_on_slices(monkeypatch):
    """Small lattices, long texts without spaces included, give the same pieces as large ones."""
    vocabulary = sampled_pieces.build_pieces(sampled_pieces.read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    rng = random.Random(2)
    texts = [prose(rng, 400), "漢字" * 300, "", "  a  " * 50, prose(rng, 300).replace(" ", "")]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    expected = sampled_pieces.sample_pieces(vocabulary, data, offsets, np.arange(5))
    monkeypatch.setattr(sampled_pieces, "LATTICE_BYTES", 100)
    monkeypatch.setattr(sampled_pieces, "LONG_BLOCK", 70)
    found = sampled_pieces.sample_pieces(vocabulary, data, offsets, np.arange(5))
    assert all(np.array_equal(a, b) for a, b in zip(expected, found))
    back, ends = sampled_pieces.join_pieces(vocabulary, *found)
    assert np.array_equal(back, data) and np.array_equal(ends, offsets)
