"""Drawing documents that resemble a target corpus, by importance resampling over hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import LOWER, slices, word_bounds
from riskfold.session import cut_lineage

BUCKETS = 10_000
LEAST_WORDS = 20
# Longer words are hashed one by one.
SHORT_WORD = 48
# One count job compares scores with so many thresholds, which saves it that many halvings but one.
THRESHOLDS = 15

# ASCII letters and digits make words, as does everything beyond ASCII.
_APART = np.ones(256, bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What one byte, and what any number of zero bytes up to ``SHORT_WORD``, does to a CRC-32."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    shift = np.empty((SHORT_WORD + 1, 4, 256), np.uint32)
    shift[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(SHORT_WORD):
        shift[n + 1] = step[shift[n] & 255] ^ (shift[n] >> 8)
    return step, shift.reshape(-1)


_STEP, _SHIFT = _crc_tables()


def _add_byte(crc: np.ndarray, byte) -> np.ndarray:
    """CRC-32 of the same bytes and one more."""
    state = ~crc
    return ~(_STEP[(state ^ byte) & 255] ^ (state >> 8))


def _word_crcs(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of every word; words with more than ``SHORT_WORD`` bytes are left at 0."""
    order = np.argsort(-length, kind="stable")
    order = order[np.searchsorted(-length[order], -SHORT_WORD):]
    begin, size = start[order], length[order]
    crc = np.zeros(len(order), np.uint32)
    for i in range(int(size[0]) if len(size) else 0):
        n = np.searchsorted(-size, -i)
        crc[:n] = _add_byte(crc[:n], text[begin[:n] + i])
    found = np.zeros(len(start), np.uint32)
    found[order] = crc
    return found


def run_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Buckets of all runs of 1, 2 and 3 words, the text that each belongs to, and each text's number of words.

    A run's bucket is the CRC-32 of its lower-cased words, joined by one space, modulo ``BUCKETS``.
    The CRC of a run comes from those of its parts, so each byte is read once.
    """
    start, end, first = word_bounds(data, offsets, _APART)
    text, length = LOWER[data], end - start
    words = _word_crcs(text, start, length)
    long_words = np.flatnonzero(length > SHORT_WORD)
    raw = {int(i): text[start[i]:end[i]].tobytes() for i in long_words}
    for i, word in raw.items():
        words[i] = zlib.crc32(word)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs, owners = [words], [of]
    for size in (2, 3):
        # The run that ends at word i is the shorter one that ends at the word before, a space, and word i.
        begun = _add_byte(runs[-1][:-1], np.uint32(32))
        last = words[size - 1:]
        spot = np.minimum(length[size - 1:], SHORT_WORD) * 1024
        run = last.copy()
        for k in range(4):
            run ^= _SHIFT[spot + 256 * k + ((begun >> np.uint32(8 * k)) & 255)]
        for i in long_words[long_words >= size - 1]:
            run[i - size + 1] = zlib.crc32(raw[int(i)], int(begun[i - size + 1]))
        runs.append(run)
        owners.append(of[size - 1:])
    kept, kept_owners = [], []
    for size, run, owner in zip((1, 2, 3), runs, owners):
        inside = of[:len(run)] == owner if size > 1 else slice(None)
        kept.append((run[inside] % np.uint32(BUCKETS)).astype(np.int64))
        kept_owners.append(owner[inside])
    return kept, kept_owners, np.diff(first)


def count_buckets(docs: DataFrame) -> list[int]:
    """How many word runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in slices(batches):
            for buckets in run_buckets(data, offsets)[0]:
                total += np.bincount(buckets, minlength=BUCKETS)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r["bucket"]: r["n"] for r in sums.collect()}
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """For each bucket, 1000 times the log of how much more frequent it is in the target, rounded down."""
    all_corpus, all_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
            for s, t in zip(corpus, target)]


def weigh_documents(docs: DataFrame, gains: list[int]) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; ``weight`` sums the gains of its word runs."""
    schema = docs.select("doc_id").schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    gain = np.array(gains, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            buckets, owners, n_words = run_buckets(data, offsets)
            features, weight = np.zeros((2, batch.num_rows), np.int64)
            for bucket, owner in zip(buckets, owners):
                total = np.concatenate(([0], np.cumsum(gain[bucket])))
                place = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                features += np.diff(place)
                weight += np.diff(total[place])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (n_words, features, weight)]],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def gumbel_noise(key: str = "doc_id", seed: int = 42) -> Column:
    """1000 times a standard Gumbel draw that the seed and the key decide, rounded down.

    The largest sums of log weight and such noise are a weighted sample without replacement.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th smallest value of a whole-number column, and how many rows lie below it.

    Halves the range of values by exact counts, several times in each job; no row is sorted or moved.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    # At least ``wanted`` rows are at most ``high``; fewer, namely ``below``, are less than ``low``.
    while low < high:
        marks = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(F.col(column) <= m).alias(f"c{i}") for i, m in enumerate(marks)]).first()
        for mark, count in zip(marks, counts):
            if count >= wanted:
                high = mark
                break
            low, below = mark + 1, count
    return low, below


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of the documents, those that resemble the texts of ``target`` more likely.

    Every text is weighed by how much more frequent its runs of one to three words are in the target
    than in ``docs``; noise that ``seed`` and ``doc_id`` decide makes the highest scores a weighted
    sample.  Documents with under ``LEAST_WORDS`` words are scored but neither drawn nor counted.  Of
    equal scores the smaller ``doc_id`` is drawn, of rows that repeat both, any.  A null text has no
    words; a null ``doc_id`` comes after all others.

    Scores are written once; counts over them find the lowest drawn score and, among its ties, the
    largest drawn ``doc_id``.  Only drawn rows are then sorted, in ranges, to number them.

    Returns one row per input row: ``doc_id, n_features, weight, score, rank``; undrawn rows have no rank.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    scored = cut_lineage(weigh_documents(docs, gains).select(
        "doc_id", "n_words", "n_features", "weight", (F.col("weight") + gumbel_noise(seed=seed)).alias("score"),
        # Order of the draw as whole numbers, smallest first; the row number settles repeated rows.
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
        F.monotonically_increasing_id().alias("_row"))).withColumn("_down", -F.col("score"))
    able = scored.where(F.col("n_words") >= LEAST_WORDS)
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))

    drawn, tied, left = F.lit(False), F.col("n_words") >= LEAST_WORDS, wanted
    for column in ("_down", "_id", "_row"):
        last, below = _cutoff(scored.where(tied), column, left)
        drawn = drawn | (tied & (F.col(column) < last))
        tied, left = tied & (F.col(column) == last), left - below
    drawn = drawn | tied

    order = ["_down", "_id", "_row"]
    dealt = cut_lineage(scored.where(drawn).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    # One row per partition, whatever the number of documents.
    before = dealt.groupBy("_part").count().select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count"))
                                                   .alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = dealt.withColumn("_inside", inside).join(F.broadcast(before), "_part")
    return (ranked.select(*columns, (F.col("_before") + F.col("_inside")).cast("long").alias("rank"))
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))
