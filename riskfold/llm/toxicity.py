"""Toxicity from boosted trees over dense text measures, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.quality import sample_labelled
from riskfold.llm.text_arrays import slices
from riskfold.llm.text_features import MEASURES, with_measures, word_codes
from riskfold.session import cut_lineage

# Labelled documents used for fitting, at most, and the share of them that only calibrates.
FIT_ROWS = 24_000
CALIBRATION_PART = 0.25
# A lexicon entry occurs in so many toxic texts at least, and in this share as many others at most.
LEAST_TOXIC = 5
MOST_OTHER = 0.05
TREES, DEPTH = 30, 3


def _count_codes(texts: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """In how many texts each word or stem code occurs: ``code, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            codes, first = word_codes(data, offsets)
            per_text = [np.unique(np.concatenate([c[a:b] for c in codes])) for a, b in zip(first[:-1], first[1:])]
            found = np.concatenate(per_text) if per_text else np.zeros(0, np.uint64)
            if only is not None:
                found = found[np.isin(found, only)]
            code, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], names=["code", "n"])

    return texts.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Codes of words and word beginnings that occur in toxic texts and hardly in others."""
    often = (_count_codes(labelled.where("label = 1")).where(F.col("n") >= LEAST_TOXIC)
             .toPandas())
    codes = often["code"].to_numpy(np.int64).view(np.uint64)
    other = dict(_count_codes(labelled.where("label = 0"), codes).toPandas().itertuples(index=False, name=None))
    n_other = np.array([other.get(c, 0) for c in often["code"]])
    return np.sort(codes[n_other <= MOST_OTHER * often["n"].to_numpy()])


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> DataFrame:
    """Calibrated probability that a text is toxic.

    ``labels`` has ``doc_id, toxic`` and names the only documents that anything is learned from.
    Up to ``max_rows`` of them, without repeated texts, teach the lexicon: words and word beginnings
    that mark toxic texts.  The trees see the ``MEASURES`` of a whole text: lexicon density, hits
    close to a form of "you", capitals, punctuation and obfuscation.  While they are fitted, each
    half of the texts is measured with a lexicon from the other half, so that they do not trust it
    too much.  A quarter of the texts only serves the isotonic curve that turns the trees' votes
    into probabilities.
    Null and empty texts are measured as texts without words.  Without labels of both kinds every
    score is the share of toxic labels (0 without any).

    Returns one row per document: ``doc_id, score, predicted`` (1 from a score of 0.5).
    """
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(1000))
    # Of rows with one text, the smallest id gives the label.
    texts = (sample_labelled(docs, labels, "toxic", max_rows).groupBy("text")
             .agg(F.min(F.struct("doc_id", "label")).alias("first")).select("text", "first.*"))
    sample = cut_lineage(texts.select("text", "label", (part % 2).alias("half"),
                                      (part >= 1000 * (1 - CALIBRATION_PART)).alias("in_curve")))
    known = {r["label"] for r in sample.where("not in_curve").select("label").distinct().collect()}
    result = lambda df: df.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    if known != {0.0, 1.0}:
        share = sample.agg(F.avg("label")).first()[0] or 0.0
        return result(docs.select("doc_id", F.lit(float(share)).alias("score")))

    vectors = VectorAssembler(inputCols=MEASURES, outputCol="measures")
    halves = [with_measures(sample.where(F.col("half") == i), ["label", "in_curve"],
                            learn_lexicon(sample.where(F.col("half") != i))) for i in (0, 1)]
    fitting = cut_lineage(vectors.transform(halves[0].unionByName(halves[1]))
                          .select("label", "in_curve", "measures").coalesce(4))
    trees = GBTClassifier(featuresCol="measures", labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2,
                          seed=7).fit(fitting.where("not in_curve"))
    vote = vector_to_array("probability")[1].alias("vote")
    votes = trees.transform(fitting.where("in_curve")).select("label", vote)
    measured = with_measures(docs, ["doc_id"], learn_lexicon(sample))
    scored = trees.transform(vectors.transform(measured)).select("doc_id", vote)
    if votes.isEmpty():
        return result(scored.withColumnRenamed("vote", "score"))
    curve = IsotonicRegression(featuresCol="vote", labelCol="label", predictionCol="score").fit(votes)
    return result(curve.transform(scored))
