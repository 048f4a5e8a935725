"""Text quality from a document classifier and what its site's other documents are like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import slices
from riskfold.llm.text_features import MEASURES, measure, with_measures
from riskfold.session import cut_lineage

# Labelled documents that the classifier is fitted on, at most.
FIT_ROWS = 20_000
PENALTY = 1.0
NO_WORDS = np.zeros(0, np.uint64)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled documents, chosen by a hash of their id: ``doc_id, text, label``."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Newton's method for logistic regression; the last weight is the intercept, which is not penalised."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> tuple[np.ndarray, float]:
    """Weights on the plain ``MEASURES`` and the share of good documents among the labelled.

    Without labels of both kinds all weights are 0, and only the share speaks (0.5 without any).
    """
    rows = with_measures(sample_labelled(docs, labels, "quality", max_rows), ["label"]).toPandas()
    x, y = rows[MEASURES].to_numpy(), rows["label"].to_numpy()
    share = float((y.sum() + 1) / (len(y) + 2))
    if len(np.unique(y)) < 2:
        return np.append(np.zeros(len(MEASURES)), np.log(share / (1 - share))), share
    mean, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1
    w = fit_logistic((x - mean) / scale, y)
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum()), share


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, mean: str, prior: Column | str, out: str) -> DataFrame:
    """Adds ``out``: each group's mean drawn towards ``prior``, the more the fewer documents it has.

    The prior's weight in documents comes from the data: it is large when groups differ no more
    than chance explains.
    """
    prior = F.col(prior) if isinstance(prior, str) else prior
    spread = groups.agg(
        F.sum(F.col("n") * (F.col(mean) - prior) ** 2).alias("between"), F.count("*").alias("groups"),
        F.sum("n").alias("n"), F.sum(F.col("n") * prior * (1 - prior)).alias("chance")).first()
    n = spread["n"] or 1
    chance = max((spread["chance"] or 0) / n, 1e-9)
    excess = max((spread["between"] or 0) / n - chance * spread["groups"] / n, chance * 1e-4)
    weight = max(1.0, chance / excess - 1)
    return groups.withColumn(out, (F.col("n") * F.col(mean) + weight * prior) / (F.col("n") + weight))


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                  max_rows: int = FIT_ROWS, least: float = 0.5) -> DataFrame:
    """Probability that a document is good, from its own text and from its site.

    A logistic classifier, fitted on up to ``max_rows`` labelled documents, gives every text its
    own evidence.  Its mean over each host is shrunk towards the mean of all documents, and
    the mean over each path of a host towards the host's, so that sparse sites say little.
    The path's share then takes the place of the overall share as the document's prior odds.
    ``least`` is the probability from which a document is kept; texts without any word are not.
    A null host or path is a group of its own.

    Returns one row per document: ``doc_id, text_score, host_share, path_share, score, keep``.
    """
    weights, share = fit_classifier(docs, labels, max_rows)
    kept = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), "text")
    schema = kept.drop("text").schema.add("text_score", "double").add("has_words", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            x = measure(data, offsets, NO_WORDS)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -12, 12)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(p), pa.array(x[:, 0] > 0)], names=schema.names)

    scored = cut_lineage(kept.mapInArrow(run, schema))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg("text_score").alias("path_mean"))
    hosts = paths.groupBy("host").agg(
        (F.sum(F.col("n") * F.col("path_mean")) / F.sum("n")).alias("host_mean"), F.sum("n").alias("n"))
    overall = scored.agg(F.avg("text_score")).first()[0] or share
    hosts = _shrunk(hosts, "host_mean", F.lit(overall), "host_share").select(F.col("host").alias("_host"), "host_share")
    paths = cut_lineage(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"))
    paths = (_shrunk(paths, "path_mean", "host_share", "path_share")
             .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "host_share", "path_share"))
    odds = logit(F.col("text_score")) - logit(F.lit(share)) + logit(F.col("path_share"))
    return (scored.join(paths, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "text_score", "host_share", "path_share", "score",
                    (F.col("has_words") & (F.col("score") >= least)).alias("keep")))
