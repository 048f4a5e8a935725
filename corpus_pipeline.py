"""From raw documents to training tokens, one written table after another.

Bad documents go first, then exact copies, near copies and texts that contain benchmark items;
what stays is encoded.  Each stage takes ``(spark, docs, data_dir)`` and works on everything that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.contamination import find_contamination
from riskfold.llm.exact_copies import drop_copies
from riskfold.llm.jobs import vocabulary_path
from riskfold.llm.quality import score_quality
from riskfold.llm.sampled_pieces import encode_texts
from riskfold.llm.similar_sets import similar_documents
from riskfold.llm.tables import without
from riskfold.session import cut_lineage
from riskfold.sources import load


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scored = score_quality(docs, load(spark, data_dir, "labels"))
    return without(docs, cut_lineage(scored.where("not keep").select("doc_id")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops all but the newest of documents with equal texts."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops all but the document with the smallest id of each group of near duplicates."""
    groups = similar_documents(docs)
    return without(docs, cut_lineage(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    found = find_contamination(docs, load(spark, data_dir, "benchmark"))
    return without(docs, cut_lineage(found.where("contaminated").select("doc_id")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the remaining texts."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("similar documents", keep_one_of_similar),
    ("benchmark items", keep_uncontaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
