"""The text operators applied to the tables of a folder, ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (
    archives,
    contamination,
    exact_copies,
    importance,
    lexical_search,
    licenses,
    quality,
    repeated_text,
    sampled_pieces,
    secrets,
    shards,
    similar_sets,
    toxicity,
)
from riskfold.session import shared_folder
from riskfold.sources import load


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    dealt = shards.shard_by_bytes(load(spark, data_dir, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence, if any, that each document's whole text is."""
    return licenses.match_licenses(load(spark, data_dir, "documents"), licenses.known_licenses(spark))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    found = exact_copies.find_copies(load(spark, data_dir, "documents"), digest_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC files in the shared folder and returns their capture history."""
    folder = f"{shared_folder(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    archives.write_archives(load(spark, data_dir, "pages"), folder)
    found = archives.read_captures(spark, folder)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its site, and whether it is good enough to keep."""
    return quality.score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that toxicity is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out fifth."""
    scored = toxicity.score_toxicity(load(spark, data_dir, "documents"),
                                     load(spark, data_dir, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return contamination.find_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents."""
    return similar_sets.similar_documents(load(spark, data_dir, "documents"))


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as one reproducibly sampled sequence of pieces."""
    return sampled_pieces.encode_texts(load(spark, data_dir, "documents"), vocabulary_path())


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once 100-byte strings that occur earlier are gone."""
    return repeated_text.remove_repeats(load(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where they and other random strings are."""
    found = secrets.find_secrets(load(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS[:3])],
                        F.sha2(secrets.write_spans(known), 256).alias("base_sha256"),
                        secrets.write_spans("spans").alias("spans"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark's texts."""
    return importance.draw_like(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
