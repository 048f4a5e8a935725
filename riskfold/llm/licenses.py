"""Licence texts found by the digest of their canonical form."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.license_texts import EQUIVALENT_SPELLINGS, LICENSE_TEXTS, whole_texts
from riskfold.llm.tables import text_or_empty

# How licence texts begin where they follow a notice on the same line.
OPENING = (r"(?=\b(?:permission (?:is|to)|redistribution and use|licen[sc]ed under|released under|everyone is permitted|"
           r"this (?:software|work|program|library|file|is free))\b)")
# Words that follow "copyright" inside licence texts; any other word is taken as a holder's name.
PROSE = (r"(?:notices?|holders?|owners?|ownership|laws?|licen[sc]es?|disclaimers?|permissions?|interests?|treaty|treaties|"
         r"statements?|doctrines?|protection|status|and|or|the|on|in|to|for|of|if|is|are|as|may|resulting|related|rights?)\b")
SIGN = r"copyright[ \t]++(?:\(c\)|©|[0-9<\[{])"
# A notice such as "Copyright (c) 2020 Jane Doe": a line of its own, or up to the licence text on the same line.
# Where no licence text follows inside a line, the group keeps the rest, so that no line is searched twice.
COPYRIGHT_NOTICE = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:{SIGN}|copyright[ \t]++(?!{PROSE})\p{{L}}|\(c\)|©)"
                    rf"(?:[^\n]*?{OPENING}|[^\n]*+$)|\b{SIGN}[^\n]*?{OPENING}|(\b{SIGN}[^\n]*+)")
RESERVED_NOTICE = rf"(?m)^[^\p{{L}}\p{{N}}\n]*+all rights reserved[^\p{{L}}\p{{N}}\n]*+(?:$|{OPENING})"


def canonical_text(text: Column) -> Column:
    """Lower case, no copyright notices, one space for any punctuation, one spelling per word."""
    lines = F.replace(F.lower(text), F.lit("\r"), F.lit("\n"))
    lines = F.regexp_replace(F.regexp_replace(lines, COPYRIGHT_NOTICE, "$1"), RESERVED_NOTICE, "")
    words = F.concat(F.lit(" "), F.regexp_replace(lines, r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    for variant, usual in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(words)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts: ``license_id, text``, each also on one line, where notices inside it end elsewhere."""
    entries = [(name, form) for known in (LICENSE_TEXTS, whole_texts()) for name, texts in known.items() for text in texts
               for form in (text, " ".join(text.split()))]
    return spark.createDataFrame(pa.table(dict(zip(("license_id", "text"), zip(*entries)))))


def match_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Names the licence that a document's whole text is, if any.

    Both sides are reduced to :func:`canonical_text` and joined on its SHA-256, so changes of
    case, punctuation, layout, holder and spelling do not matter, while one more word does.
    ``licenses`` has ``license_id, text``; of ids with one canonical text, the first in
    alphabetical order is used.  Null, empty and punctuation-only texts match nothing.

    Returns one row per document: ``doc_id, license_id`` (null: none), ``canonical_sha256`` and
    ``canonical_chars``.
    """
    canonical = lambda df, *more: df.select(*more, canonical_text(text_or_empty()).alias("canonical"))
    known = (canonical(licenses, "license_id").where("canonical != ''")
             .groupBy(F.sha2("canonical", 256).alias("canonical_sha256"))
             .agg(F.min("license_id").alias("license_id")))
    scanned = canonical(docs, "doc_id").select(
        "doc_id", F.sha2("canonical", 256).alias("canonical_sha256"),
        F.char_length("canonical").alias("canonical_chars"))
    return (scanned.join(known, "canonical_sha256", "left")
            .select("doc_id", "license_id", "canonical_sha256", "canonical_chars"))
