"""Prepares a table of documents for training: from raw texts to packed sequences of tokens.

Each stage works on all documents that the one before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonelog.llm.common import stored, table
from phonelog.llm.language import UNKNOWN, identify_language, learn_profiles
from phonelog.llm.mixing import mix_sources
from phonelog.llm.packing import pack_documents
from phonelog.llm.secret_scan import mask_secrets, starter_findings, train_filter
from phonelog.llm.simhash import drop_near_duplicates


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language, and label those without a ``lang``.

    If no document has a label to learn from, all with a letter stay as they are.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = identify_language(docs, profiles).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=4, distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets; the documents stay."""
    masked = mask_secrets(docs, train_filter(starter_findings(spark)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("secrets", hide_secrets),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
