"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dugout.llm.decontamination import drop_contaminated
from dugout.llm.encoding import tokenizer_path
from dugout.llm.language import keep_known_languages
from dugout.llm.near_duplicates import keep_one_of_each
from dugout.llm.packing import pack_documents
from dugout.llm.queries import language_model, table
from dugout.llm.secrets import learn_formats, redact_secrets
from dugout.llm.workers import share_package
from dugout.session import checkpoint_dir


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without text or without a letter."""
    return keep_known_languages(docs, language_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    share_package(spark)
    return keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    share_package(spark)
    return redact_secrets(docs, learn_formats(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048, similar documents next to each other."""
    share_package(spark)
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, length=2048)


STAGES = [
    ("language", language),
    ("near duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again before the next."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
