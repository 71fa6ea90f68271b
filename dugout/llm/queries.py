"""The corpus operators applied to whole tables with production parameters.

Each function takes the session and the folder that holds ``documents``, ``labels``, ``benchmark`` and
``embeddings`` as Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.alignment import align_documents
from dugout.llm.decontamination import contaminated_documents
from dugout.llm.encoding import tokenizer_path
from dugout.llm.fingerprints import compare_with_splices
from dugout.llm.language import fit_languages, identify_languages
from dugout.llm.learning import held_out, sample_by_label
from dugout.llm.near_duplicates import near_duplicate_classes
from dugout.llm.neighbours import nearest_neighbours
from dugout.llm.packing import pack_documents
from dugout.llm.quality import fit_quality, score_quality
from dugout.llm.search import search
from dugout.llm.secrets import find_secrets, learn_formats
from dugout.llm.token_counts import count_prefixes
from dugout.llm.token_files import token_file_index, write_token_file
from dugout.llm.toxicity import fit_toxicity, score_toxicity
from dugout.llm.workers import share_package
from dugout.session import checkpoint_dir

CONTEXT_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; the workers get this package's code with it."""
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens, similar documents next to each other."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1,
                          length=2048, with_ids=False)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe each document as the files hold it."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_file(table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_file_index(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and exact tokens of each document, and whether it exceeds the context of 1024 tokens."""
    counts = count_prefixes(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def labelled_documents(spark: SparkSession, data_dir: str, label: str, per_label: int) -> DataFrame:
    """Texts of about ``per_label`` documents of each label, among those that classifiers may learn from.

    The labels are sampled first, so the join sends a bounded table to the texts and moves no others.
    """
    labels = table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", label)
    chosen = sample_by_label(labels, label, per_label)
    return table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; 0.3 is enough to be kept."""
    model = fit_quality(labelled_documents(spark, data_dir, "quality", 2000))
    scores = score_quality(table(spark, data_dir, "documents"), model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model(spark: SparkSession, data_dir: str):
    """Language model learned from the documents outside the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return fit_languages(docs.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    found = identify_languages(table(spark, data_dir, "documents"), language_model(spark, data_dir))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each document: documents linked by similarities of 0.8 or more share one."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten or more words in a row of a benchmark item."""
    found = contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, and all spans as text."""
    docs = table(spark, data_dir, "documents")
    found = find_secrets(docs, learn_formats(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "format")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    scores = score_toxicity(table(spark, data_dir, "documents"), fit_toxicity(labelled_documents(spark, data_dir, "toxic", 1000)))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and how near it is to a half-replaced version and to the next document."""
    return compare_with_splices(table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in each document."""
    return align_documents(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
