"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontamination, html_text, language, line_dedup, packing, pattern_packing, quality, repeated_spans, simhash, token_alignment, vector_search
from churnwise.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(spark: SparkSession, folder: str) -> quality.CompressionClassifier:
    """The quality classifier, fitted on the labels outside the held-out fold 1 of 3."""
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1)
    return quality.fit(*quality.training_texts(read_table(spark, folder, "documents"), labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_quality_score(docs, quality_model(spark, folder), "score")
    return scored.select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because an earlier document holds them."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of 1024-token sequences; vocabularies are in $TOKENIZER_DIR by default."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with changed parameters."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; profiles are learned outside the held-out fold 0 of 5."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(_fold(5) != 0).select("text", "lang"))
    found = language.with_language(docs.select("doc_id", "text"), profiles, "found")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10, scale=1024)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each document loses because they lie in a 400-byte string that occurs again."""
    return repeated_spans.repetition_report(read_table(spark, folder, "documents"), length=400)


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document; vocabularies are in $TOKENIZER_DIR by default."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return token_alignment.with_link_counts(aligned.select(*counts, digest, "pairs", "times")).select(*counts, "n_best", "count_sum", "groups_sha256")


def densely_packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few 2048-token sequences as possible; vocabularies are in $TOKENIZER_DIR by default."""
    return pattern_packing.pack_densely(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
