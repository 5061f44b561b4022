"""Stages of the corpus pipeline.

Each takes (spark, docs, folder), where `docs` has the columns of the documents table and the
folder holds labels and benchmarks, and returns the documents that stay. The last returns
packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontamination, line_dedup, packing, quality, simhash
from churnwise.llm.queries import quality_model
from churnwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    row = docs.select(F.struct("*").alias("row"), "text")
    return quality.with_quality_score(row, quality_model(spark, folder)).where("quality_score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_each_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Repeated rows of that document, and rows without an id, all stay.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of 1024-token sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])
