"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept, and its result is written to
the shared folder before the next stage reads it, so a restart or a lost executor never
repeats finished stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm import stages
from churnwise.session import output_folder
from churnwise.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", stages.keep_good_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.keep_one_of_each_near_duplicate),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = output_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
