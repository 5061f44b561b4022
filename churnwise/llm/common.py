"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import checkpoint_root, output_folder


def durable(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder.

    Later stages read the files, so a lost executor costs no recomputation and every
    reader sees the same rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `durable`, as a compressed Parquet table: for large intermediate results."""
    path = output_folder(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_code(*modules: str) -> None:
    """Send the named modules' functions to tasks by value.

    Executors then need the listed third-party packages only, not a copy of this library.
    """
    for name in (__name__, *modules):
        cloudpickle.register_pickle_by_value(sys.modules[name])


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Whatever is computed inside sends rows to Python functions in batches of so many.

    A task holds a batch several times over: in the JVM, in Arrow and in pandas. The session's
    own batch size is put back at the end.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def document_texts(docs: DataFrame) -> DataFrame:
    """Only (doc_id, text), with a null text as an empty one.

    Operators work on these two columns, so any further columns of `docs` can have any
    name without clashing.
    """
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def first_by_hash(rows: DataFrame, key: str, count: int) -> DataFrame:
    """At most `count` rows, in the order of a hash of `key`: a fixed sample.

    Only rows whose hash is low enough for about four times as many are sorted, so what
    reaches the last task does not grow with the table.
    """
    order = F.xxhash64(key)
    total = rows.count()
    if total > 4 * count:
        rows = rows.where(order < F.lit(2**64 * 4 * count // total - 2**63))
    return rows.orderBy(order, key).limit(count)
