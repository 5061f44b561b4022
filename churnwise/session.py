"""Session settings and the shared output folder.

Jobs write reports, baselines and model folders under one shared folder: the
checkpoint folder the cluster names in `spark.checkpoint.dir`. Every executor can reach
it, so an output written by one stage survives the loss of the executor that wrote it.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "churnwise", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus `conf` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# The JVM compiles no method of more bytes than this; it interprets longer ones, many times slower.
COMPILED_BYTES = 8000


def for_wide_rows(job: Callable) -> Callable:
    """`job(spark, ...)`, run so that expressions over many columns are compiled.

    Spark puts all expressions of a stage into one method. Over some fifty columns it gets too
    long to be compiled; with this limit, Spark splits it up. The session's own limit is put
    back when the job ends.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        limit = "spark.sql.codegen.hugeMethodLimit"
        before = spark.conf.get(limit)
        spark.conf.set(limit, COMPILED_BYTES)
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(limit, before)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session: the same one in every session with the same settings.

    It is the folder that `spark.checkpoint.dir` names (Spark itself checkpoints into a new
    sub-folder of it in each session), else the parent of a checkpoint folder set by hand,
    else a folder under the session's table warehouse. A cluster keeps all three on shared
    storage.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not root and current:
        root = current.rstrip("/").rpartition("/")[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_churnwise"
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for the outputs of one job."""
    return "/".join([checkpoint_root(spark), "churnwise", *parts])


def baseline_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the drift baseline of an input folder is kept, for every job that compares with it."""
    return output_folder(spark, "baseline", source_key(data_dir))


def source_key(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs stay apart."""
    norm = os.path.normpath(path)
    return hashlib.md5(norm.encode("utf-8")).hexdigest()[:12]
