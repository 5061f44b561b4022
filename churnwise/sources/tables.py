"""Reading the churn service's tables from a folder of Parquet files.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of whatever a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "subscribers",
    "incoming_batches",
    "batch_text_lines",
    "scoring_runs",
    "scored_rows",
    "churn_outcomes",
    "model_registry",
    "column_notes",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scores written by runs, with the 0/1 class as an integer."""
    df = read_table(spark, folder, "scored_rows")
    return df.withColumn("prediction", F.col("prediction").cast("int"))


def churn_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Observed churn outcomes, with the label as an integer."""
    df = read_table(spark, folder, "churn_outcomes")
    return df.withColumn("churn", F.col("churn").cast("int"))


def scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_runs")
