"""Writing reports and tables.

Spark's file commit protocol stages task output and publishes it only when the job
commits, so a job stopped mid-way leaves no partial report behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.session import checkpointed


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Maps, arrays and structs as JSON text, so the table fits in CSV."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.MapType, T.ArrayType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_report(df: DataFrame, folder: str) -> None:
    """Write a report as CSV with a header (nested values as JSON) and as JSON records.

    The CSV goes to `<folder>/csv`, the records to `<folder>/json`; a rewrite replaces both.
    The report is computed once for both.
    """
    df = materialize(df)
    flatten_for_csv(df).write.mode("overwrite").option("header", True).csv(f"{folder}/csv")
    df.write.mode("overwrite").json(f"{folder}/json")


def gathered(df: DataFrame, column: str) -> DataFrame:
    """`df` dealt out by `column`, to be written in one folder per value.

    Each folder then gets few files; else every task would write a file to almost every
    folder. The rows of a very frequent value are split over several tasks.
    """
    return df.hint("rebalance", F.col(column))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a computed table by writing it to the reliable checkpoint folder."""
    return checkpointed(df)
