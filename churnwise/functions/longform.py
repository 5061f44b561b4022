"""Long form: one row per (row, feature), so one scan serves every column.

Per-feature statistics are computed on a long table grouped by feature instead of one
scan per column; the number of scans does not grow with the number of columns, and the
grouped aggregates combine map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import numeric_value, order_number, value_text


def numeric_long(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    drop_missing: bool = True,
) -> DataFrame:
    """(keep..., feature, value double) for numeric `columns`; NaN is NULL."""
    items = F.array(
        *[F.struct(F.lit(c).alias("feature"), numeric_value(df, c).alias("value")) for c in columns]
    )
    out = df.select(*keep, F.inline(items))
    if drop_missing:
        out = out.where(F.col("value").isNotNull())
    return out


def categorical_long(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    drop_missing: bool = True,
) -> DataFrame:
    """(keep..., feature, key string, num double) for columns of any type.

    `key` is the value as text (integers as digits, doubles with a decimal point,
    strings exactly); `num` is the numeric value for numeric columns and NULL for
    strings, so ordering by (num, key) orders every column in its own type.
    """
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                value_text(df, c).alias("key"),
                order_number(df, c).alias("num"),
            )
            for c in columns
        ]
    )
    out = df.select(*keep, F.inline(items))
    if drop_missing:
        out = out.where(F.col("key").isNotNull())
    return out
