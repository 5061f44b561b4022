"""Column expressions shared by the operators.

All are built from Spark SQL functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PSI_EPSILON = 1e-6
HASH_SCALE = float(2 ** 60)


def dtype_name(df: DataFrame, column: str) -> str:
    """The stored type of a column as Spark prints it: 'bigint', 'double', 'string', ..."""
    return df.schema[column].dataType.simpleString()


def is_numeric_type(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.NumericType)


def is_floating_type(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def clean(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into NULL (NaN means missing throughout)."""
    c = F.col(column)
    if is_floating_type(df, column):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def is_missing(df: DataFrame, column: str) -> Column:
    """True where the value is NULL, or NaN in a floating column."""
    c = F.col(column)
    if is_floating_type(df, column):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_value(df: DataFrame, column: str) -> Column:
    """A numeric column as a double with NaN as NULL; -0.0 becomes 0.0."""
    return (clean(df, column).cast("double") + F.lit(0.0))


def double_text(c: Column) -> Column:
    """A double as text with a decimal point: 2.0, 149.99, 10000000.0.

    Whole numbers print as digits plus '.0' rather than in exponent form; -0.0 prints as 0.0.
    """
    x = c + F.lit(0.0)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        whole, F.concat(x.cast("long").cast("string"), F.lit(".0"))
    ).otherwise(x.cast("string"))


def value_text(df: DataFrame, column: str) -> Column:
    """A value as text: integers as digits, doubles with a decimal point, strings as they are.

    NaN and NULL give NULL. The mapping is one-to-one within a column type, so comparing
    the text compares the values exactly.
    """
    dt = df.schema[column].dataType
    c = clean(df, column)
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return double_text(c.cast("double"))
    if isinstance(dt, T.StringType):
        return c
    return c.cast("string")


def order_number(df: DataFrame, column: str) -> Column:
    """The numeric sort key of a value, NULL for strings (which sort by their text)."""
    if is_numeric_type(df, column):
        return numeric_value(df, column)
    return F.lit(None).cast("double")


def row_hash(key: Column, seed: int | str) -> Column:
    """A 60-bit hash of `seed:key` as a long: the first 15 hex digits of its MD5.

    The value depends only on the key and the seed, never on partitioning or order, so
    samples and splits drawn with it are the same on every run and every cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def row_uniform(key: Column, seed: int | str) -> Column:
    """`row_hash` scaled to [0, 1)."""
    return row_hash(key, seed) / F.lit(HASH_SCALE)


def ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """numerator / denominator, or `default` when the denominator is zero or NULL."""
    out = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if default is None:
        return out
    return F.coalesce(out, F.lit(float(default)))


def psi_term(base_share: Column, cur_share: Column, eps: float = PSI_EPSILON) -> Column:
    """One bin's PSI term (c - b) * ln(c / b), a zero share counting as `eps`."""
    b = F.when(base_share > 0, base_share).otherwise(F.lit(eps))
    c = F.when(cur_share > 0, cur_share).otherwise(F.lit(eps))
    return (c - b) * F.log(c / b)
