"""Column roles: which columns are numeric features, categorical features, or neither.

A numeric column with few distinct values (under 5% of the rows and under 20) is
treated as categorical; a text column with more than 50 distinct values is too
high-cardinality to encode and is left out. The cut-offs are sharp, so distinct counts
are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import clean, is_missing, order_number

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
HIGH_CARDINALITY = "high_cardinality"
TARGET = "target"


@dataclass(frozen=True)
class Roles:
    """Feature roles as plain lists, small enough to keep on the driver with a model."""

    numerical: tuple[str, ...]
    categorical: tuple[str, ...]
    high_cardinality: tuple[str, ...]
    target: str
    id_column: str

    @property
    def features(self) -> list[str]:
        return list(self.numerical) + list(self.categorical)

    def to_dict(self) -> dict:
        return {
            "numerical": list(self.numerical),
            "categorical": list(self.categorical),
            "high_cardinality": list(self.high_cardinality),
            "target": self.target,
            "id_column": self.id_column,
        }

    @staticmethod
    def from_dict(d: dict) -> "Roles":
        return Roles(
            tuple(d["numerical"]), tuple(d["categorical"]), tuple(d["high_cardinality"]),
            d["target"], d["id_column"],
        )


def _whole(df: DataFrame, column: str) -> bool:
    """Whether a column holds whole numbers, which doubles would merge from 2^53 on."""
    return isinstance(df.schema[column].dataType, T.IntegralType)


def infer_roles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    target: str = "churn",
    id_column: str = "customer_id",
    max_numeric_share: float = 0.05,
    max_numeric_distinct: int = 20,
    max_text_distinct: int = 50,
) -> DataFrame:
    """One row per column: feature, role, n_distinct, n_missing, position.

    Distinct counts skip NULL and NaN and compare text exactly. `position` numbers the
    numerical features by name, then the categorical ones, from 1.
    """
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is missing")
    columns = list(columns) if columns is not None else list(df.columns)
    spark = df.sparkSession
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(is_missing(df, c)).alias(c) for c in columns],
    )
    missing = counts.select(
        "n",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("n_missing")) for c in columns])),
    )
    # Distinct values compare as numbers for numeric columns and as text for text
    # columns; no value is formatted.
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.when(F.lit(not _whole(df, c)), order_number(df, c)).alias("num"),
                F.col(f"`{c}`").cast("decimal(38,0)").alias("whole") if _whole(df, c) else F.lit(None).cast("decimal(38,0)").alias("whole"),
                (clean(df, c) if not isinstance(df.schema[c].dataType, T.NumericType) else F.lit(None)).cast("string").alias("txt"),
            )
            for c in columns
        ]
    )
    values = df.select(F.inline(items)).where(F.col("num").isNotNull() | F.col("whole").isNotNull() | F.col("txt").isNotNull())
    distinct = values.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    kinds = spark.createDataFrame(
        [
            (
                c,
                "numeric" if isinstance(df.schema[c].dataType, T.NumericType) else "text",
            )
            for c in columns
        ],
        "feature string, kind string",
    )
    table = (
        missing.join(F.broadcast(kinds), "feature")
        .join(distinct, "feature", "left")
        .withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)).cast("long"))
    )
    d = F.col("n_distinct")
    share = d.cast("double") / F.greatest(F.col("n"), F.lit(1)).cast("double")
    role = (
        F.when(F.col("feature") == target, F.lit(TARGET))
        .when(F.col("feature") == id_column, F.lit(HIGH_CARDINALITY))
        .when(
            F.col("kind") == "numeric",
            F.when((share < max_numeric_share) & (d < max_numeric_distinct), F.lit(CATEGORICAL)).otherwise(
                F.lit(NUMERICAL)
            ),
        )
        .when(d > max_text_distinct, F.lit(HIGH_CARDINALITY))
        .otherwise(F.lit(CATEGORICAL))
    )
    table = table.withColumn("role", role)
    # At most one row per column: ordering this small table in one task is cheap.
    is_feature = F.col("role").isin(NUMERICAL, CATEGORICAL)
    w = Window.partitionBy(is_feature).orderBy(
        F.when(F.col("role") == NUMERICAL, 0).otherwise(1), F.col("feature")
    )
    position = F.when(is_feature, F.row_number().over(w)).cast("int")
    return table.select(
        "feature", "role", "n_distinct", F.col("n_missing").cast("long").alias("n_missing"),
        position.alias("position"),
    )


def collect_roles(roles_df: DataFrame, target: str = "churn", id_column: str = "customer_id") -> Roles:
    """Bring the (one row per column) roles table to the driver as a `Roles`."""
    rows = roles_df.select("feature", "role").collect()
    by_role: dict[str, list[str]] = {NUMERICAL: [], CATEGORICAL: [], HIGH_CARDINALITY: []}
    for r in rows:
        if r["role"] in by_role:
            by_role[r["role"]].append(r["feature"])
    return Roles(
        tuple(sorted(by_role[NUMERICAL])),
        tuple(sorted(by_role[CATEGORICAL])),
        tuple(sorted(by_role[HIGH_CARDINALITY])),
        target,
        id_column,
    )


def select_features(
    df: DataFrame,
    numerical: Sequence[str],
    categorical: Sequence[str],
    target: str = "churn",
    id_column: str = "customer_id",
) -> DataFrame:
    """Project id, the numerical then categorical features, and the target cast to int."""
    cols = [F.col(id_column)] + [F.col(c) for c in numerical] + [F.col(c) for c in categorical]
    if target in df.columns:
        cols.append(F.col(target).cast("int").alias(target))
    return df.select(*cols)
