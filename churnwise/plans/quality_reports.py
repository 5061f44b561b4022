"""Data-quality queries over the training snapshot and the incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise import schema
from churnwise.operators import quality as q
from churnwise.operators.roles import collect_roles, infer_roles, select_features
from churnwise.session import output_folder, source_key
from churnwise.sources.tables import read_table
from churnwise.sources.writers import materialize, write_report


def _missing_test(column: str) -> str:
    if schema.stored_type(column) == "double":
        return f'("{column}" IS NULL OR isnan("{column}"))'
    return f'"{column}" IS NULL'


# Missing values per column of the training snapshot, in DuckDB SQL.
MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, '{schema.stored_type(c)}' AS dtype, "
    f"count(*) FILTER (WHERE {_missing_test(c)}) AS missing_count, "
    f"count(*) FILTER (WHERE {_missing_test(c)}) / count(*) AS missing_pct FROM subscribers"
    for c in schema.SUBSCRIBER_COLUMNS
)

# Missing values per incoming batch and feature, in DuckDB SQL.
QUALITY_BY_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT batch_id, '{c}' AS feature, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_missing_test(c)}) AS missing_count, "
    f"count(*) FILTER (WHERE {_missing_test(c)}) / count(*) AS missing_pct FROM incoming_batches GROUP BY batch_id"
    for c in schema.FEATURES
)


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def roles_of_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of every column of the training snapshot, with distinct and missing counts."""
    return infer_roles(_subscribers(spark, data_dir), schema.SUBSCRIBER_COLUMNS)


def model_columns(spark: SparkSession, data_dir: str, features=None) -> DataFrame:
    """id, the model's features in role order and the target as an integer.

    `features` defaults to every feature but crclscod, which is high-cardinality at full size.
    """
    feats = list(features or schema.MODEL_FEATURES)
    num = [c for c in schema.NUMERIC_FEATURES if c in feats]
    cat = [c for c in schema.CATEGORICAL_FEATURES if c in feats]
    return select_features(_subscribers(spark, data_dir), num, cat)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL and NaN) per column of the training snapshot."""
    return q.missing_profile(_subscribers(spark, data_dir), schema.SUBSCRIBER_COLUMNS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric feature of the training snapshot."""
    return q.numeric_profile(_subscribers(spark, data_dir), schema.NUMERIC_FEATURES)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the interquartile fences of each numeric feature."""
    return q.iqr_outliers(_subscribers(spark, data_dir), schema.NUMERIC_FEATURES)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count, most frequent value and value counts of each categorical feature
    and of the target."""
    return q.categorical_profile(
        _subscribers(spark, data_dir), schema.CATEGORICAL_FEATURES + [schema.TARGET_COLUMN]
    )


def _quality(spark: SparkSession, df: DataFrame) -> DataFrame:
    roles = collect_roles(infer_roles(df, schema.SUBSCRIBER_COLUMNS))
    return q.quality_summary(df, roles.numerical, roles.categorical, schema.TARGET_COLUMN)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality row per modelled feature and the target, written as CSV and JSON."""
    report = materialize(_quality(spark, _subscribers(spark, data_dir)).orderBy("_order").drop("_order"))
    write_report(report, output_folder(spark, "quality_report", source_key(data_dir)))
    return report


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per incoming batch and feature."""
    batches = read_table(spark, data_dir, "incoming_batches")
    return q.missing_by_group(batches, schema.FEATURES, [schema.BATCH_COLUMN])


def described_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary meanings attached to the features of the quality profile."""
    subs = _subscribers(spark, data_dir)
    roles = collect_roles(infer_roles(subs, schema.SUBSCRIBER_COLUMNS))
    names = list(roles.numerical) + list(roles.categorical) + [schema.TARGET_COLUMN]
    feats = spark.createDataFrame([(n,) for n in names], "feature string")
    return q.described_profile(feats, read_table(spark, data_dir, "column_notes"))


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training snapshot and incoming batches side by side, written as a report."""
    base = _subscribers(spark, data_dir)
    cur = read_table(spark, data_dir, "incoming_batches")
    report = materialize(q.compare_profiles(base, cur, schema.SUBSCRIBER_COLUMNS))
    write_report(report, output_folder(spark, "profile_comparison", source_key(data_dir)))
    return report


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass numeric profile with approximate quantiles and distinct counts."""
    return q.approx_numeric_profile(_subscribers(spark, data_dir), schema.NUMERIC_FEATURES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per incoming batch and column."""
    batches = read_table(spark, data_dir, "incoming_batches")
    return q.approx_distinct_by_group(batches, [schema.ID_COLUMN] + schema.FEATURES, [schema.BATCH_COLUMN])


def churn_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who churns: churn rate and lift in every value range or category of each modelled feature."""
    subs = read_table(spark, data_dir, "subscribers")
    roles = collect_roles(infer_roles(subs, schema.SUBSCRIBER_COLUMNS))
    return q.target_by_feature(subs, roles.numerical, roles.categorical)
