"""Data-quality profiles: missing values, numeric summaries, outliers and value counts.

Per-column statistics come from long-form tables grouped by feature, so one scan
serves every column. NaN counts as missing everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import dtype_name, is_missing
from churnwise.functions.longform import categorical_long, numeric_long
from churnwise.functions.ordering import exact_quantiles

QUALITY_COLUMNS = [
    "feature", "dtype", "missing_count", "missing_pct", "mean", "median", "std", "min", "max",
    "unique", "p1", "p99", "outliers_count", "top", "categories",
]


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small table of column names with their order, built from the schema."""
    rows = [(c, i, dtype_name(df, c)) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "feature string, _order int, dtype string")


def missing_profile(df: DataFrame, columns: Sequence[str], with_rows: bool = False) -> DataFrame:
    """(feature, dtype, missing_count, missing_pct) per column, in one aggregate pass.

    With `with_rows`, the table's row count is added as `rows`.
    """
    columns = list(columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(dtype_name(df, c)).alias("dtype"),
                F.col(f"_m{i}").alias("missing_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    out = counts.select("_n", F.inline(items))
    return out.select(
        "feature",
        "dtype",
        *([F.col("_n").cast("long").alias("rows")] if with_rows else []),
        F.col("missing_count").cast("long").alias("missing_count"),
        F.coalesce(F.try_divide(F.col("missing_count").cast("double"), F.col("_n").cast("double")), F.lit(0.0)).alias(
            "missing_pct"
        ),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """mean, median, sample std, min, max, distinct count, p1 and p99 per numeric column.

    Quantiles are exact, interpolated at (m - 1) * q. A column without values gets
    NULL statistics and unique 0.
    """
    columns = list(columns)
    long = numeric_long(df, columns)
    moments = long.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_distinct("value").alias("unique"),
    )
    q = exact_quantiles(long, ["feature"], "value", [0.5, 0.01, 0.99])
    quant = q.groupBy("feature").agg(
        F.max(F.when(F.col("level_index") == 0, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("level_index") == 1, F.col("quantile"))).alias("p1"),
        F.max(F.when(F.col("level_index") == 2, F.col("quantile"))).alias("p99"),
    )
    out = _names(df, columns).join(moments, "feature", "left").join(quant, "feature", "left")
    return out.select(
        "feature", "mean", "median", "std", "min", "max",
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "p1", "p99",
    )


def iqr_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, q1, q3, lower, upper): interquartile fences q1 - 1.5 IQR and q3 + 1.5 IQR."""
    long = numeric_long(df, list(columns))
    q = exact_quantiles(long, ["feature"], "value", [0.25, 0.75])
    f = q.groupBy("feature").agg(
        F.max(F.when(F.col("level_index") == 0, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("level_index") == 1, F.col("quantile"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return f.select(
        "feature", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper")
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, q1, q3, lower, upper, outliers_count): values strictly outside the fences."""
    columns = list(columns)
    fences = iqr_fences(df, columns)
    long = numeric_long(df, columns)
    # One row of fences per column: broadcast.
    counted = long.join(F.broadcast(fences), "feature").groupBy("feature").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers_count")
    )
    out = _names(df, columns).join(fences, "feature", "left").join(counted, "feature", "left")
    return out.select(
        "feature", "q1", "q3", "lower", "upper",
        F.coalesce("outliers_count", F.lit(0)).cast("long").alias("outliers_count"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., feature, key, num, count) for the non-missing values of each column."""
    return categorical_long(df, list(columns), keep=keep).groupBy(*keep, "feature", "key", "num").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_value():
    """The most frequent key; on a tie the smallest in the column's own type."""
    return F.min_by("key", F.struct((-F.col("count")).alias("c"), F.col("num"), F.col("key")))


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, unique, top, categories) per column; categories maps value text to count.

    Values print as text: integers as digits, doubles with a decimal point, strings as
    they are. A column without values gets unique 0, top NULL and an empty map.
    """
    columns = list(columns)
    counts = value_counts(df, columns)
    prof = counts.groupBy("feature").agg(
        F.count(F.lit(1)).alias("unique"),
        top_value().alias("top"),
        F.map_from_entries(F.collect_list(F.struct("key", "count"))).alias("categories"),
    )
    out = _names(df, columns).join(prof, "feature", "left")
    empty = F.create_map().cast("map<string,bigint>")
    return out.select(
        "feature",
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        "top",
        F.coalesce(F.col("categories").cast("map<string,bigint>"), empty).alias("categories"),
    )


def quality_summary(
    df: DataFrame,
    numerical: Sequence[str],
    categorical: Sequence[str],
    target: str | None = "churn",
) -> DataFrame:
    """One row per numerical feature, then categorical feature, then the target.

    Every row has the missing profile; numerical rows add the numeric profile and the
    outlier count, categorical rows and the target the value counts. Columns absent from
    the table are skipped; fields that do not apply are NULL.
    """
    present = set(df.columns)
    numerical = [c for c in numerical if c in present]
    cats = [c for c in categorical if c in present]
    if target and target in present:
        cats = cats + [target]
    order = numerical + cats
    missing = missing_profile(df, order)
    order_df = df.sparkSession.createDataFrame(list(enumerate(order)), "_order int, feature string")
    parts = []
    if numerical:
        num = numeric_profile(df, numerical).join(iqr_outliers(df, numerical).select("feature", "outliers_count"), "feature")
        parts.append(
            num.select(
                "feature", "mean", "median", "std", "min", "max", "unique", "p1", "p99", "outliers_count",
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("map<string,bigint>").alias("categories"),
            )
        )
    if cats:
        cat = categorical_profile(df, cats)
        nulls = {c: F.lit(None).cast("double").alias(c) for c in ["mean", "median", "std", "min", "max", "p1", "p99"]}
        parts.append(
            cat.select(
                "feature", nulls["mean"], nulls["median"], nulls["std"], nulls["min"], nulls["max"], "unique",
                nulls["p1"], nulls["p99"], F.lit(None).cast("long").alias("outliers_count"), "top", "categories",
            )
        )
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    out = missing.join(body, "feature").join(F.broadcast(order_df), "feature")
    return out.select("_order", *QUALITY_COLUMNS)


def missing_by_group(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """(by..., feature, rows, missing_count, missing_pct) per group and column."""
    columns = list(columns)
    by = list(by)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    items = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(columns)]
    )
    out = counts.select(*by, "rows", F.inline(items))
    return out.select(
        *by, "feature", F.col("rows").cast("long").alias("rows"),
        F.col("missing_count").cast("long").alias("missing_count"),
        (F.col("missing_count") / F.col("rows")).cast("double").alias("missing_pct"),
    )


def side_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, rows, missing_pct, unique, mean, top) for every column of one table."""
    columns = list(columns)
    missing = missing_profile(df, columns, with_rows=True)
    counts = value_counts(df, columns)
    cat = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("unique"), top_value().alias("top"))
    numeric_cols = [c for c in columns if dtype_name(df, c) in ("bigint", "int", "double", "float", "smallint", "tinyint")]
    means = numeric_long(df, numeric_cols).groupBy("feature").agg(F.avg("value").alias("mean")) if numeric_cols else None
    out = missing.join(cat, "feature", "left")
    if means is not None:
        out = out.join(means, "feature", "left")
    else:
        out = out.withColumn("mean", F.lit(None).cast("double"))
    return out.select(
        "feature", "rows", "missing_pct",
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "mean", "top",
    )


def compare_profiles(base: DataFrame, cur: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Side-by-side profile of two tables over the columns present in both."""
    if columns is None:
        columns = [c for c in base.columns if c in set(cur.columns)]
    columns = [c for c in columns if c in set(base.columns) and c in set(cur.columns)]
    b = side_profile(base, columns)
    c = side_profile(cur, columns)
    b = b.select("feature", *[F.col(x).alias(f"{x}_base") for x in ["rows", "missing_pct", "unique", "mean", "top"]])
    c = c.select("feature", *[F.col(x).alias(f"{x}_cur") for x in ["rows", "missing_pct", "unique", "mean", "top"]])
    out = b.join(c, "feature", "full")
    return out.select(
        "feature", "rows_base", "rows_cur", "missing_pct_base", "missing_pct_cur", "unique_base", "unique_cur",
        "mean_base", "mean_cur", "top_base", "top_cur",
    )


def approx_numeric_profile(df: DataFrame, columns: Sequence[str], accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Numeric profile in one aggregate pass: exact moments, approximate quantiles and
    distinct counts (quantile rank error at most m / accuracy)."""
    columns = list(columns)
    long = numeric_long(df, columns)
    prof = long.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [0.5, 0.01, 0.99], accuracy).alias("_q"),
        F.approx_count_distinct("value", rsd).alias("unique"),
    )
    out = _names(df, columns).join(prof, "feature", "left")
    return out.select(
        "feature", "mean", "std", "min", "max",
        F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p1"), F.col("_q")[2].alias("p99"),
        F.col("unique").cast("long").alias("unique"),
    )


def approx_distinct_by_group(df: DataFrame, columns: Sequence[str], by: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(by..., feature, approx_distinct): HyperLogLog++ distinct counts per group and column."""
    # Missing values are kept so that a column missing from a whole group still gets a row.
    long = categorical_long(df, list(columns), keep=by, drop_missing=False)
    return long.groupBy(*by, "feature").agg(F.approx_count_distinct("key", rsd).cast("long").alias("approx_distinct"))


def trim_space(c):
    """Strip leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def described_profile(profile_features: DataFrame, notes: DataFrame) -> DataFrame:
    """(feature, meaning): dictionary meanings matched to features by trimmed, lower-cased name.

    When a name occurs on several dictionary lines the largest line number wins; names
    that match no feature are ignored; an unmatched feature gets NULL.
    """
    d = notes.select(
        F.lower(trim_space(F.col("variable"))).alias("_key"),
        trim_space(F.col("meaning")).alias("meaning"),
        F.col("line_no"),
    )
    d = d.groupBy("_key").agg(F.max_by("meaning", "line_no").alias("meaning"))
    feats = profile_features.select("feature", F.lower(trim_space(F.col("feature"))).alias("_key"))
    return feats.join(d, "_key", "left").select("feature", "meaning")


def target_by_feature(df: DataFrame, numerical: Sequence[str], categorical: Sequence[str], target: str = "churn") -> DataFrame:
    """Mean target and lift per value range or category of each feature.

    (feature, role, bin, lower, upper, value, count, churn_rate, lift). Missing values are
    bin 0. Numerical bins are [lower, upper) between the distinct deciles, with open ends,
    numbered from 1 with empty ones counted. Each category is a bin, in its column's order.
    """
    from churnwise.operators.drift import assign_numeric_bin, numeric_bin_edges

    rate = F.avg(F.col(target).cast("double"))
    sizes = [F.count(F.lit(1)).alias("count"), rate.alias("churn_rate")]
    parts = []
    if numerical:
        # A few edges per feature.
        edges = F.broadcast(numeric_bin_edges(numeric_long(df, numerical)).select("feature", "inner_edges"))
        rows = numeric_long(df, numerical, keep=[target], drop_missing=False).join(edges, "feature", "left")
        place = F.when(F.col("value").isNull(), 0).otherwise(assign_numeric_bin() + 1).cast("int")
        binned = rows.groupBy("feature", place.alias("bin")).agg(*sizes, F.first("inner_edges").alias("e"))
        parts.append(
            binned.select(
                "feature", F.lit("numerical").alias("role"), "bin",
                F.when(F.col("bin") > 1, F.get("e", F.col("bin") - 2)).alias("lower"),
                F.when(F.col("bin") > 0, F.get("e", F.col("bin") - 1)).alias("upper"),
                F.lit(None).cast("string").alias("value"), "count", "churn_rate",
            )
        )
    if categorical:
        counts = categorical_long(df, categorical, keep=[target], drop_missing=False).groupBy("feature", "key", "num").agg(*sizes)
        known = F.col("key").isNotNull()
        order = Window.partitionBy("feature", known).orderBy("num", "key")
        edge = F.lit(None).cast("double")
        parts.append(
            counts.select(
                "feature", F.lit("categorical").alias("role"), F.when(known, F.row_number().over(order)).otherwise(0).cast("int").alias("bin"),
                edge.alias("lower"), edge.alias("upper"), F.col("key").alias("value"), "count", "churn_rate",
            )
        )
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    overall = df.agg(rate.alias("overall"))  # one row
    return out.crossJoin(F.broadcast(overall)).withColumn("lift", F.try_divide("churn_rate", "overall")).drop("overall")
