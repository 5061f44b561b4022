"""Drift against a stored summary of the baseline, without reading the baseline again.

The summary has one row per feature: a quantile sketch for a numeric feature, the count of each
category for a categorical one. A new batch is compared with it by reading only the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import psi_term
from churnwise.functions.longform import categorical_long, numeric_long
from churnwise.session import checkpointed

SKETCH_SIZE = 4096  # ranks are right within about 0.2% of the values
PLACES = 1000  # shares of bins are read off so many quantiles


def summarize_baseline(baseline: DataFrame, numerical: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(feature, total, low, high, sketch, counts): what drift reports need to know of a baseline.

    `sketch` is a KLL sketch of a numeric feature and `counts` maps the values of a categorical
    one, as text, to their counts. A feature without values has no row.
    """
    numbers = numeric_long(baseline, numerical).groupBy("feature").agg(
        F.count("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )
    values = categorical_long(baseline, categorical).groupBy("feature", "key").agg(F.count(F.lit(1)).alias("n"))
    groups = values.groupBy("feature").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("key", "n"))).alias("counts"))
    return numbers.unionByName(groups, allowMissingColumns=True)


def _baseline_shares(summary: DataFrame, bins: int) -> DataFrame:
    """(feature, inner_edges, bin, b_share): numeric bins are [lower, upper) between sketched quantiles."""
    levels = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    numbers = summary.where("sketch IS NOT NULL")
    # The share of values below an edge is that of evenly spread quantiles below it.
    spread = F.array(*[F.lit((i + 0.5) / PLACES) for i in range(PLACES)])
    numbers = numbers.withColumn("places", F.kll_sketch_get_quantile_double("sketch", spread))
    inner = F.array_sort(F.array_distinct(F.kll_sketch_get_quantile_double("sketch", levels)))
    numbers = numbers.withColumn("inner_edges", F.filter(inner, lambda e: (e > F.col("low")) & (e < F.col("high"))))
    edges = numbers.select("feature", "inner_edges", "places", F.posexplode(F.concat("inner_edges", F.array(F.lit(float("inf"))))).alias("bin", "edge"))
    below = F.size(F.filter("places", lambda v: v < F.col("edge"))) / F.lit(PLACES)
    edges = edges.withColumn("below", F.when(F.col("edge") == float("inf"), F.lit(1.0)).otherwise(below))
    earlier = F.lag("below", 1, 0.0).over(Window.partitionBy("feature").orderBy("bin"))
    shares = edges.select("feature", "inner_edges", F.col("bin").cast("string").alias("bin"), (F.col("below") - earlier).alias("b_share"))
    groups = summary.where("counts IS NOT NULL").select("feature", "total", F.explode("counts").alias("bin", "n"))
    return shares.unionByName(groups.select("feature", "bin", (F.col("n") / F.col("total")).alias("b_share")), allowMissingColumns=True)


def psi_against_summary(summary: DataFrame, current: DataFrame, numerical: Sequence[str], categorical: Sequence[str], by: str, bins: int = 10) -> DataFrame:
    """(by, feature, psi) of each group of `current` rows against a summarized baseline.

    Numeric features take the sketch's quantiles as bin edges. Features without values on
    either side have no row.
    """
    shares = checkpointed(_baseline_shares(summary, bins))
    edges = shares.where("inner_edges IS NOT NULL").select("feature", "inner_edges").distinct()  # one row per feature
    numbers = numeric_long(current, numerical, keep=[by]).join(F.broadcast(edges), "feature")
    place = F.size(F.filter("inner_edges", lambda e: e <= F.col("value"))).cast("string")
    found = numbers.select(by, "feature", place.alias("bin")).unionByName(categorical_long(current, categorical, keep=[by]).select(by, "feature", F.col("key").alias("bin")))
    counts = found.groupBy(by, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(by, "feature"))
    counts = counts.select(by, "feature", "bin", (F.col("n") / total).alias("c_share"))
    groups = counts.select(by, "feature").distinct()
    every = groups.join(shares.select("feature", "bin", "b_share"), "feature")
    both = every.join(counts, [by, "feature", "bin"], "full").join(shares.select("feature").distinct(), "feature", "left_semi")
    term = psi_term(F.coalesce("b_share", F.lit(0.0)), F.coalesce("c_share", F.lit(0.0)))
    return both.groupBy(by, "feature").agg(F.sum(term).alias("psi"))
