"""Population stability index (PSI) and other drift measures between two tables.

PSI = sum over bins of (c - b) * ln(c / b), where b and c are the baseline and current
shares of a feature's non-missing values in the bin. A zero share counts as 1e-6 and
shares are not renormalised. Numeric features are binned at the baseline's deciles
(first and last edge opened to -inf and +inf, bins [lo, hi)); categorical features use
one bin per value seen on either side.

Both sides are turned into long form and reduced to small histograms per
(group, feature, bin) with map-side combining; only the histograms meet in joins. The
baseline's edges and histograms have at most a few rows per feature, so they are
broadcast.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import PSI_EPSILON as PSI_FLOOR
from churnwise.functions.columns import psi_term
from churnwise.functions.longform import categorical_long, numeric_long
from churnwise.functions.ordering import exact_quantiles, null_safe_join, running_totals
from churnwise.session import checkpointed


def decile_levels(bins: int = 10) -> list[float]:
    """Quantile levels i / bins for i = 0..bins."""
    return [i / bins for i in range(bins + 1)]


def numeric_bin_edges(baseline_long: DataFrame, bins: int = 10) -> DataFrame:
    """(feature, edges, inner_edges, n_edges) from the baseline's exact quantiles.

    `edges` are the distinct quantiles at levels i / bins; `inner_edges` drops the
    first and last, which act as -inf and +inf.
    """
    q = exact_quantiles(baseline_long, ["feature"], "value", decile_levels(bins))
    edges = q.groupBy("feature").agg(
        F.array_distinct(
            F.transform(
                F.sort_array(F.collect_list(F.struct("level_index", "quantile"))),
                lambda s: s["quantile"],
            )
        ).alias("edges")
    )
    n = F.size("edges")
    return edges.select(
        "feature",
        "edges",
        F.slice("edges", 2, F.greatest(n - 2, F.lit(0))).alias("inner_edges"),
        n.alias("n_edges"),
    )


def approx_bin_edges(baseline_long: DataFrame, bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """(feature, edges, inner_edges, n_edges) with approximate inner quantiles.

    Inner edges are baseline values whose rank is within m / accuracy of the exact
    position, from one sketch pass; the outer edges are the exact min and max.
    """
    inner_levels = [i / bins for i in range(1, bins)]
    agg = baseline_long.groupBy("feature").agg(
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.percentile_approx("value", inner_levels, accuracy).alias("_inner"),
    )
    edges = F.array_sort(
        F.array_distinct(F.concat(F.array(F.col("_min")), F.col("_inner").cast("array<double>"), F.array(F.col("_max"))))
    )
    out = agg.select("feature", edges.alias("edges"))
    n = F.size("edges")
    return out.select(
        "feature",
        "edges",
        F.slice("edges", 2, F.greatest(n - 2, F.lit(0))).alias("inner_edges"),
        n.alias("n_edges"),
    )


def assign_numeric_bin(value_col: str = "value", edges_col: str = "inner_edges"):
    """Bin index of a value: the number of inner edges at or below it (bins [lo, hi))."""
    return F.size(F.filter(F.col(edges_col), lambda e: e <= F.col(value_col)))


def psi_from_bins(
    base_bins: DataFrame,
    cur_bins: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = (),
) -> DataFrame:
    """PSI per (by..., feature) from binned long rows.

    `base_bins` has (feature, bin) per baseline value; `cur_bins` has (by..., feature,
    bin) per current row, bin NULL for missing values so that groups whose values are
    all missing still get a row. Returns (by..., feature, psi, union_bins, base_total,
    cur_total).
    """
    by = list(by)
    cur_all = cur_bins.groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("c_n"))
    if not by:
        # Every feature has a row even when the current side has no rows at all.
        names = cur_bins.sparkSession.createDataFrame([(f,) for f in features], "feature string")
        none = names.select("feature", F.lit(None).cast(cur_all.schema["bin"].dataType).alias("bin"), F.lit(0).cast("long").alias("c_n"))
        cur_all = cur_all.unionByName(none)
    return psi_from_histograms(base_bins, cur_all, by)


def psi_from_histograms(
    base_bins: DataFrame,
    cur_all: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """PSI per (by..., feature) from baseline rows and a current histogram.

    `cur_all` has (by..., feature, bin, c_n) counts, bin NULL counting missing values.
    Each side is aggregated once; totals come from windows over the small histograms.
    """
    from pyspark.sql import Window

    by = list(by)
    per_feature = Window.partitionBy("feature")
    base_hist = checkpointed(base_bins.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("b_n")))
    base_hist = base_hist.withColumn("base_total", F.sum("b_n").over(per_feature)).withColumn(
        "b_share", F.col("b_n") / F.col("base_total")
    )
    # Per feature: the terms of all baseline bins taken as absent from the current side.
    base_hist = base_hist.withColumn("base_only", F.sum(psi_term(F.col("b_share"), F.lit(0.0))).over(per_feature)).withColumn(
        "base_bins", F.count(F.lit(1)).over(per_feature)
    )
    base_stats = base_hist.groupBy("feature").agg(
        F.first("base_only").alias("base_only"), F.first("base_bins").alias("base_bins"), F.first("base_total").alias("base_total")
    )
    return _psi_against(base_hist, base_stats, cur_all, by)


def _psi_against(base_hist: DataFrame, base_stats: DataFrame, cur_all: DataFrame, by: list) -> DataFrame:
    """PSI of current histograms against baseline shares (feature, bin, b_share) and
    per-feature stats (feature, base_only, base_bins, base_total)."""
    from pyspark.sql import Window

    per_group = Window.partitionBy(*by, "feature")
    cur = cur_all.withColumn(
        "cur_total", F.sum(F.when(F.col("bin").isNotNull(), F.col("c_n")).otherwise(0)).over(per_group)
    )
    joined = cur.join(base_hist.select("feature", "bin", "b_share"), ["feature", "bin"], "left")
    c_share = F.col("c_n") / F.col("cur_total")
    listed = F.col("bin").isNotNull()
    delta = F.when(
        listed,
        psi_term(F.coalesce("b_share", F.lit(0.0)), c_share)
        - F.when(F.col("b_share").isNotNull(), psi_term(F.col("b_share"), F.lit(0.0))).otherwise(F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    out = joined.groupBy(*by, "feature").agg(
        F.sum(delta).alias("delta"),
        F.count_if(listed & F.col("b_share").isNull()).alias("new_bins"),
        F.first("cur_total").alias("cur_total"),
    )
    out = out.join(base_stats, "feature", "left")
    return out.select(
        *by,
        "feature",
        # Every term is >= 0; clamping removes rounding left by the subtraction above.
        F.greatest(F.coalesce("base_only", F.lit(0.0)) + F.coalesce("delta", F.lit(0.0)), F.lit(0.0)).alias("psi"),
        (F.coalesce("base_bins", F.lit(0)) + F.coalesce("new_bins", F.lit(0))).cast("int").alias("union_bins"),
        F.coalesce("base_total", F.lit(0)).alias("base_total"),
        F.col("cur_total"),
    )


def psi_numeric(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    bins: int = 10,
    edges: DataFrame | None = None,
) -> DataFrame:
    """PSI of numeric features with baseline quantile bins: (by..., feature, psi, n_bins).

    With at most two distinct edges, or no values on a side, psi is 0 and n_bins 1.
    `edges` may be given (feature, inner_edges, n_edges), for example approximate ones.
    """
    by = list(by)
    features = list(features)
    if not features:
        raise ValueError("no numeric features given")
    base_long = numeric_long(baseline, features)
    if edges is None:
        edges = numeric_bin_edges(base_long, bins)
    # At most bins + 1 edges per feature: computed once, then broadcast as a local table.
    edge_rows = [(r["feature"], r["inner_edges"], r["n_edges"]) for r in edges.select("feature", "inner_edges", "n_edges").collect()]
    edges = baseline.sparkSession.createDataFrame(edge_rows, "feature string, inner_edges array<double>, n_edges int")
    edges_b = F.broadcast(edges)
    base_bins = base_long.join(edges_b, "feature").select("feature", assign_numeric_bin().alias("bin"))
    cur_long = numeric_long(current, features, keep=by, drop_missing=False)
    cur_bins = cur_long.join(edges_b, "feature", "left").select(
        *by,
        "feature",
        F.when(
            F.col("value").isNotNull(),
            F.when(F.col("inner_edges").isNotNull(), assign_numeric_bin()).otherwise(F.lit(0)),
        ).alias("bin"),
    )
    raw = psi_from_bins(base_bins, cur_bins, by, features).join(edges_b, "feature", "left")
    present = F.coalesce((F.col("base_total") > 0) & (F.col("cur_total") > 0), F.lit(False))
    valid = (F.coalesce("n_edges", F.lit(0)) > 2) & present
    return raw.select(
        *by,
        "feature",
        F.when(valid, F.col("psi")).otherwise(F.lit(0.0)).alias("psi"),
        F.when(valid, F.col("n_edges") - 1).otherwise(F.lit(1)).cast("int").alias("n_bins"),
    )


def psi_categorical(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """PSI of categorical features over the union of categories: (by..., feature, psi, n_bins).

    Values are compared exactly (numbers by value, text by code point). A side without
    values has every share 0, each counted as 1e-6.
    """
    by = list(by)
    features = list(features)
    if not features:
        raise ValueError("no categorical features given")
    base_bins = categorical_long(baseline, features).select("feature", F.col("key").alias("bin"))
    cur_bins = categorical_long(current, features, keep=by, drop_missing=False).select(
        *by, "feature", F.col("key").alias("bin")
    )
    raw = psi_from_bins(base_bins, cur_bins, by, features)
    return raw.select(*by, "feature", "psi", F.col("union_bins").alias("n_bins"))


def psi_report(
    baseline: DataFrame,
    current: DataFrame,
    numerical: Sequence[str],
    categorical: Sequence[str],
    by: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """(by..., feature, role, psi, n_bins) for numerical and categorical features."""
    parts = []
    if numerical:
        parts.append(
            psi_numeric(baseline, current, numerical, by, bins).withColumn("role", F.lit("numerical"))
        )
    if categorical:
        parts.append(
            psi_categorical(baseline, current, categorical, by).withColumn("role", F.lit("categorical"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*by, "feature", "role", "psi", "n_bins")


def rank_by_psi(report: DataFrame) -> DataFrame:
    """Adds rank: psi descending, then feature ascending, from 1.

    The report has one row per feature, so ordering it in one task is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("psi").desc(), F.col("feature").asc())
    return report.withColumn("rank", F.row_number().over(w).cast("int"))


def psi_global(report: DataFrame) -> DataFrame:
    """Unweighted mean PSI of a drift report (0 when empty), with the count and the max."""
    return report.agg(
        F.coalesce(F.avg("psi"), F.lit(0.0)).alias("psi_global"),
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.max("psi").alias("max_psi"),
    )


def wasserstein_distance(baseline_long: DataFrame, current_long: DataFrame) -> DataFrame:
    """First Wasserstein distance per feature between two samples of (feature, value).

    W1 = sum over consecutive distinct values v_i < v_(i+1) of
    |F_b(v_i) - F_c(v_i)| * (v_(i+1) - v_i), from running counts of both sides.
    Returns (feature, w1, base_std) with the baseline's population standard deviation.
    """
    counts = (
        baseline_long.select("feature", "value", F.lit(1).alias("_b"), F.lit(0).alias("_c"))
        .unionByName(current_long.select("feature", "value", F.lit(0).alias("_b"), F.lit(1).alias("_c")))
        .groupBy("feature", "value")
        .agg(F.sum("_b").alias("nb"), F.sum("_c").alias("nc"))
    )
    cum, _ = running_totals(counts.withColumn("_one", F.lit(1)), ["feature"], [F.col("value").asc()], ["nb", "nc", "_one"])
    cum = cum.drop("_range_part", "_one")
    totals = counts.groupBy("feature").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    nxt = cum.select("feature", (F.col("cum__one") - 1).alias("cum__one"), F.col("value").alias("next_value"))
    stepped = null_safe_join(cum, nxt, ["feature", "cum__one"], "left").join(F.broadcast(totals), "feature")
    # A side without values has no distribution: the distance is then NULL.
    gap = F.abs(F.try_divide("cum_nb", "tb") - F.try_divide("cum_nc", "tc"))
    w1 = stepped.groupBy("feature").agg(
        F.sum(F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("value"))).otherwise(0.0)).alias("_sum"),
        F.first("tb").alias("tb"),
        F.first("tc").alias("tc"),
    ).withColumn("w1", F.when((F.col("tb") > 0) & (F.col("tc") > 0), F.col("_sum"))).drop("_sum")
    std = baseline_long.groupBy("feature").agg(F.stddev_pop("value").alias("base_std"))
    return w1.join(std, "feature", "left")


def jensen_shannon_distance(baseline_cat: DataFrame, current_cat: DataFrame) -> DataFrame:
    """Square root of the Jensen-Shannon divergence (log base 2) per feature.

    Inputs are (feature, key) long rows of each side. Returns (feature, js).
    """
    hist = (
        baseline_cat.select("feature", "key", F.lit(1).alias("_b"), F.lit(0).alias("_c"))
        .unionByName(current_cat.select("feature", "key", F.lit(0).alias("_b"), F.lit(1).alias("_c")))
        .groupBy("feature", "key")
        .agg(F.sum("_b").alias("nb"), F.sum("_c").alias("nc"))
    )
    totals = hist.groupBy("feature").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    h = hist.join(F.broadcast(totals), "feature")
    p = F.try_divide("nb", "tb")
    q = F.try_divide("nc", "tc")
    m = (p + q) / 2

    def kl_term(a):
        return F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))

    js = h.groupBy("feature").agg(
        (F.sum(kl_term(p)) / 2 + F.sum(kl_term(q)) / 2).alias("jsd"),
        F.first("tb").alias("tb"),
        F.first("tc").alias("tc"),
    )
    return js.select(
        "feature",
        F.when((F.col("tb") > 0) & (F.col("tc") > 0), F.sqrt(F.greatest(F.col("jsd"), F.lit(0.0)))).alias("js"),
    )


def drift_tests(
    baseline: DataFrame,
    current: DataFrame,
    numerical: Sequence[str],
    categorical: Sequence[str],
    threshold: float = 0.1,
    share_threshold: float = 0.5,
) -> DataFrame:
    """Per-column drift verdicts and whether the share of drifted columns flags the table.

    Numerical columns: Wasserstein-1 distance over the baseline population standard
    deviation. Categorical columns: Jensen-Shannon distance. A column drifts at
    distance >= `threshold`; the table drifts when the share of drifted columns is at
    least `share_threshold`.
    """
    parts = []
    if numerical:
        w = wasserstein_distance(numeric_long(baseline, numerical), numeric_long(current, numerical))
        dist = (
            F.when(F.col("base_std") > 0, F.try_divide("w1", "base_std"))
            .when((F.col("base_std") == 0) & (F.col("w1") == 0), F.lit(0.0))
        )
        parts.append(w.select("feature", F.lit("wasserstein").alias("method"), dist.alias("distance")))
    if categorical:
        j = jensen_shannon_distance(categorical_long(baseline, categorical), categorical_long(current, categorical))
        parts.append(j.select("feature", F.lit("jensen_shannon").alias("method"), F.col("js").alias("distance")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    spark = baseline.sparkSession
    names = spark.createDataFrame(
        [(f, "wasserstein") for f in numerical] + [(f, "jensen_shannon") for f in categorical],
        "feature string, method string",
    )
    out = names.join(out, ["feature", "method"], "left")
    out = out.withColumn("drifted", F.coalesce(F.col("distance") >= threshold, F.lit(False)))
    # One row per feature: a whole-table window over it is cheap.
    from pyspark.sql import Window

    out = out.withColumn("drift_share", F.avg(F.col("drifted").cast("double")).over(Window.partitionBy()))
    return out.select(
        "feature",
        "method",
        "distance",
        "drifted",
        "drift_share",
        (F.col("drift_share") >= share_threshold).alias("dataset_drift"),
    )


# --- significance ------------------------------------------------------------------


def ks_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Chance of at least this Kolmogorov-Smirnov distance between samples of n and m values
    of one distribution, by the limit for large samples.

    The two series are equal; each is used where a few terms are exact.
    """
    lam = distance * F.sqrt(n * m / (n + m))
    near = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * sum(F.exp(-((2 * k - 1) ** 2) * F.lit(math.pi**2 / 8) / (lam * lam)) for k in range(1, 6))
    far = F.lit(2.0) * sum((-1) ** (k - 1) * F.exp(F.lit(-2.0 * k * k) * lam * lam) for k in range(1, 6))
    p = F.when(lam <= 0, 1.0).when(lam < 1, near).otherwise(far)
    return F.when(p < 1e-12, 0.0).otherwise(F.least(p, F.lit(1.0)))


def chi_square_tail(statistic: float, freedom: int) -> float:
    """Chance that a chi-square variable with so many degrees of freedom is at least `statistic`."""
    if freedom <= 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    # Q(a + 1, x) = Q(a, x) + x^a e^-x / Gamma(a + 1), from Q(1/2, x) = erfc(sqrt x) or Q(1, x) = e^-x.
    a = 0.5 if freedom % 2 else 1.0
    total = math.erfc(math.sqrt(half)) if freedom % 2 else math.exp(-half)
    while a < freedom / 2:
        total += math.exp(a * math.log(half) - half - math.lgamma(a + 1))
        a += 1
    return 0.0 if total < 1e-12 else min(total, 1.0)


def _ks_distances(base: DataFrame, cur: DataFrame, numerical: Sequence[str], by: str) -> DataFrame:
    """(by, feature, statistic, n, m): largest gap between the two distribution functions.

    Between two values of the batch its own function is flat, so the gap is largest at one of
    its values or just before it.
    """
    old = numeric_long(base, numerical).groupBy("feature", "value").agg(F.count("*").alias("b"))
    # Both running totals start from these counts, so the rows are read and counted once.
    new = checkpointed(numeric_long(cur, numerical, keep=[by]).groupBy(by, "feature", "value").agg(F.count("*").alias("c")))
    values = old.unionByName(new.select("feature", "value", F.lit(0).cast("long").alias("b")).distinct()).groupBy("feature", "value").agg(F.sum("b").alias("b"))
    old_totals, old_parts = running_totals(values, ["feature"], [F.col("value").asc()], ["b"])
    new_totals, new_parts = running_totals(new, [by, "feature"], [F.col("value").asc()], ["c"])
    sizes = old_parts.groupBy("feature").agg(F.sum("tot_b").alias("n"))
    new_sizes = new_parts.groupBy(by, "feature").agg(F.sum("tot_c").alias("m"))
    joined = new_totals.select(by, "feature", "value", "c", "cum_c").join(old_totals.select("feature", "value", "b", "cum_b"), ["feature", "value"])
    joined = joined.join(sizes, "feature").join(new_sizes, [by, "feature"]).where("n > 0")
    at = F.abs(F.col("cum_b") / F.col("n") - F.col("cum_c") / F.col("m"))
    before = F.abs((F.col("cum_b") - F.col("b")) / F.col("n") - (F.col("cum_c") - F.col("c")) / F.col("m"))
    return joined.groupBy(by, "feature").agg(F.max(F.greatest(at, before)).alias("statistic"), F.first("n").alias("n"), F.first("m").alias("m"))


def _chi_squares(base: DataFrame, cur: DataFrame, categorical: Sequence[str], by: str) -> DataFrame:
    """(by, feature, statistic, freedom): Pearson's statistic of the counts by side and value."""
    old = categorical_long(base, categorical).groupBy("feature", "key").agg(F.count("*").alias("b"))
    new = categorical_long(cur, categorical, keep=[by]).groupBy(by, "feature", "key").agg(F.count("*").alias("c"))
    old_sizes = old.groupBy("feature").agg(F.sum("b").alias("n"), F.count("*").alias("old_values"))
    new_sizes = new.groupBy(by, "feature").agg(F.sum("c").alias("m"))
    joined = new.join(old, ["feature", "key"], "left").na.fill(0, ["b"]).join(old_sizes, "feature").join(new_sizes, [by, "feature"])
    b, c, n, m = (F.col(x).cast("double") for x in "bcnm")
    terms = joined.groupBy(by, "feature").agg(
        F.sum((b * m - c * n) * (b * m - c * n) / (n * m * (b + c))).alias("shared"),
        F.sum("b").alias("covered"), F.count_if(F.col("b") == 0).alias("added"),
        *[F.first(x).alias(x) for x in ("n", "m", "old_values")],
    )
    # Values that the batch lacks add b * m / n each.
    rest = (F.col("n") - F.col("covered")) * F.col("m") / F.col("n")
    return terms.select(by, "feature", (F.col("shared") + rest).alias("statistic"), (F.col("old_values") + F.col("added") - 1).alias("freedom"))


def drift_significance(base: DataFrame, cur: DataFrame, numerical: Sequence[str], categorical: Sequence[str],
                       by: str, level: float = 0.05) -> DataFrame:
    """(by, feature, test, statistic, p_value, drifted) for every batch and feature.

    Kolmogorov-Smirnov for numbers, chi-square for categories, all rows of either side. Missing
    values are left out; without values on a side, statistic and p_value are null.
    """
    ks = _ks_distances(base, cur, numerical, by).select(by, "feature", "statistic", ks_p_value(F.col("statistic"), F.col("n"), F.col("m")).alias("p_value"))

    @F.pandas_udf("double")
    def tail(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series([chi_square_tail(s, int(k)) for s, k in zip(statistic, freedom)], dtype=float)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    chi = _chi_squares(base, cur, categorical, by).select(by, "feature", "statistic", tail("statistic", "freedom").alias("p_value"))
    tests = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(t).alias("test")) for t, fs in (("ks", numerical), ("chi_square", categorical)) for f in fs])
    every = cur.select(by).distinct().select(by, F.inline(tests))
    return every.join(ks.unionByName(chi), [by, "feature"], "left").withColumn("drifted", F.coalesce(F.col("p_value") < level, F.lit(False)))
