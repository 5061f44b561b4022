"""Running totals and exact quantiles that never put a whole group in one task.

A window with an ORDER BY over a whole table, or over one huge group, runs in a single
task; Spark's exact `percentile` keeps a group's distinct values in one task's memory.
Both break when one key holds a large share of the rows. Running totals instead
range-partition the rows on (group, order key), total each range partition, turn the
totals into offsets over the small table of partition totals, and add the offsets back:
every task handles about 1/N of the rows whatever the key distribution. Quantiles come from
histograms of the values' digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import checkpointed

PART = "_range_part"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` treating NULL keys as equal; the key columns appear once."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("right", "full", "outer", "right_outer", "full_outer"):
        joined = joined.select(
            *[F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys],
            *[left[c] for c in left.columns if c not in keys],
            *[renamed[c] for c in renamed.columns if not c.startswith("__r_")],
        )
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def _range_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str],
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Inclusive running sums of the `sums` columns in `order` within each `by` group.

    The range-partitioned rows with their partition-local sums are checkpointed once,
    so the offsets always match the ranges they are added to.

    Returns (rows, segments). `rows` is the input plus one `cum_<name>` column per summed
    column and the range partition id; `segments` has one row per (range partition,
    group) with the partition's total `tot_<name>` and the group's total before it
    `off_<name>`. For a deterministic total on every row, `order` must not tie within a
    group.
    """
    by = list(by)
    order = list(order)
    n = num_partitions or _range_partitions(df)
    keys = [F.col(c).asc_nulls_first() for c in by] + order
    ranged = df.repartitionByRange(n, *keys).withColumn(PART, F.spark_partition_id())
    w = (
        Window.partitionBy(PART, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", *[F.sum(F.col(s)).over(w).alias(f"_loc_{s}") for s in sums])
    # Range bounds are sampled from the input, whose row order after a shuffle is not
    # fixed; both uses of `local` below must see the same assignment of rows to ranges,
    # also after an executor is lost, so it is written once to the checkpoint folder.
    local = checkpointed(local)
    totals = local.groupBy(PART, *by).agg(*[F.sum(s).alias(f"tot_{s}") for s in sums])
    wo = (Window.partitionBy(*by) if by else Window).orderBy(PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = totals.select(
        PART,
        *by,
        *[F.col(f"tot_{s}") for s in sums],
        *[F.coalesce(F.sum(f"tot_{s}").over(wo), F.lit(0)).alias(f"off_{s}") for s in sums],
    )
    offsets = segments.select(PART, *by, *[f"off_{s}" for s in sums])
    rows = null_safe_join(local, offsets, [PART, *by]).select(
        *df.columns,
        PART,
        *[(F.col(f"_loc_{s}") + F.col(f"off_{s}")).alias(f"cum_{s}") for s in sums],
    )
    return rows, segments


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between neighbouring order statistics, as NumPy computes it."""
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (F.lit(1.0) - frac)).otherwise(lo + diff * frac)


DIGIT_BITS = 16
# Up to so many wanted places (some 100 bytes each) are broadcast to the value counts; more
# are joined by a shuffle.
BROADCAST_PLACES = 100_000


def _sortable_bits(value: Column) -> Column:
    """The bits of a double as a long that sorts as the double does."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value).cast("long")
    return F.when(bits < 0, bits.bitwiseXOR(F.lit(2**63 - 1))).otherwise(bits)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of `value` per `by` group, interpolated at position (m - 1) * q.

    NULL values are skipped; groups without values give no rows. Returns
    (by..., level_index, level, m, quantile). With `weight`, a column of counts, each row
    stands for so many equal values.

    The order statistics are found digit by digit: a histogram of the first 16 bits of the
    values tells which bucket holds each wanted place, and one of the next 16 bits narrows that
    bucket. This ends when each bucket holds one value, after four digits at most. Values are
    never sorted, and no task holds more of a group than a histogram of 65,536 buckets.
    """
    by = list(by)
    number = F.col(value).cast("double") + F.lit(0.0)  # the sum turns -0.0 into 0.0
    values = df.where(F.col(value).isNotNull()).select(*by, number.alias("_v"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("_n"))
    if not weight:
        values = values.groupBy(*by, "_v").agg(F.sum("_n").alias("_n"))
    values = checkpointed(values.withColumn("_bits", _sortable_bits(F.col("_v"))))

    # Places are counted from 0: `_at` within the group, `_left` within the bucket found so far.
    last = (F.col("m") - 1).cast("double")
    wanted = F.array_distinct(F.array(*[f(last * F.lit(float(q))).cast("long") for q in levels for f in (F.floor, F.ceil)]))
    places = values.groupBy(*by).agg(F.sum("_n").alias("m")).select(*by, "m", F.explode(wanted).alias("_at"))
    places = checkpointed(places.withColumn("_left", F.col("_at")).withColumn("_bucket", F.lit(0).cast("long")))
    few = places.count() <= BROADCAST_PLACES
    for bits in range(DIGIT_BITS, 65, DIGIT_BITS):
        outer = places.select(*by, F.col("_bucket").alias("_outer"), "m", "_at", "_left")
        outer = F.broadcast(outer) if few else outer
        if bits == DIGIT_BITS:
            inside = values.withColumn("_outer", F.lit(0).cast("long"))
        else:
            inside = values.withColumn("_outer", F.shiftright("_bits", 64 - bits + DIGIT_BITS))
            inside = null_safe_join(inside, outer, [*by, "_outer"], "left_semi")
        buckets = inside.groupBy(*by, "_outer", F.shiftright("_bits", 64 - bits).alias("_bucket")).agg(
            F.sum("_n").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high")
        )
        before = F.sum("_n").over(Window.partitionBy(*by, "_outer").orderBy("_bucket")) - F.col("_n")
        held = null_safe_join(buckets.withColumn("_before", before), outer, [*by, "_outer"])
        held = held.where((F.col("_left") >= F.col("_before")) & (F.col("_left") < F.col("_before") + F.col("_n")))
        places = checkpointed(held.select(*by, "m", "_at", (F.col("_left") - F.col("_before")).alias("_left"), "_bucket", "_low", "_high"))
        if places.where("_low < _high").isEmpty():
            break

    value_at = F.map_from_entries(F.collect_list(F.struct("_at", "_low"))).alias("_value_at")
    found = places.groupBy(*by).agg(F.max("m").alias("m"), value_at).where("m IS NOT NULL")
    asked = F.array(*[F.struct(F.lit(i).alias("level_index"), F.lit(float(q)).alias("level")) for i, q in enumerate(levels)])
    place = last * F.col("level")
    low, high = (F.element_at("_value_at", f(place).cast("long")) for f in (F.floor, F.ceil))
    quantile = _interpolate(low, high, place - F.floor(place)).alias("quantile")
    return found.select(*by, "m", "_value_at", F.inline(asked)).select(*by, "level_index", "level", "m", quantile)

