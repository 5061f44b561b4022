"""Seeded samples and splits of exact size, the same on any partitioning.

Rows are ordered by a 60-bit hash of (seed, key), which depends only on the key. Sizes
are exact: a sample of a fraction takes exactly round(fraction * n) rows, and a split
cuts each class at exact quotas. Identical copies of a row share a hash; when a cut
falls inside a group of copies, exactly the needed number of them is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.functions.columns import HASH_SCALE, row_hash
from churnwise.functions.ordering import null_safe_join, running_totals
from churnwise.session import checkpointed

HASH_COL = "_u"
LONGS = [StructField(name, LongType()) for name in ("i", "b", "wanted")]
RANK_COL = "_rank"

# A row's cut: how many of the given quotas end before it.
CUT_COL = "_cut"
# Hashes are counted in so many equal ranges to find the one where a quota ends.
HASH_RANGES = 4096


def with_hash(df: DataFrame, key: str, seed: int | str) -> DataFrame:
    return df.withColumn(HASH_COL, row_hash(F.col(key), seed))


def rank_rows(df: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Adds `_rank`: each row's exact 1-based position within its `by` group in `keys` order.

    Rows tied on `keys` get consecutive ranks in an arbitrary order. Ranks of distinct
    keys come from skew-safe running totals over the key counts; ties are numbered per
    input partition, so a key with a large share of the rows is spread over many tasks.
    The input is checkpointed once to fix the ids that number the ties.
    """
    by = list(by)
    keys = list(keys)
    # Partition and row ids must be the same in every branch below and after any
    # recomputation, so they are fixed by a reliable checkpoint.
    rows = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    rows = checkpointed(rows)
    per_part = rows.groupBy(*by, *keys, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_part.groupBy(*by, *keys).agg(F.sum("_c").alias("_kc"))
    cum, _ = running_totals(per_key, by, [F.col(k).asc() for k in keys], ["_kc"])
    starts = cum.select(*by, *keys, (F.col("cum__kc") - F.col("_kc")).alias("_start"))
    # Rows of one key across input partitions: at most one row per partition.
    wp = Window.partitionBy(*by, *keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part_off = per_part.select(*by, *keys, "_pid", F.coalesce(F.sum("_c").over(wp), F.lit(0)).alias("_poff"))
    offsets = null_safe_join(part_off, starts, [*by, *keys])
    wl = Window.partitionBy(*by, *keys, "_pid").orderBy("_mid")
    local = rows.withColumn("_local", F.row_number().over(wl))
    out = null_safe_join(local, offsets, [*by, *keys, "_pid"])
    return out.withColumn(RANK_COL, F.col("_start") + F.col("_poff") + F.col("_local")).drop(
        "_pid", "_mid", "_local", "_start", "_poff"
    )


def half_even(x: float) -> int:
    """round() as Python does it: halves go to the even neighbour."""
    return int(round(x))


def cut_by_hash(df: DataFrame, quotas: dict, by: str | None, key: str, seed: int | str) -> DataFrame:
    """Adds `_cut`: 0 for the first quota of rows in the order of the hash of `key`, 1 for the next, and so on.

    `quotas` has increasing row counts for each value of `by` (for None without it). Where
    a quota ends is found from counts of hashes, so rows are neither sorted nor moved: a
    comparison with that hash decides. Only if the end falls among copies of one key, those
    copies are numbered.
    """
    rows = with_hash(df, key, seed)
    group = F.col(by) if by else F.lit(None).cast("string")
    span = -(-int(HASH_SCALE) // HASH_RANGES)
    counted = rows.select(group.alias("g"), F.col(HASH_COL).alias("h"), F.col(key).alias("k"), F.floor(F.col(HASH_COL) / span).alias("b"))
    before: dict = {}
    ends = []  # (group, quota number, range, rows wanted in it)
    for r in sorted(counted.groupBy("g", "b").count().collect(), key=lambda r: r["b"]):
        start = before.get(r["g"], 0)
        before[r["g"]] = start + r["count"]
        ends += [(r["g"], i, r["b"], q - start) for i, q in enumerate(quotas.get(r["g"], [])) if start < q <= before[r["g"]]]
    found = {}
    if ends:
        wanted = df.sparkSession.createDataFrame(ends, StructType([StructField("g", counted.schema["g"].dataType), *LONGS]))
        copies = null_safe_join(counted, F.broadcast(wanted.select("g", "b").distinct()), ["g", "b"]).groupBy("g", "b", "h", "k").count()
        total = F.sum("count").over(Window.partitionBy("g", "b").orderBy("h", "k"))
        reached = null_safe_join(copies.withColumn("total", total), F.broadcast(wanted), ["g", "b"])
        hits = reached.where("total >= wanted AND total - count < wanted").collect()  # a row per quota
        found = {(r["g"], r["i"]): r for r in hits}

    cut, split_copies = F.lit(0), F.lit(False)
    for value, sizes in quotas.items():
        here = group.eqNullSafe(F.lit(value)) if by else F.lit(True)
        for i, size in enumerate(sizes):
            end = found.get((value, i))
            if end is None:  # the quota takes no row or every row
                cut += F.when(here, F.lit(int(size <= 0))).otherwise(0)
                continue
            last = (F.col(HASH_COL) == end["h"]) & (F.col(key) == end["k"])
            after = (F.col(HASH_COL) > end["h"]) | ((F.col(HASH_COL) == end["h"]) & (F.col(key) > end["k"]))
            taken = end["wanted"] - (end["total"] - end["count"])
            if taken < end["count"]:
                split_copies = split_copies | (here & last)
                after = after | (last & (F.col(RANK_COL) > taken))
            cut += F.when(here, after.cast("int")).otherwise(0)
    whole = rows.where(~split_copies).withColumn(RANK_COL, F.lit(0).cast("long"))
    if any(r["total"] > r["wanted"] for r in found.values()):
        numbered = rank_rows(rows.where(split_copies), [by] if by else [], [HASH_COL, key])
        first = Window.partitionBy(*([by] if by else []), HASH_COL, key)
        # Ranks count from the group's first copy.
        numbered = numbered.withColumn(RANK_COL, F.col(RANK_COL) - F.min(RANK_COL).over(first) + 1)
        whole = whole.unionByName(numbered.select(*whole.columns))
    return whole.withColumn(CUT_COL, cut).drop(HASH_COL, RANK_COL)


def smallest_rows(df: DataFrame, key: str, seed: int | str, k: int) -> DataFrame:
    """The k rows with the smallest hash of `key` (ties by key); all rows when fewer."""
    return cut_by_hash(df, {None: [k]}, None, key, seed).where(F.col(CUT_COL) == 0).drop(CUT_COL)


def sample_fraction(df: DataFrame, fraction: float, seed: int | str = 753, key: str = "customer_id") -> DataFrame:
    """Exactly round(fraction * n) rows, those with the smallest hash of `key`."""
    n = df.count()
    return smallest_rows(df, key, seed, half_even(fraction * n))


def sample_n(df: DataFrame, n: int, seed: int | str = 753, key: str = "customer_id") -> DataFrame:
    """At most n rows, those with the smallest hash of `key`; smaller tables pass whole."""
    return smallest_rows(df, key, seed, n)


def stratified_split(
    df: DataFrame,
    label: str = "churn",
    key: str = "customer_id",
    test_size: float = 0.2,
    valid_size: float = 0.1,
    seed: int | str = 753,
) -> DataFrame:
    """Adds `split` ('train', 'valid', 'test') with exact per-class quotas.

    Within each class of m rows, ordered by the hash of `key`: the first
    t = round(test_size * m) rows are test, the next round(valid_size / (1 - test_size)
    * (m - t)) are valid, the rest train.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = valid_size / (1.0 - test_size)
    quotas = {}
    for cls, m in sizes.items():
        t = half_even(test_size * m)
        quotas[cls] = [t, t + half_even(share * (m - t))]
    parts = F.array(F.lit("test"), F.lit("valid"), F.lit("train"))
    return cut_by_hash(df, quotas, label, key, seed).withColumn("split", parts[F.col(CUT_COL)]).drop(CUT_COL)


def union_train_valid(split_df: DataFrame) -> DataFrame:
    """Train and validation rows together, every row kept."""
    return split_df.where(F.col("split").isin("train", "valid")).drop("split")
