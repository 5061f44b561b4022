import hashlib

from pyspark.sql import functions as F

from churnwise.operators import sampling


def _u(k, seed=753):
    return int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:15], 16)


def test_row_hash_matches_md5(spark):
    from churnwise.functions.columns import row_hash

    got = spark.range(1, 6).select(row_hash(F.col("id"), 753).alias("h")).collect()
    assert [r["h"] for r in got] == [_u(k) for k in range(1, 6)]


def test_stratified_split_exact_quotas(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(100)], "customer_id long, churn long")
    out = sampling.stratified_split(df).groupBy("churn", "split").count().collect()
    sizes = {(r["churn"], r["split"]): r["count"] for r in out}
    for cls in (0, 1):
        assert (sizes[(cls, "test")], sizes[(cls, "valid")], sizes[(cls, "train")]) == (10, 5, 35)


def test_samples_take_exact_counts_with_copies(spark):
    # Made-up rows: key 7 has 40 identical copies, a group of copies that dominates the table.
    rows = [(7, "x")] * 40 + [(i, "y") for i in range(100, 160)]
    df = spark.createDataFrame(rows, "customer_id long, v string").repartition(6)
    ranked = sampling.rank_rows(sampling.with_hash(df, "customer_id", 753), [], ["_u", "customer_id"])
    ranks = sorted(r["_rank"] for r in ranked.collect())
    assert ranks == list(range(1, 101))
    order = sorted({k for k, _ in rows}, key=lambda k: (_u(k), k))
    counts = {k: sum(1 for r in rows if r[0] == k) for k in order}
    taken = {}
    need = 50
    for k in order:
        take = min(counts[k], need)
        if take:
            taken[k] = take
        need -= take
    got = sampling.rank_rows(sampling.with_hash(df, "customer_id", 753), [], ["_u", "customer_id"]).where("_rank <= 50")
    got = {r["customer_id"]: r["count"] for r in got.groupBy("customer_id").count().collect()}
    assert got == taken
    assert sampling.sample_fraction(df, 0.25).count() == 25
    assert sampling.sample_n(df, 1000).count() == 100


def test_a_cut_among_copies_takes_the_exact_number(spark):
    # Made-up rows: most are copies of key 7, and the quota ends among them.
    rows = [(7, 1)] * 400 + [(i, 1) for i in range(100, 160)] + [(i, 0) for i in range(200, 230)]
    df = spark.createDataFrame(rows, "customer_id long, churn long").repartition(6)
    for k in (0, 1, 100, 455, 490, 600):
        got = sampling.smallest_rows(df, "customer_id", 753, k)
        expected = sorted(rows, key=lambda r: (_u(r[0]), r[0]))[:k]
        assert sorted(map(tuple, got.collect())) == sorted(expected)
    split = {(r["churn"], r["split"]): r["count"] for r in sampling.stratified_split(df).groupBy("churn", "split").count().collect()}
    assert split == {(1, "test"): 92, (1, "valid"): 46, (1, "train"): 322, (0, "test"): 6, (0, "valid"): 3, (0, "train"): 21}
