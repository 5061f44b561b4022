import datetime as dt

from pyspark.sql import functions as F

from churnwise.streaming import jobs

SCHEMA = "batch_id string, customer_id long, received_at timestamp_ntz, x double, c string"
T0 = dt.datetime(2026, 1, 1)


def _rows(batch, start, n):
    return [(batch, start + i, T0 + dt.timedelta(hours=i), None if i % 3 == 0 else float(i), "a" if i % 2 else None)
            for i in range(n)]


def test_missing_counts_survive_a_restart_without_double_counting(spark, tmp_path):
    land = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    ck = str(tmp_path / "checkpoint")
    first = spark.createDataFrame(_rows("d1", 0, 9) + _rows("d2", 100, 4), SCHEMA)
    first.write.mode("append").parquet(land)
    schema = first.schema
    jobs.stream_missing_counts(spark, land, schema, ["x", "c"], out, ck)
    # Late rows of d1 land after a stop; the restarted stream counts only them.
    late = spark.createDataFrame(_rows("d1", 50, 6), SCHEMA)
    late.write.mode("append").parquet(land)
    got = jobs.stream_missing_counts(spark, land, schema, ["x", "c"], out, ck)
    every = first.unionByName(late)
    exp = every.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("x").isNull()).alias("mx"),
        F.count_if(F.col("c").isNull()).alias("mc"),
    ).collect()
    result = {(r["batch_id"], r["feature"]): (r["rows"], r["missing_count"]) for r in got.collect()}
    for r in exp:
        assert result[(r["batch_id"], "x")] == (r["rows"], r["mx"])
        assert result[(r["batch_id"], "c")] == (r["rows"], r["mc"])
