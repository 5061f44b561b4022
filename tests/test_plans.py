import datetime as dt

from pyspark.sql import functions as F

from churnwise.operators import drift
from churnwise.operators import evaluation as ev

T0 = dt.datetime(2026, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scores(spark):
    rows = [("r1" if i % 3 else "r2", i % 40, round((i * 37 % 100) / 100, 2), i % 2, T0) for i in range(400)]
    return spark.createDataFrame(rows, "run_id string, customer_id long, p double, y int, scored_at timestamp_ntz")


def test_evaluation_and_drift_stay_in_the_jvm(spark):
    lab = _scores(spark).withColumn("proba_churn", F.col("p")).withColumn("prediction", (F.col("p") > 0.5).cast("int"))
    plans = [
        _plan(ev.evaluate(lab, ["run_id"])),
        _plan(ev.cumulative_gains(lab, ["run_id"])),
        _plan(drift.psi_report(lab, lab, ["p"], ["run_id"])),
    ]
    for p in plans:
        assert "EvalPython" not in p and "MapInPandas" not in p


def test_one_hot_group_is_spread_over_many_tasks(spark):
    from churnwise.functions.ordering import PART, running_totals

    # Made-up rows that all belong to one group, as a run holding most of the scores would.
    rows = spark.range(5000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 5000).alias("k"), F.lit(1).alias("w"))
    out, _ = running_totals(rows, ["g"], [F.col("k").asc()], ["w"], num_partitions=8)
    assert out.select(PART).distinct().count() > 1
    assert sorted(r["cum_w"] for r in out.collect()) == list(range(1, 5001))
