"""Edge cases of drift, roles, batch files and the join of scores with labels."""

import datetime as dt

from pyspark.sql import types as T

from churnwise.operators import drift
from churnwise.operators import evaluation as ev
from churnwise.operators.roles import infer_roles

T0 = dt.datetime(2026, 1, 1)


def test_drift_of_an_empty_or_missing_side(spark):
    base = spark.createDataFrame([(float(i), "ab"[i % 2]) for i in range(40)], "x double, c string")
    missing = base.selectExpr("cast(NULL AS double) AS x", "cast(NULL AS string) AS c")
    for current in (missing, base.limit(0)):
        rows = drift.drift_tests(base, current, ["x"], ["c"]).collect()
        assert {(r.feature, r.distance, r.drifted) for r in rows} == {("x", None, False), ("c", None, False)}
        psi = {r.feature: r for r in drift.psi_report(base, current, ["x"], ["c"]).collect()}
        assert (psi["x"].psi, psi["x"].n_bins) == (0.0, 1)
        assert psi["c"].psi > 1 and psi["c"].n_bins == 2


def test_large_ids_stay_apart(spark):
    rows = spark.createDataFrame([(2**53 + i, i % 2) for i in range(10)], "big long, churn int")
    assert {r.feature: r.n_distinct for r in infer_roles(rows).collect()} == {"big": 10, "churn": 2}


def test_a_hot_customer_is_spread_over_tasks(spark):
    rows = [("r", 7 if i % 10 else i, i / 1000, 0, T0) for i in range(1000)]
    scores = spark.createDataFrame(rows, "run_id string, customer_id long, proba_churn double, prediction int, scored_at timestamp_ntz")
    labels = spark.createDataFrame([(7, T0, 1), (10, T0, 0)], "customer_id long, observed_at timestamp_ntz, churn int")
    runs = spark.createDataFrame([("r", "succeeded")], "run_id string, status string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = ev.labelled_scores(scores, runs, labels)
        sizes = joined.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert sum(sizes) == 901 and max(sizes) < 500 and sum(s > 0 for s in sizes) >= 6
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
