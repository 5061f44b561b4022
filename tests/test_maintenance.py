import datetime as dt

from churnwise.operators import maintenance as mt
from churnwise.operators.evaluation import current_labels

T0 = dt.datetime(2026, 1, 1)


def test_dedup_keeps_every_copy_counted(spark):
    scored = spark.createDataFrame(
        [("r1", 1, 0.2, 0, T0)] * 3 + [("r2", 2, None, None, T0), ("r3", 3, 0.9, 1, T0)],
        "run_id string, customer_id long, proba_churn double, prediction int, scored_at timestamp_ntz",
    )
    runs = spark.createDataFrame([("r1", "succeeded"), ("r2", "failed")], "run_id string, status string")
    out = {r["run_id"]: (r["copies"], r["disposition"]) for r in mt.dedup_scored_rows(scored, runs).collect()}
    assert out == {"r1": (3, "kept"), "r2": (1, "quarantined"), "r3": (1, "orphan")}


def test_labels_take_latest_with_churn_on_ties(spark):
    oc = spark.createDataFrame(
        [(1, T0, 0), (1, T0 + dt.timedelta(days=1), 1), (2, T0, 0), (2, T0, 1), (3, T0, None)],
        "customer_id long, observed_at timestamp_ntz, churn int",
    )
    got = {r["customer_id"]: r["churn"] for r in current_labels(oc).collect()}
    assert got == {1: 1, 2: 1}


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, 5, "x"), (2, 1, "y")], "k long, t long, v string")
    b = spark.createDataFrame([(1, 3, "z"), (3, 2, "w")], "k long, t long, v string")
    mt.upsert(spark, a, path, ["k"], ["t"])
    first = sorted(map(tuple, mt.upsert(spark, b, path, ["k"], ["t"]).collect()))
    again = sorted(map(tuple, mt.upsert(spark, b, path, ["k"], ["t"]).collect()))
    assert first == again == [(1, 5, "x"), (2, 1, "y"), (3, 2, "w")]
    other = str(tmp_path / "u")
    mt.upsert(spark, b, other, ["k"], ["t"])
    assert sorted(map(tuple, mt.upsert(spark, a, other, ["k"], ["t"]).collect())) == first


def _log(spark, runs, status):
    return spark.createDataFrame([(r, status) for r in runs], "run_id string, status string")


def test_a_new_run_writes_only_its_part_of_the_history(spark, tmp_path):
    path = str(tmp_path / "log")
    runs = [f"run{i}" for i in range(200)]
    mt.put_rows(spark, _log(spark, runs, "succeeded"), path, ["run_id"])
    before = mt.part_folders(spark, path)
    for _ in range(2):  # the rerun changes nothing
        got = mt.put_rows(spark, _log(spark, ["run7", "new"], "running"), path, ["run_id"])
        assert dict(map(tuple, got.collect())) == {r: "succeeded" for r in runs} | {"run7": "running", "new": "running"}
        assert mt.committed_versions(spark, path) == [1, 2]
    after = mt.part_folders(spark, path)
    assert 1 <= sum(after[part] != before.get(part) for part in after) <= 2


def test_an_upsert_takes_over_a_table_stored_whole_and_ignores_stopped_writes(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(i, 1) for i in range(100)], "k long, t long")
    mt.write_version(spark, rows, path)
    stopped = tmp_path / "t" / "v=9" / "key_part=3"  # without the mark of a finished write
    stopped.mkdir(parents=True)
    for t in (2, 3):
        got = mt.upsert(spark, spark.createDataFrame([(5, t)], "k int, t int"), path, ["k"], ["t"])
        assert dict(map(tuple, got.collect())) == {i: 1 for i in range(100)} | {5: t}


def test_an_upsert_without_rows_leaves_a_readable_table(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 1)], "k long, t long")
    assert mt.upsert(spark, rows.limit(0), path, ["k"], ["t"]).count() == 0
    assert mt.read_current(spark, path).columns == ["k", "t"]
    assert mt.upsert(spark, rows, path, ["k"], ["t"]).count() == 1
