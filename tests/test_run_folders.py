"""Tables written in one folder per run or batch get one file per folder, not one from every task."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnwise.plans import evaluation_reports, operations
from churnwise.session import output_folder, source_key
from churnwise.streaming import jobs

T0 = dt.datetime(2026, 1, 1)
RUNS = [f"r{i}" for i in range(5)]


@pytest.fixture
def tables(spark, tmp_path):
    """Five runs that each scored half of their batch's 40 customers."""
    late = T0 + dt.timedelta(days=1)
    runs = spark.createDataFrame([(r, f"b{r}", late, "succeeded") for r in RUNS], "run_id string, batch_id string, started_at timestamp_ntz, status string")
    batches = spark.createDataFrame([(f"b{r}", c, T0) for r in RUNS for c in range(40)], "batch_id string, customer_id long, received_at timestamp_ntz")
    scored = spark.createDataFrame(
        [(r, c, c / 40, 0, late) for r in RUNS for c in range(20)],
        "run_id string, customer_id long, proba_churn double, prediction int, scored_at timestamp_ntz",
    )
    for name, table in (("scoring_runs", runs), ("incoming_batches", batches), ("scored_rows", scored)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    # Small tables would otherwise be written by a single task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def files_by_folder(folder: str) -> Counter:
    return Counter(path.parent.name for path in Path(folder.removeprefix("file:")).rglob("part-*"))


def test_missing_customers_of_a_run_are_one_file(spark, tables):
    got = evaluation_reports.score_reconciliation(spark, tables).collect()
    assert {r["run_id"]: (r["batch_customers"], r["scored_customers"], r["missing"]) for r in got} == {r: (40, 20, 20) for r in RUNS}
    folder = output_folder(spark, "missing_customers", source_key(tables))
    assert files_by_folder(folder) == {f"run_id={r}": 1 for r in RUNS}


def test_scored_rows_of_a_run_are_one_file(spark, tables):
    got = operations.write_scored(spark, tables).collect()
    assert dict(map(tuple, got)) == {r: 20 for r in RUNS}
    assert files_by_folder(output_folder(spark, "predictions", source_key(tables))) == {f"run={r}": 1 for r in RUNS}


def test_streamed_scores_of_a_batch_are_one_file(spark, tables, tmp_path):
    class Model:
        def score(self, rows, keep):
            return rows.select(*keep, F.lit(0.25).alias("proba_churn"), F.lit(0).alias("prediction"))

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    batches = spark.read.parquet(f"{tables}/incoming_batches.parquet")
    batches.repartition(4).write.parquet(landing)
    got = jobs.stream_scores(spark, landing, batches.schema, Model(), out, str(tmp_path / "progress"), files_per_trigger=4)
    assert got.count() == 200
    assert files_by_folder(out) == {f"batch_id=b{r}": 1 for r in RUNS}
