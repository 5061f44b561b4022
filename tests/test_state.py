"""What is stored must outlive the session that stored it."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from churnwise.session import baseline_folder, build_session, output_folder
from churnwise.operators.maintenance import put_rows
from churnwise.sources.baseline import baseline_snapshot

shared, status, customers = sys.argv[1], sys.argv[2], int(sys.argv[3])
spark = build_session("local[2]", **{"spark.checkpoint.dir": shared, "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"})
training = spark.range(customers).withColumnRenamed("id", "customer_id")
kept = baseline_snapshot(spark, training, baseline_folder(spark, "/data/churn"))
log = put_rows(spark, spark.createDataFrame([("a", status)], "run_id string, status string"), output_folder(spark, "log"), ["run_id"])
print("RESULT", sorted(r[0] for r in kept.collect()), [tuple(r) for r in log.collect()])
"""


def run(shared, status, customers):
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, shared, status, str(customers)], env=env, capture_output=True, text=True, timeout=300)
    return next(line for line in done.stdout.splitlines() if line.startswith("RESULT"))


def test_the_next_session_sees_the_baseline_and_updates_the_log(tmp_path):
    first = run(str(tmp_path), "running", 50)
    second = run(str(tmp_path), "succeeded", 90)
    assert first.split("[(")[0] == second.split("[(")[0]
    assert "('a', 'running')" in first and second.endswith("[('a', 'succeeded')]")
