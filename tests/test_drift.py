import math
import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import drift


def _col(spark, name, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_numeric_psi_fixture(spark):
    base = _col(spark, "x", [1.0, 2.0, 3.0, 4.0, 5.0])
    cur = _col(spark, "x", [0.0, 3.0, 4.0, 5.0, 100.0])
    out = drift.psi_numeric(base, cur, ["x"], bins=2).first()
    assert out["n_bins"] == 2
    assert out["psi"] == pytest.approx(0.196166, abs=1e-6)


def test_numeric_psi_single_bin_and_empty_side(spark):
    base = _col(spark, "x", [0.0] * 11 + [100.0])
    cur = _col(spark, "x", [5.0, 7.0, 100.0])
    out = drift.psi_numeric(base, cur, ["x"]).first()
    assert (out["psi"], out["n_bins"]) == (0.0, 1)
    empty = _col(spark, "x", [None, None])
    out = drift.psi_numeric(empty, cur, ["x"]).first()
    assert (out["psi"], out["n_bins"]) == (0.0, 1)
    out = drift.psi_numeric(cur, empty, ["x"]).first()
    assert (out["psi"], out["n_bins"]) == (0.0, 1)


def test_categorical_psi_fixture(spark):
    base = _col(spark, "c", ["a", "a", "b", "b"], "string")
    cur = _col(spark, "c", ["a", "b", "b", "c"], "string")
    out = drift.psi_categorical(base, cur, ["c"]).first()
    assert out["psi"] == pytest.approx(3.280578, abs=1e-6)
    assert out["n_bins"] == 3


def test_psi_of_a_table_with_itself_is_zero_and_nonnegative(spark):
    rows = [(float(i % 17), "k" + str(i % 5), None if i % 9 == 0 else float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b string, c double")
    rep = drift.psi_report(df, df.repartition(5), ["a", "c"], ["b"]).collect()
    assert all(r["psi"] == pytest.approx(0.0, abs=1e-12) for r in rep)
    shifted = df.withColumn("a", F.col("a") + 3)
    assert all(r["psi"] >= 0 for r in drift.psi_report(df, shifted, ["a", "c"], ["b"]).collect())


def test_psi_by_group_keeps_all_missing_groups(spark):
    base = spark.createDataFrame([(float(i),) for i in range(50)], "x double")
    cur = spark.createDataFrame([("d1", float(i)) for i in range(20)] + [("d2", None)] * 5, "g string, x double")
    out = {r["g"]: r for r in drift.psi_numeric(base, cur, ["x"], by=["g"]).collect()}
    assert set(out) == {"d1", "d2"}
    assert (out["d2"]["psi"], out["d2"]["n_bins"]) == (0.0, 1)


def test_line_item_shipdate_drift(spark, data_root):
    items = spark.read.parquet(os.path.join(data_root, "sf0.001", "lineitem.parquet"))
    cut = F.col("l_shipdate") < F.lit("1998-01-01").cast("timestamp")
    out = {r["feature"]: r["psi"] for r in drift.psi_numeric(items.where(cut), items.where(~cut), ["l_extendedprice", "l_quantity"]).collect()}
    assert out["l_extendedprice"] == pytest.approx(0.00934809, abs=1e-8)
    assert out["l_quantity"] == pytest.approx(0.00659645, abs=1e-8)


def test_drift_verdicts(spark):
    base = spark.createDataFrame([(float(i), "a" if i % 2 else "b") for i in range(100)], "x double, c string")
    same = drift.drift_tests(base, base, ["x"], ["c"]).collect()
    assert all(r["distance"] == pytest.approx(0.0, abs=1e-12) and not r["drifted"] for r in same)
    moved = base.withColumn("x", F.col("x") + 50).withColumn("c", F.lit("z"))
    rows = {r["feature"]: r for r in drift.drift_tests(base, moved, ["x"], ["c"]).collect()}
    # Shifting by half the range moves every quantile by 50: W1 = 50, over the population std.
    std = math.sqrt(sum((i - 49.5) ** 2 for i in range(100)) / 100)
    assert rows["x"]["distance"] == pytest.approx(50 / std)
    assert rows["c"]["distance"] == pytest.approx(1.0)
    assert rows["x"]["dataset_drift"] and rows["x"]["drift_share"] == 1.0
