import os

from churnwise.operators.quality import target_by_feature


def test_bins_of_small_rows(spark):
    rows = spark.createDataFrame(
        [(float(i), "ab"[i % 2], int(i >= 10)) for i in range(20)] + [(None, None, 1), (float("nan"), "B", 0)], "x double, c string, churn int"
    )
    found = {(r.feature, r.bin): r for r in target_by_feature(rows, ["x"], ["c"]).collect()}
    assert found["x", 0]["count"] == 2 and found["x", 0].churn_rate == 0.5
    assert found["x", 1].lower is None and abs(found["x", 1].upper - 1.9) < 1e-12 and found["x", 1]["count"] == 2
    assert found["x", 10].upper is None and found["x", 10].churn_rate == 1.0 and found["x", 10].lift == 2.0
    assert [(found["c", b].value, found["c", b]["count"]) for b in range(4)] == [(None, 1), ("B", 1), ("a", 10), ("b", 10)]
    constant = {r.bin: r for r in target_by_feature(rows.selectExpr("1.0D AS x", "churn"), ["x"], []).collect()}
    assert set(constant) == {1} and constant[1].lower is None and constant[1].upper is None
