"""Significance tests against direct computations on small samples."""

import math
import random

import pytest
from pyspark.sql import functions as F

from churnwise.operators.drift import chi_square_tail, drift_significance


def _ks(base, cur):
    gap = max(abs(sum(b <= v for b in base) / len(base) - sum(c <= v for c in cur) / len(cur)) for v in [*base, *cur])
    lam = gap * math.sqrt(len(base) * len(cur) / (len(base) + len(cur)))
    p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 4000)) if gap else 1.0
    return gap, min(p, 1.0)


def _chi(base, cur):
    values, both = {*base, *cur}, [base, cur]
    n = len(base) + len(cur)
    return sum(
        (side.count(v) - len(side) * (base.count(v) + cur.count(v)) / n) ** 2 / (len(side) * (base.count(v) + cur.count(v)) / n)
        for v in values for side in both
    ), len(values) - 1


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(8)
    schema = "batch_id string, x double, tied double, gone double, k string"
    base = [("", rng.gauss(0, 1), float(rng.randrange(4)), 1.0, rng.choice("abc")) for _ in range(150)]
    base += [("", None, float("nan"), None, None)] * 5
    cur = [(f"b{i % 3}", rng.gauss(i % 3 * 0.4, 1), float(rng.randrange(3 + i % 3)), None, rng.choice("abcd" if i % 3 else "abc")) for i in range(180)]
    cur += [cur[0]] * 3
    return base, cur, spark.createDataFrame(base, schema), spark.createDataFrame(cur, schema)


def test_both_tests_equal_direct_computation(sides):
    base, cur, base_df, cur_df = sides
    rows = {(r.batch_id, r.feature): r for r in drift_significance(base_df, cur_df, ["x", "tied", "gone"], ["k"], "batch_id").collect()}
    assert len(rows) == 3 * 4
    for (batch, feature), r in rows.items():
        i = ["", "x", "tied", "gone", "k"].index(feature)
        old = [b[i] for b in base if b[i] is not None and b[i] == b[i]]
        new = [c[i] for c in cur if c[0] == batch and c[i] is not None]
        if feature == "gone":
            assert (r.statistic, r.p_value, r.drifted) == (None, None, False)
        elif feature == "k":
            statistic, freedom = _chi(old, new)
            assert r.statistic == pytest.approx(statistic) and r.p_value == pytest.approx(chi_square_tail(statistic, freedom))
        else:
            gap, p = _ks(old, new)
            assert r.statistic == pytest.approx(gap) and r.p_value == pytest.approx(p, abs=1e-9)
        assert r.drifted == (r.p_value is not None and r.p_value < 0.05)


def test_chi_square_tail_at_known_values():
    # Table values: the 5% points of 1, 2, 5 and 10 degrees of freedom.
    for statistic, freedom in ((3.841459, 1), (5.991465, 2), (11.070498, 5), (18.307038, 10)):
        assert chi_square_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-6)
    assert chi_square_tail(0.0, 0) == 1.0 and chi_square_tail(5000.0, 3) == 0.0


def test_numbers_of_the_batches_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(value):
        read.add(1)
        return value

    base = spark.range(50).select(F.col("id").cast("double").alias("x"), F.lit("a").alias("c"))
    cur = base.withColumn("batch_id", F.lit("b")).withColumn("x", seen.asNondeterministic()("x"))
    found = drift_significance(base, cur, ["x"], ["c"], "batch_id").collect()
    assert {r["feature"]: (r["statistic"], r["drifted"]) for r in found} == {"x": (0.0, False), "c": (0.0, False)}
    assert read.value == 50
