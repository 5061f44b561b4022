import pytest

from churnwise.operators import quality as q
from churnwise.operators.roles import infer_roles


def test_numeric_profile_and_outliers_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    miss = q.missing_profile(df, ["x"]).first()
    assert (miss["missing_count"], miss["missing_pct"], miss["dtype"]) == (1, 0.2, "double")
    p = q.numeric_profile(df, ["x"]).first()
    assert p["mean"] == pytest.approx(4.0)
    assert p["median"] == pytest.approx(2.5)
    assert p["std"] == pytest.approx(4.082483, abs=1e-6)
    assert p["p1"] == pytest.approx(1.03)
    assert p["p99"] == pytest.approx(9.79)
    assert p["unique"] == 4
    o = q.iqr_outliers(df, ["x"]).first()
    assert (o["lower"], o["upper"], o["outliers_count"]) == (pytest.approx(-2.75), pytest.approx(9.25), 1)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert q.missing_profile(df, ["x"]).first()["missing_count"] == 2
    assert q.numeric_profile(df, ["x"]).first()["mean"] == 1.0


def test_categorical_profile_ties_and_text(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "c string")
    r = q.categorical_profile(df, ["c"]).first()
    assert (r["unique"], r["top"], r["categories"]) == (2, "a", {"a": 2, "b": 2})
    nums = spark.createDataFrame([(10,), (2,), (10,), (2,)], "n bigint")
    assert q.categorical_profile(nums, ["n"]).first()["top"] == "2"
    dbl = spark.createDataFrame([(2.0,), (149.99,), (2.0,)], "d double")
    r = q.categorical_profile(dbl, ["d"]).first()
    assert r["top"] == "2.0" and r["categories"] == {"2.0": 2, "149.99": 1}
    empty = spark.createDataFrame([(None,)], "c string")
    r = q.categorical_profile(empty, ["c"]).first()
    assert (r["unique"], r["top"], r["categories"]) == (0, None, {})


def test_role_cut_offs_are_sharp(spark):
    def roles_of(rows, schema):
        df = spark.createDataFrame(rows, schema)
        return {r["feature"]: r["role"] for r in infer_roles(df, target="y", id_column="id").collect()}

    # 19 distinct numbers: 19/380 = 0.05 is not under 5%, 19/381 is.
    assert roles_of([(i, i % 19, 0) for i in range(380)], "id long, x long, y long")["x"] == "numerical"
    assert roles_of([(i, i % 19, 0) for i in range(381)], "id long, x long, y long")["x"] == "categorical"
    assert roles_of([(i, f"v{i % 50}", 0) for i in range(200)], "id long, s string, y long")["s"] == "categorical"
    assert roles_of([(i, f"v{i % 51}", 0) for i in range(200)], "id long, s string, y long")["s"] == "high_cardinality"


def test_described_profile_matches_names_loosely(spark):
    notes = spark.createDataFrame(
        [(2, "  Rev_Mean ", "old"), (3, "rev_mean", " mean revenue "), (4, "area", ""), (5, "text_formatarea", "x")],
        "line_no int, variable string, meaning string",
    )
    feats = spark.createDataFrame([("rev_Mean",), ("area",), ("months",)], "feature string")
    out = {r["feature"]: r["meaning"] for r in q.described_profile(feats, notes).collect()}
    assert out == {"rev_Mean": "mean revenue", "area": "", "months": None}
