import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnwise.operators import features as fe


def test_median_winsor_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    imp = fe.MedianImputer(inputCols=["x"]).fit(df)
    assert imp.fill_values() == {"x": 2.5}
    w = fe.Winsorizer(inputCols=["x"]).fit(df)
    got = [r["x"] for r in w.transform(df).collect()]
    assert got[0] == pytest.approx(1.03) and got[3] == pytest.approx(9.79)
    assert got[1:3] == [2.0, 3.0] and got[4] is None


def test_unfitted_clipper_is_an_error(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        fe.WinsorizerModel(inputCols=["x"]).transform(df)


def test_yeo_johnson_fixed_points(spark):
    df = spark.createDataFrame([(3.0, 1.0, -1.0)], "a double, b double, c double")
    row = df.select(
        fe.yeo_johnson_expr(F.col("a"), 1.0).alias("a"),
        fe.yeo_johnson_expr(F.col("b"), 0.0).alias("b"),
        fe.yeo_johnson_expr(F.col("c"), 2.0).alias("c"),
    ).first()
    assert row["a"] == pytest.approx(3.0)
    assert row["b"] == pytest.approx(math.log(2))
    assert row["c"] == pytest.approx(-math.log(2))


def test_yeo_johnson_lambda_is_maximum_likelihood(spark):
    xs = [0.5 * i ** 1.7 - 3 for i in range(60)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    lam, ll = fe.fit_yeo_johnson(df, ["x"])["x"]

    def loglik(lmb):
        def psi(x):
            if x >= 0:
                return math.log1p(x) if abs(lmb) < 1e-12 else ((x + 1) ** lmb - 1) / lmb
            return -math.log1p(-x) if abs(lmb - 2) < 1e-12 else -((1 - x) ** (2 - lmb) - 1) / (2 - lmb)

        t = [psi(x) for x in xs]
        m = sum(t) / len(t)
        var = sum((v - m) ** 2 for v in t) / len(t)
        return -len(xs) / 2 * math.log(var) + (lmb - 1) * sum(math.copysign(math.log1p(abs(x)), x) for x in xs)

    best = max((loglik(-5 + k / 1000), -5 + k / 1000) for k in range(10001))
    assert abs(lam - best[1]) < 0.01
    assert ll >= best[0] - 1e-6 * abs(best[0])
    const = spark.createDataFrame([(2.0,)] * 5, "x double")
    assert fe.fit_yeo_johnson(const, ["x"])["x"][0] == 1.0


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    m = fe.PopulationScaler(inputCols=["x"]).fit(df)
    mean, scale = m.scales()["x"]
    assert mean == pytest.approx(4.0) and scale == pytest.approx(3.535534, abs=1e-6)


def test_one_hot_order_and_unseen(spark):
    df = spark.createDataFrame([(9,), (10,), (2,)], "k bigint")
    enc = fe.OneHot(inputCols=["k"]).fit(df)
    assert [n for _, _, n in enc.output_names()] == ["k_2", "k_9", "k_10"]
    new = spark.createDataFrame([(7,), (10,)], "k bigint")
    got = [r[fe.ONE_HOT_COL] for r in enc.transform(new).collect()]
    assert got == [[0.0, 0.0, 0.0], [0.0, 0.0, 1.0]]


def test_mode_imputer_ties_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "c string")
    m = fe.ModeImputer(inputCols=["c"]).fit(df)
    assert m.fill_values() == {"c": "a"}
    assert [r["c"] for r in m.transform(df).collect()][-1] == "a"


def test_preparation_saves_and_reloads(spark, tmp_path):
    rows = [(float(i), None if i % 4 == 0 else float(i % 7), ["x", "y", "X", None][i % 4], i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c string, n bigint")
    model = fe.fit_preprocessing(df, ["a", "b"], ["c", "n"])
    names = [n for _, n, _, _ in fe.output_columns(model)]
    assert names == ["a", "b", "c_X", "c_x", "c_y", "n_0", "n_1", "n_2"]
    path = str(tmp_path / "prep")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = [r["features"].toArray().tolist() for r in model.transform(df).collect()]
    b = [r["features"].toArray().tolist() for r in again.transform(df).collect()]
    assert a == b and all(not any(math.isnan(v) for v in row) for row in a)
