import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnwise.functions import ordering
from churnwise.functions.ordering import exact_quantiles, running_totals


def _frame(spark, n=2000, seed=1):
    rng = np.random.default_rng(seed)
    # One group holds most of the rows, as a hot key would.
    g = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c"], n))
    x = rng.integers(0, 50, n).astype(float)
    x[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": g, "x": x, "w": rng.integers(1, 4, n)})
    return spark.createDataFrame(pdf.assign(x=pdf.x.astype(object).where(pdf.x.notna(), None))), pdf


def test_running_totals_match_pandas_cumsum(spark):
    df, pdf = _frame(spark)
    distinct = df.where("x is not null").groupBy("g", "x").agg(F.sum("w").alias("w"))
    rows, _ = running_totals(distinct, ["g"], [F.col("x").asc()], ["w"])
    got = rows.toPandas().sort_values(["g", "x"])
    exp = pdf.dropna().groupby(["g", "x"], as_index=False)["w"].sum().sort_values(["g", "x"])
    exp["cum_w"] = exp.groupby("g")["w"].cumsum()
    assert got["cum_w"].tolist() == exp["cum_w"].tolist()


def test_running_totals_do_not_depend_on_partitioning(spark):
    df, _ = _frame(spark)
    base = df.where("x is not null").groupBy("g", "x").agg(F.sum("w").alias("w"))
    a, _ = running_totals(base, ["g"], [F.col("x").desc()], ["w"], num_partitions=3)
    b, _ = running_totals(base.repartition(7), ["g"], [F.col("x").desc()], ["w"], num_partitions=11)
    key = ["g", "x", "cum_w"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def _check_quantiles(spark, pdf, levels, **options):
    got = exact_quantiles(spark.createDataFrame(pdf), ["g"], "x", levels, **options).toPandas()
    for g, grp in pdf.groupby("g", dropna=False):
        values = np.repeat(grp.x.values, grp.w.values) if options else grp.x.values
        row = got[got.g.isna() if pd.isna(g) else got.g == g].sort_values("level_index")
        assert row["quantile"].tolist() == np.quantile(values, levels).tolist()
        assert (row["m"] == len(values)).all()


LEVELS = [0.0, 0.01, 0.1, 0.25, 0.3, 0.5, 0.99, 1.0]


def test_exact_quantiles_match_numpy(spark):
    _, pdf = _frame(spark)
    _check_quantiles(spark, pdf.dropna(), LEVELS)
    _check_quantiles(spark, pdf.dropna(), LEVELS, weight="w")


def test_exact_quantiles_of_values_that_differ_in_any_digit(spark, monkeypatch):
    rng = np.random.default_rng(3)
    wide = rng.normal(size=400) * 10.0 ** rng.integers(-300, 300, 400)
    close = 1 + np.arange(-200, 200) * np.finfo(float).eps
    odd = [0.0, -0.0, 5e-324, -5e-324, 1e308, -1e308]
    pdf = pd.DataFrame({"g": ["wide"] * 400 + ["close"] * 400 + [None] * 6, "x": [*wide, *close, *odd], "w": 1})
    _check_quantiles(spark, pdf, [0.0, 0.2, 0.5, 0.75, 1.0])
    monkeypatch.setattr(ordering, "BROADCAST_PLACES", 0)
    _check_quantiles(spark, pdf, [0.0, 0.2, 0.5, 0.75, 1.0])


def test_exact_quantiles_without_groups_or_values(spark):
    df = spark.createDataFrame([(1.0,), (None,), (4.0,)], "x double")
    assert [r["quantile"] for r in exact_quantiles(df, [], "x", [0.5]).collect()] == [2.5]
    assert exact_quantiles(df.where("x IS NULL"), [], "x", [0.5]).count() == 0
