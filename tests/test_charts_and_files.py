import numpy as np
import pandas as pd
import pytest

from churnwise.operators import evaluation as ev
from churnwise.operators.recalibration import recalibrate


def test_thinned_curves_keep_their_ends_and_area(spark):
    rng = np.random.default_rng(5)
    score = np.round(rng.random(20_000), 6)
    rows = pd.DataFrame({"run_id": "r", "customer_id": range(20_000), "p": score, "y": (rng.random(20_000) < score**4).astype(int), "scored_at": 0, "prediction": 0})
    labelled = spark.createDataFrame(rows).checkpoint()
    thin = ev.chart_curves(labelled, ["run_id"]).toPandas()
    full = {
        "roc": ev.roc_curve(labelled, ["run_id"]).orderBy("point").select("fpr", "tpr").toPandas(),
        "pr": ev.pr_curve(labelled, ["run_id"]).orderBy("recall", "precision", ascending=[True, False]).select("recall", "precision").toPandas(),
        "gains": ev.cumulative_gains(labelled, ["run_id"]).orderBy("rank").select("population", "gain").toPandas(),
    }
    for curve, points in full.items():
        x, y = points.iloc[:, 0], points.iloc[:, 1]
        kept = thin[thin.curve == curve].sort_values("point")
        assert list(kept.point) == list(range(1, len(kept) + 1)) and 100 < len(kept) <= 1000 < len(points)
        assert set(zip(kept.x, kept.y)) <= set(zip(x, y)) and (kept.x.diff().dropna() >= 0).all()
        assert (kept.x.iloc[0], kept.x.iloc[-1], kept.y.iloc[-1]) == (x.iloc[0], x.iloc[-1], y.iloc[-1])
        assert abs(np.trapezoid(kept.y, kept.x) - np.trapezoid(y, x)) <= 0.01


def test_recalibrated_scores_are_the_best_never_falling_map(spark):
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"g": rng.integers(0, 2, 600), "p": rng.integers(0, 80, 600) / 100, "y": rng.integers(0, 2, 600)})
    found = recalibrate(spark.createDataFrame(rows), "g").toPandas()
    assert len(found) == len(rows[["g", "p"]].drop_duplicates())
    for _, part in found.sort_values("p").groupby("g"):
        n, rate = part["n"].to_numpy(), part["observed_rate"].to_numpy()

        def mean(a, b):
            return np.average(rate[a : b + 1], weights=n[a : b + 1])

        best = [max(min(mean(a, b) for b in range(i, len(n))) for a in range(i + 1)) for i in range(len(n))]
        assert part["calibrated"].to_numpy() == pytest.approx(best)


def test_error_slices_match_a_plain_grouping(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"v": 1, "p": rng.random(300), "y": rng.integers(0, 2, 300), "b": rng.choice(["x", "y", None], 300), "a": rng.choice(["1", "2"], 300), "c": ["rare"] + ["k"] * 299})
    rows["loss"] = -np.where(rows.y == 1, np.log(rows.p), np.log(1 - rows.p))
    data = spark.createDataFrame(rows[["v", "p", "y", "a", "b", "c"]], "v int, p double, y int, a string, b string, c string")
    found = {(r.feature_1, r.value_1, r.feature_2, r.value_2): r for r in ev.error_slices(data, "v", ["b", "c", "a"]).collect()}
    expected = {}
    filled = rows.fillna({"b": "none"})
    for names in (["a"], ["b"], ["c"], ["a", "b"], ["a", "c"], ["b", "c"]):
        for values, part in filled.groupby(names):
            if len(part) >= 3:
                pairs = [x for name, value in zip(names, values) for x in (name, None if value == "none" else value)]
                expected[tuple(pairs + [None] * (4 - len(pairs)))] = part
    assert set(found) == set(expected)
    for key, part in expected.items():
        assert found[key].n == len(part) and found[key].log_loss == pytest.approx(part.loss.mean())
        assert found[key].excess == pytest.approx(part.loss.mean() - rows.loss.mean())
