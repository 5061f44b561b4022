import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev

SCORES = [(1, 1, 0.95), (2, 1, 0.85), (3, 0, 0.75), (4, 1, 0.65), (5, 0, 0.65),
          (6, 1, 0.5), (7, 0, 0.35), (8, 0, 0.25), (9, 1, 0.15), (10, 0, 0.05)]


def _fixture(spark):
    df = spark.createDataFrame(SCORES, "customer_id long, y int, p double")
    return df.withColumn("run_id", F.lit("r")).withColumn("proba_churn", F.col("p"))


def test_metrics_fixture(spark):
    m = ev.evaluate(_fixture(spark), ["run_id"]).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (4.0, 2.0, 1.0, 3.0)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(0.666667, abs=1e-6)
    assert m["recall"] == pytest.approx(0.8)
    assert m["f1_score"] == pytest.approx(0.727273, abs=1e-6)
    assert m["roc_auc"] == pytest.approx(0.7)
    assert m["pr_auc"] == pytest.approx(0.764444, abs=1e-6)
    assert m["brier"] == pytest.approx(0.22925)
    assert m["log_loss"] == pytest.approx(0.644074, abs=1e-6)
    assert m["ks"] == pytest.approx(0.4)
    assert m["lift_top_10"] == pytest.approx(2.0)


def test_score_segments_fixture(spark):
    seg = ev.segment_by_score(_fixture(spark), ["run_id"], 4).orderBy("segment").collect()
    assert [r["count"] for r in seg] == [3, 2, 2, 3]
    assert [r["upper"] for r in seg[:3]] == pytest.approx([0.275, 0.575, 0.725])
    assert [r["lift"] for r in seg] == pytest.approx([0.666667, 1.0, 1.0, 1.333333], abs=1e-6)


def test_tied_scores_move_together(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 0, 0.5)], "customer_id long, y int, p double").withColumn("g", F.lit(1))
    m = ev.ranking_metrics(ev.threshold_table(df, ["g"]), ["g"]).first()
    assert m["ks"] == 0.0 and m["roc_auc"] == 0.5


def _brute(pdf):
    out = {}
    for g, grp in pdf.groupby("g"):
        p, y = grp.p.values, grp.y.values
        P, N = y.sum(), len(y) - y.sum()
        pos, neg = p[y == 1], p[y == 0]
        auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (P * N) if P and N else None
        ap, ks = 0.0, 0.0
        for t in np.unique(p):
            tp, fp = ((p >= t) & (y == 1)).sum(), ((p >= t) & (y == 0)).sum()
            ap += ((p == t) & (y == 1)).sum() / P * tp / (tp + fp) if P else 0
            ks = max(ks, abs(tp / max(P, 1) - fp / max(N, 1)))
        srt = grp.sort_values(["p", "customer_id"], ascending=[False, True])
        k = int(np.floor(0.1 * len(grp)))
        lift = (srt.y.values[:k].sum() / k) / (P / len(grp)) if k and P else 0.0
        out[g] = dict(roc_auc=auc, pr_auc=ap if P else None, ks=ks, lift_top_10=lift)
    return out


def test_ranking_metrics_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    n = 600
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c"], n, p=[0.7, 0.2, 0.1]),
        "customer_id": rng.integers(1, 200, n),
        "p": np.round(rng.random(n), 1),
    })
    pdf["y"] = (rng.random(n) < pdf.p).astype(int)
    pdf = pdf.drop_duplicates(["g", "customer_id", "p"])
    df = spark.createDataFrame(pdf).repartition(5)
    got = {r["g"]: r for r in ev.evaluate(df, ["g"]).collect()}
    for g, exp in _brute(pdf).items():
        for k, v in exp.items():
            assert got[g][k] == pytest.approx(v, abs=1e-12), (g, k)


def test_roc_curve_drops_collinear_points(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (2, 1, 0.8), (3, 1, 0.7), (4, 0, 0.2)], "customer_id long, y int, p double")
    pts = ev.roc_curve(df.withColumn("g", F.lit(1)), ["g"]).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in pts] == [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]
    assert pts[0]["threshold"] is None


def test_gains_and_calibration(spark):
    df = _fixture(spark)
    gains = ev.cumulative_gains(df, ["run_id"], tie_breaks=()).orderBy("rank").collect()
    assert [r["customer_id"] for r in gains[:5]] == [1, 2, 3, 4, 5]
    assert gains[-1]["gain"] == 1.0 and gains[-1]["population"] == 1.0
    cal = {r["bin"]: r["n"] for r in ev.calibration_curve(df, ["run_id"]).collect()}
    assert cal == {10: 1, 9: 1, 8: 1, 7: 2, 5: 1, 4: 1, 3: 1, 2: 1, 1: 1}


def test_customers_repeated_for_a_join_are_not_broadcast(spark):
    scores = spark.createDataFrame([("r", 1, 0.2, 0), ("r", 1, 0.4, 1), ("r", 2, 0.6, 1)], "run_id string, customer_id long, proba_churn double, scored_at int")
    customers = spark.createDataFrame([(1, 0), (2, 1)], "customer_id long, churn int")
    joined = ev.join_by_customer(scores, customers)
    assert sorted((r["proba_churn"], r["churn"]) for r in joined.collect()) == [(0.2, 0), (0.4, 0), (0.6, 1)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
