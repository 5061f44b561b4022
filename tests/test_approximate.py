import os

import numpy as np
import pyarrow.parquet as pq

from churnwise import schema
from churnwise.plans import evaluation_reports as er
from churnwise.plans import quality_reports as qr


def test_approx_ranking_metrics_within_stated_error(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    exact = {r["run_id"]: r for r in er.evaluate_by_run(spark, data).collect()}
    approx = {r["run_id"]: r for r in er.approx_roc_auc_by_run(spark, data).collect()}
    assert set(exact) == set(approx)
    for run, a in approx.items():
        assert a["n"] == exact[run]["n"]
        assert abs(a["roc_auc_approx"] - exact[run]["roc_auc"]) <= 0.005
        assert abs(a["pr_auc_approx"] - exact[run]["pr_auc"]) <= 0.005


def test_approx_distinct_counts_within_stated_error(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    pdf = pq.read_table(os.path.join(data, "incoming_batches.parquet")).to_pandas()
    got = {(r["batch_id"], r["feature"]): r["approx_distinct"] for r in qr.approx_distinct_counts(spark, data).collect()}
    for (batch, grp) in pdf.groupby("batch_id"):
        for col in [schema.ID_COLUMN] + schema.FEATURES:
            vals = grp[col].dropna()
            if vals.dtype.kind == "f":
                vals = vals[~np.isnan(vals.astype(float))]
            exact = vals.nunique()
            assert abs(got[(batch, col)] - exact) <= max(2, 0.05 * exact), (batch, col)


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    pdf = pq.read_table(os.path.join(data, "subscribers.parquet")).to_pandas()
    rows = {r["feature"]: r for r in qr.approx_numeric_profile(spark, data).collect()}
    for col in schema.NUMERIC_FEATURES:
        x = np.sort(pdf[col].astype(float).dropna().values)
        x = x[~np.isnan(x)]
        m = len(x)
        for name, q in (("median", 0.5), ("p1", 0.01), ("p99", 0.99)):
            v = rows[col][name]
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right") - 1
            target = q * (m - 1)
            # The value's ranks must reach within 0.001 * m of the target rank.
            assert lo - 0.001 * m <= target + 1e-9 and hi + 0.001 * m >= target - 1e-9, (col, name)


def test_approx_segments_cover_every_row(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    n = {r["run_id"]: r["n"] for r in er.evaluate_by_run(spark, data).collect()}
    segs = er.approx_segment_by_score_by_run(spark, data).collect()
    for run, total in n.items():
        mine = [r for r in segs if r["run_id"] == run]
        assert sum(r["count"] for r in mine) == total
        rate = sum(r["actual_rate"] * r["count"] for r in mine) / total
        for r in mine:
            assert abs(r["lift"] - r["actual_rate"] / rate) < 1e-9
