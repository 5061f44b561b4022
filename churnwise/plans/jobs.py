"""End-to-end jobs: daily quality and drift, monthly tuning, training, scoring, monitoring.

Each job reads the service's tables, runs its steps as Spark jobs and leaves its
reports, models and histories under the session's shared folder, in a folder per input
folder. Only small results (roles, per-feature statistics, trial metrics) reach the
driver.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators import decisions as dec
from churnwise.operators import drift
from churnwise.operators import evaluation as ev
from churnwise.operators import features as fe
from churnwise.operators import maintenance as mt
from churnwise.operators import models as mo
from churnwise.operators import quality as q
from churnwise.operators import sampling, tuning
from churnwise.operators.attribution import attribution_summary
from churnwise.operators.roles import collect_roles, infer_roles
from churnwise.plans.operations import ingest_batch_files
from churnwise.session import baseline_folder, for_wide_rows, output_folder, source_key
from churnwise.sources.baseline import baseline_snapshot, committed
from churnwise.sources.tables import churn_outcomes, read_table, scored_rows, scoring_runs
from churnwise.sources.writers import gathered, materialize, write_report

SEED = 753


def _folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return output_folder(spark, "jobs", source_key(data_dir), *parts)


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


# --- daily quality and drift ----------------------------------------------------------


@for_wide_rows
def quality_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline snapshot, roles from the baseline, PSI of all incoming rows against it,
    quality, comparison and drift-verdict reports, and a trial preparation fit."""
    subs = read_table(spark, data_dir, "subscribers")
    cur = read_table(spark, data_dir, "incoming_batches")
    base = baseline_snapshot(spark, subs, baseline_folder(spark, data_dir), 0.2, SEED)
    roles = collect_roles(infer_roles(base, schema.SUBSCRIBER_COLUMNS))
    run = _folder(spark, data_dir, "quality_drift", _run_id())
    report = materialize(
        drift.psi_report(base, cur, roles.numerical, roles.categorical).orderBy(F.desc("psi"), "feature")
    )
    write_report(report, f"{run}/drift")
    write_report(q.quality_summary(cur, roles.numerical, roles.categorical).orderBy("_order").drop("_order"), f"{run}/quality")
    write_report(q.compare_profiles(base, cur, schema.SUBSCRIBER_COLUMNS), f"{run}/comparison")
    write_report(drift.drift_tests(base, cur, roles.numerical, roles.categorical), f"{run}/drift_tests")
    # The preparation must fit on the baseline before the reports count as usable.
    fe.fit_preprocessing(base, roles.numerical, roles.categorical)
    return report.select("feature", "role", "psi", "n_bins")


# --- tuning and training ------------------------------------------------------------------


def _prepared_split(spark: SparkSession, data_dir: str):
    subs = read_table(spark, data_dir, "subscribers")
    roles = collect_roles(infer_roles(subs, schema.SUBSCRIBER_COLUMNS))
    split = sampling.stratified_split(subs, seed=SEED).persist()
    return roles, split


def model_selection_job(spark: SparkSession, data_dir: str, n_trials: int = 5) -> DataFrame:
    """Five seeded trials per family fitted on train and scored on validation; the winner
    is stored for the training job."""
    _, split = _prepared_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "valid")
    # Test rows must not influence any value, roles included: infer them on train.
    roles = collect_roles(infer_roles(train.drop("split"), schema.SUBSCRIBER_COLUMNS))
    prep = fe.fit_preprocessing(train, roles.numerical, roles.categorical)
    tr, n = mo.training_frame(mo.with_label(prep.transform(train), "churn").select(mo.FEATURES, mo.LABEL))
    va, _ = mo.training_frame(mo.with_label(prep.transform(valid), "churn").select(mo.FEATURES, mo.LABEL))
    trials = materialize(tuning.run_search(spark, tr, va, n, prep, n_trials=n_trials, seed=SEED))
    winner = trials.where("selected").first()
    candidate = {
        "family": winner["family"],
        "params": dict(winner["params"]),
        "metrics": {"roc_auc": winner["roc_auc"], "pr_auc": winner["pr_auc"], "score": winner["score"]},
    }
    path = _folder(spark, data_dir, "candidate")
    spark.createDataFrame([(json.dumps(candidate),)], "candidate string").coalesce(1).write.mode("overwrite").text(path)
    tr.unpersist()
    va.unpersist()
    split.unpersist()
    return trials


def stored_candidate(spark: SparkSession, data_dir: str) -> dict:
    path = _folder(spark, data_dir, "candidate")
    if not committed(spark, path):
        model_selection_job(spark, data_dir)
    return json.loads(spark.read.text(path).first()[0])


def _candidate_preset(candidate: dict) -> mo.Preset:
    family = candidate["family"]
    params = tuning.parse_params(candidate["params"])
    if family == "logistic":
        params["max_iter"] = 2000
    return mo.Preset(family, params)


def fit_production_model(spark: SparkSession, data_dir: str) -> tuple[mo.FittedChurnModel, DataFrame]:
    """The stored candidate refitted on train + valid and saved; also the training rows with their split."""
    preset = _candidate_preset(stored_candidate(spark, data_dir))
    roles, split = _prepared_split(spark, data_dir)
    fitted = mo.fit_churn_model(sampling.union_train_valid(split), roles.numerical, roles.categorical, preset)
    fitted.save(_folder(spark, data_dir, "training", "model"))
    _use_model(spark, data_dir, "training")
    return fitted, split


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored candidate on train + valid, evaluate on test, explain and gate it.

    Saves the preparation, model and roles; writes test metrics, curve points,
    importance and attribution summaries; records the promotion stage.
    """
    fitted, split = fit_production_model(spark, data_dir)
    test = fitted.score(split.where(F.col("split") == "test"), ["customer_id", "churn"])
    labelled = materialize(
        test.withColumn(ev.P_COL, F.col("proba_churn")).withColumn(ev.Y_COL, F.col("churn").cast("int"))
        .withColumn("model", F.lit(fitted.family))
    )
    by = ["model"]
    metrics = ev.evaluate(labelled, by)
    stage = dec.promotion_stage()
    out = materialize(
        metrics.select(
            F.col("model").alias("family"), "roc_auc", "pr_auc", "accuracy", "precision", "recall", "f1_score",
            "brier", "log_loss", "ks", "lift_top_10",
        ).withColumn("stage", stage)
    )
    root = _folder(spark, data_dir, "training")
    write_report(out, f"{root}/metrics")
    write_report(ev.roc_curve(labelled, by), f"{root}/roc")
    write_report(ev.pr_curve(labelled, by), f"{root}/pr")
    write_report(ev.calibration_curve(labelled, by), f"{root}/calibration")
    write_report(ev.cumulative_gains(labelled, by, tie_breaks=()), f"{root}/gains")
    importance = spark.createDataFrame(mo.feature_importance(fitted), "model string, feature string, importance double")
    write_report(importance, f"{root}/importance")
    write_report(attribution_summary(fitted, split.where(F.col("split") == "test")), f"{root}/attribution")
    stage_row = out.select("family", "stage").first()
    spark.createDataFrame([(stage_row["family"], stage_row["stage"])], "family string, stage string").write.mode(
        "overwrite"
    ).json(f"{root}/stage")
    split.unpersist()
    return out


def _use_model(spark: SparkSession, data_dir: str, job: str) -> None:
    """Record the model that `job` saved as the one in production."""
    path = _folder(spark, data_dir, "production")
    mt.write_version(spark, spark.createDataFrame([(job,)], "job string").coalesce(1), path)


def trained_model(spark: SparkSession, data_dir: str) -> mo.FittedChurnModel:
    """The model that the training job saved (fitted first when none is saved)."""
    path = _folder(spark, data_dir, "training", "model")
    if not mo.FittedChurnModel.saved(path):
        fit_production_model(spark, data_dir)
    return mo.FittedChurnModel.load(path)


def production_model(spark: SparkSession, data_dir: str) -> mo.FittedChurnModel:
    """The model in production: the trained one, unless retraining has replaced it."""
    used = mt.read_current(spark, _folder(spark, data_dir, "production"))
    if used is None or used.first()["job"] == "training":
        return trained_model(spark, data_dir)
    return mo.FittedChurnModel.load(_folder(spark, data_dir, used.first()["job"], "model"))


# --- scoring ----------------------------------------------------------------------------


def _score_in_runs(spark: SparkSession, data_dir: str, rows: DataFrame, batch: str, name: str) -> DataFrame:
    """Score `rows` with the production model, one run per value of the column `batch`.

    Keeps under the job's folder `name`: scored rows in one folder per run, which a rerun
    replaces; PSI per batch against the stored baseline and its mean; metrics of labelled
    batches; the retrain decision; and one run-log row per run. Returns the scored rows.
    """
    model = production_model(spark, data_dir)
    tag = model.family
    run_of = F.substring(F.md5(F.concat(F.lit(f"{tag}:"), F.col(batch))), 1, 12)
    started = spark.sql("SELECT localtimestamp() AS t").first()["t"]
    scored = model.score(rows)
    root = _folder(spark, data_dir, name)
    (
        gathered(scored.withColumn("run_id", run_of), "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{root}/scored")
    )
    # Runs of an earlier model are kept in the same folder; only this call's runs are read.
    own = rows.select(batch).distinct().select(run_of.alias("run_id"))
    written = spark.read.parquet(f"{root}/scored").join(own, "run_id", "left_semi")
    finished = spark.sql("SELECT localtimestamp() AS t").first()["t"]
    base = baseline_snapshot(spark, read_table(spark, data_dir, "subscribers"), baseline_folder(spark, data_dir), 0.2, SEED)
    per_batch = materialize(drift.psi_report(base, rows, model.numerical, model.categorical, by=[batch]))
    batch_psi = per_batch.groupBy(batch).agg(F.avg("psi").alias("psi_global"))
    labelled = written.where(F.col("churn").isNotNull()).withColumn(ev.P_COL, F.col("proba_churn")).withColumn(
        ev.Y_COL, F.col("churn").cast("int")
    )
    metrics = materialize(ev.evaluate(labelled, ["run_id"]))
    write_report(per_batch, f"{root}/psi_by_batch")
    write_report(metrics, f"{root}/metrics")
    runs = written.groupBy("run_id", batch).agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col("churn").isNotNull()).alias("labelled_rows"),
    )
    decision = runs.join(batch_psi, batch, "left").join(metrics.select("run_id", "pr_auc", "accuracy"), "run_id", "left")
    decision = materialize(decision.withColumn(
        "retrain",
        F.coalesce(F.col("psi_global") >= 0.2, F.lit(False))
        | F.coalesce(F.col("pr_auc") < 0.5, F.lit(False)),
    ))
    write_report(decision.select(batch, "run_id", "psi_global", "pr_auc", "retrain"), f"{root}/retrain")
    log = decision.select(
        "run_id", batch, F.lit(started).alias("started_at"), F.lit(finished).alias("finished_at"),
        "rows_processed", "labelled_rows",
        F.when(F.col("labelled_rows") > 0, F.lit(1.0) - F.col("accuracy")).alias("error_rate"),
        F.to_json(F.struct(F.lit(tag).alias("model"), F.col("psi_global"), F.col("retrain"))).alias("notes"),
    )
    mt.put_rows(spark, log, f"{root}/run_log", ["run_id"])
    return written.select(*rows.columns, "proba_churn", "prediction")


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming row scored with the production model, one run per batch."""
    return _score_in_runs(spark, data_dir, read_table(spark, data_dir, "incoming_batches"), "batch_id", "scoring")


def file_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw batch files parsed and scored with the production model, one run per file.

    Lines that are no valid data go to the ingestion's quarantine with their reason.
    """
    return _score_in_runs(spark, data_dir, ingest_batch_files(spark, data_dir), "file_name", "file_scoring")


# --- retraining ---------------------------------------------------------------------------


def retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the trained model with the labelled incoming rows, and use the better one.

    Customers of the test split are held out of the fit, with all their rows, and both models
    are compared on them. The refitted model goes into production if it passes the promotion
    gate and beats the other's blended score. Both stay saved.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    batches = read_table(spark, data_dir, "incoming_batches")
    columns = [*schema.SUBSCRIBER_COLUMNS]
    fresh = batches.where(F.col("churn").isin(0, 1)).distinct().select(*columns)
    test = sampling.stratified_split(subscribers, seed=SEED).where(F.col("split") == "test").select("customer_id").distinct()
    held = materialize(test)
    labelled = subscribers.select(*columns).unionByName(fresh)
    fitting = materialize(labelled.join(held, "customer_id", "left_anti").select(*columns))
    held_out = materialize(labelled.join(held, "customer_id", "left_semi").select(*columns))

    current = trained_model(spark, data_dir)
    roles = collect_roles(infer_roles(fitting, columns))
    preset = _candidate_preset(stored_candidate(spark, data_dir))
    retrained = mo.fit_churn_model(fitting, roles.numerical, roles.categorical, preset)
    retrained.save(_folder(spark, data_dir, "retraining", "model"))

    scored = None
    for name, model in (("current", current), ("retrained", retrained)):
        part = model.score(held_out, ["churn"]).select(
            F.lit(name).alias("model"), F.col("proba_churn").alias(ev.P_COL), F.col("churn").cast("int").alias(ev.Y_COL))
        scored = part if scored is None else scored.unionByName(part)
    metrics = {r["model"]: r for r in ev.ranking_metrics(ev.threshold_table(scored, ["model"]), ["model"]).collect()}
    fit_rows, test_rows = fitting.count(), held_out.count()
    blended = {m: 0.5 * (r["roc_auc"] or 0.0) + 0.5 * (r["pr_auc"] or 0.0) for m, r in metrics.items()}
    new = metrics.get("retrained")
    better = bool(new) and (new["roc_auc"] or 0.0) >= 0.7 and (new["pr_auc"] or 0.0) >= 0.35 and blended["retrained"] > blended["current"]
    _use_model(spark, data_dir, "retraining" if better else "training")
    rows = [
        (m, fit_rows if m == "retrained" else None, test_rows, metrics[m]["roc_auc"], metrics[m]["pr_auc"], blended[m], better == (m == "retrained"))
        for m in ("current", "retrained") if m in metrics
    ]
    return spark.createDataFrame(
        rows, "model string, fit_rows long, test_rows long, roc_auc double, pr_auc double, score double, in_production boolean")


# --- monitoring ---------------------------------------------------------------------------


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and score-decile segments of the latest labelled run as long rows.

    Writes the run's curve points and appends its segment rows to the history; when no
    run has labels, writes a skip note and returns no rows.
    """
    lab = ev.labelled_scores(
        scored_rows(spark, data_dir), scoring_runs(spark, data_dir), churn_outcomes(spark, data_dir), ["finished_at"]
    )
    latest = lab.groupBy().agg(F.max_by("run_id", F.struct("finished_at", "run_id")).alias("run_id")).first()["run_id"]
    root = _folder(spark, data_dir, "monitoring")
    schema_out = "run_id string, kind string, segment string, metric string, value double"
    if latest is None:
        spark.createDataFrame([("no scoring run has labelled scores",)], "note string").write.mode("overwrite").json(
            f"{root}/skip"
        )
        return spark.createDataFrame([], schema_out)
    run = materialize(lab.where(F.col("run_id") == latest))
    by = ["run_id"]
    metrics = ev.evaluate(run, by)
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ev.METRIC_NAMES])
    overall = metrics.select("run_id", F.lit("overall").alias("kind"), F.lit("").alias("segment"), F.inline(items))
    seg_rows = mt.segment_metric_rows(ev.segment_by_score(run, by))
    segments = seg_rows.select("run_id", F.lit("segment").alias("kind"), "segment", "metric", "value")
    out = materialize(overall.unionByName(segments))
    folder = f"{root}/{latest}"
    write_report(ev.roc_curve(run, by), f"{folder}/roc")
    write_report(ev.pr_curve(run, by), f"{folder}/pr")
    write_report(ev.calibration_curve(run, by), f"{folder}/calibration")
    write_report(ev.cumulative_gains(run, by), f"{folder}/gains")
    mt.put_rows(spark, seg_rows, f"{root}/segment_history", ["run_id"])
    return out
