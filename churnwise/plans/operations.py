"""Operational queries: samples, ingestion, cleaning, upserts and run history.

Queries that keep state (baselines, upserted tables, histories, written scores) keep it
under the session's shared folder, in a sub-folder per input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators import evaluation as ev
from churnwise.operators import maintenance as mt
from churnwise.operators import sampling
from churnwise.session import baseline_folder, output_folder, source_key
from churnwise.sources import batch_files
from churnwise.sources.baseline import baseline_snapshot as stored_baseline
from churnwise.sources.readers import batch_or_fallback
from churnwise.sources.tables import churn_outcomes, read_table, scored_rows, scoring_runs
from churnwise.sources.writers import gathered

SEED = 753

# Distinct scored rows with copies and disposition, in DuckDB SQL.
DEDUP_SCORED_ROWS_SQL = """
WITH d AS (
  SELECT run_id, customer_id, proba_churn, CAST(prediction AS INTEGER) AS prediction, scored_at, count(*) AS copies
  FROM scored_rows GROUP BY ALL
)
SELECT d.*, CASE WHEN r.status = 'succeeded' THEN 'kept' WHEN r.status IS NULL THEN 'orphan' ELSE 'quarantined' END AS disposition
FROM d LEFT JOIN scoring_runs r USING (run_id)
"""

# Latest succeeded score per customer, in DuckDB SQL.
LATEST_CUSTOMER_SCORE_SQL = """
SELECT customer_id, run_id, proba_churn, CAST(prediction AS INTEGER) AS prediction, scored_at FROM (
  SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, proba_churn DESC, run_id DESC) AS rn
  FROM scored_rows s
  WHERE proba_churn IS NOT NULL AND run_id IN (SELECT run_id FROM scoring_runs WHERE status = 'succeeded')
) WHERE rn = 1
"""

# Newest feature rows from before each customer's first outcome, in DuckDB SQL.
TRAINING_SET_SQL = """
WITH o AS (
  SELECT customer_id, min(observed_at) AS outcome_at, CAST(arg_max(churn, (observed_at, churn)) AS INTEGER) AS label
  FROM churn_outcomes WHERE churn IS NOT NULL GROUP BY customer_id
),
b AS (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY received_at DESC) AS age
  FROM incoming_batches JOIN o USING (customer_id) WHERE received_at < outcome_at
)
SELECT DISTINCT * EXCLUDE (churn, label, age), label AS churn FROM b WHERE age = 1
"""


def _state(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_folder(spark, name, source_key(data_dir))


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


# --- samples and splits -----------------------------------------------------------


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Exactly round(fraction * n) training rows, by seeded key hash."""
    return sampling.sample_fraction(_subscribers(spark, data_dir), fraction, SEED)


def sample_n(spark: SparkSession, data_dir: str, cap: int = 10_000) -> DataFrame:
    """At most `cap` training rows, by seeded key hash; smaller tables pass whole."""
    return sampling.sample_n(_subscribers(spark, data_dir), cap, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / valid / test label per training row with exact per-class quotas."""
    split = sampling.stratified_split(_subscribers(spark, data_dir), seed=SEED)
    return split.select("customer_id", "churn", "split")


def union_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation rows together: the final fitting set."""
    return sampling.union_train_valid(sampling.stratified_split(_subscribers(spark, data_dir), seed=SEED))


def read_batch(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """One batch of new rows (default: the largest batch id), or a training sample."""
    batches = read_table(spark, data_dir, "incoming_batches")
    if batch_id is None:
        batch_id = batches.agg(F.max("batch_id")).first()[0]
    return batch_or_fallback(batches, _subscribers(spark, data_dir), batch_id, 500, SEED)


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 20% drift baseline, sampled and written on first use."""
    return stored_baseline(spark, _subscribers(spark, data_dir), baseline_folder(spark, data_dir), 0.2, SEED)


# --- raw files --------------------------------------------------------------------


def subscriber_row_schema(spark: SparkSession, data_dir: str):
    subs = _subscribers(spark, data_dir)
    return subs.select(*schema.SUBSCRIBER_COLUMNS).schema


def ingest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscriber rows parsed from raw batch files; invalid lines quarantined.

    Writes the typed rows as Parquet, the quarantined lines with their reason, and the
    count of unparseable values per column.
    """
    lines = read_table(spark, data_dir, "batch_text_lines")
    row_schema = subscriber_row_schema(spark, data_dir)
    parsed = batch_files.parse_batch_lines(lines, row_schema).persist()
    root = _state(spark, data_dir, "ingested")
    cols = [f.name for f in row_schema.fields]
    batch_files.valid_rows(parsed, cols).write.mode("overwrite").parquet(f"{root}/rows")
    batch_files.quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    batch_files.unparseable_counts(parsed).write.mode("overwrite").parquet(f"{root}/unparseable")
    parsed.unpersist()
    return spark.read.parquet(f"{root}/rows")


# --- scored output ----------------------------------------------------------------


def dedup_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored rows with copies and disposition; kept and set-aside rows written apart."""
    out = mt.dedup_scored_rows(scored_rows(spark, data_dir), scoring_runs(spark, data_dir))
    root = _state(spark, data_dir, "scored_clean")
    out.write.mode("overwrite").partitionBy("disposition").parquet(root)
    return spark.read.parquet(root).select(*mt.SCORE_COLUMNS, "copies", "disposition")


def write_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each succeeded run's distinct scored rows as CSV in its own folder; rows per run."""
    runs = scoring_runs(spark, data_dir)
    ok = runs.where(F.col("status") == "succeeded").select("run_id")
    rows = scored_rows(spark, data_dir).join(ok, "run_id", "left_semi").select(*mt.SCORE_COLUMNS).dropDuplicates()
    root = _state(spark, data_dir, "predictions")
    (
        # The folders are named by a copy of run_id, so that the files keep the column.
        gathered(rows.withColumn("run", F.col("run_id")), "run")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("run")
        .csv(root)
    )
    columns = "run_id string, customer_id long, proba_churn double, prediction int, scored_at timestamp_ntz"
    written = spark.read.schema(columns).option("header", True).csv(root)
    return written.join(ok, "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, repeats, rows with non-finite values or bad labels, valid rows.

    Valid distinct rows are written once each; invalid ones are written with the rule
    they failed.
    """
    batches = read_table(spark, data_dir, "incoming_batches")
    doubles = [c for c, t in batches.dtypes if t == "double" and c in schema.FEATURES]
    flagged = mt.validate_rows(batches, doubles).persist()
    root = _state(spark, data_dir, "validated")
    flagged.where(~F.col("nan") & ~F.col("bad_label")).drop("nan", "bad_label", "copies").write.mode(
        "overwrite"
    ).parquet(f"{root}/valid")
    rule = F.concat_ws(",", F.when(F.col("nan"), F.lit("non_finite")), F.when(F.col("bad_label"), F.lit("bad_label")))
    flagged.where(F.col("nan") | F.col("bad_label")).withColumn("failed_rule", rule).drop("nan", "bad_label").write.mode(
        "overwrite"
    ).parquet(f"{root}/quarantine")
    mt.validation_counts(flagged).write.mode("overwrite").parquet(f"{root}/counts")
    flagged.unpersist()
    return spark.read.parquet(f"{root}/counts")


def label_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled-scores table with every kept scored row's current label, upserted in place."""
    lab = mt.labelled_score_rows(scored_rows(spark, data_dir), scoring_runs(spark, data_dir), churn_outcomes(spark, data_dir))
    return mt.merge_labels(spark, lab, _state(spark, data_dir, "labelled_scores"))


def latest_customer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current churn risk per customer from the latest succeeded score, upserted in place."""
    latest = mt.latest_scores(scored_rows(spark, data_dir), scoring_runs(spark, data_dir))
    return mt.merge_latest_scores(spark, latest, _state(spark, data_dir, "customer_risk"))


def scoring_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per scoring run; the run history keeps each run's latest row."""
    runs = scoring_runs(spark, data_dir)
    log = mt.run_log(runs, scored_rows(spark, data_dir), churn_outcomes(spark, data_dir))
    history = mt.put_rows(spark, log, _state(spark, data_dir, "run_history"), ["run_id"])
    return history.join(runs.select("run_id"), "run_id", "left_semi").select(
        "run_id", "batch_id", "model_version", "status", "started_at", "finished_at", "latency_ms",
        "rows_processed", "labelled_rows", "error_rate",
    )


def segment_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-decile segment metrics of every labelled run as long rows; the history keeps each run's latest set."""
    lab = ev.labelled_scores(scored_rows(spark, data_dir), scoring_runs(spark, data_dir), churn_outcomes(spark, data_dir))
    rows = mt.segment_metric_rows(ev.segment_by_score(lab, ["run_id"]))
    history = mt.put_rows(spark, rows, _state(spark, data_dir, "segment_history"), ["run_id"])
    return history.join(lab.select("run_id").distinct(), "run_id", "left_semi").select("run_id", "segment", "metric", "value")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next training table, from late outcomes and the newest features known before them.

    It is written as a new version in the shared folder, which then counts as the current one.
    """
    batches = read_table(spark, data_dir, "incoming_batches")
    rows = mt.labelled_history(batches, churn_outcomes(spark, data_dir), schema.FEATURES)
    return mt.write_version(spark, rows, _state(spark, data_dir, "training_set"))
