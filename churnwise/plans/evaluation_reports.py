"""Evaluation queries over the scoring history.

Labelled scores are the deduplicated scores of succeeded runs, each joined to its
customer's current churn label (the latest outcome with a label; on equal times churn
wins). Metrics are computed per run, per model version or per batch in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.columns import value_text
from churnwise.operators import decisions as dec
from churnwise.operators import evaluation as ev
from churnwise.operators import maintenance as mt
from churnwise.operators.recalibration import recalibrate
from churnwise.operators.roles import collect_roles, infer_roles
from churnwise.session import output_folder, source_key
from churnwise.sources.tables import churn_outcomes, read_table, scored_rows, scoring_runs
from churnwise.sources.writers import gathered, materialize

RUN = ["run_id"]

# Labelled scores in DuckDB SQL: kept scores of succeeded runs, repeats once, each with
# its customer's latest labelled outcome (churn wins ties).
LABELLED_SCORES_SQL = """
ok AS (SELECT run_id FROM scoring_runs WHERE status = 'succeeded'),
kept AS (
  SELECT DISTINCT run_id, customer_id, proba_churn, CAST(prediction AS INTEGER) AS prediction, scored_at
  FROM scored_rows WHERE proba_churn IS NOT NULL AND run_id IN (SELECT run_id FROM ok)
),
lab AS (
  SELECT customer_id, churn, observed_at AS labelled_at FROM (
    SELECT customer_id, CAST(churn AS INTEGER) AS churn, observed_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY observed_at DESC, churn DESC) AS rn
    FROM churn_outcomes WHERE churn IS NOT NULL
  ) WHERE rn = 1
),
ls AS (SELECT k.*, l.churn AS y, k.proba_churn AS p FROM kept k JOIN lab l USING (customer_id))
"""

CONFUSION_BY_RUN_SQL = "WITH " + LABELLED_SCORES_SQL + """,
c AS (
  SELECT run_id,
    CAST(count(*) FILTER (WHERE p < 0.5 AND y = 0) AS DOUBLE) AS tn,
    CAST(count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS DOUBLE) AS fp,
    CAST(count(*) FILTER (WHERE p < 0.5 AND y = 1) AS DOUBLE) AS fn,
    CAST(count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS DOUBLE) AS tp
  FROM ls GROUP BY run_id
),
m AS (
  SELECT *, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT run_id, tn, fp, fn, tp, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score
FROM m
"""

METRIC_MATURITY_SQL = """
WITH s AS (
  SELECT DISTINCT s.run_id, s.customer_id, s.proba_churn AS p, s.prediction, s.scored_at, r.finished_at
  FROM scored_rows s JOIN scoring_runs r ON s.run_id = r.run_id
  WHERE r.status = 'succeeded' AND r.finished_at IS NOT NULL AND s.proba_churn IS NOT NULL
),
k AS (
  SELECT q.run_id, q.customer_id, d.days,
    arg_max(o.churn, epoch_us(o.observed_at) * 2 + o.churn) AS final,
    arg_max(o.churn, epoch_us(o.observed_at) * 2 + o.churn) FILTER (WHERE o.observed_at <= q.finished_at + to_hours(24 * d.days)) AS y
  FROM (SELECT DISTINCT run_id, customer_id, finished_at FROM s) q
  CROSS JOIN (SELECT unnest([7, 30, 90]) AS days) d
  LEFT JOIN churn_outcomes o ON o.customer_id = q.customer_id AND o.churn IS NOT NULL
  GROUP BY ALL
),
l AS (SELECT s.run_id, k.days, s.p, k.y, k.final FROM s JOIN k USING (run_id, customer_id)),
t AS (SELECT run_id, days, p, sum(y) AS pos, sum(1 - y) AS neg FROM l WHERE y IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS n_pos, sum(neg) OVER g AS n_neg
  FROM t WINDOW w AS (PARTITION BY run_id, days ORDER BY p DESC), g AS (PARTITION BY run_id, days)
),
m AS (
  SELECT run_id, days,
    CASE WHEN min(n_pos) > 0 AND min(n_neg) > 0 THEN sum(neg * (tp - pos / 2)) / min(n_pos) / min(n_neg) END AS roc_auc,
    CASE WHEN min(n_pos) > 0 THEN sum(pos / n_pos * tp / (tp + fp)) END AS pr_auc
  FROM c GROUP BY ALL
)
SELECT n.*, m.roc_auc, m.pr_auc
FROM (SELECT run_id, days, count(*) AS scores, count(y) AS labelled, count(*) FILTER (WHERE y <> final) AS revised FROM l GROUP BY ALL) n
LEFT JOIN m USING (run_id, days)
"""

BRIER_BY_RUN_SQL = "WITH " + LABELLED_SCORES_SQL + """
SELECT run_id, avg((p - y) * (p - y)) AS brier FROM ls GROUP BY run_id
"""

LOG_LOSS_BY_RUN_SQL = "WITH " + LABELLED_SCORES_SQL + """,
q AS (SELECT run_id, y, least(greatest(p, 1e-6), 1 - 1e-6) AS q FROM ls)
SELECT run_id, -avg(y * ln(q) + (1 - y) * ln(1 - q)) AS log_loss FROM q GROUP BY run_id
"""

# Per run and distinct score: label counts and running totals from the highest score.
THRESHOLDS_SQL = LABELLED_SCORES_SQL + """,
t AS (SELECT run_id, p, sum(y) AS pos, sum(1 - y) AS neg FROM ls GROUP BY run_id, p),
c AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY run_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (PARTITION BY run_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp,
    sum(pos) OVER (PARTITION BY run_id) AS n_pos,
    sum(neg) OVER (PARTITION BY run_id) AS n_neg
  FROM t
)
"""

ROC_AUC_BY_RUN_SQL = "WITH " + THRESHOLDS_SQL + """
SELECT run_id,
  CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
       THEN sum(neg * (tp - pos / 2.0)) / (max(n_pos) * max(n_neg)) END AS roc_auc
FROM c GROUP BY run_id
"""

AVERAGE_PRECISION_BY_RUN_SQL = "WITH " + THRESHOLDS_SQL + """
SELECT run_id,
  CASE WHEN max(n_pos) > 0 THEN sum((pos / n_pos) * (tp / (tp + fp))) END AS pr_auc
FROM c GROUP BY run_id
"""

KS_BY_RUN_SQL = "WITH " + THRESHOLDS_SQL + """
SELECT run_id, coalesce(max(abs(tp / greatest(n_pos, 1) - fp / greatest(n_neg, 1))), 0) AS ks
FROM c GROUP BY run_id
"""

CALIBRATION_BY_RUN_SQL = "WITH " + LABELLED_SCORES_SQL + """,
b AS (
  SELECT run_id, p, y, CAST(1 + (p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT
    + (p > 0.5)::INT + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INTEGER) AS bin
  FROM ls
)
SELECT run_id, bin, count(*) AS n, avg(p) AS mean_proba, avg(y) AS observed_rate FROM b GROUP BY run_id, bin
"""

CALIBRATION_BY_VERSION_SQL = "WITH " + LABELLED_SCORES_SQL + """,
b AS (
  SELECT r.model_version, p, y, CAST(1 + (p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT
    + (p > 0.5)::INT + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INTEGER) AS bin
  FROM ls JOIN scoring_runs r USING (run_id)
)
SELECT model_version, bin, count(*) AS n, avg(p) AS mean_proba, avg(y) AS observed_rate FROM b GROUP BY model_version, bin
"""

# Labelled scores in bands of the customers' months in service, between distinct deciles.
SEGMENT_BY_TENURE_SQL = "WITH " + LABELLED_SCORES_SQL + """,
t AS (SELECT DISTINCT customer_id, months FROM subscribers),
rows AS (SELECT ls.*, t.months FROM ls LEFT JOIN t USING (customer_id)),
edges AS (
  SELECT list_sort(list_distinct(quantile_cont(months::DOUBLE, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM rows WHERE months IS NOT NULL
),
b AS (SELECT p, y, e, greatest(1, len(list_filter(e, lambda x: x < months)))::INTEGER AS band FROM rows, edges WHERE months IS NOT NULL)
SELECT band, any_value(e[band]) AS lower, any_value(e[least(band + 1, len(e))]) AS upper, count(*) AS count,
  avg(p) AS avg_proba, avg(y) AS actual_rate, avg(y) / (SELECT nullif(avg(y), 0) FROM rows) AS lift
FROM b GROUP BY band
"""

# Customers delivered with a run's batch against those the run scored.
SCORE_RECONCILIATION_SQL = """
WITH ok AS (SELECT run_id, batch_id, started_at FROM scoring_runs WHERE status = 'succeeded'),
d AS (
  SELECT run_id, customer_id, min(received_at) > any_value(started_at) AS late
  FROM ok JOIN incoming_batches USING (batch_id) GROUP BY run_id, customer_id
),
s AS (SELECT DISTINCT run_id, customer_id FROM scored_rows JOIN ok USING (run_id) WHERE proba_churn IS NOT NULL),
b AS (SELECT coalesce(d.run_id, s.run_id) AS run_id, d.run_id IS NOT NULL AS d, s.run_id IS NOT NULL AS s, coalesce(late, false) AS late
      FROM d FULL JOIN s ON d.run_id = s.run_id AND d.customer_id = s.customer_id)
SELECT ok.run_id, ok.batch_id, count(*) FILTER (d) AS batch_customers, count(*) FILTER (s) AS scored_customers,
  count(*) FILTER (d AND NOT s) AS missing, count(*) FILTER (d AND NOT s AND late) AS late, count(*) FILTER (s AND NOT d) AS unexpected
FROM ok LEFT JOIN b USING (run_id) GROUP BY ok.run_id, ok.batch_id
"""

SEGMENT_BY_AREA_SQL = "WITH " + LABELLED_SCORES_SQL + """,
areas AS (SELECT DISTINCT customer_id, area FROM subscribers),
rows AS (SELECT ls.*, a.area FROM ls LEFT JOIN areas a USING (customer_id)),
overall AS (SELECT avg(y) AS rate FROM rows)
SELECT area, count(*) AS count, avg(p) AS avg_proba, avg(y) AS actual_rate,
  CASE WHEN (SELECT rate FROM overall) <> 0 THEN avg(y) / (SELECT rate FROM overall) END AS lift
FROM rows WHERE area IS NOT NULL GROUP BY area
"""

PENDING_BATCHES_SQL = """
WITH rows AS (SELECT batch_id, count(*) AS rows FROM incoming_batches GROUP BY batch_id),
mine AS (SELECT * FROM scoring_runs WHERE model_version = 11),
last AS (
  SELECT batch_id, status AS last_status FROM (
    SELECT batch_id, status, row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, run_id DESC) AS rn
    FROM mine
  ) WHERE rn = 1
)
SELECT r.batch_id, r.rows, l.last_status
FROM rows r LEFT JOIN last l USING (batch_id)
WHERE r.batch_id NOT IN (SELECT batch_id FROM mine WHERE status = 'succeeded')
"""


def labelled(spark: SparkSession, data_dir: str, run_columns=()) -> DataFrame:
    return ev.labelled_scores(
        scored_rows(spark, data_dir), scoring_runs(spark, data_dir), churn_outcomes(spark, data_dir), run_columns
    )


def confusion_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and threshold metrics of each run at the 0.5 threshold."""
    m = ev.confusion_metrics(labelled(spark, data_dir), RUN)
    return m.select("run_id", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1_score")


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of each run's labelled scores, ties counting half."""
    return ev.roc_auc(labelled(spark, data_dir), RUN)


def average_precision_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (PR-AUC) of each run, a step sum over distinct thresholds."""
    return ev.average_precision(labelled(spark, data_dir), RUN)


def brier_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of each run."""
    return ev.probability_losses(labelled(spark, data_dir), RUN).select("run_id", "brier")


def log_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of each run, scores clipped to [1e-6, 1 - 1e-6]."""
    return ev.probability_losses(labelled(spark, data_dir), RUN).select("run_id", "log_loss")


def ks_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov separation of each run; tied scores move together."""
    return ev.ks_statistic(labelled(spark, data_dir), RUN)


def lift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of the top tenth of each run's labelled scores."""
    return ev.lift_at_k(labelled(spark, data_dir), RUN)


def evaluate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen metrics of each run in one row."""
    return ev.evaluate(labelled(spark, data_dir), RUN)


def roc_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of each run from the origin."""
    return ev.roc_curve(labelled(spark, data_dir), RUN)


def pr_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of each run plus the end point."""
    return ev.pr_curve(labelled(spark, data_dir), RUN)


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed churn rate in ten equal-width bins, per run."""
    return ev.calibration_curve(labelled(spark, data_dir), RUN)


def gains_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains per labelled row of each run."""
    return ev.cumulative_gains(labelled(spark, data_dir), RUN)


def segment_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, mean score and lift per service area of the labelled scores."""
    lab = labelled(spark, data_dir)
    areas = read_table(spark, data_dir, "subscribers").select("customer_id", "area").dropDuplicates()
    rows = lab.join(areas, "customer_id", "left")
    return ev.segment_by_column(rows, "area")


def segment_by_score_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-decile segments of each run; deciles with equal edges merge."""
    return ev.segment_by_score(labelled(spark, data_dir), RUN)


def approx_segment_by_score_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-decile segments of each run from approximate quantile edges."""
    return ev.segment_by_score(labelled(spark, data_dir), RUN, approximate=True)


def approx_roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC and average precision of each run from 1,000-bin score histograms."""
    return ev.approx_ranking_metrics(labelled(spark, data_dir), RUN)


def latest_labelled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled scores of the latest finished run that has any (empty when none)."""
    lab = labelled(spark, data_dir, ["finished_at"])
    latest = lab.groupBy().agg(F.max_by("run_id", F.struct("finished_at", "run_id")).alias("run_id"))
    return lab.join(latest, "run_id", "left_semi").select(
        "run_id", "customer_id", "proba_churn", F.col("churn").cast("int").alias("churn")
    )


# --- decisions ---------------------------------------------------------------------


def promotion_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production or Staging per model version by its labelled scores' ROC-AUC and PR-AUC."""
    return dec.promotion_gate(labelled(spark, data_dir, ["model_version"]))


def leaderboard_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model versions ranked by the blended score of their labelled scores."""
    return dec.model_leaderboard(labelled(spark, data_dir, ["model_version"]))


def champion_challenger_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that scored the same batch compared on its labelled rows, with a winner."""
    return dec.champion_challenger(labelled(spark, data_dir, ["model_version", "batch_id"]))


def pr_auc_drop_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's PR-AUC drop against the first labelled run of its model version."""
    return dec.pr_auc_drop(labelled(spark, data_dir), scoring_runs(spark, data_dir))


def score_psi_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each run's scores against the first succeeded run of its model version."""
    runs = scoring_runs(spark, data_dir)
    return dec.score_psi_by_run(ev.kept_scores(scored_rows(spark, data_dir), runs), runs)


def pending_batches(spark: SparkSession, data_dir: str, model_version: int = 11) -> DataFrame:
    """Batches that still need a succeeded run of `model_version`."""
    return dec.pending_batches(
        read_table(spark, data_dir, "incoming_batches"), scoring_runs(spark, data_dir), model_version
    )


def calibration_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed churn rate in ten equal-width bins, over all runs of a model version."""
    return ev.calibration_curve(labelled(spark, data_dir, ["model_version"]), ["model_version"])


def segment_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, mean score and lift in ten bands of the customers' months in service."""
    tenure = read_table(spark, data_dir, "subscribers").select("customer_id", "months").dropDuplicates(["customer_id"])
    rows = materialize(ev.join_by_customer(labelled(spark, data_dir), tenure, "left"))
    return ev.segment_by_quantile(rows, "months")


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers delivered but not scored, late ones among them, and scored but not delivered, per run.

    The missing customers are written in one folder per run, to be scored later.
    """
    runs = scoring_runs(spark, data_dir)
    customers = materialize(mt.reconcile_runs(runs, read_table(spark, data_dir, "incoming_batches"), scored_rows(spark, data_dir)))
    folder = output_folder(spark, "missing_customers", source_key(data_dir))
    missing = customers.where("delivered AND NOT scored").select("run_id", "customer_id", "late")
    gathered(missing, "run_id").write.mode("overwrite").partitionBy("run_id").parquet(folder)
    return mt.reconciliation_counts(customers, runs)


def metric_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's ranking metrics with the outcomes known 7, 30 and 90 days after it finished."""
    return ev.metric_maturity(scored_rows(spark, data_dir), scoring_runs(spark, data_dir), churn_outcomes(spark, data_dir))


def chart_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC, precision-recall and gains curves of each run, thinned to at most 1,000 points each."""
    return ev.chart_curves(materialize(labelled(spark, data_dir)), RUN)


def monitor_scored_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Metrics of each scored text file from `read_scored_files`, and which one is the latest.

    Returns (file, run_id, separator, n_rows, labelled_rows, status, roc_auc, pr_auc, log_loss,
    latest). A file without a row that has both score and label is 'skipped', others are
    'monitored'. The latest is the monitored file whose run finished last; runs without an end
    come first, and at equal times the larger run_id wins.
    """
    files = materialize(files)
    both = F.col(ev.P_COL).isNotNull() & F.col(ev.Y_COL).isNotNull()
    counts = files.groupBy("file").agg(
        F.max("run_id").alias("run_id"), F.first("separator").alias("separator"), F.count(F.lit(1)).alias("n_rows"), F.count_if(both).alias("labelled_rows")
    )
    usable = files.where(both)
    ranked = ev.ranking_metrics(ev.threshold_table(usable, ["file"]), ["file"]).drop("ks")
    losses = ev.probability_losses(usable, ["file"]).drop("brier")
    found = materialize(counts.join(ranked, "file", "left").join(losses, "file", "left"))
    ended = found.where("labelled_rows > 0").join(runs.select("run_id", "finished_at"), "run_id", "left")
    latest = ended.agg(F.max(F.struct("finished_at", "run_id", "file"))["file"].alias("file")).withColumn("latest", F.lit(True))
    return found.join(F.broadcast(latest), "file", "left").select(
        "file", "run_id", "separator", "n_rows", "labelled_rows",
        F.when(F.col("labelled_rows") > 0, "monitored").otherwise("skipped").alias("status"),
        "roc_auc", "pr_auc", "log_loss", F.coalesce("latest", F.lit(False)).alias("latest"),
    )


def recalibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version's scores with their churn rate and the corrected probability."""
    found = recalibrate(labelled(spark, data_dir, ["model_version"]), "model_version")
    return found.withColumnRenamed(ev.P_COL, "proba_churn")


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer groups, by one or two categorical features, with the log loss of each model version on them."""
    subscribers = read_table(spark, data_dir, "subscribers")
    features = collect_roles(infer_roles(subscribers, schema.SUBSCRIBER_COLUMNS)).categorical
    customers = subscribers.select("customer_id", *[value_text(subscribers, f).alias(f) for f in features]).dropDuplicates(["customer_id"])
    rows = ev.join_by_customer(labelled(spark, data_dir, ["model_version"]), customers)
    return ev.error_slices(materialize(rows.select("model_version", ev.P_COL, ev.Y_COL, *features)), "model_version", features)
