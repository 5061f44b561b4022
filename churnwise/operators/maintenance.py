"""Keeping the scoring history clean and current.

Deduplicating restarted output, validating incoming rows, upserting late labels and
the latest score per customer, and appending run summaries. Tables are kept in parts by a
hash of their key. A change writes the parts that it alters as a new version, and readers take
each part from the latest committed version that has it. So a rerun leaves the table as it
was, and a stopped write never becomes current.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.session import checkpointed

SCORE_COLUMNS = ["run_id", "customer_id", "proba_churn", "prediction", "scored_at"]


# --- versioned tables ------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under `path` whose write committed, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


PARTS = 64
PART = "key_part"


def part_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The latest committed folder of each part; empty if the latest version is a whole table."""
    found: dict[int, str] = {}
    for version in reversed(committed_versions(spark, path)):
        fs, folder = _fs(spark, f"{path.rstrip('/')}/v={version}")
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        parts = [int(name.partition("=")[2]) for name in names if name.startswith(f"{PART}=")]
        if not parts:  # a whole table: nothing before it counts
            break
        for part in parts:
            found.setdefault(part, f"{path.rstrip('/')}/v={version}/{PART}={part}")
    return found


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    folders = part_folders(spark, path)
    return spark.read.parquet(*(folders.values() or [f"{path.rstrip('/')}/v={versions[-1]}"]))


def _next_version(spark: SparkSession, path: str) -> str:
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/v={versions[-1] + 1 if versions else 1}"


def write_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the whole table at `path` and return it as stored."""
    target = _next_version(spark, path)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _part_of(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


def _change_parts(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    keep_unchanged: bool = True,
) -> DataFrame:
    """Merge `incoming` into the parts of the table at `path` that hold its keys.

    `merge` takes the stored rows of those parts and the incoming ones. Other parts are
    neither read nor written, and with `keep_unchanged` neither are parts written whose rows
    stay the same.
    """
    current = read_current(spark, path)
    if current is not None:
        incoming = incoming.select(*[F.col(f.name).cast(f.dataType) for f in current.schema])
    incoming = checkpointed(incoming)
    touched = [r[0] for r in incoming.select(_part_of(keys)).distinct().collect()]
    if not touched:
        return write_version(spark, incoming, path) if current is None else current
    folders = part_folders(spark, path)
    if folders:
        stored = [folders[part] for part in touched if part in folders]
        old = spark.read.schema(current.schema).parquet(*stored) if stored else incoming.limit(0)
    else:
        old = incoming.limit(0) if current is None else current
    merged = merge(old, incoming).select(*incoming.columns).withColumn(PART, _part_of(keys))
    if keep_unchanged and folders:
        merged = checkpointed(merged)
        old = old.withColumn(PART, _part_of(keys))
        differences = merged.exceptAll(old).select(PART).union(old.exceptAll(merged).select(PART))
        altered = [r[0] for r in differences.distinct().collect()]
        if not altered:
            return current
        merged = merged.where(F.col(PART).isin(altered))
    # Rebalancing gives each part few files, and splits parts that are large.
    merged.hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(_next_version(spark, path))
    return read_current(spark, path)


def upsert(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    prefer: Sequence[str],
    keep_unchanged: bool = True,
) -> DataFrame:
    """Merge `incoming` into the table at `path`: one row per key, the row with the
    largest `prefer` tuple wins. Applying the same rows again changes nothing.

    Only parts of the table that hold incoming keys are read and written. With
    `keep_unchanged`, a merge that changes no row writes no new version.
    """

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        rows = old.unionByName(new)
        others = [c for c in rows.columns if c not in keys]
        if not others:
            return rows.dropDuplicates()
        best = F.max_by(F.struct(*others), F.struct(*prefer, *others)).alias("_row")
        return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])

    return _change_parts(spark, incoming, path, keys, merge, keep_unchanged)


# --- scored output -----------------------------------------------------------------


def dedup_scored_rows(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per distinct scored row with its number of copies and a disposition.

    'kept' when its run succeeded, 'quarantined' when the run failed or is still
    running, 'orphan' when the run is unknown.
    """
    distinct = scored.groupBy(*SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    status = runs.select("run_id", "status")
    out = distinct.join(status, "run_id", "left")
    disposition = (
        F.when(F.col("status") == "succeeded", F.lit("kept"))
        .when(F.col("status").isNull(), F.lit("orphan"))
        .otherwise(F.lit("quarantined"))
    )
    return out.select(*SCORE_COLUMNS, "copies", disposition.alias("disposition"))


def validate_rows(batches: DataFrame, double_features: Sequence[str], label: str = "churn",
                  by: str = "batch_id") -> DataFrame:
    """Distinct rows with their copies and validity flags.

    nan: a NaN or infinite value in any of `double_features`; bad_label: a label other
    than NULL, 0 or 1. Rows compare with NULLs and NaNs equal.
    """
    distinct = batches.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("copies"))
    nonfinite = [F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf"))) for c in double_features]
    nan_flag = F.lit(False)
    for cond in nonfinite:
        nan_flag = nan_flag | F.coalesce(cond, F.lit(False))
    bad_label = F.col(label).isNotNull() & ~F.col(label).isin(0, 1)
    return distinct.withColumn("nan", nan_flag).withColumn("bad_label", bad_label)


def validation_counts(flagged: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per group: rows, repeated_rows, nan_rows, bad_label_rows, valid_rows."""
    return flagged.groupBy(by).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        F.count_if("nan").cast("long").alias("nan_rows"),
        F.count_if("bad_label").cast("long").alias("bad_label_rows"),
        F.count_if(~F.col("nan") & ~F.col("bad_label")).cast("long").alias("valid_rows"),
    )


def labelled_score_rows(scored: DataFrame, runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kept scores with their customer's current label and its time."""
    lab = ev.join_by_customer(ev.kept_scores(scored, runs), ev.current_labels(outcomes))
    return lab.select("run_id", "customer_id", "proba_churn", "scored_at", "churn", "labelled_at")


LABEL_KEYS = ["run_id", "customer_id", "proba_churn", "scored_at"]


def merge_labels(spark: SparkSession, labelled: DataFrame, path: str) -> DataFrame:
    """Upsert labelled scores: per scored row the label with the latest time (churn wins ties)."""
    return upsert(spark, labelled, path, LABEL_KEYS, ["labelled_at", "churn"])


def latest_scores(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer the latest score of a succeeded run; ties to the larger score, then run_id."""
    ok = runs.where(F.col("status") == "succeeded").select("run_id")
    rows = scored.where(F.col("proba_churn").isNotNull()).join(ok, "run_id", "left_semi")
    return rows.groupBy("customer_id").agg(
        F.max_by(
            F.struct("run_id", "proba_churn", "prediction", "scored_at"),
            F.struct("scored_at", "proba_churn", "run_id"),
        ).alias("_r")
    ).select("customer_id", "_r.run_id", "_r.proba_churn", "_r.prediction", "_r.scored_at")


def merge_latest_scores(spark: SparkSession, latest: DataFrame, path: str) -> DataFrame:
    return upsert(spark, latest, path, ["customer_id"], ["scored_at", "proba_churn", "run_id"])


def reconcile_runs(runs: DataFrame, batches: DataFrame, scored: DataFrame) -> DataFrame:
    """(run_id, batch_id, customer_id, delivered, scored, late) for the customers of each succeeded run.

    `delivered`: in the run's batch; `scored`: has a score in the run; `late`: delivered, but
    every row of the customer came after the run had started.
    """
    ok = runs.where(F.col("status") == "succeeded").select("run_id", "batch_id", "started_at")
    arrived = batches.groupBy("batch_id", "customer_id").agg(F.min("received_at").alias("arrived"))
    delivered = ok.join(arrived, "batch_id").select("run_id", "customer_id", (F.col("arrived") > F.col("started_at")).alias("late"))
    done = scored.where(F.col("proba_churn").isNotNull()).join(ok, "run_id", "left_semi").select("run_id", "customer_id").distinct()
    both = delivered.withColumn("delivered", F.lit(True)).join(done.withColumn("scored", F.lit(True)), ["run_id", "customer_id"], "full")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("delivered", "scored", "late")]
    return both.select("run_id", "customer_id", *flags).join(ok.select("run_id", "batch_id"), "run_id")


def reconciliation_counts(reconciled: DataFrame, runs: DataFrame) -> DataFrame:
    """A row per succeeded run with its counts of `reconcile_runs` customers."""
    missing = F.col("delivered") & ~F.col("scored")
    counts = reconciled.groupBy("run_id").agg(
        F.count_if("delivered").alias("batch_customers"),
        F.count_if("scored").alias("scored_customers"),
        F.count_if(missing).alias("missing"),
        F.count_if(missing & F.col("late")).alias("late"),
        F.count_if(F.col("scored") & ~F.col("delivered")).alias("unexpected"),
    )
    ok = runs.where(F.col("status") == "succeeded").select("run_id", "batch_id")
    return ok.join(counts, "run_id", "left").na.fill(0)


# --- run history ----------------------------------------------------------------


def run_log(runs: DataFrame, scored: DataFrame, outcomes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One summary row per run: times, latency, rows processed, labelled rows, error rate.

    rows_processed counts the run's distinct scored rows; error_rate = 1 - accuracy over
    its labelled rows (NULL when there are none); notes stay JSON text.
    """
    distinct = scored.select(*SCORE_COLUMNS).dropDuplicates()
    labels = ev.current_labels(outcomes)
    per = ev.join_by_customer(distinct, labels, "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col("proba_churn").isNotNull() & F.col("churn").isNotNull()).alias("labelled_rows"),
        F.count_if(
            F.col("proba_churn").isNotNull()
            & F.col("churn").isNotNull()
            & ((F.col("proba_churn") >= threshold).cast("int") == F.col("churn"))
        ).alias("_right"),
    )
    out = runs.join(per, "run_id", "left")
    latency = F.floor((F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1000)
    labelled = F.coalesce("labelled_rows", F.lit(0))
    return out.select(
        "run_id", "batch_id", "model_version", "status", "started_at", "finished_at",
        latency.cast("long").alias("latency_ms"),
        F.coalesce("rows_processed", F.lit(0)).cast("long").alias("rows_processed"),
        labelled.cast("long").alias("labelled_rows"),
        F.when(labelled > 0, F.lit(1.0) - F.col("_right") / labelled).alias("error_rate"),
        "notes",
    )


def put_rows(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Put `rows` into the history at `path` in place of all its rows with the same keys.

    Returns the whole history. Rows of other keys stay, and only parts of the history whose
    rows change are written. A rerun with equal rows, or with none, writes nothing.
    """

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*keys).distinct(), list(keys), "left_anti").select(*new.columns).unionByName(new)

    if rows.isEmpty():
        current = read_current(spark, path)
        return rows if current is None else current
    return _change_parts(spark, rows, path, keys, merge)


def segment_metric_rows(segments: DataFrame, by: str = "run_id") -> DataFrame:
    """Score segments as long rows (run_id, segment, metric, value); NULL values dropped."""
    metrics = ["count", "avg_proba", "actual_rate", "lift"]
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    out = segments.select(by, F.col("segment").cast("string").alias("segment"), F.inline(items))
    return out.where(F.col("value").isNotNull())


# --- training tables ---------------------------------------------------------------


def labelled_history(batches: DataFrame, outcomes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each customer's newest feature rows from before the first outcome, with the current label.

    (customer_id, batch_id, received_at, outcome_at, features..., churn). Rows received at or
    after the first outcome know too much and are left out, as are customers without others. A
    corrected outcome changes the label, not the time. Rows that share the newest time are all
    kept, equal ones once.
    """
    first = outcomes.where(F.col("churn").isNotNull()).groupBy("customer_id").agg(F.min("observed_at").alias("outcome_at"))
    customers = first.join(ev.current_labels(outcomes).select("customer_id", "churn"), "customer_id")
    times = batches.select("customer_id", "received_at").distinct()
    before = ev.join_by_customer(times, customers, spread_by=["received_at"]).where("received_at < outcome_at")
    newest = before.groupBy("customer_id").agg(F.max("received_at").alias("received_at"), F.first("outcome_at").alias("outcome_at"), F.first("churn").alias("churn"))
    rows = batches.select("customer_id", "batch_id", "received_at", *features).join(newest, ["customer_id", "received_at"])
    return rows.select("customer_id", "batch_id", "received_at", "outcome_at", *features, "churn").distinct()
