"""Streaming jobs over landed files.

Arguments are folders: `source` where files land, `output` for results and `checkpoint`
for the stream's progress. All should be on storage every executor can reach.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import is_missing
from churnwise.operators import drift
from churnwise.operators import maintenance as mt
from churnwise.operators.models import FittedChurnModel
from churnwise.session import for_wide_rows
from churnwise.sources import batch_files
from churnwise.sources.writers import gathered


def _run(query_builder, checkpoint: str, timeout_s: int | None = None) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def landed(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in `source`."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


# --- scoring ---------------------------------------------------------------------------------


def stream_scores(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    model: FittedChurnModel,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Score landing subscriber rows with a saved model; rows written per batch_id.

    Scoring is a projection, so each micro-batch is scored independently; the Parquet
    file sink commits each micro-batch once, so a restart neither loses nor repeats
    rows. Returns the scored table.
    """
    rows = landed(spark, source, schema, files_per_trigger)
    scored = model.score(rows, ["batch_id", "customer_id", "received_at"])
    _run(gathered(scored, "batch_id").writeStream.format("parquet").option("path", output).partitionBy("batch_id"), checkpoint)
    # The schema keeps Spark from reading the folder names of batch_id as dates.
    return spark.read.schema(scored.schema).parquet(output).select("batch_id", "customer_id", "received_at", "proba_churn", "prediction")


# --- monitors ---------------------------------------------------------------------------------


def _upsert_sink(spark: SparkSession, table: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: upsert a micro-batch's updated aggregates by key.

    Aggregates from update mode carry the full running value of their key, so the row
    of the latest epoch wins; replaying an epoch writes the same values again.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("_epoch", F.lit(epoch).cast("long"))
        mt.upsert(spark, rows, table, list(keys), ["_epoch"], keep_unchanged=False)

    return write


def stream_missing_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    features: Sequence[str],
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Per-batch missing-value counts kept current as rows (late ones included) land.

    The state is one row count and one missing count per feature for each batch_id,
    so it stays small however many rows arrive; no row is dropped for lateness.
    Returns (batch_id, feature, rows, missing_count, missing_pct).
    """
    rows = landed(spark, source, schema, files_per_trigger)
    # Type checks need a static frame of the same schema.
    static = spark.createDataFrame([], schema)
    counts = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(static, c)).alias(f"m_{i}") for i, c in enumerate(features)],
    )
    table = f"{output}/counts"
    _run(
        counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(spark, table, ["batch_id"])),
        checkpoint,
    )
    current = mt.read_current(spark, table)
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{i}").alias("missing_count")) for i, c in enumerate(features)])
    out = current.select("batch_id", "rows", F.inline(items))
    return out.select(
        "batch_id", "feature", F.col("rows").cast("long").alias("rows"),
        F.col("missing_count").cast("long").alias("missing_count"),
        (F.col("missing_count") / F.col("rows")).cast("double").alias("missing_pct"),
    )


@for_wide_rows
def stream_batch_drift(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    baseline: DataFrame,
    numerical: Sequence[str],
    categorical: Sequence[str],
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Per-batch PSI against a baseline fixed before the stream starts.

    Bin edges come from the baseline once; the stream keeps per (batch_id, feature,
    bin) counts, a few per feature and batch; PSI is computed from those counts.
    Returns (batch_id, feature, psi, n_bins).
    """
    numerical = list(numerical)
    categorical = list(categorical)
    edges = None
    if numerical:
        from churnwise.functions.longform import numeric_long

        edges = drift.numeric_bin_edges(numeric_long(baseline, numerical)).collect()
    edge_rows = [(r["feature"], [float(e) for e in r["inner_edges"]], int(r["n_edges"])) for r in (edges or [])]
    edge_df = spark.createDataFrame(edge_rows, "feature string, inner_edges array<double>, n_edges int")
    rows = landed(spark, source, schema, files_per_trigger)
    static = spark.createDataFrame([], schema)
    parts = []
    if numerical:
        from churnwise.functions.columns import numeric_value

        items = F.array(*[F.struct(F.lit(c).alias("feature"), numeric_value(static, c).alias("value")) for c in numerical])
        lookup = F.create_map(
            *[x for f, e, _ in edge_rows for x in (F.lit(f), F.array(*[F.lit(v) for v in e]).cast("array<double>"))]
        )
        num = rows.select("batch_id", F.inline(items)).withColumn("inner_edges", F.element_at(lookup, F.col("feature")))
        num = num.select(
            "batch_id", F.lit("n").alias("kind"), "feature",
            F.when(F.col("value").isNotNull(), F.coalesce(drift.assign_numeric_bin(), F.lit(0)).cast("string")).alias("bin"),
        )
        parts.append(num)
    if categorical:
        from churnwise.functions.columns import value_text

        items = F.array(*[F.struct(F.lit(c).alias("feature"), value_text(static, c).alias("bin")) for c in categorical])
        parts.append(rows.select("batch_id", F.lit("c").alias("kind"), F.inline(items)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    hist = long.groupBy("batch_id", "kind", "feature", "bin").agg(F.count(F.lit(1)).alias("c_n"))
    table = f"{output}/histograms"
    _run(
        hist.writeStream.outputMode("update").foreachBatch(_upsert_sink(spark, table, ["batch_id", "kind", "feature", "bin"])),
        checkpoint,
    )
    cur = mt.read_current(spark, table)
    out = []
    if numerical:
        from churnwise.functions.longform import numeric_long

        base_long = numeric_long(baseline, numerical).join(F.broadcast(edge_df), "feature")
        base_bins = base_long.select("feature", drift.assign_numeric_bin().cast("string").alias("bin"))
        raw = drift.psi_from_histograms(base_bins, cur.where(F.col("kind") == "n").drop("kind", "_epoch"), ["batch_id"])
        raw = raw.join(F.broadcast(edge_df), "feature", "left")
        valid = (F.coalesce("n_edges", F.lit(0)) > 2) & (F.col("base_total") > 0) & (F.col("cur_total") > 0)
        out.append(raw.select(
            "batch_id", "feature",
            F.when(valid, F.col("psi")).otherwise(F.lit(0.0)).alias("psi"),
            F.when(valid, F.col("n_edges") - 1).otherwise(F.lit(1)).cast("int").alias("n_bins"),
        ))
    if categorical:
        from churnwise.functions.longform import categorical_long

        base_bins = categorical_long(baseline, categorical).select("feature", F.col("key").alias("bin"))
        raw = drift.psi_from_histograms(base_bins, cur.where(F.col("kind") == "c").drop("kind", "_epoch"), ["batch_id"])
        out.append(raw.select("batch_id", "feature", "psi", F.col("union_bins").alias("n_bins")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


# --- labels ---------------------------------------------------------------------------------


def stream_label_join(
    spark: SparkSession,
    scores_source: str,
    scores_schema: T.StructType,
    outcomes_source: str,
    outcomes_schema: T.StructType,
    runs: DataFrame,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Join landing scores and late outcomes, keeping every kept score's current label.

    Both streams feed keyed upserts: kept scores by their full key, current labels by
    customer (latest observation wins, churn on ties). Outcomes may arrive long after
    the scores they label, in any order; the labelled table is their join. Returns
    (run_id, customer_id, proba_churn, scored_at, churn, labelled_at).
    """
    ok = runs.where(F.col("status") == "succeeded").select("run_id")
    scores = landed(spark, scores_source, scores_schema, files_per_trigger)
    # The labelled table is keyed by (run_id, customer_id, proba_churn, scored_at).
    scores = scores.where(F.col("proba_churn").isNotNull()).join(ok, "run_id", "left_semi").select(*mt.LABEL_KEYS)
    outcomes = landed(spark, outcomes_source, outcomes_schema, files_per_trigger)
    outcomes = outcomes.where(F.col("churn").isNotNull()).select(
        "customer_id", F.col("churn").cast("int").alias("churn"), F.col("observed_at").alias("labelled_at")
    )
    score_table = f"{output}/scores"
    label_table = f"{output}/labels"

    def write_scores(batch: DataFrame, epoch: int) -> None:
        mt.upsert(spark, batch.dropDuplicates(), score_table, mt.LABEL_KEYS, [], keep_unchanged=False)

    def write_labels(batch: DataFrame, epoch: int) -> None:
        latest = batch.groupBy("customer_id").agg(
            F.max_by(F.struct("churn", "labelled_at"), F.struct("labelled_at", "churn")).alias("_l")
        ).select("customer_id", "_l.churn", "_l.labelled_at")
        mt.upsert(spark, latest, label_table, ["customer_id"], ["labelled_at", "churn"], keep_unchanged=False)

    _run(scores.writeStream.foreachBatch(write_scores), f"{checkpoint}/scores")
    _run(outcomes.writeStream.foreachBatch(write_labels), f"{checkpoint}/outcomes")
    kept = mt.read_current(spark, score_table)
    labels = mt.read_current(spark, label_table)
    if kept is None or labels is None:
        return spark.createDataFrame(
            [], "run_id string, customer_id bigint, proba_churn double, scored_at timestamp_ntz, churn int, labelled_at timestamp_ntz"
        )
    return kept.join(labels, "customer_id").select(
        "run_id", "customer_id", "proba_churn", "scored_at", "churn", "labelled_at"
    )


# --- raw files ----------------------------------------------------------------------------


def stream_batch_files(
    spark: SparkSession,
    source: str,
    row_schema: T.StructType,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Parse landing raw batch files (each landed file holds whole source files).

    Each micro-batch's typed rows and quarantined lines go to folders named by the
    epoch, overwritten on replay, so every file is taken once across restarts.
    Returns the typed rows.
    """
    lines_schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    )
    lines = landed(spark, source, lines_schema, files_per_trigger)
    cols = [f.name for f in row_schema.fields]

    def write(batch: DataFrame, epoch: int) -> None:
        parsed = batch_files.parse_batch_lines(batch, row_schema).persist()
        batch_files.valid_rows(parsed, cols).write.mode("overwrite").parquet(f"{output}/rows/epoch={epoch}")
        batch_files.quarantine(parsed).write.mode("overwrite").parquet(f"{output}/quarantine/epoch={epoch}")
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write), checkpoint)
    return spark.read.schema(
        T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *row_schema.fields])
    ).parquet(f"{output}/rows").select("file_name", "line_no", *cols)

