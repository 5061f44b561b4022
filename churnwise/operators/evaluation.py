"""Evaluation of churn scores against observed labels, per run, model or any grouping.

Every metric takes labelled score rows (group columns, `p` the score, `y` the 0/1
label) and returns one row per group, so one plan evaluates many runs at once.

Ranking metrics share one *threshold table*: label counts per (group, distinct score)
with running totals by descending score, computed with range-partitioned running sums
so that no group has to fit in one task. At a threshold t, rows with p >= t are
predicted positive; tp(t) and fp(t) are the running positive and negative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import ratio
from churnwise.functions.ordering import exact_quantiles, null_safe_join, running_totals
from churnwise.session import checkpointed

P_COL = "p"
Y_COL = "y"


# --- labelled scores -------------------------------------------------------------


def current_labels(outcomes: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Each customer's current label: the churn of the latest outcome with a label.

    At equal observation times a churn (1) wins. Returns (customer_id, churn, labelled_at).
    """
    rows = outcomes.where(F.col("churn").isNotNull())
    return rows.groupBy(customer).agg(
        F.max_by(F.col("churn").cast("int"), F.struct("observed_at", F.col("churn").cast("int"))).alias("churn"),
        F.max("observed_at").alias("labelled_at"),
    )


# A customer's scores are joined in so many parts.
CUSTOMER_PARTS = 16


def join_by_customer(
    scores: DataFrame, customers: DataFrame, how: str = "inner", spread_by: Sequence[str] = ("run_id", "scored_at", "proba_churn")
) -> DataFrame:
    """`scores` joined to the one row that `customers` has for each customer.

    Each customer's scores are dealt over CUSTOMER_PARTS keys, by a hash of `spread_by`, and
    the customer's row is repeated for each, so that an account with a large share of all
    scores is spread over many tasks, whatever else is planned around the join. Spark's size
    estimate leaves the repeats out, so the join is a merge: broadcast, the repeated rows
    of all customers would have to fit in the driver.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(CUSTOMER_PARTS)).cast("int")
    repeated = customers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))))
    return scores.withColumn("_part", part).join(repeated.hint("merge"), ["customer_id", "_part"], how).drop("_part")


def kept_scores(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Scores of succeeded runs with a probability, exact repeated rows counted once."""
    ok = runs.where(F.col("status") == "succeeded").select("run_id")
    return (
        scored.where(F.col("proba_churn").isNotNull())
        .join(ok, "run_id", "left_semi")
        .select("run_id", "customer_id", "proba_churn", "prediction", "scored_at")
        .dropDuplicates()
    )


def labelled_scores(
    scored: DataFrame,
    runs: DataFrame,
    outcomes: DataFrame,
    run_columns: Sequence[str] = (),
) -> DataFrame:
    """Kept scores joined to their customer's current label; unlabelled rows dropped.

    Returns run_id, customer_id, proba_churn, prediction, scored_at, churn, labelled_at,
    `p` (= proba_churn), `y` (= churn) and any `run_columns` of the run (model_version,
    batch_id, finished_at, ...).
    """
    out = join_by_customer(kept_scores(scored, runs), current_labels(outcomes))
    if run_columns:
        out = out.join(runs.select("run_id", *run_columns), "run_id")
    return out.withColumn(P_COL, F.col("proba_churn")).withColumn(Y_COL, F.col("churn"))


def labels_known_after(pairs: DataFrame, outcomes: DataFrame, days: Sequence[int]) -> DataFrame:
    """(run_id, customer_id, days, known, final) for distinct (run_id, customer_id, finished_at) `pairs`.

    `known` is the customer's label by the outcomes seen up to so many days after the run
    finished, and `final` the one by all outcomes; null without any. Outcomes and questions are
    put in order by customer and week, so that one customer's long history is many tasks' work.
    """
    never = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    asked = F.array(
        *[F.struct(F.lit(d).alias("days"), (F.col("finished_at") + F.make_dt_interval(F.lit(d))).alias("at")) for d in days],
        F.struct(F.lit(None).cast("int").alias("days"), never.alias("at")),
    )
    questions = pairs.select("customer_id", "run_id", F.inline(asked))
    seen = outcomes.where("churn IS NOT NULL").select("customer_id", F.col("observed_at").alias("at"), "churn").distinct()
    seen = seen.withColumn("label", F.struct("at", "churn")).drop("churn")
    rows = questions.unionByName(seen, allowMissingColumns=True).withColumn("week", F.date_trunc("week", "at"))
    weeks = seen.groupBy("customer_id", F.date_trunc("week", "at").alias("week")).agg(F.max("label").alias("label"))
    weeks = weeks.unionByName(questions.select("customer_id", F.date_trunc("week", "at").alias("week")).distinct(), allowMissingColumns=True)
    weeks = weeks.groupBy("customer_id", "week").agg(F.max("label").alias("label"))
    before = Window.partitionBy("customer_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select("customer_id", "week", F.max("label").over(before).alias("earlier"))
    # Without a frame, an ordered window takes in the rows of the same time.
    latest = F.max("label").over(Window.partitionBy("customer_id", "week").orderBy("at"))
    answers = rows.withColumn("latest", latest).where("run_id IS NOT NULL").join(weeks, ["customer_id", "week"])
    answers = answers.withColumn("known", F.coalesce("latest", "earlier")["churn"])
    found = answers.groupBy("run_id", "customer_id").agg(
        F.max(F.when(F.col("days").isNull(), F.col("known"))).alias("final"),
        *[F.max(F.when(F.col("days") == d, F.col("known"))).alias(f"known_{d}") for d in days],
    )
    each = F.array(*[F.struct(F.lit(d).alias("days"), F.col(f"known_{d}").alias("known")) for d in days])
    return found.select("run_id", "customer_id", "final", F.inline(each))


def metric_maturity(scored: DataFrame, runs: DataFrame, outcomes: DataFrame, days: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Each finished run's ranking metrics with the labels known after so many days.

    (run_id, days, scores, labelled, revised, roc_auc, pr_auc); `revised` counts the labelled
    scores whose label later outcomes turned round.
    """
    finished = runs.where("finished_at IS NOT NULL").select("run_id", "finished_at")
    scores = kept_scores(scored, runs).join(finished, "run_id")
    labels = labels_known_after(scores.select("run_id", "customer_id", "finished_at").distinct(), outcomes, days)
    rows = scores.join(labels, ["run_id", "customer_id"]).select("run_id", "days", F.col("proba_churn").alias(P_COL), F.col("known").alias(Y_COL), "final")
    rows = checkpointed(rows)
    counts = rows.groupBy("run_id", "days").agg(
        F.count(F.lit(1)).alias("scores"), F.count(Y_COL).alias("labelled"), F.count_if(F.col(Y_COL) != F.col("final")).alias("revised")
    )
    ranked = ranking_metrics(threshold_table(rows.where(F.col(Y_COL).isNotNull()), ["run_id", "days"]), ["run_id", "days"])
    return counts.join(ranked.drop("ks"), ["run_id", "days"], "left")


# --- threshold table and ranking metrics ----------------------------------------


def threshold_table(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., p, pos, neg, tp, fp, idx, n_pos, n_neg) with one row per group and distinct score.

    tp and fp count the positives and negatives scored at or above p; idx numbers the
    thresholds from the highest score, from 1; n_pos and n_neg are the group's totals.
    """
    by = list(by)
    t = labelled.groupBy(*by, P_COL).agg(
        F.sum(F.col(Y_COL)).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col(Y_COL)).cast("long").alias("neg"),
        F.lit(1).cast("long").alias("_one"),
    )
    cum, seg = running_totals(t, by, [F.col(P_COL).desc()], ["pos", "neg", "_one"])
    totals = seg.groupBy(*by).agg(F.sum("tot_pos").alias("n_pos"), F.sum("tot_neg").alias("n_neg"))
    out = null_safe_join(cum, totals, by)
    return out.select(
        *by, P_COL, "pos", "neg",
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), F.col("cum__one").alias("idx"),
        "n_pos", "n_neg",
    )


def ranking_metrics(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., roc_auc, pr_auc, ks) from a threshold table.

    roc_auc: share of (positive, negative) pairs ranked right, ties counting half; NULL
    when P or N is 0. pr_auc: average precision, sum of (pos / P) * precision at each
    threshold; NULL when P is 0. ks: largest |tp / max(P, 1) - fp / max(N, 1)|.
    """
    by = list(by)
    P = F.first("n_pos")
    N = F.first("n_neg")
    pairs = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    ap = F.sum((F.col("pos") / F.col("n_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    gap = F.abs(
        F.col("tp") / F.greatest(F.col("n_pos"), F.lit(1)) - F.col("fp") / F.greatest(F.col("n_neg"), F.lit(1))
    )
    agg = thresholds.groupBy(*by).agg(P.alias("n_pos"), N.alias("n_neg"), pairs.alias("_pairs"), ap.alias("_ap"), F.max(gap).alias("_ks"))
    return agg.select(
        *by,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_pairs") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap")).alias("pr_auc"),
        F.coalesce(F.col("_ks"), F.lit(0.0)).alias("ks"),
    )


def roc_auc(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking_metrics(threshold_table(labelled, by), by).select(*by, "roc_auc")


def average_precision(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking_metrics(threshold_table(labelled, by), by).select(*by, "pr_auc")


def ks_statistic(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking_metrics(threshold_table(labelled, by), by).select(*by, "ks")


# --- row-level aggregates ---------------------------------------------------------


def confusion_metrics(labelled: DataFrame, by: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Confusion counts (as doubles) and threshold metrics, predicting 1 at p >= threshold.

    A zero denominator gives 0.
    """
    by = list(by)
    pred = F.col(P_COL) >= F.lit(threshold)
    pos = F.col(Y_COL) == 1
    agg = labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & pos).cast("double").alias("tp"),
        F.count_if(pred & ~pos).cast("double").alias("fp"),
        F.count_if(~pred & pos).cast("double").alias("fn"),
        F.count_if(~pred & ~pos).cast("double").alias("tn"),
    )
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        *by,
        "n",
        "tn", "fp", "fn", "tp",
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1_score"),
    )


def cross_entropy(clip: float = 1e-6) -> Column:
    """Natural-logarithm loss of one labelled score, clipped to [clip, 1 - clip]."""
    y = F.col(Y_COL).cast("double")
    q = F.least(F.greatest(F.col(P_COL).cast("double"), F.lit(clip)), F.lit(1.0 - clip))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def probability_losses(labelled: DataFrame, by: Sequence[str], clip: float = 1e-6) -> DataFrame:
    """(by..., brier, log_loss): mean squared error and cross-entropy of the scores.

    The cross-entropy clips scores to [clip, 1 - clip] and uses the natural logarithm.
    """
    by = list(by)
    p = F.col(P_COL).cast("double")
    y = F.col(Y_COL).cast("double")
    return labelled.groupBy(*by).agg(F.avg(F.pow(p - y, 2)).alias("brier"), F.avg(cross_entropy(clip)).alias("log_loss"))


def lift_at_k(labelled: DataFrame, by: Sequence[str], k: float = 0.1, key: str = "customer_id",
              thresholds: DataFrame | None = None) -> DataFrame:
    """Lift of the top floor(k * n) rows by (p descending, key ascending).

    Their positive rate over the group's; 0 when no rows are taken or there are no
    positives. The thresholds above the cut come whole from the threshold table; only
    the rows tied at the cut score are ordered by key, with running totals.
    """
    by = list(by)
    t = thresholds if thresholds is not None else threshold_table(labelled, by)
    t = t.withColumn("_n", F.col("n_pos") + F.col("n_neg")).withColumn("_k", F.floor(F.col("_n") * F.lit(k)).cast("long"))
    rows_at = F.col("tp") + F.col("fp")
    rows_before = rows_at - F.col("pos") - F.col("neg")
    cut = t.where((rows_before < F.col("_k")) & (rows_at >= F.col("_k"))).select(
        *by,
        F.col(P_COL).alias("_cut_p"),
        (F.col("_k") - rows_before).alias("_need"),
        (F.col("tp") - F.col("pos")).alias("_pos_before"),
    )
    tied = null_safe_join(labelled, cut, by).where(F.col(P_COL) == F.col("_cut_p"))
    per_key = tied.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_m"),
        F.max(Y_COL).alias("_y"),
        F.first("_need").alias("_need"),
    )
    cum, _ = running_totals(per_key, by, [F.col(key).asc()], ["_m"])
    before = F.col("cum__m") - F.col("_m")
    taken = F.least(F.col("_m"), F.greatest(F.col("_need") - before, F.lit(0)))
    tie_pos = cum.groupBy(*by).agg(F.sum(taken * F.col("_y")).alias("_tie_pos"))
    groups = t.groupBy(*by).agg(F.first("n_pos").alias("n_pos"), F.first("_n").alias("_n"), F.first("_k").alias("_k"))
    out = null_safe_join(null_safe_join(groups, cut, by, "left"), tie_pos, by, "left")
    top_pos = F.coalesce(F.col("_pos_before"), F.lit(0)) + F.coalesce(F.col("_tie_pos"), F.lit(0))
    lift = F.when(
        (F.col("_k") > 0) & (F.col("n_pos") > 0),
        (top_pos / F.col("_k")) / (F.col("n_pos") / F.col("_n")),
    ).otherwise(F.lit(0.0))
    return out.select(*by, lift.cast("double").alias("lift_top_10"))


def evaluate(labelled: DataFrame, by: Sequence[str], threshold: float = 0.5, k: float = 0.1) -> DataFrame:
    """All fourteen metrics in one row per group, plus the row count n."""
    by = list(by)
    t = threshold_table(labelled, by)
    conf = confusion_metrics(labelled, by, threshold)
    rank = ranking_metrics(t, by)
    losses = probability_losses(labelled, by)
    lift = lift_at_k(labelled, by, k, thresholds=t)
    out = null_safe_join(null_safe_join(null_safe_join(conf, rank, by), losses, by), lift, by)
    return out.select(
        *by, "n", "accuracy", "precision", "recall", "f1_score", "tn", "fp", "fn", "tp",
        "roc_auc", "pr_auc", "brier", "log_loss", "ks", "lift_top_10",
    )


METRIC_NAMES = [
    "accuracy", "precision", "recall", "f1_score", "tn", "fp", "fn", "tp",
    "roc_auc", "pr_auc", "brier", "log_loss", "ks", "lift_top_10",
]


# --- curves -----------------------------------------------------------------------


def roc_curve(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC points per group with P, N > 0: (by..., point, threshold, fpr, tpr).

    The origin (threshold NULL) comes first, then one point per distinct score from the
    highest. A point other than the first and last is dropped when its increments from
    the previous point equal those to the next one.
    """
    by = list(by)
    t = threshold_table(labelled, by).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    nxt = t.select(*by, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
    t = null_safe_join(t, nxt, [*by, "idx"], "left")
    dropped = F.col("_npos").isNotNull() & (F.col("_npos") == F.col("pos")) & (F.col("_nneg") == F.col("neg"))
    pts = t.where(~dropped).select(
        *by,
        F.col(P_COL).alias("threshold"),
        (F.col("fp") / F.col("n_neg")).alias("fpr"),
        (F.col("tp") / F.col("n_pos")).alias("tpr"),
        F.col("idx"),
        F.lit(1).cast("long").alias("_one"),
    )
    origin = t.where(F.col("idx") == 1).select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
        F.lit(0).cast("long").alias("idx"),
        F.lit(1).cast("long").alias("_one"),
    )
    allpts = origin.unionByName(pts)
    cum, _ = running_totals(allpts, by, [F.col("idx").asc()], ["_one"])
    return cum.select(*by, F.col("cum__one").cast("int").alias("point"), "threshold", "fpr", "tpr")


def pr_curve(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Precision-recall points per group with P > 0: one per distinct score, plus the
    end point (recall 0, precision 1, threshold NULL)."""
    by = list(by)
    t = threshold_table(labelled, by).where(F.col("n_pos") > 0)
    pts = t.select(
        *by,
        F.col(P_COL).alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("n_pos")).alias("recall"),
    )
    end = t.where(F.col("idx") == 1).select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return pts.unionByName(end)


def _count_edges_below(value: Column, edges: Column) -> Column:
    return F.size(F.filter(edges, lambda e: e < value))


def calibration_curve(labelled: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Mean score and observed rate per equal-width score bin (lo, hi]; the first bin
    includes 0. Empty bins give no row."""
    by = list(by)
    edges = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    b = (F.lit(1) + _count_edges_below(F.col(P_COL), edges)).cast("int")
    return labelled.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(P_COL).alias("mean_proba"),
        F.avg(F.col(Y_COL).cast("double")).alias("observed_rate"),
    )


def cumulative_gains(labelled: DataFrame, by: Sequence[str], key: str = "customer_id",
                     tie_breaks: Sequence[str] = ("scored_at", "prediction")) -> DataFrame:
    """Per row by (p descending, key ascending): rank, population share and gain.

    population = (rank - 1) / (n - 1) (0 when n = 1); gain = positives up to the row
    over max(P, 1). `tie_breaks` only fix the order of interchangeable rows.
    """
    by = list(by)
    rows = labelled.withColumn("_one", F.lit(1).cast("long")).withColumn("_y", F.col(Y_COL).cast("long"))
    order = [F.col(P_COL).desc(), F.col(key).asc()] + [F.col(c).asc() for c in tie_breaks]
    cum, seg = running_totals(rows, by, order, ["_one", "_y"])
    totals = seg.groupBy(*by).agg(F.sum("tot__one").alias("_n"), F.sum("tot__y").alias("_P"))
    out = null_safe_join(cum, totals, by)
    pop = F.when(F.col("_n") > 1, (F.col("cum__one") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return out.select(
        *by,
        F.col("cum__one").alias("rank"),
        F.col(key),
        pop.cast("double").alias("population"),
        (F.col("cum__y") / F.greatest(F.col("_P"), F.lit(1))).cast("double").alias("gain"),
    )


CURVE_CELLS = 500


def thin_curve(points: DataFrame, by: Sequence[str], cells: int = CURVE_CELLS) -> DataFrame:
    """At most 2 * `cells` of each curve's points, numbered from 1: (by..., point, x, y).

    `points` has (by..., position, x, y), where x is in [0, 1] and never falls with the
    position. The first and last point of each of the equal `cells` of x are kept, so whole
    steps between cells stay as they are. Within a cell, the area under the curve changes by at
    most the cell's width times the range of its y. These ranges add up to 1 at most for a
    curve that never falls. With 500 cells the area changes by at most 0.002 for ROC and gains
    curves, and 0.01 for precision-recall curves.
    """
    by = list(by)
    at = F.struct("position", "x", "y")
    cell = F.least(F.floor(F.col("x") * cells), F.lit(cells - 1))
    ends = points.groupBy(*by, cell.alias("_cell")).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    kept = ends.select(*by, F.inline(F.array_distinct(F.array("_first", "_last"))))
    number = F.row_number().over(Window.partitionBy(*by).orderBy("position"))
    return kept.select(*by, number.alias("point"), "x", "y")


def chart_curves(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC, precision-recall and gains curves thinned for a chart: (by..., curve, point, x, y).

    `curve` is 'roc' (false against true positive rate), 'pr' (recall against precision, from
    the end point at recall 0) or 'gains' (share of customers against share of churners).
    """
    by = list(by)
    roc = roc_curve(labelled, by).select(*by, F.lit("roc").alias("curve"), F.col("point").cast("double").alias("position"), F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    falling = F.coalesce(-F.col("threshold"), F.lit(float("-inf")))
    pr = pr_curve(labelled, by).select(*by, F.lit("pr").alias("curve"), falling.alias("position"), F.col("recall").alias("x"), F.col("precision").alias("y"))
    gains = cumulative_gains(labelled, by).select(*by, F.lit("gains").alias("curve"), F.col("rank").cast("double").alias("position"), F.col("population").alias("x"), F.col("gain").alias("y"))
    return thin_curve(roc.unionByName(pr).unionByName(gains), [*by, "curve"])


# --- segments ---------------------------------------------------------------------


def segment_by_column(labelled: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """count, avg_proba, actual_rate and lift per non-NULL value of `column`.

    The overall rate counts every labelled row, NULL keys included; lift is NULL when
    it is 0.
    """
    by = list(by)
    overall = labelled.groupBy(*by).agg(F.avg(F.col(Y_COL).cast("double")).alias("_overall"))
    seg = labelled.where(F.col(column).isNotNull()).groupBy(*by, column).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(P_COL).alias("avg_proba"),
        F.avg(F.col(Y_COL).cast("double")).alias("actual_rate"),
    )
    out = null_safe_join(seg, overall, by) if by else seg.join(F.broadcast(overall), how="left")
    return out.select(
        *by, column, "count", "avg_proba", "actual_rate",
        F.when(F.col("_overall") != 0, F.col("actual_rate") / F.col("_overall")).alias("lift"),
    )


def segment_by_quantile(labelled: DataFrame, column: str, n_segments: int = 10) -> DataFrame:
    """Score segments in quantile bands of a numeric column: (band, lower, upper, count, avg_proba, actual_rate, lift).

    Edges are the distinct quantiles of the non-NULL values; bands are (lower, upper], the
    first with its lower edge, and numbered from 1 with empty ones counted. The overall rate
    of the lift counts rows without a value too.
    """
    levels = [i / n_segments for i in range(n_segments + 1)]
    found = exact_quantiles(labelled.select(F.col(column).cast("double").alias("value")), [], "value", levels).collect()
    edges = sorted({r["quantile"] for r in found})  # at most n_segments + 1
    if not edges:
        edges = [0.0]
    listed = F.array(*[F.lit(e) for e in edges])
    band = F.greatest(_count_edges_below(F.col(column).cast("double"), listed), F.lit(1)).cast("int")
    banded = labelled.withColumn("band", F.when(F.col(column).isNotNull(), band))
    return segment_by_column(banded, "band").select(
        "band",
        F.element_at(listed, F.col("band")).alias("lower"),
        F.element_at(listed, F.least(F.col("band") + 1, F.lit(len(edges)))).alias("upper"),
        "count", "avg_proba", "actual_rate", "lift",
    )


def score_segments(
    labelled: DataFrame,
    by: Sequence[str],
    edges: DataFrame,
) -> DataFrame:
    """Segments from per-group inner edges (by..., inner_edges ascending distinct).

    segment = 1 + the number of inner edges strictly below p, so segments are (lo, hi]
    and the first holds the minimum. Returns (by..., segment, lower, upper, count,
    avg_proba, actual_rate, lift).
    """
    by = list(by)
    rows = null_safe_join(labelled, edges, by)
    rows = rows.withColumn("segment", (F.lit(1) + _count_edges_below(F.col(P_COL), F.col("inner_edges"))).cast("int"))
    agg = rows.groupBy(*by, "segment").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(P_COL).alias("avg_proba"),
        F.avg(F.col(Y_COL).cast("double")).alias("actual_rate"),
        F.sum(F.col(Y_COL)).alias("_pos"),
        F.min(P_COL).alias("_min"),
        F.max(P_COL).alias("_max"),
        F.first("inner_edges").alias("inner_edges"),
    )
    # One row per (group, segment): at most ten per group.
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    agg = agg.withColumn("_gmin", F.min("_min").over(w)).withColumn("_gmax", F.max("_max").over(w))
    agg = agg.withColumn("_rate", F.sum("_pos").over(w) / F.sum("count").over(w))
    n_inner = F.size("inner_edges")
    lower = F.when(F.col("segment") == 1, F.col("_gmin")).otherwise(F.element_at("inner_edges", F.col("segment") - 1))
    upper = F.when(F.col("segment") > n_inner, F.col("_gmax")).otherwise(F.element_at("inner_edges", F.col("segment")))
    return agg.select(
        *by, "segment", lower.alias("lower"), upper.alias("upper"), "count", "avg_proba", "actual_rate",
        F.when(F.col("_rate") != 0, F.col("actual_rate") / F.col("_rate")).alias("lift"),
    )


def exact_score_edges(labelled: DataFrame, by: Sequence[str], n_segments: int = 10) -> DataFrame:
    """Distinct score quantiles at levels i / n, i = 1..n-1, per group (exact)."""
    by = list(by)
    levels = [i / n_segments for i in range(1, n_segments)]
    q = exact_quantiles(labelled, by, P_COL, levels)
    return q.groupBy(*by).agg(
        F.array_distinct(
            F.transform(F.sort_array(F.collect_list(F.struct("level_index", "quantile"))), lambda s: s["quantile"])
        ).alias("inner_edges")
    )


def approx_score_edges(labelled: DataFrame, by: Sequence[str], n_segments: int = 10,
                       accuracy: int = 100000) -> DataFrame:
    """Distinct approximate score quantiles (actual scores) at levels i / n per group."""
    by = list(by)
    levels = [i / n_segments for i in range(1, n_segments)]
    return labelled.groupBy(*by).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(P_COL, levels, accuracy))).alias("inner_edges")
    )


def segment_by_score(labelled: DataFrame, by: Sequence[str], n_segments: int = 10, approximate: bool = False) -> DataFrame:
    """Score-quantile segments per group; segments with equal edges merge."""
    edges = (approx_score_edges if approximate else exact_score_edges)(labelled, by, n_segments)
    return score_segments(labelled, by, edges)


def error_slices(labelled: DataFrame, by: str, features: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Log loss of every group of scores that share the value of one feature, or of two.

    Returns (by, feature_1, value_1, feature_2, value_2, n, avg_proba, actual_rate, log_loss,
    excess), where `excess` is the log loss above that of all scores of the same `by`. Slices
    under `min_share` of its scores are left out. `features` hold text; NULL is a value like
    any other. For one feature, feature_2 and value_2 are NULL.
    """
    features = sorted(features)
    none = F.lit(None).cast("string")

    def member(one: str, two: str | None = None) -> Column:
        second = (F.lit(two), F.col(two)) if two else (none, none)
        return F.struct(F.lit(one).alias("feature_1"), F.col(one).alias("value_1"), second[0].alias("feature_2"), second[1].alias("value_2"))

    pairs = [member(a, b) for i, a in enumerate(features) for b in features[i + 1 :]]
    rows = labelled.withColumn("_loss", cross_entropy())
    whole = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_all"), F.avg("_loss").alias("_mean_loss"))
    keys = [by, "feature_1", "value_1", "feature_2", "value_2"]
    slices = rows.select(by, P_COL, Y_COL, "_loss", F.inline(F.array(*[member(f) for f in features], *pairs))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(P_COL).alias("avg_proba"), F.avg(F.col(Y_COL).cast("double")).alias("actual_rate"), F.avg("_loss").alias("log_loss")
    )
    kept = null_safe_join(slices, whole, [by]).where(F.col("n") >= F.lit(min_share) * F.col("_all"))
    return kept.select(*keys, "n", "avg_proba", "actual_rate", "log_loss", (F.col("log_loss") - F.col("_mean_loss")).alias("excess"))


# --- approximate ranking metrics ----------------------------------------------------


def approx_ranking_metrics(labelled: DataFrame, by: Sequence[str], bins: int = 1000) -> DataFrame:
    """ROC-AUC and average precision from equal-width score histograms.

    Scores in one bin count as tied. Each group's histogram has at most `bins` rows, so
    a window over it is bounded.
    """
    by = list(by)
    b = F.least(F.floor(F.col(P_COL) * bins), F.lit(bins - 1)).cast("int")
    hist = labelled.groupBy(*by, b.alias("_bin")).agg(
        F.sum(F.col(Y_COL)).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col(Y_COL)).cast("long").alias("neg"),
    )
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(F.col("_bin").desc())
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    hist = (
        hist.withColumn("tp", F.sum("pos").over(run))
        .withColumn("fp", F.sum("neg").over(run))
        .withColumn("n_pos", F.sum("pos").over(whole))
        .withColumn("n_neg", F.sum("neg").over(whole))
    )
    agg = hist.groupBy(*by).agg(
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        (F.sum("pos") + F.sum("neg")).alias("n"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_pairs"),
        F.sum((F.col("pos") / F.col("n_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"),
    )
    return agg.select(
        *by,
        "n",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_pairs") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc_approx"),
        F.when(F.col("n_pos") > 0, F.col("_ap")).alias("pr_auc_approx"),
    )

