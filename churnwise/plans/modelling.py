"""Feature preparation and model queries on the training snapshot.

The training rows are split by seeded key hash into train, validation and test with
exact per-class quotas; roles come from the whole training snapshot; preparation and
models are fitted on the train part and scored on the test part.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.columns import is_missing
from churnwise.functions.longform import categorical_long, numeric_long
from churnwise.operators import features as fe
from churnwise.operators import models as mo
from churnwise.operators import sampling
from churnwise.operators.attribution import attribution_summary, with_reasons
from churnwise.operators.roles import Roles, collect_roles, infer_roles
from churnwise.session import for_wide_rows, output_folder, source_key
from churnwise.sources.tables import read_table

SEED = 753


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_batches")


def training_roles(spark: SparkSession, data_dir: str) -> Roles:
    return collect_roles(infer_roles(_subscribers(spark, data_dir), schema.SUBSCRIBER_COLUMNS))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their split, computed once and kept for reuse."""
    split = sampling.stratified_split(_subscribers(spark, data_dir), seed=SEED)
    return split.persist()


def _missing_counts(df: DataFrame, cols) -> DataFrame:
    """(feature, n) rows of `df` missing each column."""
    agg = df.agg(*[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("n")) for i, c in enumerate(cols)])
    return agg.select(F.inline(items))


# --- fitted steps -----------------------------------------------------------------


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill values of the numeric features and the incoming values they fill.

    The fitted imputer is saved under the shared folder.
    """
    cols = schema.NUMERIC_FEATURES
    model = fe.MedianImputer(inputCols=cols).fit(_subscribers(spark, data_dir))
    model.write().overwrite().save(output_folder(spark, "median_imputer", source_key(data_dir)))
    fills = model.fill_values()
    fitted = spark.createDataFrame(
        [(c, fills[c], fills[c] is None) for c in cols], "feature string, fill_value double, dropped boolean"
    )
    filled = _missing_counts(_batches(spark, data_dir), cols)
    return fitted.join(filled, "feature", "left").select(
        "feature", "fill_value", "dropped", F.coalesce("n", F.lit(0)).cast("long").alias("filled_current")
    )


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st / 99th percentile bounds of the imputed numeric features and the incoming
    values beyond them."""
    cols = schema.NUMERIC_FEATURES
    subs = _subscribers(spark, data_dir)
    imputer = fe.MedianImputer(inputCols=cols).fit(subs)
    model = fe.Winsorizer(inputCols=cols).fit(imputer.transform(subs))
    bounds = model.bounds()
    fitted = spark.createDataFrame(
        [(c, bounds[c][0], bounds[c][1]) for c in bounds], "feature string, lower double, upper double"
    )
    cur = numeric_long(_batches(spark, data_dir), cols).join(F.broadcast(fitted), "feature")
    counts = cur.groupBy("feature").agg(
        F.count_if(F.col("value") < F.col("lower")).alias("clipped_low"),
        F.count_if(F.col("value") > F.col("upper")).alias("clipped_high"),
    )
    return fitted.join(counts, "feature", "left").select(
        "feature", "lower", "upper",
        F.coalesce("clipped_low", F.lit(0)).cast("long").alias("clipped_low"),
        F.coalesce("clipped_high", F.lit(0)).cast("long").alias("clipped_high"),
    )


def yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda of each imputed, clipped numeric feature."""
    cols = schema.NUMERIC_FEATURES
    subs = _subscribers(spark, data_dir)
    imputer = fe.MedianImputer(inputCols=cols).fit(subs)
    step1 = imputer.transform(subs)
    clipped = fe.Winsorizer(inputCols=cols).fit(step1).transform(step1)
    model = fe.YeoJohnson(inputCols=cols).fit(clipped)
    lam, ll = model.lambdas(), model.logliks()
    return spark.createDataFrame([(c, lam[c], ll[c]) for c in lam], "feature string, lambda double, loglik double")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation (1 for constants) of each numeric feature."""
    cols = schema.NUMERIC_FEATURES
    model = fe.PopulationScaler(inputCols=cols).fit(_subscribers(spark, data_dir))
    sc = model.scales()
    return spark.createDataFrame([(c, sc[c][0], sc[c][1]) for c in cols], "feature string, mean double, scale double")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature and the incoming values it fills."""
    cols = schema.CATEGORICAL_FEATURES
    model = fe.ModeImputer(inputCols=cols).fit(_subscribers(spark, data_dir))
    fills = model.fill_values()
    fitted = spark.createDataFrame([(c, fills.get(c)) for c in cols], "feature string, fill_value string")
    filled = _missing_counts(_batches(spark, data_dir), cols)
    return fitted.join(filled, "feature", "left").select(
        "feature", "fill_value", F.coalesce("n", F.lit(0)).cast("long").alias("filled_current")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per categorical feature and fitted category, with its output column and
    the incoming rows (after mode imputation) that take it."""
    cols = schema.CATEGORICAL_FEATURES
    subs = _subscribers(spark, data_dir)
    imputer = fe.ModeImputer(inputCols=cols).fit(subs)
    encoder = fe.OneHot(inputCols=cols).fit(imputer.transform(subs))
    rows = []
    for c in cols:
        for pos, k in enumerate(encoder.categories().get(c, []), start=1):
            rows.append((c, k, pos, f"{c}_{k}"))
    fitted = spark.createDataFrame(rows, "feature string, category string, position int, output_name string")
    cur = categorical_long(imputer.transform(_batches(spark, data_dir)), cols).groupBy("feature", "key").agg(
        F.count(F.lit(1)).alias("current_count")
    )
    return fitted.join(cur.withColumnRenamed("key", "category"), ["feature", "category"], "left").select(
        "feature", "category", "position", "output_name",
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
    )


@for_wide_rows
def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the whole preparation, save it, reload it, apply it to the incoming batches,
    and list its output columns in order."""
    subs = _subscribers(spark, data_dir)
    roles = training_roles(spark, data_dir)
    model = fe.fit_preprocessing(subs, roles.numerical, roles.categorical)
    path = output_folder(spark, "preparation", source_key(data_dir))
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    applied = reloaded.transform(_batches(spark, data_dir)).select("features")
    applied.write.mode("overwrite").parquet(f"{path}_applied")
    cols = fe.output_columns(reloaded)
    return spark.createDataFrame(cols, "position int, output_name string, source_feature string, kind string")


# --- models -----------------------------------------------------------------------


def _fit_and_score_test(spark: SparkSession, data_dir: str, preset: mo.Preset) -> tuple[mo.FittedChurnModel, DataFrame]:
    roles = training_roles(spark, data_dir)
    split = split_rows(spark, data_dir)
    fitted = mo.fit_churn_model(split.where(F.col("split") == "train"), roles.numerical, roles.categorical, preset)
    test = split.where(F.col("split") == "test")
    return fitted, fitted.score(test, ["customer_id", "churn"])


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) fitted on train; scores of the test rows."""
    _, scored = _fit_and_score_test(spark, data_dir, mo.LOGISTIC)
    return scored.select("customer_id", "churn", "proba_churn")


def fit_gbt_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, leaf-wise preset, fitted on train; scores of the test rows."""
    _, scored = _fit_and_score_test(spark, data_dir, mo.LEAFWISE)
    return scored.select("customer_id", "churn", "proba_churn")


def fit_gbt_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, depth-wise preset of the stored best candidate; test-row scores."""
    _, scored = _fit_and_score_test(spark, data_dir, mo.DEPTHWISE)
    return scored.select("customer_id", "churn", "proba_churn")


def fit_gbt_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on category indices that stop when the validation loss stops
    improving; test-row scores and the number of trees kept."""
    roles = training_roles(spark, data_dir)
    split = split_rows(spark, data_dir)
    fitted, n_trees = mo.fit_early_stopping(
        split.where(F.col("split") == "train"), split.where(F.col("split") == "valid"),
        roles.numerical, roles.categorical, mo.EARLY_STOP,
    )
    scored = fitted.score(split.where(F.col("split") == "test"), ["customer_id", "churn"])
    return scored.select("customer_id", "churn", "proba_churn", F.lit(n_trees).cast("int").alias("n_trees"))


def saved_model(spark: SparkSession, data_dir: str, preset: mo.Preset) -> mo.FittedChurnModel:
    """The preset's model fitted on the train part, saved once under the shared folder."""
    path = output_folder(spark, f"{preset.family}_model", source_key(data_dir))
    if not mo.FittedChurnModel.saved(path):
        roles = training_roles(spark, data_dir)
        split = split_rows(spark, data_dir)
        mo.fit_churn_model(split.where(F.col("split") == "train"), roles.numerical, roles.categorical, preset).save(path)
        split.unpersist()
    return mo.FittedChurnModel.load(path)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming row scored with the saved logistic model."""
    return saved_model(spark, data_dir, mo.LOGISTIC).score(_batches(spark, data_dir), ["batch_id", "customer_id", "received_at"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every model input column for the saved depth-wise trees and logistic model."""
    rows = []
    for preset in (mo.DEPTHWISE, mo.LOGISTIC):
        rows += mo.feature_importance(saved_model(spark, data_dir, preset), preset.family)
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and mean exact tree Shapley attribution of every model input column
    of the saved depth-wise trees, over all test rows."""
    return attribution_summary(saved_model(spark, data_dir, mo.DEPTHWISE), split_rows(spark, data_dir).where(F.col("split") == "test"))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming row's score by the saved depth-wise trees, with what each feature adds
    to it and the feature that raises it most."""
    return with_reasons(saved_model(spark, data_dir, mo.DEPTHWISE), _batches(spark, data_dir), ["batch_id", "customer_id", "received_at"])
