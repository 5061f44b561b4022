"""Feature preparation as Spark ML estimators.

Numeric features pass median imputation, winsorizing, a Yeo-Johnson power transform and
standardization; categorical features pass most-frequent imputation and one-hot
encoding. Each step is fitted on the previous step's output. Fitting is a Spark
aggregate whose small per-column result is kept as the model's parameters; applying a
model is a projection. Models save and load with the rest of a `PipelineModel`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import clean, value_text
from churnwise.functions.longform import categorical_long, numeric_long
from churnwise.functions.ordering import exact_quantiles


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def _stats(self) -> dict:
        if not self.isDefined(self.stats):
            raise ValueError(f"{type(self).__name__} is not fitted")
        return json.loads(self.getOrDefault(self.stats))


class _Step(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def cols(self) -> list[str]:
        return list(self.getInputCols())


class _StepModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, stats: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def cols(self) -> list[str]:
        return list(self.getInputCols())

    def _replace(self, df: DataFrame, exprs: dict[str, Column], drop: Sequence[str] = ()) -> DataFrame:
        out = []
        for c in df.columns:
            if c in drop:
                continue
            out.append(exprs[c].alias(c) if c in exprs else F.col(f"`{c}`"))
        return df.select(*out)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value, w): each numeric column's distinct values and how often each occurs.

    Missing values are one row with a NULL value. Every numeric step can be fitted on such a
    table, so the rows themselves are read once.
    """
    return numeric_long(df, cols, drop_missing=False).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w"))


def _of_feature(stats: dict[str, float | None]) -> Column:
    """A row's value of `stats` by its feature."""
    known = [x for c, v in stats.items() if v is not None for x in (F.lit(c), F.lit(float(v)))]
    return F.element_at(F.create_map(*known), F.col("feature")) if known else F.lit(None).cast("double")


def _quantile_table(values: DataFrame, cols: Sequence[str], levels: Sequence[float]) -> dict[str, list[float | None]]:
    q = exact_quantiles(values, ["feature"], "value", levels, weight="w").collect()
    out: dict[str, list[float | None]] = {c: [None] * len(levels) for c in cols}
    for r in q:
        out[r["feature"]][r["level_index"]] = r["quantile"]
    return out


# --- median imputation ---------------------------------------------------------------


class MedianImputer(_Step):
    """Fills missing numeric values (NULL or NaN) with the column's exact median.

    A column without any value is dropped when applied.
    """

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        return self.fit_values(value_counts(df, self.cols()))

    def fit_values(self, values: DataFrame) -> "MedianImputerModel":
        q = _quantile_table(values, self.cols(), [0.5])
        return MedianImputerModel(inputCols=self.cols(), stats=json.dumps({c: q[c][0] for c in self.cols()}))


class MedianImputerModel(_StepModel):
    def fill_values(self) -> dict[str, float | None]:
        return self._stats()

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_values()
        exprs = {c: F.coalesce(clean(df, c).cast("double"), F.lit(v)) for c, v in fills.items() if v is not None}
        dropped = [c for c, v in fills.items() if v is None]
        return self._replace(df, exprs, dropped)


# --- winsorizing -----------------------------------------------------------------------


class Winsorizer(_Step):
    """Clips numeric values to fitted quantiles (default 1st and 99th percentile)."""

    lowerQuantile = Param(Params._dummy(), "lowerQuantile", "lower quantile", typeConverter=TypeConverters.toFloat)
    upperQuantile = Param(Params._dummy(), "upperQuantile", "upper quantile", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, lowerQuantile: float = 0.01, upperQuantile: float = 0.99):
        super(_Step, self).__init__()
        self._setDefault(lowerQuantile=0.01, upperQuantile=0.99)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "WinsorizerModel":
        cols = [c for c in self.cols() if c in df.columns]
        return self.fit_values(value_counts(df, cols), cols)

    def fit_values(self, values: DataFrame, cols: list[str]) -> "WinsorizerModel":
        lo, hi = self.getOrDefault(self.lowerQuantile), self.getOrDefault(self.upperQuantile)
        q = _quantile_table(values, cols, [lo, hi])
        return WinsorizerModel(inputCols=cols, stats=json.dumps({c: q[c] for c in cols}))


class WinsorizerModel(_StepModel):
    def bounds(self) -> dict[str, list[float | None]]:
        return self._stats()

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (lo, hi) in self.bounds().items():
            if c not in df.columns or lo is None:
                continue
            x = clean(df, c).cast("double")
            exprs[c] = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
        return self._replace(df, exprs)


# --- Yeo-Johnson --------------------------------------------------------------------


def yeo_johnson_expr(x: Column, lam) -> Column:
    """The Yeo-Johnson transform of x; `lam` is a number or a column."""
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    pos = F.when(F.abs(lam_c) < 1e-12, F.log1p(x)).otherwise(
        (F.pow(x + F.lit(1.0), lam_c) - F.lit(1.0)) / lam_c
    )
    neg = F.when(F.abs(lam_c - F.lit(2.0)) < 1e-12, -F.log1p(-x)).otherwise(
        -(F.pow(F.lit(1.0) - x, F.lit(2.0) - lam_c) - F.lit(1.0)) / (F.lit(2.0) - lam_c)
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(neg)


def _loglik(n: float, var: float | None, lam: float, s: float) -> float:
    if var is None or not var > 0 or math.isinf(var) or math.isnan(var):
        return float("-inf")
    return -n / 2.0 * math.log(var) + (lam - 1.0) * s


def yeo_johnson_value(x: float, lam: float) -> float:
    """The Yeo-Johnson transform of one number (inf when it overflows)."""
    try:
        if x >= 0:
            return math.log1p(x) if abs(lam) < 1e-12 else ((x + 1.0) ** lam - 1.0) / lam
        return -math.log1p(-x) if abs(lam - 2.0) < 1e-12 else -((1.0 - x) ** (2.0 - lam) - 1.0) / (2.0 - lam)
    except OverflowError:
        return float("inf")


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Maximum-likelihood lambda per column of `df`: {col: (lambda, loglik)}."""
    values = value_counts(df, cols).persist()
    fitted = fit_lambdas(values, cols)
    values.unpersist()
    return fitted


def fit_lambdas(
    values: DataFrame,
    cols: Sequence[str],
    lower: float = -5.0,
    upper: float = 5.0,
    tol: float = 1e-3,
    points: int = 21,
) -> dict[str, tuple[float, float]]:
    """Maximum-likelihood lambda per feature of (feature, value, w): {feature: (lambda, loglik)}.

    The log-likelihood is L = -n/2 ln var(psi) + (lambda - 1) * sum(sign(x) ln(1 + |x|)).
    Work runs on each column's distinct values weighted by their counts. A first pass
    gives n, the log sum and the mean of each column. Each round then
    takes, for every column and every lambda of its grid, the sum and sum of squares of
    psi(x) - psi(mean) in one aggregate pass (shifting by psi(mean) keeps the variance
    free of cancellation); each column's grid narrows tenfold around its best point
    until the step is below `tol`. A constant column gets lambda 1.
    """
    cols = list(cols)
    values = values.where(F.col("value").isNotNull())
    w = F.col("w")
    first = values.groupBy("feature").agg(
        F.sum(w).alias("n"),
        F.sum(w * F.signum("value") * F.log1p(F.abs("value"))).alias("s"),
        (F.sum(w * F.col("value")) / F.sum(w)).alias("mean"),
        (F.max("value") - F.min("value")).alias("var"),
    ).collect()
    stats = {r["feature"]: (float(r["n"]), float(r["s"] or 0.0), float(r["mean"])) for r in first}
    constant = {r["feature"] for r in first if not (r["var"] or 0) > 0}
    active = [c for c in cols if c in stats and c not in constant]
    grid0 = [lower + (upper - lower) * k / (points - 1) for k in range(points)]
    grids = {c: list(grid0) for c in active}
    step = (upper - lower) / (points - 1)
    best: dict[str, tuple[float, float]] = {}
    while active:
        # A few dozen trial points per column, each with the shift psi(mean).
        trials = []
        for c in active:
            for lam in grids[c]:
                shift = yeo_johnson_value(stats[c][2], lam)
                trials.append((c, float(lam), shift if math.isfinite(shift) else 0.0))
        points_df = F.broadcast(values.sparkSession.createDataFrame(trials, "feature string, lam double, shift double"))
        d = yeo_johnson_expr(F.col("value"), F.col("lam")) - F.col("shift")
        found = (
            values.join(points_df, "feature").select("feature", "lam", "w", d.alias("d"))
            .groupBy("feature", "lam").agg(F.sum(w * F.col("d")).alias("a"), F.sum(w * F.col("d") * F.col("d")).alias("b")).collect()
        )
        for r in sorted(found, key=lambda r: (r["feature"], r["lam"])):
            c, lam = r["feature"], r["lam"]
            n, s, _ = stats[c]
            var = None if r["a"] is None or r["b"] is None else max(r["b"] / n - (r["a"] / n) ** 2, 0.0)
            ll = _loglik(n, var, lam, s)
            if c not in best or ll > best[c][1] or (ll == best[c][1] and lam < best[c][0]):
                best[c] = (lam, ll)
        if step <= tol:
            break
        new_step = step / 10.0
        for c in active:
            centre = best[c][0]
            grids[c] = sorted({min(upper, max(lower, centre + new_step * k)) for k in range(-10, 11)})
        step = new_step
    result = dict(best)
    for c in cols:
        if c not in result:
            result[c] = (1.0, float("nan") if c not in stats else float("-inf"))
    return result


class YeoJohnson(_Step):
    """Yeo-Johnson power transform with a maximum-likelihood lambda per column."""

    def _fit(self, df: DataFrame) -> "YeoJohnsonModel":
        cols = [c for c in self.cols() if c in df.columns]
        fitted = fit_yeo_johnson(df, cols)
        return YeoJohnsonModel(inputCols=cols, stats=json.dumps({c: list(v) for c, v in fitted.items()}))


class YeoJohnsonModel(_StepModel):
    def lambdas(self) -> dict[str, float]:
        return {c: v[0] for c, v in self._stats().items()}

    def logliks(self) -> dict[str, float]:
        return {c: v[1] for c, v in self._stats().items()}

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {c: yeo_johnson_expr(clean(df, c).cast("double"), lam) for c, lam in self.lambdas().items() if c in df.columns}
        return self._replace(df, exprs)


# --- standardization ---------------------------------------------------------------


class PopulationScaler(_Step):
    """Centres and scales by the population standard deviation; a constant column (or a
    single value) keeps scale 1."""

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = [c for c in self.cols() if c in df.columns]
        return self.fit_values(value_counts(df, cols), cols)

    def fit_values(self, values: DataFrame, cols: list[str]) -> "PopulationScalerModel":
        values = values.where(F.col("value").isNotNull())
        w = F.col("w")
        means = {r["feature"]: r["mean"] for r in values.groupBy("feature").agg((F.sum(w * F.col("value")) / F.sum(w)).alias("mean")).collect()}
        away = F.col("value") - _of_feature(means)
        spread = values.groupBy("feature").agg(F.sqrt(F.sum(w * away * away) / F.sum(w)).alias("std"), F.count_distinct("value").alias("n")).collect()
        stats = {c: [None, None] for c in cols}
        for r in spread:
            stats[r["feature"]] = [means[r["feature"]], r["std"] if r["n"] > 1 and r["std"] > 0 else 1.0]
        return PopulationScalerModel(inputCols=cols, stats=json.dumps(stats))


class PopulationScalerModel(_StepModel):
    def scales(self) -> dict[str, list[float | None]]:
        return self._stats()

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (mean, scale) in self.scales().items():
            if c in df.columns and mean is not None:
                exprs[c] = (clean(df, c).cast("double") - F.lit(mean)) / F.lit(scale)
        return self._replace(df, exprs)


# --- categorical ---------------------------------------------------------------------


def _native(value_text_: str | None, dtype: str):
    if value_text_ is None:
        return None
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return int(value_text_)
    if dtype in ("double", "float"):
        return float(value_text_)
    return value_text_


class ModeImputer(_Step):
    """Fills missing categorical values with the most frequent one; on a tie the smallest
    in the column's own type."""

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = [c for c in self.cols() if c in df.columns]
        counts = categorical_long(df, cols).groupBy("feature", "key", "num").agg(F.count(F.lit(1)).alias("count"))
        top = counts.groupBy("feature").agg(
            F.min_by("key", F.struct((-F.col("count")).alias("c"), F.col("num"), F.col("key"))).alias("top")
        ).collect()
        stats = {c: {"fill": None, "dtype": dict(df.dtypes)[c]} for c in cols}
        for r in top:
            stats[r["feature"]]["fill"] = r["top"]
        return ModeImputerModel(inputCols=cols, stats=json.dumps(stats))


class ModeImputerModel(_StepModel):
    def fill_values(self) -> dict[str, str | None]:
        return {c: v["fill"] for c, v in self._stats().items()}

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, v in self._stats().items():
            if c in df.columns and v["fill"] is not None:
                exprs[c] = F.coalesce(clean(df, c), F.lit(_native(v["fill"], v["dtype"])).cast(df.schema[c].dataType))
        return self._replace(df, exprs)


class OneHot(_Step):
    """One 0/1 column `<col>_<value>` per category seen in fitting, in the column's own
    sort order; an unseen value encodes as all zeros. Source columns are dropped."""

    def _fit(self, df: DataFrame) -> "OneHotModel":
        cols = [c for c in self.cols() if c in df.columns]
        counts = categorical_long(df, cols).groupBy("feature", "key", "num").agg(F.count(F.lit(1)).alias("_c"))
        cats = counts.groupBy("feature").agg(
            F.sort_array(F.collect_list(F.struct("num", "key"))).alias("cats")
        ).collect()
        stats = {c: [] for c in cols}
        for r in cats:
            stats[r["feature"]] = [s["key"] for s in r["cats"]]
        return OneHotModel(inputCols=cols, stats=json.dumps(stats))


ONE_HOT_COL = "_one_hot"


class OneHotModel(_StepModel):
    """Replaces the categorical columns by one array column of 0/1 indicators.

    Indicators follow `output_names()`: per column, one per fitted category in sort
    order. Category names may differ only in case or spaces, so they are not made into
    separate columns.
    """

    def categories(self) -> dict[str, list[str]]:
        return self._stats()

    def output_names(self) -> list[tuple[str, str, str]]:
        """(source column, category, output name) in output order."""
        return [(c, k, f"{c}_{k}") for c in self.cols() for k in self.categories().get(c, [])]

    def _transform(self, df: DataFrame) -> DataFrame:
        cats = self.categories()
        keep = [F.col(f"`{c}`") for c in df.columns if c not in cats]
        enc = []
        for c in self.cols():
            text = value_text(df, c) if c in df.columns else F.lit(None).cast("string")
            n = len(cats.get(c, []))
            if not n:
                continue
            # The value is looked up once. Its place then picks the stretch of a fixed array,
            # all zeros around a single one, that has the one in this place (or none for 0).
            place = F.coalesce(F.array_position(F.array(*[F.lit(k) for k in cats[c]]), text), F.lit(0)).cast("int")
            zeros = F.array_repeat(F.lit(0.0), n)
            enc.append(F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), F.lit(n + 2) - place, n))
        encoded = F.concat(*enc) if enc else F.array().cast("array<double>")
        return df.select(*keep, encoded.alias(ONE_HOT_COL))


INDEX_COL = "_category_index"


class CategoryIndexer(OneHot):
    """Replaces the categorical columns by one array column of category indices.

    The index is the category's 0-based position in the column's own sort order; an
    unseen value gets -1.
    """

    def _fit(self, df: DataFrame) -> "CategoryIndexerModel":
        fitted = super()._fit(df)
        return CategoryIndexerModel(inputCols=fitted.getInputCols(), stats=fitted.getOrDefault(fitted.stats))


class CategoryIndexerModel(_StepModel):
    def categories(self) -> dict[str, list[str]]:
        return self._stats()

    def output_names(self) -> list[tuple[str, str, str]]:
        return [(c, "", c) for c in self.cols()]

    def _transform(self, df: DataFrame) -> DataFrame:
        cats = self.categories()
        keep = [F.col(f"`{c}`") for c in df.columns if c not in cats]
        idx = []
        for c in self.cols():
            text = value_text(df, c) if c in df.columns else F.lit(None).cast("string")
            lookup = F.create_map(*[x for i, k in enumerate(cats.get(c, [])) for x in (F.lit(k), F.lit(float(i)))])
            idx.append(F.coalesce(F.element_at(lookup, text), F.lit(-1.0)) if cats.get(c) else F.lit(-1.0))
        return df.select(*keep, F.array(*idx).cast("array<double>").alias(INDEX_COL))


# --- the whole preparation ------------------------------------------------------------


class FeatureVector(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Packs numeric columns, then the one-hot indicator array if present, into one ML
    vector column; missing values become NaN."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str = "features"):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        values = F.array(
            *[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in self.getInputCols()]
        ).cast("array<double>")
        for extra in (ONE_HOT_COL, INDEX_COL):
            if extra in df.columns:
                values = F.concat(values, F.col(extra))
        return df.withColumn(self.getOutputCol(), array_to_vector(values))


def fit_numeric_steps(df: DataFrame, cols: Sequence[str]) -> list[Model]:
    """Median imputation, winsorizing, Yeo-Johnson and standardization, fitted one after another.

    Each step is fitted on the value counts that the one before it leaves, so the rows are
    read once, whatever their number.
    """
    cols = list(cols)
    values = value_counts(df, cols).persist()
    imputer = MedianImputer(inputCols=cols).fit_values(values)
    fills = imputer.fill_values()
    kept = [c for c in cols if fills[c] is not None]
    filled = values.withColumn("value", F.coalesce("value", _of_feature(fills)))
    winsorizer = Winsorizer(inputCols=cols).fit_values(filled, kept)
    bounds = winsorizer.bounds()
    low, high = (_of_feature({c: b[i] for c, b in bounds.items()}) for i in (0, 1))
    clipped = filled.withColumn("value", F.least(F.greatest("value", low), high))
    clipped = clipped.groupBy("feature", "value").agg(F.sum("w").alias("w")).persist()
    lambdas = fit_lambdas(clipped, kept)
    power = YeoJohnsonModel(inputCols=kept, stats=json.dumps({c: list(v) for c, v in lambdas.items()}))
    transformed = clipped.withColumn("value", yeo_johnson_expr(F.col("value"), _of_feature(power.lambdas())))
    scaler = PopulationScaler(inputCols=cols).fit_values(transformed, kept)
    values.unpersist()
    clipped.unpersist()
    return [imputer, winsorizer, power, scaler]


def fit_preprocessing(df: DataFrame, numerical: Sequence[str], categorical: Sequence[str],
                      output_col: str = "features", encoding: str = "one_hot") -> PipelineModel:
    """Fit both chains on `df` and append the feature vector stage.

    `encoding` 'one_hot' gives one indicator per category; 'index' one category index
    per column.
    """
    stages = fit_numeric_steps(df, numerical) if numerical else []
    if categorical:
        encoder = OneHot if encoding == "one_hot" else CategoryIndexer
        # These steps see only the columns that they use.
        chain = Pipeline(stages=[ModeImputer(inputCols=list(categorical)), encoder(inputCols=list(categorical))])
        stages += chain.fit(df.select(*categorical)).stages
    fitted = PipelineModel(stages=stages)
    names = output_columns(fitted)
    assembler = FeatureVector(inputCols=[n for _, n, _, k in names if k == "numeric"], outputCol=output_col)
    return PipelineModel(stages=[*stages, assembler])


def output_columns(model: PipelineModel) -> list[tuple[int, str, str, str]]:
    """(position, output_name, source_feature, kind) of a fitted preparation, in order."""
    numeric: list[str] = []
    onehot: list[tuple[str, str, str]] = []
    dropped: set[str] = set()
    for st in model.stages:
        if isinstance(st, MedianImputerModel):
            numeric = [c for c, v in st.fill_values().items() if v is not None]
            dropped = {c for c, v in st.fill_values().items() if v is None}
        elif isinstance(st, (OneHotModel, CategoryIndexerModel)):
            onehot = st.output_names()
    out = []
    pos = 1
    for c in numeric:
        if c in dropped:
            continue
        out.append((pos, c, c, "numeric"))
        pos += 1
    for c, k, name in onehot:
        out.append((pos, name, c, "one_hot" if k else "index"))
        pos += 1
    return out


def find_stage(model: PipelineModel, kind: type):
    for st in model.stages:
        if isinstance(st, kind):
            return st
    return None

