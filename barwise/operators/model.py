"""Model preparation, training and scoring for next-close forecasts.

Splits, scaling and date inputs are window and column expressions. Two model
families are offered:

* per symbol: a ridge regression of the next close's move on standardised
  inputs, fitted in one grouped pandas pass per symbol (a symbol's history is
  at most one row per trading day) and stored as a coefficient table;
* pooled over all symbols: an MLlib pipeline (linear regression or boosted
  trees) on per-symbol standardised inputs, trained distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from barwise.schemas import MODEL_INPUTS

SPLITS = ("train", "validation", "test")
DATE_INPUTS = ("year", "month", "day", "weekday", "day_of_year")
LABEL = "next_close"


def apply_missing_policy(df: DataFrame, inputs=MODEL_INPUTS, label: str = LABEL) -> DataFrame:
    """Missing numeric inputs become 0 (change recomputed as close - open); rows without label or date go."""
    filled = df.na.fill(0.0, subset=[c for c in inputs if c != "change"])
    if "change" in inputs:
        filled = filled.withColumn("change", F.col("close") - F.col("open"))
    return filled.na.drop(subset=[label, "date"])


def date_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Year, month, day of month, weekday (0 = Monday) and day of year of ``date``."""
    d = F.col(date)
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("weekday"),
        F.dayofyear(d).alias("day_of_year"),
    )


def chronological_split(fractions=(70, 15, 15), key: str = "symbol", order: str = "date") -> Column:
    """Split label per row: row r of a key's n rows (by date) is train while 100 r <= 70 n, and so on.

    Integer comparisons, so the boundaries do not depend on floating point.
    """
    w = Window.partitionBy(key)
    r = F.row_number().over(w.orderBy(order))
    n = F.count(F.lit(1)).over(w)
    train, validation = fractions[0], fractions[0] + fractions[1]
    return (
        F.when(100 * r <= train * n, F.lit("train"))
        .when(100 * r <= validation * n, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def random_split(seed: int = 42, fractions=(70, 10, 20), key: str = "symbol", order: str = "date") -> Column:
    """Split label from a hash of (seed, key, date): stable under any partitioning, row order or added rows."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(order)), F.lit(10_000))
    train, validation = fractions[0] * 100, (fractions[0] + fractions[1]) * 100
    return (
        F.when(bucket < train, F.lit("train"))
        .when(bucket < validation, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def cutoff_split(features: DataFrame, cutoff, key: str = "symbol", order: str = "date") -> DataFrame:
    """History (date <= cutoff) and holdout (after it); history rows whose next bar lies past the cutoff go.

    Indicators come from the full series, so holdout rows never change earlier values.
    """
    next_date = F.lead(order).over(Window.partitionBy(key).orderBy(order))
    c = F.lit(cutoff).cast("date")
    side = F.when(F.col(order) <= c, F.lit("history")).otherwise(F.lit("holdout"))
    return (
        features.withColumn("_next_date", next_date)
        .withColumn("side", side)
        .where(~((F.col("side") == "history") & F.coalesce(F.col("_next_date") > c, F.lit(False))))
        .drop("_next_date")
    )


def standardize(df: DataFrame, inputs=MODEL_INPUTS, key: str = "symbol", fit_split: str = "train") -> DataFrame:
    """z-score each input per key with the mean and sample deviation of that key's ``fit_split`` rows.

    A deviation of 0 or null gives z = 0. Windows over the key, so the
    statistics never leave the symbol's partition.
    """
    w = Window.partitionBy(key)
    fit = F.col("split") == fit_split
    out = df
    for c in inputs:
        mean = F.avg(F.when(fit, F.col(c))).over(w)
        sd = F.stddev_samp(F.when(fit, F.col(c))).over(w)
        out = out.withColumn(c, F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - mean) / sd))
    return out


def fit_stats(df: DataFrame, inputs, key: str = "symbol", fit_split: str = "train") -> DataFrame:
    """Per key: mean and sample deviation of each input over the ``fit_split`` rows."""
    fit = df.where(F.col("split") == fit_split)
    aggs = []
    for c in inputs:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    return fit.groupBy(key).agg(*aggs)


def apply_stats(df: DataFrame, stats: DataFrame, inputs, key: str = "symbol") -> DataFrame:
    """z-score ``inputs`` with saved per-key statistics; keys without statistics get z = 0."""
    joined = df.join(stats, key, "left")
    for c in inputs:
        mean, sd = F.col(f"{c}__mean"), F.col(f"{c}__sd")
        z = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - mean) / sd)
        joined = joined.withColumn(f"z_{c}", z)
    return joined


# --- error metrics ---------------------------------------------------------------------------------


def split_metrics(scored: DataFrame, keys, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """n, MAE, MSE, RMSE, mean error and R² of ``prediction`` against ``label`` per key."""
    e = F.col(prediction) - F.col(label)
    n = F.count(F.lit(1))
    sst = F.var_pop(label) * n
    return scored.groupBy(*keys).agg(
        n.alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("mean_error"),
        F.when(sst != 0, 1.0 - F.try_divide(F.sum(e * e), sst)).alias("r2"),
    )


METRIC_NAMES = ("n", "mae", "mse", "rmse", "mean_error", "r2")


def metrics_long(metrics: DataFrame, keys) -> DataFrame:
    """Metric columns as (metric, value) rows; null values are kept as null."""
    return metrics.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_NAMES])
        ).alias("m"),
    ).select(*keys, "m.metric", "m.value")


# --- per-symbol ridge --------------------------------------------------------------------------------

# Ridge penalty per fitting row (the inputs are standardised, so it is scale free).
RIDGE_PENALTY = 0.01


def _ridge_fit(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Ridge regression with the intercept penalised like every coefficient.

    Returns coefficients and intercept. The target is the day's move, so a
    penalised intercept keeps a few extreme moves in the history (a missing
    price filled with 0, say) from turning into a standing drift forecast.
    """
    if len(y) == 0:
        return np.zeros(x.shape[1]), 0.0
    xa = np.hstack([x, np.ones((len(y), 1))])
    a = xa.T @ xa + penalty * np.eye(xa.shape[1])
    sol = np.linalg.solve(a, xa.T @ y)
    return sol[:-1], float(sol[-1])


def _standardise_block(x: np.ndarray, fit_rows: np.ndarray):
    """Inputs in deviations from the fitting rows' mean; 0 where those rows all have one value."""
    if fit_rows.any():
        mean = x[fit_rows].mean(axis=0)
        sd = x[fit_rows].std(axis=0, ddof=1) if fit_rows.sum() > 1 else np.zeros(x.shape[1])
    else:
        mean, sd = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    if fit_rows.any():
        # A constant such as 10.1 has a tiny deviation after rounding.
        sd = np.where(x[fit_rows].min(axis=0) == x[fit_rows].max(axis=0), 0.0, sd)
    safe = np.where(sd > 0, sd, 1.0)
    z = np.where(sd > 0, (x - mean) / safe, 0.0)
    return z, mean, sd


def ridge_by_key(
    df: DataFrame,
    inputs: tuple[str, ...],
    fit_split: str,
    key: str = "symbol",
    penalty: float = RIDGE_PENALTY,
    persist: bool = False,
    check_split: str | None = "validation",
) -> tuple[DataFrame, DataFrame]:
    """Fit one ridge model per key and score that key's rows.

    The model predicts the move ``next_close - close`` from inputs standardised
    with the fitting rows' mean and sample deviation; the forecast is
    ``close + move``. The penalty shrinks towards the naive forecast (tomorrow
    closes where today did), which keeps the model no worse than naive by much
    on short or noisy histories.

    Returns ``(scored, models)``: ``scored`` has ``key, date, split, close,
    next_close, prediction``; ``models`` one row per key with the
    standardisation statistics and coefficients. When rows of ``check_split``
    exist, the fitted move is scaled by the weight in [0, 1] that fits them
    best, so a model that does not help there falls back to the naive
    forecast. With ``persist`` the fitted
    output is kept for reuse by both; release it with :func:`release`.
    """
    cols = list(dict.fromkeys([key, "date", "split", "close", LABEL, *inputs]))
    scored_schema = StructType(
        [
            StructField(key, StringType()),
            StructField("date", df.schema["date"].dataType),
            StructField("split", StringType()),
            StructField("close", DoubleType()),
            StructField(LABEL, DoubleType()),
            StructField("prediction", DoubleType()),
        ]
    )
    model_schema = StructType(
        [
            StructField(key, StringType()),
            StructField("n_fit_rows", LongType()),
            StructField("inputs", ArrayType(StringType())),
            StructField("means", ArrayType(DoubleType())),
            StructField("sds", ArrayType(DoubleType())),
            StructField("coefs", ArrayType(DoubleType())),
            StructField("intercept", DoubleType()),
        ]
    )
    both_schema = StructType(
        [StructField("kind", StringType())]
        + [StructField(f.name, f.dataType) for f in scored_schema.fields if f.name != key]
        + [StructField(key, StringType())]
        + [StructField(f.name, f.dataType) for f in model_schema.fields if f.name != key]
    )
    names = [f.name for f in both_schema.fields]

    def fit_and_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
        x = pdf[list(inputs)].to_numpy(dtype="float64", na_value=0.0)
        close = pdf["close"].to_numpy(dtype="float64", na_value=0.0)
        y = pdf[LABEL].to_numpy(dtype="float64", na_value=np.nan)
        usable = ~np.isnan(y)
        training = (pdf["split"] == fit_split).to_numpy()
        fit_rows = training & usable
        z, mean, sd = _standardise_block(x, training)
        coef, intercept = _ridge_fit(z[fit_rows], (y - close)[fit_rows], penalty * max(int(fit_rows.sum()), 1))
        check = ((pdf["split"] == check_split).to_numpy() & usable) if check_split else np.zeros(len(y), bool)
        if check.any():
            # Shrink the predicted move towards 0 (tomorrow closes like today) by the weight in
            # [0, 1] that fits the held-out check rows best.
            move = (z @ coef + intercept)[check]
            actual = (y - close)[check]
            denom = float(move @ move)
            weight = min(max(float(move @ actual) / denom, 0.0), 1.0) if denom > 0 else 0.0
            coef, intercept = coef * weight, intercept * weight
        pred = close + z @ coef + intercept
        scored = pd.DataFrame(
            {
                "kind": "score",
                "date": pdf["date"],
                "split": pdf["split"],
                "close": close,
                LABEL: pdf[LABEL],
                "prediction": pred,
                key: pdf[key],
            }
        )
        model = pd.DataFrame(
            {
                "kind": ["model"],
                key: [pdf[key].iloc[0]],
                "n_fit_rows": [int(fit_rows.sum())],
                "inputs": [list(inputs)],
                "means": [mean.tolist()],
                "sds": [sd.tolist()],
                "coefs": [coef.tolist()],
                "intercept": [intercept],
            }
        )
        both = pd.concat([scored, model], ignore_index=True).reindex(columns=names)
        for c in ("inputs", "means", "sds", "coefs"):
            # Score rows carry no arrays: missing, not NaN.
            both[c] = both[c].astype(object).where(both[c].notna(), None)
        return both

    both = df.select(*cols).groupBy(key).applyInPandas(fit_and_score, both_schema)
    if persist:
        both = both.persist(StorageLevel.MEMORY_AND_DISK)
    scored = both.where(F.col("kind") == "score").select(*[f.name for f in scored_schema.fields])
    models = both.where(F.col("kind") == "model").select(*[f.name for f in model_schema.fields])
    scored._barwise_parents = [both] if persist else []
    return scored, models


def release(scored: DataFrame) -> None:
    """Drop the cached fit output behind a persisted :func:`ridge_by_key` result."""
    for parent in _persisted_parents(scored):
        parent.unpersist()


def _persisted_parents(df: DataFrame):
    return getattr(df, "_barwise_parents", [])


def score_with_coefficients(df: DataFrame, models: DataFrame, key: str = "symbol") -> DataFrame:
    """Score rows with a stored per-key ridge model: ``close + sum(z * coef) + intercept``.

    Rows of keys without a model get the naive forecast (their close). An input
    that the rows don't have counts as 0.
    """
    names = [c for c in MODEL_INPUTS + DATE_INPUTS if c in df.columns]
    terms = F.arrays_zip("inputs", "means", "sds", "coefs")

    def term(name: str) -> Column:
        return F.get(F.filter(terms, lambda t: t["inputs"] == name), F.lit(0))

    def part(t: Column, value: Column) -> Column:
        return F.when(t["sds"] > 0, (value - t["means"]) / t["sds"]).otherwise(F.lit(0.0)) * t["coefs"]

    # Each input's term is looked up once per model, so that a row takes plain arithmetic only.
    others = F.filter(terms, lambda t: ~t["inputs"].isin(names))
    laid_out = models.select(
        key, "intercept", *[term(c).alias(f"_term_{c}") for c in names],
        F.aggregate(others, F.lit(0.0), lambda total, t: total + part(t, F.lit(0.0))).alias("_term"),
    )
    dot = F.col("_term")
    for c in names:
        t = F.col(f"_term_{c}")
        dot = dot + F.when(t.isNotNull(), part(t, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))).otherwise(F.lit(0.0))
    pred = F.coalesce(F.col("close") + dot + F.col("intercept"), F.col("close"))
    scored = df.join(laid_out, key, "left").withColumn("prediction", pred)
    return scored.drop("intercept", "_term", *[f"_term_{c}" for c in names])


# --- pooled MLlib models -----------------------------------------------------------------------------


def pooled_inputs(df: DataFrame, stats: DataFrame, key: str = "symbol") -> DataFrame:
    """Inputs of the pooled model: per-symbol z-scores, date parts and how much the symbol's close spreads.

    The label is the move to the next close in units of that spread, so one model fits symbols of any price level, also
    at prices that its training rows never reached; :func:`pooled_forecast` maps it back.
    """
    z, sd = apply_stats(df, stats, MODEL_INPUTS, key), F.col("close__sd")
    spread = F.when(sd > 0, sd).otherwise(F.lit(0.0))
    return z.withColumn("close_sd", spread).withColumn("z_label", F.when(sd > 0, (F.col(LABEL) - F.col("close")) / sd))


POOLED_FEATURES = tuple(f"z_{c}" for c in MODEL_INPUTS) + DATE_INPUTS


def pooled_pipeline(kind: str = "linear", seed: int = 42):
    """Unfitted MLlib pipeline: assemble the pooled features and regress the z-scored label."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, LinearRegression

    assembler = VectorAssembler(inputCols=list(POOLED_FEATURES), outputCol="features", handleInvalid="keep")
    if kind == "linear":
        reg = LinearRegression(featuresCol="features", labelCol="z_label", predictionCol="z_pred", regParam=1e-3)
    elif kind == "gbt":
        reg = GBTRegressor(featuresCol="features", labelCol="z_label", predictionCol="z_pred", maxIter=30, maxDepth=4, seed=seed)
    else:
        raise ValueError(f"unknown pooled model kind: {kind!r}")
    return Pipeline(stages=[assembler, reg])


def pooled_forecast(scored: DataFrame) -> DataFrame:
    """Map the pooled model's output back to a price: the close and the forecast move. Without a spread it's the close."""
    return scored.withColumn("prediction", F.col("close") + F.col("close_sd") * F.col("z_pred"))


__all__ = [
    "apply_missing_policy",
    "chronological_split",
    "cutoff_split",
    "date_features",
    "random_split",
    "ridge_by_key",
    "score_with_coefficients",
    "split_metrics",
    "standardize",
]
