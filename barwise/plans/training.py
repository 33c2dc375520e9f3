"""Training, evaluation and scoring jobs for next-close models.

* :func:`run_training` -- one ridge model per symbol on the published vendor A
  features with a chronological 70/15/15 split; records the runs, their
  metrics and the models (reloadable by run name).
* :func:`run_pooled_training` -- one MLlib model pooled over all symbols.
* :func:`holdout_evaluation` -- fit on history up to a cutoff, score the holdout.
* :func:`batch_score` -- score feature rows with a saved pooled model.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import model as mdl
from barwise.plans import inputs
from barwise.schemas import RUN_METRICS, RUNS
from barwise.sources.sinks import new_run_dir, path_exists, work_dir
from barwise.sources.tables import read_table

RIDGE_INPUTS = mdl.MODEL_INPUTS + mdl.DATE_INPUTS
METRIC_KEYS = ("symbol", "split")


def split_rows(features: DataFrame) -> DataFrame:
    """Labelled feature rows with the chronological split and the date inputs."""
    labelled = features.where(F.col("next_close").isNotNull())
    return mdl.date_features(labelled.withColumn("split", mdl.chronological_split()))


def stand_in_metrics(split: DataFrame) -> DataFrame:
    """Long-form error metrics per symbol and split of two forecasters that need no training.

    ``sma`` predicts the next close by the ten-bar average, ``close`` by today's close.
    """
    stand_ins = split.select(
        "symbol", "split", "next_close",
        F.explode(
            F.array(
                F.struct(F.lit("sma").alias("model"), F.col("sma").alias("prediction")),
                F.struct(F.lit("close").alias("model"), F.col("close").alias("prediction")),
            )
        ).alias("m"),
    ).select("symbol", "split", "next_close", "m.model", "m.prediction")
    keys = ("symbol", "model", "split")
    return mdl.metrics_long(mdl.split_metrics(stand_ins, keys), keys).select(
        "symbol", "model", "split", "metric", "value"
    )


def record_stand_in_metrics(spark: SparkSession, data_dir: str, split: DataFrame, store: str | None = None) -> DataFrame:
    """Compute the stand-in metrics, append them to the run-metrics table and return this run's rows."""
    store = store or model_store(spark, data_dir)
    started = run_timestamp()
    run_id = hashlib.sha256(f"stand_in|{started.isoformat()}|{id(split)}".encode()).hexdigest()[:32]
    metrics = stand_in_metrics(split)
    rows = metrics.select(
        F.lit(run_id).alias("run_id"), "symbol", "model", "split", "metric", F.lit(0).alias("step"), "value"
    )
    rows.write.mode("append").parquet(f"{store}/run_metrics")
    return (
        spark.read.schema(RUN_METRICS).parquet(f"{store}/run_metrics")
        .where(F.col("run_id") == run_id)
        .select("symbol", "model", "split", "metric", "value")
    )


def run_timestamp() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def run_names(tickers: DataFrame, symbols: DataFrame, model: str | Column, team: str, started: dt.datetime) -> DataFrame:
    """Run name ``<stock>_<model>_<team>_<yyyy-MM-dd_HH-mm-ss>`` per symbol.

    The stock is the company of the symbol's primary listing, or the symbol itself.
    """
    stamp = started.strftime("%Y-%m-%d_%H-%M-%S")
    company = tickers.where(F.col("primary_listing")).select("symbol", F.col("company").alias("_company"))
    named = symbols.join(company, "symbol", "left").withColumn("stock", F.coalesce("_company", "symbol")).drop("_company")
    run_name = F.concat_ws("_", F.col("stock"), F.lit(model), F.lit(team), F.lit(stamp))
    return named.withColumn("run_name", run_name)


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on the tables in ``data_dir`` are kept, apart from those of other data."""
    return f"{work_dir(spark)}/models/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def run_training(
    spark: SparkSession,
    data_dir: str,
    model: str = "ridge",
    team: str = "blue",
    store: str | None = None,
    features: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Fit, evaluate and record one model per symbol; returns the ``metrics`` and ``runs`` tables.

    Appends to the tables of models (reload one with :func:`load_symbol_model`),
    runs and run metrics under ``store``.
    """
    store = store or model_store(spark, data_dir)
    started = run_timestamp()
    features = features if features is not None else inputs.published_features(spark, data_dir)
    rows = split_rows(features)
    scored, models = mdl.ridge_by_key(rows, RIDGE_INPUTS, fit_split="train", persist=True)
    try:
        # A symbol without training rows has a model that forecasts today's close.
        runs = record_runs(spark, data_dir, store, models, model, team, started)
        path = f"{new_run_dir(spark, 'training')}/metrics"
        mdl.split_metrics(scored, METRIC_KEYS).write.parquet(path)
    finally:
        mdl.release(scored)
    metrics = spark.read.parquet(path)
    long = mdl.metrics_long(metrics, METRIC_KEYS).join(runs.select("symbol", "run_id", "model"), "symbol")
    append_metrics(long.withColumn("step", F.lit(0)), store)
    return {"metrics": metrics.select("symbol", "split", F.col("n").alias("n_rows"), "rmse", "mae"), "runs": runs}


def append_metrics(long: DataFrame, store: str) -> None:
    """Append (run_id, symbol, model, split, metric, step, value) rows to the run-metrics table."""
    long.select(*[F.col(f.name).cast(f.dataType) for f in RUN_METRICS.fields]).write.mode("append").parquet(f"{store}/run_metrics")


def record_runs(
    spark: SparkSession, data_dir: str, store: str, models: DataFrame, model: str | Column, team: str, started: dt.datetime
) -> DataFrame:
    """Append one run per symbol to the runs table, and its model to the table of models; return the runs.

    ``model`` names the model, or is a column of ``models`` that does.
    Models lie in one partition per training day, however many symbols there are.
    """
    counts = models.select("symbol", F.col("n_fit_rows").alias("n_train_rows"), F.lit(model).alias("model"))
    names = run_names(read_table(spark, data_dir, "tickers"), counts, F.col("model"), team, started)
    values = {
        "run_id": F.sha2(F.concat_ws("|", F.col("run_name"), F.lit(started.isoformat())), 256).substr(1, 32),
        "team": F.lit(team),
        "data_name": F.concat(F.lit("data_"), F.col("stock"), F.lit(".csv")),
        "run_ts": F.lit(started),
    }
    path = f"{new_run_dir(spark, 'runs')}/runs"
    names.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in RUNS.fields]).write.parquet(path)
    runs = spark.read.schema(RUNS).parquet(path)
    named = models.join(runs.select("symbol", "run_name", "run_id"), "symbol").withColumn("run_date", _run_date(F.col("run_name")))
    named.write.mode("append").partitionBy("run_date").parquet(f"{store}/symbol_models")
    runs.write.mode("append").parquet(f"{store}/runs")
    return runs


def _run_date(run_name: Column) -> Column:
    """The day in the timestamp that ends every run name."""
    return F.substring(run_name, -19, 10).cast("date")


def load_symbol_model(spark: SparkSession, data_dir: str, run_name: str, store: str | None = None) -> DataFrame:
    """The stored coefficients of one run, found by its run name; only the models of its day are read."""
    store = store or model_store(spark, data_dir)
    models = spark.read.parquet(f"{store}/symbol_models")
    return models.where((F.col("run_date") == _run_date(F.lit(run_name))) & (F.col("run_name") == run_name)).drop("run_date")


def latest_symbol_models(
    spark: SparkSession, data_dir: str, store: str | None = None, model: str = "ridge", team: str = "blue"
) -> DataFrame | None:
    """The newest model of every symbol trained on this data under these names, or None if there is none."""
    store = store or model_store(spark, data_dir)
    if not path_exists(spark, f"{store}/symbol_models"):
        return None
    runs = spark.read.schema(RUNS).parquet(f"{store}/runs").where((F.col("model") == model) & (F.col("team") == team))
    if runs.isEmpty():
        return None
    newest = runs.groupBy("symbol").agg(F.max(F.struct("run_ts", "run_name"))["run_name"].alias("run_name"))
    newest = newest.withColumn("run_date", _run_date(F.col("run_name")))
    return spark.read.parquet(f"{store}/symbol_models").join(newest, ["symbol", "run_name", "run_date"]).drop("run_date")


def symbol_models(
    spark: SparkSession, data_dir: str, model: str = "ridge", team: str = "blue", features: DataFrame | None = None
) -> DataFrame:
    """The newest model of every symbol under these names, trained first if there is none; no rows without symbols."""
    names = {"model": model, "team": team}
    found = latest_symbol_models(spark, data_dir, **names)
    if found is None:
        run_training(spark, data_dir, **names, features=features)
        found = latest_symbol_models(spark, data_dir, **names)
    if found is None:
        fields = "symbol string, inputs array<string>, means array<double>, sds array<double>, coefs array<double>, intercept double"
        found = spark.createDataFrame([], fields)
    return found


# --- pooled models -------------------------------------------------------------------------------------


def pooled_rows(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with pooled-model inputs, and the per-symbol training statistics used to build them."""
    rows = split_rows(features)
    stats = mdl.fit_stats(rows, mdl.MODEL_INPUTS)
    return mdl.pooled_inputs(rows, stats), stats


def run_pooled_training(
    spark: SparkSession,
    data_dir: str,
    kind: str = "linear",
    store: str | None = None,
    features: DataFrame | None = None,
) -> DataFrame:
    """Fit one pooled model on the training rows, save it, and return rmse and mae per split."""
    store = store or model_store(spark, data_dir)
    features = features if features is not None else inputs.published_features(spark, data_dir)
    rows, stats = pooled_rows(features)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Closes of a symbol whose training closes are all equal have no scale to learn on.
        train = rows.where((F.col("split") == "train") & F.col("z_label").isNotNull())
        fitted = mdl.pooled_pipeline(kind).fit(train)
        path = f"{store}/pooled_{kind}"
        fitted.write().overwrite().save(f"{path}/pipeline")
        stats.write.mode("overwrite").parquet(f"{path}/stats")
        scored = mdl.pooled_forecast(fitted.transform(rows))
        metrics = mdl.split_metrics(scored, ("split",)).select("split", F.col("n").alias("n_rows"), "rmse", "mae")
        metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{path}/metrics")


def batch_score(spark: SparkSession, data_dir: str, kind: str = "linear", store: str | None = None) -> DataFrame:
    """Score every published feature row with the saved pooled model (trained first if none is saved)."""
    from pyspark.ml import PipelineModel

    store = store or model_store(spark, data_dir)
    path = f"{store}/pooled_{kind}"
    features = inputs.published_features(spark, data_dir)
    if not path_exists(spark, f"{path}/pipeline"):
        # Training and scoring read the same rows, so they are built once.
        built = f"{new_run_dir(spark, 'batch_score')}/features"
        features.write.parquet(built)
        features = spark.read.schema(features.schema).parquet(built)
        run_pooled_training(spark, data_dir, kind=kind, store=store, features=features)
    fitted = PipelineModel.load(f"{path}/pipeline")
    stats = spark.read.parquet(f"{path}/stats")
    features = mdl.date_features(features)
    scored = mdl.pooled_forecast(fitted.transform(mdl.pooled_inputs(features, stats)))
    return scored.select("symbol", "date", "close", "prediction", *[c for c in features.columns if c not in ("symbol", "date", "close")])


# --- holdout evaluation -------------------------------------------------------------------------------


def holdout_evaluation(features: DataFrame, cutoff) -> DataFrame:
    """Fit per-symbol models on history up to ``cutoff`` and measure them on the later holdout."""
    sides = mdl.cutoff_split(features, cutoff).where(F.col("next_close").isNotNull())
    rows = mdl.date_features(sides.withColumn("split", F.col("side")))
    scored, _ = mdl.ridge_by_key(rows, RIDGE_INPUTS, fit_split="history")
    holdout = scored.where(F.col("split") == "holdout")
    e = F.col("prediction") - F.col("next_close")
    naive = F.col("close") - F.col("next_close")
    return holdout.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )
