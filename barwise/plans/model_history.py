"""How models develop: from step to step of their training, and from year to year of new data."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import learning
from barwise.plans import inputs
from barwise.plans.training import RIDGE_INPUTS, append_metrics, model_store, record_runs, run_timestamp, split_rows
from barwise.sources.sinks import new_run_dir

#: Rows that a year's model needs to learn from.
LEAST_ROWS = 1000


def training_curves(spark: SparkSession, data_dir: str, model: str = "stepwise", team: str = "blue", store: str | None = None) -> DataFrame:
    """Errors of each symbol's next-close model after every training step, on training, validation and test rows.

    The models of the last step are saved and their runs recorded; every value goes to the run-metrics table.
    """
    store, started = store or model_store(spark, data_dir), run_timestamp()
    path = f"{new_run_dir(spark, 'training_curves')}/fitted"
    learning.fit_in_steps(split_rows(inputs.published_features(spark, data_dir)), RIDGE_INPUTS).write.parquet(path)
    fitted = spark.read.parquet(path)
    runs = record_runs(spark, data_dir, store, fitted.drop("curve"), model, team, started)
    curve = fitted.select("symbol", F.explode("curve").alias("c")).select("symbol", "c.*")
    values = F.explode(F.create_map(F.lit("rmse"), "rmse", F.lit("mae"), "mae")).alias("metric", "value")
    long = curve.select("symbol", "split", "step", values).join(runs.select("symbol", "run_id", "model"), "symbol")
    append_metrics(long, store)
    return curve


#: Penalties that are tried, by name.
SETTINGS = {f"ridge{p:g}": p for p in (0.01, 0.1, 1.0, 10.0, 1000.0)}


def tune_next_close_model(spark: SparkSession, data_dir: str, team: str = "blue", store: str | None = None) -> DataFrame:
    """Errors of every symbol's next-close model under each setting, and which one its validation rows choose.

    The chosen models are saved and their runs recorded under the setting's name; all errors go to the run-metrics table.
    """
    store, started = store or model_store(spark, data_dir), run_timestamp()
    path = f"{new_run_dir(spark, 'tuning')}/fitted"
    learning.fit_settings(split_rows(inputs.published_features(spark, data_dir)), RIDGE_INPUTS, SETTINGS).write.parquet(path)
    fitted = spark.read.parquet(path)
    result = fitted.select("symbol", "setting", "n_validation", "validation_rmse", "test_rmse", "chosen")
    chosen = fitted.where("chosen").drop(*[c for c in result.columns if c not in ("symbol", "setting")])
    runs = record_runs(spark, data_dir, store, chosen, F.col("setting"), team, started)
    errors = F.explode(F.create_map(F.lit("validation"), "validation_rmse", F.lit("test"), "test_rmse")).alias("split", "value")
    long = result.select("symbol", F.col("setting").alias("model"), errors).join(runs.select("symbol", "run_id"), "symbol")
    append_metrics(long.withColumns({"metric": F.lit("rmse"), "step": F.lit(0)}), store)
    return result


def _relative(c: str) -> Column:
    """A price as its distance from the close, in shares of it; 0 where there is no close to compare with."""
    return F.when(F.col("close") > 0, F.greatest(F.lit(-0.5), F.least(F.lit(0.5), F.col(c) / F.col("close") - 1))).otherwise(0.0)


def yearly_inputs() -> dict[str, Column]:
    """Inputs that mean the same for all symbols and years."""
    return {c: _relative(c) for c in ("open", "high", "low", "sma", "ema", "dema")} | {"rsi": F.col("rsi") / 100 - 0.5}


def walk_forward(features: DataFrame, least_rows: int = LEAST_ROWS) -> DataFrame:
    """Errors of each year's forecasts by a model that only earlier years taught, beside those of today's close.

    ``features`` are feature rows with their next close. A row teaches the models of all years after the one its next
    bar lies in. Training sums are added up by that year, once for all models.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    known = F.year(F.lead("date").over(by_date))
    rows = features.withColumns({"known": known, "year": F.year("date")}).where(F.col("next_close").isNotNull())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    asked = yearly_inputs()
    sums = learning.product_sums(rows, ["known"], asked, _relative("next_close")).orderBy("known").collect()  # one row a year
    models = []
    for (year,) in rows.select("year").distinct().orderBy("year").collect():
        past = [r for r in sums if r["known"] < year]
        n = sum(r["n"] for r in past)
        if n >= least_rows:
            models.append((year, n, learning.solve(np.sum([r["sums"] for r in past], axis=0), len(asked)).tolist()))
    taught = rows.sparkSession.createDataFrame(models, "year int, n_train long, coefs array<double>")
    values = [*asked.values(), F.lit(1.0)]
    move = sum((F.get("coefs", F.lit(i)) * v for i, v in enumerate(values[1:], 1)), F.get("coefs", F.lit(0)) * values[0])
    error = F.col("close") * (1 + move) - F.col("next_close")
    naive = F.col("close") - F.col("next_close")
    scored = rows.join(taught, "year").select("year", "n_train", "symbol", error.alias("e"), naive.alias("naive"))
    total = lambda c: F.sum(c).alias(c)
    by_symbol = scored.withColumns({"e2": F.col("e") ** 2, "abs": F.abs("e"), "naive2": F.col("naive") ** 2}).groupBy(
        "year", "n_train", "symbol"
    ).agg(F.count("*").alias("rows"), total("e2"), total("abs"), total("naive2"))
    n = F.sum("rows")
    return by_symbol.groupBy("year", "n_train").agg(
        n.alias("n_rows"), F.count("*").alias("n_symbols"), F.sqrt(F.sum("e2") / n).alias("rmse"),
        (F.sum("abs") / n).alias("mae"), F.sqrt(F.sum("naive2") / n).alias("naive_rmse"),
    ).select("year", "n_train", "n_rows", "n_symbols", "rmse", "mae", "naive_rmse")


def walk_forward_evaluation(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Trains the next-close model anew for every year on earlier data alone, and measures it on that year."""
    store, started = store or model_store(spark, data_dir), run_timestamp()
    path = f"{new_run_dir(spark, 'walk_forward')}/years"
    walk_forward(inputs.published_features(spark, data_dir)).write.parquet(path)
    years = spark.read.parquet(path)
    run_id = hashlib.sha256(f"walk_forward|{path}|{started.isoformat()}".encode()).hexdigest()[:32]
    named = [x for c in ("n_train", "n_rows", "rmse", "mae", "naive_rmse") for x in (F.lit(c), F.col(c).cast("double"))]
    long = years.select(F.col("year").cast("string").alias("split"), F.explode(F.create_map(*named)).alias("metric", "value"))
    constants = {"run_id": F.lit(run_id), "symbol": F.lit(None).cast("string"), "model": F.lit("walk_forward"), "step": F.lit(0)}
    append_metrics(long.withColumns(constants), store)
    return years
