"""Catches up on missed scoring runs: forecasts for every bar that a prediction log should hold but doesn't."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import iso_date
from barwise.operators import predictions as pred
from barwise.plans import inputs
from barwise.plans.scoring import append_to_log, as_log_rows, read_log
from barwise.plans.training import batch_score
from barwise.sources.sinks import new_run_dir, path_exists
from barwise.sources.tables import read_table


def missed_bars(log: DataFrame, tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Each forecasting log's bars (symbol, date) after its first logged date that it hasn't logged.

    Logs without a symbol or without any forecast are left out. ``source_file`` is one that belongs to the log.
    """
    named = pred.with_identity(log).withColumn("date", iso_date("date"))
    named = pred.with_symbol(named.where(F.col("date").isNotNull()), tickers)
    logs = named.groupBy(*pred.IDENTITY, "symbol").agg(
        F.min("date").alias("first"), F.min("source_file").alias("source_file"), F.count("prediction").alias("n")
    )
    due = logs.where("n > 0").join(bars, "symbol").where(F.col("date") > F.col("first")).drop("first", "n")
    logged = named.select(*pred.IDENTITY, "date").distinct()
    same = [due[c].eqNullSafe(logged[c]) for c in (*pred.IDENTITY, "date")]
    return due.join(logged, same, "left_anti")


def backfill_missed_predictions(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Score the bars that each log missed with the saved pooled model, and append the forecasts to the log table.

    The table at ``log_path``, a new one by default, continues the landed log: a rerun with the same one appends nothing.
    """
    log_path = log_path or f"{new_run_dir(spark, 'backfill')}/prediction_log"
    log = landed = inputs.prediction_log(spark, data_dir)
    if path_exists(spark, log_path):
        log = landed.unionByName(read_log(spark, log_path).select(*landed.columns))
    scored = batch_score(spark, data_dir)
    missed = missed_bars(log, read_table(spark, data_dir, "tickers"), scored)
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    appended = append_to_log(spark, as_log_rows(missed, run_ts), log_path, landed=landed)
    rows = pred.with_symbol(pred.with_identity(appended), read_table(spark, data_dir, "tickers"))
    return rows.select(*pred.IDENTITY, "symbol", F.to_date("date").alias("date"), "close", "prediction")
