"""Takes exchanged prediction-log files into the log table, and judges what logs advised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import predictions as pred
from barwise.operators import team_logs
from barwise.plans import inputs
from barwise.plans.monitoring_job import write_quality_summary
from barwise.schemas import PREDICTION_LOG
from barwise.sources.sinks import new_run_dir
from barwise.sources.tables import read_table
from barwise.streaming.predictions import upsert_log


def import_team_logs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Import the exchanged log files; returns one row per log and date with the number of lines it had.

    Under ``folder``: ``log``, the keyed log table by team and model, into which accepted rows are merged (importing
    the same files again adds none), and ``rejected``, the last import's unusable lines as they were, with the reason.
    """
    folder, run = folder or new_run_dir(spark, "team_logs"), new_run_dir(spark, "imported")
    lines = read_table(spark, data_dir, "log_files")
    team_logs.with_reason(lines).where("reason is not null").write.mode("overwrite").parquet(f"{folder}/rejected")
    team_logs.one_answer_a_day(team_logs.accepted_lines(lines)).write.parquet(run)
    imported = spark.read.parquet(run)
    rows = imported.withColumn("date", F.date_format("date", "yyyy-MM-dd")).select(*[f.name for f in PREDICTION_LOG.fields])
    upsert_log(spark, rows, f"{folder}/log", new_run_dir(spark, "staged"))
    return imported.select(*pred.IDENTITY, "date", "close", "prediction", "signal", "copies")


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the buy, sell and hold signals of own and exchanged logs matched the next logged close."""
    columns = [*pred.IDENTITY, "date", "run_ts", "close", "signal"]
    lines = team_logs.accepted_lines(read_table(spark, data_dir, "log_files"))
    logged = pred.with_identity(inputs.prediction_log(spark, data_dir)).withColumn("date", pred.iso_date("date"))
    logged = logged.where(F.col("date").isNotNull()).select(*columns)
    return team_logs.signal_hit_rate(logged.union(team_logs.one_answer_a_day(lines).select(*columns)))


def best_pick_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and day, the stock its forecasts ranked best and the return that it then made."""
    return team_logs.best_picks(inputs.aligned_pairs(spark, data_dir))


def log_quality_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Most frequent values, label columns and duplicate rows of every log; ``folder`` is that of the monitoring tables."""
    return write_quality_summary(spark, inputs.prediction_log(spark, data_dir), folder or new_run_dir(spark, "monitoring"))
