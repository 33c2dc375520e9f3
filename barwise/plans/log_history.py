"""The values of every prediction log month by month, kept up to date from the months that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import monitoring as mon
from barwise.operators import predictions as pred
from barwise.plans import inputs
from barwise.sources.sinks import new_run_dir, overwrite_partitions

#: Values that a sketch holds exactly; beyond them, ranks are off by far less than one in a hundred.
SKETCH = 4096
MONTHS = "stock string, model string, team string, column_name string, n_new long, low double, high double, sketch binary, month date"


def month_sketches(rows: DataFrame) -> DataFrame:
    """Per log, numeric column and month: values, extremes and a quantile sketch. All of them can be merged."""
    v, keys = F.col("value"), [*pred.IDENTITY, "column_name", "month"]
    long = mon.long_numeric(rows.withColumn("month", F.trunc("date", "month")), keep=("month",))
    return long.groupBy(*keys).agg(
        F.count(v).alias("n_new"), F.min(v).alias("low"), F.max(v).alias("high"), F.kll_sketch_agg_double(v, SKETCH).alias("sketch")
    )


def history(months: DataFrame) -> DataFrame:
    """The profile of each log up to the end of each of its months, from the months' sketches alone."""
    past = Window.partitionBy(*pred.IDENTITY, "column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = months.withColumns(
        {
            "n_total": F.sum("n_new").over(past), "min_value": F.min("low").over(past), "max_value": F.max("high").over(past),
            "merged": F.kll_merge_agg_double(F.when(F.col("n_new") > 0, F.col("sketch")), SKETCH).over(past),
        }
    )
    quantile = lambda q: F.when(F.col("n_total") > 0, F.kll_sketch_get_quantile_double("merged", F.lit(q)))
    return merged.select(
        *pred.IDENTITY, "column_name", "month", "n_new", "n_total", "min_value",
        quantile(0.25).alias("p25"), quantile(0.5).alias("median"), quantile(0.75).alias("p75"), "max_value",
    )


def log_profile_history(spark: SparkSession, data_dir: str, folder: str | None = None, new_rows: DataFrame | None = None) -> DataFrame:
    """How the values of each log developed: counts, extremes and quartiles up to the end of each month.

    The months' sketches are kept in ``folder``, one partition a month. A refresh names the log rows that are ``new_rows``
    since the last one; it reads the log of their months only, reruns of earlier days included.
    """
    path = f"{folder or new_run_dir(spark, 'log_history')}/months"
    log = inputs.prediction_log(spark, data_dir)
    if new_rows is not None:
        month = F.trunc(pred.iso_date("date"), "month")
        months = [r[0] for r in new_rows.select(month).distinct().dropna().collect()]  # as many as the calendar has
        first, last = min(months, default=None), max(months, default=None)
        log = log.where(F.col("date").between(F.lit(first).cast("string"), F.concat(F.lit(last).cast("string").substr(1, 8), F.lit("31"))))
        log = log.where(month.isin(months))
    overwrite_partitions(month_sketches(pred.dedup_log(log)), path, ["month"])
    return history(spark.read.schema(MONTHS).parquet(path))
