"""Streaming intake of vendor A deliveries: validation, quarantine and the keyed current-bars table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import iso_date
from barwise.operators.bars import PRICE_COLUMNS, clean_vendor_a
from barwise.streaming.upsert import upsert

BAR_KEY = ["symbol", "date"]
# The latest delivery wins: fetched_at, then fetch_id, then the larger close.
BAR_ORDER = ["fetched_at", "fetch_id", "close"]
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "fetch_id", "fetched_at")
BARS = (
    "symbol string, date date, open double, high double, low double, close double, volume double, "
    "fetch_id long, fetched_at timestamp"
)
QUARANTINE_COLUMNS = ("fetch_id", "symbol", "raw_date", "reason")


def rejection_reason() -> Column:
    """First failing check of a landed row, or null when it is usable.

    In order: 'bad_date' (not exactly a valid yyyy-MM-dd date), 'missing_price'
    (a price null or NaN), 'zero_price' (a price 0), 'high_below_low'.
    """
    missing = F.lit(False)
    zero = F.lit(False)
    for c in PRICE_COLUMNS:
        missing = missing | F.col(c).isNull() | F.isnan(c)
        zero = zero | (F.col(c) == 0)
    return (
        F.when(iso_date("date").isNull(), F.lit("bad_date"))
        .when(missing, F.lit("missing_price"))
        .when(zero, F.lit("zero_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    )


def bar_rows(batch: DataFrame) -> DataFrame:
    """Landed rows as keyed bar rows (valid dates only, NaN as null)."""
    return clean_vendor_a(batch).select(*BAR_COLUMNS)


def upsert_bars(spark: SparkSession, rows: DataFrame, table: str, staging: str) -> None:
    """Merge bar rows into the current-bars table, bucketed by symbol."""
    upsert(spark, rows, table, BAR_KEY, BAR_ORDER, ["symbol"], staging)


def run_bars_upsert(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Merge every arriving delivery into ``<out_root>/bars`` until the available input is consumed."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_bars(spark, bar_rows(batch), f"{out_root}/bars", f"{checkpoint}/staged/{batch_id}")

    (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_bar_validation(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Quarantine unusable rows with their reason and forward good rows to the bars merge.

    Quarantined rows land in ``<out_root>/quarantine/batch=<id>``, so a
    replayed batch rewrites its own folder; the merge is idempotent.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", rejection_reason()).persist()
        try:
            tagged.where(F.col("reason").isNotNull()).select(
                "fetch_id", "symbol", F.col("date").alias("raw_date"), "reason"
            ).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}")
            good = tagged.where(F.col("reason").isNull()).drop("reason")
            upsert_bars(spark, bar_rows(good), f"{out_root}/bars", f"{checkpoint}/staged/{batch_id}")
        finally:
            tagged.unpersist()

    (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_bars(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(BARS).parquet(f"{out_root}/bars").select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.option("basePath", f"{out_root}/quarantine").parquet(f"{out_root}/quarantine/batch=*").select(
        *QUARANTINE_COLUMNS
    )


__all__ = ["read_bars", "read_quarantine", "run_bar_validation", "run_bars_upsert"]
