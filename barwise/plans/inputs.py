"""Derived inputs shared by the jobs, each built from the landed tables under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as bar_ops
from barwise.operators import features as feat
from barwise.operators import predictions as pred
from barwise.sources.tables import read_table


def raw_vendor_a(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, "vendor_a_bars")
    if symbols is not None:
        raw = raw.where(F.col("symbol").isin(*sorted(set(symbols))))
    return raw


def current_bars(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Vendor A deliveries merged to one current bar per (symbol, date)."""
    return bar_ops.latest_bars(raw_vendor_a(spark, data_dir, symbols))


def vendor_wide(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, "vendor_indicators")
    if symbols is not None:
        raw = raw.where(F.col("symbol").isin(*sorted(set(symbols))))
    return feat.vendor_indicators_wide(raw)


def gated_features(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Feature rows of every symbol with the publish verdict (``accepted``, ``reason``)."""
    return feat.build_features(current_bars(spark, data_dir, symbols), vendor_wide(spark, data_dir, symbols))


def published_features(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Feature rows of the symbols the publish gate accepts."""
    return gated_features(spark, data_dir, symbols).where(F.col("accepted")).select(*feat.FEATURE_COLUMNS)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published feature rows that have a next close to learn from."""
    return published_features(spark, data_dir).where(F.col("next_close").isNotNull())


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def deduped_log(spark: SparkSession, data_dir: str, keep: tuple[str, ...] | None = None) -> DataFrame:
    return pred.dedup_log(prediction_log(spark, data_dir), keep=keep)


# Log columns the alignment-based reports need from each row.
ALIGN_COLUMNS = ("source_file", "run_ts", "close", "prediction", "signal", "volume", "rsi", "sma")


def aligned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned (prediction, next logged close) pairs with a prediction and their error."""
    deduped = deduped_log(spark, data_dir, keep=ALIGN_COLUMNS)
    return pred.scored_pairs(pred.align(deduped, carry=("volume", "rsi", "sma")))
