"""Bars: merging vendor deliveries into one current bar per symbol and trading day.

Vendor A delivers overlapping windows of one symbol's history many times over;
the same (symbol, date) arrives in several deliveries, sometimes revised. One
symbol may hold a large share of all delivered rows, so every reduction here
groups by (symbol, date) or finer, with map-side partial aggregation, and never
shuffles raw rows by symbol alone. After the merge a symbol holds at most one
row per trading day, which bounds every per-symbol window downstream.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import iso_date, nan_to_null, utc_date

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUES = ("open", "high", "low", "close", "volume")


def clean_vendor_a(raw: DataFrame) -> DataFrame:
    """Vendor A rows with a valid trading date, the date parsed, NaN values as null."""
    return raw.select(
        "fetch_id",
        "fetched_at",
        "symbol",
        iso_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in BAR_VALUES],
    ).where(F.col("date").isNotNull())


def latest_bars(raw: DataFrame) -> DataFrame:
    """One current bar per (symbol, date): the latest delivery wins.

    Order: latest ``fetched_at``, then larger ``fetch_id``, then larger close
    (nulls lowest); the remaining values only break exact ties, so the result
    does not depend on delivery order or repeats. Rows with an invalid date are
    left out; symbols are compared exactly.
    """
    winner = F.max(F.struct("fetched_at", "fetch_id", "close", "open", "high", "low", "volume"))
    return (
        clean_vendor_a(raw)
        .groupBy("symbol", "date")
        .agg(winner.alias("w"))
        .select(
            "symbol",
            "date",
            *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
            F.col("w.fetch_id").alias("fetch_id"),
            F.col("w.fetched_at").alias("fetched_at"),
        )
    )


def date_validation(raw: DataFrame) -> DataFrame:
    """Per symbol: rows, rows whose date is not a valid ``yyyy-MM-dd`` calendar date, and a verdict."""
    return (
        raw.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(iso_date("date").isNull()).alias("n_invalid_dates"),
        )
        .withColumn("all_valid", F.col("n_invalid_dates") == 0)
    )


def revision_audit(raw: DataFrame) -> DataFrame:
    """Bars whose values changed between deliveries, with the first and last delivered close and volume.

    Delivery order is ``fetched_at`` then ``fetch_id``; within one delivery the
    larger close counts as the later version.
    """
    bars = clean_vendor_a(raw)
    version = F.struct(*BAR_VALUES)
    # Earliest delivery first; inside it the larger close, nulls last.
    first = F.min(
        F.struct(
            "fetched_at", "fetch_id", F.col("close").isNull().alias("close_missing"),
            (-F.col("close")).alias("neg_close"), "close", "volume",
        )
    )
    last = F.max(F.struct("fetched_at", "fetch_id", "close", "volume"))
    return (
        bars.groupBy("symbol", "date")
        .agg(
            F.count_distinct("fetch_id").alias("n_deliveries"),
            F.count_distinct(version).alias("n_versions"),
            first.alias("f"),
            last.alias("l"),
        )
        .where(F.col("n_versions") > 1)
        .select(
            "symbol",
            "date",
            "n_deliveries",
            "n_versions",
            F.col("f.close").alias("first_close"),
            F.col("l.close").alias("last_close"),
            F.col("f.volume").alias("first_volume"),
            F.col("l.volume").alias("last_volume"),
            (F.col("l.close") - F.col("f.close")).alias("close_change"),
        )
    )


def canonical_vendor_b(raw: DataFrame) -> DataFrame:
    """Vendor B's layout as canonical daily bars, one row per (symbol, date).

    The trading date is the UTC calendar date of the bar's timestamp. Repeated
    rows collapse; if rows for a day still differ, the larger close wins, then
    larger volume, then larger trade count (nulls lowest). ``copies`` counts the
    input rows of the day.
    """
    winner = F.max(F.struct("close", "volume", "trade_count", "open", "high", "low", "vwap"))
    return (
        raw.withColumn("date", utc_date("timestamp"))
        .groupBy("symbol", "date")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("copies"))
        .select(
            "symbol",
            "date",
            *[F.col(f"w.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "trade_count", "vwap")],
            "copies",
        )
    )


def close_reconciliation(bars_a: DataFrame, bars_b: DataFrame, tol: float = 0.001) -> DataFrame:
    """(symbol, date) pairs where the two vendors' closes differ by more than ``tol`` relative to vendor B."""
    a = bars_a.select("symbol", "date", F.col("close").alias("close_a")).where(F.col("close_a").isNotNull())
    b = bars_b.select("symbol", "date", F.col("close").alias("close_b")).where(F.col("close_b").isNotNull())
    rel = F.try_divide(F.abs(F.col("close_a") - F.col("close_b")), F.abs(F.col("close_b")))
    return (
        a.join(b, ["symbol", "date"])
        .withColumn("rel_diff", rel)
        .where((F.col("rel_diff") > tol) | F.col("rel_diff").isNull())
    )


def symbol_coverage(raw: DataFrame, bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per symbol in the symbol dimension or in the bars: history span, bar and delivery counts."""
    bar_stats = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
    )
    fetches = raw.groupBy("symbol").agg(F.count_distinct("fetch_id").alias("n_fetches"))
    dim = tickers.select("symbol", "company", F.lit(True).alias("in_tickers"))
    return (
        dim.join(bar_stats, "symbol", "full")
        .join(fetches, "symbol", "left")
        .select(
            "symbol",
            "company",
            F.coalesce("in_tickers", F.lit(False)).alias("in_tickers"),
            "first_date",
            "last_date",
            F.coalesce("n_bars", F.lit(0)).alias("n_bars"),
            F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"),
            F.coalesce("n_null_close", F.lit(0)).alias("n_null_close"),
        )
    )


def backfill_ranges(tickers: DataFrame, horizon: date = date(2026, 12, 31), days: int = 1000) -> DataFrame:
    """Request ranges covering each symbol's listing period, at most ``days + 1`` calendar days each.

    The period runs from ``listed_on`` to the day before ``delisted_on``, or to
    ``horizon`` while listed. Each range starts the day after the previous one
    ends, and the last one ends on the period's end even if it is a single day.
    """
    step = days + 1
    start = F.col("listed_on")
    end = F.coalesce(F.date_sub("delisted_on", 1), F.lit(horizon))
    periods = tickers.select("symbol", start.alias("start"), end.alias("end")).where(F.col("end") >= F.col("start"))
    k = F.explode(F.sequence(F.lit(0), F.floor(F.datediff("end", "start") / step).cast("int")))
    return (
        periods.select("symbol", "start", "end", k.alias("k"))
        .select(
            "symbol",
            F.date_add("start", F.col("k") * step).alias("chunk_start"),
            F.least(F.date_add("start", F.col("k") * step + days), F.col("end")).alias("chunk_end"),
            (F.col("k") + 1).cast("int").alias("chunk_no"),
        )
    )
