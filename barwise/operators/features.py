"""Feature tables: bars joined with indicators, labelled for training and gated for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import advice_label, direction_label, iso_date
from barwise.operators import indicators as ind
from barwise.operators.bars import BAR_VALUES
from barwise.operators.quality import PRICE_RANGE, with_gate

# The vendor's indicator names and the feature columns they fill.
VENDOR_INDICATOR_COLUMNS = {"RSI": "rsi", "SMA": "sma", "EMA": "ema", "DEMA": "dema"}
INDICATOR_COLUMNS = ("rsi", "sma", "ema", "dema")

FEATURE_COLUMNS = (
    "symbol", "date", "open", "high", "low", "close", "volume",
    "rsi", "sma", "ema", "dema", "change", "direction", "advice", "next_close",
)


def vendor_indicators_wide(raw: DataFrame) -> DataFrame:
    """One row per (symbol, day) with the vendor's rsi, sma, ema and dema.

    Per (symbol, date, indicator) the latest delivery wins (``fetched_at``,
    then ``fetch_id``, then the larger value, nulls lowest). Indicator names
    match ignoring case and surrounding spaces; others are ignored.
    """
    name = F.upper(F.trim("indicator"))
    rows = raw.select(
        "symbol",
        iso_date("date").alias("date"),
        name.alias("indicator"),
        F.struct("fetched_at", "fetch_id", "value").alias("v"),
    ).where(F.col("date").isNotNull() & F.col("indicator").isin(*VENDOR_INDICATOR_COLUMNS))
    picks = [
        F.max(F.when(F.col("indicator") == vendor, F.col("v"))).alias(col)
        for vendor, col in VENDOR_INDICATOR_COLUMNS.items()
    ]
    return rows.groupBy("symbol", "date").agg(*picks).select(
        "symbol", "date", *[F.col(f"{c}.value").alias(c) for c in INDICATOR_COLUMNS]
    )


def bars_with_vendor_indicators(bars: DataFrame, wide: DataFrame) -> DataFrame:
    """Each current bar with the vendor's indicator values for that day; no filling."""
    return bars.select("symbol", "date", *BAR_VALUES).join(wide, ["symbol", "date"], "left")


def daily_change_labels(bars: DataFrame) -> DataFrame:
    """Intraday change with direction and advice, after missing open and close become 0."""
    change = F.coalesce("close", F.lit(0.0)) - F.coalesce("open", F.lit(0.0))
    return (
        bars.withColumn("change", change)
        .withColumn("direction", direction_label("change"))
        .withColumn("advice", advice_label("direction"))
    )


def labelled_features(
    joined: DataFrame,
    fill: float | None = 0.0,
    checks: tuple[str, ...] = ("range", "nonzero"),
    bounds: tuple[float, float] = PRICE_RANGE,
) -> DataFrame:
    """Fill gaps, derive change, direction, advice and next close, and attach the publish verdict.

    ``joined`` holds bars and indicator columns. With ``fill`` set, missing
    prices, volume and indicators become that value before the labels are
    derived (the newest bar's ``next_close`` stays null). One window pass per
    symbol computes the label and the gate.
    """
    filled = joined
    if fill is not None:
        filled = joined.na.fill(fill, subset=[*BAR_VALUES, *INDICATOR_COLUMNS])
    change = F.col("close") - F.col("open")
    labelled = (
        filled.withColumn("change", change)
        .withColumn("direction", direction_label("change"))
        .withColumn("advice", advice_label("direction"))
        .withColumn("next_close", ind.next_value("close"))
    )
    return with_gate(labelled, checks=checks, bounds=bounds)


def build_features(
    bars: DataFrame,
    wide: DataFrame,
    fill: float | None = 0.0,
    checks: tuple[str, ...] = ("range", "nonzero"),
) -> DataFrame:
    """Gated feature rows of every symbol: feature columns plus ``accepted`` and ``reason``."""
    joined = bars_with_vendor_indicators(bars, wide)
    return labelled_features(joined, fill=fill, checks=checks).select(*FEATURE_COLUMNS, "accepted", "reason")


def build_features_from_closes(bars: DataFrame, checks: tuple[str, ...] = ("range", "nonzero")) -> DataFrame:
    """Features of canonical vendor B bars, with indicators computed from the closes; nulls are kept.

    sma(10), ema(10), dema(10) and the up-day ratio(14) are computed per
    symbol; the gate counts missing prices as 0.
    """
    w = ind.series_window()
    change = F.col("close") - F.col("open")
    with_windows = (
        bars.withColumn("sma", ind.sma())
        .withColumn("up_day_ratio", ind.up_day_ratio())
        .withColumn("next_close", F.lead("close").over(w))
        .withColumn("change", change)
        .withColumn("direction", direction_label("change"))
        .withColumn("advice", advice_label("direction"))
    )
    gated = with_gate(with_windows, checks=checks)
    recursive = ind.with_recursive_indicators(gated, which=("ema", "dema"))
    return recursive.select(
        "symbol", "date", "open", "high", "low", "close", "volume", "trade_count", "vwap",
        "sma", "ema", "dema", "up_day_ratio", "change", "direction", "advice", "next_close",
        "accepted", "reason",
    )


def indicator_series(bars: DataFrame) -> DataFrame:
    """sma, ema, dema and rsi of every bar's close, computed from the bars alone."""
    with_sma = bars.withColumn("sma", ind.sma())
    return ind.with_recursive_indicators(with_sma)


def vendor_indicator_check(wide: DataFrame, bars: DataFrame) -> DataFrame:
    """How far the vendor's SMA and EMA are from values computed from the current bars.

    One row per (symbol, indicator) over days where both values exist.
    """
    computed = ind.with_recursive_indicators(
        bars.select("symbol", "date", "close").withColumn("sma", ind.sma()), which=("ema",)
    ).select("symbol", "date", F.col("sma").alias("sma_c"), F.col("ema").alias("ema_c"))
    pairs = wide.select("symbol", "date", "sma", "ema").join(computed, ["symbol", "date"])
    long = pairs.select(
        "symbol",
        F.explode(
            F.array(
                F.struct(F.lit("SMA").alias("indicator"), F.abs(F.col("sma") - F.col("sma_c")).alias("d")),
                F.struct(F.lit("EMA").alias("indicator"), F.abs(F.col("ema") - F.col("ema_c")).alias("d")),
            )
        ).alias("x"),
    ).select("symbol", "x.indicator", "x.d").where(F.col("d").isNotNull())
    return long.groupBy("symbol", "indicator").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_abs_diff"),
        F.max("d").alias("max_abs_diff"),
    )


def fingerprint(features: DataFrame, *keys: str) -> DataFrame:
    """Order-independent content fingerprint and row count per group of ``keys``, by default per symbol.

    Two 64-bit row hashes with different seeds are summed exactly as decimals,
    so the value depends only on the multiset of rows, not on order or
    partitioning, and changes when any value changes unless both hashes collide.
    Hashes skip nulls, so which values are null is hashed beside them.
    """
    keys = keys or ("symbol",)
    cols = [F.col(c) for c in features.columns if c not in keys]
    cols.append(F.array(*[c.isNull() for c in cols]))
    total = lambda *seed: F.sum(F.xxhash64(*seed, *cols).cast("decimal(20,0)")).cast("string")
    n = F.count(F.lit(1))
    return features.groupBy(*keys).agg(
        n.alias("n_rows"), F.concat_ws(":", n.cast("string"), total(), total(F.lit("second-seed"))).alias("fingerprint")
    )
