"""Streaming feature refresh for vendor B: indicators go on from where each symbol's last bar left them.

Bars arrive in order of trading date, all rows of a date together. Spark's keyed state store holds, per symbol, its
newest date, its last closes and the levels of both moving averages, so a batch reads no earlier bar, and a stop
between batches changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from barwise.functions import advice_label, direction_label
from barwise.functions.columns import utc_date
from barwise.operators.indicators import SMA_PERIOD, UP_DAY_PERIOD, ema_values
from barwise.schemas import VENDOR_B_FEATURES

BAR = ["date", "open", "high", "low", "close", "volume", "trade_count", "vwap"]
INDICATORS = ["sma", "ema", "dema", "up_day_ratio"]
EXTENDED = (
    "kind string, symbol string, date date, open double, high double, low double, close double, volume double, "
    "trade_count long, vwap double, sma double, ema double, dema double, up_day_ratio double"
)
COLUMNS = [f.name for f in VENDOR_B_FEATURES if f.name != "next_close"]
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _continued_ema(values: np.ndarray, level: float | None) -> np.ndarray:
    return ema_values(values) if level is None else ema_values(np.append(level, values))[1:]


def _newest(values: np.ndarray, level: float | None) -> float | None:
    known = values[~np.isnan(values)]
    return float(known[-1]) if len(known) else level


def extend(closes: np.ndarray, recent: list[float], level: float | None, level2: float | None) -> tuple[dict, list, float | None, float | None]:
    """Indicators of new ``closes`` after the ``recent`` ones, and what the next call needs to go on. NaN is missing."""
    ema = _continued_ema(closes, level)
    again = _continued_ema(ema, level2)
    series = np.concatenate((recent, closes))
    padded = np.concatenate((np.full(UP_DAY_PERIOD, np.nan), series))
    windows = np.lib.stride_tricks.sliding_window_view(padded, UP_DAY_PERIOD)[-len(closes) :]
    sma = np.zeros(len(closes))
    for column in windows[:, -SMA_PERIOD:].T:  # in the order of the days, as the batch table adds them up
        sma = sma + column
    rises = (windows[:, 1:] > windows[:, :-1]).sum(axis=1) / UP_DAY_PERIOD
    found = {"sma": sma / SMA_PERIOD, "ema": ema, "dema": 2.0 * ema - again, "up_day_ratio": np.where(np.isnan(windows).any(axis=1), np.nan, rises)}
    return found, series[-UP_DAY_PERIOD + 1 :].tolist(), _newest(ema, level), _newest(again, level2)


class ExtendSymbol(StatefulProcessor):
    """Turns a symbol's new bars into ``features`` rows, and bars of dates it has passed into ``late`` rows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.series = handle.getValueState("series", "newest date, recent array<double>, level double, level2 double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest, recent, level, level2 = self.series.get() if self.series.exists() else (None, [], None, None)
        bars = pd.concat(list(rows), ignore_index=True)
        # The larger close of a date wins, then the larger volume and trade count.
        rank = ["date", "close", "volume", "trade_count", "open", "high", "low", "vwap"]
        bars = bars.sort_values(rank, na_position="first", kind="stable").drop_duplicates("date", keep="last")
        late = bars["date"] <= newest if newest is not None else np.zeros(len(bars), bool)
        fresh, old = bars[~late].reset_index(drop=True), bars[late]
        if len(fresh):
            closes = fresh["close"].to_numpy("float64", na_value=np.nan)
            recent = [np.nan if x is None else x for x in recent]
            found, recent, level, level2 = extend(closes, recent, level, level2)
            fresh = fresh.assign(**found)
            self.series.update((fresh["date"].iloc[-1], [None if np.isnan(x) else x for x in recent], level, level2))
        for kind, part in (("features", fresh), ("late", old)):
            if len(part):
                part = part.assign(kind=kind, symbol=key[0], trade_count=part["trade_count"].astype("Int64"))
                yield part.reindex(columns=["kind", "symbol", *BAR, *INDICATORS])

    def close(self) -> None:
        pass


def run_vendor_b_refresh(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Run the refresh until the available input is consumed.

    The table at ``out_root`` is partitioned by ``kind`` (features or late) and symbol. Each batch enters it as a whole.
    """
    change = F.col("close") - F.col("open")
    bars = stream.select("symbol", utc_date("timestamp").alias("date"), *BAR[1:])
    rows = bars.groupBy("symbol").transformWithStateInPandas(ExtendSymbol(), EXTENDED, "append", "none").withColumn("change", change)
    rows = rows.withColumn("direction", direction_label("change")).withColumn("advice", advice_label("direction"))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKS)
    try:
        query = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("kind", "symbol")
        query.trigger(availableNow=True).start(out_root).awaitTermination()
    finally:
        spark.conf.set(setting, before)


def read_vendor_b_refresh(spark: SparkSession, out_root: str, kind: str = "features") -> DataFrame:
    """The feature rows, or with ``kind`` "late" the bars that were set aside."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in VENDOR_B_FEATURES if f.name in COLUMNS] + ["kind string"])
    return spark.read.schema(schema).parquet(out_root).where(F.col("kind") == kind).select(*COLUMNS)
