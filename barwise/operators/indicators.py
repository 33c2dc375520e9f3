"""Technical indicators over each symbol's bars in date order.

Periods count bars, not calendar days. Rolling indicators (SMA, up-day ratio,
next close) are native window functions. The recursive ones (EMA, DEMA, Wilder
RSI) have no window-function form, so one grouped pandas pass per symbol
computes all three exactly; a symbol's merged history holds at most one row
per trading day, which bounds each group. The grouped pass keeps the symbol
partitioning, so the windows and the recursion share one shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

EMA_SPAN = 10
SMA_PERIOD = 10
RSI_PERIOD = 14
UP_DAY_PERIOD = 14


def series_window(key: str = "symbol", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def sma(close: str = "close", n: int = SMA_PERIOD, key: str = "symbol", order: str = "date") -> Column:
    """Mean of this close and the ``n - 1`` before it; null unless all ``n`` are present."""
    frame = series_window(key, order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(close).over(frame) == n, F.avg(close).over(frame))


def up_day_ratio(close: str = "close", n: int = UP_DAY_PERIOD, key: str = "symbol", order: str = "date") -> Column:
    """Rises among the ``n - 1`` changes inside an ``n``-bar window, divided by ``n``.

    Null for a symbol's first ``n - 1`` bars and whenever a close in the window is null.
    """
    w = series_window(key, order)
    rise = (F.col(close) > F.lag(close).over(w)).cast("int")
    rises = F.sum(rise).over(w.rowsBetween(-(n - 2), 0))
    complete = F.count(close).over(w.rowsBetween(-(n - 1), 0)) == n
    return F.when(complete, rises / F.lit(float(n)))


def next_value(c: str = "close", key: str = "symbol", order: str = "date") -> Column:
    """Value of the symbol's next bar by date; null on the newest bar."""
    return F.lead(c).over(series_window(key, order))


# --- recursive indicators -------------------------------------------------------------------------


def ema_values(x: np.ndarray, span: int = EMA_SPAN) -> np.ndarray:
    """``e1 = x1``, ``e_t = (1 - a) e_(t-1) + a x_t`` with ``a = 2 / (span + 1)``; NaN input is skipped."""
    out, there = np.full(len(x), np.nan), ~np.isnan(x)
    out[there] = pd.Series(x[there]).ewm(span=span, adjust=False).mean()
    return out


def dema_values(x: np.ndarray, span: int = EMA_SPAN) -> np.ndarray:
    e1 = ema_values(x, span)
    e2 = ema_values(e1, span)
    return 2.0 * e1 - e2


def wilder_rsi_values(x: np.ndarray, n: int = RSI_PERIOD) -> np.ndarray:
    """Wilder's RSI over the non-missing values of ``x``.

    The first ``n`` changes seed the average gain G and loss L; afterwards
    ``G = ((n - 1) G + gain) / n`` and likewise L. RSI = 100 G / (G + L), null
    before the ``n + 1``-th value and when G + L = 0.
    """
    out = np.full(len(x), np.nan)
    idx = np.flatnonzero(~np.isnan(x))
    if len(idx) <= n:
        return out
    v = x[idx]
    change = np.diff(v)
    gains = np.maximum(change, 0.0)
    losses = np.maximum(-change, 0.0)
    g, l_ = (
        pd.Series(np.append(c[:n].mean(), c[n:])).ewm(alpha=1.0 / n, adjust=False).mean().to_numpy() for c in (gains, losses)
    )
    out[idx[n:]] = 100.0 * np.divide(g, g + l_, out=np.full(len(g), np.nan), where=g + l_ != 0)
    return out


RECURSIVE = ("ema", "dema", "rsi")


def with_recursive_indicators(
    df: DataFrame,
    which: tuple[str, ...] = RECURSIVE,
    close: str = "close",
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Add EMA(10), DEMA(10) and Wilder RSI(14) columns of ``close``, per ``key`` in ``order``.

    One grouped pandas pass per key; every input column passes through
    unchanged. Rows with a null close get null indicators and are skipped by
    the recurrences.
    """
    out_schema = StructType(list(df.schema.fields) + [StructField(c, DoubleType(), True) for c in which])
    columns = df.columns

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        x = pdf[close].to_numpy(dtype="float64", na_value=np.nan)
        if "ema" in which or "dema" in which:
            e1 = ema_values(x)
            if "ema" in which:
                pdf["ema"] = e1
            if "dema" in which:
                pdf["dema"] = 2.0 * e1 - ema_values(e1)
        if "rsi" in which:
            pdf["rsi"] = wilder_rsi_values(x)
        return pdf[columns + list(which)]

    return df.groupBy(key).applyInPandas(compute, out_schema)
