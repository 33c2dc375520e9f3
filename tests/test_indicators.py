"""Indicators against worked values, pandas, and their ordering and isolation properties."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import indicators as ind

CLOSES = [10, 11, 12, 11, 13, 13, 14, 12, 15, 16, 15, 17, 18, 17, 19, 20]

# Worked values (rounded to six places) by 1-based row.
EXPECTED = {
    1: dict(sma=None, ema=10.0, dema=10.0, rsi=None, up=None, nxt=11),
    2: dict(sma=None, ema=10.181818, dema=10.330579, rsi=None, up=None, nxt=12),
    3: dict(sma=None, ema=10.512397, dema=10.904583, rsi=None, up=None, nxt=11),
    9: dict(sma=None, ema=12.457020, dema=13.659052, rsi=None, up=None, nxt=16),
    10: dict(sma=12.7, ema=13.101198, dema=14.611734, rsi=None, up=None, nxt=15),
    13: dict(sma=14.4, ema=14.802985, dema=16.833198, rsi=None, up=None, nxt=17),
    14: dict(sma=15.0, ema=15.202443, dema=17.190354, rsi=None, up=0.571429, nxt=19),
    15: dict(sma=15.6, ema=15.892908, dema=18.084307, rsi=73.684211, up=0.571429, nxt=20),
    16: dict(sma=16.3, ema=16.639652, dema=19.043587, rsi=75.095785, up=0.571429, nxt=None),
}


def _series(spark, rows):
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def _all_indicators(df):
    windowed = (
        df.withColumn("sma", ind.sma())
        .withColumn("up", ind.up_day_ratio())
        .withColumn("nxt", ind.next_value("close"))
    )
    return ind.with_recursive_indicators(windowed)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 5e-6


def _check(rows_by_date, dates):
    for i, d in enumerate(dates, start=1):
        if i not in EXPECTED:
            continue
        row = rows_by_date[d]
        for col, want in EXPECTED[i].items():
            assert _close(row[col], want), (i, col, row[col], want)


def test_worked_example_shuffled_with_gaps_and_neighbour(spark):
    # Calendar gaps: every third day skipped; periods still count bars.
    dates = []
    d = dt.date(2024, 1, 1)
    while len(dates) < len(CLOSES):
        if d.toordinal() % 3:
            dates.append(d)
        d += dt.timedelta(days=1)
    rows = [("A", day, float(c)) for day, c in zip(dates, CLOSES)]
    rows += [("B", day, float(100 + i)) for i, day in enumerate(dates)]
    random.Random(7).shuffle(rows)
    out = _all_indicators(_series(spark, rows)).where("symbol = 'A'").collect()
    _check({r["date"]: r for r in out}, dates)


def test_null_close_is_skipped_by_the_recurrences(spark):
    days = [dt.date(2024, 1, i) for i in range(1, 5)]
    rows = [("A", days[0], 10.0), ("A", days[1], None), ("A", days[2], 11.0), ("A", days[3], 12.0)]
    out = {r["date"]: r for r in ind.with_recursive_indicators(_series(spark, rows)).collect()}
    assert out[days[1]]["ema"] is None
    assert _close(out[days[2]]["ema"], 10.181818)
    assert _close(out[days[3]]["dema"], 10.904583)


def test_sma_needs_ten_present_closes(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(11)]
    closes = [1.0] * 11
    closes[3] = None
    out = {r["date"]: r["sma"] for r in _series(spark, [("A", d, c) for d, c in zip(days, closes)]).withColumn("sma", ind.sma()).collect()}
    assert out[days[9]] is None and out[days[10]] is None


def test_matches_pandas_on_a_random_walk(spark):
    rng = np.random.default_rng(3)
    closes = 50 + np.cumsum(rng.normal(0, 1, 400))
    days = pd.bdate_range("2020-01-01", periods=400).date
    df = _all_indicators(_series(spark, [("A", d, float(c)) for d, c in zip(days, closes)])).orderBy("date").toPandas()
    s = pd.Series(closes)
    ema = s.ewm(span=10, adjust=False).mean()
    dema = 2 * ema - ema.ewm(span=10, adjust=False).mean()
    np.testing.assert_allclose(df["ema"], ema, rtol=1e-12)
    np.testing.assert_allclose(df["dema"], dema, rtol=1e-12)
    np.testing.assert_allclose(df["sma"].iloc[9:], s.rolling(10).mean().iloc[9:], rtol=1e-12)
    np.testing.assert_allclose(df["nxt"].iloc[:-1], s.shift(-1).iloc[:-1], rtol=0)
    up = (s > s.shift(1)).astype(float).rolling(13).sum() / 14
    np.testing.assert_allclose(df["up"].iloc[13:], up.iloc[13:], rtol=1e-12)


def test_future_bar_changes_no_earlier_value(spark):
    days = pd.bdate_range("2021-01-01", periods=40).date
    base = [("A", d, float(20 + (i % 7))) for i, d in enumerate(days)]
    changed = base[:-1] + [("A", days[-1], 999.0)]
    a = _all_indicators(_series(spark, base)).drop("nxt").where(F.col("date") < days[-1]).orderBy("date").toPandas()
    b = _all_indicators(_series(spark, changed)).drop("nxt").where(F.col("date") < days[-1]).orderBy("date").toPandas()
    pd.testing.assert_frame_equal(a, b)


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_result_does_not_depend_on_partitioning(spark, n_partitions):
    days = pd.bdate_range("2021-01-01", periods=30).date
    rows = [(s, d, float(i + len(s))) for s in ("A", "BB", "CCC") for i, d in enumerate(days)]
    ref = _all_indicators(_series(spark, rows)).orderBy("symbol", "date").toPandas()
    got = _all_indicators(_series(spark, rows).repartition(n_partitions)).orderBy("symbol", "date").toPandas()
    pd.testing.assert_frame_equal(ref, got)


def _brute_force(closes):
    """Plain-Python EMA(10), DEMA(10) and Wilder RSI(14), skipping missing closes."""
    a = 2 / 11
    ema = ema2 = None
    prev = None
    gains, losses = [], []
    g = l_ = None
    out = []
    for c in closes:
        if c is None:
            out.append((None, None, None))
            continue
        ema = c if ema is None else (1 - a) * ema + a * c
        ema2 = ema if ema2 is None else (1 - a) * ema2 + a * ema
        rsi = None
        if prev is not None:
            ch = c - prev
            gains.append(max(ch, 0.0))
            losses.append(max(-ch, 0.0))
            if len(gains) == 14:
                g, l_ = sum(gains) / 14, sum(losses) / 14
            elif len(gains) > 14:
                g, l_ = (13 * g + gains[-1]) / 14, (13 * l_ + losses[-1]) / 14
            if len(gains) >= 14 and g + l_ != 0:
                rsi = 100 * g / (g + l_)
        prev = c
        out.append((ema, 2 * ema - ema2, rsi))
    return out


def test_recursive_indicators_match_brute_force_with_gaps(spark):
    rng = np.random.default_rng(5)
    closes = [float(c) for c in 30 + np.cumsum(rng.normal(0, 0.8, 300))]
    for i in rng.choice(300, 25, replace=False):
        closes[i] = None
    closes[20:24] = [closes[19]] * 4  # a flat stretch
    days = pd.bdate_range("2019-01-01", periods=300).date
    got = ind.with_recursive_indicators(_series(spark, [("A", d, c) for d, c in zip(days, closes)])).orderBy("date").collect()
    want = _brute_force(closes)
    for row, (ema, dema, rsi) in zip(got, want):
        for name, expected in (("ema", ema), ("dema", dema), ("rsi", rsi)):
            assert (row[name] is None) == (expected is None), (row["date"], name)
            if expected is not None:
                assert row[name] == pytest.approx(expected, rel=1e-12, abs=1e-12)
