"""Publish gate: a symbol's table is published only if its newest bar is sane.

Only the newest bar is checked: all four prices within [1, 5000] inclusive
and none of them 0, with missing prices counted as 0. A failed check withholds
every bar of the symbol, so no partial table is ever published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.bars import PRICE_COLUMNS

PRICE_RANGE = (1.0, 5000.0)


def range_ok(bounds: tuple[float, float] = PRICE_RANGE, prices=PRICE_COLUMNS) -> Column:
    lo, hi = bounds
    ok = F.lit(True)
    for c in prices:
        ok = ok & F.coalesce(F.col(c), F.lit(0.0)).between(lo, hi)
    return ok


def first_zero(prices=PRICE_COLUMNS) -> Column:
    """Name of the first price (open, high, low, close) equal to 0, missing counted as 0."""
    return F.coalesce(*[F.when(F.coalesce(F.col(c), F.lit(0.0)) == 0, F.lit(c)) for c in prices])


def newest_bar_gate(
    bars: DataFrame,
    checks: tuple[str, ...] = ("range", "nonzero"),
    bounds: tuple[float, float] = PRICE_RANGE,
) -> DataFrame:
    """Per symbol: the newest bar's range and zero checks and the publish verdict.

    ``checks=("nonzero",)`` blocks on zero prices only.
    """
    newest = F.max_by(F.struct(*PRICE_COLUMNS), F.col("date"))
    verdict = bars.groupBy("symbol").agg(F.max("date").alias("newest_date"), newest.alias("b")).select(
        "symbol", "newest_date", *[F.col(f"b.{c}").alias(c) for c in PRICE_COLUMNS]
    )
    return verdict.select(
        "symbol",
        "newest_date",
        range_ok(bounds).alias("range_ok"),
        first_zero().alias("first_zero"),
    ).select(
        "symbol",
        "newest_date",
        "range_ok",
        "first_zero",
        F.col("first_zero").isNull().alias("nonzero_ok"),
        _accepted(checks).alias("accepted"),
    )


def _accepted(checks: tuple[str, ...]) -> Column:
    ok = F.lit(True)
    if "range" in checks:
        ok = ok & F.col("range_ok")
    if "nonzero" in checks:
        ok = ok & F.col("first_zero").isNull()
    return ok


def with_gate(
    df: DataFrame,
    checks: tuple[str, ...] = ("range", "nonzero"),
    bounds: tuple[float, float] = PRICE_RANGE,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Add the symbol's verdict to every bar: ``accepted`` and the failing ``reason``.

    Computed with windows over the symbol, so it shares the partitioning of
    the other per-symbol windows instead of joining a verdict table back.
    The reason is 'zero' when a checked price is 0, otherwise 'range'.
    """
    whole = Window.partitionBy(key)
    is_newest = F.col(order) == F.max(order).over(whole)
    newest_range = F.max(F.when(is_newest, range_ok(bounds))).over(whole)
    newest_zero = F.max(F.when(is_newest, first_zero())).over(whole)
    df = df.withColumn("range_ok", newest_range).withColumn("first_zero", newest_zero)
    return (
        df.withColumn("accepted", _accepted(checks))
        .withColumn(
            "reason",
            F.when(~F.col("accepted"), F.when(F.col("first_zero").isNotNull(), F.lit("zero")).otherwise(F.lit("range"))),
        )
        .drop("range_ok", "first_zero")
    )


def quarantined(gated: DataFrame) -> DataFrame:
    """Rows of rejected symbols, with the reason."""
    return gated.where(~F.col("accepted"))


def published(gated: DataFrame) -> DataFrame:
    """Rows of accepted symbols."""
    return gated.where(F.col("accepted"))
