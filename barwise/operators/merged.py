"""One price history from both vendors' bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions import nan_to_null

PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")


def _sound(bar: Column) -> Column:
    """All four prices are there and above 0, and the high isn't below the low."""
    there = [F.coalesce(bar[c] > 0, F.lit(False)) for c in PRICES]
    return there[0] & there[1] & there[2] & there[3] & (bar["high"] >= bar["low"])


def merge_vendors(bars_a: DataFrame, bars_b: DataFrame) -> DataFrame:
    """One bar per (symbol, date) of either vendor, all its values from one of them.

    Vendor A's bar stands if it is sound. Vendor B's replaces a broken or missing one, a broken one only if it is sound.
    """
    side = lambda df, name: df.select("symbol", "date", F.struct(*[nan_to_null(F.col(c)).alias(c) for c in VALUES]).alias(name))
    both = side(bars_a, "a").join(side(bars_b, "b"), ["symbol", "date"], "full")
    a, b = F.col("a"), F.col("b")
    from_b = a.isNull() | (~_sound(a) & b.isNotNull() & _sound(b))
    rows = both.withColumns({"source": F.when(from_b, F.lit("b")).otherwise(F.lit("a")), "bar": F.when(from_b, b).otherwise(a)})
    return rows.select("symbol", "date", *[F.col(f"bar.{c}").alias(c) for c in VALUES], "source", _sound(F.col("bar")).alias("sound"))
