"""Series helpers: ordering a symbol's rows for writers, concatenating chunks, requiring history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_series(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Co-locate each key and order its rows by date, for writers that emit one ordered file per key."""
    return df.repartition(key).sortWithinPartitions(key, order)


def union_chunks(*chunks: DataFrame) -> DataFrame:
    """Concatenate delivery chunks by column name; columns missing from a chunk become null."""
    out = chunks[0]
    for c in chunks[1:]:
        out = out.unionByName(c, allowMissingColumns=True)
    return out


def require_history(df: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Rows of the keys holding at least ``min_rows`` rows (a window count, no join)."""
    return df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_n") >= min_rows).drop("_n")
