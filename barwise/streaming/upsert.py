"""Keyed upserts into partitioned Parquet tables from streaming micro-batches.

Plain Parquet has no MERGE. A table is split by a hash of some key columns and
by the year of its dates, and a micro-batch rewrites only the parts it touches,
as a rule the current year: their current rows and the batch's are reduced to
one row per key with the table's ordering rule, staged, and swapped in with a
dynamic partition overwrite. The reduction is associative and idempotent, so
replaying a batch, or splitting the input into different batches, gives the
same table. A stop during the swap loses nothing: the replay finds the staged
rows whole and swaps them in again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from barwise.sources.sinks import folder_names, overwrite_partitions, path_exists, remove_own

#: Buckets of a new table unless it is created with more. Its folders are named by their number and how many there are.
BUCKETS = 8
PARTS = [StructField("bucket", StringType()), StructField("year", IntegerType())]


def with_parts(rows: DataFrame, spread: list[str], buckets: int) -> DataFrame:
    """Adds the bucket and year that each row belongs to."""
    bucket = F.concat(F.pmod(F.xxhash64(*spread), F.lit(buckets)), F.lit(f"-{buckets}"))
    return rows.withColumns({"bucket": bucket, "year": F.year("date")})


def buckets_of(spark: SparkSession, table: str) -> int | None:
    """How many buckets a table was created with, or None if there is no table yet."""
    names = [n for n in folder_names(spark, table) if n.startswith("bucket=")]
    return int(names[0].split("-")[-1]) if names else None


def reduce_by_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the largest by ``order`` (nulls lowest), other columns breaking exact ties."""
    rest = [c for c in rows.columns if c not in key and c not in order]
    w = F.max(F.struct(*[F.col(c) for c in order + rest]))
    return rows.groupBy(*key).agg(w.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def touched_parts(spark: SparkSession, table: str, rows: DataFrame, spread: list[str], every_year: bool = False) -> DataFrame:
    """The table's rows in the buckets and years that ``rows`` fall into, with the columns of ``rows``; others aren't read."""
    by_year: dict[int, list[str]] = {}
    for bucket, year in with_parts(rows, spread, buckets_of(spark, table)).select("bucket", "year").distinct().collect():
        by_year.setdefault(year, []).append(bucket)
    if every_year:
        touched = F.col("bucket").isin({b for own in by_year.values() for b in own})
    else:
        touched = reduce(or_, [(F.col("year") == y) & F.col("bucket").isin(own) for y, own in by_year.items()], F.lit(False))
    # Declared schema: partition values (model names, teams) are never re-typed by inference.
    return spark.read.schema(StructType([*rows.schema, *PARTS])).parquet(table).where(touched).select(*rows.columns)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    key: list[str],
    order: list[str],
    spread: list[str],
    staging: str,
    partition_cols: tuple[str, ...] = (),
    buckets: int = BUCKETS,
) -> None:
    """Merge ``batch`` into the keyed table at ``table``, rewriting only the buckets and years it touches.

    The key includes ``date``. Rows are dealt to buckets by the key columns
    ``spread``; ``partition_cols``, which must be among them, split each part
    further. ``buckets`` counts for a new table only. ``staging`` is this
    batch's own folder: a replay of the batch must name the same one.
    """
    complete = path_exists(spark, f"{staging}/_SUCCESS")
    if not complete:
        known = buckets_of(spark, table)
        rows = touched_parts(spark, table, batch, spread).unionByName(batch) if known else batch
        with_parts(reduce_by_key(rows, key, order), spread, known or buckets).write.mode("overwrite").parquet(staging)
    layout = ["bucket", "year", *partition_cols]
    staged = spark.read.schema(StructType([*batch.schema, *PARTS])).parquet(staging)
    # One file per partition, more only where a partition is large.
    overwrite_partitions(staged.hint("rebalance", *layout), table, layout)
    if not complete:
        remove_own(spark, staging)
