"""A reproducible shuffle of all rows into shards, with DataFrame functions only.

Every row gets a global number, and a Feistel network permutes these numbers. Where a row goes can be computed from
its number, the number of rows and a seed alone, and back again; no shuffled order is stored or sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.sources.sinks import work_dir

ROUNDS = 6
#: Steps of a walk that are taken before rows are checked for having arrived.
STEPS = 4


def _split(n_rows: int) -> tuple[int, int]:
    """Sizes (a, b) of the two halves of a number: a * b is at least ``n_rows``, by less than a."""
    a = max(1, math.isqrt(n_rows))
    return a, max(1, -(-n_rows // a))


def _permute(number: Column, n_rows: int, seed: int, back: bool) -> Column:
    """One pass of the network over all numbers below a * b.

    By turns, one half is moved by a hash of the other, which the same round can take back.
    """
    a, b = _split(n_rows)

    def turn(halves: Column, i: Column) -> Column:
        left, right = halves["left"], halves["right"]
        move = F.xxhash64(F.when(i % 2 == 0, right).otherwise(left), i, F.lit(seed)) * F.lit(-1 if back else 1)
        return F.struct(
            F.when(i % 2 == 0, F.pmod(left + F.pmod(move, F.lit(a)), F.lit(a))).otherwise(left).alias("left"),
            F.when(i % 2 == 1, F.pmod(right + F.pmod(move, F.lit(b)), F.lit(b))).otherwise(right).alias("right"),
        )

    order = [ROUNDS - 1 - i if back else i for i in range(ROUNDS)]
    start = F.struct(F.floor(number / b).cast("long").alias("left"), F.pmod(number, F.lit(b)).cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, order)), start, turn, lambda x: x["left"] * b + x["right"])


def permuted(rows: DataFrame, number: str, place: str, n_rows: int, seed: int = 0, back: bool = False) -> DataFrame:
    """Adds column ``place``: where the shuffle puts the row with this number, both from 0 to ``n_rows`` - 1.

    The network also permutes a few numbers beyond the last row. A row that lands there walks on until it lands
    among the rows, which keeps this a permutation. With ``back``, places are turned into numbers again.
    """
    step = lambda x, _: F.when(x < n_rows, x).otherwise(_permute(x, n_rows, seed, back))
    walk = lambda x: F.aggregate(F.array(*[F.lit(0)] * STEPS), x, step)
    rows = rows.withColumn(place, walk(_permute(F.col(number).cast("long"), n_rows, seed, back)))
    while not rows.where(F.col(place) >= n_rows).isEmpty():
        rows = rows.withColumn(place, walk(F.col(place)))
    return rows


def numbered(rows: DataFrame, name: str = "row") -> tuple[DataFrame, int]:
    """Adds a number from 0 without gaps, which depends on the rows' values alone; also returns how many rows there are.

    Rows are ordered by a hash of all their columns, in about as many buckets as a bucket has rows: numbers are counted
    over buckets, then within each, so no task sorts all rows. Map columns can't be hashed.
    """
    total = rows.count()
    key = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    keyed = rows.withColumns({"_key": key, "_bucket": F.pmod(key, F.lit(max(1, math.isqrt(total))))})
    sizes = keyed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("_bucket").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", *_sortable(rows)))
    found = keyed.join(starts, F.col("_bucket") == F.col("_of")).withColumn(name, F.col("_before") + within - 1)
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], name), total


def _sortable(rows: DataFrame) -> list[Column]:
    """Columns of simple types: they order rows whose hashes are equal."""
    return [F.col(f"`{f.name}`") for f in rows.schema if f.dataType.typeName() not in ("map", "variant", "array", "struct")]


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds row, shard and slot to any table; columns of those names are replaced.

    ``row`` is the row's global number. Rows are dealt to the shards in shuffled order, so shards differ by one row at
    most, and ``slot`` numbers the rows of a shard from 0 without gaps. The same rows, ``shards`` and ``seed`` give the
    same result, however the table is laid out. Rows that are equal in all columns are told apart by their number alone.
    """
    work_dir(rows.sparkSession)
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("row", "shard", "slot")])
    known, total = numbered(rows)
    # Kept, since rows that walk on are looked at again.
    placed = permuted(known.checkpoint(), "row", "_place", max(total, 1), seed)
    return placed.withColumns(
        {"shard": F.pmod("_place", F.lit(shards)).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")}
    ).drop("_place")


def row_in_slot(slots: DataFrame, shards: int, n_rows: int, seed: int = 0) -> DataFrame:
    """Adds the number of the row that lies at each (shard, slot): what a reader needs to resume at any point."""
    place = F.col("slot") * shards + F.col("shard")
    return permuted(slots.withColumn("_place", place), "_place", "row", n_rows, seed, back=True).drop("_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes a folder per shard, whose files hold consecutive slots in order; a large shard takes several tasks."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path)
