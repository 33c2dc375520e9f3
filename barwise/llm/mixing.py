"""Mixes sources to target weights along a curriculum, with DataFrame functions only.

Each source's weight changes over training time. The integral of its schedule gives its share of all words, and
the part of that integral up to a time gives the words that it must have supplied by then. Inverting this demand
turns a document's place in its source's stream into a training time, and documents are sorted by that time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import WORD_PATTERN
from barwise.sources.sinks import work_dir

#: Weight at the start and at the end of training, by turns for the sources in order: 5, 2 and 1 on average.
CURRICULUM = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))
#: A source supplies at most so many times its own words.
MOST_PASSES = 3


def source_targets(sizes: DataFrame, schedule: tuple[tuple[float, float], ...], most: int) -> DataFrame:
    """Adds each source's early and late weight and its target to one row per source (source, source_size).

    All words are shared by weight. A source stops at ``most`` times its size; the excess is shared among the
    others by weight until none is above: with sources ordered by how soon they reach their limit, the level of the
    first that stays below its own limit holds for it and all after it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % len(schedule)
    pick = lambda k: F.element_at(F.array(*[F.lit(schedule[i - 1][k]) for i in range(len(schedule))]), turn + 1)
    limit = F.col("source_size") * float(most)
    rows = sizes.withColumns({"early": pick(0), "late": pick(1)})
    rows = rows.withColumn("weight", (F.col("early") + F.col("late")) / 2).withColumn("reach", limit / F.col("weight"))
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "source", "level"))).over(every)["level"]
    return rows.withColumn("target", F.least(limit, F.coalesce(level, F.lit(math.inf)) * F.col("weight"))).select(
        "source", "source_size", "early", "late", "target"
    )


def _time(done: Column) -> Column:
    """The training time (0 to 1) by which a source has supplied the share ``done`` of its target."""
    both = F.col("early") + F.col("late")
    return done * both / (F.col("early") + F.sqrt(F.col("early") ** 2 + (F.col("late") - F.col("early")) * both * done))


def mix_sources(
    docs: DataFrame, schedule: tuple[tuple[float, float], ...] = CURRICULUM, most: int = MOST_PASSES
) -> DataFrame:
    """Adds size, source_size, target, taken and times to documents.

    ``size`` counts words (0 for a null text), ``taken`` those that the mix takes with repeats, and ``times`` has the
    training time of each pass over the document, empty if it isn't taken. A source is read in a fixed random order,
    as often as its target needs; the last pass ends within one document, which is then taken in part. A null source
    is a source of its own. Columns of those names are replaced.
    """
    added = {"size", "source_size", "target", "taken", "times"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    work_dir(docs.sparkSession)
    buckets = max(1, math.isqrt(docs.count()))
    place = F.xxhash64("doc_id", F.lit(4))
    sized = docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
            "_place": place,
            "_bucket": F.pmod(place, F.lit(buckets)),
        }
    )
    # A source may hold most rows, so its running total is made in two steps: over buckets, then within each.
    sums = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_words")).checkpoint()
    targets = source_targets(sums.groupBy("source").agg(F.sum("_words").alias("source_size")), schedule, most)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
    starts = sums.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).drop(F.col("b.source"))
    starts = starts.withColumnsRenamed({"source": "_source", "_bucket": "_of"}).checkpoint()
    rows = sized.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
    within = Window.partitionBy("source", "_bucket").orderBy("_place", "doc_id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    goal, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    rows = rows.withColumn("_start", start).withColumn("_full", F.floor(goal / whole))
    last = F.greatest(F.lit(0), F.least("size", goal - F.col("_full") * whole - F.col("_start")))
    rows = rows.withColumn("_last", last).withColumn("taken", F.col("_full") * F.col("size") + F.col("_last"))
    passes = F.when(F.col("taken") > 0, F.col("_full") + (F.col("_last") > 0).cast("long")).otherwise(0)
    times = F.transform(
        F.filter(F.array(*[F.lit(i) for i in range(most + 1)]), lambda i: i < passes),
        lambda i: _time(F.least(F.lit(1.0), (i * whole + F.col("_start")) / F.greatest(goal, F.lit(1)))),
    )
    rows = rows.withColumn("times", times)
    return rows.select(*docs.columns, *["size", "source_size", "target", "taken", "times"])


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per pass over a document, with its ``time``, sorted by it.

    A last pass that ends within the document counts if it takes at least half.
    """
    passes = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.withColumn("time", F.explode(F.slice("times", F.lit(1), passes))).orderBy("time", "doc_id")
