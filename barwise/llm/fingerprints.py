"""SimHash fingerprints of documents, with DataFrame functions only.

The hashes of a text's distinct words vote on 64 bits, each with its length as weight. Texts with most words in
common get fingerprints that differ in few bits; :func:`within_radius` finds them through tables of bit blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.sources.sinks import work_dir

#: Documents are split into at most so many ranges of doc_id, in which each finds its successor.
RANGES = 1024


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term vectors, 0 to 1, from the bits in which their fingerprints differ."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)))


def fingerprint_texts(rows: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """One row per ``keys`` (unique in ``rows``) with ``simhash``, a long; a text without words has 0.

    Bit i and bit i + 32 are counted in the halves of one long, which a text's length can't overflow.
    """
    words = F.array_distinct(F.split(F.lower(text), r"[\x20\x09-\x0D]+"))
    terms = rows.select(*keys, F.explode_outer(words).alias("_term"))
    terms = terms.select(*keys, F.xxhash64("_term").alias("_hash"), F.coalesce(F.length("_term"), F.lit(0)).alias("_weight"))
    pairs = F.lit((1 << 32) + 1)
    votes = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(pairs) * F.col("_weight")).alias(f"_v{i}") for i in range(32)
    ]
    sums = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    low = [F.col(f"_v{i}").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(32)]
    high = [F.shiftrightunsigned(f"_v{i}", 32) for i in range(32)]
    bits = [F.shiftleft((2 * n > F.col("_all")).cast("long"), i) for i, n in enumerate(low + high)]
    return sums.select(*keys, reduce(Column.bitwiseOR, bits).alias("simhash"))


def with_successor(docs: DataFrame) -> DataFrame:
    """(part, place, own, doc_id, text, next_text): each document with the text that follows by doc_id.

    The first follows the last. ``part`` is a range of doc_id and ``place`` a number in it. Rows that aren't ``own``
    stand at the end of a range for the first document of the next one. Null texts are empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / RANGES for i in range(1, RANGES)], 20 * RANGES)).first()[0]
    cuts = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or []))])
    docs = docs.withColumn("part", F.size(F.filter(cuts, lambda x: x < F.col("doc_id"))))
    firsts = docs.groupBy("part").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    order = Window.orderBy("part")
    last = F.max("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = firsts.select("doc_id", F.coalesce(F.lag("part").over(order), last).alias("before"))
    guests = docs.join(F.broadcast(before), "doc_id").select("doc_id", "text", F.col("before").alias("part"))
    both = docs.withColumn("own", F.lit(True)).unionByName(guests.withColumn("own", F.lit(False)))
    inside = Window.partitionBy("part").orderBy(F.desc("own"), "doc_id", "text")
    return both.withColumns({"place": F.row_number().over(inside), "next_text": F.lead("text").over(inside)})


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All (query, simhash) at most ``radius`` bits apart, of distinct fingerprints (column simhash of both).

    64 bits are cut into ``radius + 1`` blocks; near fingerprints agree in one block at least. Each block in turn is
    the key of a table, and a pair counts in the first table that holds it.
    """
    n = radius + 1
    edges = [64 * i // n for i in range(n + 1)]
    block = lambda x, i: F.shiftrightunsigned(x, edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    tables = lambda df, name: df.select(
        F.col("simhash").alias(name), F.posexplode(F.array(*[block(F.col("simhash"), i) for i in range(n)])).alias("t", "k")
    )
    a, b = F.col("query"), F.col("found")
    first = reduce(lambda x, i: F.when(block(a, i) == block(b, i), i).otherwise(x), reversed(range(n)), F.lit(n))
    near = (F.bit_count(a.bitwiseXOR(b)) <= radius) & (F.col("q.t") == first)
    q, p = tables(queries, "query").alias("q"), tables(prints, "found").alias("p")
    pairs = q.join(p, (F.col("q.t") == F.col("p.t")) & (F.col("q.k") == F.col("p.k")) & near)
    return pairs.select("query", F.col("found").alias("simhash"))


def fingerprint_documents(docs: DataFrame, radius: int = 3, query_step: int = 100) -> DataFrame:
    """Fingerprints of whole texts and of edited ones, to see how well they tell edits from other documents.

    The edited text has its last quarter replaced by the beginning of the next document. Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (16 hex digits), near_edited and near_next (see
    :func:`likeness`), and n_near: for each ``query_step``-th doc_id, how many other documents have a fingerprint
    within ``radius`` bits, null for the rest.
    """
    work_dir(docs.sparkSession)
    rows, keys = with_successor(docs), ["part", "place", "own", "doc_id"]
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    rows = rows.select(*keys, n.cast("long").alias("n_chars"), F.array("text", edited).alias("texts"))
    rows = rows.select(*keys, "n_chars", F.posexplode("texts").alias("edited", "text"))
    rows = rows.withColumn("sha", F.when(F.col("edited") == 1, F.sha2("text", 256)))
    marks = fingerprint_texts(rows, [*keys, "n_chars", "edited", "sha"], F.col("text"))
    found = marks.groupBy(*keys, "n_chars").agg(
        F.max("sha").alias("edited_sha256"),
        F.max(F.when(F.col("edited") == 0, F.col("simhash"))).alias("simhash"),
        F.max(F.when(F.col("edited") == 1, F.col("simhash"))).alias("changed"),
    )
    found = found.withColumn("next", F.lead("simhash").over(Window.partitionBy("part").orderBy("place")))
    found = found.where("own").drop("own", "part", "place").checkpoint()
    sizes = found.groupBy("simhash").agg(F.count("*").alias("n"))
    queries = found.where(F.col("doc_id") % query_step == 0).select("simhash").distinct()
    near = within_radius(queries, sizes.select("simhash")).join(sizes, "simhash")
    near = near.groupBy(F.col("query").alias("simhash")).agg((F.sum("n") - 1).alias("n_near"))
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return found.join(near, "simhash", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("simhash").alias("fingerprint"),
        text("changed").alias("edited_fingerprint"),
        likeness(F.col("simhash"), F.col("changed")).alias("near_edited"),
        likeness(F.col("simhash"), F.col("next")).alias("near_next"),
        F.when(F.col("doc_id") % query_step == 0, F.col("n_near")).alias("n_near"),
    )
