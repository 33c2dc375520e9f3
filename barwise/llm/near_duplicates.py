"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles, and a document keeps the lowest of its own. Two similar documents keep many of
the same values, so each needs inverted lists for its rarest ones only: a line that thousands of texts share has none.
First, every document is compared with the centre of its lists, the member whose values are the most frequent, as those
of an original are among its copies. What this leaves in different groups is compared member by member, in blocks. The
sketch of the union estimates the similarity of two documents, and their full shingle sets confirm it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components, forest
from barwise.llm.text import join_ids, mix, shingle_sets, text_bytes, tidy
from barwise.sources.sinks import work_dir

#: Values that a sketch keeps, and the lowest of them, from which a document's lists are chosen.
KEPT, LISTED = 64, 24
#: Chance that two documents which are just similar enough share fewer of the lowest values than lists are made for.
MISSED = 1e-7
#: Members of a list on either side that are compared in one group.
BLOCK = 2048
#: Members that are compared with all of the other side at once, and shared values that are looked at together.
SLICE, MARKS = 256, 2048
#: Pairs of sketches that are compared at once, at some 5 KB each.
PAIRS = 2000
#: Estimates so far below the wanted similarity rule a pair out: over four standard errors.
SLACK = 0.2
#: Columns of a member of a block.
MEMBER = ["list", "i", "j", "asks", "node", "component"]


def surely_shared(percent: int) -> int:
    """How many of their ``LISTED`` lowest values similar documents share at least, but for a chance of ``MISSED``."""
    p, n, chance = percent / 100, 0, 0.0
    while n < LISTED and (chance := chance + math.comb(LISTED, n) * p**n * (1 - p) ** (LISTED - n)) <= MISSED:
        n += 1
    return max(1, n)


def _sketches(width: int):
    """Size of each shingle set, a hash that equal sets share, the lowest values, and a sketch of their upper halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, lowest, kept = [], [], [], []
            for own in shingle_sets(text_bytes(batch.column("text")), width):
                sizes.append(len(own))
                nodes.append(int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]) if len(own) else 0)
                lowest.append(own[:LISTED].view(np.int64))
                kept.append((own[:KEPT] >> np.uint64(32)).astype(np.uint32).tobytes())
            columns = [batch.column("doc_id"), batch.column("print"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            columns += [pa.array(lowest, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "n_shingles", "node", "lowest", "sketch"])

    return run


def _alike(ours: np.ndarray, theirs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The share of the union's sketch that lies in both sketches; rows are sketches, filled up with the highest value."""
    both = np.sort(np.concatenate((ours, theirs), axis=1), axis=1)
    same = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < np.iinfo(np.int64).max)
    place = np.arange(1, both.shape[1]) - np.cumsum(same, axis=1) + 1  # in the union, from 1
    return (same & (place <= sizes[:, None])).sum(axis=1) / sizes


def _rows(lists: list, kind: type = np.int64) -> np.ndarray:
    """Number lists as rows of one length, filled up with the highest number."""
    out = np.full((len(lists), max(map(len, lists), default=0)), np.iinfo(kind).max, kind)
    for i, row in enumerate(lists):
        out[i, : len(row)] = row
    return out


def _estimated(percent: int):
    """Keeps pairs whose estimated similarity may be high enough, and adds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAIRS):
                part = batch.slice(at, PAIRS)
                a, b = ([np.frombuffer(x, np.uint32) for x in part.column(c).to_pylist()] for c in ("sketch_a", "sketch_b"))
                likeness = _alike(_rows(a), _rows(b), np.array([max(len(x), len(y)) for x, y in zip(a, b, strict=True)]))
                found = pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(likeness)], ["a", "b", "likeness"])
                yield found.filter(pa.array(likeness >= percent / 100 - SLACK))

    return run


def _confirmed(percent: int, width: int):
    """Keeps pairs of texts that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                keep = []
                ours, theirs = (shingle_sets(text_bytes(part.column(c)), width) for c in ("text_a", "text_b"))
                for x, y in zip(ours, theirs, strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return run


def _shared(ours: list[np.ndarray], theirs: list[np.ndarray]) -> np.ndarray:
    """How many values each of our sets has in common with each of theirs."""
    sizes = np.array([len(x) for x in [*ours, *theirs]])
    _, value, often = np.unique(np.concatenate([*ours, *theirs]), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sizes)), sizes), often > 1
    row, value = row[common[value]], (np.cumsum(common) - 1)[value[common[value]]]
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    shared = np.zeros((len(ours), len(theirs)), np.float32)
    for at in range(0, int(common.sum()), MARKS):
        part = slice(*np.searchsorted(value, (at, at + MARKS)))
        marks = np.zeros((len(sizes), MARKS), np.float32)
        marks[row[part], value[part] - at] = 1
        shared += marks[: len(ours)] @ marks[len(ours) :].T
    return shared


def _slices(table: pa.Table) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """Some of the asking members of a block at a time, all others, and which pairs are in different groups so far."""
    asks = table.column("asks")
    asking, there = table.filter(asks), table.filter(pc.invert(asks))
    groups = there.column("component").to_numpy()
    for at in range(0, len(asking), SLICE):
        here = asking.slice(at, SLICE)
        apart = here.column("component").to_numpy()[:, None] != groups
        if apart.any():
            yield here, there, apart


def _hopeful(percent: int):
    """Members of a block that may be similar enough to one on the other side; a pair counts in its first common list alone."""
    least = percent / 100 - SLACK

    def run(table: pa.Table) -> pa.Table:
        own, found, asked = table.column("list")[0].as_py(), [], None
        for here, there, apart in _slices(table):
            sides = (here, there)
            before = [[np.array([x for x in lists if x < own], np.int64) for lists in s.column("lists").to_pylist()] for s in sides]
            apart &= _shared(*before) == 0
            sketches = [[np.frombuffer(x, np.uint32) for x in s.column("sketch").to_pylist()] for s in sides]
            most = np.maximum(*np.ix_(*[[len(x) for x in s] for s in sketches]))
            x, y = np.nonzero(apart & (_shared(*sketches) >= least * most))
            ours, theirs = (_rows(s) for s in sketches)
            asks, asked = np.zeros(len(here), bool), np.zeros(len(there), bool) if asked is None else asked
            for at in range(0, len(x), PAIRS):
                p, q = x[at : at + PAIRS], y[at : at + PAIRS]
                keep = _alike(ours[p], theirs[q], most[p, q]) >= least
                asks[p[keep]] = asked[q[keep]] = True
            found.append(here.filter(pa.array(asks)).select(MEMBER))
        if asked is not None:
            found.append(there.filter(pa.array(asked)).select(MEMBER))
        return pa.concat_tables([table.slice(0, 0).select(MEMBER), *found])

    return run


def _linked(percent: int, width: int):
    """Links that connect all members of a block that are similar enough on full sets, and few more."""

    def run(table: pa.Table) -> pa.Table:
        links, theirs = [], None
        for here, there, apart in _slices(table):
            ours = list(shingle_sets(text_bytes(here.column("text")), width))
            theirs = theirs or list(shingle_sets(text_bytes(there.column("text")), width))
            both = np.add(*np.ix_([len(s) for s in ours], [len(s) for s in theirs]))
            shared = _shared(ours, theirs).astype(np.int64)
            x, y = np.nonzero(apart & (100 * shared >= percent * (both - shared)))
            links += forest(here.column("node").to_numpy()[x], there.column("node").to_numpy()[y])
        return pa.table({c: pa.array([link[i] for link in links], pa.int64()) for i, c in enumerate("ab")})

    return run


def _lists(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, lists, weight): the lists of each document that may have similar ones, in an order that all share.

    Rare values come first. Documents that share ``n`` values, of all that more than one has, share one of those that
    are left without the last n - 1. A list is named by how many documents have its value, and the value; ``weight``
    adds up these numbers.
    """
    values = nodes.select("node", F.explode("lowest").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    name = F.shiftleft(F.least("n", F.lit(2**15 - 1)), 48).bitwiseOR(F.shiftrightunsigned("value", 16))
    common = values.join(counts, "value").groupBy("node").agg(F.sort_array(F.collect_list(name)).alias("lists"))
    shared = F.least(F.lit(surely_shared(percent)), F.ceil(F.size("lowest") * percent / 100))
    left = common.join(nodes.select("node", "lowest"), "node").withColumn("left", (F.size("lists") - shared + 1).cast("int"))
    lists = left.where("left > 0").select("node", F.slice("lists", F.lit(1), F.col("left")).alias("lists"))
    return lists.withColumn("weight", F.aggregate("lists", F.lit(0).cast("long"), lambda sum_, x: sum_ + F.shiftright(x, 48)))


def _with_centres(lists: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each document and the centre that it is most alike, of all its lists."""
    members = lists.select("node", "weight", F.explode("lists").alias("list"))
    centres = members.groupBy("list").agg(F.max(F.struct("weight", "node"))["node"].alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = members.join(centres, "list").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(tidy(_estimated(percent)), "a long, b long, likeness double")
    return likely.groupBy("a").agg(F.max(F.struct("likeness", "b"))["b"].alias("b"))


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar enough on full sets."""
    texts = _texts(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), nodes, docs)
    text = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(tidy(_confirmed(percent, width)), "a long, b long")


def _texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """One text for each node that is wanted."""
    ids = nodes.join(wanted.distinct(), "node").select("node", F.col("doc").alias("doc_id"), "print")
    return join_ids(docs, ids, ["doc_id", "print"]).select("node", "text")


def _still_open(members: DataFrame) -> DataFrame:
    """Members of lists with several groups. All but those of the largest group ask, the others are only asked."""
    groups = members.groupBy("list", "component").agg(F.count("*").alias("n"))
    lists = groups.groupBy("list").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main")).where("size > main.n")
    return members.join(lists, "list").select(
        "list", "node", "component", "size", (F.col("size") - F.col("main.n")).alias("asking"),
        (F.col("component") != F.col("main.component")).alias("asks"),
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deals members out so that each one that asks meets each other member in one group (list, i, j)."""
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), blocks(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    deal = lambda rows, asks, i, j: rows.withColumns({"asks": F.lit(asks), "i": F.explode(i)}).withColumn("j", F.explode(j)).select(MEMBER)
    return deal(members.where("asks"), True, own("asking"), every("size")).union(deal(members, False, every("asking"), own("size")))


def _remaining(lists: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents that share a list but are in different groups."""
    known = lists.join(groups, "node", "left").select("node", F.explode("lists").alias("list"), F.coalesce("component", "node").alias("component"))
    dealt = _in_blocks(_still_open(known).checkpoint())
    dealt = dealt.join(lists.select("node", "lists"), "node").join(nodes.select("node", "sketch"), "node")
    fields, block = "list long, i int, j int, asks boolean, node long, component long", ["list", "i", "j"]
    hopeful = dealt.repartition(*block).groupBy(*block).applyInArrow(_hopeful(percent), fields).checkpoint()
    full = hopeful.join(_texts(hopeful.select("node"), nodes, docs), "node").repartition(*block)
    return full.groupBy(*block).applyInArrow(_linked(percent, width), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id linked directly or through others), kept and print.

    Documents are linked if ``percent`` of all their distinct ``width``-word shingles, at least, are in both. A text
    with fewer words is one shingle; one without words, or null, has none and no link. Documents with the same
    shingles share one node, so copies are compared once. Rows that repeat a doc_id are documents of their own, but
    come out with one component if linked. A row without a doc_id has no component and is kept. ``print`` is a hash of
    the text, which tells rows of one doc_id apart.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    fields = "doc_id long, print long, n_shingles long, node long, lowest array<long>, sketch binary"
    base = docs.mapInArrow(tidy(_sketches(width)), fields).checkpoint()
    nodes = base.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.min_by(F.struct("print", "lowest", "sketch"), "doc_id").alias("own")
    )
    nodes = nodes.select("node", "doc", "own.*").checkpoint()
    lists = _lists(nodes, percent).checkpoint()
    links = _confirm(_with_centres(lists, nodes, percent).checkpoint(), nodes, docs, width, percent)
    groups = connected_components(links)
    more = _remaining(lists, groups, nodes, docs, width, percent)
    groups = connected_components(more.union(groups.select("node", "component")))
    found = nodes.select("node", "doc").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("doc").alias("component_id"))
    placed = found.join(least, "component").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return base.select("doc_id", "n_shingles", "node", "print").join(placed, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "print"
    )
