"""Best documents for each of many queries, by branch and bound on trees of documents.

Documents are reduced to the query terms that they hold, rarest first, and those that begin alike share a path of a
tree. Each node knows how often its term occurs at most in the documents below it, and the least length penalty among
them. That bounds the score of all documents below, so a query goes down only where its best ones so far can be beaten.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import text_bytes
from barwise.sources.sinks import work_dir

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Entries (a term of a document) that one tree holds at most, unless a single document has more.
ENTRIES = 2_000_000
#: Queries, and bytes of their texts, that are searched for in one pass over the documents.
QUERIES, QUERY_BYTES = 2_000, 1 << 25
#: Below a node with so few documents, or so many terms into a query, scores are computed at once.
FEW, DEEP = 16, 300


def terms(text: bytes) -> list[bytes]:
    """Letters and digits in a row; A-Z count as a-z, all characters beyond ASCII as letters."""
    return _TERM.findall(text.lower())


def _vectors(numbers: dict[bytes, int]):
    """Of each text, the number of its terms, and those with a number: which and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, which, often = [], [], []
            for text in text_bytes(batch.column("text")):
                counts = Counter(terms(text))
                sizes.append(counts.total())
                known = [(numbers[t], n) for t, n in counts.items() if t in numbers]
                which.append([x for x, _ in known])
                often.append([x for _, x in known])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64())]
            columns += [pa.array(which, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "often"])

    return run


def _worth(often: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """How much a term counts in a document, in millionths of its weight: more if frequent, less in a long document."""
    return 1_000_000_000 * often // (1000 * often + 8 * penalty)


class DocumentTree:
    """Documents as paths of term ranks, each with at least one. ``sizes`` tells how many of ``ranks`` each has.

    Documents are sorted by path, so those below a node are a range of rows. Nodes are listed by term, then row.
    """

    def __init__(self, ids: np.ndarray, penalty: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, often: np.ndarray, n_ranks: int) -> None:
        rising = np.lexsort((ranks, np.repeat(np.arange(len(ids)), sizes)))
        ranks, often = ranks[rising], often[rising]
        ends = np.cumsum(sizes)
        path, edges = ranks.astype(">u4").tobytes(), (4 * np.append(0, ends)).tolist()
        paths = [path[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__))
        begin, sizes = (ends - sizes)[order], sizes[order]
        start = np.cumsum(sizes) - sizes
        depth = np.arange(len(ranks)) - np.repeat(start, sizes)
        taken = np.repeat(begin, sizes) + depth
        self.ids, self.penalty, self.n_ranks = ids[order], penalty[order], n_ranks
        self.ranks, self.often = ranks[taken], often[taken]
        self.rows = np.repeat(np.arange(len(ids)), sizes)
        self.keys = self.rows * n_ranks + self.ranks
        self._find_nodes(start, sizes, depth)

    def _find_nodes(self, start: np.ndarray, sizes: np.ndarray, depth: np.ndarray) -> None:
        before = np.append(0, sizes[:-1])
        same = depth < before[self.rows]
        same[same] = self.ranks[(start - before)[self.rows] + depth][same] == self.ranks[same]
        parted = np.minimum.reduceat(np.where(same, len(depth), depth), start)
        shared = depth < parted[self.rows]  # with the document before, down to the first difference
        by_term = np.lexsort((self.rows, self.ranks))
        first = np.flatnonzero(~shared[by_term])
        self.low = self.rows[by_term[first]]
        self.high = np.maximum.reduceat(self.rows[by_term], first) + 1
        self.most = np.maximum.reduceat(self.often[by_term], first)
        self.least = np.minimum.reduceat(self.penalty[self.rows[by_term]], first)
        self.of_term = np.searchsorted(self.ranks[by_term[first]], np.arange(self.n_ranks + 1))
        self.worth = _worth(self.most, self.least)

    def best(self, ranks: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """doc_id and score of the ``top`` best documents for a query, given as rising ranks of terms and their weights."""
        search = _Search(self, ranks, weights, top)
        search.visit(0, len(self.ids), 0, 0)
        return search.ids, search.scores


class _Search:
    """One query's way through a tree: its best documents so far, and the rows that are settled."""

    def __init__(self, tree: DocumentTree, ranks: np.ndarray, weights: np.ndarray, top: int) -> None:
        present = tree.of_term[ranks + 1] > tree.of_term[ranks]
        self.tree, self.top, self.ranks, self.weights = tree, top, ranks[present], weights[present]
        self.ids = self.scores = np.empty(0, np.int64)
        self.least = 1  # a score below it can't be among the best
        self.settled = np.zeros(len(tree.ids), bool)
        most = [tree.worth[tree.of_term[r] : tree.of_term[r + 1]].max() for r in self.ranks]
        self.rest = [*np.cumsum((self.weights * np.array(most, np.int64))[::-1])[::-1].tolist(), 0]

    def visit(self, low: int, high: int, at: int, reached: int) -> None:
        """Settles rows ``low`` to ``high``, which reach ``reached`` at most with the terms before number ``at``."""
        tree = self.tree
        for k in range(at, len(self.ranks)):
            if reached + self.rest[k] < self.least:
                return
            nodes = slice(*tree.of_term[self.ranks[k] : self.ranks[k] + 2])
            nodes = nodes.start + np.arange(*np.searchsorted(tree.low[nodes], (low, high)))
            nodes = nodes[~self.settled[tree.low[nodes]]]
            reach = reached + self.weights[k] * tree.worth[nodes]
            few = (tree.high[nodes] - tree.low[nodes] <= FEW) | (k >= DEEP)
            hopeful = few & (reach + self.rest[k + 1] >= self.least)
            self._score(_ranges(tree.low[nodes[hopeful]], tree.high[nodes[hopeful]]))
            self.settled[_ranges(tree.low[nodes[few]], tree.high[nodes[few]])] = True
            nodes, reach = nodes[~few], reach[~few]
            for i in np.argsort(-reach, kind="stable").tolist():
                first, end = int(tree.low[nodes[i]]), int(tree.high[nodes[i]])
                self.visit(first, end, k + 1, int(reach[i]))
                self.settled[first:end] = True
        if at and reached >= self.least:
            self._score(low + np.flatnonzero(~self.settled[low:high]))

    def _score(self, rows: np.ndarray) -> None:
        size = max(1, 1_000_000 // len(self.ranks)) if len(self.ranks) else 1
        for at in range(0, len(rows), size):
            self._score_few(rows[at : at + size])

    def _score_few(self, rows: np.ndarray) -> None:
        tree = self.tree
        keys = rows[:, None] * tree.n_ranks + self.ranks
        place = np.minimum(np.searchsorted(tree.keys, keys), len(tree.keys) - 1)
        worth = np.where(tree.keys[place] == keys, _worth(tree.often[place], tree.penalty[rows][:, None]), 0)
        scores, ids = np.append(self.scores, worth @ self.weights), np.append(self.ids, tree.ids[rows])
        good = np.flatnonzero(scores >= self.least)
        good = good[np.lexsort((ids[good], -scores[good]))[: self.top]]
        self.ids, self.scores = ids[good], scores[good]
        if len(good) == self.top:
            self.least = max(1, int(self.scores[-1]))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` to before its ``high``."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


#: Stands for a missing doc_id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def _found(queries: list[tuple[np.ndarray, np.ndarray]], rank: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents (query, doc_id, score) of each tree; a task makes one after another."""

    def search(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        tree = DocumentTree(*[np.concatenate(x) for x in zip(*parts, strict=True)], len(rank))
        found = [tree.best(ranks, weights, top) for ranks, weights in queries]
        of = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        columns = [pa.array(of, pa.int32()), pa.array(ids, pa.int64(), mask=ids == _NO_ID), pa.array(scores, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                penalty = np.array([10 + 90 * n * n_docs // n_terms for n in part.column("n").to_pylist()])
                terms, often = (part.column(c).flatten().to_numpy() for c in ("terms", "often"))
                sizes = part.column("terms").value_lengths().to_numpy().astype(np.int64)
                parts.append((part.column("doc_id").fill_null(_NO_ID).to_numpy(), penalty, sizes, rank[terms], often))
                held += len(terms)
                if held >= ENTRIES:
                    yield search(parts)
                    parts, held = [], 0
        if held:
            yield search(parts)

    return run


def _search_block(asked: list[set[bytes]], docs: DataFrame, top: int) -> DataFrame:
    """The best documents (query, doc_id, score) of each tree for queries given as sets of terms."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    fields = "doc_id long, n long, terms array<int>, often array<long>"
    vectors = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_vectors(numbers), fields).checkpoint()
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    counts = np.zeros(len(numbers), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of queries
        counts[term] = n
    order = np.argsort(counts, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    weight = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in counts[order].tolist()], np.int64)
    ranks = [np.sort(rank[[numbers[t] for t in own]]) if own else rank[:0] for own in asked]
    search = _found([(r, weight[r]) for r in ranks], rank, n_docs, n_terms, top)
    return vectors.where(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")


def best_documents(queries: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score: the ``top`` best of all documents for each query (item_id, text).

    Terms are runs of letters and digits. A term weighs more the fewer documents hold it, counts more the more often a
    document holds it, and less in a long document; a document's score is the sum over the query's terms. Equal scores
    rank by doc_id, without one last. Documents that share no term that weighs anything don't rank, so a query may get
    fewer than ``top``, or none if its text is null or empty. Texts of one item_id are one query; documents that repeat
    a doc_id rank each for itself. Queries are taken in blocks of bounded size, each of which reads all documents once.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    n, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n // QUERIES), -(-size // QUERY_BYTES), 1)
    found = []
    for block in range(blocks):
        own: dict = {}
        for item, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            own.setdefault(item, set()).update(terms(text.encode()))
        names = spark.createDataFrame(list(enumerate(own)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found.append(_search_block(list(own.values()), docs, top).join(F.broadcast(names), "query"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
