"""Periodic runs, shuffled shards and ranked search against plain versions over small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import periodic_runs, ranked_search, sharding
from barwise.llm.suffix_tree import SuffixTree
from tests.llm.conftest import invented_text


def all_runs(words, times, least):
    """Every stretch that repeats at a distance and can't be extended, by comparing words at all distances."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if end > start and length >= max(least, times * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("times", "least"), [(4, 6), (2, 2), (3, 10)])
def test_runs_match_all_distances(times, least):
    rng = random.Random(times)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 40))]
        if len(words) > 8 and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            words[start:] = [words[start + (i - start) % period] for i in range(start, len(words))]
        assert periodic_runs.runs(np.array(words, np.int64), times, least) == all_runs(words, times, least), words


def test_common_extensions_of_all_positions():
    text = [random.Random(9).randint(1, 2) for _ in range(60)]
    tree = SuffixTree(text)
    i, j = (x.ravel() for x in np.meshgrid(np.arange(60), np.arange(60)))
    i, j = i[i != j], j[i != j]
    for a, b, n in zip(i.tolist(), j.tolist(), tree.common(i, j).tolist(), strict=True):
        assert text[a : a + n] == text[b : b + n] and (max(a, b) + n == 60 or text[a + n] != text[b + n])


def test_collapsed_texts(spark, odd_docs, no_docs):
    texts = {1: "say  it again " * 5 + "now", 2: "a b a b a b", 3: "x " * 6, 4: "X x " * 3 + "end", 5: None, 6: ""}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert found[1]["collapsed"] == "say it again now" and found[1]["runs"][0].asDict() == {"start": 0, "length": 15, "period": 3}
    assert [found[i]["collapsed"] for i in range(2, 7)] == ["a b a b a b", "x", "X x X x X x end", "", ""]
    assert periodic_runs.collapse_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs.collapse_runs(no_docs).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 25, 1009])
def test_shuffle_is_a_permutation_that_can_be_taken_back(spark, n):
    rows = sharding.shuffled_shards(spark.range(n), 24, seed=3).collect()
    places = [r["slot"] * 24 + r["shard"] for r in rows]
    assert sorted(places) == sorted(r["row"] for r in rows) == list(range(n))
    if n > 1000:
        assert abs(np.corrcoef([r["row"] for r in rows], places)[0, 1]) < 0.15
    slots = spark.createDataFrame([(r["shard"], r["slot"], r["row"]) for r in rows], "shard int, slot long, wanted long")
    assert sharding.row_in_slot(slots, 24, n, seed=3).where("row != wanted").isEmpty()


def test_shards_do_not_depend_on_the_layout(spark, odd_docs, no_docs, tmp_path):
    key = lambda df: sorted(map(str, df.select("doc_id", "text", "shard", "slot").collect()))
    one = sharding.shuffled_shards(odd_docs, 3)
    assert key(one) == key(sharding.shuffled_shards(odd_docs.repartition(5, F.rand(1)), 3))
    assert key(one) != key(sharding.shuffled_shards(odd_docs, 3, seed=1))
    assert one.columns == [*odd_docs.columns, "row", "shard", "slot"]
    sharding.write_shards(one, f"{tmp_path}/shards")
    assert key(spark.read.parquet(f"{tmp_path}/shards")) == key(one)
    assert sharding.shuffled_shards(no_docs, 3).isEmpty()


def ranked(queries, docs, top):
    """Scores all documents for all queries in plain Python."""
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(find(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    found = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(find(text)) if t in c)
            scores += [(-score, i is None, i)] if score else []
        found += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top])]
    return found


@pytest.mark.parametrize(("entries", "queries_at_once"), [(2_000_000, 2000), (300, 7)])
def test_best_documents_match_all_scores(spark, monkeypatch, entries, queries_at_once):
    monkeypatch.setattr(ranked_search, "ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "QUERIES", queries_at_once)
    rng = random.Random(1)
    passages = [invented_text(i, 15) for i in range(20)]
    docs = [(i, f"{invented_text(100 + i % 90, rng.randint(1, 200))} {rng.choice(passages)}.") for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "Straße ÉCOLE x_y"), (None, passages[3]), (7, passages[3]), (7, passages[3])]
    queries = [(i, p.upper()) for i, p in enumerate(passages)] + [(90, None), (91, "unknown"), (None, "straße Éa ÉCOLE y")]
    found = ranked_search.best_documents(
        spark.createDataFrame(queries, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), top=10
    )
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(queries, docs, 10)))


def test_search_takes_odd_and_empty_tables(spark, odd_docs, no_docs):
    queries = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.best_documents(queries, odd_docs).count() > 0
    assert ranked_search.best_documents(queries, no_docs).isEmpty()
    assert ranked_search.best_documents(queries.limit(0), odd_docs).isEmpty()
