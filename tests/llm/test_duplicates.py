"""Near duplicates of texts, vectors and fingerprints against comparisons of all pairs."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.fingerprints import fingerprint_documents, within_radius
from barwise.llm.near_duplicates import near_duplicates
from barwise.llm.text import shingle_sets
from barwise.llm.vectors import near_duplicate_vectors
from tests.llm.conftest import invented_text


def components(ids, linked):
    """The smallest id reachable from each, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


def word_runs(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def edited_texts():
    """Copies and edits of invented texts, short ones, and unrelated texts with one passage in common."""
    rng, texts, passage = random.Random(3), [], invented_text(99, 60)
    for group in range(25):
        base = invented_text(group, rng.choice([4, 6, 9, 15, 40, 150, 400])).split()
        for _ in range(rng.choice([1, 2, 3, 12, 40])):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = "edit" + str(rng.randrange(1000))
            texts.append(" ".join(own).upper() if rng.random() < 0.2 else "  ".join(own))
    texts += [f"{invented_text(500 + i, 50)} {passage} {invented_text(900 + i, 50)}" for i in range(60)]
    return [*texts, None, "", " ", "one", "One", "one two"]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    texts = edited_texts()
    order = random.Random(1).sample(range(1000), len(texts))
    docs = dict(zip(order, texts, strict=True))
    sets = {i: word_runs(t, width) for i, t in docs.items()}
    links = [
        (a, b) for a in docs for b in docs
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(docs, links)
    found = near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), width, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (expected[r["doc_id"]] == r["doc_id"]) for r in found)


def test_copies_that_are_similar_to_their_original_alone(spark):
    rng, original = random.Random(8), invented_text(77, 400).split()
    texts = [original]
    for i in range(600):
        own = list(original)
        for k in range(7):  # seven words far apart change 35 of 396 runs of five
            own[rng.randrange(k * 56 + 5, k * 56 + 50)] = f"edit{i}x{k}"
        texts.append(own)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {0}


def test_shingles_of_many_texts_take_little_memory():
    texts = [invented_text(i % 50, 300).encode() for i in range(2500)]
    tracemalloc.start()
    try:
        assert sum(len(x) for x in shingle_sets(texts, 5)) > 500_000
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_odd_documents(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r["component_id"] for r in found if r["doc_id"] in (9, 20)} == {9}
    assert near_duplicates(no_docs).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.3])).tolist() for i in range(400)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [], [1.0, 2.0], [2.0, 4.0]]
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    links = [(a, b) for a in usable for b in usable if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    expected = components(range(len(vectors)), links)
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    total = sum(r["n_links"] for r in found)
    assert len(found) == len(vectors)
    assert 0.98 * 2 * len(links) <= total <= 2 * len(links)
    assert np.mean([expected[r["vec_id"]] == r["component_id"] for r in found]) > 0.98
    assert all(r["n_links"] == 0 for r in found if r["vec_id"] not in usable)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (230, 229)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == components({x for p in links for x in p}, links)


def test_components_of_many_links(spark):
    rng = random.Random(5)
    for nodes, n in ((400, 250), (400, 390), (60, 600), (5, 0)):
        links = [(rng.randrange(-nodes, nodes), rng.randrange(-nodes, nodes)) for _ in range(n)]
        found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert len(found) == len({x for p in links for x in p})
        assert {r["node"]: r["component"] for r in found} == components({x for p in links for x in p}, links)


def test_radius_search_matches_all_pairs(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in prints for _ in range(3)]
    signed = sorted({p - (1 << 64) * (p >> 63) for p in prints})
    df = spark.createDataFrame([(p,) for p in signed], "simhash long")
    expected = {(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = [tuple(r) for r in within_radius(df, df, 3).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_fingerprints_of_edited_texts(spark, odd_docs, no_docs):
    import hashlib

    texts = [invented_text(i, 200) for i in range(30)] + ["", None, "ab", invented_text(0, 200)]
    found = fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    texts = [t or "" for t in texts]
    for i, row in enumerate(found):
        cut, after = len(texts[i]) // 4, texts[(i + 1) % len(texts)]
        edited = texts[i][: len(texts[i]) - cut] + after[:cut]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["n_chars"] == len(texts[i])
    assert found[0]["fingerprint"] == found[33]["fingerprint"]
    assert np.mean([r["near_edited"] for r in found[:29]]) > np.mean([r["near_next"] for r in found[:29]]) + 0.3
    assert fingerprint_documents(odd_docs.where("doc_id is not null")).count() == 13
    assert fingerprint_documents(no_docs).agg(F.count("*")).first()[0] == 0


def test_links_of_a_group_with_a_third_of_all_vectors(spark):
    rng = np.random.default_rng(11)
    centre = rng.normal(size=64)
    vectors = rng.normal(size=(6000, 64))
    vectors[::3] = centre + 0.19 * rng.normal(size=(2000, 64))  # a cosine of about 0.965 to each other
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(df).collect()}
    counted = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert links[::3].mean() > 1000
    assert (counted <= links).all()
    assert counted.sum() >= 0.97 * links.sum()
    assert all(found[i]["component_id"] == (0 if links[i] else i) for i in range(0, len(vectors), 3))
