"""Tokens, windows, languages, licenses, personal data, scores and mixes of texts."""

import gc
import math
import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm import language, licenses, mixing, ngram_model, packing, personal_data, token_counts
from barwise.llm.text import id_remainder
from tests.llm.conftest import invented_text

ODD = [
    "a\x1cb  c\x85d   x　​ it's I'LL <|endoftext|> x<|endoftext|>y", "  a\n\n b", "日本語 ٣٤ ½ ²", "", None, " ",
    "é \U0001f600 z ́a ΑΣ ΑΣ. İ", "\n", " \n a  ", "don't'sx 's", "<|startoftext|>", "word, word. Word", "a" * 3000,
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(ODD):
        assert found[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False)), text
        assert found[i]["n_bytes"] == len((text or "").encode())


def test_windows_hold_every_token_once(spark):
    texts = ODD + [invented_text(i, 10 + 37 * i % 900) for i in range(120)] + [invented_text(1, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), length=256).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        by_doc[r["doc_id"]].append((r["start"], ids))
        by_window[r["sequence_id"]].append((r["offset"], len(ids)))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(by_doc[i])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in by_window.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 256
        assert end.bit_count() == 1  # full, or a power of two: no padding


def test_a_task_leaves_no_words_behind_after_packing(spark, monkeypatch):
    docs, tasks = spark.range(1).selectExpr("id as doc_id", "'one two' as text"), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: tasks.append(run))
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    assert sum(map(len, tasks[0](iter([pa.RecordBatch.from_pydict({"doc_id": [0], "text": ["one two"]})])))) == 2  # 3 ids
    assert not [x for x in gc.get_objects() if isinstance(x, packing.WordEncoder)]


def test_languages_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("test", id_remainder(3) == 1)
    model = language.fit_language_model(docs.where("not test"))
    found = language.identify_language(docs.where("test and lang is not null"), model).where("lang_pred != 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    rows = language.identify_language(odd_docs, model).collect()
    assert [r["lang_pred"] for r in rows if r["doc_id"] in (0, 1, 2, 3)] == ["und"] * 4
    assert language.identify_language(odd_docs, language.fit_language_model(no_docs)).where("lang_pred = 'und'").count() == len(rows)


def test_license_notices():
    scanner = licenses.LicenseScanner(licenses.NOTICES, 0.2)
    for name, notice in licenses.NOTICES.items():
        text = f"Some words. {notice}\nAnd more."
        found = list(scanner.scan(text))
        assert [(text[a:b], k) for a, b, k, *_ in found] == [(notice, name)] or name in ("BSD-3-Clause",), (name, found)
    assert list(scanner.scan("Her driving license was renewed. The licence fee rose.")) == []
    changed = list(scanner.scan("This work is licenced under the GNU General Public License, version 3."))
    assert changed[0][2] == "GPL-3.0"
    assert changed[0][4] == "licensed > licenced"


def test_strict_personal_data_follows_its_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    # Addresses and numbers are made up for the test.
    parts = ["a.b@c.example", "@", "x@y", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", ".", "7", " ", "é", "-", "a@b.c@d.e"]
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 9)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text)]
        assert list(personal_data.strict_matches(text)) == expected, text


def test_every_separator_of_a_pattern_is_searched():
    # Addresses are made up for the test.
    for kind, found in [("email", "jo @ mail . example"), ("email", "jo@mail{dot}example"), ("email", "jo {AT} mail.example"), ("ip", "192(.)0(.)2(.)7")]:
        text = f"Ask, {found}, today"
        assert (kind, 5, 5 + len(found)) in list(personal_data.proposals(text)), found


def test_personal_data_is_redacted_and_clean_text_stays(spark, odd_docs, no_docs):
    # Addresses and numbers are made up for the test.
    texts = ["Write to jo@mail.example now, or call +1 (555) 010-9999.", "Host 10.0.0.300 and 4111 1111 1111 1112", None, "nothing 12 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in personal_data.redact(docs, personal_data.fit_span_model(docs)).orderBy("doc_id").collect()]
    assert found == ["Write to <email> now, or call <phone>.", *texts[1:]]
    assert personal_data.redact(odd_docs, None).columns == odd_docs.columns
    assert personal_data.personal_data(no_docs, personal_data.fit_span_model(no_docs)).count() == 0


def test_personal_data_is_learned_from_every_document(spark):
    # Addresses are made up for the test.
    rows = [(i, f"Host {'1' * (i % 3 + 1)}.0.0.{200 + 2 * i} and 4111 1111 1111 {1000 + i}, jo{i}@mail.example") for i in range(60)]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    alone = personal_data.fit_span_model(few)
    others = spark.range(1000, 200_000).select(F.col("id").alias("doc_id"), F.lit("nothing").alias("text"))
    among = personal_data.fit_span_model(few.union(others))
    assert alone.thresholds == among.thresholds
    assert alone.trees.start == among.trees.start
    assert [[part.tolist() for part in tree] for tree in alone.trees.trees] == [[part.tolist() for part in tree] for tree in among.trees.trees]


def test_a_full_count_filter_is_read_up_to_its_highest_level():
    full = ngram_model.CountFilter(np.ones(64, bool), 3)
    assert full.levels(np.arange(5, dtype=np.uint32)).tolist() == [3] * 5


def test_the_count_filter_grows_with_the_training_texts():
    for tokens in (10**6, 10**9, 10**11):
        parts = tokens // 10**6 + 8
        assert ngram_model.filter_bits(tokens, parts) * parts >= 0.99 * ngram_model.BITS * tokens
    grams, counts = np.arange(50_000, dtype=np.uint32), np.arange(50_000) % 9
    levels = ngram_model.CountFilter.of(grams, counts, ngram_model.filter_bits(int(counts.sum()), 1)).levels(grams)
    least = np.frexp(counts)[1]
    assert (levels >= least).all()
    assert (levels == least).mean() > 0.9


def test_scores_match_counts_and_beat_single_words(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = ngram_model.score_texts(docs, id_remainder(7) != 2).collect()
    texts, counts = {r["doc_id"]: r["text"] for r in docs.collect()}, Counter()
    for r in rows:
        if r["learned"]:
            counts.update([*(texts[r["doc_id"]] or "").encode().lower().split(), None])
    total = counts.total() + len(counts) + 1
    for r in rows[:100]:
        tokens = [*(texts[r["doc_id"]] or "").encode().lower().split(), None]
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in tokens))
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), counts.total())
    held_out = [r for r in rows if not r["learned"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert ngram_model.score_texts(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert ngram_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_mix_reaches_its_targets(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken", "times").collect()
    sizes = {r["source"]: r["source_size"] for r in rows}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    goal, free, left = {}, set(sizes), sum(sizes.values())
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]]:
        goal |= {s: 3 * sizes[s] for s in over}
        free -= set(over)
        left = sum(sizes.values()) - sum(goal.values())
    goal |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["target"] == pytest.approx(goal[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["times"] == sorted(r["times"])
        assert all(0 <= t <= 1 for t in r["times"])
    assert all(abs(taken[s] - goal[s]) <= 1 for s in goal)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).select(*rows[0].__fields__).collect()))
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).count() == 0


def test_pipeline_stages_take_odd_documents(spark, odd_docs, no_docs, tmp_path):
    import corpus_pipeline

    for start in (odd_docs, no_docs):
        docs = start
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            columns = docs.columns
            stage(spark, docs, "").write.parquet(path := f"{tmp_path}/{start is odd_docs}-{name}")
            docs = spark.read.parquet(path)
            assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        assert (docs.count() > 0) == (start is odd_docs)


def test_windows_follow_the_order_of_the_documents(spark, tmp_path):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, invented_text(i, 300)) for i in range(400)], "doc_id long, text string")
    docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few documents would share one task
    try:
        found = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = defaultdict(set)
    for r in found:
        tasks[r["sequence_id"] >> 36].add(r["doc_id"])
    in_order = [tasks[t] for t in sorted(tasks)]
    assert len(in_order) > 1
    assert all(max(a) < min(b) for a, b in zip(in_order[:-1], in_order[1:], strict=True))


def test_junk_is_in_no_language(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.where("lang is not null").count() >= 0.99 * docs.where("lang is not null").count()
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_rows_of_one_id_are_judged_by_their_texts(spark):
    import corpus_pipeline

    a, b = invented_text(1, 200), invented_text(2, 200)
    rows = [(1, a), (2, a), (2, b), (2, b), (3, None), (None, a), (None, a)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, None), (None, a), (None, a)], key=str)
