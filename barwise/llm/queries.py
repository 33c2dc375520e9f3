"""The operators of this package applied to whole tables, as named queries of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import (
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    personal_data,
    ranked_search,
    sharding,
    token_counts,
    vectors,
)
from barwise.llm.text import id_remainder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with sources at 5, 2 and 1 takes, in training order."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    columns = mixed.select("doc_id", "size", "source_size", "target", "taken", "times")
    return columns.orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training windows of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that two thirds of the labelled documents teach."""
    docs = _table(spark, data_dir, "documents")
    held_out = id_remainder(3) == 1
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model, ["doc_id", "held_out"])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), keep=["doc_id"])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_documents(_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85).drop("print")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; the counts are of strict matches."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs, personal_data.fit_span_model(docs), keep=["doc_id"])
    strict = F.filter("spans", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS], F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that six sevenths of them teach."""
    held_out = id_remainder(7) == 2
    scored = ngram_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies after a reproducible shuffle into 24 shards with equal numbers of documents."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = sharding.shuffled_shards(rows, 24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"))
