"""Prepares a text corpus for training: five stages, each over all documents that the one before kept.

``run`` applies them to the table ``documents`` of a folder. Between stages the documents are written as Parquet
below the session's checkpoint folder, so a lost executor never takes a run back to its beginning.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import language, mixing, near_duplicates, packing, personal_data
from barwise.llm.text import id_remainder, join_ids
from barwise.sources.sinks import new_run_dir


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable:
    """``stage``, with texts going to Python some megabytes at a time: by default a task's may all go at once, and executors
    hold them several times over. The session keeps this setting, as a stage's result is computed later.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
        return stage(spark, docs, data_dir)

    return run


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text or a single letter, and those unlike every language that the labelled ones teach.

    A third of the labelled documents don't teach; a document is dropped if its score lies below that of 999 in 1,000 of
    those of them that are recognised. Without labels, every document with a letter stays.
    """
    taught = id_remainder(3) != 1
    model = language.fit_language_model(docs.where(taught))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    right = language.identify_language(docs.where(~taught & F.col("lang").isNotNull()), model).where("lang = lang_pred")
    least = right.agg(F.percentile_approx("score", 0.001, 10_000)).first()[0] or 0.0
    found = language.identify_language(docs, model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least)).select(*docs.columns)


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates, and one of rows that repeat.

    Where a doc_id repeats with different texts, each text is judged for itself. Rows without a doc_id all stay.
    """
    columns, docs = docs.columns, docs.withColumn("_print", F.xxhash64("text"))
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id", F.col("print").alias("_print")).distinct()
    kept = join_ids(docs, copies, ["doc_id", "_print"], "left_anti")
    repeated = kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = join_ids(kept, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id", "_print"])
    return join_ids(kept, repeated, ["doc_id"], "left_anti").select(*columns).union(again.select(*columns))


@in_small_batches
def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return personal_data.redact(docs, personal_data.fit_span_model(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights, in the order of training."""
    return mixing.training_order(mixing.mix_sources(docs)).select(*docs.columns)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents in training windows, numbered in the order in which the documents were written."""
    place = {"_file": F.input_file_name(), "_block": F.input_file_block_start(), "_row": F.monotonically_increasing_id()}
    placed = docs.select("doc_id", "text").withColumns(place)
    in_order = placed.repartitionByRange(*place).sortWithinPartitions(*place)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(in_order, tokenizer, remembered=100_000)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training windows of the table ``documents`` in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
