"""Versions of the feature table: as it stood at an earlier moment, what changed since, and how to catch up."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barwise.operators import bars as bar_ops
from barwise.operators import features as feat
from barwise.plans import inputs
from barwise.plans.feature_build import read_features
from barwise.schemas import FEATURES
from barwise.sources.sinks import new_run_dir, overwrite_partitions, path_exists, present_rows, replace_groups
from barwise.sources.tables import read_table

YEAR_END_2023 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def features_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime) -> DataFrame:
    """The published features that only deliveries before ``moment`` give, with a publish gate of their own."""
    before = F.col("fetched_at") < F.lit(moment)
    bars = bar_ops.latest_bars(read_table(spark, data_dir, "vendor_a_bars").where(before))
    wide = feat.vendor_indicators_wide(read_table(spark, data_dir, "vendor_indicators").where(before))
    return feat.build_features(bars, wide).where(F.col("accepted")).select(*feat.FEATURE_COLUMNS)


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per symbol, the rows of both versions and the dates added, removed or changed between them.

    A next close that the old version didn't know yet is no change.
    """
    key = ["symbol", "date"]
    same = F.lit(True)
    for c in old.columns:
        if c not in key:
            equal = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
            same = same & (equal | F.col("o.next_close").isNull() if c == "next_close" else equal)
    both = old.withColumn("there", F.lit(True)).alias("o").join(new.withColumn("there", F.lit(True)).alias("n"), key, "full")
    was, now = F.col("o.there").isNotNull(), F.col("n.there").isNotNull()
    marked = both.select(
        *key, was.alias("was"), now.alias("now"), (was & now & ~same).alias("changed")
    )
    return marked.groupBy("symbol").agg(
        F.count_if("was").alias("n_old"),
        F.count_if("now").alias("n_new"),
        F.count_if(~F.col("was")).alias("n_added"),
        F.count_if(~F.col("now")).alias("n_removed"),
        F.count_if("changed").alias("n_changed"),
        F.min(F.when(~F.col("now") | F.col("changed"), F.col("date"))).alias("first_change"),
    )


def feature_version_diff(
    spark: SparkSession, data_dir: str, moment: dt.datetime = YEAR_END_2023, folder: str | None = None
) -> DataFrame:
    """What deliveries since ``moment`` changed in the feature table; the old version is written for training."""
    path = f"{folder or new_run_dir(spark, 'feature_versions')}/features_{moment:%Y%m%dT%H%M%S}"
    overwrite_partitions(features_as_of(spark, data_dir, moment), path, ["symbol"])
    return compare_versions(read_features(spark, path), inputs.published_features(spark, data_dir))


#: The published table keeps one partition a month, and beside it a fingerprint per symbol and month.
PUBLISHED = [*FEATURES, StructField("month", DateType())]
PRINTS = "symbol string, month date, n_rows long, fingerprint string"
CHANGES = "symbol string, month date, n_old long, n_new long, n_changed long"


def _monthly(features: DataFrame) -> DataFrame:
    return features.withColumn("month", F.trunc("date", "month"))


def publish_monthly(spark: SparkSession, features: DataFrame, folder: str) -> None:
    """Publish a whole feature table by month, with its fingerprints."""
    rows = _monthly(features)
    rows.repartition("month").write.partitionBy("month").parquet(f"{folder}/features")
    feat.fingerprint(read_published(spark, folder), "symbol", "month").write.parquet(f"{folder}/fingerprints")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return present_rows(spark.read.schema(StructType(PUBLISHED)).parquet(f"{folder}/features"), ["month"])


def republish(spark: SparkSession, new: DataFrame, folder: str) -> DataFrame:
    """Rewrite the months of the published table in which a symbol of ``new`` differs; return what changed in them.

    Fingerprints name those months, so no rows of others are compared or rewritten. Symbols that ``new`` lacks keep
    their rows. A stop on the way is mended by the next run, which finds the same differences.
    """
    work = new_run_dir(spark, "republished")
    _monthly(new).write.parquet(f"{work}/new")
    new = spark.read.schema(StructType(PUBLISHED)).parquet(f"{work}/new")
    key = ["symbol", "month"]
    before = spark.read.schema(PRINTS).parquet(f"{folder}/fingerprints")
    after = feat.fingerprint(new, *key)
    ours = before.join(new.select("symbol").distinct(), "symbol", "left_semi")
    both = ours.withColumnRenamed("fingerprint", "was").join(after.select(*key, "fingerprint"), key, "full")
    both.where(~F.col("was").eqNullSafe(F.col("fingerprint"))).select(*key).write.parquet(f"{work}/differ")
    differ = spark.read.schema("symbol string, month date").parquet(f"{work}/differ")
    months = [m for (m,) in differ.select("month").distinct().collect()]  # as many as the calendar has
    if not months:
        return spark.createDataFrame([], CHANGES)
    published = read_published(spark, folder).where(F.col("month").isin(months))
    o, n = (df.join(differ, key, "left_semi").withColumn("there", F.lit(True)).alias(side) for df, side in ((published, "o"), (new, "n")))
    joined = o.join(n, [*key, "date"], "full")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("there", *new.columns) if c not in (*key, "date")]
    changed = joined.groupBy(*key).agg(
        F.count("o.there").alias("n_old"), F.count("n.there").alias("n_new"), F.count_if(~reduce(and_, same)).alias("n_changed")
    )
    changed.write.parquet(f"{work}/changed")
    kept = published.join(differ, key, "left_anti")
    kept.unionByName(new.join(differ, key, "left_semi")).write.parquet(f"{work}/months")
    before.join(differ, key, "left_anti").unionByName(after.join(differ, key, "left_semi")).write.parquet(f"{work}/fingerprints")
    rewritten = spark.read.schema(StructType(PUBLISHED)).parquet(f"{work}/months")
    replace_groups(rewritten.repartition("month"), differ.select("month"), f"{folder}/features", ["month"])
    spark.read.schema(PRINTS).parquet(f"{work}/fingerprints").write.mode("overwrite").parquet(f"{folder}/fingerprints")
    return spark.read.schema(CHANGES).parquet(f"{work}/changed")


def republish_changed_months(
    spark: SparkSession, data_dir: str, moment: dt.datetime = YEAR_END_2023, folder: str | None = None
) -> DataFrame:
    """Bring the feature table published in ``folder`` up to date, month by month, and return the months that changed.

    Without a table there, the one that deliveries before ``moment`` give is published first.
    """
    folder = folder or new_run_dir(spark, "published")
    if not path_exists(spark, f"{folder}/fingerprints"):
        publish_monthly(spark, features_as_of(spark, data_dir, moment), folder)
    return republish(spark, inputs.published_features(spark, data_dir), folder)
