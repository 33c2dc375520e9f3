"""Writers: partition-replacing overwrites, key-idempotent appends and exports.

Plain Parquet has no MERGE, so the writers express the two update patterns
the jobs need as Spark writes:

* replace only the partitions a run produced (dynamic partition overwrite),
* also clear the partitions of groups that have no rows any more.

Both assume one writer per table at a time.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs without an explicit location, model stores and streaming
    checkpoints go below it. The setting is read from the session, never invented.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own scratch space is shared enough.
        local = tempfile.mkdtemp(prefix="barwise-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their outputs")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Partitions absent from ``df`` (other symbols, other logs) keep their files.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_groups(df: DataFrame, seen: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...]) -> None:
    """Like :func:`overwrite_partitions`, but replaces the partition of every group in ``seen``.

    All groups of ``df`` are in ``seen``. A group without rows in ``df`` gets one
    row that is null outside the partition columns; :func:`present_rows` leaves it out.

    Most groups have a few rows only, and creating their folders and files takes the time. So the groups are dealt over
    all shuffle partitions; by size alone, Spark would leave thousands of them to one task.
    """
    groups, rows = seen.select(*partition_cols).distinct().alias("g"), df.alias("r")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"r.{c}")) for c in partition_cols]
    columns = [F.col(f"{'g' if c in partition_cols else 'r'}.{c}") for c in df.columns]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By a hash: by the columns themselves the rows may lie already, in partitions that Spark then joins by size.
    whole = groups.join(rows, same, "left").select(*columns).repartition(tasks, F.xxhash64(*partition_cols))
    overwrite_partitions(whole, path, partition_cols)


def present_rows(df: DataFrame, partition_cols: list[str] | tuple[str, ...]) -> DataFrame:
    """The rows of a table written by :func:`replace_groups` without those that mark empty groups."""
    return df.dropna("all", subset=[c for c in df.columns if c not in partition_cols])


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows that the calling job has just written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def put_files(spark: SparkSession, staged: str, path: str, name: Callable[[str], str]) -> None:
    """Move the single file of each ``<column>=<value>`` folder in ``staged`` to ``path``, named by its value.

    Each file replaces an earlier one of its name in one step, so a reader sees either of them whole. A stop on the way
    leaves some files old and some new; the same call again finishes the job.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(staged), hadoop.Path(path)
    files = hadoop.FileContext.getFileContext(target.toUri(), conf) if target.toUri().getScheme() else hadoop.FileContext.getFileContext(conf)
    source_fs, target_fs = source.getFileSystem(conf), target.getFileSystem(conf)
    target_fs.mkdirs(target)
    earlier = {status.getPath().getName() for status in target_fs.listStatus(target)}
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE

    def put(folder: str) -> None:
        for status in source_fs.listStatus(hadoop.Path(source, folder)):
            file = status.getPath()
            if not file.getName().startswith(("_", ".")):
                new = name(unquote(folder.split("=", 1)[1]))
                # A rename that replaces a file looks at both first, which takes much longer than a plain one.
                if new in earlier or not target_fs.rename(file, hadoop.Path(target, new)):
                    files.rename(file, hadoop.Path(target, new), options)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(put, [x for x in folder_names(spark, staged) if "=" in x]))


def write_team_exports(latest: DataFrame, exports: DataFrame, path: str) -> None:
    """Per team, a headered CSV of ``(prediction, symbol)`` and one JSON object file.

    ``latest`` holds one row per (team, symbol); ``exports`` one row per team
    with its ``predictions_json``. Files land under ``<path>/csv/team=<t>/`` and
    ``<path>/json/team=<t>/``.
    """
    (
        latest.select("team", "prediction", "symbol")
        .repartition("team")
        .sortWithinPartitions("team", "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("team")
        .csv(f"{path}/csv")
    )
    (
        exports.select("team", F.col("predictions_json").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("team")
        .text(f"{path}/json")
    )


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path`` (none when it does not exist)."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def batch_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the ``batch=<id>`` folders under ``root`` (empty when it does not exist)."""
    return sorted(int(name.split("=", 1)[1]) for name in folder_names(spark, root) if name.startswith("batch="))
