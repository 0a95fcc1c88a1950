"""Writes of the accident lake: layer tables partitioned by vintage, append-only dimensions
with stable surrogate keys, and per-vintage fact replacement."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.evaluation import prefix_sums


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_vintages(df: DataFrame, path: str, partition: str = "_millesime", open_files: int = 8) -> None:
    """Write a layer table partitioned by vintage; a rerun replaces only the vintages it holds.

    Each task keeps a file open per vintage, so it needn't sort its rows first; beyond ``open_files``
    vintages it sorts the rest. Spark has a session setting for this. It is left as it is where the
    session has one, and stays set otherwise, since other threads may be writing.
    """
    conf = df.sparkSession.conf
    if conf.get(OPEN_FILES) == "0":
        conf.set(OPEN_FILES, str(open_files))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def input_version(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of a folder's files, one level of subfolders included.

    Results that are kept for a folder are kept under it, so that new input is seen.
    """
    if not path_exists(spark, folder):
        return "absent"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for entry in files.listStatus(path):
        found += files.listStatus(entry.getPath()) if entry.isDirectory() else [entry]
    return hashlib.sha1(repr(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime())
                                    for f in found)).encode()).hexdigest()


def read_layer(spark: SparkSession, path: str, vintages: Iterable[int] | None = None,
               partition: str = "_millesime") -> DataFrame:
    """Read a layer table, pruned to the given vintages; a missing layer is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"layer not found: {path}")
    df = spark.read.parquet(path)
    if vintages is not None:
        df = df.where(F.col(partition).isin(list(vintages)))
    return df


def upsert_dimension(spark: SparkSession, batch: DataFrame, path: str, natural: Sequence[str],
                     key: str, staging: str) -> DataFrame:
    """Insert unseen natural keys with new surrogate keys; existing keys never change.

    New keys are numbered in natural-key order after the current maximum, with a distributed
    prefix sum rather than a global window. The new rows are materialized in ``staging`` before
    they are appended, so the dimension is never read and written in the same plan.
    """
    nat = list(natural)
    incoming = batch.select(*nat).distinct()
    if path_exists(spark, path):
        current = spark.read.parquet(path)
        fresh = incoming.join(current.select(*nat), [incoming[c].eqNullSafe(current[c]) for c in nat],
                              "left_anti")
        top = current.agg(F.coalesce(F.max(key), F.lit(0)).alias("__top"))
    else:
        fresh = incoming
        top = spark.range(1).select(F.lit(0).cast("bigint").alias("__top"))
    numbered = prefix_sums(fresh.withColumn("__one", F.lit(1)), [], [F.asc(c) for c in nat], ["__one"])
    from crashlens.operators.reshape import attach
    numbered = attach(numbered, top).select(
        *nat, (F.col("__top") + F.col("cum___one")).cast("bigint").alias(key))
    numbered.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def replace_vintage(spark: SparkSession, frame: DataFrame, path: str, vintage: int,
                    partition: str = "_millesime") -> None:
    """Replace one vintage's rows by ``frame`` (possibly empty) without touching the others."""
    target = os.path.join(path, f"{partition}={vintage}")
    rows = frame.where(F.col(partition) == vintage).drop(partition)
    rows.write.mode("overwrite").parquet(target)


def _snapshots(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The highest snapshot number in use and the folder of the newest complete snapshot."""
    folder = os.path.join(path, "snapshots")
    if not path_exists(spark, folder):
        return 0, None
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((f.getPath().getName() for f in files.listStatus(hadoop_path)), reverse=True)
    complete = (os.path.join(folder, n) for n in names if path_exists(spark, os.path.join(folder, n, "_SUCCESS")))
    return int(names[0]) if names else 0, next(complete, None)


def publish_vintages(spark: SparkSession, frame: DataFrame, path: str, vintages: Iterable[int],
                     partition: str = "_millesime") -> None:
    """Make ``frame`` the current rows of the given vintages, all in one step.

    The rows go to a folder of their own; then a new snapshot lists the folder of every current
    vintage. Readers follow the newest complete snapshot, so a run that stops half-way changes
    nothing for them. A given vintage without rows is emptied, every other one stays as it is. Of two
    runs that publish at once, the later one fails. Folders of former snapshots are kept.
    """
    given, run = [int(v) for v in vintages], f"run={uuid.uuid4().hex}"
    number, current = _snapshots(spark, path)
    rows = os.path.join(path, "rows", run)
    frame.where(F.col(partition).isin(given)).write.partitionBy(partition).parquet(rows)
    entries = [(v, run) for v in given if path_exists(spark, os.path.join(rows, f"{partition}={v}"))]
    if current is not None:
        entries += [(r["vintage"], r["run"]) for r in spark.read.parquet(current).collect() if r["vintage"] not in given]
    spark.createDataFrame(entries, "vintage int, run string").coalesce(1).write.parquet(
        os.path.join(path, "snapshots", f"{number + 1:08d}"))


def read_published(spark: SparkSession, path: str, partition: str = "_millesime") -> DataFrame | None:
    """The current rows of every published vintage; None while there are none."""
    _, current = _snapshots(spark, path)
    entries = [] if current is None else spark.read.parquet(current).collect()
    if not entries:
        return None
    base = os.path.join(path, "rows")
    return spark.read.option("basePath", base).parquet(
        *[os.path.join(base, r["run"], f"{partition}={r['vintage']}") for r in entries]).drop("run")
