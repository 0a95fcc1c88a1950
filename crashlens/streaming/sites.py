"""The current traffic state of roadside sites, kept up to date by the stream of publications."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import xml
from crashlens.sources.lake import path_exists
from crashlens.streaming.requests import file_stream


def latest_measurements(measurements: DataFrame) -> DataFrame:
    """One row per site: its latest measurement and how many it had (for a batch or a stream).

    Latest by measured_at, then publication_id, then position, so that neither the order in which
    publications arrive nor their batches matter. Flow and speed come from that one measurement.
    """
    last = F.max(F.struct("measured_at", "publication_id", "position", "flow", "speed"))
    return (measurements.where(F.col("site_id").isNotNull() & F.col("measured_at").isNotNull())
            .groupBy("site_id").agg(last.alias("last"), F.count(F.lit(1)).alias("measurements"))
            .select("site_id", "last.measured_at", "last.flow", "last.speed", "measurements"))


def run(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Bring the state table in ``out_dir`` up to date with all publications in ``source``.

    The state per site lives in the stream's checkpoint, so a later call reads new files only. Each
    batch writes the table whole, in turn to one of two folders: the other one stays complete
    while it does, and a batch that is repeated after a stop writes the same rows again.
    """
    def publish(state: DataFrame, batch_id: int) -> None:
        state.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"state-{batch_id % 2}"))

    measurements = xml.site_measurements(file_stream(spark, source).select("publication_id", "payload"))
    query = (latest_measurements(measurements).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_state(spark, out_dir)


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete state table, one row per site."""
    whole = [p for p in (os.path.join(out_dir, f"state-{k}") for k in (0, 1)) if path_exists(spark, f"{p}/_SUCCESS")]
    if not whole:
        raise FileNotFoundError(f"no traffic state in {out_dir}")
    tables = [spark.read.parquet(p) for p in whole]
    newest = max(tables, key=lambda t: t.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
    return newest.drop("batch_id")
