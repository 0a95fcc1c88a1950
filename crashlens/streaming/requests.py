"""Service metrics from the gateway request log, maintained by a Structured Streaming job.

The stream keeps one small table: request counts per (minute, endpoint, instance, status class,
latency bucket), after dropping repeated request ids. Late rows, however late, update their own
minute. Trailing-window views (quantiles, throughput, error rate, alert states) are then batch
queries over that table joined to a minute spine, so minutes without requests still appear.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import run_dir

# Upper edges, in seconds, of the latency histogram buckets; a last bucket is unbounded.
LATENCY_EDGES: tuple[float, ...] = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0,
                                    2.5, 5.0, 7.5, 10.0)
SCORING_ENDPOINT = "/v1/predict-severity"
INSTANCES: tuple[str, ...] = ("serving-1", "serving-2", "serving-3", "serving-4")


def bucket_index(latency_s: F.Column, edges: tuple[float, ...] = LATENCY_EDGES) -> F.Column:
    """Index of the first bucket whose upper edge is >= the latency; len(edges) if none."""
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(latency_s <= edges[i], F.lit(i)).otherwise(expr)
    return expr


def minute_counts(requests: DataFrame, edges: tuple[float, ...] = LATENCY_EDGES) -> DataFrame:
    """Per-minute histogram rows of deduplicated requests (works on a batch or a stream)."""
    t = F.col("received_at")
    return (requests.dropDuplicates(["request_id"])
            .groupBy(F.date_trunc("minute", t).alias("minute_start"),
                     (F.date_trunc("minute", t - F.expr("INTERVAL 1 MICROSECOND"))
                      + F.expr("INTERVAL 1 MINUTE")).alias("minute_end"),
                     "endpoint", "instance",
                     F.col("status").between(200, 299).alias("ok"),
                     bucket_index(F.col("latency_ms") / 1000.0, edges).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("requests")))


def stream_minute_counts(spark: SparkSession, source: str, state_dir: str | None = None,
                         edges: tuple[float, ...] = LATENCY_EDGES) -> DataFrame:
    """Run the request-log stream to the end of the available input and return its table.

    The checkpoint lives under ``state_dir`` so a restarted job resumes where it stopped; the
    result table is rewritten whole by each micro-batch (complete mode), so a replayed batch
    writes the same table again.
    """
    base = state_dir or run_dir(spark, "request_metrics")
    sink = os.path.join(base, "minute_counts")
    stream = file_stream(spark, source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    with state_on_disk(spark):
        query = (minute_counts(stream, edges).writeStream.outputMode("complete")
                 .option("checkpointLocation", os.path.join(base, "checkpoint"))
                 .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB: on local disk, not in executor memory.

    Request ids are remembered for good, since a log line may be shipped again however late.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def file_stream(spark: SparkSession, source: str, files_per_batch: int = 64) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first; a single landed file is
    streamed from its folder through a file-name filter."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(source)


def minute_spine(counts: DataFrame) -> DataFrame:
    """Evaluation times: each minute boundary from the first after the earliest request to the
    first at or after the latest."""
    r = counts.agg((F.min("minute_start") + F.expr("INTERVAL 1 MINUTE")).alias("lo"),
                   F.max("minute_end").alias("hi"))
    return r.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("t"))


def trailing(counts: DataFrame, minutes: int, keys: list[str]) -> DataFrame:
    """Sum counts over the window (t - minutes, t] for every t a minute reaches."""
    shifted = counts.withColumn("__k", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))).withColumn(
        "t", F.col("minute_end") + F.make_dt_interval(mins=F.col("__k")))
    return shifted.groupBy("t", *keys).agg(F.sum("requests").alias("requests"))


def quantile_from_buckets(cum: F.Column, counts: F.Column, n: F.Column, q: float,
                          edges: tuple[float, ...] = LATENCY_EDGES) -> F.Column:
    """Histogram quantile by linear interpolation of the rank q*n inside its bucket."""
    upper = F.array(*[F.lit(e) for e in edges])
    rank = F.lit(q) * n
    idx = F.array_position(F.transform(cum, lambda c: c >= rank), True) - 1
    lower_e = F.when(idx == 0, F.lit(0.0)).otherwise(F.get(upper, idx - 1))
    upper_e = F.get(upper, idx)
    before = F.when(idx == 0, F.lit(0)).otherwise(F.get(cum, idx - 1))
    inside = F.get(counts, idx)
    est = lower_e + (upper_e - lower_e) * (rank - before) / inside
    return F.when(n > 0, F.when(idx >= len(edges), F.lit(edges[-1])).otherwise(est))


def latency_view(counts: DataFrame, edges: tuple[float, ...] = LATENCY_EDGES,
                 endpoint: str = SCORING_ENDPOINT) -> DataFrame:
    """t, requests, p50_s, p95_s over the trailing five minutes of scoring requests."""
    scoring = counts.where(F.col("endpoint") == endpoint)
    spine = minute_spine(scoring)
    per = trailing(scoring, 5, ["bucket"])
    nb = len(edges) + 1
    hist = per.groupBy("t").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "requests"))).alias("h"))
    counts_arr = F.transform(F.sequence(F.lit(0), F.lit(nb - 1)),
                             lambda i: F.coalesce(F.element_at(F.col("h"), i), F.lit(0)).cast("long"))
    hist = hist.withColumn("c", counts_arr)
    hist = hist.withColumn("cum", F.transform(
        F.sequence(F.lit(1), F.lit(nb)), lambda j: F.aggregate(F.slice("c", 1, j), F.lit(0).cast("long"),
                                                              lambda a, x: a + x)))
    hist = hist.withColumn("n", F.get(F.col("cum"), nb - 1))
    out = spine.join(hist, "t", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("t", n.alias("requests"),
                      quantile_from_buckets(F.col("cum"), F.col("c"), n, 0.5, edges).alias("p50_s"),
                      quantile_from_buckets(F.col("cum"), F.col("c"), n, 0.95, edges).alias("p95_s"))


def throughput_view(counts: DataFrame) -> DataFrame:
    """minute, endpoint, requests, rps and the endpoint's running total of requests."""
    per = counts.groupBy(F.col("minute_start").alias("minute"), "endpoint").agg(
        F.sum("requests").alias("requests"))
    w = Window.partitionBy("endpoint").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("minute", "endpoint", "requests", (F.col("requests") / 60.0).alias("rps"),
                      F.sum("requests").over(w).alias("running_total"))


def error_view(counts: DataFrame) -> DataFrame:
    """t, requests, errors, error_rate over the trailing five minutes, all endpoints."""
    spine = minute_spine(counts)
    per = trailing(counts, 5, ["ok"]).groupBy("t").agg(
        F.sum("requests").alias("requests"),
        F.sum(F.when(~F.col("ok"), F.col("requests")).otherwise(0)).alias("errors"))
    out = spine.join(per, "t", "left")
    req = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    err = F.coalesce(F.col("errors"), F.lit(0)).cast("long")
    return out.select("t", req.alias("requests"), err.alias("errors"),
                      F.when(req > 0, err / req).alias("error_rate"))


def alert_states(latency: DataFrame, errors: DataFrame, counts: DataFrame,
                 p95_limit: float = 0.3, error_limit: float = 0.01,
                 instances: tuple[str, ...] = INSTANCES) -> DataFrame:
    """rule, series, t, state for the latency, error-rate and instance-down rules."""
    spine = errors.select("t")
    observed = spine.join(latency, "t", "left").fillna(0, ["requests"])  # also minutes before the first scoring request
    lat = observed.select("t", F.lit("latency_p95").alias("rule"), F.lit("").alias("series"),
                         (F.col("requests") == 0).alias("no_data"),
                         F.coalesce(F.col("p95_s") > p95_limit, F.lit(False)).alias("cond"),
                         F.lit(5).alias("hold"))
    err = errors.select("t", F.lit("error_rate").alias("rule"), F.lit("").alias("series"),
                        F.col("error_rate").isNull().alias("no_data"),
                        F.coalesce(F.col("error_rate") > error_limit, F.lit(False)).alias("cond"),
                        F.lit(5).alias("hold"))
    seen = counts.groupBy(F.col("minute_end").alias("t"), "instance").agg(
        F.sum("requests").alias("n"))
    inst = spine.select("t", F.explode(F.array(*[F.lit(i) for i in instances])).alias("series"))
    down = inst.join(seen.withColumnRenamed("instance", "series"), ["t", "series"], "left").select(
        "t", F.lit("instance_down").alias("rule"), "series", F.lit(False).alias("no_data"),
        (F.coalesce(F.col("n"), F.lit(0)) == 0).alias("cond"), F.lit(1).alias("hold"))
    allr = lat.unionByName(err).unionByName(down)
    w = Window.partitionBy("rule", "series").orderBy("t")
    held = F.col("cond") & ~F.col("no_data")
    allr = allr.withColumn("__breaks", F.sum((~held).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.row_number().over(Window.partitionBy("rule", "series", "__breaks").orderBy("t"))
    allr = allr.withColumn("__run", F.when(held, run - F.when(F.col("__breaks") > 0, 1).otherwise(0)))
    state = (F.when(F.col("no_data"), F.lit("NoData"))
             .when(held & (F.col("__run") >= F.col("hold") + 1), F.lit("Firing"))
             .when(held, F.lit("Pending")).otherwise(F.lit("Normal")))
    return allr.select("rule", "series", "t", state.alias("state"))
