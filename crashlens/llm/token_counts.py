"""Exact histogram of encoded document lengths, with the totals for every context limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.encoding import encoded_texts, shared_encoder
from crashlens.llm.storage import stored

SPAN = 1024  # lengths whose running sums are taken together


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """n_tokens, n_docs: how many texts of ``docs`` (text) encode to each length.

    Null and empty texts have length 0. Each task counts its own batches first, so that a common
    length is summed in parallel.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def lengths(batches):
        for batch in batches:
            found = [len(ids) for _, ids in encoded_texts(encoder, batch.column(0), None)]
            sizes, counts = np.unique(np.array(found, np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"n_tokens": sizes, "n": counts.astype(np.int64)})

    return (docs.select("text").mapInArrow(lengths, "n_tokens bigint, n bigint")
            .groupBy("n_tokens").agg(F.sum("n").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit, what a corpus cut there keeps.

    ``docs_over``: documents longer than the limit; ``share_within``: share of documents that fit,
    so that the least limit with share_within >= q is the q-quantile of lengths; ``kept_tokens``:
    tokens left when each document is cut at the limit; ``total_tokens``: tokens of all documents.
    An empty histogram gives no rows. The sums run from the longest length down, within spans of
    SPAN lengths and over one row per span, so no task holds the whole histogram.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    rows = stored(histogram, "length-histogram").withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    longer = Window.rowsBetween(Window.unboundedPreceding, -1)
    over = longer.orderBy(F.desc("span"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = rows.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t")).select(
        "span", F.coalesce(F.sum("d").over(over), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("t").over(over), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("total_tokens"))
    inner = longer.partitionBy("span").orderBy(F.desc("n_tokens"))
    sums = (rows.withColumn("d", F.coalesce(F.sum("n_docs").over(inner), F.lit(0)))
            .withColumn("t", F.coalesce(F.sum(tokens).over(inner), F.lit(0))).join(spans, "span"))
    docs_over = F.col("docs_above") + F.col("d")
    tokens_over = F.col("tokens_above") + F.col("t")
    return sums.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", docs_over.alias("docs_over"),
        (1 - docs_over / F.col("all_docs")).alias("share_within"),
        (F.col("total_tokens") - tokens_over + docs_over * F.col("n_tokens")).alias("kept_tokens"),
        "total_tokens")
