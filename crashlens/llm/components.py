"""Connected components of a graph given as pairs of linked keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crashlens.llm.storage import stored


FEW_LINKS = 100_000  # that many rows take about 10 MB when a join holds them in memory


def connected_components(links: DataFrame) -> DataFrame:
    """key, component (least key reachable) for every key in ``links`` (a, b: bigint).

    Alternating star steps: each key's neighbours are attached to its least neighbour, first the
    greater ones, then the smaller ones, until all hang on their component's least key. Least
    neighbours are found by aggregates, which sum a key with very many neighbours in parallel;
    each step is stored, so a lost executor repeats one step at most.
    """
    edges = stored(_ordered(links), "links")
    seen = _state(edges)
    while True:
        edges = stored(star_step(edges, few=seen[0] <= FEW_LINKS), "links")
        state = _state(edges)
        if state == seen:
            break
        seen = state
    roots = edges.groupBy("b").agg(F.min("b").alias("component")).select(F.col("b").alias("key"), "component")
    return edges.select(F.col("a").alias("key"), F.col("b").alias("component")).union(roots)


def star_step(edges: DataFrame, few: bool) -> DataFrame:
    """Links after one step. Least neighbours are broadcast only if the links are ``few``.

    Links that hang on few keys compress so well that the size of their files would let Spark
    broadcast millions of them through the driver's memory.
    """
    way = "broadcast" if few else "merge"
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    greater = both.where("b > a").join(least.hint(way), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = _ordered(greater)
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    smaller = large.join(least.hint(way), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(smaller.union(least))


def _state(edges: DataFrame) -> Row:
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
