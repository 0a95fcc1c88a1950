"""Document quality by pairwise ranking: a Bradley-Terry model over text features.

Labels say which documents are good; the model learns from pairs of a good and a poor one. The
chance that the first beats the second is the logistic function of the difference of their scores,
and a score is a weighted sum of features. The cut between good and poor is a quantile of scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.text import fold

COMPARISONS = 3        # pairs that a row of the more frequent kind takes part in
GROUP_ROWS = 100_000   # labelled documents among which pairs are formed, about
RIDGE = 1e-3
CUT = 0.7              # where the quantile lies on the scale of scores from 0 to 1

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_COMMON = b" \t\r\n.,;:'\"-()?" + _LETTERS + _DIGITS


class Model(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float


def features(text: str | None) -> list[float]:
    """Shape of a text: length, letter case, symbols, repetition. A null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    same = sum(map(bytes.__eq__, words, words[1:]))
    bare = sum(len(w) == 1 for w in words)

    def share(found: int, of: int, full: float) -> float:
        return min(1.0, found / of / full)

    return [
        math.log1p(len(words)),
        min(15.0, (size - n) / n),
        share(size - len(raw.translate(None, _UPPER)), size, 0.3),
        share(len(raw.translate(None, _COMMON)), n, 0.3),
        share(size - len(raw.translate(None, _DIGITS)), size, 0.3),
        share(same, n, 0.2),
        1 - pairs / max(1, len(words) - 1) if len(words) > 1 else 0.0,
        len(set(words)) / n,
        share(bare, n, 0.3),
        1 - len(set(lines)) / max(1, len(lines)),
        float(not words),
    ]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from all labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 poor). Rows without a
    label or doc_id are left out. The weights rank good rows above poor ones, by Newton steps on the
    pairs' logistic loss. The cut is the quantile of all scores at the share of poor rows. Without
    both kinds of rows there is nothing to rank: all weights are 0 and every score is the cut's.
    """
    width = len(features(""))
    labels = labels.where("quality is not null and doc_id is not null").select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    rows = stored(docs.select("doc_id", "text").mapInArrow(_measured, "doc_id bigint, x array<double>")
                  .join(labels, "doc_id").select("doc_id", "x", "good"), "quality-features")
    each = [F.col("x")[i] for i in range(width)]
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.array(*map(F.avg, each)).alias(
        "centre"), F.array(*map(F.stddev_pop, each)).alias("spread")).first()
    poor = size["n"] - size["good"]
    if not size["good"] or not poor:
        return Model(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    centre, spread = _settled(size["centre"]), _settled(size["spread"]) + 1e-9
    group = F.pmod(F.xxhash64("doc_id"), F.lit(size["n"] // GROUP_ROWS + 1)).alias("group")
    gaps = stored(rows.select(group, "doc_id", "x", "good", F.xxhash64("x").alias("tie")).groupBy("group").applyInArrow(
        _gaps, "gap array<double>"), "quality-pairs")
    weights = _settled(_rank_weights(gaps, spread))
    score = sum((F.lit(float(w)) * (x - F.lit(float(c))) / F.lit(float(s))
                 for w, x, c, s in zip(weights, each, centre, spread)), F.lit(0.0))
    scores = rows.select(score.alias("score"))
    cut = (_at_rank(scores, poor) + _at_rank(scores, poor + 1)) / 2
    return Model(centre, spread, weights, cut,
                 4 / max(1e-9, float(_settled([scores.agg(F.stddev_pop("score")).first()[0]])[0])))


def _settled(values: Iterable[float]) -> np.ndarray:
    """Ten digits of each value, which don't depend on the order in which sums were added."""
    return np.array([float(f"{v:.10g}") for v in values])


def _gaps(rows: pa.Table) -> pa.Table:
    """Differences of features between good and poor rows; each row is in a pair if both kinds are there."""
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "good", "tie")])
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    good = rows["good"].to_numpy()
    ahead, behind = x[good], x[~good]
    pairs = np.arange(max(len(ahead), len(behind)) if len(ahead) and len(behind) else 0)
    gaps = [ahead[(pairs + k) % max(1, len(ahead))] - behind[pairs % max(1, len(behind))] for k in range(COMPARISONS)]
    flat = np.concatenate(gaps)
    offsets = np.arange(0, flat.size + 1, x.shape[1], dtype=np.int32)
    return pa.table({"gap": pa.ListArray.from_arrays(offsets, flat.reshape(-1))})


def _rank_weights(gaps: DataFrame, spread: np.ndarray) -> np.ndarray:
    """Weights of the scaled features; each Newton step sums slope and curvature over all pairs."""
    weights = np.zeros(len(spread))
    for _ in range(25):
        def summed(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + len(spread) + len(spread) ** 2)
            for batch in batches:
                gap = batch.column(0).flatten().to_numpy().reshape(-1, len(spread)) / spread
                lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
                bend = (gap * (lost * (1 - lost))[:, None]).T @ gap
                total += np.concatenate([[len(gap)], lost @ gap, bend.reshape(-1)])
            yield pa.RecordBatch.from_pydict({"sums": [total]})

        count, *sums = np.sum([r["sums"] for r in gaps.mapInArrow(summed, "sums array<double>").collect()], axis=0)
        slope, bend = np.split(np.array(sums) / max(1, count), [len(spread)])
        step = np.linalg.solve(bend.reshape(len(spread), -1) + RIDGE * np.eye(len(spread)), slope - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _at_rank(scores: DataFrame, rank: int, cells: int = 1000) -> float:
    """The score at a rank (from 1) in ascending order, found by counting in ever narrower ranges."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        inside = scores.where(F.col("score").between(low, high))
        cell = F.least(F.floor((F.col("score") - low) / (high - low) * cells), F.lit(cells - 1)).alias("cell")
        counts = inside.groupBy(cell).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"),
                                          F.max("score").alias("high")).orderBy("cell").collect()
        for found in counts:
            if rank <= found["n"]:
                break
            rank -= found["n"]
        low, high = found["low"], found["high"]
    return low


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array([features(t.as_py()) for t in batch.column(1)],
                                                        pa.list_(pa.float64()))], ["doc_id", "x"])


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    x = (np.array([features(t.as_py()) for t in texts]).reshape(len(texts), -1) - model.centre) / model.spread
    ahead = np.einsum("ij,j->i", x, model.weights) - model.cut
    return 1 / (1 + np.exp(-np.clip(model.scale * ahead / 4 + math.log(CUT / (1 - CUT)), -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1; CUT and above: good) of every row of ``docs``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()),
                                              pa.array(_scores(batch.column(1), model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score at least CUT, with their columns as they were."""
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), model) >= CUT))

    return docs.mapInArrow(kept, docs.schema)


def training_rows(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``docs`` without the fold that is held out to measure accuracy."""
    return docs.where(fold(F.col("doc_id"), folds) != held_out)
