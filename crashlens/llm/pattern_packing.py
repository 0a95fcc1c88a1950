"""Packing documents into sequences by patterns of few documents, fitted by least squares.

Documents stay whole where a sequence holds them. The plan is made on the histogram of lengths, a
small table whatever the corpus' size: all patterns of up to three documents that fill a sequence are
listed, and non-negative least squares finds how often to repeat each so that together they use up
the histogram. These counts are rounded down; what is left over fills further sequences, the longest
documents first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.encoding import encoded_texts, shared_encoder
from crashlens.llm.packing import fullest, place_pieces
from crashlens.llm.storage import stored

UNITS = 512      # lengths are planned in 1/512 of a sequence, rounded up
ROUNDS = 60      # of the fit; each lets ENTERING patterns more take part
ENTERING = 40
CLOSE = 0.01     # of the commonest length's count: smaller errors are left to the last step

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, units int"


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each text's ids, the end id included: one piece, or several where a sequence can't hold them.

    All pieces but the first are full then. A null text is empty: one piece with the end id.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    grain = -(-capacity // UNITS)
    fields = [c.split() for c in _PIECES.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(0).to_pylist(), []
            for k, ids in encoded_texts(encoder, batch.column(1), end_id):
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((keys[k], number, start, end - start, zlib.crc32(ids[start:end].tobytes()),
                                 -(-(end - start) // grain)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.int32() if kind == "int" else pa.int64())
                 for (_, kind), values in zip(fields, zip(*rows) if rows else [[]] * len(fields))],
                [name for name, _ in fields])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, _PIECES)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to three documents, as rows of indices into ``lengths``; -1: none.

    For any one or two documents, the longest one that still fits beside them and is no longer.
    """
    first, second = np.tril_indices(len(lengths))
    size = len(lengths)
    rows = np.concatenate([np.stack([np.arange(size), np.full(size, -1)]), np.stack([first, second])], axis=1)
    room = capacity - lengths[rows[0]] - np.where(rows[1] < 0, 0, lengths[rows[1]])
    third = np.searchsorted(lengths, room, "right") - 1
    third = np.minimum(third, np.where(rows[1] < 0, rows[0], rows[1]))
    return np.unique(np.sort(np.vstack([rows, third])[:, room >= 0], axis=0)[::-1], axis=1).T


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative least squares: the patterns in use, and how often each is repeated.

    An active-set method. Those patterns enter that would lessen the error fastest; the best repeat
    counts of all patterns in use follow from a linear system; patterns whose counts would fall below
    zero leave. It ends when no pattern would lessen the error by much.
    """
    def matrix(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(demand) + 1, len(rows)))
        np.add.at(out, (rows, np.arange(len(rows))[:, None]), 1)
        return out[:-1]

    used, times = np.empty(0, np.int64), np.empty(0)
    left = demand.astype(float)
    for _ in range(ROUNDS):
        gain = np.append(left, 0)[patterns].sum(axis=1) / np.sqrt((patterns >= 0).sum(axis=1))
        gain[used] = 0
        best = np.argsort(-gain, kind="stable")[:ENTERING]
        used = np.append(used, best[gain[best] > CLOSE * demand.max()])
        if len(used) == len(times):
            break
        while True:
            a = matrix(patterns[used])
            times = np.linalg.solve(a.T @ a + 1e-6 * np.eye(len(used)), a.T @ demand)
            if (times > 0).all():
                break
            used = used[times > 0]
        left = demand - a @ times
    return patterns[used], times


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) for every pattern in use; covers the histogram exactly."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[int(k)] for k in lengths])
    plan = []

    def take(chosen: list[int], most: float) -> None:
        kinds, each = np.unique(chosen, return_counts=True)
        times = int(min(most, (left[kinds] // each).min()))
        if times:
            left[kinds] -= times * each
            plan.append((times, {int(lengths[k]): int(n) for k, n in zip(kinds, each)}))

    found, repeats = fit_repeats(full_patterns(lengths, capacity), left)
    filled = np.where(found < 0, 0, lengths[found]).sum(axis=1)
    for k in np.argsort(-filled, kind="stable"):
        if filled[k] >= capacity - 1:  # emptier ones are better filled with more documents below
            take(found[k][found[k] >= 0].tolist(), repeats[k] + 1e-6)
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        rest = fullest(lengths, left, capacity - int(lengths[longest]))
        left[longest] += 1
        take([longest, *rest], np.inf)
    return plan


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into few sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its document before it), length,
    ids_crc32 (over little-endian unsigned 32-bit ids), sequence_id and offset in the sequence. Only
    documents longer than a sequence are cut. Repeated rows are packed each; a null doc_id stays
    null; other columns are ignored. An empty table gives no rows.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, capacity), "whole-pieces")
    histogram = {r["units"]: r["count"] for r in pieces.groupBy("units").count().collect()}
    plan = plan_sequences(histogram, capacity // -(-capacity // UNITS))
    return place_pieces(pieces, plan, ["doc_id", "piece", "start", "length", "ids_crc32"])
