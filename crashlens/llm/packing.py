"""Packing documents into training sequences of fixed length, as a cutting-stock problem.

Documents longer than a sequence are cut into full sequences and a rest. How often each piece
length occurs is a small table whatever the corpus' size, so the packing is planned on it alone:
a linear program over patterns (how many pieces of each length share a sequence), solved by column
generation with a knapsack that prices new patterns. The rounded patterns are then dealt out to
the documents by their rank within a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.encoding import encoded_texts, shared_encoder
from crashlens.llm.storage import stored

UNITS = 256           # lengths are planned in 1/256 of a sequence, rounded up
TOLERANCE = 5e-4      # the plan's share of sequences above the linear program's least
MAX_ROUNDS = 3000     # of column generation; the plan is valid, if less tight, after any number
PIECES_PER_CELL = 500
MAX_CELLS = 1024      # parts in which the pieces of one length are ranked

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, units int"


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each text's ids, the end id included, cut every ``capacity`` ids: one row per piece.

    A null text is empty and gives one piece that holds the end id.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    grain = -(-capacity // UNITS)
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            rows = []
            for k, ids in encoded_texts(encoder, batch.column(1), end_id):
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((keys[k], start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                 min(-(-len(piece) // grain), capacity // grain)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "units" else pa.int64())
                 for n, c in zip(names, zip(*rows) if rows else [[]] * 6)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, _PIECES)


def price_patterns(lengths: np.ndarray, worth: np.ndarray, capacity: int
                   ) -> tuple[np.ndarray, float]:
    """For each length the most valuable pattern that holds it (as columns), and the best value.

    One unbounded knapsack, solved by dynamic programming over the room used, answers them all.
    """
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fits[room]:
            gain = worth[:fits[room]] + value[room - lengths[:fits[room]]]
            k = int(gain.argmax())
            if gain[k] > value[room]:
                value[room], last[room] = gain[k], k
    patterns = np.eye(len(lengths))
    for column, first in enumerate(lengths.tolist()):
        room = capacity - first
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                patterns[last[room], column] += 1
                room -= int(lengths[last[room]])
    return patterns, float(value[capacity])


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, fractions allowed.

    The simplex method over the patterns found so far. The dual value of a length is what one
    more piece of it costs; a pattern worth more than one sequence at these values enters. When
    none of the known patterns is, new ones are priced; when no pattern at all is, the plan is
    optimal. Products go through einsum: these matrices are too small for threads to pay.
    """
    basis = np.diag(capacity // lengths).astype(float)
    inverse, used = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    known = price_patterns(lengths, lengths / capacity, capacity)[0]
    for step in range(1, MAX_ROUNDS):
        worth = inverse.sum(axis=0)
        values = np.einsum("i,ij->j", worth, known)
        if values.max() <= 1 + TOLERANCE:
            found, best = price_patterns(lengths, worth, capacity)
            if best <= 1 + TOLERANCE:
                break
            known = np.unique(np.hstack([known[:, values > 0.9], found]), axis=1)
            values = np.einsum("i,ij->j", worth, known)
        pattern = known[:, int(values.argmax())]
        change = np.einsum("ij,j->i", inverse, pattern)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        if step % 200:
            used = used - ratio[out] * change
            used[out] = ratio[out]
        else:  # one Newton step towards the basis' exact inverse, against rounding errors
            error = np.einsum("ij,jk->ik", basis, inverse)
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, error)
            used = np.einsum("ij,j->i", inverse, demand)
        used = np.maximum(used, 0)
    return basis, used


def fullest(lengths: np.ndarray, left: np.ndarray, room: int) -> list[int]:
    """Indices of remaining pieces that fill ``room`` as far as possible, long ones preferred."""
    reached, steps = 1, []
    for k in range(len(lengths) - 1, -1, -1):
        for _ in range(min(int(left[k]), room // int(lengths[k]))):
            steps.append((k, reached))
            reached |= (reached << int(lengths[k])) & ((2 << room) - 1)
    total, chosen = reached.bit_length() - 1, []
    for k, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(k)
            total -= int(lengths[k])
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) for every pattern in use; covers the histogram exactly.

    Column generation, rounded down. The few pieces that rounding leaves over fill sequences one
    by one, each started with the longest piece left.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[int(k)] for k in lengths])
    basis, used = solve_patterns(lengths, left.astype(float), capacity)
    plan = []
    for pattern, times in zip(basis.T.astype(int), used):
        need = pattern > 0
        times = min(int(times + 1e-6), int((left[need] // pattern[need]).min()))
        if times:
            left -= times * pattern
            plan.append((times, {int(lengths[k]): int(pattern[k]) for k in np.flatnonzero(pattern)}))
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        pattern = {int(lengths[longest]): 1}
        for k in fullest(lengths, left, capacity - int(lengths[longest])):
            left[k] -= 1
            pattern[int(lengths[k])] = pattern.get(int(lengths[k]), 0) + 1
        plan.append((1, pattern))
    return plan


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``rank`` from 0 within the pieces of one length, taken in cells so that a common length is
    ranked by many tasks."""
    cells = max(1, min(MAX_CELLS, total // PIECES_PER_CELL))
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start"), F.lit(cells)))
    earlier = Window.partitionBy("units").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("units", "cell").agg(F.count(F.lit(1)).alias("n")).select(
        "units", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("units", "cell").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["units", "cell"])
            .withColumn("rank", F.col("rank") + F.col("first")).drop("cell", "first"))


def place_pieces(pieces: DataFrame, plan: list[tuple[int, dict[int, int]]], columns: list[str]) -> DataFrame:
    """``columns`` of each piece with its sequence_id and offset there, by a plan of its ``units``.

    Pieces need doc_id, start, length, ids_crc32 and units; those of equal units are dealt out by rank.
    """
    spans, taken, sequences = [], {}, 0
    for times, pattern in plan:
        slot = 0
        for units, each in pattern.items():
            first = taken.get(units, 0)
            spans.append((units, first, sequences, slot, each))
            taken[units] = first + times * each
            slot += each
        sequences += times
    spans.sort()
    units, first, base, slots, each = np.array(spans, np.int64).reshape(-1, 5).T
    order = units << 48 | first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, length = np.asarray(batch["rank"]), np.asarray(batch["units"], dtype=np.int64)
            k = np.searchsorted(order, length << 48 | rank, "right") - 1
            turn = rank - first[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(base[k] + turn // each[k]), pa.array(slots[k] + turn % each[k])],
                [*batch.schema.names[:-2], "sequence_id", "slot"])

    kinds = dict(pieces.dtypes)
    placed = _ranked(pieces, sum(taken.values())).select(*columns, "rank", "units").mapInArrow(
        place, ", ".join([*(f"{c} {kinds[c]}" for c in columns), "sequence_id bigint", "slot bigint"]))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids_crc32
    (over little-endian unsigned 32-bit ids), doc_tokens, sequence_id and offset in the sequence.
    Every id lies in exactly one piece; pieces of a sequence follow each other without gaps.
    Repeated rows are packed each; a null doc_id stays null; other columns are ignored. An empty
    table gives no rows.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, capacity), "pieces")
    histogram = {r["units"]: r["count"] for r in pieces.groupBy("units").count().collect()}
    plan = plan_sequences(histogram, capacity // -(-capacity // UNITS))
    return place_pieces(pieces, plan, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
