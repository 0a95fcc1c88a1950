"""Text likelihood under an interpolated bigram model that all training documents feed.

A word's probability mixes its share after the previous word, its share in the corpus and a
constant for unseen words. The weights depend on how often the previous word was seen, and are
learned on documents whose own counts are taken out first (deleted interpolation).

Counts of word pairs outgrow the corpus' text as rows, so they move as arrays. Texts are coded in
blocks with a vocabulary each. A block asks for the corpus counts of its distinct words and pairs:
sorted 64-bit hashes, cut into slices of the hash range. Each slice is summed over all blocks by
one task, and the counts return in the order of the question.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

BLOCK_TOKENS = 400_000
SLICE_KEYS = 2_000_000      # keys that one task sums, about
DELETED_SHARE = 16          # one training document in so many is held out to learn the weights
BUCKETS = 64                # of context frequency, by powers of two
STEPS = 4                   # cells per power of two in which the held-out events are counted
END = b"\n"                 # can't be a word; ends every text and comes before each first word

_BLOCK = ("block bigint, deleted boolean, n_train bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "train array<boolean>, vocabulary binary, tokens binary")
_REQUEST = "slice int, block bigint, deleted boolean, keys binary, counts binary"
_ANSWER = "block bigint, slice int, totals binary, held binary, distinct bigint"
_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


class Weights(NamedTuple):
    """Per bucket of context frequency: weight of the pair's, the word's and the constant share."""
    mix: np.ndarray
    train_tokens: int
    distinct_words: int


def _pack(values: np.ndarray) -> bytes:
    """Numbers as planes of equal bytes, which compress well where the high bytes are alike."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one at a time: a block is large, and a batch may hold many."""
    for k in range(batch.num_rows):
        yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}
        pa.default_memory_pool().release_unused()


def coded_blocks(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, text, train) as numbers, with the hashes that they stand for."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _BLOCK.split(", ")]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.list_(pa.bool_()), pa.binary(), pa.binary()]
        serial = TaskContext.get().partitionId() << 24
        held = {deleted: ([], [], [], {END: 0}, []) for deleted in (False, True)}
        size = {False: 0, True: 0}

        def block(deleted: bool) -> pa.RecordBatch:
            keys, lengths, train, words, tokens = held[deleted]
            held[deleted] = ([], [], [], {END: 0}, [])
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            row = [serial, deleted, sum(n for n, t in zip(lengths, train) if t), keys, lengths, train,
                   hashes.tobytes(), _pack(np.concatenate(tokens))]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for key, text, train in zip(*batch.columns):
                key, train = key.as_py(), train.as_py()
                deleted = train and xxhash.xxh64_intdigest(str(key)) % DELETED_SHARE == 0
                keys, lengths, trains, words, tokens = held[deleted]
                found = (text.as_py() or "").encode().lower().split()
                found.append(END)
                tokens.append(np.array([words.setdefault(w, len(words)) for w in found], np.uint32))
                keys.append(key)
                lengths.append(len(found))
                trains.append(train)
                size[deleted] += len(found)
                if size[deleted] >= BLOCK_TOKENS:
                    yield block(deleted)
                    serial, size[deleted] = serial + 1, 0
        for deleted in (False, True):
            if held[deleted][0]:
                yield block(deleted)
                serial += 1

    return docs.select(F.col("doc_id").cast("bigint"), "text", "train").mapInArrow(blocks, _BLOCK)


class Block:
    """A coded block's tokens and the distinct pairs of neighbours in it."""

    def __init__(self, row: dict):
        self.hashes = np.frombuffer(row["vocabulary"], np.uint64)
        self.tokens = _unpack(row["tokens"], np.uint32).astype(np.int64)
        self.before = np.concatenate([[0], self.tokens[:-1]])  # each text ends with 0, so starts after 0
        pairs, self.pair = np.unique(self.before * len(self.hashes) + self.tokens, return_inverse=True)
        first, second = np.divmod(pairs, len(self.hashes))
        mixed = (self.hashes[first] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[second]) * np.uint64(
            0xC2B2AE3D27D4EB4F)
        self.keys = (self.hashes, mixed ^ (mixed >> np.uint64(31)))
        self.order = tuple(np.argsort(k) for k in self.keys)


def requests(blocks: DataFrame, bits: int) -> DataFrame:
    """What each block asks for: hashes by slice, with the block's own training counts.

    Words have the slices from 0 to 2**bits - 1, pairs the same number after them.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                b = Block(row)
                train = np.repeat(np.array(row["train"], float), row["lengths"])
                for kind, at in enumerate((b.tokens, b.pair)):
                    order = b.order[kind]
                    keys = b.keys[kind][order]
                    counts = np.bincount(at, train, len(order)).astype(np.uint32)[order]
                    part = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                    cuts = np.searchsorted(part, np.arange((1 << bits) + 1))
                    found = np.flatnonzero(np.diff(cuts))
                    yield pa.RecordBatch.from_arrays([
                        pa.array((found + (kind << bits)).astype(np.int32)), pa.array([row["block"]] * len(found), pa.int64()),
                        pa.array([row["deleted"]] * len(found), pa.bool_()),
                        pa.array([_pack(np.diff(keys[cuts[s]:cuts[s + 1]], prepend=np.uint64(0))) for s in found], pa.binary()),
                        pa.array([_pack(counts[cuts[s]:cuts[s + 1]]) for s in found], pa.binary())],
                        [c.split()[0] for c in _REQUEST.split(", ")])

    return blocks.select("block", "deleted", "lengths", "train", "vocabulary", "tokens").mapInArrow(ask, _REQUEST)


def _answers(asked: pa.Table) -> pa.Table:
    """Counts of one slice's hashes over all blocks, in the order in which each block asked."""
    rows = asked.to_pylist()
    keys = [np.cumsum(_unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack(r["counts"], np.uint32) for r in rows]).astype(float)
    deleted = np.repeat([r["deleted"] for r in rows], [len(k) for k in keys])
    total, held = np.bincount(place, counts), np.bincount(place, counts * deleted)
    ends = np.cumsum([len(k) for k in keys])
    spans = [place[e - len(k):e] for e, k in zip(ends, keys)]
    return pa.table({
        "block": pa.array([r["block"] for r in rows], pa.int64()), "slice": pa.array([r["slice"] for r in rows], pa.int32()),
        "totals": pa.array([_pack(total[s].astype(np.uint32)) for s in spans], pa.binary()),
        "held": pa.array([_pack(held[s].astype(np.uint32)) if r["deleted"] else None for r, s in zip(rows, spans)], pa.binary()),
        "distinct": pa.array([int((total > 0).sum())] + [0] * (len(rows) - 1), pa.int64())})


def _with_counts(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    lists = answers.groupBy(F.col("block").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("slice", "totals", "held"))).alias("counts"))
    return blocks.join(lists, blocks["block"] == lists["of"]).drop("of")


def _counts(b: Block, row: dict, field: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Corpus counts of the block's words and of its pairs."""
    out = []
    for kind in (0, 1):
        found = np.empty(len(b.order[kind]))
        found[b.order[kind]] = np.concatenate(
            [_unpack(c[field], np.uint32) for c in row["counts"] if c["slice"] >> bits == kind])
        out.append(found)
    return out[0], out[1]


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.where(seen > 0, np.floor(np.log2(np.maximum(seen, 1))) + 1, 0).astype(np.int64)


def held_out_events(deleted: DataFrame, bits: int, kept_tokens: int, distinct: int) -> DataFrame:
    """Tokens of the held-out documents by bucket and by how much likelier than the constant
    share their pair and their word are without these documents, on a logarithmic scale."""
    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                b = Block(row)
                (words, pairs), (own_words, own_pairs) = (_counts(b, row, f, bits) for f in ("totals", "held"))
                words, pairs = words - own_words, pairs - own_pairs
                context = words[b.before]
                with np.errstate(divide="ignore"):
                    cells = [np.maximum(-999, np.rint(STEPS * np.log2(share * (distinct + 1)))).astype(np.int64)
                             for share in (pairs[b.pair] / np.maximum(context, 1), words[b.tokens] / max(kept_tokens, 1))]
                found, n = np.unique(np.stack([_bucket(context), *cells]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(n)], ["bucket", "pair", "word", "n"])

    return (deleted.mapInArrow(events, "bucket bigint, pair bigint, word bigint, n bigint")
            .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")))


def learn_mix(events: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation over (bucket, pair, word, n) rows.

    A bucket starts from, and with few events stays near, equal weights. After an unseen word
    there is no pair to go by, so its weight is 0 there.
    """
    mix = np.full((BUCKETS, 3), 1 / 3)
    bucket, n = events[:, 0].astype(int), events[:, 3].astype(float)
    shares = np.stack([np.where(c <= -999, 0, 2.0 ** (c / STEPS)) for c in (events[:, 1], events[:, 2])]
                      + [np.ones(len(events))], axis=1)
    for _ in range(rounds):
        part = mix[bucket] * shares
        part *= (n / part.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, part[:, k], BUCKETS) for k in range(3)], axis=1) + 0.1
        mix = total / total.sum(axis=1, keepdims=True)
    mix[0, 0] = 0
    mix[0] /= mix[0].sum()
    return mix


def score_blocks(blocks: DataFrame, bits: int, weights: Weights) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (add-half word model) and score (mixture), in log10."""
    mix, total, distinct = weights

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                b = Block(row)
                words, pairs = _counts(b, row, "totals", bits)
                context, seen = words[b.before], words[b.tokens]
                part = mix[_bucket(context)]
                chance = (part[:, 0] * pairs[b.pair] / np.maximum(context, 1) + part[:, 1] * seen / max(total, 1)
                          + part[:, 2] / (distinct + 1))
                starts = np.cumsum([0, *row["lengths"][:-1]])
                base = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                    [c.split()[0] for c in _SCORES.split(", ")])

    return blocks.mapInArrow(scores, _SCORES)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, train) with a model of those marked ``train``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, one row per row. Letters
    A-Z count as lower case; each text ends with an end token. Null texts are empty: the end token
    alone. Without training rows every token is unseen. Other columns are ignored.
    """
    blocks = stored(coded_blocks(docs), "coded-texts")
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("tokens"),
                      F.sum("n_train").alias("train"), F.sum(F.when(F.col("deleted"), F.col("n_train"))).alias("held")).first()
    total = size["train"] or 0
    bits = max(0, int((size["tokens"] or 0) // SLICE_KEYS).bit_length())
    answers = stored(requests(blocks, bits).groupBy("slice").applyInArrow(_answers, _ANSWER), "corpus-counts")
    distinct = answers.where(F.col("slice") < 1 << bits).agg(F.sum("distinct")).first()[0] or 0
    deleted = _with_counts(blocks.where("deleted"), answers.where("held is not null"))
    events = held_out_events(deleted, bits, total - (size["held"] or 0), distinct).collect()
    weights = Weights(learn_mix(np.array(events, float).reshape(-1, 4)), total, distinct)
    return score_blocks(_with_counts(blocks, answers.withColumn("held", F.lit(None).cast("binary"))), bits, weights
                        ).withColumn("train_tokens", F.lit(total).cast("bigint"))
