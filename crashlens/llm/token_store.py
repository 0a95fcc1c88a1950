"""Token-id files: each document compressed alone against one shared zstandard dictionary.

Short documents compress badly by themselves and cannot be read alone when compressed together.
A dictionary trained on serialized id arrays of the corpus gives every document its own small
frame. Frames lie in blocks, in ascending document order, with an index of ids, offsets and
lengths, so that one document is read by fetching its block and decompressing its frame.

A store is a folder with two Parquet tables: ``dictionary`` (one row: hash, dictionary) and
``blocks`` (part, block, first_doc, last_doc, n_tokens, dictionary_hash, and the arrays doc_ids,
lengths, offsets with the binary ``frames``). Ids are little-endian unsigned integers, of 16 bits
where the vocabulary allows it, else 32.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.encoding import encoded_texts, shared_encoder

SAMPLE_DOCS = 1000        # documents that the dictionary is trained on, about
SAMPLE_BYTES = 32 << 10   # of each of them at most
DICTIONARY_BYTES = 112 << 10
BLOCK_DOCS = 1024
BLOCK_BYTES = 4 << 20
MAX_PARTS = 10_000        # ranges of documents that are sorted and written on their own

_FRAMES = "part int, doc_id bigint, n_tokens bigint, width int, frame binary"
_BLOCKS = ("part int, block int, first_doc bigint, last_doc bigint, n_tokens bigint, width int, "
           "dictionary_hash string, doc_ids array<bigint>, lengths array<bigint>, "
           "offsets array<bigint>, frames binary")
_DOCS = "part int, block int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint, ids binary"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(),
             "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (column.split() for column in schema.split(", "))])


def _serialized(ids: np.ndarray) -> tuple[int, bytes]:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return width, ids.astype(f"<u{width}").tobytes()


def _training_span(ids: np.ndarray) -> bytes:
    """At most SAMPLE_BYTES of the serialized ids, from a place that their checksum picks, so
    that every part of long documents is as likely to shape the dictionary as their start."""
    width, data = _serialized(ids)
    spare = len(ids) - SAMPLE_BYTES // width
    start = zlib.crc32(data) % (spare + 1) * width if spare > 0 else 0
    return data[start:start + SAMPLE_BYTES]


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary from a bounded sample, SAMPLE_DOCS documents of SAMPLE_BYTES.

    Empty if the sample is too small to train one; frames then stand without a dictionary.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    every = max(1, docs.count() // SAMPLE_DOCS)

    def sample(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"s": pa.array(
                [_training_span(ids) for _, ids in
                 encoded_texts(encoder, batch.column(0), end_id)], pa.binary())})

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    rows = chosen.mapInArrow(sample, "s binary").limit(4 * SAMPLE_DOCS).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.s) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and write a store.

    A null text is empty, so the document holds the end id alone; documents without doc_id come
    first; rows that repeat a doc_id are all kept, side by side. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary"
                          ).coalesce(1).write.parquet(f"{path}/dictionary")
    parts = min(MAX_PARTS, docs.count() // (2 * BLOCK_DOCS) + 1)
    cuts = np.array(docs.where("doc_id is not null").approxQuantile(
        "doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else [])
    encoder = shared_encoder(spark, tokenizer)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            rows = []
            for k, ids in encoded_texts(encoder, batch.column(1), end_id):
                width, data = _serialized(ids)
                part = 0 if keys[k] is None else int(np.searchsorted(cuts, keys[k], "left"))
                rows.append((part, keys[k], len(ids), width, packer.compress(data)))
                if len(rows) == BLOCK_DOCS:
                    yield _table(rows, _FRAMES)
                    rows = []
            if rows:
                yield _table(rows, _FRAMES)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number, part = [], 0, 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in range(5))):
                full = len(held) == BLOCK_DOCS or size + len(row[4]) > BLOCK_BYTES
                if held and (full or row[0] != part or row[3] != held[-1][3]):
                    yield _block(held, part, number, digest)
                    held, size, number = [], 0, number + 1
                if row[0] != part:
                    part, number = row[0], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield _block(held, part, number, digest)

    (docs.mapInArrow(frames, _FRAMES).repartition("part")
     .sortWithinPartitions("part", F.asc_nulls_first("doc_id"), "frame")
     .mapInArrow(blocks, _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = _arrow(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.types)], schema=kinds)


def _block(rows: list[tuple], part: int, number: int, digest: str) -> pa.RecordBatch:
    _, keys, lengths, widths, frames = zip(*rows)
    offsets = np.cumsum([0, *map(len, frames)]).tolist()
    return _table([(part, number, keys[0], keys[-1], sum(lengths), widths[0], digest, list(keys),
                    list(lengths), offsets, b"".join(frames))], _BLOCKS)


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None,
                     with_ids: bool = True) -> DataFrame:
    """Documents of a store: part, block, doc_id, before (ids of earlier documents of the block),
    n_tokens, ids_crc32 and, if asked for, ids (little-endian unsigned 32-bit integers).

    With ``doc_ids``, only the blocks that can hold them are read and only their frames
    decompressed. Fails if a block was written with another dictionary than the store's.
    """
    saved = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary = saved["hash"], bytes(saved["dictionary"])
    blocks = spark.read.parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        near = F.lit(False)
        for key in wanted:
            near = near | ((F.col("first_doc") <= key) & (F.col("last_doc") >= key))
        blocks = blocks.where(near | F.col("first_doc").isNull())

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if b["dictionary_hash"] != digest:
                    raise ValueError(f"block {b['part']}.{b['block']} needs dictionary {b['dictionary_hash']}")
                rows, before, frames = [], 0, memoryview(b["frames"])
                for key, length, lo, hi in zip(b["doc_ids"], b["lengths"], b["offsets"], b["offsets"][1:]):
                    if wanted is None or key in wanted:
                        ids = np.frombuffer(unpacker.decompress(frames[lo:hi]), f"<u{b['width']}"
                                            ).astype("<u4").tobytes()
                        if len(ids) != 4 * length:
                            raise ValueError(f"document {key}: {len(ids) // 4} ids, {length} expected")
                        rows.append((b["part"], b["block"], key, before, length, zlib.crc32(ids),
                                     ids if with_ids else None))
                    before += length
                if rows:
                    yield _table(rows, _DOCS)

    needed = [name.split()[0] for name in _BLOCKS.split(", ")]
    return blocks.select(*needed).mapInArrow(documents, _DOCS)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """part, block and ``start``: the number of ids in all earlier blocks.

    Running sums over one row per block within a part, and over one row per part.
    """
    sizes = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_tokens")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    inner = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))
    return (sizes.withColumn("inner_start", inner).join(parts, "part")
            .select("part", "block", (F.col("part_start") + F.col("inner_start")).alias("start")))
