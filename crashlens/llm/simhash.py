"""Near-duplicate texts by 64-bit fingerprints, linked through multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.storage import stored

SEED = 42
CHUNK = 1 << 17  # shingles whose bits are counted at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the XXH64 values of the text's word shingles.

    Letters A-Z count as lower case; shingles that repeat count each time. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII blanks part
    if not words:
        return 0
    starts = max(1, len(words) - shingle + 1)
    bits = np.zeros(64, np.int64)
    for lo in range(0, starts, CHUNK):
        part = words[lo:lo + CHUNK + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.uint64)
        bits += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > starts).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (as a signed bigint) of every text of ``docs``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        hashed, "doc_id bigint, fingerprint bigint")


def close_pairs(prints: DataFrame, distance: int, segments: int = 2) -> DataFrame:
    """Pairs a, b of node keys whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct values of ``fingerprint`` with their ``node``. Fingerprints that close
    differ in at most distance // segments bits in some segment. So each segment's values are
    indexed, every value within that radius of a fingerprint's segment is looked up, and the
    complete distance decides. Each pair comes from its smaller fingerprint, once per segment hit.
    The index grows with the texts, so it is never broadcast, small as its files may be.
    """
    width = 64 // segments
    ball = [sum(1 << bit for bit in bits) for r in range(distance // segments + 1)
            for bits in combinations(range(width), r)]
    part = F.explode(F.array(*[F.struct(F.lit(k).alias("segment"), F.shiftrightunsigned(
        "fingerprint", k * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for k in range(segments)])).alias("s")
    table = prints.select("fingerprint", "node", part).select(
        F.col("fingerprint").alias("other"), F.col("node").alias("b"), "s.segment", "s.value")
    probes = (prints.select("fingerprint", F.col("node").alias("a"), part)
              .select("fingerprint", "a", "s.segment", "s.value",
                      F.explode(F.array(*[F.lit(m).cast("bigint") for m in ball])).alias("flip"))
              .select("fingerprint", "a", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    found = probes.join(table.hint("merge"), ["segment", "value"]).where(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance))
    return found.select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    component_id is the least doc_id reachable by links, the document itself included. Null,
    empty and blank texts share fingerprint 0. Equal fingerprints are taken as one node before any
    search, so copies cost nothing there. A null doc_id never names a component, unless its whole
    fingerprint class has none.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    named = nodes.where("node is not null")
    components = connected_components(close_pairs(named, distance))
    classes = nodes.join(components.hint("merge"), nodes["node"] == components["key"], "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group, that of the least doc_id; all columns stay.

    Rows that repeat a doc_id are one document and stay or go together; rows without one stay.
    """
    groups = simhash_groups(docs, shingle, distance)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")
