"""Columns and Arrow helpers for whole texts: words, folds and slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"  # what parts words: space and the controls 9 to 13
SLICE_BYTES = 16 << 20


def words(text: Column) -> Column:
    """Runs of characters other than BLANKS; an empty array for null and blank texts."""
    core = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(core == "", F.array().cast("array<string>")).otherwise(
        F.split(core, "[ \\t-\\r]+"))


def fold(key: Column, folds: int) -> Column:
    """crc32 of the key's text modulo ``folds``; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` bytes; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    if not len(sizes):
        return
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    yield from zip(cuts, cuts[1:])
