"""Fill-in-the-middle training texts: each text cut twice at token bounds and put in another order.

A token is a word of letters A-Z and a-z, or any other single character. The bytes of many texts are
taken together as one sequence of character classes in a wavelet matrix. Its ranks tell how many
tokens and how many characters begin before any byte, so that bisection finds all cuts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90   # of 100 texts, those from this one on stay plain
SPM_BELOW = 20    # of 100 cut texts, those below this one begin with the suffix

_COLUMNS = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"

# classes of a text's UTF-8 bytes
INSIDE, LETTER, WORD, OTHER = range(4)  # of a character; of a word, but not its first letter; its first; any other


class WaveletMatrix:
    """Ranks over a sequence of small numbers, kept as one sequence of bits per binary digit.

    At each level, the numbers with a 0 move before those with a 1, in their order.
    """

    def __init__(self, symbols: np.ndarray, digits: int = 2):
        self.levels = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, "<u8")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.cumsum(np.append(0, np.bitwise_count(words[:-1]).astype(np.int64)))
            self.levels.append((digit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of the places ``ends``."""
        lo, hi = np.zeros_like(ends), ends
        for digit, words, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(
                words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (lo, hi)]
            lo, hi = (zeros + n for n in ones) if symbol >> digit & 1 else (at - n for at, n in zip((lo, hi), ones))
        return hi - lo


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    lower = data | 32
    letter = (lower >= 97) & (lower <= 122)
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    first[starts] = letter[starts]
    return np.select([data & 0xC0 == 0x80, first, letter], [INSIDE, WORD, LETTER], OTHER).astype(np.uint8)


class Cutter:
    """Token and character counts of texts that lie one after another in ``data``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.start, self.end = bounds[:-1], bounds[1:]
        self.matrix = WaveletMatrix(byte_classes(data, np.unique(self.start[self.start < self.end])))
        self.before = self._tokens(self.start)
        self.tokens = self._tokens(self.end) - self.before

    def _tokens(self, at: np.ndarray) -> np.ndarray:
        return self.matrix.rank(WORD, at) + self.matrix.rank(OTHER, at)

    def after(self, tokens: np.ndarray) -> np.ndarray:
        """Where each text has had ``tokens`` tokens: the last place with no more of them before it."""
        lo, hi = self.start, self.end
        while (lo < hi).any():
            middle = (lo + hi + 1) // 2
            fits = self._tokens(middle) - self.before <= tokens
            lo, hi = np.where(fits, middle, lo), np.where(fits, hi, middle - 1)
        return lo

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - self.matrix.rank(INSIDE, end) + self.matrix.rank(INSIDE, start)


def _draws(keys: list[int | None], seed: int) -> np.ndarray:
    """Four numbers for each document, from a hash of the seed and its id."""
    return np.array([np.frombuffer(hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16], ">u4")
                     for k in keys], np.int64).reshape(-1, 4)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) as a fill-in-the-middle example.

    Returns doc_id, n (tokens of the text), form, prefix_chars, middle_chars (null where plain) and
    output. The form is "psm" (prefix, suffix, middle, each after its mark), "spm" (suffix first) or
    "plain": the text itself, also where it is empty or holds a mark already. Form and cuts depend on
    the seed and doc_id alone, so repeated rows come out alike; a null doc_id counts as an empty
    one. Null texts are empty. Other columns are ignored; an empty table gives no rows.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                keys = batch.column(0).slice(lo, hi - lo)
                yield _examples(keys, batch.column(1).slice(lo, hi - lo), seed)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(build, _COLUMNS)


def _examples(keys: pa.Array, texts: pa.Array, seed: int) -> pa.RecordBatch:
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2] or b"")[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    cutter = Cutter(np.frombuffer(raw, np.uint8), bounds)
    draws = _draws(keys.to_pylist(), seed)
    cuts = np.sort(draws[:, :2] % (cutter.tokens[:, None] + 1), axis=1)
    one, two = cutter.after(cuts[:, 0]), cutter.after(cuts[:, 1])
    marked = np.asarray(pc.match_substring_regex(texts, "<[PSM]>")).astype(bool)
    plain = marked | (cutter.start == cutter.end) | (draws[:, 2] % 100 >= PLAIN_FROM)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SPM_BELOW, "spm", "psm"))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    output = []
    for kind, a, b, c, d in zip(form.tolist(), cutter.start.tolist(), one.tolist(), two.tolist(), cutter.end.tolist()):
        if kind == "plain":
            output.append(bytes(raw[a:d]))
            continue
        prefix, suffix = [marks[0], raw[a:b]], [marks[1], raw[c:d]]
        output.append(b"".join([*(prefix + suffix if kind == "psm" else suffix + prefix), marks[2], raw[b:c]]))
    lengths = [pa.array(cutter.characters(*span), mask=plain) for span in ((cutter.start, one), (one, two))]
    return pa.RecordBatch.from_arrays([keys, pa.array(cutter.tokens), pa.array(form.tolist(), pa.string()), *lengths,
                                       pa.array(output, pa.string())], [c.split()[0] for c in _COLUMNS.split(", ")])


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), "<[PSM]>")
    prefix, suffix = (F.when(form == "psm", parts[k]).otherwise(parts[1 - k]) for k in (0, 1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[2], suffix))
