"""Encoding texts into the pieces of a SentencePiece model and back, many words at a time.

Words of equal length advance together: the hashes of all their substrings are looked up among
the sorted hashes of the pieces, and array operations choose the pieces. A unigram model takes the
segmentation with the greatest sum of scores (Viterbi: best sums with backpointers to where the
last piece began). A BPE model's scores are only the order of its merges, so for such a model the
best-scored neighbours are joined step by step, as its training defines it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import text_slices

SPACE = "▁"
CAPACITY = 700_000   # words whose pieces a worker remembers between batches
CELLS = 4_000_000    # substrings looked up at a time
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_MARKS = tuple(".,;:!?")
_PRIME = np.uint64(0x100000001B3)
_UNKNOWN = -1


def piece_table(model: bytes) -> dict:
    """Pieces, scores and byte pieces of a model that keeps texts as they are but for spaces."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(reader.get_piece_size())
    texts = [None if reader.is_control(k) or reader.is_unknown(k) or reader.is_byte(k) or reader.is_unused(k)
             else reader.id_to_piece(k) for k in ids]
    return {"pieces": texts, "scores": [reader.get_score(k) for k in ids],
            "bytes": {int(reader.id_to_piece(k)[1:-1], 16): k for k in ids if reader.is_byte(k)}}


class PieceCoder:
    """``table``: as from ``piece_table``. ``merges``: the scores are an order of merges (BPE)."""

    def __init__(self, table: dict, merges: bool):
        self.merges, self.bytes = merges, table["bytes"]
        self.known: dict[str, bytes] = {}
        self.aged: dict[str, bytes] = {}
        self.marks_apart = not any(a.isalpha() and b in _MARKS for p in filter(None, table["pieces"]) for a, b in zip(p, p[1:]))
        used = [k for k, p in enumerate(table["pieces"]) if p]
        self.longest = max(len(table["pieces"][k]) for k in used)
        hashes = np.array([self._hash(table["pieces"][k]) for k in used], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(used)[order]
        self.scores = np.array(table["scores"])[self.ids]
        if any(SPACE in p.lstrip(SPACE) for p in filter(None, table["pieces"])):
            raise ValueError("the model has pieces that span words")
        raw = [(p or "").replace(SPACE, " ").encode() for p in table["pieces"]]
        for value, k in self.bytes.items():
            raw[k] = bytes([value])
        self.raw = pa.array(raw, pa.large_binary())

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_PRIME) + ord(c) + 1) % (1 << 64)
        return value

    def _look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece id (or _UNKNOWN) and score (or -inf) by word, start and length - 1."""
        words, size = codes.shape
        longest = min(self.longest, size)
        ids = np.full((words, size, longest), _UNKNOWN)
        scores = np.full((words, size, longest), -np.inf)
        value = np.zeros((words, size), np.uint64)
        for k in range(longest):
            value = value[:, :size - k] * _PRIME + codes[:, k:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
            hit = self.keys[at] == value
            ids[:, :size - k, k] = np.where(hit, self.ids[at], _UNKNOWN)
            scores[:, :size - k, k] = np.where(hit, self.scores[at], -np.inf)
        return ids, scores

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        """Length of the piece at each start on the path of greatest score, 0 elsewhere."""
        words, size, longest = scores.shape
        single = np.where(np.isneginf(scores[:, :, 0]), self.scores.min() - 10, scores[:, :, 0])
        best, last = np.full((words, size + 1), -np.inf), np.zeros((words, size + 1), int)
        best[:, 0] = 0
        for end in range(1, size + 1):
            sizes = np.arange(1, min(longest, end) + 1)
            sums = best[:, end - sizes] + np.where(sizes == 1, single[:, end - 1, None], scores[:, end - sizes, sizes - 1])
            choice = sums.argmax(axis=1)
            last[:, end], best[:, end] = sizes[choice], sums[np.arange(words), choice]
        taken, at, row = np.zeros((words, size), int), np.full(words, size), np.arange(words)
        while len(row):
            step = last[row, at]
            at = at - step
            taken[row, at] = step
            row, at = row[at > 0], at[at > 0]
        return taken

    def _merged(self, scores: np.ndarray) -> np.ndarray:
        """Length of the piece at each start after all merges, 0 elsewhere."""
        words, size, longest = scores.shape
        taken = np.ones((words, size + 1), int)
        taken[:, size] = 0
        places, rows = np.arange(size), np.arange(words)
        while len(rows):
            own = taken[rows]
            joined = own[:, :size] + np.take_along_axis(own, np.minimum(places + own[:, :size], size), axis=1)
            can = (own[:, :size] > 0) & (joined > own[:, :size]) & (joined <= longest)
            value = np.where(can, scores[rows[:, None], places, np.minimum(joined, longest) - 1], -np.inf)
            at = value.argmax(axis=1)
            some = value[np.arange(len(rows)), at] > -np.inf
            rows, at, joined = rows[some], at[some], joined[some]
            taken[rows, at + taken[rows, at]] = 0
            taken[rows, at] = joined[np.arange(len(rows)), at]
        return taken[:, :size]

    def _equal_length(self, words: list[str]) -> list[bytes]:
        codes = np.array([list(map(ord, w)) for w in words], np.uint64)
        ids, scores = self._look_up(codes)
        taken = self._merged(scores) if self.merges else self._best_path(scores)
        row, start = np.nonzero(taken)
        chosen = ids[row, start, taken[row, start] - 1]
        ends = np.searchsorted(row, np.arange(len(words) + 1))
        out = []
        for k, word in enumerate(words):
            found = chosen[ends[k]:ends[k + 1]]
            if (found == _UNKNOWN).any():
                found = np.array([x for i, s in zip(found, start[ends[k]:ends[k + 1]]) for x in
                                  ([i] if i != _UNKNOWN else [self.bytes[b] for b in word[s].encode()])])
            out.append(found.astype("<u4").tobytes())
        return out

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from memory or worked out; words not met lately are forgotten."""
        if len(self.known) > CAPACITY // 2:
            self.aged, self.known = self.known, {}
        known, aged = self.known, self.aged
        known.update((w, aged[w]) for w in words if w not in known and w in aged)
        new = {w for w in words if w not in known}
        # no piece joins a mark to the letter before it, so the word without the mark is all to learn
        marked = {w for w in new if self.marks_apart and w[-1] in _MARKS and w[-2:-1].isalpha()}
        by_size: dict[int, list[str]] = {}
        for word in (new - marked) | ({part for w in marked for part in (w[:-1], w[-1])} - known.keys()):
            by_size.setdefault(len(word), []).append(word)
        for size, group in by_size.items():
            step = max(1, CELLS // (size * min(size, self.longest)))
            for k in range(0, len(group), step):
                part = group[k:k + step]
                known.update(zip(part, self._equal_length(part)))
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and each text's bounds in it; an empty text has none."""
        uneven = np.asarray(pc.match_substring_regex(texts, f"^ |  | $|{SPACE}")).astype(bool)
        split = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
        bounds = np.asarray(split.offsets, dtype=np.int64)
        coded = split.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        values = [b""] * len(names)
        real = [k for k, name in enumerate(names) if name]  # the only empty parts are empty texts
        for k, ids in zip(real, self.look_up([SPACE + names[k] for k in real])):
            values[k] = ids
        index = np.array(coded.indices, dtype=np.int64)
        for k in np.flatnonzero(uneven):
            index[bounds[k]] = len(values)
            values.append(b"".join(self.look_up(_WORD.findall((SPACE + texts[int(k)].as_py()).replace(" ", SPACE)))))
        ends, data = _joined(pa.array(values, pa.large_binary()).take(pa.array(index)))
        return np.frombuffer(data, "<u4"), ends[bounds] // 4

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """The bytes that the ids stand for, and where those of each id end."""
        return _joined(self.raw.take(pa.array(ids)))


def _joined(values: pa.LargeBinaryArray) -> tuple[np.ndarray, memoryview]:
    """Where each value begins and the last one ends, in the bytes of them all."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return ends - ends[0], memoryview(values.buffers()[2] or b"")[ends[0]:ends[-1]]


def encode_and_restore(docs: DataFrame, model_path: str, merges: bool) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, n_pieces, ids_crc32 (little-endian unsigned 32-bit ids), ids, and restored:
    the decoded text is the text. Null texts are empty and have no pieces. Only a text that holds
    the model's own space sign comes back changed. Repeated rows are encoded each; other columns are
    ignored; an empty table gives no rows.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"table": piece_table(f.read())})

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = shared.value  # stays with the worker, and so do the words that it has learned
        coder = memory.get("coder") or memory.setdefault("coder", PieceCoder(memory["table"], merges))
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                texts = pc.fill_null(batch.column(1).slice(lo, hi - lo).cast(pa.large_string()), "")
                ids, bounds = coder.encode(texts)
                ends, decoded = coder.decode(ids)
                spans = list(zip(bounds.tolist(), bounds[1:].tolist()))
                own = [ids[a:b].tobytes() for a, b in spans]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.array(np.diff(bounds)),
                    pa.array(list(map(zlib.crc32, own)), pa.int64()), pa.array(own, pa.binary()),
                    pa.array([decoded[ends[a]:ends[b]][1:] == t.as_buffer() if a < b else not t.as_py()
                              for (a, b), t in zip(spans, texts)])],
                    ["doc_id", "n_pieces", "ids_crc32", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        coded, "doc_id bigint, n_pieces bigint, ids_crc32 bigint, ids binary, restored boolean")
