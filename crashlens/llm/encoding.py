"""Token ids of whole texts by a tokenizers file, encoding each distinct word once.

Large corpora repeat most of their words, and a word's ids don't depend on the words around it
as long as the text is cut in front of a single blank; nor do they depend on a mark at its end. Each Python worker therefore keeps the ids
of the words it has met and looks them up; only new words go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crashlens.llm.text import text_slices

# a blank inside or at the end of a longer run of white space: the run's tokens span the cut
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_LONG_RUN = _SPACE + " (?:" + _SPACE + r"|\z)"
SLICE_BYTES = 12 << 20  # of text encoded together
_MARKS = list(".,;:!?")
_MARKED = r"\p{L}[.,;:!?]\z"


class WordEncoder:
    """Encodes texts as one array of ids and each text's bounds in it.

    ``memory`` holds the tokenizer's JSON under "spec", and is where the encoder keeps the ids of
    known words for whoever uses the same memory next.

    Gives the ids of ``Tokenizer.encode`` without added special tokens; a special token's string
    inside a text counts as ordinary text. Null texts have no ids. About ``capacity`` words are
    remembered between calls; beyond that, those not met lately are forgotten.
    """

    def __init__(self, memory: dict, capacity: int = 700_000):
        self.memory, self.capacity = memory, capacity

    def _tokenizer(self) -> tuple[Tokenizer, re.Pattern | None, str, int]:
        """The tokenizer, a pattern of its special tokens, and string and id of the first of them."""
        if "tokenizer" not in self.memory:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(self.memory["spec"])
            special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
            pattern = re.compile("|".join(map(re.escape, special.values()))) if special else None
            self.memory["tokenizer"] = tokenizer, pattern, *next(iter(special.items()), (-1, ""))[::-1]
        return self.memory["tokenizer"]

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A special token parts texts like their own ends do, so that many short
        ones are encoded as one, which is faster."""
        tokenizer, special, mark, mark_id = self._tokenizer()
        alone = [k for k, t in enumerate(texts) if special is None or special.search(t)]
        tokenizer.encode_special_tokens = True
        own = dict(zip(alone, (array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(
            [texts[k] for k in alone], add_special_tokens=False))))
        tokenizer.encode_special_tokens = False
        rest = [t for k, t in enumerate(texts) if k not in own] if own else texts
        out = []
        for k in range(0, len(rest), 5000):
            ids = array("I")
            for e in tokenizer.encode_batch_fast([mark.join([*rest[j:min(j + 50, k + 5000)], ""])
                                                  for j in range(k, min(k + 5000, len(rest)), 50)], add_special_tokens=False):
                ids.extend(e.ids)
            ends, data = (np.flatnonzero(np.asarray(ids) == mark_id) * 4).tolist(), ids.tobytes()
            out += [data[lo:hi] for lo, hi in zip([0, *(e + 4 for e in ends)], ends)]
        found = iter(out)
        return [own[k] if k in own else next(found) for k in range(len(texts))] if own else out

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, from memory or from the tokenizer."""
        known, aged = self.memory.setdefault("known", {}), self.memory.get("aged", {})
        found = [known.get(w) for w in words]
        missing = [k for k, ids in enumerate(found) if ids is None]
        for k in missing:
            found[k] = aged.get(words[k])
        new = [k for k in missing if found[k] is None]
        for k, ids in zip(new, self._ids([words[k] for k in new])):
            found[k] = ids
        known.update((words[k], found[k]) for k in missing)
        if len(known) > self.capacity // 2:
            self.memory["aged"], self.memory["known"] = known, {}
        return found

    def _values(self, words: pa.Array) -> pa.Array:
        """Ids of each distinct word, as bytes. A mark after a letter is encoded alone, so the word
        before it is looked up without it."""
        if "marks" not in self.memory:
            self.memory["marks"] = pa.array([*self._ids(list(_MARKS)), b""], pa.large_binary())
        marked = pc.match_substring_regex(words, _MARKED)
        ends = pc.if_else(marked, pc.utf8_slice_codeunits(words, -1), "")
        cores = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        values = pa.array(self._look_up(cores.dictionary.to_pylist()), pa.large_binary()).take(cores.indices)
        place = pc.fill_null(pc.index_in(ends, pa.array(_MARKS, ends.type)), len(_MARKS))
        return pc.binary_join_element_wise(values, self.memory["marks"].take(place), pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, _LONG_RUN)))
        plain = texts
        if len(whole):
            mask = np.zeros(len(texts), bool)
            mask[whole] = True
            plain = pc.if_else(pa.array(mask), "", texts)
        parts = pc.split_pattern(plain, " ")
        bounds = np.asarray(parts.offsets, dtype=np.int64)
        bounds = bounds - bounds[0]
        flat = parts.flatten()
        first = bounds[:-1]
        # the first word of a text has no blank before it
        coded = flat.dictionary_encode()
        lead = flat.take(pa.array(first)).dictionary_encode()
        inner = pc.binary_join_element_wise(pa.scalar(" ", flat.type), coded.dictionary, pa.scalar("", flat.type))
        values = self._values(pa.concat_arrays([inner, lead.dictionary]))
        index = np.array(coded.indices, dtype=np.int64)
        index[first] = len(inner) + np.asarray(lead.indices)
        if len(whole):
            index[first[whole]] = len(values) + np.arange(len(whole))
            values = pa.concat_arrays([values, pa.array(self._ids([texts[int(k)].as_py() for k in whole]), values.type)])
        joined = values.take(pa.array(index))
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int64, count=len(joined) + 1)
        data = joined.buffers()[2]
        ids = np.frombuffer(data, dtype="<u4", count=int(ends[-1]) // 4) if data else np.empty(0, "<u4")
        return ids, ends[bounds] // 4


def shared_encoder(spark: SparkSession, tokenizer: str) -> Broadcast:
    """An encoder's memory for a tokenizer file; each Python worker keeps it between its tasks.

    ``tokenizer`` is a path; a bare file name is looked up in the folder TOKENIZER_DIR.
    """
    path = tokenizer if os.path.dirname(tokenizer) else os.path.join(
        os.environ["TOKENIZER_DIR"], tokenizer)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast({"spec": f.read()})


def encoded_texts(shared: Broadcast, texts: pa.Array, end_id: int | None
                  ) -> Iterator[tuple[int, np.ndarray]]:
    """(position, ids with the end id) of each text of a batch, in slices of bounded size."""
    encoder = WordEncoder(shared.value)
    tail = [] if end_id is None else [end_id]
    for lo, hi in text_slices(texts, SLICE_BYTES):
        ids, bounds = encoder.encode(texts.slice(lo, hi - lo))
        pa.default_memory_pool().release_unused()  # two workers share an executor's memory
        for k in range(hi - lo):
            yield lo + k, np.append(ids[bounds[k]:bounds[k + 1]], tail).astype("<u4")
