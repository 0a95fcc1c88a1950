"""Packing by patterns: every id once, whole documents, few sequences. All texts are invented."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import pattern_packing

COLUMNS = "doc_id long, text string, piece string, sequence_id string"


def _rows() -> list[tuple]:
    rng = random.Random(4)
    words = "stone river market light over the été 日本".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 90, 200, 700]))) for _ in range(200)]
    rows = list(enumerate([None, "", "x", "stone" * 2000, *texts]))
    return rows + [rows[5], rows[5], (None, "no id")]


def test_each_id_lies_in_one_piece_of_a_sequence(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for key, text in _rows():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        starts = [0, *range((len(ids) - 1) % 256 + 1, len(ids), 256)]
        want.update((key, k, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                    for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])))
    docs = spark.createDataFrame([(*r, "x", "y") for r in _rows()], COLUMNS).repartition(3)
    rows = pattern_packing.pack_whole(docs, "byte_bpe_50k.json", 2, 256).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 256
    assert len(used) <= 1.03 * sum(used.values()) / 256 + 1


def test_no_rows_give_no_pieces(spark):
    assert pattern_packing.pack_whole(spark.createDataFrame([], COLUMNS), "byte_bpe_50k.json", 2).count() == 0


def test_fit_recovers_known_repeats():
    patterns = np.array([[0, 1, -1], [2, -1, -1], [1, 1, 0]])
    found, times = pattern_packing.fit_repeats(patterns, np.array([7., 9., 4.]))
    assert {tuple(p): round(t, 3) for p, t in zip(found.tolist(), times)} == {(0, 1, -1): 5, (2, -1, -1): 4, (1, 1, 0): 2}


@pytest.mark.parametrize("longest", [60, 300, 512])
def test_plans_are_near_the_least_number_of_sequences(longest):
    rng = np.random.default_rng(longest)
    lengths = np.minimum(rng.integers(1, longest + 1, 20_000), 512)
    histogram = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
    plan = pattern_packing.plan_sequences(histogram, 512)
    placed = Counter()
    for times, pattern in plan:
        assert sum(k * n for k, n in pattern.items()) <= 512
        placed.update({k: n * times for k, n in pattern.items()})
    assert placed == histogram
    assert sum(times for times, _ in plan) <= 1.01 * lengths.sum() / 512 + 1
