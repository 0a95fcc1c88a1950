"""Collocations against a count of every phrase by plain loops. All texts are invented."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from crashlens.llm import phrases

COLUMNS = "lang string, text string, phrase string, n string"


def _rows() -> list[tuple]:
    rng = random.Random(11)
    stock = "the of road stone New York River a b É\x1cx".split(" ")
    texts = [" ".join(rng.choices(stock, weights=[9, 5, 2, 1, 1, 1, 1, 1, 1, 1], k=rng.randrange(1, 60)))
             for _ in range(150)]
    texts = [re.sub("stone", "stone,", t) if k % 3 else t.replace("road", "in\tthe old town") for k, t in enumerate(texts)]
    rows = [(rng.choice(["en", "en", "fr", None]), t) for t in texts]
    return rows + [("en", None), ("en", ""), ("fr", " \t\n.,"), ("en", "a a a a a a a a a a a a"), rows[0], rows[0],
                   ("en", "NEW york new york! new  york\r\nriver;" * 400), ("", "one two. one two")]


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang] += len(words)
            for k in range(len(words)):
                for end in range(k + 1, min(k + 4, len(words)) + 1):
                    counts.setdefault(lang, Counter())[words[k:end]] += 1
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        best = []
        for phrase, a in often.items():
            if any(100 * b >= 80 * a and any(longer[k:k + len(phrase)] == phrase for k in range(len(longer)))
                   for longer, b in often.items() if len(longer) > len(phrase)):
                continue
            score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k,
                                         found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), a, left, right))
        out += [(lang, rank, text.decode(), a, left, right, sizes[lang], -score)
                for rank, (score, _, text, a, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top", "block"), [(3, 2000, 12 << 20), (5, 7, 300)])
def test_collocations_equal_plain_counts(spark, monkeypatch, least, top, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)  # small blocks: every stripe is merged from many
    docs = spark.createDataFrame([(*r, "x", "y") for r in _rows()], COLUMNS).repartition(5)
    found = phrases.collocations(docs, least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _expected(_rows(), least, top)


def test_a_full_pair_filter_only_lets_more_pass(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 1)
    docs = spark.createDataFrame([(*r, "x", "y") for r in _rows()], COLUMNS)
    assert sorted(map(tuple, phrases.collocations(docs, least=2).collect())) == _expected(_rows(), 2, 2000)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
