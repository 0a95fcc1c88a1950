"""Fill-in-the-middle examples against cuts made with a regular expression. All texts are invented."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm import infill

COLUMNS = "doc_id long, text string, form string, output string"
TEXTS = [None, "", "a", "Word", "two words", "  \n\t x1y22 \x00", "日本語 text é̂ 😀 end", "has a <M> mark", "<P", "<S<P", "é" * 9,
         "long words here " * 30_000] + [f"Sentence {k}, with the {k * k} numbers." for k in range(200)]


def _expected(key: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    lo, hi = sorted(v % (len(units) + 1) for v in h[:2])
    p, m, s = ("".join(part) for part in (units[:lo], units[lo:hi], units[hi:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return key, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text
    return key, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text


def test_examples_equal_cuts_by_regular_expression(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(3, "Word"), (3, "Word"), (None, "no id here")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS).repartition(3)
    made = infill.fill_in_middle(docs)
    made = made.withColumn("text", infill.restored(F.col("output"), F.col("form"))).collect()
    want = [_expected(*r) for r in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, made), key=repr) == sorted(want, key=repr)


def test_no_rows_give_no_examples(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], COLUMNS)).count() == 0


def test_ranks_count_symbols():
    symbols = np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint8)
    ends = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    matrix = infill.WaveletMatrix(symbols)
    for symbol in range(4):
        assert matrix.rank(symbol, ends).tolist() == [(symbols[:e] == symbol).sum() for e in ends]
