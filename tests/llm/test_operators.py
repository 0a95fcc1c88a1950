"""Training-data operators against brute-force versions, exact round trips and held-out accuracy.

The rows are invented for the tests and include odd ones: null, empty, blank and long texts, copies,
repeated rows, a missing key and columns whose names clash with results.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crashlens.llm import (
    components, cover_tree, language_model, packing, pieces, quality_classifier, quality_rules,
    simhash, token_counts, token_store, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, kept string, n_tokens string, component_id string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _texts() -> list[tuple]:
    rng = random.Random(3)
    stock = ["the", "of", "and", "to", "river", "stone", "Ämter", "été", "market", "over,", "light.", "in"]
    texts = [" ".join(rng.choices(stock, k=rng.randrange(25, 90))) for _ in range(40)]
    texts += [texts[0], texts[0] + " end", texts[1].upper(), None, "", " \n\t ", "one two", "a  b   c \n  d",
              "line one here\nline one here\nother\n", " ".join(stock * 900), "日本 語\x1c! <|endoftext|>"]
    rows = [(k * 3, t) for k, t in enumerate(texts)]
    return rows + [rows[2], (None, "no key at all")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in _texts()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@lru_cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(name: str, text: str | None, end: list[int]) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids + end


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_store_round_trip(spark, docs, empty, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(docs, path, "word_bpe_49k.json", 2)
    found = token_store.read_token_store(spark, path).join(token_store.block_starts(spark, path), ["part", "block"])
    found = sorted(found.collect(), key=lambda r: r["start"] + r["before"])
    want = {k: _ids("word_bpe_49k.json", t, [2]) for k, t in _texts()}
    assert Counter(r["doc_id"] for r in found) == Counter(k for k, _ in _texts())
    place = 0
    for r, after in zip(found, [*found[1:], None]):
        assert np.frombuffer(r["ids"], "<u4").tolist() == want[r["doc_id"]] and r["ids_crc32"] == _crc(want[r["doc_id"]])
        assert r["start"] + r["before"] == place
        assert after is None or r["doc_id"] is None or r["doc_id"] <= after["doc_id"]
        place += r["n_tokens"]
    some = token_store.read_token_store(spark, path, doc_ids=[9, 12]).collect()
    assert {r["doc_id"] for r in some} == {9, 12}
    token_store.write_token_store(empty, str(tmp_path / "none"), "word_bpe_49k.json", 2)
    assert token_store.read_token_store(spark, str(tmp_path / "none")).count() == 0


def test_dictionary_learns_from_later_parts_of_long_documents(spark):
    # made-up documents: random numbers, then one phrase again and again
    phrase = " the driver of the second vehicle turned left at the crossing"
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(map(str, rng.integers(0, 10**6, 12_000))) + phrase * 4000) for i in range(40)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    dictionary = token_store.train_dictionary(made, "word_bpe_49k.json", 2)
    ids = _tokenizer("word_bpe_49k.json").encode(phrase * 3, add_special_tokens=False).ids
    period = len(ids) // 3
    assert any(np.array(ids[k:k + period], "<u2").tobytes() in dictionary for k in range(period))


def test_context_limits(docs, empty):
    sizes = np.array([len(_ids("byte_bpe_50k.json", t, [])) for _, t in _texts()])
    rows = token_counts.context_limits(token_counts.length_histogram(docs, "byte_bpe_50k.json")).collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(sizes))
    for r in rows:
        limit = r["context_limit"]
        assert (r["kept_tokens"], r["total_tokens"]) == (np.minimum(sizes, limit).sum(), sizes.sum())
        assert (r["n_docs"], r["docs_over"]) == ((sizes == limit).sum(), (sizes > limit).sum())
        assert r["share_within"] == pytest.approx((sizes <= limit).mean())
    assert token_counts.context_limits(token_counts.length_histogram(empty, "byte_bpe_50k.json")).count() == 0


def test_packing_places_every_id_once(docs, empty):
    rows = packing.pack(docs, "byte_bpe_50k.json", 1, 512).collect()
    want = Counter()
    for key, text in _texts():
        ids = _ids("byte_bpe_50k.json", text, [1])
        want.update((key, s, _crc(ids[s:s + 512]), len(ids)) for s in range(0, len(ids), 512))
    assert Counter((r["doc_id"], r["start"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == want
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 512 and sorted(used) == list(range(len(used)))
    assert packing.pack(empty, "byte_bpe_50k.json", 1, 512).count() == 0


def test_packing_plan_is_exact_and_tight():
    rng = np.random.default_rng(5)
    histogram = {int(k): int(n) for k, n in zip(*np.unique(rng.integers(1, 257, 5000), return_counts=True))}
    plan = packing.plan_sequences(histogram, 256)
    placed = Counter()
    for times, pattern in plan:
        assert sum(k * n for k, n in pattern.items()) <= 256
        placed.update({k: times * n for k, n in pattern.items()})
    assert placed == histogram
    least = sum(k * n for k, n in histogram.items()) / 256
    assert sum(times for times, _ in plan) <= 1.03 * least + 2


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(keys: list, linked) -> dict:
    least = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_simhash_groups(docs, empty):
    prints = {k: _plain_fingerprint(t) for k, t in _texts() if k is not None}
    least = _plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for r in simhash.simhash_groups(docs).where("doc_id is not null").collect():
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", least[r["doc_id"]])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(least.values()) | {None}
    assert simhash.simhash_groups(empty).count() == 0


def test_close_fingerprints_at_every_distance(spark):
    rng = random.Random(1)
    values = []
    for _ in range(40):
        base = rng.getrandbits(64)
        values += [base, *(base ^ sum(1 << b for b in rng.sample(range(64), d)) for d in (1, 2, 3, 4))]
    rows = [(v - (1 << 64) if v >> 63 else v, k) for k, v in enumerate(dict.fromkeys(values))]
    found = simhash.close_pairs(spark.createDataFrame(rows, "fingerprint long, node long"), 3).collect()
    plain = {frozenset((a, b)) for x, a in rows for y, b in rows if a < b and ((x ^ y) & (1 << 64) - 1).bit_count() <= 3}
    assert {frozenset((r["a"], r["b"])) for r in found} == plain


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 160)] + [(5, 5), (7, 6), (7, 6)]
    found = {r["key"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 31)}, **{k: 100 for k in range(100, 160)}, 6: 6, 7: 6}


def test_growing_tables_are_not_broadcast(spark):
    links = spark.range(1, 50).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    prints = spark.range(50).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
    for rows in (components.star_step(links, few=False), simhash.close_pairs(prints, 3)):
        rows.collect()
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert components.star_step(links, few=True).count() == components.star_step(links, few=False).count() == 49


def test_warc_round_trip(spark):
    pages = [(5, "http://a.example/1", "<p>été</p>"), (3, "http://a.example/2", "<p>été</p>"), (9, None, None), (8, "x\r\ny", ""),
             (1, "http://b.example", "solo" * 50_000), (7, "http://a.example/3", "<p>été</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(frame, "2024-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {5: 3, 3: None, 9: 8, 8: None, 1: None, 7: 3}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert rows[key]["payload_bytes"] == len(payload)
        assert rows[key]["payload_digest"] == warc.payload_digest(payload)
        assert rows[key]["payload"] == (payload if rows[key]["record_type"] == "response" else None)
    assert warc.read_archives(warc.write_archives(frame.limit(0), "2024-01-01T00:00:00Z")).count() == 0
    good = warc.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert len(list(warc.members(good * 3))) == 3
    with pytest.raises(ValueError):
        list(warc.members(good[:-9]))
    member = next(warc.members(good))
    with pytest.raises(ValueError):  # a payload changed on purpose
        warc.read_record(member.replace(b"\r\n\r\npayload", b"\r\n\r\npaYload"))


def test_quality_measures(docs, empty):
    texts = dict(_texts())
    for r in quality_rules.judge(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        places: dict[tuple, list[int]] = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_repeat_words"], r["n_dup_lines"]) == (len(repeated), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert quality_rules.keep_good(docs).columns == docs.columns and quality_rules.judge(empty).count() == 0


def test_classifier_on_held_out_documents(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality_classifier.train(quality_classifier.training_rows(table), labels)
    held = table.exceptAll(quality_classifier.training_rows(table))
    rows = quality_classifier.score(held, model).join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([(r["score"] >= quality_classifier.CUT) == (r["quality"] == 1) for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score(docs, model).collect())
    untrained = quality_classifier.train(table, labels.limit(0))
    assert {round(r["score"], 6) for r in quality_classifier.score(docs, untrained).collect()} == {quality_classifier.CUT}


def test_classifier_learns_from_every_label(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "GROUP_ROWS", 8_000)
    table = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(
        F.repeat(F.lit("ab "), (F.col("id") % 200).cast("int")),
        F.repeat(F.lit("7"), F.floor(F.col("id") / 200).cast("int"))).alias("text"))
    labels = table.select("doc_id", (F.col("doc_id") % 200 + F.col("doc_id") % 7 > 110).cast("int").alias("quality"))
    model = quality_classifier.train(table, labels)
    scores = quality_classifier.score(table, model)
    good = labels.where("quality = 1").count()
    assert scores.where(F.col("score") > quality_classifier.CUT + 1e-9).count() <= good
    assert scores.where(F.col("score") > quality_classifier.CUT - 1e-9).count() >= good


def test_language_model(docs, empty):
    marked = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).selectExpr("*", "doc_id % 5 <> 0 as train")
    texts = {k: (t or "").encode().lower().split() + [b"\n"] for k, t in _texts() if k is not None}
    counts = Counter(w for k, t in texts.items() if k % 5 for w in t)
    total = sum(counts.values())
    rows = language_model.score_texts(marked).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        words = texts[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base) and -math.inf < r["score"] < 0
    held = [r for r in rows if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_texts(empty.selectExpr("*", "true as train")).count() == 0


def test_mixture_weights_find_the_better_share():
    cells = [(3, 40, 8, 900), (3, -999, 8, 100), (0, -999, 8, 50), (0, -999, -999, 50)]
    mix = language_model.learn_mix(np.array(cells, float))
    assert np.allclose(mix.sum(axis=1), 1) and mix[3, 0] > 0.8 and mix[0, 0] == 0
    assert mix[0, 1] == pytest.approx(0.333, abs=0.02)  # the fixed point for 50 events at shares (4, 1), 50 at (0, 1)


def test_pieces_equal_the_library(spark, docs, empty):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = dict(_texts())
    for r in pieces.encode_and_restore(docs, path, merges=True).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(texts[r["doc_id"]] or "")
        assert r["restored"] and r["n_pieces"] == len(r["ids"]) // 4 and r["ids_crc32"] == zlib.crc32(r["ids"])
    assert pieces.encode_and_restore(empty, path, merges=True).count() == 0


def test_best_path_of_a_unigram_model():
    names = ["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab"]
    scores = [-2.0, -3.0, -3.5, -4.1, -4.0, -4.6, -9.0, -5.2]
    coder = pieces.PieceCoder({"pieces": names, "scores": scores, "bytes": {}}, merges=False)

    def best(rest: str) -> float:
        return max([scores[k] + best(rest[len(n):]) for k, n in enumerate(names) if rest.startswith(n)],
                   default=0.0 if not rest else -math.inf)

    for text in ("a", "abab", "babba", "aabba"):
        ids, _ = coder.encode(pa.array([text], pa.large_string()))
        assert "".join(names[k] for k in ids) == "▁" + text
        assert sum(scores[k] for k in ids) == pytest.approx(best("▁" + text))


@pytest.mark.parametrize("block", [4096, 16])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(k, (centres[k % 12] * rng.uniform(0.1, 9) + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).tolist()) for k in range(150)]
    rows += [(200 + k, centres[0].tolist()) for k in range(60)]
    odd = [(300, None), (301, [0.0] * 8), (302, [math.nan] + [1.0] * 7), (303, [None] + [1.0] * 7), (304, [1.0, 2.0]), (305, [])]
    found = {r["vec_id"]: r for r in cover_tree.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    units = {k: np.array(v) / np.linalg.norm(v) for k, v in rows}
    linked = {(a, b) for a in units for b in units if a != b and float(units[a] @ units[b]) >= 0.95}
    least = _plain_components(list(units), lambda a, b: (a, b) in linked)
    for k in units:
        assert (found[k]["n_links"], found[k]["component_id"]) == (sum((k, b) in linked for b in units), least[k])
    assert all((found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True) for k, _ in odd)


def test_trees_meet_once_and_without_a_shuffle(spark, tmp_path):
    sets = [("8/-1", 0, block) for block in range(4)] + [("8/0", 0, 0), ("8/0", 0, 1), ("8/0", 1, 0), ("8/1", 0, 0)]
    spark.createDataFrame(sets, "set string, side int, block int").write.parquet(str(tmp_path / "trees"))
    pairs = cover_tree.tree_pairs(spark.read.parquet(str(tmp_path / "trees")))
    found = sorted((r[0], (r[1], r[2]), (r[4], r[5])) for r in pairs.collect())
    assert found == ([("8/-1", (0, a), (0, b)) for a in range(4) for b in range(a, 4)]
                     + [("8/0", (0, 0), (1, 0)), ("8/0", (0, 1), (1, 0))])
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_a_forest_joins_what_the_pairs_join():
    rng = np.random.default_rng(8)
    for n in (0, 1, 40, 400):
        pairs = rng.integers(0, 300, (n, 2)) * 7
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        forest = cover_tree._forest(pairs)
        keys = sorted(set(pairs.ravel().tolist()))
        linked, kept = (set(map(tuple, np.concatenate([p, p[:, ::-1]]).tolist())) for p in (pairs, forest))
        assert _plain_components(keys, lambda a, b: (a, b) in linked) == _plain_components(keys, lambda a, b: (a, b) in kept)
        assert len(forest) < max(1, len(keys))


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert 0 < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("doc_id").sum("length").count() <= docs.count()
    assert packed.count() > 0
