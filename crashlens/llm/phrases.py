"""Collocations: phrases of two to four words that occur far more often than chance joins them.

Counting follows the stripes pattern. Each prefix keys a stripe, the counts of the words that come
next; the stripes of all blocks of text are merged entry by entry. A merged stripe gives how often
the prefix occurs in all, and every extension of it by one word with its count. Stripes of one word
come first. The word pairs that are frequent in them tell which longer prefixes can matter at all, so
that a second reading of the texts counts only these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.text import text_slices

NO_LANGUAGE = "und"
BLOCK_BYTES = 12 << 20       # of text whose stripes are built together
SAMPLE_DOCS = 2000           # about so many tell which words are common; this only balances tasks
COMMON_SHARE = 1 / 500       # a word with this share of a sample's words has its stripe dealt out
FILTER_BITS = 1 << 28        # of the pair filter at most (32 MB); beyond that it lets more pairs pass
TOP_PARTS = 64               # in which the best phrases of a language are looked for first

_STRIPES = "lang string, prefix string, part int, following string, counts binary"
_COUNTS = "lang string, phrase string, n bigint, extension boolean, code bigint"
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

# A-Z become lower case, tabs blanks, and whatever ends a piece a line break
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[9] = 32
_FOLDED[list(b".,;:!?\n\x0b\x0c\r")] = 10


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * _MIX[0] + second) * _MIX[1]
    return mixed ^ (mixed >> np.uint64(31))


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word of the texts as an index into the distinct words, and the piece that it is in."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(ends - ends[0]), pa.py_buffer(_FOLDED[data])])
    split = pc.split_pattern(pc.split_pattern(folded, "\n").flatten(), " ")
    coded = split.flatten().dictionary_encode()
    word = np.asarray(coded.indices).astype(np.int64)
    piece = np.repeat(np.arange(len(split)), np.diff(np.asarray(split.offsets)))
    real = word != coded.dictionary.index("").as_py()
    return word[real], coded.dictionary, piece[real]


def _block_stripes(lang: str, texts: pa.Array, sizes: range, common: set, parts: int,
                   pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The stripes of a block of texts in one language, for prefixes of each size in ``sizes``.

    With a filter of ``pairs``, only phrases that hold no other pairs. A prefix at the end of its
    piece counts as followed by an empty word.
    """
    word, names, piece = _words(texts)
    if not len(word):
        return
    names = pa.concat_arrays([names.cast(pa.string()), pa.array([""])])
    end = len(names) - 1
    hashes = _hashes(names.to_pylist())
    spread = np.fromiter(((lang, w) in common for w in names.to_pylist()), bool, len(names))
    joined = np.append(piece[1:] == piece[:-1], False)
    if pairs is not None:
        seed = _hashes([lang])
        code = _mixed(_mixed(seed, hashes[word[:-1]]), hashes[word[1:]]) & np.uint64(len(pairs) * 64 - 1)
        joined[:-1] &= (pairs[code >> np.uint64(6)] >> (code & np.uint64(63)) & np.uint64(1)).astype(bool)
    for size in sizes:
        at = np.arange(len(word)) if pairs is None else np.flatnonzero(
            np.logical_and.reduce([np.append(joined[k:], [False] * k) for k in range(size)]))
        prefix = word[at]
        for k in range(1, size):
            prefix = np.unique(prefix * end + word[at + k], return_inverse=True)[1]
        after = np.where(joined[at + size - 1], np.append(word, end)[at + size], end)
        _, first, n = np.unique(prefix * (end + 1) + after, return_index=True, return_counts=True)
        at, prefix, after = at[first], prefix[first], after[first]
        part = np.where(spread[word[at]], hashes[after] % np.uint64(parts), 0).astype(np.int32)
        order = np.lexsort((part, prefix)) if spread.any() else np.arange(len(at))
        at, prefix, after, n, part = (a[order] for a in (at, prefix, after, n, part))
        starts = np.flatnonzero(np.append(True, (np.diff(prefix) != 0) | (np.diff(part) != 0))) if len(at) else at
        cuts = np.append(starts, len(at))
        texts_of = [names.take(pa.array(word[at[starts] + k])) for k in range(size)]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang]).take(pa.array(np.zeros(len(starts), np.int64))),
            pc.binary_join_element_wise(*texts_of, " ") if size > 1 else texts_of[0],
            pa.array(part[starts]),
            pc.binary_join(pa.ListArray.from_arrays(cuts.astype(np.int32), names.take(pa.array(after))), "\n"),
            pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(cuts * 8), pa.py_buffer(n.astype("<i8"))]).cast(pa.binary())], _names(_STRIPES))


def stripes(docs: DataFrame, sizes: range, common: set, pairs: np.ndarray | None = None) -> DataFrame:
    """One row per prefix, block and part: the words that follow it there, with their counts."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast((common, pairs))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column(1), BLOCK_BYTES):
                lang, text = (c.slice(lo, hi - lo) for c in batch.columns)
                for name in lang.unique():
                    yield from _block_stripes(name.as_py(), text.filter(pc.equal(lang, name)), sizes,
                                              shared.value[0], parts, shared.value[1])

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(build, _STRIPES)


class _Merger:
    """Adds up stripes that come sorted by language, prefix and part, whatever their number."""

    def __init__(self, least: int, totals: bool):
        self.least, self.totals, self.open = least, totals, None

    def add(self, batch: pa.RecordBatch | None) -> pa.RecordBatch | None:
        """The counts of all stripes that ``batch`` completes; None as a batch completes the last."""
        rows = [t for t in (self.open, batch and pa.table(batch)) if t is not None]
        if not rows or not sum(map(len, rows)):
            return None
        table = pa.concat_tables(rows).combine_chunks()
        lang, prefix, part, following, counts = (c.chunk(0) for c in table.columns)
        new = np.zeros(len(table), bool)
        for column in (lang, prefix, part):
            new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
        stripe = np.cumsum(new)
        split = pc.split_pattern(following, "\n")
        words = split.flatten().dictionary_encode()
        of = np.repeat(stripe, np.diff(np.asarray(split.offsets)))
        n = np.frombuffer(b"".join(counts.to_pylist()), "<i8")
        key, place = np.unique(of * len(words.dictionary) + np.asarray(words.indices), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, n)
        of, after = np.divmod(key, len(words.dictionary))
        heads = np.flatnonzero(np.append(True, new[1:]))
        self.open = None
        if batch is not None:  # the last stripe may go on in the next batch
            last = of == stripe[-1]
            joined = "\n".join(words.dictionary.take(pa.array(after[last])).to_pylist())
            self.open = pa.table([lang[-1:], prefix[-1:], part[-1:], pa.array([joined], following.type),
                                  pa.array([total[last].tobytes()], counts.type)], names=table.schema.names)
            of, after, total, heads = of[~last], after[~last], total[~last], heads[:-1]
        return self._counts(lang.take(pa.array(heads)), prefix.take(pa.array(heads)), words.dictionary, of, after, total)

    def _counts(self, lang, prefix, words, of, after, total) -> pa.RecordBatch:
        sums = np.zeros(len(prefix), np.int64)
        np.add.at(sums, of, total)
        often = np.flatnonzero((total >= self.least) & np.asarray(pc.not_equal(words, "")).astype(bool)[after])
        stems, more = prefix.take(pa.array(of[often])), words.take(pa.array(after[often]))
        langs = lang.take(pa.array(of[often]))
        code = _mixed(_mixed(_hashes(langs.to_pylist()), _hashes(stems.to_pylist())), _hashes(more.to_pylist()))
        found = [langs, pc.binary_join_element_wise(stems, more, " "), pa.array(total[often]),
                 pa.array(np.ones(len(often), bool)), pa.array(code.view(np.int64))]
        if self.totals:
            whole = [lang, prefix, pa.array(sums), pa.array(np.zeros(len(sums), bool)), pa.nulls(len(sums), pa.int64())]
            found = [pa.concat_arrays(pair) for pair in zip(whole, found)]
        return pa.RecordBatch.from_arrays(found, _names(_COUNTS))


def merged_counts(rows: DataFrame, least: int, totals: bool) -> DataFrame:
    """Stripes merged over all blocks: lang, phrase, n, extension, code.

    Every prefix extended by one word that occurs ``least`` times or more; with ``totals`` also each
    prefix itself (``extension`` false), in as many rows as its stripe has parts.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _Merger(least, totals)
        for batch in batches:
            if batch.num_rows and (found := merger.add(batch)) is not None:
                yield found
        if (found := merger.add(None)) is not None:
            yield found

    keys = ["lang", "prefix", "part"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, _COUNTS)


def common_words(docs: DataFrame) -> set[tuple[str, str]]:
    """(lang, word) of the commonest words in a small sample, at most 1 / COMMON_SHARE a language.

    Their stripes are long, so they are dealt out over many tasks. Counts don't depend on it.
    """
    every = max(1, docs.count() // SAMPLE_DOCS)
    counts = docs.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
        F.explode(F.split(F.lower("text"), r"[\s.,;:!?]+")).alias("word")).groupBy("lang", "word").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("lang"))
    return {(r["lang"], r["word"]) for r in
            counts.withColumn("share", share).where(F.col("share") >= COMMON_SHARE).collect()}


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap that holds the code of every row of ``pairs``, and few others.

    16 bits a pair, FILTER_BITS at most.
    """
    bits = 1 << 16
    wanted = 16 * pairs.count()
    while bits < min(wanted, FILTER_BITS):
        bits *= 2
    cells = pairs.select(F.expr(f"code & {bits - 1}L").alias("code")).groupBy(
        F.expr("shiftright(code, 6)").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(code & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[np.asarray(cells["cell"])] = np.asarray(cells["bits"]).view(np.uint64)
    return out


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """a, l, r and score of each phrase by its weakest cut into two parts."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(
        F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("tail"))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c")
                                                   ).select("lang", "phrase", "a", "c.l", "c.r", "c.score")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text), best first.

    Pieces of text end at ``. , ; : ! ?`` and line breaks; blanks and tabs part their words; letters
    A-Z count as lower case. A phrase has 2 to ``longest`` words of one piece and occurs ``least``
    times or more, overlaps included. It is dropped where a longer such phrase that holds it occurs
    at least ``covered`` percent as often. The score is 2,000,000 a / (l + r), rounded down, for a
    occurrences of the phrase and l and r of its two parts, at the cut that makes it lowest.

    Returns lang, rank (from 1; by score, then a, then phrase), phrase, a, l, r, n (words of the
    language) and score. A null language is "und"; null texts have no words; repeated rows count
    each; other columns are ignored. An empty table gives no rows.
    """
    common = common_words(docs)
    short = stored(merged_counts(stripes(docs, range(1, 2), common), least, True), "word-stripes")
    pairs = short.where("extension")
    totals = stored(short.where("not extension").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-totals")
    longer = merged_counts(stripes(docs, range(2, longest), common, pair_filter(pairs)), least, False)
    phrases = stored(pairs.unionByName(longer).select("lang", "phrase", "n"), "phrases")

    # a phrase that holds another one has a part, one word shorter, that does so as often or oftener
    words = F.split("phrase", " ")
    inner = phrases.where(F.size(words) > 2).select("lang", "n", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.size(words)), " "))).alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {covered} * cast(n as decimal(20, 0))")
    kept = phrases.join(most, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "n")

    scored = _scored(kept, totals.where(F.col("n") >= least).unionByName(phrases))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
                                   .cast("bigint")).where(F.col("rank") <= top)
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
