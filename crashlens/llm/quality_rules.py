"""Quality rules as data: a threshold table that compiles into one projection of SQL functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import words

WINDOW = 8          # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED = 30   # percent of words in repeated passages
SYMBOLS = "[#*$%&|<>]"
STOP_WORDS = (  # frequent function words: English, German, French, Spanish
    "the of and to in is that it was for on are with as be this by from or an at not "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de des du et en un une est que qui dans pour sur au par plus pas avec il elle ou "
    "el la los las de del y en un una es que por con para se no su al lo como más o").split()


class Rule(NamedTuple):
    """A measure and the range it may lie in; None leaves a side open."""
    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.05, None),
    Rule("repeated_line_share", None, 0.4),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more, first places included.

    Windows are compared by 64-bit hash. Most texts repeat none, which counting distinct hashes
    tells; for the others the places of repeated windows are sorted, and each adds the words up
    to the next one, WINDOW at most.
    """
    none = F.array().cast("array<bigint>")

    def windows(coded: Column) -> Column:
        return F.when(F.size(coded) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(coded) - WINDOW),
            lambda k: F.xxhash64(*[F.get(coded, k + j) for j in range(WINDOW)]))).otherwise(none)

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def places(ranked: Column) -> Column:
        same = F.filter(ranked, lambda r, k: (F.coalesce(F.get(ranked, k - 1)["h"] == r["h"], F.lit(False)))
                        | (F.coalesce(F.get(ranked, k + 1)["h"] == r["h"], F.lit(False))))
        return F.array_sort(F.transform(same, lambda r: r["k"]))

    def count(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _let(_let(ranked, places), covered))

    return _let(_let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count).cast("bigint")


def measures(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stop_words and n_lines.

    Lines without a word don't count; a line is repeated if an earlier one is equal to it. All are
    0 for null and empty texts.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\u000b\f\r")) != "")

    def count(tokens: Column) -> Column:
        stops = F.filter(tokens, lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.size(stops).cast("bigint").alias("n_stop_words"))

    by_line = _let(lines, lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines")))
    symbols = (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint")
    return [_let(words(text), count).alias("by_word"), by_line.alias("by_line"), symbols.alias("n_symbols")]


def measured(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` and the measures of ``text``, one row per row of ``docs``."""
    return docs.select(*keep, *measures(F.col("text"))).select(
        *[F.col(c) for c in docs.select(*keep).columns], "by_word.*", "n_symbols", "by_line.*")


def verdict(rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """(base_failed, kept) over the columns of ``measured``.

    A text fails the base rule if it has under MIN_WORDS words or over MAX_REPEATED percent of
    them in repeated passages. It is kept if it passes that and every rule of the table.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_word_share": F.col("n_stop_words") / n,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    kept = ~failed
    for rule in rules:
        if rule.least is not None:
            kept = kept & (ratios[rule.measure] >= rule.least)
        if rule.most is not None:
            kept = kept & (ratios[rule.measure] <= rule.most)
    return failed, kept


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id, the measures, base_failed and kept for every row of ``docs`` (doc_id, text)."""
    failed, kept = verdict(rules)
    return measured(docs, "doc_id").withColumns({"base_failed": failed, "kept": kept})


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they were."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return measured(docs, row).where(verdict(rules)[1]).select("row.*")
