"""Quality rules as a short-circuit cascade.

Each rule rejects a document by one statistic of its text.  The order decides
only the cost: every rule's running time and share of rejections are estimated
on a sample, and rules run by rejections per second, best first.  The cascade is
one CASE expression, so a document that a cheap rule rejects never reaches the
dear ones.  The verdict is the same in any order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import BLANKS, WORD, saved, with_result

SYMBOLS = "[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The words of a text as an array."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters in words."""
    return (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return _bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def n_repeat_words(text: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Windows are hashed and sorted with their positions, so equal windows are
    neighbours; the cost is that of sorting, for texts of any length.
    """

    def covered(windows: Column) -> Column:
        def repeats(w: Column, k: Column) -> Column:
            same_as = lambda other: F.coalesce(F.get(windows, other)["hash"] == w["hash"], F.lit(False))
            return same_as(k + 1) | (F.when(k > 0, same_as(k - 1)).otherwise(False))

        at = F.transform(F.filter(windows, repeats), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(at))).cast("long")

    def windows(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - 3)
        window = lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2))
        return F.when(
            F.size(hashes) >= 4,
            _bound(F.sort_array(F.transform(at, lambda i: F.struct(window(i).alias("hash"), i.alias("at")))), covered),
        ).otherwise(F.lit(0).cast("long"))

    return _bound(F.transform(words_of(text), lambda w: F.xxhash64(w)), windows)


#: Every statistic that a rule can use, as a function of the text.
STATISTICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
    "n_exclamations": lambda text: F.regexp_count(text, F.lit("!")).cast("long"),
    "n_lines": lambda text: (F.regexp_count(text, F.lit("\n")) + 1).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on a mapping from statistic names to columns."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


#: Too short, mostly repeated, full of symbols or shouting, mostly copied lines, or words of no usual length.
RULES: tuple[Rule, ...] = (
    Rule("few_words", lambda s: s["n_words"] < 50),
    Rule("repeated_words", lambda s: s["n_repeat_words"] * 100 > s["n_words"] * 50),
    Rule("symbols", lambda s: s["n_symbols"] * 10 > s["n_words"]),
    Rule("shouting", lambda s: s["n_exclamations"] * 4 > s["n_words"]),
    Rule("copied_lines", lambda s: s["n_dup_lines"] * 2 > s["n_lines"]),
    Rule("word_length", lambda s: (s["word_chars"] < s["n_words"] * 2) | (s["word_chars"] > s["n_words"] * 20)),
)


def text_statistics(text: Column) -> dict[str, Column]:
    """All statistics as columns; a null text has no words."""
    return {name: of(F.coalesce(text, F.lit(""))) for name, of in STATISTICS.items()}


def by_rejection_per_cost(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = 2000
) -> list[Rule]:
    """``rules`` in the order in which a cascade is cheapest, as estimated on about ``sample_rows`` rows."""
    total = docs.count()
    part = docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_rows / max(total, 1)), seed=1)
    part = saved(part.repartition(1), "rules")
    stats = text_statistics(F.col("text"))

    def gain(rule: Rule) -> float:
        rejected = part.agg(F.count_if(rule.rejects(stats)), F.count("*"))
        rejected.collect()
        began = time.perf_counter()
        n, rows = rejected.first()
        return n / max(rows, 1) / (time.perf_counter() - began)

    return sorted(rules, key=gain, reverse=True)


def cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    statistics: Mapping[str, Column] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``rejected_by``: the first of ``rules`` that rejects the document, or null.

    ``statistics`` may name columns that already hold the statistics; otherwise
    each is computed from the text only when its rule is reached.  An input column
    ``rejected_by`` gives way.  Empty and null texts have no words.
    """
    stats = statistics or text_statistics(F.col(text_col))
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.rejects(stats), F.lit(rule.name))
    return with_result(docs, "rejected_by", verdict)
