"""Quality rules for texts as a short-circuit cascade of column expressions.

A document is dropped by the first rule that it breaks, and later rules are
not evaluated for it.  The order does not change what is kept, only the cost:
each rule's time and share of rejections are measured on a sample, and rules
that reject most for their time come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x09-\x0D\x20]+"
TRIMMED = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def text_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(TRIMMED))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE))


def matches(text: Column, pattern: str) -> Column:
    """How often a pattern without overlaps occurs."""
    return (F.size(F.split(F.coalesce(text, F.lit("")), pattern, -1)) - 1).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.btrim(line, F.lit(TRIMMED)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, even where the optimizer
    moves the expression into a filter or a lambda reads it for every element."""
    return F.transform(F.array(value), then)[0]


def word_groups(words: Column, width: int) -> Column:
    """Hashes of every ``width`` words in a row."""
    last = F.size(words) - width
    group = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(width)))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), group)).otherwise(F.array().cast("array<long>"))


def repeated_words(groups: Column, width: int) -> Column:
    """Words inside any group that occurs twice or more.

    Equal groups stand next to each other once sorted with their positions, so
    the work grows with n log n; texts without a repeated group skip it.
    """
    def covered(s: Column) -> Column:
        equal = lambda x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
        twice = F.filter(s, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + (width - 1))))))

    placed = F.sort_array(F.transform(groups, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(groups)) < F.size(groups), bound(placed, covered)).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs`` with the counts that the rules read."""
    text = F.col("text")
    of_words = bound(text_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        bound(word_groups(w, 3), lambda g: repeated_words(g, 3)).cast("long").alias("n_repeat_words")))
    return docs.select("doc_id", "text", of_words.alias("of_words"), matches(text, SYMBOLS).alias("n_symbols"),
                       repeated_lines(text).alias("n_dup_lines")).select("*", "of_words.*").drop("of_words")


def text_rules() -> list[Rule]:
    """Rules on the column ``text``.

    They read the text itself rather than the counts above, so that a rule that
    never runs costs nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    gaps = matches(text, SPACE) + 1
    return [
        Rule("symbols", matches(text, SYMBOLS) * 10 > gaps),
        Rule("few_letters", matches(text, r"[^\p{L}\s]") * 2 > F.length(text)),
        Rule("shouting", matches(text, r"\p{Lu}") * 2 > F.length(text)),
        Rule("repeated_lines", repeated_lines(text) * 2 > matches(text, "\n") + 1),
        Rule("long_words", F.length(text) > 40 * gaps),
        Rule("markup", matches(text, r"</?[a-zA-Z][^<>]{0,200}>|[{};]\s*\n") * 5 > gaps),
    ]


def cascade_order(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second on a sample, most first.

    The sample only sets the order of evaluation, so any rows will do: they
    come from as few of the table's parts as hold enough.
    """
    sample = docs.select("text").sample(0.2, seed=1).limit(sample_rows).persist()
    sample.count()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.broken)).first()[0]
        gain[rule.name] = (rejected + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_broken(rules: list[Rule]) -> Column:
    """Name of the first rule broken, null if none is; later rules do not run."""
    verdict = F.when(rules[0].broken, rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(rule.broken, rule.name)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """One row per document: counts, base_failed, kept and broken_rule.

    A document fails the base with fewer than ``min_words`` words, or with more
    than ``max_repeated`` percent of its words in repeated groups of three.
    The others are kept unless a rule rejects them; ``broken_rule`` names one
    that did.  A null text counts as empty, so it fails.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = measured(docs).withColumn("base_failed", failed)
    return (judged.withColumn("broken_rule", F.when(~F.col("base_failed"), first_broken(cascade_order(docs, rules or text_rules()))))
            .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull()).drop("text"))
