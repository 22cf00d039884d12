"""Quality rules applied as a short-circuit cascade.

A text is rejected by the first rule that it breaks, and later rules are not computed
for it.  The order is chosen from a sample: each rule's time and the share of texts that
it rejects are measured, and rules come in descending order of rejections per second.
The order changes only the work done, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.expressions import let, window_hashes, words_of
from starload.llm.texts import read_documents
from starload.session import checkpoint_root

# Texts on which costs and selectivities are estimated, about.
SAMPLE_TEXTS = 2000
# How often a rule is computed for each of them at most, to tell its own time from a job's.
MOST_REPEATS = 64
WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text, given the text and its words."""

    name: str
    breaks: Callable[[Column, Column], Column]


def count_matches(text: Column, others: str) -> Column:
    """Characters of the text left when all runs matching `others` are taken out."""
    return F.length(F.regexp_replace(text, others, ""))


def symbols(text: Column) -> Column:
    return count_matches(text, "[^#*$%&|<>]+")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside runs of `size` words that occur at least twice, every occurrence counted."""

    def covered(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["hash"] == x["hash"], F.lit(False))
        starts = F.transform(F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])
        zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        add = lambda a, i: F.struct(
            (a["words"] + i + size - F.greatest(i, a["end"])).alias("words"), (i + size).alias("end")
        )
        return F.aggregate(F.sort_array(starts), zero, add, lambda a: a["words"])

    def repeats(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, covered))

    return let(window_hashes(words, size), repeats)


TOO_SHORT = Rule("too_short", lambda text, words: F.size(words) < 10)
REPETITIVE = Rule("repetitive", lambda text, words: 100 * repeated_words(words) > 20 * F.size(words))
SYMBOLS = Rule("symbols", lambda text, words: symbols(text) * 5 > F.size(words))
REPEATED_LINES = Rule("repeated_lines", lambda text, words: repeated_lines(text) * 2 > F.size(F.split(text, "\n")))
CAPITALS = Rule("capitals", lambda text, words: count_matches(text, r"[^\p{Lu}]+") * 2 > count_matches(text, r"[^\p{L}]+"))
STUTTER = Rule(
    "stutter", lambda text, words: F.size(F.filter(words, lambda w, i: w == F.get(words, i + 1))) * 10 > 3 * F.size(words)
)
LONG_WORDS = Rule("long_words", lambda text, words: F.length(text) > 40 * F.size(words))

BASE_RULES = (TOO_SHORT, REPETITIVE)
STYLE_RULES = (SYMBOLS, REPEATED_LINES, CAPITALS, STUTTER, LONG_WORDS)


def passes(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """Whether the text breaks none of the rules, which are computed in order until one is broken."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.breaks(text, words), False).otherwise(verdict)
    return verdict


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample: int = SAMPLE_TEXTS) -> list[Rule]:
    """The rules by descending rejections per second, measured on about `sample` texts of docs.

    Rules that reject none of these texts come last, in the order given.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    rows = max(docs.count(), 1)
    texts = texts.sample(min(1.0, sample / rows), seed=1).withColumn("words", words_of(F.col("text"))).checkpoint()

    def broken(rule: Rule) -> Column:
        return rule.breaks(F.col("text"), F.col("words")).cast("double")

    shares = texts.agg(*(F.coalesce(F.avg(broken(rule)), F.lit(0.0)) for rule in rules)).first()
    worth = {rule: share and share / own_seconds(texts, broken(rule)) for rule, share in zip(rules, shares)}
    return sorted(rules, key=lambda rule: -worth[rule])


def own_seconds(texts: DataFrame, value: Column) -> float:
    """Seconds to compute a value for all texts, without the time that a job takes anyway.

    The value is computed again and again for each text until that takes longer than the
    same job with an empty rule, or MOST_REPEATS times.
    """

    def seconds(value: Column, times: int) -> float:
        job = texts.select("*", F.explode(F.sequence(F.lit(1), F.lit(times)))).agg(F.avg(value))
        start = time.perf_counter()
        job.first()
        return time.perf_counter() - start

    nothing = F.length("text").cast("double")
    seconds(nothing, 1), seconds(value, 1)  # the first runs also compile code
    times = 1
    while True:
        idle = seconds(nothing, times)
        own = seconds(value, times) - idle
        if own > idle or times >= MOST_REPEATS:
            return max(own, 1e-6) / times
        times *= 4


def keep_good_texts(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows of docs whose text breaks no rule.  A null counts as an empty text."""
    rules = order_rules(docs, rules, text)
    whole = F.coalesce(text, F.lit(""))
    return docs.where(let(words_of(whole), lambda words: passes(rules, whole, words)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's figures, whether it fails the basic rules, and whether it is kept."""
    docs = read_documents(spark, folder)
    rules = order_rules(docs, STYLE_RULES)
    text = F.coalesce("text", F.lit(""))

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols(text).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            passes(rules, text, words).alias("passes"),
        )

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        docs.select("doc_id", let(words_of(text), figures).alias("figures"))
        .select("doc_id", "figures.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("passes"))
        .drop("passes")
    )
