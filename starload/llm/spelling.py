"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced character.

Every word's own edits are looked up in Bloom filters, one for each word length, whose
blocks are single 64-bit numbers.  Only edits that a filter lets through are sent to a join
with the vocabulary, which removes the false ones, so the result is exact whatever the
filters' size.  That size has a fixed limit: every task gets the filters, however large
the vocabulary is; beyond the limit more false edits reach the join.

A pair of words is looked for from one side only: by deleting from the longer word, or by
replacing a character with one of a higher code point.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import checkpoint_root, scratch_folder

WORD = re.compile("[A-Za-zÀ-ÿ]+")
UPPER_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
LEAST_CHARACTERS = 5
LEAST_OCCURRENCES = 3
# A word's form must occur this many times as often as the word.
FORM_FACTOR = 2

# Distinct words that a task counts before it hands them on.
COUNTED = 200_000
# Filter bits for each word, and the most blocks of 64 bits that all filters have together (64 MiB).
WORD_BITS = 24
MOST_BLOCKS = 1 << 23
# Edits looked up in one go.
EDITS = 1 << 19

# A word's hash is the sum of its code points times the powers of an odd factor, modulo 2**64, so
# that an edited word's hash follows from it.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and n for every word of the texts, with A-Z in lower case; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.translate(UPPER_TO_LOWER) for w in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(m[0] for m in WORD.finditer(value.as_py() or ""))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype("u8")


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, FACTOR, "u8"), dtype="u8")


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter in which each hash is kept, and its four bits there."""
    z = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> 27)) * np.uint64(0x94D049BB133111EB)
    z ^= z >> 31
    one = np.uint64(1)
    bits = one << (z & 63) | one << (z >> 6 & 63) | one << (z >> 12 & 63) | one << (z >> 18 & 63)
    return (z >> 32) * np.uint64(blocks) >> 32, bits


def by_length(words: list[str]) -> Iterator[list[int]]:
    """Positions of the words of each length."""
    lengths = np.fromiter(map(len, words), "i8", len(words))
    order = np.argsort(lengths, kind="stable")
    yield from (g.tolist() for g in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(g))


def length_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the vocabulary's words for each word length."""
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    share = min(WORD_BITS / 64, MOST_BLOCKS / max(sum(sizes.values()), 1))
    blocks = {length: max(1, int(n * share)) for length, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for group in by_length(words):
                codes = code_points([words[i] for i in group])
                length = codes.shape[1]
                block, bits = places((codes * powers(length)).sum(axis=1, dtype="u8"), blocks[length])
                columns = [np.full(len(group), length), block.astype("i8"), bits.view("i8")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "block", "bits"])

    placed = vocabulary.select("word").mapInArrow(place, "length long, block long, bits long")
    found = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {k: np.zeros(n, "u8") for k, n in blocks.items()}
    for k, own in filters.items():
        mine = length == k
        own[block[mine]] = bits[mine].view("u8")
    return filters


def passes(own: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter may hold; none if there is no filter."""
    if own is None:
        return np.zeros(hashes.shape, bool)
    block, bits = places(hashes, len(own))
    return own[block.astype("i8")] & bits == bits


def likely_edits(words: list[str], filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[tuple[str, str]]:
    """(word, edit) for the edits, of some words of equal length, that the filters let through."""
    codes = code_points(words)
    length = codes.shape[1]
    factors = powers(length)
    terms = codes * factors
    until = np.cumsum(terms, axis=1, dtype="u8")
    whole = until[:, -1:]
    # Deleting any of several equal neighbours gives one word: only the first is tried.
    first = np.ones(codes.shape, bool)
    first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    shorter = passes(filters.get(length - 1), until - terms + (whole - until) * INVERSE)
    for i, at in np.argwhere(first & shorter).tolist():
        yield words[i], words[i][:at] + words[i][at + 1 :]
    own, width = filters.get(length), max(1, EDITS // (len(words) * len(alphabet)))
    for start in range(0, length, width):
        part = codes[:, start : start + width, None]
        hashes = whole[:, :, None] + (alphabet - part) * factors[start : start + width, None]
        for i, at, c in np.argwhere((alphabet > part) & passes(own, hashes)).tolist():
            yield words[i], words[i][: start + at] + chr(alphabet[c]) + words[i][start + at + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, near and near_n for every ordered pair of vocabulary words one edit apart.

    The vocabulary has distinct words with their count n, and is read several times.
    """
    filters = length_filters(vocabulary)
    characters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).where("c <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in characters), "u8")
    shared = vocabulary.sparkSession.sparkContext.broadcast((filters, alphabet))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        for batch in batches:
            words, counts = (c.to_pylist() for c in batch.columns)
            n = dict(zip(words, counts))
            for group in by_length(words):
                size = max(1, EDITS // (len(words[group[0]]) * len(alphabet)))
                for start in range(0, len(group), size):
                    found = list(likely_edits([words[i] for i in group[start : start + size]], filters, alphabet))
                    columns = [[w for w, _ in found], [n[w] for w, _ in found], [e for _, e in found]]
                    kinds = (pa.string(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n", "near"])

    likely = vocabulary.select("word", "n").mapInArrow(look_up, "word string, n long, near string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    side = lambda *names: F.struct(*(F.col(c).alias(a) for c, a in zip(names, ("word", "n", "near", "near_n"))))
    both = F.array(side("word", "n", "near", "near_n"), side("near", "near_n", "word", "n"))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where a word's forms (word, form) lead at last.

    Each round doubles the steps taken; as a form occurs at least FORM_FACTOR times as often as its
    word, there are few.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = joined.select("word", "root")
        if joined.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of 5 or more characters that occurs 3 times or more.

    n is how often the word occurs and n_near how many such words are one edit away.  form is
    the most frequent of those, the first in code-point order if several are, provided that
    it occurs at least twice as often as the word; otherwise form and form_n are null.  root is
    the word that following the forms leads to, the word itself if it has none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = scratch_folder(spark, "spelling")
    common = (F.length("word") >= LEAST_CHARACTERS) & (F.col("n") >= LEAST_OCCURRENCES)
    count_words(docs, text).where(common).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    top = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("top")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), top)
    often = -F.col("top.less") >= FORM_FACTOR * F.col("n")
    vocabulary.join(near, "word", "left").select(
        "word",
        F.when(often, F.col("top.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("top.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
