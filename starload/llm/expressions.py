"""Column expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once per row however often body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of characters other than white space; none for a null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def window_hashes(words: Column, size: int) -> Column:
    """One 64-bit hash for each run of `size` words, in order; empty if there are fewer words."""

    def windows(hashes: Column) -> Column:
        at = lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, size)))
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(0))), at)

    return let(F.transform(words, lambda word: F.xxhash64(word)), windows)


def running_sums(values: Column) -> Column:
    """The sum of each value and all before it, in blocks of about the square root of their number."""

    def sums(numbers: Column) -> Column:
        add = lambda a, x: F.concat(a, F.array(F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0)) + x))
        return F.aggregate(numbers, F.array().cast("array<int>"), add)

    size = F.ceil(F.sqrt(F.greatest(F.size(values), F.lit(1)))).cast("int")
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), size)).otherwise(F.array().cast("array<int>"))

    def join(blocks: Column) -> Column:
        totals = sums(F.transform(blocks, lambda b: F.try_element_at(b, F.lit(-1))))
        shift = lambda block, i: F.transform(block, lambda x: x + F.when(i > 0, F.get(totals, i - 1)).otherwise(0))
        return F.flatten(F.transform(blocks, shift))

    return let(F.transform(starts, lambda start: sums(F.slice(values, start, size))), join)


def matches_of(text: Column, pattern: str, around: int = 0) -> Column:
    """All matches of a Java pattern in order, leftmost first and not overlapping.

    Each is a struct of value, start and end (in code points, end exclusive), and the up to
    `around` characters before it that follow the previous match.
    """

    def locate(values: Column) -> Column:
        def place(gaps: Column) -> Column:
            lengths = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.length(g) + F.length(v))
            return let(
                running_sums(lengths),
                lambda ends: F.transform(
                    values,
                    lambda v, i: F.struct(
                        v.alias("value"),
                        (F.get(ends, i) - F.length(v)).alias("start"),
                        F.get(ends, i).alias("end"),
                        F.right(F.get(gaps, i), F.lit(around)).alias("before"),
                    ),
                ),
            )

        return let(F.split(text, pattern, -1), place)

    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda values: F.when(F.size(values) == 0, none).otherwise(locate(values)))
