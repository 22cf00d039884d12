"""Near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most three bits differ in at most one bit in their
lower or their upper half.  Every distinct fingerprint is filed under both halves and
under each half with one set bit cleared: of two halves one bit apart, the one with the
bit set finds the other.  Fingerprints filed under the same key are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.hot_keys import join_counted
from starload.llm.texts import map_texts, read_documents
from starload.session import checkpoint_root, scratch_folder

SHINGLE_WORDS = 3
MOST_BITS = 3
# Fingerprints of one key compared in one go; keys with more are split into pairs of blocks.
BLOCK = 4096


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of the text's word shingles, A-Z in lower case."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    counts = np.zeros(64, "i8")
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view("u1"), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype="i8")
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _spanning_links(values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all values reachable from each other by steps of at most `bits` bits."""
    left = np.unique(values)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= bits
            if near.any():
                yield np.full(near.sum(), value), left[near]
                reached += [*left[near]]
                left = left[~near]


def fingerprint_links(fingerprints: DataFrame, bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct values of `fingerprint` at most `bits` (3 or fewer) bits apart.

    Values that are connected by other links may lack a link of their own.  Spark takes the
    filed fingerprints for a table as small as the fingerprints themselves, so the join
    names its method; it would otherwise broadcast them all through the driver.
    """
    if not 0 <= bits <= 3:
        raise ValueError("halves one bit apart only find fingerprints up to 3 bits apart")
    half = F.expr("shiftrightunsigned(fingerprint, 32 * side) & 4294967295L")
    cleared = F.expr("filter(transform(sequence(0, 31), i -> half & ~shiftleft(1L, i)), v -> v != half)")
    filed = (
        fingerprints.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
        .withColumn("half", half)
        .select("fingerprint", "side", F.explode(F.concat(F.array("half"), cleared)).alias("key"))
        .select("fingerprint", F.expr("key + shiftleft(CAST(side AS BIGINT), 32)").alias("key"))
    )
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    pairs = (
        filed.join(shared.hint("merge"), "key")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
    )

    return pairs.mapInArrow(_linker(bits), "a long, b long").distinct()


def _linker(bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), "i8")
        for batch in batches:
            rows = np.concatenate([rest, np.array([c.to_numpy() for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)) + 1
            last = starts[-1] if len(starts) else 0
            yield from within(rows[:, :last], starts[:-1])
            rest = rows[:, last:]
        yield from within(rest, np.zeros(0, "i8"))

    def within(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        groups = np.split(rows[3].astype("i8").view("u8"), starts)
        found = [pair for g in groups if len(g) > 1 for pair in _spanning_links(g, bits)]
        if found:
            yield pa.RecordBatch.from_arrays([np.concatenate(side).view("i8") for side in zip(*found)], names=["a", "b"])

    return link


def near_copy_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS, text="text", keep=("doc_id",), key="doc_id"
) -> DataFrame:
    """The keep columns with fingerprint (hexadecimal), component_id and first.

    Documents whose fingerprints differ in at most `bits` bits belong together, also
    through others.  component_id is the smallest key of a document's group, null if the
    group has none; first is true for one row of each group, with that key.  Texts
    without a word, nulls included, have fingerprint zero and are grouped like others.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = scratch_folder(spark, "fingerprints")
    keep = [c for c in dict.fromkeys([*keep, key]) if c not in ("fingerprint", "component_id", "first")]
    map_texts(
        docs.withColumn("_row", F.monotonically_increasing_id()),
        lambda: lambda texts: [[simhash(t, words) for t in texts]],
        "fingerprint long",
        text,
        [*keep, "_row"],
    ).write.parquet(folder)
    marked = spark.read.parquet(folder)
    first = F.min(F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("id"), F.col("_row").alias("row")))
    classes = marked.groupBy("fingerprint").agg(first.alias("first"), F.count("*").alias("n")).checkpoint()
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), bits))
    linked = roots.select(F.col("node").alias("fingerprint"), "root").join(classes.hint("merge"), "fingerprint")
    best = linked.groupBy("root").agg(F.min("first").alias("best"))
    best = linked.join(best.hint("merge"), "root").select("fingerprint", "best")
    classes = classes.join(best.hint("merge"), "fingerprint", "left").select("fingerprint", "n", F.coalesce("best", "first").alias("_first"))
    return join_counted(marked, classes.checkpoint(), "fingerprint").select(
        *keep,
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("_first.id").alias("component_id"),
        (F.col("_row") == F.col("_first.row")).alias("first"),
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near copies."""
    return near_copy_groups(read_documents(spark, folder)).select("doc_id", "fingerprint", "component_id")
