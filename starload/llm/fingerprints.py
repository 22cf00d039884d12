"""Document fingerprints: the smallest hashes of a text's word shingles.

Two such sketches estimate how alike their texts are, how much of one lies in the other,
and how many distinct shingles a text has.  The sketch of several parts together is the
smallest of their hashes, so parts can be sketched apart and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.expressions import let, window_hashes, words_of
from starload.llm.texts import read_documents

SHINGLE_WORDS = 5
SKETCH_HASHES = 128


def smallest(hashes: Column, k: int = SKETCH_HASHES) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_HASHES, size: int = SHINGLE_WORDS) -> Column:
    """The k smallest distinct shingle hashes, ascending.

    Fewer than `size` words are one shingle; a text without words, or a null, has an empty sketch.
    """
    shingles = lambda words: F.when(
        F.size(words).between(1, size - 1), F.array(F.xxhash64(F.array_join(words, " ")))
    ).otherwise(window_hashes(words, size))
    return let(words_of(text), lambda words: smallest(shingles(words), k))


def merge(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """The sketch of both parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated share of the distinct shingles of both texts that they have in common; 1 if neither has any."""
    common = lambda union: F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(let(merge(a, b, k), common))


def distinct_shingles(a: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.try_element_at(a, F.lit(-1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_HASHES) -> Column:
    """Estimated share of a's distinct shingles that b has too; 1 if a has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch's hashes in hexadecimal, 16 digits each."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, key: str, text: str, buckets: int) -> tuple[DataFrame, Window]:
    """Rows in order of their key within buckets of about equal size, and the window over a bucket.

    The rows that open a bucket also close the one before it, and the first rows of all
    close the last, marked `borrowed`; so each other row's successor is in its bucket.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    shares = [i / buckets for i in range(1, buckets)]
    least, others = keyed.agg(F.min("_key"), F.percentile_approx("_key", shares or [0.5], 100 * buckets)).first()
    bounds = sorted({least, *(others if shares else [])} - {None}) or [0]
    opens = F.array(*map(F.lit, bounds))
    bucket = F.size(F.filter(opens, lambda b: b <= F.col("_key"))) - 1
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.pmod(bucket - 1, F.lit(len(bounds))).alias("bucket"), F.lit(True).alias("borrowed"))
    places = F.when(F.array_contains(opens, F.col("_key")), F.array(own, lent)).otherwise(F.array(own))
    placed = keyed.withColumn("_place", F.explode(places)).select("*", "_place.*").drop("_place")
    return placed, Window.partitionBy("bucket").orderBy("borrowed", "_key", F.xxhash64(text), text)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next document."""
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed, window = with_next(docs, "doc_id", "text", buckets)
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars") - quarter), F.substring("next", F.lit(1), quarter)
    )
    sketched = (
        placed.withColumn("next", F.lead("text").over(window))
        .withColumn("n_chars", F.length("text"))
        .withColumn("edited", edited)
        .withColumn("sketch", sketch(F.col("text")))
        .withColumn("next_sketch", F.lead("sketch").over(window))
        .where("NOT borrowed")
        .withColumn("edited_sketch", sketch(F.col("edited")))
    )
    return sketched.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
