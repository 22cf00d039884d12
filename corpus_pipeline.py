"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept, with all of their columns,
and its result is written as Parquet and read again before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.language import UNDETERMINED, fit_languages, predict_languages
from starload.llm.near_copies import near_copy_groups
from starload.llm.packing import pack_documents
from starload.llm.personal_data import mask_personal_data
from starload.llm.pretokens import tokenizer_text
from starload.llm.quality import keep_good_texts
from starload.session import scratch_folder


def beside_own_columns(docs: DataFrame, results: set[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """stage(docs) with the columns of docs only, unchanged where the stage's results bear the same names."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in results}
    return stage(docs.withColumnsRenamed(aside)).select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return keep_good_texts(docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, and names the language where it was missing.

    Where no document names its language there is nothing to learn from, and it stays null.
    """

    def name_languages(docs: DataFrame) -> DataFrame:
        predicted = predict_languages(docs.where(F.col("text").rlike(r"\p{L}")), fit_languages(docs), keep=docs.columns)
        named = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
        return predicted.withColumn("lang", F.coalesce("lang", named))

    return beside_own_columns(docs, {"lang_pred", "score"}, name_languages)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    firsts = lambda docs: near_copy_groups(docs, keep=docs.columns).where("first")
    return beside_own_columns(docs, {"fingerprint", "component_id", "first"}, firsts)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data and secrets, and counts the characters anew where the documents have their number."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    files = map(tokenizer_text, ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"))
    return pack_documents(docs, *files, end_token=1)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near dedup", near_dedup),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder; the packed sequences are returned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
