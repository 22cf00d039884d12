"""Token counts per document without encoding any document.

Each distinct pre-token of a group of documents is encoded once for its number of
pieces.  A document's count is the sum, over its pre-token frequencies, of frequency
times pieces.  No document's token ids are ever built.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.pretokens import Remembered, load_tokenizer, pretokens, tokenizer_text
from starload.llm.texts import map_texts, read_documents


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """The keep columns with n_bytes (UTF-8) and n_tokens of every text.

    tokenizer is the content of a byte-level tokenizer file.  Special tokens written out
    in a text count as the one token they stand for.  A null or empty text has 0 of both.
    """

    def make_worker():
        library = load_tokenizer(tokenizer)
        pieces = Remembered(lambda new: [len(e) for e in library.encode_batch_fast(new, add_special_tokens=False)])

        def count(texts):
            frequencies = [Counter(pretokens(t)) for t in texts]
            pieces.learn(set().union(*frequencies))
            return (
                [len((t or "").encode()) for t in texts],
                [sum(n * pieces[p] for p, n in f.items()) for f in frequencies],
            )

        return count

    return map_texts(docs, make_worker, "n_bytes long, n_tokens long", text, keep)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the token limit."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_text("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
