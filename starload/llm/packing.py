"""Packing documents into training sequences of a fixed length.

Documents keep their order.  A sequence may end at a document's end for free, at a
sentence's end for a small penalty, and inside a long sentence for a larger one.
Dynamic programming picks the cuts with the least padding plus penalties.  Padding is
linear in a sequence's length, so the best earlier cut within reach is the minimum of
a sliding window, which a monotone queue yields in constant time per cut.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.pretokens import load_tokenizer, tokenizer_text, whole_text_encoder
from starload.llm.texts import SLICE, read_documents

SEQUENCE_TOKENS = 2048
# What a cut costs, in tokens of padding that it must save.
SENTENCE_PENALTY = 8
INNER_PENALTY = 64
# Distance of possible cuts inside a sentence.
INNER_STEP = 64
# Tokens planned together; a task holds about this many besides one document.
BLOCK_TOKENS = 1 << 20


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The places, from the first to the last, between which sequences cost least.

    places are ascending token offsets at most `length` apart.
    """
    at, penalty = places.tolist(), penalties.tolist()
    came_from = [0] * len(at)
    queue = deque([(at[0], 0)])  # (cost + place, index), ascending in both
    reach = 0
    for j in range(1, len(at)):
        while at[j] - at[queue[0][1]] > length:
            queue.popleft()
        reach, came_from[j] = queue[0]
        value = reach + length + penalty[j]  # the place itself cancels out
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    path, j = [at[-1]], len(at) - 1
    while j:
        j = came_from[j]
        path.append(at[j])
    return path[::-1]


class Packer:
    """Packs a stream of documents, given as id arrays, into sequences."""

    def __init__(self, length: int, sentence_end: np.ndarray, first_sequence: int):
        self.length, self.sentence_end, self.sequence = length, sentence_end, first_sequence
        self.open: list[tuple] = []  # (key, ids, start of what is not yet packed)
        self.tokens = 0

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        self.open.append((key, ids, 0))
        self.tokens += len(ids)
        if self.tokens >= BLOCK_TOKENS:
            yield from self.pack(last=False)

    def cuts(self) -> list[int]:
        places, penalties, base = [np.zeros(1, "i8")], [np.zeros(1, "i8")], 0
        for _, ids, start in self.open:
            n = len(ids) - start
            ends = np.flatnonzero(self.sentence_end[ids[start : len(ids) - 1]]) + 1
            inner = np.arange(INNER_STEP, n, INNER_STEP)
            cost = np.full(n + 1, -1)
            cost[inner], cost[ends], cost[n] = INNER_PENALTY, SENTENCE_PENALTY, 0
            here = np.flatnonzero(cost[1:] >= 0) + 1
            places.append(base + here)
            penalties.append(cost[here])
            base += n
        return best_cuts(np.concatenate(places), np.concatenate(penalties), self.length)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of all sequences; unless last, the final one stays open for more documents."""
        if not self.open:
            return
        cuts = self.cuts()
        cuts = cuts if last else cuts[:-1]
        i, (key, ids, start) = 0, self.open[0]
        for begin, end in zip(cuts, cuts[1:]):
            offset = 0
            while offset < end - begin:
                if start == len(ids):
                    i += 1
                    key, ids, start = self.open[i]
                n = min(len(ids) - start, end - begin - offset)
                yield key, start, ids[start : start + n], len(ids), self.sequence, offset
                start, offset = start + n, offset + n
            self.sequence += 1
        self.open = [(key, ids, start)] * (start < len(ids)) + self.open[i + 1 :]
        self.tokens = sum(len(ids) - start for _, ids, start in self.open)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    ranks: str,
    end_token: int,
    length: int = SEQUENCE_TOKENS,
    text: str = "text",
    key: str = "doc_id",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, saying where in which sequence it lies.

    tokenizer and ranks are the contents of a byte-level tokenizer file and its rank file.
    Columns: key, start, length, ids (unless with_ids is off), ids_crc32, doc_tokens,
    sequence_id, offset.  Each document is its tokens and end_token, so that a null or
    empty text is the end token alone.  Sequences hold at most `length` tokens, never
    span partitions of docs, and are numbered uniquely but with gaps.  Rows with
    equal or null keys are packed like any others.
    """
    pieces = "start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    fields = [f for f in StructType.fromDDL(pieces).fields if with_ids or f.name != "ids"]
    schema = StructType([docs.schema[key], *fields])
    arrow = to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = {
            key: [r[0] for r in rows],
            "start": [r[1] for r in rows],
            "length": [len(r[2]) for r in rows],
            "ids": [r[2].astype("i4") for r in rows] if with_ids else None,
            "ids_crc32": [zlib.crc32(r[2].tobytes()) for r in rows],
            "doc_tokens": [r[3] for r in rows],
            "sequence_id": [r[4] for r in rows],
            "offset": [r[5] for r in rows],
        }
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_tokenizer(tokenizer)
        encode = whole_text_encoder(tokenizer, ranks)
        ends = np.zeros(library.get_vocab_size() + 1, bool)
        for token, i in library.get_vocab().items():
            ends[i] = token.rstrip("\"')]»”’")[-1:] in (".", "!", "?", "Ċ")  # Ċ: a line break
        packer = Packer(length, ends, TaskContext.get().partitionId() << 40)
        end = np.array([end_token], "<u4")
        ready: list[tuple] = []
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                part = whole.slice(first, SLICE)
                for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ready += packer.add(k, np.concatenate([encode(t or ""), end]))
                if ready:
                    yield batch(ready)
                    ready = []
        if ready := list(packer.pack(last=True)):
            yield batch(ready)

    return docs.select(key, docs[text].alias("_text")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each document closed by token 1."""
    files = map(tokenizer_text, ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"))
    return pack_documents(read_documents(spark, folder), *files, 1, with_ids=False)
