"""Byte-pair encoding and decoding with an index from pairs to their positions.

All distinct words of a group of documents are laid out in one row of symbols.  An
index maps each mergeable pair's rank to every position where the pair stands.  The
ranks present are applied in ascending order; a merge touches only the positions in
its own list and adds the pairs that it creates to theirs.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starload.llm.pretokens import Remembered, load_tokenizer, tokenizer_text
from starload.llm.texts import map_texts, read_documents


# The split that word-level tokenizer files ask for, on lower-case ASCII without spaces.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class PairIndexEncoder:
    """Encodes words by the merges of a tokenizer file's BPE model."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.library = load_tokenizer(content)
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        self.words = Remembered(lambda new: map(self.packed, self.encode_words(new)))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The token ids of each word, a string in the model's byte alphabet."""
        symbols, after, before, starts = [], [], [], []
        ids, rank_of, merges = self.ids, self.ranks.get, self.merges
        for word in words:
            first = len(symbols)
            end = first + len(word)
            starts.append(first)
            symbols += [ids[s] for s in word[:-1]]
            symbols.append(ids[word[-1] + self.word_end])
            after += range(first + 1, end + 1)
            after[-1] = -1
            before += range(first - 1, end - 1)
            before[first] = -1
        places: dict[int, list[int]] = defaultdict(list)
        for i, j in enumerate(after):
            if j >= 0 and (rank := rank_of(symbols[i] << 32 | symbols[j])) is not None:
                places[rank].append(i)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = merges[rank]
            positions = places.pop(rank)
            positions.sort()
            for done, i in enumerate(positions, 1):
                j = after[i]
                if symbols[i] != left or j < 0 or symbols[j] != right:
                    continue
                symbols[i], symbols[j] = merged, -1
                j = after[i] = after[j]
                lowest = rank
                if j >= 0:
                    before[j] = i
                    if (new := rank_of(merged << 32 | symbols[j])) is not None:
                        if new not in places:
                            heappush(active, new)
                        places[new].append(i)
                        lowest = min(lowest, new)
                j = before[i]
                if j >= 0 and (new := rank_of(symbols[j] << 32 | merged)) is not None:
                    if new not in places:
                        heappush(active, new)
                    places[new].append(j)
                    lowest = min(lowest, new)
                if lowest < rank and done < len(positions):  # the new pair comes first; the rest waits its turn
                    if rank not in places:
                        heappush(active, rank)
                    places[rank] += positions[done:]
                    break
        encoded = []
        for i in starts:
            ids = []
            while i >= 0:
                ids.append(symbols[i])
                i = after[i]
            encoded.append(ids)
        return encoded

    def words_of(self, run: str) -> list[str]:
        """The run split into words in the byte alphabet, which is ASCII itself where that is printable."""
        if run.isascii() and run.isprintable():
            return ASCII_WORDS.findall(run.lower())
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(run)) if w]

    def packed(self, ids: list[int]) -> tuple[bytes, str]:
        return array("I", ids).tobytes(), self.decode(ids)

    def encode_runs(self, runs: list[str]) -> list[tuple[bytes, str]]:
        """The token ids, 4 bytes each, and the decoded text of texts without spaces.

        Special tokens stand for themselves; what lies between them is split into words as the file says.
        """
        split = []
        for run in runs:
            if "<|" in run:
                parts = self.special_pattern.split(run)
                split.append([w for p in parts if p for w in ([p] if p in self.special else self.words_of(p))])
            else:
                split.append(self.words_of(run))
        self.words.learn(set().union(*split) - self.special.keys())
        special = {t: self.packed([i]) for t, i in self.special.items()}
        found = ([self.words.get(w) or special[w] for w in words] for words in split)
        return [f[0] if len(f) == 1 else (b"".join(i for i, _ in f), " ".join(d for _, d in f)) for f in found]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as for a tokenizer file that names no decoder."""
        return " ".join(self.tokens[i] for i in ids)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """The keep columns with ids (array of int) and decoded (string) of every text.

    tokenizer is the content of a tokenizer file whose words never contain white space.
    A null or empty text has no ids and decodes to the empty string.
    """

    return map_texts(docs, lambda: _worker(tokenizer, _as_rows), "ids array<int>, decoded string", text, keep)


def _worker(tokenizer: str, finish):
    """A worker that encodes and decodes each distinct run of a group of texts once."""
    encoder = PairIndexEncoder(tokenizer)
    known = Remembered(encoder.encode_runs)

    def encode(texts):
        runs = [(t or "").split(" ") for t in texts]
        known.learn(set().union(*runs))
        found = ([known[r] for r in of_text] for of_text in runs)
        return finish((b"".join(i for i, _ in f), " ".join(d for i, d in f if i)) for f in found)

    return encode


def _as_rows(encoded):
    return list(zip(*((np.frombuffer(ids, "<u4").astype("i4"), decoded) for ids, decoded in encoded)))


def _as_digests(encoded):
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return list(zip(*((len(ids) // 4, digest(ids), digest(text.encode())) for ids, text in encoded)))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document with digests of its ids and of the decoded text."""
    tokenizer = tokenizer_text("word_bpe_49k.json")
    return map_texts(
        read_documents(spark, folder),
        lambda: _worker(tokenizer, _as_digests),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
