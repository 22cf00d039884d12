"""Cutting text into short pieces that a tokenizer encodes independently of each other."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np

# A byte-level tokenizer joins one space to the word after it, so a text may be cut before
# a single space between two other characters without changing any token.
_TWO_SPACES = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")

# Pieces remembered per task, and the longest piece worth remembering.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


def pretokens(text: str | None) -> list[str]:
    """The text in pieces that start at single spaces; joined, they are the text.  Null gives none."""
    if not text:
        return []
    if _TWO_SPACES.search(text):
        return _WORD_START.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class Remembered(dict):
    """What `compute` returns for distinct pieces, each computed once while memory allows.

    `learn` computes all pieces of a group of texts that are not yet known in one call.
    The store is emptied when full; long pieces stay only until the next group.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        super().__init__()
        self.compute = compute
        self.long: list[str] = []

    def learn(self, pieces: set[str]) -> None:
        for piece in self.long:
            self.pop(piece, None)
        if len(self) > REMEMBERED:
            self.clear()
        new = list(pieces.difference(self))
        self.update(zip(new, self.compute(new)))
        self.long = [p for p in new if len(p) > LONGEST_REMEMBERED]


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read on the driver so that executors need no copy.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(content: str):
    """A tokenizer from a file's content, on one thread and without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# Characters that all versions of Unicode since 5 sort alike into letters, numbers and others.
_OTHER_CHARACTERS = re.compile("[^\x00-\u0557\u2010-\u2027\u20ac\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def whole_text_encoder(content: str, ranks: str) -> Callable[[str], np.ndarray]:
    """Encodes whole texts as a byte-level tokenizer file does, several times faster.

    ranks is the content of the rank file with the same vocabulary.  The two libraries may sort
    rare characters differently, so texts with such characters go to the tokenizer itself.
    """
    import tiktoken

    exact = load_tokenizer(content)
    special = {t["content"]: t["id"] for t in json.loads(content)["added_tokens"]}
    pieces = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=pieces, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if _OTHER_CHARACTERS.search(text):
            return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")

    return encode
