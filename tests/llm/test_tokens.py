"""Encoding, token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from starload.llm import bpe, packing, token_counts
from starload.llm.pretokens import load_tokenizer, pretokens, tokenizer_text, whole_text_encoder

# Made up for the test: odd spacing, special tokens written out, scripts, a long run, repeated and empty texts.
TEXTS = [
    None,
    "",
    " ",
    "   \n\n  ",
    "The cat's tail, 1234 times!  Two  spaces\n\n and\ttabs \n x",
    "a <|endoftext|> b<|endoftext|><|startoftext|>c",
    "naïve ΑΣ İstanbul ΟΔΟΣ é  nbsp　wide ʼn",
    "日本語のテキスト、한국어 текст עברית 👩‍👩‍👧 ՘Ᲊ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "x" * 5000 + " " + "lorem ipsum. " * 3000,
    "same text",
    "same text",
    "\x1c\x1d a\x1fb \x85c",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(2)


def test_pretokens_join_to_the_text():
    for text in TEXTS:
        assert "".join(pretokens(text)) == (text or "")


def test_encoding_matches_the_library(docs):
    content = tokenizer_text("word_bpe_49k.json")
    library = load_tokenizer(content)
    rows = bpe.encode_documents(docs, content, keep=("doc_id", "text")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_merges_that_enable_a_lower_rank_come_in_order():
    encoder = bpe.PairIndexEncoder(tokenizer_text("word_bpe_49k.json"))
    ids = {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4, "abcabc": 5}
    encoder.ids, encoder.word_end = ids, ""
    encoder.merges = [(3, 2, 4), (0, 1, 3), (4, 4, 5)]  # abc is ranked before the ab that it needs
    encoder.ranks = {a << 32 | b: i for i, (a, b, _) in enumerate(encoder.merges)}
    assert encoder.encode_words(["abcabc", "abc", "ba"]) == [[5], [4], [1, 0]]


def test_counts_match_the_library(docs):
    content = tokenizer_text("byte_bpe_50k.json")
    library = load_tokenizer(content)
    for row in token_counts.count_tokens(docs, content, keep=("text",)).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.n_bytes == len((row.text or "").encode())


def test_queries_match_the_library_on_the_tables(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        texts = [r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
        word, byte = (load_tokenizer(tokenizer_text(f)) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
        want = sorted(
            hashlib.sha256(np.array(word.encode(t, add_special_tokens=False).ids, "<u4").tobytes()).hexdigest()
            for t in texts
        )
        assert sorted(r.ids_sha256 for r in bpe.document_encodings(spark, folder).collect()) == want
        want = sorted(len(byte.encode(t, add_special_tokens=False).ids) for t in texts)
        assert sorted(r.n_tokens for r in token_counts.document_token_counts(spark, folder).collect()) == want


def test_whole_texts_encode_alike_for_every_character():
    content = tokenizer_text("byte_bpe_50k.json")
    library, encode = load_tokenizer(content), whole_text_encoder(content, tokenizer_text("byte_bpe_50k.tiktoken"))
    characters = [c for c in range(0x2FFFF) if c < 0x3100 or c % 97 == 0]
    for text in (f"a{c}1{c} {c}{c}!" for c in map(chr, characters) if not "\ud800" <= c < "\ue000"):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def check_packing(rows, want: dict, length: int):
    """Each id lies in one piece, sequences have no gaps, and none is too long."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(want)
    for key, pieces in by_doc.items():
        ids = want[key]
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) <= length


def test_packing_is_complete(spark, docs):
    content, ranks = tokenizer_text("byte_bpe_50k.json"), tokenizer_text("byte_bpe_50k.tiktoken")
    library = load_tokenizer(content)
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    for length in (2048, 100):
        check_packing(packing.pack_documents(docs, content, ranks, 1, length).collect(), want, length)
    assert packing.pack_documents(docs.limit(0), content, ranks, 1).count() == 0


def test_packing_pads_little(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = packing.packed_documents(spark, folder).collect()
    sequences = len({r.sequence_id for r in rows})
    assert sum(r.length for r in rows) / (sequences * 2048) > 0.99


def test_blocks_are_packed_like_one_stream(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 500)
    ids = [np.arange(n, dtype="u4") % 50 for n in (1, 700, 30, 64, 2000, 1, 1, 90)]
    packer = packing.Packer(128, np.arange(50) % 10 == 9, 0)
    pieces = [p for k, i in enumerate(ids) for p in packer.add(k, i)] + list(packer.pack(last=True))
    for k, i in enumerate(ids):
        assert np.concatenate([p[2] for p in pieces if p[0] == k]).tolist() == i.tolist()
    sizes = [sum(len(p[2]) for p in pieces if p[4] == s) for s in range(packer.sequence)]
    assert max(sizes) <= 128 and sum(sizes) == sum(map(len, ids))


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 9))])
        penalties = rng.integers(0, 6, 10)
        cost = lambda path: sum(12 - (b - a) for a, b in zip(path, path[1:])) + sum(
            penalties[list(places).index(p)] for p in path[1:]
        )
        brute = []
        for mask in range(256):
            path = [0, *(int(places[i + 1]) for i in range(8) if mask >> i & 1), int(places[-1])]
            if max(b - a for a, b in zip(path, path[1:])) <= 12:
                brute.append(cost(path))
        assert cost(packing.best_cuts(places, penalties, 12)) == min(brute)
