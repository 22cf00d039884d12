"""Quality figures, personal data and fingerprints against plain Python over small texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starload.llm import fingerprints, personal_data, quality
from starload.llm.expressions import matches_of, words_of

# Made up for the test: invented mails, numbers and secrets, repeated lines, odd spacing, long runs.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three four five six seven eight nine ten eleven",
    "a b c d e a b c d e f a b c d e\nsame line\nsame line\n \n \nsame line",
    "x " * 40,
    "Write to a.b%c@mail.example.com_d@other.example.org. or é@x.y, 10.0.0.255 1.2.3.256 001.2.3.4.5 Ünï 😀 9.9.9.9",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112; +1 (212) 555-0100 +49 30 1 + 2 +12345678901234567",
    'api token = "a8f5f167f44f4964e6c998dee827110c" and version 20240101 order-12345678',
    "7" * 30_000 + " " + "a" * 30_000 + "@",
    "mail@a.b " * 3000,
    "# $ % tail",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept int")


def plain_spans(text: str) -> dict:
    digits = lambda v: re.sub("[^0-9]", "", v)

    def luhn(d):
        doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(d)))
        return 13 <= len(d) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return {
        k: [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
        for k, (pattern, valid) in kinds.items()
    }


def test_spans_match_plain_search(docs):
    found = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        if i == 9:  # plain search needs minutes for the long runs
            assert not any(found[i][k] for k in personal_data.BASE_KINDS)
            continue
        for kind, spans in plain_spans(text or "").items():
            assert [(s.start, s.end) for s in found[i][kind]] == spans, (i, kind)
            assert all(s.value == text[s.start : s.end] for s in found[i][kind])
    assert [s.value for s in found[8].secret] == ["a8f5f167f44f4964e6c998dee827110c"]


def test_masking_removes_values(docs):
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[8] == 'api token = "[secret]" and version 20240101 order-12345678'
    assert masked[7].startswith("card [card], 4111-1111-1111-1112; [phone] ")
    assert [masked[i] for i in (0, 1, 3)] == [TEXTS[i] for i in (0, 1, 3)]


def test_dotted_tokens_and_short_passwords_are_masked(spark):
    # Made-up credentials.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.dBjftJeZ4CVPmB92K27uhbUJU1p1r"
    texts = {
        f"use {token}.": "use [secret].",
        "password: hunter2. hunter2 is a name": "password: [secret]. hunter2 is a name",
        'a {"pwd": "sword"} b': 'a {"pwd": "[secret]"} b',
        "PASSWORD=p4.s!x, then": "PASSWORD=[secret], then",
        "see www.example2024.com or 3.14159265358979 now": "see www.example2024.com or 3.14159265358979 now",
        "the token ring: a network": "the token ring: a network",
    }
    rows = [(t,) for t in texts] + [(TEXTS[8],)] * 20 + [("order-12345678 of version 20240101",)] * 200
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "text string").coalesce(1)).collect()
    assert [r.text for r in masked[: len(texts)]] == list(texts.values())


def test_masking_changes_only_the_spans(spark):
    # Made-up addresses and numbers; the same digits also stand inside longer ones.
    card = "4111 1111 1111 1111"
    filler = "ä€😀 plain words\n" * 900
    texts = {
        "1.2.3.4 and build 1.2.3.4567 and v11.2.3.456": "[ip] and build 1.2.3.4567 and v11.2.3.456",
        f"card {card}, serial 9{card}77 77 77": f"card [card], serial 9{card}77 77 77",
        f"{filler}a@b.example{filler}1.2.3.4{filler}": f"{filler}[email]{filler}[ip]{filler}",
        "": "",
    }
    masked = personal_data.mask_personal_data(spark.createDataFrame([*((t,) for t in texts), (None,)], "text string").coalesce(1))
    assert [r.text for r in masked.collect()] == [*texts.values(), None]


def test_votes_separate_reliable_labelers():
    votes = [((True, True, True, True), 50), ((False, False, False, False), 900), ((True, False, False, False), 50)]
    likely = personal_data.estimate_votes(votes)
    assert likely[votes[0][0]] > 0.99 and likely[votes[1][0]] < 0.01 and likely[votes[2][0]] < 0.1
    assert personal_data.fit_classifier([])[-1] < 0


def plain_figures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def breaks_style(text: str, figures: tuple) -> bool:
    n_words, _, n_symbols, n_dup_lines, _ = figures
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        n_symbols * 5 > n_words
        or n_dup_lines * 2 > len(text.split("\n"))
        or sum(c.isupper() for c in text) * 2 > sum(c.isalpha() for c in text)
        or sum(a == b for a, b in zip(words, words[1:])) * 10 > 3 * n_words
        or len(text) > 40 * n_words
    )


def test_quality_figures(spark, docs, tmp_path):
    rng = random.Random(2)
    texts = [t for i, t in enumerate(TEXTS) if i != 10]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randrange(200))) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in quality.document_quality(spark, str(tmp_path)).collect():
        want = plain_figures(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed and not breaks_style(texts[r.doc_id] or "", want))
    kept = quality.keep_good_texts(docs.withColumnRenamed("kept", "words"))
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [3, 6, 7]
    assert quality.keep_good_texts(docs.limit(0)).count() == 0


def test_rules_are_ordered_by_rejections_per_second(docs):
    never = quality.Rule("never", lambda text, words: F.lit(False))
    always = quality.Rule("always", lambda text, words: F.lit(True))
    assert quality.order_rules(docs, [never, always]) == [always, never]


def test_of_rules_that_reject_alike_the_cheap_one_comes_first(spark):
    docs = spark.range(300).selectExpr("repeat('one two three four five six ', 100) AS text")
    costly = quality.Rule("costly", lambda text, words: quality.repeated_words(words) >= 0)
    cheap = quality.Rule("cheap", lambda text, words: F.size(words) >= 0)
    assert quality.order_rules(docs, [costly, cheap]) == [cheap, costly]


def test_sketches(spark):
    text = " ".join(f"w{i}" for i in range(3000))
    half = " ".join(f"w{i}" for i in range(1500))
    rows = [(text, half), (text, text), ("a b c", "a b c"), ("a b c", None), (None, "  "), (half, text)]
    a, b = (fingerprints.sketch(F.col(c)) for c in "ab")
    df = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    a, b = F.col("a"), F.col("b")
    got = df.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a)).collect()
    assert abs(got[0][0] - 0.5) < 0.15 and abs(got[0][1] - 0.5) < 0.2 and abs(got[0][2] / 2996 - 1) < 0.3
    assert [r[0] for r in got[1:5]] == [1.0, 1.0, 0.0, 1.0] and got[5][1] > 0.8
    parts = spark.createDataFrame([(half, half[-20:] + text[len(half) :], text)], "a string, b string, c string")
    a, b, c = (fingerprints.sketch(F.col(x)) for x in "abc")
    merged, whole = parts.select(fingerprints.merge(a, b), c).first()
    assert len(set(merged) & set(whole)) >= 125


def plain_resemblance(a: str, b: str) -> float:
    words = a.split(), b.split()
    x, y = ({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))} for w in words)
    return len(x & y) / len(x | y) if x or y else 1.0


def test_every_document_meets_its_successor(spark, tmp_path):
    rng = random.Random(6)
    ids = [None, *rng.sample(range(10_000), 299)]
    texts = {i: " ".join(rng.choices("abcdefgh", k=rng.randrange(60))) for i in ids}
    rows = list(texts.items())
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    order = sorted(ids, key=lambda i: -1 if i is None else i)
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == 300
    for i, following in zip(order, order[1:] + order[:1]):
        text, n = texts[i], len(texts[i]) // 4
        edited = text[: len(text) - n] + texts[following][:n]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        # Texts this short have fewer shingles than a sketch has hashes, so likeness is exact.
        assert got[i].near_edited == pytest.approx(plain_resemblance(text, edited))
        assert got[i].near_next == pytest.approx(plain_resemblance(text, texts[following]))


def test_matches_keep_their_places(docs):
    texts = docs.where("text IS NOT NULL").select("text", matches_of(F.col("text"), "[a-e]+", 2), words_of(F.col("text")))
    for text, found, words in texts.collect():
        assert [(m.start, m.end) for m in found] == [m.span() for m in re.finditer("[a-e]+", text)]
        assert words == re.findall(r"[^\x20\x09-\x0D]+", text)
