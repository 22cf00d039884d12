"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng: random.Random, words: int = 120) -> str:
    return " ".join("".join(rng.choices("etaoinsrhl", k=rng.randrange(2, 8))) for _ in range(words)) + "."


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    texts = [prose(rng) for _ in range(30)]
    texts[3] += " write to someone@mail.example.com now"
    rows = [(i, t, "en" if i % 2 else None, "made up", len(t), "extra") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[5], "en", None, None, None) for i in range(5)]
    rows += [(200, None, None, None, None, None), (201, "", "en", None, 0, None), (None, "1 2 3 " * 5, "en", None, 0, None)]
    rows += [(202, "12 34 56 78 90 11 22 33 44 55 66 77", "en", None, 0, None), (203, "same " * 50, "en", None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, first string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "first"]
        left.append(docs.count())
    assert left == [36, 35, 30, 30]
    found = {r.doc_id: r for r in docs.collect()}
    assert set(found) == set(range(30)) and {r.lang for r in found.values()} == {"en"}
    assert found[3].text.endswith("write to [email] now") and found[3].n_chars == len(found[3].text)
    assert all(found[i].text == texts[i] for i in range(30) if i != 3)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(30))


def test_documents_without_any_language_label_are_kept(spark):
    # Made-up texts.
    rows = [(1, "some plain words", None), (2, "1 2 3", None), (3, None, None), (4, "other words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.language_id(spark, docs, "").collect()) == [rows[0], rows[3]]


def test_own_columns_keep_their_values(spark):
    """Also where they are named like a stage's results, and where there is no character count."""
    rng = random.Random(9)
    names = ["score", "lang_pred", "fingerprint", "component_id", "First", "n"]
    rows = [(i, prose(rng), "en", *(f"{name} {i}" for name in names)) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert docs.columns[3:] == names and sorted(map(tuple, docs.collect())) == rows
