"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

from starload.llm.language import document_languages, fit_languages, labelled_sample, predict_languages


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_known_words_and_letters(spark):
    # Made-up languages: "up" has many a, "down" has many o.
    labelled = [("papa banana", "up")] * 5 + [("bobo monocolo", "down")] * 5 + [(None, "up"), ("zzz", None)]
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["down", "up"]
    rows = [(1, "papa"), (2, "Monocolo!"), (3, "abana"), (4, "colomo"), (5, "123 .."), (6, None), (7, ""), (8, "ж")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, model).collect()}
    assert [got[i][0] for i in range(1, 9)] == ["up", "down", "up", "down", "und", "und", "und", "down"]
    assert got[8][1] == 0.5 and got[5][1] == 0


def test_scores_match_plain_counts(spark):
    # Made-up languages, each text with a word that occurs once.
    labelled = [("ab ab ba cd", "one"), ("ab dc dc ce", "two"), ("dd ba", "two")]
    counts = defaultdict(Counter)
    for text, lang in labelled:
        for word in text.split():
            counts[0, lang][word] += 1
            for n in range(1, 5):
                marked = f"^{word}$" if n > 1 else word
                counts[n, lang].update(marked[i : i + n] for i in range(len(marked) - n + 1))

    def score(word, lang):
        known = lambda n, unit: any(unit in counts[n, other] for other in ("one", "two"))
        value = lambda n, unit: math.log((counts[n, lang][unit] + 0.5) / (counts[n, lang].total() + 0.5 * len(counts[n, lang]) + 1))
        if known(0, word):
            return value(0, word)
        for n in range(4, 0, -1):
            marked = f"^{word}$" if n > 1 else word
            if groups := [g for i in range(len(marked) - n + 1) if known(n, g := marked[i : i + n])]:
                return sum(value(n, g) for g in groups) / len(groups)
        return 0

    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    texts = ["ab", "cd ce", "abc", "xdc. dc", "Ba zz ec", "q", "dab ab-dd eee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in predict_languages(docs, model).collect():
        one, two = (sum(score(w, lang) for w in re.findall("[a-z]+", texts[r.doc_id].lower())) for lang in ("one", "two"))
        assert r.lang_pred == ("one" if one >= two else "two")
        assert math.isclose(r.score, 1 / (1 + math.exp(-abs(one - two))), abs_tol=1e-9)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_languages(empty)
    assert predict_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert predict_languages(one, model).first().lang_pred == "und"


def test_copies_do_not_enter_the_sample_together(spark):
    copies = spark.range(20_000).selectExpr("'same text' AS text", "'en' AS lang")
    assert 800 < labelled_sample(copies, 1000).count() < 1200
    assert 800 < labelled_sample(copies, 20_000, characters=9000).count() < 1200


def test_every_word_is_known(spark):
    # Made-up words.
    words = ["".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(110_000)]
    labelled = spark.createDataFrame([(" ".join(words), "en")], "text string, lang string")
    assert len(fit_languages(labelled).words) == len(words)
