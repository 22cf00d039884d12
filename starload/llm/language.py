"""Language identification by known words first, then by ever shorter letter groups.

The classifier is fitted on a bounded sample of labelled texts, drawn row by row from the
whole table: about TEXTS_PER_LANGUAGE of each language at most, and about
CHARACTERS_PER_LANGUAGE in them.  Every word of the sample is known.  A known word scores its log frequency in each language.  An unseen word scores the mean
over its letter groups of the greatest length at which any group is known.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.texts import Numbered, map_texts, read_documents

TEXTS_PER_LANGUAGE = 4000
CHARACTERS_PER_LANGUAGE = 20_000_000
LONGEST_GROUP = 4
# The seed of Spark's xxhash64.
HASH_SEED = 42

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")


def labelled_sample(labelled: DataFrame, per_language: int, characters: int = CHARACTERS_PER_LANGUAGE) -> DataFrame:
    """About per_language texts of each `lang`, or fewer where these would hold more characters."""
    sizes = labelled.groupBy("lang").agg(F.count("*"), F.sum(F.length("text").cast("long"))).collect()
    if not sizes:
        return labelled
    share = lambda n, length: min(1.0, per_language / n, characters / max(length, 1))
    shares = F.create_map(*[F.lit(v) for lang, n, length in sizes for v in (lang, share(n, length))])
    return labelled.where(F.rand(1) < shares[F.col("lang")])


class LanguageModel:
    """Log frequencies of words and letter groups, one value per language.

    Words are kept as 64-bit hashes, since every task holds the whole vocabulary.
    """

    def __init__(self, words: np.ndarray, groups: list[dict[str, int]], counts: np.ndarray, totals: dict, languages: list[str]):
        """words: ascending hashes; groups: rows of counts by letter group, of length 1, 2 ...

        counts has a column per language, and the words' rows come first.  totals: (kind, language)
        to occurrences and distinct units, kind being 0 for words and a letter group's length.
        """
        self.words, self.groups, self.languages = words, groups, languages
        self.scores = np.log(counts + 0.5)
        for kind, rows in enumerate([range(len(words)), *(g.values() for g in groups)]):
            size = np.array([totals.get((kind, lang), (0, 0)) for lang in languages]).reshape(-1, 2)
            self.scores[list(rows)] -= np.log(size[:, 0] + 0.5 * size[:, 1] + 1)

    def group_rows(self, word: str) -> list[int]:
        """The rows of the word's known letter groups of the greatest length; maybe none."""
        for n in range(LONGEST_GROUP, 0, -1):
            known, marked = self.groups[n - 1], f"^{word}$" if n > 1 else word
            if rows := [known[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in known]:
                return rows
        return []

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row for each word: its own if known, or else the mean of its letter groups' rows; zeros without any."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(w.encode(), HASH_SEED) for w in words), "u8", len(words))
        places = np.searchsorted(self.words, hashes)
        known = np.append(self.words, np.uint64(0))[places] == hashes
        known &= places < len(self.words)
        rows = [[at] if k else self.group_rows(w) for w, at, k in zip(words, places.tolist(), known.tolist())]
        sizes = np.array([len(r) for r in rows], int)
        each = np.repeat(np.arange(len(words)), sizes)
        used = self.scores[np.fromiter(chain.from_iterable(rows), int, len(each))] / sizes[each][:, None]
        return add_rows(each, used, len(words))


def add_rows(groups: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each group from 0 to size."""
    return np.stack([np.bincount(groups, column, size) for column in rows.T], axis=1) if rows.size else np.zeros((size, rows.shape[1]))


def fit_languages(labelled: DataFrame, text="text", lang="lang", per_language=TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages named in `lang`; rows without text or language teach nothing."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sample = labelled_sample(labelled, per_language)
    words = (
        sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("unit"))
        .groupBy("lang", "unit")
        .agg(F.count("*").alias("n"))
    ).checkpoint()
    marked = [F.col("unit"), *[F.concat(F.lit("^"), "unit", F.lit("$"))] * (LONGEST_GROUP - 1)]
    groups = [
        words.select(
            F.lit(n).alias("kind"),
            "lang",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.greatest(F.length(m) - n + 1, F.lit(1))), _part(m, n))
            ).alias("unit"),
            "n",
        )
        for n, m in enumerate(marked, 1)
    ]
    units = words.select(F.lit(0).alias("kind"), "lang", "unit", "n")
    for g in groups:
        units = units.unionByName(g)
    units = units.groupBy("kind", "lang", "unit").agg(F.sum("n").alias("n")).checkpoint()
    totals = {(r[0], r[1]): r[2:] for r in units.groupBy("kind", "lang").agg(F.sum("n"), F.count("*")).collect()}
    languages = sorted({lang for _, lang in totals})
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"_{i}") for i, lang in enumerate(languages)]
    words = units.where("kind = 0").groupBy(F.xxhash64("unit").alias("hash")).agg(F.count("*"), *by_language).toArrow()
    groups = units.where("kind > 0").groupBy("kind", "unit").agg(F.count("*"), *by_language).toArrow()
    hashes = words["hash"].to_numpy().view("u8")
    order = np.argsort(hashes)
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST_GROUP)]
    for row, (kind, unit) in enumerate(zip(groups["kind"].to_pylist(), groups["unit"].to_pylist()), len(hashes)):
        rows[kind - 1][unit] = row
    counts = [np.concatenate([words[f"_{i}"].to_numpy()[order], groups[f"_{i}"].to_numpy()]) for i in range(len(languages))]
    return LanguageModel(hashes[order], rows, np.stack(counts, axis=1) if counts else np.zeros((0, 0)), totals, languages)


def _part(text: Column, n: int):
    return lambda i: F.substring(text, i, n)


def predict_languages(docs: DataFrame, model: LanguageModel, text="text", keep=("doc_id",)) -> DataFrame:
    """The keep columns with lang_pred and score, the probability of that language among those learned.

    A text without a letter, a null, and any text when no language was learned are `und`
    with score 0.  Of languages with equal scores the first by name wins.
    """
    def predict(texts):
        runs = Numbered()
        counted = [Counter((t or "").split()) for t in texts]
        found = [np.fromiter(map(runs.__getitem__, c), int, len(c)) for c in counted]
        words = Numbered()
        in_runs = [[words[w] for w in LETTERS.findall(run.lower())] for run in runs]
        sizes = np.array([len(w) for w in in_runs], int)
        word_scores = model.score_words(list(words))
        of_runs = word_scores[np.fromiter(chain.from_iterable(in_runs), int, sizes.sum())]
        run_scores = add_rows(np.repeat(np.arange(len(runs)), sizes), of_runs, len(runs))

        of_text = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        each = np.concatenate(found)
        times = np.fromiter(chain.from_iterable(c.values() for c in counted), int, len(each))
        totals = add_rows(of_text, run_scores[each] * times[:, None], len(texts))
        has_letters = np.bincount(of_text, sizes[each], len(texts)) > 0
        if not model.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        languages = [model.languages[b] if h else UNDETERMINED for b, h in zip(best, has_letters)]
        return languages, np.where(has_letters, share, 0.0)

    return map_texts(docs, lambda: predict, "lang_pred string, score double", text, keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    docs = read_documents(spark, folder)
    model = fit_languages(docs.where(remainder != 2))
    predicted = predict_languages(docs, model)
    return predicted.select("doc_id", (remainder == 2).alias("held_out"), "lang_pred", "score")
