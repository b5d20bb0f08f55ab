"""Languages of texts and spans."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from seasonlab.llm.language import _viterbi, fit_languages, label_languages


@pytest.fixture(scope="module")
def model(spark, write):
    rng = random.Random(1)
    rows = [(write(rng, lang, 60), lang) for lang in write.languages for _ in range(40)] + [(None, "en"), ("text", None)]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_texts(spark, model, write):
    rng = random.Random(2)
    rows = [(write(rng, lang, 12), lang) for lang in write.languages for _ in range(30)]
    found = label_languages(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    right = [r for r in found if r.language.lang == r.lang]
    assert len(right) >= 0.97 * len(found)
    assert all(0 <= r.language.score <= 1 for r in found)


def test_mixed_text_has_spans(spark, model, write):
    rng = random.Random(3)
    first, second = write(rng, "en", 30), write(rng, "ru", 40)
    row = label_languages(spark.createDataFrame([(f"{first} {second}",)], "text string"), model).first().language
    assert [s.lang for s in row.spans] == ["en", "ru"]
    assert (row.spans[0].start, row.spans[0].end, row.spans[1].start) == (0, len(first), len(first) + 1)
    assert row.lang in ("en", "ru") and row.score < 0.8


def test_texts_without_letters(docs, model):
    found = label_languages(docs, model)
    assert found.columns == docs.columns  # the column of that name is replaced
    for r in found.collect():
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.language.lang, r.language.score, r.language.spans) == ("und", 0.0, [])
        else:
            assert r.language.lang in model.languages


def test_scripts_narrow_the_languages(spark, model):
    """The model knows English, French and Russian; the texts are made up."""
    texts = ["これは日本語の文章です。今日は天気がいい。", "日本語 the thing", "Привет MIT стоит", "ничего то ни ко ра"]
    japanese, mixed, russian, plain = [
        r.language for r in label_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()]
    assert japanese.lang in model.languages and (japanese.score, japanese.known) == (0.0, 0.0)
    assert mixed.lang == "en" and mixed.known == pytest.approx(8 / 11)
    assert [s.lang == "ru" for s in russian.spans] == [True, False, True] and russian.known == 1.0
    assert plain.lang == "ru" and plain.known == 1.0


def test_nothing_to_learn_from(no_docs, docs):
    assert {r.language.lang for r in label_languages(docs, fit_languages(no_docs)).collect()} == {"und"}


def test_search_finds_the_best_labels():
    rng = np.random.default_rng(4)
    for _ in range(500):
        words, languages = rng.integers(1, 6), rng.integers(2, 4)
        scores, penalty = rng.normal(0, 3, (words, languages)), rng.uniform(0.5, 6)

        def value(path, scores=scores, penalty=penalty):
            return scores[range(len(path)), list(path)].sum() - penalty * sum(a != b for a, b in itertools.pairwise(path))

        best = max(map(value, itertools.product(range(languages), repeat=int(words))))
        assert value(_viterbi(scores, penalty)) == pytest.approx(best)
