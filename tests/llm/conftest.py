"""Small corpora for the corpus operators. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, key string, row string, id long, n long, language string"
SYLLABLES = {"en": "the ing and tion er th ou ly st wh", "fr": "que eau oi ê ch eux ment é la ç", "ru": "то ни ко ра ва ли ст но"}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def write():
    """write(rng, lang, words): a made-up sentence; its languages are write.languages."""
    sentence.languages = list(SYLLABLES)
    return sentence


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """(doc_id, text, lang, source) with copies, near copies, shared lines and odd rows."""
    rng = random.Random(5)
    shared = sentence(rng, "en", 20)
    rows = []
    for i in range(120):
        lang = rng.choice(list(SYLLABLES))
        text = "\n".join(sentence(rng, lang, rng.randint(1, 60)) for _ in range(rng.randint(1, 5)))
        if i % 9 == 0:
            text += f"\n  {shared.upper()}\t\n{shared}"
        rows.append((i, text, lang, "big" if i % 2 else f"small{i % 5}"))
    base = rows[7][1] + " " + sentence(rng, "en", 80)
    for i in range(200, 230):
        words = base.split(" ")
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words), "en", "big"))
    rows += [(300 + i, rows[3][1].swapcase() if i % 2 else rows[3][1], "en", "big") for i in range(20)]
    rows += [(400, None, None, None), (401, "", "en", None), (402, " \t\n ", None, "big"), (403, "one", "en", "tiny"),
             (404, "x" * 30_000, "en", "big"), (405, sentence(rng, "fr", 9000), "fr", "long"), (406, "12 34 !?", None, "big")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with a null and a repeated row, and extra columns whose names operators might use."""
    rows = [*corpus, (None, "a text without a number", "en", "big"), corpus[5], corpus[5]]
    return spark.createDataFrame([(*r, "k", "r", 1, 2, "own") for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
