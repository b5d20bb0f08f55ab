"""The licence join against a comparison of every block with every template."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from seasonlab.llm.licenses import TEMPLATES, Template, labels_of, mark_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[str]:
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text))


def plain(text: str, templates=TEMPLATES, share: float = 0.8) -> list[tuple]:
    words, found = words_of(text), []
    stride = max(len(words_of(t.text)) for t in templates)
    for t in templates:
        wanted = words_of(t.text)
        for block in range(0, len(words), stride):
            held = len(set(wanted) & set(words[block:block + 2 * stride]))
            if t.kind != "notice":
                found += [(t.kind, t.label, i, 1.0) for i in range(block, min(block + stride, len(words)))
                          if words[i:i + len(wanted)] == wanted]
            elif held >= math.ceil(share * len(set(wanted))):
                found.append((t.kind, t.label, block, held / len(set(wanted))))
    return sorted(found)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of template words, whole and damaged templates, and odd ones."""
    rng = random.Random(2)
    pool = sorted({w for t in TEMPLATES for w in words_of(t.text)}) + ["ñ", "x1", "été"] * 20
    made: list[str | None] = [None, "", " \n", "MIT", "mit-License", "É cc by", "cc\nBY cc by-nc", "gnu general public"]
    for i in range(150):
        words = rng.choices(pool, k=rng.randrange(1, 400))
        text = words_of(rng.choice(TEMPLATES).text)
        for _ in range(rng.randrange(0, 12)):
            text[rng.randrange(len(text))] = rng.choice(pool)
        at = rng.randrange(len(words))
        made.append(rng.choice([" ", "\n", ", "]).join([*words[:at], *text, *words[at:]]).title())
    return [*made, " ".join(rng.choices(pool, k=60_000)), made[20]]


def matches_of(df) -> dict:
    return {r.id: sorted(tuple(m) for m in r.licenses.matches) for r in df.collect()}


def test_finds_every_match(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    assert matches_of(mark_licenses(rows)) == {i: plain(text or "") for i, text in enumerate(texts)}
    own = [Template("notice", "a", "the source of this"), Template("term", "b", "the the")]
    found = matches_of(mark_licenses(rows, own, 0.5))
    assert found == {i: plain(text or "", own, 0.5) for i, text in enumerate(texts)}
    assert all(not found for found in matches_of(mark_licenses(rows, [])).values())


def test_numbers_and_labels(spark, docs, no_docs):
    marked = mark_licenses(docs)
    assert marked.columns == [*docs.columns, "licenses"] and marked.count() == docs.count()
    assert mark_licenses(no_docs).count() == 0
    row = spark.createDataFrame([("MIT License, or the Apache license; MIT license",)], "text string")
    found = mark_licenses(row).select("licenses.n_words", labels_of(F.col("licenses.matches"))).first()
    assert tuple(found) == (8, "apache,mit")
