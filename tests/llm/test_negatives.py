"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonlab.llm.negatives import CoverTree, Search, hard_negatives

SCHEMA = "id long, label string, vector array<float>, score int, row string"


def plain(rows, positives: int = 5, negatives: int = 10) -> list[tuple]:
    """Every score of every anchor (ids divisible by 5), sorted."""
    found = []
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    for anchor in (i for i in whole if i % 5 == 0):
        score = {i: int(v @ whole[anchor]) for i, v in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[anchor] and i != anchor][:positives]:
            fit = [i for i in order if labels[i] != labels[anchor] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(anchor, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives])]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    """Groups of close vectors, some of them equal, with lengths from 0 to 3."""
    rng = random.Random(3)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, "abc"[i % 3], [rng.random() * (x + rng.gauss(0, 0.2)) for x in centers[i % 8]]) for i in range(400)]
    rows += [(400 + i, "abc"[i % 3], rows[7][2]) for i in range(60)] + [(460, "a", [0.0] * 6), (465, "b", [0.0] * 6)]
    return rows


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_equals_a_full_sort(spark, vectors, block_rows):
    rows = spark.createDataFrame([(*r, 1, "x") for r in vectors], SCHEMA)
    found = hard_negatives(rows, F.col("id") % 5 == 0, block_rows=block_rows)
    assert sorted(tuple(r) for r in found.collect()) == plain(vectors)


def test_odd_rows(spark, vectors):
    sound = [*vectors[:50], (90, "a", [1.0, 2.0, 0, 0, 0, 0])]
    odd = [sound[3], (90, "a", [1.0, 2.0]), (91, None, sound[0][2]), (None, "a", sound[0][2]), (92, "a", None),
           (93, "b", [1.0, None, 1.0]), (94, "b", [float("nan")] * 6), (95, "b", [float("inf")] * 6)]
    rows = spark.createDataFrame([(*r, 1, "x") for r in [*sound[:-1], *odd]], SCHEMA)
    assert sorted(tuple(r) for r in hard_negatives(rows, F.col("id") % 5 == 0).collect()) == plain(sound)
    assert hard_negatives(rows.where("false"), F.col("id") % 5 == 0).count() == 0
    assert hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0


def test_search_leaves_out_distant_nodes():
    rng = np.random.default_rng(1)
    groups = rng.normal(size=(50, 16)) * 100
    vectors = np.floor(np.repeat(groups, 40, axis=0) + rng.normal(size=(2000, 16)))
    tree = CoverTree.build(np.arange(2000), np.zeros(2000), vectors)
    search = Search(tree, vectors[77], np.ones(2000, dtype=bool))
    best = search.best(5, -1e9, 1e9)
    scores = vectors @ vectors[77]
    assert [i for _, i in best] == np.lexsort((np.arange(2000), -scores))[:5].tolist()
    assert len(search.opened) < len(tree.first) / 4


def test_search_opens_the_nodes_of_a_level_together(monkeypatch):
    vectors = np.floor(np.random.default_rng(2).normal(size=(2000, 16)) * 100)
    tree = CoverTree.build(np.arange(2000), np.arange(2000) % 3, vectors)
    levels, inner = 0, np.zeros(1, dtype=int)
    while len(inner):
        levels += 1
        inner = np.concatenate([np.arange(tree.child[i], tree.child[i] + tree.children[i]) for i in inner])
    calls, once = [], Search._open
    monkeypatch.setattr(Search, "_open", lambda *args: calls.append(1) or once(*args))
    wanted, scores = tree.labels != 1, tree.vectors @ vectors[5]
    search = Search(tree, vectors[5], wanted)
    for low, high in ((-1e9, 1e9), (1000, 20000), (3e9, 4e9)):
        calls.clear()
        rows = np.flatnonzero(wanted & (scores >= low) & (scores <= high))
        order = rows[np.lexsort((tree.ids[rows], -scores[rows]))[:10]]
        assert search.best(10, low, high) == [(int(scores[i]), int(tree.ids[i])) for i in order]
        assert len(calls) <= levels < len(search.opened) / 4
