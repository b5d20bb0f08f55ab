"""Merkle proofs against a tree that is built level by level in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seasonlab.llm.merkle import folded_root, leaf_digest, sibling_digests, with_proofs


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and the siblings of every leaf."""
    siblings, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for leaf, place in enumerate(places):
            siblings[leaf] += leaves[place ^ 1:(place ^ 1) + 1]
            places[leaf] = place // 2
        leaves = [digest("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0], siblings


def plain_leaf(values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), (None, "é\n", -5), ("", None, None)]
    found = spark.createDataFrame(rows, "a string, b string, n int").select(
        leaf_digest([F.col("a"), F.col("b"), F.col("n")])).collect()
    assert [r[0] for r in found] == [plain_leaf(r) for r in rows]
    assert len({r[0] for r in found}) == len(rows)


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, docs, height):
    rows = docs.withColumn("leaf", leaf_digest([F.col("doc_id"), F.col("text")]))
    placed = with_proofs(rows, "lang", "doc_id", block_levels=height)
    found = placed.withColumns({"folded": folded_root(F.col("leaf"), F.col("proof")),
                                "siblings": sibling_digests(F.col("proof"))}).collect()
    assert placed.columns == [*rows.columns, "subroot", "root", "proof"]

    groups: dict = {}
    for row in rows.select("lang", "doc_id", "leaf").collect():
        groups.setdefault(row.lang, []).append(((row.doc_id is not None, row.doc_id or 0), row.leaf))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(groups[lang])]) for lang in langs}
    root, tops = plain_tree([trees[lang][0] for lang in langs])
    expected = sorted((leaf, trees[lang][0], "".join(own + top)) for lang, top in zip(langs, tops)
                      for (_, leaf), own in zip(sorted(groups[lang]), trees[lang][1]))
    assert sorted((r.leaf, r.subroot, r.siblings) for r in found) == expected
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_a_changed_row_does_not_verify(spark):
    rows = spark.createDataFrame([(i, "en", digest(str(i))) for i in range(5)], "id long, lang string, leaf string")
    other = F.when(F.col("id") == 3, F.lit(digest("changed"))).otherwise(F.col("leaf"))
    found = with_proofs(rows, "lang", "id").select("id", (folded_root(other, F.col("proof")) == F.col("root")).alias("ok"))
    assert {r.id for r in found.collect() if not r.ok} == {3}


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(1, None, None)], "id long, lang string, leaf string")
    only = with_proofs(rows, "lang", "id").first()
    assert (only.root, only.subroot, only.proof) == ("", "", [])
    empty = with_proofs(rows.where("id > 1"), "lang", "id")
    assert empty.count() == 0 and empty.columns == [*rows.columns, "subroot", "root", "proof"]
