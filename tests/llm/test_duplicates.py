"""Exact and near duplicates and repeated lines, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from seasonlab.llm.components import connected_components
from seasonlab.llm.exact_dedup import exact_duplicates, fold_case
from seasonlab.llm.line_dedup import drop_repeated_lines, repeated_lines
from seasonlab.llm.near_dedup import near_duplicates
from seasonlab.llm.rows import keep_rows

SPACE = " \t\n\v\f\r"


def fold(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def last(ids):
    return max(ids, key=lambda i: -1 if i is None else i)


def test_exact_duplicates(docs):
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[fold(r.text)].append(r.doc_id)
    want = Counter((r.doc_id, last(groups[fold(r.text)]), len(groups[fold(r.text)]),
                    hashlib.sha256(fold(r.text).encode()).hexdigest()) for r in rows)
    found = exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_only_ascii_letters_are_folded(spark):
    df = spark.createDataFrame([("AÉIİ",), ("ABC",), (None,)], "text string")
    assert [r[0] for r in df.select(fold_case(df.text)).collect()] == ["aÉiİ", "abc", ""]


def test_kept_rows_have_all_columns_once(docs):
    kept = keep_rows(docs, exact_duplicates(docs).where("kept"))
    assert kept.schema == docs.schema
    texts = [fold(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({fold(r.text) for r in docs.collect()})


def shingles(text: str | None, width: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return ({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or {tuple(words)}) if words else set()


def linked_groups(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id that each can reach, from comparing all pairs."""
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = linked_groups(sets)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(s), group[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert max(Counter(group.values()).values()) >= 30


def test_alike_texts_in_many_parts(spark):
    """Most of these texts share a passage without being linked; some are linked in pairs and chains."""
    rng = random.Random(11)
    passage = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(150):
        own = [f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(36, 70))]
        rows.append((i, " ".join(passage + own)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join(passage + own[:-8])))
    group = linked_groups({i: shingles(text) for i, text in rows})
    assert 20 < len(set(group.values())) < len(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for shingles_of_part in (2_000, 1_000_000):
        found = near_duplicates(docs, part_shingles=shingles_of_part).collect()
        assert {r.doc_id: r.component_id for r in found} == group


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    group = {i: i for pair in links for i in pair}
    for a, b in links * 60:
        group[a] = group[b] = min(group[a], group[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert found == {i: group[i] for i in linked}


def test_drop_repeated_lines(docs):
    rows = docs.collect()
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key := fold(line.strip(SPACE))) >= 40:
                holders[key].add(r.doc_id)
    owner = {k: last(ids) for k, ids in holders.items() if len(ids) >= 5}
    want = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        left = [x for x in lines if owner.get(fold(x.strip(SPACE)), r.doc_id) == r.doc_id]
        want[r.doc_id, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    assert owner
    for bits in (22, 4):  # the smaller filter takes every line for a repeated one
        found = drop_repeated_lines(docs, bits=bits).collect()
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found) == want


def test_filters_keep_all_repeated_lines_and_few_others(spark):
    rng = np.random.default_rng(1)
    once, twice = rng.integers(-2**62, 2**62, 20_000), rng.integers(-2**62, 2**62, 500)
    lines = spark.createDataFrame([(int(x),) for x in [*once, *twice, *twice]], "hash long").repartition(7)
    left = Counter(r.hash for r in repeated_lines(lines, bits=21).collect())
    assert all(left[int(x)] == 2 for x in twice)
    assert len(left) < 600


def test_empty_tables(no_docs):
    for found in (exact_duplicates(no_docs), near_duplicates(no_docs), drop_repeated_lines(no_docs, bits=10)):
        assert found.collect() == []
