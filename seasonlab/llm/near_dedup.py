"""Near duplicates: documents whose sets of word shingles mostly agree.

Documents with equal shingle sets form a class, and only classes are compared.
Each class has a MinHash signature: for every coordinate the smallest value of
one hash over the set, so that two classes agree in a coordinate with the
probability of their similarity. Classes are posted under each pair of
coordinate and value, and those that collide often enough are compared on
their full sets.

No list of classes is ever expanded into all its pairs while its members may
still belong together. First every member is compared with one member of its
list, drawn anew for each list and round, which joins groups of copies by a
number of comparisons in proportion to their size. Then all remaining pairs of
a list that lie in different groups are compared where they meet, and only those
that look similar go on, so that no link between groups is lost. For that, long
lists are cut into parts and each pair of parts is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.llm.components import connected_components
from seasonlab.llm.text_arrays import chunks, mix, shingle_hashes, split_words, word_hashes
from seasonlab.session import cut_lineage

# With 32 coordinates, two sets of similarity 0.75 agree in fewer than 14 with
# a probability of 6 in 100,000.
COORDINATES = 32
MATCHES = 14
HEAD_ROUNDS = 2
# Shingles of the classes in one part of a list; a task holds two parts at once.
PART_SHINGLES = 250_000
# Signature values that are compared at once.
COMPARED = 4_000_000

_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """By chunk: first text, number of texts, all shingles, where each text's begin, those texts."""
    for first, part in chunks(texts.to_pylist()):
        words = split_words(part)
        shingles, text = shingle_hashes(words, word_hashes(words), width)
        begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, int)
        yield first, len(part), shingles, begin, text[begin]


def _describe(width: int, coordinates: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, shingles, begin, text in _sets(batch["text"], width):
                sizes, keys, signatures = [0] * n, [None] * n, [None] * n
                if len(begin):
                    lows = np.empty((len(begin), coordinates), dtype=np.int32)
                    for k in range(coordinates):
                        values = (shingles * _FACTORS[k]) >> np.uint64(32)
                        lows[:, k] = np.minimum.reduceat(values, begin).astype(np.uint32).view(np.int32)
                    for i, low, own in zip(text, lows, np.split(shingles, begin[1:]), strict=True):
                        own = np.unique(own)
                        sizes[i], signatures[i] = len(own), low
                        keys[i] = np.array([own.sum(), mix(own ^ np.uint64(len(own))).sum()]).tobytes()
                rows = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_key"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(signatures, pa.list_(pa.int32()))],
                    ["doc_id", "text_key", "set_id", "n_shingles", "signature"])
    return run


def _sorted_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, shingles, begin, text in _sets(batch["text"], width):
                own = [np.unique(x).tobytes() for x in np.split(shingles, begin[1:])] if len(begin) else []
                brief = [np.unique((x >> np.uint64(32)).astype(np.uint32).view(np.int32))
                         for x in np.split(shingles, begin[1:])] if len(begin) else []
                yield pa.RecordBatch.from_arrays(
                    [batch["set_id"].take(pa.array(first + text)), pa.array(own, pa.binary()),
                     pa.array(brief, pa.list_(pa.int32()))], ["set_id", "members", "brief"])
    return run


def _similar(percent: int):
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), dtype=bool)
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out[i] = 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series(out)
    return similar


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """(key, set_id, keys, signature): the lists in which every pair with enough collisions meets.

    Only values that several classes share are posted, and a class with fewer
    than ``matches`` of them can reach no other. Of the r values that a class
    shares, those it may leave unmatched and one more are enough to meet every
    partner; the rarest are taken, which keeps out long lists of common
    passages. ``keys`` holds all lists of the class.
    """
    posted = classes.select("set_id", F.posexplode("signature").alias("at", "value")).select(
        "set_id", F.expr("shiftleft(CAST(at AS BIGINT), 32) + value").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    held = posted.join(shared, "key").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("by_count")).where(F.size("by_count") >= matches)
    lists = F.slice("by_count.key", 1, F.size("by_count") - F.lit(matches - 1))
    return held.select("set_id", lists.alias("keys")).join(classes.select("set_id", "signature"), "set_id").select(
        F.explode("keys").alias("key"), "set_id", "keys", "signature")


def _collide(matches: int) -> Column:
    """The signatures of a and b agree in enough coordinates."""
    agree = F.zip_with("a.signature", "b.signature", lambda x, y: (x == y).cast("int"))
    return F.aggregate(agree, F.lit(0), lambda n, x: n + x) >= matches


def _rows_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins, with the end of the last."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]


def _cell_pairs(cell: pa.Table, matches: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a cell (two parts of one list, or one with itself) that lie in
    different groups, agree in enough coordinates and have nearly similar sets.

    Sets are compared by 32 bits of each shingle; one percent is given away for
    shingles that look alike by chance. A pair that meets in several lists is
    taken from the first of them.
    """
    part, low, high = (cell[c].to_numpy() for c in ("part", "low", "high"))
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    group = np.unique(cell["component"].to_numpy(zero_copy_only=False), return_inverse=True)[1]
    if not len(left) or not len(right) or group.min() == group.max():
        return left[:0], right[:0]
    signature = _rows_of(cell["signature"])[0].reshape(len(part), -1)
    keys, begin = _rows_of(cell["keys"])
    coordinate = (keys + (1 << 31)) >> 32
    posted = np.zeros(signature.shape, dtype=bool)
    posted[np.repeat(np.arange(len(part)), np.diff(begin)), coordinate] = True
    here = (int(cell["key"][0].as_py()) + (1 << 31)) >> 32

    found = []
    step = max(1, COMPARED // (len(right) * signature.shape[1]))
    for rows in np.split(left, range(step, len(left), step)):
        same = signature[rows, None] == signature[None, right]
        met = same[..., :here] & posted[rows, None, :here] & posted[None, right, :here]
        a, b = group[rows, None], group[None, right]
        wanted = (same.sum(axis=2) >= matches) & ~met.any(axis=2) & (a < b if low[0] == high[0] else a != b)
        i, j = np.nonzero(wanted)
        found.append((rows[i], j))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    if not len(a):
        return a, b

    brief, begin = _rows_of(cell["brief"])
    sizes = np.diff(begin)
    codes = np.unique(brief, return_inverse=True)[1]
    others = np.concatenate([codes[begin[r]:begin[r + 1]] for r in right])
    first = np.cumsum(sizes[right]) - sizes[right]
    marked, close = np.zeros(codes.max() + 1, dtype=bool), np.zeros(len(a), dtype=bool)
    at = np.flatnonzero(np.r_[True, a[1:] != a[:-1], True])
    for start, end in zip(at[:-1], at[1:], strict=True):
        row = a[start]
        own, partners = codes[begin[row]:begin[row + 1]], b[start:end]
        marked[own] = True
        both = np.add.reduceat(marked[others], first, dtype=np.int64)[partners]
        marked[own] = False
        close[start:end] = 100 * both >= (percent - 1) * (sizes[row] + sizes[right[partners]] - both)
    return a[close], right[b[close]]


def _compare_cells(matches: int, percent: int):
    """Reads cells one after the other; each may span several batches."""
    def pairs(cell: pa.Table) -> pa.RecordBatch:
        a, b = _cell_pairs(cell, matches, percent)
        ids = cell["set_id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.stack([batch[c].to_numpy() for c in ("key", "low", "high")], axis=1)
            at = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1), len(names)]
            for start, end in zip(at[:-1], at[1:], strict=True):
                if held and tuple(names[start]) != last:
                    yield pairs(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
                last = tuple(names[start])
        if held:
            yield pairs(pa.Table.from_batches(held))
    return run


def _crossing(lists: DataFrame, matches: int, percent: int, part_shingles: int) -> DataFrame:
    """Pairs (a, b) of one list that lie in different groups and look similar.

    A list whose classes hold more than ``part_shingles`` shingles is dealt out
    to parts, and every pair of parts is compared by itself, so that no task
    holds a whole long list.
    """
    parts = lists.groupBy("key").agg(
        F.ceil(F.sum(F.size("brief")) / F.lit(part_shingles)).cast("int").alias("parts"))
    placed = lists.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
        "set_id", "component", "signature", "keys", "brief")
    return cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        _compare_cells(matches, percent), "a binary, b binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets agree."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("members").alias(f"members_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        _similar(percent)("members_a", "members_b")).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, coordinates: int = COORDINATES,
                    matches: int = MATCHES, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    ``docs`` has columns doc_id and text; others are not read. Two documents
    are linked when the shingles they share make up at least ``percent`` of
    the shingles of either; groups are the connected components of the links.
    A task compares at most about twice ``part_shingles`` shingles at once.
    Returns doc_id, n_shingles (distinct), component_id (smallest doc_id of the
    group), kept (the document is that one) and text_key (xxhash64 of the text).

    A text of fewer words than ``width`` is one shingle. A null, empty or blank
    text has none and is linked with nothing. Repeated rows belong to one
    group, and all that carry its smallest doc_id are kept. A null doc_id
    stands behind all others; a group without any other has a null
    component_id, and its rows are kept.
    """
    described = cut_lineage(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"))
        .mapInArrow(_describe(width, coordinates),
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, set_id binary, "
                     "n_shingles long, signature array<int>"))
    classes = described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("signature").alias("signature"))
    postings = cut_lineage(_postings(classes, matches))

    wanted = classes.join(postings.select("set_id").distinct(), "set_id").select("set_id", "row.*")
    rows = docs.select(F.col("doc_id").alias("_id"), "text", F.xxhash64("text").alias("_key"))
    texts = rows.join(wanted, (F.col("_key") == F.col("text_key")) & F.col("_id").eqNullSafe(F.col("doc_id")))
    members = texts.select("set_id", "text").mapInArrow(_sorted_sets(width), "set_id binary, members binary, brief array<int>")
    sets = cut_lineage(members.dropDuplicates(["set_id"]))

    own = F.struct("set_id", "signature")
    heads = postings.groupBy("key").agg(F.array(*[
        F.min_by(own, F.xxhash64("set_id", "key", F.lit(r))) for r in range(HEAD_ROUNDS)]).alias("heads"))
    drawn = heads.select("key", F.explode("heads").alias("b")).select("key", "b.*")
    pairs = postings.alias("a").join(drawn.alias("b"), "key").where(
        (F.col("a.set_id") != F.col("b.set_id")) & _collide(matches)).select(
        F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()
    near = connected_components(_linked(pairs, sets, percent))

    grouped = postings.join(near.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_lists = cut_lineage(grouped.join(apart.select("key"), "key").join(sets.select("set_id", "brief"), "set_id"))
    crossing = _crossing(open_lists, matches, percent, part_shingles)
    merged = connected_components(_linked(crossing, sets, percent).union(near.select("node", "component")))

    member = described.join(merged.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("component", "set_id"))
    least = member.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    found = member.join(least, "group", "left").withColumn(
        "component_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")
