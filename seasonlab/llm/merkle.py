"""A Merkle tree over a dataset, with a proof of membership for every row.

Every row has a leaf digest. The leaves of a group (such as a language), in
order, are the bottom level of the group's tree; every two neighbours become
the digest of both, and a node without a neighbour the digest of itself, until
one node is left. The roots of these trees are the leaves of the tree that
gives the root of the dataset. Whoever holds a row, its proof and the root can
tell whether the row is unchanged, without any other row.

Nodes are processed in order of their labels, and each sends its digest
forward to its parent through a queue with that order. The queue of a task
holds one block of 2**block_levels neighbours; digests for nodes above the
block travel through Spark's shuffle, which sorts by the same labels and
spills to disk, so a tree may be of any size. A sweep in reverse order hands
the proofs down to the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.session import cut_lineage

BLOCK_LEVELS = 12
_PART_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 in lower-case hex of the values in turn: ``-`` for a null, else the
    number of its bytes in UTF-8, ``:`` and the value as text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; null if either is null."""
    def step(digest: Column, entry: Column) -> Column:
        sibling = F.substring(entry, 2, 64)
        return F.sha2(F.when(entry.startswith("l"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(proof, leaf, step)


def sibling_digests(proof: Column) -> Column:
    """The digests of a proof, one after the other."""
    return F.array_join(F.transform(proof, lambda entry: F.substring(entry, 2, 64)), "")


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf",
                block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds to every row ``subroot`` (the root of its group's tree), ``root`` and
    ``proof``: for each level from the leaf to the root, ``l`` or ``r`` and the
    digest of the sibling to its left or right, or ``-`` where there is none.

    Within a group, leaves ascend by ``order``, nulls first; rows that are equal
    in it stand in the order of their digests, so a repeated row is a leaf of its
    own and the root doesn't depend on how the rows are spread. A null group is a
    group, and the first one; a null leaf counts as an empty text. An empty table
    gives an empty table. Other columns of the rows stay as they are; those named
    like the added ones are replaced.
    """
    added = ("subroot", "root", "proof")
    own = [name for name in rows.columns if name not in added]
    leaves = cut_lineage(rows.select(
        F.struct(*[F.col(f"`{name}`") for name in own]).alias("row"), F.col(group).alias("group"),
        F.col(order).alias("order"), F.coalesce(leaf, F.lit("")).alias("digest")))
    leaves = _numbered(leaves, ["group"], ["order", "digest"])
    trees = _numbered(leaves.where("index = 0").select("group"), [], ["group"]).select(
        F.col("group").alias("_group"), F.col("index").alias("tree"))
    leaves = cut_lineage(leaves.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "index", "count", "digest", "row"))

    levels = _grown(leaves, block_levels)
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                                 F.lit(levels[-1].count()).cast("long").alias("count"), "digest")
    top = _grown(subroots, block_levels)
    root = top[-1].select("digest").first()

    none = top[-1].select("tree", "index", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    proofs = _handed_down(top, none, block_levels).select(F.col("index").alias("tree"), F.lit(0).cast("long").alias("index"),
                                            "proof", F.col("digest").alias("subroot"))
    return _handed_down(levels, proofs, block_levels).select(
        *[F.col(f"row.`{name}`") for name in own], "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"), "proof")


def _numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds each row's ``index`` in its group, from 0, and the group's ``count``.

    Rows are sorted as a whole, so a large group spreads over many partitions;
    the number of rows that each partition has of a group is a small table."""
    placed = cut_lineage(rows.orderBy(*groups, *order)).withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", _PART_BITS)
    runs = placed.groupBy(*groups, part.alias("_part")).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*[F.col(name).alias(f"_{name}") for name in groups], "_part", "_first",
                       F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_rows").over(group).alias("count"))
    same = part == F.col("_part")
    for name in groups:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return placed.join(runs, same).select(
        *rows.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias("index"), "count")


def _grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes (tree, index, count of the tree's nodes on this level,
    digest), the roots of their blocks of 2**height, and so on until each tree has one."""
    def root_of_block(block: pa.Table) -> pa.Table:
        tree, index, count = (block[name][0].as_py() for name in ("tree", "index", "count"))
        *_, root = _node_digests(_in_order(block)["digest"].to_pylist(), min(height, _levels_above(count))).values()
        return pa.table({"tree": [tree], "index": [index >> height], "count": [-(-count >> height)],
                         "digest": [root]})

    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("count")).first()[0] or 1) > 1:
        below = levels[-1].select("tree", "index", "count", "digest")
        levels.append(cut_lineage(below.groupBy("tree", F.shiftright("index", height).alias("block")).applyInArrow(
            root_of_block, "tree long, index long, count long, digest string")))
    return levels


def _handed_down(levels: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """The lowest level with the ``proof`` of every node and its ``subroot``, from
    those of the highest."""
    def proofs_of_block(block: pa.Table, above: pa.Table) -> pa.Table:
        block = _in_order(block)
        steps = min(height, _levels_above(block["count"][0].as_py()))
        digests = _node_digests(block["digest"].to_pylist(), steps)
        found = _node_proofs(digests, above["proof"][0].as_py())
        return (block.append_column("proof", pa.array(found, pa.list_(pa.string())))
                .append_column("subroot", pa.array(above["subroot"].to_pylist() * len(block), pa.string())))

    for nodes in reversed(levels[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.shiftright("index", height).alias("block"))
        proofs = blocks.cogroup(proofs.groupBy("tree", "index")).applyInArrow(
            proofs_of_block, f"{schema}, proof array<string>, subroot string")
    return proofs


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by("index")


def _levels_above(count: int) -> int:
    """Levels of a tree above one with so many nodes."""
    return (count - 1).bit_length()


def _node_digests(leaves: Sequence[str], steps: int) -> dict[tuple[int, int], str]:
    """The digests of all nodes by label, (level, position), in the order of labels."""
    digests = {(0, i): digest for i, digest in enumerate(leaves)}
    sent = [(1, i // 2, i, digest) for i, digest in enumerate(leaves)]  # in order, so a heap
    while sent[0][0] <= steps:
        level, i, _, inputs = heapq.heappop(sent)
        if sent and sent[0][:2] == (level, i):
            inputs += heapq.heappop(sent)[3]
        digests[level, i] = digest = sha256(inputs.encode()).hexdigest()
        heapq.heappush(sent, (level + 1, i // 2, i, digest))
    return digests


def _node_proofs(digests: dict[tuple[int, int], str], above: list[str]) -> list[list[str]]:
    """The proofs of the leaves: each node gets the rest of its proof from its parent."""
    labels = reversed(digests)
    proofs = {next(labels): above}
    for level, i in labels:
        sibling = digests.get((level, i ^ 1))
        entry = "-" if sibling is None else "lr"[i % 2 == 0] + sibling
        proofs[level, i] = [entry, *proofs[level + 1, i // 2]]
    return [proofs[0, i] for i in range(sum(level == 0 for level, _ in digests))]
