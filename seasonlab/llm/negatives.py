"""Hard negatives: rows of another label that an anchor is nearly as close to as to its own.

A retrieval model learns most from pairs that it is likely to confuse. For an
anchor and one of its positives (close rows of its label), those are the
closest rows of other labels whose score lies in a window below that of the
positive: higher ones are often unmarked positives, lower ones teach nothing.

Scores are inner products. One more coordinate gives all vectors of a block
the same length, so that the row with the largest inner product is also the
nearest by angle. Each block of rows gets a cover tree: the nodes of a level
cover their rows within an angle that is half that of the level above. The
angles bound the scores below a node, so a search goes down level by level, leaves
out nodes whose scores lie outside the window or below the best rows found, and
computes exact scores for the rows that remain, those of a level all at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.session import cut_lineage

BLOCK_ROWS = 4096     # rows of a tree
BATCH_ANCHORS = 4096  # anchors that meet a tree in one task
TOGETHER = 16         # anchors that go down a tree together
_LEAF_ROWS = 8
_SLACK = 1e-6         # angles are rounded; bounds give way by this much
_LARGEST = 2.0**53    # doubles hold all smaller integers


@dataclass
class CoverTree:
    """Nodes in breadth-first order. A node holds the rows from ``first`` up to
    ``end`` and covers them from the first of them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float         # of the vectors with their further coordinate
    first: np.ndarray
    end: np.ndarray
    angle: np.ndarray     # between the node's first row and its farthest
    child: np.ndarray     # the node's first child
    children: np.ndarray  # 0 for a leaf

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        products = vectors @ vectors.T
        squares = np.diag(products)
        rest = np.sqrt(squares.max() - squares)
        cosines = (products + np.outer(rest, rest)) / max(squares.max(), 1e-300)
        rows = np.arange(len(ids))
        nodes = [[0, len(rows), np.arccos(np.clip(cosines[0].min(), -1, 1)), 0, 0]]
        for node in nodes:  # grows on the way
            first, end, angle = node[:3]
            if end - first <= _LEAF_ROWS or angle <= _SLACK:
                continue
            left, groups, reach = rows[first:end], [], np.cos(angle / 2)
            while len(left):
                near = cosines[left[0], left] >= reach
                near[0] = True
                groups.append(left[near])
                left = left[~near]
            node[3:] = len(nodes), len(groups)
            rows[first:end] = np.concatenate(groups)
            for group in groups:
                farthest = np.arccos(np.clip(cosines[group[0], group].min(), -1, 1)) if len(group) > 1 else 0.0
                nodes.append([first, first + len(group), farthest, 0, 0])
                first += len(group)
        first, end, angle, child, children = map(np.array, zip(*nodes))
        return cls(ids[rows], labels[rows], vectors[rows], float(np.sqrt(squares.max())), first, end, angle, child, children)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on, one range after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Search:
    """Finds the best rows of a tree for one or more vectors, in any number of windows.

    The vectors go down the tree together, so that their scores are matrix products:
    a node is opened for all of them as soon as one of them needs it."""

    def __init__(self, tree: CoverTree, vectors: np.ndarray, wanted: np.ndarray):
        self.tree, self.vectors, self.wanted = tree, np.atleast_2d(vectors), np.atleast_2d(wanted)
        self.scale = np.sqrt((self.vectors**2).sum(axis=1, keepdims=True)) * tree.length
        if (self.scale >= _LARGEST).any():
            raise ValueError("scores of 2**53 and more are not supported")
        self.scores = np.full(self.wanted.shape, np.nan)  # of the rows met so far
        self.opened: set[int] = set()

    def _open(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Computes the scores of the rows in leaves and of the first row of each child
        of other nodes. Returns the children with further rows and the bounds of their scores."""
        tree = self.tree
        self.opened.update(nodes.tolist())
        leaves, inner = nodes[tree.children[nodes] == 0], _ranges(tree.child[nodes], tree.children[nodes])
        rows = np.concatenate([tree.first[inner], _ranges(tree.first[leaves], tree.end[leaves] - tree.first[leaves])])
        self.scores[:, rows] = self.vectors @ tree.vectors[rows].T
        inner = inner[tree.end[inner] - tree.first[inner] > 1]
        angle = np.arccos(np.clip(self.scores[:, tree.first[inner]] / np.maximum(self.scale, 1e-300), -1, 1))
        spread = tree.angle[inner] + _SLACK
        return (inner, self.scale * np.cos(np.maximum(angle - spread, 0)),
                self.scale * np.cos(np.minimum(angle + spread, np.pi)))

    def find(self, count: int, of: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The wanted rows with the highest scores from ``low`` to ``high`` for the vector
        with the number ``of``, for each window: numbers of the windows, ids and scores.
        Of equal scores, smaller ids come first."""
        nodes, low, high = np.zeros(1, dtype=np.int64), low[:, None], high[:, None]
        while len(nodes):
            inner, most, least = self._open(nodes)
            scores = self.scores[of]
            scores[~(self.wanted[of] & (scores >= low) & (scores <= high))] = -np.inf
            if len(inner) and scores.shape[1] >= count:
                low = np.maximum(low, np.partition(scores, -count)[:, [-count]])
            nodes = inner[((most[of] >= low) & (least[of] <= high)).any(axis=0)]
        window, row = np.nonzero(scores >= low)
        ids, scores = self.tree.ids[row], scores[window, row].astype(np.int64)
        order = np.lexsort((ids, -scores, window))
        order = order[np.arange(len(order)) - np.searchsorted(window, window) < count]
        return window[order], ids[order], scores[order]

    def best(self, count: int, low: float, high: float) -> list[tuple[int, int]]:
        """(score, id) of what ``find`` gives for the first vector and one window."""
        _, ids, scores = self.find(count, np.zeros(1, dtype=np.int64), np.array([low]), np.array([high]))
        return list(zip(scores.tolist(), ids.tolist()))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The hardest negatives of every anchor and each of its closest positives:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` have ``id`` (an integer), ``label`` and ``vector``, whose components
    count as the integer part of ``scale`` times their value, rounded down. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores, its negatives for one of them the ``negatives`` rows of other
    labels with the highest scores from ``low`` to ``high`` percent of the
    positive's. Of equal scores, the smaller id comes first. All rows are searched.

    Rows with a null in any of the three columns or a component that is null or
    not finite take no part. Of rows with the same id, that with the smallest
    label and vector counts. Short vectors count as filled up with zeros. An
    anchor without positives or negatives gives no rows. Further columns don't matter.
    """
    part = F.transform("vector", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    sound = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("id").cast("long").alias("id"), F.xxhash64("label").alias("label"), part.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    sound = cut_lineage(sound.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    size = sound.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.count_if("anchor").alias("anchors")).first()
    width = max(size.width or 0, 1)
    filled = sound.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    blocks, batches = max(1, -(-size.rows // block_rows)), max(1, -(-size.anchors // BATCH_ANCHORS))
    spread = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))

    trees = cut_lineage(filled.withColumn("block", spread(blocks)).groupBy("block").applyInArrow(
        lambda block: _tree_of(block, width), _TREES))
    anchors = filled.where("anchor").drop("anchor").withColumn("batch", spread(batches))

    everything = F.array(F.struct(F.col("id").alias("tag"), F.lit(-_LARGEST).alias("low"), F.lit(_LARGEST).alias("high")))
    close = _searched(trees, anchors.withColumn("windows", everything), blocks, batches, positives, True)
    close = cut_lineage(_first(close, positives))
    window = F.struct(F.col("row").alias("tag"), F.ceil(F.col("score") * low / 100).cast("double").alias("low"),
                      F.floor(F.col("score") * high / 100).cast("double").alias("high"))
    windows = close.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows"))
    hard = _first(_searched(trees, anchors.join(windows, "id"), blocks, batches, negatives, False), negatives)
    scores = close.select("anchor", F.col("row").alias("tag"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("row").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


_ARRAYS = ("ids", "labels", "vectors", "first", "end", "angle", "child", "children")
_TREES = ("block long, length double, ids array<long>, labels array<long>, vectors array<double>, first array<long>, "
          "end array<long>, angle array<double>, child array<long>, children array<long>")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _tree_of(block: pa.Table, width: int) -> pa.Table:
    tree = CoverTree.build(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width))
    return pa.table({"block": block["block"][:1], "length": [tree.length],
                     **{name: [getattr(tree, name).ravel()] for name in _ARRAYS}})


def _restored(row: pa.Table) -> CoverTree:
    arrays = {name: row[name][0].values.to_numpy() for name in _ARRAYS}
    arrays["vectors"] = arrays["vectors"].reshape(len(arrays["ids"]), -1)
    return CoverTree(length=row["length"][0].as_py(), **arrays)


def _searched(trees: DataFrame, anchors: DataFrame, blocks: int, batches: int, count: int, same: bool) -> DataFrame:
    """The best rows of every tree for every anchor and window: anchor, tag of the
    window, row and score. Each batch of anchors meets each tree in a task of its own."""
    def search(tree: pa.Table, batch: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), dtype=np.int64)]
        if len(tree) and len(batch):
            tree, batch = _restored(tree), batch.sort_by("label")  # rows of a label often need the same nodes
            for start in range(0, len(batch), TOGETHER):
                some = batch.slice(start, TOGETHER).combine_chunks()
                anchors, labels = some["id"].to_numpy(), some["label"].to_numpy()[:, None]
                wanted = (tree.labels == labels) & (tree.ids != anchors[:, None]) if same else tree.labels != labels
                windows = some["windows"].combine_chunks()
                of = np.repeat(np.arange(len(some)), windows.value_lengths())
                tag, low, high = (x.to_numpy() for x in windows.flatten().flatten())
                window, rows, scores = Search(tree, _matrix(some["vector"], tree.vectors.shape[1]), wanted).find(count, of, low, high)
                found.append(np.stack([anchors[of[window]], tag[window], rows, scores]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor", "tag", "row", "score"])

    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    left = trees.withColumn("batch", every(batches)).groupBy("block", "batch")
    right = anchors.withColumn("block", every(blocks)).groupBy("block", "batch")
    return left.cogroup(right).applyInArrow(search, "anchor long, tag long, row long, score long")


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first rows of each anchor and window over all trees, with their rank."""
    order = Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
