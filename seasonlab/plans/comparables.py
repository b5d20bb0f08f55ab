"""Past team-seasons that were most like a given one at the cutoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.models.boosting import bin_thresholds, binned
from seasonlab.models.playoff import FEATURES, LABEL, feature_stats, standardize
from seasonlab.operators.sequence import first_n
from seasonlab.session import cut_lineage

NEIGHBOURS = 10
_RANGES = 8     # of each feature; their combinations are the cells, 4096 at most
_Z = [f"z_{f}" for f in FEATURES]
_PAST = ["past_id", "past_year", LABEL]
_DISTANCES = 2**20     # computed at a time


def comparable_seasons(current: DataFrame, past: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest rows of ``past`` for each row of ``current`` (all, if
    there are fewer): ``id, rank, past_id, past_year, playoffs, distance``.

    The distance is Euclidean over the four features, each divided by its
    deviation in ``past``. Rows with a NULL feature are left out of both. Equal
    distances are ranked by year and id.

    The search is exact. Past rows lie in cells, of which only the bounds and the
    number of rows are gathered. The cells that surely hold ``count`` rows limit
    the distance of the last neighbour, and a row is compared only with cells that
    may be nearer than that. Of each such cell only its nearest rows leave the task.
    """
    known = F.lit(True)
    for f in FEATURES:
        known = known & F.col(f).isNotNull()
    past, current = cut_lineage(past.where(known)), current.where(known)
    stats = feature_stats(past)
    past, current = standardize(past, stats), standardize(current, stats)
    # Of equal rows, no more than the number of neighbours can matter.
    past = first_n(past, _Z, ["year", "id"], count)
    past = cut_lineage(binned(past, _Z, bin_thresholds(past, _Z, _RANGES)).withColumn("cell", F.hash("bins")))
    cells = past.groupBy("cell").agg(F.count("*").alias("rows"), *[F.min(z).alias(f"min_{z}") for z in _Z],
                                     *[F.max(z).alias(f"max_{z}") for z in _Z]).toPandas()

    near = current.select("id", *_Z).mapInPandas(
        _near_cells(cells, count), f"id long, {', '.join(f'{z} double' for z in _Z)}, cell int")
    rows = past.select("cell", F.col("id").alias("past_id"), F.col("year").alias("past_year"), LABEL,
                       *[F.col(z).alias(f"past_{z}") for z in _Z])
    types = dict(rows.dtypes)
    compared = near.groupBy("cell").cogroup(rows.groupBy("cell")).applyInPandas(
        _nearest_of_cell(count), f"id long, {', '.join(f'{c} {types[c]}' for c in _PAST)}, distance double")
    order = Window.partitionBy("id").orderBy("distance", "past_year", "past_id")
    return compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(count)).select(
        "id", "rank", "past_id", "past_year", LABEL, "distance")


def _near_cells(cells: pd.DataFrame, count: int):
    """Adds to each row the cells that may hold one of its nearest rows, one per line."""
    low, high = (cells[[f"{side}_{z}" for z in _Z]].to_numpy() for side in ("min", "max"))
    names, rows = cells["cell"].to_numpy(), cells["rows"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for point in batch[_Z].to_numpy():
                least = np.maximum(np.maximum(low - point, point - high), 0)
                most = np.maximum(high - point, point - low)
                least, most = (np.sqrt((side**2).sum(axis=1)) for side in (least, most))
                order = np.argsort(most)
                enough = np.searchsorted(np.cumsum(rows[order]), count)
                limit = most[order[enough]] + 1e-9 if enough < len(order) else np.inf
                near.append(names[least <= limit])
            yield batch.assign(cell=near).explode("cell").dropna(subset=["cell"]).astype({"cell": "int32"})

    return run


def _nearest_of_cell(count: int):
    """The ``count`` rows of a cell nearest to each point, and those as near as the last."""
    def run(points: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [rows[_PAST].head(0).assign(id=0, distance=0.0)]
        ids, at = points["id"].to_numpy(), points[_Z].to_numpy()
        places = rows[[f"past_{z}" for z in _Z]].to_numpy()
        last, size = min(count, len(rows)) - 1, max(1, _DISTANCES // max(1, len(rows)))
        for start in range(0, len(points) if len(rows) else 0, size):
            block = at[start:start + size]
            distance = np.sqrt(sum((block[:, j, None] - places[:, j])**2 for j in range(len(_Z))))
            limit = np.partition(distance, last, axis=1)[:, last, None]
            point, row = np.nonzero(distance <= limit)
            found.append(rows[_PAST].iloc[row].assign(id=ids[start + point], distance=distance[point, row]))
        return pd.concat(found)[["id", *_PAST, "distance"]]

    return run
