"""The tables of a folder as session views, for SQL over the league.

SQL written against the relational copy of the league (feature queries,
reports, ad hoc checks) runs unchanged with ``spark.sql`` once the tables are
views of their own names. A view is only a named plan: every query still
reads just the columns and rows it needs, and Catalyst plans each one as it
would the DataFrame form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from seasonlab.functions.outcomes import points_table
from seasonlab.sources.snapshots import _exists
from seasonlab.sources.tables import read_table

TABLES = ("teams", "schedule", "results", "playoffs", "game_pages", "game_feed")


def register_views(spark: SparkSession, tables_dir: str,
                   names: Sequence[str] = TABLES) -> list[str]:
    """Registers each ``{tables_dir}/{name}.parquet`` that exists as a
    temporary view ``name``, and the outcome table as ``points``. Returns the
    names registered."""
    done = []
    for name in names:
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        if _exists(spark, path):
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            done.append(name)
    points_table(spark).createOrReplaceTempView("points")
    return [*done, "points"]
