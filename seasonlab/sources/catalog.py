"""Tables of the session's catalog whose rows are replaced as a whole.

The rows of a table are files in a folder that a run wrote for it. Replacing
them points the table to the folder of the new run; readers that have begun
keep theirs, and nothing is deleted or written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame], folder: str) -> None:
    """Writes the tables to a new ``folder``, and then points the tables of the
    same names in ``database`` to them, which are created if they are missing. If
    a table can't be written, all of them keep their rows."""
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
    for name, rows in tables.items():
        table, path = f"`{database}`.`{name}`", f"{folder}/{name}".replace("'", "\\'")
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")
