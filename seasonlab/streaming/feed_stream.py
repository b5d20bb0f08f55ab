"""Structured Streaming jobs over the results feed.

``ingest_game_feed`` appends each distinct record once to a games table.
``live_standings`` keeps standings that always reflect the latest record of
every game, so a correction replaces what the corrected record contributed.

Each batch is reduced by Spark aggregates and compared only with stored rows of
the months in which its games were played, so its cost depends on these months
and not on the length of the stream. Tables are only appended to, and a batch
that runs again after a stop changes no result.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seasonlab.plans.feed import CONTENT, first_of_each_content, latest_per_game, standings_from_games
from seasonlab.sources import snapshots
from seasonlab.sources.tables import GAME_FEED_SCHEMA

MONTH = "month"
TOTALS = ("gp", "wins", "points", "goals_for", "goals_against")
STANDINGS_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()), T.StructField("league", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("team", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in TOTALS],
])


def read_feed_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder (or file) as a stream with the declared schema.

    The file source watches folders; a single file is given to it as a
    one-file glob pattern."""
    reader = spark.readStream.schema(GAME_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = snapshots._fs(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _month() -> Column:
    """The month of a game as text; games without a readable date share one value."""
    found = F.regexp_extract("game_date", r"^\d{4}-(0[1-9]|1[0-2])", 0)
    return F.when(found != "", found).otherwise("other")


def _months_of(batch: DataFrame) -> list[str]:
    return [row[0] for row in batch.select(_month()).distinct().collect()]


def _append(rows: DataFrame, path: str) -> None:
    """Adds rows to a table partitioned by month, in few files a month."""
    rows.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])).parquet(path)


def _create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Makes sure that the table's folder exists before the first batch reads it."""
    spark.createDataFrame([], schema).withColumn(MONTH, F.lit("")).write.mode("append").partitionBy(MONTH).parquet(path)


def _start(stream: DataFrame, on_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def append_new_records(batch: DataFrame, table_path: str) -> None:
    """Appends the records whose content isn't in the games table yet."""
    stored = _stored(batch.sparkSession, table_path, GAME_FEED_SCHEMA).where(F.col(MONTH).isin(_months_of(batch)))
    same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in CONTENT])
    fresh = first_of_each_content(batch).alias("new").join(stored.alias("old"), same, "left_anti")
    _append(fresh.withColumn(MONTH, _month()), table_path)


def ingest_game_feed(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Starts the stream that appends each distinct feed record once to the
    parquet games table at ``table_path``."""
    _create(spark, table_path, GAME_FEED_SCHEMA)
    return _start(read_feed_stream(spark, source, max_files_per_trigger),
                  lambda batch, _: append_new_records(batch, table_path), checkpoint, available_now)


def read_games(spark: SparkSession, table_path: str) -> DataFrame:
    """The records of the games table."""
    return _stored(spark, table_path, GAME_FEED_SCHEMA).drop(MONTH)


def update_standings(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Stores the batch's latest record of each game, then new totals for the
    months of these games. A team whose games no longer count gets zeros, which
    replace what it had."""
    spark, records = batch.sparkSession, f"{table_root}/records"
    _append(latest_per_game(batch).withColumn(MONTH, _month()), records)
    stored = _stored(spark, records, GAME_FEED_SCHEMA).where(F.col(MONTH).isin(_months_of(batch)))
    latest = latest_per_game(stored, by=[MONTH])
    seen = stored.select(
        "league", "year", MONTH, F.explode(F.array("away", "home")).alias("team"),
        *[F.lit(0).cast("long").alias(name) for name in TOTALS])
    totals = standings_from_games(latest, by=[MONTH]).unionByName(seen).groupBy("league", "year", MONTH, "team").agg(
        *[F.sum(name).alias(name) for name in TOTALS])
    _append(totals.withColumn("batch", F.lit(batch_id).cast("long")), f"{table_root}/totals")


def live_standings(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Starts the stream that keeps standings per league, season and team."""
    _create(spark, f"{table_root}/records", GAME_FEED_SCHEMA)
    _create(spark, f"{table_root}/totals", STANDINGS_SCHEMA)
    return _start(read_feed_stream(spark, source, max_files_per_trigger),
                  lambda batch, batch_id: update_standings(batch, batch_id, table_root), checkpoint, available_now)


def read_standings(spark: SparkSession, table_root: str) -> DataFrame:
    """The current standings: the newest totals of each team and month, summed."""
    newest = _stored(spark, f"{table_root}/totals", STANDINGS_SCHEMA).groupBy("league", "year", "team", MONTH).agg(
        F.max(F.struct("batch", *TOTALS)).alias("newest"))
    return newest.groupBy("league", "year", "team").agg(
        *[F.sum(f"newest.{name}").alias(name) for name in TOTALS]).where(F.col("gp") > 0)
