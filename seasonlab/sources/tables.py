"""Declared schemas of the league tables and readers for the stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEAMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("league", T.StringType()),
])

SCHEDULE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("away_id", T.LongType()),
    T.StructField("home_id", T.LongType()),
])

RESULTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("points_id", T.LongType()),
])

PLAYOFFS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("playoffs", T.IntegerType()),
])

POINTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("points", T.IntegerType()),
])

GAME_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

GAME_FEED_SCHEMA = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("league", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("game_date", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("away_goals", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("home_goals", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The four league export tables, parents first.
LEAGUE_SCHEMAS = {
    "teams": TEAMS_SCHEMA,
    "schedule": SCHEDULE_SCHEMA,
    "results": RESULTS_SCHEMA,
    "playoffs": PLAYOFFS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class League:
    """The four exported league tables, as read (repeats not yet removed)."""

    teams: DataFrame
    schedule: DataFrame
    results: DataFrame
    playoffs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "League":
        return cls(**{name: read_table(spark, tables_dir, name) for name in LEAGUE_SCHEMAS})

    def tables(self) -> dict[str, DataFrame]:
        return {"teams": self.teams, "schedule": self.schedule,
                "results": self.results, "playoffs": self.playoffs}
