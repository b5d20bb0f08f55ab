"""From crawled league pages to stored tables, and to training rows, in one run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import points_table
from seasonlab.plans import extraction
from seasonlab.plans.features import CUTOFF, EXCLUDED_SEASONS, training_set
from seasonlab.session import cut_lineage
from seasonlab.sources.catalog import replace_tables

TABLES = ("games", "points", "teams", "schedule", "results", "playoffs")


def pages_to_training_set(pages: DataFrame, n: int = CUTOFF,
                          excluded: Sequence[int] = EXCLUDED_SEASONS) -> DataFrame:
    """One labelled row per team-season, straight from the pages: ``league, id,
    team, year``, the four features and ``playoffs``.

    Each league is taken by itself, as if it were the only one: clubs with the
    same nickname are one team within a league but not across leagues, and its
    teams have ids from 1 in code-point order of their nicknames. All leagues
    share one run, in which teams have keys that no two leagues share. Games that
    have not been played count nowhere.
    """
    games = cut_lineage(extraction.build_games(pages))
    teams = cut_lineage(extraction.build_teams(games, by=["league"]))
    rows = training_set(teams, extraction.build_schedule(games, teams), extraction.build_results(games, teams),
                        extraction.build_playoffs(pages, teams), n, excluded, ordered=False)
    firsts = teams.groupBy("league").agg(F.min("id").alias("_first"))
    names = teams.join(firsts, "league").select("id", "league", "team", (F.col("id") - F.col("_first") + 1).alias("_id"))
    return rows.join(names, "id").select("league", F.col("_id").alias("id"), "team", "year", "wins", "points",
                                         "goal_diff", "strength", "playoffs")


def ingest_league_pages(pages: DataFrame, database: str, folder: str) -> DataFrame:
    """Builds games, points, teams, schedule, results and playoffs from the pages
    and replaces the tables of these names in ``database``; their files go to the
    new ``folder``.

    Returns, for each league and season with a page of either kind, how many
    stored rows come from its pages: ``league, year, games, schedule_rows,
    result_rows, labels``. Every stored row is counted once, so each number adds
    up to the rows of its table.
    """
    spark = pages.sparkSession
    games = cut_lineage(extraction.build_games(pages))
    teams = cut_lineage(extraction.build_teams(games))
    labels = cut_lineage(extraction.qualification_labels(pages, teams))
    replace_tables(spark, database, {
        "games": games, "points": points_table(spark), "teams": teams,
        "schedule": extraction.build_schedule(games, teams), "results": extraction.build_results(games, teams),
        "playoffs": labels.drop("league")}, folder)

    stored = {name: spark.table(f"`{database}`.`{name}`") for name in TABLES}
    origin = stored["games"].select(F.col("id").alias("game_id"), "league", "year")
    sources = {
        "page": extraction.latest_season_pages(pages), "games": stored["games"],
        "schedule_rows": stored["schedule"].select(F.col("id").alias("game_id")).join(origin, "game_id"),
        "result_rows": stored["results"].select("game_id").join(origin, "game_id"), "labels": labels}
    counted = reduce(DataFrame.unionByName, [
        rows.groupBy("league", "year").agg(F.count("*").alias("rows")).withColumn("of", F.lit(name))
        for name, rows in sources.items()])
    return counted.groupBy("league", "year").agg(*[
        F.coalesce(F.sum(F.when(F.col("of") == name, F.col("rows"))), F.lit(0)).alias(name)
        for name in sources if name != "page"])
