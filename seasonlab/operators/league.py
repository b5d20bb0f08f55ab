"""Building blocks over the league tables: kept results, appearances, pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import is_valid_code

# Width of the game-id ranges that split a team's season into ordered buckets
# for numbering (see operators.sequence). It affects only how work is split.
GAME_BUCKET_WIDTH = 4096


def game_bucket(col: str = "game_id", width: int = GAME_BUCKET_WIDTH) -> Column:
    return F.floor(F.col(col) / F.lit(width))


def team_ids(teams: DataFrame, name: str = "team_id") -> DataFrame:
    """The keys of the team dimension, as one column for semi joins."""
    return teams.select(F.col("id").alias(name)).where(F.col(name).isNotNull())


def kept_results(results: DataFrame, teams: DataFrame | None,
                 excluded_years: Sequence[int] = ()) -> DataFrame:
    """Results rows with an outcome code of the table (1 to 4), outside the
    excluded seasons and, if ``teams`` is given, of a known team.

    The team check is a left semi join; Spark broadcasts the team keys when
    their measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    cond = is_valid_code("points_id")
    if excluded_years:
        cond = cond & ~F.col("year").isin(*excluded_years)
    kept = results.where(cond)
    if teams is not None:
        kept = kept.join(team_ids(teams), "team_id", "left_semi")
    return kept


def appearances(schedule: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """One row per game and distinct participating team:
    ``game_id, year, team_id, opponent_id, is_home``.

    The opponent is the other side, or the team itself when it is on both
    sides. Exploding the two sides replaces an OR join condition, which Spark
    could only run as a nested-loop join. With ``teams`` given, only sides
    that are team keys are kept.
    """
    sides = F.array_distinct(F.array(F.col("away_id"), F.col("home_id")))
    app = (schedule
           .select(F.col("id").alias("game_id"), "year", "away_id", "home_id",
                   F.explode(sides).alias("team_id"))
           .select("game_id", "year", "team_id",
                   F.when(F.col("team_id") == F.col("away_id"), F.col("home_id"))
                   .otherwise(F.col("away_id")).alias("opponent_id"),
                   (F.col("team_id") == F.col("home_id")).alias("is_home")))
    if teams is not None:
        app = app.join(team_ids(teams), "team_id", "left_semi")
    return app.select("game_id", "year", "team_id", "opponent_id", "is_home")


def paired_rows(results: DataFrame) -> DataFrame:
    """Each result row next to every other row of its game:
    ``id, opponent_row_id, game_id, year, team_id, goals, opponent_id,
    opponent_goals``. A game with k rows gives k(k-1) pairs.

    An equi-join on ``game_id`` with a residual inequality; both sides share
    one shuffle of the results by game.
    """
    left = results.select("id", "game_id", "year", "team_id", "goals")
    right = results.select(F.col("game_id").alias("_game"),
                           F.col("id").alias("opponent_row_id"),
                           F.col("team_id").alias("opponent_id"),
                           F.col("goals").alias("opponent_goals"))
    return (left.join(right, (F.col("game_id") == F.col("_game"))
                      & (F.col("id") != F.col("opponent_row_id")))
            .drop("_game"))


def two_sided_games(results: DataFrame) -> DataFrame:
    """Games with exactly two result rows, as one row per game:
    ``game_id, year, a_*`` for the row with the smaller id and ``b_*`` for the
    other (team_id, goals, points_id, id). Rows must be distinct by id.

    One aggregate per game with a map-side partial step; no join.
    """
    side = F.struct("id", "team_id", "goals", "points_id")
    g = (results.groupBy("game_id")
         .agg(F.count(F.lit(1)).alias("_rows"), F.min("year").alias("year"),
              F.min(side).alias("_a"), F.max(side).alias("_b"))
         .where(F.col("_rows") == 2))
    return g.select(
        "game_id", "year",
        F.col("_a.id").alias("a_id"), F.col("_a.team_id").alias("a_team"),
        F.col("_a.goals").alias("a_goals"), F.col("_a.points_id").alias("a_code"),
        F.col("_b.id").alias("b_id"), F.col("_b.team_id").alias("b_team"),
        F.col("_b.goals").alias("b_goals"), F.col("_b.points_id").alias("b_code"))
