"""The race for the qualifying places of a season in progress.

Half of a league's teams qualify, those with the most points. A team counts for
the race if it is a side of a scheduled game of the season and its league has at
least two such teams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import points_or_zero
from seasonlab.operators.league import appearances
from seasonlab.operators.sequence import distinct_by_key
from seasonlab.plans.ratings import ELO_START, elo_ratings

WIN_POINTS = 2
ENDINGS = 10_000
_ENDINGS_PER_TASK = 500


def open_games(teams: DataFrame, schedule: DataFrame, results: DataFrame, season: int) -> DataFrame:
    """Every scheduled game of the season by team, ``played`` if it has a result row."""
    games = distinct_by_key(schedule.where(F.col("year") == season), "id")
    played = results.select("game_id").distinct().withColumn("_played", F.lit(True))
    return (appearances(games, teams).join(played, "game_id", "left")
            .withColumn("played", F.col("_played").isNotNull()).drop("_played"))


def race(teams: DataFrame, schedule: DataFrame, results: DataFrame, season: int) -> DataFrame:
    """``league, team_id, points, remaining, places``: points so far, games still to
    play and the league's number of qualifying places."""
    games = open_games(teams, schedule, results, season).groupBy("team_id").agg(
        F.count_if(~F.col("played")).alias("remaining"))
    points = (distinct_by_key(results.where(F.col("year") == season), "id").groupBy("team_id")
              .agg(F.sum(points_or_zero("points_id")).cast("bigint").alias("points")))
    rows = (games.join(distinct_by_key(teams, "id").select(F.col("id").alias("team_id"), "league"), "team_id")
            .join(points, "team_id", "left").withColumn("points", F.coalesce("points", F.lit(0).cast("bigint"))))
    places = rows.groupBy("league").agg(F.floor(F.count("*") / 2).alias("places")).where("places > 0")
    return rows.join(places, "league").select("league", "team_id", "points", "remaining", "places")


def clinch_status(teams: DataFrame, schedule: DataFrame, results: DataFrame, season: int) -> DataFrame:
    """Whether a team can still reach the points that now hold the last qualifying
    place (``line_points``) by winning all its remaining games.

    The line is found from the number of teams at each number of points, so no
    league is sorted as a whole.
    """
    rows = race(teams, schedule, results, season)
    down = Window.partitionBy("league").orderBy(F.desc("points"))
    line = (rows.groupBy("league", "points", "places").agg(F.count("*").alias("_teams"))
            .withColumn("_from_top", F.sum("_teams").over(down)).where(F.col("_from_top") >= F.col("places"))
            .groupBy("league").agg(F.max("points").alias("line_points")))
    most = F.col("points") + WIN_POINTS * F.col("remaining")
    return rows.join(line, "league").select(
        "league", "team_id", "points", "remaining", most.alias("max_points"), "line_points",
        (most >= F.col("line_points")).alias("can_reach"))


def _draws(games: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for every game and ending, the same in every task (SplitMix64)."""
    x = games.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + endings.astype(np.uint64)[None, :]
    for _ in range(2):
        x = (x + np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)) * 2.0**-53


def _qualified(league: pd.DataFrame) -> pd.DataFrame:
    """Plays some endings of a league's season: each team's number of endings in
    which it qualifies. Places tied at the line are shared out."""
    endings = np.arange(_ENDINGS_PER_TASK) + int(league["part"].iloc[0]) * _ENDINGS_PER_TASK
    final = np.empty((len(league), len(endings)), dtype=np.int64)
    for i, (points, games) in enumerate(zip(league["points"], league["games"])):
        games = [] if games is None else list(games)
        chance = np.array([g["away_chance"] for g in games])[:, None]
        home = np.array([g["is_home"] for g in games], dtype=bool)[:, None]
        both = np.array([g["both_sides"] for g in games], dtype=bool)[:, None]
        away_wins = _draws(np.array([g["game_id"] for g in games], dtype=np.int64), endings) < chance
        final[i] = points + WIN_POINTS * ((away_wins != home) | both).sum(axis=0) if games else points
    places = int(league["places"].iloc[0])
    line = np.sort(final, axis=0)[-places]
    above, level = final > line, final == line
    share = above + level * ((places - above.sum(axis=0)) / level.sum(axis=0))
    return league[["league", "team_id", "points", "remaining"]].assign(qualified=share.sum(axis=1))


def playoff_odds(teams: DataFrame, schedule: DataFrame, results: DataFrame, season: int,
                 endings: int = ENDINGS) -> DataFrame:
    """Each team's ``chance`` to qualify, over ways in which the remaining games can end.

    A game is won with the chance that the Elo ratings of the season give (teams
    without one count as average); the winner gets two points. The chance is the
    share of ``endings`` drawn endings, so its standard error is at most
    0.5 / sqrt(endings): 0.005 for the default. It is the same in every run.

    The endings are split over tasks, each with one league's teams and their
    remaining games. A game's outcome is drawn from its id and the number of the
    ending, so teams of two leagues see the same one without meeting in a task.
    """
    rating = elo_ratings(results, season).select(F.col("team_id").alias("_team"), "rating")
    rated = lambda side: rating.select(F.col("_team").alias(side), F.col("rating").alias(f"_{side}"))
    games = (open_games(teams, schedule, results, season).where(~F.col("played"))
             .join(rated("team_id"), "team_id", "left").join(rated("opponent_id"), "opponent_id", "left"))
    own, other = (F.coalesce(f"_{side}", F.lit(ELO_START)) for side in ("team_id", "opponent_id"))
    away_lead = F.when(F.col("is_home"), other - own).otherwise(own - other)
    chance = 1 / (1 + F.pow(F.lit(10.0), -away_lead / 400))
    left = games.groupBy("team_id").agg(F.collect_list(F.struct(
        "game_id", "is_home", (F.col("team_id") == F.col("opponent_id")).alias("both_sides"),
        chance.alias("away_chance"))).alias("games"))
    parts = -(-endings // _ENDINGS_PER_TASK)
    teams_left = race(teams, schedule, results, season).join(left, "team_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (teams_left.groupBy("league", "part").applyInPandas(
        _qualified, "league string, team_id long, points long, remaining long, qualified double")
        .groupBy("league", "team_id", "points", "remaining")
        .agg((F.sum("qualified") / (parts * _ENDINGS_PER_TASK)).alias("chance")))


CLINCH_STATUS_SQL = """
WITH t AS (SELECT DISTINCT id, league FROM teams),
s AS (SELECT DISTINCT id, away_id, home_id FROM schedule WHERE year = 2025),
a AS (SELECT id AS game_id, away_id AS team_id FROM s UNION SELECT id, home_id FROM s),
g AS (SELECT team_id, count(*) FILTER (WHERE game_id NOT IN (SELECT game_id FROM results)) AS remaining
      FROM a GROUP BY team_id),
p AS (SELECT team_id, sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS points
      FROM (SELECT DISTINCT * FROM results WHERE year = 2025) GROUP BY team_id),
r AS (SELECT t.league, t.id AS team_id, coalesce(p.points, 0) AS points, g.remaining,
             count(*) OVER (PARTITION BY t.league) // 2 AS q,
             row_number() OVER (PARTITION BY t.league ORDER BY coalesce(p.points, 0) DESC) AS place
      FROM t JOIN g ON g.team_id = t.id LEFT JOIN p ON p.team_id = t.id),
l AS (SELECT league, points AS line_points FROM r WHERE place = q)
SELECT r.league, r.team_id, CAST(r.points AS BIGINT) AS points, r.remaining,
       CAST(r.points + 2 * r.remaining AS BIGINT) AS max_points, CAST(l.line_points AS BIGINT) AS line_points,
       r.points + 2 * r.remaining >= l.line_points AS can_reach
FROM r JOIN l ON l.league = r.league"""
