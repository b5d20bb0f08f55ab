"""Season statistics: standings, series, splits, form, streaks and summaries.

Result rows with the same id are copies and count once. Grouped results use
partial (map-side) aggregation; ordered per-team work uses the bucketed
numbering of ``operators.sequence``, so a team that plays a large share of
all games is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import (LOSS, OVERTIME_LOSS, SHOOTOUT_WIN, WIN,
                                          is_valid_code, is_win, points_for)
from seasonlab.operators.league import (appearances, game_bucket, kept_results,
                                        two_sided_games)
from seasonlab.operators.sequence import distinct_by_key, first_n, running_totals

FORM_WINDOW = 10
TOP_SCORELINES = 5


def _known_goals(column: str) -> Column:
    """The sum of the goals that are known; 0 if none is."""
    return F.coalesce(F.sum(column).cast("bigint"), F.lit(0).cast("bigint"))


def season_standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Full-season record, points and goals per league, season and team, with
    the rank by points (ties share a rank). Only rows with codes 1 to 4 of
    known teams are used; goals against are the other used rows' goals of the
    same games, from a per-game total instead of a self join."""
    league = distinct_by_key(teams, "id").select(F.col("id").alias("team_id"), "league")
    used = kept_results(distinct_by_key(results, "id"), None).join(league, "team_id")
    game_goals = used.groupBy("game_id").agg(F.sum("goals").alias("_game_goals"))
    rows = (used.join(game_goals, "game_id")
            .withColumn("_against", F.col("_game_goals") - F.coalesce("goals", F.lit(0))))
    table = rows.groupBy("league", "year", "team_id").agg(
        F.count(F.lit(1)).alias("gp"),
        F.count_if(F.col("points_id") == WIN).alias("w"),
        F.count_if(F.col("points_id") == LOSS).alias("l"),
        F.count_if(F.col("points_id") == OVERTIME_LOSS).alias("otl"),
        F.count_if(F.col("points_id") == SHOOTOUT_WIN).alias("sow"),
        F.sum(points_for("points_id")).cast("bigint").alias("points"),
        _known_goals("goals").alias("goals_for"),
        F.coalesce(F.sum("_against").cast("bigint"), F.lit(0).cast("bigint"))
        .alias("goals_against"))
    by_points = Window.partitionBy("league", "year").orderBy(F.col("points").desc())
    return table.withColumn("rank", F.rank().over(by_points).cast("int"))


def head_to_head(results: DataFrame) -> DataFrame:
    """Season series per pair of teams (team_a < team_b) over games with
    exactly two rows, both with codes 1 to 4 and different teams."""
    g = two_sided_games(distinct_by_key(results, "id")).where(
        is_valid_code("a_code") & is_valid_code("b_code") & (F.col("a_team") != F.col("b_team")))
    a_first = F.col("a_team") < F.col("b_team")

    def side(first: str, second: str):
        return F.when(a_first, F.col(first)).otherwise(F.col(second))

    oriented = g.select(
        "year",
        F.least("a_team", "b_team").alias("team_a"), F.greatest("a_team", "b_team").alias("team_b"),
        side("a_code", "b_code").alias("_ca"), side("b_code", "a_code").alias("_cb"),
        side("a_goals", "b_goals").alias("_ga"), side("b_goals", "a_goals").alias("_gb"))
    return oriented.groupBy("year", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(is_win("_ca")).alias("a_wins"), F.count_if(is_win("_cb")).alias("b_wins"),
        F.sum(points_for("_ca")).cast("bigint").alias("a_points"),
        F.sum(points_for("_cb")).cast("bigint").alias("b_points"),
        _known_goals("_ga").alias("a_goals"), _known_goals("_gb").alias("b_goals"))


def home_away_splits(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Each team's season record split into home and away games; a row is home
    when its team is the scheduled home side (also when on both sides)."""
    games = distinct_by_key(schedule, "id").select(
        F.col("id").alias("game_id"), "away_id", "home_id")
    rows = (kept_results(distinct_by_key(results, "id"), None).join(games, "game_id")
            .withColumn("side", F.when(F.col("team_id") == F.col("home_id"), F.lit("home"))
                        .when(F.col("team_id") == F.col("away_id"), F.lit("away")))
            .where(F.col("side").isNotNull()))
    return rows.groupBy("team_id", "year", "side").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(is_win("points_id")).alias("wins"),
        F.sum(points_for("points_id")).cast("bigint").alias("points"),
        _known_goals("goals").alias("goals"))


def overtime_share(results: DataFrame) -> DataFrame:
    """Per season: games, games decided in overtime, by shootout, and the
    share that went past regulation."""
    per_game = distinct_by_key(results, "id").groupBy("game_id").agg(
        F.min("year").alias("year"),
        F.max((F.col("points_id") == SHOOTOUT_WIN).cast("int")).alias("_so"),
        F.max((F.col("points_id") == OVERTIME_LOSS).cast("int")).alias("_ot"))
    return (per_game.groupBy("year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if((F.col("_so") == 0) & (F.col("_ot") == 1)).alias("overtime_games"),
        F.count_if(F.col("_so") == 1).alias("shootout_games"))
        .withColumn("extra_share",
                    (F.col("overtime_games") + F.col("shootout_games")) / F.col("games")))


def top_scorelines(results: DataFrame, k: int = TOP_SCORELINES) -> DataFrame:
    """The k most frequent final scorelines (winner goals, loser goals) of each
    season, over games with two rows of unequal, known goals."""
    g = two_sided_games(distinct_by_key(results, "id")).where(
        F.col("a_goals").isNotNull() & F.col("b_goals").isNotNull()
        & (F.col("a_goals") != F.col("b_goals")))
    lines = (g.select("year", F.greatest("a_goals", "b_goals").alias("winner_goals"),
                      F.least("a_goals", "b_goals").alias("loser_goals"))
             .groupBy("year", "winner_goals", "loser_goals").agg(F.count(F.lit(1)).alias("games")))
    order = [F.col("games").desc(), F.col("winner_goals"), F.col("loser_goals")]
    top = first_n(lines, ["year"], order, k)
    w = Window.partitionBy("year").orderBy(*order)
    return top.select("year", F.row_number().over(w).cast("int").alias("rank"),
                      "winner_goals", "loser_goals", "games")


def points_pace(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Points per game so far, projected over the team's scheduled games."""
    played = (kept_results(distinct_by_key(results, "id"), None)
              .groupBy("team_id", "year")
              .agg(F.count(F.lit(1)).alias("played"),
                   F.sum(points_for("points_id")).cast("bigint").alias("points")))
    scheduled = (appearances(distinct_by_key(schedule, "id"))
                 .groupBy("team_id", "year").agg(F.count(F.lit(1)).alias("scheduled")))
    return (played.join(scheduled, ["team_id", "year"], "left")
            .select("team_id", "year", "played",
                    F.coalesce("scheduled", F.lit(0).cast("bigint")).alias("scheduled"), "points")
            .withColumn("projected", F.col("points") / F.col("played") * F.col("scheduled")))


def season_points(results: DataFrame) -> DataFrame:
    """``(team_id, year, points)`` over rows with codes 1 to 4."""
    return (kept_results(distinct_by_key(results, "id"), None).groupBy("team_id", "year")
            .agg(F.sum(points_for("points_id")).cast("bigint").alias("points")))


def full_season_strength(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Strength of each team's whole schedule: how many opponents it meets and
    their average season points (0 for an opponent without results)."""
    app = appearances(distinct_by_key(schedule, "id"))
    pts = season_points(results).select(F.col("team_id").alias("opponent_id"), "year",
                                        F.col("points").alias("_opp_points"))
    return (app.join(pts, ["opponent_id", "year"], "left")
            .groupBy("team_id", "year")
            .agg(F.count(F.lit(1)).alias("opponents"),
                 F.sum(F.coalesce("_opp_points", F.lit(0))).cast("bigint").alias("opponent_points"))
            .withColumn("avg_opponent_points", F.col("opponent_points") / F.col("opponents")))


def _numbered_results(results: DataFrame, sums: tuple[str, ...], extra: dict) -> DataFrame:
    rows = kept_results(results, None).select(
        "id", "team_id", "year", "game_id", "points_id",
        *[expr.alias(name) for name, expr in extra.items()])
    return running_totals(rows, ["team_id", "year"], ["game_id", "id"], game_bucket(), sums,
                          position="game_no", copies=True)


def rolling_form(results: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Points over each team's last ``window`` games at every game of its
    season: the running points total minus the total ``window`` games earlier
    (an equi-join on the game number, so no group is sorted whole)."""
    numbered = _numbered_results(results, ("pts",),
                                 {"pts": points_for("points_id").cast("bigint")})
    earlier = numbered.select("team_id", "year",
                              (F.col("game_no") + F.lit(window)).alias("game_no"),
                              F.col("cum_pts").alias("_earlier"))
    return (numbered.join(earlier, ["team_id", "year", "game_no"], "left")
            .select("id", "team_id", "year", "game_no",
                    (F.col("cum_pts") - F.coalesce("_earlier", F.lit(0))).cast("bigint")
                    .alias("form_points")))


def win_streaks(results: DataFrame) -> DataFrame:
    """Longest runs of consecutive wins and of consecutive games with points
    per team-season. Rows of one run share the running count of rows that
    break the run, so runs are counted by grouping, not by scanning in order;
    games and both kinds of run come out of the same two aggregates."""
    numbered = _numbered_results(results, ("no_win", "no_pts"), {
        "no_win": (~is_win("points_id")).cast("bigint"),
        "no_pts": (F.col("points_id") == LOSS).cast("bigint")})
    marks = numbered.select("team_id", "year", F.explode(F.array(
        F.struct(F.lit("games").alias("kind"), F.lit(0).cast("bigint").alias("run")),
        F.when(F.col("no_win") == 0, F.struct(F.lit("win").alias("kind"),
                                               F.col("cum_no_win").alias("run"))),
        F.when(F.col("no_pts") == 0, F.struct(F.lit("pts").alias("kind"),
                                               F.col("cum_no_pts").alias("run"))))).alias("m"))
    runs = (marks.where(F.col("m").isNotNull())
            .groupBy("team_id", "year", "m.kind", "m.run").agg(F.count(F.lit(1)).alias("_len")))

    def longest(kind: str):
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("_len"))), F.lit(0))

    return runs.groupBy("team_id", "year").agg(
        longest("games").alias("games"),
        longest("win").cast("int").alias("longest_win_streak"),
        longest("pts").cast("int").alias("longest_point_streak"))


def goal_quantiles_approx(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total goals per game and
    season, from mergeable quantile sketches (rank error about 1/accuracy)."""
    g = two_sided_games(distinct_by_key(results, "id")).where(
        F.col("a_goals").isNotNull() & F.col("b_goals").isNotNull())
    totals = g.select("year", (F.col("a_goals") + F.col("b_goals")).alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (totals.groupBy("year").agg(F.count(F.lit(1)).alias("games"), q.alias("_q"))
            .select("year", "games", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def distinct_matchups_approx(schedule: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct unordered team pairs that met per season,
    from HyperLogLog++ sketches merged across partitions (no shuffle of pairs)."""
    pairs = (schedule.where(F.col("away_id") != F.col("home_id"))
             .select("year", F.least("away_id", "home_id").alias("_lo"),
                     F.greatest("away_id", "home_id").alias("_hi")))
    return pairs.groupBy("year").agg(
        F.approx_count_distinct(F.struct("_lo", "_hi"), rsd).alias("matchups"))


SEASON_STANDINGS_SQL = """
WITH t AS (SELECT DISTINCT id, league FROM teams),
r AS (SELECT DISTINCT results.* FROM results JOIN t ON t.id = results.team_id
      WHERE results.points_id BETWEEN 1 AND 4),
gg AS (SELECT game_id, sum(goals) AS gg FROM r GROUP BY game_id),
k AS (SELECT r.*, t.league, gg.gg - coalesce(r.goals, 0) AS against FROM r
      JOIN t ON t.id = r.team_id JOIN gg ON gg.game_id = r.game_id),
s AS (SELECT league, year, team_id, count(*) AS gp,
             count(*) FILTER (WHERE points_id = 1) AS w, count(*) FILTER (WHERE points_id = 2) AS l,
             count(*) FILTER (WHERE points_id = 3) AS otl,
             count(*) FILTER (WHERE points_id = 4) AS sow,
             sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS points,
             coalesce(sum(goals), 0) AS goals_for, coalesce(sum(against), 0) AS goals_against
      FROM k GROUP BY league, year, team_id)
SELECT league, year, team_id, CAST(gp AS BIGINT) AS gp, CAST(w AS BIGINT) AS w,
       CAST(l AS BIGINT) AS l, CAST(otl AS BIGINT) AS otl, CAST(sow AS BIGINT) AS sow,
       CAST(points AS BIGINT) AS points, CAST(goals_for AS BIGINT) AS goals_for,
       CAST(goals_against AS BIGINT) AS goals_against,
       CAST(rank() OVER (PARTITION BY league, year ORDER BY points DESC) AS INT) AS rank
FROM s"""

_TWO_SIDED = """
r AS (SELECT DISTINCT * FROM results),
g AS (SELECT game_id, min(year) AS year, count(*) AS n,
             list(team_id ORDER BY id)[1] AS a_team, list(team_id ORDER BY id)[2] AS b_team,
             list(goals ORDER BY id)[1] AS a_goals, list(goals ORDER BY id)[2] AS b_goals,
             list(points_id ORDER BY id)[1] AS a_code, list(points_id ORDER BY id)[2] AS b_code
      FROM r GROUP BY game_id HAVING count(*) = 2)"""

HEAD_TO_HEAD_SQL = f"""
WITH {_TWO_SIDED},
o AS (SELECT year, least(a_team, b_team) AS team_a, greatest(a_team, b_team) AS team_b,
             CASE WHEN a_team < b_team THEN a_code ELSE b_code END AS ca,
             CASE WHEN a_team < b_team THEN b_code ELSE a_code END AS cb,
             CASE WHEN a_team < b_team THEN a_goals ELSE b_goals END AS ga,
             CASE WHEN a_team < b_team THEN b_goals ELSE a_goals END AS gb
      FROM g WHERE a_code BETWEEN 1 AND 4 AND b_code BETWEEN 1 AND 4 AND a_team <> b_team)
SELECT year, team_a, team_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE ca IN (1, 4)) AS BIGINT) AS a_wins,
       CAST(count(*) FILTER (WHERE cb IN (1, 4)) AS BIGINT) AS b_wins,
       CAST(sum(CASE ca WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS BIGINT) AS a_points,
       CAST(sum(CASE cb WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS BIGINT) AS b_points,
       CAST(coalesce(sum(ga), 0) AS BIGINT) AS a_goals,
       CAST(coalesce(sum(gb), 0) AS BIGINT) AS b_goals
FROM o GROUP BY year, team_a, team_b"""

HOME_AWAY_SPLITS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results), s AS (SELECT DISTINCT * FROM schedule),
k AS (SELECT r.*, CASE WHEN r.team_id = s.home_id THEN 'home'
                       WHEN r.team_id = s.away_id THEN 'away' END AS side
      FROM r JOIN s ON s.id = r.game_id WHERE r.points_id BETWEEN 1 AND 4)
SELECT team_id, year, side, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE points_id IN (1, 4)) AS BIGINT) AS wins,
       CAST(sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS BIGINT)
         AS points,
       CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals
FROM k WHERE side IS NOT NULL GROUP BY team_id, year, side"""

OVERTIME_SHARE_SQL = """
WITH r AS (SELECT DISTINCT * FROM results),
g AS (SELECT game_id, min(year) AS year, bool_or(points_id = 4) AS so, bool_or(points_id = 3) AS ot
      FROM r GROUP BY game_id)
SELECT year, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE NOT so AND ot) AS BIGINT) AS overtime_games,
       CAST(count(*) FILTER (WHERE so) AS BIGINT) AS shootout_games,
       (count(*) FILTER (WHERE NOT so AND ot) + count(*) FILTER (WHERE so)) / count(*)
         AS extra_share
FROM g GROUP BY year"""

TOP_SCORELINES_SQL = f"""
WITH {_TWO_SIDED},
l AS (SELECT year, greatest(a_goals, b_goals) AS winner_goals, least(a_goals, b_goals) AS loser_goals,
             count(*) AS games
      FROM g WHERE a_goals IS NOT NULL AND b_goals IS NOT NULL AND a_goals <> b_goals
      GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY games DESC, winner_goals,
                                   loser_goals) AS rank FROM l)
SELECT year, CAST(rank AS INT) AS rank, winner_goals, loser_goals, CAST(games AS BIGINT) AS games
FROM k WHERE rank <= 5"""

POINTS_PACE_SQL = """
WITH r AS (SELECT DISTINCT * FROM results), s AS (SELECT DISTINCT * FROM schedule),
p AS (SELECT team_id, year, count(*) AS played,
             sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS points
      FROM r WHERE points_id BETWEEN 1 AND 4 GROUP BY team_id, year),
a AS (SELECT team_id, year, count(*) AS scheduled FROM
        (SELECT DISTINCT id, year, unnest([away_id, home_id]) AS team_id FROM s)
      GROUP BY team_id, year)
SELECT p.team_id, p.year, CAST(p.played AS BIGINT) AS played,
       CAST(coalesce(a.scheduled, 0) AS BIGINT) AS scheduled, CAST(p.points AS BIGINT) AS points,
       p.points / p.played * coalesce(a.scheduled, 0) AS projected
FROM p LEFT JOIN a ON a.team_id = p.team_id AND a.year = p.year"""

FULL_SEASON_STRENGTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM results), s AS (SELECT DISTINCT * FROM schedule),
p AS (SELECT team_id, year,
             sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS points
      FROM r WHERE points_id BETWEEN 1 AND 4 GROUP BY team_id, year),
a0 AS (SELECT id, year, away_id, home_id, unnest([away_id, home_id]) AS team_id FROM s),
a AS (SELECT DISTINCT id, year, team_id,
             CASE WHEN team_id = away_id THEN home_id ELSE away_id END AS opponent_id FROM a0)
SELECT a.team_id, a.year, CAST(count(*) AS BIGINT) AS opponents,
       CAST(sum(coalesce(p.points, 0)) AS BIGINT) AS opponent_points,
       sum(coalesce(p.points, 0)) / count(*) AS avg_opponent_points
FROM a LEFT JOIN p ON p.team_id = a.opponent_id AND p.year = a.year
GROUP BY a.team_id, a.year"""

ROLLING_FORM_SQL = """
WITH r AS (SELECT DISTINCT * FROM results WHERE points_id BETWEEN 1 AND 4)
SELECT id, team_id, year,
       CAST(row_number() OVER w AS INT) AS game_no,
       CAST(sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END)
            OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS BIGINT) AS form_points
FROM r WINDOW w AS (PARTITION BY team_id, year ORDER BY game_id, id)"""

WIN_STREAKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results WHERE points_id BETWEEN 1 AND 4),
n AS (SELECT team_id, year, points_id,
             sum(CASE WHEN points_id IN (1, 4) THEN 0 ELSE 1 END)
               OVER (PARTITION BY team_id, year ORDER BY game_id, id) AS bw,
             sum(CASE WHEN points_id IN (1, 3, 4) THEN 0 ELSE 1 END)
               OVER (PARTITION BY team_id, year ORDER BY game_id, id) AS bp
      FROM r),
w AS (SELECT team_id, year, max(c) AS m FROM
        (SELECT team_id, year, bw, count(*) AS c FROM n WHERE points_id IN (1, 4) GROUP BY ALL)
      GROUP BY ALL),
p AS (SELECT team_id, year, max(c) AS m FROM
        (SELECT team_id, year, bp, count(*) AS c FROM n WHERE points_id IN (1, 3, 4) GROUP BY ALL)
      GROUP BY ALL),
g AS (SELECT team_id, year, count(*) AS games FROM r GROUP BY ALL)
SELECT g.team_id, g.year, CAST(g.games AS BIGINT) AS games,
       CAST(coalesce(w.m, 0) AS INT) AS longest_win_streak,
       CAST(coalesce(p.m, 0) AS INT) AS longest_point_streak
FROM g LEFT JOIN w ON w.team_id = g.team_id AND w.year = g.year
LEFT JOIN p ON p.team_id = g.team_id AND p.year = g.year"""


def one_goal_games(results: DataFrame) -> DataFrame:
    """Each team's record in games decided by one goal, per season, next to
    all its games: ``games, one_goal_games, one_goal_wins, one_goal_points``
    and the share of its games that were one-goal games.

    Games count when they have exactly two rows of different teams with codes
    1 to 4 and both goals known. A strong one-goal record with an ordinary
    goal margin is usually luck that does not last. Games are reduced to one
    row per game, then turned into one row per side and grouped with a
    map-side partial step, so a team that plays many games is not a hot key.
    """
    g = two_sided_games(distinct_by_key(results, "id")).where(
        is_valid_code("a_code") & is_valid_code("b_code") & (F.col("a_team") != F.col("b_team"))
        & F.col("a_goals").isNotNull() & F.col("b_goals").isNotNull())
    close = F.abs(F.col("a_goals") - F.col("b_goals")) == 1
    sides = g.select("year", close.alias("_close"), F.inline(F.array(
        F.struct(F.col("a_team").alias("team_id"), F.col("a_code").alias("code")),
        F.struct(F.col("b_team").alias("team_id"), F.col("b_code").alias("code")))))
    return (sides.groupBy("team_id", "year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("_close").alias("one_goal_games"),
        F.count_if(F.col("_close") & is_win("code")).alias("one_goal_wins"),
        F.coalesce(F.sum(F.when(F.col("_close"), points_for("code"))), F.lit(0))
        .cast("bigint").alias("one_goal_points"))
        .withColumn("one_goal_share", F.col("one_goal_games") / F.col("games")))


def home_advantage(schedule: DataFrame, results: DataFrame, teams: DataFrame) -> DataFrame:
    """Per league (of the home team) and season: games, home wins, the home
    side's share of wins and of points, and its mean goal margin.

    Games count when their two result rows (codes 1 to 4, goals known) are
    the two scheduled sides, so a row of a team that is not in the game
    leaves the game out. Results are first reduced to one row per game, then
    joined with the schedule on the game id; the league comes from a lookup
    on the (small, size-checked by the optimizer) team table.
    """
    g = two_sided_games(distinct_by_key(results, "id")).where(
        is_valid_code("a_code") & is_valid_code("b_code")
        & F.col("a_goals").isNotNull() & F.col("b_goals").isNotNull())
    games = (distinct_by_key(schedule, "id")
             .where(F.col("away_id") != F.col("home_id"))
             .select(F.col("id").alias("game_id"), "away_id", "home_id"))
    a_home = (F.col("a_team") == F.col("home_id")) & (F.col("b_team") == F.col("away_id"))
    b_home = (F.col("b_team") == F.col("home_id")) & (F.col("a_team") == F.col("away_id"))

    def home_side(a_value: str, b_value: str):
        return F.when(a_home, F.col(a_value)).otherwise(F.col(b_value))

    sided = (g.join(games, "game_id").where(a_home | b_home)
             .select("year", "home_id",
                     home_side("a_code", "b_code").alias("_hc"),
                     home_side("b_code", "a_code").alias("_ac"),
                     (home_side("a_goals", "b_goals") - home_side("b_goals", "a_goals"))
                     .alias("_margin")))
    league = distinct_by_key(teams, "id").select(F.col("id").alias("home_id"), "league")
    out = sided.join(league, "home_id").groupBy("league", "year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(is_win("_hc")).alias("home_wins"),
        F.sum(points_for("_hc")).cast("bigint").alias("_hp"),
        F.sum(points_for("_ac")).cast("bigint").alias("_ap"),
        F.avg("_margin").alias("home_goal_margin"))
    return out.select(
        "league", "year", "games", "home_wins",
        (F.col("home_wins") / F.col("games")).alias("home_win_share"),
        F.when(F.col("_hp") + F.col("_ap") > 0, F.col("_hp") / (F.col("_hp") + F.col("_ap")))
        .alias("home_points_share"),
        "home_goal_margin")


def pythagorean_standings(results: DataFrame, teams: DataFrame, exponent: float = 2.0) -> DataFrame:
    """Expected points from goals for and against next to actual points, per
    league, season and team: expected share = GF^e / (GF^e + GA^e) of the 2
    points at stake per game (NULL without goals); ``luck`` is actual minus
    expected points."""
    table = season_standings(results, teams)
    gf, ga = F.col("goals_for").cast("double"), F.col("goals_against").cast("double")
    e = F.lit(float(exponent))
    share = F.when(gf + ga > 0, F.pow(gf, e) / (F.pow(gf, e) + F.pow(ga, e)))
    return table.select(
        "league", "year", "team_id", "gp", "points", "goals_for", "goals_against",
        share.alias("expected_share"),
        (share * F.lit(2.0) * F.col("gp")).alias("expected_points"),
        (F.col("points") - share * F.lit(2.0) * F.col("gp")).alias("luck"))


PYTHAGOREAN_STANDINGS_SQL = f"""
WITH st AS ({SEASON_STANDINGS_SQL})
SELECT league, year, team_id, gp, points, goals_for, goals_against,
       CASE WHEN goals_for + goals_against > 0
            THEN power(goals_for, 2.0) / (power(goals_for, 2.0) + power(goals_against, 2.0)) END
         AS expected_share,
       CASE WHEN goals_for + goals_against > 0
            THEN power(goals_for, 2.0) / (power(goals_for, 2.0) + power(goals_against, 2.0))
                 * 2.0 * gp END AS expected_points,
       points - CASE WHEN goals_for + goals_against > 0
            THEN power(goals_for, 2.0) / (power(goals_for, 2.0) + power(goals_against, 2.0))
                 * 2.0 * gp END AS luck
FROM st"""

ONE_GOAL_GAMES_SQL = f"""
WITH {_TWO_SIDED},
k AS (SELECT year, abs(a_goals - b_goals) = 1 AS close, a_team, b_team, a_code, b_code FROM g
      WHERE a_code BETWEEN 1 AND 4 AND b_code BETWEEN 1 AND 4 AND a_team <> b_team
        AND a_goals IS NOT NULL AND b_goals IS NOT NULL),
s AS (SELECT year, close, a_team AS team_id, a_code AS code FROM k
      UNION ALL SELECT year, close, b_team, b_code FROM k)
SELECT team_id, year, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE close) AS BIGINT) AS one_goal_games,
       CAST(count(*) FILTER (WHERE close AND code IN (1, 4)) AS BIGINT) AS one_goal_wins,
       CAST(coalesce(sum(CASE WHEN close THEN CASE code WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2
                                                   ELSE 0 END END), 0) AS BIGINT)
         AS one_goal_points,
       count(*) FILTER (WHERE close) / count(*) AS one_goal_share
FROM s GROUP BY team_id, year"""

HOME_ADVANTAGE_SQL = f"""
WITH {_TWO_SIDED},
s AS (SELECT DISTINCT id, away_id, home_id FROM schedule WHERE away_id <> home_id),
t AS (SELECT DISTINCT id, league FROM teams),
k AS (SELECT g.year, s.home_id,
             CASE WHEN g.a_team = s.home_id THEN g.a_code ELSE g.b_code END AS hc,
             CASE WHEN g.a_team = s.home_id THEN g.b_code ELSE g.a_code END AS ac,
             CASE WHEN g.a_team = s.home_id THEN g.a_goals - g.b_goals
                  ELSE g.b_goals - g.a_goals END AS margin
      FROM g JOIN s ON s.id = g.game_id
      WHERE g.a_code BETWEEN 1 AND 4 AND g.b_code BETWEEN 1 AND 4
        AND g.a_goals IS NOT NULL AND g.b_goals IS NOT NULL
        AND ((g.a_team = s.home_id AND g.b_team = s.away_id)
             OR (g.b_team = s.home_id AND g.a_team = s.away_id))),
p AS (SELECT t.league, k.year, count(*) AS games,
             count(*) FILTER (WHERE hc IN (1, 4)) AS home_wins,
             sum(CASE hc WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS hp,
             sum(CASE ac WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS ap,
             avg(margin) AS home_goal_margin
      FROM k JOIN t ON t.id = k.home_id GROUP BY t.league, k.year)
SELECT league, year, CAST(games AS BIGINT) AS games, CAST(home_wins AS BIGINT) AS home_wins,
       home_wins / games AS home_win_share,
       CASE WHEN hp + ap > 0 THEN hp / (hp + ap) END AS home_points_share, home_goal_margin
FROM p"""
