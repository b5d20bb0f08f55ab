"""Validation jobs over the league export tables.

Relational constraints that a parquet table does not enforce (NOT NULL,
primary and foreign keys, column widths) are checked here as jobs that return
the violations. Every check is an aggregate or an anti join; none collects
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import VALID_CODES, points_or_zero
from seasonlab.functions.text import is_digits, trimmed
from seasonlab.operators.sequence import distinct_by_key

# Declared columns of the four league export tables.
LEAGUE_COLUMNS = {
    "teams": ("id", "team", "full_name", "league"),
    "schedule": ("id", "year", "away_id", "home_id"),
    "results": ("id", "game_id", "year", "team_id", "goals", "points_id"),
    "playoffs": ("id", "team_id", "year", "playoffs"),
}

# Foreign keys: (child table, column, parent table); the outcome codes are
# checked against the outcome table.
FOREIGN_KEYS = (
    ("playoffs", "team_id", "teams"),
    ("schedule", "away_id", "teams"),
    ("schedule", "home_id", "teams"),
    ("results", "team_id", "teams"),
    ("results", "game_id", "schedule"),
    ("results", "points_id", "points"),
)

MAX_TEXT = 255


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, nulls)`` for every declared column, zeros
    included. One aggregate pass per table."""
    parts = []
    for name, cols in LEAGUE_COLUMNS.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols]))
        parts.append(counts.select(stacked.alias("s")).select(
            F.lit(name).alias("table_name"), "s.column_name", "s.nulls"))
    return _union(parts)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, occurrences, distinct_rows)`` for ids held by more
    than one row. Whole rows are grouped first (NULLs group together), then
    grouped again by id; both steps aggregate map-side before shuffling."""
    parts = []
    for name, cols in LEAGUE_COLUMNS.items():
        rows = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(rows.groupBy("id")
                     .agg(F.sum("_copies").alias("occurrences"),
                          F.count(F.lit(1)).alias("distinct_rows"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), "id", "occurrences",
                             "distinct_rows"))
    return _union(parts)


def orphan_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, rows)`` for foreign-key values with
    no parent row. Child values are counted first, so the anti join sees one
    row per distinct value."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        values = (tables[child].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        if parent == "points":
            orphans = values.where(~F.col("value").isin(*VALID_CODES))
        else:
            keys = tables[parent].select(F.col("id").alias("value")).where(
                F.col("value").isNotNull())
            orphans = values.join(keys, "value", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(col).alias("column_name"),
                                    F.col("value").cast("bigint").alias("value"), "rows"))
    return _union(parts)


def _not_integer_text(c: str):
    t = trimmed(c)
    return F.col(c).isNotNull() & (t != F.lit("")) & ~is_digits(t)


def type_violations(teams: DataFrame, game_feed: DataFrame) -> DataFrame:
    """``(table_name, column_name, row_key, value)`` for each text value that
    cannot be stored as declared: names over 255 characters and scores that
    are neither empty nor digits after trimming spaces."""
    parts = []
    for col in ("team", "full_name"):
        parts.append(teams.where(F.char_length(col) > MAX_TEXT).select(
            F.lit("teams").alias("table_name"), F.lit(col).alias("column_name"),
            F.col("id").alias("row_key"), F.col(col).alias("value")))
    for col in ("away", "home"):
        parts.append(game_feed.where(F.char_length(col) > MAX_TEXT).select(
            F.lit("game_feed").alias("table_name"), F.lit(col).alias("column_name"),
            F.col("feed_seq").alias("row_key"), F.col(col).alias("value")))
    for col in ("away_goals", "home_goals"):
        parts.append(game_feed.where(_not_integer_text(col)).select(
            F.lit("game_feed").alias("table_name"), F.lit(col).alias("column_name"),
            F.col("feed_seq").alias("row_key"), F.col(col).alias("value")))
    return _union(parts)


def team_nickname_collisions(teams: DataFrame) -> DataFrame:
    """``(team, teams, leagues, same_league)`` for nicknames held by several
    distinct team ids; rows with equal id are copies and count once."""
    per_league = (teams.where(F.col("team").isNotNull())
                  .select("team", "league", "id").distinct()
                  .groupBy("team", "league").agg(F.count(F.lit(1)).alias("_ids")))
    return (per_league.groupBy("team")
            .agg(F.sum("_ids").alias("teams"), F.count(F.lit(1)).alias("leagues"),
                 (F.max("_ids") >= 2).alias("same_league"))
            .where(F.col("teams") > 1))


def game_result_consistency(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Per game with result rows: the row count, whether the game is in the
    schedule, whether its teams are the scheduled sides, and whether the two
    scored rows carry the outcome codes their goals give."""
    r = distinct_by_key(results, "id")
    scored = F.when(F.col("goals").isNotNull(), F.struct("goals", "id", "points_id"))
    per_game = r.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.array_sort(F.collect_set("team_id")).alias("_teams"),
        F.count("goals").alias("_scored"),
        F.min(scored).alias("_lo"), F.max(scored).alias("_hi"))
    games = distinct_by_key(schedule, "id").select(
        F.col("id").alias("game_id"),
        F.array_sort(F.array_distinct(F.array("away_id", "home_id"))).alias("_sides"),
        F.lit(True).alias("_in"))
    lo, hi = F.col("_lo.points_id"), F.col("_hi.points_id")
    tie = F.col("_lo.goals") == F.col("_hi.goals")
    pair_ok = F.when(tie, ((lo == 2) & (hi == 2)) | ((lo == 3) & (hi == 3))).otherwise(
        ((hi == 1) & lo.isin(2, 3)) | ((hi == 4) & (lo == 2)))
    return (per_game.join(games, "game_id", "left")
            .select("game_id", "result_rows",
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_schedule"),
                    F.when(F.col("_in"), F.col("_teams") == F.col("_sides")).alias("teams_match"),
                    F.when(F.col("_scored") == 2, pair_ok).alias("outcomes_match")))


def season_points(results: DataFrame) -> DataFrame:
    """``(team_id, year, points)``: 2 for codes 1 and 4, 1 for code 3, else 0,
    over rows that are distinct by id."""
    return (distinct_by_key(results, "id").groupBy("team_id", "year")
            .agg(F.sum(points_or_zero("points_id")).cast("bigint").alias("points")))


def labelled_points(teams: DataFrame, results: DataFrame, playoffs: DataFrame) -> DataFrame:
    """``team_id, year, playoffs, league, points``: each distinct label of a
    known team with the team's final points (0 without results)."""
    league = distinct_by_key(teams, "id").select(F.col("id").alias("team_id"), "league")
    return (distinct_by_key(playoffs, "id").select("team_id", "year", "playoffs").distinct()
            .join(league, "team_id")
            .join(season_points(results), ["team_id", "year"], "left")
            .withColumn("points", F.coalesce("points", F.lit(0))))


def qualification_cutline(teams: DataFrame, results: DataFrame,
                          playoffs: DataFrame) -> DataFrame:
    """Per league-season with labels: labelled and qualified teams, the
    fewest final points that qualified, the most that did not, and whether
    the line is clean (every qualifier has more points than every
    non-qualifier; true when either side is empty). Tiny groups of
    team-seasons, aggregated with a map-side partial step."""
    labels = labelled_points(teams, results, playoffs)
    qualified = F.col("playoffs") == 1
    out = labels.groupBy("league", "year").agg(
        F.countDistinct("team_id").alias("teams"),
        F.countDistinct(F.when(qualified, F.col("team_id"))).alias("qualified"),
        F.min(F.when(qualified, F.col("points"))).alias("lowest_qualifier_points"),
        F.max(F.when(~qualified, F.col("points"))).alias("highest_other_points"))
    return out.withColumn(
        "clean", F.coalesce(F.col("lowest_qualifier_points") > F.col("highest_other_points"),
                            F.lit(True)))


def playoff_label_audit(teams: DataFrame, results: DataFrame, playoffs: DataFrame) -> DataFrame:
    """Per league-season with labels: labelled teams, qualified teams, and the
    number of (qualified, unqualified) pairs where the unqualified team has
    strictly more points.

    Pairs are counted without forming them: labels are counted per points
    value, and a running sum over the points values of a league-season gives,
    for each value, how many unqualified teams have more.
    """
    labels = labelled_points(teams, results, playoffs)
    per_value = labels.groupBy("league", "year", "points").agg(
        F.count_if(F.col("playoffs") == 1).alias("_q"),
        F.count_if(F.col("playoffs") != 1).alias("_u"))
    higher = Window.partitionBy("league", "year").orderBy(F.col("points").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    conflicts = (per_value.withColumn("_above", F.coalesce(F.sum("_u").over(higher), F.lit(0)))
                 .groupBy("league", "year")
                 .agg(F.sum(F.col("_q") * F.col("_above")).cast("bigint").alias("conflicts")))
    counts = labels.groupBy("league", "year").agg(
        F.countDistinct("team_id").alias("teams"),
        F.countDistinct(F.when(F.col("playoffs") == 1, F.col("team_id"))).alias("qualified"))
    return counts.join(conflicts, ["league", "year"]).select(
        "league", "year", "teams", "qualified", "conflicts")


def schedule_results_gap(schedule: DataFrame, results: DataFrame,
                         playoffs: DataFrame) -> DataFrame:
    """Per season: scheduled games, how many of them have result rows, how
    many have none, and how many games named by result rows are missing from
    the schedule.

    A season is finished when some team-season of it carries a qualification
    label. In a finished season every scheduled game should have results, so
    ``missing_results`` there is lost data; in the season in progress it is
    the games still to play. A game's season is its scheduled year (the
    smallest if copies disagree), else the smallest year of its result rows.
    Rows without a game id are left to ``null_violations``. Schedule and
    result rows are reduced to one row per game in a single aggregation with
    a map-side partial step; a game has a handful of rows, so no key is hot.
    """
    sched = schedule.where(F.col("id").isNotNull()).select(
        F.col("id").alias("game_id"), F.col("year").alias("_s_year"),
        F.lit(None).cast("int").alias("_r_year"), F.lit(1).alias("_s"), F.lit(0).alias("_r"))
    res = results.where(F.col("game_id").isNotNull()).select(
        "game_id", F.lit(None).cast("int").alias("_s_year"), F.col("year").alias("_r_year"),
        F.lit(0).alias("_s"), F.lit(1).alias("_r"))
    per_game = sched.unionByName(res).groupBy("game_id").agg(
        F.min("_s_year").alias("_s_year"), F.min("_r_year").alias("_r_year"),
        F.max("_s").alias("_s"), F.max("_r").alias("_r"))
    scheduled, has_results = F.col("_s") == 1, F.col("_r") == 1
    per_season = (per_game
                  .withColumn("year", F.when(scheduled, F.col("_s_year")).otherwise(F.col("_r_year")))
                  .groupBy("year").agg(
                      F.count_if(scheduled).alias("scheduled_games"),
                      F.count_if(scheduled & has_results).alias("games_with_results"),
                      F.count_if(scheduled & ~has_results).alias("missing_results"),
                      F.count_if(~scheduled).alias("unscheduled_games")))
    labelled = playoffs.select("year").distinct().withColumn("_finished", F.lit(True))
    return per_season.join(labelled, "year", "left").select(
        "year", F.coalesce(F.col("_finished"), F.lit(False)).alias("finished"),
        "scheduled_games", "games_with_results", "missing_results", "unscheduled_games")


NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {t}"
    for t, cols in LEAGUE_COLUMNS.items() for c in cols)

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, CAST(sum(k) AS BIGINT) AS occurrences, "
    f"CAST(count(*) AS BIGINT) AS distinct_rows FROM "
    f"(SELECT {', '.join(cols)}, count(*) AS k FROM {t} GROUP BY ALL) "
    f"GROUP BY id HAVING sum(k) > 1"
    for t, cols in LEAGUE_COLUMNS.items())

ORPHAN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS BIGINT) AS value, "
     f"CAST(count(*) AS BIGINT) AS rows FROM {c} WHERE {col} IS NOT NULL AND "
     + (f"{col} NOT IN (1, 2, 3, 4)" if p == "points"
        else f"{col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)")
     + f" GROUP BY {col}")
    for c, col, p in FOREIGN_KEYS)

TYPE_VIOLATIONS_SQL = """
SELECT 'teams' AS table_name, 'team' AS column_name, id AS row_key, team AS value
FROM teams WHERE length(team) > 255
UNION ALL SELECT 'teams', 'full_name', id, full_name FROM teams WHERE length(full_name) > 255
UNION ALL SELECT 'game_feed', 'away', feed_seq, away FROM game_feed WHERE length(away) > 255
UNION ALL SELECT 'game_feed', 'home', feed_seq, home FROM game_feed WHERE length(home) > 255
UNION ALL SELECT 'game_feed', 'away_goals', feed_seq, away_goals FROM game_feed
  WHERE away_goals IS NOT NULL AND trim(away_goals, ' ') <> ''
    AND NOT regexp_full_match(trim(away_goals, ' '), '[0-9]+')
UNION ALL SELECT 'game_feed', 'home_goals', feed_seq, home_goals FROM game_feed
  WHERE home_goals IS NOT NULL AND trim(home_goals, ' ') <> ''
    AND NOT regexp_full_match(trim(home_goals, ' '), '[0-9]+')"""

TEAM_NICKNAME_COLLISIONS_SQL = """
WITH t AS (SELECT DISTINCT team, league, id FROM teams WHERE team IS NOT NULL),
pl AS (SELECT team, league, count(*) AS k FROM t GROUP BY team, league)
SELECT team, CAST(sum(k) AS BIGINT) AS teams, CAST(count(*) AS BIGINT) AS leagues,
       max(k) >= 2 AS same_league
FROM pl GROUP BY team HAVING sum(k) > 1"""

GAME_RESULT_CONSISTENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM results), s AS (SELECT DISTINCT * FROM schedule),
g AS (SELECT game_id, count(*) AS result_rows, list_sort(list_distinct(list(team_id))) AS teams,
             count(goals) AS scored,
             min({'goals': goals, 'id': id, 'code': points_id}) FILTER (WHERE goals IS NOT NULL) AS lo,
             max({'goals': goals, 'id': id, 'code': points_id}) FILTER (WHERE goals IS NOT NULL) AS hi
      FROM r GROUP BY game_id)
SELECT g.game_id, CAST(g.result_rows AS BIGINT) AS result_rows, s.id IS NOT NULL AS in_schedule,
       CASE WHEN s.id IS NOT NULL THEN g.teams = list_sort(list_distinct([s.away_id, s.home_id])) END
         AS teams_match,
       CASE WHEN g.scored = 2 THEN
         CASE WHEN g.lo.goals = g.hi.goals
              THEN (g.lo.code = 2 AND g.hi.code = 2) OR (g.lo.code = 3 AND g.hi.code = 3)
              ELSE (g.hi.code = 1 AND g.lo.code IN (2, 3)) OR (g.hi.code = 4 AND g.lo.code = 2)
         END END AS outcomes_match
FROM g LEFT JOIN s ON s.id = g.game_id"""

PLAYOFF_LABEL_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT id, league FROM teams), r AS (SELECT DISTINCT * FROM results),
p AS (SELECT DISTINCT team_id, year, playoffs FROM (SELECT DISTINCT * FROM playoffs)),
pts AS (SELECT team_id, year, sum(CASE WHEN points_id IN (1, 4) THEN 2
                                       WHEN points_id = 3 THEN 1 ELSE 0 END) AS points
        FROM r GROUP BY team_id, year),
l AS (SELECT t.league, p.year, p.team_id, p.playoffs, coalesce(pts.points, 0) AS points
      FROM p JOIN t ON t.id = p.team_id
      LEFT JOIN pts ON pts.team_id = p.team_id AND pts.year = p.year),
c AS (SELECT q.league, q.year, count(*) AS conflicts FROM l q JOIN l u
      ON q.league = u.league AND q.year = u.year AND q.playoffs = 1 AND u.playoffs <> 1
         AND u.points > q.points GROUP BY q.league, q.year)
SELECT l.league, l.year, CAST(count(DISTINCT l.team_id) AS BIGINT) AS teams,
       CAST(count(DISTINCT l.team_id) FILTER (WHERE l.playoffs = 1) AS BIGINT) AS qualified,
       CAST(coalesce(max(c.conflicts), 0) AS BIGINT) AS conflicts
FROM l LEFT JOIN c ON c.league = l.league AND c.year = l.year
GROUP BY l.league, l.year"""

SCHEDULE_RESULTS_GAP_SQL = """
WITH u AS (SELECT id AS game_id, year AS s_year, NULL::INT AS r_year, 1 AS s, 0 AS r
           FROM schedule WHERE id IS NOT NULL
           UNION ALL
           SELECT game_id, NULL::INT, year, 0, 1 FROM results WHERE game_id IS NOT NULL),
g AS (SELECT game_id, min(s_year) AS s_year, min(r_year) AS r_year, max(s) AS s, max(r) AS r
      FROM u GROUP BY game_id),
y AS (SELECT CASE WHEN s = 1 THEN s_year ELSE r_year END AS year,
             CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS scheduled_games,
             CAST(count(*) FILTER (WHERE s = 1 AND r = 1) AS BIGINT) AS games_with_results,
             CAST(count(*) FILTER (WHERE s = 1 AND r = 0) AS BIGINT) AS missing_results,
             CAST(count(*) FILTER (WHERE s = 0) AS BIGINT) AS unscheduled_games
      FROM g GROUP BY 1)
SELECT y.year, coalesce(y.year IN (SELECT year FROM playoffs WHERE year IS NOT NULL), false)
         AS finished,
       scheduled_games, games_with_results, missing_results, unscheduled_games
FROM y"""

QUALIFICATION_CUTLINE_SQL = """
WITH t AS (SELECT DISTINCT id, league FROM teams),
p AS (SELECT DISTINCT team_id, year, playoffs FROM (SELECT DISTINCT * FROM playoffs)),
pts AS (SELECT team_id, year,
               sum(CASE points_id WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE 0 END) AS points
        FROM (SELECT DISTINCT * FROM results) GROUP BY team_id, year),
l AS (SELECT t.league, p.year, p.team_id, p.playoffs, coalesce(pts.points, 0) AS points
      FROM p JOIN t ON t.id = p.team_id
      LEFT JOIN pts ON pts.team_id = p.team_id AND pts.year = p.year)
SELECT league, year, CAST(count(DISTINCT team_id) AS BIGINT) AS teams,
       CAST(count(DISTINCT team_id) FILTER (WHERE playoffs = 1) AS BIGINT) AS qualified,
       CAST(min(points) FILTER (WHERE playoffs = 1) AS BIGINT) AS lowest_qualifier_points,
       CAST(max(points) FILTER (WHERE playoffs <> 1) AS BIGINT) AS highest_other_points,
       coalesce(min(points) FILTER (WHERE playoffs = 1) > max(points) FILTER (WHERE playoffs <> 1),
                true) AS clean
FROM l GROUP BY league, year"""
