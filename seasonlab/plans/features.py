"""Mid-season team features and the training set built from them.

Every team-season gets four features taken at a cutoff of ``n`` games: wins
and points over its first n results, goal margin over its first n paired
games, and the strength of its remaining schedule (the early wins of the
opponents it meets after its n-th game). Joined with the qualification label
they form the training set of the playoff model.

Games are ordered by game id (then row id), which follows season and page
order. Rows with the same id are copies and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import WIN, outcome_name, points_for
from seasonlab.operators.league import (appearances, game_bucket, kept_results,
                                        paired_rows)
from seasonlab.operators.sequence import distinct_by_key, first_n, number_within, ranked_once
from seasonlab.session import cut_lineage
from seasonlab.sources.csv import write_csv

CUTOFF = 41
EXCLUDED_SEASONS = (2013,)
CUTOFF_GRID = (10, 20, 30, 41, 50, 60)


def wins_points(results: DataFrame, teams: DataFrame, n: int = CUTOFF,
                excluded: Sequence[int] = EXCLUDED_SEASONS) -> DataFrame:
    """``(id, year, wins, points)`` over each team's first n kept results.

    Kept rows have a known team, an outcome code 1 to 4 and a season outside
    ``excluded``. Wins count code 1 only (regulation and overtime wins); a
    shootout win earns 2 points but is not counted as a win.
    """
    kept = kept_results(results, teams, excluded)
    early = first_n(kept, ["team_id", "year"], ["game_id", "id"], n, unique=["id"])
    return (early.groupBy("team_id", "year")
            .agg(F.count_if(F.col("points_id") == WIN).alias("wins"),
                 F.sum(points_for("points_id")).cast("bigint").alias("points"))
            .select(F.col("team_id").alias("id"), "year", "wins", "points"))


def counted_wins(results: DataFrame, teams: DataFrame, n: int = CUTOFF,
                 excluded: Sequence[int] = EXCLUDED_SEASONS) -> DataFrame:
    """Wins among the first n kept results, for team-seasons with at least one."""
    return wins_points(results, teams, n, excluded).where(F.col("wins") > 0)


def goal_diff(results: DataFrame, n: int = CUTOFF) -> DataFrame:
    """``(team_id, year, goal_diff)``: own minus opponent goals over each
    team's first n pairs of the season, ordered by game, row and opponent row.

    No season is excluded and the team need not be known. A pair with a NULL
    goal adds nothing; the sum is NULL when every pair has one.
    """
    # The join leaves a team's pairs scattered, where a top-n before the shuffle cuts
    # next to nothing, so they are sorted only after it.
    pairs = paired_rows(results).repartition("team_id", "year")
    early = first_n(pairs, ["team_id", "year"], ["game_id", "id", "opponent_row_id"], n,
                    unique=["id", "opponent_row_id"])
    return (early.groupBy("team_id", "year")
            .agg(F.sum((F.col("goals") - F.col("opponent_goals")).cast("bigint"))
                 .alias("goal_diff")))


def remaining_strength(schedule: DataFrame, teams: DataFrame, wins: DataFrame,
                       n: int = CUTOFF) -> DataFrame:
    """``(id, year, strength)``: the sum of the opponents' early wins over each
    team's games after its n-th.

    ``wins`` is a table ``(id, year, wins)``; appearances against an opponent
    without a row there are dropped before the games are numbered. Games
    without results (future games) count. The table of wins is small next to the
    appearances, so these are joined by hashing and sorted once, by team.
    """
    opp = wins.select(F.col("id").alias("opponent_id"), "year",
                      F.col("wins").alias("opponent_wins"))
    met = appearances(schedule, teams).join(opp.hint("shuffle_hash"), ["opponent_id", "year"])
    later = ranked_once(met, ["team_id", "year"], ["game_id"], "_rank").where(F.col("_rank") > F.lit(n))
    return (later.groupBy(F.col("team_id").alias("id"), "year")
            .agg(F.sum("opponent_wins").cast("bigint").alias("strength")))


def remaining_strength_counted(schedule: DataFrame, teams: DataFrame, results: DataFrame,
                               n: int = CUTOFF,
                               excluded: Sequence[int] = EXCLUDED_SEASONS) -> DataFrame:
    """Remaining strength where opponents without an early win have no wins
    value, so games against them vanish before the first n are dropped."""
    return remaining_strength(schedule, teams, counted_wins(results, teams, n, excluded), n)


def _features(teams: DataFrame, schedule: DataFrame, results: DataFrame, n: int,
              excluded: Sequence[int], season: int | None = None) -> DataFrame:
    gd = goal_diff(results, n).withColumnRenamed("team_id", "id")
    if season is not None:
        # The other side of a game may be filed under another season.
        gd, results, schedule = (rows.where(F.col("year") == season) for rows in (gd, results, schedule))
    wp = cut_lineage(wins_points(results, teams, n, excluded))     # for its own columns and for the strength
    st = remaining_strength(schedule, teams, wp, n)
    return (wp.join(gd, ["id", "year"]).join(st, ["id", "year"])
            .select("id", "year", "wins", "points", "goal_diff", "strength"))


def scoring_set(teams: DataFrame, schedule: DataFrame, results: DataFrame,
                n: int = CUTOFF, excluded: Sequence[int] = EXCLUDED_SEASONS,
                season: int | None = None) -> DataFrame:
    """The four features per team-season (of one season, if given) without the
    label, so that unlabelled and in-progress seasons can be scored."""
    return _features(teams, schedule, results, n, excluded, season)


def training_set(teams: DataFrame, schedule: DataFrame, results: DataFrame,
                 playoffs: DataFrame, n: int = CUTOFF,
                 excluded: Sequence[int] = EXCLUDED_SEASONS, ordered: bool = True) -> DataFrame:
    """One labelled row per team-season:
    ``(id, year, wins, points, goal_diff, strength, playoffs)``.

    A team-season missing from any feature or from the labels has no row; a
    team-season with two label rows gives a row per label. Ordered by year,
    then id, unless ``ordered`` is false.
    """
    labels = (distinct_by_key(playoffs, "id")
              .select(F.col("team_id").alias("id"), "year", "playoffs"))
    out = (_features(teams, schedule, results, n, excluded).join(labels, ["id", "year"])
           .select("id", "year", "wins", "points", "goal_diff", "strength", "playoffs"))
    return out.orderBy("year", "id") if ordered else out


def write_training_csv(training: DataFrame, path: str) -> None:
    """Writes the training set as CSV with a header; the part files follow
    the order of the input, so a year-then-id ordered set stays ordered."""
    write_csv(training, path)


def cutoff_feature_grid(teams: DataFrame, schedule: DataFrame, results: DataFrame,
                        playoffs: DataFrame, cutoffs: Sequence[int] = CUTOFF_GRID,
                        excluded: Sequence[int] = EXCLUDED_SEASONS) -> DataFrame:
    """The training set recomputed at several cutoffs, tagged with ``n``.

    Games are numbered once, up to the largest cutoff, and each group sums them
    per cutoff, so more cutoffs need no further reading or shuffling.
    """
    last, season = max(cutoffs), ["team_id", "year"]

    def upto(n: int, value: Column) -> Column:
        return F.sum(F.when(F.col("_pos") <= n, value)).cast("bigint")

    early = first_n(kept_results(results, teams, excluded), season, ["game_id", "id"], last, ["id"], "_pos")
    won = (F.col("points_id") == WIN).cast("int")
    earned = early.groupBy(*season).agg(*[upto(n, value).alias(f"{name}{n}") for n in cutoffs
                                          for name, value in (("wins", won), ("points", points_for("points_id")))])
    pairs = first_n(paired_rows(results), season, ["game_id", "id", "opponent_row_id"], last,
                    ["id", "opponent_row_id"], "_pos")
    margins = pairs.groupBy(*season).agg(
        *[upto(n, F.col("goals") - F.col("opponent_goals")).alias(f"diff{n}") for n in cutoffs])

    opponents = earned.select(F.col("team_id").alias("opponent_id"), "year", *[F.col(f"wins{n}").alias(f"met{n}") for n in cutoffs])
    met = appearances(distinct_by_key(schedule, "id"), teams).join(opponents, ["opponent_id", "year"])
    total = met.groupBy(*season).agg(F.count("*").alias("_games"), *[F.sum(f"met{n}").alias(f"all{n}") for n in cutoffs])
    head = first_n(met, season, ["game_id"], last, position="_pos").groupBy(*season).agg(
        *[upto(n, F.col(f"met{n}")).alias(f"head{n}") for n in cutoffs])

    labels = distinct_by_key(playoffs, "id").select("team_id", "year", "playoffs")
    rows = earned.join(margins, season).join(total, season).join(head, season).join(labels, season)
    per_cutoff = F.array(*[F.struct(
        F.lit(n).cast("int").alias("n"), F.col(f"wins{n}").alias("wins"), F.col(f"points{n}").alias("points"),
        F.col(f"diff{n}").alias("goal_diff"), (F.col(f"all{n}") - F.col(f"head{n}")).alias("strength")) for n in cutoffs])
    return rows.select("team_id", "year", "playoffs", "_games", F.inline(per_cutoff)).where("_games > n").select(
        "n", F.col("team_id").alias("id"), "year", "wins", "points", "goal_diff", "strength", "playoffs")


def results_with_points(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Each known result row with the team nickname, outcome name and points."""
    names = distinct_by_key(teams, "id").select(F.col("id").alias("team_id"), "team")
    kept = kept_results(distinct_by_key(results, "id"), None)
    return (kept.join(names, "team_id")
            .select("id", "game_id", "year", "team_id", "team", "goals",
                    outcome_name("points_id").alias("result"),
                    points_for("points_id").cast("int").alias("points")))


def number_team_games(results: DataFrame) -> DataFrame:
    """Position of each result row within its team's season, by game then id."""
    rows = results.select("id", "team_id", "year", "game_id")
    return (number_within(rows, ["team_id", "year"], ["game_id", "id"], game_bucket(),
                          name="game_no", copies=True)
            .select("id", "team_id", "year", "game_id", "game_no"))


def midseason_cutoff(schedule: DataFrame, n: int = CUTOFF) -> DataFrame:
    """Per team-season: scheduled games, how many fall before and after the
    cutoff, and the id of the n-th game (NULL with fewer than n games)."""
    app = appearances(distinct_by_key(schedule, "id")).select("game_id", "year", "team_id")
    total = app.groupBy("team_id", "year").agg(F.count(F.lit(1)).alias("games"))
    head = (first_n(app, ["team_id", "year"], ["game_id"], n)
            .groupBy("team_id", "year").agg(F.max("game_id").alias("_last")))
    first = F.least(F.col("games"), F.lit(n)).cast("bigint")
    return (total.join(head, ["team_id", "year"])
            .select("team_id", "year", "games", first.alias("first_n"),
                    (F.col("games") - first).alias("after_n"),
                    F.when(F.col("games") >= F.lit(n), F.col("_last")).alias("cutoff_game_id")))


def opponent_pairs(results: DataFrame) -> DataFrame:
    """Each result row next to every other row of its game, with the margin."""
    pairs = paired_rows(distinct_by_key(results, "id"))
    return pairs.select("id", "opponent_row_id", "game_id", "year", "team_id", "goals",
                        "opponent_id", "opponent_goals",
                        (F.col("goals") - F.col("opponent_goals")).alias("margin"))


def team_appearances(schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per scheduled game and participating known team."""
    return appearances(distinct_by_key(schedule, "id"), teams)


FEATURE_COLUMNS = ("wins", "points", "goal_diff", "strength")


def feature_drift(feature_rows: DataFrame,
                  columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per season and feature: values, mean, sample standard deviation, range,
    and ``shift``, the distance of the season's mean from the mean over all
    seasons in all-season standard deviations.

    Fed with the scoring set it shows whether the in-progress season still
    looks like the seasons the model was trained on. One aggregation per
    (season, feature) keeps the value count and sums; the all-season figures
    are pooled from those sums with a window over the small per-season table,
    so the feature plan runs once.
    """
    long = (feature_rows.select("year", *[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot(["year"], list(columns), "feature", "value"))
    per_season = long.groupBy("year", "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.sum("value").alias("_s1"),
        F.sum(F.col("value") * F.col("value")).alias("_s2"))
    every = Window.partitionBy("feature")
    n_all, s1_all, s2_all = (F.sum("n").over(every), F.sum("_s1").over(every),
                             F.sum("_s2").over(every))
    pooled_mean = s1_all / n_all
    pooled_var = F.when(n_all > 1, (s2_all - s1_all * s1_all / n_all) / (n_all - 1))
    pooled_std = F.sqrt(F.greatest(pooled_var, F.lit(0.0)))
    return per_season.select(
        "year", "feature", "n", "mean", "std", "min", "max",
        F.when(pooled_std > 0, (F.col("mean") - pooled_mean) / pooled_std).alias("shift"))


# Reference SQL (DuckDB) stating each result above over the raw tables.
_DEDUPED = """
r AS (SELECT DISTINCT * FROM results),
s AS (SELECT DISTINCT * FROM schedule),
t AS (SELECT DISTINCT id FROM teams)"""

_WINS_CTE = """
kept AS (SELECT * FROM r WHERE points_id BETWEEN 1 AND 4 AND year NOT IN ({excluded})
         AND team_id IN (SELECT id FROM t)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY team_id, year ORDER BY game_id, id) AS rn
             FROM kept),
wins AS (SELECT team_id AS id, year,
                CAST(count(*) FILTER (WHERE points_id = 1) AS BIGINT) AS wins,
                CAST(sum(CASE points_id WHEN 1 THEN 2 WHEN 2 THEN 0 WHEN 3 THEN 1 WHEN 4 THEN 2 END)
                     AS BIGINT) AS points
         FROM numbered WHERE rn <= {n} GROUP BY team_id, year)"""

_GOAL_DIFF_CTE = """
pairs AS (SELECT a.team_id, a.year, a.game_id, a.id, b.id AS oid, a.goals - b.goals AS diff
          FROM r a JOIN r b ON a.game_id = b.game_id AND a.id <> b.id),
pn AS (SELECT *, row_number() OVER (PARTITION BY team_id, year ORDER BY game_id, id, oid) AS rn
       FROM pairs),
gd AS (SELECT team_id, year, CAST(sum(diff) AS BIGINT) AS goal_diff FROM pn WHERE rn <= {n}
       GROUP BY team_id, year)"""

_STRENGTH_CTE = """
app0 AS (SELECT s.id AS game_id, s.year, s.away_id, s.home_id,
                unnest([s.away_id, s.home_id]) AS team_id FROM s),
app AS (SELECT DISTINCT game_id, year, team_id,
               CASE WHEN team_id = away_id THEN home_id ELSE away_id END AS opponent_id
        FROM app0 WHERE team_id IN (SELECT id FROM t)),
met AS (SELECT app.*, {wins_table}.wins AS ow FROM app JOIN {wins_table}
        ON {wins_table}.id = app.opponent_id AND {wins_table}.year = app.year),
mn AS (SELECT *, row_number() OVER (PARTITION BY team_id, year ORDER BY game_id) AS rn FROM met),
strength AS (SELECT team_id AS id, year, CAST(sum(ow) AS BIGINT) AS strength FROM mn
             WHERE rn > {n} GROUP BY team_id, year)"""


def _sql(*ctes: str, select: str, n: int = CUTOFF,
         excluded: Sequence[int] = EXCLUDED_SEASONS, wins_table: str = "wins") -> str:
    body = ",".join(ctes).format(n=n, excluded=", ".join(str(y) for y in excluded),
                                 wins_table=wins_table)
    return f"WITH {body}\n{select}"


WINS_POINTS_SQL = _sql(_DEDUPED, _WINS_CTE, select="SELECT * FROM wins")

GOAL_DIFF_SQL = _sql(_DEDUPED, _GOAL_DIFF_CTE, select="SELECT * FROM gd")

REMAINING_STRENGTH_SQL = _sql(_DEDUPED, _WINS_CTE, _STRENGTH_CTE,
                              select="SELECT * FROM strength")

REMAINING_STRENGTH_COUNTED_SQL = _sql(
    _DEDUPED, _WINS_CTE, "\ncwins AS (SELECT * FROM wins WHERE wins > 0)", _STRENGTH_CTE,
    select="SELECT * FROM strength", wins_table="cwins")

SCORING_SET_SQL = _sql(
    _DEDUPED, _WINS_CTE, _GOAL_DIFF_CTE, _STRENGTH_CTE,
    select="""SELECT wins.id, wins.year, wins.wins, wins.points, gd.goal_diff, strength.strength
FROM wins JOIN gd ON gd.team_id = wins.id AND gd.year = wins.year
JOIN strength ON strength.id = wins.id AND strength.year = wins.year""")

TRAINING_SET_SQL = _sql(
    _DEDUPED, _WINS_CTE, _GOAL_DIFF_CTE, _STRENGTH_CTE,
    "\np AS (SELECT DISTINCT * FROM playoffs)",
    select="""SELECT wins.id, wins.year, wins.wins, wins.points, gd.goal_diff, strength.strength,
       p.playoffs
FROM wins JOIN gd ON gd.team_id = wins.id AND gd.year = wins.year
JOIN strength ON strength.id = wins.id AND strength.year = wins.year
JOIN p ON p.team_id = wins.id AND p.year = wins.year
ORDER BY wins.year, wins.id""")

RESULTS_WITH_POINTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results), t AS (SELECT DISTINCT id, team FROM teams)
SELECT r.id, r.game_id, r.year, r.team_id, t.team, r.goals,
       CASE r.points_id WHEN 1 THEN 'W' WHEN 2 THEN 'L' WHEN 3 THEN 'OTL' WHEN 4 THEN 'SOW' END
         AS result,
       CAST(CASE r.points_id WHEN 1 THEN 2 WHEN 2 THEN 0 WHEN 3 THEN 1 WHEN 4 THEN 2 END AS INT)
         AS points
FROM r JOIN t ON t.id = r.team_id WHERE r.points_id BETWEEN 1 AND 4"""

NUMBER_TEAM_GAMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM results)
SELECT id, team_id, year, game_id,
       CAST(row_number() OVER (PARTITION BY team_id, year ORDER BY game_id, id) AS INT) AS game_no
FROM r"""

MIDSEASON_CUTOFF_SQL = """
WITH s AS (SELECT DISTINCT * FROM schedule),
app AS (SELECT DISTINCT s.id AS game_id, s.year, unnest([s.away_id, s.home_id]) AS team_id FROM s),
num AS (SELECT *, row_number() OVER (PARTITION BY team_id, year ORDER BY game_id) AS rn FROM app)
SELECT team_id, year, CAST(count(*) AS BIGINT) AS games,
       CAST(least(count(*), 41) AS BIGINT) AS first_n,
       CAST(count(*) - least(count(*), 41) AS BIGINT) AS after_n,
       max(CASE WHEN rn = 41 THEN game_id END) AS cutoff_game_id
FROM num GROUP BY team_id, year"""

OPPONENT_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results)
SELECT a.id, b.id AS opponent_row_id, a.game_id, a.year, a.team_id, a.goals,
       b.team_id AS opponent_id, b.goals AS opponent_goals, a.goals - b.goals AS margin
FROM r a JOIN r b ON a.game_id = b.game_id AND a.id <> b.id"""

TEAM_APPEARANCES_SQL = """
WITH s AS (SELECT DISTINCT * FROM schedule), t AS (SELECT DISTINCT id FROM teams),
app AS (SELECT DISTINCT s.id AS game_id, s.year, s.away_id, s.home_id,
               unnest([s.away_id, s.home_id]) AS team_id FROM s)
SELECT game_id, year, team_id,
       CASE WHEN team_id = away_id THEN home_id ELSE away_id END AS opponent_id,
       team_id = home_id AS is_home
FROM app WHERE team_id IN (SELECT id FROM t)"""

FEATURE_DRIFT_SQL = _sql(
    _DEDUPED, _WINS_CTE, _GOAL_DIFF_CTE, _STRENGTH_CTE,
    """
f AS (SELECT wins.year, CAST(wins.wins AS DOUBLE) AS wins, CAST(wins.points AS DOUBLE) AS points,
             CAST(gd.goal_diff AS DOUBLE) AS goal_diff, CAST(strength.strength AS DOUBLE) AS strength
      FROM wins JOIN gd ON gd.team_id = wins.id AND gd.year = wins.year
      JOIN strength ON strength.id = wins.id AND strength.year = wins.year),
l AS (SELECT year, 'wins' AS feature, wins AS value FROM f
      UNION ALL SELECT year, 'points', points FROM f
      UNION ALL SELECT year, 'goal_diff', goal_diff FROM f
      UNION ALL SELECT year, 'strength', strength FROM f),
ps AS (SELECT year, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
              min(value) AS min, max(value) AS max FROM l GROUP BY year, feature),
al AS (SELECT feature, avg(value) AS m, stddev_samp(value) AS sd FROM l GROUP BY feature)""",
    select="""SELECT ps.year, ps.feature, CAST(ps.n AS BIGINT) AS n, ps.mean, ps.std, ps.min, ps.max,
       CASE WHEN al.sd > 0 THEN (ps.mean - al.m) / al.sd END AS shift
FROM ps JOIN al ON al.feature = ps.feature""")
