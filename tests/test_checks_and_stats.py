"""Validation and season statistics against their reference SQL."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from seasonlab.plans import standings, validation
from seasonlab.sources.tables import League, read_table

from league_helpers import assert_same, duck, rows_of

CASES = [
    ("null_violations", lambda s, d: validation.null_violations(League.read(s, d).tables()),
     validation.NULL_VIOLATIONS_SQL),
    ("key_violations", lambda s, d: validation.key_violations(League.read(s, d).tables()),
     validation.KEY_VIOLATIONS_SQL),
    ("orphan_violations", lambda s, d: validation.orphan_violations(League.read(s, d).tables()),
     validation.ORPHAN_VIOLATIONS_SQL),
    ("type_violations", lambda s, d: validation.type_violations(
        read_table(s, d, "teams"), read_table(s, d, "game_feed")), validation.TYPE_VIOLATIONS_SQL),
    ("team_nickname_collisions",
     lambda s, d: validation.team_nickname_collisions(read_table(s, d, "teams")),
     validation.TEAM_NICKNAME_COLLISIONS_SQL),
    ("game_result_consistency", lambda s, d: validation.game_result_consistency(
        League.read(s, d).schedule, League.read(s, d).results),
     validation.GAME_RESULT_CONSISTENCY_SQL),
    ("playoff_label_audit", lambda s, d: validation.playoff_label_audit(
        League.read(s, d).teams, League.read(s, d).results, League.read(s, d).playoffs),
     validation.PLAYOFF_LABEL_AUDIT_SQL),
    ("schedule_results_gap", lambda s, d: validation.schedule_results_gap(
        League.read(s, d).schedule, League.read(s, d).results, League.read(s, d).playoffs),
     validation.SCHEDULE_RESULTS_GAP_SQL),
    ("qualification_cutline", lambda s, d: validation.qualification_cutline(
        League.read(s, d).teams, League.read(s, d).results, League.read(s, d).playoffs),
     validation.QUALIFICATION_CUTLINE_SQL),
    ("season_standings", lambda s, d: standings.season_standings(
        League.read(s, d).results, League.read(s, d).teams), standings.SEASON_STANDINGS_SQL),
    ("head_to_head", lambda s, d: standings.head_to_head(League.read(s, d).results),
     standings.HEAD_TO_HEAD_SQL),
    ("home_away_splits", lambda s, d: standings.home_away_splits(
        League.read(s, d).schedule, League.read(s, d).results), standings.HOME_AWAY_SPLITS_SQL),
    ("overtime_share", lambda s, d: standings.overtime_share(League.read(s, d).results),
     standings.OVERTIME_SHARE_SQL),
    ("top_scorelines", lambda s, d: standings.top_scorelines(League.read(s, d).results),
     standings.TOP_SCORELINES_SQL),
    ("points_pace", lambda s, d: standings.points_pace(
        League.read(s, d).schedule, League.read(s, d).results), standings.POINTS_PACE_SQL),
    ("full_season_strength", lambda s, d: standings.full_season_strength(
        League.read(s, d).schedule, League.read(s, d).results),
     standings.FULL_SEASON_STRENGTH_SQL),
    ("rolling_form", lambda s, d: standings.rolling_form(League.read(s, d).results),
     standings.ROLLING_FORM_SQL),
    ("win_streaks", lambda s, d: standings.win_streaks(League.read(s, d).results),
     standings.WIN_STREAKS_SQL),
    ("home_advantage", lambda s, d: standings.home_advantage(
        League.read(s, d).schedule, League.read(s, d).results, League.read(s, d).teams),
     standings.HOME_ADVANTAGE_SQL),
    ("one_goal_games", lambda s, d: standings.one_goal_games(League.read(s, d).results),
     standings.ONE_GOAL_GAMES_SQL),
    ("pythagorean_standings", lambda s, d: standings.pythagorean_standings(
        League.read(s, d).results, League.read(s, d).teams),
     standings.PYTHAGOREAN_STANDINGS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, build, sql):
    assert_same(build(spark, sf_odd), duck(sf_odd), sql)


def test_rolling_form_with_small_buckets_matches(spark, sf_odd):
    """Bucket width only splits work: a tiny width gives the same numbers."""
    from seasonlab.operators import league
    old = league.GAME_BUCKET_WIDTH
    try:
        lg = League.read(spark, sf_odd)
        base = rows_of(standings.rolling_form(lg.results))
        league_bucket = league.game_bucket
        standings.game_bucket = lambda col="game_id": league_bucket(col, 7)
        small = rows_of(standings.rolling_form(lg.results))
    finally:
        standings.game_bucket = league.game_bucket
        league.GAME_BUCKET_WIDTH = old
    assert base == small


def test_goal_quantiles_within_rank_error(spark, sf_mid):
    got = {r.year: r for r in standings.goal_quantiles_approx(
        League.read(spark, sf_mid).results).collect()}
    con = duck(sf_mid)
    totals = con.execute("""
        WITH r AS (SELECT DISTINCT * FROM results)
        SELECT year, list(t) FROM (SELECT game_id, min(year) AS year, sum(goals) AS t,
               count(*) AS n, count(goals) AS g FROM r GROUP BY game_id)
        WHERE n = 2 AND g = 2 GROUP BY year""").fetchall()
    assert totals
    for year, values in totals:
        n = len(values)
        row = got[year]
        assert row.games == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_distinct_matchups_within_two_percent(spark, sf_mid):
    got = {r.year: r.matchups for r in standings.distinct_matchups_approx(
        League.read(spark, sf_mid).schedule).collect()}
    exact = dict(duck(sf_mid).execute("""
        SELECT year, count(DISTINCT (least(away_id, home_id), greatest(away_id, home_id)))
        FROM schedule WHERE away_id <> home_id GROUP BY year""").fetchall())
    assert set(got) == set(exact)
    for year, value in exact.items():
        assert abs(got[year] - value) <= 0.02 * value


def test_null_violations_count_each_copy(spark, sf_odd):
    out = {(r.table_name, r.column_name): r.nulls for r in
           validation.null_violations(League.read(spark, sf_odd).tables()).collect()}
    assert len(out) == 18 and out[("results", "id")] == 0


def test_schedule_results_gap_by_hand(spark):
    """A finished season with a lost game, a copied schedule row, a result
    of an unscheduled game and rows without a game id."""
    schedule = spark.createDataFrame(
        [(10, 2001, 1, 2), (10, 2001, 1, 2), (11, 2001, 2, 1), (12, 2002, 1, 2), (None, 2002, 1, 2)],
        "id long, year int, away_id long, home_id long")
    results = spark.createDataFrame(
        [(1, 10, 2001, 1, 3, 1), (2, 10, 2001, 2, 1, 2), (3, 99, 2001, 1, 2, 1),
         (4, 99, 2001, 2, 0, 2), (5, None, 2002, 1, 1, 1), (6, 12, 2002, 2, None, 5)],
        "id long, game_id long, year int, team_id long, goals int, points_id long")
    playoffs = spark.createDataFrame([(1, 1, 2001, 1), (2, 2, None, 0)],
                                     "id long, team_id long, year int, playoffs int")
    got = rows_of(validation.schedule_results_gap(schedule, results, playoffs))
    assert got == [(2001, True, 2, 1, 1, 1), (2002, False, 1, 1, 0, 0)]


def test_one_goal_games_by_hand(spark):
    """A one-goal regulation game, a one-goal overtime game, a blowout, and
    games left out: a NULL goal, an unknown code, a third row, and a copy."""
    results = spark.createDataFrame(
        [(1, 10, 2001, 1, 2, 1), (2, 10, 2001, 2, 1, 2),
         (3, 11, 2001, 1, 2, 3), (4, 11, 2001, 2, 3, 1), (4, 11, 2001, 2, 3, 1),
         (5, 12, 2001, 1, 4, 1), (6, 12, 2001, 2, 1, 2),
         (7, 13, 2001, 1, None, 2), (8, 13, 2001, 2, 1, 1),
         (9, 14, 2001, 1, 2, 5), (10, 14, 2001, 2, 1, 2),
         (11, 15, 2001, 1, 2, 1), (12, 15, 2001, 2, 1, 2), (13, 15, 2001, 3, 0, 2)],
        "id long, game_id long, year int, team_id long, goals int, points_id long")
    got = rows_of(standings.one_goal_games(results))
    assert got == [(1, 2001, 3, 2, 1, 3, round(2 / 3, 6)), (2, 2001, 3, 2, 1, 2, round(2 / 3, 6))]


def test_home_advantage_by_hand(spark):
    """League A: a home win 3-1, an away overtime win 2-3 (home gets 1 point),
    a game whose rows name a team not scheduled in it, and a copied schedule
    row. A game with the same team on both sides is left out."""
    schedule = spark.createDataFrame(
        [(10, 2001, 2, 1), (10, 2001, 2, 1), (11, 2001, 1, 2), (12, 2001, 1, 2),
         (13, 2001, 1, 1)], "id long, year int, away_id long, home_id long")
    results = spark.createDataFrame(
        [(1, 10, 2001, 2, 1, 2), (2, 10, 2001, 1, 3, 1),
         (3, 11, 2001, 1, 3, 1), (4, 11, 2001, 2, 2, 3),
         (5, 12, 2001, 1, 3, 1), (6, 12, 2001, 3, 2, 2),
         (7, 13, 2001, 1, 3, 1), (8, 13, 2001, 1, 2, 2)],
        "id long, game_id long, year int, team_id long, goals int, points_id long")
    teams = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "id long, league string")
    got = rows_of(standings.home_advantage(schedule, results, teams))
    assert got == [("A", 2001, 2, 1, 0.5, 0.6, 0.5)]


def test_qualification_cutline_by_hand(spark):
    """League A has a clean line (4 points qualify, 1 does not); league B has a
    non-qualifier level with a qualifier; league C has only qualifiers, and a
    copied label row counts once."""
    teams = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "C")],
                                  "id long, league string")
    results = spark.createDataFrame(
        [(1, 10, 2001, 1, 3, 1), (2, 10, 2001, 2, 1, 2), (3, 11, 2001, 1, 3, 4),
         (4, 11, 2001, 2, 2, 3), (5, 12, 2001, 3, 1, 3), (6, 12, 2001, 4, 2, 3)],
        "id long, game_id long, year int, team_id long, goals int, points_id long")
    playoffs = spark.createDataFrame(
        [(1, 1, 2001, 1), (2, 2, 2001, 0), (3, 3, 2001, 1), (4, 4, 2001, 0),
         (5, 5, 2001, 1), (5, 5, 2001, 1)], "id long, team_id long, year int, playoffs int")
    got = rows_of(validation.qualification_cutline(teams, results, playoffs))
    assert got == [("A", 2001, 2, 1, 4, 1, True), ("B", 2001, 2, 1, 1, 1, False),
                   ("C", 2001, 1, 1, 0, None, True)]
