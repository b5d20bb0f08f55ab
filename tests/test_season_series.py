"""Season series and home/away splits against rows worked out by hand. All games are made up."""

from __future__ import annotations

import pytest

from seasonlab.plans import standings
from seasonlab.plans.features import number_team_games, scoring_set

from league_helpers import rows_of

RESULTS = "id long, game_id long, year int, team_id long, goals int, points_id long"


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        (1, 1, 2020, 7, 3, 1), (2, 1, 2020, 5, 2, 3),        # 7 beats 5 after overtime
        (3, 2, 2020, 5, 4, 4), (4, 2, 2020, 7, None, 2),     # 5 beats 7 in a shootout, one score unknown
        (4, 2, 2020, 7, None, 2),                            # a copy of the row before
        (5, 3, 2020, 5, None, 1), (6, 3, 2020, 9, None, 2),  # no score known
        (7, 4, 2020, 5, 6, 1),                               # one side only
        (8, 5, 2020, 7, 1, 5), (9, 5, 2020, 9, 0, 2),        # a code that names no outcome
    ], RESULTS)


def test_head_to_head(results):
    assert sorted(rows_of(standings.head_to_head(results))) == [
        (2020, 5, 7, 2, 1, 1, 3, 2, 6, 3),
        (2020, 5, 9, 1, 1, 0, 2, 0, 0, 0)]


def test_home_away_splits(spark, results):
    schedule = spark.createDataFrame(
        [(1, 2020, 5, 7), (2, 2020, 7, 5), (2, 2020, 7, 5), (3, 2020, 9, 5), (4, 2020, 8, 6), (5, 2020, 7, 9)],
        "id long, year int, away_id long, home_id long")
    assert sorted(rows_of(standings.home_away_splits(schedule, results))) == [
        (5, 2020, "away", 1, 0, 1, 2),
        (5, 2020, "home", 2, 2, 4, 4),
        (7, 2020, "away", 1, 0, 0, 0),
        (7, 2020, "home", 1, 1, 2, 3),
        (9, 2020, "away", 1, 0, 0, 0),
        (9, 2020, "home", 1, 0, 0, 0)]


def test_numbers_run_on_over_far_apart_games(spark):
    games = [(1, 10, 2020, 7, 1, 1), (3, 5000, 2020, 7, 1, 1), (2, 5000, 2020, 7, 1, 2), (4, 90000, 2020, 7, 1, 4)]
    rows = spark.createDataFrame([*games, games[1], games[3]], RESULTS)
    assert rows_of(number_team_games(rows)) == [(1, 7, 2020, 10, 1), (2, 7, 2020, 5000, 2), (3, 7, 2020, 5000, 3), (4, 7, 2020, 90000, 4)]
    assert rows_of(standings.win_streaks(rows)) == [(7, 2020, 4, 2, 2)]


def test_one_season_is_scored_like_all(spark):
    """The goals of a game's other side count, even when it is filed under another season."""
    results = spark.createDataFrame([row for g in range(1, 4) for row in (
        (2 * g, g, 2020, 7, 3, 1), (2 * g + 1, g, 2020 if g > 1 else 2019, 5, 1, 2))], RESULTS)
    schedule = spark.createDataFrame([(g, 2020, 5, 7) for g in range(1, 6)], "id long, year int, away_id long, home_id long")
    teams = spark.createDataFrame([(5,), (7,)], "id long")
    assert rows_of(scoring_set(teams, schedule, results, 3, season=2020)) == [(5, 2020, 0, 0, -4, 6), (7, 2020, 3, 6, 6, 0)]
    assert rows_of(scoring_set(teams, schedule, results, 3)) == rows_of(scoring_set(teams, schedule, results, 3, season=2020))
