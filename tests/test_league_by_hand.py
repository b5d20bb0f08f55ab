"""Statistics and checks over a made-up league of three teams, worked out by hand."""

from __future__ import annotations

import pytest

from seasonlab.plans import standings, validation
from seasonlab.sources.tables import LEAGUE_SCHEMAS

from league_helpers import rows_of

YEAR, ANTS, BEES, CATS, STRANGER = 2020, 1, 2, 3, 99
# id, game, season, team, goals, outcome code (1 win, 2 loss, 3 overtime loss, 4 shootout win)
RESULTS = [
    (1, 1, YEAR, ANTS, 3, 1), (2, 1, YEAR, BEES, 1, 2),
    (3, 2, YEAR, ANTS, 2, 3), (4, 2, YEAR, BEES, 3, 1),
    (5, 3, YEAR, ANTS, 4, 4), (6, 3, YEAR, CATS, 3, 2),
    (7, 4, YEAR, BEES, 0, 2), (8, 4, YEAR, CATS, 5, 1),
    (9, 5, YEAR, ANTS, 1, 1), (10, 5, YEAR, CATS, 0, 2),
    (1, 1, YEAR, ANTS, 3, 1),  # a copy of the first row
    (11, 6, YEAR, ANTS, 8, 5),  # a code that names no outcome
    (12, 7, YEAR, STRANGER, 7, 1),  # a team that doesn't exist
]


@pytest.fixture
def league(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, LEAGUE_SCHEMAS[name])

    return table


@pytest.fixture
def teams(league):
    return league("teams", [(i, name, f"North {name}", "X") for i, name in ((1, "Ants"), (2, "Bees"), (3, "Cats"))])


def test_season_standings(league, teams):
    got = standings.season_standings(league("results", RESULTS), teams).select(
        "league", "year", "team_id", "gp", "w", "l", "otl", "sow", "points", "goals_for", "goals_against", "rank")
    assert rows_of(got) == [
        ("X", YEAR, ANTS, 4, 2, 0, 1, 1, 7, 10, 7, 1),
        ("X", YEAR, BEES, 3, 1, 2, 0, 0, 2, 4, 10, 2),
        ("X", YEAR, CATS, 3, 1, 2, 0, 0, 2, 8, 5, 2)]


def test_win_streaks(league):
    got = standings.win_streaks(league("results", RESULTS)).select(
        "team_id", "games", "longest_win_streak", "longest_point_streak")
    assert rows_of(got) == [(ANTS, 4, 2, 4), (BEES, 3, 1, 1), (CATS, 3, 1, 1), (STRANGER, 1, 1, 1)]


def test_rolling_form_over_two_games(league):
    rows = standings.rolling_form(league("results", RESULTS), window=2).collect()
    form = {team: [r.form_points for r in sorted(rows, key=lambda r: r.game_no) if r.team_id == team]
            for team in (ANTS, BEES, CATS, STRANGER)}
    assert form == {ANTS: [2, 3, 3, 4], BEES: [0, 2, 2], CATS: [0, 2, 2], STRANGER: [2]}


def test_game_result_consistency(league):
    swapped = [(13, 8, YEAR, ANTS, 2, 2), (14, 8, YEAR, BEES, 1, 1)]  # the higher score is marked as the loser
    schedule = league("schedule", [(1, YEAR, ANTS, BEES), (2, YEAR, BEES, ANTS), (3, YEAR, CATS, ANTS),
                                   (4, YEAR, BEES, ANTS), (5, YEAR, ANTS, CATS), (8, YEAR, ANTS, BEES)])
    got = validation.game_result_consistency(schedule, league("results", RESULTS + swapped)).select(
        "game_id", "result_rows", "in_schedule", "teams_match", "outcomes_match")
    assert rows_of(got) == [
        (1, 2, True, True, True), (2, 2, True, True, True), (3, 2, True, True, True),
        (4, 2, True, False, True), (5, 2, True, True, True),
        (6, 1, False, None, None), (7, 1, False, None, None), (8, 2, True, True, False)]


def test_playoff_label_audit(league, teams):
    """Bees qualified with 2 points: Ants had more, Cats as many."""
    labels = league("playoffs", [(1, ANTS, YEAR, 0), (2, BEES, YEAR, 1), (3, CATS, YEAR, 0), (2, BEES, YEAR, 1)])
    got = validation.playoff_label_audit(teams, league("results", RESULTS), labels)
    assert rows_of(got) == [("X", YEAR, 3, 1, 1)]
