"""A hand-sized league rendered as pages, extracted, normalised and turned
into features; every expected value is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from seasonlab.plans import extraction, features
from seasonlab.sources.tables import GAME_PAGES_SCHEMA

# Invented games of an invented league, in page order:
# (year, away, away goals, home, home goals, type).
GAMES = [
    (2012, "North Bay Owls", "3", "Port Foxes", "2", ""),
    (2012, "St. Ann Red Elks", "1", "Lake Bears", "2", "OT"),
    (2012, "Port Foxes", "4", "St. Ann Red Elks", "3", "SO"),
    (2012, "Lake Bears", "2", "North Bay Owls", "10", ""),
    (2012, "North Bay Owls", "", "St. Ann Red Elks", "", ""),
    (2012, "St. Ann Red Elks", "5", "North Bay Owls", "1", ""),
    (2012, "Lake Bears", "0", "Port Foxes", "1", ""),
    (2012, "North Bay Owls", "2", "Lake Bears", "3", "SO"),
    (2012, "Port Foxes", "1", "North Bay Owls", "2", "OT"),
    (2013, "Port Foxes", "2", "North Bay Owls", "1", ""),
]
EAST = ["Port Foxes*", "Lake Bears"]
WEST = ["North Bay Owls*", "St. Ann Red Elks"]
HOST = "https://example.test/leagues"


def _cell(text, tag="td"):
    return f"<{tag}><a href=\"/x\">{text.replace('&', '&amp;')}</a></{tag}>" if text else f"<{tag}></{tag}>"


def _games_page(year):
    header = "<tr class=\"thead\">" + "".join(f"<th>{h}</th>" for h in
                                              ["Date", "Visitor", "G", "Home", "G", "", "Att.", "LOG", "Notes"]) + "</tr>"
    rows = [header]
    for y, away, ag, home, hg, kind in GAMES:
        if y == year:
            rows.append("<tr>" + _cell(f"{y}-01-01", "th") + "".join(
                _cell(c) for c in [away, ag, home, hg, kind, "1,000", "2:30", ""]) + "</tr>")
    rows.append("<tr><th>short</th><td>a</td><td>1</td><td>b</td><td>2</td><td></td><td></td><td></td></tr>")
    other = "<table id=\"games_playoffs\"><tbody><tr><th>x</th>" + "<td>9</td>" * 8 + "</tr></tbody></table>"
    return (f"<html><body><table class=\"stats_table\" id=\"games\"><thead><tr><th>Date</th></tr></thead>"
            f"<tbody>{''.join(rows)}</tbody></table>{other}</body></html>")


def _standings_page():
    def table(tid, names):
        body = "".join(f"<tr><th scope=\"row\"><a href=\"/t\">{n}</a></th><td>1</td></tr>" for n in names)
        return f"<table id=\"{tid}\"><tbody>{body}<tr><th>League Average</th><td></td></tr></tbody></table>"
    return f"<html><body>{table('standings_EAS', EAST)}{table('standings_WES', WEST)}</body></html>"


@pytest.fixture(scope="module")
def pages(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows, pid = [], 0
    for year in (2012, 2013):
        for url, html in ((f"{HOST}/XL_{year}_games.html", _games_page(year)),
                          (f"{HOST}/XL_{year}.html", _standings_page())):
            pid += 1
            rows.append((pid, url, t0, 200, html))
    # An older fetch and a failed later fetch of one page must both be skipped.
    rows.append((90, f"{HOST}/XL_2012_games.html", t0 - dt.timedelta(days=9), 200, "<html></html>"))
    rows.append((91, f"{HOST}/XL_2012_games.html", t0 + dt.timedelta(days=1), 503, "busy"))
    return spark.createDataFrame(rows, GAME_PAGES_SCHEMA)


@pytest.fixture(scope="module")
def league(pages):
    games = extraction.build_games(pages)
    teams = extraction.build_teams(games)
    return {"games": games, "teams": teams,
            "schedule": extraction.build_schedule(games, teams),
            "results": extraction.build_results(games, teams),
            "playoffs": extraction.build_playoffs(pages, teams)}


def test_games_teams_and_outcomes(league):
    games = {r.id: r for r in league["games"].collect()}
    assert sorted(games) == list(range(1, 10))
    assert [(games[i].away_result, games[i].home_result) for i in range(1, 10)] == [
        (1, 2), (3, 1), (4, 2), (2, 1), (1, 2), (2, 1), (2, 4), (3, 1), (1, 2)]
    assert {r.team: r.id for r in league["teams"].collect()} == {
        "Bears": 1, "Elks": 2, "Foxes": 3, "Owls": 4}
    assert league["results"].count() == 18 and league["schedule"].count() == 9


def test_malformed_row_is_reported_not_shifted(pages):
    bad = extraction.malformed_game_rows(pages).collect()
    assert {(r.row_no, r.n_cells) for r in bad} == {(11, 8), (3, 8)}


def test_training_set_at_cutoff_two(league):
    ts = features.training_set(league["teams"], league["schedule"], league["results"],
                               league["playoffs"], n=2)
    assert [tuple(r) for r in ts.collect()] == [
        (1, 2012, 1, 2, -7, 2, 0), (2, 2012, 0, 1, -2, 2, 0),
        (3, 2012, 0, 2, 0, 3, 1), (4, 2012, 2, 4, 9, 1, 1)]


def test_counted_strength_and_unexcluded_margins(league):
    counted = features.remaining_strength_counted(league["schedule"], league["teams"],
                                                  league["results"], n=2)
    assert [tuple(r) for r in counted.collect()] == [(3, 2012, 2)]
    gd = {(r.team_id, r.year): r.goal_diff for r in
          features.goal_diff(league["results"], n=2).collect()}
    assert gd[(3, 2013)] == 1 and gd[(4, 2013)] == -1


def test_text_comparison_flips_game_four(pages):
    games = {r.id: r for r in extraction.build_games(pages, compare="text").collect()}
    assert (games[4].away_result, games[4].home_result) == (1, 2)
