"""Whole runs from pages: training rows league by league, and stored tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from league_helpers import assert_same, duck, rows_of
from seasonlab import jobs
from seasonlab.plans import extraction, features, page_ingest
from seasonlab.sources.tables import read_table


def page(league: str, year: int, games: list[tuple], day: int = 1, status: int = 200) -> tuple:
    rows = "".join(f"<tr><th>d</th><td>{a}</td><td>{ag}</td><td>{h}</td><td>{hg}</td><td>{kind}</td>"
                   "<td></td><td></td><td></td></tr>" for a, ag, h, hg, kind in games)
    return (f"x/leagues/{league}_{year}_games.html", day, status, f'<table id="games"><tbody>{rows}</tbody></table>')


def standings(league: str, year: int, east: list[str], west: list[str] = ()) -> tuple:
    tables = "".join(f'<table id="standings_{side}"><tbody>' + "".join(f"<tr><th>{t}</th></tr>" for t in teams)
                     + "</tbody></table>" for side, teams in (("EAS", east), ("WES", west)))
    return f"x/leagues/{league}_{year}.html", 1, 200, tables


# Made-up leagues: both have a team called Owls, and each of its home games
# counts for its own league. AAA's first fetch lacks a game, and its third failed.
PAGES = [
    page("AAA", 2001, [("Ash Owls", 3, "Elm Foxes", 1, "")]),
    page("AAA", 2001, [("Ash Owls", 3, "Elm Foxes", 1, ""), ("Elm Foxes", 2, "Ash Owls", 1, "OT"),
                       ("Ash Owls", 4, "Elm Foxes", 0, ""), ("Ash Owls", "", "Elm Foxes", "", "")], day=2),
    page("AAA", 2001, [], day=3, status=500),
    standings("AAA", 2001, ["Ash Owls*"], ["Elm Foxes"]),
    page("BBB", 2001, [("Yew Bears", 1, "Fir Owls", 5, ""), ("Fir Owls", 0, "Yew Bears", 1, ""),
                       ("Guest Star", 0, "Fir Owls", 2, "")]),
    standings("BBB", 2001, ["Fir Owls", "Yew Bears*", "Unknown Team"]),
    standings("BBB", 2002, ["Fir Owls"]),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(
        [(i, *p) for i, p in enumerate(PAGES)], "page_id long, url string, day int, status int, html string").select(
        "page_id", "url", F.make_timestamp_ntz(F.lit(2025), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("fetched_at"),
        "status", "html")


def test_training_rows_by_hand(pages):
    """After one game each; the strength is that of the opponents after it."""
    found = page_ingest.pages_to_training_set(pages, n=1)
    assert found.columns == ["league", "id", "team", "year", "wins", "points", "goal_diff", "strength", "playoffs"]
    # Foxes lose the first game, so Owls' two games left are worth 0, and theirs 2.
    assert rows_of(found) == [("AAA", 1, "Foxes", 2001, 0, 0, -2, 2, 0), ("AAA", 2, "Owls", 2001, 1, 2, 2, 0, 1),
                              ("BBB", 1, "Bears", 2001, 0, 0, -4, 1, 1), ("BBB", 2, "Owls", 2001, 1, 2, 4, 0, 0)]
    assert page_ingest.pages_to_training_set(pages, n=1, excluded=(2001,)).count() == 0


def test_every_league_is_as_if_alone(spark, sf_small):
    pages = read_table(spark, sf_small, "game_pages")
    found = page_ingest.pages_to_training_set(pages, n=20).cache()
    leagues = [r.league for r in found.select("league").distinct().collect()]
    assert len(leagues) > 1
    for league in leagues[:3]:
        own = pages.where(F.col("url").contains(f"/leagues/{league}_"))
        games = extraction.build_games(own)
        teams = extraction.build_teams(games)
        alone = features.training_set(teams, extraction.build_schedule(games, teams), extraction.build_results(games, teams),
                                      extraction.build_playoffs(own, teams), 20).join(teams, "id")
        columns = ["id", "team", "year", "wins", "points", "goal_diff", "strength", "playoffs"]
        assert rows_of(found.where(F.col("league") == league).select(columns)) == rows_of(alone.select(columns))


def test_ingest_counts_by_hand_and_reruns(spark, pages):
    """A rerun with fewer pages leaves only their rows, and other readers' files in place."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE ingest_by_hand LOCATION '{folder}/database'")
    found = page_ingest.ingest_league_pages(pages, "ingest_by_hand", f"{folder}/first")
    # Star is no home team; the Owls of both leagues are one team here.
    assert rows_of(found) == [("AAA", 2001, 3, 3, 6, 2), ("BBB", 2001, 3, 2, 5, 2), ("BBB", 2002, 0, 0, 0, 1)]
    before = spark.table("ingest_by_hand.games")
    again = page_ingest.ingest_league_pages(pages.where("url LIKE '%BBB%'"), "ingest_by_hand", f"{folder}/second")
    assert rows_of(again) == [("BBB", 2001, 3, 2, 5, 2), ("BBB", 2002, 0, 0, 0, 1)]
    assert spark.table("ingest_by_hand.games").count() == 3 and before.count() == 6
    assert rows_of(spark.table("ingest_by_hand.points")) == [(1, "W", 2), (2, "L", 0), (3, "OTL", 1), (4, "SOW", 2)]


def test_ingested_tables_match_reference_sql(spark, sf_odd):
    found = jobs.ingest_league_pages(spark, sf_odd).collect()
    database = max(d.name for d in spark.catalog.listDatabases() if d.name.startswith("league_pages"))
    statements = {"games": extraction.BUILD_GAMES_SQL, "teams": extraction.BUILD_TEAMS_SQL,
                  "schedule": extraction.BUILD_SCHEDULE_SQL, "results": extraction.BUILD_RESULTS_SQL,
                  "playoffs": extraction.BUILD_PLAYOFFS_SQL}
    with duck(sf_odd) as con:
        for name, sql in statements.items():
            assert_same(spark.table(f"{database}.{name}"), con, sql)
    sums = [sum(r[i] for r in found) for i in range(2, 6)]
    assert sums == [spark.table(f"{database}.{t}").count() for t in ("games", "schedule", "results", "playoffs")]
