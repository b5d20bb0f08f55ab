"""The race for the qualifying places, comparable seasons and past standings."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from league_helpers import assert_same, duck, rows_of
from seasonlab import jobs
from seasonlab.plans import comparables, feed, race, ratings
from seasonlab.sources.tables import GAME_FEED_SCHEMA, League


@pytest.fixture(scope="module")
def small(spark):
    """Made-up league A of four teams and a guest of league B, in 2025. Game 15 has
    the same team on both sides; game 16 belongs to an earlier season."""
    teams = [(1, "A"), (2, "A"), (3, "A"), (4, "A"), (4, "A"), (9, "B"), (8, "A")]
    games = [(10, 1, 2), (11, 3, 4), (12, 1, 3), (13, 2, 4), (14, 9, 1), (15, 3, 3), (13, 2, 4)]
    results = [(20, 10, 1, 1), (21, 10, 2, 3), (22, 11, 3, 4), (23, 11, 4, 2), (23, 11, 4, 2)]
    schedule = [(g, 2025, a, h) for g, a, h in games] + [(16, 2024, 8, 1)]
    return (spark.createDataFrame([(i, f"t{i}", f"t{i}", league) for i, league in teams],
                                  "id long, team string, full_name string, league string"),
            spark.createDataFrame(schedule, "id long, year int, away_id long, home_id long"),
            spark.createDataFrame([(i, g, 2025, t, 3, code) for i, g, t, code in results],
                                  "id long, game_id long, year int, team_id long, goals int, points_id long"))


def test_clinch_status_by_hand(small):
    """Two of four teams qualify; the second highest number of points is 2."""
    assert rows_of(race.clinch_status(*small, 2025)) == [
        ("A", 1, 2, 2, 6, 2, True), ("A", 2, 1, 1, 3, 2, True), ("A", 3, 2, 2, 6, 2, True), ("A", 4, 0, 1, 2, 2, True)]


def test_clinch_status_matches_reference_sql(spark, sf_mid, sf_odd):
    for folder in (sf_mid, sf_odd):
        assert_same(jobs.clinch_status(spark, folder), duck(folder), race.CLINCH_STATUS_SQL)


def test_odds_by_every_ending(small):
    """Games 12, 13 and 14 are open, and team 3 surely gets two points in game 15."""
    rating = defaultdict(lambda: 1500.0, {r.team_id: r.rating for r in ratings.elo_ratings(small[2]).collect()})
    chance, open_games = defaultdict(float), [(1, 3), (2, 4), (9, 1)]
    for winners in itertools.product((0, 1), repeat=3):
        points, weight = {1: 2, 2: 1, 3: 4, 4: 0, 9: 0}, 1.0
        for (a, b), w in zip(open_games, winners):
            away = 1 / (1 + 10 ** ((rating[b] - rating[a]) / 400))
            weight *= (away, 1 - away)[w]
            points[(a, b)[w]] += 2
        final = [points[t] for t in (1, 2, 3, 4)]
        line = sorted(final)[-2]
        for t in (1, 2, 3, 4):
            above = sum(p > line for p in final)
            chance[t] += weight * (1.0 if points[t] > line else (2 - above) / final.count(line) if points[t] == line else 0)
    found = race.playoff_odds(*small, 2025).collect()
    assert {(r.league, r.team_id, r.points, r.remaining) for r in found} == {("A", 1, 2, 2), ("A", 2, 1, 1), ("A", 3, 2, 2), ("A", 4, 0, 1)}
    assert all(abs(r.chance - chance[r.team_id]) < 0.03 for r in found)
    assert sum(r.chance for r in found) == pytest.approx(2)


def test_odds_add_up_to_the_places(spark, sf_small):
    found, places = jobs.playoff_odds(spark, sf_small).collect(), defaultdict(list)
    for r in found:
        places[r.league].append(r.chance)
    assert len(found) == jobs.clinch_status(spark, sf_small).count()
    assert all(sum(c) == pytest.approx(len(c) // 2) and 0 <= min(c) <= max(c) <= 1.000001 for c in places.values())


def test_only_the_nearest_rows_of_a_cell_are_passed_on():
    """Of 900 rows at 0, 1, 2, ... each point gets three, and a fourth that is as near as the third."""
    zeros = {"wins": 0.0, "points": 0.0, "goal_diff": 0.0}
    points = pd.DataFrame({"id": [7, 8], **{f"z_{f}": v for f, v in zeros.items()}, "z_strength": [0.0, 500.5]})
    rows = pd.DataFrame({"past_id": range(900), "past_year": 2001, "playoffs": 1,
                         **{f"past_z_{f}": v for f, v in zeros.items()}, "past_z_strength": [float(i) for i in range(900)]})
    found = comparables._nearest_of_cell(3)(points, rows)
    assert sorted(zip(found["id"], found["past_id"], found["distance"])) == [
        (7, 0, 0.0), (7, 1, 1.0), (7, 2, 2.0), (8, 499, 1.5), (8, 500, 0.5), (8, 501, 0.5), (8, 502, 1.5)]
    assert comparables._nearest_of_cell(3)(points, rows.head(0)).empty


def test_comparable_seasons_equal_a_full_search(spark, sf_mid):
    lg = League.read(spark, sf_mid)
    past = jobs._training(spark, sf_mid)
    current = jobs._scoring_rows(spark, sf_mid, 2025)
    odd = current.limit(1).select(F.lit(-1).cast("long").alias("id"), "year", "wins", "points",
                                  F.lit(None).cast("long").alias("goal_diff"), "strength")
    far = current.limit(1).select(F.lit(-2).cast("long").alias("id"), "year", F.lit(900).cast("long").alias("wins"),
                                  "points", "goal_diff", "strength")
    current = current.unionByName(odd).unionByName(far)
    found = defaultdict(list)
    for r in comparables.comparable_seasons(current, past.unionByName(odd.withColumn("playoffs", F.lit(1)))).collect():
        found[r.id].append(r)
    names = ["wins", "points", "goal_diff", "strength"]
    rows = [r for r in past.collect() if None not in [r[n] for n in names]]
    mean = {n: sum(r[n] for r in rows) / len(rows) for n in names}
    spread = {n: math.sqrt(sum((r[n] - mean[n]) ** 2 for r in rows) / len(rows)) for n in names}
    queries = [r for r in current.collect() if None not in [r[n] for n in names]]
    assert found.keys() == {r.id for r in queries} and -2 in found
    keyed = defaultdict(list)
    for r in rows:
        keyed[r.id, r.year, r.playoffs].append(r)
    distance = lambda a, b: math.sqrt(sum(((a[n] - b[n]) / spread[n]) ** 2 for n in names if spread[n]))
    for q in queries:
        near = sorted(found[q.id], key=lambda r: r["rank"])
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert [r.distance for r in near] == pytest.approx(sorted(distance(q, r) for r in rows)[:10])
        assert all(distance(q, keyed[r.past_id, r.past_year, r.playoffs][0]) == pytest.approx(r.distance) for r in near)
    few = comparables.comparable_seasons(current, past.limit(3)).groupBy("id").count().collect()
    assert all(r["count"] == 3 for r in few) and len(few) == len(queries)
    assert comparables.comparable_seasons(current, past.limit(0)).count() == 0


def test_standings_as_known_by_hand(spark):
    """Made-up records: the game is won 3:1, corrected to 1:3 at midnight of 1
    January, which counts from February, and moved to another season in March."""
    at = lambda text: F.to_timestamp_ntz(F.lit(text))
    rows = [(1, 2001, "3", "1", "2000-10-31 23:59:59"), (2, 2001, "1", "3", "2001-01-01 00:00:00"),
            (3, 2002, "1", "3", "2001-03-09 00:00:00"), (4, 2001, "99999999999999999999", "1", "2001-04-30 12:00:00")]
    parts = [spark.range(1).select(
        F.lit(i).cast("long").alias("feed_seq"), F.lit("L").alias("league"), F.lit(year).alias("year"),
        F.lit("2000-10-30" if i < 4 else "2000-10-29").alias("game_date"), F.lit("a").alias("away"), F.lit(a).alias("away_goals"),
        F.lit("b").alias("home"), F.lit(h).alias("home_goals"), F.lit("OT").alias("type"), at(t).alias("ingested_at"))
        for i, year, a, h, t in rows]
    records = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    assert [f.name for f in records.schema] == GAME_FEED_SCHEMA.fieldNames()
    found = sorted((r.year, str(r.as_of), r.team, r.gp, r.wins, r.points, r.goals_for or 0, r.goals_against or 0)
                   for r in feed.standings_as_known(records).collect())
    first = [[("a", 1, 1, 2, 3, 1), ("b", 1, 0, 1, 1, 3)], [("a", 1, 0, 1, 1, 3), ("b", 1, 1, 2, 3, 1)],
             [("a", 1, 1, 2, 0, 1), ("b", 1, 0, 1, 1, 0)]]
    months = [("2000-11-01", 0), ("2000-12-01", 0), ("2001-01-01", 0), ("2001-02-01", 1), ("2001-03-01", 1), ("2001-05-01", 2)]
    later = [(2002, f"{m}-01", *row) for m in ("2001-11", "2001-12", "2002-01", "2002-02", "2002-03", "2002-04", "2002-05")
             for row in first[1]]
    assert found == sorted([(2001, day, *row) for day, i in months for row in first[i]] + later)


def test_standings_as_known_without_a_year(spark):
    """Made-up records without a year: the first one counts in all months up to the second."""
    rows = [(1, "3", "2000-10-31 10:00:00"), (2, "0", "2002-01-05 10:00:00")]
    records = spark.createDataFrame(rows, "feed_seq long, away_goals string, t string").select(
        "feed_seq", F.lit("L").alias("league"), F.lit(None).cast("int").alias("year"), F.lit("2000-10-30").alias("game_date"),
        F.lit("a").alias("away"), "away_goals", F.lit("b").alias("home"), F.lit("1").alias("home_goals"),
        F.lit("").alias("type"), F.to_timestamp_ntz("t").alias("ingested_at"))
    found = sorted((r.year, r.team, str(r.as_of), r.gp, r.wins, r.goals_for) for r in feed.standings_as_known(records).collect())
    months = [f"{2000 + i // 12}-{i % 12 + 1:02d}-01" for i in range(10, 25)]
    assert found == [(None, "a", m, 1, 1, 3) for m in months] + [(None, "b", m, 1, 0, 1) for m in months]


def test_standings_as_known_match_reference_sql(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        assert_same(jobs.standings_as_known(spark, folder), duck(folder), feed.STANDINGS_AS_KNOWN_SQL)
