"""Features and predictions from the results feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from league_helpers import rows_of
from seasonlab import jobs
from seasonlab.plans.feed_features import feed_scoring_set
from seasonlab.sources.tables import read_table

# Made-up records: (date, away, score, home, score, type, arrival). The first game
# is corrected to a shootout, one record has no valid score, and one game is open.
RECORDS = [("01", "Owls", "1", "Foxes ", "2", "", 1), ("01", " Owls", "3", "Foxes", "2", "so ", 2), ("02", "Foxes", "4", "Owls", "1", "", 1),
           ("03", "Owls", "x", "Foxes", "1", "", 1), ("04", "Owls", "", "Foxes", "", "", 1), ("05", "Owls", "10", "Foxes", "9", "OT", 1)]


def test_features_by_hand(spark):
    """After two games each. Owls' shootout win earns points but is no win."""
    rows = [(i, league, 2001, f"2000-11-{day}", a, ag, h, hg, kind, at)
            for league in ("A", "B") for i, (day, a, ag, h, hg, kind, at) in enumerate(RECORDS)]
    feed = spark.createDataFrame(rows, "feed_seq long, league string, year int, game_date string, away string, away_goals string, "
                                       "home string, home_goals string, type string, day int").withColumn(
        "ingested_at", F.make_timestamp_ntz(F.lit(2001), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))).drop("day")
    assert rows_of(feed_scoring_set(feed, 2)) == sorted(
        (league, 2001, *row) for league in "AB" for row in [("Foxes", 1, 2, 2, 0), ("Owls", 0, 2, -2, 2)])


def test_predicts_every_team_of_the_feed(spark, sf_small):
    found = jobs.score_game_feed(spark, sf_small)
    feed = read_table(spark, sf_small, "game_feed")
    assert rows_of(found.drop("prediction")) == rows_of(feed_scoring_set(feed.repartition(5).unionByName(feed)))
    assert {r.prediction for r in found.collect()} <= {0, 1}
    assert found.count() == found.select("league", "year", "team").distinct().count()
