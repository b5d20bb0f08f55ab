"""Column expressions on small invented rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from seasonlab.functions.outcomes import classify_outcome, outcome_name, points_for
from seasonlab.functions.text import cell_text, digits_order, last_token, strip_marker, suffix_flag
from seasonlab.plans import feed
from seasonlab.sources.tables import GAME_FEED_SCHEMA


def test_outcomes_per_side(spark):
    rows = [(3, 2, ""), (2, 3, "OT"), (4, 3, "SO"), (2, 2, ""), (2, 2, "OT"), (1, 5, "SO")]
    df = spark.createDataFrame(rows, "a int, h int, t string")
    got = [tuple(r) for r in df.select(classify_outcome("a", "h", "t"),
                                       classify_outcome("h", "a", "t")).collect()]
    assert got == [(1, 2), (3, 1), (4, 2), (2, 2), (3, 3), (2, 4)]
    names = df.select(outcome_name(F.lit(3)), points_for(F.lit(4)), points_for(F.lit(5))).first()
    assert tuple(names) == ("OTL", 2, None)


def test_text_helpers(spark):
    # Made-up team names and cell markup for the test.
    df = spark.createDataFrame([("Port Foxes",), ("Leafs ",), ("Solo",), ("Ash &amp; Ore <b>Frost</b>*",)],
                               "s string")
    got = df.select(last_token("s"), suffix_flag("s"), strip_marker(cell_text("s"))).collect()
    assert [tuple(r) for r in got] == [("Foxes", 0, "Port Foxes"), ("", 0, "Leafs "),
                                      ("Solo", 0, "Solo"),
                                      ("<b>Frost</b>*", 1, "Ash & Ore Frost")]


def test_digit_strings_compare_as_numbers_at_any_length(spark):
    big = "1" + "0" * 45
    df = spark.createDataFrame([("0010", "9"), (big, "9" * 45), ("007", "7")], "a string, b string")
    got = [r[0] for r in df.select(digits_order("a") > digits_order("b")).collect()]
    assert got == [True, True, False]


def test_feed_outcomes_with_padded_and_long_scores(spark):
    # Made-up feed records with odd score text.
    rows = [(1, "L", 2020, "2020-01-01", "A", " 10", "B", "9 ", "OT", None),
            (2, "L", 2020, "2020-01-02", "A", "1" + "0" * 40, "B", "2", "", None),
            (3, "L", 2020, "2020-01-03", "A", "x", "B", "2", "", None)]
    df = spark.createDataFrame(rows, GAME_FEED_SCHEMA)
    got = {r.feed_seq: (r.away_result, r.home_result)
           for r in feed.classify_outcomes(df).collect()}
    assert got == {1: (1, 3), 2: (1, 2)}
    flips = {r.feed_seq for r in feed.text_compare_flips(df).collect()}
    assert flips == {1, 2}
