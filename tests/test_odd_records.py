"""One odd record must neither stop a job nor change other rows. All records are made up."""

from __future__ import annotations

import html
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seasonlab.functions.text import is_digits
from seasonlab.plans import ratings
from seasonlab.plans.feed import late_feed_rows
from seasonlab.sources.pages import table_cells


def test_digits_end_with_the_text(spark):
    df = spark.createDataFrame([("3",), ("3\n",), ("",), ("٣",)], "x string")
    assert [r[0] for r in df.select(is_digits("x")).collect()] == [True, False, False, False]


def test_rows_of_every_table_body(spark):
    page = ('<table id="games"><tbody><tr><td>a</td></tr></tbody>'
            "<tbody class='x'><tr><td>b</td></tr><tr><td>c</td></tr></tbody></table>")
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(table_cells(F.col("html"), "games")).first()[0] == [["a"], ["b"], ["c"]]


def test_character_references(spark):
    texts = ["Montr&eacute;al", "Montr&#233;al&#xe9;", "O&#x27;Neil &apos;", "a&nbsp;b", "&amp;lt; &lt;", "&unheard; & x;", "&",
             "&#0;&#xD800;&#1114112;", "&#150;&#x80;", "&#128512;", "", "plain", "&quot;end&quot;"]
    page = "<table id='x' id=\"games\"><tbody><tr>" + "".join(f"<td>{t}</td>" for t in texts) + "</tr></tbody></table>"
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(table_cells(F.col("html"), "games")).first()[0] == [[html.unescape(t) for t in texts]]


def test_date_that_does_not_exist(spark):
    at = datetime(2020, 3, 5)
    df = spark.createDataFrame([("L", 2020, "2020-02-30", at), ("L", 2020, "2020-03-01", at)],
                               "league string, year int, game_date string, ingested_at timestamp")
    row = late_feed_rows(df).first()
    assert (row.records, row.late_records, row.max_lateness_hours) == (2, 1, 96.0)


def test_unfinished_ratings_fail(spark):
    """Three teams in a row, whose ratings take many rounds to this precision."""
    winners = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 2), (3, 2)]
    rows = [(2 * g + side, g, 2020, team, 1, 1 + side) for g, pair in enumerate(winners) for side, team in enumerate(pair)]
    results = spark.createDataFrame(rows, "id long, game_id long, year int, team_id long, goals int, points_id long")
    with pytest.raises(RuntimeError, match="not converged"):
        ratings.win_graph_rank(results, tolerance=1e-15, max_rounds=5)
    with pytest.raises(RuntimeError, match="not converged"):
        ratings.colley_ratings(results, max_rounds=4)
    assert ratings.win_graph_rank(results).count() == ratings.colley_ratings(results).count() == 3
