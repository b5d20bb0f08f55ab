"""Reading tables out of stored web pages with Spark's regular expressions.

A crawl is stored as rows ``(page_id, url, fetched_at, status, html)``. The
pages this package reads are generated league pages with closed tags and no
nested tables, so a table's body rows and cells are found with non-greedy
regular expressions that run inside the JVM, one page per row, with no Python
per row. Cell text has its tags removed and the common character references
decoded; it is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.functions.text import cell_text

GAMES_URL = r"/leagues/([^/]+)_([0-9]+)_games\.html$"
STANDINGS_URL = r"/leagues/([^/]+)_([0-9]+)\.html$"
OK = 200

_TBODY = r"(?s)<tbody(?:\s[^>]*)?>(.*?)</tbody>"
_ROW = r"(?s)<tr(?:\s[^>]*)?>(.*?)</tr>"
_CELL = r"(?s)<t[hd](?:\s[^>]*)?>(.*?)</t[hd]>"
_HEADER_CELL = r"(?s)<th(?:\s[^>]*)?>(.*?)</th>"


def _table(html: Column, table_id: str) -> Column:
    """Inner html of the table with the given id ('' if absent)."""
    pattern = rf'(?s)<table(?:\s[^>]*)?\sid="{table_id}"[^>]*>(.*?)</table>'
    return F.regexp_extract(html, pattern, 1)


def body_rows(html: Column, table_id: str) -> Column:
    """Inner html of every ``tr`` inside the ``tbody`` parts of a table, in order."""
    body = F.array_join(F.regexp_extract_all(_table(html, table_id), F.lit(_TBODY), 1), "")
    return F.regexp_extract_all(body, F.lit(_ROW), 1)


def row_cells(row: Column) -> Column:
    """Text of every ``th`` and ``td`` cell of a row, empty cells kept."""
    return F.transform(F.regexp_extract_all(row, F.lit(_CELL), 1), cell_text)


def table_cells(html: Column, table_id: str) -> Column:
    """``array<array<string>>``: the cell texts of each body row of a table."""
    return F.transform(body_rows(html, table_id), row_cells)


def header_cell(row: Column) -> Column:
    """Text of the first ``th`` of a row, NULL if the row has none."""
    has_header = row.rlike(r"<th(\s|>)")
    return F.when(has_header, cell_text(F.regexp_extract(row, _HEADER_CELL, 1)))


def page_kind(pages: DataFrame) -> DataFrame:
    """Adds ``league``, ``year`` and ``kind`` ('games', 'standings' or NULL)
    parsed from the url."""
    games = F.regexp_extract("url", GAMES_URL, 0) != F.lit("")
    standings = F.regexp_extract("url", STANDINGS_URL, 0) != F.lit("")
    league = F.when(games, F.regexp_extract("url", GAMES_URL, 1)).when(
        standings, F.regexp_extract("url", STANDINGS_URL, 1))
    year = F.when(games, F.regexp_extract("url", GAMES_URL, 2)).when(
        standings, F.regexp_extract("url", STANDINGS_URL, 2))
    kind = F.when(games, F.lit("games")).when(standings, F.lit("standings"))
    return pages.withColumns({"league": league, "year": year.try_cast("int"), "kind": kind})


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per league page url with a successful fetch: ``league, year, kind, url,
    page_id, fetched_at, fetches`` of the latest status-200 fetch (ties to the
    larger page_id). Only the narrow columns are aggregated; the html stays
    behind."""
    ok = page_kind(pages.select("page_id", "url", "fetched_at", "status")).where(
        (F.col("status") == OK) & F.col("kind").isNotNull())
    return (ok.groupBy("league", "year", "kind", "url")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("_last"),
                 F.count(F.lit(1)).alias("fetches"))
            .select("league", "year", "kind", "url", F.col("_last.page_id").alias("page_id"),
                    F.col("_last.fetched_at").alias("fetched_at"), "fetches"))


def latest_pages(pages: DataFrame, kind: str) -> DataFrame:
    """The html of the latest good fetch of each page of one kind:
    ``page_id, league, year, html``.

    The bodies are filtered to successful fetches of that kind before they
    meet the chosen ids, so a join that cannot be broadcast shuffles only
    the bodies that may be chosen, not those of other pages or errors.
    """
    chosen = latest_fetches(pages).where(F.col("kind") == kind).select(
        "page_id", "league", "year")
    bodies = (page_kind(pages.select("page_id", "url", "status", "html"))
              .where((F.col("status") == OK) & (F.col("kind") == kind))
              .select("page_id", "html"))
    return bodies.join(chosen, "page_id")
