"""Jobs that turn crawled league pages into games, teams, labels and schedules.

Games pages hold a ``games`` table whose body rows have nine cells: date,
visitor, visitor goals, home, home goals, type (''/OT/SO), attendance, game
length and notes. Standings pages hold ``standings_EAS`` and
``standings_WES``, one team per body row, its name in the row's ``th`` with a
trailing ``*`` when the team qualified.

Only the latest successful fetch of each page is extracted. Games get
gap-free ids in season, league and page order: each page's games are counted
inside the page row, a running sum over the small per-page table gives each
page its first id, and game rows are numbered without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import classify_outcome, is_win, points_for
from seasonlab.functions.text import (digits_order, is_digits, last_token, strip_marker,
                                      suffix_flag)
from seasonlab.operators.sequence import assign_ids, ids_from_offsets
from seasonlab.session import cut_lineage
from seasonlab.sources.pages import (OK, body_rows, header_cell, latest_fetches,
                                     latest_pages, page_kind, row_cells,
                                     table_cells)

GAME_WIDTH = 9
STANDINGS_TABLES = ("standings_EAS", "standings_WES")


def _is_game_row(row) -> "F.Column":
    return ((F.size(row) == GAME_WIDTH) & is_digits(F.element_at(row, 3))
            & is_digits(F.element_at(row, 5)))


def latest_season_pages(pages: DataFrame) -> DataFrame:
    """Per league, season and page kind: the latest successful fetch and the
    number of successful fetches."""
    return latest_fetches(pages).select("league", "year", "kind", "page_id", "fetched_at",
                                        "fetches")


def extract_game_cells(pages: DataFrame) -> DataFrame:
    """Every body row of the ``games`` table of every successful fetch:
    ``page_id, row_no, cells, n_cells``."""
    ok = pages.where(F.col("status") == OK).select(
        "page_id", F.posexplode(table_cells(F.col("html"), "games")).alias("_pos", "cells"))
    return ok.select("page_id", (F.col("_pos") + 1).cast("int").alias("row_no"), "cells",
                     F.size("cells").cast("int").alias("n_cells"))


def malformed_game_rows(pages: DataFrame) -> DataFrame:
    """Body rows of ``games`` tables whose cell count is not nine, so that the
    rows are reported instead of shifting the cells of later rows."""
    ok = pages.where(F.col("status") == OK).select(
        "page_id", "url",
        F.posexplode(F.transform(table_cells(F.col("html"), "games"), F.size)).alias(
            "_pos", "n_cells"))
    return (ok.where(F.col("n_cells") != GAME_WIDTH)
            .select("page_id", "url", (F.col("_pos") + 1).cast("int").alias("row_no"),
                    F.col("n_cells").cast("int").alias("n_cells")))


def _rows_of_both(pages: DataFrame, *columns: str) -> DataFrame:
    """The body rows of both standings tables, from one scan of the pages:
    the given columns, ``table_no``, ``_pos`` and ``_row``."""
    tables = F.array(*[body_rows(F.col("html"), t) for t in STANDINGS_TABLES])
    return (pages.select(*columns, F.posexplode(tables).alias("table_no", "_rows"))
            .select(*columns, "table_no", F.posexplode("_rows").alias("_pos", "_row")))


def extract_standings_headers(pages: DataFrame) -> DataFrame:
    """The team header of each body row of both standings tables of every
    successful fetch, with its qualification mark."""
    ok = pages.where(F.col("status") == OK)
    table_ids = F.array(*[F.lit(t) for t in STANDINGS_TABLES])
    out = _rows_of_both(ok, "page_id").select(
        "page_id", F.get(table_ids, F.col("table_no")).alias("table_id"),
        (F.col("_pos") + 1).cast("int").alias("row_no"), header_cell(F.col("_row")).alias("header"))
    return (out.where(F.col("header").isNotNull())
            .withColumn("qualified", suffix_flag("header")))


def _page_games(pages: DataFrame) -> DataFrame:
    """Per latest games page: ``page_id, league, year, games`` where games is
    the array of game rows (nine cells, both scores digits), checkpointed so
    the pages are parsed once."""
    latest = latest_pages(pages, "games")
    parsed = latest.select("page_id", "league", "year",
                           F.filter(table_cells(F.col("html"), "games"), _is_game_row)
                           .alias("games"))
    return cut_lineage(parsed)


def build_games(pages: DataFrame, compare: str = "numeric") -> DataFrame:
    """Scored games of the latest games pages with both sides' outcome codes
    and gap-free ids ordered by season, league and page row.

    ``compare='text'`` compares the scores as text, which ranks '10' below '2'.
    """
    page_games = _page_games(pages)
    offsets = ids_from_offsets(
        page_games.select("page_id", "league", "year", F.size("games").alias("_n")),
        ["year", "league"], "_n").select("page_id", "_off")
    rows = (page_games.join(offsets, "page_id")
            .select("league", "year", "_off", F.posexplode("games").alias("_pos", "c")))
    away_goals, home_goals = F.element_at("c", 3), F.element_at("c", 5)
    if compare == "numeric":
        away_goals, home_goals = digits_order(away_goals), digits_order(home_goals)
    kind = F.element_at("c", 6)
    return rows.select(
        (F.col("_off") + F.col("_pos")).cast("bigint").alias("id"), "league", "year",
        F.element_at("c", 2).alias("away"),
        F.element_at("c", 3).try_cast("int").alias("away_goals"),
        F.element_at("c", 4).alias("home"),
        F.element_at("c", 5).try_cast("int").alias("home_goals"),
        kind.alias("type"),
        classify_outcome(away_goals, home_goals, kind).alias("away_result"),
        classify_outcome(home_goals, away_goals, kind).alias("home_result"))


def build_teams(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The team dimension: distinct nicknames (last word) of home sides, with
    ids in code-point order. Shared nicknames merge; visitor-only teams are
    absent. With ``by``, such as ``league``, they merge within its values only,
    and the table has these columns too; the builders below then match teams
    by them as well."""
    names = games.select(*by, last_token("home").alias("team")).distinct()
    ranked = assign_ids(names.withColumn("_b", F.substring("team", 1, 1)), [*by, "_b"], ["team"])
    return ranked.select("id", *by, "team")


def _with_team(df: DataFrame, teams: DataFrame, nickname: Column, id_col: str) -> DataFrame:
    by = [c for c in teams.columns if c not in ("id", "team")]
    keys = teams.select(*by, F.col("team").alias("_nick"), F.col("id").alias(id_col))
    return df.withColumn("_nick", nickname).join(keys, [*by, "_nick"]).drop("_nick")


def build_schedule(games: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per game whose two nicknames are both teams."""
    g = _with_team(_with_team(games, teams, last_token("away"), "away_id"), teams, last_token("home"), "home_id")
    return g.select("id", "year", "away_id", "home_id")


def build_results(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Two rows per game, away first: ids 2*game-1 and 2*game, goals and the
    outcome code of the side. A side whose nickname is not a team has no row."""
    sides = games.select(
        F.col("id").alias("game_id"), "league", "year",
        F.inline(F.array(
            F.struct((F.col("id") * 2 - 1).alias("id"), F.col("away").alias("name"),
                     F.col("away_goals").alias("goals"),
                     F.col("away_result").alias("points_id")),
            F.struct((F.col("id") * 2).alias("id"), F.col("home").alias("name"),
                     F.col("home_goals").alias("goals"),
                     F.col("home_result").alias("points_id")))))
    return (_with_team(sides, teams, last_token("name"), "team_id")
            .select("id", "game_id", "year", "team_id", "goals", "points_id"))


def _standings_rows(pages: DataFrame) -> DataFrame:
    """Body rows of both standings tables of the latest standings pages:
    ``page_id, league, year, table_no, row_no, cells, header``."""
    rows = _rows_of_both(latest_pages(pages, "standings"), "page_id", "league", "year")
    return rows.select(
        "page_id", "league", "year", "table_no", (F.col("_pos") + 1).alias("row_no"),
        row_cells(F.col("_row")).alias("_raw"),
        header_cell(F.col("_row")).alias("header")).where(F.col("header").isNotNull())


def qualification_labels(pages: DataFrame, teams: DataFrame) -> DataFrame:
    """A qualification label per standings row whose nickname is a team, with
    ids in season, league, table (East first) and row order, and its league."""
    rows = _standings_rows(pages).withColumn("playoffs", suffix_flag("header"))
    labelled = _with_team(rows, teams, strip_marker(last_token("header")), "team_id")
    return (assign_ids(labelled, ["year", "league"], ["table_no", "row_no"])
            .select("id", "league", "team_id", "year", "playoffs"))


def build_playoffs(pages: DataFrame, teams: DataFrame) -> DataFrame:
    """The qualification labels as a league table, without their league."""
    return qualification_labels(pages, teams).drop("league")


def build_league(pages: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Builds games, teams, schedule, results and playoffs in one run and
    writes each to ``{folder}/{name}.parquet``. The games pages are parsed
    once; the other tables start from the written games and teams."""
    spark = pages.sparkSession

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    games = written("games", build_games(pages))
    teams = written("teams", build_teams(games))
    return {"games": games, "teams": teams,
            "schedule": written("schedule", build_schedule(games, teams)),
            "results": written("results", build_results(games, teams)),
            "playoffs": written("playoffs", build_playoffs(pages, teams))}


def unmatched_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Names on the games whose nickname is not a team, with the number of
    games each appears in."""
    names = games.select("league", "year", "id",
                         F.explode(F.array_distinct(F.array("away", "home"))).alias("name"))
    keys = teams.select(F.col("team").alias("_nick"))
    return (names.withColumn("_nick", last_token("name")).join(keys, "_nick", "left_anti")
            .groupBy("league", "year", "name").agg(F.count(F.lit(1)).alias("games")))


def unplayed_games(pages: DataFrame) -> DataFrame:
    """Scored and unplayed nine-cell rows per league-season on the latest
    games pages; repeated header rows count in neither."""
    latest = latest_pages(pages, "games")
    rows = (latest.select("league", "year",
                          F.explode(table_cells(F.col("html"), "games")).alias("c"))
            .where(F.size("c") == GAME_WIDTH))
    return rows.groupBy("league", "year").agg(
        F.count_if(is_digits(F.element_at("c", 3)) & is_digits(F.element_at("c", 5)))
        .alias("scored"),
        F.count_if(F.element_at("c", 3) == F.lit("")).alias("unplayed"))


def standings_page_check(pages: DataFrame) -> DataFrame:
    """Each standings row against the record computed from the games page of
    the same league-season: games, wins, losses, overtime losses and points."""
    games = build_games(pages)
    sides = games.select(
        "league", "year",
        F.inline(F.array(F.struct(F.col("away").alias("team"), F.col("away_result").alias("code")),
                         F.struct(F.col("home").alias("team"),
                                  F.col("home_result").alias("code")))))
    computed = sides.groupBy("league", "year", "team").agg(
        F.count(F.lit(1)).alias("_gp"), F.count_if(is_win("code")).alias("_w"),
        F.count_if(F.col("code") == 2).alias("_l"), F.count_if(F.col("code") == 3).alias("_ol"),
        F.sum(points_for("code")).cast("bigint").alias("computed_pts"))
    cells = [F.try_element_at("_raw", F.lit(i)).try_cast("int") for i in range(2, 7)]
    listed = _standings_rows(pages).select(
        "league", "year", F.replace("header", F.lit("*"), F.lit("")).alias("team"),
        *[c.alias(n) for c, n in zip(cells, ("_pgp", "_pw", "_pl", "_pol", "page_pts"))])
    same = [F.col(a) == F.col(b) for a, b in
            (("_pgp", "_gp"), ("_pw", "_w"), ("_pl", "_l"), ("_pol", "_ol"),
             ("page_pts", "computed_pts"))]
    ok = same[0]
    for s in same[1:]:
        ok = ok & s
    return (listed.join(computed, ["league", "year", "team"])
            .select("league", "year", "team", "page_pts", "computed_pts",
                    F.coalesce(ok, F.lit(False)).alias("matches")))


def refetched_pages(pages: DataFrame) -> DataFrame:
    """Urls fetched more than once: fetches, failures, first and last fetch
    time, distinct successful bodies and the status of the last fetch. Bodies
    are compared by a 256-bit digest, so the html is never shuffled."""
    p = pages.select("url", "fetched_at", "page_id", "status",
                     F.when(F.col("status") == OK, F.sha2("html", 256)).alias("_body"))
    return (p.groupBy("url")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.col("status") == OK).alias("ok_fetches"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.countDistinct("_body").alias("distinct_bodies"),
                 F.max(F.struct("fetched_at", "page_id", "status")).alias("_last"))
            .where(F.col("fetches") > 1)
            .select("url", "fetches", "ok_fetches", "first_fetched_at", "last_fetched_at",
                    "distinct_bodies", F.col("_last.status").alias("last_status")))


__all__ = [
    "latest_season_pages", "extract_game_cells", "malformed_game_rows",
    "extract_standings_headers", "build_games", "build_teams", "build_schedule",
    "build_results", "build_playoffs", "qualification_labels", "build_league", "unmatched_team_names", "unplayed_games",
    "standings_page_check", "refetched_pages", "page_kind",
]


# Reference SQL (DuckDB) restating the page jobs with its own regular
# expression engine.
_CELL_TEXT = ("replace(replace(replace(replace(replace(replace(replace("
              "regexp_replace({c}, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), "
              "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), "
              "'&amp;', '&')")


def _rows_sql(table_id: str) -> str:
    table = (f"regexp_extract(html, '(?s)<table(?:\\s[^>]*)?\\sid=\"{table_id}\"[^>]*>(.*?)"
             f"</table>', 1)")
    body = f"regexp_extract({table}, '(?s)<tbody(?:\\s[^>]*)?>(.*?)</tbody>', 1)"
    return f"regexp_extract_all({body}, '(?s)<tr(?:\\s[^>]*)?>(.*?)</tr>', 1)"


_CELLS = ("list_transform(regexp_extract_all(r, '(?s)<t[hd](?:\\s[^>]*)?>(.*?)</t[hd]>', 1), "
          "lambda c: " + _CELL_TEXT.format(c="c") + ")")
_HEADER = ("CASE WHEN regexp_matches(r, '<th(\\s|>)') THEN "
           + _CELL_TEXT.format(c="regexp_extract(r, '(?s)<th(?:\\s[^>]*)?>(.*?)</th>', 1)")
           + " END")

_LATEST = """
k AS (SELECT *, CASE WHEN regexp_matches(url, '/leagues/([^/]+)_([0-9]+)_games\\.html$') THEN 'games'
                     WHEN regexp_matches(url, '/leagues/([^/]+)_([0-9]+)\\.html$') THEN 'standings'
                END AS kind,
             coalesce(nullif(regexp_extract(url, '/leagues/([^/]+)_([0-9]+)_games\\.html$', 1), ''),
                      regexp_extract(url, '/leagues/([^/]+)_([0-9]+)\\.html$', 1)) AS league,
             CAST(coalesce(nullif(regexp_extract(url, '/leagues/([^/]+)_([0-9]+)_games\\.html$', 2), ''),
                  nullif(regexp_extract(url, '/leagues/([^/]+)_([0-9]+)\\.html$', 2), '')) AS INT) AS year
      FROM game_pages WHERE status = 200),
latest AS (SELECT league, year, kind, arg_max(page_id, (fetched_at, page_id)) AS page_id,
                  max(fetched_at) AS fetched_at, count(*) AS fetches
           FROM k WHERE kind IS NOT NULL GROUP BY league, year, kind),
lp AS (SELECT l.league, l.year, l.kind, p.page_id, p.html FROM latest l
       JOIN game_pages p ON p.page_id = l.page_id)"""

_GAME_ROWS = f"""
gr AS (SELECT page_id, league, year, unnest({_rows_sql('games')}) AS r,
              unnest(generate_series(1, len({_rows_sql('games')}))) AS row_no
       FROM lp WHERE kind = 'games'),
gc AS (SELECT page_id, league, year, row_no, {_CELLS} AS c FROM gr),
games AS (SELECT row_number() OVER (ORDER BY year, league, row_no) AS id, league, year,
                 c[2] AS away, CAST(c[3] AS INT) AS away_goals, c[4] AS home,
                 CAST(c[5] AS INT) AS home_goals, c[6] AS type
          FROM gc WHERE len(c) = 9 AND regexp_full_match(c[3], '[0-9]+')
                    AND regexp_full_match(c[5], '[0-9]+')),
g AS (SELECT *,
        CASE WHEN away_goals > home_goals THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
             WHEN type = 'OT' THEN 3 ELSE 2 END AS away_result,
        CASE WHEN home_goals > away_goals THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
             WHEN type = 'OT' THEN 3 ELSE 2 END AS home_result
      FROM games),
t AS (SELECT row_number() OVER (ORDER BY team) AS id, team FROM
        (SELECT DISTINCT string_split(home, ' ')[-1] AS team FROM g))"""

LATEST_SEASON_PAGES_SQL = f"""WITH {_LATEST}
SELECT league, year, kind, page_id, fetched_at, CAST(fetches AS BIGINT) AS fetches FROM latest"""

EXTRACT_GAME_CELLS_SQL = f"""
WITH gr AS (SELECT page_id, unnest({_rows_sql('games')}) AS r,
                   unnest(generate_series(1, len({_rows_sql('games')}))) AS row_no
            FROM game_pages WHERE status = 200)
SELECT page_id, CAST(row_no AS INT) AS row_no, {_CELLS} AS cells,
       CAST(len({_CELLS}) AS INT) AS n_cells FROM gr"""

MALFORMED_GAME_ROWS_SQL = f"""
WITH gr AS (SELECT page_id, url, unnest({_rows_sql('games')}) AS r,
                   unnest(generate_series(1, len({_rows_sql('games')}))) AS row_no
            FROM game_pages WHERE status = 200)
SELECT page_id, url, CAST(row_no AS INT) AS row_no, CAST(len({_CELLS}) AS INT) AS n_cells
FROM gr WHERE len({_CELLS}) <> 9"""

EXTRACT_STANDINGS_HEADERS_SQL = "\nUNION ALL\n".join(f"""
SELECT page_id, '{tid}' AS table_id, CAST(row_no AS INT) AS row_no, header,
       CAST(ends_with(header, '*') AS INT) AS qualified
FROM (SELECT page_id, row_no, {_HEADER} AS header FROM
        (SELECT page_id, unnest({_rows_sql(tid)}) AS r,
                unnest(generate_series(1, len({_rows_sql(tid)}))) AS row_no
         FROM game_pages WHERE status = 200))
WHERE header IS NOT NULL""" for tid in STANDINGS_TABLES)

UNPLAYED_GAMES_SQL = f"""WITH {_LATEST}, {_GAME_ROWS}
SELECT league, year,
       CAST(count(*) FILTER (WHERE regexp_full_match(c[3], '[0-9]+')
                               AND regexp_full_match(c[5], '[0-9]+')) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE c[3] = '') AS BIGINT) AS unplayed
FROM gc WHERE len(c) = 9 GROUP BY league, year"""

BUILD_GAMES_SQL = f"""WITH {_LATEST}, {_GAME_ROWS}
SELECT CAST(id AS BIGINT) AS id, league, year, away, away_goals, home, home_goals, type,
       CAST(away_result AS BIGINT) AS away_result, CAST(home_result AS BIGINT) AS home_result
FROM g"""

BUILD_TEAMS_SQL = f"""WITH {_LATEST}, {_GAME_ROWS}
SELECT CAST(id AS BIGINT) AS id, team FROM t"""

BUILD_SCHEDULE_SQL = f"""WITH {_LATEST}, {_GAME_ROWS}
SELECT g.id, g.year, a.id AS away_id, h.id AS home_id FROM g
JOIN t a ON a.team = string_split(g.away, ' ')[-1]
JOIN t h ON h.team = string_split(g.home, ' ')[-1]"""

BUILD_RESULTS_SQL = f"""WITH {_LATEST}, {_GAME_ROWS},
s AS (SELECT 2 * id - 1 AS id, id AS game_id, year, away AS name, away_goals AS goals,
             away_result AS points_id FROM g
      UNION ALL
      SELECT 2 * id, id, year, home, home_goals, home_result FROM g)
SELECT CAST(s.id AS BIGINT) AS id, CAST(s.game_id AS BIGINT) AS game_id, s.year,
       CAST(t.id AS BIGINT) AS team_id, s.goals, CAST(s.points_id AS BIGINT) AS points_id
FROM s JOIN t ON t.team = string_split(s.name, ' ')[-1]"""

BUILD_PLAYOFFS_SQL = f"""WITH {_LATEST}, {_GAME_ROWS},
sr AS ({' UNION ALL '.join(f'''SELECT league, year, {n} AS table_no, row_no, {_HEADER} AS header
        FROM (SELECT league, year, unnest({_rows_sql(tid)}) AS r,
                     unnest(generate_series(1, len({_rows_sql(tid)}))) AS row_no
              FROM lp WHERE kind = 'standings')''' for n, tid in enumerate(STANDINGS_TABLES))}),
lab AS (SELECT sr.*, t.id AS team_id, CAST(ends_with(header, '*') AS INT) AS playoffs
        FROM sr JOIN t ON t.team = replace(string_split(header, ' ')[-1], '*', '')
        WHERE header IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY year, league, table_no, row_no) AS BIGINT) AS id,
       CAST(team_id AS BIGINT) AS team_id, year, playoffs FROM lab"""

UNMATCHED_TEAM_NAMES_SQL = f"""WITH {_LATEST}, {_GAME_ROWS},
n AS (SELECT DISTINCT league, year, id, unnest([away, home]) AS name FROM g)
SELECT league, year, name, CAST(count(*) AS BIGINT) AS games FROM n
WHERE string_split(name, ' ')[-1] NOT IN (SELECT team FROM t)
GROUP BY league, year, name"""

REFETCHED_PAGES_SQL = """
SELECT url, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok_fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       CAST(count(DISTINCT html) FILTER (WHERE status = 200) AS BIGINT) AS distinct_bodies,
       arg_max(status, (fetched_at, page_id)) AS last_status
FROM game_pages GROUP BY url HAVING count(*) > 1"""
