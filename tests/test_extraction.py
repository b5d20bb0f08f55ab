"""Page extraction against reference SQL and an independent HTML parser."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest

from seasonlab.plans import extraction
from seasonlab.sources.tables import read_table

from league_helpers import assert_same, duck, rows_of


def _games_then(fn):
    def build(spark, d):
        games = extraction.build_games(read_table(spark, d, "game_pages"))
        return fn(games, extraction.build_teams(games))
    return build


CASES = [
    ("latest_season_pages", lambda s, d: extraction.latest_season_pages(
        read_table(s, d, "game_pages")), extraction.LATEST_SEASON_PAGES_SQL),
    ("extract_game_cells", lambda s, d: extraction.extract_game_cells(
        read_table(s, d, "game_pages")), extraction.EXTRACT_GAME_CELLS_SQL),
    ("malformed_game_rows", lambda s, d: extraction.malformed_game_rows(
        read_table(s, d, "game_pages")), extraction.MALFORMED_GAME_ROWS_SQL),
    ("extract_standings_headers", lambda s, d: extraction.extract_standings_headers(
        read_table(s, d, "game_pages")), extraction.EXTRACT_STANDINGS_HEADERS_SQL),
    ("unplayed_games", lambda s, d: extraction.unplayed_games(
        read_table(s, d, "game_pages")), extraction.UNPLAYED_GAMES_SQL),
    ("refetched_pages", lambda s, d: extraction.refetched_pages(
        read_table(s, d, "game_pages")), extraction.REFETCHED_PAGES_SQL),
    ("build_games", lambda s, d: extraction.build_games(read_table(s, d, "game_pages")),
     extraction.BUILD_GAMES_SQL),
    ("build_teams", _games_then(lambda g, t: t), extraction.BUILD_TEAMS_SQL),
    ("build_schedule", _games_then(extraction.build_schedule), extraction.BUILD_SCHEDULE_SQL),
    ("build_results", _games_then(extraction.build_results), extraction.BUILD_RESULTS_SQL),
    ("unmatched_team_names", _games_then(extraction.unmatched_team_names),
     extraction.UNMATCHED_TEAM_NAMES_SQL),
    ("build_playoffs", lambda s, d: extraction.build_playoffs(
        read_table(s, d, "game_pages"),
        extraction.build_teams(extraction.build_games(read_table(s, d, "game_pages")))),
     extraction.BUILD_PLAYOFFS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, build, sql):
    assert_same(build(spark, sf_odd), duck(sf_odd), sql)


class _RowCells(HTMLParser):
    """Cell texts of the body rows of one table, by the standard library parser."""

    def __init__(self, table_id):
        super().__init__(convert_charrefs=True)
        self.table_id, self.depth, self.in_body = table_id, 0, False
        self.rows, self.cell = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.depth = self.depth + 1 if self.depth else (1 if dict(attrs).get("id") == self.table_id else 0)
        elif self.depth and tag == "tbody":
            self.in_body = True
        elif self.depth and self.in_body and tag == "tr":
            self.rows.append([])
        elif self.depth and self.in_body and tag in ("td", "th"):
            self.cell = ""

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
        elif tag == "tbody":
            self.in_body = False
        elif tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append(self.cell)
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data


def test_cells_match_standard_parser(spark, sf_mid):
    pages = read_table(spark, sf_mid, "game_pages")
    want = []
    for row in pages.where("status = 200").select("page_id", "html").collect():
        parser = _RowCells("games")
        parser.feed(row.html)
        want += [(row.page_id, i + 1, tuple(c)) for i, c in enumerate(parser.rows)]
    got = [(r.page_id, r.row_no, tuple(r.cells)) for r in
           extraction.extract_game_cells(pages).collect()]
    assert sorted(got) == sorted(want) and want


def test_game_ids_are_gap_free_and_ignore_partitioning(spark, sf_odd):
    pages = read_table(spark, sf_odd, "game_pages")
    ids = [r.id for r in extraction.build_games(pages).select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    again = rows_of(extraction.build_games(pages.repartition(7)))
    assert again == rows_of(extraction.build_games(pages))


def test_text_comparison_flips_two_digit_scores(spark, sf_odd):
    pages = read_table(spark, sf_odd, "game_pages")
    num = {r.id: r for r in extraction.build_games(pages).collect()}
    txt = {r.id: r for r in extraction.build_games(pages, compare="text").collect()}
    flips = [i for i in num if num[i].away_result != txt[i].away_result]
    for i in flips:
        assert max(num[i].away_goals, num[i].home_goals) >= 10


def test_standings_page_check_mostly_agrees(spark, sf_odd):
    out = extraction.standings_page_check(read_table(spark, sf_odd, "game_pages")).collect()
    assert out and sum(r.matches for r in out) >= 0.5 * len(out)


def test_league_in_one_run(spark, sf_small, tmp_path):
    tables = extraction.build_league(read_table(spark, sf_small, "game_pages"), str(tmp_path))
    statements = {"games": extraction.BUILD_GAMES_SQL, "teams": extraction.BUILD_TEAMS_SQL,
                  "schedule": extraction.BUILD_SCHEDULE_SQL, "results": extraction.BUILD_RESULTS_SQL,
                  "playoffs": extraction.BUILD_PLAYOFFS_SQL}
    assert tables.keys() == statements.keys()
    with duck(sf_small) as con:
        for name, sql in statements.items():
            assert_same(tables[name], con, sql)
