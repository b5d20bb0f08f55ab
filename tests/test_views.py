"""SQL over the registered views gives what the same SQL gives in DuckDB."""

from __future__ import annotations

from seasonlab.functions.outcomes import OUTCOMES
from seasonlab.sources.views import register_views

from league_helpers import duck, rows_of, sql_rows

POINTS_PER_TEAM_SEASON = """
SELECT r.team_id, r.year, count(*) AS games, sum(p.points) AS points
FROM (SELECT DISTINCT * FROM results) r JOIN points p ON p.id = r.points_id
GROUP BY r.team_id, r.year"""


def test_sql_over_views_matches_duckdb(spark, sf_odd):
    names = register_views(spark, sf_odd)
    assert {"teams", "schedule", "results", "playoffs", "points"} <= set(names)
    con = duck(sf_odd)
    values = ", ".join(f"({i}, '{r}', {p})" for i, r, p in OUTCOMES)
    con.execute(f"CREATE VIEW points AS SELECT * FROM (VALUES {values}) t(id, result, points)")
    assert rows_of(spark.sql(POINTS_PER_TEAM_SEASON)) == sql_rows(con, POINTS_PER_TEAM_SEASON)


def test_missing_tables_are_skipped(spark, tmp_path):
    assert register_views(spark, str(tmp_path)) == ["points"]
    assert spark.sql("SELECT count(*) AS n FROM points").first().n == 4
