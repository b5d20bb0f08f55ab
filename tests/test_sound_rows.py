"""Loading the sound rows of an export and setting the others aside."""

from __future__ import annotations

import tempfile

from league_helpers import assert_same, duck, rows_of
from seasonlab import jobs
from seasonlab.plans import loading
from seasonlab.sources.tables import LEAGUE_SCHEMAS


def test_rejected_rows_by_hand(spark):
    """Team 2's name is too long and team 3 has none: both take their games along."""
    rows = {
        "teams": [(1, "Owls", "Ash Owls", "A"), (1, "Owls", "Ash Owls", "A"), (2, "x" * 256, "long", "A"),
                  (3, None, "none", "A"), (4, "é" * 255, "fits", "A")],
        "schedule": [(10, 2001, 1, 4), (11, 2001, 1, 2), (12, 2001, 3, 4), (13, None, 2, 2)],
        "results": [(20, 10, 2001, 1, 3, 1), (21, 10, 2001, 4, 1, 5), (22, 11, 2001, 1, 2, 1), (23, 10, 2001, 4, None, 2),
                    (24, 99, 2001, 4, 1, 2)],
        "playoffs": [(30, 1, 2001, 1), (31, 2, 2001, 0)]}
    tables = {name: spark.createDataFrame(rows[name], schema) for name, schema in LEAGUE_SCHEMAS.items()}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE sound_by_hand LOCATION '{folder}/database'")
    for run in ("first", "again"):
        found = loading.load_sound_rows(spark, tables, "sound_by_hand", f"{folder}/{run}")
        assert rows_of(found) == sorted([
            ("teams", 2, "too_long"), ("teams", 3, "null"), ("schedule", 11, "orphan"), ("schedule", 12, "orphan"),
            ("schedule", 13, "null"), ("results", 21, "orphan"), ("results", 22, "orphan"), ("results", 23, "null"),
            ("results", 24, "orphan"), ("playoffs", 31, "orphan")], key=repr)
        stored = {name: rows_of(spark.table(f"sound_by_hand.{name}").select("id")) for name in loading.LOAD_ORDER}
        assert stored == {"points": [(1,), (2,), (3,), (4,)], "teams": [(1,), (4,)], "schedule": [(10,)],
                          "results": [(20,)], "playoffs": [(30,)]}


def test_loaded_rows_pass_every_check(spark, sf_odd):
    found = jobs.load_sound_rows(spark, sf_odd)
    assert_same(found, duck(sf_odd), loading.LOAD_SOUND_ROWS_SQL)
    database = max(d.name for d in spark.catalog.listDatabases() if d.name.startswith("league_rows"))
    tables = {name: spark.table(f"{database}.{name}") for name in LEAGUE_SCHEMAS}
    report = loading.load_league(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    assert all(r.violations == 0 for r in report.collect())
