"""Feed jobs, streaming jobs and the stored league tables."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seasonlab.plans import feed, loading
from seasonlab.plans.features import training_set
from seasonlab.sources.tables import GAME_FEED_SCHEMA, TEAMS_SCHEMA, League, read_table
from seasonlab.streaming import feed_stream

from league_helpers import assert_same, duck, rows_of, sql_rows

CASES = [
    ("classify_outcomes", feed.classify_outcomes, feed.CLASSIFY_OUTCOMES_SQL),
    ("text_compare_flips", feed.text_compare_flips, feed.TEXT_COMPARE_FLIPS_SQL),
    ("quarantine_feed_rows", feed.quarantine_feed_rows, feed.QUARANTINE_FEED_ROWS_SQL),
    ("late_feed_rows", feed.late_feed_rows, feed.LATE_FEED_ROWS_SQL),
    ("upsert_feed_games", feed.latest_per_game, feed.UPSERT_FEED_GAMES_SQL),
    ("ingest_game_feed", feed.first_of_each_content, feed.INGEST_GAME_FEED_SQL),
    ("live_standings", lambda f: feed.standings_from_games(feed.latest_per_game(f)),
     feed.LIVE_STANDINGS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_jobs_match_reference_sql(spark, sf_odd, name, build, sql):
    assert_same(build(read_table(spark, sf_odd, "game_feed")), duck(sf_odd), sql)


def test_text_flips_need_two_digit_scores(spark, sf_odd):
    rows = feed.text_compare_flips(read_table(spark, sf_odd, "game_feed")).collect()
    assert all(max(len(r.away_goals), len(r.home_goals)) >= 2 for r in rows)


def _split_feed(spark, src, parts, folder):
    """Writes the feed as several files in feed_seq order, one per part."""
    df = spark.read.parquet(src)
    bounds = df.approxQuantile("feed_seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(parts):
        (df.where((F.col("feed_seq") > edges[i]) & (F.col("feed_seq") <= edges[i + 1]))
         .coalesce(1).write.parquet(f"{folder}/part={i:03d}"))
    files = []
    for root, _, names in os.walk(folder):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    flat = f"{folder}/flat"
    os.makedirs(flat)
    for i, path in enumerate(sorted(files)):
        os.link(path, f"{flat}/{i:03d}.parquet")
    return flat


def test_streams_survive_restart(spark, sf_odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _split_feed(spark, f"{sf_odd}/game_feed.parquet", 4, f"{work}/src")
    # The first run is stopped after its first micro-batch; the restart
    # finishes the rest from the checkpoint.
    q = feed_stream.live_standings(spark, src, f"{work}/st", f"{work}/ck", max_files_per_trigger=1,
                                   available_now=False)
    deadline = time.time() + 120
    while q.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    q = feed_stream.live_standings(spark, src, f"{work}/st", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(feed_stream.read_standings(spark, f"{work}/st"))
    assert got == sql_rows(duck(sf_odd), feed.LIVE_STANDINGS_SQL)

    q = feed_stream.ingest_game_feed(spark, src, f"{work}/games", f"{work}/ck2",
                                     max_files_per_trigger=1)
    q.awaitTermination()
    q = feed_stream.ingest_game_feed(spark, src, f"{work}/games", f"{work}/ck2",
                                     max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(feed_stream.read_games(spark, f"{work}/games"))
    assert got == sql_rows(duck(sf_odd), feed.INGEST_GAME_FEED_SQL)


def test_a_correction_takes_back_what_a_game_gave(spark):
    """Made-up games: a later record without a score clears its game, one that arrives out of order
    changes nothing, and a batch that runs twice counts once."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, schema in (("records", GAME_FEED_SCHEMA), ("totals", feed_stream.STANDINGS_SCHEMA)):
        feed_stream._create(spark, f"{work}/{part}", schema)

    def batch(*rows):
        return spark.createDataFrame([(seq, "L", 2024, day, "A", a, "B", b, kind, datetime(2024, 1, arrived))
                                      for seq, day, a, b, kind, arrived in rows], GAME_FEED_SCHEMA)

    def totals():
        return {r.team: tuple(r)[3:] for r in feed_stream.read_standings(spark, work).collect()}

    feed_stream.update_standings(batch((1, "2023-12-01", "3", "1", "", 2), (2, "2024-01-05", "2", "4", "OT", 6)), 0, work)
    assert totals() == {"A": (2, 1, 3, 5, 5), "B": (2, 1, 2, 5, 5)}
    second = batch((3, "2023-12-01", "0", "1", "", 3), (4, "2023-12-01", "9", "1", "", 1))
    for _ in range(2):
        feed_stream.update_standings(second, 1, work)
        assert totals() == {"A": (2, 0, 1, 2, 5), "B": (2, 2, 4, 5, 2)}
    feed_stream.update_standings(batch((5, "2023-12-01", "", "", "", 4), (6, "2024-01-05", "", "", "", 7)), 2, work)
    assert totals() == {}


def test_merge_is_order_free_and_idempotent(spark, sf_odd):
    records = read_table(spark, sf_odd, "game_feed")
    want = sql_rows(duck(sf_odd), feed.UPSERT_FEED_GAMES_SQL)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/games"
    late = records.where("feed_seq % 3 = 0")
    early = records.where("feed_seq % 3 <> 0")
    loading.merge_feed_games(spark, late, store)
    loading.merge_feed_games(spark, early, store)
    out = loading.merge_feed_games(spark, early, store)
    assert rows_of(out) == want


def test_load_refuses_dirty_tables_and_accepts_clean_ones(spark, sf_odd):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/league"
    lg = League.read(spark, sf_odd)
    report = {(r.table_name, r.check): r.violations
              for r in loading.load_league(spark, lg.tables(), store).collect()}
    assert len(report) == 18 and any(report.values())
    assert loading.stored_league(spark, store)["teams"].count() == 0
    # A clean league: drop copies, then keep only rows whose parents exist.
    teams = lg.teams.dropDuplicates(["id"]).where("team IS NOT NULL AND length(team) <= 255")
    schedule = (lg.schedule.dropDuplicates(["id"])
                .join(teams.select(F.col("id").alias("away_id")), "away_id", "left_semi")
                .join(teams.select(F.col("id").alias("home_id")), "home_id", "left_semi"))
    results = (lg.results.dropDuplicates(["id"]).where("goals IS NOT NULL AND points_id <= 4")
               .join(teams.select(F.col("id").alias("team_id")), "team_id", "left_semi")
               .join(schedule.select(F.col("id").alias("game_id")), "game_id", "left_semi"))
    playoffs = (lg.playoffs.dropDuplicates(["id"])
                .join(teams.select(F.col("id").alias("team_id")), "team_id", "left_semi"))
    clean = {"teams": teams, "schedule": schedule, "results": results, "playoffs": playoffs}
    report = loading.load_league(spark, clean, store).collect()
    assert all(r.violations == 0 for r in report)
    stored = loading.stored_league(spark, store)
    assert stored["results"].count() == results.count()
    again = {(r.table_name, r.check): r.violations
             for r in loading.load_league(spark, clean, store).collect()}
    assert again[("teams", "primary_key")] == teams.count()


def test_append_is_idempotent(spark, sf_odd):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/league"
    tables = League.read(spark, sf_odd).tables()
    first = {r.table_name: r for r in loading.append_league_rows(spark, tables, store).collect()}
    second = {r.table_name: r for r in loading.append_league_rows(spark, tables, store).collect()}
    assert all(r.appended == 0 for r in second.values())
    stored = loading.stored_league(spark, store)
    for name, r in first.items():
        assert stored[name].count() == r.appended == stored[name].select("id").distinct().count()


def test_incremental_training_set_equals_full(spark, sf_small):
    lg = League.read(spark, sf_small)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/training"
    years = sorted(r.year for r in lg.playoffs.select("year").distinct().collect())
    for seasons in (years[::2], years[1::2], years[:1], years[1::2]):
        out = loading.incremental_training_set(spark, lg.teams, lg.schedule, lg.results,
                                               lg.playoffs, seasons, store)
    full = training_set(lg.teams, lg.schedule, lg.results, lg.playoffs)
    assert rows_of(out) == rows_of(full)


def test_csv_round_trip(spark, sf_odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lg = League.read(spark, sf_odd)
    report = loading.export_league_csv(spark, lg.tables(), out).collect()
    assert {r.table_name for r in report} == {"teams", "schedule", "results", "playoffs"}
    assert all(r.rows_written == r.rows_read for r in report)


@pytest.mark.parametrize("check", [True, False])
def test_csv_export_counts_odd_and_no_rows(spark, check):
    """Made-up teams: copies, NULLs and the empty string."""
    rows = [(1, "a", "x, \"a\"", "L"), (1, "a", "x, \"a\"", "L"), (None, None, "", None), (None, None, None, None)]
    teams = spark.createDataFrame(rows, TEAMS_SCHEMA)
    for table in (teams, teams.limit(0), teams.where("false")):
        report = loading.export_league_csv(spark, {"teams": table}, tempfile.mkdtemp(prefix="run-", dir="/tmp"), check)
        assert [tuple(r) for r in report.collect()] == [("teams", table.count(), table.count())]


def test_csv_export_refuses_other_copies(spark, monkeypatch):
    teams = spark.createDataFrame([(1, "a", "x a", "L"), (1, "a", "x a", "L"), (2, None, "x b", "L")], TEAMS_SCHEMA)
    other = spark.createDataFrame([(1, "a", "x a", "L"), (2, None, "x b", "L"), (2, None, "x b", "L")], TEAMS_SCHEMA)
    assert tuple(loading.copies_compared(teams, other).first()) == (0, 2)
    assert tuple(loading.copies_compared(teams, teams.limit(0)).first()) == (3, 2)
    monkeypatch.setattr(loading, "read_csv_typed", lambda *_: other)
    with pytest.raises(ValueError, match="teams"):
        loading.export_league_csv(spark, {"teams": teams}, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_csv_export_compares_in_one_pass(spark, sf_small):
    teams = League.read(spark, sf_small).teams
    plan = loading.copies_compared(teams, teams)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("hashpartitioning") == 1


def test_team_registry_keys_are_shared_gap_free_and_stable(spark, sf_odd):
    records = read_table(spark, sf_odd, "game_feed")
    full = feed.feed_team_registry(records).collect()
    keys = sorted({r.team_key for r in full})
    assert keys == list(range(1, len(keys) + 1))
    by_norm = {}
    for r in full:
        by_norm.setdefault((r.league, r.norm_name), set()).add(r.team_key)
        assert r.norm_name == " ".join(r.name.replace("&", " and ").split()).lower()
    assert all(len(k) == 1 for k in by_norm.values())
    # Names already seen keep their keys when later records arrive.
    cut = records.approxQuantile("feed_seq", [0.5], 0.0)[0]
    early = {(r.league, r.name): r.team_key
             for r in feed.feed_team_registry(records.where(F.col("feed_seq") <= cut)).collect()}
    later = {(r.league, r.name): r.team_key for r in full}
    assert early and all(later[k] == v for k, v in early.items())
