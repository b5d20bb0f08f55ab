"""Loading, appending, merging and exporting the league tables.

Stored tables are versioned stores (``sources.snapshots``): a load of the
five league tables is one version committed as a whole, appended batches are
further versions, and merged or replaced tables are new complete versions.
Every check runs before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlab.functions.outcomes import points_table
from seasonlab.plans.feed import latest_per_game
from seasonlab.plans.features import training_set
from seasonlab.session import cut_lineage
from seasonlab.sources import snapshots
from seasonlab.sources.catalog import replace_tables
from seasonlab.sources.csv import read_csv_typed, write_csv
from seasonlab.sources.tables import GAME_FEED_SCHEMA, LEAGUE_SCHEMAS, POINTS_SCHEMA

# Tables of a league load, parents first.
LOAD_ORDER = ("points", "teams", "schedule", "results", "playoffs")
SCHEMAS = {"points": POINTS_SCHEMA, **LEAGUE_SCHEMAS}
TEXT_LIMITS = {"teams": ("team",), "points": ("result",)}
# Foreign keys checked by a load: (child, column, parent).
LOAD_FOREIGN_KEYS = (
    ("playoffs", "team_id", "teams"),
    ("schedule", "away_id", "teams"),
    ("schedule", "home_id", "teams"),
    ("results", "team_id", "teams"),
    ("results", "game_id", "schedule"),
    ("results", "points_id", "points"),
)
MAX_TEXT = 255

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def _count_query(name: str, check: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(check).alias("check"), "violations")


def load_checks(batch: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table and check, zeros included, for loading
    ``batch`` on top of ``stored`` (both keyed by table name)."""
    parts = []
    for name in LOAD_ORDER:
        df = batch[name]
        cols = SCHEMAS[name].fieldNames()
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        parts.append(_count_query(name, "not_null", df.where(any_null)))
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") > 1).select("id")
        bad_ids = repeated.unionByName(stored[name].select("id")).distinct()
        parts.append(_count_query(name, "primary_key", df.join(bad_ids, "id", "left_semi")))
        for c in TEXT_LIMITS.get(name, ()):
            parts.append(_count_query(name, "too_long", df.where(F.char_length(c) > MAX_TEXT)))
    for child, col, parent in LOAD_FOREIGN_KEYS:
        keys = batch[parent].select("id").unionByName(stored[parent].select("id")).distinct()
        orphans = (batch[child].where(F.col(col).isNotNull())
                   .join(keys.withColumnRenamed("id", col), col, "left_anti"))
        parts.append(_count_query(child, f"foreign_key:{col}", orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_league(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The stored league tables: all committed loads and appends."""
    return {name: snapshots.read_log(spark, store, SCHEMAS[name], name) for name in LOAD_ORDER}


def load_league(spark: SparkSession, tables: dict[str, DataFrame], store: str,
                points: DataFrame | None = None) -> DataFrame:
    """Validates the five league tables together and, only if every count is
    zero, appends all five to the store as one committed version (parents
    first). Returns the violation report."""
    batch = {"points": points if points is not None else points_table(spark),
             **{n: tables[n] for n in LEAGUE_SCHEMAS}}
    batch = {n: _typed(df, n) for n, df in batch.items()}
    report = load_checks(batch, stored_league(spark, store))
    rows = report.collect()
    if all(r.violations == 0 for r in rows):
        snapshots.commit_version(spark, store, snapshots.next_version(spark, store),
                                 {n: batch[n] for n in LOAD_ORDER})
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def append_league_rows(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Appends a batch of league rows, refusing rows whose id is already
    stored; copies of a row in the batch count once. Rerunning a batch
    appends nothing. Returns ``(table_name, offered, appended, refused)``."""
    stored = stored_league(spark, store)
    fresh, report = {}, []
    for name in tables:
        batch = _typed(tables[name], name).dropDuplicates(["id"])
        fresh[name] = batch.join(stored[name].select("id"), "id", "left_anti").select(
            *SCHEMAS[name].fieldNames())
    counts = {name: (tables[name].count(), fresh[name].count()) for name in tables}
    if any(new for _, new in counts.values()):
        snapshots.commit_version(spark, store, snapshots.next_version(spark, store),
                                 {n: fresh[n] for n in LOAD_ORDER if n in fresh})
    for name, (offered, new) in counts.items():
        report.append((name, offered, new, offered - new))
    return spark.createDataFrame(
        report, "table_name string, offered long, appended long, refused long")


def load_sound_rows(spark: SparkSession, tables: dict[str, DataFrame], database: str, folder: str) -> DataFrame:
    """Replaces the league tables of ``database`` by the sound rows of ``tables``,
    and its table ``rejected`` by the others, which are returned: ``table_name, id,
    reason``. Their files go to the new ``folder``.

    A row is rejected for the first of these reasons: ``null`` (in any column),
    ``too_long`` (a team's name) or ``orphan`` (it names a row that isn't loaded), so
    a rejected team takes along its games, and these the results of both sides.
    Rows with the same id count once.
    """
    sound, rejected = {"points": points_table(spark)}, []
    for name in LOAD_ORDER[1:]:
        rows = _typed(tables[name], name).dropDuplicates(["id"])
        has_null, orphan = F.lit(False), F.lit(False)
        for column in rows.columns:
            has_null = has_null | F.col(column).isNull()
        for i, (child, column, parent) in enumerate(LOAD_FOREIGN_KEYS):
            if child == name:
                known = sound[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_known{i}"))
                rows = rows.join(known, column, "left")
                orphan = orphan | F.col(f"_known{i}").isNull()
        reason = F.when(has_null, "null")
        for column in TEXT_LIMITS.get(name, ()):
            reason = reason.when(F.char_length(column) > MAX_TEXT, "too_long")
        checked = cut_lineage(rows.select(*SCHEMAS[name].fieldNames(), reason.when(orphan, "orphan").alias("_reason")))
        sound[name] = checked.where("_reason IS NULL").drop("_reason")
        rejected.append(checked.where("_reason IS NOT NULL").select(
            F.lit(name).alias("table_name"), "id", F.col("_reason").alias("reason")))
    replace_tables(spark, database, {**sound, "rejected": reduce(DataFrame.unionByName, rejected)}, folder)
    return spark.table(f"`{database}`.`rejected`")


LOAD_SOUND_ROWS_SQL = """
WITH t AS (SELECT *, CASE WHEN id IS NULL OR team IS NULL OR full_name IS NULL OR league IS NULL THEN 'null'
                          WHEN length(team) > 255 THEN 'too_long' END AS reason FROM (SELECT DISTINCT * FROM teams)),
team AS (SELECT id FROM t WHERE reason IS NULL),
s AS (SELECT *, CASE WHEN id IS NULL OR year IS NULL OR away_id IS NULL OR home_id IS NULL THEN 'null'
                     WHEN away_id NOT IN (FROM team) OR home_id NOT IN (FROM team) THEN 'orphan' END AS reason
      FROM (SELECT DISTINCT * FROM schedule)),
game AS (SELECT id FROM s WHERE reason IS NULL),
r AS (SELECT *, CASE WHEN id IS NULL OR game_id IS NULL OR year IS NULL OR team_id IS NULL OR goals IS NULL
                       OR points_id IS NULL THEN 'null'
                     WHEN team_id NOT IN (FROM team) OR game_id NOT IN (FROM game) OR points_id NOT BETWEEN 1 AND 4
                       THEN 'orphan' END AS reason FROM (SELECT DISTINCT * FROM results)),
p AS (SELECT *, CASE WHEN id IS NULL OR team_id IS NULL OR year IS NULL OR playoffs IS NULL THEN 'null'
                     WHEN team_id NOT IN (FROM team) THEN 'orphan' END AS reason FROM (SELECT DISTINCT * FROM playoffs))
SELECT 'teams' AS table_name, id, reason FROM t WHERE reason IS NOT NULL
UNION ALL SELECT 'schedule', id, reason FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'results', id, reason FROM r WHERE reason IS NOT NULL
UNION ALL SELECT 'playoffs', id, reason FROM p WHERE reason IS NOT NULL"""


TRAINING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("wins", T.LongType()), T.StructField("points", T.LongType()),
    T.StructField("goal_diff", T.LongType()), T.StructField("strength", T.LongType()),
    T.StructField("playoffs", T.IntegerType()),
])


def incremental_training_set(spark: SparkSession, teams: DataFrame, schedule: DataFrame,
                             results: DataFrame, playoffs: DataFrame, seasons: Sequence[int],
                             store: str, **params) -> DataFrame:
    """Recomputes the training rows of ``seasons`` and replaces those seasons
    in the stored training table (a new complete version, partitioned by
    season). Features of a season depend only on that season's rows, so the
    inputs are filtered by season before any work."""
    seasons = sorted(set(int(y) for y in seasons))
    in_seasons = F.col("year").isin(*seasons)
    fresh = training_set(teams, schedule.where(in_seasons), results.where(in_seasons),
                         playoffs.where(in_seasons), ordered=False, **params)
    kept = snapshots.read_version(spark, store, TRAINING_SCHEMA).where(~in_seasons)
    snapshots.commit_version(spark, store, snapshots.next_version(spark, store),
                             {snapshots.DATA: kept.unionByName(fresh)},
                             {snapshots.DATA: ("year",)})
    return snapshots.read_version(spark, store, TRAINING_SCHEMA)


def merge_feed_games(spark: SparkSession, batch: DataFrame, store: str) -> DataFrame:
    """Merges feed records into the stored games table keyed by game: the
    record with the latest ingested_at (ties: larger feed_seq) wins, whatever
    the batch split or order. Returns the merged table."""
    previous = snapshots.read_version(spark, store, FEED_GAMES_SCHEMA)
    merged = latest_per_game(previous.unionByName(
        batch.select(*FEED_GAMES_SCHEMA.fieldNames())))
    snapshots.commit_version(spark, store, snapshots.next_version(spark, store),
                             {snapshots.DATA: merged})
    return snapshots.read_version(spark, store, FEED_GAMES_SCHEMA)


FEED_GAMES_SCHEMA = T.StructType(
    [GAME_FEED_SCHEMA[c] for c in ("league", "game_date", "away", "home", "year", "away_goals",
                                   "home_goals", "type", "feed_seq", "ingested_at")])


def copies_compared(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row that compares two tables with the same columns as multisets (NULLs
    equal): ``missing``, the rows of ``written`` less those of ``read``, and
    ``different``, how many distinct rows they don't hold equally often."""
    both = written.withColumn("_copies", F.lit(1)).unionByName(read.withColumn("_copies", F.lit(-1)))
    rows = both.groupBy(*written.columns).agg(F.sum("_copies").alias("_copies"))
    return rows.agg(F.coalesce(F.sum("_copies"), F.lit(0).cast("long")).alias("missing"),
                    F.count_if(F.col("_copies") != 0).alias("different"))


def export_league_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                      check: bool = True) -> DataFrame:
    """Writes each table as a CSV folder with a header and reads it back
    binding fields by position to the declared types, failing on malformed
    lines. Each export is a new committed version under ``out_dir``
    (``sources.snapshots``), which replaces earlier output as the current one
    without deleting it. Returns rows written and read per table; with
    ``check``, raises if the rows read back differ from the input as a
    multiset. Rows are counted while they are written and compared, not in
    passes of their own."""
    typed = {name: _typed(df, name) for name, df in tables.items()}
    counts = {name: Observation() for name in tables}

    def write(path: str) -> None:
        for name, df in typed.items():
            write_csv(df.observe(counts[name], F.count(F.lit(1)).alias("rows")), f"{path}/{name}")

    path = snapshots.commit_files(spark, out_dir, snapshots.next_version(spark, out_dir), write)
    report = []
    for name, df in typed.items():
        back = read_csv_typed(spark, f"{path}/{name}", SCHEMAS[name])
        written = counts[name].get["rows"]
        if check:
            missing, different = copies_compared(df, back).first()
            if different:
                raise ValueError(f"{name}: rows read back differ from the rows written")
            read = written - missing
        else:
            read = back.count()
        report.append((name, written, read))
    return spark.createDataFrame(report, "table_name string, rows_written long, rows_read long")
