"""Batch jobs over the results feed.

Feed records arrive as ``(feed_seq, league, year, game_date, away,
away_goals, home, home_goals, type, ingested_at)``, scores as text. A game is
identified by league, date and the two names as sent. Records can repeat,
correct earlier ones, arrive late or carry malformed values; the jobs here
classify, validate, measure and merge them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlab.functions.outcomes import classify_outcome
from seasonlab.functions.text import digits_order, is_digits, trimmed
from seasonlab.operators.sequence import assign_ids

GAME_KEY = ("league", "game_date", "away", "home")
CONTENT = ("league", "year", "game_date", "away", "away_goals", "home", "home_goals", "type")
LATE_HOURS = 48
MAX_NAME = 255
_MICROS_PER_HOUR = 3_600_000_000

# Validation rules in the order they are tested; a record is reported with
# the first rule it breaks.
QUARANTINE_RULES = ("missing_team", "same_team", "bad_score", "half_score", "bad_type",
                    "long_name")


def scored_records(feed: DataFrame) -> DataFrame:
    """Records whose two trimmed scores are non-empty strings of digits."""
    return feed.where(is_digits(trimmed("away_goals")) & is_digits(trimmed("home_goals")))


def _scores(compare: str) -> tuple[Column, Column]:
    away, home = trimmed("away_goals"), trimmed("home_goals")
    if compare == "numeric":
        return digits_order(away), digits_order(home)
    if compare == "text":
        return away, home
    raise ValueError(f"compare must be 'numeric' or 'text', not {compare!r}")


def classify_outcomes(feed: DataFrame, compare: str = "numeric") -> DataFrame:
    """Outcome codes of both sides of each scored record; types compare exactly
    as stored, so 'ot' or 'OT ' count as regulation."""
    away, home = _scores(compare)
    return scored_records(feed).select(
        "feed_seq",
        classify_outcome(away, home, "type").alias("away_result"),
        classify_outcome(home, away, "type").alias("home_result"))


def text_compare_flips(feed: DataFrame) -> DataFrame:
    """Scored records whose outcome changes when scores compare as text."""
    na, nh = _scores("numeric")
    ta, th = _scores("text")
    out = scored_records(feed).select(
        "feed_seq", trimmed("away_goals").alias("away_goals"),
        trimmed("home_goals").alias("home_goals"),
        classify_outcome(na, nh, "type").alias("numeric_away"),
        classify_outcome(ta, th, "type").alias("text_away"),
        classify_outcome(nh, na, "type").alias("numeric_home"),
        classify_outcome(th, ta, "type").alias("text_home"))
    return out.where((F.col("numeric_away") != F.col("text_away"))
                     | (F.col("numeric_home") != F.col("text_home")))


def _broken_rule() -> Column:
    def empty(c: str) -> Column:
        return trimmed(c) == F.lit("")

    def bad_score(c: str) -> Column:
        return F.col(c).isNull() | (~empty(c) & ~is_digits(trimmed(c)))

    missing = (F.col("away").isNull() | F.col("home").isNull() | empty("away") | empty("home"))
    kind = F.upper(trimmed("type"))
    rules = [
        missing,
        F.col("away") == F.col("home"),
        bad_score("away_goals") | bad_score("home_goals"),
        empty("away_goals") != empty("home_goals"),
        F.col("type").isNull() | ~kind.isin("", "OT", "SO"),
        (F.char_length("away") > MAX_NAME) | (F.char_length("home") > MAX_NAME),
    ]
    reason = None
    for name, cond in zip(QUARANTINE_RULES, rules):
        reason = (F.when(cond, F.lit(name)) if reason is None
                  else reason.when(cond, F.lit(name)))
    return reason


def with_reason(feed: DataFrame) -> DataFrame:
    """Adds ``reason``: the first validation rule a record breaks, or NULL."""
    return feed.withColumn("reason", _broken_rule())


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """``(feed_seq, reason)`` for every record that breaks a rule."""
    return with_reason(feed).where(F.col("reason").isNotNull()).select("feed_seq", "reason")


def split_feed(feed: DataFrame, games_path: str, quarantine_path: str) -> None:
    """Appends valid records to the games table and invalid ones, with their
    reason, to the quarantine table (one pass over the feed per table)."""
    checked = with_reason(feed)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(games_path)
    checked.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)


def _utc_midnight(year: Column, month: Column, day: Column, ntz: bool) -> Column:
    zero = F.lit(0)
    if ntz:
        return F.make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.make_timestamp(year, month, day, zero, zero, zero, F.lit("UTC"))


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Per league-season: records, records over 48 hours late, records
    ingested after the 30th of June of their season, and the largest lateness
    in hours. Times without a zone are read as UTC, and dates start at UTC
    midnight, whatever the session time zone. A record whose date does not
    exist is counted, but its lateness is unknown."""
    ntz = isinstance(feed.schema["ingested_at"].dataType, T.TimestampNTZType)
    day = F.try_to_date("game_date")
    start = _utc_midnight(F.year(day), F.month(day), F.dayofmonth(day), ntz)
    season_end = _utc_midnight(F.col("year"), F.lit(7), F.lit(1), ntz)
    lateness = F.timestamp_diff("MICROSECOND", start, F.col("ingested_at")) / F.lit(
        float(_MICROS_PER_HOUR))
    rows = feed.select("league", "year", lateness.alias("_late"),
                       (F.col("ingested_at") >= season_end).alias("_very"))
    return rows.groupBy("league", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_late") > LATE_HOURS).alias("late_records"),
        F.count_if("_very").alias("very_late_records"),
        F.max("_late").alias("max_lateness_hours"))


def latest_per_game(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per game key (no NULL key column) and ``by``: the record with the latest
    ingested_at, ties to the larger feed_seq. Merging is associative, so any
    batch split or arrival order gives the same rows."""
    keyed = records.where(F.col("league").isNotNull() & F.col("game_date").isNotNull()
                          & F.col("away").isNotNull() & F.col("home").isNotNull())
    rest = [c for c in ("year", "away_goals", "home_goals", "type")]
    latest = F.max(F.struct("ingested_at", "feed_seq", *rest)).alias("_r")
    return keyed.groupBy(*GAME_KEY, *by).agg(latest).select(
        *GAME_KEY, *by, *[F.col(f"_r.{c}").alias(c) for c in rest],
        F.col("_r.feed_seq").alias("feed_seq"), F.col("_r.ingested_at").alias("ingested_at"))


def first_of_each_content(records: DataFrame) -> DataFrame:
    """One row per distinct record content (NULLs equal), carrying the
    smallest feed_seq and its ingested_at."""
    first = F.min(F.struct("feed_seq", "ingested_at")).alias("_f")
    return records.groupBy(*CONTENT).agg(first).select(
        F.col("_f.feed_seq").alias("feed_seq"), *CONTENT,
        F.col("_f.ingested_at").alias("ingested_at"))


def goals_of(score: str) -> Column:
    """The goals of a valid score; 0 if they exceed 64 bits."""
    return F.coalesce(trimmed(score).try_cast("bigint"), F.lit(0).cast("bigint"))


def _totals(counted: Column) -> list[Column]:
    """The totals of those sides of games for which ``counted`` holds."""
    total = lambda value: F.sum(F.when(counted, F.col(value)).otherwise(0)).cast("bigint")
    return [F.count_if(counted).alias("gp"), total("w").alias("wins"), total("pts").alias("points"),
            total("gf").alias("goals_for"), total("ga").alias("goals_against")]


def standings_from_games(games: DataFrame, by: Sequence[str] = (), periods: Sequence[Column] = ()) -> DataFrame:
    """Standings per league, season, further columns ``by`` and team name from the
    latest record of each game; games whose record breaks a rule or has no score
    are left out. A score beyond 64 bits decides its game but adds no goals.

    ``periods`` are conditions that tell in which of several periods a game counts.
    With them there is a row for each period in which a team has a game, numbered
    from 0 in the column ``period``. Games are not repeated for their periods."""
    valid = with_reason(games).where(
        F.col("reason").isNull() & (trimmed("away_goals") != F.lit("")))
    away, home = goals_of("away_goals"), goals_of("home_goals")
    kind = F.upper(trimmed("type"))

    def side(team, own, other):
        win = digits_order(trimmed(f"{team}_goals")) > digits_order(trimmed(f"{'home' if team == 'away' else 'away'}_goals"))
        otl = ~win & (kind == F.lit("OT"))
        return F.struct(F.col(team).alias("team"), own.alias("gf"), other.alias("ga"),
                        win.cast("int").alias("w"),
                        (F.when(win, 2).when(otl, 1).otherwise(0)).alias("pts"))

    counted = [period.alias(f"_in{i}") for i, period in enumerate(periods)]
    teams = valid.select("league", "year", *by, *counted, F.inline(F.array(
        side("away", away, home), side("home", home, away)))).groupBy("league", "year", *by, "team")
    if not periods:
        return teams.agg(*_totals(F.lit(True)))
    of_periods = F.array(*[F.struct(*_totals(F.col(f"_in{i}"))) for i in range(len(periods))])
    return (teams.agg(of_periods.alias("_totals"))
            .select("league", "year", *by, "team", F.posexplode("_totals").alias("period", "_t"))
            .select("league", "year", *by, "team", "period", "_t.*").where("gp > 0"))


# Months from November before a season's year to its May, at whose start
# standings are taken.
_FIRST_MONTH, _MONTHS = -2, 7


def standings_as_known(feed: DataFrame) -> DataFrame:
    """The standings of each season as they were known at the start of each month
    from November to May: ``league, year, as_of, team`` and the totals.

    A record counts from its arrival until the next one for its game, so later
    corrections change no earlier standings. Of the records of a game that arrive
    in the same month only the latest can count, and it is chosen before records
    move, so a game with very many records is no burden. A game counts in several
    months but is sent on once.
    """
    arrived = F.col("ingested_at")
    if not isinstance(feed.schema["ingested_at"].dataType, T.TimestampNTZType):
        arrived = F.to_utc_timestamp(arrived, F.current_timezone())
    month = (F.year(arrived) * 12 + F.month(arrived) - 1).alias("month")
    latest = latest_per_game(feed.select("*", month), by=["month"])
    following = F.lead("month").over(Window.partitionBy(*GAME_KEY).orderBy("month"))
    first = F.col("year") * 12 + _FIRST_MONTH
    starts = F.greatest(F.col("month") + 1, first)
    ends = F.least(following, first + (_MONTHS - 1))
    known = latest.withColumns({"_from": starts, "_to": ends}).where(F.col("_from") <= F.col("_to"))
    # A record without a year counts in every month up to the next record of its
    # game. These months are taken in runs of as many as a season has.
    runs = F.sequence(F.col("_from") - F.col("_from") % _MONTHS, F.col("_to"), F.lit(_MONTHS))
    known = known.withColumn("_first", F.explode(F.when(F.col("year").isNull(), runs).otherwise(F.array(first))))
    months = [(F.col("_first") + i).between(F.col("_from"), F.col("_to")) for i in range(_MONTHS)]
    month = F.col("_first") + F.col("period")
    as_of = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return standings_from_games(known, ["_first"], months).select(
        "league", "year", as_of.alias("as_of"), "team", "gp", "wins", "points", "goals_for", "goals_against")


def normalized_name(name: Column | str) -> Column:
    """A team name reduced for matching: trimmed, inner runs of spaces
    collapsed, '&' spelled 'and', and lower case."""
    c = F.col(name) if isinstance(name, str) else name
    c = F.regexp_replace(c, r"\s*&\s*", " and ")
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def feed_team_registry(feed: DataFrame) -> DataFrame:
    """Stable team keys for the differently written names of the feed.

    Names match within a league after normalisation (see ``normalized_name``).
    Keys number the normalised names by first appearance (smallest feed_seq),
    so names seen in earlier records keep their keys as the feed grows. One
    row per league and name as sent: ``league, name, norm_name, team_key,
    first_seq, records``.
    """
    names = (feed.select("league", "feed_seq", F.explode(F.array("away", "home")).alias("name"))
             .where(F.col("name").isNotNull() & (trimmed("name") != F.lit("")))
             .withColumn("norm_name", normalized_name("name")))
    spelled = names.groupBy("league", "name", "norm_name").agg(
        F.min("feed_seq").alias("first_seq"), F.count(F.lit(1)).alias("records"))
    teams = (spelled.groupBy("league", "norm_name").agg(F.min("first_seq").alias("_first"))
             .withColumn("_bucket", F.floor(F.col("_first") / F.lit(1 << 20))))
    keys = assign_ids(teams, ["_bucket"], ["_first", "league", "norm_name"], name="team_key")
    return spelled.join(keys.select("league", "norm_name", "team_key"),
                        ["league", "norm_name"]).select(
        "league", "name", "norm_name", "team_key", "first_seq", "records")


CLASSIFY_OUTCOMES_SQL = """
WITH f AS (SELECT *, trim(away_goals, ' ') AS a, trim(home_goals, ' ') AS h FROM game_feed
           WHERE regexp_full_match(trim(away_goals, ' '), '[0-9]+')
             AND regexp_full_match(trim(home_goals, ' '), '[0-9]+'))
SELECT feed_seq,
  CAST(CASE WHEN CAST(a AS HUGEINT) > CAST(h AS HUGEINT)
            THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
            WHEN type = 'OT' THEN 3 ELSE 2 END AS BIGINT) AS away_result,
  CAST(CASE WHEN CAST(h AS HUGEINT) > CAST(a AS HUGEINT)
            THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
            WHEN type = 'OT' THEN 3 ELSE 2 END AS BIGINT) AS home_result
FROM f"""

TEXT_COMPARE_FLIPS_SQL = """
WITH f AS (SELECT *, trim(away_goals, ' ') AS a, trim(home_goals, ' ') AS h FROM game_feed
           WHERE regexp_full_match(trim(away_goals, ' '), '[0-9]+')
             AND regexp_full_match(trim(home_goals, ' '), '[0-9]+')),
c AS (SELECT feed_seq, a, h,
  CASE WHEN CAST(a AS HUGEINT) > CAST(h AS HUGEINT) THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
       WHEN type = 'OT' THEN 3 ELSE 2 END AS na,
  CASE WHEN a > h THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
       WHEN type = 'OT' THEN 3 ELSE 2 END AS ta,
  CASE WHEN CAST(h AS HUGEINT) > CAST(a AS HUGEINT) THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
       WHEN type = 'OT' THEN 3 ELSE 2 END AS nh,
  CASE WHEN h > a THEN CASE WHEN type = 'SO' THEN 4 ELSE 1 END
       WHEN type = 'OT' THEN 3 ELSE 2 END AS th
  FROM f)
SELECT feed_seq, a AS away_goals, h AS home_goals, CAST(na AS BIGINT) AS numeric_away,
       CAST(ta AS BIGINT) AS text_away, CAST(nh AS BIGINT) AS numeric_home,
       CAST(th AS BIGINT) AS text_home
FROM c WHERE na <> ta OR nh <> th"""

QUARANTINE_FEED_ROWS_SQL = """
SELECT feed_seq, reason FROM (
  SELECT feed_seq, CASE
    WHEN away IS NULL OR home IS NULL OR trim(away, ' ') = '' OR trim(home, ' ') = ''
      THEN 'missing_team'
    WHEN away = home THEN 'same_team'
    WHEN away_goals IS NULL OR home_goals IS NULL
      OR (trim(away_goals, ' ') <> '' AND NOT regexp_full_match(trim(away_goals, ' '), '[0-9]+'))
      OR (trim(home_goals, ' ') <> '' AND NOT regexp_full_match(trim(home_goals, ' '), '[0-9]+'))
      THEN 'bad_score'
    WHEN (trim(away_goals, ' ') = '') <> (trim(home_goals, ' ') = '') THEN 'half_score'
    WHEN type IS NULL OR upper(trim(type, ' ')) NOT IN ('', 'OT', 'SO') THEN 'bad_type'
    WHEN length(away) > 255 OR length(home) > 255 THEN 'long_name'
  END AS reason FROM game_feed)
WHERE reason IS NOT NULL"""

LATE_FEED_ROWS_SQL = """
WITH f AS (SELECT league, year,
             (epoch_us(ingested_at) - epoch_us(CAST(CAST(game_date AS DATE) AS TIMESTAMP)))
               / 3600000000.0 AS late,
             ingested_at >= CAST(make_date(year, 7, 1) AS TIMESTAMP) AS very
           FROM game_feed)
SELECT league, year, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE late > 48) AS BIGINT) AS late_records,
       CAST(count(*) FILTER (WHERE very) AS BIGINT) AS very_late_records,
       max(late) AS max_lateness_hours
FROM f GROUP BY league, year"""

UPSERT_FEED_GAMES_SQL = """
SELECT league, game_date, away, home, year, away_goals, home_goals, type, feed_seq, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY league, game_date, away, home
                                   ORDER BY ingested_at DESC, feed_seq DESC) AS rn
      FROM game_feed
      WHERE league IS NOT NULL AND game_date IS NOT NULL AND away IS NOT NULL
        AND home IS NOT NULL)
WHERE rn = 1"""

INGEST_GAME_FEED_SQL = """
SELECT feed_seq, league, year, game_date, away, away_goals, home, home_goals, type, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY league, year, game_date, away, away_goals, home,
                                                home_goals, type ORDER BY feed_seq) AS rn
      FROM game_feed)
WHERE rn = 1"""

LIVE_STANDINGS_SQL = f"""
WITH u AS ({UPSERT_FEED_GAMES_SQL}),
q AS ({QUARANTINE_FEED_ROWS_SQL.replace("FROM game_feed)", "FROM u)")}),
v AS (SELECT league, year, away, home, CAST(trim(away_goals, ' ') AS BIGINT) AS a,
             CAST(trim(home_goals, ' ') AS BIGINT) AS h, upper(trim(type, ' ')) AS k
      FROM u WHERE feed_seq NOT IN (SELECT feed_seq FROM q) AND trim(away_goals, ' ') <> ''),
s AS (SELECT league, year, away AS team, a AS gf, h AS ga, a > h AS w,
             CASE WHEN a > h THEN 2 WHEN k = 'OT' THEN 1 ELSE 0 END AS pts FROM v
      UNION ALL
      SELECT league, year, home, h, a, h > a, CASE WHEN h > a THEN 2 WHEN k = 'OT' THEN 1 ELSE 0 END
      FROM v)
SELECT league, year, team, CAST(count(*) AS BIGINT) AS gp,
       CAST(count(*) FILTER (WHERE w) AS BIGINT) AS wins, CAST(sum(pts) AS BIGINT) AS points,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM s GROUP BY league, year, team"""

# Restated date by date: each standing is that over the records before its date.
STANDINGS_AS_KNOWN_SQL = f"""
WITH d AS (SELECT DISTINCT year AS season, CAST(make_date(year - 1, 11, 1) + to_months(m) AS DATE) AS as_of
           FROM game_feed, range(7) AS r(m)),
known AS (SELECT f.*, d.season, d.as_of FROM game_feed f JOIN d ON f.ingested_at < CAST(d.as_of AS TIMESTAMP)),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, as_of, league, game_date, away, home
                                                  ORDER BY ingested_at DESC, feed_seq DESC) AS rn FROM known
                     WHERE league IS NOT NULL AND game_date IS NOT NULL AND away IS NOT NULL AND home IS NOT NULL)
      WHERE rn = 1 AND year = season),
q AS ({QUARANTINE_FEED_ROWS_SQL}),
v AS (SELECT *, CAST(trim(away_goals, ' ') AS BIGINT) AS a, CAST(trim(home_goals, ' ') AS BIGINT) AS h,
             upper(trim(type, ' ')) AS k
      FROM u WHERE feed_seq NOT IN (SELECT feed_seq FROM q) AND trim(away_goals, ' ') <> ''),
s AS (SELECT league, year, as_of, away AS team, a AS gf, h AS ga, k FROM v
      UNION ALL SELECT league, year, as_of, home, h, a, k FROM v)
SELECT league, year, as_of, team, count(*) AS gp, count(*) FILTER (WHERE gf > ga) AS wins,
       CAST(sum(CASE WHEN gf > ga THEN 2 WHEN k = 'OT' THEN 1 ELSE 0 END) AS BIGINT) AS points,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM s GROUP BY league, year, as_of, team"""
