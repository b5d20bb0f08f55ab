"""The model's mid-season features from the raw results feed alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import classify_outcome
from seasonlab.functions.text import digits_order, trimmed
from seasonlab.operators.sequence import assign_ids
from seasonlab.plans.features import CUTOFF, EXCLUDED_SEASONS, scoring_set
from seasonlab.plans.feed import goals_of, latest_per_game, with_reason
from seasonlab.session import cut_lineage


def feed_scoring_set(feed: DataFrame, n: int = CUTOFF, excluded: Sequence[int] = EXCLUDED_SEASONS) -> DataFrame:
    """``league, year, team`` and the four features, by the rules of ``scoring_set``.

    A team is a name within a league, without spaces around it. Each game counts
    with its latest record, unless that breaks a validation rule; games without
    scores belong to the remaining schedule. The games of a season follow their
    dates, and on one day the names of the two sides.
    """
    named = feed.withColumns({side: trimmed(side) for side in ("away", "home")})
    games = with_reason(latest_per_game(named)).where("reason IS NULL")
    games = cut_lineage(assign_ids(games, ["year", "league"], ["game_date", "away", "home"]))
    names = games.select("league", F.explode(F.array("away", "home")).alias("team")).distinct()
    teams = cut_lineage(assign_ids(names.withColumn("_first", F.substring("team", 1, 1)), ["league", "_first"], ["team"])
                        .select("id", "league", "team"))

    def with_id(rows: DataFrame, side: str) -> DataFrame:
        keys = teams.select("league", F.col("team").alias(side), F.col("id").alias(f"{side}_id"))
        return rows.join(keys, ["league", side])

    schedule = cut_lineage(with_id(with_id(games, "away"), "home"))
    away, home = (digits_order(trimmed(f"{side}_goals")) for side in ("away", "home"))
    kind = F.upper(trimmed("type"))
    row = lambda number, side, own, other: F.struct(
        (F.col("id") * 2 - number).alias("id"), F.col(f"{side}_id").alias("team_id"), goals_of(f"{side}_goals").alias("goals"),
        classify_outcome(own, other, kind).alias("points_id"))
    results = schedule.where(trimmed("away_goals") != "").select(
        F.col("id").alias("game_id"), "year", F.inline(F.array(row(1, "away", away, home), row(0, "home", home, away))))
    rows = scoring_set(teams, schedule.select("id", "year", "away_id", "home_id"), results, n, excluded)
    return rows.join(teams, "id").select("league", "year", "team", "wins", "points", "goal_diff", "strength")
