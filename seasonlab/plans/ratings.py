"""Team ratings per season: Elo, Colley and a random-walk rank on wins.

All three start from rated games: games with exactly two result rows (rows
with the same id count once) of different teams, both with outcome codes 1 to
4. Spark reduces them to compact per-season inputs: one row per game for the
sequential Elo pass, one row per team pair for the two graph ratings. Elo
streams each season's games through one task holding one rating per team.
Colley and the random walk solve all seasons at once by distributed iterations
(joins and aggregates per round), and fail if they do not converge.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonlab.functions.outcomes import is_valid_code, is_win
from seasonlab.operators.league import two_sided_games
from seasonlab.operators.sequence import distinct_by_key
from seasonlab.session import cut_lineage

ELO_START = 1500.0
ELO_K = 20.0
DAMPING = 0.85
_ROUNDS_PER_TEST = 5


def rated_games(results: DataFrame) -> DataFrame:
    """``game_id, year, a_team, b_team, a_code, b_code`` of rated games."""
    g = two_sided_games(distinct_by_key(results, "id"))
    return g.where(is_valid_code("a_code") & is_valid_code("b_code")
                   & (F.col("a_team") != F.col("b_team"))).select(
        "game_id", "year", "a_team", "b_team", "a_code", "b_code")


def _elo_update(ra: float, rb: float, score_a: float) -> tuple[float, float, float]:
    """A's expected score and both ratings after a game with A's score."""
    ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
    return ea, ra + ELO_K * (score_a - ea), rb + ELO_K * ((1.0 - score_a) - (1.0 - ea))


def _elo_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies the games of each season in game order; the input partition is
    sorted by (year, game_id), so one pass with a rating table per season."""
    year, rating, games = None, {}, {}

    def flush():
        if year is None or not rating:
            return None
        return pd.DataFrame({"team_id": list(rating), "year": year,
                             "games": [games[t] for t in rating],
                             "rating": [rating[t] for t in rating]})

    for pdf in batches:
        for y, a, b, s in zip(pdf["year"].tolist(), pdf["a_team"].tolist(),
                              pdf["b_team"].tolist(), pdf["score_a"].tolist()):
            if y != year:
                done = flush()
                if done is not None:
                    yield done
                year, rating, games = y, {}, {}
            _, rating[a], rating[b] = _elo_update(rating.get(a, ELO_START),
                                                  rating.get(b, ELO_START), s)
            games[a] = games.get(a, 0) + 1
            games[b] = games.get(b, 0) + 1
    done = flush()
    if done is not None:
        yield done


def _elo_pregame_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Like ``_elo_stream``, but emits every game with both ratings before it
    and A's expected score, one output batch per input batch."""
    year, rating = None, {}
    for pdf in batches:
        ra_out, rb_out, ea_out = [], [], []
        for y, a, b, s in zip(pdf["year"].tolist(), pdf["a_team"].tolist(),
                              pdf["b_team"].tolist(), pdf["score_a"].tolist()):
            if y != year:
                year, rating = y, {}
            ra, rb = rating.get(a, ELO_START), rating.get(b, ELO_START)
            ea, rating[a], rating[b] = _elo_update(ra, rb, s)
            ra_out.append(ra)
            rb_out.append(rb)
            ea_out.append(ea)
        yield pd.DataFrame({"year": pdf["year"].to_numpy(), "game_id": pdf["game_id"].to_numpy(),
                            "a_rating": ra_out, "b_rating": rb_out, "expected_a": ea_out,
                            "score_a": pdf["score_a"].to_numpy()})


def _elo_games(results: DataFrame, season: int | None = None) -> DataFrame:
    """Rated games with A's score, one partition per season sorted by game."""
    games = rated_games(results)
    if season is not None:
        games = games.where(F.col("year") == season)
    g = games.select(
        "year", "game_id", "a_team", "b_team",
        F.when(is_win("a_code"), 1.0).when(is_win("b_code"), 0.0).otherwise(0.5)
        .alias("score_a"))
    return g.repartition("year").sortWithinPartitions("year", "game_id")


def elo_ratings(results: DataFrame, season: int | None = None) -> DataFrame:
    """Elo rating per team and season (or one season) after its last game: every
    team starts each season at 1500; each game moves both sides by K (S - E)."""
    return _elo_games(results, season).mapInPandas(
        _elo_stream, "team_id long, year int, games long, rating double")


def elo_pregame_accuracy(results: DataFrame) -> DataFrame:
    """How well the Elo ratings before each game call its result, per season.

    Over rated games with a winner where the two ratings differ: how many the
    higher-rated side won (``favourite_wins`` of ``favourite_games``), and
    the share the ratings expected it to win (mean expected score of the
    favourite). A win share well below the expected share means K or the
    start level is off. The season replay streams games through one task per
    season, as ``elo_ratings`` does; the counts are Spark aggregates.
    """
    pre = _elo_games(results).mapInPandas(
        _elo_pregame_stream,
        "year int, game_id long, a_rating double, b_rating double, expected_a double, "
        "score_a double")
    a_fav = F.col("a_rating") > F.col("b_rating")
    counted = (F.col("a_rating") != F.col("b_rating")) & (F.col("score_a") != 0.5)
    fav_won = F.when(a_fav, F.col("score_a") == 1.0).otherwise(F.col("score_a") == 0.0)
    fav_expected = F.when(a_fav, F.col("expected_a")).otherwise(1.0 - F.col("expected_a"))
    return (pre.groupBy("year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(counted).alias("favourite_games"),
        F.count_if(counted & fav_won).alias("favourite_wins"),
        F.avg(F.when(counted, fav_expected)).alias("expected_share"))
        .withColumn("favourite_win_share",
                    F.when(F.col("favourite_games") > 0,
                           F.col("favourite_wins") / F.col("favourite_games")))
        .select("year", "games", "favourite_games", "favourite_wins", "favourite_win_share",
                "expected_share"))


def season_graph(results: DataFrame, decided_only: bool) -> DataFrame:
    """Per season, one row per ordered team pair that met: ``year, team,
    other, games, wins`` (games of team against other, and how many team
    won). With ``decided_only``, games without exactly one winner are left
    out. Partial aggregation runs before the shuffle."""
    g = rated_games(results).withColumn("_aw", is_win("a_code").cast("int")).withColumn(
        "_bw", is_win("b_code").cast("int"))
    if decided_only:
        g = g.where(F.col("_aw") + F.col("_bw") == 1)
    sides = g.select("year", F.inline(F.array(
        F.struct(F.col("a_team").alias("team"), F.col("b_team").alias("other"),
                 F.col("_aw").alias("win")),
        F.struct(F.col("b_team").alias("team"), F.col("a_team").alias("other"),
                 F.col("_bw").alias("win")))))
    return sides.groupBy("year", "team", "other").agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"))


def _by_team(rows: DataFrame) -> DataFrame:
    """Stores rows by season and team, so that the rounds of a rating join and sum
    them where they lie and move only what teams send each other. The rows are
    persisted, since Spark forgets how checkpointed rows are partitioned and would
    shuffle them again in every round; the caller unpersists them."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(rows).repartition(parts, "year", "team").persist()


def colley_ratings(results: DataFrame, tolerance: float = 1e-20, max_rounds: int = 1000) -> DataFrame:
    """Colley rating per team and season from decided rated games:
    ``team_id, year, games, rating``. Raises RuntimeError if the squared
    residual of a season stays above ``tolerance`` (relative).

    The linear system of all seasons is solved by conjugate gradients, scaled by
    its diagonal. A round sends each team's value to the teams it met and sums
    what arrives, which one aggregate does together with a season's two step
    sizes; the columns follow the usual names of the method: residual ``r``,
    direction ``p`` and its product ``s``.
    """
    graph = _by_team(season_graph(results, decided_only=True))
    pairs = graph.select("year", "team", F.col("other").alias("_to"), F.col("games").cast("double").alias("_met"))
    zero = F.lit(0.0)
    # All ratings start at 0.5, where the residual is half of wins less losses.
    half = F.sum(F.col("wins") - F.col("games") / 2)
    state = cut_lineage(graph.groupBy("year", "team").agg(F.sum("games").alias("n"), half.alias("r"), F.lit(0.5).alias("x"))
                        .select("year", "team", "n", "r", "x", (1 + F.col("r")).alias("b"), zero.alias("p"), zero.alias("s"),
                                zero.alias("last"), zero.alias("step")))
    u = F.col("r") / (F.col("n") + 2)
    for done in range(1, max_rounds + 1):
        sent = state.join(pairs, ["year", "team"]).groupBy("year", F.col("_to").alias("team")).agg(
            F.sum(F.col("_met") * u).alias("_sent"))
        # Used for the step sizes and for the step itself, and computed once for both.
        product = state.join(sent, ["year", "team"]).withColumns({"_u": u, "_w": F.col("r") - F.col("_sent")}).persist()
        sums = product.groupBy("year").agg(F.sum(F.col("r") * F.col("_u")).alias("_ru"), F.sum(F.col("_w") * F.col("_u")).alias("_wu"))
        turn = F.coalesce(F.try_divide("_ru", "last"), zero)
        bend = F.coalesce(F.try_divide(turn * F.col("_ru"), F.col("step")), zero)
        step = F.coalesce(F.try_divide(F.col("_ru"), F.col("_wu") - bend), zero)
        moved = product.join(sums, "year").withColumns(
            {"p": F.col("_u") + turn * F.col("p"), "s": F.col("_w") + turn * F.col("s"), "_step": step})
        state = cut_lineage(moved.select(
            "year", "team", "n", (F.col("r") - F.col("_step") * F.col("s")).alias("r"),
            (F.col("x") + F.col("_step") * F.col("p")).alias("x"), "b", "p", "s",
            F.col("_ru").alias("last"), F.col("_step").alias("step")))
        product.unpersist()
        if done % _ROUNDS_PER_TEST == 0:
            left = F.try_divide(F.sum(F.col("r") * F.col("r")), F.greatest(F.sum(F.col("b") * F.col("b")), F.lit(1.0)))
            worst = state.groupBy("year").agg(left.alias("left")).agg(F.max("left")).first()[0]
            if worst is None or worst <= tolerance:
                graph.unpersist()
                return state.select(F.col("team").alias("team_id"), "year", F.col("n").cast("long").alias("games"),
                                    F.col("x").alias("rating"))
    graph.unpersist()
    raise RuntimeError(f"Colley ratings have not converged in {max_rounds} rounds")


def win_graph_rank(results: DataFrame, tolerance: float = 5e-5, max_rounds: int = 500) -> DataFrame:
    """Random-walk score per team and season on the graph in which every
    loss points from loser to winner: ``team_id, year, score``.

    Jumps go to all teams alike, also those from teams that never lost, so they
    add the same to every score. Each round thus adds 1 to what arrives over the
    losses, and the scores are scaled to a sum of 1 per season. They are stored
    after some rounds, and final when they differ from those stored before by no
    more than ``tolerance`` (relative), which their error is then below. Raises
    RuntimeError if that takes more than ``max_rounds`` rounds.
    """
    graph = season_graph(results, decided_only=True).select("year", "team", "other", (F.col("games") - F.col("wins")).alias("_lost"))
    lost = F.sum("_lost").over(Window.partitionBy("year", "team"))
    edges = _by_team(graph.select("year", "team", F.col("other").alias("_to"),
                                     F.coalesce(F.try_divide("_lost", lost), F.lit(0.0)).alias("_share")))

    def scaled(scores: DataFrame) -> DataFrame:
        totals = scores.groupBy("year").agg(F.sum("score").alias("_total"))
        return scores.join(totals, "year").select(F.col("team").alias("team_id"), "year", (F.col("score") / F.col("_total")).alias("score"))

    scores = edges.select("year", "team").distinct().withColumn("score", F.lit(1.0))
    for _ in range(0, max_rounds, _ROUNDS_PER_TEST):
        before = scores
        for _ in range(_ROUNDS_PER_TEST):
            scores = edges.join(scores, ["year", "team"]).groupBy("year", F.col("_to").alias("team")).agg(
                (1 + DAMPING * F.sum(F.col("_share") * F.col("score"))).alias("score"))
        scores = cut_lineage(scores)
        both = scaled(scores).join(scaled(before).withColumnRenamed("score", "_before"), ["team_id", "year"])
        change = both.agg(F.max(F.abs(F.col("_before") / F.col("score") - 1))).first()[0]
        if change is None or change <= tolerance:
            edges.unpersist()
            return scaled(scores)
    edges.unpersist()
    raise RuntimeError(f"the random walk has not converged in {max_rounds} rounds")
