"""Feature jobs against their reference SQL, plus the laws they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seasonlab.plans import features
from seasonlab.sources.tables import League

from league_helpers import assert_same, duck, rows_of

CASES = [
    ("wins_points", lambda lg: features.wins_points(lg.results, lg.teams),
     features.WINS_POINTS_SQL),
    ("goal_diff", lambda lg: features.goal_diff(lg.results), features.GOAL_DIFF_SQL),
    ("remaining_strength",
     lambda lg: features.remaining_strength(lg.schedule, lg.teams,
                                            features.wins_points(lg.results, lg.teams)),
     features.REMAINING_STRENGTH_SQL),
    ("remaining_strength_counted",
     lambda lg: features.remaining_strength_counted(lg.schedule, lg.teams, lg.results),
     features.REMAINING_STRENGTH_COUNTED_SQL),
    ("scoring_set", lambda lg: features.scoring_set(lg.teams, lg.schedule, lg.results),
     features.SCORING_SET_SQL),
    ("training_set",
     lambda lg: features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs),
     features.TRAINING_SET_SQL),
    ("results_with_points", lambda lg: features.results_with_points(lg.results, lg.teams),
     features.RESULTS_WITH_POINTS_SQL),
    ("number_team_games", lambda lg: features.number_team_games(lg.results),
     features.NUMBER_TEAM_GAMES_SQL),
    ("midseason_cutoff", lambda lg: features.midseason_cutoff(lg.schedule),
     features.MIDSEASON_CUTOFF_SQL),
    ("opponent_pairs", lambda lg: features.opponent_pairs(lg.results),
     features.OPPONENT_PAIRS_SQL),
    ("team_appearances", lambda lg: features.team_appearances(lg.schedule, lg.teams),
     features.TEAM_APPEARANCES_SQL),
    ("feature_drift",
     lambda lg: features.feature_drift(features.scoring_set(lg.teams, lg.schedule, lg.results)),
     features.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, build, sql):
    lg = League.read(spark, sf_odd)
    assert_same(build(lg), duck(sf_odd), sql)


@pytest.mark.parametrize("name,build,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_reference_sql_small(spark, sf_small, name, build, sql):
    lg = League.read(spark, sf_small)
    assert_same(build(lg), duck(sf_small), sql)


def test_training_set_is_ordered(spark, sf_small):
    lg = League.read(spark, sf_small)
    rows = features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs).collect()
    keys = [(r.year, r.id) for r in rows]
    assert keys == sorted(keys) and rows


def test_repartitioning_changes_nothing(spark, sf_odd):
    lg = League.read(spark, sf_odd)
    base = rows_of(features.wins_points(lg.results, lg.teams))
    shuffled = rows_of(features.wins_points(lg.results.repartition(13), lg.teams))
    assert base == shuffled


def test_wins_points_laws(spark, sf_odd):
    lg = League.read(spark, sf_odd)
    wp = features.wins_points(lg.results, lg.teams)
    bad = wp.where((F.col("wins") > 41) | (F.col("points") < 2 * F.col("wins"))).count()
    assert bad == 0


def test_cutoff_grid_at_41_is_the_training_set(spark, sf_small):
    lg = League.read(spark, sf_small)
    grid = features.cutoff_feature_grid(lg.teams, lg.schedule, lg.results, lg.playoffs)
    at41 = grid.where("n = 41").drop("n")
    ts = features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs)
    assert rows_of(at41) == rows_of(ts)


def test_cutoff_grid_equals_a_training_set_per_cutoff(spark, sf_odd):
    lg = League.read(spark, sf_odd)
    tables = (lg.teams, lg.schedule, lg.results, lg.playoffs)
    cutoffs = (1, 7, 41, 60)
    grid = rows_of(features.cutoff_feature_grid(*tables, cutoffs=cutoffs))
    assert {row[0] for row in grid} >= {1, 7, 41}
    for n in cutoffs:
        assert [row[1:] for row in grid if row[0] == n] == rows_of(features.training_set(*tables, n=n))


def test_feature_drift_by_hand(spark):
    """Two seasons of two teams: pooled figures come from all four values."""
    rows = spark.createDataFrame(
        [(1, 2001, 1, 2, None, 4), (2, 2001, 3, 6, None, 4),
         (1, 2002, 5, 10, 2, 4), (2, 2002, 7, 14, -2, 4)],
        "id long, year int, wins long, points long, goal_diff long, strength long")
    got = {(r.year, r.feature): r for r in features.feature_drift(rows).collect()}
    assert len(got) == 8
    w1, w2 = got[(2001, "wins")], got[(2002, "wins")]
    assert (w1.n, w1.mean, w1.min, w1.max) == (2, 2.0, 1.0, 3.0)
    sd = (sum((v - 4.0) ** 2 for v in (1, 3, 5, 7)) / 3) ** 0.5
    assert w1.shift == pytest.approx(-2.0 / sd) and w2.shift == pytest.approx(2.0 / sd)
    gd = got[(2001, "goal_diff")]
    assert gd.n == 0 and gd.mean is None and gd.shift is None
    assert got[(2002, "goal_diff")].shift == pytest.approx(0.0)
    assert got[(2001, "strength")].std == 0.0 and got[(2001, "strength")].shift is None
