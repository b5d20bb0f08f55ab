"""Physical plans of the fact-table jobs: no nested-loop or cartesian joins,
no Python evaluation, no single-partition exchange, and first-n limits that
run on the map side."""

from __future__ import annotations

import pytest

from seasonlab import jobs

FACT_JOBS = ["training_set", "scoring_set", "number_team_games", "rolling_form", "win_streaks",
             "season_standings", "head_to_head", "game_result_consistency", "key_violations",
             "orphan_violations", "midseason_cutoff", "goal_diff", "remaining_strength",
             "full_season_strength", "home_away_splits", "opponent_pairs", "extract_game_cells",
             "schedule_results_gap", "feature_drift", "rank_baseline", "one_goal_games",
             "home_advantage", "qualification_cutline", "elo_pregame_accuracy"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_plan_has_no_slow_operators(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "SinglePartition"):
        assert bad not in plan, bad


def test_first_n_is_cut_before_the_shuffle(spark, sf_small):
    plan = jobs.wins_points(spark, sf_small)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text
    df = jobs.wins_points(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in final and "Final" in final


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = jobs.wins_points(spark, sf_small)
    formatted = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "goals" not in formatted.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["number_team_games", "win_streaks", "rolling_form"])
def test_numbering_finds_copies_in_its_own_sort(spark, sf_small, name):
    assert "hashpartitioning(id#" not in _plan(getattr(jobs, name)(spark, sf_small))


def test_strength_joins_wins_by_hashing(spark, sf_small):
    assert "ShuffledHashJoin" in _plan(jobs.remaining_strength(spark, sf_small))


def test_games_are_not_repeated_for_the_months_they_count_in(spark, sf_small):
    plan = _plan(jobs.standings_as_known(spark, sf_small))
    assert plan.count("hashpartitioning") == 3
    assert not [line for line in plan.split("\n") if "hashpartitioning" in line and "as_of" in line]
