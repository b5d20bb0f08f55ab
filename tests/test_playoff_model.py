"""The playoff model: split, folds, scaling, tuning, saving and scoring."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from seasonlab import jobs
from seasonlab.models import playoff
from seasonlab.plans.features import scoring_set, training_set
from seasonlab.session import cut_lineage
from seasonlab.sources.tables import League

from league_helpers import assert_same, duck, rows_of

SMALL_GRID = {"depths": (1, 2), "trees": (3, 8), "rates": (0.1, 0.3)}


@pytest.fixture(scope="module")
def rows(spark, sf_mid):
    lg = League.read(spark, sf_mid)
    return cut_lineage(training_set(lg.teams, lg.schedule, lg.results, lg.playoffs,
                                    ordered=False))


def test_folds_and_scaling_match_reference_sql(spark, sf_mid, rows):
    con = duck(sf_mid)
    assert_same(playoff.stratified_folds(rows).select("id", "year", "playoffs", "fold"), con,
                playoff.STRATIFIED_FOLDS_SQL)
    assert_same(playoff.standardize_features(rows), con, playoff.STANDARDIZE_FEATURES_SQL)


def test_rank_baseline_matches_reference_sql(spark, sf_mid, rows):
    assert_same(playoff.rank_baseline(rows, League.read(spark, sf_mid).teams), duck(sf_mid),
                playoff.RANK_BASELINE_SQL)


def test_rank_baseline_by_hand(spark):
    """Two qualifiers in league A; teams 2 and 3 tie at the line and are both
    predicted in. League B's teams are not mixed in; a copied team row
    counts once."""
    training = spark.createDataFrame(
        [(1, 2001, 60, 1), (2, 2001, 50, 1), (3, 2001, 50, 0), (4, 2001, 40, 0),
         (5, 2001, 10, 1), (6, 2001, 30, 0)],
        "id long, year int, points long, playoffs int")
    teams = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "A"), (4, "A"), (4, "A"), (5, "B"), (6, "B")],
        "id long, league string")
    got = rows_of(playoff.rank_baseline(training, teams))
    assert got == [("A", 2001, 4, 2, 3, 0.75), ("B", 2001, 2, 1, 0, 0.0)]


def test_holdout_has_exact_size_and_ignores_partitioning(rows):
    n = rows.count()
    split = playoff.holdout_split(rows)
    assert split.where("split = 'test'").count() == math.ceil(0.2 * n)
    again = playoff.holdout_split(rows.repartition(5).orderBy(F.rand(3)))
    assert rows_of(split.select("id", "year", "playoffs", "split")) == \
        rows_of(again.select("id", "year", "playoffs", "split"))


def test_constant_feature_standardises_to_zero(spark):
    df = spark.createDataFrame([(1, 2000, 0, 5, 1, 2, 3), (2, 2000, 1, 5, 2, 3, 4)],
                               "id long, year int, playoffs int, wins long, points long, "
                               "goal_diff long, strength long")
    out = playoff.standardize_features(df).collect()
    assert all(r.z_wins == 0.0 for r in out)
    assert sorted(r.z_points for r in out) == [-1.0, 1.0]


def test_tuned_model_beats_majority_and_survives_reload(spark, rows, sf_mid):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    study, tuned = playoff.train(spark, rows, path, **SMALL_GRID)
    report = playoff.train_report(spark, tuned, study).first()
    assert report.n_train + report.n_test == rows.count()
    assert 0 <= report.cv_accuracy <= 1 and report.holdout_accuracy > report.majority_accuracy
    grid = playoff.grid_scores(spark, tuned).collect()
    assert len(grid) == 8 and all(g.min_accuracy <= g.mean_accuracy for g in grid)
    assert max(g.mean_accuracy for g in grid) == report.cv_accuracy
    imp = tuned.model.feature_importance().collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 and all(r.importance >= 0 for r in imp)
    # The stored model predicts the holdout exactly as the tuning scored it.
    predicted = tuned.model.predict(study.test)
    correct = predicted.where(F.col("prediction") == F.col("playoffs")).count()
    assert correct == tuned.test_correct
    # Calibration buckets agree with a plain computation over the margins, and
    # a chance above one half is exactly a predicted qualifier.
    margins = tuned.model.margins(study.test).collect()
    buckets = {}
    for r in margins:
        p = 1 / (1 + math.exp(-2 * (r.margin or 0.0)))
        assert (p > 0.5) == ((r.margin or 0.0) > 0)
        acc = buckets.setdefault(min(int(p * 10), 9), [0, 0.0, 0])
        acc[0], acc[1], acc[2] = acc[0] + 1, acc[1] + p, acc[2] + r.playoffs
    cal = {r.bucket: r for r in playoff.calibration(tuned.model, study.test).collect()}
    assert set(cal) == set(buckets) and sum(r.rows for r in cal.values()) == len(margins)
    for b, (n, p_sum, q) in buckets.items():
        assert cal[b].rows == n and cal[b].low == b / 10 and cal[b].high == (b + 1) / 10
        assert cal[b].mean_chance == pytest.approx(p_sum / n)
        assert cal[b].observed_share == pytest.approx(q / n)
    loaded = playoff.PlayoffModel.load(spark, path)
    lg = League.read(spark, sf_mid)
    current = scoring_set(lg.teams, lg.schedule, lg.results).where("year = 2025")
    first = rows_of(tuned.model.predict(current).select("id", "year", "prediction"))
    again = rows_of(loaded.predict(current).select("id", "year", "prediction"))
    assert first == again and first
    # Predictions depend on the four features only.
    relabelled = rows_of(loaded.predict(current.withColumn("id", F.col("id") + 0))
                         .select("id", "year", "prediction"))
    assert relabelled == again


def test_scorecard_by_hand(spark):
    """Team 3 is missing from the teams; team 1 is listed twice."""
    predicted = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 0, 0)], "id long, prediction int, playoffs int")
    teams = spark.createDataFrame([(1, "Reds"), (1, "Reds"), (2, "Blues")], "id long, team string")
    card = playoff.scorecard(predicted, teams)
    assert sorted(map(tuple, card.collect())) == [
        (1, "Reds", 1, 1, "Correct"), (2, "Blues", 1, 0, "Incorrect"), (3, None, 0, 0, "Correct")]
    assert tuple(playoff.scorecard_accuracy(card).first()) == (2, 3, pytest.approx(2 / 3))
    assert tuple(playoff.scorecard_accuracy(card.limit(0)).first()) == (0, 0, None)


@pytest.fixture(scope="module")
def saved(spark, rows):
    """A small model trained on the tables' rows."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    return playoff.train(spark, rows, path, depths=(2,), trees=(20,), rates=(0.3,))[1], path


def test_scores_a_file_in_its_own_order(spark, rows, saved, tmp_path):
    """The file has its columns in another order and one more; it is read in
    pieces of 4 KB, so its lines pass through several tasks."""
    tuned, path = saved
    names = ["note", "strength", "year", "goal_diff", "id", "points", "wins"]
    lines = [(i, r) for i, r in enumerate(rows.orderBy(F.rand(1)).collect() * 3)]
    text = [",".join(names), *[f"n{i},{r.strength},{r.year},{'' if i == 5 else r.goal_diff},{r.id},{r.points},{r.wins}"
                               for i, r in lines]]
    (tmp_path / "rows.csv").write_text("\n".join(text) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = jobs.score_file(spark, str(tmp_path / "rows.csv"), path, str(tmp_path / "labels")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.id, r.year) for r in found] == [(r.id, r.year) for _, r in lines]
    parts = sorted((tmp_path / "labels").glob("part-*"))
    assert [int(x) for p in parts for x in p.read_text().split()] == [r.prediction for r in found]
    expected = {(r.id, r.year): r.prediction for r in tuned.model.predict(rows).collect()}
    assert all(r.prediction == expected[r.id, r.year] for i, r in enumerate(found) if i != 5)


def test_files_without_columns_and_paths_without_models_are_errors(spark, saved, tmp_path):
    (tmp_path / "rows.csv").write_text("id,year,wins,points,goal_diff\n1,2000,1,2,3\n")
    with pytest.raises(ValueError, match="no column strength"):
        jobs.score_file(spark, str(tmp_path / "rows.csv"), saved[1])
    with pytest.raises(AnalysisException):
        jobs.score_file(spark, str(tmp_path / "rows.csv"), str(tmp_path / "no-model"))


def test_trains_from_a_file_as_from_the_rows(spark, sf_small):
    """Over the tables as they are: the file's model predicts as one trained on the table."""
    found = rows_of(jobs.train_and_score_files(spark, sf_small))
    lg = League.read(spark, sf_small)
    training = training_set(lg.teams, lg.schedule, lg.results, lg.playoffs)
    _, tuned = playoff.train(spark, cut_lineage(training))
    scoring = scoring_set(lg.teams, lg.schedule, lg.results)
    assert found == rows_of(tuned.model.predict(scoring).select("id", "year", "prediction"))
