"""Every job as ``job(spark, tables_dir)``, reading the parquet tables
``{tables_dir}/{name}.parquet`` and returning the result DataFrame.

These are thin entry points for schedulers and command lines; the work is
done by the functions of ``seasonlab.plans``, ``seasonlab.streaming`` and
``seasonlab.models``, which take DataFrames and parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlab.plans import (comparables, extraction, features, feed, feed_features, loading, page_ingest, race, ratings, standings,
                             validation)
from seasonlab.models import playoff
from seasonlab.session import cut_lineage, new_work_dir
from seasonlab.sources.tables import League, read_table
from seasonlab.streaming import feed_stream


def _league(spark: SparkSession, tables_dir: str) -> League:
    return League.read(spark, tables_dir)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Writes a job's table to a new folder of the shared folder and returns
    the table as written."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _new_database(spark: SparkSession, folder: str) -> str:
    """Creates a database named after a folder of one run."""
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{folder}/database'")
    return name


# Mid-season features and the training set.

def wins_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.wins_points(lg.results, lg.teams)


def goal_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.goal_diff(_league(spark, tables_dir).results)


def remaining_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.remaining_strength(lg.schedule, lg.teams,
                                       features.wins_points(lg.results, lg.teams))


def remaining_strength_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.remaining_strength_counted(lg.schedule, lg.teams, lg.results)


def training_set(spark: SparkSession, tables_dir: str, cutoff: int = features.CUTOFF,
                 exclude: Sequence[int] = features.EXCLUDED_SEASONS) -> DataFrame:
    """The training set, also written as CSV with a header (ordered by year,
    then id) to a new folder of the shared folder."""
    lg = _league(spark, tables_dir)
    rows = cut_lineage(features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs,
                                             cutoff, exclude, ordered=False))
    ordered = rows.orderBy("year", "id")
    features.write_training_csv(ordered, new_work_dir(spark, "training-set"))
    return ordered


def scoring_set(spark: SparkSession, tables_dir: str, cutoff: int = features.CUTOFF,
                exclude: Sequence[int] = features.EXCLUDED_SEASONS) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.scoring_set(lg.teams, lg.schedule, lg.results, cutoff, exclude)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each season's features compare with all seasons, the season in
    progress included."""
    lg = _league(spark, tables_dir)
    return features.feature_drift(features.scoring_set(lg.teams, lg.schedule, lg.results))


def cutoff_feature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.cutoff_feature_grid(lg.teams, lg.schedule, lg.results, lg.playoffs)


def results_with_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.results_with_points(lg.results, lg.teams)


def number_team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.number_team_games(_league(spark, tables_dir).results)


def midseason_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.midseason_cutoff(_league(spark, tables_dir).schedule)


def opponent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.opponent_pairs(_league(spark, tables_dir).results)


def team_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.team_appearances(lg.schedule, lg.teams)


# Validation of the league export tables.

def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.null_violations(_league(spark, tables_dir).tables())


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.key_violations(_league(spark, tables_dir).tables())


def orphan_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.orphan_violations(_league(spark, tables_dir).tables())


def schedule_results_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return validation.schedule_results_gap(lg.schedule, lg.results, lg.playoffs)


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.type_violations(read_table(spark, tables_dir, "teams"),
                                      read_table(spark, tables_dir, "game_feed"))


def team_nickname_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.team_nickname_collisions(read_table(spark, tables_dir, "teams"))


def game_result_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return validation.game_result_consistency(lg.schedule, lg.results)


def playoff_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return validation.playoff_label_audit(lg.teams, lg.results, lg.playoffs)


# Season statistics.

def qualification_cutline(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return validation.qualification_cutline(lg.teams, lg.results, lg.playoffs)


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return standings.season_standings(lg.results, lg.teams)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.head_to_head(_league(spark, tables_dir).results)


def home_away_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return standings.home_away_splits(lg.schedule, lg.results)


def overtime_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.overtime_share(_league(spark, tables_dir).results)


def top_scorelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.top_scorelines(_league(spark, tables_dir).results)


def points_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return standings.points_pace(lg.schedule, lg.results)


def full_season_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return standings.full_season_strength(lg.schedule, lg.results)


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.rolling_form(_league(spark, tables_dir).results)


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.win_streaks(_league(spark, tables_dir).results)


def goal_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.goal_quantiles_approx(_league(spark, tables_dir).results)


def distinct_matchups_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.distinct_matchups_approx(_league(spark, tables_dir).schedule)


# Crawled league pages.

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_pages")


def latest_season_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.latest_season_pages(_pages(spark, tables_dir))


def extract_game_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.extract_game_cells(_pages(spark, tables_dir))


def extract_standings_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.extract_standings_headers(_pages(spark, tables_dir))


def malformed_game_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.malformed_game_rows(_pages(spark, tables_dir))


def refetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.refetched_pages(_pages(spark, tables_dir))


def unplayed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.unplayed_games(_pages(spark, tables_dir))


def standings_page_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.standings_page_check(_pages(spark, tables_dir))


def build_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the games table and the report of malformed rows."""
    pages = _pages(spark, tables_dir)
    _written(extraction.malformed_game_rows(pages), "malformed-game-rows")
    return _written(extraction.build_games(pages), "games")


def _games_and_teams(spark: SparkSession, tables_dir: str):
    games = _written(extraction.build_games(_pages(spark, tables_dir)), "games")
    return games, _written(extraction.build_teams(games), "teams")


def build_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _games_and_teams(spark, tables_dir)[1]


def build_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    games, teams = _games_and_teams(spark, tables_dir)
    return _written(extraction.build_schedule(games, teams), "schedule")


def build_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    games, teams = _games_and_teams(spark, tables_dir)
    return _written(extraction.build_results(games, teams), "results")


def build_playoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, teams = _games_and_teams(spark, tables_dir)
    return _written(extraction.build_playoffs(_pages(spark, tables_dir), teams), "playoffs")


def build_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds all five league tables from the pages in one run, in a new
    ``league-tables`` folder, and returns the number of rows of each."""
    tables = extraction.build_league(_pages(spark, tables_dir), new_work_dir(spark, "league-tables"))
    return reduce(DataFrame.unionByName, [
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        for name, rows in tables.items()])


def ingest_league_pages(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Replaces the league tables of ``database`` by those of the pages, and
    returns what each season's pages gave. Without a name, a new database in the
    shared folder takes them."""
    folder = new_work_dir(spark, "league_pages")
    return page_ingest.ingest_league_pages(_pages(spark, tables_dir), database or _new_database(spark, folder),
                                           f"{folder}/tables")


def pages_to_training_set(spark: SparkSession, tables_dir: str, cutoff: int = features.CUTOFF,
                          exclude: Sequence[int] = features.EXCLUDED_SEASONS) -> DataFrame:
    """The training rows of every league, from its pages alone; also written as
    CSV with a header, ordered by league, year and id, to the shared folder."""
    rows = cut_lineage(page_ingest.pages_to_training_set(_pages(spark, tables_dir), cutoff, exclude))
    features.write_training_csv(rows.orderBy("league", "year", "id"), new_work_dir(spark, "training-set"))
    return rows


def unmatched_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = build_games(spark, tables_dir)
    return extraction.unmatched_team_names(games, extraction.build_teams(games))


# Results feed.

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_feed")


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.classify_outcomes(_feed(spark, tables_dir))


def text_compare_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.text_compare_flips(_feed(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the feed into a games table and a quarantine table in the shared
    folder and returns the quarantined records with their reasons."""
    work = new_work_dir(spark, "feed-quarantine")
    feed.split_feed(_feed(spark, tables_dir), f"{work}/games", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select("feed_seq", "reason")


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_feed_rows(_feed(spark, tables_dir))


def standings_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's standings as they were known at the start of each month."""
    return feed.standings_as_known(_feed(spark, tables_dir))


def feed_team_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_team_registry(_feed(spark, tables_dir))


def upsert_feed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the whole feed into a new games table in the shared folder."""
    store = new_work_dir(spark, "feed-games")
    return loading.merge_feed_games(spark, _feed(spark, tables_dir), store)


def ingest_game_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the feed into a new games table in the shared folder."""
    work = new_work_dir(spark, "feed-ingest")
    source = f"{tables_dir.rstrip('/')}/game_feed.parquet"
    feed_stream.ingest_game_feed(spark, source, f"{work}/games",
                                 f"{work}/checkpoint").awaitTermination()
    return feed_stream.read_games(spark, f"{work}/games")


def live_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the feed into a new standings table in the shared folder."""
    work = new_work_dir(spark, "feed-standings")
    source = f"{tables_dir.rstrip('/')}/game_feed.parquet"
    feed_stream.live_standings(spark, source, f"{work}/standings",
                               f"{work}/checkpoint").awaitTermination()
    return feed_stream.read_standings(spark, f"{work}/standings")


# Loading and exporting the league tables.

def load_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates the tables and loads them into a new store if all checks pass."""
    return loading.load_league(spark, _league(spark, tables_dir).tables(),
                               new_work_dir(spark, "league-store"))


def load_sound_rows(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Loads all sound rows into the tables of ``database`` (by default a new one in
    the shared folder) and returns the others with the reason."""
    folder = new_work_dir(spark, "league_rows")
    return loading.load_sound_rows(spark, _league(spark, tables_dir).tables(), database or _new_database(spark, folder),
                                   f"{folder}/tables")


def append_league_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the tables to a new store twice; the second run refuses all."""
    store = new_work_dir(spark, "league-append")
    tables = _league(spark, tables_dir).tables()
    loading.append_league_rows(spark, tables, store)
    return loading.append_league_rows(spark, tables, store)


def incremental_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds a stored training table in three runs: even seasons, odd
    seasons, then the latest season again; the result is the training set."""
    lg = _league(spark, tables_dir)
    store = new_work_dir(spark, "training-store")
    years = sorted(r.year for r in lg.playoffs.select("year").distinct().collect())
    runs = [[y for y in years if y % 2 == 0], [y for y in years if y % 2 == 1], years[-1:]]
    out = None
    for seasons in runs:
        if seasons:
            out = loading.incremental_training_set(spark, lg.teams, lg.schedule, lg.results,
                                                   lg.playoffs, seasons, store)
    return out


def export_league_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.export_league_csv(spark, _league(spark, tables_dir).tables(),
                                     new_work_dir(spark, "league-csv"))


# The playoff model.

CURRENT_SEASON = 2025
LAST_FINISHED_SEASON = 2024


def _training(spark: SparkSession, tables_dir: str, n: int = features.CUTOFF) -> DataFrame:
    lg = _league(spark, tables_dir)
    return cut_lineage(features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs,
                                             n=n, ordered=False))


def _scoring_rows(spark: SparkSession, tables_dir: str, season: int) -> DataFrame:
    lg = _league(spark, tables_dir)
    return features.scoring_set(lg.teams, lg.schedule, lg.results, season=season)


def _standard_run(spark: SparkSession, tables_dir: str):
    """Trains on the tables as they are now: (study, tuned model, path of the saved model)."""
    path = new_work_dir(spark, "playoff-model")
    study, tuned = playoff.train(spark, _training(spark, tables_dir), path)
    return study, tuned, path


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playoff.holdout_split(_training(spark, tables_dir)).select(
        "id", "year", "playoffs", "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playoff.stratified_folds(_training(spark, tables_dir)).select(
        "id", "year", "playoffs", "fold")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playoff.standardize_features(_training(spark, tables_dir))


def train_playoff_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    study, tuned, _ = _standard_run(spark, tables_dir)
    return playoff.train_report(spark, tuned, study)


def grid_search_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playoff.grid_scores(spark, _standard_run(spark, tables_dir)[1])


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standard_run(spark, tables_dir)[1].model.feature_importance()


def score_playoff_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains, then predicts the current season with the saved model."""
    return score_with_model(spark, tables_dir, _standard_run(spark, tables_dir)[2])


def score_with_model(spark: SparkSession, tables_dir: str, model: str,
                     season: int = CURRENT_SEASON) -> DataFrame:
    """Predicts a season with a model saved before; trains nothing."""
    saved = playoff.PlayoffModel.load(spark, model)
    predictions = cut_lineage(saved.predict(_scoring_rows(spark, tables_dir, season)).select(
        "id", "year", "prediction"))
    out = new_work_dir(spark, "playoff-predictions")
    predictions.write.parquet(f"{out}/keyed")
    playoff.write_labels(predictions, f"{out}/lines")
    return spark.read.parquet(f"{out}/keyed")


def train_file(spark: SparkSession, rows_csv: str, model: str) -> DataFrame:
    """Trains the playoff model on the rows of a CSV file and saves it under the
    path ``model``; returns the accuracies and the best parameters."""
    rows = cut_lineage(playoff.read_rows(spark, rows_csv, label=True).drop("_metadata"))
    study, tuned = playoff.train(spark, rows, model)
    return playoff.train_report(spark, tuned, study)


def score_file(spark: SparkSession, rows_csv: str, model: str, labels: str | None = None) -> DataFrame:
    """Predicts the rows of a CSV file with the model saved under the path
    ``model``, in the order of the file; with ``labels``, also writes there one
    label per line without a header."""
    saved = playoff.PlayoffModel.load(spark, model)
    rows = saved.predict(playoff.read_rows(spark, rows_csv, label=False))
    predictions = cut_lineage(playoff.in_file_order(rows).select("id", "year", "prediction"))
    if labels:
        playoff.write_labels(predictions, labels)
    return predictions


def train_and_score_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the training set and the rows to score as CSV files, trains on the
    first and scores the second with the saved model, as the commands
    ``train_file`` and ``score_file`` do."""
    lg, work = _league(spark, tables_dir), new_work_dir(spark, "playoff-files")
    features.write_training_csv(features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs), f"{work}/training")
    features.write_training_csv(features.scoring_set(lg.teams, lg.schedule, lg.results), f"{work}/scoring")
    train_file(spark, f"{work}/training", f"{work}/model").write.parquet(f"{work}/report")
    return score_file(spark, f"{work}/scoring", f"{work}/model", f"{work}/labels")


def score_game_feed(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Predicts from the results feed which teams qualify, with the model saved
    under the path ``model`` (by default one trained on the league tables)."""
    saved = playoff.PlayoffModel.load(spark, model or _standard_run(spark, tables_dir)[2])
    return _written(saved.predict(feed_features.feed_scoring_set(_feed(spark, tables_dir))), "feed-predictions")


def playoff_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows of the standard training run by the tuned model's
    predicted chance of qualifying, with the observed share per bucket."""
    study, tuned, _ = _standard_run(spark, tables_dir)
    return playoff.calibration(tuned.model, study.test)


def rank_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well ranking by points at the cutoff alone predicts qualification,
    per league-season: the bar the tuned model is measured against."""
    lg = _league(spark, tables_dir)
    training = features.training_set(lg.teams, lg.schedule, lg.results, lg.playoffs,
                                     ordered=False)
    return playoff.rank_baseline(training, lg.teams)


def playoff_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on seasons before the last finished one and scores that season.
    The verdicts and the total accuracy are written side by side, as
    ``verdicts`` and ``accuracy`` in a new ``playoff-scorecard`` folder."""
    rows = _training(spark, tables_dir)
    _, tuned = playoff.train(spark, rows.where(F.col("year") < LAST_FINISHED_SEASON))
    predicted = tuned.model.predict(rows.where(F.col("year") == LAST_FINISHED_SEASON))
    path = new_work_dir(spark, "playoff-scorecard")
    playoff.scorecard(predicted, _league(spark, tables_dir).teams).write.parquet(f"{path}/verdicts")
    card = spark.read.parquet(f"{path}/verdicts")
    playoff.scorecard_accuracy(card).write.parquet(f"{path}/accuracy")
    return card


def forecast_current_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on all finished seasons and forecasts the current one."""
    work = new_work_dir(spark, "playoff-forecast")
    _, tuned = playoff.train(spark, _training(spark, tables_dir), f"{work}/model")
    forecast = tuned.model.predict(_scoring_rows(spark, tables_dir, CURRENT_SEASON)).select(
        "id", "year", "wins", "points", "goal_diff", "strength", "prediction")
    forecast.write.parquet(f"{work}/forecast")
    return spark.read.parquet(f"{work}/forecast")


def cutoff_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy of the tuned model at each feature cutoff; all
    cutoffs are tuned in one run."""
    studies, sizes = {}, {}
    grid = cut_lineage(cutoff_feature_grid(spark, tables_dir))
    for n in features.CUTOFF_GRID:
        rows = grid.where(F.col("n") == n).drop("n")
        sizes[n] = rows.count()
        studies[str(n)] = playoff.split_study(rows)
    tuned = playoff.tune(spark, studies)
    out = []
    for n in features.CUTOFF_GRID:
        t = tuned[str(n)]
        holdout = t.test_correct / t.test_total if t.test_total else 0.0
        out.append((n, sizes[n], float(holdout),
                    float(playoff.majority_accuracy(studies[str(n)].test))))
    return spark.createDataFrame(
        out, "n int, rows long, holdout_accuracy double, majority_accuracy double")


# The season in progress.

def clinch_status(spark: SparkSession, tables_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Which teams can still reach the last qualifying place of their league."""
    lg = _league(spark, tables_dir)
    return race.clinch_status(lg.teams, lg.schedule, lg.results, season)


def playoff_odds(spark: SparkSession, tables_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Each team's chance to qualify, over drawn endings of the season."""
    lg = _league(spark, tables_dir)
    return race.playoff_odds(lg.teams, lg.schedule, lg.results, season)


def comparable_seasons(spark: SparkSession, tables_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    """The ten labelled team-seasons most like each team's season at the cutoff."""
    return comparables.comparable_seasons(_scoring_rows(spark, tables_dir, season), _training(spark, tables_dir))


# Ratings.

def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.elo_ratings(_league(spark, tables_dir).results)


def elo_pregame_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.elo_pregame_accuracy(_league(spark, tables_dir).results)


def colley_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.colley_ratings(_league(spark, tables_dir).results)


def win_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.win_graph_rank(_league(spark, tables_dir).results)


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return standings.home_advantage(lg.schedule, lg.results, lg.teams)


def one_goal_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.one_goal_games(_league(spark, tables_dir).results)


def pythagorean_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = _league(spark, tables_dir)
    return standings.pythagorean_standings(lg.results, lg.teams)
