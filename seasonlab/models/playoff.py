"""The playoff model: split, folds, scaling, tuning, saving and scoring.

Rows are team-seasons with the four features ``wins, points, goal_diff,
strength`` and the label ``playoffs``. Training holds out an exact share of
rows as a test set, tunes boosted trees over a grid by label-balanced
cross-validation on the rest, and refits the best candidate on all of the
rest. All candidates, folds and refits are boosted in one Spark job, one
task group per model (``models.boosting``), and several independent
trainings (for example one per feature cutoff) can share that job.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlab.models import boosting
from seasonlab.operators.sequence import assign_ids, running_totals
from seasonlab.session import cut_lineage
from seasonlab.sources.csv import read_csv_inferred

FEATURES = ("wins", "points", "goal_diff", "strength")
LABEL = "playoffs"
KEYS = ("id", "year", LABEL)
# The tuning grid: tree depths, numbers of trees and learning rates.
DEPTHS = (1, 2, 3)
TREES = (10, 50, 100, 200)
RATES = (0.001, 0.01, 0.1, 0.2, 0.3)
FOLDS = 10
TEST_SHARE = 0.2
SEED = 0
_HASH_BUCKETS = 1024


def holdout_split(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split`` ('test' for exactly ceil(share * N) rows, else 'train')
    and ``rid``, the row's position in a seeded pseudo-random order of its
    keys. The order depends only on the keys and the seed, never on how the
    rows are partitioned or ordered."""
    ranked = with_row_ids(df, seed)
    n_test = math.ceil(test_share * df.count())
    return ranked.withColumn(
        "split", F.when(F.col("rid") <= n_test, F.lit("test")).otherwise(F.lit("train")))


def with_row_ids(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``rid`` 1..N in a seeded pseudo-random order of the keys."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS])
    return assign_ids(df.withColumn("_h", h).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(_HASH_BUCKETS))), ["_b"], ["_h", *KEYS],
        name="rid").drop("_h", "_b")


def stratified_folds(df: DataFrame, k: int = FOLDS) -> DataFrame:
    """Adds ``fold`` (0..k-1): each label's rows, in order of year then id,
    cut into k consecutive blocks, the first (c mod k) one row longer."""
    pos = running_totals(df, [LABEL], ["year", "id"], F.col("year"), (), position="_pos")
    sizes = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_c"))
    p = F.col("_pos") - 1
    q = F.floor(F.col("_c") / k)
    r = F.col("_c") % k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return pos.join(sizes, LABEL).withColumn("fold", fold.cast("int")).drop("_pos", "_c")


def feature_stats(df: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature (NULLs left out); one
    aggregate returning eight numbers."""
    row = df.agg(*[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in FEATURES],
                 *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in FEATURES]
                 ).first()
    return {f: (row[f"m_{f}"] or 0.0, row[f"s_{f}"] or 0.0) for f in FEATURES}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]],
                prefix: str = "z_") -> DataFrame:
    """Adds ``z_<feature>`` = (x - mean) / deviation; 0 for a constant feature."""
    out = df
    for f, (mean, std) in stats.items():
        x = F.col(f).cast("double")
        z = (x - F.lit(mean)) / F.lit(std) if std > 0 else F.when(x.isNotNull(), F.lit(0.0))
        out = out.withColumn(f"{prefix}{f}", z)
    return out


def standardize_features(df: DataFrame) -> DataFrame:
    """Each feature standardised over all input rows."""
    z = standardize(df, feature_stats(df))
    return z.select(*KEYS, *[f"z_{f}" for f in FEATURES])


@dataclass
class Study:
    """One training: labelled rows to tune on and rows to report on."""

    train: DataFrame
    test: DataFrame | None = None


@dataclass
class Tuned:
    """Outcome of one study: per-candidate fold scores, the best candidate,
    its refitted model and its test score."""

    grid_scores: list[tuple[int, int, float, float, float]]
    best: tuple[int, int, float]
    cv_accuracy: float
    model: "PlayoffModel"
    n_train: int
    test_correct: int = 0
    test_total: int = 0
    extra: dict = field(default_factory=dict)


@dataclass
class PlayoffModel:
    """A boosted-trees model with its scaling and binning."""

    depth: int
    trees: int
    rate: float
    stats: dict[str, tuple[float, float]]
    thresholds: list[list[float]]
    splits: DataFrame
    leaves: DataFrame

    def margins(self, df: DataFrame) -> DataFrame:
        """Adds ``margin``; the label is 1 where it is positive."""
        z_cols = [f"_z_{f}" for f in FEATURES]
        rows = boosting.binned(standardize(df, self.stats, "_z_"), z_cols, self.thresholds)
        mine = F.col("tree") < self.trees
        return boosting.with_margin(rows, self.splits.where(mine), self.leaves.where(mine), self.rate,
                                    self.depth).drop("bins", *z_cols)

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` (0/1); depends only on the four features. Rows
        keep their order and partitions."""
        return self.margins(df).withColumn(
            "prediction", (F.col("margin") > 0).cast("int")).drop("margin")

    def feature_importance(self) -> DataFrame:
        """Each feature's share of the total split gain of the trees."""
        spark = self.splits.sparkSession
        gains = (self.splits.where(F.col("tree") < self.trees)
                 .groupBy("feature").agg(F.sum("gain").alias("_g")))
        names = spark.createDataFrame(list(enumerate(FEATURES)), "feature int, name string")
        total = F.sum("_g").over(Window.partitionBy())
        return (names.join(gains, "feature", "left")
                .withColumn("_g", F.coalesce("_g", F.lit(0.0)))
                .select(F.col("name").alias("feature"),
                        F.when(total > 0, F.col("_g") / total).otherwise(F.lit(0.25))
                        .alias("importance")))

    def save(self, path: str) -> None:
        """Writes the model under ``path`` (which must not exist yet)."""
        spark = self.splits.sparkSession
        params = json.dumps({"depth": self.depth, "trees": self.trees, "rate": self.rate,
                             "stats": self.stats, "thresholds": self.thresholds,
                             "features": list(FEATURES)})
        spark.createDataFrame([(params,)], "value string").coalesce(1).write.text(f"{path}/params")
        self.splits.where(F.col("tree") < self.trees).write.parquet(f"{path}/splits")
        self.leaves.where(F.col("tree") < self.trees).write.parquet(f"{path}/leaves")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PlayoffModel":
        params = json.loads(spark.read.text(f"{path}/params").first().value)
        stats = {k: tuple(v) for k, v in params["stats"].items()}
        return cls(params["depth"], params["trees"], params["rate"], stats, params["thresholds"],
                   spark.read.schema(boosting.SPLIT_SCHEMA).parquet(f"{path}/splits"),
                   spark.read.schema(boosting.LEAF_SCHEMA).parquet(f"{path}/leaves"))


def tune(spark: SparkSession, studies: dict[str, Study], depths: Sequence[int] = DEPTHS,
         trees: Sequence[int] = TREES, rates: Sequence[float] = RATES,
         folds: int = FOLDS) -> dict[str, Tuned]:
    """Tunes every study over the grid by label-balanced k-fold accuracy and
    refits each (depth, rate) on the study's whole training part, all in one
    boosting job. The best candidate has the highest mean fold
    accuracy (ties: fewer trees, smaller depth, smaller rate)."""
    configs = [boosting.Config(d, float(r)) for d in depths for r in sorted(set(rates))]
    models: dict[int, boosting.Config] = {}
    meta: dict[int, tuple[str, int, boosting.Config]] = {}
    parts, info = [], {}
    for name, study in studies.items():
        train = study.train if "rid" in study.train.columns else with_row_ids(study.train)
        stats = feature_stats(train)
        z_cols = [f"_z_{f}" for f in FEATURES]
        z_train = standardize(train, stats, "_z_")
        thresholds = boosting.bin_thresholds(z_train, z_cols)
        with_folds = stratified_folds(train)
        rows = boosting.binned(standardize(with_folds, stats, "_z_"), z_cols, thresholds)
        info[name] = (stats, thresholds, train.count())
        # The study's models, numbered in sets of one for each (depth, rate):
        # first the refits, which learn from all rows, then those of each fold.
        # Within a set, the models of one rate share their rows, kept by the first.
        owners: dict[int, list[int]] = {}
        for fold in (-1, *range(folds)):
            first = {}
            for c in configs:
                number = len(models)
                owner = first.setdefault(c.rate, number)
                meta[number], models[number] = (name, fold, c), replace(c, rows=owner)
            owners[fold] = list(first.values())
        label = F.col(LABEL).cast("int").alias("y")
        # Rows are counted before the models get them, so that only cells are copied: for
        # each fold, how many of a cell's rows lie outside it (to learn from) and in it.
        counted = boosting.count_cells(rows.select(label, "bins", "fold"), "fold")
        within = [F.coalesce(F.sum(F.when(F.col("fold") == fold, F.col("count"))), F.lit(0)) for fold in range(folds)]
        cells = counted.groupBy("y", "cell").agg(F.sum("count").alias("_all"), F.array(F.lit(0).cast("long"), *within).alias("_within"))
        sets = F.array(*[F.array(*map(F.lit, owners[fold])) for fold in (-1, *range(folds))])
        parts.append(cells.select("y", "cell", "_all", F.inline(F.arrays_zip(sets.alias("_models"), F.col("_within").alias("_inside"))))
                     .select("y", "cell", "_all", "_inside", F.explode("_models").alias("model"))
                     .select("model", "y", "cell", F.inline(F.array(
                         F.struct(F.lit(True).alias("fit"), (F.col("_all") - F.col("_inside")).alias("count")),
                         F.struct(F.lit(False).alias("fit"), F.col("_inside").alias("count")))))
                     .where("count > 0"))
        if study.test is not None:
            test = boosting.binned(standardize(study.test, stats, "_z_"), z_cols, thresholds)
            parts.append(boosting.count_cells(test.select(label, "bins"))
                         .select("*", F.explode(F.array(*map(F.lit, owners[-1]))).alias("model"), F.lit(False).alias("fit")))
    state = parts[0]
    for p in parts[1:]:
        state = state.unionByName(p)
    refits = [m for m, (_, fold, _) in meta.items() if fold == -1]
    scores, splits, leaves = boosting.boost(spark, state, models, max(trees), set(trees),
                                            keep_trees=refits)
    score_rows = scores.collect()
    out = {}
    for name in studies:
        fold_acc: dict[tuple[int, int, float], list[float]] = {}
        test_score: dict[tuple[int, int, float], tuple[int, int]] = {}
        refit_mid: dict[tuple[int, float], int] = {}
        for mid, (sname, fold, c) in meta.items():
            if sname == name and fold == -1:
                refit_mid[(c.depth, c.rate)] = mid
        for r in score_rows:
            sname, fold, c = meta[r.model]
            if sname != name:
                continue
            key = (c.depth, r.trees, c.rate)
            if fold == -1:
                test_score[key] = (r.correct, r.total)
            elif r.total:
                fold_acc.setdefault(key, []).append(r.correct / r.total)
        grid = sorted((d, t, rt, sum(a) / len(a), min(a)) for (d, t, rt), a in fold_acc.items())
        best = max(grid, key=lambda g: (g[3], -g[1], -g[0], -g[2]))
        depth, n_trees, rate = best[0], best[1], best[2]
        mid = refit_mid[(depth, rate)]
        stats, thresholds, n_train = info[name]
        model = PlayoffModel(
            depth, n_trees, rate, stats, thresholds,
            splits.where(F.col("model") == mid).drop("model"),
            leaves.where(F.col("model") == mid).drop("model"))
        correct, total = test_score.get((depth, n_trees, rate), (0, 0))
        out[name] = Tuned(grid, (depth, n_trees, rate), best[3], model, n_train, correct, total)
    return out


def majority_accuracy(test: DataFrame) -> float:
    """Share of the commoner label among the rows."""
    row = test.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL)).alias("pos")).first()
    if not row.n:
        return 0.0
    pos = row.pos or 0
    return max(pos, row.n - pos) / row.n


def split_study(training: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> Study:
    """The holdout split of a training set as a study."""
    split = cut_lineage(holdout_split(training, test_share, seed))
    return Study(split.where(F.col("split") == "train").drop("split"),
                 split.where(F.col("split") == "test").drop("split"))


def train_report(spark: SparkSession, tuned: Tuned, study: Study) -> DataFrame:
    """The one-row training report of a tuned study."""
    n_test = study.test.count() if study.test is not None else 0
    depth, trees, rate = tuned.best
    holdout = tuned.test_correct / tuned.test_total if tuned.test_total else 0.0
    majority = majority_accuracy(study.test) if study.test is not None else 0.0
    return spark.createDataFrame(
        [(tuned.n_train, n_test, depth, trees, float(rate), float(tuned.cv_accuracy),
          float(holdout), float(majority))],
        "n_train long, n_test long, best_depth int, best_trees int, best_rate double, "
        "cv_accuracy double, holdout_accuracy double, majority_accuracy double")


def grid_scores(spark: SparkSession, tuned: Tuned) -> DataFrame:
    return spark.createDataFrame(
        [(d, t, float(r), float(m), float(lo)) for d, t, r, m, lo in tuned.grid_scores],
        "depth int, trees int, rate double, mean_accuracy double, min_accuracy double")


def train(spark: SparkSession, training: DataFrame, model_path: str | None = None,
          **grid) -> tuple[Study, Tuned]:
    """Splits a training set, tunes over the grid, refits the best candidate
    and, given a path, saves the model (scaling included) there."""
    study = split_study(training)
    tuned = tune(spark, {"main": study}, **grid)["main"]
    if model_path:
        tuned.model.save(model_path)
    return study, tuned


def write_labels(predictions: DataFrame, path: str) -> None:
    """Writes the predictions as a headerless CSV, one label per line, in the
    order of the rows: part files and their lines follow it."""
    predictions.select("prediction").write.csv(path)


def read_rows(spark: SparkSession, path: str, label: bool) -> DataFrame:
    """Team-seasons from a CSV file with header, in any order of columns; further
    columns are left out. Raises an error if a column is missing."""
    names = ["id", "year", *FEATURES, *([LABEL] if label else [])]
    rows = read_csv_inferred(spark, path)
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {"id": "bigint", "year": "int", LABEL: "int"}
    return rows.select(*[F.col(n).cast(types.get(n, "double")).alias(n) for n in names], "_metadata")


def in_file_order(rows: DataFrame) -> DataFrame:
    """Sorts rows that were just read from text files by file and line, so that
    they can be written in that order again, in parts."""
    place = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    names = [f"_place{i}" for i in range(len(place))]
    return rows.withColumns(dict(zip(names, place))).orderBy(*names).drop("_metadata", *names)


def scorecard(predictions: DataFrame, teams: DataFrame) -> DataFrame:
    """Per predicted team-season: nickname, prediction, label and verdict."""
    names = teams.dropDuplicates(["id"]).select("id", "team")
    return (predictions.join(names, "id", "left")
            .select("id", "team", "prediction", LABEL,
                    F.when(F.col("prediction") == F.col(LABEL), F.lit("Correct"))
                    .otherwise(F.lit("Incorrect")).alias("verdict")))


def scorecard_accuracy(card: DataFrame) -> DataFrame:
    """One row for a scorecard: ``correct, total, accuracy`` (NULL without rows)."""
    return card.agg(F.count_if(F.col("verdict") == "Correct").alias("correct"),
                    F.count(F.lit(1)).alias("total")).withColumn(
        "accuracy", F.try_divide("correct", "total"))


CALIBRATION_BUCKETS = 10


def qualification_chance(margin: str = "margin"):
    """The model's chance of qualifying from its margin F: the boosting loss
    is log(1 + exp(-2yF)) for y in {-1, 1}, so P(y = 1) = 1 / (1 + exp(-2F))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.coalesce(F.col(margin), F.lit(0.0))))


def calibration(model: "PlayoffModel", rows: DataFrame,
                buckets: int = CALIBRATION_BUCKETS) -> DataFrame:
    """Labelled rows grouped by the model's predicted chance of qualifying
    into equal-width buckets: ``bucket, low, high, rows, mean_chance,
    observed_share``. Where the model can be trusted, the observed share of
    qualifiers is close to the mean chance in every bucket. Empty buckets
    have no row; the counts are partial aggregates."""
    scored = model.margins(rows).withColumn("_p", qualification_chance())
    bucket = F.least(F.floor(F.col("_p") * buckets), F.lit(buckets - 1)).cast("int")
    return (scored.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_p").alias("mean_chance"),
        F.avg(F.col(LABEL).cast("double")).alias("observed_share"))
        .select("bucket", (F.col("bucket") / F.lit(float(buckets))).alias("low"),
                ((F.col("bucket") + 1) / F.lit(float(buckets))).alias("high"),
                "rows", "mean_chance", "observed_share"))


def rank_baseline(training: DataFrame, teams: DataFrame) -> DataFrame:
    """The standings baseline the model has to beat, per league-season with
    labels: predict that the teams ranked in the top q by points at the
    cutoff qualify, where q is the number of labelled qualifiers (teams tied
    at the line all count as predicted), and report how many labels that
    gets right.

    Both the qualifier count and the rank are windows over the same
    (league, year) partitioning, and the final count reuses it, so the
    training rows are shuffled once.
    """
    league = teams.dropDuplicates(["id"]).select("id", "league")
    group = Window.partitionBy("league", "year")
    rows = (training.select("id", "year", "points", LABEL).join(league, "id")
            .withColumn("_q", F.count_if(F.col(LABEL) == 1).over(group))
            .withColumn("_rank", F.rank().over(group.orderBy(F.col("points").desc_nulls_last())))
            .withColumn("prediction", (F.col("_rank") <= F.col("_q")).cast("int")))
    return (rows.groupBy("league", "year").agg(
        F.count(F.lit(1)).alias("teams"), F.max("_q").alias("qualifiers"),
        F.count_if(F.col("prediction") == F.col(LABEL)).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("teams")))


def _over_training_set(select: str) -> str:
    from seasonlab.plans.features import TRAINING_SET_SQL
    return f"WITH ts AS ({TRAINING_SET_SQL})\n{select}"


STRATIFIED_FOLDS_SQL = _over_training_set("""
, n AS (SELECT id, year, playoffs,
               row_number() OVER (PARTITION BY playoffs ORDER BY year, id) - 1 AS p,
               count(*) OVER (PARTITION BY playoffs) AS c FROM ts)
SELECT id, year, playoffs, CAST(CASE
    WHEN p < (c % 10) * (c // 10 + 1) THEN p // (c // 10 + 1)
    ELSE (c % 10) + (p - (c % 10) * (c // 10 + 1)) // (c // 10) END AS INT) AS fold
FROM n""").replace("ts)\n, n AS", "ts), n AS")

STANDARDIZE_FEATURES_SQL = _over_training_set("""
, s AS (SELECT avg(wins) AS mw, stddev_pop(wins) AS sw, avg(points) AS mp,
               stddev_pop(points) AS sp, avg(goal_diff) AS mg, stddev_pop(goal_diff) AS sg,
               avg(strength) AS ms, stddev_pop(strength) AS ss FROM ts)
SELECT id, year, playoffs,
       CASE WHEN sw > 0 THEN (wins - mw) / sw WHEN wins IS NOT NULL THEN 0.0 END AS z_wins,
       CASE WHEN sp > 0 THEN (points - mp) / sp WHEN points IS NOT NULL THEN 0.0 END AS z_points,
       CASE WHEN sg > 0 THEN (goal_diff - mg) / sg WHEN goal_diff IS NOT NULL THEN 0.0 END
         AS z_goal_diff,
       CASE WHEN ss > 0 THEN (strength - ms) / ss WHEN strength IS NOT NULL THEN 0.0 END
         AS z_strength
FROM ts, s""")

RANK_BASELINE_SQL = _over_training_set("""
, t AS (SELECT DISTINCT id, league FROM teams),
r AS (SELECT t.league, ts.year, ts.playoffs,
             count(*) FILTER (WHERE ts.playoffs = 1) OVER (PARTITION BY t.league, ts.year) AS q,
             rank() OVER (PARTITION BY t.league, ts.year ORDER BY ts.points DESC NULLS LAST) AS rk
      FROM ts JOIN t ON t.id = ts.id)
SELECT league, year, CAST(count(*) AS BIGINT) AS teams, CAST(max(q) AS BIGINT) AS qualifiers,
       CAST(count(*) FILTER (WHERE CAST(rk <= q AS INT) = playoffs) AS BIGINT) AS correct,
       count(*) FILTER (WHERE CAST(rk <= q AS INT) = playoffs) / count(*) AS accuracy
FROM r GROUP BY league, year""")
