"""Training jobs: vectorized features, logistic sweep, tree and boosting searches, run logging.

Each job trains on the cleaned table's seeded split: features are fitted on
the training rows, metrics come from the test rows, and every fit can be
recorded as a run (params, tags, metrics, times, saved model) appended to
the runs table of a store.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, MapType, StringType, StructField, StructType)

from churnspark import settings
from churnspark.operators import boosting as B
from churnspark.operators import exact_tree
from churnspark.operators import train as T
from churnspark.operators.metrics import classification_metrics, with_scores
from churnspark.operators.ranks import ordinal
from churnspark.operators.split import assign_split, split_hash
from churnspark.plans.common import cleaned_customers
from churnspark.session import fresh_store_path, reliable_checkpoint
from churnspark.settings import DEFAULTS
from churnspark.sources.tables import TableStore

RUNS_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("experiment_id", StringType()),
    StructField("model_name", StringType()), StructField("model_family", StringType()),
    StructField("status", StringType()), StructField("lifecycle_stage", StringType()),
    StructField("start_ms", LongType()), StructField("end_ms", LongType()),
    StructField("params", MapType(StringType(), StringType())), StructField("tags", MapType(StringType(), StringType())),
    StructField("f1_score", DoubleType()), StructField("accuracy_score", DoubleType()),
    StructField("precision_score", DoubleType()), StructField("recall_score", DoubleType()),
    StructField("artifact_uri", StringType()),
])

METRICS = ("accuracy_score", "precision_score", "recall_score", "f1_score")
FAMILIES = ("linearmodel", "decisiontree", "randomforest", "xgboost")

# Training rows per partition of the cached feature vectors.
ROWS_PER_PARTITION = 200_000


class TrainingData:
    """The cleaned rows split once; the feature pipeline fitted on the training rows; cached vectors."""

    def __init__(self, clean: DataFrame):
        split = T.with_label(assign_split(clean))
        self.spec = T.FeatureSpec.of(clean)
        self.train = split.where(F.col("split") == "train")
        self.test = split.where(F.col("split") == "test")
        # boosting stops early on a seeded slice of the training rows
        train = self.train.withColumn(
            "_valid", F.coalesce(split_hash(settings.KEY, DEFAULTS.split.seed + 1) < F.lit(0.2 * 4294967296), F.lit(False)))
        self.features = T.fit_features(train, self.spec)
        self.n_train = self.train.count()
        # iterative fits run one job per iteration: size partitions by rows, not by cores
        parts = max(1, -(-self.n_train // ROWS_PER_PARTITION))
        self.train_vec = T.vectors(self.features, train.repartition(parts), extra=("_valid",))
        self.test_vec = T.vectors(self.features, self.test.repartition(parts))
        self.train_vec.count()

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "TrainingData":
        return cls(cleaned_customers(spark, data_dir))


def log_runs(store: TableStore, results: list, model_name: str = settings.MODEL_NAME, experiment_id: str = "churnspark",
             developer: str = "churnspark") -> DataFrame:
    """Save every model and append one run per fit (params, tags, metrics, times, model location); return the rows.

    The runs are appended in one write after all models are saved, so no logged run lacks its model.
    """
    spark = store.spark

    def save(r) -> str:
        uri = f"{store.root}/models/{r.run_id}"
        r.model.write().overwrite().save(uri)
        return uri

    rows = []
    for r, uri in zip(results, T.run_trials(save, results)):
        rows.append((r.run_id, experiment_id, model_name, r.family, "FINISHED", "active", r.start_ms, r.end_ms,
                     {k: str(v) for k, v in r.params.items()}, {"model": r.family, "developer": developer},
                     r.metrics["f1_score"], r.metrics["accuracy_score"], r.metrics["precision_score"],
                     r.metrics["recall_score"], uri))
    df = spark.createDataFrame(rows, RUNS_SCHEMA)
    store.append(df, "runs", check_schema=False)
    return df


def sweep_logistic_fits(data: TrainingData, c_values=DEFAULTS.sweep.c_values) -> list:
    return T.run_trials(lambda c: T.timed_fit("linearmodel", {"C": c}, data.train_vec, data.test_vec, data.features,
                                              T.logistic(c, data.n_train), DEFAULTS.sweep.threshold),
                        list(c_values))


def search_trees(data: TrainingData, family: str = "decisiontree", trials: int | None = None,
                 seed: int | None = None) -> list:
    trials = DEFAULTS.trees.trials if trials is None else trials
    seed = DEFAULTS.trees.seed if seed is None else seed
    make = T.tree if family == "decisiontree" else T.forest
    params = T.draw_tree_params(trials, seed)
    return T.run_trials(lambda p: T.timed_fit(family, p, data.train_vec, data.test_vec, data.features,
                                              make(p, seed)), params)


def boosted_fits(data: TrainingData, params: list[dict], max_rounds: int | None = None, patience: int | None = None) -> list:
    """Boosted trees for every configuration, each with its own patience, scored on all test rows."""
    rounds = DEFAULTS.boost.max_rounds if max_rounds is None else max_rounds
    start = int(time.time() * 1000)
    fits = B.fit_all(data.train_vec, data.n_train, params, rounds, DEFAULTS.boost.patience if patience is None else patience)
    found = {r.id: r for r in with_scores(B.confusion_of_all(data.test_vec, [m for m, _ in fits]), 4).collect()}
    end = int(time.time() * 1000)
    return [T.FitResult("xgboost", p, {k: float(found[i][k]) if i in found else 0.0 for k in METRICS},
                        T.combine(data.features, model), start, end, losses=losses)
            for i, (p, (model, losses)) in enumerate(zip(params, fits))]


def search_boosted(data: TrainingData, trials: int | None = None, seed: int | None = None,
                   max_rounds: int | None = None) -> list:
    trials = DEFAULTS.boost.trials if trials is None else trials
    return boosted_fits(data, T.draw_boost_params(trials, DEFAULTS.boost.seed if seed is None else seed), max_rounds)


def best_index(results: list) -> int:
    """Highest F1, ties to the lowest trial."""
    return max(range(len(results)), key=lambda i: (results[i].metrics["f1_score"], -i))


def trials_frame(spark: SparkSession, results: list, keys) -> DataFrame:
    best = best_index(results)
    rows = [(i + 1, *[r.params[k] for k in keys], r.metrics["f1_score"], i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, ["trial", *keys, "f1_score", "best"])


def train_models_job(data: TrainingData, store: TableStore, families="linearmodel", model_name: str = settings.MODEL_NAME,
                     trials: int | None = None) -> DataFrame:
    """Train the requested families, log a run per fit, save the models; returns the logged runs.

    ``families`` is a list or comma-separated text (case ignored): linearmodel
    (the logistic sweep), decisiontree and randomforest (tree searches),
    xgboost (boosted-tree search).
    """
    if isinstance(families, str):
        families = [f for f in families.split(",")]
    families = [f.strip().lower() for f in families if f and f.strip()]
    unknown = [f for f in families if f not in FAMILIES]
    if unknown:
        raise ValueError(f"unknown model families: {unknown}")
    results = []
    for fam in families:
        if fam == "linearmodel":
            results += sweep_logistic_fits(data)
        else:
            results += search_boosted(data, trials) if fam == "xgboost" else search_trees(data, fam, trials)
    logged = reliable_checkpoint(log_runs(store, results, model_name))
    return logged.select("run_id", "model_family", "params", "accuracy_score", "precision_score",
                         "recall_score", "f1_score")


# ---------------------------------------------------------------- (spark, data_dir) queries

def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the model features: (row_ref, feature, value) for every non-zero feature.

    Numbers pass through under their name (null or 0 emits nothing); a text
    value becomes 'column=value' with 1 when training rows hold it.  Rows are
    numbered by customer id, load date, then all columns.
    """
    clean = assign_split(cleaned_customers(spark, data_dir))
    spec = T.FeatureSpec.of(clean)
    numbered = ordinal(clean, [F.col(c).asc_nulls_first() for c in
                               ["customerid", "date"] + [c for c in clean.columns if c not in ("customerid", "date")]])
    cells = numbered.select("row_ref", "split", F.explode(F.array(
        *[F.struct(F.lit(c).alias("column"), F.lit(True).alias("num"), F.col(c).cast("double").alias("d"),
                   F.lit(None).cast("string").alias("s")) for c in spec.numeric],
        *[F.struct(F.lit(c).alias("column"), F.lit(False).alias("num"), F.lit(None).cast("double").alias("d"),
                   F.col(c).alias("s")) for c in spec.categorical])).alias("kv")).select("row_ref", "split", "kv.*")
    nums = cells.where(F.col("num") & F.col("d").isNotNull() & (F.col("d") != 0)).select(
        "row_ref", F.col("column").alias("feature"), F.col("d").alias("value"))
    texts = cells.where(~F.col("num") & F.col("s").isNotNull())
    vocab = texts.where(F.col("split") == "train").select("column", "s").distinct()
    ind = texts.join(vocab, ["column", "s"], "left_semi").select(
        "row_ref", F.concat(F.col("column"), F.lit("="), F.col("s")).alias("feature"), F.lit(1.0).alias("value"))
    return nums.unionByName(ind)


def train_logistic(spark: SparkSession, data_dir: str, c: float = 1.0, store_path: str | None = None) -> DataFrame:
    """Coefficients of the L2 logistic model fitted on the training rows; the model is saved."""
    data = TrainingData.from_dir(spark, data_dir)
    lr = T.logistic(c, data.n_train).fit(data.train_vec)
    model = T.combine(data.features, lr)
    store = TableStore(spark, store_path or fresh_store_path(spark, "train_logistic"))
    model.write().overwrite().save(f"{store.root}/models/logistic")
    names = T.feature_names(model, data.spec)
    if len(names) != lr.numFeatures:
        raise ValueError(f"{len(names)} feature names for {lr.numFeatures} coefficients")
    rows = [(n, float(w)) for n, w in zip(names, lr.coefficients.toArray())] + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def sweep_logistic(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Holdout metrics of the logistic model for each C; one run logged per fit."""
    data = TrainingData.from_dir(spark, data_dir)
    results = sweep_logistic_fits(data)
    store = TableStore(spark, store_path or fresh_store_path(spark, "sweep"))
    log_runs(store, results)
    return spark.createDataFrame([(int(r.params["C"]), *[r.metrics[k] for k in
                                  ("accuracy_score", "precision_score", "recall_score", "f1_score")])
                                  for r in results],
                                 "c int, accuracy_score double, precision_score double, recall_score double, "
                                 "f1_score double")


def _metrics_row(spark: SparkSession, r) -> DataFrame:
    return spark.createDataFrame(
        [(r.family, {k: str(v) for k, v in r.params.items()}, *[r.metrics[k] for k in METRICS])],
        "model_family string, params map<string,string>, " + ", ".join(f"{k} double" for k in METRICS))


def _single(spark, data_dir, family, params, estimator_of):
    data = TrainingData.from_dir(spark, data_dir)
    return _metrics_row(spark, T.timed_fit(family, params, data.train_vec, data.test_vec, data.features, estimator_of(params)))


DEFAULT_TREE = {"max_depth": 5, "min_split": 2, "min_leaf": 1, "criterion": "gini"}
DEFAULT_BOOST = {"max_depth": 3, "learning_rate": 0.1, "min_child_weight": 1.0}


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree with the default parameters, scored on the test rows."""
    return _single(spark, data_dir, "decisiontree", DEFAULT_TREE, lambda p: T.tree(p, DEFAULTS.trees.seed))


def train_decision_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the exact greedy tree with the default depth."""
    clean = assign_split(cleaned_customers(spark, data_dir))
    spec = T.FeatureSpec.of(clean.drop("split"))
    rows = reliable_checkpoint(exact_tree.as_features(clean, list(spec.numeric), list(spec.categorical), settings.LABEL)
                               .select("split", "y", "numbers", "kinds"))
    scored = exact_tree.fit_and_score(*(rows.where(F.col("split") == side) for side in ("train", "test")), DEFAULT_TREE["max_depth"])
    found = classification_metrics(scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int")), actual="y")
    return found.select("n", *METRICS)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree forest with square-root feature sampling, scored on the test rows."""
    return _single(spark, data_dir, "randomforest", DEFAULT_TREE, lambda p: T.forest(p, DEFAULTS.trees.seed))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (up to 1000 rounds, 50 of them without validation gain end it), scored on the test rows."""
    return _metrics_row(spark, boosted_fits(TrainingData.from_dir(spark, data_dir), [DEFAULT_BOOST])[0])


def tune_trees(spark: SparkSession, data_dir: str, family: str = "decisiontree",
               store_path: str | None = None) -> DataFrame:
    """50 seeded tree configurations; one row per trial with its test F1 and the best flagged."""
    data = TrainingData.from_dir(spark, data_dir)
    results = search_trees(data, family)
    log_runs(TableStore(spark, store_path or fresh_store_path(spark, "tune_trees")), results)
    return trials_frame(spark, results, ["max_depth", "min_split", "min_leaf", "criterion"]).select(
        F.col("trial").cast("int"), F.col("max_depth").cast("int"), F.col("min_split").cast("int"),
        F.col("min_leaf").cast("int"), "criterion", "f1_score", "best")


def tune_boosted_trees_rows(spark: SparkSession, data_dir: str, store_path: str | None = None,
                            max_rounds: int | None = None) -> DataFrame:
    """50 seeded boosted-tree configurations with the rounds they took and their test F1; the best flagged."""
    data = TrainingData.from_dir(spark, data_dir)
    results = search_boosted(data, max_rounds=max_rounds)
    log_runs(TableStore(spark, store_path or fresh_store_path(spark, "tune_boost")), results)
    best = best_index(results)
    rows = [(i + 1, r.params["max_depth"], r.params["learning_rate"], r.params["min_child_weight"],
             r.losses.index(min(r.losses)) + 1, len(r.losses), r.metrics["f1_score"], i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "trial int, max_depth int, learning_rate double, min_child_weight double, "
                                       "best_round int, rounds int, f1_score double, best boolean")


def tune_boosted_trees(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """50 seeded boosted-tree configurations (depth, learning rate, child weight); the best flagged."""
    return tune_boosted_trees_rows(spark, data_dir, store_path).drop("best_round", "rounds")


def train_models(spark: SparkSession, data_dir: str, families="linearmodel", store_path: str | None = None) -> DataFrame:
    """Train the requested families on the cleaned table's split and log a run per fit."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "train_models"))
    return train_models_job(TrainingData.from_dir(spark, data_dir), store, families)


def log_runs_query(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The run records a default training call appends to the runs table."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "log_runs"))
    train_models_job(TrainingData.from_dir(spark, data_dir), store, "linearmodel")
    return store.read("runs")
