"""Model training on Spark MLlib: one feature pipeline, four classifier families, seeded searches.

The feature pipeline is fitted on training rows only and saved with the
classifier as one ``PipelineModel``, so scoring reuses exactly what training
learned.  Numbers pass through (null as 0); each text column becomes one
indicator per training value, sorted, with unseen values and nulls mapped
to all zeros.
"""

from __future__ import annotations

import math
import random
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark import settings
from churnspark.operators.metrics import classification_metrics
from churnspark.settings import DEFAULTS

FEATURES = "features"
LABEL = "label"


@dataclass(frozen=True)
class FeatureSpec:
    numeric: tuple
    categorical: tuple

    @classmethod
    def of(cls, df: DataFrame, exclude=(settings.NOTES,)) -> "FeatureSpec":
        from churnspark.operators.roles import categorical_features, numeric_features
        return cls(tuple(sorted(c for c in numeric_features(df) if c not in exclude)),
                   tuple(sorted(c for c in categorical_features(df) if c not in exclude)))


def feature_stages(spec: FeatureSpec) -> list:
    """Null-to-zero numbers, sorted-vocabulary indicators, one assembled vector."""
    fills = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `{c}__x`" for c in spec.numeric)
    stages = [SQLTransformer(statement=f"SELECT *{', ' + fills if fills else ''} FROM __THIS__")]
    inputs = [f"{c}__x" for c in spec.numeric]
    if spec.categorical:
        idx = [f"{c}__i" for c in spec.categorical]
        vec = [f"{c}__v" for c in spec.categorical]
        stages.append(StringIndexer(inputCols=list(spec.categorical), outputCols=idx,
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
        # the indexer's last category is its slot for nulls and unseen values;
        # dropping it leaves one indicator per training value and all zeros otherwise
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"))
        inputs += vec
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep"))
    return stages


def feature_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Names of the vector slots: numeric columns, then 'column=value' per indicator."""
    names = list(spec.numeric)
    for stage in model.stages:
        if stage.__class__.__name__ == "StringIndexerModel":
            for c, labels in zip(spec.categorical, stage.labelsArray):
                names += [f"{c}={v}" for v in labels]
    return names


def with_label(df: DataFrame, label: str = settings.LABEL) -> DataFrame:
    return df.withColumn(LABEL, F.col(label).cast("double"))


def logistic(c: float, n_train: int, max_iter: int = 500) -> LogisticRegression:
    """L2 logistic regression minimizing C * sum(log loss) + ||w||^2 / 2 on unscaled features.

    Spark minimizes mean(log loss) + regParam / 2 * ||w||^2, so regParam is
    1 / (C * n) with standardization off.
    """
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / (c * n_train),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=1e-10)


def min_instances(min_split: int, min_leaf: int) -> int:
    """Spark's single minimum-rows knob, at least as strict as both split and leaf sizes."""
    return max(int(min_leaf), int(math.ceil(min_split / 2)))


def tree(params: dict, seed: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL, maxDepth=int(params["max_depth"]),
                                  minInstancesPerNode=min_instances(params["min_split"], params["min_leaf"]),
                                  impurity=params["criterion"], seed=seed)


def forest(params: dict, seed: int, trees: int = 100) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, numTrees=trees,
                                  featureSubsetStrategy="sqrt", maxDepth=int(params["max_depth"]),
                                  minInstancesPerNode=min_instances(params["min_split"], params["min_leaf"]),
                                  impurity=params["criterion"], seed=seed)


def fit(train: DataFrame, spec: FeatureSpec, estimator) -> PipelineModel:
    return Pipeline(stages=feature_stages(spec) + [estimator]).fit(train)


def fit_features(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """The feature pipeline fitted on training rows only."""
    return Pipeline(stages=feature_stages(spec)).fit(train)


def vectors(features: PipelineModel, df: DataFrame, extra=()) -> DataFrame:
    """Feature vectors and label, cached for repeated fits."""
    return features.transform(df).select(FEATURES, LABEL, *extra).persist()


def combine(features: PipelineModel, model) -> PipelineModel:
    """One saved model: the fitted feature stages followed by the classifier."""
    return PipelineModel(stages=list(features.stages) + [model])


def holdout_metrics(model, test: DataFrame, threshold: float = 0.5, digits: int = 4) -> dict:
    """Class-1 metrics of the model on ``test`` at a probability threshold, rounded half-even."""
    scored = model.transform(test).withColumn("_p", vector_to_array("probability")[1])
    scored = scored.withColumn("predicted", (F.col("_p") >= threshold).cast("int"))
    m = classification_metrics(scored, predicted="predicted", actual=LABEL, digits=digits).first()
    return {k: float(m[k]) for k in ("accuracy_score", "precision_score", "recall_score", "f1_score")}


def draw_tree_params(trials: int, seed: int, space=DEFAULTS.trees) -> list[dict]:
    """Seeded random draws over depth, split size, leaf size and criterion (inclusive ranges)."""
    rng = random.Random(seed)
    return [{"max_depth": rng.randint(*space.depth), "min_split": rng.randint(*space.min_split),
             "min_leaf": rng.randint(*space.min_leaf), "criterion": rng.choice(space.criteria)}
            for _ in range(trials)]


def draw_boost_params(trials: int, seed: int, space=DEFAULTS.boost) -> list[dict]:
    """Seeded draws: depth in steps of 3 up to 15 (at least 1), log-uniform rate and child weight."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        depth = max(1, space.depth_step * rng.randint(0, space.depth_max // space.depth_step))
        out.append({"max_depth": depth, "learning_rate": math.exp(rng.uniform(*space.log_lr)),
                    "min_child_weight": math.exp(rng.uniform(*space.log_child_weight))})
    return out


def run_trials(fit_one, params: list, threads: int = 8) -> list:
    """Fit trials concurrently: each is an independent distributed Spark job."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fit_one, params))


@dataclass
class FitResult:
    family: str
    params: dict
    metrics: dict
    model: PipelineModel
    start_ms: int
    end_ms: int
    run_id: str = ""
    losses: list | None = None   # validation loss of every round, for boosted trees

    def __post_init__(self):
        self.run_id = self.run_id or uuid.uuid4().hex


def timed_fit(family: str, params: dict, train_vec: DataFrame, test_vec: DataFrame, features: PipelineModel,
              estimator, threshold: float = 0.5) -> FitResult:
    """Fit ``estimator`` on cached training vectors and score the cached test vectors."""
    start = int(time.time() * 1000)
    model = estimator.fit(train_vec)
    metrics = holdout_metrics(model, test_vec, threshold)
    return FitResult(family, params, metrics, combine(features, model), start, int(time.time() * 1000))
