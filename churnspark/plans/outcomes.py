"""Jobs that join live predictions with what is known of the customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators import outcomes as O
from churnspark.plans.common import uploads
from churnspark.session import fresh_store_path
from churnspark.sources.tables import TableStore, read_table

TRAINING_TABLE = "outcome_training_set"


def _known(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.with_known_features(read_table(spark, data_dir, "prediction_logs"), uploads(spark, data_dir))


def outcome_training_set(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Predictions with known outcomes and the features of their time, stored for the training jobs."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "outcome_training"))
    rows = _known(spark, data_dir).drop("model_name", "predicted")
    store.merge(rows.withColumn("month", F.trunc("scored_at", "month")), TRAINING_TABLE, ["log_id"], ["month"])
    return store.read(TRAINING_TABLE).select(*rows.columns)


def weak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the live models by group of customers, next to those expected."""
    return O.weak_segments(_known(spark, data_dir))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold that would have worked best for each model version."""
    return O.best_thresholds(read_table(spark, data_dir, "prediction_logs"))


def customers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to keep, those with the most monthly revenue at risk first."""
    return O.customers_at_risk(read_table(spark, data_dir, "prediction_logs"), uploads(spark, data_dir))
