"""Stream jobs over the stored tables: each table folder is read as an append-only file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnspark.operators.scoring import BASELINE_SCORER
from churnspark.plans.common import cleaned_customers
from churnspark.plans.monitoring import feature_columns
from churnspark.plans.registry import Registry
from churnspark.session import fresh_store_path
from churnspark.settings import DEFAULTS
from churnspark.sources.tables import TableStore, read_table
from churnspark.streaming import jobs as S


def _stream(spark, data_dir, name, max_files=None):
    schema = read_table(spark, data_dir, name).schema
    # a pattern, as only patterns may name a single file as well as a folder of files
    return S.file_stream(spark, f"{data_dir.rstrip('/')}/{{{name}}}.parquet", schema, max_files=max_files)


def stream_accuracy(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Daily accuracy per alias from the prediction log read as a stream, with a 3-day lateness bound."""
    return stream_accuracy_emitted(spark, data_dir, store_path).drop("closed")


def stream_accuracy_emitted(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Every day the accuracy stream has emitted when its input ends, and whether it is closed to late rows."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "stream_accuracy"))
    S.start_accuracy(_stream(spark, data_dir, "prediction_logs"), store)
    return S.accuracy_result(store, read_table(spark, data_dir, "model_thresholds"))


def stream_score(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Score submitted CSV files as they arrive, each file once, with the baseline scorecard.

    The log also has the model version that each file's alias stood for.
    """
    store = TableStore(spark, store_path or fresh_store_path(spark, "stream_score"))
    S.start_scoring(_stream(spark, data_dir, "scoring_batches"), store, BASELINE_SCORER,
                    registry=Registry.from_dir(spark, data_dir))
    return S.scoring_result(store)


def stream_drift(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Weekly drift of arriving uploads against the rows loaded before the cutoff."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "stream_drift"))
    clean = cleaned_customers(spark, data_dir)
    columns = feature_columns(clean)
    baseline = clean.where(clean["date"] < DEFAULTS.monitor.cutoff)
    S.start_drift(_stream(spark, data_dir, "customer_uploads"), store, columns)
    return S.drift_result(store, baseline, columns)
