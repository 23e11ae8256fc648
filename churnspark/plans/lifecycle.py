"""Jobs that span training, deployment and scoring: the retraining loop, and a new model put to work."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark import settings
from churnspark.operators import monitor as M
from churnspark.operators.scoring import score_with_model
from churnspark.plans.common import cleaned_customers
from churnspark.plans.monitoring import feature_columns
from churnspark.plans.registry import Registry, auto_deploy
from churnspark.plans.scoring import LOG_TABLE, default_model_name, resolve_model
from churnspark.plans.training import TrainingData, train_models_job
from churnspark.session import fresh_store_path, reliable_checkpoint
from churnspark.sources.tables import TableStore, read_table


def retrain_and_deploy_job(decisions: DataFrame, clean: DataFrame, reg: Registry, model_name: str,
                           families="linearmodel") -> DataFrame:
    """Retrain once and redeploy once when any alias needs it; report per alias.

    ``decisions`` holds (model_name, retrain, reason) per alias.  Without any
    retrain flag nothing is written.  Otherwise the families are trained on
    the cleaned rows under ``model_name``, their runs logged to the registry
    store, and the deployment job runs; its outcome for ``model_name`` is
    reported on every row.
    """
    decisions = reliable_checkpoint(decisions)
    needed = decisions.where("retrain").limit(1).count() > 0
    outcome, new_runs = "skipped", 0
    if needed:
        logged = train_models_job(TrainingData(clean), reg.store, families, model_name=model_name)
        new_runs = logged.count()
        result = auto_deploy(reg).where(F.col("model_name") == model_name).select("outcome").first()
        outcome = result[0] if result else "no_models"
    return decisions.select("model_name", "retrain", "reason", F.lit(outcome).alias("outcome"),
                            F.lit(new_runs).cast("long").alias("new_runs"))


def retrain_and_deploy(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Monitoring decides; training and deployment follow for the registered model with a production alias."""
    clean = cleaned_customers(spark, data_dir)
    logs = read_table(spark, data_dir, "prediction_logs")
    _, drift = M.alias_drift(clean, logs, feature_columns(clean))
    alerts = M.model_alerts(read_table(spark, data_dir, "model_thresholds"), logs, drift)
    decisions = M.retraining_needed(alerts, logs)
    store = TableStore(spark, store_path or fresh_store_path(spark, "retrain"))
    reg = Registry.from_dir(spark, data_dir, store)
    return retrain_and_deploy_job(decisions, clean, reg, default_model_name(reg.events))


def deploy_and_score(spark: SparkSession, data_dir: str, model_name: str = settings.MODEL_NAME,
                     store_path: str | None = None) -> DataFrame:
    """Train a new registered model, promote its best run, and score all cleaned customers with the saved model.

    Runs, registry events, models and predictions share one store.  All events of the promotion are one
    append, so a failure leaves no version halfway; an alias without a readable model fails the job.
    """
    store = TableStore(spark, store_path or fresh_store_path(spark, "deploy"))
    known = Registry.from_dir(spark, data_dir)
    mine = F.col("model_name") == model_name
    reg = Registry(known.base_runs.where(mine), known.base_events.where(mine), store)
    clean = reliable_checkpoint(cleaned_customers(spark, data_dir))
    train_models_job(TrainingData(clean), store, model_name=model_name)
    auto_deploy(reg).collect()
    version, run_id, uri = resolve_model(reg.events, reg.runs, model_name)
    c = int(reg.runs.where(F.col("run_id") == run_id).first()["params"]["C"])
    scored = score_with_model(clean, PipelineModel.load(uri), settings.DEFAULTS.monitor.scoring_threshold)
    log = reliable_checkpoint(scored.select(
        "customerid", "job_id", "date", F.lit("Production").alias("model_name"), F.lit(version).cast("int").alias("model_version"),
        F.lit(run_id).alias("run_id"), F.lit(c).alias("c"), "probability", "predicted", F.col(settings.LABEL).alias("actual")))
    store.append(log.withColumn("date", F.current_date()), LOG_TABLE)
    return log
