"""Run comparisons and metric histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnspark.functions.text import strip_space


def strict_improvement(runs: DataFrame) -> DataFrame:
    """Per finished active run: the previous finished run of its model and whether both F1 and accuracy rose.

    Runs per model are bounded by the model's training history, so the
    ordering window spans one model's runs.
    """
    done = runs.where((F.upper(strip_space("status")) == "FINISHED") &
                      (F.lower(strip_space("lifecycle_stage")) == "active"))
    w = Window.partitionBy("model_name").orderBy("start_ms", "run_id")
    prev = done.select(
        "run_id", "model_name", "f1_score", "accuracy_score",
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("f1_score").over(w).alias("_pf1"), F.lag("accuracy_score").over(w).alias("_pacc"))
    improved = F.coalesce((F.col("f1_score") > F.col("_pf1")) & (F.col("accuracy_score") > F.col("_pacc")),
                          F.lit(False))
    return prev.select("run_id", "model_name", "previous_run_id", improved.alias("improved"))


def metric_history(metrics: DataFrame) -> DataFrame:
    """All values of each (run, metric) as a list sorted by step, time, value; with its last value."""
    ordered = metrics.groupBy("run_id", "key").agg(F.sort_array(F.collect_list(
        F.struct(F.col("step").cast("long").alias("step"), F.col("timestamp_ms").cast("long").alias("timestamp_ms"),
                 F.col("value").cast("double").alias("value")))).alias("_h"))
    hist = ordered.select("run_id", "key", F.transform("_h", lambda e: F.struct(
        e["step"].alias("step"), e["value"].alias("value"), e["timestamp_ms"].alias("timestamp_ms"))).alias("history"))
    return hist.select("run_id", "key", F.size("history").cast("long").alias("points"),
                       F.element_at("history", -1)["value"].alias("last_value"), "history")
