"""Monitoring: prediction-log accuracy, joined feature windows, alerts and retraining decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.text import alias_name, label_or_null, strip_space
from churnspark.functions.time import before, utc_day
from churnspark.operators import drift as D
from churnspark.operators.metrics import accuracy, classification_metrics
from churnspark.operators.ranks import broadcast_if_small, running_totals
from churnspark.session import reliable_checkpoint
from churnspark.settings import DEFAULTS


def unique_logs(logs: DataFrame) -> DataFrame:
    """One row per log_id: redelivered copies are identical rows, so any copy will do."""
    return logs.dropDuplicates(["log_id"])


def labelled(logs: DataFrame) -> DataFrame:
    return unique_logs(logs).where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def with_alias(logs: DataFrame, col: str = "model_name") -> DataFrame:
    return logs.withColumn("alias", alias_name(col))


def model_logs(logs: DataFrame, alias: str = "Production") -> DataFrame:
    """All log rows of one alias (trimmed, any case), copies included."""
    return logs.where(F.lower(strip_space("model_name")) == F.lit(alias.strip().lower()))


def model_accuracy(logs: DataFrame) -> DataFrame:
    """Accuracy and sample count per alias over labelled rows, one per log_id."""
    return accuracy(with_alias(labelled(logs)), ["alias"]).withColumnRenamed("alias", "model_name")


def alias_metrics(logs: DataFrame) -> DataFrame:
    """Confusion counts and the four scores per alias over labelled rows, one per log_id."""
    return classification_metrics(with_alias(labelled(logs)), ["alias"]).withColumnRenamed("alias", "model_name")


def daily_accuracy(logs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Accuracy per alias and UTC day of scoring, with the alias threshold and alert."""
    rows = with_alias(labelled(logs)).withColumn("day", utc_day("scored_at"))
    acc = accuracy(rows, ["alias", "day"]).withColumnRenamed("alias", "model_name")
    th = threshold_table(thresholds)
    return (acc.join(F.broadcast(th), "model_name", "left")
            .select("model_name", "day", "accuracy", "sample_count", "threshold",
                    F.coalesce(F.col("accuracy") < F.col("threshold"), F.lit(False)).alias("alert")))


def threshold_table(thresholds: DataFrame) -> DataFrame:
    """(model_name, threshold) with alias names normalized ('Stagging' reads as Staging).

    The configuration holds one row per alias: a small, bounded table.
    """
    return thresholds.select(alias_name("name").alias("model_name"), F.col("accuracy").alias("threshold"),
                             F.col("name"))


def latest_predictions(logs: DataFrame, alias: str | None = None) -> DataFrame:
    """Per (alias, customer): the latest prediction by scored_at, then highest log_id.

    An aggregate, not a window: a customer holding a large share of the log
    is combined map-side instead of landing whole in one task.
    """
    rows = logs if alias is None else model_logs(logs, alias)
    rows = with_alias(rows).withColumn("customerid", F.lower("customerid"))
    last = rows.groupBy("alias", "customerid").agg(F.max(F.struct(
        "scored_at", "log_id", "predicted", "actual")).alias("p"))
    return last.select("alias", "customerid", F.col("p.predicted").alias("predicted"),
                       F.col("p.actual").alias("actual"), F.col("p.scored_at").alias("scored_at"),
                       F.col("p.log_id").alias("log_id"))


def join_predictions(features: DataFrame, logs: DataFrame, alias: str = "Production") -> DataFrame:
    """Feature rows with their customer's latest prediction of one alias (left join on the key)."""
    last = latest_predictions(logs, alias).drop("alias", "log_id")
    return features.join(last, "customerid", "left")


def joined_all_aliases(features: DataFrame, logs: DataFrame) -> DataFrame:
    """Feature rows joined to each alias's latest prediction for the customer (inner)."""
    return features.join(latest_predictions(logs).drop("log_id"), "customerid")


def window_rows(joined: DataFrame, n: int = 1000, last: bool = False, order=None) -> DataFrame:
    """The first (or last) ``n`` joined rows with a prediction, by scoring time then all columns.

    A top-k: each task keeps its own best ``n`` rows and only those are
    merged, so the whole input is never sorted in one place.
    """
    order = order or ["scored_at", "customerid", "date"] + [
        c for c in joined.columns if c not in ("scored_at", "customerid", "date")]
    cols = [F.col(c).desc_nulls_last() if last else F.col(c).asc_nulls_first() for c in order]
    return joined.where(F.col("scored_at").isNotNull()).orderBy(*cols).limit(n)


def time_window(joined: DataFrame, start, end) -> DataFrame:
    """Joined rows scored in [start, end): the scalable form of a drift window."""
    ts = F.col("scored_at")
    return joined.where(~before(ts, start) & before(ts, end))


def alias_drift(features: DataFrame, logs: DataFrame, columns, cutoff=None) -> tuple[DataFrame, DataFrame]:
    """Column drift and dataset drift per alias on the joined rows, sides split at the cutoff.

    The joined rows and the drift of each column are stored, as several results follow from them.
    """
    cutoff = cutoff or DEFAULTS.monitor.cutoff
    joined = reliable_checkpoint(joined_all_aliases(features, logs).select("alias", *columns, F.when(
        before("scored_at", cutoff), D.REF).otherwise(D.CUR).alias("side")))
    col = reliable_checkpoint(D.column_drift(joined, columns, "side", keys=["alias"]))
    sides = joined.groupBy("alias").agg(F.count_if(F.col("side") == D.REF).alias("_r"),
                                        F.count_if(F.col("side") == D.CUR).alias("_c"))
    ds = D.dataset_drift(col, ["alias"]).join(sides, "alias").withColumn(
        "drift_detected", F.col("drift_detected") & (F.col("_r") > 0) & (F.col("_c") > 0)).drop("_r", "_c")
    return col, ds


def model_alerts(thresholds: DataFrame, logs: DataFrame, drift: DataFrame) -> DataFrame:
    """Per configured alias: accuracy against its threshold, and the alert from its dataset ``drift``."""
    th = threshold_table(thresholds)
    acc = model_accuracy(logs)
    ds = drift.select(F.col("alias").alias("model_name"), F.col("drift_detected").alias("_dd"))
    out = th.join(acc, "model_name", "left").join(ds, "model_name", "left")
    return out.select(
        "name", "threshold", "accuracy", F.coalesce("sample_count", F.lit(0)).cast("long").alias("sample_count"),
        F.coalesce(F.col("accuracy") < F.col("threshold"), F.lit(False)).alias("accuracy_alert"),
        F.coalesce("_dd", F.lit(False)).alias("drift_detected"),
        F.coalesce("_dd", F.lit(False)).alias("drift_alert"), "model_name")


def retraining_needed(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per alias (from the log and the configuration): retrain, and why."""
    seen = logs.select(alias_name("model_name").alias("model_name")).distinct()
    configured = alerts.select("model_name").distinct()
    names = seen.unionByName(configured).distinct()
    a = alerts.select("model_name", "threshold", "accuracy", "sample_count", "drift_detected")
    j = names.join(a, "model_name", "left")
    reason = (F.when(F.col("threshold").isNull(), "unconfigured")
              .when(F.coalesce(F.col("sample_count"), F.lit(0)) == 0, "no_data")
              .when(F.col("accuracy") < F.col("threshold"), "accuracy")
              .when(F.col("drift_detected"), "drift").otherwise("healthy"))
    return j.select("model_name", reason.isin("accuracy", "drift").alias("retrain"), reason.alias("reason"))


def monitoring_gauges(alerts: DataFrame, col_drift: DataFrame) -> DataFrame:
    """Long table of gauges: data_drift, model_performance, feature_drift, feature_drift_value."""
    a = alerts.select("model_name", "accuracy", "drift_detected")
    data = a.select(F.lit("data_drift").alias("gauge"), "model_name", F.lit("").alias("label"),
                    F.col("drift_detected").cast("double").alias("value"))
    perf = a.where(F.col("accuracy").isNotNull()).select(
        F.lit("model_performance").alias("gauge"), "model_name", F.lit("").alias("label"),
        F.col("accuracy").cast("double").alias("value"))
    cd = col_drift.join(a.select("model_name"), col_drift["alias"] == a["model_name"]).select(
        "model_name", "column", "drift", "score")
    flag = cd.select(F.lit("feature_drift").alias("gauge"), "model_name", F.col("column").alias("label"),
                     F.col("drift").cast("double").alias("value"))
    val = cd.select(F.lit("feature_drift_value").alias("gauge"), "model_name", F.col("column").alias("label"),
                    F.col("score").cast("double").alias("value"))
    return data.unionByName(perf).unionByName(flag).unionByName(val)


def compare_versions(logs: DataFrame) -> DataFrame:
    """Per registered model and version: how well its live probabilities rank and fit the known outcomes.

    ``auc`` is the share of (churned, stayed) pairs in the right order, ties counting one half.  It comes
    from running totals over counts of equal probabilities, so no version's rows are sorted in one task.
    """
    keys = ["registered_model", "model_version"]
    p, y = F.col("probability"), F.col("actual")
    rows = unique_logs(logs).where(y.isNotNull() & F.col("model_version").isNotNull() & p.isNotNull() & ~F.isnan(p))
    counts = rows.groupBy(*keys, "probability").agg(F.sum("actual").alias("ones"), F.sum(1 - y).alias("zeros"))
    below = F.col("cum_zeros") - F.col("zeros") / 2
    ranked = running_totals(counts, keys, "probability", ["zeros"])
    n, ones = F.sum(F.col("ones") + F.col("zeros")), F.sum("ones")
    return ranked.groupBy(*keys).agg(
        n.alias("n"), (ones / n).alias("churn_rate"), (F.sum(p * (F.col("ones") + F.col("zeros"))) / n).alias("mean_probability"),
        (F.sum(F.col("ones") * (p - 1) ** 2 + F.col("zeros") * p ** 2) / n).alias("brier_score"),
        F.try_divide(F.sum(F.col("ones") * below), ones * F.sum("zeros")).alias("auc"))


def backfill_outcomes(logs: DataFrame, uploads: DataFrame) -> DataFrame:
    """The log, one row per log_id, with unknown outcomes taken from the customer's next upload; adds known_at.

    The next upload is the earliest one after the scoring that has a known label; of several rows in it
    one that churned counts.  Customers are compared without surrounding white space and case.  A customer has
    few upload times, so their labels are one value, and a customer with very many log rows is no group.
    """
    known = (uploads.select(F.lower(strip_space("customerID")).alias("_customer"), "uploaded_at", label_or_null("Churn").alias("label"))
             .where("label is not null and _customer is not null")
             .groupBy("_customer", "uploaded_at").agg(F.max("label").alias("label"))
             .groupBy("_customer").agg(F.sort_array(F.collect_list(F.struct("uploaded_at", "label"))).alias("_labels")))
    rows = unique_logs(logs).drop("known_at").withColumn(
        "_customer", F.when(F.col("actual").isNull(), F.lower(strip_space("customerid"))))
    later = F.get(F.filter("_labels", lambda x: x["uploaded_at"] > F.col("scored_at")), F.lit(0))
    found = rows.join(broadcast_if_small(reliable_checkpoint(known)), "_customer", "left").withColumn("_later", later)
    return found.select(*(F.coalesce("actual", "_later.label").alias(c) if c == "actual" else F.col(c) for c in logs.columns if c != "known_at"),
                        F.col("_later.uploaded_at").alias("known_at"))


def evaluate_pair(logs: DataFrame, current: str = "Production", new: str = "Staging") -> DataFrame:
    """Metrics of two aliases on the same customers: each customer's latest labelled row per side."""
    rows = with_alias(labelled(logs)).where(F.col("alias").isin(current, new))
    rows = rows.withColumn("side", F.when(F.col("alias") == current, "current").otherwise("new"))
    last = rows.groupBy("customerid", "side").agg(
        F.max(F.struct("scored_at", "log_id", "predicted", "actual")).alias("p"))
    both = last.groupBy("customerid").agg(F.count_distinct("side").alias("_k")).where("_k = 2").select("customerid")
    kept = last.join(both, "customerid").select("side", "p.predicted", "p.actual")
    m = classification_metrics(kept, ["side"])
    return m.select("side", "n", "accuracy_score", "precision_score", "recall_score", "f1_score")


