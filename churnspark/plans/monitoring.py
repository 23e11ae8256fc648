"""Monitoring jobs: drift between periods, data quality, log accuracy, alerts and gauges.

Periods: cleaned customer rows loaded before the cutoff date are the
reference, the rest the current period.  Prediction-log periods split on
the scoring time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark import settings
from churnspark.functions.text import alias_name
from churnspark.functions.time import before, utc_day
from churnspark.operators import drift as D
from churnspark.operators import monitor as M
from churnspark.operators import profile as P
from churnspark.operators.roles import categorical_features, numeric_features
from churnspark.plans.common import cleaned_customers, uploads
from churnspark.session import fresh_store_path, reliable_checkpoint
from churnspark.settings import DEFAULTS
from churnspark.sources.tables import TableStore, read_table

GAUGE_TABLE = "monitoring_gauges"


def with_period(df: DataFrame, cutoff: _dt.date | None = None, date_col: str = "date") -> DataFrame:
    cutoff = cutoff or DEFAULTS.monitor.cutoff
    return df.withColumn("side", F.when(F.col(date_col) < F.lit(cutoff), D.REF).otherwise(D.CUR))


def feature_columns(clean: DataFrame) -> list[str]:
    """Cleaned feature columns: everything but key, label, notes and load metadata."""
    return numeric_features(clean) + categorical_features(clean)


def _periods(spark, data_dir):
    return with_period(cleaned_customers(spark, data_dir))


def _stats(spark, data_dir, kind):
    clean = _periods(spark, data_dir)
    cols = numeric_features(clean) if kind == "num" else categorical_features(clean) if kind == "cat" else feature_columns(clean)
    found = D.drift_statistics(D.value_counts(D.cells(clean, cols)))
    # a column without any value has no counts, but still a row in the result
    return spark.createDataFrame([(c,) for c in cols], "column string").join(found, "column", "left")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per numeric cleaned column between the periods."""
    s = _stats(spark, data_dir, "num")
    p = F.col("ks_p_value")
    return s.select("column", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_ref", "n_cur")), F.col("ks_statistic").alias("statistic"), p.alias("p_value"),
                    F.coalesce(p <= DEFAULTS.monitor.p_value, F.lit(False)).alias("drift"))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized Wasserstein distance per numeric cleaned column."""
    s = _stats(spark, data_dir, "num")
    w = F.col("wasserstein")
    return s.select("column", w.alias("score"), F.coalesce(w >= DEFAULTS.monitor.distance, F.lit(False)).alias("drift"))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square goodness of fit of current category counts against reference shares."""
    s = _stats(spark, data_dir, "cat")
    p = F.col("chi_p_value")
    return s.select("column", F.col("chi_statistic").alias("statistic"), F.col("chi_df").alias("df"),
                    p.alias("p_value"), F.coalesce(p < DEFAULTS.monitor.p_value, F.lit(False)).alias("drift"))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of category shares per categorical cleaned column."""
    s = _stats(spark, data_dir, "cat")
    js = F.col("jensen_shannon")
    return s.select("column", js.alias("score"), F.coalesce(js >= DEFAULTS.monitor.distance, F.lit(False)).alias("drift"))


def drift_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-test for every feature with at most two values over both periods."""
    s = _stats(spark, data_dir, "all")
    p = F.col("z_p_value")
    return s.where(F.coalesce("distinct_all", F.lit(0)) <= 2).select(
        "column", "z", p.alias("p_value"), F.coalesce(p < DEFAULTS.monitor.p_value, F.lit(False)).alias("drift"))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned feature: the test chosen by type, size and distinct count, its score and flag."""
    clean = _periods(spark, data_dir)
    columns = feature_columns(clean)
    # stored once: values and sample sizes are both counted from these rows
    return D.column_drift(reliable_checkpoint(clean.select("side", *columns)), columns)


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset drift flag and the sorted list of drifting columns."""
    return D.dataset_drift(column_drift(spark, data_dir))


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking and calibration of every model version on the prediction log."""
    return M.compare_versions(read_table(spark, data_dir, "prediction_logs"))


def backfill_outcomes(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Complete the log with later known outcomes, and store it for the accuracy jobs."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "outcomes"))
    done = reliable_checkpoint(M.backfill_outcomes(read_table(spark, data_dir, "prediction_logs"), uploads(spark, data_dir)))
    store.merge(done, "prediction_logs", ["log_id"], ["date"])
    return done.select("log_id", "customerid", "model_name", "scored_at", "predicted", "actual", "known_at")


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of outcome and prediction in the production log between scoring periods."""
    logs = M.unique_logs(M.model_logs(read_table(spark, data_dir, "prediction_logs"), "Production"))
    logs = logs.withColumn("side", F.when(before("scored_at", DEFAULTS.monitor.cutoff), D.REF).otherwise(D.CUR))
    return D.column_drift(logs, ["actual", "predicted"])


def target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: Pearson correlation or Cramer's V of each feature with the churn label."""
    clean = _periods(spark, data_dir)
    return D.association(clean, numeric_features(clean), categorical_features(clean), settings.LABEL)


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and cleaned column: counts, missing share, distinct, commonest, new and vanished values."""
    return P.column_quality(_periods(spark, data_dir).drop("date"))


def dataset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: rows, columns, missing cells, empty/constant columns and duplicate rows."""
    return P.dataset_quality(_periods(spark, data_dir).drop("date"))


# ---------------------------------------------------------------- prediction log

def _logs(spark, data_dir):
    return read_table(spark, data_dir, "prediction_logs")


def model_logs(spark: SparkSession, data_dir: str, alias: str = "Production") -> DataFrame:
    """Prediction log rows of one alias."""
    return M.model_logs(_logs(spark, data_dir), alias).select(
        "log_id", "scored_at", "customerid", "model_name", "predicted", "actual")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and sample count per alias."""
    return M.model_accuracy(_logs(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 per alias."""
    return M.alias_metrics(_logs(spark, data_dir)).select(
        "model_name", "n", "tp", "fp", "fn", "tn", "accuracy_score", "precision_score", "recall_score", "f1_score")


def evaluate_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production against Staging on the customers both scored."""
    return M.evaluate_pair(_logs(spark, data_dir))


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy trend per alias and UTC day with threshold alerts."""
    return M.daily_accuracy(_logs(spark, data_dir), read_table(spark, data_dir, "model_thresholds"))


WINDOW_REPORT = ("customerid", "contract", "monthlycharges", "predicted", "actual", "scored_at")


def _joined(spark: SparkSession, data_dir: str, alias: str = "Production") -> DataFrame:
    return M.join_predictions(cleaned_customers(spark, data_dir), _logs(spark, data_dir), alias)


def join_predictions(spark: SparkSession, data_dir: str, alias: str = "Production") -> DataFrame:
    """Cleaned feature rows with the customer's latest prediction of an alias."""
    return _joined(spark, data_dir, alias).select(
        "customerid", "contract", "monthlycharges", "churn", "predicted", "actual", "scored_at")


def reference_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 1000 joined rows by scoring time: the drift baseline."""
    return M.window_rows(_joined(spark, data_dir), DEFAULTS.monitor.window_rows).select(*WINDOW_REPORT)


def current_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 1000 joined rows by scoring time."""
    return M.window_rows(_joined(spark, data_dir), DEFAULTS.monitor.window_rows, last=True).select(
        *WINDOW_REPORT)


def _alerts(spark, data_dir):
    clean = cleaned_customers(spark, data_dir)
    logs = _logs(spark, data_dir)
    _, drift = M.alias_drift(clean, logs, feature_columns(clean))
    return M.model_alerts(read_table(spark, data_dir, "model_thresholds"), logs, drift)


def model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and drift alerts per configured alias."""
    return _alerts(spark, data_dir).drop("model_name")


def retraining_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain decision and reason per alias."""
    return M.retraining_needed(_alerts(spark, data_dir), _logs(spark, data_dir))


def monitoring_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current monitoring gauges as a long table."""
    clean = cleaned_customers(spark, data_dir)
    cols = feature_columns(clean)
    logs = _logs(spark, data_dir)
    col_drift, drift = M.alias_drift(clean, logs, cols)
    alerts = M.model_alerts(read_table(spark, data_dir, "model_thresholds"), logs, drift)
    return M.monitoring_gauges(alerts, col_drift)


def monitor_models(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Monitoring job: alerts for every configured alias, gauges appended with the check time."""
    store = TableStore(spark, store_path or fresh_store_path(spark, "monitor"))
    clean = cleaned_customers(spark, data_dir)
    cols = feature_columns(clean)
    logs = _logs(spark, data_dir)
    checked_at = spark.range(1).select(F.current_timestamp().alias("t")).first()[0]
    col_drift, drift = M.alias_drift(clean, logs, cols)
    alerts = reliable_checkpoint(M.model_alerts(read_table(spark, data_dir, "model_thresholds"), logs, drift))
    gauges = M.monitoring_gauges(alerts, col_drift).withColumn("checked_at", F.lit(checked_at).cast("timestamp"))
    store.append(gauges, GAUGE_TABLE)
    return alerts.select("name", "threshold", "accuracy", "sample_count", "accuracy_alert", "drift_alert",
                         F.lit(checked_at).cast("timestamp").alias("checked_at"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles (rank error well under 1%) of charges, tenure and scored probability."""
    up = uploads(spark, data_dir)
    values = P.long_values(up, ["MonthlyCharges", "tenure"]).unionByName(
        P.long_values(_logs(spark, data_dir), ["probability"]))
    return P.approx_quantiles(values, [0.01, 0.25, 0.5, 0.75, 0.99], accuracy=10_000)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per alias and UTC day (HyperLogLog++, 1% target error)."""
    logs = _logs(spark, data_dir)
    return (logs.groupBy(alias_name("model_name").alias("model_name"), utc_day("scored_at").alias("day"))
            .agg(F.approx_count_distinct(F.lower("customerid"), 0.01).alias("distinct_customers"),
                 F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Labelled log rows once per log_id, with the alias normalized as reported.
_LABELLED = """
u AS (SELECT DISTINCT * FROM prediction_logs),
l AS (SELECT *, CASE WHEN lower(trim(model_name)) = 'stagging' THEN 'staging' ELSE lower(trim(model_name)) END AS a
      FROM u WHERE actual IS NOT NULL AND predicted IS NOT NULL),
n AS (SELECT *, upper(substr(a, 1, 1)) || substr(a, 2) AS alias FROM l)
"""

# Accuracy and sample count per alias.
MODEL_ACCURACY_SQL = f"""
WITH {_LABELLED}
SELECT alias AS model_name, avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy,
       CAST(count(*) AS BIGINT) AS sample_count
FROM n GROUP BY 1
"""

# Confusion counts and the four scores of class 1 per alias.
CLASSIFICATION_METRICS_SQL = f"""
WITH {_LABELLED},
c AS (SELECT alias AS model_name, count(*) AS n,
             count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp,
             count(*) FILTER (WHERE predicted = 1 AND actual <> 1) AS fp,
             count(*) FILTER (WHERE predicted <> 1 AND actual = 1) AS fn,
             count(*) FILTER (WHERE predicted <> 1 AND actual <> 1) AS tn
      FROM n GROUP BY 1)
SELECT model_name, CAST(n AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy_score,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1_score
FROM c
"""

# Accuracy per alias and UTC day of scoring, with its threshold and alert.
DAILY_MODEL_ACCURACY_SQL = f"""
WITH {_LABELLED},
th AS (SELECT upper(substr(a, 1, 1)) || substr(a, 2) AS model_name, accuracy AS threshold FROM (
         SELECT CASE WHEN lower(trim(name)) = 'stagging' THEN 'staging' ELSE lower(trim(name)) END AS a, accuracy
         FROM model_thresholds)),
d AS (SELECT alias AS model_name, CAST(timezone('UTC', scored_at) AS DATE) AS day,
             avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS sample_count
      FROM n GROUP BY 1, 2)
SELECT d.model_name, d.day, d.accuracy, CAST(d.sample_count AS BIGINT) AS sample_count, th.threshold,
       coalesce(d.accuracy < th.threshold, false) AS alert
FROM d LEFT JOIN th USING (model_name)
"""

# Production against Staging on the customers both scored, latest labelled row per side.
EVALUATE_PAIR_SQL = f"""
WITH {_LABELLED},
s AS (SELECT customerid, CASE WHEN alias = 'Production' THEN 'current' ELSE 'new' END AS side,
             predicted, actual,
             row_number() OVER (PARTITION BY customerid, alias ORDER BY scored_at DESC, log_id DESC) AS k
      FROM n WHERE alias IN ('Production', 'Staging')),
last AS (SELECT * FROM s WHERE k = 1),
both_sides AS (SELECT customerid FROM last GROUP BY 1 HAVING count(DISTINCT side) = 2),
c AS (SELECT side, count(*) AS n,
             count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp,
             count(*) FILTER (WHERE predicted = 1 AND actual <> 1) AS fp,
             count(*) FILTER (WHERE predicted <> 1 AND actual = 1) AS fn,
             count(*) FILTER (WHERE predicted <> 1 AND actual <> 1) AS tn
      FROM last JOIN both_sides USING (customerid) GROUP BY 1)
SELECT side, CAST(n AS BIGINT) AS n, coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy_score,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1_score
FROM c
"""

# Prediction-log rows of the production alias (name trimmed, case ignored), copies included.
MODEL_LOGS_SQL = """
SELECT log_id, scored_at, customerid, model_name, predicted, actual FROM prediction_logs
WHERE lower(trim(model_name)) = 'production'
"""
