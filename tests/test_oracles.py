"""Each query that has reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from churnspark.plans import cleaning, monitoring, registry, scoring

TABLES = ("customer_uploads", "preprocess_requests", "runs", "run_metrics", "model_events", "prediction_logs",
          "scoring_batches", "model_thresholds")

CASES = {
    "describe": (cleaning.describe_uploads, cleaning.DESCRIBE_SQL),
    "null_counts": (cleaning.null_counts_uploads, cleaning.NULL_COUNTS_SQL),
    "job_row_counts": (cleaning.job_row_counts, cleaning.JOB_ROW_COUNTS_SQL),
    "dedupe_rows": (cleaning.dedupe_rows, cleaning.DEDUPE_ROWS_SQL),
    "drop_columns": (cleaning.drop_columns, cleaning.DROP_COLUMNS_SQL),
    "infer_task_type": (cleaning.infer_task_type, cleaning.INFER_TASK_TYPE_SQL),
    "top_runs": (registry.top_runs, registry.TOP_RUNS_SQL),
    "expire_runs": (registry.expire_runs, registry.EXPIRE_RUNS_SQL),
    "register_versions": (registry.register_versions, registry.REGISTER_VERSIONS_SQL),
    "latest_versions": (registry.latest_versions, registry.LATEST_VERSIONS_SQL),
    "resolve_alias": (registry.resolve_alias, registry.RESOLVE_ALIAS_SQL),
    "is_better": (registry.is_better, registry.IS_BETTER_SQL),
    "assign_alias": (registry.assign_alias, registry.ASSIGN_ALIAS_SQL),
    "strict_improvement": (registry.strict_improvement, registry.STRICT_IMPROVEMENT_SQL),
    "metric_history": (registry.metric_history, registry.METRIC_HISTORY_SQL),
    "model_accuracy": (monitoring.model_accuracy, monitoring.MODEL_ACCURACY_SQL),
    "classification_metrics": (monitoring.classification_metrics, monitoring.CLASSIFICATION_METRICS_SQL),
    "daily_model_accuracy": (monitoring.daily_model_accuracy, monitoring.DAILY_MODEL_ACCURACY_SQL),
    "evaluate_pair": (monitoring.evaluate_pair, monitoring.EVALUATE_PAIR_SQL),
    "evaluate_model": (scoring.evaluate_model, scoring.EVALUATE_MODEL_SQL),
    "impute_mean": (cleaning.impute_mean, cleaning.IMPUTE_MEAN_SQL),
    "scale_standard": (cleaning.scale_standard, cleaning.SCALE_STANDARD_SQL),
    "scale_minmax": (cleaning.scale_minmax, cleaning.SCALE_MINMAX_SQL),
    "binarize_target": (cleaning.binarize_target, cleaning.BINARIZE_TARGET_SQL),
    "drop_missing": (cleaning.drop_missing, cleaning.DROP_MISSING_SQL),
    "impute_constant": (cleaning.impute_constant, cleaning.IMPUTE_CONSTANT_SQL),
    "model_logs": (monitoring.model_logs, monitoring.MODEL_LOGS_SQL),
    "job_scan": (cleaning.job_scan, cleaning.JOB_SCAN_SQL),
    "preview": (cleaning.preview, cleaning.PREVIEW_SQL),
    "encode_target": (cleaning.encode_target, cleaning.ENCODE_TARGET_SQL),
    "impute_mode": (cleaning.impute_mode, cleaning.IMPUTE_MODE_SQL),
    "encode_multiclass_target": (cleaning.encode_multiclass_target, cleaning.ENCODE_MULTICLASS_TARGET_SQL),
    "coerce_numeric": (cleaning.coerce_numeric, cleaning.COERCE_NUMERIC_SQL),
    "impute_median": (cleaning.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    "scale_robust": (cleaning.scale_robust, cleaning.SCALE_ROBUST_SQL),
    "normalize_strings": (cleaning.normalize_strings, cleaning.NORMALIZE_STRINGS_SQL),
    "normalize_strings_trim": (cleaning.normalize_strings_trim, cleaning.NORMALIZE_STRINGS_TRIM_SQL),
    "encode_binary_target": (cleaning.encode_binary_target, cleaning.ENCODE_BINARY_TARGET_SQL),
    "encode_label": (cleaning.encode_label, cleaning.ENCODE_LABEL_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


FOLDERS = ("sf0.01", "odd")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    fn, sql = CASES[name]
    df = fn(spark, path)
    got = canon(tuple(r) for r in df.collect())
    cur = _duck(path).execute(sql)
    cols = [d[0] for d in cur.description]
    want = canon(cur.fetchall())
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want
