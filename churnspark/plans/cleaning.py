"""Table-level cleaning and profiling jobs over the upload table.

Each function takes a session and the folder holding the tables and returns
a DataFrame; jobs that write take or create a store folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators import clean as C
from churnspark.operators import features as FE
from churnspark.operators import profile as P
from churnspark.operators.roles import categorical_features, numeric_features
from churnspark.plans.common import uploads
from churnspark.session import fresh_store_path
from churnspark.sources.tables import TableStore, read_table
from churnspark.sources import tables as T

# Columns the per-row jobs report: the row's key and load columns, then the
# columns the step changed (all numeric columns, or representative text ones).
KEYS = ("customerID", "job_id", "date")
NUMBER_REPORT = (*KEYS, "SeniorCitizen", "tenure", "MonthlyCharges", "SupportCalls")
TEXT_REPORT = ("customerID", "Contract", "PaymentMethod", "TotalCharges", "Churn", "job_id", "date")


# ---------------------------------------------------------------- profiling

def describe_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric upload column."""
    df = uploads(spark, data_dir)
    return P.describe(df, numeric_features(df))


def null_counts_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per upload column."""
    return P.null_counts(uploads(spark, data_dir))


def job_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and load dates per upload job."""
    return P.job_row_counts(uploads(spark, data_dir))


# ---------------------------------------------------------------- cleaning steps

def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized forms of the upload columns and of the scoring files' header names."""
    from churnspark.sources.csv_text import header_names
    up = spark.createDataFrame([("customer_uploads", c) for c in uploads(spark, data_dir).columns],
                               "source string, name string")
    batches = read_table(spark, data_dir, "scoring_batches")
    hdr = header_names(batches).select(F.lit("scoring_batches").alias("source"), F.col("name"))
    return C.name_table(up.unionByName(hdr)).select("source", "name", "normalized", "collision")


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value except notes: spaces to '_', lower case, untrimmed."""
    return C.normalize_strings(uploads(spark, data_dir), trim=False).select(*TEXT_REPORT)


def normalize_strings_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``normalize_strings`` after stripping surrounding white space."""
    return C.normalize_strings(uploads(spark, data_dir), trim=True).select(*TEXT_REPORT)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns kept and names unknown for each preprocessing request's drop list."""
    requests = read_table(spark, data_dir, "preprocess_requests")
    return C.drop_request_columns(requests, uploads(spark, data_dir).columns)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges text as numbers; blank rows removed, junk stored in a quarantine table."""
    rows, junk = C.coerce_numeric(uploads(spark, data_dir), "TotalCharges")
    TableStore(spark, fresh_store_path(spark, "coerce_numeric")).append(junk, "quarantine")
    return rows.select(*KEYS, "totalcharges")


def binarize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label as 1 for a normalized 'yes', else 0."""
    return C.binarize_target(uploads(spark, data_dir), "Churn", "churn").select(*KEYS, "churn")


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upload rows (ignoring load date and upload time) with copies and earliest date."""
    return C.dedupe_rows(uploads(spark, data_dir)).select("customerID", "job_id", "TotalCharges", "Churn", "date", "copies")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows without any missing value."""
    return C.drop_missing(uploads(spark, data_dir)).select(
        "customerID", "tenure", "MonthlyCharges", "TotalCharges", "job_id", "date")


# ---------------------------------------------------------------- per-job statistics

def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    return FE.impute_mean(df, numeric_features(df)).select(*NUMBER_REPORT)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    return FE.impute_median(df, numeric_features(df)).select(*NUMBER_REPORT)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    cols = [c for c in df.columns if c not in ("job_id", "uploaded_at", "date")]
    return FE.impute_mode(df, cols).select(*KEYS, "tenure", "Contract", "MonthlyCharges", "TotalCharges", "Churn")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.impute_constant(uploads(spark, data_dir)).select(
        *KEYS, "tenure", "Contract", "MonthlyCharges", "TotalCharges", "Notes", "Churn")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    return FE.scale(df, numeric_features(df), "standard").select(*NUMBER_REPORT)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    return FE.scale(df, numeric_features(df), "minmax").select(*NUMBER_REPORT)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    return FE.scale(df, numeric_features(df), "robust").select(*NUMBER_REPORT)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    cats = categorical_features(df)
    return FE.encode_label(df, cats).select(*KEYS, *[c.lower() for c in cats])


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    df = uploads(spark, data_dir)
    return FE.encode_target(df, categorical_features(df), "Churn").select(
        *KEYS, "partner", "contract", "internetservice", "paymentmethod")


def encode_binary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.encode_binary_target(uploads(spark, data_dir), "Churn", "label").select(*KEYS, "label")


def encode_multiclass_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.encode_multiclass_target(uploads(spark, data_dir), "Contract", "contract").select(
        *KEYS, "contract", "code", "classes")


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long one-hot indicators of the normalized categories, rows numbered by all columns."""
    from churnspark.operators.ranks import ordinal
    df = uploads(spark, data_dir)
    cats = categorical_features(df)
    numbered = ordinal(df, [F.col(c).asc_nulls_first() for c in df.columns])
    normalized = FE.normalized_categories(numbered, cats)
    return FE.onehot_long(normalized, cats)


def infer_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnspark.operators.tasks import infer_task_type as infer
    return infer(read_table(spark, data_dir, "preprocess_requests"), uploads(spark, data_dir))


# ---------------------------------------------------------------- table access

def first_request_job(spark: SparkSession, data_dir: str) -> str:
    """The job id named by the earliest preprocessing request (by request time, then id; as typed)."""
    row = (read_table(spark, data_dir, "preprocess_requests")
           .orderBy(F.col("requested_at").asc_nulls_last(), "request_id").select("job_id").first())
    if row is None:
        raise LookupError("no preprocessing request")
    return row[0]


def job_scan(spark: SparkSession, data_dir: str, job_id: str | None = None) -> DataFrame:
    """Rows of one upload job, id compared in lower case; an unknown id is an error."""
    from churnspark.operators.tables import job_rows
    job_id = job_id or first_request_job(spark, data_dir)
    return job_rows(uploads(spark, data_dir), job_id).select("customerID", "job_id", "uploaded_at", "date")


def preview(spark: SparkSession, data_dir: str, job_id: str | None = None, n: int = 5) -> DataFrame:
    """First ``n`` rows of a job in a fixed order (customer id, date, then all columns)."""
    from churnspark.operators.tables import preview as head
    job_id = job_id or first_request_job(spark, data_dir)
    return head(uploads(spark, data_dir), job_id, n).select(
        "customerID", "tenure", "Contract", "TotalCharges", "Churn", "job_id", "date")


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload row as one JSON object, nulls included."""
    from churnspark.operators.tables import json_records as to_json
    return to_json(uploads(spark, data_dir), carry=("job_id", "customerID"))


def append_table(spark: SparkSession, data_dir: str, store_path: str | None = None,
                 load_date: _dt.date | None = None, job_id: str | None = None) -> DataFrame:
    """Append the rows of one upload job, stamped with a load date, to a stored upload table."""
    from churnspark.operators.tables import job_rows
    df = uploads(spark, data_dir)
    if load_date is None:
        last = df.agg(F.max("date")).first()[0]
        load_date = (last or _dt.date.today()) + _dt.timedelta(days=1)
    store = TableStore(spark, store_path or fresh_store_path(spark, "append_table"))
    rows = job_rows(df, job_id or first_request_job(spark, data_dir))
    return T.append_table(store, rows, "uploads", load_date).select(*KEYS)


def csv_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write prediction log columns as headed CSV and read the folder back."""
    from churnspark.sources.csv_text import export_csv
    logs = read_table(spark, data_dir, "prediction_logs").select(
        "log_id", "customerid", "model_name", "predicted", "actual")
    folder = folder or fresh_store_path(spark, "csv_export")
    return export_csv(logs, folder)


def ingest_and_clean(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Clean all uploads into the training table, writing it (per job) and the quarantine."""
    from churnspark.plans.ingest import ingest_and_clean as job
    store = TableStore(spark, store_path or fresh_store_path(spark, "ingest"))
    return job(uploads(spark, data_dir), store)



# ---------------------------------------------------------------- reference SQL (DuckDB)

UPLOAD_COLUMNS = ("customerID", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
                  "InternetService", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges",
                  "TotalCharges", "SupportCalls", "Notes", "Churn", "job_id", "uploaded_at", "date")
_DATA = ", ".join(c for c in UPLOAD_COLUMNS if c not in ("uploaded_at", "date"))

# Summary statistics per numeric upload column (NaN as missing, interpolated quartiles).
DESCRIBE_SQL = """
WITH v AS (
  SELECT 'SeniorCitizen' AS "column", CAST(SeniorCitizen AS DOUBLE) AS x FROM customer_uploads
  UNION ALL SELECT 'tenure', CAST(tenure AS DOUBLE) FROM customer_uploads
  UNION ALL SELECT 'MonthlyCharges', CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END
            FROM customer_uploads
  UNION ALL SELECT 'SupportCalls', CAST(SupportCalls AS DOUBLE) FROM customer_uploads)
SELECT "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM v GROUP BY "column"
"""

# Missing values per upload column (NaN counts as missing for the charges).
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "MonthlyCharges" else "")
    + ") AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows FROM customer_uploads"
    for c in UPLOAD_COLUMNS)

# Rows, distinct rows (ignoring the load date), loads and first/last load per job.
JOB_ROW_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_DATA}, uploaded_at FROM customer_uploads),
dr AS (SELECT lower(job_id) AS job_id, count(*) AS distinct_rows FROM d GROUP BY 1),
r AS (SELECT lower(job_id) AS job_id, count(*) AS rows, count(DISTINCT date) AS loads,
             min(date) AS first_date, max(date) AS last_date FROM customer_uploads GROUP BY 1)
SELECT r.job_id, CAST(r.rows AS BIGINT) AS rows, CAST(dr.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(r.loads AS BIGINT) AS loads, r.first_date, r.last_date
FROM r JOIN dr USING (job_id)
"""

# Distinct upload rows (ignoring load date and upload time), earliest date and number of copies.
DEDUPE_ROWS_SQL = f"""
SELECT customerID, job_id, TotalCharges, Churn, min(date) AS date, CAST(count(*) AS BIGINT) AS copies
FROM customer_uploads GROUP BY {_DATA}
"""

# Columns kept and unknown names of each request's drop list (names normalized).
DROP_COLUMNS_SQL = """
WITH r AS (
  SELECT request_id,
         list_transform(coalesce(drop_cols, []::VARCHAR[]), lambda x: lower(replace(x, ' ', '_'))) AS dr,
         ['customerid', 'seniorcitizen', 'partner', 'dependents', 'tenure', 'phoneservice', 'internetservice',
          'contract', 'paperlessbilling', 'paymentmethod', 'monthlycharges', 'totalcharges', 'supportcalls',
          'notes', 'churn', 'job_id', 'uploaded_at', 'date'] AS cols
  FROM preprocess_requests)
SELECT request_id,
       list_filter(cols, lambda c: NOT list_contains(dr, c)) AS kept,
       list_sort(list_distinct(list_filter(dr, lambda x: NOT list_contains(cols, x)))) AS unknown,
       len(list_filter(dr, lambda x: NOT list_contains(cols, x))) = 0 AS strict_ok
FROM r
"""

# Task type per request from its job's target column.
INFER_TASK_TYPE_SQL = r"""
WITH req AS (
  SELECT request_id, lower(job_id) AS job, lower(replace(target_column, ' ', '_')) AS target
  FROM preprocess_requests),
jobs AS (SELECT lower(job_id) AS job, count(*) AS n FROM customer_uploads GROUP BY 1),
cells AS (
  SELECT lower(job_id) AS job, t.name AS target, lower(replace(regexp_replace(t.v, '^\s+|\s+$', '', 'g'), ' ', '_')) AS v
  FROM customer_uploads,
       UNNEST([{'name': 'customerid', 'v': customerID}, {'name': 'partner', 'v': Partner},
               {'name': 'dependents', 'v': Dependents}, {'name': 'phoneservice', 'v': PhoneService},
               {'name': 'internetservice', 'v': InternetService}, {'name': 'contract', 'v': Contract},
               {'name': 'paperlessbilling', 'v': PaperlessBilling}, {'name': 'paymentmethod', 'v': PaymentMethod},
               {'name': 'totalcharges', 'v': TotalCharges}, {'name': 'notes', 'v': Notes},
               {'name': 'churn', 'v': Churn}, {'name': 'job_id', 'v': job_id}]) AS u(t)),
dist AS (SELECT job, target, count(DISTINCT v) AS k FROM cells GROUP BY 1, 2),
j AS (
  SELECT req.request_id, req.target, dist.k,
         CASE WHEN jobs.n IS NULL THEN 'no_job'
              WHEN req.target IS NULL OR req.target NOT IN ('customerid', 'seniorcitizen', 'partner', 'dependents',
                   'tenure', 'phoneservice', 'internetservice', 'contract', 'paperlessbilling', 'paymentmethod',
                   'monthlycharges', 'totalcharges', 'supportcalls', 'notes', 'churn', 'job_id', 'uploaded_at',
                   'date') THEN 'no_target'
              ELSE 'ok' END AS status,
         req.target IN ('customerid', 'partner', 'dependents', 'phoneservice', 'internetservice', 'contract',
                        'paperlessbilling', 'paymentmethod', 'totalcharges', 'notes', 'churn', 'job_id') AS is_text
  FROM req LEFT JOIN jobs USING (job) LEFT JOIN dist ON dist.job = req.job AND dist.target = req.target)
SELECT request_id, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN NOT is_text THEN 'regression'
            WHEN coalesce(k, 0) = 2 THEN 'binary' WHEN coalesce(k, 0) BETWEEN 3 AND 10 THEN 'multiclass'
            ELSE 'regression' END AS task_type,
       CASE WHEN status = 'ok' AND is_text THEN CAST(coalesce(k, 0) AS BIGINT) END AS distinct_values
FROM j
"""

NUMERIC_UPLOAD_COLUMNS = ("SeniorCitizen", "tenure", "MonthlyCharges", "SupportCalls")


def _clean_number(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _per_job_numbers(expr) -> str:
    """Upload rows with each numeric column rewritten by ``expr(value, column)`` over per-job statistics."""
    stats = ", ".join(
        f"avg(x_{c}) OVER j AS mean_{c}, stddev_pop(x_{c}) OVER j AS sd_{c}, "
        f"min(x_{c}) OVER j AS min_{c}, max(x_{c}) OVER j AS max_{c}, "
        f"quantile_cont(x_{c}, 0.25) OVER j AS q25_{c}, quantile_cont(x_{c}, 0.5) OVER j AS med_{c}, "
        f"quantile_cont(x_{c}, 0.75) OVER j AS q75_{c}" for c in NUMERIC_UPLOAD_COLUMNS)
    values = ", ".join(f"{_clean_number(c)} AS x_{c}" for c in NUMERIC_UPLOAD_COLUMNS)
    outs = ", ".join(f"{expr(c)} AS {c}" for c in NUMERIC_UPLOAD_COLUMNS)
    return f"""
WITH v AS (SELECT customerID, job_id, date, {values} FROM customer_uploads),
s AS (SELECT *, {stats} FROM v WINDOW j AS (PARTITION BY lower(job_id)))
SELECT customerID, job_id, date, {outs} FROM s
"""


# Numeric nulls and NaN filled with the mean of the row's job.
IMPUTE_MEAN_SQL = _per_job_numbers(lambda c: f"coalesce(x_{c}, mean_{c})")

# Per job: (x - mean) / population std; a constant column gives 0.
SCALE_STANDARD_SQL = _per_job_numbers(
    lambda c: f"CASE WHEN x_{c} IS NULL THEN NULL WHEN sd_{c} = 0 THEN 0.0 ELSE (x_{c} - mean_{c}) / sd_{c} END")

# Per job: (x - min) / (max - min); a constant column gives 0.
SCALE_MINMAX_SQL = _per_job_numbers(
    lambda c: f"CASE WHEN x_{c} IS NULL THEN NULL WHEN max_{c} = min_{c} THEN 0.0 "
              f"ELSE (x_{c} - min_{c}) / (max_{c} - min_{c}) END")

# The yes/no label as 1/0 after spaces become '_' and lower case; anything else is 0.
BINARIZE_TARGET_SQL = """
SELECT customerID, job_id, date,
       CAST(coalesce(lower(replace(Churn, ' ', '_')) = 'yes', false) AS INTEGER) AS churn
FROM customer_uploads
"""

# Rows without any missing value (NaN charges count as missing).
DROP_MISSING_SQL = f"""
SELECT customerID, tenure, MonthlyCharges, TotalCharges, job_id, date FROM customer_uploads
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in UPLOAD_COLUMNS)} AND NOT isnan(MonthlyCharges)
"""

# Text nulls become 'missing', numeric nulls and NaN become 0.
IMPUTE_CONSTANT_SQL = """
SELECT coalesce(customerID, 'missing') AS customerID, coalesce(job_id, 'missing') AS job_id, date,
       coalesce(tenure, 0) AS tenure, coalesce(Contract, 'missing') AS Contract,
       CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN 0.0 ELSE MonthlyCharges END AS MonthlyCharges,
       coalesce(TotalCharges, 'missing') AS TotalCharges, coalesce(Notes, 'missing') AS Notes,
       coalesce(Churn, 'missing') AS Churn
FROM customer_uploads
"""

# Numeric nulls and NaN filled with the interpolated median of the row's job.
IMPUTE_MEDIAN_SQL = _per_job_numbers(lambda c: f"coalesce(x_{c}, med_{c})")

# Per job: (x - median) / (q75 - q25), interpolated quartiles; a zero range counts as 1.
SCALE_ROBUST_SQL = _per_job_numbers(
    lambda c: f"(x_{c} - med_{c}) / CASE WHEN q75_{c} - q25_{c} = 0 THEN 1.0 ELSE q75_{c} - q25_{c} END")

_TEXT = ("customerID", "Contract", "PaymentMethod", "TotalCharges", "Churn", "job_id")


def _normalized_text(trim: bool) -> str:
    def norm(c):
        inner = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')" if trim else c
        return f"lower(replace({inner}, ' ', '_')) AS {c}"
    return f"SELECT {', '.join(norm(c) for c in _TEXT)}, date FROM customer_uploads"


# Text columns with each space as '_' and lower case (untrimmed, then trimmed first).
NORMALIZE_STRINGS_SQL = _normalized_text(trim=False)
NORMALIZE_STRINGS_TRIM_SQL = _normalized_text(trim=True)

# Yes/true/1 (trimmed, any case) as 1, anything else 0; rows without a label removed.
ENCODE_BINARY_TARGET_SQL = """
SELECT customerID, job_id, date,
       CAST(lower(regexp_replace(Churn, '^\\s+|\\s+$', '', 'g')) IN ('yes', 'true', '1') AS INTEGER) AS label
FROM customer_uploads WHERE Churn IS NOT NULL
"""

LABEL_COLUMNS = ("Partner", "Dependents", "PhoneService", "InternetService", "Contract", "PaperlessBilling",
                 "PaymentMethod")


def _label_codes() -> str:
    norm = ", ".join(f"lower(replace({c}, ' ', '_')) AS {c.lower()}" for c in LABEL_COLUMNS)
    vocab = ",\n".join(
        f"v_{c.lower()} AS (SELECT j, v, CAST(dense_rank() OVER (PARTITION BY j ORDER BY v) - 1 AS INTEGER) AS code, "
        f"CAST(count(*) OVER (PARTITION BY j) AS INTEGER) AS k FROM "
        f"(SELECT DISTINCT j, {c.lower()} AS v FROM r WHERE {c.lower()} IS NOT NULL))" for c in LABEL_COLUMNS)
    sizes = ",\n".join(
        f"k_{c.lower()} AS (SELECT DISTINCT j, k FROM v_{c.lower()})" for c in LABEL_COLUMNS)
    cols = ", ".join(
        f"coalesce((SELECT code FROM v_{c.lower()} v WHERE v.j = r.j AND v.v = r.{c.lower()}), "
        f"(SELECT k FROM k_{c.lower()} k WHERE k.j = r.j), 0) AS {c.lower()}" for c in LABEL_COLUMNS)
    return (f"WITH r AS (SELECT customerID, job_id, date, lower(job_id) AS j, {norm} FROM customer_uploads),\n"
            f"{vocab},\n{sizes}\nSELECT customerID, job_id, date, {cols} FROM r")


# Per job, each category's 0-based rank among the sorted distinct values; null gets the count.
ENCODE_LABEL_SQL = _label_codes()

_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _target_means() -> str:
    cols = ("Partner", "Contract", "InternetService", "PaymentMethod")
    means = ", ".join(f"avg(y) OVER (PARTITION BY j, lower(replace({c}, ' ', '_'))) AS {c.lower()}" for c in cols)
    return f"""
WITH r AS (SELECT *, lower(job_id) AS j,
                  CAST(coalesce(lower(replace(Churn, ' ', '_')) = 'yes', false) AS DOUBLE) AS y
           FROM customer_uploads)
SELECT customerID, job_id, date, {means} FROM r
"""


# Per job and column, each normalized category (null included) as the mean 0/1 label of its rows.
ENCODE_TARGET_SQL = _target_means()


def _modes() -> str:
    cols = {"customerID": "customerID", "tenure": "tenure", "Contract": "Contract",
            "MonthlyCharges": "CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END",
            "TotalCharges": "TotalCharges", "Churn": "Churn"}
    ctes = ",\n".join(
        f"m_{c} AS (SELECT j, v FROM (SELECT j, v, row_number() OVER (PARTITION BY j ORDER BY count(*) DESC, v) AS rn "
        f"FROM (SELECT lower(job_id) AS j, {e} AS v FROM customer_uploads) WHERE v IS NOT NULL GROUP BY j, v) "
        f"WHERE rn = 1)" for c, e in cols.items())
    outs = [f"coalesce({e}, (SELECT v FROM m_{c} m WHERE m.j = lower(u.job_id))) AS {c}" for c, e in cols.items()]
    return f"""
WITH {ctes}
SELECT {outs[0]}, job_id, date, {", ".join(outs[1:])} FROM customer_uploads u
"""


# Each null (or NaN) replaced by its job's commonest value, smallest on ties.
IMPUTE_MODE_SQL = _modes()

# Trimmed, normalized contract type with its 0-based code among the job's sorted values, and the count.
ENCODE_MULTICLASS_TARGET_SQL = f"""
WITH r AS (SELECT customerID, job_id, date, lower(job_id) AS j,
                  lower(replace({_TRIMMED.format(c="Contract")}, ' ', '_')) AS contract
           FROM customer_uploads WHERE Contract IS NOT NULL)
SELECT customerID, job_id, date, contract,
       CAST(dense_rank() OVER (PARTITION BY j ORDER BY contract) - 1 AS INTEGER) AS code,
       CAST(count(DISTINCT contract) OVER (PARTITION BY j) AS INTEGER) AS classes
FROM r
"""

# Charges written as plain decimals become numbers; blank rows and anything else are not returned.
COERCE_NUMERIC_SQL = f"""
WITH r AS (SELECT customerID, job_id, date, {_TRIMMED.format(c="TotalCharges")} AS t FROM customer_uploads)
SELECT customerID, job_id, date, CAST(t AS DOUBLE) AS totalcharges FROM r
WHERE t IS NULL OR regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""

# Every upload row of the earliest request's job, ids compared in lower case.
JOB_SCAN_SQL = """
WITH first AS (SELECT job_id FROM preprocess_requests ORDER BY requested_at NULLS LAST, request_id LIMIT 1)
SELECT customerID, job_id, uploaded_at, date FROM customer_uploads
WHERE lower(job_id) = (SELECT lower(job_id) FROM first)
"""

# The first five rows of that job by customer id, load date, then every other column, nulls first.
PREVIEW_SQL = f"""
WITH first AS (SELECT job_id FROM preprocess_requests ORDER BY requested_at NULLS LAST, request_id LIMIT 1)
SELECT customerID, tenure, Contract, TotalCharges, Churn, job_id, date FROM customer_uploads
WHERE lower(job_id) = (SELECT lower(job_id) FROM first)
ORDER BY customerID NULLS FIRST, date NULLS FIRST,
         {", ".join(f"{c} NULLS FIRST" for c in UPLOAD_COLUMNS if c not in ("customerID", "date"))}
LIMIT 5
"""
