"""Scoring jobs: prepare rows, score with a model resolved through the registry, append to the log."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnspark import settings
from churnspark.functions.text import strip_space
from churnspark.operators import registry as R
from churnspark.operators.metrics import classification_metrics
from churnspark.operators.scoring import (BASELINE_SCORER, LinearScorer, prediction_log, prepare_scoring_input, score,
                                          score_with_model)
from churnspark.operators.split import assign_split, select_features as select
from churnspark.plans.common import cleaned_customers, uploads
from churnspark.session import fresh_store_path, reliable_checkpoint
from churnspark.settings import DEFAULTS
from churnspark.sources import csv_text as CSV
from churnspark.sources.tables import TableStore, read_table

LOG_TABLE = "prediction_logs"
REJECT_TABLE = "scoring_rejects"

# Columns a scoring file is read into (names compared without case or spaces).
PAYLOAD_SCHEMA = StructType([
    StructField("customerid", StringType()), StructField("seniorcitizen", LongType()),
    StructField("tenure", LongType()), StructField("contract", StringType()),
    StructField("monthlycharges", StringType()), StructField("totalcharges", StringType()),
    StructField("churn", StringType()),
])

# Every customer column a scoring file may carry, for scoring.
SCORING_SCHEMA = StructType([
    StructField("customerid", StringType()), StructField("seniorcitizen", LongType()),
    StructField("partner", StringType()), StructField("dependents", StringType()),
    StructField("tenure", LongType()), StructField("phoneservice", StringType()),
    StructField("internetservice", StringType()), StructField("contract", StringType()),
    StructField("paperlessbilling", StringType()), StructField("paymentmethod", StringType()),
    StructField("monthlycharges", StringType()), StructField("totalcharges", StringType()),
    StructField("supportcalls", LongType()), StructField("notes", StringType()),
    StructField("churn", StringType()),
])


class AliasNotFound(LookupError):
    """The alias resolves to no model version."""


class ModelNotSaved(LookupError):
    """The run behind a model version saved no model."""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and sorted feature list of the cleaned training rows."""
    return select(cleaned_customers(spark, data_dir)).select(
        "customerid", "churn", "feature_names", "tenure", "contract", "monthlycharges", "totalcharges")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's side of the seeded 30% holdout."""
    return assign_split(cleaned_customers(spark, data_dir)).select("customerid", "job_id", "date", "churn", "split")


def prepare_scoring_input_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows cleaned for scoring, label set aside; rows with unreadable values go to a table of rejects."""
    rows, rejects = prepare_scoring_input(uploads(spark, data_dir))
    TableStore(spark, fresh_store_path(spark, "prepare_scoring_input")).append(rejects, "rejects")
    return rows.select("customerid", "job_id", "tenure", "contract", "monthlycharges", "totalcharges",
                       "supportcalls", "actual")


def prediction_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared upload rows scored by the baseline scorecard, in the log shape."""
    rows, _ = prepare_scoring_input(uploads(spark, data_dir))
    return prediction_log(score(rows, BASELINE_SCORER, DEFAULTS.monitor.scoring_threshold), "Production",
                          DEFAULTS.monitor.scoring_threshold)


def evaluate_scorer(rows: DataFrame, scorer: LinearScorer, label: str = settings.LABEL,
                    threshold: float | None = None, digits: int = 4) -> DataFrame:
    """Score rows and report n and the four metrics against ``label``, rounded half-even."""
    threshold = DEFAULTS.monitor.evaluation_threshold if threshold is None else threshold
    scored = score(rows, scorer, threshold).withColumnRenamed(label, "_y")
    m = classification_metrics(scored, predicted="predicted", actual="_y", digits=digits)
    return m.select("n", "accuracy_score", "precision_score", "recall_score", "f1_score")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline scorecard metrics on the test side of the cleaned rows."""
    test = assign_split(cleaned_customers(spark, data_dir)).where(F.col("split") == "test")
    return evaluate_scorer(test, BASELINE_SCORER)


def resolve_model(events: DataFrame, runs: DataFrame, model_name: str, alias: str = "production"):
    """(version, run_id, artifact_uri) the alias points to; raises when it points nowhere."""
    row = (R.resolve_alias(events, runs)
           .where((F.col("model_name") == model_name) & (F.col("alias") == alias.strip().lower())).first())
    if row is None:
        raise AliasNotFound(f"{model_name!r} has no {alias!r} alias")
    return row["version"], row["run_id"], row["artifact_uri"]


def default_model_name(events: DataFrame) -> str:
    """The first registered model (by name) with a production alias."""
    row = (R.alias_targets(events).where(F.col("alias") == "production")
           .select("model_name").orderBy("model_name").first())
    if row is None:
        raise AliasNotFound("no model has a production alias")
    return row[0]


def score_table_job(rows: DataFrame, events: DataFrame, runs: DataFrame, store: TableStore,
                    model_name: str, scorer: LinearScorer | None = None, alias: str = "Production",
                    threshold: float | None = None) -> DataFrame:
    """Score cleaned rows with the model behind ``alias`` and append them to the prediction log.

    The alias must resolve (else ``AliasNotFound``), and its saved model must be
    readable.  A ``scorer`` passed in is used instead of that model.  An empty input writes nothing.  Every row carries the
    model version and the job's start time.
    """
    threshold = DEFAULTS.monitor.scoring_threshold if threshold is None else threshold
    version, _, uri = resolve_model(events, runs, model_name, alias)
    if scorer is None and not uri:
        raise ModelNotSaved(f"version {version} of {model_name!r} has no saved model")
    model = PipelineModel.load(uri) if scorer is None else None
    started = rows.sparkSession.range(1).select(F.current_timestamp()).first()[0]
    prepared = rows.withColumn("actual", F.col(settings.LABEL)) if "actual" not in rows.columns else rows
    scored = score(prepared, scorer, threshold) if model is None else score_with_model(prepared, model, threshold)
    log = prediction_log(scored, alias, threshold).select(
        "customerid", "model_name", F.lit(version).cast("int").alias("model_version"), "probability", "predicted",
        "actual", F.lit(started).cast("timestamp").alias("scored_at"))
    if log.limit(1).count() == 0:
        return log
    store.append(log.withColumn("date", F.lit(started.date()).cast("date")), LOG_TABLE, check_schema=False)
    return store.read(LOG_TABLE).where(F.col("scored_at") == F.lit(started).cast("timestamp")).select(*log.columns)


def score_table(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Score the cleaned customer table with the production model (checked with the baseline scorecard)."""
    from churnspark.plans.registry import Registry
    reg = Registry.from_dir(spark, data_dir)
    store = TableStore(spark, store_path or fresh_store_path(spark, "score_table"))
    name = default_model_name(reg.events)
    return score_table_job(cleaned_customers(spark, data_dir), reg.events, reg.runs, store, name,
                           scorer=BASELINE_SCORER)


def batch_rows(batches: DataFrame, schema: StructType = SCORING_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Rows of the accepted scoring files with their batch, and rejects (bad files, malformed lines)."""
    ok = CSV.accepted(batches)
    parsed = CSV.parse_payloads(batches.where(ok))
    rows = CSV.payload_rows(parsed, schema)
    has_label = parsed.select("batch_id", F.exists("header", lambda h: F.lower(F.regexp_replace(h, " ", "")) == "churn")
                              .alias("_has_label")).dropDuplicates(["batch_id"])
    bad_files = batches.where(~ok).select("batch_id", F.lit(None).cast("long").alias("line_no"),
                                          F.concat(F.lit("not a .csv file: "), F.col("file_name")).alias("reason"))
    bad_lines = rows.where("malformed").select("batch_id", "line_no",
                                               F.lit("field count differs from the header").alias("reason"))
    good = rows.where(~F.col("malformed")).join(has_label, "batch_id", "left")
    return good, bad_files.unionByName(bad_lines)


def score_csv_batches(batches: DataFrame, scorer: LinearScorer | None = None, threshold: float | None = None,
                      registry=None):
    """Prediction-log rows for every accepted scoring file; returns ``(log_rows, rejects)``.

    With a ``registry`` each file gets the model that its alias stood for when it was submitted, and the
    log has that version.  A file that no saved model can score is a reject.  A ``scorer`` passed in
    scores all files instead.
    """
    threshold = DEFAULTS.monitor.scoring_threshold if threshold is None else threshold
    good, rejects = batch_rows(batches)
    meta = batches.select("batch_id", F.coalesce(strip_space("alias"), F.lit("Production")).alias("_alias"))
    if registry is not None:
        models = R.resolve_at(batches, registry.events, registry.runs).select(
            "batch_id", F.col("version").alias("model_version"), "status", "artifact_uri")
        meta = meta.join(models, "batch_id", "left")
    elif scorer is None:
        raise ValueError("scoring needs a registry or a scorer")
    else:
        meta = meta.withColumn("model_version", F.lit(None).cast("int"))
    meta = reliable_checkpoint(meta)
    prepared, bad_values = prepare_scoring_input(
        good.drop("line_no", "malformed", "invalid"), label="churn",
        numeric_text=("totalcharges", "monthlycharges"), ignore=("_has_label",))
    # the label is unknown when the file has no label column
    prepared = prepared.join(good.select("batch_id", "_has_label").dropDuplicates(["batch_id"]), "batch_id")
    prepared = prepared.withColumn("actual", F.when(F.col("_has_label"), F.col("actual"))).join(F.broadcast(meta), "batch_id")
    rejects = rejects.unionByName(bad_values.select("batch_id", F.lit(None).cast("long").alias("line_no"), "reason"))
    if scorer is not None:
        scored = score(prepared, scorer, threshold)
    else:
        uris = [r[0] for r in meta.where("artifact_uri is not null").select("artifact_uri").distinct().collect()]
        parts = [score_with_model(prepared.where(F.col("artifact_uri") == uri), PipelineModel.load(uri), threshold) for uri in uris]
        none = score(prepared.where(F.lit(False)), BASELINE_SCORER, threshold)
        scored = reduce(DataFrame.unionByName, parts, none)
        rejects = rejects.unionByName(meta.where("status <> 'bad_file' and artifact_uri is null").select(
            "batch_id", F.lit(None).cast("long").alias("line_no"), F.lit("no saved model behind the alias").alias("reason")))
    return prediction_log(scored, F.col("_alias"), threshold, extra=("batch_id", "model_version")), rejects


def score_csv_batch(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Score every submitted CSV file with the baseline scorecard and append to the log.

    The log also has the model version that each file's alias stood for; the rows of this call are returned.
    """
    from churnspark.plans.registry import Registry
    store = TableStore(spark, store_path or fresh_store_path(spark, "score_csv"))
    log, rejects = score_csv_batches(read_table(spark, data_dir, "scoring_batches"), BASELINE_SCORER,
                                     registry=Registry.from_dir(spark, data_dir))
    log = reliable_checkpoint(log)
    store.append(log.withColumn("date", F.lit(_dt.date.today())), LOG_TABLE, check_schema=False)
    store.append(rejects, REJECT_TABLE, check_schema=False)
    return log.drop("model_version")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted scoring file."""
    batches = read_table(spark, data_dir, "scoring_batches")
    return CSV.typed_scan(CSV.parse_payloads(batches.where(CSV.accepted(batches))))


def csv_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring file's lines mapped onto the fixed scoring schema."""
    return CSV.payload_rows(CSV.parse_payloads(read_table(spark, data_dir, "scoring_batches")), PAYLOAD_SCHEMA).select(
        "batch_id", "line_no", "malformed", "customerid", "seniorcitizen", "tenure", "contract", "monthlycharges",
        "totalcharges", "churn")


def upload_job(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Accept the submitted files as uploads: fresh job id per accepted file, rows stored with the load date."""
    from churnspark.plans.ingest import upload_files
    store = TableStore(spark, store_path or fresh_store_path(spark, "upload"))
    schema = uploads(spark, data_dir).schema
    return upload_files(read_table(spark, data_dir, "scoring_batches"), store, schema, _dt.date.today())


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Unicode white space at either end of a text (Java's (?U)\s).
_WS = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Baseline scorecard metrics on the test side of the cleaned rows (seed 11, 30% by key hash).
EVALUATE_MODEL_SQL = rf"""
WITH d AS (
  SELECT customerID, SeniorCitizen, Partner, Dependents, tenure, PhoneService, InternetService, Contract,
         PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, SupportCalls, Notes, Churn, job_id,
         uploaded_at, min(date) AS date
  FROM customer_uploads
  GROUP BY customerID, SeniorCitizen, Partner, Dependents, tenure, PhoneService, InternetService, Contract,
           PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, SupportCalls, Notes, Churn, job_id,
           uploaded_at),
t AS (
  SELECT lower(replace(customerID, ' ', '_')) AS customerid, lower(replace(Contract, ' ', '_')) AS contract,
         tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS monthlycharges,
         SupportCalls AS supportcalls,
         regexp_replace(TotalCharges, '^{_WS}+|{_WS}+$', '', 'g') AS tc,
         CASE WHEN lower(regexp_replace(Churn, '^{_WS}+|{_WS}+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS churn
  FROM d),
c AS (
  SELECT * FROM t
  WHERE tc IS NULL OR (tc <> '' AND regexp_matches(tc, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))),
s AS (
  SELECT churn,
         1.0 / (1.0 + exp(-(-1.5 + 1.6 * CASE WHEN contract = 'month-to-month' THEN 1 ELSE 0 END
                            - 0.03 * coalesce(tenure, 0) + 0.02 * coalesce(monthlycharges, 0)
                            + 0.25 * coalesce(supportcalls, 0)))) AS p
  FROM c
  WHERE CAST('0x' || substr(md5('11:' || customerid), 1, 8) AS BIGINT) < 0.3 * 4294967296),
m AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE p >= 0.5 AND churn = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND churn = 0) AS fp,
             count(*) FILTER (WHERE p < 0.5 AND churn = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND churn = 0) AS tn
      FROM s)
SELECT CAST(n AS BIGINT) AS n, round_even(coalesce((tp + tn) / nullif(n, 0), 0.0), 4) AS accuracy_score,
       round_even(coalesce(tp / nullif(tp + fp, 0), 0.0), 4) AS precision_score,
       round_even(coalesce(tp / nullif(tp + fn, 0), 0.0), 4) AS recall_score,
       round_even(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0), 4) AS f1_score
FROM m
"""
