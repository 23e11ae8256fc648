"""Steps that store what they decide, streams over folders, and inputs with an empty side."""

import datetime as dt
import os

from pyspark.sql import functions as F

from churnspark.operators import drift as D
from churnspark.plans import cleaning, ingest, registry, streams
from churnspark.session import fresh_store_path
from churnspark.sources.csv_text import export_csv, parse_payloads
from churnspark.sources.tables import TableStore, read_table

STEPS = {"register_versions": "register", "promote_production": "set_stage", "assign_alias": "set_alias"}


def test_registry_steps_append_once(spark, sf0001):
    for name, action in STEPS.items():
        path = fresh_store_path(spark, name)
        first = getattr(registry, name)(spark, sf0001, path).count()
        again = getattr(registry, name)(spark, sf0001, path)
        assert again.count() == 0
        if first:
            assert spark.read.parquet(f"{path}/{registry.EVENTS_TABLE}").where(F.col("action") == action).count() > 0


def test_append_takes_one_job(spark, sf0001):
    assert cleaning.append_table(spark, sf0001).select("job_id").distinct().count() == 1


def test_drift_with_an_empty_side_and_column(spark):
    rows = [("reference", 1.0, None, "a", 1.0), ("reference", 2.0, None, "b", 1.0)]
    df = spark.createDataFrame(rows, "side string, x double, empty double, c string, same double").replace(
        "reference", D.REF, ["side"])
    found = {r["column"]: r for r in D.column_drift(df, ["x", "empty", "c"]).collect()}
    assert set(found) == {"x", "empty", "c"}
    assert not any(r.drift for r in found.values()) and found["x"].score is None
    worth = D.association(df, ["same"], ["c"], "x").where("method = 'pearson'").collect()
    assert [r.value for r in worth] == [None]


def test_csv_keeps_white_space_and_long_fields(spark):
    df = spark.createDataFrame([(1, " a "), (2, ""), (3, None), (4, "b\t")], "id int, t string")
    back = export_csv(df, fresh_store_path(spark, "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    long = spark.createDataFrame([(1, 'a,b\n1,"' + "x" * 200_000)], "batch_id long, csv_text string")
    assert parse_payloads(long).count() == 1


def test_stream_reads_a_folder_of_files(spark, sf0001):
    folder = fresh_store_path(spark, "tables")
    for name in ("prediction_logs", "model_thresholds"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    key = lambda df: sorted(map(str, df.collect()))
    assert key(streams.stream_accuracy(spark, folder)) == key(streams.stream_accuracy(spark, sf0001))


def test_a_job_without_clean_rows_loses_its_earlier_ones(spark, sf0001):
    store = TableStore(spark, fresh_store_path(spark, "clean"))
    raw = read_table(spark, sf0001, "customer_uploads")
    first = ingest.ingest_and_clean(raw, store).groupBy("job_id").count().collect()
    gone = first[0]["job_id"]
    broken = F.when(F.lower("job_id") == gone, F.lit("no number")).otherwise(F.col("TotalCharges"))
    again = ingest.ingest_and_clean(raw.withColumn("TotalCharges", broken), store).groupBy("job_id").count().collect()
    assert sorted(again) == sorted(r for r in first if r["job_id"] != gone)
    assert store.read(ingest.QUARANTINE_TABLE).where((F.col("job_id") == gone) & F.col("reason").isNotNull()).count() > 0


def test_an_uploaded_file_may_span_batches(spark, store):
    # made-up customers; a field of the first line spans lines
    lines = "customerID,tenure\n\"a\n\n\",1\nb\n\nb\nc,3"
    files = spark.createDataFrame([(1, "a.csv", lines), (2, "b.csv", lines), (3, "c.csv", ""), (4, "d.txt", lines)],
                                  "batch_id long, file_name string, csv_text string").withColumn("submitted_at", F.current_timestamp()).coalesce(1)
    schema = spark.createDataFrame([], "customerID string, tenure long, job_id string, uploaded_at timestamp, date date").schema
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        report = ingest.upload_files(files, store, schema, dt.date(2026, 1, 1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.batch_id: r.row_count for r in report} == {1: 4, 2: 4, 3: 0, 4: None}
    stored = sorted((r.customerID, r.tenure or 0) for r in store.read(ingest.UPLOAD_TABLE).collect())
    assert stored == sorted(2 * [("a\n\n", 1), ("b", 0), ("b", 0), ("c", 3)])
