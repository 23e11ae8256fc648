"""Streams give the same rows whether their input comes at once, file by file, or after a restart."""


import pytest
from pyspark.sql import functions as F

from churnspark.operators.registry import resolve_at
from churnspark.plans import monitoring, streams
from churnspark.session import fresh_store_path
from churnspark.sources.tables import TableStore, read_table


def rows(df, *leave_out):
    return sorted(map(str, df.drop(*leave_out).collect()))


def arriving(spark, source, name, stream, parts, order):
    """The result of ``stream`` when the files of table ``name`` arrive one by one, each after a restart."""
    folder, store = fresh_store_path(spark, "tables"), fresh_store_path(spark, "store")
    for other in ("model_thresholds", "customer_uploads", "model_events", "runs"):
        if other != name:
            read_table(spark, source, other).write.parquet(f"{folder}/{other}.parquet")
    table = read_table(spark, source, name)
    for k in range(parts):
        piece = table.where(F.pmod(F.xxhash64(order), F.lit(parts)) == k)
        piece.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        last = stream(spark, folder, store)
        if k == parts - 1:
            return last


def test_accuracy_doesnt_depend_on_arrival(spark, sf0001):
    whole = rows(streams.stream_accuracy_emitted(spark, sf0001))
    assert whole == rows(arriving(spark, sf0001, "prediction_logs", streams.stream_accuracy_emitted, 4, "customerid"))
    assert any("closed=True" in r for r in whole) and any("closed=False" in r for r in whole)


def test_accuracy_equals_a_batch_count(spark, sf0001):
    logs = read_table(spark, sf0001, "prediction_logs")
    end = F.timestamp_micros((F.floor(F.unix_micros("scored_at") / 86_400_000_000) + 4) * 86_400_000_000)
    plain = monitoring.M.daily_accuracy(logs.where(F.col("logged_at") < end), read_table(spark, sf0001, "model_thresholds"))
    found = streams.stream_accuracy(spark, sf0001)
    assert rows(plain.select("model_name", "day", "accuracy", "sample_count", "threshold", "alert")) == rows(
        found.select("model_name", F.to_date("window_start").alias("day"), "accuracy", "sample_count", "threshold", "alert"))


def test_late_rows_and_repeated_rows(spark):
    folder = fresh_store_path(spark, "tables")
    ts = lambda day, hour=0: f"2026-03-{day:02d} {hour:02d}:00:00"
    logs = [(1, ts(1), ts(1), "Production", 1, 1), (1, ts(1), ts(1), "Production", 1, 1), (2, ts(1), ts(4, 23), " production ", 1, 0),
            (3, ts(1), ts(5), "Production", 1, 1), (4, ts(2), ts(2), "Other", 0, None), (5, ts(3), ts(3), "Other", 0, 0)]
    frame = spark.createDataFrame(logs, "log_id long, s string, l string, model_name string, predicted int, actual int")
    frame.select("log_id", F.to_timestamp("s").alias("scored_at"), F.to_timestamp("l").alias("logged_at"), "model_name",
                 "predicted", "actual").write.parquet(f"{folder}/prediction_logs.parquet")
    spark.createDataFrame([("Production", 0.75)], "name string, accuracy double").write.parquet(f"{folder}/model_thresholds.parquet")
    store = TableStore(spark, fresh_store_path(spark, "store"))
    found = {(r.model_name, r.window_start.day): r for r in streams.stream_accuracy_emitted(spark, folder, store.root).collect()}
    assert set(found) == {("Production", 1), ("Other", 3)}
    one = found["Production", 1]
    assert (one.sample_count, one.accuracy, one.alert, one.closed) == (2, 0.5, True, True)
    assert found["Other", 3].closed is False and found["Other", 3].threshold is None
    assert [r.log_id for r in store.read("accuracy_late").collect()] == [3]


def test_drift_doesnt_depend_on_arrival(spark, sf0001):
    whole = rows(streams.stream_drift(spark, sf0001))
    # the baseline is fixed: all rows are there from the start, and only the stream's folder grows
    clean = streams.cleaned_customers(spark, sf0001)
    columns = streams.feature_columns(clean)
    store, folder = TableStore(spark, fresh_store_path(spark, "drift")), fresh_store_path(spark, "uploads")
    table = read_table(spark, sf0001, "customer_uploads")
    for k in range(3):
        table.where(F.pmod(F.xxhash64("customerID"), F.lit(3)) == k).coalesce(1).write.mode("append").parquet(folder)
        streams.S.start_drift(streams.S.file_stream(spark, folder, table.schema), store, columns)
    baseline = clean.where(clean["date"] < streams.DEFAULTS.monitor.cutoff)
    assert whole and whole == rows(streams.S.drift_result(store, baseline, columns))


def test_files_are_scored_once(spark, sf0001):
    whole = rows(streams.stream_score(spark, sf0001), "scored_at")
    assert whole and whole == rows(arriving(spark, sf0001, "scoring_batches", streams.stream_score, 2, "batch_id"), "scored_at")


@pytest.mark.parametrize("stored_backwards", [False, True])
def test_a_request_gets_the_model_of_its_time(spark, stored_backwards):
    at = lambda hour: f"2026-03-01 {hour:02d}:00:00"
    events = [(1, at(1), "m", 1, "r1", "register", None), (2, at(2), "m", 1, None, "set_alias", " PRODUCTION"),
              (3, at(4), "m", 2, "r2", "register", None), (4, at(4), "m", 2, None, "set_alias", "production"),
              (5, at(6), "m", None, None, "delete_alias", "Production"), (6, at(3), "m", 9, None, "set_alias", "staging")]
    events = spark.createDataFrame(events[::-1] if stored_backwards else events,
                                   "event_id long, event_ts string, model_name string, version int, run_id string, action string, alias string")
    runs = spark.createDataFrame([("r1", "/models/r1")], "run_id string, artifact_uri string")
    asked = [(1, "a.csv", at(1), "m", None), (2, "a.CSV", at(2), "m", "Production "), (3, "a.csv", at(3), "m", None), (4, "a.csv", at(5), "m", None),
             (5, "a.csv", at(7), "m", None), (6, "a.txt", at(3), "m", None), (7, "a.csv", at(3), "M", None), (8, "a.csv", at(3), "m", "staging")]
    requests = spark.createDataFrame(asked, "batch_id long, file_name string, submitted_at string, model_name string, alias string")
    time = lambda df, name: df.withColumn(name, F.to_timestamp(name))
    found = {r.batch_id: tuple(r)[2:] for r in resolve_at(time(requests, "submitted_at"), time(events, "event_ts"), runs).collect()}
    none = (None, None, None)
    assert found == {1: ("production", "no_model", *none), 2: ("production", "ok", 1, "r1", "/models/r1"),
                     3: ("production", "ok", 1, "r1", "/models/r1"), 4: ("production", "ok", 2, "r2", None), 5: ("production", "no_model", *none),
                     6: ("production", "bad_file", *none), 7: ("production", "no_model", *none), 8: ("staging", "ok", 9, None, None)}
