"""Streaming jobs on Structured Streaming.

Each job reads an append-only table folder as a file stream and does its
work in ``foreachBatch``: every micro-batch writes its contribution to a
store table partitioned by the micro-batch id with a dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.  The checkpoint records progress, so a restart
resumes where the last committed micro-batch ended.  Final results are
aggregates over the per-batch partial results, which makes them independent
of how the input was cut into micro-batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnspark.functions.text import alias_name
from churnspark.functions.time import MICROS_PER_DAY, utc_micros
from churnspark.operators import drift as D
from churnspark.operators.clean import clean_rows
from churnspark.operators.monitor import threshold_table
from churnspark.session import reliable_checkpoint
from churnspark.settings import DEFAULTS
from churnspark.sources.tables import TableStore


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A file stream over a table folder (new files are new input)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, store: TableStore, name: str, batch_id: int) -> None:
    """Replace this micro-batch's partition of a store table (idempotent on replay)."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(store.path(name)))


def run(stream_writer, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    """Start a ``foreachBatch`` writer with a checkpoint and, by default, process what is available."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def unseen(rows: DataFrame, store: TableStore, name: str, batch_id: int, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` came in no other micro-batch, one of each; their keys are remembered under ``name``.

    Rows may come late and in any order, so this compares with all keys stored so far, not with those
    of a stretch of time.  A micro-batch that is run again gets the same rows again.
    """
    rows = rows.dropDuplicates(keys)
    if store.exists(name):
        before = store.read(name).where(F.col("batch") != batch_id).drop("batch")
        rows = rows.join(before, keys, "left_anti")
    rows = reliable_checkpoint(rows)
    write_batch(rows.select(*keys), store, name, batch_id)
    return rows


# ---------------------------------------------------------------- accuracy per day

def start_accuracy(stream: DataFrame, store: TableStore, lateness_days: int | None = None, available_now: bool = True):
    """Per micro-batch: count labelled rows per alias and UTC day, rows past the lateness bound aside.

    A row counts when it was logged before its day's end plus the allowed lateness, and once however
    often it is delivered; later rows go to the ``accuracy_late`` side table.  A day is emitted when a row
    logged after its bound arrives.  Should rows that still count arrive after that, as from files out of
    order, the day is emitted anew and the latest emission holds.
    """
    bound = (1 + (DEFAULTS.monitor.lateness_days if lateness_days is None else lateness_days)) * MICROS_PER_DAY
    logged = F.unix_micros("logged_at")
    day = F.floor(F.unix_micros("scored_at") / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)

    def each(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()).withColumn("_start", day)
        counted = unseen(known.where(logged < F.col("_start") + bound).select(
            "_start", "log_id", alias_name("model_name").alias("model_name"), (F.col("predicted") == F.col("actual")).alias("right")),
            store, "accuracy_seen", batch_id, ["_start", "log_id"])
        write_batch(counted.groupBy("model_name", "_start").agg(
            F.count_if("right").alias("correct"), F.count(F.lit(1)).alias("n")), store, "accuracy_parts", batch_id)
        write_batch(known.where(logged >= F.col("_start") + bound).drop("_start"), store, "accuracy_late", batch_id)
        write_batch(batch.agg(F.max(logged).alias("max_logged")), store, "accuracy_progress", batch_id)
        due = accuracy_days(store).where(F.col("_start") + bound <= accuracy_progress(store))
        if store.exists("accuracy_emitted"):
            due = due.join(emitted_days(store, batch_id), ["model_name", "_start", "correct", "n"], "left_anti")
        write_batch(reliable_checkpoint(due), store, "accuracy_emitted", batch_id)

    return run(stream.writeStream.foreachBatch(each), store.path("_checkpoint_accuracy"), available_now)


def accuracy_progress(store: TableStore) -> int:
    """The latest time (in microseconds) at which a row that has arrived was logged."""
    return store.read("accuracy_progress").agg(F.max("max_logged")).first()[0] or 0


def accuracy_days(store: TableStore) -> DataFrame:
    """Counts per alias and day, summed over the micro-batches."""
    return store.read("accuracy_parts").groupBy("model_name", "_start").agg(
        F.sum("correct").alias("correct"), F.sum("n").alias("n"))


def emitted_days(store: TableStore, before: int | None = None) -> DataFrame:
    """The latest emission of every alias and day, optionally of the micro-batches before one."""
    rows = store.read("accuracy_emitted")
    rows = rows if before is None else rows.where(F.col("batch") < before)
    return rows.groupBy("model_name", "_start").agg(F.max(F.struct("batch", "correct", "n")).alias("last")).select(
        "model_name", "_start", "last.correct", "last.n")


def accuracy_result(store: TableStore, thresholds: DataFrame, lateness_days: int | None = None) -> DataFrame:
    """Accuracy, count, threshold and alert per alias and day, and whether the day is closed.

    Closed days are those the stream has emitted; days still open to late rows are given as they stand.
    """
    bound = (1 + (DEFAULTS.monitor.lateness_days if lateness_days is None else lateness_days)) * MICROS_PER_DAY
    passed = F.col("_start") + bound <= accuracy_progress(store)
    days = emitted_days(store).withColumn("closed", F.lit(True)).union(
        accuracy_days(store).where(~passed).withColumn("closed", F.lit(False)))
    th = threshold_table(thresholds).select("model_name", "threshold")
    right = F.col("correct") / F.col("n")
    return days.join(F.broadcast(th), "model_name", "left").select(
        "model_name", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(MICROS_PER_DAY)).alias("window_end"), right.alias("accuracy"),
        F.col("n").alias("sample_count"), "threshold", F.coalesce(right < F.col("threshold"), F.lit(False)).alias("alert"), "closed")


# ---------------------------------------------------------------- scoring

def start_scoring(stream: DataFrame, store: TableStore, scorer=None, threshold: float | None = None,
                  available_now: bool = True, registry=None):
    """Score each arriving file once; predictions go to the log, bad files and lines to rejects.

    ``registry`` resolves the model that each file's alias stood for when it was submitted; a ``scorer``
    passed in scores all files instead.
    """
    from churnspark.plans.scoring import score_csv_batches

    def each(batch: DataFrame, batch_id: int) -> None:
        files = unseen(batch, store, "scored_files", batch_id, ["batch_id"])
        log, rejects = score_csv_batches(files, scorer, threshold, registry)
        write_batch(log.withColumn("scored_at", F.current_timestamp()), store, "scored_log", batch_id)
        write_batch(rejects, store, "scoring_rejects", batch_id)

    return run(stream.writeStream.foreachBatch(each), store.path("_checkpoint_scoring"), available_now)


def scoring_result(store: TableStore) -> DataFrame:
    return store.read("scored_log").select("batch_id", "customerid", "model_name", "probability", "predicted",
                                           "actual", "scored_at")


# ---------------------------------------------------------------- weekly drift

WEEK_OFFSET = "4 days"   # epoch day 0 is a Thursday; weeks start on Monday


def start_drift(stream: DataFrame, store: TableStore, columns, first_window: _dt.date | None = None,
                available_now: bool = True):
    """Per micro-batch: value counts of cleaned rows per weekly window of upload time.

    Rows equal in all but their load date count once, also when they arrive in different micro-batches.
    """
    first = first_window or DEFAULTS.monitor.cutoff
    compared = [c for c in stream.columns if c != "date"]
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in compared] + [F.col(c).isNull() for c in compared]
    rows = (stream.withColumn("_w", F.window("uploaded_at", "7 days", "7 days", WEEK_OFFSET).start)
            .where(F.unix_micros("_w") >= F.lit(utc_micros(first)))
            .withColumn("_one", F.xxhash64(*filled)).withColumn("_two", F.hash(*filled)))

    def each(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, store, "drift_seen", batch_id, ["_w", "_one", "_two"]).drop("_one", "_two")
        clean, _ = clean_rows(new, keep=("uploaded_at",))
        cells = D.cells(clean.withColumn("side", F.lit(D.CUR)), columns, "side", keys=["_w"])
        write_batch(D.value_counts(cells, ["_w"]), store, "drift_counts", batch_id)
        write_batch(clean.groupBy("_w").agg(F.count(F.lit(1)).alias("rows")), store, "drift_rows", batch_id)

    return run(rows.writeStream.foreachBatch(each), store.path("_checkpoint_drift"), available_now)


def drift_result(store: TableStore, baseline: DataFrame, columns) -> DataFrame:
    """Per window: column drift against the fixed baseline, rolled up; retrain when the dataset drifts.

    The baseline's value counts are compared with every weekly window in one
    distributed pass: the list of window starts (one per calendar week, a
    bounded list) is attached to each baseline count, and all windows' tests
    are computed together, keyed by window.
    """
    cur = store.read("drift_counts").groupBy("_w", "column", "is_num", "d", "s").agg(
        F.sum("n_cur").alias("n_cur"))
    rows = store.read("drift_rows").groupBy("_w").agg(F.sum("rows").alias("rows"))
    windows = [r[0] for r in rows.select("_w").orderBy("_w").collect()]
    spark = baseline.sparkSession
    if not windows:
        return spark.createDataFrame([], "window_start timestamp, rows bigint, n_drifted bigint, "
                                         "drift_detected boolean, drifted_columns array<string>, retrain boolean")
    base_cells = D.cells(baseline.withColumn("side", F.lit(D.REF)), columns, "side")
    base = D.value_counts(base_cells).select("column", "is_num", "d", "s", "n_ref")
    base_w = base.withColumn("_w", F.explode(F.array(*[F.lit(w).cast("timestamp") for w in windows])))
    counts = (base_w.withColumn("n_cur", F.lit(0).cast("long"))
              .unionByName(cur.withColumn("n_ref", F.lit(0).cast("long")))
              .groupBy("_w", "column", "is_num", "d", "s").agg(F.sum("n_ref").alias("n_ref"),
                                                              F.sum("n_cur").alias("n_cur")))
    stats = D.drift_statistics(counts, ["_w"])
    sizes = rows.select("_w", F.lit(baseline.count()).cast("long").alias("rows_ref"))
    ds = D.dataset_drift(D.choose_test(stats, sizes, ["_w"]), ["_w"])
    return (ds.join(rows, "_w").select(F.col("_w").alias("window_start"), "rows", "n_drifted", "drift_detected",
                                       "drifted_columns", F.col("drift_detected").alias("retrain")))
