"""Ingestion jobs: clean the uploads into the training table; accept uploaded files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark import settings
from churnspark.functions.text import normalize_text
from churnspark.operators.clean import clean_rows, dedupe_rows
from churnspark.session import reliable_checkpoint
from churnspark.sources.csv_text import accepted, parse_payloads, upload_rows
from churnspark.sources.tables import TableStore

CLEAN_TABLE = "clean_customers"
QUARANTINE_TABLE = "quarantine"
UPLOAD_TABLE = "customer_uploads"


def ingest_and_clean(raw: DataFrame, store: TableStore) -> DataFrame:
    """Clean ``raw`` and write the training table, replacing the rows of every job it holds.

    Rows whose charges are not a number go to the quarantine table with a
    reason.  Reruns over the same input give the same table.  A job left
    without rows in one of the tables is stored there as one row without a
    label or reason, which takes the place of its earlier rows; readers skip
    such rows.  Returns the stored table.
    """
    deduped = reliable_checkpoint(dedupe_rows(raw, ignore=(settings.LOAD_DATE,), count_col=None))
    clean, bad = clean_rows(deduped)
    bad = bad.withColumn(settings.JOB, normalize_text(settings.JOB))
    jobs = deduped.select(normalize_text(settings.JOB).alias(settings.JOB)).distinct()
    for rows, name in ((clean, CLEAN_TABLE), (bad, QUARANTINE_TABLE)):
        without = jobs.join(rows.select(F.col(settings.JOB).alias("_job")).distinct(),
                            F.col(settings.JOB).eqNullSafe(F.col("_job")), "left_anti")
        store.replace_partitions(rows.unionByName(without, allowMissingColumns=True).hint("rebalance", settings.JOB),
                                 name, [settings.JOB])
    return store.read(CLEAN_TABLE, clean.schema).where(F.col(settings.LABEL).isNotNull()).select(*clean.columns)


def upload_files(files: DataFrame, store: TableStore, upload_schema, load_date: _dt.date) -> DataFrame:
    """Accept uploaded CSV files and store their rows under a fresh job id per file.

    A file is accepted when its name ends in '.csv' (any case); others are
    reported as rejected and store nothing.  The job ids are fixed once
    (checkpointed with the file list) so a recomputation cannot change them.
    Returns one report row per file: batch_id, file_name, accepted, job_id,
    row_count.
    """
    listed = files.select("batch_id", "file_name", "submitted_at", accepted(files).alias("accepted"))
    ids = reliable_checkpoint(listed.withColumn(
        "job_id", F.when(F.col("accepted"), F.expr("uuid()"))))
    good = files.join(ids.where("accepted").select("batch_id", "job_id", F.col("submitted_at").alias("_t")),
                      "batch_id")
    parsed = parse_payloads(good.select("batch_id", "csv_text"))
    data_cols = [f for f in upload_schema.fields if f.name not in settings.METADATA]
    from pyspark.sql.types import StructType
    rows = upload_rows(parsed, StructType(data_cols))
    stamped = (rows.join(good.select("batch_id", "job_id", "_t"), "batch_id")
               .select(*[F.col(f.name) for f in data_cols], "job_id",
                       F.col("_t").alias(settings.UPLOAD_TIME),
                       F.lit(load_date).cast("date").alias(settings.LOAD_DATE), "batch_id"))
    stamped = stamped.select(*[F.col(f.name).cast(f.dataType) for f in upload_schema.fields], "batch_id")
    store.append(stamped.drop("batch_id"), UPLOAD_TABLE)
    counts = stamped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (ids.join(counts, "batch_id", "left")
            .select("batch_id", "file_name", "accepted", "job_id",
                    F.when(F.col("accepted"), F.coalesce("row_count", F.lit(0))).cast("long").alias("row_count")))
