"""Stored tables: read the given Parquet tables, and a small store for the tables jobs write.

A store is a folder of Parquet tables.  Appends go through Spark's file
commit protocol, so a failed batch leaves no visible files; writes that
replace data do so per partition (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnspark.operators.ranks import broadcast_if_small
from churnspark.session import reliable_checkpoint


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, path: str, where: dict | None = None) -> DataFrame:
    """All rows of a stored table, optionally with equality filters (pushed to the scan)."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    for column, value in (where or {}).items():
        df = df.where(F.col(column) == F.lit(value))
    return df


class SchemaMismatch(ValueError):
    """A batch whose columns differ from the stored table's."""


class TableStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
               check_schema: bool = True) -> None:
        """Append ``df``; the table is created on first write.

        With ``check_schema`` a batch whose columns or types differ from the
        stored table fails before anything is written.
        """
        if check_schema and self.exists(name):
            stored = self.read(name).schema
            stored_cols = [(f.name, f.dataType.simpleString()) for f in stored.fields]
            batch_cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
            if partition_by:
                # partition columns come back last and with inferred types
                stored_cols = [c for c in stored_cols if c[0] not in partition_by]
                batch_cols = [c for c in batch_cols if c[0] not in partition_by]
            if stored_cols != batch_cols:
                raise SchemaMismatch(f"batch columns {batch_cols} differ from table {name}: {stored_cols}")
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))


    def merge(self, df: DataFrame, name: str, keys: list[str], partition_by: list[str]) -> None:
        """Put ``df`` in place of the stored rows with its ``keys``, and add the rows whose keys are new.

        Only partitions that ``df`` touches are written again.  A row's partition must not change.
        """
        if not self.exists(name):
            return self.append(df, name, partition_by)
        df = reliable_checkpoint(df)
        if df.isEmpty():
            return None
        touched = self.read(name).join(broadcast_if_small(df.select(*partition_by).distinct()), partition_by, "left_semi")
        kept = touched.join(df.select(*keys), keys, "left_anti")
        return self.replace_partitions(reliable_checkpoint(kept.unionByName(df)), name, partition_by)


def append_table(store: TableStore, batch: DataFrame, name: str, load_date: _dt.date,
                 date_col: str = "date") -> DataFrame:
    """Stamp ``batch`` with the load date and append it to table ``name``.

    Returns the rows the append added (the stamped batch).  Appending the same
    batch twice stores two copies: the stored table is a log of loads.  The
    table is created on first write; a batch whose schema differs fails
    without writing.
    """
    stamped = batch.withColumn(date_col, F.lit(load_date).cast("date"))
    if date_col not in batch.columns:
        stamped = stamped.select(*batch.columns, date_col)
    store.append(stamped, name)
    return stamped
