"""Shared pieces of the table-level jobs: reading the inputs and the cleaned customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnspark.operators.clean import clean_uploads
from churnspark.sources.tables import read_table


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_uploads")


def cleaned_customers(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """The cleaned training table derived from the uploads (without writing it)."""
    clean, _ = clean_uploads(uploads(spark, data_dir), keep=keep)
    return clean
