"""From raw documents to packed training sequences, one stored table after another.

Every stage takes (spark, docs, data folder) and works on all that the stage before it kept.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnspark.llm import decontamination, packing, personal_data, quality_rules, similar
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents share."""
    return quality_rules.keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return similar.keep_one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", different_documents),
    ("benchmark items", unseen_documents),
    ("personal data", private_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, data_dir))
    return docs
