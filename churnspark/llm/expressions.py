"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters outside ASCII white space, in order."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def row_key(*columns: str) -> Column:
    """A hash that tells rows apart by content, also where the key column is null or repeated."""
    return F.xxhash64(*columns, F.lit(17))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Every row as one struct ``doc`` beside its ``row`` key, so that helper columns can't clash with its own."""
    return docs.select(F.struct(*docs.columns).alias("doc"), row_key("doc_id", "text").alias("row"))


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of ``doc`` with a new text, and n_chars, where there is one, counted anew."""
    new = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return rows.select("doc", text.alias("new")).select(*(new.get(x, F.col("doc")[x]).alias(x) for x in columns))
