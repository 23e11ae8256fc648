"""CSV carried as text in a column (uploaded or submitted files), and CSV export.

Each input row holds one whole file.  A file is parsed inside one task with
Python's standard ``csv`` module (RFC 4180 quoting, fields spanning lines),
which gets it line by line, and its rows leave the task in Arrow batches of
bounded size.  Everything
after parsing -- mapping header names to columns, typing, cleaning -- is
ordinary column expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain, groupby, islice, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from churnspark import settings

PARSED = StructType([
    StructField("batch_id", LongType()),
    StructField("line_no", LongType()),
    StructField("header", ArrayType(StringType())),
    StructField("fields", ArrayType(StringType())),
])

HEADER = StructType([
    StructField("batch_id", LongType()),
    StructField("position", LongType()),
    StructField("name", StringType()),
])

LINE = ("batch_id", "line", "place")  # columns of a table of lines
ROWS = 2000  # that a task holds parsed at a time

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _lines(pieces: Iterator[tuple[int, str]]) -> Iterator[str]:
    """Lines of one file: byte-order mark dropped, CRLF read as LF."""
    for place, text in pieces:
        text = text or ""
        if place == 0 and text.startswith("\ufeff"):
            text = text[1:]
        yield from io.StringIO(text.replace("\r\n", "\n"), newline="")


def _files(batches: Iterator[pa.RecordBatch], id_col: str, text_col: str,
           place_col: str | None) -> Iterator[tuple[int | None, Iterator[list[str]]]]:
    """(batch_id, CSV records without empty lines) of every file; its text is read as the records are taken.

    ``place_col`` counts the pieces of each file from 0; without it every row is a whole file.
    """
    csv.field_size_limit(2**31 - 1)  # an unclosed quote makes one long field
    rows = (row for batch in batches for row in zip(
        batch.column(id_col).to_pylist(), batch.column(place_col).to_pylist() if place_col else repeat(0),
        batch.column(text_col).to_pylist()))
    number = 0

    def file_of(row: tuple) -> int:
        nonlocal number
        number += row[1] == 0
        return number

    for _, own in groupby(rows, file_of):
        first = next(own)
        yield first[0], filter(None, csv.reader(_lines(row[1:] for row in chain([first], own)), strict=False))


def _parse_partition(batches: Iterator[pa.RecordBatch], id_col: str, text_col: str,
                     place_col: str | None = None) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    for batch_id, records in _files(batches, id_col, text_col, place_col):
        header, line = next(records, None), 1
        while rows := list(islice(records, ROWS)):
            n = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch_id] * n, pa.int64()), pa.array(range(line, line + n), pa.int64()),
                 pa.array([header] * n, texts), pa.array(rows, texts)], PARSED.names)
            line += n


def _text_lines(files: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(batch_id, place, line) of every file, in order: files reach Python line by line, however long they are."""
    return files.select(F.col(id_col).cast("long").alias("batch_id"),
                        F.posexplode(F.split(text_col, r"(?<=\n)")).alias("place", "line"))


def parse_payloads(files: DataFrame, id_col: str = "batch_id", text_col: str = "csv_text") -> DataFrame:
    """One row per data record of every file: (batch_id, line_no, header, fields).

    ``line_no`` counts the file's non-empty data records from 1; repeated
    lines appear each time; a short record has fewer fields than the header.
    """
    return _text_lines(files, id_col, text_col).mapInArrow(lambda it: _parse_partition(it, *LINE), PARSED)


def _headers_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_id, records in _files(batches, *LINE):
        names = next(records, [])
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch_id] * len(names), pa.int64()), pa.array(range(1, len(names) + 1), pa.int64()), pa.array(names, pa.string())],
            HEADER.names)


def header_names(files: DataFrame, id_col: str = "batch_id", text_col: str = "csv_text") -> DataFrame:
    """Header names of every file: (batch_id, position, name), unquoted, byte-order mark removed."""
    return _text_lines(files, id_col, text_col).mapInArrow(_headers_partition, HEADER)


def accepted(files: DataFrame, name_col: str = "file_name") -> F.Column:
    return F.lower(F.col(name_col)).endswith(".csv")


def field(name: str, header_col: str = "_hdr"):
    """The field of ``fields`` under header ``name`` (already normalized), null when absent or short."""
    pos = F.array_position(F.col(header_col), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def null_tokens(c):
    return F.when((c == F.lit("")) | c.isin(*settings.NA_TOKENS), None).otherwise(c)


def typed_scan(parsed: DataFrame) -> DataFrame:
    """Typed rows of parsed files: lower-cased header names, NA tokens as null, types by content.

    A column is bigint when every non-null value is an integer, double when
    every one is a number, else string.  The set of column names and the type
    decision are one small aggregate each (one value per column).
    """
    lowered = parsed.withColumn("_hdr", F.transform("header", lambda h: F.lower(h)))
    # column names in order of first appearance (a handful of names, one per column)
    first_seen = (lowered.select("batch_id", F.posexplode("_hdr").alias("pos", "n"))
                  .groupBy("n").agg(F.min(F.struct("batch_id", "pos")).alias("first")))
    names = [r[0] for r in first_seen.orderBy("first").select("n").collect()]
    cells = lowered.select("batch_id", "line_no", *[null_tokens(field(n)).alias(n) for n in names])
    checks = cells.agg(*[F.count_if(F.col(n).isNotNull() & ~F.col(n).rlike(_INTEGER)).alias(f"i{k}")
                         for k, n in enumerate(names)],
                       *[F.count_if(F.col(n).isNotNull() & ~F.col(n).rlike(_NUMBER)).alias(f"d{k}")
                         for k, n in enumerate(names)]).first()
    out = []
    for k, n in enumerate(names):
        if checks[f"i{k}"] == 0:
            out.append(F.trim(F.col(n)).cast("long").alias(n))
        elif checks[f"d{k}"] == 0:
            out.append(F.trim(F.col(n)).cast("double").alias(n))
        else:
            out.append(F.col(n))
    return cells.select("batch_id", "line_no", *out)


def payload_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Map parsed records onto a fixed schema by header name (case and spaces ignored).

    Text fields are kept as written; integer fields are null when empty and
    null when not an integer, which is listed in ``invalid``.  ``malformed``
    marks records whose field count differs from the header's.
    """
    hdr = parsed.withColumn("_hdr", F.transform("header", lambda h: F.lower(F.regexp_replace(h, " ", ""))))
    cols, invalid = [], []
    for f in schema.fields:
        key = f.name.lower().replace(" ", "")
        raw = field(key)
        if isinstance(f.dataType, LongType):
            text = F.when(raw != F.lit(""), raw)
            ok = text.rlike(_INTEGER)
            cols.append(F.when(ok, F.trim(text).cast("long")).alias(f.name))
            invalid.append(F.when(text.isNotNull() & ~ok, F.lit(f.name)))
        else:
            cols.append(raw.cast(f.dataType).alias(f.name))
    return hdr.select(
        "batch_id", "line_no", (F.size("fields") != F.size("header")).alias("malformed"),
        *cols, F.filter(F.array(*invalid), lambda x: x.isNotNull()).alias("invalid"))


def upload_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Parsed records in a stored table's schema: empty fields and NA tokens null, values cast."""
    hdr = parsed.withColumn("_hdr", F.transform("header", lambda h: F.lower(F.regexp_replace(h, " ", ""))))
    cols = []
    for f in schema.fields:
        raw = null_tokens(field(f.name.lower().replace(" ", "")))
        if isinstance(f.dataType, StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(F.trim(raw).try_cast(f.dataType).alias(f.name))
    return hdr.select("batch_id", "line_no", *cols)


def _absent_marker(df: DataFrame, columns) -> str:
    """A string that no value of ``columns`` equals, checked with one filtered scan per candidate."""
    for i in range(64):
        marker = f"\u0000empty-{i}\u0000"
        hit = F.lit(False)
        for c in columns:
            hit = hit | (F.col(c) == F.lit(marker))
        if not columns or df.where(hit).limit(1).count() == 0:
            return marker
    raise ValueError("no free marker for empty text values")


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headed CSV (RFC 4180 quoting, null as an empty field) and read it back.

    Spark writes an empty text value as a quoted ``""`` and a null as an empty
    field; its reader turns both into null unless the quoted form maps to a
    distinct read-side value. That value is a marker proven absent from the
    written text columns, so mapping it back to ``""`` restores every row exactly.
    """
    opts = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("errorifexists").options(**opts).csv(folder)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    marker = _absent_marker(df, text_cols)
    back = (df.sparkSession.read.schema(df.schema).options(**opts).option("emptyValue", marker)
            .option("multiLine", "true").csv(folder))
    return back.select(*[F.when(F.col(f.name) == F.lit(marker), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                         if f.name in text_cols else F.col(f.name) for f in df.schema.fields])


