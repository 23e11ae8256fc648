"""Order statistics paths agree, row numbering is exact, CSV and JSON round trips."""

import datetime as dt
import json

import pytest
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnspark.operators.ranks import exact_quantiles, ordinal, running_totals
from churnspark.operators.tables import json_records
from churnspark.sources import csv_text
from churnspark.sources.csv_text import export_csv, parse_payloads, payload_rows, typed_scan
from churnspark.sources.tables import SchemaMismatch, append_table
from tests.conftest import rows


def test_quantiles_do_not_depend_on_buckets(spark):
    data = [("a", float(x % 37) * 1.5) for x in range(500)] + [("b", float(x)) for x in (1, 2, 3, 10)] + [("c", None)]
    df = spark.createDataFrame(data, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    whole = {r[0]: tuple(r[1:]) for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    bucketed = {r[0]: tuple(r[1:]) for r in exact_quantiles(df, ["k"], "v", probs, bucket_values=5).collect()}
    assert whole.keys() == bucketed.keys()
    for k in whole:
        assert whole[k] == pytest.approx(bucketed[k])
    assert whole["b"] == pytest.approx((4, 1.0, 1.75, 2.5, 4.75, 10.0))


def test_running_totals_do_not_depend_on_buckets(spark):
    data = [("a", float(v), 1 + v % 3) for v in range(300)] + [("b", 5.0, 2)]
    counts = spark.createDataFrame(data, "k string, v double, n bigint")
    a = sorted(rows(running_totals(counts, ["k"], "v", ["n"]), "k", "v", "cum_n", "total_n", "next_value"))
    b = sorted(rows(running_totals(counts, ["k"], "v", ["n"], bucket_values=40),
                    "k", "v", "cum_n", "total_n", "next_value"))
    assert a == b


def test_ordinal_matches_row_number(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 1000).alias("x"), (F.col("id") % 3).alias("y")) \
        .repartition(7)
    got = sorted(rows(ordinal(df, ["x", "y"]), "x", "y", "row_ref"))
    want = sorted(rows(df.withColumn("r", F.row_number().over(Window.orderBy("x", "y"))), "x", "y", "r"))
    assert [g[2] for g in sorted(got, key=lambda r: r[2])] == list(range(1, 2001))
    assert [(g[0], g[1]) for g in sorted(got, key=lambda r: r[2])] == [(w[0], w[1]) for w in sorted(want, key=lambda r: r[2])]


def test_csv_export_round_trip(spark, store):
    # made-up values with commas, quotes, newlines, empty text and nulls
    data = [(1, "a,b", "say \"hi\"", 1, None), (2, "", "line\nbreak", None, 0), (3, None, "x", 0, 1)]
    df = spark.createDataFrame(data, "log_id bigint, customerid string, model_name string, predicted int, actual int")
    back = export_csv(df, store.path("csv"))
    assert sorted(rows(back)) == sorted(data, key=lambda r: r[0])


def test_json_records_round_trip(spark):
    ts = dt.datetime(2026, 2, 28, 19, 33, 41, 833347)
    df = spark.createDataFrame([("j", "C1", float("nan"), ts, dt.date(2026, 3, 1), "日本語 \"q\"")],
                               "job_id string, customerID string, x double, t timestamp, date date, note string")
    obj = json.loads(json_records(df).first()["json"])
    assert list(obj) == df.columns
    assert obj["x"] is None and obj["t"] == "2026-02-28T19:33:41.833347Z" and obj["date"] == "2026-03-01"
    assert obj["note"] == "日本語 \"q\""


def test_payload_parsing(spark):
    # a made-up file: byte-order mark, CRLF, quoted comma/newline, short line, blank line, repeated line
    text = ("﻿customerID,tenure,Monthly Charges,Notes\r\n"
            "A,1,2.5,\"x, \"\"y\"\"\nz\"\r\n"
            "B,oops,3\r\n"
            "\r\n"
            "C,2,NA,\r\n"
            "C,2,NA,\r\n")
    files = spark.createDataFrame([(7, text)], "batch_id bigint, csv_text string")
    parsed = parse_payloads(files)
    assert parsed.count() == 4
    typed = {r["line_no"]: r for r in typed_scan(parsed).collect()}
    assert typed[1]["notes"] == 'x, "y"\nz' and typed[2]["monthly charges"] == 3.0
    assert typed[3]["monthly charges"] is None and typed[2]["notes"] is None
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("customerid", StringType()), StructField("tenure", LongType()),
                         StructField("monthlycharges", StringType())])
    fixed = {r["line_no"]: r for r in payload_rows(parsed, schema).collect()}
    assert fixed[2]["malformed"] is True and fixed[2]["tenure"] is None and fixed[2]["invalid"] == ["tenure"]
    assert fixed[1]["monthlycharges"] == "2.5" and fixed[1]["malformed"] is False


def test_append_table(spark, store):
    batch = spark.createDataFrame([("a", dt.date(2026, 1, 1))], "k string, date date")
    out = append_table(store, batch, "t", dt.date(2026, 5, 1))
    append_table(store, batch, "t", dt.date(2026, 5, 1))
    assert rows(out) == [("a", dt.date(2026, 5, 1))]
    assert store.read("t").count() == 2
    with pytest.raises(SchemaMismatch):
        append_table(store, spark.createDataFrame([(1,)], "k int"), "t", dt.date(2026, 5, 2))
    assert store.read("t").count() == 2


def test_a_long_file_is_parsed_in_batches_of_bounded_size():
    n = 2 * csv_text.ROWS + 5
    file = pa.RecordBatch.from_pydict({"batch_id": [7, 8], "csv_text": ["a,b\r\n" + "".join(f"{i},x\n" for i in range(n)), None]})
    parts = list(csv_text._parse_partition(iter([file]), "batch_id", "csv_text"))
    assert [x.num_rows for x in parts] == [csv_text.ROWS, csv_text.ROWS, 5]
    found = [r for x in parts for r in x.to_pylist()]
    assert found == [{"batch_id": 7, "line_no": i + 1, "header": ["a", "b"], "fields": [str(i), "x"]} for i in range(n)]


def test_csv_rows_leave_before_the_end_of_their_file():
    taken = []

    def batches():
        for place in range(0, 50_000, 1000):
            taken.append(place)
            yield pa.RecordBatch.from_pydict({"batch_id": [1] * 1000, "place": list(range(place, place + 1000)), "line": ["a,b\n"] * 1000})

    assert next(csv_text._parse_partition(batches(), *csv_text.LINE)).num_rows == csv_text.ROWS
    assert len(taken) < 5
