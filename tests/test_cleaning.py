"""Cleaning, imputation, encoding and scaling on small hand-built rows, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnspark.operators import clean as C
from churnspark.operators import features as FE
from churnspark.operators.profile import describe, null_counts
from tests.conftest import rows

D1 = dt.date(2026, 1, 5)


def test_normalize_names_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Monthly Charges` int, customerID int")
    assert C.normalize_names(df).columns == ["monthly_charges", "customerid"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, a_B int")
    with pytest.raises(C.NameCollision):
        C.normalize_names(clash)


def test_normalize_strings_untrimmed_and_trimmed(spark):
    df = spark.createDataFrame([(" One Year ",), ("Two\tyear",), ("One year",), (None,), (" ",)], "c string")
    plain = [r[0] for r in C.normalize_strings(df, trim=False).collect()]
    trimmed = [r[0] for r in C.normalize_strings(df, trim=True).collect()]
    assert plain == ["_one_year_", "two\tyear", "one year", None, "_"]
    assert trimmed == ["one_year", "two\tyear", "one year", None, ""]
    # both are idempotent
    again = [r[0] for r in C.normalize_strings(C.normalize_strings(df, trim=True), trim=True).collect()]
    assert again == trimmed


def test_coerce_numeric_removes_blanks_keeps_nulls_quarantines_junk(spark):
    df = spark.createDataFrame([("a", "29.85"), ("b", " "), ("c", None), ("d", "abc"), ("e", " 12.5 ")],
                               "id string, TotalCharges string")
    kept, bad = C.coerce_numeric(df, "TotalCharges")
    assert sorted(rows(kept), key=lambda r: r[0]) == [("a", 29.85), ("c", None), ("e", 12.5)]
    assert rows(bad, "id") == [("d",)]


def test_binarize_target(spark):
    df = spark.createDataFrame([("yes",), ("no",), (None,), (" Yes",), ("YES",)], "Churn string")
    assert [r[0] for r in C.binarize_target(df).collect()] == [1, 0, 0, 0, 1]


def test_dedupe_rows_nulls_and_nan_equal(spark):
    df = spark.createDataFrame(
        [("a", None, float("nan"), D1), ("a", None, float("nan"), dt.date(2026, 1, 9)), ("a", "x", 1.0, D1)],
        "k string, s string, v double, date date")
    out = sorted(rows(C.dedupe_rows(df, ignore=("date",))), key=lambda r: str(r[1]))
    assert len(out) == 2
    first = [r for r in out if r[1] is None][0]
    assert first[3] == D1 and first[4] == 2


def test_imputers_on_one_column(spark):
    df = spark.createDataFrame([("j", 1.0), ("j", 2.0), ("J", 3.0), ("j", 10.0), ("j", None)], "job_id string, x double")
    fill = lambda out: [r[0] for r in out.collect() if r[0] is not None]
    assert fill(FE.impute_mean(df, ["x"]).select("x"))[-1] == pytest.approx(4.0)
    assert fill(FE.impute_median(df, ["x"]).select("x"))[-1] == pytest.approx(2.5)
    assert fill(FE.impute_mode(df, ["x"]).select("x"))[-1] == pytest.approx(1.0)
    const = FE.impute_constant(spark.createDataFrame([(None, None)], "s string, n double"))
    assert rows(const) == [("missing", 0.0)]


def test_mode_ties_go_to_smallest_text(spark):
    df = spark.createDataFrame([("j", "b"), ("j", "a"), ("j", "b"), ("j", "a"), ("j", None)], "job_id string, c string")
    assert rows(FE.impute_mode(df, ["c"]), "c")[-1] == ("a",)


def test_scalers(spark):
    df = spark.createDataFrame([("j", float(x)) for x in (1, 2, 3, 10)] + [("k", 5.0)] * 4, "job_id string, x double")
    first = lambda m: [r[0] for r in FE.scale(df, ["x"], m).where("job_id = 'j'").select("x").collect()][0]
    assert first("standard") == pytest.approx(-0.848528, abs=1e-6)
    assert first("minmax") == pytest.approx(0.0)
    assert first("robust") == pytest.approx(-0.5)
    for m in ("standard", "minmax", "robust"):
        assert {r[0] for r in FE.scale(df, ["x"], m).where("job_id = 'k'").select("x").collect()} == {0.0}


def test_label_and_target_encoding(spark):
    df = spark.createDataFrame([("j", "b", "yes"), ("j", "a", "no"), ("j", "b", "no"), ("j", "a", "no"),
                                ("j", None, "yes")], "job_id string, Cat string, Churn string")
    assert [r[0] for r in FE.encode_label(df, ["Cat"]).select("cat").collect()] == [1, 0, 1, 0, 2]
    means = [r[0] for r in FE.encode_target(df, ["Cat"], "Churn").select("cat").collect()]
    assert means == [0.5, 0.0, 0.5, 0.0, 1.0]


def test_multiclass_and_binary_target(spark):
    df = spark.createDataFrame([("j", " One year"), ("j", "two year"), ("j", "Month"), ("j", None)],
                               "job_id string, Contract string")
    out = sorted(rows(FE.encode_multiclass_target(df, "Contract", "contract"), "contract", "code", "classes"))
    assert out == [("month", 0, 3), ("one_year", 1, 3), ("two_year", 2, 3)]
    b = spark.createDataFrame([(" Yes",), ("TRUE",), ("1",), ("no",), (None,)], "Churn string")
    assert [r[0] for r in FE.encode_binary_target(b).collect()] == [1, 1, 1, 0]


def test_onehot_rows_sum_to_one_or_zero(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "row_ref long, c string")
    out = FE.onehot_long(df, ["c"]).groupBy("row_ref").agg(F.sum("value").alias("s"))
    assert dict(rows(out)) == {1: 1, 2: 1, 3: 0}


def test_describe_and_null_counts_with_nan_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (float("nan"), None)],
                               "x double, y double")
    d = {r["column"]: r for r in describe(df).collect()}
    assert d["x"]["count"] == 4 and d["x"]["p50"] == pytest.approx(2.5) and d["x"]["p25"] == pytest.approx(1.75)
    assert d["y"]["count"] == 0 and d["y"]["mean"] is None and d["y"]["p50"] is None
    n = {r[0]: r[1] for r in null_counts(df).collect()}
    assert n == {"x": 1, "y": 5}


def test_clean_uploads_on_odd_rows(spark, data_root):
    """The small odd table (nulls, repeated rows and keys) cleans without losing valid rows."""
    import os
    raw = spark.read.parquet(os.path.join(data_root, "odd", "customer_uploads.parquet"))
    clean, bad = C.clean_uploads(raw)
    assert clean.where(F.col("churn").isNull()).count() == 0
    assert clean.count() + bad.count() <= raw.count()
    assert all(not isinstance(v, float) or not math.isnan(v) for (v,) in clean.select("monthlycharges").collect())
