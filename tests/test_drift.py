"""Drift statistics against worked examples, and laws of the drift tests."""

import pytest
from pyspark.sql import functions as F

from churnspark.operators import drift as D
from churnspark.operators.monitor import retraining_needed
from churnspark.session import fresh_store_path


def sides(spark, ref, cur, kind="double"):
    data = [("reference", v) for v in ref] + [("current", v) for v in cur]
    return spark.createDataFrame(data, f"side string, x {kind}")


def stats(df):
    return D.drift_statistics(D.value_counts(D.cells(df, ["x"]))).first()


def test_ks_and_wasserstein_example(spark):
    s = stats(sides(spark, [1.0, 2.0, 3.0, 4.0], [3.0, 4.0, 5.0, 6.0]))
    assert s["ks_statistic"] == pytest.approx(0.5)
    assert s["wasserstein"] == pytest.approx(1.788854, abs=1e-6)


def test_same_side_does_not_drift(spark):
    vals = [float(v % 17) for v in range(300)]
    s = stats(sides(spark, vals, vals))
    assert s["ks_statistic"] == pytest.approx(0.0) and s["wasserstein"] == pytest.approx(0.0)
    assert s["jensen_shannon"] == pytest.approx(0.0, abs=1e-9) and s["chi_statistic"] == pytest.approx(0.0)


def test_chi_square_example(spark):
    ref = ["a"] * 50 + ["b"] * 30 + ["c"] * 20
    cur = ["a"] * 30 + ["b"] * 30 + ["c"] * 40
    s = stats(sides(spark, ref, cur, "string"))
    assert s["chi_statistic"] == pytest.approx(28.0) and s["chi_df"] == 2
    assert s["chi_p_value"] == pytest.approx(8.3153e-7, rel=1e-4)
    new = stats(sides(spark, ref, cur + ["d"], "string"))
    assert new["chi_p_value"] == 0.0


def test_z_example_and_single_value(spark):
    s = stats(sides(spark, [0] * 50 + [1] * 50, [0] * 30 + [1] * 70, "int"))
    assert abs(s["z"]) == pytest.approx(2.886751, abs=1e-6)
    assert s["z_p_value"] == pytest.approx(0.003892, abs=1e-6)
    one = stats(sides(spark, [1] * 5, [1] * 7, "int"))
    assert one["z_p_value"] == 1.0


def test_jensen_shannon_disjoint(spark):
    s = stats(sides(spark, ["a", "b"], ["c", "d"], "string"))
    assert s["jensen_shannon"] == pytest.approx(0.832555, abs=1e-6)


def test_dataset_drift_share(spark):
    df = spark.createDataFrame([("a", True), ("b", True), ("c", False), ("d", False)], "column string, drift boolean")
    assert D.dataset_drift(df).first()["drift_detected"] is True
    df2 = spark.createDataFrame([("a", True), ("b", False), ("c", False), ("d", False)], "column string, drift boolean")
    r = D.dataset_drift(df2).first()
    assert r["drift_detected"] is False and r["drifted_columns"] == ["a"]


def test_retraining_reasons(spark):
    alerts = spark.createDataFrame(
        [("Production", 0.75, 0.75, 10, False), ("Staging", 0.8, 0.7, 10, False), ("Archived", 0.85, 0.9, 10, True),
         ("Empty", 0.5, None, 0, False)],
        "model_name string, threshold double, accuracy double, sample_count bigint, drift_detected boolean")
    logs = spark.createDataFrame([("production ",), ("Shadow",)], "model_name string")
    got = {r[0]: (r[1], r[2]) for r in retraining_needed(alerts, logs).collect()}
    assert got["Production"] == (False, "healthy")
    assert got["Staging"] == (True, "accuracy")
    assert got["Archived"] == (True, "drift")
    assert got["Empty"] == (False, "no_data")
    assert got["Shadow"] == (False, "unconfigured")


def test_columns_without_values_have_a_row(spark, sf0001):
    from churnspark.plans import monitoring
    folder = fresh_store_path(spark, "empty-columns")
    table = spark.read.parquet(f"{sf0001}/customer_uploads.parquet")
    none = {c: F.lit(None).cast(table.schema[c].dataType) for c in ("SupportCalls", "Contract")}
    table.withColumns(none).write.parquet(f"{folder}/customer_uploads.parquet")
    for query, column, value in ((monitoring.drift_ks, "supportcalls", "statistic"), (monitoring.drift_wasserstein, "supportcalls", "score"),
                                 (monitoring.drift_chi_square, "contract", "statistic"), (monitoring.drift_jensen_shannon, "contract", "score"),
                                 (monitoring.drift_z, "contract", "z")):
        rows = {r["column"]: r for r in query(spark, folder).collect()}
        assert rows[column][value] is None and rows[column].drift is False and len(rows) > 1
