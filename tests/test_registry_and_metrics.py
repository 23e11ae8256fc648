"""Metrics, run ranking, promotion rules and the deployment job's laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnspark.operators import registry as R
from churnspark.operators.metrics import classification_metrics
from churnspark.plans.registry import Registry, auto_deploy
from tests.conftest import rows

RUNS = ("run_id string, experiment_id string, model_name string, model_family string, status string, "
        "lifecycle_stage string, start_ms bigint, end_ms bigint, params map<string,string>, "
        "tags map<string,string>, f1_score double, accuracy_score double, precision_score double, "
        "recall_score double, artifact_uri string")


def run(run_id, f1, seconds, model="m", end=True, stage="active", acc=0.8):
    return (run_id, "e", model, "linearmodel", "FINISHED", stage, 0, seconds * 1000 if end else None,
            {"C": "1"}, {"model": "linearmodel"}, f1, acc, 0.5, 0.5, f"uri/{run_id}")


def test_metrics_example_and_zero_denominators(spark):
    pairs = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 5
    df = spark.createDataFrame(pairs, "predicted int, actual int")
    m = classification_metrics(df).first()
    assert (m["accuracy_score"], round(m["precision_score"], 6), m["recall_score"], round(m["f1_score"], 6)) == \
        (0.7, 0.666667, 0.5, 0.571429)
    none = classification_metrics(spark.createDataFrame([(0, 1), (0, 0)], "predicted int, actual int")).first()
    assert (none["precision_score"], none["recall_score"], none["f1_score"]) == (0.0, 0.0, 0.0)


def test_top_runs_order(spark):
    runs = spark.createDataFrame([run("A", 0.8, 5), run("B", 0.8, 2), run("C", 0.7, 1), run("D", 0.6, 1),
                                  run("E", 0.9, 1, end=False), run("F", 0.95, 1, stage="deleted")], RUNS)
    top = R.top_runs(R.run_summary(runs), 3)
    assert rows(top.orderBy("rank"), "run_id", "rank") == [("B", 1), ("A", 2), ("C", 3)]


def test_run_summary_defaults(spark):
    r = list(run("A", None, 3))
    r[9] = {}
    s = R.run_summary(spark.createDataFrame([tuple(r)], RUNS)).first()
    assert s["f1_score"] == 0.0 and s["developer"] == "unknown" and s["model_tag"] == "unknown"
    assert s["duration_s"] == 3.0


def events_df(spark, items):
    t0 = dt.datetime(2026, 1, 5)
    data = [(i + 1, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i), *e) for i, e in enumerate(items)]
    return spark.createDataFrame(data, R.EVENT_SCHEMA)


def test_is_better_rules(spark):
    runs = spark.createDataFrame([run("A", 0.8, 5), run("B", 0.8, 5, model="n"), run("C", 0.7, 5, model="n")], RUNS)
    ev = events_df(spark, [("n", 1, "C", "register", "None", None),
                           ("n", 1, None, "set_alias", None, "production")])
    top = R.top_runs(R.run_summary(runs), 3)
    got = {r["model_name"]: r["better"] for r in R.is_better(top, ev, runs).collect()}
    assert got == {"m": True, "n": True}
    ev2 = events_df(spark, [("n", 1, "B", "register", "None", None), ("n", 1, None, "set_alias", None, "Production")])
    got2 = {r["model_name"]: r["better"] for r in R.is_better(top, ev2, runs).collect()}
    assert got2["n"] is False      # equal F1 and equal duration: not better


def test_stage_and_alias_state(spark):
    ev = events_df(spark, [("m", 1, "r1", "register", "None", None), ("m", 2, "r2", "register", "None", None),
                           ("m", 1, None, "set_stage", " stagging", None), ("m", 2, None, "set_stage", "PRODUCTION", None),
                           ("m", 2, None, "set_alias", None, " Champion "), ("m", 1, None, "set_alias", None, "x"),
                           ("m", 1, None, "delete_alias", None, "X")])
    lv = {(r[0], r[1]): r[2] for r in rows(R.latest_versions(ev), "model_name", "stage", "version")}
    assert lv == {("m", "Staging"): 1, ("m", "Production"): 2}
    al = rows(R.alias_targets(ev), "alias", "version")
    assert al == [("champion", 2)]


def test_deployment_outcomes_and_second_run(spark, store):
    runs = spark.createDataFrame([run("A", 0.8, 5), run("B", 0.8, 2), run("C", 0.7, 1), run("D", 0.6, 1),
                                  run("X", 0.5, 1, model="z", end=False)], RUNS)
    ev = events_df(spark, [("m", 1, "D", "register", "None", None),
                           ("m", 1, None, "set_stage", "Production", None),
                           ("m", 1, None, "set_alias", None, "Production")])
    reg = Registry(runs, ev, store)
    first = {r["model_name"]: r for r in auto_deploy(reg).collect()}
    assert first["m"]["outcome"] == "production" and first["m"]["f1_score"] == 0.8
    assert first["z"]["outcome"] == "no_models"
    # B (rank 1) got version 2 and now holds Production; the old version is archived
    stages = {r[0]: r[1] for r in rows(R.version_stages(reg.events).where("model_name = 'm'"), "version", "stage")}
    assert stages[first["m"]["version"]] == "Production" and stages[1] == "Archived"
    assert rows(R.registrations(reg.events).where("run_id = 'B'"), "version") == [(first["m"]["version"],)]
    second = {r["model_name"]: r["outcome"] for r in auto_deploy(reg).collect()}
    assert second == {"m": "no_change", "z": "no_models"}
    # D was protected by Production when expiring; nothing is ever deleted
    assert reg.events.where(F.col("action") == R.EXPIRE).where("run_id = 'D'").count() == 1
    assert reg.events.where("action = 'register'").count() == 4


def test_register_versions_law(spark, store):
    runs = spark.createDataFrame([run("A", 0.8, 5), run("B", 0.7, 2)], RUNS)
    ev = events_df(spark, [("m", 3, "Q", "register", "None", None)])
    top = R.top_runs(R.run_summary(runs), 3)
    new = R.register_versions(top, ev)
    assert sorted(rows(new, "run_id", "version")) == [("A", 4), ("B", 5)]
    appended = ev.unionByName(R.as_events(new.withColumn("action", F.lit("register")), ev,
                                          order_cols=("model_name", "rank")))
    assert R.register_versions(top, appended).count() == 0
