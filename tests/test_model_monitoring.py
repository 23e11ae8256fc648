"""Versions compared on live predictions, and outcomes that became known later; all rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from churnspark.operators import monitor as M
from churnspark.session import fresh_store_path
from churnspark.sources.tables import TableStore

LOG = "log_id long, s string, registered_model string, model_version int, probability double, actual int, customerid string"


def logs(spark, rows):
    return spark.createDataFrame(rows, LOG).withColumn("scored_at", F.to_timestamp("s")).drop("s").withColumn("date", F.to_date("scored_at"))


def test_auc_equals_counting_all_pairs(spark):
    dice = random.Random(8)
    made = [(k, None, dice.choice("ab"), dice.choice([1, 2, None]), dice.choice([None, float("nan"), *(x / 8 for x in range(9))]),
             dice.choice([0, 1, None]), "c") for k in range(400)] + [(900, None, "one", 1, 0.5, 1, "c")]
    made += made[:50]
    made += [(1000 + k, None, "four", 1, p, y, "c") for k, (p, y) in enumerate([(0.9, 1), (0.4, 1), (0.4, 0), (0.1, 0)])]
    found = {(r.registered_model, r.model_version): r for r in M.compare_versions(logs(spark, made)).collect()}
    assert found["four", 1].auc == 0.875 and found["one", 1].auc is None and len(found) == 6
    for (name, version), r in found.items():
        rows = {x[0]: (x[4], x[5]) for x in made if x[2:4] == (name, version) and x[5] is not None and x[4] is not None and x[4] == x[4]}
        ones, zeros = ([p for p, y in rows.values() if y == k] for k in (1, 0))
        assert r.n == len(rows) and r.churn_rate == pytest.approx(len(ones) / len(rows))
        assert r.mean_probability == pytest.approx(sum(ones + zeros) / len(rows))
        assert r.brier_score == pytest.approx(sum((p - y) ** 2 for p, y in rows.values()) / len(rows))
        if ones and zeros:
            assert r.auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros))


def test_outcomes_come_from_the_next_upload(spark):
    day = lambda k: f"2026-02-{k:02d} 00:00:00"
    made = [(1, day(5), "m", 1, 0.5, None, "c1"), (1, day(5), "m", 1, 0.5, None, "c1"), (2, day(5), "m", 1, 0.5, 0, "c1"),
            (3, day(9), "m", 1, 0.5, None, " C1 "), (4, day(20), "m", 1, 0.5, None, "c1"), (5, day(5), "m", 1, 0.5, None, "c2")]
    uploads = spark.createDataFrame([("C1", day(5), "yes"), ("c1", day(7), "maybe"), ("c1 ", day(9), "No"), (" c1", day(12), "no"),
                                     ("c1", day(12), " TRUE"), (None, day(9), "yes")], "customerID string, u string, Churn string")
    uploads = uploads.withColumn("uploaded_at", F.to_timestamp("u"))
    log = logs(spark, made)
    done = M.backfill_outcomes(log, uploads)
    assert done.columns == [*log.columns, "known_at"]
    found = {r.log_id: (r.actual, r.known_at and r.known_at.day) for r in done.collect()}
    assert found == {1: (0, 9), 2: (0, None), 3: (1, 12), 4: (None, None), 5: (None, None)}
    store = TableStore(spark, fresh_store_path(spark, "outcomes"))
    store.merge(done, "logs", ["log_id"], ["date"])
    again = M.backfill_outcomes(store.read("logs"), uploads)
    assert {r.log_id: r.actual for r in again.collect()} == {k: v[0] for k, v in found.items()}
    store.merge(again.where("log_id = 3"), "logs", ["log_id"], ["date"])
    assert sorted((r.log_id, r.actual) for r in store.read("logs").collect()) == sorted((k, v[0]) for k, v in found.items())
