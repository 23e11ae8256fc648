"""Feature vectors, the logistic objective and the seeded split."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnspark.operators import train as T
from churnspark.operators.split import assign_split

SCHEMA = "customerid string, tenure int, monthlycharges double, contract string, gender string, churn int"


def _rows(n, seed=3):
    # made-up customers: two numbers (one with gaps) and two text features
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        tenure = int(rng.integers(0, 72))
        charges = None if i % 17 == 0 else float(round(rng.uniform(18, 120), 2))
        contract = [None, "month", "year", "two year"][i % 4]
        gender = "f" if rng.random() < 0.5 else "m"
        logit = -0.04 * tenure + 0.02 * (charges or 0.0) + (0.8 if contract == "month" else 0.0)
        churn = int(rng.random() < 1 / (1 + math.exp(-logit)))
        out.append((f"C{i:04d}", tenure, charges, contract, gender, churn))
    return out


def test_vector_slots_match_names_and_unseen_is_zero(spark):
    raw = spark.createDataFrame(_rows(60), SCHEMA)
    spec = T.FeatureSpec.of(raw)
    train = T.with_label(raw)
    model = T.fit_features(train, spec)
    names = T.feature_names(model, spec)
    assert names == ["monthlycharges", "tenure", "contract=month", "contract=two year", "contract=year",
                     "gender=f", "gender=m"]
    odd = spark.createDataFrame([("X1", 5, None, "weekly", None, 0), ("X2", 7, 20.0, "year", "m", 1)], SCHEMA)
    got = {r["customerid"]: r["v"] for r in
           model.transform(T.with_label(odd)).select("customerid", vector_to_array(T.FEATURES).alias("v")).collect()}
    assert len(got["X1"]) == len(names)
    assert got["X1"] == [0.0, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert got["X2"] == [20.0, 7.0, 0.0, 0.0, 1.0, 0.0, 1.0]


def _newton(x, y, c, steps=50):
    """Exact minimizer of C * sum(log loss) + ||w||^2 / 2 with an unpenalized intercept."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = c * xa.T @ (p - y) + pen * theta
        hess = c * (xa.T * (p * (1 - p))) @ xa + np.diag(pen)
        theta -= np.linalg.solve(hess, grad)
    return theta


@pytest.mark.parametrize("c", [1.0, 7.0])
def test_logistic_solves_the_penalized_objective(spark, c):
    data = _rows(300)
    raw = spark.createDataFrame(data, SCHEMA)
    spec = T.FeatureSpec.of(raw)
    train = T.with_label(raw)
    features = T.fit_features(train, spec)
    vec = T.vectors(features, train)
    lr = T.logistic(c, len(data)).fit(vec)
    arr = np.array([r["v"] for r in vec.select(vector_to_array(T.FEATURES).alias("v")).collect()])
    y = np.array([r[T.LABEL] for r in vec.select(T.LABEL).collect()])
    theta = np.append(lr.coefficients.toArray(), lr.intercept)
    xa = np.hstack([arr, np.ones((len(arr), 1))])
    p = 1 / (1 + np.exp(-xa @ theta))
    pen = np.append(np.ones(arr.shape[1]), 0.0)
    grad = c * xa.T @ (p - y) + pen * theta
    assert np.linalg.norm(grad) < 1e-4 * c * len(y) * math.log(2)
    assert theta == pytest.approx(_newton(arr, y, c), rel=1e-4, abs=1e-5)
    vec.unpersist()


def test_split_ignores_partitioning_and_keeps_keys_together(spark):
    data = _rows(400) + [("C0001", 1, 1.0, "year", "f", 0)]
    df = spark.createDataFrame(data, SCHEMA)
    a = {(r[0], r[1]) for r in assign_split(df).select("customerid", "split").collect()}
    b = {(r[0], r[1]) for r in assign_split(df.repartition(7)).select("customerid", "split").collect()}
    assert a == b
    sides = assign_split(df).groupBy("customerid").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = sum(1 for _, s in a if s == "test") / len(a)
    assert 0.2 < share < 0.4
