"""The exact greedy tree against a plain one, and a new model from training to scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnspark.operators import exact_tree as X
from churnspark.plans import lifecycle
from churnspark.session import fresh_store_path
from churnspark.sources.tables import TableStore


def plain(x, y, depth):
    """Predictions of the greedy tree for its own rows, by trying every split."""
    score = lambda part: (part.sum() ** 2 + (len(part) - part.sum()) ** 2) / len(part)
    best = None
    for f in range(x.shape[1]):
        for a, b in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:]):
            left = x[:, f] <= (a + b) / 2
            gain = score(y[left]) + score(y[~left]) - score(y)
            if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                best = gain, left
    if depth == 0 or best is None:
        return np.full(len(y), y.mean())
    out = np.empty(len(y))
    for side in (best[1], ~best[1]):
        out[side] = plain(x[side], y[side], depth - 1)
    return out


def test_equals_a_plain_tree(spark):
    dice = np.random.default_rng(6)
    a, b, kind = dice.normal(size=300).round(2), dice.integers(0, 20, 300), dice.integers(0, 3, 300)
    y = ((a > 0.3) & (b > 7) | (kind == 1) & (dice.random(300) < 0.7)).astype(int)
    rows = [(k, float(a[k]), None if b[k] == 0 else int(b[k]), [None, "x", "y"][kind[k]], int(y[k])) for k in range(300)]
    made = X.as_features(spark.createDataFrame(rows, "id int, a double, b int, kind string, label int"), ["a", "b"], ["kind"], "label")
    found = {r.id: r.probability for r in X.fit_and_score(made, made, 3).collect()}
    want = plain(np.column_stack([a, b, kind == 1, kind == 2]), y, 3)
    assert [found[k] for k in range(300)] == pytest.approx(want.tolist())
    assert X.fit_and_score(made.limit(0), made, 3).where("probability = 0").count() == 300


def test_a_new_model_scores_with_what_was_trained(spark, sf0001):
    path = fresh_store_path(spark, "deploy")
    rows = lifecycle.deploy_and_score(spark, sf0001, store_path=path)
    assert rows.count() == lifecycle.cleaned_customers(spark, sf0001).count()
    one = rows.select("model_name", "model_version", "run_id", "c").distinct().collect()
    store = TableStore(spark, path)
    runs = {r.run_id: r for r in store.read("runs").collect()}
    assert len(one) == 1 and one[0].model_version == 1 and len(runs) == 7
    assert runs[one[0].run_id].f1_score == max(r.f1_score for r in runs.values()) and runs[one[0].run_id].params["C"] == str(one[0].c)
    assert rows.where(F.col("predicted") != (F.col("probability") >= 0.6).cast("int")).isEmpty()
    model = lifecycle.PipelineModel.load(runs[one[0].run_id].artifact_uri)
    spec = lifecycle.TrainingData(lifecycle.cleaned_customers(spark, sf0001)).spec
    from churnspark.operators.train import feature_names
    weights = dict(zip(feature_names(model, spec), model.stages[-1].coefficients.toArray()))
    clean = lifecycle.cleaned_customers(spark, sf0001).toPandas()
    total = np.full(len(clean), model.stages[-1].intercept)
    for name, w in weights.items():
        column, _, value = name.partition("=")
        total += w * ((clean[column] == value) if value else clean[column].astype(float).fillna(0))
    assert np.allclose(sorted(1 / (1 + np.exp(-total))), sorted(r.probability for r in rows.collect()))
    assert store.read("prediction_logs").count() == rows.count()
