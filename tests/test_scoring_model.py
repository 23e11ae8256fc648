"""Scoring with the saved model that an alias points to."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnspark.operators import train as T
from churnspark.operators.scoring import BASELINE_SCORER
from churnspark.plans.common import cleaned_customers
from churnspark.plans.registry import Registry
from churnspark.plans.scoring import ModelNotSaved, default_model_name, score_csv_batches, score_table_job


def test_alias_scores_with_its_saved_model(spark, sf0001, store):
    clean = T.with_label(cleaned_customers(spark, sf0001))
    model = T.fit(clean, T.FeatureSpec.of(clean.drop("label")), T.logistic(1.0, clean.count(), max_iter=20))
    model.write().save(store.path("models/one"))
    reg = Registry.from_dir(spark, sf0001)
    name = default_model_name(reg.events)
    runs = reg.runs.withColumn("artifact_uri", F.lit(store.path("models/one")))
    log = score_table_job(clean.drop("label"), reg.events, runs, store, name)
    expected = model.transform(clean).select(vector_to_array("probability")[1].alias("p"))
    assert sorted(r.probability for r in log.collect()) == pytest.approx(sorted(r.p for r in expected.collect()))
    with pytest.raises(ModelNotSaved):
        score_table_job(clean, reg.events, runs.withColumn("artifact_uri", F.lit(None).cast("string")), store, name)
    with pytest.raises(Exception, match="models/none"):
        score_table_job(clean, reg.events, runs.withColumn("artifact_uri", F.lit(store.path("models/none"))), store, name)


def test_a_scored_file_may_span_batches(spark):
    # made-up customers; the second field of the first line spans lines
    lines = "customerID,Notes,tenure\r\na,\"x\r\n\r\ny\",1\r\nb,,2\r\nc,,3,4\r\nd,,5"
    files = spark.createDataFrame([(1, "a.csv", "production", lines), (2, "b.CSV", None, lines), (3, "c.txt", None, lines)],
                                  "batch_id long, file_name string, alias string, csv_text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        log, rejects = score_csv_batches(files, BASELINE_SCORER)
        assert sorted((r.batch_id, r.customerid) for r in log.collect()) == [(k, c) for k in (1, 2) for c in "abd"]
        assert sorted((r.batch_id, r.line_no) for r in rejects.where("line_no is not null").collect()) == [(1, 3), (2, 3)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
