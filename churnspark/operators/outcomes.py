"""What the prediction log and the uploads say together: training rows, weak customer groups, customers at risk."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.functions.text import alias_name, nan_to_null, strip_space
from churnspark.operators.clean import clean_uploads
from churnspark.operators.metrics import with_scores
from churnspark.operators.monitor import model_logs, unique_logs
from churnspark.operators.ranks import broadcast_if_small, ordinal, running_totals
from churnspark.session import reliable_checkpoint
from churnspark.settings import DEFAULTS

FEATURES = ("seniorcitizen", "partner", "dependents", "tenure", "phoneservice", "internetservice", "contract",
            "paperlessbilling", "paymentmethod", "monthlycharges", "totalcharges", "supportcalls")
SEGMENTS = ("partner", "dependents", "phoneservice", "internetservice", "contract", "paperlessbilling", "paymentmethod")


def person(column: str) -> Column:
    """A customer key as it is compared: without surrounding white space, in lower case."""
    return F.lower(strip_space(column))


def with_known_features(logs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Log rows with a known outcome, once per log_id, with the features known when they were scored.

    Features are those of the customer's latest cleaned upload up to the scoring; rows without one are left
    out.  Of different rows of one upload time the least counts (columns in order, nulls first).  Uploads and
    log rows are read together in order of time, a customer's day at a time: what was known before the day is
    looked up once, so neither many uploads nor many log rows of a customer meet each other.
    """
    # as bytes the key passes the cleaning of text unchanged
    clean, _ = clean_uploads(uploads.withColumn("_person", person("customerID").cast("binary")), keep=("uploaded_at",))
    history = (clean.groupBy(F.col("_person").cast("string").alias("_person"), "uploaded_at")
               .agg(F.min(F.struct(*FEATURES)).alias("f")).where("_person is not null"))
    rows = unique_logs(logs.where("actual is not null")).select(
        person("customerid").alias("_person"), F.col("scored_at").alias("_time"),
        F.struct("log_id", "scored_at", "actual", "model_name", "predicted").alias("_log"))
    known = history.select("_person", F.col("uploaded_at").alias("_time"), F.struct("uploaded_at", "f").alias("_known"))
    events = reliable_checkpoint(rows.unionByName(known, allowMissingColumns=True).withColumn("_day", F.to_date("_time")))
    earlier = Window.partitionBy("_person").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("_person", "_day").agg(F.max("_known").alias("_latest"))
            .select("_person", "_day", F.max("_latest").over(earlier).alias("_before")))
    # an upload comes before the log rows of its time
    so_far = (Window.partitionBy("_person", "_day").orderBy("_time", F.col("_log").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (events.withColumn("_today", F.max("_known").over(so_far)).where("_log is not null").join(days, ["_person", "_day"])
             .withColumn("_last", F.coalesce("_today", "_before")))
    return found.where("_last is not null").select(
        "_log.log_id", F.col("_person").alias("customerid"), "_log.scored_at", "_last.uploaded_at", *(f"_last.f.{c}" for c in FEATURES),
        F.col("_log.actual").cast("int").alias("churn"), "_log.model_name", "_log.predicted")


def weak_segments(rows: DataFrame) -> DataFrame:
    """Errors of each alias in every group of customers that share one text feature or two, and those expected.

    Rows are first counted by all text features together, so only counts are spread over the groups.
    """
    counts = reliable_checkpoint(
        rows.where("model_name is not null and predicted is not null")
        .groupBy(alias_name("model_name").alias("model_name"), *SEGMENTS)
        .agg(F.count("*").alias("n"), F.count_if(F.col("predicted") != F.col("churn")).alias("errors")))
    whole = counts.groupBy("model_name").agg((F.sum("errors") / F.sum("n")).alias("_share"))
    name, none = F.lit, F.lit("")
    groups = [F.struct(name(c).alias("column_1"), F.col(c).alias("value_1"), none.alias("column_2"), none.alias("value_2")) for c in SEGMENTS]
    groups += [F.struct(name(a).alias("column_1"), F.col(a).alias("value_1"), name(b).alias("column_2"), F.col(b).alias("value_2"))
               for a, b in combinations(SEGMENTS, 2)]
    keys = ["model_name", "column_1", "value_1", "column_2", "value_2"]
    return (counts.select("model_name", "n", "errors", F.inline(F.array(*groups)))
            .where("value_1 is not null and value_2 is not null")
            .groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
            .join(broadcast_if_small(whole), "model_name")
            .select(*keys, "n", "errors", (F.col("n") * F.col("_share")).alias("expected_errors")))


def best_thresholds(logs: DataFrame, current: float = DEFAULTS.monitor.scoring_threshold) -> DataFrame:
    """Per registered model and version: the logged probability that gives the best F1 as threshold (ties: the highest).

    Every logged probability is tried.  Hits and false alarms at each come from running totals over counts of
    equal probabilities, so no version's rows are sorted in one task.
    """
    keys = ["registered_model", "model_version"]
    p, y = F.col("probability"), F.col("actual")
    rows = unique_logs(logs).where(y.isNotNull() & F.col("model_version").isNotNull() & p.isNotNull() & ~F.isnan(p))
    counts = rows.groupBy(*keys, "probability").agg(F.count_if(y == 1).alias("ones"), F.count_if(y != 1).alias("zeros"))
    from_here = lambda c: F.col(f"total_{c}") - F.col(f"cum_{c}") + F.col(c)
    tried = running_totals(counts, keys, "probability", ["ones", "zeros"]).select(
        *keys, "probability", "ones", "zeros", from_here("ones").alias("tp"), from_here("zeros").alias("fp"),
        (F.col("cum_ones") - F.col("ones")).alias("fn"), (F.col("cum_zeros") - F.col("zeros")).alias("tn"),
        (F.col("total_ones") + F.col("total_zeros")).alias("n"))
    best = F.max(F.struct("f1_score", "probability", "precision_score", "recall_score", "n")).alias("b")
    hits, alarms = (F.sum(F.when(p >= current, F.col(c)).otherwise(0)) for c in ("ones", "zeros"))
    now = F.coalesce(F.try_divide(2 * hits, hits + alarms + F.sum("ones")), F.lit(0.0))
    return with_scores(tried).groupBy(*keys).agg(best, now.alias("current_f1")).select(
        *keys, "b.n", F.col("b.probability").alias("threshold"), "b.f1_score", "b.precision_score", "b.recall_score", "current_f1")


def customers_at_risk(logs: DataFrame, uploads: DataFrame, alias: str = "Production",
                      threshold: float = DEFAULTS.monitor.scoring_threshold) -> DataFrame:
    """Customers whose latest prediction says that they leave and who aren't known to have left, by revenue at risk.

    Revenue is the probability times the highest monthly charges in the customer's latest upload; customers
    without known charges come last.
    """
    p = F.col("probability")
    last = (model_logs(logs, alias).where(p.isNotNull() & ~F.isnan(p)).groupBy(person("customerid").alias("customerid"))
            .agg(F.max(F.struct("scored_at", "log_id", "probability", "actual")).alias("p")).select("customerid", "p.*")
            .where((p >= threshold) & (F.coalesce("actual", F.lit(0)) != 1)))
    charges = (uploads.groupBy(person("customerID").alias("customerid"))
               .agg(F.max(F.struct("uploaded_at", nan_to_null("MonthlyCharges").alias("monthlycharges"))).alias("u"))
               .select("customerid", "u.monthlycharges"))
    listed = last.join(charges, "customerid", "left").withColumn("revenue_at_risk", p * F.col("monthlycharges"))
    return ordinal(listed, [F.col("revenue_at_risk").desc_nulls_last(), F.col("customerid").asc()], "rank").select(
        F.col("rank").cast("long").alias("rank"), "customerid", "scored_at", "probability", "monthlycharges", "revenue_at_risk")
