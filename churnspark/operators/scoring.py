"""Scoring: clean rows for a model, apply it, and shape the prediction log."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnspark import settings
from churnspark.functions.text import (is_blank, is_decimal, label_or_null, nan_to_null, normalize_text,
                                        normalized_name, parse_decimal)
from churnspark.operators.clean import dedupe_rows, normalize_names


@dataclass(frozen=True)
class LinearScorer:
    """A logistic scorecard: probability = 1 / (1 + e^-(intercept + sum of weighted terms)).

    ``numeric`` weights multiply numeric columns (null counts as 0);
    ``indicators`` weights apply when a text column equals a value.  The
    scorer is a plain column expression, so scoring stays inside whole-stage
    code generation, and it serializes to JSON for storage with a run.
    """

    intercept: float
    numeric: dict = field(default_factory=dict)
    indicators: dict = field(default_factory=dict)   # {"column=value": weight}

    def logit(self) -> Column:
        total = F.lit(float(self.intercept))
        for c, w in self.numeric.items():
            total = total + F.lit(float(w)) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        for key, w in self.indicators.items():
            c, v = key.split("=", 1)
            total = total + F.lit(float(w)) * F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))
        return total

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "numeric": self.numeric, "indicators": self.indicators})

    @classmethod
    def from_json(cls, text: str) -> "LinearScorer":
        d = json.loads(text)
        return cls(d["intercept"], d.get("numeric", {}), d.get("indicators", {}))


# Baseline scorecard used when no trained model is at hand (and to check scoring end to end):
# churn risk rises with a monthly contract, high charges and support calls, falls with tenure.
BASELINE_SCORER = LinearScorer(
    intercept=-1.5,
    numeric={"tenure": -0.03, "monthlycharges": 0.02, "supportcalls": 0.25},
    indicators={"contract=month-to-month": 1.6},
)


def predicted(prob: Column, threshold: float) -> Column:
    """1 at or above the threshold, 0 below; null for a null or NaN probability."""
    return F.when(prob.isNotNull() & ~F.isnan(prob), (prob >= F.lit(threshold)).cast("int"))


def prepare_scoring_input(raw: DataFrame, label: str = "Churn", numeric_text=(settings.CHARGES_TEXT,),
                          ignore=("date", "uploaded_at")) -> tuple[DataFrame, DataFrame]:
    """Clean rows for scoring; returns ``(rows, rejects)``.

    Distinct rows (ignoring load date and upload time),
    names normalized, text except notes normalized, numbers written as text
    parsed (blank or junk become null and the row is listed as a reject),
    the label set aside as ``actual`` (1 yes/true/1, 0 no/false/0, else
    null).  Load date and upload time are dropped.
    """
    deduped = dedupe_rows(raw, ignore=ignore, count_col=None)
    ignore_n = {normalized_name(c) for c in ignore}
    named = normalize_names(deduped.drop(*[c for c in deduped.columns if normalized_name(c) in ignore_n]))
    label_n = normalized_name(label)
    text_n = {normalized_name(c) for c in numeric_text}
    strings = {f.name for f in named.schema.fields if isinstance(f.dataType, StringType)}
    doubles = {f.name for f in named.schema.fields if f.dataType.simpleString() in ("double", "float")}
    cols, bad = [], []
    for c in named.columns:
        if c == label_n:
            continue
        if c in text_n and c in strings:
            cols.append(parse_decimal(c).alias(c))
            bad.append(F.when(F.col(c).isNotNull() & (is_blank(c) | ~is_decimal(c)), F.lit(f"{c} is not a number")))
        elif c in strings and c != settings.NOTES:
            cols.append(normalize_text(c).alias(c))
        elif c in doubles:
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    actual = label_or_null(F.col(label_n)) if label_n in named.columns else F.lit(None).cast("int")
    reasons = F.filter(F.array(*bad), lambda x: x.isNotNull()) if bad else F.array().cast("array<string>")
    out = named.select(*cols, actual.alias("actual"), reasons.alias("_reasons"))
    rows = out.drop("_reasons")
    rejects = out.where(F.size("_reasons") > 0).withColumn("reason", F.array_join("_reasons", "; ")).drop("_reasons")
    return rows, rejects


def score(rows: DataFrame, scorer: LinearScorer, threshold: float) -> DataFrame:
    """Add probability and the 0/1 prediction."""
    prob = scorer.probability()
    return rows.withColumn("probability", prob).withColumn("predicted", predicted(F.col("probability"), threshold))


def score_with_model(rows: DataFrame, model: PipelineModel, threshold: float) -> DataFrame:
    """Add the trained model's probability of churn and the 0/1 prediction."""
    scored = model.transform(rows).withColumn("_churn", vector_to_array("probability")[1])
    return scored.select(*rows.columns, F.col("_churn").alias("probability")).withColumn(
        "predicted", predicted(F.col("probability"), threshold))


def prediction_log(scored: DataFrame, alias: str | Column = "Production", threshold: float | None = None,
                   extra=()) -> DataFrame:
    """Project scored rows to the log shape: key, alias, probability, 0/1 prediction, actual."""
    threshold = settings.DEFAULTS.monitor.scoring_threshold if threshold is None else threshold
    name = F.lit(alias) if isinstance(alias, str) else alias
    actual = F.col("actual") if "actual" in scored.columns else F.lit(None).cast("int")
    return scored.select(*extra, "customerid", name.alias("model_name"), F.col("probability"),
                         predicted(F.col("probability"), threshold).alias("predicted"), actual.cast("int").alias("actual"))
