"""Classification metrics as aggregates: confusion counts, accuracy, precision, recall, F1 of class 1."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, keys=(), predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """n, tp, fp, fn, tn per key (class 1 positive); rows with a null side are ignored."""
    p, a = F.col(predicted), F.col(actual)
    labelled = df.where(p.isNotNull() & a.isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count_if((p == 1) & (a == 1)).alias("tp"), F.count_if((p == 1) & (a != 1)).alias("fp"),
            F.count_if((p != 1) & (a == 1)).alias("fn"), F.count_if((p != 1) & (a != 1)).alias("tn")]
    keys = list(keys)
    return labelled.groupBy(*keys).agg(*aggs) if keys else labelled.agg(*aggs)


def with_scores(counts: DataFrame, digits: int | None = None) -> DataFrame:
    """Add accuracy_score, precision_score, recall_score and f1_score (0 on zero denominators).

    With ``digits`` the scores are rounded half-even.
    """
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    scores = {
        "accuracy_score": _ratio(tp + tn, n),
        "precision_score": _ratio(tp, tp + fp),
        "recall_score": _ratio(tp, tp + fn),
        "f1_score": _ratio(2 * tp, 2 * tp + fp + fn),
    }
    if digits is not None:
        scores = {k: F.bround(v, digits) for k, v in scores.items()}
    return counts.select("*", *[v.alias(k) for k, v in scores.items()])


def classification_metrics(df: DataFrame, keys=(), predicted: str = "predicted", actual: str = "actual",
                           digits: int | None = None) -> DataFrame:
    return with_scores(confusion(df, keys, predicted, actual), digits)


def accuracy(df: DataFrame, keys=(), predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """Share of labelled rows where prediction equals outcome, and the sample count."""
    p, a = F.col(predicted), F.col(actual)
    labelled = df.where(p.isNotNull() & a.isNotNull())
    return labelled.groupBy(*keys).agg(F.avg((p == a).cast("double")).alias("accuracy"),
                                       F.count(F.lit(1)).alias("sample_count"))


def f1_from(precision: float, recall: float) -> float:
    return 0.0 if precision + recall == 0 else 2 * precision * recall / (precision + recall)


def bround_py(x: float, digits: int = 4) -> float:
    """Half-even rounding in Python, matching ``F.bround``."""
    return round(x, digits) if math.isfinite(x) else x
