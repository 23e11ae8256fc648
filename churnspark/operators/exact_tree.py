"""A greedy decision tree that looks at every value as a place to split, not at bins of values.

Rows stay distributed and carry the number of their node.  Each level counts the labels of every node,
feature and value, and running totals over the sorted values give the Gini impurity of every split.
Only the winning splits, one a node, come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.operators.ranks import running_totals
from churnspark.session import reliable_checkpoint


def as_features(rows: DataFrame, numeric: list[str], categorical: list[str], label: str) -> DataFrame:
    """label, numbers (by name, nulls as 0) and kinds (``column=value``) of every row, beside its own columns."""
    numbers = F.create_map(*(x for c in numeric for x in (F.lit(c), F.coalesce(F.col(c).cast("double"), F.lit(0.0)))))
    kinds = F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), F.col(c)) for c in categorical)).cast("array<string>"))
    return rows.select("*", F.col(label).cast("long").alias("y"), numbers.alias("numbers"), kinds.alias("kinds"))


def _purity(ones: Column, n: Column) -> Column:
    """Rows times (1 - Gini impurity) / 2, up to a constant: the higher, the purer."""
    return (ones * ones + (n - ones) * (n - ones)) / n


def best_splits(rows: DataFrame) -> DataFrame:
    """(node, feature, cut) of the split that lowers the impurity of each node most; nodes without one are missing.

    ``cut`` is null for a kind, else rows above it go right.  Ties go to the first feature and the lowest cut.
    """
    totals = rows.groupBy("node").agg(F.sum("y").alias("all_ones"), F.count(F.lit(1)).alias("all_n"))
    values = (rows.select("node", "y", F.explode("numbers").alias("feature", "value")).groupBy("node", "feature", "value")
              .agg(F.sum("y").alias("ones"), F.count(F.lit(1)).alias("n")))
    below = running_totals(values, ["node", "feature"], "value", ["ones", "n"]).where("next_value is not null").select(
        "node", "feature", ((F.col("value") + F.col("next_value")) / 2).alias("cut"), F.col("cum_ones").alias("ones"), F.col("cum_n").alias("n"))
    kinds = (rows.select("node", "y", F.explode("kinds").alias("feature")).groupBy("node", "feature")
             .agg(F.lit(None).cast("double").alias("cut"), F.sum("y").alias("ones"), F.count(F.lit(1)).alias("n")))
    left, other = F.col("n"), F.col("all_n") - F.col("n")
    gain = (_purity(F.col("ones"), left) + _purity(F.col("all_ones") - F.col("ones"), other)
            - _purity(F.col("all_ones"), F.col("all_n")))
    # one row a node: at most 2 ^ depth
    return (below.union(kinds).join(F.broadcast(totals), "node").where(other > 0).withColumn("gain", gain).where("gain > 1e-9")
            .groupBy("node").agg(F.min(F.struct((-F.col("gain")).alias("order"), "feature", "cut")).alias("best"))
            .select("node", "best.feature", "best.cut"))


def descend(rows: DataFrame, splits: dict[int, tuple[str, float | None]]) -> DataFrame:
    """Rows one level further: node n leads to 2n + 1 and 2n + 2, and stays where it has no split."""
    node = F.col("node")
    for number, (feature, cut) in splits.items():
        right = F.array_contains("kinds", feature) if cut is None else F.coalesce(F.col("numbers")[feature], F.lit(0.0)) > F.lit(cut)
        node = F.when(F.col("node") == number, F.when(right, 2 * number + 2).otherwise(2 * number + 1)).otherwise(node)
    return rows.withColumn("node", node)


def fit_and_score(train: DataFrame, test: DataFrame, depth: int = 5) -> DataFrame:
    """``test`` with probability, the share of label 1 among the training rows of its leaf.

    Both sides come from ``as_features``.  Without training rows the probability is 0.
    """
    train, test = (x.withColumn("node", F.lit(0)) for x in (train.select("y", "numbers", "kinds"), test))
    for _ in range(depth):
        train = reliable_checkpoint(train)
        splits = {r.node: (r.feature, r.cut) for r in best_splits(train).collect()}
        if not splits:
            break
        train, test = descend(train, splits), descend(test, splits)
    leaves = train.groupBy("node").agg(F.avg("y").alias("probability"))
    return test.join(F.broadcast(leaves), "node", "left").withColumn("probability", F.coalesce("probability", F.lit(0.0)))
