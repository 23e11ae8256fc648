"""Order statistics without unbounded groups.

Running totals over sorted values are the core of empirical CDFs, exact
quantiles and row numbering.  A plain window ``partitionBy(key).orderBy(v)``
would put every row of a key into one task; instead the values of each key
are first cut into buckets at approximate quantile boundaries, as many as
the largest key needs, totals are taken per bucket, and the
running sum inside a bucket is added to the bucket's offset.  Every window
therefore spans one bucket, and repeated values are collapsed by a
map-side aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnspark.session import reliable_checkpoint

_ALL = "_all_rows"


def _keys_or_constant(df: DataFrame, keys):
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


# About as many distinct values of a key are ordered together.
BUCKET_VALUES = 200_000


def max_values_per_key(counts: DataFrame, keys) -> int:
    """Largest number of rows (distinct values) of any key in a value-count table."""
    keys = list(keys)
    per_key = counts.groupBy(*keys).count() if keys else counts.groupBy().count()
    return per_key.agg(F.max("count")).first()[0] or 0


def running_totals(counts: DataFrame, keys, order_col: str, weights, few_keys: bool = False,
                   bucket_values: int = BUCKET_VALUES) -> DataFrame:
    """Add inclusive running sums of ``weights`` ordered by ``order_col`` within ``keys``.

    ``counts`` holds one row per (keys, order_col) value.  Adds ``cum_<w>``
    (sum over values <= this one), ``total_<w>`` (sum over the key) and
    ``next_value`` (the next larger value of the key, null for the last).
    ``few_keys`` states that the number of distinct keys is bounded by the
    schema (for example one key per column), which lets the small per-key
    tables be broadcast.
    """
    weights = list(weights)
    counts = reliable_checkpoint(counts)
    counts, keys = _keys_or_constant(counts, keys)
    buckets = -(-max_values_per_key(counts, keys) // bucket_values)
    b = counts.withColumn("_bucket", F.lit(0))
    if buckets > 1:
        bounds = counts.groupBy(*keys).agg(F.percentile_approx(
            order_col, [i / buckets for i in range(1, buckets)], max(10_000, 10 * buckets)).alias("_bounds"))
        b = counts.join(F.broadcast(bounds) if few_keys else bounds, keys).withColumn(
            "_bucket", F.size(F.filter("_bounds", lambda x: x < F.col(order_col)))).drop("_bounds")
    per_bucket = b.groupBy(*keys, "_bucket").agg(
        F.min(order_col).alias("_bmin"), *[F.sum(w).alias(f"_bt_{w}") for w in weights])
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    whole = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        *keys, "_bucket",
        F.lead("_bmin").over(wk).alias("_next_bmin"),
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_bt_{w}").over(whole).alias(f"total_{w}") for w in weights])
    if few_keys:
        offsets = F.broadcast(offsets)
    wb = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(offsets, [*keys, "_bucket"]).select(
        *[c for c in counts.columns],
        *[(F.col(f"_off_{w}") + F.sum(w).over(upto)).alias(f"cum_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
        F.coalesce(F.lead(order_col).over(wb), F.col("_next_bmin")).alias("next_value"))
    return out.drop(_ALL) if _ALL in out.columns else out


def exact_quantiles(values: DataFrame, keys, value_col: str, probs, few_keys: bool = False,
                    prefix: str = "q", bucket_values: int = BUCKET_VALUES) -> DataFrame:
    """Quantiles interpolated linearly at position p*(n-1) of the sorted values, per key.

    Nulls and NaN are ignored.  Repeats are first collapsed into a value-count
    table (combined map-side), whose running totals give the values at the
    positions around each quantile.
    Returns one row per key with ``n`` and a column ``{prefix}{i}`` per
    probability (null when the key has no values).
    """
    keys = list(keys)
    v = F.col(value_col)
    counts = values.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("n"))
    ecdf = running_totals(counts, keys, value_col, ["n"], few_keys, bucket_values)
    total = F.col("total_n")
    aggs = [F.max("total_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (total - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("cum_n") > lo, v)).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum_n") > hi, v)).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{i}"))
    grouped = ecdf.groupBy(*keys).agg(*aggs) if keys else ecdf.agg(*aggs)
    return grouped.select(
        *keys, "n",
        *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"{prefix}{i}")
          for i in range(len(probs))])


def ordinal(df: DataFrame, order_cols, name: str = "row_ref") -> DataFrame:
    """Number rows 1..n in the order of ``order_cols`` without a single-partition window.

    The frame is range-sorted, each row gets its partition and position, the
    per-partition sizes (one row per partition) give offsets, and the sorted
    frame is checkpointed so recomputation cannot renumber rows.
    """
    sorted_ = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    sorted_ = reliable_checkpoint(sorted_)
    with_pos = sorted_.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_size").over(
            Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    # one row per partition: a bounded table
    return (with_pos.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_pos") + 1)
            .drop("_mid", "_pid", "_pos", "_off"))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
