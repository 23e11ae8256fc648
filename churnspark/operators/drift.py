"""Distribution drift between a reference and a current period, per column.

All tests start from one table of value counts per (group, column, value)
with a reference and a current count -- a single map-side-combined
aggregate over the unpivoted cells, however many columns and groups are
tested.  Category tests (chi-square, z, Jensen-Shannon) are sums over
those counts; the order-based tests (Kolmogorov-Smirnov, Wasserstein) read
running totals over the sorted values (``ranks.running_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnspark.functions.stats import chi2_p, ks_p, normal_p
from churnspark.operators.ranks import running_totals
from churnspark.session import reliable_checkpoint
from churnspark.settings import DEFAULTS

REF, CUR = "reference", "current"


def cells(df: DataFrame, columns, side_col: str = "side", keys=()) -> DataFrame:
    """Unpivot ``columns`` into (keys, side, column, is_num, d, s); numeric values in d, text in s."""
    keys = list(keys)
    num = {c for c in columns if isinstance(df.schema[c].dataType, NumericType)}
    return df.select(*keys, side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(c in num).alias("is_num"),
                 (F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) if c in num
                  else F.lit(None).cast("double")).alias("d"),
                 (F.lit(None).cast("string") if c in num else F.col(c).cast("string")).alias("s"))
        for c in columns])).alias("kv")).select(*keys, F.col(side_col).alias("side"), "kv.*")


def value_counts(c: DataFrame, keys=()) -> DataFrame:
    """(keys, column, is_num, d, s) -> n_ref, n_cur; nulls dropped, repeats collapsed map-side."""
    keys = list(keys)
    present = c.where(F.col("d").isNotNull() | F.col("s").isNotNull())
    return present.groupBy(*keys, "column", "is_num", "d", "s").agg(
        F.count_if(F.col("side") == REF).alias("n_ref"), F.count_if(F.col("side") == CUR).alias("n_cur"))


def side_rows(df: DataFrame, side_col: str = "side", keys=()) -> DataFrame:
    """Rows per group on each side (the sample sizes that choose the test)."""
    keys = list(keys)
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(F.count_if(F.col(side_col) == REF).alias("rows_ref"),
                       F.count_if(F.col(side_col) == CUR).alias("rows_cur"))


def _join(a: DataFrame, b: DataFrame, on, few_keys: bool) -> DataFrame:
    return a.join(F.broadcast(b) if few_keys else b, on, "left")


def drift_statistics(counts: DataFrame, keys=(), few_keys: bool = True) -> DataFrame:
    """Every test's statistic per (keys, column) from the value counts.

    Columns: n_ref, n_cur, distinct_ref, distinct_all, ref_std,
    ks_statistic, ks_p_value, wasserstein, chi_statistic, chi_df, chi_p_value,
    z, z_p_value, jensen_shannon.
    """
    keys = list(keys)
    kc = [*keys, "column"]
    col = counts.groupBy(*kc, "is_num").agg(
        F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"),
        F.count_if(F.col("n_ref") > 0).alias("distinct_ref"), F.count(F.lit(1)).alias("distinct_all"),
        F.count_if((F.col("n_ref") == 0) & (F.col("n_cur") > 0)).alias("_new"),
        F.min(F.struct("d", "s")).alias("_smallest"),
        # population std of the reference values, from weighted moments
        F.try_divide(F.sum(F.col("n_ref") * F.col("d")), F.sum("n_ref")).alias("_mean_ref"),
        F.try_divide(F.sum(F.col("n_ref") * F.col("d") * F.col("d")), F.sum("n_ref")).alias("_sq_ref"))
    col = col.withColumn("ref_std", F.sqrt(F.greatest(F.col("_sq_ref") - F.col("_mean_ref") ** 2, F.lit(0.0))))
    per = _join(counts, col.select(*kc, "n_ref", "n_cur", "_smallest").withColumnRenamed("n_ref", "tot_ref")
                .withColumnRenamed("n_cur", "tot_cur"), kc, few_keys)
    pr, pc = F.try_divide("n_ref", "tot_ref"), F.try_divide("n_cur", "tot_cur")
    m = (pr + pc) / 2
    exp = pr * F.col("tot_cur")
    is_smallest = F.col("d").eqNullSafe(F.col("_smallest.d")) & F.col("s").eqNullSafe(F.col("_smallest.s"))
    cat = per.groupBy(*kc).agg(
        F.sum(F.when(F.col("n_ref") > 0, F.try_divide((F.col("n_cur") - exp) ** 2, exp))).alias("chi_statistic"),
        F.sum(F.when(pr > 0, pr * F.ln(pr / m)).otherwise(0.0)).alias("_kl_p"),
        F.sum(F.when(pc > 0, pc * F.ln(pc / m)).otherwise(0.0)).alias("_kl_q"),
        F.sum(F.when(is_smallest, F.col("n_ref"))).alias("_x_ref"),
        F.sum(F.when(is_smallest, F.col("n_cur"))).alias("_x_cur"))
    numeric = counts.where(F.col("is_num"))
    ecdf = running_totals(numeric.select(*kc, "d", "n_ref", "n_cur"), kc, "d", ["n_ref", "n_cur"],
                          few_keys=few_keys)
    gap = F.abs(F.try_divide("cum_n_ref", "total_n_ref") - F.try_divide("cum_n_cur", "total_n_cur"))
    order = ecdf.groupBy(*kc).agg(
        F.max(gap).alias("ks_statistic"),
        F.sum(gap * F.coalesce(F.col("next_value") - F.col("d"), F.lit(0.0))).alias("_area"))
    out = _join(_join(col, cat, kc, few_keys), order, kc, few_keys)
    n_ref, n_cur = F.col("n_ref"), F.col("n_cur")
    pooled = (F.col("_x_ref") + F.col("_x_cur")) / (n_ref + n_cur)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n_ref) + F.try_divide(F.lit(1), n_cur)))
    z = F.when((n_ref > 0) & (n_cur > 0) & (se > 0), F.try_divide(F.try_divide("_x_ref", n_ref) - F.try_divide("_x_cur", n_cur), se))
    both_one = (F.col("distinct_all") == 1) & (n_ref > 0) & (n_cur > 0)
    ks_ok = (n_ref > 0) & (n_cur > 0)
    return out.select(
        *kc, "is_num", "n_ref", "n_cur", "distinct_ref", "distinct_all", "ref_std",
        F.when(ks_ok, F.col("ks_statistic")).alias("ks_statistic"),
        F.when(ks_ok, ks_p(F.col("ks_statistic"), n_ref.cast("double"), n_cur.cast("double"))).alias("ks_p_value"),
        F.when(ks_ok, F.col("_area") / F.greatest(F.col("ref_std"), F.lit(0.001))).alias("wasserstein"),
        F.when(ks_ok, F.col("chi_statistic")).alias("chi_statistic"),
        (F.col("distinct_ref") - 1).cast("int").alias("chi_df"),
        F.when(~ks_ok, None).when(F.col("_new") > 0, F.lit(0.0))
        .otherwise(chi2_p(F.col("chi_statistic"), (F.col("distinct_ref") - 1).cast("double"))).alias("chi_p_value"),
        z.alias("z"),
        F.when(both_one, F.lit(1.0)).otherwise(normal_p(z)).alias("z_p_value"),
        F.when(ks_ok, F.sqrt(F.greatest(0.5 * F.col("_kl_p") + 0.5 * F.col("_kl_q"), F.lit(0.0))))
        .alias("jensen_shannon"))


def choose_test(stats: DataFrame, rows: DataFrame, keys=(), small: int | None = None,
                p_value: float | None = None, distance: float | None = None) -> DataFrame:
    """Pick each column's test by type, reference size and distinct count; report test, score, drift."""
    small = DEFAULTS.monitor.small_sample_rows if small is None else small
    p_value = DEFAULTS.monitor.p_value if p_value is None else p_value
    distance = DEFAULTS.monitor.distance if distance is None else distance
    keys = list(keys)
    if keys:
        joined = stats.join(F.broadcast(rows), keys)
    else:
        # one row of sample sizes, attached by a constant key
        joined = stats.withColumn("_k", F.lit(1)).join(F.broadcast(rows.withColumn("_k", F.lit(1))), "_k").drop("_k")
    is_small = F.col("rows_ref") <= small
    many = F.col("is_num") & (F.col("distinct_ref") > 5)
    test = (F.when(is_small & many, "ks").when(is_small & (F.col("distinct_ref") > 2), "chi_square")
            .when(is_small, "z").when(many, "wasserstein").otherwise("jensen_shannon"))
    score = (F.when(test == "ks", F.col("ks_p_value")).when(test == "chi_square", F.col("chi_p_value"))
             .when(test == "z", F.col("z_p_value")).when(test == "wasserstein", F.col("wasserstein"))
             .otherwise(F.col("jensen_shannon")))
    drift = (F.when(test == "ks", score <= p_value).when(test.isin("chi_square", "z"), score < p_value)
             .otherwise(score >= distance))
    return joined.select(*keys, "column", test.alias("stattest"), score.alias("score"),
                         F.coalesce(drift, F.lit(False)).alias("drift"))


def column_drift(df: DataFrame, columns, side_col: str = "side", keys=(), few_keys: bool = True) -> DataFrame:
    """Test, score and drift flag per (keys, column) between the reference and current sides."""
    keys = list(keys)
    counts = value_counts(cells(df, columns, side_col, keys), keys)
    rows = reliable_checkpoint(side_rows(df, side_col, keys))
    # a column without any value has no counts, but still a row in the report
    named = rows.select(*keys, F.explode(F.array(*map(F.lit, columns))).alias("column"))
    stats = named.join(drift_statistics(counts, keys, few_keys), [*keys, "column"], "left")
    return choose_test(stats, rows, keys)


def dataset_drift(col_drift: DataFrame, keys=(), share: float | None = None) -> DataFrame:
    """Dataset drift when at least ``share`` of the tested columns drift, with the sorted list of them."""
    share = DEFAULTS.monitor.drift_share if share is None else share
    keys = list(keys)
    grouped = col_drift.groupBy(*keys) if keys else col_drift.groupBy()
    out = grouped.agg(F.count(F.lit(1)).alias("n_columns"), F.count_if("drift").alias("n_drifted"),
                      F.array_sort(F.collect_list(F.when(F.col("drift"), F.col("column")))).alias("drifted_columns"))
    return out.select(*keys, "n_columns", "n_drifted", F.try_divide("n_drifted", "n_columns").alias("share"),
                      F.coalesce(F.try_divide("n_drifted", "n_columns") >= share, F.lit(False)).alias("drift_detected"),
                      "drifted_columns")


def association(df: DataFrame, numeric, categorical, label: str, side_col: str = "side") -> DataFrame:
    """Per side: Pearson correlation of numeric features with the label; Cramer's V for categories."""
    def pearson(name: str):
        """Null, not an error, when either side has no variance."""
        y = F.when(F.col(name).isNotNull(), F.col(label)).cast("double")
        x = F.when(F.col(label).isNotNull(), F.col(name)).cast("double")
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(name)

    num = df.groupBy(side_col).agg(*map(pearson, numeric))
    num_long = num.select(side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit("pearson").alias("method"),
                 F.when(~F.isnan(F.col(c)), F.col(c)).alias("value")) for c in numeric])).alias("kv")
    ).select(F.col(side_col).alias("side"), "kv.*")
    cat_cells = df.select(side_col, F.col(label).cast("string").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("x")) for c in categorical])).alias("kv")
    ).select(F.col(side_col).alias("side"), "_y", "kv.*").where(F.col("x").isNotNull() & F.col("_y").isNotNull())
    table = cat_cells.groupBy("side", "column", "x", "_y").agg(F.count(F.lit(1)).alias("o"))
    rows_t = table.groupBy("side", "column", "x").agg(F.sum("o").alias("rt"))
    cols_t = table.groupBy("side", "column", "_y").agg(F.sum("o").alias("ct"))
    tot = table.groupBy("side", "column").agg(F.sum("o").alias("n"))
    dims = (rows_t.groupBy("side", "column").agg(F.count(F.lit(1)).alias("r"))
            .join(cols_t.groupBy("side", "column").agg(F.count(F.lit(1)).alias("c")), ["side", "column"]))
    # expected counts need every (x, y) cell, observed or not
    cells_all = rows_t.join(cols_t, ["side", "column"]).join(tot, ["side", "column"])
    e = F.col("rt") * F.col("ct") / F.col("n")
    chi = (cells_all.join(table, ["side", "column", "x", "_y"], "left")
           .groupBy("side", "column", "n").agg(F.sum((F.coalesce("o", F.lit(0)) - e) ** 2 / e).alias("chi2")))
    v = chi.join(dims, ["side", "column"]).select(
        "side", "column", F.lit("cramers_v").alias("method"),
        F.when(F.least("r", "c") > 1, F.sqrt(F.col("chi2") / (F.col("n") * (F.least("r", "c") - 1)))).alias("value"))
    return num_long.unionByName(v)
