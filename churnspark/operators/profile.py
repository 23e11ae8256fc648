"""Profiling: summary statistics, missing counts, per-job counts, quality per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from churnspark.functions.text import nan_to_null
from churnspark.operators.clean import numeric_columns, string_columns
from churnspark.operators.ranks import exact_quantiles


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _value(df: DataFrame, c: str):
    """Column as double with NaN read as missing."""
    v = F.col(c).cast("double")
    return nan_to_null(v) if _is_floating(df, c) else v


def long_values(df: DataFrame, columns, keys=()) -> DataFrame:
    """Unpivot ``columns`` into (keys..., column, value double), NaN as null."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _value(df, c).alias("value")) for c in columns])).alias("_kv")
    ).select(*keys, "_kv.column", "_kv.value")


def describe(df: DataFrame, columns=None) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    Nulls and NaN are ignored.  The moments come from one aggregate over the
    table; quartiles from exact order statistics (see ``exact_quantiles``).
    """
    columns = list(columns or numeric_columns(df))
    aggs = []
    for c in columns:
        v = _value(df, c)
        aggs += [F.count(v), F.avg(v), F.stddev_samp(v), F.min(v), F.max(v)]
    row = df.agg(*aggs)
    stats = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.col(row.columns[5 * i]).alias("count"),
                 F.col(row.columns[5 * i + 1]).alias("mean"),
                 F.col(row.columns[5 * i + 2]).alias("std"),
                 F.col(row.columns[5 * i + 3]).alias("min"),
                 F.col(row.columns[5 * i + 4]).alias("max")) for i, c in enumerate(columns)])).alias("s")
    ).select("s.*")
    quarts = exact_quantiles(long_values(df, columns), ["column"], "value", [0.25, 0.5, 0.75],
                             few_keys=True, prefix="p").select(
        "column", F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75"))
    return (stats.join(F.broadcast(quarts), "column", "left")
            .select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def null_counts(df: DataFrame, nan_columns=None) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns) and the table's row count."""
    nan_columns = set(nan_columns if nan_columns is not None else
                      [c for c in df.columns if _is_floating(df, c)])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        miss = F.col(c).isNull() | F.isnan(c) if c in nan_columns else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"), F.col("_rows").alias("rows"))
        for i, c in enumerate(df.columns)])).alias("s")).select("s.*")


def job_row_counts(df: DataFrame, job_col: str = "job_id", date_col: str = "date") -> DataFrame:
    """Rows, distinct rows (ignoring the load date), loads and first/last load date per job."""
    data_cols = [c for c in df.columns if c != date_col]
    job = F.lower(F.col(job_col)).alias("job_id")
    # distinct rows: collapse copies first (map-side), then count per job
    distinct = (df.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy(F.lower(F.col(job_col)).alias("job_id"))
                .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    dates = df.groupBy(job).agg(F.count_distinct(date_col).alias("loads"),
                                F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
    return distinct.join(dates, "job_id").select(
        "job_id", "rows", "distinct_rows", "loads", "first_date", "last_date")


def column_quality(df: DataFrame, side_col: str = "side", reference: str = "reference",
                   current: str = "current") -> DataFrame:
    """Per side and column: rows, missing, distinct, commonest value and, for text, new/vanished values."""
    columns = [c for c in df.columns if c != side_col]
    text = set(string_columns(df))
    cells = df.select(side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text).alias("is_text")) for c in columns])).alias("kv")
    ).select(side_col, "kv.*")
    counts = cells.groupBy(side_col, "column", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy(side_col, "column", "is_text").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct"),
        F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), F.col("value")))).alias("_top"))
    ref = counts.where((F.col(side_col) == reference) & F.col("value").isNotNull() & F.col("is_text")) \
        .select("column", "value").withColumn("_in_ref", F.lit(True))
    cur = counts.where((F.col(side_col) == current) & F.col("value").isNotNull() & F.col("is_text")) \
        .select("column", "value").withColumn("_in_cur", F.lit(True))
    both = ref.join(cur, ["column", "value"], "full_outer").groupBy("column").agg(
        F.count_if(F.col("_in_cur") & F.col("_in_ref").isNull()).alias("new_values"),
        F.count_if(F.col("_in_ref") & F.col("_in_cur").isNull()).alias("vanished_values"))
    out = per_col.join(both, "column", "left").select(
        F.col(side_col).alias("side"), "column", "rows", "missing",
        (F.col("missing") / F.col("rows")).alias("missing_share"),
        "distinct", F.col("_top.value").alias("top_value"),
        (-F.col("_top.col1") / F.col("rows")).alias("top_share"),
        F.when((F.col(side_col) == current) & F.col("is_text"),
               F.coalesce("new_values", F.lit(0))).alias("new_values"),
        F.when((F.col(side_col) == current) & F.col("is_text"),
               F.coalesce("vanished_values", F.lit(0))).alias("vanished_values"))
    return out


def dataset_quality(df: DataFrame, side_col: str = "side") -> DataFrame:
    """Per side: rows, columns, missing cells, rows with missing values, empty/constant columns, duplicates."""
    columns = [c for c in df.columns if c != side_col]
    n_missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    rows = (df.groupBy(side_col, *columns).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_miss", n_missing)
            .groupBy(side_col).agg(
                F.sum("_n").alias("rows"),
                F.sum(F.col("_miss") * F.col("_n")).alias("missing_cells"),
                F.sum(F.when(F.col("_miss") > 0, F.col("_n")).otherwise(0)).alias("rows_with_missing"),
                F.count(F.lit(1)).alias("_distinct")))
    cells = df.select(side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("kv")).select(side_col, "kv.*")
    cols = (cells.where(F.col("value").isNotNull()).distinct()
            .groupBy(side_col, "column").agg(F.count(F.lit(1)).alias("_d"))
            .groupBy(side_col).agg(F.count_if(F.col("_d") == 1).alias("constant_columns"),
                                   F.count(F.lit(1)).alias("_nonempty")))
    cols = cols.withColumn("empty_columns", F.lit(len(columns)) - F.col("_nonempty"))
    return rows.join(cols, side_col).select(
        F.col(side_col).alias("side"), "rows", F.lit(len(columns)).cast("long").alias("columns"),
        "missing_cells", "rows_with_missing", "empty_columns", "constant_columns",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"))


def approx_quantiles(values: DataFrame, probs, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles per column of a long (column, value) frame; rank error about 1/accuracy."""
    v = F.col("value")
    ok = values.where(v.isNotNull() & ~F.isnan(v))
    res = ok.groupBy("column").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    return res.select("column", F.posexplode("_q").alias("_i", "value"), "n").select(
        "column", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "value", "n")
