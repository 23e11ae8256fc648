"""Per-job feature preparation: imputation, category encodings and scaling.

Every fitted statistic is computed per upload job (``job_id`` compared in
lower case) with one grouped aggregate, then attached to the rows by a join
on the job key.  Joins rather than windows keep a large job from landing in
one task: the aggregate combines map-side, and adaptive execution splits a
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window

from churnspark.functions.text import nan_to_null, normalize_text
from churnspark.operators.ranks import broadcast_if_small, exact_quantiles
from churnspark.session import reliable_checkpoint

JOB_KEY = "_job"


def with_job_key(df: DataFrame, job_col: str = "job_id") -> DataFrame:
    return df.withColumn(JOB_KEY, F.lower(F.col(job_col)))


def _num(df: DataFrame, c: str):
    v = F.col(c).cast("double")
    return nan_to_null(v) if isinstance(df.schema[c].dataType, (DoubleType, FloatType)) else v


def _long(df: DataFrame, columns) -> DataFrame:
    return df.select(JOB_KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _num(df, c).alias("value")) for c in columns])).alias("kv")
    ).select(JOB_KEY, "kv.*")


def _wide(stats_long: DataFrame, columns, value_cols) -> DataFrame:
    """(job, column, stats...) -> one row per job with ``{stat}__{column}`` columns."""
    return stats_long.groupBy(JOB_KEY).agg(*[
        F.max(F.when(F.col("column") == c, F.col(v))).alias(f"{v}__{c}")
        for c in columns for v in value_cols])


def job_moments(df: DataFrame, columns) -> DataFrame:
    """Per job and column: count, mean, population std, min and max (NaN ignored)."""
    aggs = []
    for c in columns:
        v = _num(df, c)
        aggs += [F.avg(v).alias(f"mean__{c}"), F.stddev_pop(v).alias(f"std__{c}"),
                 F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}")]
    return df.groupBy(JOB_KEY).agg(*aggs)


def job_quantiles(df: DataFrame, columns, probs, names) -> DataFrame:
    q = exact_quantiles(_long(df, columns), [JOB_KEY, "column"], "value", probs)
    q = q.select(JOB_KEY, "column", *[F.col(f"q{i}").alias(n) for i, n in enumerate(names)])
    return _wide(q, columns, names)


def _with_job_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """``df`` with its job's row of ``stats``; rows stay where they are unless there are very many jobs."""
    return df.join(broadcast_if_small(reliable_checkpoint(stats)), JOB_KEY, "left")


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def impute_mean(df: DataFrame, columns) -> DataFrame:
    """Numeric columns become double; null and NaN take their job's mean."""
    df = with_job_key(df)
    stats = job_moments(df, columns)
    joined = _with_job_stats(df, stats)
    out = _replace(joined, {c: F.coalesce(_num(joined, c), F.col(f"mean__{c}")) for c in columns})
    return out.select(*[c for c in df.columns if c != JOB_KEY])


def impute_median(df: DataFrame, columns) -> DataFrame:
    """Numeric columns become double; null and NaN take their job's interpolated median."""
    df = with_job_key(df)
    stats = job_quantiles(df, columns, [0.5], ["median"])
    joined = _with_job_stats(df, stats)
    out = _replace(joined, {c: F.coalesce(_num(joined, c), F.col(f"median__{c}")) for c in columns})
    return out.select(*[c for c in df.columns if c != JOB_KEY])


def impute_mode(df: DataFrame, columns) -> DataFrame:
    """Nulls (and NaN) take the commonest value of their job; ties go to the smallest value."""
    df = with_job_key(df)
    floating = {c for c in columns if isinstance(df.schema[c].dataType, (DoubleType, FloatType))}
    text = {c for c in columns if df.schema[c].dataType.simpleString() == "string"}
    cells = df.select(JOB_KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 (F.col(c) if c in text else F.lit(None).cast("string")).alias("s"),
                 (F.lit(None).cast("double") if c in text else _num(df, c)).alias("d"))
        for c in columns])).alias("kv")).select(JOB_KEY, "kv.*")
    counts = (cells.where(F.col("s").isNotNull() | F.col("d").isNotNull())
              .groupBy(JOB_KEY, "column", "s", "d").agg(F.count(F.lit(1)).alias("n")))
    modes = counts.groupBy(JOB_KEY, "column").agg(
        F.min(F.struct(-F.col("n"), F.col("d"), F.col("s"))).alias("m"))
    wide = modes.groupBy(JOB_KEY).agg(*[
        F.max(F.when(F.col("column") == c, F.col("m.s" if c in text else "m.d"))).alias(f"mode__{c}")
        for c in columns])
    joined = _with_job_stats(df, wide)
    exprs = {}
    for c in columns:
        current = _num(joined, c).cast(df.schema[c].dataType) if c in floating else F.col(c)
        exprs[c] = F.coalesce(current, F.col(f"mode__{c}").cast(df.schema[c].dataType))
    return _replace(joined, exprs).select(*[c for c in df.columns if c != JOB_KEY])


def impute_constant(df: DataFrame, text_value: str = "missing", number_value=0) -> DataFrame:
    """Text nulls become ``text_value``; numeric nulls and NaN become ``number_value``."""
    return df.na.fill(text_value).na.fill(number_value)


def scale(df: DataFrame, columns, method: str = "standard") -> DataFrame:
    """Scale numeric columns per job: standard (population std), minmax or robust (IQR).

    A zero deviation gives 0 (standard); a zero range gives 0 (minmax) or is
    read as 1 (robust).  Null and NaN stay null.  Columns become double.
    """
    df = with_job_key(df)
    if method == "robust":
        stats = job_quantiles(df, columns, [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    elif method in ("standard", "minmax"):
        stats = job_moments(df, columns)
    else:
        raise ValueError(f"unknown scaling {method!r}")
    joined = _with_job_stats(df, stats)
    exprs = {}
    for c in columns:
        x = _num(joined, c)
        if method == "standard":
            sd = F.col(f"std__{c}")
            exprs[c] = F.when(x.isNull(), None).when(sd == 0, F.lit(0.0)).otherwise((x - F.col(f"mean__{c}")) / sd)
        elif method == "minmax":
            rng = F.col(f"max__{c}") - F.col(f"min__{c}")
            exprs[c] = F.when(x.isNull(), None).when(rng == 0, F.lit(0.0)).otherwise((x - F.col(f"min__{c}")) / rng)
        else:
            iqr = F.col(f"q75__{c}") - F.col(f"q25__{c}")
            exprs[c] = (x - F.col(f"median__{c}")) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return _replace(joined, exprs).select(*[c for c in df.columns if c != JOB_KEY])


def normalized_categories(df: DataFrame, columns, trim: bool = False) -> DataFrame:
    return _replace(df, {c: normalize_text(c, trim=trim) for c in columns})


def _vocab_maps(df: DataFrame, columns, value_expr_name: str) -> DataFrame:
    """Per job: one map per column from category to ``value_expr_name``."""
    return df.groupBy(JOB_KEY).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("column") == c, F.struct("value", value_expr_name))))
        .alias(f"map__{c}") for c in columns])


def encode_label(df: DataFrame, columns) -> DataFrame:
    """Each category becomes its 0-based rank among the job's sorted categories; null gets k.

    Categories are normalized (spaces to '_', lower case) first; output
    columns carry the lower-cased names.  The per-job vocabularies are small
    (one entry per category), so the rank window spans one vocabulary.
    """
    df = with_job_key(normalized_categories(df, columns))
    vocab = (df.select(JOB_KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("kv"))
        .select(JOB_KEY, "kv.*").where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy(JOB_KEY, "column").orderBy("value")
    vocab = vocab.withColumn("code", (F.dense_rank().over(w) - 1).cast("int"))
    sizes = vocab.groupBy(JOB_KEY).agg(*[
        F.count_if(F.col("column") == c).cast("int").alias(f"k__{c}") for c in columns])
    maps = _vocab_maps(vocab, columns, "code").join(sizes, JOB_KEY)
    joined = df.join(maps, JOB_KEY, "left")
    exprs = {c: F.coalesce(F.element_at(F.col(f"map__{c}"), F.col(c)), F.col(f"k__{c}"), F.lit(0)) for c in columns}
    out = joined.select(*[exprs[c].alias(c.lower()) if c in exprs else F.col(c)
                          for c in df.columns if c != JOB_KEY])
    return out


def encode_target(df: DataFrame, columns, label_col: str = "Churn") -> DataFrame:
    """Each category (null its own category) becomes the job's mean 0/1 label for it, unsmoothed."""
    df = with_job_key(normalized_categories(df, columns))
    label = F.coalesce((normalize_text(label_col) == F.lit("yes")).cast("double"), F.lit(0.0))
    df = df.withColumn("_label", label)
    cells = df.select(JOB_KEY, "_label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("kv")
    ).select(JOB_KEY, "_label", "kv.*")
    means = cells.groupBy(JOB_KEY, "column", "value").agg(F.avg("_label").alias("mean"))
    maps = _vocab_maps(means.where(F.col("value").isNotNull()), columns, "mean")
    nulls = means.where(F.col("value").isNull()).groupBy(JOB_KEY).agg(*[
        F.max(F.when(F.col("column") == c, F.col("mean"))).alias(f"null__{c}") for c in columns])
    joined = df.join(maps, JOB_KEY, "left").join(nulls, JOB_KEY, "left")
    exprs = {c: F.when(F.col(c).isNull(), F.col(f"null__{c}"))
             .otherwise(F.element_at(F.col(f"map__{c}"), F.col(c))) for c in columns}
    return joined.select(*[exprs[c].alias(c.lower()) if c in exprs else F.col(c)
                           for c in df.columns if c not in (JOB_KEY, "_label")])


def encode_multiclass_target(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Codes 0..k-1 of the normalized (trimmed) target in sorted order per job; null rows removed."""
    output = output or column.lower()
    df = with_job_key(df).withColumn(output, normalize_text(column, trim=True)).where(F.col(output).isNotNull())
    vocab = df.select(JOB_KEY, F.col(output).alias("value")).distinct()
    w = Window.partitionBy(JOB_KEY).orderBy("value")
    vocab = vocab.withColumn("code", (F.dense_rank().over(w) - 1).cast("int")) \
        .withColumn("classes", F.count(F.lit(1)).over(Window.partitionBy(JOB_KEY)).cast("int"))
    out = df.join(vocab, (df[JOB_KEY] == vocab[JOB_KEY]) & (df[output] == vocab["value"]), "left")
    return out.select(*[df[c] for c in df.columns if c != JOB_KEY], "code", "classes")


def encode_binary_target(df: DataFrame, column: str = "Churn", output: str = "label",
                         positives=("yes", "true", "1")) -> DataFrame:
    """1 for a positive value (trimmed, any case), else 0; rows with a null target are removed."""
    from churnspark.functions.text import strip_space
    value = F.lower(strip_space(column)).isin(*positives).cast("int")
    out = df.where(F.col(column).isNotNull())
    return out.select(*[value.alias(output) if c == column else F.col(c) for c in df.columns])


def onehot_long(df: DataFrame, columns, ref_col: str = "row_ref") -> DataFrame:
    """Long one-hot indicators: one row per (row, column=value) over the table's vocabulary.

    ``df`` must already carry ``ref_col``.  The vocabulary is every distinct
    non-null value per column; each row gets every indicator of every
    column, 1 where it holds that value.
    """
    cells = df.select(ref_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("kv")
    ).select(ref_col, "kv.*")
    vocab = cells.where(F.col("value").isNotNull()).select("column", F.col("value").alias("category")).distinct()
    vocab = broadcast_if_small(vocab)
    return cells.join(vocab, "column").select(
        ref_col, F.concat(F.lower(F.col("column")), F.lit("_"), F.col("category")).alias("indicator"),
        F.coalesce((F.col("value") == F.col("category")).cast("int"), F.lit(0)).alias("value"))
