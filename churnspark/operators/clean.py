"""Cleaning operators: names, text, numeric coercion, labels, duplicates and missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType
from pyspark.sql.window import Window

from churnspark import settings
from churnspark.functions.text import (is_blank, is_decimal, nan_to_null, normalize_text,
                                        normalized_name, parse_decimal, yes_label)


class NameCollision(ValueError):
    """Two column names normalize to the same name."""


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def find(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose normalized name equals ``name`` normalized."""
    target = normalized_name(name)
    for c in df.columns:
        if normalized_name(c) == target:
            return c
    return None


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column: spaces become '_', then lower case; fail on collisions."""
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise NameCollision(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def name_table(names: DataFrame) -> DataFrame:
    """(source, name) -> normalized name and whether another name of the source collides with it."""
    normalized = names.distinct().withColumn(
        "normalized", F.lower(F.translate("name", " ", "_")))
    w = Window.partitionBy("source", "normalized")
    return normalized.withColumn("collision", F.count("*").over(w) > 1)


def normalize_strings(df: DataFrame, trim: bool = False, exclude=("notes",)) -> DataFrame:
    """Normalize every text column except ``exclude`` (compared case-insensitively)."""
    skip = {normalized_name(c) for c in exclude}
    text = set(string_columns(df))
    return df.select(*[
        normalize_text(c, trim=trim).alias(c) if c in text and normalized_name(c) not in skip else F.col(c)
        for c in df.columns])


def drop_request_columns(requests: DataFrame, table_columns: list[str]) -> DataFrame:
    """Per request: the table columns kept after its ``drop_cols``, and the requested names matching none.

    Names are compared normalized on both sides.  ``strict_ok`` is false when
    some requested name is unknown (the strict form fails, the lenient form
    ignores it).
    """
    cols = F.array(*[F.lit(normalized_name(c)) for c in table_columns])
    wanted = F.transform(F.coalesce(F.col("drop_cols"), F.array().cast("array<string>")),
                         lambda x: F.lower(F.translate(x, " ", "_")))
    return (requests
            .withColumn("_drop", wanted)
            .select("request_id",
                    F.filter(cols, lambda c: ~F.array_contains(F.col("_drop"), c)).alias("kept"),
                    F.array_sort(F.array_distinct(F.filter(F.col("_drop"), lambda x: ~F.array_contains(cols, x))))
                    .alias("unknown"))
            .withColumn("strict_ok", F.size("unknown") == 0))


def drop_columns(df: DataFrame, names: list[str], strict: bool = True) -> DataFrame:
    """Drop columns by normalized name; unknown names fail when ``strict``."""
    present = {normalized_name(c): c for c in df.columns}
    wanted = [normalized_name(n) for n in names or []]
    unknown = sorted({n for n in wanted if n not in present})
    if strict and unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*[present[n] for n in wanted if n in present])


def coerce_numeric(df: DataFrame, column: str = "TotalCharges", output: str | None = None):
    """Turn a numeric text column into double.

    Rows whose value is blank (empty or white space) are removed; null stays
    null; a value that is not a decimal number is not kept but returned in
    the quarantine frame with a reason.  Returns ``(rows, quarantine)``.
    """
    output = output or normalized_name(column)
    raw = F.col(column)
    blank = is_blank(raw)
    junk = raw.isNotNull() & ~F.coalesce(blank, F.lit(False)) & ~is_decimal(raw)
    kept = df.where(~F.coalesce(blank, F.lit(False)) & ~junk)
    cols = [parse_decimal(raw).alias(output) if c == column else F.col(c) for c in df.columns]
    rows = kept.select(*cols)
    quarantine = (df.where(junk)
                  .withColumn("reason", F.concat(F.lit(f"{column} is not a number: "), raw)))
    return rows, quarantine


def binarize_target(df: DataFrame, column: str = "Churn", output: str = "churn") -> DataFrame:
    """1 when the normalized label (spaces to '_', lower case) is 'yes', else 0, null included."""
    value = F.coalesce((normalize_text(column) == F.lit("yes")).cast("int"), F.lit(0))
    return df.select(*[value.alias(output) if c == column else F.col(c) for c in df.columns])


def dedupe_rows(df: DataFrame, ignore=("date", "uploaded_at"), date_col: str = "date",
                count_col: str | None = "copies") -> DataFrame:
    """One row per distinct combination of the data columns, with the earliest load date.

    Grouping treats nulls as equal and NaN as equal to NaN.  The aggregate is
    combined map-side, so a heavily repeated row costs one partial row per
    task before the shuffle.
    """
    ignore_set = {c.lower() for c in ignore}
    keys = [c for c in df.columns if c.lower() not in ignore_set]
    if date_col not in df.columns:
        date_col = None
    aggs = [F.min(date_col).alias(date_col)] if date_col else []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    if not aggs:
        return df.select(*keys).distinct()
    out = df.groupBy(*keys).agg(*aggs)
    order = [c for c in df.columns if c.lower() not in ignore_set or c == date_col]
    return out.select(*order, *([count_col] if count_col else []))


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows without null (or NaN) in the considered columns (default: all)."""
    return df.na.drop(how="any", subset=subset)


def clean_uploads(raw: DataFrame, label: str = "Churn", charges: str = "TotalCharges",
                  keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Clean uploaded customer rows into the training table.

    Steps: rows equal in every column except the load date count once and keep
    their earliest date; then ``clean_rows``.  Returns ``(clean, quarantine)``.
    """
    deduped = dedupe_rows(raw, ignore=(settings.LOAD_DATE,), count_col=None)
    return clean_rows(deduped, label, charges, keep)


def clean_rows(rows: DataFrame, label: str = "Churn", charges: str = "TotalCharges",
               keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """Row-level cleaning (usable on a stream): names, text, charges, label, NaN.

    Names are normalized (fails on collisions); every text column except
    notes is normalized without trimming; blank charges remove the row, other
    charges become double and junk goes to the quarantine with a reason; the
    label becomes 1 for a trimmed, case-free 'yes', else 0; NaN becomes null.
    Upload time is dropped unless listed in ``keep``.
    """
    keep_norm = {normalized_name(k) for k in keep}
    named = normalize_names(rows)
    charges_n, label_n = normalized_name(charges), normalized_name(label)
    text = set(string_columns(named))
    doubles = {f.name for f in named.schema.fields if f.dataType.simpleString() in ("double", "float")}
    raw_charges = F.col(charges_n)
    blank = F.coalesce(is_blank(raw_charges), F.lit(False))
    junk = raw_charges.isNotNull() & ~blank & ~is_decimal(raw_charges)
    out_cols = []
    for c in named.columns:
        if c == settings.UPLOAD_TIME and c not in keep_norm:
            continue
        if c == charges_n:
            out_cols.append(parse_decimal(raw_charges).alias(c))
        elif c == label_n:
            out_cols.append(yes_label(c).alias(label_n))
        elif c in text and c != settings.NOTES:
            out_cols.append(normalize_text(c).alias(c))
        elif c in doubles:
            out_cols.append(nan_to_null(c).alias(c))
        else:
            out_cols.append(F.col(c))
    flagged = named.withColumn("_blank", blank).withColumn("_junk", junk)
    clean = flagged.where(~F.col("_blank") & ~F.col("_junk")).select(*out_cols)
    quarantine = (flagged.where(F.col("_junk"))
                  .select(*[F.col(c) for c in named.columns],
                          F.concat(F.lit(f"{charges_n} is not a number: "), raw_charges).alias("reason")))
    return clean, quarantine
