"""Row access for display and transport: one job's rows, a preview, JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


class JobNotFound(LookupError):
    """No stored row belongs to the requested job."""


def job_rows(df: DataFrame, job_id: str, job_col: str = "job_id", check: bool = True) -> DataFrame:
    """All rows of one job, ids compared in lower case.  An unknown id raises ``JobNotFound``."""
    rows = df.where(F.lower(F.col(job_col)) == F.lit(job_id.lower()))
    if check and rows.limit(1).count() == 0:
        raise JobNotFound(f"no rows for job {job_id!r}")
    return rows


def preview(df: DataFrame, job_id: str, n: int = 5, first=("customerID", "date")) -> DataFrame:
    """The first ``n`` rows of a job ordered by ``first`` then every other column, nulls first."""
    rows = job_rows(df, job_id, check=False)
    order = [*first, *[c for c in df.columns if c not in first]]
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def json_records(df: DataFrame, carry=()) -> DataFrame:
    """One JSON object per row with every column (nulls and NaN as null, UTC ISO timestamps)."""
    cols = [F.when(~F.isnan(c), F.col(c)).alias(c)
            if isinstance(df.schema[c].dataType, (DoubleType, FloatType)) else F.col(c)
            for c in df.columns]
    opts = {"ignoreNullFields": "false", "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}
    return df.select(*[F.col(c) for c in carry], F.to_json(F.struct(*cols), opts).alias("json"))
