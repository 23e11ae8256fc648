"""Feature selection and the seeded, partition-independent train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark import settings
from churnspark.settings import DEFAULTS

TWO_32 = 4294967296


def split_hash(key: str = settings.KEY, seed: int | None = None):
    """First 8 hex digits of md5('{seed}:' + key) as an unsigned 32-bit integer."""
    seed = DEFAULTS.split.seed if seed is None else seed
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10).cast("long")


def assign_split(df: DataFrame, key: str = settings.KEY, test_share: float | None = None,
                 seed: int | None = None) -> DataFrame:
    """Add ``split``: 'test' when the key's hash falls under test_share * 2^32, else 'train'.

    Rows with equal keys land on the same side, and the result depends on
    neither partitioning nor row order.
    """
    test_share = DEFAULTS.split.test_share if test_share is None else test_share
    return df.withColumn("split", F.when(split_hash(key, seed) < F.lit(test_share * TWO_32), "test")
                         .otherwise("train"))


def feature_names(df: DataFrame, key: str = settings.KEY, label: str = settings.LABEL,
                  drop=(settings.LOAD_DATE, settings.JOB, settings.UPLOAD_TIME, "split")) -> list[str]:
    return sorted(c for c in df.columns if c not in (key, label, *drop))


def select_features(df: DataFrame, key: str = settings.KEY, label: str = settings.LABEL) -> DataFrame:
    """Key, label and the feature columns (load metadata dropped), with the sorted feature list."""
    names = feature_names(df, key, label)
    return df.select(key, label, F.array(*[F.lit(n) for n in names]).alias("feature_names"),
                     *[c for c in df.columns if c in names])
