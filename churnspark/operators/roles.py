"""Column roles of customer tables, derived from the schema rather than hard-coded lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from churnspark import settings
from churnspark.functions.text import normalized_name

# Normalized names that are never features: key, label, free text, load metadata and the
# period marker that drift and quality jobs add.
NON_FEATURE = {settings.KEY, settings.LABEL, settings.NOTES, *settings.METADATA, "side"}


def numeric_features(df: DataFrame) -> list[str]:
    """Numeric columns except key, label and load metadata."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and normalized_name(f.name) not in NON_FEATURE]


def categorical_features(df: DataFrame, text_numbers=(settings.CHARGES_TEXT,)) -> list[str]:
    """Text columns except key, label, notes, load metadata and numbers stored as text."""
    skip = NON_FEATURE | {normalized_name(c) for c in text_numbers}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and normalized_name(f.name) not in skip]
