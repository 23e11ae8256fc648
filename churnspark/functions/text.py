"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnspark import settings

# Unicode white space (space, tab, no-break space, line breaks and others).
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
# A decimal number as written in a CSV cell, optionally with an exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_name(name: str) -> str:
    """Column-name normalization: each space becomes '_', then lower case."""
    return name.replace(" ", "_").lower()


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_(c), F.lit(_SPACE))


def normalize_text(c, trim: bool = False) -> Column:
    """Each U+0020 space becomes '_', then Unicode lower case; null stays null."""
    c = col_(c)
    if trim:
        c = strip_space(c)
    return F.lower(F.translate(c, " ", "_"))


def is_blank(c) -> Column:
    """True for empty or white-space-only text; null for null."""
    return strip_space(c) == F.lit("")


def parse_decimal(c) -> Column:
    """The decimal number written in ``c`` (surrounding white space ignored); null otherwise."""
    t = strip_space(c)
    return F.when(t.rlike(_DECIMAL), t.cast("double"))


def is_decimal(c) -> Column:
    return strip_space(c).rlike(_DECIMAL)


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def yes_label(c) -> Column:
    """1 when the text, trimmed and without case, is 'yes'; else 0 (null included)."""
    return F.coalesce((F.lower(strip_space(c)) == F.lit("yes")).cast("int"), F.lit(0))


def label_or_null(c) -> Column:
    """1 for yes/true/1, 0 for no/false/0 (trimmed, any case), null otherwise."""
    t = F.lower(strip_space(col_(c).cast("string")))
    return (F.when(t.isin(*settings.POSITIVE_LABELS), F.lit(1))
            .when(t.isin(*settings.NEGATIVE_LABELS), F.lit(0))
            .cast("int"))


def alias_name(c) -> Column:
    """Registry alias as reported: trimmed, first letter upper, the rest lower."""
    t = F.lower(strip_space(c))
    fixed = F.when(t == F.lit("stagging"), F.lit("staging")).otherwise(t)
    return F.concat(F.upper(F.substring(fixed, 1, 1)), F.substring(fixed, 2, 1 << 20))
