"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event code families, recognised by a case-sensitive prefix of the code.
FAMILIES = ("DIAG", "DRUG", "LAB")

# ISO-8601 date-time with a zone of Z, +-hh:mm or +-hh (seconds and fraction optional).
ISO_ZONED_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:\d{2})?)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN replaced by NULL."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True when a double value is NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def family_of(code: str | Column) -> Column:
    """'DIAG', 'DRUG' or 'LAB' by case-sensitive prefix, else NULL."""
    code = col_of(code)
    expr = F.lit(None).cast("string")
    for fam in reversed(FAMILIES):
        expr = F.when(code.startswith(fam), F.lit(fam)).otherwise(expr)
    return expr


def utc_date_from_iso(text: str | Column) -> Column:
    """The UTC calendar date of a zoned ISO-8601 date-time string, or NULL.

    Strings that are not a full date-time with a zone (including empty
    strings, slash dates and impossible dates) give NULL.  The day is taken
    from epoch seconds, so it does not depend on the session time zone.
    """
    text = col_of(text)
    ts = F.try_to_timestamp(text)
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.when(text.rlike(ISO_ZONED_DATETIME), F.date_from_unix_date(days))


def keyed_uniform(seed, *keys) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and row keys.

    The first 32 bits of ``md5('seed:key1:key2...')`` divided by 2**32.  It
    depends only on the values, never on partitioning or row order, and is
    easy to reproduce in any SQL engine.
    """
    parts = [F.lit(str(seed))] + [col_of(k).cast("string") for k in keys]
    hexed = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)
    return F.conv(hexed, 16, 10).cast("double") / F.lit(4294967296.0)


def sigmoid(z: Column) -> Column:
    """Logistic function with the margin clipped to avoid overflow."""
    z = F.least(F.greatest(z, F.lit(-500.0)), F.lit(500.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text for case-insensitive matching."""
    return F.lower(F.trim(col_of(c)))
