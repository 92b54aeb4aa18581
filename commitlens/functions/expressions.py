"""Column builders for the commit models.

All of them compose Spark built-ins, so they stay inside whole-stage codegen
and constant patterns are folded by the optimizer.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written where a commit carries no message at all.
NO_MESSAGE = "(no message)"

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(col)


def fold_ascii(col: Column) -> Column:
    """Lower-case A-Z only, so no other letter changes length or meaning."""
    return F.translate(col, _UPPER, _LOWER)


def like_ascii_ci(col: Column, pattern: str) -> Column:
    """Whole-string LIKE match that ignores ASCII case.

    ``%`` matches any run of characters, ``_`` exactly one character and every
    other character itself, a backslash included. NULL input gives NULL.
    """
    literal_backslash = pattern.translate(_ASCII_FOLD).replace("\\", "\\\\")
    return F.like(fold_ascii(col), F.lit(literal_backslash))


def is_mine(email: Column, me: str) -> Column:
    """True when the space-trimmed email matches the ``me`` pattern; never NULL."""
    return F.coalesce(like_ascii_ci(trim_spaces(email), me), F.lit(False))


def message_or_default(message: Column) -> Column:
    """The message, or a placeholder when it is NULL; empty text stays empty."""
    return F.coalesce(message, F.lit(NO_MESSAGE))


def to_timestamp_ntz(col: Column) -> Column:
    """Zone-less timestamp keeping the wall clock of text or zone-less input."""
    return col.cast("timestamp_ntz")


def calendar_day(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp (time of day dropped)."""
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """Monday on or before the date, as a DATE; NULL stays NULL."""
    return F.trunc(day, "week")
