"""Column expressions shared by the models (all JVM-side built-ins)."""

from commitlens.functions.expressions import (
    calendar_day,
    is_mine,
    like_ascii_ci,
    message_or_default,
    to_timestamp_ntz,
    trim_spaces,
    week_start,
)

__all__ = [
    "calendar_day",
    "is_mine",
    "like_ascii_ci",
    "message_or_default",
    "to_timestamp_ntz",
    "trim_spaces",
    "week_start",
]
