"""Epoch milliseconds to zone-free timestamps, and calendar parts.

All results are ``timestamp_ntz`` in UTC wall-clock time, so they do not move
with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, keeping the milliseconds."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` floored to the second."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("SECOND", F.floor(ms / 1000), _epoch())


def weekday_label(ts: Column, style: str) -> Column:
    """Day of week in one of four encodings.

    ``full``: 'Sunday'..'Saturday'; ``digit0``: '0' (Sunday)..'6' as text;
    ``number1``: 1 (Sunday)..7; ``abbrev``: 'Sun'..'Sat'.
    """
    if style == "full":
        return F.date_format(ts, "EEEE")
    if style == "digit0":
        return (F.dayofweek(ts) - 1).cast("string")
    if style == "number1":
        return F.dayofweek(ts)
    if style == "abbrev":
        return F.date_format(ts, "E")
    raise ValueError(f"unknown weekday style {style!r}")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of ``ts``."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Text to ``timestamp_ntz`` (ISO text, or ``fmt``); unparsable text gives NULL."""
    col = F.col(col) if isinstance(col, str) else col
    if fmt is None:
        return col.try_cast("timestamp_ntz")
    # Parsed and converted in the same session zone, so the wall-clock time is kept.
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def cast_columns(df, types: dict[str, str]):
    """Cast text columns; a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
