"""Time arithmetic on zone-free timestamps, in exact microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ column.

    ``unix_micros`` rejects zone-free input and casting first would depend on
    the session time zone, so the difference is taken against a zone-free epoch.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def ntz_from_micros(col: str | Column) -> Column:
    """The TIMESTAMP_NTZ that lies ``col`` microseconds after the zone-free epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def instant_micros(col: str | Column) -> Column:
    """Epoch microseconds of a TIMESTAMP (instant) column, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def floor_to(us: Column, step_seconds: int) -> Column:
    """Floor epoch microseconds to a whole multiple of ``step_seconds``."""
    step = F.lit(step_seconds * MICROS)
    return us - F.pmod(us, step)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone is involved."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
