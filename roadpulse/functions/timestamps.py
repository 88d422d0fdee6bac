"""Timestamp helpers for zone-less (timestamp_ntz) values.

``date_trunc`` would go through the session's zone, where an hour is missing
when clocks change; subtracting an interval does not.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | _dt.datetime) -> Column:
    """A timestamp_ntz literal in the data's own clock (no zone applied)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def parse_ts(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def to_whole_seconds(col: Column | str) -> Column:
    """Drop the fraction of a timestamp_ntz, as a ``datetime`` column stores it.

    Never rounds up: 00:00:59.999 becomes 00:00:59.
    """
    c = F.col(col) if isinstance(col, str) else col
    second = F.extract(F.lit("SECOND"), c)
    return c - F.make_dt_interval(secs=second - F.floor(second))


def minute_floor(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), c))
