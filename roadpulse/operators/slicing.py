"""Time slices of change-tracked tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.catalog import TableSpec
from roadpulse.functions.timestamps import parse_ts, ts_literal

ONE_MINUTE = _dt.timedelta(minutes=1)


def time_slice(df: DataFrame, cursor: str, start, end) -> DataFrame:
    """Rows with ``start <= cursor < end``.  A null cursor never matches, so
    adjacent ranges never share a row.  The predicate is on the bare column,
    so both bounds are pushed into the scan."""
    c = F.col(cursor)
    return df.where((c >= ts_literal(start)) & (c < ts_literal(end)))


def run_bounds(logical_time, width: _dt.timedelta = ONE_MINUTE) -> tuple[_dt.datetime, _dt.datetime]:
    """The range one scheduled run covers: ``[T - width, T)`` with ``T`` cut
    to whole seconds, in the data's own clock."""
    t = parse_ts(logical_time).replace(microsecond=0)
    return t - width, t


def run_slice(df: DataFrame, spec: TableSpec, logical_time, width: _dt.timedelta = ONE_MINUTE) -> DataFrame:
    start, end = run_bounds(logical_time, width)
    return time_slice(df, spec.cursor, start, end)


def missed_ranges(last_end, logical_time, width: _dt.timedelta = ONE_MINUTE) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """Whole ranges from ``last_end`` up to ``logical_time``; a remaining
    partial range is left for the next run."""
    lo, t = parse_ts(last_end), parse_ts(logical_time)
    n = int((t - lo) // width) if t >= lo else 0
    return [(lo + i * width, lo + (i + 1) * width) for i in range(n)]


def range_end_column(cursor: str, last_end, width: _dt.timedelta = ONE_MINUTE):
    """End of the ``width`` range (aligned at ``last_end``) holding the cursor."""
    secs = int(width.total_seconds())
    # A difference of zone-less times, so no clock change can shift it.
    passed = (F.col(cursor) - ts_literal(last_end)).cast("interval second").cast("decimal(18,6)")
    idx = F.floor(passed / F.lit(secs))
    return ts_literal(last_end) + F.make_dt_interval(secs=(idx + 1) * secs)
