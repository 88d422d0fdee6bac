"""Publishing jobs: incremental extracts and daily snapshots.

An incremental run publishes the rows of each change-tracked table whose
cursor lies in ``[start, end)``; the snapshot publishes both registries
whole.  A run over several tables is one DataFrame (a union of the per-table
slices) and one write, so the scans run in parallel with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.catalog import CHANGE_TRACKED, REGISTRIES, SPECS
from roadpulse.functions.keys import fold_key
from roadpulse.functions.messages import row_json, to_messages
from roadpulse.functions.timestamps import minute_floor, ts_literal
from roadpulse.operators.slicing import ONE_MINUTE, missed_ranges, range_end_column, time_slice
from roadpulse.sources import scratch

LEDGER = "range_end timestamp_ntz, run_time timestamp_ntz, messages long"


def extract(df: DataFrame, table: str, start, end) -> DataFrame:
    """Messages ``(topic, key, value)`` for one table's rows in ``[start, end)``."""
    s = SPECS[table]
    return to_messages(time_slice(df, s.cursor, start, end), s)


def snapshot(df: DataFrame, table: str) -> DataFrame:
    """Messages for every row of a registry, whatever its cursor."""
    return to_messages(df, SPECS[table])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extract_all(tables: dict[str, DataFrame], start, end) -> DataFrame:
    """One incremental run over the six change-tracked tables."""
    return _union([extract(tables[t], t, start, end) for t in CHANGE_TRACKED])


def snapshot_all(tables: dict[str, DataFrame]) -> DataFrame:
    """The daily snapshot of both registries."""
    return _union([snapshot(tables[t], t) for t in REGISTRIES])


def catch_up(tables: dict[str, DataFrame], last_end, logical_time,
             width: _dt.timedelta = ONE_MINUTE) -> tuple[DataFrame, _dt.datetime]:
    """All runs missed since ``last_end``, as one job.

    Each row is tagged with the end of the range that carries it
    (``range_end``).  The union of the ranges is one contiguous range, so a
    single pushed-down range filter selects the rows and an arithmetic tag
    assigns them to runs: the job does not grow with the number of missed
    runs.  Returns the messages and the new last completed range end.
    """
    ranges = missed_ranges(last_end, logical_time, width)
    if not ranges:
        empty = extract_all(tables, last_end, last_end).withColumn("range_end", ts_literal(last_end))
        return empty, _dt.datetime.fromisoformat(str(last_end)) if isinstance(last_end, str) else last_end
    lo, hi = ranges[0][0], ranges[-1][1]
    frames = []
    for t in CHANGE_TRACKED:
        s = SPECS[t]
        rows = time_slice(tables[t], s.cursor, lo, hi)
        frames.append(rows.select(
            F.lit(t).alias("topic"), fold_key(s.key).alias("key"), row_json(s).alias("value"),
            range_end_column(s.cursor, lo, width).alias("range_end")))
    return _union(frames), hi


@dataclass
class RunLedger:
    """Completed extract ranges under ``root``, one folder per run: range_end,
    run_time, messages.  A folder counts once it is complete."""

    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        runs = [f"{self.root}/{name}" for name in scratch.list_dirs(spark, self.root)]
        done = [path for path in runs if scratch.exists(spark, f"{path}/_SUCCESS")]
        return spark.read.schema(LEDGER).parquet(*done) if done else spark.createDataFrame([], LEDGER)

    def record(self, ranges: DataFrame, last_end: _dt.datetime) -> None:
        """Store a run's ranges under the end it started from, so that a run
        which is repeated replaces its own unfinished folder only."""
        ranges.write.mode("overwrite").parquet(f"{self.root}/after-{last_end:%Y%m%dT%H%M%S}")


def run_from_ledger(tables: dict[str, DataFrame], topics, ledger: RunLedger, initial_end, logical_time,
                    run_dir: str, width: _dt.timedelta = ONE_MINUTE) -> DataFrame:
    """One extract run: publish every range from the ledger's last end (at
    first ``initial_end``) that ends by ``logical_time``, then record these
    ranges.  A run that stops before that is made up for by the next one.
    Returns its messages (topic, key, value, range_end)."""
    spark = next(iter(tables.values())).sparkSession
    last_end = ledger.read(spark).agg(F.max("range_end")).first()[0] or _dt.datetime.fromisoformat(str(initial_end))
    messages, new_end = catch_up(tables, last_end, logical_time, width)
    if new_end == last_end:
        return messages
    messages = scratch.materialize(messages, f"{run_dir}/messages")
    topics.publish(messages)
    n = (new_end - last_end) // width
    step = F.make_dt_interval(secs=F.lit(width.total_seconds()))
    ends = spark.range(1, n + 1).select((ts_literal(last_end) + step * F.col("id")).alias("range_end"))
    counts = messages.groupBy("range_end").agg(F.count(F.lit(1)).alias("n"))
    ledger.record(ends.join(counts, "range_end", "left")
                  .select("range_end", ts_literal(logical_time).alias("run_time"), F.coalesce("n", F.lit(0)).cast("long").alias("messages")), last_end)
    return messages


def whole_period(tables: dict[str, DataFrame]) -> tuple[_dt.datetime, _dt.datetime]:
    """The shortest range of whole seconds that holds every cursor of the
    change-tracked tables."""
    spans = _union([tables[t].agg(F.min(SPECS[t].cursor).alias("lo"), F.max(SPECS[t].cursor).alias("hi")) for t in CHANGE_TRACKED])
    lo, hi = spans.agg(F.min("lo"), F.max("hi")).first()
    if lo is None:
        lo = hi = _dt.datetime(1970, 1, 1)
    return lo.replace(microsecond=0), hi.replace(microsecond=0) + _dt.timedelta(seconds=1)


def volume_by_minute(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and message characters per table and whole minute of cursor time,
    to size one-minute runs against their period.  Partial aggregation
    happens before the shuffle."""
    frames = []
    for t in CHANGE_TRACKED:
        s = SPECS[t]
        frames.append(tables[t].where(F.col(s.cursor).isNotNull()).select(
            F.lit(t).alias("table_name"), minute_floor(s.cursor).alias("minute_start"),
            F.char_length(row_json(s)).alias("_chars")))
    return _union(frames).groupBy("table_name", "minute_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("_chars").cast("bigint").alias("payload_chars"))


def unsent_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows no incremental run can publish because their cursor is null."""
    return _union([
        tables[t].where(F.col(SPECS[t].cursor).isNull()).select(
            F.lit(t).alias("table_name"), F.col(SPECS[t].key).alias("pk"))
        for t in CHANGE_TRACKED])


# DuckDB statement of unsent_rows(): rows of the change-tracked tables whose
# cursor is null.
UNSENT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS pk FROM {t} WHERE {c} IS NULL"
    for t, k, c in [("uservehicle", "car_id", "updated_at"), ("driving_session", "session_id", "updated_at"),
                    ("driving_session_info", "info_id", "dt"), ("drowsy_drive", "drowsy_id", "updated_at"),
                    ("arrears_detection", "detection_id", "detected_time"),
                    ("missing_person_detection", "detection_id", "detected_time")])
