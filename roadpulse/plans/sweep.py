"""Deletions that no message tells of.

The source publishes changes only, so rows it deletes stay in the replicas.
A sweep compares the replicas with a list of the keys the source still holds
and removes the rest, from children to parents: a row that a staying row
refers to is held back, so no reference is left without its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.catalog import REPLICATED, SPECS
from roadpulse.functions.keys import fold_key
from roadpulse.sources import scratch
from roadpulse.sources.replica import ReplicaStore
from roadpulse.streaming.replicate import generations


def sweep(spark: SparkSession, store: ReplicaStore, source_keys: DataFrame, run_dir: str,
          tables: tuple[str, ...] = tuple(REPLICATED)) -> DataFrame:
    """Remove the replica rows that ``source_keys`` (table_name, pk) does not
    list.  Returns one row per such row, as written under ``run_dir``:
    table_name, pk, removed (false if a staying row refers to it).

    Only rows to be removed are handled whole; of all others nothing but keys
    and references is read.  A sweep that was cut off can be run again.
    """
    reports = []
    for table in (t for group in reversed(generations(tables)) for t in group):
        key = SPECS[table].key
        listed = source_keys.where(F.col("table_name") == table).select(fold_key("pk").alias("_k")).distinct()
        unlisted = store.state(spark, table).where(F.col(key).isNotNull()).withColumn("_k", fold_key(key)).join(listed, "_k", "left_anti")
        stale = scratch.materialize(unlisted, f"{run_dir}/stale/{table}")
        # Children were swept before, so what their replicas still hold stays.
        holding = [store.state(spark, child).select(fold_key(ref.column).alias("_k"))
                   for child in tables for ref in SPECS[child].references if ref.parent == table]
        removed = F.lit(True)
        if holding:
            named = reduce(DataFrame.union, holding).join(stale.select("_k"), "_k", "left_semi").distinct()
            stale = stale.join(named.withColumn("_held", F.lit(True)), "_k", "left")
            removed = F.col("_held").isNull()
        report = stale.select(F.lit(table).alias("table_name"), F.col(key).alias("pk"), removed.alias("removed"))
        reports.append(scratch.materialize(report, f"{run_dir}/report/{table}"))
        store.remove(table, stale.where(removed).drop("_k", "_held"))
    return reduce(DataFrame.union, reports)


def _stale_sql(table: str, children: tuple[tuple[str, str], ...] = ()) -> str:
    """Two DuckDB expressions: ``<table>_stale`` (k, pk, removed) and
    ``<table>_left``, the rows that stay."""
    key = SPECS[table].key
    held = " OR ".join(f"lower(rtrim(t.{key}, ' ')) IN (SELECT lower(rtrim({column}, ' ')) FROM {child}_left WHERE {column} IS NOT NULL)"
                       for child, column in children) or "false"
    return (f"{table}_stale AS (SELECT t.{key} AS pk, NOT ({held}) AS removed FROM {table} t WHERE lower(rtrim(t.{key}, ' ')) NOT IN "
            f"(SELECT lower(rtrim(pk, ' ')) FROM source_keys WHERE table_name = '{table}' AND pk IS NOT NULL)), "
            f"{table}_left AS (SELECT * FROM {table} WHERE {key} NOT IN (SELECT pk FROM {table}_stale WHERE removed))")


_SWEPT = (("driving_session_info", ()), ("drowsy_drive", ()), ("arrears_detection", ()), ("missing_person_detection", ()),
          ("driving_session", (("driving_session_info", "session_id"), ("drowsy_drive", "session_id"))),
          ("uservehicle", (("driving_session", "car_id"),)),
          ("arrears_info", (("arrears_detection", "car_plate_number"),)),
          ("missing_person_info", (("missing_person_detection", "missing_id"),)))

# DuckDB statement of sweep() over replicas that equal the eight tables.
STALE_ROWS_SQL = ("WITH " + ", ".join(_stale_sql(t, c) for t, c in _SWEPT) + " "
                  + " UNION ALL ".join(f"SELECT '{t}' AS table_name, pk, removed FROM {t}_stale" for t, _ in _SWEPT))
