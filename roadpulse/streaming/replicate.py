"""Streaming replication: topics to keyed replica tables.

One stream reads the message log; ``foreachBatch`` applies each micro-batch
to the replicas table by table, parents first:

1. decode the table's messages, once, and hold the rows on shared storage;
2. set aside unparsable payloads and rows breaking a column rule
   (null key or mandatory column, enum, width, integer range);
3. cut timestamps to whole seconds and narrow to the declared types;
4. optionally check parent references against the keys of the parent
   replicas, or of side tables; a version whose parent is missing waits in a
   durable table and is retried in every later batch;
5. append the newest accepted version of each folded key to the replica's
   changes.

Tables that don't refer to each other are applied side by side.  A message that
landed twice changes nothing, as both copies have one position.

Replica rows remember the ``seq`` that wrote them, so a replayed batch or a
stale message changes nothing, and the final tables do not depend on where
batches split.  No row is dropped as late: there is no watermark, and the
order is the stream position, not the row's cursor.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.catalog import REPLICATED, SPECS, Reference, TableSpec
from roadpulse.functions.keys import fold_key
from roadpulse.functions.messages import decode, distinct_messages, narrow
from roadpulse.operators.constraints import ALL_RULES, violations
from roadpulse.operators.merge import SEQ, as_replica, latest_per_key
from roadpulse.operators.references import parent_keys
from roadpulse.sources import scratch
from roadpulse.sources.replica import ReplicaStore

QUARANTINE_COLUMNS = ["seq", "topic", "pk", "reason"]


def prepare(log: DataFrame, spec: TableSpec, rules: tuple[str, ...] = ALL_RULES,
            hold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """Decoded, validated and narrowed rows of one topic (declared columns
    plus ``seq``; copies of a message stay), and the quarantined messages (seq,
    topic, pk, reason), each once.  ``hold`` may keep the decoded rows, so that
    messages are not parsed for each use."""
    rows = decode(log.where(F.col("topic") == spec.name), spec)
    marked = hold(rows.withColumn("_v", F.when(F.col("_unparsable"), F.array(F.lit("unparsable"))).otherwise(violations(spec, rules)))
                  .drop("_fields", "_unparsable", "key", "published_at"))
    bad = distinct_messages(marked.where(F.size("_v") > 0)).select(
        "seq", F.lit(spec.name).alias("topic"), F.col(spec.key).cast("string").alias("pk"),
        F.array_join("_v", ",").alias("reason"))
    clean = narrow(marked.where(F.size("_v") == 0), spec, whole_seconds=True).select(*spec.names, "seq")
    return clean, bad


def _with_parent_flags(rows: DataFrame, references: list[Reference], known: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Adds ``_missing``: the reference columns whose non-null value matches
    no parent key.  ``known`` tells which of some folded keys a parent table
    holds, so that both sides of the join are no larger than the batch."""
    out, flags = rows, [F.lit(None).cast("string")]
    for i, ref in enumerate(references):
        keys = known(rows.select(fold_key(ref.column)), ref.parent).withColumnRenamed("_pk", f"_p{i}")
        out = out.join(keys, fold_key(ref.column) == F.col(f"_p{i}"), "left")
        flags.append(F.when(F.col(ref.column).isNotNull() & F.col(f"_p{i}").isNull(), F.lit(ref.column)))
    return out.select(*rows.columns, F.array_compact(F.array(*flags)).alias("_missing"))


def generations(tables: tuple[str, ...]) -> list[list[str]]:
    """The tables in groups: none refers to another of its own or a later group."""
    out, rest = [], list(tables)
    while rest:
        ready = [t for t in rest if not {r.parent for r in SPECS[t].references} & (set(rest) - {t})]
        out.append(ready)
        rest = [t for t in rest if t not in ready]
    return out


def newer_than(rows: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Those of ``rows`` that came after every one of ``applied`` (key, seq)
    with their folded key."""
    newest = applied.groupBy(fold_key(key).alias("_k")).agg(F.max("seq").alias("_applied"))
    return (rows.withColumn("_k", fold_key(key)).join(newest, "_k", "left")
            .where(F.col("_applied").isNull() | (F.col("seq") > F.col("_applied"))).drop("_k", "_applied"))


@dataclass
class Replicator:
    """Applies message batches to a :class:`ReplicaStore`.  ``rules`` names
    the column rules whose breach sets a row aside.  With ``check_parents``,
    rows wait for the parents they name; ``parents`` limits this to references
    to some tables.  ``rows_per_write`` bounds the rows of each write to a
    replica: a batch with more changes makes several."""

    store: ReplicaStore
    tables: tuple[str, ...] = tuple(REPLICATED)
    check_parents: bool = False
    side_tables: dict[str, DataFrame] | None = None
    start_mark: int | None = None
    rules: tuple[str, ...] = ALL_RULES
    parents: frozenset[str] | None = None
    rows_per_write: int | None = None

    def initialize(self, initial: dict[str, DataFrame]) -> None:
        """Start each replica as the given table (``_seq`` null)."""
        start = inheritable_thread_target(initial[self.tables[0]].sparkSession)(
            lambda t: self.store.write_base(t, as_replica(initial[t], SPECS[t])))
        with ThreadPoolExecutor(len(self.tables)) as pool:
            list(pool.map(start, self.tables))

    def _checked(self, spec: TableSpec) -> list[Reference]:
        return [r for r in spec.references if self.check_parents and (self.parents is None or r.parent in self.parents)]

    def _known(self, wanted: DataFrame, parent: str) -> DataFrame:
        """Those of the ``wanted`` folded keys that a parent table holds (``_pk``)."""
        if parent in self.tables:
            return self.store.known(wanted, parent)
        if parent not in (self.side_tables or {}):
            raise ValueError(f"{parent} is neither replicated in this stream nor given as a side table")
        return parent_keys(self.side_tables[parent], SPECS[parent]).join(wanted.toDF("_pk").distinct(), "_pk", "left_semi")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        log = batch.where(F.col("seq") > F.lit(self.start_mark)) if self.start_mark is not None else batch
        present = {r["topic"] for r in log.select("topic").distinct().collect()}
        apply = inheritable_thread_target(log.sparkSession)(lambda t: self._apply_table(log, t, batch_id, t in present))
        quarantined = []
        try:
            with ThreadPoolExecutor(max(1, len(self.tables))) as pool:
                for group in generations(self.tables):
                    quarantined += [bad for bad in pool.map(apply, group) if bad is not None]
            if quarantined:
                self.store.write_quarantine(batch_id, reduce(DataFrame.unionByName, quarantined))
        finally:
            self.store.release(log.sparkSession)

    def _apply_table(self, log: DataFrame, table: str, batch_id: int, present: bool) -> DataFrame | None:
        """Apply a batch to one table; returns the messages set aside."""
        s, spark = SPECS[table], log.sparkSession
        checked = self._checked(s)
        waiting = self.store.waiting(spark, table, before_batch=batch_id) if checked else None
        if not present and (waiting is None or waiting.isEmpty()):
            return None
        clean, bad = prepare(log, s, self.rules, lambda rows: self.store.hold(table, "decoded", rows))
        if checked:
            # Every version is checked, so an older one applies while a newer one waits.
            flagged = self.store.hold(table, "checked", _with_parent_flags(clean.unionByName(waiting), checked, self._known))
            clean = flagged.where(F.size("_missing") == 0).drop("_missing")
            still = newer_than(flagged.where(F.size("_missing") > 0), clean, s.key)
            self.store.write_waiting(table, batch_id, still.select(*s.names, "seq").distinct())
        self.store.append(table, batch_id, latest_per_key(clean, s.key, "seq"), self.rows_per_write)
        return bad

    def replica(self, spark: SparkSession, table: str) -> DataFrame:
        return self.store.read(spark, table).select(*SPECS[table].names)

    def replicas(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.replica(spark, t) for t in self.tables}

    def orphans(self, spark: SparkSession) -> DataFrame | None:
        """The newest message of each key that still waits for a parent:
        table_name, seq, pk, parent_table, parent_key."""
        out = None
        for t in self.tables:
            s = SPECS[t]
            if not self._checked(s):
                continue
            applied = self.store.read(spark, t).where(F.col(SEQ).isNotNull()).select(s.key, F.col(SEQ).alias("seq"))
            waiting = newer_than(latest_per_key(self.store.waiting(spark, t), s.key, "seq"), applied, s.key)
            for ref in self._checked(s):
                named = waiting.where(F.col(ref.column).isNotNull())
                miss = (named.join(self._known(named.select(fold_key(ref.column)), ref.parent), fold_key(ref.column) == F.col("_pk"), "left_anti")
                        .select(F.lit(t).alias("table_name"), "seq", F.col(s.key).alias("pk"),
                                F.lit(ref.parent).alias("parent_table"), F.col(ref.column).alias("parent_key")))
                out = miss if out is None else out.unionByName(miss)
        return out


def resolve_start_mark(spark: SparkSession, path: str, log: DataFrame, mark: int | None = None) -> int:
    """The start mark saved at a replication's first start.  A restart reads
    the saved mark; the first start saves ``mark`` or, when not given, the
    highest position present in ``log``."""
    saved = scratch.read_text(spark, path)
    if saved:
        return int(saved.strip())
    if mark is None:
        mark = int(log.agg(F.max("seq")).first()[0] or 0)
    scratch.write_text(spark, path, str(int(mark)))
    return int(mark)


class StopAfterWrite(RuntimeError):
    """Raised to stop a stream after a batch's writes, before its commit."""


def run_stream(stream: DataFrame, replicator: Replicator, checkpoint: str, *, query_name: str | None = None,
               available_now: bool = True, interval: str = "1 second",
               stop_after_batch: int | None = None, timeout_s: float | None = None):
    """Start the replication stream and, with ``available_now``, wait until
    it has drained its input.  ``stop_after_batch`` raises
    :class:`StopAfterWrite` once that batch has written, before the
    checkpoint commits it, so a restart replays it."""

    def _each(df: DataFrame, batch_id: int) -> None:
        replicator.apply_batch(df, batch_id)
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise StopAfterWrite(f"stopped after writing batch {batch_id}")

    w = stream.writeStream.foreachBatch(_each).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    return q
