"""Replica tables on shared storage.

A replicated table is a set of runs, each a folder of rows under
``root/<table>``.  The first run is the base, which holds the whole table up to
some batch; every batch adds one run with its own changes and touches no other
data, so its cost does not grow with the table.  A run's name tells which
batches it covers, and it counts once it is complete and no other complete run
covers the same batches, so readers never see a run half written or twice.

Upkeep follows the changes: as soon as ``fan_out`` runs of one level lie side
by side they are merged into one run of the next level, which reads only them.
The base is written anew, with all changes, only when these have grown to
``rewrite_share`` of its size.

Beside the rows of a table that others refer to, each run keeps the rows'
keys in ``key_buckets`` hash buckets, so that a batch which names a few parents
reads only the buckets of these.

Messages that wait for a parent are kept as one complete version per batch;
a batch reads the newest version of an *earlier* batch and writes its own.

This is the offline sink; the JDBC sink (:mod:`roadpulse.sources.jdbc`)
stages a batch and merges it in the database.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.catalog import SPECS, TableSpec, all_references
from roadpulse.functions.keys import fold_key
from roadpulse.operators.merge import DELETED, SEQ, apply_newest, as_changes, newest_changes
from roadpulse.sources import scratch

#: Places between two batches, which deletions take that no batch brings.
BETWEEN = 1_000_000
PARENTS = frozenset(ref.parent for _, ref in all_references())
_KEYS_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField(SEQ, T.LongType()),
                             T.StructField(DELETED, T.BooleanType()), T.StructField("bucket", T.IntegerType())])


def replica_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(spec.schema.fields + [T.StructField(SEQ, T.LongType(), True), T.StructField(DELETED, T.BooleanType(), True)])


@dataclass(frozen=True, order=True)
class Run:
    """Changes of the places ``first`` to ``last``, merged ``level`` times."""

    first: int
    last: int
    level: int = 0

    @property
    def name(self) -> str:
        return f"{self.level:02d}-{self.first:018d}-{self.last:018d}"

    @staticmethod
    def named(name: str) -> Run:
        level, first, last = map(int, name.split("-"))
        return Run(first, last, level)

    def covers(self, other: Run) -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


@dataclass
class ReplicaStore:
    root: str
    fan_out: int = 8
    rewrite_share: float = 0.25
    key_buckets: int = 32
    #: Folders written by this process and replaced by a merged run: readers may
    #: still use them until the next merge of their table.
    _replaced: dict[str, list[str]] = field(default_factory=dict)
    _written: set[str] = field(default_factory=set)
    _held: list[str] = field(default_factory=list)

    def _path(self, table: str, kind: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/{kind}/{name}"

    def _complete(self, spark: SparkSession, table: str, kind: str) -> list[str]:
        names = scratch.list_dirs(spark, f"{self.root.rstrip('/')}/{table}/{kind}")
        return [n for n in names if scratch.exists(spark, f"{self._path(table, kind, n)}/_SUCCESS")]

    def runs(self, spark: SparkSession, table: str) -> list[Run]:
        """The runs that make up a table, the base first."""
        names = set(self._complete(spark, table, "rows"))
        if table in PARENTS:
            names &= set(self._complete(spark, table, "keys"))
        complete = [Run.named(n) for n in names]
        return sorted(r for r in complete if not any(o.covers(r) for o in complete))

    def _write(self, table: str, run: Run, state: DataFrame, rows_per_file: int | None = None) -> None:
        """Write one run: its rows, then their keys, which are taken from the
        stored rows."""
        path, keys = self._path(table, "rows", run.name), self._path(table, "keys", run.name)
        state.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
        self._written.add(path)
        if table in PARENTS:
            key = fold_key(SPECS[table].key)
            (self._rows(state.sparkSession, table, [run]).select(key.alias("key"), SEQ, DELETED, self._bucket(key).alias("bucket"))
             .where("key is not null").repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(keys))
            self._written.add(keys)

    def hold(self, table: str, label: str, rows: DataFrame) -> DataFrame:
        """Rows of the batch at hand, written once for several uses, until
        :meth:`release`."""
        path = self._path(table, "held", f"{label}-{uuid.uuid4().hex[:12]}")
        self._held.append(path)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self, spark: SparkSession) -> None:
        while self._held:
            scratch.remove_own(spark, self._held.pop())

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.key_buckets)).cast("int")

    def _rows(self, spark: SparkSession, table: str, runs: list[Run]) -> DataFrame:
        return spark.read.schema(replica_schema(SPECS[table])).parquet(*[self._path(table, "rows", r.name) for r in runs])

    def _state(self, spark: SparkSession, table: str, runs: list[Run]) -> DataFrame:
        base = self._rows(spark, table, runs[:1])
        if not runs[1:]:
            return base
        changes = self._rows(spark, table, runs[1:])
        # A run holds one change for each key.
        return apply_newest(base, newest_changes(changes, SPECS[table]) if runs[2:] else changes, SPECS[table])

    def _bytes(self, spark: SparkSession, table: str, runs: list[Run]) -> int:
        return sum(scratch.folder_bytes(spark, self._path(table, "rows", r.name)) for r in runs)

    def write_base(self, table: str, state: DataFrame) -> None:
        """Start a replica as the given rows (see ``as_replica``)."""
        self._write(table, Run(0, 0), state)

    def append(self, table: str, batch_id: int, changes: DataFrame, rows_per_file: int | None = None) -> None:
        """Keep one batch's changes (declared columns and ``seq``, one row for
        each key), in files of at most ``rows_per_file`` rows."""
        place = (batch_id + 1) * BETWEEN
        self._write(table, Run(place, place), as_changes(changes, SPECS[table]), rows_per_file)
        self._tidy(changes.sparkSession, table)

    def remove(self, table: str, rows: DataFrame) -> None:
        """Delete rows of the table as :meth:`state` gives them.  Deletions take
        the next place after the newest batch, so the batch that follows them
        comes after them.  Not to be called while a batch is applied."""
        spark, place = rows.sparkSession, self.runs(rows.sparkSession, table)[-1].last + 1
        gone = rows.withColumn(SEQ, F.coalesce(SEQ, F.lit(-1))).withColumn(DELETED, F.lit(True))
        self._write(table, Run(place, place), gone)
        self._tidy(spark, table)

    def _tidy(self, spark: SparkSession, table: str) -> None:
        """Merge runs of one level that lie side by side, or all runs once the
        changes are a fair share of the base."""
        runs = self.runs(spark, table)
        while len(tail := runs[1:][-self.fan_out:]) == self.fan_out and len({r.level for r in tail}) == 1:
            if self._bytes(spark, table, runs[1:]) >= self.rewrite_share * self._bytes(spark, table, runs[:1]):
                merged, tail = Run(0, runs[-1].last), runs
                self._write(table, merged, self._state(spark, table, runs))
            else:
                merged = Run(tail[0].first, tail[-1].last, tail[0].level + 1)
                self._write(table, merged, newest_changes(self._rows(spark, table, tail), SPECS[table]))
            for path in self._replaced.pop(table, []):
                scratch.remove_own(spark, path)
            old = {self._path(table, kind, r.name) for r in tail for kind in ("rows", "keys")} & self._written
            self._replaced[table], self._written = sorted(old), self._written - old
            runs = runs[:-len(tail)] + [merged]

    def state(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows a replica holds: declared columns, ``_seq``, ``_deleted``."""
        return self._state(spark, table, self.runs(spark, table)).where(~F.col(DELETED))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The replica: declared columns and ``_seq``."""
        return self.state(spark, table).drop(DELETED)

    def known(self, wanted: DataFrame, table: str) -> DataFrame:
        """Those of the ``wanted`` folded keys (one column) that the table holds,
        as ``_pk``.  Only the buckets of these keys are read."""
        spark = wanted.sparkSession
        wanted = wanted.toDF("_pk").where("_pk is not null").distinct()
        buckets = [r[0] for r in wanted.select(self._bucket(F.col("_pk"))).distinct().collect()]
        # Each run is read by itself: its folder is the root of its buckets.
        held = reduce(DataFrame.unionByName, [
            spark.read.schema(_KEYS_SCHEMA).parquet(self._path(table, "keys", run.name)).where(F.col("bucket").isin(buckets))
            for run in self.runs(spark, table)])
        order = F.struct(F.coalesce(SEQ, F.lit(-2)), DELETED)
        return (held.join(wanted, F.col("key") == F.col("_pk"), "left_semi")
                .groupBy(F.col("key").alias("_pk")).agg(F.max_by(DELETED, order).alias("_gone")).where("not _gone").select("_pk"))

    def write_waiting(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(table, "waiting", f"{batch_id:012d}"))

    def waiting(self, spark: SparkSession, table: str, before_batch: int | None = None) -> DataFrame:
        """Messages without their parent after the newest batch, or after the
        one before ``before_batch``."""
        schema = T.StructType(SPECS[table].schema.fields + [T.StructField("seq", T.LongType(), True)])
        batches = [b for b in self._complete(spark, table, "waiting") if before_batch is None or int(b) < before_batch]
        return spark.read.schema(schema).parquet(self._path(table, "waiting", batches[-1])) if batches else spark.createDataFrame([], schema)

    def write_quarantine(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path("_quarantine", "batch", f"{batch_id:012d}"))

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        batches = self._complete(spark, "_quarantine", "batch")
        return spark.read.parquet(*[self._path("_quarantine", "batch", b) for b in batches]) if batches else None
