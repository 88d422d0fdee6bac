"""Keyed changes: last arrival per key and whole-row upserts.

A replica holds one row per folded key.  Applying a batch of changes keeps,
per key, the change with the highest stream position (``seq``), and replaces
the target row whole: nulls overwrite, the change's key spelling is kept.
Replica rows remember the position of the change that wrote them (``_seq``,
null for rows that came with the initial table), so a change never overwrites
a newer one: applying a batch twice, in pieces or out of order gives the same
table.  A change marked ``_deleted`` removes its row; the mark is kept, so
that an older change doesn't bring the row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.catalog import TableSpec
from roadpulse.functions.keys import fold_key

SEQ = "_seq"
DELETED = "_deleted"


def latest_per_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Of several rows with one folded key, keep the one with the highest
    ``order`` value (the last to arrive).  Rows with a null key are dropped.

    Uses a per-key ``max_by`` aggregate rather than a window sort, so the
    hot key contributes one partial row per task before the shuffle.
    """
    cols = [c for c in df.columns if c != "_k"]
    keyed = df.where(F.col(key).isNotNull()).withColumn("_k", fold_key(key))
    best = keyed.groupBy("_k").agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(order)).alias("_r"))
    return best.select(*[F.col("_r").getField(c).alias(c) for c in cols])


def as_replica(df: DataFrame, spec: TableSpec) -> DataFrame:
    """An initial table as replica state: declared columns, ``_seq`` and
    ``_deleted``."""
    return df.select(*spec.names, F.lit(None).cast("bigint").alias(SEQ), F.lit(False).alias(DELETED))


def newest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The newest change of each folded key (declared columns, ``_seq``,
    ``_deleted``).  A deletion carries the position of the version that it
    removes and comes after it."""
    ordered = changes.withColumn("_order", F.struct(SEQ, DELETED))
    return latest_per_key(ordered, spec.key, "_order").drop("_order")


def apply_changes(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Replica state after ``changes``, both with ``_seq`` and ``_deleted``.

    Per folded key the newest change replaces every target row with that key
    unless a change at the same or a later position wrote it; unmatched
    changes are inserted; other target rows stay.  Only target rows whose key
    was changed are compared, so little is shuffled when changes are few.
    """
    return apply_newest(target, newest_changes(changes, spec), spec)


def apply_newest(target: DataFrame, newest: DataFrame, spec: TableSpec) -> DataFrame:
    """:func:`apply_changes` for changes that hold each folded key once."""
    newest = newest.withColumn("_k", fold_key(spec.key))
    keyed = target.withColumn("_k", fold_key(spec.key))
    applied = (keyed.where(F.col(SEQ).isNotNull()).select("_k", F.struct(SEQ, DELETED).alias("_o"))
               .join(newest.select("_k"), "_k", "left_semi").groupBy("_k").agg(F.max("_o").alias("_applied")))
    fresh = (newest.join(applied, "_k", "left")
             .where(F.col("_applied").isNull() | (F.struct(SEQ, DELETED) > F.col("_applied"))).drop("_applied"))
    return keyed.join(fresh.select("_k"), "_k", "left_anti").unionByName(fresh).drop("_k")


def as_changes(df: DataFrame, spec: TableSpec, order: str = "seq") -> DataFrame:
    """Rows with their position ``order`` as changes that delete nothing."""
    return df.select(*spec.names, F.col(order).alias(SEQ), F.lit(False).alias(DELETED))


def upsert(target: DataFrame, changes: DataFrame, spec: TableSpec, order: str = "seq") -> DataFrame:
    """Replica state after rows with their position ``order``."""
    return apply_changes(target, as_changes(changes, spec, order), spec)


def merge(target: DataFrame, changes: DataFrame, spec: TableSpec, order: str = "seq") -> DataFrame:
    """Upsert onto a plain table; returns declared columns."""
    return upsert(as_replica(target, spec), changes, spec, order).select(*spec.names)
