"""Conversations as tables of turns: numbering, and digests of long sequences."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shared import written


def numbered(turns: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation: conv_id, depth (from 1),
    turn, role, text.

    Turns come in the order of `turn` (nulls first); those that share a value
    come by role, then text, so repeated rows lie side by side.  Rows without
    a conv_id belong to no conversation and are left out; null roles and texts
    stay.  The rows are sorted across all tasks, so a conversation that holds a
    third of them is spread over many.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    turn = F.col("turn").asc_nulls_first()
    ordered = written(rows.repartitionByRange("conv_id", turn, "role", F.left("text", F.lit(40)))
                      .sortWithinPartitions("conv_id", turn, "role", "text")
                      .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "turns")
    # How many turns of a conversation lie in each partition, and before it.
    shares = ordered.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select("conv_id", "part", (F.col("first") - F.coalesce(earlier, F.lit(0)) - 1).alias("before"))
    return ordered.join(shares, ["conv_id", "part"]).select("conv_id", (F.col("at") - F.col("before")).alias("depth"), "turn", "role", "text")


def sequence_digests(pieces: DataFrame, key: str, order: list[str], separator: str) -> DataFrame:
    """`key` and `sha256`: the digest of all pieces of a key, in order, joined
    by the separator.  A digest reads its sequence from the first piece to the
    last, so each is made by one task, which holds one batch of pieces."""
    join = separator.encode()

    def digests(batches):
        at, digest = None, None
        for batch in batches:
            done = []
            for k, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or k != at:
                    if digest is not None:
                        done.append((at, digest.hexdigest()))
                    at, digest = k, hashlib.sha256(piece.encode())
                else:
                    digest.update(join + piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], type=batch.schema.types[0]), pa.array([d for _, d in done], type=pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], type=batch.schema.types[0]), pa.array([digest.hexdigest()])], [key, "sha256"])

    return (pieces.repartition(key).sortWithinPartitions(key, *order).select(key, "piece")
            .mapInArrow(digests, f"`{key}` {pieces.schema[key].dataType.simpleString()}, sha256 string"))
