"""Packing documents into token sequences of a fixed capacity.

What decides the number of sequences is only how many pieces there are of
each length, and that table has no more rows than the capacity.  The plan is
made on it: Martello and Toth's dominance rule first fixes small sets of
pieces that no other choice can beat, which shrinks the problem, and best fit
places the rest.  A plan row covers any number of pieces of one length, so
its size depends on the capacity and not on the corpus.  Spark numbers the
pieces within each length and looks their places up.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shared import library_encoder, written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int"
PLAN = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def cut_pieces(documents: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Encoded documents as pieces of at most `capacity` ids; only a longer
    document is cut, and its first piece takes what is left over."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = library_encoder(shared.value)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(batch.column("text"))):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]), part)
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, PIECES))


class PackingPlan:
    """Places for `counts[length]` pieces of each length, in as few sequences
    as the reduction and best fit find."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {k: n for k, n in counts.items() if n}
        self.sizes = sorted(self.left)
        self.taken = dict.fromkeys(self.left, 0)
        self.n_sequences = 0
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.reduce()
        self.best_fit()

    def place(self, length: int, n: int, sequence: int, offset: int, per_sequence: int = 1) -> None:
        """Put the next `n` pieces of a length into sequences from `sequence`
        on, `per_sequence` side by side in each."""
        first = self.taken[length]
        self.rows.append((length, first, first + n, per_sequence, sequence, offset))
        self.taken[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self.sizes.remove(length)

    def fix(self, pieces: list[int]) -> None:
        """Fill as many sequences with this set of lengths as supplies last."""
        n = min(self.left[p] // pieces.count(p) for p in pieces)
        offset = 0
        for p in sorted(set(pieces), reverse=True):
            k = pieces.count(p)
            self.place(p, n * k, self.n_sequences, offset, k)
            offset += p * k
        self.n_sequences += n

    def largest_fit(self, room: int, used: int) -> int:
        """The largest length within `room` that is left besides one of `used`."""
        i = bisect.bisect_right(self.sizes, room) - 1
        while i >= 0 and self.left[self.sizes[i]] <= (self.sizes[i] == used):
            i -= 1
        return self.sizes[i] if i >= 0 else 0

    def smallest(self, n: int, used: int) -> int:
        """The sum of the `n` smallest pieces left besides one of `used`."""
        total = 0
        for size in self.sizes:
            k = min(n, self.left[size] - (size == used))
            total, n = total + k * size, n - k
            if not n:
                return total
        return self.capacity + 1

    def reduce(self) -> None:
        """From the longest piece down: alone, if nothing fits beside it; with
        the longest piece that fits, if that fills the sequence or no two
        others fit.  Such a set dominates every other set with that piece."""
        at = len(self.sizes) - 1
        while at >= 0:
            size = self.sizes[at]
            room = self.capacity - size
            mate = self.largest_fit(room, size)
            if not mate:
                self.fix([size])
            elif mate == room or self.smallest(2, size) > room:
                self.fix([size, mate])
            else:
                at -= 1
                continue
            at = bisect.bisect_right(self.sizes, size) - 1

    def best_fit(self) -> None:
        """Longest first, each piece into the open sequence with least room."""
        rooms: dict[int, list[tuple[int, int]]] = {}
        order: list[int] = []

        def leave(room: int, sequence: int, n: int) -> None:
            if n and room:
                if room not in rooms:
                    rooms[room] = []
                    bisect.insort(order, room)
                rooms[room].append((sequence, n))

        for size in reversed(list(self.sizes)):
            while self.left[size]:
                i = bisect.bisect_left(order, size)
                if i < len(order):
                    room = order[i]
                    sequence, free = rooms[room].pop()
                    if not rooms[room]:
                        del rooms[room], order[i]
                else:
                    room, sequence = self.capacity, self.n_sequences
                    free = -(-self.left[size] // (room // size))
                    self.n_sequences += free
                each = min(room // size, self.left[size])
                n = min(free, self.left[size] // each)
                self.place(size, n * each, sequence, self.capacity - room, each)
                leave(room - each * size, sequence, n)
                leave(room, sequence + n, free - n)


def numbered(pieces: DataFrame) -> DataFrame:
    """`rank`: a gapless number from 0 within each length.  Pieces are counted
    per written partition and length first, so no task holds a whole length."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = counts.select("part", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece"))
    return (pieces.withColumn("own", own).join(before, ["part", "length"])
            .withColumn("rank", F.col("before") + F.col("own") - 1))


def pack(documents: DataFrame, definition: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """One row per piece of each document with its sequence and its place there.

    Null texts are empty documents of the end id alone; repeated rows are
    packed each on their own; an empty table gives an empty result; columns
    other than `doc_id` and `text` are not read.
    """
    spark = documents.sparkSession
    pieces = written(cut_pieces(documents, definition, end_id, capacity), "pieces")
    # At most `capacity` rows.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(PackingPlan(counts, capacity).rows, PLAN)
    at = F.col("rank") - F.col("first_rank")
    return (numbered(pieces).alias("p").join(F.broadcast(plan).alias("q"), (F.col("p.length") == F.col("q.length"))
                                  & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", "p.length", "ids_crc32",
                    (F.col("first_sequence") + F.expr("(rank - first_rank) div per_sequence")).alias("sequence_id"),
                    (F.col("first_offset") + at % F.col("per_sequence") * F.col("p.length")).alias("offset")))
