"""Token sequences of equal length in Arrow stream files.

Documents are ordered by id and encoded; the ids of one range of documents
form one file of record batches whose columns are fixed-size lists: `ids`
(unsigned 16- or 32-bit, as the vocabulary needs) and `mask` (false on the
padding of the file's last sequence).  Because every sequence takes the same
number of bytes, a reader that maps the file reaches any of them without
parsing or copying.  A second file beside it names each document's place.

Files are written to the given shared folder under a name of their own for
each attempt of a task; the manifest names those that count, so an attempt
that was lost or repeated leaves nothing that readers see.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shared import library_encoder, partitions, written

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64

MANIFEST = "part int, path string, n_documents long, n_ids long"
PLACES = "doc_id long, start long, n_tokens long, ids_crc32 long, part int"


class SequenceWriter:
    """Appends ids to one stream file, batch by batch."""

    def __init__(self, sink, width: str, length: int):
        self.length, self.dtype = length, np.dtype(width)
        value = pa.uint16() if self.dtype.itemsize == 2 else pa.uint32()
        self.schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink, self.stream = sink, pa.ipc.new_stream(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = self.n_ids = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        self.n_ids += len(ids)
        if self.n_held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.n_held - self.n_held % self.length)

    def _write(self, n: int) -> None:
        flat = np.concatenate(self.held) if self.held else np.zeros(0, self.dtype)
        full = -(-n // self.length) * self.length
        ids = np.zeros(full, self.dtype)
        ids[:n] = flat[:n]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(full) < n)]
        for at in range(0, full // self.length, SEQUENCES_PER_BATCH):
            self.stream.write_batch(pa.record_batch([x.slice(at, SEQUENCES_PER_BATCH) for x in lists], schema=self.schema))
        self.held, self.n_held = [flat[n:]], len(flat) - n

    def close(self) -> None:
        if self.n_held:
            self._write(self.n_held)
        self.stream.close()
        self.sink.close()


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def read_ids(source) -> np.ndarray:
    """The ids of a stream file without its padding; nothing is copied while
    the source is a memory map of a single batch."""
    parts = []
    for batch in pa.ipc.open_stream(source):
        ids = batch.column("ids").flatten().to_numpy(zero_copy_only=True)
        mask = batch.column("mask").flatten()
        kept = len(mask) if mask.false_count == 0 else mask.true_count
        parts.append(ids[:kept])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_sequences(documents: DataFrame, definition: str, folder: str, end_id: int = 1,
                    length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode the whole texts of `documents` (null: empty), each followed by
    `end_id`, into stream files under `folder`; returns the manifest, one row
    per file, numbered in ascending `doc_id` order.

    Rows without `doc_id` come first; repeated ids are repeated documents.
    An empty table gives an empty manifest.  Other columns are not read.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = library_encoder(shared.value)
        store, root = open_store(folder)
        name = writer = None
        docs: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                name = f"{root}/{uuid.uuid4().hex}"
                store.create_dir(root, recursive=True)
                wide = max(end_id, shared_max(shared.value)) > 0xFFFF
                writer = SequenceWriter(store.open_output_stream(f"{name}.arrows"), "uint32" if wide else "uint16", length)
            sizes = []
            for ids in encoder(batch.column("text")):
                ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                sizes.append(len(ids))
                writer.add(ids)
            docs.append(pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"]))
        if writer is not None:
            writer.close()
            with store.open_output_stream(f"{name}.places") as out, pa.ipc.new_stream(out, docs[0].schema) as stream:
                for d in docs:
                    stream.write_batch(d)
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [name.removeprefix(root).lstrip("/")],
                                              "n_documents": [sum(d.num_rows for d in docs)], "n_ids": [writer.n_ids]})

    ordered = documents.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(write, MANIFEST), "token-manifest")


@lru_cache(maxsize=1)
def shared_max(definition: str) -> int:
    import json
    parsed = json.loads(definition)
    return max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])], default=0)


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from the stream files:
    `start` counts the ids of all documents before it in the whole store."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for part, path in zip(batch.column("part").to_pylist(), batch.column("path").to_pylist()):
                with store.open_input_file(f"{root}/{path}.arrows") as source:
                    ids = read_ids(source)
                with store.open_input_stream(f"{root}/{path}.places") as source:
                    places = pa.ipc.open_stream(source).read_all()
                sizes = places["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": places["doc_id"].combine_chunks(), "start": ends - sizes, "n_tokens": sizes,
                    "ids_crc32": pa.array(sums, pa.int64()), "part": pa.array(np.full(len(sizes), part, np.int32))})

    files = manifest.repartition(partitions(manifest.sparkSession), "part").mapInArrow(read, PLACES)
    # One row per file: the running total needs no more than that.
    before = manifest.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before"))
    return (files.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
