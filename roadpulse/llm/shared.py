"""Helpers that several corpus jobs use: tokenizer files, size-checked joins
and Arrow rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.words import row_slices, span_hashes
from roadpulse.sources import scratch

#: A side is broadcast only if the rows it holds, as written to Parquet, take
#: at most this much; larger sides are joined by a shuffle.
BROADCAST_BYTES = 24 << 20


def tokenizer_json(path: str) -> str:
    """A tokenizer definition, read on the driver; it is a few megabytes and
    travels to the tasks, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` as a table in the shared scratch folder: computed once, and safe
    when executors are lost."""
    return scratch.materialize(df, f"{scratch.new_run_dir(df.sparkSession, label)}/table")


def bytes_of(df: DataFrame) -> int:
    """Size on disk of a table that `written` returned."""
    spark = df.sparkSession
    total = 0
    for name in df.inputFiles():
        fs, path = scratch.hadoop_fs(spark, name)
        total += fs.getFileStatus(path).getLen()
    return total


def small_side(df: DataFrame) -> DataFrame:
    """A written table, marked for broadcast only if its size allows."""
    return F.broadcast(df) if bytes_of(df) <= BROADCAST_BYTES else df


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class PieceEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    A text is cut before every space or line feed that follows a visible
    character, and before a mark that follows an ASCII letter; no token crosses
    such a place.  All pieces of a few megabytes of text are hashed at once, each
    different one is encoded once, and the ids are gathered from there without a
    loop over pieces.  The memory is emptied when it holds `room` pieces, which
    changes speed only.
    """

    #: Marks before which a word ends.  Those that special tokens are spelled with are not among them.
    MARKS = b"!#$%&)*,-./:;?"

    #: The first bytes of characters that may be white space outside ASCII.
    WIDE_SPACES = ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], room: int = 2_000_000):
        self.encode, self.room = encode, room
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begin = self.size = np.zeros(0, np.int64)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where a space follows a visible character, or a mark a letter.  A
        character that shares its first bytes with a wide space counts as one:
        fewer cuts do no harm."""
        before = data[:-1]
        visible = (before > 0x20) & (before != 0x7F)
        for first, second in self.WIDE_SPACES:
            at = np.flatnonzero((before[:-1] == first) & (before[1:] == second))
            last = at + (1 if first < 0xE0 else 2)
            visible[last[last < len(visible)]] = False
        follows = np.zeros(256, dtype=np.uint8)
        follows[[0x0A, 0x20]], follows[list(self.MARKS)] = 1, 2
        kind = follows[data[1:]]
        letter = ((before | 0x20) - np.uint8(97)) < 26
        return np.flatnonzero((visible & (kind == 1)) | (letter & (kind == 2))) + 1

    def _places(self, hashes: np.ndarray, pieces: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Where the memory holds each of some different pieces; new ones are encoded first."""
        if len(self.known) > self.room:
            self._forget()
        order = np.argsort(hashes)
        wanted = hashes[order]  # looked up in order, which is many times faster
        at = np.searchsorted(self.known, wanted)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != wanted) if len(self.known) else np.arange(len(wanted))
        if len(new):
            ids = list(self.encode(pieces(order[new])))
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            begin = len(self.ids) + np.cumsum(size) - size
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), "<u4", int(size.sum())))
            self.known, self.begin, self.size = (np.insert(old, at[new], more) for old, more in (
                (self.known, wanted[new]), (self.begin, begin), (self.size, size)))
            at = np.searchsorted(self.known, wanted)
        places = np.empty_like(at)
        places[order] = at
        return places

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Yields the ids of each text, in order; null texts are empty."""
        for _, some in row_slices(texts):
            ends = np.frombuffer(some.buffers()[1], np.int64)[some.offset:some.offset + len(some) + 1]
            raw = some.buffers()[2]
            data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw is not None else np.zeros(0, np.uint8)
            ends = ends - ends[0]
            if not len(data):
                yield from [b""] * len(some)
                continue
            begins = np.zeros(len(data), dtype=bool)
            begins[ends[:-1][np.diff(ends) > 0]] = begins[self._cuts(data)] = True
            start = np.flatnonzero(begins)
            stop = np.append(start[1:], len(data))
            coded = pa.array(span_hashes(data, start, stop)).dictionary_encode()
            number = coded.indices.to_numpy()
            example = np.zeros(len(coded.dictionary), np.int64)
            example[number] = np.arange(len(number))
            place = self._places(coded.dictionary.to_numpy(), lambda at: _spelled(data, start[example[at]], stop[example[at]]))[number]
            size = self.size[place]
            after = np.cumsum(size)
            ids = self.ids[np.repeat(self.begin[place] - after + size, size) + np.arange(after[-1])]
            limits = np.append(0, after)[np.searchsorted(start, ends)]
            for a, b in zip(limits, limits[1:]):
                yield ids[a:b].tobytes()


def _spelled(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(start.tolist(), stop.tolist())]


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> PieceEncoder:
    """An encoder that asks the tokenizers library for each distinct piece.
    The tasks that a worker process runs in turn share one and what it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(pieces), 20_000):
            yield from (got.ids for got in tokenizer.encode_batch_fast(pieces[at:at + 20_000], add_special_tokens=False))

    return PieceEncoder(encode)


def texts_of(batch: pa.RecordBatch, name: str) -> list[str]:
    return ["" if t is None else t for t in batch.column(name).to_pylist()]
