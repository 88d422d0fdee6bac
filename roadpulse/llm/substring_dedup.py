"""Removal of long passages that occurred before, word for word.

Every window of a fixed number of words gets a Rabin-Karp hash.  Spark brings
equal hashes together, where the first occurrence in document order stands
and every later one is removed; overlapping windows merge into maximal
intervals.  A window that repeats within one task's rows is settled there, so
a passage that a third of all documents hold reaches the comparison once per
task and not once per document.  Settled windows go straight to the block of
rows that merges their document's intervals, thinned to those that cover the
same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shared import small_side, written
from roadpulse.llm.words import Words, mix, row_slices

WINDOW = 20

#: Bytes of text whose windows one group compares, or whose intervals it merges.
GROUP_BYTES = 16 << 20

POSTS = "part int, docs binary, counts binary, starts binary, hashes binary"
LATER = "part int, docs binary, counts binary, starts binary"
INTERVALS = "doc_id long, first_word array<int>, end_word array<int>"
KEPT = "doc_id long, n_words long, n_removed long, text string"


def later_ones(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows also start earlier; rows come in order of document and start."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return later


def by_document(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each run of one document."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(docs)))


def covering(docs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which windows to keep of runs that move on word by word, so that they
    cover the same words: every `size`-th and the last."""
    if not len(docs):
        return np.zeros(0, bool)
    new = np.ones(len(docs) + 1, bool)
    new[1:-1] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.maximum.accumulate(np.where(new[:-1], np.arange(len(docs)), 0))
    return ((starts - starts[first]) % size == 0) | new[1:]


def share_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Deals hashes evenly to numbered parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def packed(part: np.ndarray, docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None = None) -> Iterator[tuple]:
    """Windows as one row for each part, in their order."""
    order = np.argsort(part, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        first, counts = by_document(docs[at])
        narrow = np.uint16 if starts[at].max() < 1 << 16 else np.uint32
        yield (int(part[at[0]]), docs[at][first].tobytes(), counts.astype(np.int32).tobytes(), starts[at].astype(narrow).tobytes(),
               None if hashes is None else hashes[at].tobytes())


def unpacked(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of the windows in `rows`."""
    docs, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for r in rows:
        counts = np.frombuffer(r["counts"], np.int32)
        docs.append(np.repeat(np.frombuffer(r["docs"], np.int64), counts))
        starts.append(np.frombuffer(r["starts"], np.uint16 if len(r["starts"]) == 2 * counts.sum() else np.uint32).astype(np.int64))
    return np.concatenate(docs), np.concatenate(starts)


def table_of(rows: list[tuple], n_blobs: int) -> pa.Table:
    names = ["part", "docs", "counts", "starts", "hashes"][:n_blobs + 1]
    return pa.table([pa.array([r[k] for r in rows], pa.binary() if k else pa.int32()) for k in range(n_blobs + 1)], names)


def posted(documents: DataFrame, size: int, groups: int) -> DataFrame:
    """Windows by hash range, many to a row.  Rows without hashes hold windows
    that are known to repeat, by the group that merges their document."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, texts in row_slices(batch.column("text")):
                own = ids[at:at + len(texts)]
                if (own[1:] < own[:-1]).any():
                    order = np.argsort(own, kind="stable")
                    own, texts = own[order], texts.take(pa.array(order))
                words = Words(texts)
                place, hashes = words.windows(size)
                row = words.doc[place]
                docs, starts = own[row], place - words.first[row]
                known = later_ones(hashes, docs, starts)
                rows = list(packed(share_of(hashes[~known], groups), docs[~known], starts[~known], hashes[~known]))
                docs, starts = docs[known], starts[known]
                kept = covering(docs, starts, size)
                rows += packed(share_of(mix(docs[kept].view(np.uint64)), groups), docs[kept], starts[kept])
                yield from table_of(rows, 4).to_batches()

    return documents.mapInArrow(post, POSTS)


def repeated_intervals(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """`doc_id`, and the maximal word intervals that repeat earlier text, as
    parallel arrays of first words and ends; documents without one are left out."""
    known = documents.filter("doc_id is not null and text is not null")
    # By the text alone, so that a group's memory stays the same at every size.
    groups = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES

    def later(table: pa.Table) -> pa.Table:
        """The windows of one hash range that also start earlier."""
        rows = table.to_pylist()
        settled = [(r["part"], r["docs"], r["counts"], r["starts"]) for r in rows if r["hashes"] is None]
        rows = [r for r in rows if r["hashes"] is not None]
        docs, starts = unpacked(rows)
        hashes = np.frombuffer(b"".join(r["hashes"] for r in rows), np.uint64)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        many = np.flatnonzero(counts[inverse] > 1)
        many = many[np.lexsort((starts[many], docs[many]))]
        many = many[later_ones(hashes[many], docs[many], starts[many])]
        docs, starts = docs[many], starts[many]
        return table_of([*settled, *packed(share_of(mix(docs.view(np.uint64)), groups), docs, starts)], 3)

    def merge(table: pa.Table) -> pa.Table:
        """The intervals of one group of documents."""
        docs, starts = unpacked(table.to_pylist())
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        new = np.ones(len(docs) + 1, bool)
        new[1:-1] = (docs[1:] != docs[:-1]) | (starts[1:] - starts[:-1] > size)
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        row, counts = by_document(docs[first])
        ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        return pa.table({"doc_id": docs[first][row], "first_word": pa.ListArray.from_arrays(ends, pa.array(starts[first].astype(np.int32))),
                         "end_word": pa.ListArray.from_arrays(ends, pa.array((starts[last] + size).astype(np.int32)))})

    return posted(known, size, groups).groupBy("part").applyInArrow(later, LATER).groupBy("part").applyInArrow(merge, INTERVALS)


def remove_repeats(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document the number of its words, of those removed, and the kept
    words joined by one space.

    Words that a repeated window covers go; windows are judged on the input,
    so the first occurrence of a passage always stays.  Null and empty texts
    have no words.  Rows that share an id are one document: a row repeated
    with its id is no earlier text.  A row without id keeps its whole text.
    Other columns are not read; an empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    intervals = written(repeated_intervals(documents, size), "repeated-intervals")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, firsts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "first_word", "end_word"))):
                words = (text or "").encode().split()
                n = len(words)
                for a, b in zip(reversed(firsts or []), reversed(ends or [])):
                    del words[a:b]
                n_words.append(n)
                n_removed.append(n - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return documents.join(small_side(intervals), "doc_id", "left").mapInArrow(keep, KEPT)
