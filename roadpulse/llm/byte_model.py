"""How likely each text is: prediction by partial matching over bytes.

Texts are read as bytes: words with A-Z in lower case, a space after each, and
an end mark.  A trie counts which byte follows each context of up to `ORDER`
bytes in the texts to learn from.  A byte is predicted from the longest context
that the trie knows.  If it never followed there, an escape leads to the next
shorter context, whose counts leave out all bytes seen after the longer one; an
escape is as likely as the context has different followers (method C).  Below
the empty context all bytes that are left are equally likely.

The texts are taken in slices.  A slice looks up each different context and
byte, and each different word, once.  These keys are dealt into buckets and
travel as packed arrays, one for each slice and bucket: a row for each key would
take several times the memory and disk.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.shared import bytes_of, written
from roadpulse.llm.words import Words, row_slices

#: Longest context, in bytes.  With the byte that follows it must fit in 63 bits.
ORDER = 5
#: Bytes that no UTF-8 text holds: the end of a text, and what stands for a zero byte.
END, ZERO = 0xFF, 0xFE
#: Text whose keys are looked up together, and the part of it in one row.
SLICE_BYTES, ROW_BYTES = 24 << 20, 2 << 20
#: Text whose bytes are turned into keys at once.
WORK_BYTES = 1 << 20
#: Keys that a task holds before it adds up equal ones.
MOST_KEYS = 3_000_000
#: Added to every word count of the plain word score.
SMOOTHING = 0.1
#: Keys of words are negative, those of bytes in context are not.
END_WORD = -1

# Worker processes are forked, so Arrow's own threads stay out of them.
WRITE, READ = {"compression": "zstd", "use_threads": False}, {"use_threads": False}

SLICES = "slice long, n_bytes long, documents binary"
ASKED = "bucket long, slice long, keys binary, counts binary"
ANSWERS = "slice long, keys binary, found binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed with all first bytes first, then all second ones and so on."""
    return zlib.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(zlib.decompress(x.as_buffer()), np.uint8).reshape(8, -1).T).view(kind).ravel() for x in column]


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next."""
    return _packed(np.diff(keys, prepend=0))


def _unpacked_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(steps) for steps in _unpacked(column, np.int64)]


def _slices(batches):
    """Documents in rows of at most `ROW_BYTES` of text (a longer text comes
    alone), numbered by slices of about `SLICE_BYTES`."""
    number, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for at, texts in row_slices(batch["text"], ROW_BYTES):
            if size >= SLICE_BYTES:
                number, size = number + 1, 0
            size += texts.nbytes
            rows = batch.slice(at, len(texts))
            some, out = pa.record_batch([rows["doc_id"], rows["held_out"], texts], ["doc_id", "held_out", "text"]), pa.BufferOutputStream()
            with pa.ipc.new_stream(out, some.schema, options=pa.ipc.IpcWriteOptions(**WRITE)) as stream:
                stream.write_batch(some)
            yield pa.record_batch([pa.array([number]), pa.array([texts.nbytes]), pa.array([out.getvalue().to_pybytes()])], ["slice", "n_bytes", "documents"])


def _documents(column: pa.Array | pa.ChunkedArray):
    """The documents of each row of a slice, in parts of at most `WORK_BYTES`
    of text: ids, which are held out, and texts."""
    for row in column:
        rows = pa.ipc.open_stream(row.as_buffer(), options=pa.ipc.IpcReadOptions(**READ)).read_next_batch()
        for at, texts in row_slices(rows["text"], WORK_BYTES):
            yield rows["doc_id"].slice(at, len(texts)), rows["held_out"].slice(at, len(texts)), texts


def keys_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The key of each byte in its context, and where each text's begin; the
    key of each word, and where each text's begin."""
    words = Words(texts, lower=True)
    n, size = len(texts), words.end - words.start
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1  # a word may begin where another text's last word ends
    data = words.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    # Each text: as many zeros as a context has bytes, its words, the end mark.
    before = np.arange(len(size)) + (ORDER + 1) * words.doc + ORDER
    stream = np.full(len(data) + len(size) + n * (ORDER + 1), 32, dtype=np.uint8)
    stream[np.arange(len(data)) + np.repeat(before, size)] = np.where(data == 0, ZERO, data)
    total = np.zeros(len(size) + 1, dtype=np.int64)
    np.cumsum(size + 1, out=total[1:])
    begin = total[words.first[:-1]] + (ORDER + 1) * np.arange(n)
    stream[(begin[:, None] + np.arange(ORDER)).ravel()] = 0
    stream[total[words.first[1:]] + (ORDER + 1) * np.arange(n) + ORDER] = END
    keys = np.zeros(max(0, len(stream) - ORDER), dtype=np.int64)
    for k in range(ORDER + 1):
        keys <<= 8
        keys |= stream[k:len(stream) - ORDER + k]
    keys = keys[stream[ORDER:] != 0]
    return keys, begin - ORDER * np.arange(n), -2 - (words.hashes() >> np.uint64(2)).astype(np.int64), words.first


def _different(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    start = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[start], np.add.reduceat(counts[order], start) if len(start) else counts


def _keys_and_counts(texts: pa.Array, learns: np.ndarray):
    """Different keys of some texts, by kind, and how often those to learn from hold them."""
    keys, begin, words, first = keys_of(texts)
    for found, ends in ((keys, np.append(begin, len(keys))), (words, first), (np.full(len(texts), END_WORD), np.arange(len(texts) + 1))):
        # The lowest bit tells texts to learn from apart, so one sort counts both.
        both = (found << 1) | np.repeat(learns, np.diff(ends))
        both.sort()
        start = np.flatnonzero(np.diff(both, prepend=both[:1] - 1))
        both, n = both[start], np.diff(start, append=len(both))
        yield both >> 1, n * (both & 1)


def _counted(buckets: int):
    """Packs the different keys of each slice and their counts by bucket.  Rows
    of a slice that another task reads may name a key again."""
    def count(batches):
        slice_, parts = None, []

        def summed():
            return [_different(*map(np.concatenate, zip(*parts)))] if parts else []

        def out():
            for key, n in summed():
                bucket = key % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                own = np.split(order, cuts)
                yield pa.record_batch([pa.array([bucket[x[0]] for x in own], pa.int64()), pa.array([slice_] * len(own), pa.int64()),
                                       pa.array([_packed_keys(key[x]) for x in own], pa.binary()), pa.array([_packed(n[x]) for x in own], pa.binary())],
                                      ["bucket", "slice", "keys", "counts"])

        for batch in batches:
            for at, number in enumerate(batch["slice"].to_pylist()):
                if number != slice_:
                    yield from out()
                    slice_, parts = number, []
                for _, held_out, texts in _documents(batch["documents"].slice(at, 1)):
                    parts += _keys_and_counts(texts, ~held_out.to_numpy(zero_copy_only=False))
                    if sum(len(key) for key, _ in parts) > MOST_KEYS:
                        parts = summed()
        yield from out()

    return count


def _total(asked: pa.Table) -> pa.Table:
    """The different keys of a bucket and how often all slices hold them."""
    return pa.table(dict(zip(("key", "n"), _different(np.concatenate(_unpacked_keys(asked["keys"])), np.concatenate(_unpacked(asked["counts"], np.int64))))))


def _answered(asked: pa.Table, known: pa.Table) -> pa.Table:
    """What is known of the keys that each slice asks for."""
    key, value = (known[c].to_numpy() for c in ("key", "value"))
    order = np.argsort(key)
    key, value = key[order], value[order]
    found = [_packed(value[np.searchsorted(key, keys)]) for keys in _unpacked_keys(asked["keys"])]
    return pa.table([asked["slice"], asked["keys"], pa.array(found, pa.binary())], ["slice", "keys", "found"])


def _log_share(part: str, *others: str) -> Column:
    return F.log10(F.col(part) / sum(map(F.col, others), F.lit(0)))


def predictions(counts: DataFrame) -> DataFrame:
    """The log10 probability of every byte in its context: key, value.

    `counts` (key, n) tells how often each followed its longest context, each
    key once; 0 for those that are only asked for.  Contexts are taken from the empty one upwards,
    and each table holds what the next needs of it: whether the byte is known
    there, and else the probability that shorter contexts leave for it.
    """
    shorter = None
    for order in range(ORDER + 1):
        here = counts if order == ORDER else counts.groupBy(F.col("key").bitwiseAND((256 << 8 * order) - 1).alias("key")).agg(F.sum("n").alias("n"))
        same_context = Window.partitionBy(F.shiftright("key", 8))
        seen = F.col("n") > 0
        if shorter is None:
            here = here.select("*", F.lit(0).alias("s_n"), F.lit(0).alias("s_total"), F.lit(0).alias("s_kinds"), F.lit(0.0).alias("s_below"))
        else:
            here = here.withColumn("s_key", F.col("key").bitwiseAND((256 << 8 * (order - 1)) - 1)).join(
                shorter.toDF("s_key", "s_n", "s_total", "s_kinds", "s_below"), "s_key")
        here = here.select("key", "n", F.sum("n").over(same_context).alias("total"), F.count(F.when(seen, 1)).over(same_context).alias("kinds"),
                           F.coalesce(F.sum(F.when(seen, F.col("s_n"))).over(same_context), F.lit(0)).alias("taken"), "s_n", "s_total", "s_kinds", "s_below")
        if shorter is None:
            below = -F.log10(F.greatest(F.lit(256) - F.col("kinds"), F.lit(1)))
        else:
            here = here.withColumn("left", F.col("s_total") - F.col("taken")).withColumn("left_kinds", F.col("s_kinds") - F.col("kinds"))
            below = (F.when(F.col("s_n") > 0, _log_share("s_n", "left", "left_kinds"))
                     .when(F.col("left_kinds") > 0, _log_share("left_kinds", "left", "left_kinds") + F.col("s_below")).otherwise(F.col("s_below")))
        shorter = here.select("key", "n", "total", "kinds", F.when(seen, 0.0).otherwise(below).alias("below"))
    return shorter.select("key", F.when(F.col("n") > 0, _log_share("n", "total", "kinds")).when(
        F.col("kinds") > 0, _log_share("kinds", "total", "kinds") + F.col("below")).otherwise(F.col("below")).alias("value"))


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every text: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens that texts to learn from hold), train_tokens (all tokens of
    those), base_score (log10 probability by smoothed word counts), score
    (log10 probability by the byte model).

    The model learns from documents for which `held_out` is false or null.
    Null texts count as empty and have an end only.  Repeated ids are scored
    row by row and other columns are ignored.  A long text is held by one task
    whole.  With nothing to learn from, all bytes are equally likely.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    # A task that reads less than a slice would ask for the same keys as others do.
    if size := bytes_of(documents):
        rows = rows.coalesce(1 + size // SLICE_BYTES)
    slices = written(rows.mapInArrow(_slices, SLICES), "text-slices")
    buckets = 1 + (slices.agg(F.sum("n_bytes")).first()[0] or 0) // SLICE_BYTES
    asked = written(slices.select("slice", "documents").mapInArrow(_counted(buckets), ASKED), "context-counts")
    totals = written(asked.groupBy("bucket").applyInArrow(_total, "key long, n long"), "context-totals")
    words = totals.where("key < 0")
    n, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    values = words.select("key", F.col("n").cast("double").alias("value")).union(predictions(totals.where("key >= 0")).select("key", F.col("value").cast("float").cast("double")))
    values = values.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    answers = asked.select("bucket", "slice", "keys").groupBy("bucket").cogroup(values.groupBy("bucket")).applyInArrow(_answered, ANSWERS)
    room = n + SMOOTHING * (kinds + 1)

    def scored(own: pa.Table, found: pa.Table) -> pa.Table:
        key, value = np.concatenate(_unpacked_keys(found["keys"])), np.concatenate(_unpacked(found["found"], np.float64))
        order = np.argsort(key)
        key, value = key[order], value[order]
        end, out = value[np.searchsorted(key, END_WORD)], []
        for ids, held_out, texts in _documents(own["documents"]):
            contexts, begin, words, first = keys_of(texts)
            counts = value[np.searchsorted(key, words)]
            sums = [np.append(0, np.cumsum(x)) for x in (counts > 0, np.log10((counts + SMOOTHING) / room))]
            known, base = (s[first[1:]] - s[first[:-1]] for s in sums)
            out.append(pa.table({
                "doc_id": ids, "held_out": held_out, "n_tokens": np.diff(first) + 1,
                "n_known": known.astype(np.int64) + int(end > 0), "base_score": base + np.log10((end + SMOOTHING) / room),
                "score": np.add.reduceat(value[np.searchsorted(key, contexts)], begin)}))
        return pa.concat_tables(out)

    result = slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(scored, SCORES)
    return result.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
