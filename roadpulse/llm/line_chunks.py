"""Removal of runs of lines that other documents hold too.

A rolling hash is taken of every two neighbouring lines with words, together
with the blank lines between them, in every document.  Pairs whose hash occurs
again are fetched and compared as text; where they are equal, the first
document keeps them and all others lose them.  A longer shared passage is a
run of such pairs, so it goes from its first line to its last, whatever stands
around it and however much of it each document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.native import kept_whole, with_new_text
from roadpulse.llm.shared import small_side, texts_of, written

#: Rows and characters that a worker gathers before it hands them on.
ROWS_AT_ONCE = 50_000
CHARS_AT_ONCE = 4 << 20

PAIRS = "doc_key long, doc_id long, first_line int, end_line int, pair long, own_end int"
PAIR_TEXTS = "pair long, text string"


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_pairs(lines: list[str]) -> Iterator[tuple[int, int, int]]:
    """First line, end and rolling hash of every two neighbouring lines with
    words."""
    rolled, last = 0, -1
    for i, line in enumerate(lines):
        own = xxhash.xxh3_64_intdigest(line.encode())
        # An odd factor loses no bit of the lines before.
        rolled = (rolled * 0x9E3779B97F4A7C15 + own) & 0xFFFFFFFFFFFFFFFF
        if line.strip():
            if last >= 0:
                yield last, i + 1, signed(rolled)
            rolled, last = own, i


def pair_places(documents: DataFrame) -> DataFrame:
    """Every pair with its place; `own_end` is where the pair's first place in
    the same document ends, if this is a later one."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                               ["doc_key", "doc_id", "first_line", "end_line", "pair", "own_end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for key, doc_id, text in zip(batch.column("doc_key").to_pylist(), batch.column("doc_id").to_pylist(), texts_of(batch, "text")):
                own: dict[int, int] = {}
                for first, end, pair in line_pairs(text.split("\n")):
                    rows.append((key, doc_id, first, end, pair, own.get(pair)))
                    own.setdefault(pair, end)
                    if len(rows) == ROWS_AT_ONCE:
                        yield table(rows)
                        rows = []
            if rows:
                yield table(rows)

    return documents.mapInArrow(find, PAIRS)


def equal_pairs(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of `repeated` (pair) that are the same text everywhere."""
    def table(found: set[tuple[int, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.string()))], ["pair", "text"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, str]] = set()
            chars = 0
            for text in texts_of(batch, "text"):
                lines = text.split("\n")
                for first, end, pair in line_pairs(lines):
                    part = "\n".join(lines[first:end])
                    found.add((pair, part))
                    chars += len(part)
                    if chars > CHARS_AT_ONCE:
                        yield table(found)
                        found, chars = set(), 0
            if found:
                yield table(found)

    return (documents.select("text").mapInArrow(texts, PAIR_TEXTS).join(repeated, "pair", "left_semi")
            .groupBy("pair", "text").agg(F.count("*").alias("n"))
            .groupBy("pair").agg(F.count("*").alias("n_texts")).filter("n_texts = 1").select("pair"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document as `row` with the `text` that stays, `n_lines` and
    `n_removed`.

    The document with the smallest id keeps a repeated pair of lines, at its
    first place.  Rows that share an id are one document and do not repeat
    each other; a row without id keeps its whole text.  Null texts are empty,
    and an empty text has no line.  An empty table gives an empty result;
    input columns of any name stay within `row`.
    """
    rows = (kept_whole(documents).withColumn("doc_id", F.col("row.doc_id").cast("long"))
            .withColumn("doc_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))))
    known = rows.select("doc_key", "doc_id", "text").filter("doc_id is not null and contains(text, '\\n')")
    places = written(pair_places(known), "line-pairs")
    repeated = written(places.groupBy("pair").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("own_end").alias("n_again"))
                       .filter("first_doc <> last_doc or n_again > 0").select("pair", "first_doc"), "repeated-pairs")
    equal = written(equal_pairs(known, small_side(repeated.select("pair"))).join(repeated, "pair"), "equal-pairs")
    # In the document that keeps a pair, a later place may overlap the first, which stays whole.
    first_gone = F.when(F.col("doc_id") == F.col("first_doc"), F.greatest("first_line", "own_end")).otherwise(F.col("first_line"))
    removed = written(places.join(small_side(equal), "pair").filter("doc_id <> first_doc or own_end is not null")
                      .select("doc_key", first_gone.alias("first_line"), "end_line").distinct()
                      .groupBy("doc_key").agg(F.collect_list(F.sequence("first_line", F.col("end_line") - 1)).alias("gone")), "removed-lines")
    lines = F.split("text", "\n", -1)
    # Sets of places, so that the work grows with the lines and not with lines times pairs.
    places_left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.flatten("gone"))
    stays = F.transform(places_left, lambda i: F.get("lines", i))
    return (rows.join(small_side(removed), "doc_key", "left")
            .withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
            .withColumn("left", F.when(F.col("gone").isNotNull(), stays))
            .select("row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("text"),
                    F.when(F.col("text") == "", 0).otherwise(F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                    F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).cast("long").alias("n_removed")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """All rows and columns of `documents`, with the text that stays."""
    return with_new_text(without_repeated_lines(documents), documents.columns)
