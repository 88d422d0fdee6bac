"""Column expressions over words that several corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def once(value: Column) -> Column:
    """`value`, worked out once for each row.  The optimizer copies a plain
    column into filters and lambdas that use it, where it would be worked out
    again for every element; it does not move anything past an `explode`."""
    return F.explode(F.array(value))


def kept_whole(documents: DataFrame) -> DataFrame:
    """Every row as one column `row`, so that no name of the input can clash
    with a name that a job adds, beside its `text` (null: empty)."""
    rows = documents.select(F.struct("*").alias("row"))
    return rows.withColumn("text", F.coalesce(F.col("row.text").cast("string"), F.lit("")))


def with_new_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of `kept_whole` with `text` as their text, and the number
    of its characters where they carry one."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])
