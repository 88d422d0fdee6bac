"""Bounded, typed reads of landed database tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS, TableSpec
from roadpulse.functions.timestamps import ts_literal
from roadpulse.operators.constraints import read_as_declared


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """A landed table with its declared columns and types.  Column pruning
    and pushed filters of later steps reach the scan."""
    return read_as_declared(spark.read.parquet(path), spec)


def read_tables(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    names = names or list(SPECS)
    return {n: read_parquet_table(spark, SPECS[n], table_path(base_dir, n)) for n in names}


def in_ranges(df: DataFrame, column: str, n: int) -> DataFrame:
    """``df`` read as ``n`` ranges of a timestamp column, each with its own
    filter on the scan; rows without a value come with the first range."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or n < 2:
        return df
    c, bounds = F.col(column), [ts_literal(low + (high - low) * k / n) for k in range(1, n)]
    parts = [df.where(c.isNull() | (c < bounds[0])), *(df.where((c >= a) & (c < b)) for a, b in zip(bounds, bounds[1:])), df.where(c >= bounds[-1])]
    return reduce(DataFrame.union, parts)
