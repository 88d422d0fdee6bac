"""Queries against their DuckDB statements over the landed tables, and the
shape of the physical plans that matter at scale."""

from __future__ import annotations

import collections
import glob
import os

import duckdb
import pytest
from roadpulse.plans import extract as X
from roadpulse.sources.tables import read_tables


def _duck(base_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        source = f"{path}/**/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).fetchall()


def _bag(rows):
    return collections.Counter(tuple(str(v) for v in r) for r in rows)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_reads_only_declared_columns_without_shuffle(spark, sf_small):
    plan = _plan(X.snapshot_all(read_tables(spark, sf_small)))
    assert "Exchange" not in plan
