"""Small tables built by tests: any column left out is null."""

from __future__ import annotations

from roadpulse.catalog import SPECS


def make(spark, name, rows):
    s = SPECS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in s.names) for r in rows], s.schema)


def make_all(spark, **given):
    return {n: make(spark, n, given.get(n, [])) for n in SPECS}
