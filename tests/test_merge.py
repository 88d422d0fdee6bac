"""Last arrival per key and seq-guarded upserts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadpulse.catalog import SPECS
from roadpulse.operators.merge import as_replica, latest_per_key, merge, upsert

SPEC = SPECS["missing_person_info"]
COLS = "missing_id string, missing_name string, missing_age int, missing_identity string, " \
       "registered_at timestamp_ntz, updated_at timestamp_ntz, missing_location string"


def _changes(spark, rows):
    """rows: (seq, key, name)."""
    return spark.createDataFrame([(k, n, None, None, None, None, None, s) for s, k, n in rows], COLS + ", seq long")


def _brute_latest(rows):
    best = {}
    for s, k, n in rows:
        if k is None:
            continue
        f = k.rstrip(" ").lower()
        if f not in best or s > best[f][0]:
            best[f] = (s, k, n)
    return best


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = ["A", "a", "A  ", "b", "B", "c", None]
    rows = [(i, rnd.choice(keys), f"n{i}") for i in rnd.sample(range(1000), 200)]
    # One key holds a third of all rows.
    rows += [(2000 + i, "hot", f"h{i}") for i in range(100)]
    got = {r.missing_id.rstrip(" ").lower(): (r.seq, r.missing_id, r.missing_name)
           for r in latest_per_key(_changes(spark, rows), "missing_id").collect()}
    assert got == _brute_latest(rows)


def _target(spark):
    rows = [("A", "old-a", 1, None, None, None, None), ("B", "old-b", 2, None, None, None, None)]
    return spark.createDataFrame(rows, COLS)


def test_upsert_replaces_whole_row_and_inserts(spark):
    changes = _changes(spark, [(5, "a ", "new-a"), (3, "C", "new-c"), (4, "C", "newer-c")])
    out = {r.missing_id: (r.missing_name, r.missing_age) for r in merge(_target(spark), changes, SPEC).collect()}
    # The change's key spelling replaces the stored one and its null age overwrites.
    assert out == {"a ": ("new-a", None), "B": ("old-b", 2), "C": ("newer-c", None)}


def test_upsert_twice_equals_once_and_stale_changes_lose(spark):
    changes = _changes(spark, [(5, "A", "x5"), (9, "B", "y9")])
    once = upsert(as_replica(_target(spark), SPEC), changes, SPEC)
    twice = upsert(once, changes, SPEC)
    assert sorted(once.collect()) == sorted(twice.collect())
    stale = upsert(twice, _changes(spark, [(4, "A", "older")]), SPEC)
    assert {r.missing_id: r.missing_name for r in stale.collect()}["A"] == "x5"


def test_batch_split_does_not_change_result(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["A", "b", "C", "d "]), f"v{i}") for i in range(60)]
    whole = upsert(as_replica(_target(spark), SPEC), _changes(spark, rows), SPEC)
    state = as_replica(_target(spark), SPEC)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    for i in range(0, 60, 7):
        # Each applied batch is materialized, as replication writes each version.
        nxt = upsert(state, _changes(spark, shuffled[i:i + 7]), SPEC)
        state = spark.createDataFrame(nxt.collect(), nxt.schema)
    assert sorted(state.drop("_seq").collect()) == sorted(whole.drop("_seq").collect())
