"""Streaming replication from topics into keyed replicas."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS
from roadpulse.functions.messages import to_messages
from roadpulse.operators.merge import merge
from roadpulse.sources import scratch
from roadpulse.sources.replica import BETWEEN, ReplicaStore, Run
from roadpulse.sources.topics import FileTopics, LandedLog
from roadpulse.streaming.replicate import Replicator, prepare, run_stream
from tests.tables import make, make_all

T0 = dt.datetime(2025, 3, 10)


def _trip_versions(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(120):
        k = rnd.choice(["S1", "s1 ", "S2", "S3", "S4", "S5", "hot"]) if i % 3 else "hot"
        rows.append({"session_id": k, "car_id": f"car{i}", "updated_at": T0 + dt.timedelta(seconds=i, milliseconds=250)})
    return rows


def _publish_one_by_one(spark, root, table, rows, per_file):
    """Publish each row as its own message, in list order, ``per_file`` per file."""
    topics = FileTopics(root, max_rows_per_file=per_file)
    msgs = to_messages(make(spark, table, rows), SPECS[table]).coalesce(1)
    topics.publish(msgs)
    return topics


def _replicate(spark, topics, table, initial, per_trigger, stop_after=None, run=None):
    run = run or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = Replicator(ReplicaStore(f"{run}/replica"), (table,))
    rep.initialize({table: initial})
    if stop_after is not None:
        with pytest.raises(Exception, match="stopped after writing batch"):
            run_stream(topics.subscribe(spark, [table], max_files_per_trigger=per_trigger), rep,
                       f"{run}/checkpoint", stop_after_batch=stop_after)
    run_stream(topics.subscribe(spark, [table], max_files_per_trigger=per_trigger), rep, f"{run}/checkpoint")
    return rep.replica(spark, table)


def test_restart_and_batch_size_do_not_change_the_replica(spark):
    table = "driving_session"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _trip_versions(spark)
    topics = _publish_one_by_one(spark, f"{root}/topics", table, rows, per_file=9)
    initial = make(spark, table, [{"session_id": "S9", "car_id": "kept"}, {"session_id": "S2", "car_id": "replaced"}])
    log = topics.read(spark)
    changes = log.select("seq", F.from_json("payload", SPECS[table].schema).alias("m")).select("seq", "m.*")
    expect = sorted(merge(initial, changes.withColumn("updated_at", F.date_trunc("second", "updated_at")
                                                      .cast("timestamp_ntz")), SPECS[table]).collect())
    one_go = sorted(_replicate(spark, topics, table, initial, per_trigger=100).collect())
    small = sorted(_replicate(spark, topics, table, initial, per_trigger=1).collect())
    resumed = sorted(_replicate(spark, topics, table, initial, per_trigger=2, stop_after=2).collect())
    assert one_go == expect and small == expect and resumed == expect
    assert {r.session_id for r in one_go} == {"S9", "S2", "S3", "S4", "S5", "hot", "S1", "s1 "} - {"S1", "s1 "} | \
        {r.session_id for r in one_go if r.session_id.strip().lower() == "s1"}
    assert sum(1 for r in one_go if r.session_id.strip().lower() == "s1") == 1


def test_children_wait_for_parents_and_bad_rows_are_set_aside(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topics = FileTopics(f"{run}/topics", max_rows_per_file=1)
    trip = SPECS["driving_session"]
    drowsy = SPECS["drowsy_drive"]
    # The child arrives first, its parent one batch later; a second child never gets a parent.
    topics.publish(to_messages(make(spark, "drowsy_drive", [{"drowsy_id": "D1", "session_id": "s1 "},
                                                             {"drowsy_id": "D2", "session_id": "ghost"}]), drowsy).coalesce(1))
    topics.publish(to_messages(make(spark, "driving_session", [{"session_id": "S1"}]), trip))
    # Made-up broken messages: unreadable text and a null mandatory column.
    bad = spark.createDataFrame([("drowsy_drive", "x", "{not json"),
                                 ("drowsy_drive", "d3", '{"drowsy_id":"D3","session_id":null}')],
                                "topic string, key string, value string")
    topics.publish(bad)
    tables = ("driving_session", "drowsy_drive")
    rep = Replicator(ReplicaStore(f"{run}/replica"), tables, check_parents=True,
                     side_tables={"vehicle_exterior_image": make(spark, "vehicle_exterior_image", []),
                                  "uservehicle": make(spark, "uservehicle", [])})
    rep.initialize(make_all(spark))
    run_stream(topics.subscribe(spark, list(tables), max_files_per_trigger=1), rep, f"{run}/checkpoint")
    assert {r.drowsy_id for r in rep.replica(spark, "drowsy_drive").collect()} == {"D1"}
    assert {r.session_id for r in rep.replica(spark, "driving_session").collect()} == {"S1"}
    waiting = {(r.table_name, r.pk, r.parent_key) for r in rep.orphans(spark).collect()}
    assert waiting == {("drowsy_drive", "D2", "ghost")}
    reasons = {r.reason for r in rep.store.quarantine(spark).collect()}
    assert reasons == {"unparsable", "not_null:session_id"}


def _trips(spark, *rows):
    return spark.createDataFrame([("driving_session", seq, f'{{"session_id":"{k}","car_id":"{car}"}}') for seq, k, car in rows],
                                 "topic string, seq long, payload string")


def _started(spark, **options):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = Replicator(ReplicaStore(f"{run}/replica", **options.pop("store", {})), ("driving_session",), **options)
    rep.initialize({"driving_session": make(spark, "driving_session", [{"session_id": f"T{i}", "car_id": "old"} for i in range(20)])})
    return rep


def _state(spark, rep):
    return {r.session_id: r.car_id for r in rep.replica(spark, "driving_session").collect()}


def test_a_stop_while_a_batch_is_written_loses_nothing(spark):
    rep = _started(spark, store={"fan_out": 2})
    batches = [_trips(spark, (1, "T1", "a"), (2, "N1", "a")), _trips(spark, (3, "T2", "b")), _trips(spark, (4, "T1", "c"))]
    expect = {f"T{i}": "old" for i in range(20)}
    for number, (batch, new) in enumerate(zip(batches, [{"T1": "a", "N1": "a"}, {"T2": "b"}, {"T1": "c"}])):
        # A half-written folder, as a stop leaves it, does not count.
        batch.limit(0).select("seq").write.parquet(half := rep.store._path("driving_session", "rows", Run((number + 1) * BETWEEN, (number + 1) * BETWEEN).name))
        scratch.remove_own(spark, f"{half}/_SUCCESS")
        assert _state(spark, rep) == expect
        expect |= new
        for _ in range(2):  # a stop before the commit replays the batch
            rep.apply_batch(batch, number)
            assert _state(spark, rep) == expect


def test_batch_splits_do_not_matter_when_the_newest_version_waits(spark):
    messages = [(1, "N1", "known"), (2, "N1", "ghost")]
    got = []
    for batches in ([messages], [messages[:1], messages[1:]]):
        rep = _started(spark, check_parents=True, side_tables={"uservehicle": make(spark, "uservehicle", [{"car_id": "known"}])})
        for number, rows in enumerate(batches):
            rep.apply_batch(_trips(spark, *rows), number)
        got.append((_state(spark, rep)["N1"], [(r.pk, r.seq, r.parent_key) for r in rep.orphans(spark).collect()]))
    assert got == [("known", [("N1", 2, "ghost")])] * 2


def test_a_log_in_a_folder_gives_the_same_replica_as_in_a_file(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = _trips(spark, (1, "T1", "a"), (2, "N1", "b")).withColumn("published_at", F.lit("2025-03-10").cast("timestamp_ntz"))
    log.repartition(2).write.parquet(f"{run}/topic_messages.parquet")
    rep = _started(spark)
    run_stream(LandedLog(f"{run}/topic_messages.parquet").subscribe(spark, ["driving_session"]), rep, f"{run}/checkpoint")
    assert {"T1": "a", "N1": "b"}.items() <= _state(spark, rep).items()


def test_positions_count_within_a_partition(spark):
    rep = _started(spark)
    rep.apply_batch(_trips(spark, (1, "N1", "a"), (1, "N2", "b")).withColumn("partition", F.when(F.col("payload").contains("N1"), 0).otherwise(1)), 0)
    assert {"N1": "a", "N2": "b"}.items() <= _state(spark, rep).items()


def test_many_small_batches_never_rewrite_a_large_base(spark):
    rep = _started(spark, store={"fan_out": 3})
    rep.initialize({"driving_session": make(spark, "driving_session", [{"session_id": f"T{i}", "car_id": f"car {i * 7919}"} for i in range(20_000)])})
    for number in range(10):
        rep.apply_batch(_trips(spark, (number, f"T{number % 4}", f"b{number}")), number)
    runs = rep.store.runs(spark, "driving_session")
    assert runs[0] == Run(0, 0)
    assert [(r.level, r.last - r.first) for r in runs[1:]] == [(2, 8 * BETWEEN), (0, 0)]
    state = _state(spark, rep)
    assert len(state) == 20_000 and [state[f"T{i}"] for i in range(5)] == ["b8", "b9", "b6", "b7", f"car {4 * 7919}"]


def test_changes_as_large_as_the_base_are_merged_into_it(spark):
    rep = _started(spark, store={"fan_out": 2})
    for number in range(3):
        rep.apply_batch(_trips(spark, *[(100 * number + i, f"N{i}", f"b{number}") for i in range(50)]), number)
    assert [r.first for r in rep.store.runs(spark, "driving_session")] == [0, 3 * BETWEEN]
    assert len(_state(spark, rep)) == 70


def test_deleted_rows_stay_away_until_a_newer_message(spark):
    rep = _started(spark, store={"fan_out": 2})
    rep.apply_batch(_trips(spark, (5, "N1", "a")), 0)
    for key in ("T1", "N1"):
        state = rep.store.state(spark, "driving_session")
        rep.store.remove("driving_session", state.where(F.col("session_id") == key))
    assert not {"T1", "N1"} & set(_state(spark, rep))
    wanted = spark.createDataFrame([("t1",), ("t2",), ("n1",), (None,)], "k string")
    assert [r._pk for r in rep.store.known(wanted, "driving_session").collect()] == ["t2"]
    rep.apply_batch(_trips(spark, (4, "N1", "older"), (6, "T1", "back")), 1)
    assert "N1" not in _state(spark, rep) and _state(spark, rep)["T1"] == "back"
    assert {r._pk for r in rep.store.known(wanted, "driving_session").collect()} == {"t1", "t2"}


def test_a_parent_lookup_reads_only_the_buckets_of_the_named_keys(spark):
    rep = _started(spark)
    found = rep.store.known(spark.createDataFrame([("t1",)], "k string"), "driving_session")
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_messages_of_a_batch_are_parsed_once(spark, tmp_path):
    messages = _trips(spark, (1, "T1", "a"), (1, "T1", "a"), (2, "x" * 300, "b"), (2, "x" * 300, "b"))
    held = []

    def hold(rows):
        held.append(scratch.materialize(rows, f"{tmp_path}/held-{len(held)}"))
        return held[-1]

    clean, bad = prepare(messages, SPECS["driving_session"], hold=hold)
    assert len(held) == 1
    assert not any("from_json" in df._jdf.queryExecution().toString() for df in (clean, bad))
    assert {(r.seq, r.session_id) for r in clean.collect()} == {(1, "T1")} and [r.seq for r in bad.collect()] == [2]


def test_a_message_that_landed_twice_waits_once(spark):
    rep = _started(spark, check_parents=True, side_tables={"uservehicle": make(spark, "uservehicle", [])})
    rep.apply_batch(_trips(spark, (1, "N1", "ghost"), (1, "N1", "ghost")), 0)
    assert [r.seq for r in rep.store.waiting(spark, "driving_session").collect()] == [1]
    assert scratch.list_dirs(spark, f"{rep.store.root}/driving_session/held") == []


def test_a_batch_is_never_kept_in_memory_as_a_whole(spark, monkeypatch):
    rep, batch = _started(spark), _trips(spark, (1, "T1", "a"), (2, "N1", "b"))

    def refuse(*_):
        raise AssertionError("a whole table or log is cached")

    monkeypatch.setattr(type(batch), "persist", refuse)
    rep.apply_batch(batch, 0)
    assert _state(spark, rep) == {f"T{i}": "old" for i in range(20)} | {"T1": "a", "N1": "b"}
