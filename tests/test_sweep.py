"""Deletions in replicas, and frames replicated beside their sightings.  All
rows are made up."""

from __future__ import annotations

import itertools
import tempfile

from roadpulse.plans.sweep import sweep
from roadpulse.sources.replica import ReplicaStore
from roadpulse.streaming.replicate import Replicator, run_stream
from tests.tables import make, make_all


def test_a_sweep_removes_what_nothing_refers_to(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = Replicator(ReplicaStore(f"{run}/replica"))
    rep.initialize(make_all(
        spark,
        uservehicle=[{"car_id": c} for c in ("Kept", "held", "gone", "free")],
        driving_session=[{"session_id": "T1", "car_id": "kept "}, {"session_id": "T2", "car_id": "HELD"}, {"session_id": "T3", "car_id": "gone"}],
        driving_session_info=[{"info_id": "i1", "session_id": "t2"}, {"info_id": "i2", "session_id": "T3"}],
        arrears_info=[{"car_plate_number": "P1", "notice_count": 0}, {"car_plate_number": "P2", "notice_count": 0}],
        arrears_detection=[{"detection_id": "d1", "image_id": "f", "car_plate_number": "p1 "}]))
    # The source still holds one vehicle, one trip, one sample and one sighting; it lists a key twice and one unknown here.
    keys = spark.createDataFrame([("uservehicle", "KEPT "), ("uservehicle", "kept"), ("uservehicle", "elsewhere"), ("driving_session", "T1"),
                                  ("driving_session_info", "I1"), ("arrears_detection", "d1"), ("drowsy_drive", "T2")], "table_name string, pk string")
    got = {(r.table_name, r.pk): r.removed for r in sweep(spark, rep.store, keys, f"{run}/first").collect()}
    assert got == {("uservehicle", "held"): False, ("uservehicle", "gone"): True, ("uservehicle", "free"): True,
                   ("driving_session", "T2"): False, ("driving_session", "T3"): True, ("driving_session_info", "i2"): True,
                   ("arrears_info", "P1"): False, ("arrears_info", "P2"): True}
    left = {t: {r[0] for r in rep.replica(spark, t).collect()} for t in ("uservehicle", "driving_session", "driving_session_info", "arrears_info")}
    assert left == {"uservehicle": {"Kept", "held"}, "driving_session": {"T1", "T2"}, "driving_session_info": {"i1"}, "arrears_info": {"P1"}}
    again = {(r.table_name, r.pk): r.removed for r in sweep(spark, rep.store, keys, f"{run}/second").collect()}
    assert again == {k: False for k, removed in got.items() if not removed}


FRAMES = [("vehicle_exterior_image", 7, '{"image_id":"F1","session_id":"s"}'), ("vehicle_exterior_image", 8, '{"image_id":"F2"}'),
          ("vehicle_exterior_image", 6, '{"image_id":"f1 ","session_id":"older"}')]
SIGHTINGS = [("arrears_detection", 7, '{"detection_id":"d1","image_id":"f1","car_plate_number":"unregistered"}'),
             ("arrears_detection", 9, '{"detection_id":"d1","image_id":"F2","car_plate_number":"no frame"}'),
             ("missing_person_detection", 8, '{"detection_id":"m1","image_id":"F1 ","missing_id":"x"}'),
             ("missing_person_detection", 3, '{"detection_id":"m2","image_id":"F1","missing_id":"x","detection_success":200}')]


def test_sightings_are_admitted_with_their_frame_in_any_order(spark):
    tables = ("vehicle_exterior_image", "arrears_detection", "missing_person_detection")
    for order in itertools.permutations([FRAMES, SIGHTINGS[:2], SIGHTINGS[2:]]):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        rep = Replicator(ReplicaStore(f"{run}/replica"), tables, check_parents=True, parents=frozenset({"vehicle_exterior_image"}))
        rep.initialize({t: make(spark, t, []) for t in tables})
        for number, rows in enumerate(order):
            rep.apply_batch(spark.createDataFrame(rows, "topic string, seq long, payload string"), number)
        state = {t: [tuple(r)[:3] for r in rep.replica(spark, t).collect()] for t in tables}
        assert state == {"vehicle_exterior_image": [("F1", "s", None)], "arrears_detection": [("d1", "f1", "unregistered")],
                         "missing_person_detection": [("m1", "F1 ", "x")]}
        assert {(r.topic, r.seq) for r in rep.store.quarantine(spark).collect()} == {("vehicle_exterior_image", 8), ("missing_person_detection", 3)}


def test_a_stream_over_two_logs_keeps_a_position_for_each(spark):
    run, tables = tempfile.mkdtemp(prefix="run-", dir="/tmp"), ("vehicle_exterior_image", "arrears_detection")
    schema = "topic string, seq long, payload string"
    rep = Replicator(ReplicaStore(f"{run}/replica"), tables, check_parents=True, parents=frozenset({"vehicle_exterior_image"}))
    rep.initialize({t: make(spark, t, []) for t in tables})

    def add(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")

    def drain(**stop):
        run_stream(spark.readStream.schema(schema).parquet(f"{run}/frames").unionByName(spark.readStream.schema(schema).parquet(f"{run}/sightings")),
                   rep, f"{run}/checkpoint", **stop)

    add("frames", FRAMES[1:])
    add("sightings", SIGHTINGS[:2])
    try:
        drain(stop_after_batch=0)
    except Exception as stopped:
        assert "stopped after writing batch" in str(stopped)
    add("frames", FRAMES[:1])
    drain()
    assert [r.session_id for r in rep.replica(spark, "vehicle_exterior_image").collect()] == ["s"]
    assert [r.image_id for r in rep.replica(spark, "arrears_detection").collect()] == ["f1"]
