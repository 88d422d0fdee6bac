"""Parent references: orphans, audits, restrict and cascade."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.operators.references import (blocked_keys, check_references, collated_matches, delete_trips,
                                             reference_audit, rekey_trips)
from tests.tables import make_all


def _db(spark):
    return make_all(
        spark,
        uservehicle=[{"car_id": "CAR1"}, {"car_id": "car2"}],
        driving_session=[{"session_id": "S1", "car_id": "car1 "},   # matches CAR1 only when folded
                         {"session_id": "S2", "car_id": "CAR2"},
                         {"session_id": "S3", "car_id": "nope"},    # dangling
                         {"session_id": "S4", "car_id": None},
                         {"session_id": "S5", "car_id": "CAR1"}],
        driving_session_info=[{"info_id": "T1", "session_id": "S2"}],
        vehicle_exterior_image=[{"image_id": "I1", "session_id": "S1"}, {"image_id": "I3", "session_id": "s3"},
                                {"image_id": "I5", "session_id": "S5"}],
        drowsy_drive=[{"drowsy_id": "D1", "session_id": "s1"}, {"drowsy_id": "D5", "session_id": "S5"}],
        arrears_info=[{"car_plate_number": "P1", "notice_count": 0}],
        arrears_detection=[{"detection_id": "A1", "image_id": "I3", "car_plate_number": "P1"},
                           {"detection_id": "A2", "image_id": "I9", "car_plate_number": "p1"}],
        missing_person_info=[],
        missing_person_detection=[{"detection_id": "M1", "image_id": "I1", "missing_id": "X"}],
    )


def test_check_references_finds_every_dangling_reference(spark):
    got = {tuple(r) for r in check_references(_db(spark)).collect()}
    assert got == {("driving_session", "S3", "car_id", "nope"),
                   ("arrears_detection", "A2", "image_id", "I9"),
                   ("missing_person_detection", "M1", "missing_id", "X")}


def test_reference_audit_counts_add_up(spark):
    rows = {(r.child_table, r.column_name): r for r in reference_audit(_db(spark)).collect()}
    trips = rows[("driving_session", "car_id")]
    assert (trips.child_rows, trips.null_refs, trips.exact_matches, trips.folded_matches, trips.orphans) == (5, 1, 1, 2, 1)
    for r in rows.values():
        assert r.child_rows == r.null_refs + r.exact_matches + r.folded_matches + r.orphans


def test_collated_matches_only_fold_matches(spark):
    db = _db(spark)
    got = {tuple(r) for r in collated_matches(db["driving_session"], "session_id", "car_id",
                                              db["uservehicle"], "car_id").collect()}
    assert got == {("S1", "car1 ", "CAR1"), ("S2", "CAR2", "car2")}


def test_restrict_blocks_trips_with_dependants(spark):
    db = _db(spark)
    keys = spark.createDataFrame([("S1",), ("s2",), ("S3",), ("S5",)], "k string")
    got = {(r.session_id, r.action, r.blocking_table, r.blocking_rows) for r in blocked_keys(db, keys).collect()}
    assert got == {("S2", "delete", "driving_session_info", 1), ("S2", "rekey", "driving_session_info", 1),
                   ("S1", "delete", "missing_person_detection", 1), ("S3", "delete", "arrears_detection", 1)}


def test_cascade_delete_leaves_no_orphans(spark):
    db = _db(spark)
    keys = spark.createDataFrame([("S1",), ("S2",), ("s5",)], "k string")
    res = delete_trips(db, keys)
    assert {tuple(r) for r in res.changed.collect()} == {
        ("driving_session", "S5"), ("vehicle_exterior_image", "I5"), ("drowsy_drive", "D5")}
    trips = {r.session_id.lower() for r in res.tables["driving_session"].collect()}
    for name in ("vehicle_exterior_image", "drowsy_drive", "driving_session_info"):
        assert all(r.session_id.lower() in trips for r in res.tables[name].collect())


def test_cascade_update_carries_new_key(spark):
    db = _db(spark)
    mapping = spark.createDataFrame([("S5", "S50"), ("S2", "S20"), ("S1", "s5 ")], "old string, new string")
    res = rekey_trips(db, mapping)
    assert {tuple(r) for r in res.changed.collect()} == {
        ("driving_session", "S50", "S5", "S50"), ("vehicle_exterior_image", "I5", "S5", "S50"),
        ("drowsy_drive", "D5", "S5", "S50")}
    assert {tuple(r) for r in res.blocked.collect()} == {("S2", "driving_session_info"), ("S1", "new_key_exists")}
    frames = {r.image_id: r.session_id for r in res.tables["vehicle_exterior_image"].collect()}
    assert frames["I5"] == "S50" and frames["I1"] == "S1"
    assert res.tables["driving_session"].where(F.col("session_id") == "S5").count() == 0
