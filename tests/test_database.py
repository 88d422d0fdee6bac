"""The stored tables, and sightings added to them.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest

from roadpulse.catalog import SPECS
from roadpulse.plans.sightings import sightings_from_frames
from roadpulse.sources.database import TableDatabase
from tests.tables import make


@pytest.fixture
def database(spark):
    db = TableDatabase(spark, f"db_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")
    db.create()
    return db


def test_tables_are_made_once_and_keep_their_rows(spark, database):
    database.insert("arrears_info", make(spark, "arrears_info", [{"car_plate_number": "1", "notice_count": 3}, {"car_plate_number": "2", "notice_count": 0, "arrears_period": ""}]))
    database.create()
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in database.report().collect()}
    assert len(report) == sum(len(s.columns) for s in SPECS.values())
    assert report["arrears_info", "notice_count"] == (6, "smallint", True, "0", 2, 2)
    assert report["arrears_info", "arrears_period"] == (4, "string", False, None, 2, 1)
    assert report["driving_session_info", "info_id"] == (1, "string", True, "uuid", 0, 0)
    assert report["driving_session_info", "createdDate"][1] == "timestamp_ntz"


def test_left_out_columns_take_defaults_and_mandatory_ones_take_no_null(spark, database):
    database.insert("arrears_info", spark.createDataFrame([("9",)], "car_plate_number string"))
    assert database.table("arrears_info").first().notice_count == 0
    database.insert("driving_session_info", spark.createDataFrame([("t",), ("t",)], "session_id string"))
    assert {len(r.info_id) for r in database.table("driving_session_info").collect()} == {36}
    with pytest.raises(Exception, match="notice_count is mandatory but null"):
        database.insert("arrears_info", make(spark, "arrears_info", [{"car_plate_number": "8", "notice_count": 1}, {"car_plate_number": "7"}]))
    with pytest.raises(ValueError, match="session_id is mandatory"):
        database.insert("drowsy_drive", spark.createDataFrame([("d",)], "drowsy_id string"))
    assert database.table("arrears_info").count() == 1


def test_only_new_sightings_are_added_and_only_once(spark, database):
    database.insert("arrears_detection", make(spark, "arrears_detection", [
        {"detection_id": "old", "image_id": "f1 ", "car_plate_number": "a1", "detection_success": 0}]))
    registry = make(spark, "arrears_info", [{"car_plate_number": "A1", "notice_count": 0}, {"car_plate_number": "B2", "notice_count": 0}])
    log = spark.createDataFrame([(seq, "vehicle_exterior_image", payload) for seq, payload in [
        (1, '{"image_id":"F1","plate_number":"A1"}'),                       # known already
        (2, '{"image_id":"F2","plate_number":"A1"}'),
        (5, '{"image_id":"f2 ","plate_number":"b2 ","captured_lat":1.5,"captured_at":"2025-03-04T05:06:07.890"}'),
        (3, '{"image_id":"F2","plate_number":"A1"}'),                       # older than the one before
        (6, '{"image_id":"F2","plate_number":"A1'), (7, None), (8, '"F2"'),  # unreadable
        (9, '{"image_id":"F3","plate_number":"A1"}'), (10, '{"image_id":"F3"}'),  # the plate was withdrawn
        (11, '{"plate_number":"A1"}')]], "seq long, topic string, payload string")
    new = sightings_from_frames(log, registry, database.table("arrears_detection"))
    rows = new.collect()
    assert [tuple(r)[1:] for r in rows] == [("f2 ", "B2", 1, 1.5, None, dt.datetime(2025, 3, 4, 5, 6, 7))]
    database.insert("arrears_detection", spark.createDataFrame(rows, new.schema))
    assert sightings_from_frames(log, registry, database.table("arrears_detection")).count() == 0
