"""Whole jobs on small tables that are written out here."""

from __future__ import annotations

import datetime as dt

import pytest

from roadpulse.catalog import SPECS
from roadpulse.operators.references import with_dangling
from roadpulse.plans.extract import RunLedger, run_from_ledger
from roadpulse.sources.scratch import write_text
from roadpulse.sources.tables import in_ranges
from roadpulse.sources.topics import FileTopics, LandedLog
from tests.tables import make, make_all


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-01 {text}")


def test_runs_go_on_where_the_ledger_ends(spark, tmp_path):
    tables = make_all(spark, uservehicle=[{"car_id": c, "updated_at": t} for c, t in
                                          [("A", at("00:00:00")), ("B", at("00:00:59")), ("C", at("00:02:10")), ("D", None), ("E", at("00:03:00"))]])
    topics, ledger = FileTopics(f"{tmp_path}/topics"), RunLedger(f"{tmp_path}/ledger")

    def run(logical_time, into=topics):
        return run_from_ledger(tables, into, ledger, at("00:00:00"), logical_time, f"{tmp_path}/{logical_time:%H%M%S}")

    class Unreachable:
        def publish(self, messages):
            raise ConnectionError("no broker")

    run(at("00:01:00"))
    with pytest.raises(ConnectionError):
        run(at("00:02:00"), Unreachable())
    run(at("00:03:30"))
    run(at("00:03:40"))  # no whole minute has passed
    assert sorted(map(tuple, ledger.read(spark).collect())) == [
        (at("00:01:00"), at("00:01:00"), 2), (at("00:02:00"), at("00:03:30"), 0), (at("00:03:00"), at("00:03:30"), 1)]
    assert sorted(r.key for r in topics.read(spark).collect()) == ["a", "b", "c"]


def test_positions_are_found_without_sorting_them_all(spark, tmp_path):
    positions = [3, 3, 10, 4_000_000_000_000, 11, 5_000_000]
    spark.createDataFrame([(p, "t", "{}") for p in positions], "seq long, topic string, payload string").selectExpr(
        "*", "cast(null as timestamp_ntz) as published_at").write.parquet(f"{tmp_path}/log")
    log = LandedLog(f"{tmp_path}/log")
    assert [log.position_at(spark, "t", share) for share in (0.0, 0.2, 0.5, 0.8, 1.0)] == [3, 3, 11, 5_000_000, 4_000_000_000_000]
    assert log.position_at(spark, "absent") == 0


def test_ranges_hold_every_row_once(spark):
    rows = [{"image_id": str(k), "created_at": None if k % 7 == 0 else at(f"00:{k:02d}:00")} for k in range(50)]
    frames = make(spark, "vehicle_exterior_image", rows)
    for n in (1, 2, 8):
        assert sorted(r.image_id for r in in_ranges(frames, "created_at", n).collect()) == sorted(str(k) for k in range(50))
    assert in_ranges(frames.limit(0), "created_at", 8).collect() == []


def test_each_dangling_reference_of_a_row_is_named(spark):
    tables = make_all(spark, vehicle_exterior_image=[{"image_id": "I1"}], arrears_info=[{"car_plate_number": "P1"}],
                      arrears_detection=[{"detection_id": "1", "image_id": "i1 ", "car_plate_number": "p1"}, {"detection_id": "2", "image_id": "I2", "car_plate_number": "P2"},
                                         {"detection_id": "3", "image_id": None, "car_plate_number": "P2"}])
    got = with_dangling(SPECS["arrears_detection"], tables).collect()
    assert {r.detection_id: sorted(map(tuple, r.dangling)) for r in got} == {
        "1": [], "2": [("car_plate_number", "P2"), ("image_id", "I2")], "3": [("car_plate_number", "P2")]}


def test_publishing_notes_where_the_log_ends(spark, tmp_path):
    topics = FileTopics(f"{tmp_path}/topics")
    message = spark.createDataFrame([("t", "k", "{}")], "topic string, key string, value string")
    last = [topics.publish(message).first().seq for _ in range(2)]
    assert last[0] < last[1] and topics._last_seq(spark) == last[1]
    # A publish that was cut off after it had written: its messages are found again.
    write_text(spark, topics._mark, f"open {last[0]}")
    assert topics._last_seq(spark) == last[1]
    assert topics.publish(message.limit(0)).count() == 0 and topics.publish(message).first().seq > last[1]
