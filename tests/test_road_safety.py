"""Road-safety reports: rows written out here, and their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from roadpulse.plans import road_safety
from tests.tables import make


def comparable(rows):
    """Rows in order, numbers to nine digits."""
    return sorted((tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in rows))


def test_a_quarter_of_the_equator(spark):
    sample = {"session_id": "t ", "app_prev_lat": 0.0, "app_prev_lon": 0.0, "app_lat": 0.0, "app_lon": 90.0, "app_rapid_acc": 2}
    telemetry = make(spark, "driving_session_info", [{**sample, "info_id": "1"}, {**sample, "info_id": "re-sent"},
                                                     {**sample, "info_id": "2", "app_lon": 181.0, "app_avg_speed": float("nan")}])
    trips = make(spark, "driving_session", [{"session_id": "T", "car_id": "c"}, {"session_id": "U"}])
    got = {r.session_id: tuple(r)[2:] for r in road_safety.trip_safety(trips, telemetry, make(spark, "drowsy_drive", [])).collect()}
    assert got["T"] == (2, pytest.approx(math.pi / 2 * 6371), 4, 0, None, 0, 0)
    assert got["U"] == (0, 0, 0, 0, None, 0, 0)


def test_only_sightings_after_the_last_notice_count(spark):
    day = [dt.datetime(2025, 3, d) for d in range(1, 9)]
    registry = make(spark, "arrears_info", [{"car_plate_number": "A", "notice_count": 1, "notice_sent": 1, "updated_at": day[3]},
                                            {"car_plate_number": "B", "notice_count": 255, "notice_sent": 0, "updated_at": day[3]},
                                            {"car_plate_number": "C", "notice_count": 0}])
    sightings = make(spark, "arrears_detection", [{"detection_id": str(k), "car_plate_number": plate, "detection_success": ok, "detected_time": t}
                                                  for k, (plate, ok, t) in enumerate([("a ", 1, day[3]), ("A", 1, day[5]), ("A", 0, day[6]), ("B", 1, None), ("B", 1, day[0])])])
    got = {r.car_plate_number: (r.sightings, r.last_sighting_at, r.should_rise) for r in road_safety.notice_escalation(registry, sightings).collect()}
    assert got == {"A": (1, day[5], True), "B": (2, day[0], False), "C": (0, None, False)}
