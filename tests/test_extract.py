"""Time slices, incremental extracts and snapshots."""

from __future__ import annotations

import datetime as dt
import json

from roadpulse.operators.slicing import missed_ranges, run_bounds, time_slice
from roadpulse.plans.extract import catch_up, extract_all, snapshot_all, unsent_rows
from tests.tables import make, make_all

T0 = dt.datetime(2025, 3, 15, 12, 0)


def _telemetry(spark):
    rows = [{"info_id": f"i{i}", "session_id": "S", "dt": T0 + dt.timedelta(seconds=17 * i, microseconds=500000 * (i % 2))}
            for i in range(40)]
    rows.append({"info_id": "null-cursor", "dt": None})
    return make(spark, "driving_session_info", rows)


def test_adjacent_slices_equal_one_wide_slice(spark):
    df = _telemetry(spark)
    mid = T0 + dt.timedelta(minutes=4, seconds=0)
    a = {r.info_id for r in time_slice(df, "dt", T0, mid).collect()}
    b = {r.info_id for r in time_slice(df, "dt", mid, T0 + dt.timedelta(minutes=9)).collect()}
    whole = {r.info_id for r in time_slice(df, "dt", T0, T0 + dt.timedelta(minutes=9)).collect()}
    assert not (a & b) and a | b == whole and "null-cursor" not in whole


def test_run_bounds_cut_logical_time_to_whole_seconds():
    assert run_bounds("2025-03-15 12:00:00.500") == (dt.datetime(2025, 3, 15, 11, 59), dt.datetime(2025, 3, 15, 12, 0))


def test_missed_ranges_cover_whole_minutes_only():
    r = missed_ranges("2025-03-15 00:00:00", "2025-03-15 00:03:30")
    assert [b - a for a, b in r] == [dt.timedelta(minutes=1)] * 3 and r[0][0] == dt.datetime(2025, 3, 15)


def test_catch_up_sends_each_row_once_with_its_range(spark):
    tables = make_all(spark, driving_session_info=[])
    tables["driving_session_info"] = _telemetry(spark)
    msgs, new_end = catch_up(tables, T0, T0 + dt.timedelta(minutes=5, seconds=20))
    assert new_end == T0 + dt.timedelta(minutes=5)
    got = [(json.loads(r.value)["info_id"], r.range_end) for r in msgs.collect()]
    ids = [g[0] for g in got]
    assert len(ids) == len(set(ids))
    expect = {r.info_id for r in time_slice(tables["driving_session_info"], "dt", T0, new_end).collect()}
    assert set(ids) == expect
    for info_id, end in got:
        ts = T0 + dt.timedelta(seconds=17 * int(info_id[1:]))
        assert end - dt.timedelta(minutes=1) <= ts < end


def test_extract_all_and_snapshot_all_route_rows_to_topics(spark):
    tables = make_all(
        spark,
        uservehicle=[{"car_id": "C", "updated_at": T0}, {"car_id": "late", "updated_at": T0 + dt.timedelta(days=1)}],
        arrears_info=[{"car_plate_number": "P", "notice_count": 1, "updated_at": None}],
        missing_person_info=[{"missing_id": "M"}],
    )
    tables["driving_session_info"] = _telemetry(spark)
    got = [(r.topic, json.loads(r.value)) for r in extract_all(tables, T0, T0 + dt.timedelta(hours=1)).collect()]
    assert {t for t, _ in got} == {"uservehicle", "driving_session_info"}
    assert sum(1 for t, _ in got if t == "driving_session_info") == 40
    assert [v["car_id"] for t, v in got if t == "uservehicle"] == ["C"]
    snap = {(r.topic, r.key) for r in snapshot_all(tables).collect()}
    assert snap == {("arrears_info", "p"), ("missing_person_info", "m")}
    assert {tuple(r) for r in unsent_rows(tables).collect()} == {("driving_session_info", "null-cursor")}
