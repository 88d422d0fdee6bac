"""JSON encoding and decoding of table rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS
from roadpulse.functions.messages import MalformedMessageError, decode, decode_strict, narrow, to_messages
from roadpulse.functions.timestamps import minute_floor, to_whole_seconds
from roadpulse.operators.slicing import range_end_column


def _missing_person_rows(spark):
    s = SPECS["missing_person_info"]
    rows = [
        ("M1", "김철수", 34, "id-1", dt.datetime(2025, 3, 1, 8, 0, 0, 123000), dt.datetime(2025, 3, 2), "서울"),
        ("m2 ", None, None, None, None, None, None),            # trailing space in the key, nulls elsewhere
        ("M3", 'quote " and \\ back', 0, "", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3, 23, 59, 59), "x" * 50),
    ]
    return spark.createDataFrame(rows, s.schema)


def _as_log(messages):
    return messages.select(F.monotonically_increasing_id().alias("seq"), "topic",
                           F.col("value").alias("payload"))


def test_round_trip_keeps_every_value(spark):
    s = SPECS["missing_person_info"]
    src = _missing_person_rows(spark)
    back = decode_strict(_as_log(to_messages(src, s)), s).drop("seq")
    assert sorted(back.collect()) == sorted(src.collect())


def test_messages_write_nulls_and_iso_timestamps(spark):
    s = SPECS["missing_person_info"]
    values = {json.loads(r.value)["missing_id"]: json.loads(r.value) for r in to_messages(_missing_person_rows(spark), s).collect()}
    assert values["m2 "]["missing_name"] is None and "missing_name" in values["m2 "]
    assert values["M1"]["registered_at"] == "2025-03-01T08:00:00.123"
    assert list(values["M1"]) == s.names


def test_message_key_is_folded_primary_key(spark):
    s = SPECS["missing_person_info"]
    keys = {r.key for r in to_messages(_missing_person_rows(spark), s).collect()}
    assert keys == {"m1", "m2", "m3"}


def test_decode_sees_out_of_range_integers_as_sent(spark):
    s = SPECS["arrears_info"]
    log = spark.createDataFrame(
        [(1, "arrears_info", '{"car_plate_number":"12가3456","notice_sent":200,"notice_count":300}')],
        "seq long, topic string, payload string")
    row = decode(log, s).first()
    assert row.notice_sent == 200 and row.notice_count == 300 and not row._unparsable


def test_decode_flags_unreadable_payloads(spark):
    s = SPECS["arrears_info"]
    # Made-up broken payloads: not JSON, text for an integer, and an array.
    log = spark.createDataFrame(
        [(1, "arrears_info", "not json"), (2, "arrears_info", '{"car_plate_number":"A","notice_count":"twelve"}'),
         (3, "arrears_info", "[1,2]"), (4, "arrears_info", ""), (5, "arrears_info", None),
         (6, "arrears_info", '{"car_plate_number":"B","notice_count":1}')],
        "seq long, topic string, payload string")
    flags = {r.seq: r._unparsable for r in decode(log, s).collect()}
    assert flags == {1: True, 2: True, 3: True, 6: False}


def test_decode_strict_raises_on_malformed_input(spark):
    s = SPECS["arrears_info"]
    log = spark.createDataFrame([(7, "arrears_info", '{"car_plate_number":"A","notice_sent":999}')],
                                "seq long, topic string, payload string")
    with pytest.raises(MalformedMessageError):
        decode_strict(log, s)


def test_narrow_cuts_to_whole_seconds(spark):
    s = SPECS["missing_person_info"]
    log = spark.createDataFrame(
        [(1, "missing_person_info", '{"missing_id":"A","registered_at":"2025-03-01T00:00:59.999"}')],
        "seq long, topic string, payload string")
    row = narrow(decode(log, s), s, whole_seconds=True).first()
    assert row.registered_at == dt.datetime(2025, 3, 1, 0, 0, 59)


def test_text_after_the_object_makes_a_message_unparsable(spark):
    # Made-up payload with text left over behind it.
    log = spark.createDataFrame([(1, '{"car_id":"B"} x'), (2, '{"car_id":"B"} '), (3, '{"car_id":"B"},{}')], "seq long, payload string")
    assert {r.seq: r._unparsable for r in decode(log, SPECS["uservehicle"]).collect()} == {1: True, 2: False, 3: True}


def test_whole_seconds_and_minutes_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (spark.createDataFrame([("2025-03-09 02:30:59.999",), (None,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
               .select(to_whole_seconds("t").cast("string").alias("s"), minute_floor("t").cast("string").alias("m"),
                       range_end_column("t", "2025-03-09 01:00:00").cast("string").alias("e")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in row] == [("2025-03-09 02:30:59", "2025-03-09 02:30:00", "2025-03-09 02:31:00"), (None, None, None)]
