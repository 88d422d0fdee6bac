"""Column rules, defaults and primary keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS
from roadpulse.functions.messages import decode
from roadpulse.operators.constraints import (apply_defaults, conform, duplicate_keys, enum_violations,
                                             violation_rows, with_violations)
from tests.tables import make


def _log(spark, topic, payloads):
    return spark.createDataFrame([(i + 1, topic, p) for i, p in enumerate(payloads)],
                                 "seq long, topic string, payload string")


def test_each_planted_violation_is_reported_and_nothing_else(spark):
    s = SPECS["arrears_info"]
    rows = decode(_log(spark, "arrears_info", [
        '{"car_plate_number":"12가3456","notice_count":3,"notice_sent":1}',          # clean
        '{"car_plate_number":null,"notice_count":3}',                               # null key
        '{"car_plate_number":"A","notice_count":null}',                             # null mandatory column
        '{"car_plate_number":"' + "가" * 21 + '","notice_count":1}',                # 21 characters in a 20-wide column
        '{"car_plate_number":"B","notice_count":256,"notice_sent":-129}',           # both out of range
    ]), s)
    got = {(r.seq, tuple(r.violations)) for r in with_violations(rows, s).collect()}
    assert got == {(1, ()), (2, ("not_null:car_plate_number",)), (3, ("not_null:notice_count",)),
                   (4, ("length:car_plate_number",)), (5, ("range:notice_count", "range:notice_sent"))}
    widths = {(r.seq, r.column_name, r.char_length) for r in violation_rows(rows, s, ("length",)).collect()}
    assert widths == {(4, "car_plate_number", 21)}


def test_enum_check(spark):
    df = make(spark, "uservehicle", [{"car_id": "a", "user_sex": "남"}, {"car_id": "b", "user_sex": "M"},
                                     {"car_id": "c", "user_sex": None}, {"car_id": "d", "user_sex": "여 "}])
    assert {tuple(r) for r in enum_violations(df, SPECS["uservehicle"]).collect()} == {("b", "M"), ("d", "여 ")}


def test_duplicate_keys_compare_as_the_collation_does(spark):
    df = make(spark, "uservehicle", [{"car_id": "A"}, {"car_id": "a  "}, {"car_id": "B"}, {"car_id": " b"}])
    assert {tuple(r) for r in duplicate_keys(df, SPECS["uservehicle"]).collect()} == {("uservehicle", "a", 2)}


def test_defaults_fill_omitted_fields_and_keep_explicit_nulls(spark):
    s = SPECS["arrears_info"]
    rows = decode(_log(spark, "arrears_info", ['{"car_plate_number":"A"}',
                                               '{"car_plate_number":"B","notice_count":null}',
                                               '{"car_plate_number":"C","notice_count":4}']), s)
    got = {r.car_plate_number: r.notice_count for r in apply_defaults(rows, s).collect()}
    assert got == {"A": 0, "B": None, "C": 4}


def test_uuid_default_gives_distinct_ids(spark):
    s = SPECS["driving_session_info"]
    rows = decode(_log(spark, "driving_session_info", ['{"session_id":"S"}'] * 5 + ['{"info_id":"given"}']), s)
    ids = [r.info_id for r in apply_defaults(rows, s).collect()]
    assert "given" in ids
    fresh = [i for i in ids if i != "given"]
    assert len(set(fresh)) == 5 and all(len(i) == 36 for i in fresh)


def test_conform_maps_by_position_and_rejects_wrong_width(spark):
    s = SPECS["missing_person_info"]
    df = spark.createDataFrame([("M1", "n", 3, None, None, None, "here")],
                               "a string, b string, c long, d string, e timestamp_ntz, f timestamp_ntz, g string")
    out = conform(df, s)
    assert out.columns == s.names and out.schema == s.schema
    with pytest.raises(ValueError):
        conform(df.drop("g"), s)
    with pytest.raises(Exception):
        conform(df.withColumn("c", F.lit(2 ** 40)), s).collect()
