"""New sightings of vehicles in arrears, from plates read on camera frames.

Recognition leaves a plate on a frame.  A frame whose plate stands in the
arrears registry is a sighting; its id is derived from frame and plate, so a
run that is repeated finds the sightings it has already added.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.catalog import ARREARS_DETECTION, VEHICLE_EXTERIOR_IMAGE
from roadpulse.functions.keys import fold_key
from roadpulse.functions.messages import decode, distinct_messages, one_json_value
from roadpulse.functions.timestamps import to_whole_seconds
from roadpulse.operators.merge import latest_per_key

_READ = ("image_id", "captured_lat", "captured_lon", "captured_at", "plate_number")
#: The columns of a frame that a sighting needs; payloads are not parsed into more.
_FRAME = replace(VEHICLE_EXTERIOR_IMAGE, columns=tuple(c for c in VEHICLE_EXTERIOR_IMAGE.columns if c[0] in _READ))


def last_frames(frame_log: DataFrame) -> DataFrame:
    """Every frame of the log as its last readable message tells it."""
    messages = distinct_messages(frame_log.where(one_json_value(F.col("payload"))))
    rows = decode(messages, _FRAME).where(F.col("_fields").isNotNull())
    return latest_per_key(rows.select("seq", *_READ), "image_id", "seq")


def sightings_from_frames(frame_log: DataFrame, registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """The sightings that ``sightings`` lacks, as rows of its table."""
    frames = (last_frames(frame_log).where("plate_number is not null")
              .withColumn("_frame", fold_key("image_id")).withColumn("_plate", fold_key("plate_number")))
    listed = registry.select("car_plate_number", fold_key("car_plate_number").alias("_plate"))
    known = sightings.select(fold_key("image_id").alias("_frame"), fold_key("car_plate_number").alias("_plate"))
    new = frames.join(listed, "_plate").join(known, ["_frame", "_plate"], "left_anti")
    # The registry's own spelling is part of the id: two entries may differ in it alone.
    identity = F.sha2(F.concat_ws(" ", "_frame", "car_plate_number"), 256)
    return new.select(
        F.concat(F.lit("frame-"), F.left(identity, F.lit(40))).alias("detection_id"), "image_id", "car_plate_number",
        F.lit(1).cast("tinyint").alias("detection_success"), F.col("captured_lat").alias("detected_lat"),
        F.col("captured_lon").alias("detected_lon"), to_whole_seconds("captured_at").alias("detected_time")).select(*ARREARS_DETECTION.names)


# DuckDB statement of sightings_from_frames.
NEW_SIGHTINGS_SQL = """
WITH objects AS (
  SELECT seq, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p FROM frame_messages),
versions AS (
  SELECT seq, json_extract_string(p, '$.image_id') AS image_id, json_extract_string(p, '$.plate_number') AS plate,
         CAST(json_extract_string(p, '$.captured_lat') AS DOUBLE) AS lat, CAST(json_extract_string(p, '$.captured_lon') AS DOUBLE) AS lon,
         date_trunc('second', CAST(json_extract_string(p, '$.captured_at') AS TIMESTAMP)) AS taken
  FROM objects WHERE p IS NOT NULL),
frames AS (
  SELECT *, lower(rtrim(image_id, ' ')) AS frame FROM versions WHERE image_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(rtrim(image_id, ' ')) ORDER BY seq DESC) = 1)
SELECT 'frame-' || left(sha256(frame || ' ' || r.car_plate_number), 40) AS detection_id, image_id, r.car_plate_number,
       CAST(1 AS TINYINT) AS detection_success, lat AS detected_lat, lon AS detected_lon, taken AS detected_time
FROM frames JOIN arrears_info r ON lower(rtrim(plate, ' ')) = lower(rtrim(r.car_plate_number, ' '))
WHERE NOT EXISTS (SELECT 1 FROM arrears_detection d WHERE lower(rtrim(d.image_id, ' ')) = frame
                  AND lower(rtrim(d.car_plate_number, ' ')) = lower(rtrim(r.car_plate_number, ' ')))
"""
