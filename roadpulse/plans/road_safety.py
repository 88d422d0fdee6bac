"""Reports on roads, trips and sightings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.keys import fold_key
from roadpulse.functions.timestamps import ts_literal

EARTH_KM = 6371.0
MOST_NOTICES = 255


def without_resends(telemetry: DataFrame) -> DataFrame:
    """Telemetry with device re-sends, equal but for their id, counted once."""
    return telemetry.drop("info_id").distinct()


def traffic_profile(telemetry: DataFrame) -> DataFrame:
    """Usual speed and travel time per road and hour of day, and how the speed
    compares with the road's own mean."""
    def usable(name: str) -> Column:
        return F.when((F.col(name) >= 0) & (F.col(name) < float("inf")), F.col(name).cast("double"))

    hours = (without_resends(telemetry.where(F.col("roadname").isNotNull() & F.col("Hour").isNotNull()))
             .groupBy("roadname", F.col("Hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("samples"), F.avg(usable("speed")).alias("mean_speed"), F.avg(usable("treveltime")).alias("mean_travel_min"),
                  F.sum(usable("speed")).alias("total"), F.count(usable("speed")).alias("n")))
    roads = (hours.groupBy(F.col("roadname").alias("road")).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
             .where("n > 0").select("road", (F.col("total") / F.col("n")).alias("road_speed")))
    return (hours.drop("total", "n").join(roads, F.col("roadname") == F.col("road"), "left")
            .select("roadname", "hour", "samples", "mean_speed", "mean_travel_min",
                    F.when(F.col("road_speed") != 0, F.col("mean_speed") / F.col("road_speed")).alias("relative_speed")))


def travelled_km() -> Column:
    """Great-circle distance of a sample; null without two valid places."""
    lat, lon, lat0, lon0 = (F.col(c) for c in ("app_lat", "app_lon", "app_prev_lat", "app_prev_lon"))
    valid = lat.between(-90, 90) & lat0.between(-90, 90) & lon.between(-180, 180) & lon0.between(-180, 180)
    half = F.pow(F.sin(F.radians(lat - lat0) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat0)) * F.pow(F.sin(F.radians(lon - lon0) / 2), 2)
    return F.when(valid, 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def trip_safety(trips: DataFrame, telemetry: DataFrame, drowsy: DataFrame) -> DataFrame:
    """Distance, harsh driving and drowsiness of every trip."""
    key = fold_key("session_id").alias("_k")
    driven = without_resends(telemetry).groupBy(key).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(travelled_km()).alias("distance_km"), F.sum("app_rapid_acc").alias("rapid_acc"),
        F.sum("app_rapid_deacc").alias("rapid_deacc"), F.max(F.when(~F.isnan("app_avg_speed"), F.col("app_avg_speed"))).alias("top_speed"))
    tired = drowsy.groupBy(key).agg(F.count(F.lit(1)).alias("drowsy_events"), F.sum("duration_sec").alias("drowsy_sec"))

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return (trips.select("session_id", "car_id", key).join(driven, "_k", "left").join(tired, "_k", "left")
            .select("session_id", "car_id", total("samples"), F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
                    total("rapid_acc"), total("rapid_deacc"), "top_speed", total("drowsy_events"), total("drowsy_sec")))


def named_rows(table: DataFrame, key: str, column: str, wanted: DataFrame) -> DataFrame:
    """``_n`` (folded key) and ``column`` of those rows of ``table`` that
    ``wanted`` names; of several with one key the smallest as stored."""
    return (table.select(fold_key(key).alias("_n"), key, column).join(wanted.select(F.col(wanted.columns[0]).alias("_n")), "_n", "left_semi")
            .groupBy("_n").agg(F.min(F.struct(key, column))[column].alias(column)))


def last_seen(persons: DataFrame, sightings: DataFrame, frames: DataFrame, trips: DataFrame) -> DataFrame:
    """The last successful sighting of every missing person who was seen, with
    the trip and vehicle whose camera saw them."""
    ago = ts_literal("9999-12-31 00:00:00") - F.col("detected_time")  # smallest for the latest; ties go to the smallest id
    latest = (sightings.where((F.col("detection_success") == 1) & F.col("detected_time").isNotNull())
              .groupBy(fold_key("missing_id").alias("_k"))
              .agg(F.count(F.lit(1)).alias("sightings"),
                   F.min(F.struct(ago.alias("ago"), "detection_id", "detected_time", "detected_lat", "detected_lon", "image_id")).alias("last")))
    seen = (persons.select("missing_id", "missing_name", fold_key("missing_id").alias("_k")).join(latest, "_k")
            .withColumn("_image", fold_key("last.image_id")))
    seen = (seen.join(named_rows(frames, "image_id", "session_id", seen.select("_image")), F.col("_image") == F.col("_n"), "left").drop("_n")
            .withColumn("_trip", fold_key("session_id")))
    return (seen.join(named_rows(trips.withColumnRenamed("session_id", "trip_id"), "trip_id", "car_id", seen.select("_trip")), F.col("_trip") == F.col("_n"), "left")
            .select("missing_id", "missing_name", "sightings", "last.detection_id", F.col("last.detected_time").alias("last_seen_at"),
                    "last.detected_lat", "last.detected_lon", "session_id", "car_id"))


def notice_escalation(registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """Sightings of every vehicle in arrears since its last notice, and whether
    its notice count should rise."""
    entries = registry.select("car_plate_number", "notice_count", F.when(F.col("notice_sent") == 1, F.col("updated_at")).alias("last_notice_at"),
                              fold_key("car_plate_number").alias("_k"))
    # Counted by time first, so a plate seen very often is few rows in the join.
    seen = (sightings.where("detection_success = 1").groupBy(fold_key("car_plate_number").alias("_k"), "detected_time").agg(F.count(F.lit(1)).alias("n")))
    since = (entries.select("_k", "last_notice_at").distinct().join(seen, "_k")
             .where(F.col("last_notice_at").isNull() | (F.col("detected_time") > F.col("last_notice_at")))
             .groupBy(F.col("_k").alias("_s"), F.col("last_notice_at").alias("_since"))
             .agg(F.sum("n").alias("sightings"), F.max("detected_time").alias("last_sighting_at")))
    return (entries.join(since, (F.col("_k") == F.col("_s")) & F.col("last_notice_at").eqNullSafe(F.col("_since")), "left")
            .select("car_plate_number", "notice_count", "last_notice_at", F.coalesce("sightings", F.lit(0)).alias("sightings"), "last_sighting_at",
                    (F.col("sightings").isNotNull() & (F.col("notice_count") < MOST_NOTICES)).alias("should_rise")))


# DuckDB statement of traffic_profile.
TRAFFIC_PROFILE_SQL = """
WITH samples AS (SELECT DISTINCT * EXCLUDE (info_id) FROM driving_session_info WHERE roadname IS NOT NULL AND "Hour" IS NOT NULL),
usable AS (SELECT roadname, "Hour" AS hour, CASE WHEN speed >= 0 AND isfinite(speed) THEN speed::DOUBLE END AS speed,
                  CASE WHEN treveltime >= 0 AND isfinite(treveltime) THEN treveltime END AS travel FROM samples)
SELECT roadname, hour, count(*) AS samples, avg(speed) AS mean_speed, avg(travel) AS mean_travel_min,
       avg(speed) / nullif((SELECT avg(speed) FROM usable r WHERE r.roadname = u.roadname), 0) AS relative_speed
FROM usable u GROUP BY roadname, hour
"""

# DuckDB statement of trip_safety; distances by the spherical law of haversines.
TRIP_SAFETY_SQL = """
WITH samples AS (SELECT DISTINCT * EXCLUDE (info_id) FROM driving_session_info),
places AS (SELECT *, app_lat BETWEEN -90 AND 90 AND app_prev_lat BETWEEN -90 AND 90
                     AND app_lon BETWEEN -180 AND 180 AND app_prev_lon BETWEEN -180 AND 180 AS placed FROM samples),
driven AS (SELECT lower(rtrim(session_id, ' ')) AS k, count(*) AS samples,
                  sum(CASE WHEN placed THEN 12742 * asin(least(1, sqrt((1 - cos(radians(app_lat - app_prev_lat))) / 2
                      + cos(radians(app_lat)) * cos(radians(app_prev_lat)) * (1 - cos(radians(app_lon - app_prev_lon))) / 2))) END) AS km,
                  sum(app_rapid_acc) AS acc, sum(app_rapid_deacc) AS deacc, max(app_avg_speed) FILTER (WHERE NOT isnan(app_avg_speed)) AS top
           FROM places GROUP BY k),
tired AS (SELECT lower(rtrim(session_id, ' ')) AS k, count(*) AS events, sum(duration_sec) AS seconds FROM drowsy_drive GROUP BY k)
SELECT t.session_id, t.car_id, coalesce(samples, 0) AS samples, coalesce(km, 0) AS distance_km, coalesce(acc, 0)::BIGINT AS rapid_acc,
       coalesce(deacc, 0)::BIGINT AS rapid_deacc, top AS top_speed, coalesce(events, 0) AS drowsy_events, coalesce(seconds, 0)::BIGINT AS drowsy_sec
FROM driving_session t LEFT JOIN driven d ON d.k = lower(rtrim(t.session_id, ' ')) LEFT JOIN tired z ON z.k = lower(rtrim(t.session_id, ' '))
"""

# DuckDB statement of last_seen.
LAST_SEEN_SQL = """
WITH ranked AS (SELECT *, lower(rtrim(missing_id, ' ')) AS k,
                       row_number() OVER (PARTITION BY lower(rtrim(missing_id, ' ')) ORDER BY detected_time DESC, detection_id) AS place,
                       count(*) OVER (PARTITION BY lower(rtrim(missing_id, ' '))) AS sightings
                FROM missing_person_detection WHERE detection_success = 1 AND detected_time IS NOT NULL),
frames AS (SELECT DISTINCT ON (k) lower(rtrim(image_id, ' ')) AS k, session_id FROM vehicle_exterior_image ORDER BY k, image_id, session_id),
trips AS (SELECT DISTINCT ON (k) lower(rtrim(session_id, ' ')) AS k, car_id FROM driving_session ORDER BY k, session_id, car_id NULLS FIRST)
SELECT p.missing_id, p.missing_name, r.sightings, r.detection_id, r.detected_time AS last_seen_at, r.detected_lat, r.detected_lon, f.session_id, t.car_id
FROM missing_person_info p JOIN ranked r ON r.place = 1 AND r.k = lower(rtrim(p.missing_id, ' '))
LEFT JOIN frames f ON f.k = lower(rtrim(r.image_id, ' ')) LEFT JOIN trips t ON t.k = lower(rtrim(f.session_id, ' '))
"""

# DuckDB statement of notice_escalation.
NOTICE_ESCALATION_SQL = """
WITH entries AS (SELECT row_number() OVER () AS entry, *, CASE WHEN notice_sent = 1 THEN updated_at END AS last_notice_at FROM arrears_info)
SELECT any_value(e.car_plate_number) AS car_plate_number, any_value(e.notice_count) AS notice_count, any_value(e.last_notice_at) AS last_notice_at,
       count(d.detection_id) AS sightings, max(d.detected_time) AS last_sighting_at, count(d.detection_id) > 0 AND any_value(e.notice_count) < 255 AS should_rise
FROM entries e LEFT JOIN arrears_detection d ON d.detection_success = 1 AND lower(rtrim(d.car_plate_number, ' ')) = lower(rtrim(e.car_plate_number, ' '))
     AND (e.last_notice_at IS NULL OR d.detected_time > e.last_notice_at)
GROUP BY e.entry
"""
