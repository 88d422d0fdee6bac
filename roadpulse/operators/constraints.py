"""Row constraints of the operational database, as set-based Spark checks.

The database declared NOT NULL keys, an enum, string widths, integer types,
column defaults and primary keys.  The jobs that move rows between the
database and the topics do not enforce them, so the checks here run on
decoded messages (wide types) before rows are narrowed and applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.catalog import SPECS, TableSpec
from roadpulse.functions.keys import fold_key

_DETAIL = "struct<rule:string,column_name:string,char_length:int,value:bigint>"


def _detail(rule: str, column: str, char_length: Column | None = None, value: Column | None = None) -> Column:
    return F.struct(
        F.lit(f"{rule}:{column}").alias("rule"),
        F.lit(column).alias("column_name"),
        (char_length if char_length is not None else F.lit(None)).cast("int").alias("char_length"),
        (value if value is not None else F.lit(None)).cast("bigint").alias("value"),
    )


ALL_RULES = ("not_null", "enum", "length", "range")
#: What a copy of rows that a database already held has to keep to.
KEY_ONLY = ("key",)


def violation_details(spec: TableSpec, rules: tuple[str, ...] = ALL_RULES) -> Column:
    """Array of every violation of a decoded row: rule name, column, and the
    offending length or value.  Works on wide (undecoded-width) columns."""
    checks = []
    if "key" in rules:
        checks.append(F.when(F.col(spec.key).isNull(), _detail("not_null", spec.key)))
    if "not_null" in rules:
        for c in spec.all_mandatory:
            checks.append(F.when(F.col(c).isNull(), _detail("not_null", c)))
    if "enum" in rules:
        for c, allowed in spec.enums.items():
            checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), _detail("enum", c)))
    if "length" in rules:
        for c in spec.string_columns:
            w = spec.width(c)
            if w is not None:
                n = F.char_length(F.col(c))
                checks.append(F.when(n > w, _detail("length", c, char_length=n)))
    if "range" in rules:
        for c in spec.integer_columns:
            lo, hi = spec.int_range(c)
            checks.append(F.when(~F.col(c).between(lo, hi), _detail("range", c, value=F.col(c))))
    if not checks:
        return F.array().cast(f"array<{_DETAIL}>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def range_violations(spec: TableSpec) -> Column:
    return violation_details(spec, ("range",))


def violations(spec: TableSpec, rules: tuple[str, ...] = ALL_RULES) -> Column:
    """Sorted rule names (``not_null:<col>``, ``enum:<col>``, ``length:<col>``,
    ``range:<col>``) a decoded row breaks; empty when the row is clean."""
    return F.array_sort(F.transform(violation_details(spec, rules), lambda x: x["rule"]))


def with_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn("violations", violations(spec))


def violation_rows(rows: DataFrame, spec: TableSpec, rules: tuple[str, ...]) -> DataFrame:
    """One row per (message, violated column): seq, topic, column_name,
    char_length, value."""
    return rows.select(
        "seq", F.lit(spec.name).alias("topic"),
        F.explode(violation_details(spec, rules)).alias("v"),
    ).select("seq", "topic", "v.column_name", "v.char_length", "v.value")


def enum_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose enum columns hold an undeclared value."""
    out = None
    for c, allowed in spec.enums.items():
        part = df.where(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)).select(spec.key, c)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Primary keys held by more than one row, compared as the collation
    compares them.  A null key forms its own group and is reported when it
    occurs.  Partial aggregation runs before the shuffle, so a hot key costs
    one row per task."""
    counted = df.groupBy(fold_key(spec.key).alias("folded_key")).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | F.col("folded_key").isNull()).select(
        F.lit(spec.name).alias("table_name"), "folded_key", "row_count")


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill columns omitted from a message with their declared defaults.

    ``rows`` is decoded with ``_fields`` (the names present in each object).
    An explicit null is kept; only an absent field takes the default.  A
    ``uuid`` default gives a fresh lower-case 36-character id; callers that
    reuse the result must materialize it first, since ids are random.
    """
    out = rows
    for c, default in spec.defaults.items():
        omitted = ~F.array_contains(F.col("_fields"), c)
        if default == "uuid":
            value = F.expr("uuid()")
        else:
            value = F.lit(default)
        out = out.withColumn(c, F.when(omitted, value.cast(out.schema[c].dataType)).otherwise(F.col(c)))
    return out


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map a frame's columns onto a table by position, with the table's names
    and declared types.  A different column count is an error; a value that
    does not fit a narrower type raises (ANSI casts), never wraps."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: frame has {len(df.columns)} columns, table has {len(spec.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(t).alias(n) for src, (n, t) in zip(df.columns, spec.columns)])


def read_as_declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns by name, in declared order, cast to declared types.  Flags a
    driver reports as booleans come back as 0/1 tinyints."""
    out = []
    for n, t in spec.columns:
        c = F.col(n)
        if isinstance(df.schema[n].dataType, T.BooleanType):
            c = c.cast("int")
        out.append(c.cast(t).alias(n))
    return df.select(*out)


# DuckDB statement of enum_violations over the vehicle profiles: the stored
# value must be exactly one of the two declared ones, or null.
ENUM_VIOLATIONS_SQL = """
SELECT car_id, user_sex FROM uservehicle
WHERE user_sex IS NOT NULL AND user_sex NOT IN ('남', '여')
"""

# DuckDB statement of duplicate_keys over all nine tables, keys folded as the
# collation compares them (trailing spaces removed, lower-cased).
DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, lower(rtrim({k}, ' ')) AS folded_key, count(*) AS row_count "
    f"FROM {t} GROUP BY 2 HAVING count(*) > 1"
    for t, k in [("uservehicle", "car_id"), ("driving_session", "session_id"),
                 ("driving_session_info", "info_id"), ("vehicle_exterior_image", "image_id"),
                 ("drowsy_drive", "drowsy_id"), ("arrears_info", "car_plate_number"),
                 ("arrears_detection", "detection_id"), ("missing_person_info", "missing_id"),
                 ("missing_person_detection", "detection_id")])

# Messages as the checks see them: one per seq, payload a JSON object.
_MESSAGES_SQL = ("(SELECT DISTINCT seq, topic, payload FROM topic_messages "
                 "WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')")

# DuckDB statement of the not-null check: each table's key and mandatory
# parent references, and notice_count, missing or explicitly null.
NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT seq, topic, '{c}' AS column_name FROM {_MESSAGES_SQL} "
    f"WHERE topic = '{t}' AND "
    + (f"json_type(payload, '$.{c}') NOT IN ('BIGINT', 'UBIGINT')" if c == "notice_count"
       else f"json_extract_string(payload, '$.{c}') IS NULL")
    + f" OR topic = '{t}' AND json_type(payload, '$.{c}') IS NULL"
    for t, c in [("uservehicle", "car_id"), ("driving_session", "session_id"),
                 ("driving_session_info", "info_id"), ("drowsy_drive", "drowsy_id"),
                 ("drowsy_drive", "session_id"), ("arrears_info", "car_plate_number"),
                 ("arrears_info", "notice_count"), ("arrears_detection", "detection_id"),
                 ("arrears_detection", "image_id"), ("arrears_detection", "car_plate_number"),
                 ("missing_person_info", "missing_id"), ("missing_person_detection", "detection_id"),
                 ("missing_person_detection", "image_id"), ("missing_person_detection", "missing_id")])

# Integer columns of each topic with the range their declared type holds:
# tinyint -128..127, unsigned tinyint 0..255, int -2147483648..2147483647.
_TINY, _UTINY, _INT = (-128, 127), (0, 255), (-2147483648, 2147483647)
_INTEGER_RANGES = (
    [("uservehicle", c, _INT) for c in ("age", "user_car_year", "user_car_weight", "user_car_displace")]
    + [("driving_session_info", c, _TINY) for c in (
        "voltage", "d_door", "p_door", "rd_door", "rp_door", "t_door", "engine_status",
        "r_engine_status", "stt_alert", "el_status", "detect_shock", "remain_remote",
        "autodoor_use", "silence_mode", "low_voltage_alert", "low_voltage_engine",
        "temperature", "app_travel")]
    + [("driving_session_info", c, _INT) for c in ("app_rapid_acc", "app_rapid_deacc", "Hour")]
    + [("drowsy_drive", c, _INT) for c in ("duration_sec", "gaze_closure", "head_drop",
                                           "yawn_flag", "abnormal_flag")]
    + [("arrears_info", "total_arrears_amount", _INT), ("arrears_info", "notice_sent", _TINY),
       ("arrears_info", "notice_count", _UTINY), ("arrears_detection", "detection_success", _TINY),
       ("missing_person_info", "missing_age", _INT),
       ("missing_person_detection", "detection_success", _TINY)])

# DuckDB statement of the range check: integer values as sent, outside
# their column's range.
RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT seq, topic, '{c}' AS column_name, v AS value FROM ("
    f"SELECT seq, topic, CAST(json_extract_string(payload, '$.{c}') AS BIGINT) AS v "
    f"FROM {_MESSAGES_SQL} WHERE topic = '{t}' "
    f"AND json_type(payload, '$.{c}') IN ('BIGINT', 'UBIGINT')) "
    f"WHERE v NOT BETWEEN {lo} AND {hi}"
    for t, c, (lo, hi) in _INTEGER_RANGES)

# Declared character widths of each topic's string columns; columns the
# schema gives no width hold 255 characters.
_STRING_WIDTHS = (
    [("uservehicle", c, 255) for c in ("car_id", "user_sex", "user_location", "user_car_class",
                                       "user_car_brand", "user_car_model", "user_car_efficiency")]
    + [("driving_session", "session_id", 255), ("driving_session", "car_id", 255),
       ("driving_session_info", "info_id", 36), ("driving_session_info", "session_id", 255),
       ("driving_session_info", "app_weather_status", 255), ("driving_session_info", "roadname", 50),
       ("drowsy_drive", "drowsy_id", 64), ("drowsy_drive", "session_id", 255),
       ("arrears_info", "car_plate_number", 20), ("arrears_info", "arrears_user_id", 64),
       ("arrears_info", "arrears_period", 50),
       ("arrears_detection", "detection_id", 64), ("arrears_detection", "image_id", 64),
       ("arrears_detection", "car_plate_number", 20),
       ("missing_person_info", "missing_id", 64), ("missing_person_info", "missing_name", 100),
       ("missing_person_info", "missing_identity", 255), ("missing_person_info", "missing_location", 50),
       ("missing_person_detection", "detection_id", 64), ("missing_person_detection", "image_id", 64),
       ("missing_person_detection", "missing_id", 64)])

# DuckDB statement of the length check: values longer, in characters, than
# their column's width.
LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT seq, topic, '{c}' AS column_name, n AS char_length FROM ("
    f"SELECT seq, topic, CAST(length(json_extract_string(payload, '$.{c}')) AS INTEGER) AS n "
    f"FROM {_MESSAGES_SQL} WHERE topic = '{t}') WHERE n > {w}"
    for t, c, w in _STRING_WIDTHS)
