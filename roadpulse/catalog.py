"""Table catalog: one declared spec per table of the operational database.

Each spec carries the column names and Spark types, the primary key, the
change cursor used by incremental extracts, the declared string widths and
integer ranges, the mandatory columns, the parent references and the column
defaults.  Every job in the package is driven by these specs, so a table's
shape is declared once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Integer ranges of the stored column types.
TINYINT_RANGE = (-128, 127)
UNSIGNED_TINYINT_RANGE = (0, 255)
INT_RANGE = (-2147483648, 2147483647)

# Width of a string column whose declaration gives no narrower one.
DEFAULT_WIDTH = 255


@dataclass(frozen=True)
class Reference:
    """A parent reference: ``column`` of the child names ``parent``'s key."""

    column: str
    parent: str
    cascades: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    cursor: str | None = None
    widths: dict[str, int | None] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    mandatory: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    replicated: bool = True
    snapshot: bool = False

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    def dtype(self, name: str) -> T.DataType:
        return dict(self.columns)[name]

    def width(self, name: str) -> int | None:
        """Declared character width of a string column (None: unbounded)."""
        if name in self.widths:
            return self.widths[name]
        return DEFAULT_WIDTH

    def int_range(self, name: str) -> tuple[int, int] | None:
        if name in self.ranges:
            return self.ranges[name]
        t = self.dtype(name)
        if isinstance(t, T.ByteType):
            return TINYINT_RANGE
        if isinstance(t, (T.IntegerType, T.ShortType)):
            return INT_RANGE
        return None

    @property
    def string_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, T.StringType)]

    @property
    def integer_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]

    @property
    def timestamp_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, T.TimestampNTZType)]

    @property
    def wide_schema(self) -> T.StructType:
        """The schema used to decode messages: integers widened to bigint and
        floats to double, so that out-of-range values are seen as sent."""
        fields = []
        for n, t in self.columns:
            if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType)):
                t = T.LongType()
            elif isinstance(t, T.FloatType):
                t = T.DoubleType()
            fields.append(T.StructField(n, t, True))
        return T.StructType(fields)

    @property
    def all_mandatory(self) -> list[str]:
        return [self.key] + [c for c in self.mandatory if c != self.key]


S, I, B, H, D, F, TS = (T.StringType(), T.IntegerType(), T.ByteType(), T.ShortType(),
                        T.DoubleType(), T.FloatType(), T.TimestampNTZType())

USERVEHICLE = TableSpec(
    name="uservehicle",
    columns=(("car_id", S), ("age", I), ("user_sex", S), ("user_location", S),
             ("user_car_class", S), ("user_car_brand", S), ("user_car_year", I),
             ("user_car_model", S), ("user_car_weight", I), ("user_car_displace", I),
             ("user_car_efficiency", S), ("updated_at", TS)),
    key="car_id",
    cursor="updated_at",
    # The two values the driver-sex enum declares (male, female).
    enums={"user_sex": ("남", "여")},
)

DRIVING_SESSION = TableSpec(
    name="driving_session",
    columns=(("session_id", S), ("car_id", S), ("start_time", TS), ("end_time", TS),
             ("created_at", TS), ("updated_at", TS)),
    key="session_id",
    cursor="updated_at",
    references=(Reference("car_id", "uservehicle"),),
)

_SENSOR_BYTES = ("voltage", "d_door", "p_door", "rd_door", "rp_door", "t_door",
                 "engine_status", "r_engine_status", "stt_alert", "el_status",
                 "detect_shock", "remain_remote", "autodoor_use", "silence_mode",
                 "low_voltage_alert", "low_voltage_engine", "temperature", "app_travel")

DRIVING_SESSION_INFO = TableSpec(
    name="driving_session_info",
    columns=(("info_id", S), ("session_id", S), ("app_lat", D), ("app_lon", D),
             ("app_prev_lat", D), ("app_prev_lon", D))
    + tuple((c, B) for c in _SENSOR_BYTES)
    + (("app_avg_speed", F), ("app_accel", F), ("app_gradient", F),
       ("app_rapid_acc", I), ("app_rapid_deacc", I), ("speed", F),
       ("createdDate", TS), ("app_weather_status", S), ("app_precipitation", F),
       ("dt", TS), ("roadname", S), ("treveltime", D), ("Hour", I)),
    key="info_id",
    cursor="dt",
    widths={"info_id": 36, "roadname": 50},
    references=(Reference("session_id", "driving_session"),),
    defaults={"info_id": "uuid"},
)

VEHICLE_EXTERIOR_IMAGE = TableSpec(
    name="vehicle_exterior_image",
    columns=(("image_id", S), ("session_id", S), ("captured_lat", D), ("captured_lon", D),
             ("captured_at", TS), ("created_at", TS), ("updated_at", TS),
             ("image_base64", S), ("processed", B), ("plate_number", S), ("confidence", D)),
    key="image_id",
    widths={"image_id": 64, "image_base64": None, "plate_number": 20},
    mandatory=("session_id",),
    references=(Reference("session_id", "driving_session", cascades=True),),
    defaults={"processed": 0},
    replicated=False,
)

DROWSY_DRIVE = TableSpec(
    name="drowsy_drive",
    columns=(("drowsy_id", S), ("session_id", S), ("detected_lat", D), ("detected_lon", D),
             ("detected_at", TS), ("duration_sec", I), ("gaze_closure", I), ("head_drop", I),
             ("yawn_flag", I), ("abnormal_flag", I), ("created_at", TS), ("updated_at", TS)),
    key="drowsy_id",
    cursor="updated_at",
    widths={"drowsy_id": 64},
    mandatory=("session_id",),
    references=(Reference("session_id", "driving_session", cascades=True),),
)

ARREARS_INFO = TableSpec(
    name="arrears_info",
    columns=(("car_plate_number", S), ("arrears_user_id", S), ("total_arrears_amount", I),
             ("arrears_period", S), ("notice_sent", B), ("notice_count", H), ("updated_at", TS)),
    key="car_plate_number",
    widths={"car_plate_number": 20, "arrears_user_id": 64, "arrears_period": 50},
    ranges={"notice_count": UNSIGNED_TINYINT_RANGE},
    mandatory=("notice_count",),
    defaults={"notice_count": 0},
    snapshot=True,
)

ARREARS_DETECTION = TableSpec(
    name="arrears_detection",
    columns=(("detection_id", S), ("image_id", S), ("car_plate_number", S),
             ("detection_success", B), ("detected_lat", D), ("detected_lon", D),
             ("detected_time", TS)),
    key="detection_id",
    cursor="detected_time",
    widths={"detection_id": 64, "image_id": 64, "car_plate_number": 20},
    mandatory=("image_id", "car_plate_number"),
    references=(Reference("image_id", "vehicle_exterior_image"),
                Reference("car_plate_number", "arrears_info")),
)

MISSING_PERSON_INFO = TableSpec(
    name="missing_person_info",
    columns=(("missing_id", S), ("missing_name", S), ("missing_age", I),
             ("missing_identity", S), ("registered_at", TS), ("updated_at", TS),
             ("missing_location", S)),
    key="missing_id",
    widths={"missing_id": 64, "missing_name": 100, "missing_location": 50},
    snapshot=True,
)

MISSING_PERSON_DETECTION = TableSpec(
    name="missing_person_detection",
    columns=(("detection_id", S), ("image_id", S), ("missing_id", S),
             ("detection_success", B), ("detected_lat", D), ("detected_lon", D),
             ("detected_time", TS)),
    key="detection_id",
    cursor="detected_time",
    widths={"detection_id": 64, "image_id": 64, "missing_id": 64},
    mandatory=("image_id", "missing_id"),
    references=(Reference("image_id", "vehicle_exterior_image"),
                Reference("missing_id", "missing_person_info")),
)

# Parent-first order: a table appears after every table it references.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (USERVEHICLE, ARREARS_INFO, MISSING_PERSON_INFO, DRIVING_SESSION,
              DRIVING_SESSION_INFO, VEHICLE_EXTERIOR_IMAGE, DROWSY_DRIVE,
              ARREARS_DETECTION, MISSING_PERSON_DETECTION)
}

# Tables published by the incremental extract, in parent-first order.
CHANGE_TRACKED = [s.name for s in SPECS.values() if s.cursor is not None]
# Registries published whole by the daily snapshot.
REGISTRIES = [s.name for s in SPECS.values() if s.snapshot]
# Tables that have a topic and a replica.
REPLICATED = [s.name for s in SPECS.values() if s.replicated]


def spec(name: str) -> TableSpec:
    return SPECS[name]


def all_references() -> list[tuple[TableSpec, Reference]]:
    """Every (child spec, reference) pair of the database."""
    return [(s, r) for s in SPECS.values() for r in s.references]
