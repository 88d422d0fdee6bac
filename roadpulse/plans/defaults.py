"""Column defaults of incoming messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS
from roadpulse.functions.messages import decode
from roadpulse.operators.constraints import apply_defaults, conform


def notice_count_defaults(log: DataFrame) -> DataFrame:
    """Registry messages with ``notice_count`` filled: 0 when the field is
    omitted, kept when explicitly null."""
    s = SPECS["arrears_info"]
    rows = decode(log.where(F.col("topic") == s.name).dropDuplicates(["seq", "topic"]), s)
    rows = rows.where(~F.col("_unparsable"))
    filled = apply_defaults(rows, s)
    return filled.select("seq", "car_plate_number", F.col("notice_count").cast("int"),
                         (~F.array_contains("_fields", "notice_count")).alias("notice_count_omitted"))


def telemetry_id_defaults(log: DataFrame, path: str) -> DataFrame:
    """Telemetry messages with a fresh UUID for an omitted ``info_id``.  The
    result is written once to ``path`` and read back, so the generated ids
    stay the same however often it is read."""
    s = SPECS["driving_session_info"]
    rows = decode(log.where(F.col("topic") == s.name).dropDuplicates(["seq", "topic"]), s)
    rows = rows.where(~F.col("_unparsable"))
    filled = apply_defaults(rows, s).select(
        "seq", "info_id", (~F.array_contains("_fields", "info_id")).alias("generated"))
    filled.write.mode("overwrite").parquet(path)
    return log.sparkSession.read.parquet(path)


def project_to_table(frame: DataFrame, table: str) -> DataFrame:
    """A frame mapped onto ``table`` by position (see
    :func:`roadpulse.operators.constraints.conform`)."""
    return conform(frame, SPECS[table])
