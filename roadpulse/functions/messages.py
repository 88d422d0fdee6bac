"""JSON messages: one flat object per table row.

Encoding and decoding are whole-table jobs on Spark's built-in JSON
functions.  Decoding reads integers as bigint and floats as double, so that
constraint checks see a value as it was sent (``200`` for a tinyint column is
out of range, never wrapped to ``-56``), and only then narrows to the
declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.catalog import TableSpec
from roadpulse.functions.keys import fold_key
from roadpulse.functions.timestamps import to_whole_seconds

# Timestamps in messages: ISO-8601 with milliseconds and no zone.
MESSAGE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": MESSAGE_TS_FORMAT}

BAD_RECORD = "_bad_record"

# Landed message log columns: stream position, topic, producer time, JSON text.
MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("published_at", T.TimestampNTZType(), True),
    T.StructField("payload", T.StringType(), True),
])


def row_json(spec: TableSpec, prefix: str | None = None) -> Column:
    """One JSON object holding every column under its exact name, nulls
    written as null and timestamps as yyyy-MM-ddTHH:mm:ss.SSS."""
    cols = [F.col(f"{prefix}.{n}" if prefix else n).alias(n) for n in spec.names]
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)


def to_messages(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Turn rows into messages ``(topic, key, value)``.

    The key is the folded primary key, so a partitioned transport keeps all
    versions of one row in one partition and in publish order.
    """
    return df.select(
        F.lit(spec.name).alias("topic"),
        fold_key(spec.key).alias("key"),
        row_json(spec).alias("value"),
    )


def distinct_messages(log: DataFrame) -> DataFrame:
    """Rows landed twice carry the same position; keep each message once.  A
    transport that numbers each ``partition`` of a topic by itself says so in
    a column of that name."""
    return log.dropDuplicates([c for c in ("topic", "partition", "seq") if c in log.columns])


def one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it; the parser
    itself stops at the value's end."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def decode(messages: DataFrame, spec: TableSpec, payload: str = "payload") -> DataFrame:
    """Parse the payloads of one topic by ``spec``'s columns, wide types.

    Null and empty payloads are dropped.  Returns the input columns other
    than the payload, the decoded columns (integers as bigint, floats as
    double, timestamps as sent), ``_fields`` (the field names present in the
    object) and ``_unparsable`` (the payload is not a JSON object, or a value
    does not fit its column: text or a fraction for an integer, an
    unreadable timestamp).
    """
    schema = T.StructType(spec.wide_schema.fields + [T.StructField(BAD_RECORD, T.StringType(), True)])
    p = F.col(payload)
    keep = [c for c in messages.columns if c != payload]
    parsed = (
        messages.where(p.isNotNull() & (F.length(p) > 0))
        .select(
            *keep,
            F.json_object_keys(p).alias("_fields"),
            one_json_value(p).alias("_whole"),
            # Parsed through a one-element explode: the optimizer cannot inline the
            # parse into every later reference to a field, so each payload is parsed once.
            F.explode(F.array(F.from_json(p, schema, {"mode": "PERMISSIVE",
                                                      "columnNameOfCorruptRecord": BAD_RECORD}))).alias("_m"),
        )
    )
    return parsed.select(
        *keep,
        *[F.col(f"_m.{n}").alias(n) for n in spec.names],
        "_fields",
        (F.col("_fields").isNull() | ~F.col("_whole") | F.col(f"_m.{BAD_RECORD}").isNotNull()).alias("_unparsable"),
    )


def narrow(df: DataFrame, spec: TableSpec, whole_seconds: bool = False) -> DataFrame:
    """Cast decoded wide columns to the declared types.

    Callers validate ranges first; a cast that still overflows raises under
    ANSI mode rather than wrapping.  ``whole_seconds`` cuts timestamps as the
    stored ``datetime`` type keeps them.
    """
    out = []
    for n, t in spec.columns:
        c = F.col(n)
        if isinstance(t, T.TimestampNTZType) and whole_seconds:
            c = to_whole_seconds(c)
        out.append(c.cast(t).alias(n))
    extra = [c for c in df.columns if c not in set(spec.names)]
    return df.select(*extra, *out)


def topic_rows(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Messages of ``spec``'s topic, each once, decoded (wide types)."""
    return decode(distinct_messages(log.where(F.col("topic") == spec.name)), spec)


def decode_strict(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of a topic, failing on any malformed payload.

    Raises :class:`MalformedMessageError` if a payload is not a JSON object or
    holds a value its column cannot represent exactly (including an integer
    outside the declared type).  Otherwise returns ``seq`` plus the table's
    columns with their declared types and milliseconds kept.
    """
    from roadpulse.operators.constraints import range_violations

    rows = topic_rows(log, spec)
    bad = rows.where(F.col("_unparsable") | (F.size(range_violations(spec)) > 0))
    if bad.limit(1).count() > 0:
        first = bad.select("seq").orderBy("seq").first()
        raise MalformedMessageError(f"topic {spec.name}: malformed message at seq {first['seq']}")
    return narrow(rows, spec).select("seq", *spec.names)


class MalformedMessageError(ValueError):
    """A message that the table's format cannot read."""
