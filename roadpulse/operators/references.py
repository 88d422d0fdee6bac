"""Parent references of the database as joins.

The source database did not enforce its foreign keys while rows were
loaded, so references may dangle.  These operators find orphans, audit how
references match, and carry out trip deletes and rekeys with the database's
cascade and restrict rules.  All key comparisons use the collation fold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS, Reference, TableSpec, all_references
from roadpulse.functions.keys import fold_key


def parent_keys(parent: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct folded keys of a parent table (column ``_pk``)."""
    return parent.select(fold_key(spec.key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def with_dangling(spec: TableSpec, tables: dict[str, DataFrame],
                  keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """A child table's rows with ``dangling``: the references of each row
    (column_name, ref_value as stored) that name no parent.

    Values that name no parent are found first, from keys alone, and are few.
    ``keep`` may store them under a name: with their size known, Spark sends
    them to the rows, and neither payloads nor the rows of a parent that a third
    of them name are shuffled."""
    out = tables[spec.name]
    found = []
    for i, ref in enumerate(spec.references):
        named = out.select(fold_key(ref.column).alias(f"_d{i}")).where(F.col(f"_d{i}").isNotNull()).distinct()
        missing = named.join(parent_keys(tables[ref.parent], SPECS[ref.parent]), F.col(f"_d{i}") == F.col("_pk"), "left_anti")
        missing = keep(missing.select(f"_d{i}"), f"{spec.name}-{ref.column}")
        out = out.join(missing, fold_key(ref.column) == F.col(f"_d{i}"), "left")
        found.append(F.when(F.col(f"_d{i}").isNotNull(), F.struct(F.lit(ref.column).alias("column_name"), F.col(ref.column).alias("ref_value"))))
    return out.select(*spec.names, F.array_compact(F.array(*found)).alias("dangling"))


def orphan_references(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per dangling reference of ``with_dangling`` rows: child_table,
    child_pk, column_name, ref_value."""
    return (rows.select(F.lit(spec.name).alias("child_table"), F.col(spec.key).alias("child_pk"), F.explode("dangling").alias("_d"))
            .select("child_table", "child_pk", "_d.column_name", "_d.ref_value"))


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of all eight references: child_table, child_pk, column_name,
    ref_value (as stored)."""
    parts = [orphan_references(with_dangling(s, tables), s) for s in SPECS.values() if s.references]
    return reduce(DataFrame.unionByName, parts)


def reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows, null references, exact matches, matches
    only under the collation fold, and orphans.  The four counts add up."""
    out = None
    for cspec, ref in all_references():
        pspec = SPECS[ref.parent]
        parent = tables[ref.parent]
        exact = parent.select(F.col(pspec.key).alias("_ek")).where("_ek is not null").distinct().withColumn("_e", F.lit(True))
        folded = parent_keys(parent, pspec).withColumn("_f", F.lit(True))
        # Count children per reference value first (partial aggregation before
        # the shuffle), so a parent named by a third of all children is one row
        # in the joins below.
        child = tables[cspec.name].groupBy(F.col(ref.column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        marked = (child.join(exact, F.col("_ref") == F.col("_ek"), "left")
                  .join(folded, fold_key("_ref") == F.col("_pk"), "left"))

        def total(cond=None):
            n = F.col("_n") if cond is None else F.when(cond, F.col("_n"))
            return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")

        part = marked.agg(
            total().alias("child_rows"),
            total(F.col("_ref").isNull()).alias("null_refs"),
            total(F.col("_e").isNotNull()).alias("exact_matches"),
            total(F.col("_e").isNull() & F.col("_f").isNotNull()).alias("folded_matches"),
            total(F.col("_ref").isNotNull() & F.col("_e").isNull() & F.col("_f").isNull()).alias("orphans"),
        ).select(F.lit(cspec.name).alias("child_table"), F.lit(ref.column).alias("column_name"),
                 F.lit(ref.parent).alias("parent_table"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def collated_matches(child: DataFrame, child_key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose reference equals no parent key exactly but matches
    one after folding: child key, reference as stored, matched parent key."""
    exact = parent.select(F.col(parent_key).alias("_ek")).distinct()
    no_exact = child.where(F.col(column).isNotNull()).join(exact, F.col(column) == F.col("_ek"), "left_anti")
    p = parent.select(F.col(parent_key).alias("matched"), fold_key(parent_key).alias("_pk"))
    return no_exact.join(p, fold_key(column) == F.col("_pk"), "inner").select(child_key, column, F.col("matched"))


# Tables whose rows block changing a trip: telemetry directly, sightings
# through the trip's frames.  Frames and drowsiness records cascade.
_TELEMETRY = "driving_session_info"
_SIGHTINGS = ("arrears_detection", "missing_person_detection")
_CASCADING = ("vehicle_exterior_image", "drowsy_drive")


def _trip_keys(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """Trips named by ``keys`` (a one-column frame of trip keys) that exist:
    session_id as stored and its fold ``_t``."""
    k = keys.select(fold_key(keys.columns[0]).alias("_t")).distinct()
    return trips.select("session_id", fold_key("session_id").alias("_t")).join(k, "_t", "left_semi")


def blocked_keys(tables: dict[str, DataFrame], keys: DataFrame) -> DataFrame:
    """Trips in ``keys`` whose delete or rekey the database would refuse:
    session_id, action, blocking_table, blocking_rows."""
    trips = _trip_keys(tables["driving_session"], keys)
    # Telemetry is by far the largest table: only rows of the named trips are counted.
    tele = (tables[_TELEMETRY].select(fold_key("session_id").alias("_t")).join(trips.select("_t").distinct(), "_t", "left_semi")
            .groupBy("_t").agg(F.count(F.lit(1)).alias("blocking_rows")))
    out = trips.join(tele, "_t").select("session_id", F.explode(F.array(F.lit("delete"), F.lit("rekey"))).alias("action"),
                                        F.lit(_TELEMETRY).alias("blocking_table"), "blocking_rows")
    frames = (tables["vehicle_exterior_image"]
              .select(fold_key("image_id").alias("_i"), fold_key("session_id").alias("_t"))
              .join(trips.select("_t").distinct(), "_t", "left_semi").distinct())
    for name in _SIGHTINGS:
        per_frame = (tables[name].select(fold_key("image_id").alias("_i"))
                     .groupBy("_i").agg(F.count(F.lit(1)).alias("n")))
        per_trip = frames.join(per_frame, "_i").groupBy("_t").agg(F.sum("n").alias("blocking_rows"))
        part = trips.join(per_trip, "_t").select(
            "session_id", F.lit("delete").alias("action"), F.lit(name).alias("blocking_table"),
            F.col("blocking_rows").cast("bigint"))
        out = out.unionByName(part)
    return out


@dataclass
class CascadeResult:
    tables: dict[str, DataFrame]
    changed: DataFrame
    blocked: DataFrame


def delete_trips(tables: dict[str, DataFrame], keys: DataFrame,
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> CascadeResult:
    """Delete trips with their frames and drowsiness records, skipping trips
    that telemetry or sightings still depend on.  ``changed`` lists deleted
    rows (table_name, pk).  ``keep`` may store the blocked trips, which every
    output needs, so that they are worked out once."""
    trips = _trip_keys(tables["driving_session"], keys)
    blocked = keep(blocked_keys(tables, keys).where(F.col("action") == "delete"))
    gone = trips.select("_t").distinct().join(
        blocked.select(fold_key("session_id").alias("_t")).distinct(), "_t", "left_anti")
    new_tables = dict(tables)
    changed = None
    for name in ("driving_session",) + _CASCADING:
        s = SPECS[name]
        t = tables[name].withColumn("_t", fold_key("session_id"))
        removed = t.join(gone, "_t", "left_semi").select(F.lit(name).alias("table_name"), F.col(s.key).alias("pk"))
        new_tables[name] = t.join(gone, "_t", "left_anti").drop("_t")
        changed = removed if changed is None else changed.unionByName(removed)
    return CascadeResult(new_tables, changed, blocked)


def rekey_trips(tables: dict[str, DataFrame], mapping: DataFrame,
                keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> CascadeResult:
    """Change trip keys (``mapping``: old, new) and carry the new key into
    frames and drowsiness records.  A trip referenced by telemetry, or whose
    new key already exists, keeps its key.  ``changed`` lists rewritten rows:
    table_name, pk (after), old_session_id, new_session_id.  ``keep`` is as
    in ``delete_trips``."""
    trips = tables["driving_session"]
    m = mapping.select(fold_key("old").alias("_t"), F.col("new"))
    existing = trips.select(fold_key("session_id").alias("_n")).distinct()
    tele = tables[_TELEMETRY].select(fold_key("session_id").alias("_t"))
    blocked_tele = m.join(tele, "_t", "left_semi").select("_t", F.lit(_TELEMETRY).alias("reason"))
    blocked_new = (m.join(existing, fold_key("new") == F.col("_n"), "left_semi")
                   .select("_t", F.lit("new_key_exists").alias("reason")))
    blocked = keep(blocked_tele.unionByName(blocked_new))
    ok = (m.join(blocked.select("_t"), "_t", "left_anti")
          .join(trips.select(fold_key("session_id").alias("_t")).distinct(), "_t", "left_semi"))
    new_tables = dict(tables)
    changed = None
    for name in ("driving_session",) + _CASCADING:
        s = SPECS[name]
        t = tables[name].withColumn("_t", fold_key("session_id")).join(ok, "_t", "left")
        new_tables[name] = t.withColumn("session_id", F.coalesce("new", "session_id")).select(*s.names)
        pk = F.col("new") if name == "driving_session" else F.col(s.key)
        rows = t.where(F.col("new").isNotNull()).select(
            F.lit(name).alias("table_name"), pk.alias("pk"),
            F.col("session_id").alias("old_session_id"), F.col("new").alias("new_session_id"))
        changed = rows if changed is None else changed.unionByName(rows)
    blocked_trips = trips.withColumn("_t", fold_key("session_id")).join(blocked, "_t").select("session_id", "reason")
    return CascadeResult(new_tables, changed, blocked_trips)


# DuckDB statement of collated_matches for trips against vehicles: no exact
# match, but a match once both sides are folded.
COLLATED_ONLY_TRIP_MATCHES_SQL = """
SELECT s.session_id, s.car_id, u.car_id AS matched_car_id
FROM driving_session s JOIN uservehicle u ON lower(rtrim(s.car_id, ' ')) = lower(rtrim(u.car_id, ' '))
WHERE s.car_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM uservehicle e WHERE e.car_id = s.car_id)
"""

# DuckDB statement of check_references over the eight references.
DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, c.{ck} AS child_pk, '{col}' AS column_name, c.{col} AS ref_value "
    f"FROM {c} c WHERE c.{col} IS NOT NULL AND lower(rtrim(c.{col}, ' ')) NOT IN "
    f"(SELECT lower(rtrim({pk}, ' ')) FROM {p} WHERE {pk} IS NOT NULL)"
    for c, ck, col, p, pk in [
        ("driving_session", "session_id", "car_id", "uservehicle", "car_id"),
        ("driving_session_info", "info_id", "session_id", "driving_session", "session_id"),
        ("vehicle_exterior_image", "image_id", "session_id", "driving_session", "session_id"),
        ("drowsy_drive", "drowsy_id", "session_id", "driving_session", "session_id"),
        ("arrears_detection", "detection_id", "image_id", "vehicle_exterior_image", "image_id"),
        ("arrears_detection", "detection_id", "car_plate_number", "arrears_info", "car_plate_number"),
        ("missing_person_detection", "detection_id", "image_id", "vehicle_exterior_image", "image_id"),
        ("missing_person_detection", "detection_id", "missing_id", "missing_person_info", "missing_id")])

# DuckDB statement of reference_audit: per reference, child rows split into
# null references, exact matches, matches only after folding both sides, and
# references matching nothing.
REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS column_name, '{p}' AS parent_table, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_refs, "
    f"count(*) FILTER (WHERE {col} IN (SELECT {k} FROM {p})) AS exact_matches, "
    f"count(*) FILTER (WHERE {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) "
    f"AND lower(rtrim({col}, ' ')) IN (SELECT lower(rtrim({k}, ' ')) FROM {p})) AS folded_matches, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND lower(rtrim({col}, ' ')) NOT IN "
    f"(SELECT lower(rtrim({k}, ' ')) FROM {p} WHERE {k} IS NOT NULL)) AS orphans FROM {c}"
    for c, col, p, k in [
        ("driving_session", "car_id", "uservehicle", "car_id"),
        ("driving_session_info", "session_id", "driving_session", "session_id"),
        ("vehicle_exterior_image", "session_id", "driving_session", "session_id"),
        ("drowsy_drive", "session_id", "driving_session", "session_id"),
        ("arrears_detection", "image_id", "vehicle_exterior_image", "image_id"),
        ("arrears_detection", "car_plate_number", "arrears_info", "car_plate_number"),
        ("missing_person_detection", "image_id", "vehicle_exterior_image", "image_id"),
        ("missing_person_detection", "missing_id", "missing_person_info", "missing_id")])
