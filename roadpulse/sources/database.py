"""The operational database's tables, kept in Spark's catalog.

Every table of :mod:`roadpulse.catalog` gets a stored table with the declared
column names and types.  What the catalog's file tables can't hold by
themselves is kept in table properties: ``mandatory`` lists the columns that
take no null, ``default.<column>`` the value of a column that an insert leaves
out.  Inserts go through :meth:`TableDatabase.insert`, which keeps both.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.catalog import SPECS, TableSpec

_MANDATORY, _DEFAULT = "mandatory", "default."
REPORT_SCHEMA = ("table_name string, column_name string, position int, data_type string, mandatory boolean, "
                 "default_value string, row_count bigint, filled bigint")


def create_table_sql(spec: TableSpec, table: str) -> str:
    """The statement that makes one table unless it exists."""
    columns = ", ".join(f"`{n}` {t.simpleString()}" + (f" DEFAULT {spec.defaults[n]}" if isinstance(spec.defaults.get(n), int) else "")
                        for n, t in spec.columns)
    properties = {_MANDATORY: ",".join(spec.all_mandatory), **{_DEFAULT + n: v for n, v in spec.defaults.items()}}
    return (f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
            f"TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})")


@dataclass
class TableDatabase:
    """A catalog database called ``name`` whose tables lie under ``location``,
    a folder that all machines share."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        """Make every table that is missing, empty; existing ones and their
        rows stay as they are."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{self.location}'")
        for spec in SPECS.values():
            self.spark.sql(create_table_sql(spec, self._full(spec.name)))

    def _full(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def _properties(self, table: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._full(table)}").collect()}

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._full(name))

    def insert(self, table: str, rows: DataFrame) -> None:
        """Append rows, columns matched by name.  Columns that ``rows`` lacks
        take their defaults, explicit nulls stay.  A null in a mandatory column
        fails the whole insert, which then adds nothing."""
        properties = self._properties(table)
        known = {f.name: f.dataType for f in self.table(table).schema}
        if unknown := set(rows.columns) - set(known):
            raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}")
        if properties.get(_DEFAULT + SPECS[table].key) == "uuid" and SPECS[table].key not in rows.columns:
            rows = rows.withColumn(SPECS[table].key, F.expr("uuid()"))
        for column in properties[_MANDATORY].split(","):
            if column not in rows.columns and _DEFAULT + column not in properties:
                raise ValueError(f"{table}.{column} is mandatory and has no default")
            if column in rows.columns:
                refused = F.raise_error(F.lit(f"{table}.{column} is mandatory but null")).cast(known[column])
                rows = rows.withColumn(column, F.coalesce(column, refused))
        self.spark.sql(f"INSERT INTO {self._full(table)} BY NAME SELECT * FROM {{rows}}", rows=rows)

    def report(self) -> DataFrame:
        """One row per stored column: its declaration, the table's rows and how
        many of them fill the column.  Each table is scanned once."""
        return reduce(DataFrame.union, [self._report(name) for name in SPECS])

    def _report(self, name: str) -> DataFrame:
        stored, properties = self.table(name), self._properties(name)
        mandatory = properties[_MANDATORY].split(",")
        counted = stored.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f"`{f.name}`").alias(f"n{i}") for i, f in enumerate(stored.schema)])
        columns = F.array(*[
            F.struct(F.lit(name), F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString()), F.lit(f.name in mandatory),
                     F.lit(properties.get(_DEFAULT + f.name)).cast("string"), F.col("row_count"), F.col(f"n{i}"))
            .cast(f"struct<{', '.join(c.strip().replace(' ', ':', 1) for c in REPORT_SCHEMA.split(','))}>")
            for i, f in enumerate(stored.schema)])
        return counted.select(F.inline(columns))
