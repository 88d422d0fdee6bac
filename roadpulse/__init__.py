"""roadpulse: vehicle telemetry and road-safety data pipelines on Spark.

The package publishes time slices and snapshots of relational tables as JSON
messages, replicates those messages into keyed tables with idempotent,
last-arrival-wins upserts, checks column and reference constraints as set
operations, and sends pending camera frames in batches to a caller-supplied
plate recognizer.
"""

from roadpulse.catalog import SPECS, TableSpec, spec

__all__ = ["SPECS", "TableSpec", "spec"]
