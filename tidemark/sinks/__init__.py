"""Sinks: day-partitioned tables and catalog publishing."""

from tidemark.sinks.tables import (
    TABLES,
    SchemaMismatch,
    full_refresh,
    guard_schema,
    high_water_mark,
    overwrite_partitions,
    partition_counts,
    read_stored,
    scan_partitions,
    schema_diff,
)

__all__ = ["TABLES", "SchemaMismatch", "full_refresh", "guard_schema", "high_water_mark",
           "overwrite_partitions", "partition_counts", "read_stored", "scan_partitions", "schema_diff"]
