"""Sources: the sharded export, its landing log and the channel rules."""

from tidemark.sources.export import (
    prefer_daily,
    read_export,
    read_export_tables,
    read_table,
    scan_shards,
    select_shards,
    union_deliveries,
)

__all__ = ["prefer_daily", "read_export", "read_export_tables", "read_table", "scan_shards",
           "select_shards", "union_deliveries"]
