"""Readers and writers for tables, topics and dumps."""

from repopulse.sources.sinks import append_to_topic, print_rows, write_snapshot
from repopulse.sources.tables import (
    catalog_scan,
    read_catalog_json,
    read_table,
    read_topic,
    read_topic_stream,
    table_path,
)
from repopulse.sources.workspace import new_work_dir, work_root

__all__ = [
    "append_to_topic",
    "catalog_scan",
    "print_rows",
    "new_work_dir",
    "read_catalog_json",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "table_path",
    "work_root",
    "write_snapshot",
]
