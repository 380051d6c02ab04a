"""Readers and writers: declared-schema table scans, saved REST pages and
exports, and the sinks that write snapshots, id lists and request outboxes."""

from custodian.sources.tables import Tables, read_table
from custodian.sources.sinks import (
    path_exists, write_id_lists, write_lines, write_outbox, write_snapshot,
)

__all__ = [
    "Tables", "read_table", "path_exists", "write_id_lists", "write_lines",
    "write_outbox", "write_snapshot",
]
