"""Sources and sinks: typed raw-table readers, CSV in and out, table layout."""

from vitrina.sources.files import (
    dataset_root,
    is_complete,
    path_exists,
    publish,
    published,
    read_csv,
    read_marker,
    work_root,
    write_marker,
    write_metrics_csv,
    write_table,
)
from vitrina.sources.tables import RawTables, read_requests, read_table

__all__ = [
    "RawTables",
    "dataset_root",
    "is_complete",
    "path_exists",
    "publish",
    "published",
    "read_csv",
    "read_marker",
    "read_requests",
    "read_table",
    "work_root",
    "write_marker",
    "write_metrics_csv",
    "write_table",
]
