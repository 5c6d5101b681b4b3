"""Sources and sinks: stored tables, raw documents and the raw document store."""

from tryline.sources.sinks import (
    append_new_keys,
    append_rows,
    fresh_folder,
    materialize,
    work_root,
    write_slices,
    write_snapshot,
)
from tryline.sources.tables import (
    land_raw_documents,
    latest_landing,
    read_named,
    read_table,
    scan_documents,
    table_path,
)

__all__ = [
    "append_new_keys", "append_rows", "fresh_folder", "materialize",
    "work_root", "write_slices", "write_snapshot", "land_raw_documents",
    "latest_landing", "read_named", "read_table", "scan_documents",
    "table_path",
]
