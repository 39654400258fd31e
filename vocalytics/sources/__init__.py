"""Reading and writing the typed tables."""

from vocalytics.sources.tables import (
    TableStore,
    new_folder,
    read_raw,
    read_table,
    workspace,
    write_table,
)

__all__ = ["TableStore", "new_folder", "read_raw", "read_table", "workspace", "write_table"]
