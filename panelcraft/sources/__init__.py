"""Readers and writers for the panel, the vendor feed, the market series and name lists."""

from panelcraft.sources.tables import (
    PANEL_KEY_SCHEMA,
    PANEL_SCHEMA,
    FEED_SCHEMA,
    read_table,
    read_panel,
    read_feed,
    read_market,
    read_name_list,
    read_panel_csv,
    write_tables_csv,
    work_dir,
    single_file_glob,
)

__all__ = [
    "PANEL_KEY_SCHEMA",
    "PANEL_SCHEMA",
    "FEED_SCHEMA",
    "read_table",
    "read_panel",
    "read_feed",
    "read_market",
    "read_name_list",
    "read_panel_csv",
    "write_tables_csv",
    "work_dir",
    "single_file_glob",
]
