"""Readers and writers: yearly daily files, fixed-width lists, stored tables and exports."""

from wxarchive.sources.daily import (
    load_daily_years,
    read_daily_archive,
    read_daily_csv,
    read_daily_years,
    select_file_years,
    validate_daily,
    write_daily_archive,
)
from wxarchive.sources.fixed_width import (
    parse_countries,
    parse_fixed_width,
    parse_inventory,
    parse_states,
    parse_stations,
    read_countries,
    read_inventory,
    read_lines,
    read_states,
    read_stations,
)
from wxarchive.sources.tables import ArchiveTables, read_table, table_path

__all__ = [
    "ArchiveTables",
    "parse_fixed_width",
    "read_countries",
    "read_daily_archive",
    "read_daily_csv",
    "read_daily_years",
    "read_inventory",
    "read_lines",
    "read_states",
    "read_stations",
    "read_table",
    "select_file_years",
    "table_path",
    "validate_daily",
    "write_daily_archive",
]
