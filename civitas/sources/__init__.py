"""Readers with declared schemas, the workbook scanner and table sinks."""

from civitas.sources.sinks import (
    checkpoint_table,
    job_folder,
    replace_partition,
    shared_folder,
    write_and_reload,
    write_table,
)
from civitas.sources.tables import read_csv, read_json_pages, read_lookup, read_table, table_path
from civitas.sources.workbooks import read_workbooks, sheet_rows, workbook_files, workbook_rows

__all__ = [
    "checkpoint_table", "job_folder", "read_csv", "read_json_pages", "read_lookup", "read_table",
    "read_workbooks", "replace_partition", "sheet_rows", "workbook_files", "workbook_rows",
    "shared_folder", "table_path", "write_and_reload", "write_table",
]
