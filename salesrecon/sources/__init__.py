"""Readers that turn the stored inputs into typed DataFrames, keeping every row's origin."""

from salesrecon.sources.drops import (
    csv_drop_scan,
    drop_encodings,
    drop_records,
    read_drop_folder,
)
from salesrecon.sources.tables import read_inputs, read_table
from salesrecon.sources.workbook import (
    EXPORT_HEADER,
    SUMMARY_HEADER,
    SUMMARY_MEASURES,
    reported_summary_scan,
    summary_rejects,
    workbook_lookup_scan,
    workbook_tabs_scan,
)

__all__ = [
    "EXPORT_HEADER",
    "SUMMARY_HEADER",
    "SUMMARY_MEASURES",
    "csv_drop_scan",
    "drop_encodings",
    "drop_records",
    "read_drop_folder",
    "read_inputs",
    "read_table",
    "reported_summary_scan",
    "summary_rejects",
    "workbook_lookup_scan",
    "workbook_tabs_scan",
]
