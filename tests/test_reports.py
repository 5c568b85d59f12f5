"""Reports: formula-safe CSV export and the summary layout."""

import csv
import glob
from salesrecon.sources.workbook import reported_summary_scan, summary_rejects
from tests.conftest import make_inputs, row


def test_summary_tab_scan_and_missing_header(spark):
    header = ["Month", "Revenue", "Units", "Invoices", "Avg Invoice", "North", "South",
              "Central", "Top Rep"]
    tabs = [
        row("Summary", 1, "title"),
        row("Summary", 5, *header),
        row("Summary", 6, "Mar 2024", 10.004, 3, 1, "n/a", None, 2, 0, "Bo"),
        row("Summary", 7, "2024-04-01 00:00:00", 12, 3, 1, 12, 0, 12, 0, "Ann"),
        row("Summary", 8, "Mar 2024", 11, 3, 1, 11, 0, 11, 0, "Bo"),
        row("Summary", 9, "Total", 23),
        row("Summary", 2, "no header here", workbook="ledgers/BK-000002.xlsx"),
    ]
    inputs = make_inputs(spark, tabs, [], [])
    got = {(r.book, r.label, r.measure): (r.num, r.text)
           for r in reported_summary_scan(inputs.tab_rows).collect()}
    assert got[("BK-000001", "Mar 2024", "Revenue")][0] == 11
    assert got[("BK-000001", "Apr 2024", "Revenue")][0] == 12
    assert got[("BK-000001", "Total", "Units")] == (None, None)
    assert {b for b, _, _ in got} == {"BK-000001"}
    rejected = [r.book for r in summary_rejects(inputs.tab_rows).collect()]
    assert rejected == ["BK-000002"]
