"""Reconciliation edge cases: tolerance, blank and text cells, price cuts, ties, labels.

Branch BK-000001 has three months; its Summary tab is made up to differ in chosen ways.
"""

from decimal import Decimal as D

import pytest

from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from tests.conftest import day, make_inputs, row

HEADER = ["Date", "Invoice #", "Customer", "Product Code", "Qty", "Rep Code"]
SUMMARY = ["Month", "Revenue", "Units", "Invoices", "Avg Invoice", "North", "South", "Central",
           "Top Rep"]


@pytest.fixture(scope="module")
def pipe(spark):
    tabs = [
        row("Raw - 2024-01", 1, *HEADER),
        row("Raw - 2024-01", 2, day("2024-01-05"), "I1", None, "A", 1, "R1"),
        row("Raw - 2024-01", 3, day("2024-01-06"), "I2", "X", "A", 1, "R2"),
        row("Raw - 2024-02", 1, *HEADER),
        row("Raw - 2024-02", 2, day("2024-02-05"), "I3", "X", "A", 2, "R3"),
        row("Raw - 2024-02", 3, day("2024-02-06"), "I4", "X", "A", 2, "R4"),
        row("Raw - 2024-03", 1, *HEADER),
        row("Raw - 2024-03", 2, day("2024-03-05"), "I5", "X", "A", 3, "R1"),
        row("Summary", 4, *SUMMARY),
        # Jan: revenue 0.004 away (same), units wrong, avg 0.006 away (different)
        row("Summary", 5, "Jan 2024", 20.004, 3, 2, 10.006, 10, 10, 0, "Ann"),
        # Feb, typed as a date cell: blank revenue cell, text in North
        row("Summary", 6, day("2024-02-01"), None, 4, 2, 20, "n/a", 40, 0, "Bo"),
        # Mar: the old first price for all three loaves
        row("Summary", 7, "Mar 2024", 30, 3, 1, 30, 30, 0, 0, "Ann"),
    ]
    master = [
        row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
        row("Products", 2, "A", "Loaf", "Bread", 10.0, day("2023-01-01")),
        row("Products", 3, "A", "Loaf", "Bread", 8.0, day("2024-03-01")),
        row("Reps", 1, "Rep Code", "Name", "Region"),
        row("Reps", 2, "R1", "Ann", "North"),
        row("Reps", 3, "R2", "Bo", "South"),
        row("Reps", 4, "R3", "Cy", "South"),
        row("Reps", 5, "R4", "Cy", "South"),
    ]
    inputs = make_inputs(spark, tabs, master, [])
    return SalesPipeline(inputs, staging=new_run(f"{shared_folder(spark)}/tests/edges"))


def test_blank_customer_is_null(pipe):
    customers = {r.invoice: r.customer for r in pipe.lines.collect()}
    assert customers["I1"] is None and customers["I2"] == "X"


def test_ties_go_to_the_first_name_and_namesakes_merge(pipe):
    tops = {r.month: r.top_rep for r in pipe.summary.collect()}
    assert tops["2024-01"] == "Ann"  # Ann and Bo tie at 10.00
    assert tops["2024-02"] == "Cy"  # two reps named Cy merge to 40.00


def test_tolerance_text_and_blank_cells(pipe):
    cells = {(r.month, r.measure): r for r in pipe.diffs.collect()}
    assert ("2024-01", "Revenue") not in cells
    assert cells[("2024-01", "Avg Invoice")].delta == D("-0.01")
    assert cells[("2024-01", "Units")].delta == D("-1.00")
    blank = cells[("2024-02", "Revenue")]
    assert (blank.workbook_text, blank.delta) == ("blank", None)
    assert cells[("2024-02", "North")].workbook_text == "n/a"


def test_date_typed_label_matches_and_status_looks_at_revenue_only(pipe):
    statuses = {r.month: r for r in pipe.statuses.collect()}
    assert statuses["2024-02"].label == "Feb 2024" and not statuses["2024-02"].is_new
    assert statuses["2024-01"].status == "explained"
    assert statuses["2024-01"].n_differences == 2
    assert statuses["2024-02"].status == "explained"
    assert statuses["2024-02"].revenue_gap == 0


def test_price_cut_overstates(pipe):
    causes = {(r.month, r.kind): r for r in pipe.causes.collect()}
    cut = causes[("2024-03", "stale_price")]
    assert cut.revenue_effect == D("-6.00")
    assert cut.summary.endswith("overstating revenue by 6.00.")
    assert cut.evidence == ["A Loaf: 3 sold at 10.00 instead of 8.00"]
    assert {r.month: r.status for r in pipe.statuses.collect()}["2024-03"] == "explained"
