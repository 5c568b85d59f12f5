"""A ten-line story small enough to check by hand.

Three price rows (product A rises from 4.00 to 4.50 on 2024-03-15), three reps, lines in
January, March (one line pasted twice, one sale on the day of the price change), April and a
May CSV drop, and a reported Summary with a typo in April. It reaches all four statuses and
both causes in one month.
"""

from decimal import Decimal as D

import pytest
from salesrecon.operators.validate import line_normalize, period_check
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from tests.conftest import day, drop, make_inputs, row

HEADER = ["Date", "Invoice #", "Customer", "Product Code", "Qty", "Rep Code"]
SUMMARY = ["Month", "Revenue", "Units", "Invoices", "Avg Invoice", "North", "South", "Central",
           "Top Rep"]


def ten_line_inputs(spark):
    tabs = [
        row("Raw - 2024-01", 1, *HEADER),
        row("Raw - 2024-01", 2, day("2024-01-05"), "I1", "X", "A", 10, "R1"),
        row("Raw - 2024-01", 3, day("2024-01-05"), "I1", "X", "B", 4, "R1"),
        row("Raw - 2024-01", 4, day("2024-01-09"), "I2", "Y", "B", 10, "R2"),
        row("Raw - 2024-01", 5, day("2024-01-20"), "I3", "Z", "A", 1, "R3"),
        row("Raw - 2024-03", 1, *HEADER),
        row("Raw - 2024-03", 2, day("2024-03-14"), "I4", "X", "A", 2, "R1"),
        row("Raw - 2024-03", 3, day("2024-03-15"), "I5", "Y", "A", 6, "R2"),
        row("Raw - 2024-03", 4, day("2024-03-20"), "I6", "Z", "B", 2, "R3"),
        row("Raw - 2024-03", 5, day("2024-03-15"), "I5", "Y", "A", 6, "R2"),
        row("Raw - 2024-04", 1, *HEADER),
        row("Raw - 2024-04", 2, day("2024-04-02"), "I7", "X", "B", 2, "R1"),
        row("Summary", 1, "BK-000001 - Monthly Sales Summary"),
        row("Summary", 3),
        row("Summary", 4, *SUMMARY),
        row("Summary", 5, "Jan 2024", 65, 25, 3, 21.67, 46, 15, 4, "Ann"),
        row("Summary", 6, "Mar 2024", 59, 16, 3, 19.67, 8, 48, 3, "Bo"),
        row("Summary", 7, "Apr 2024", 13, 2, 1, 3, 3, 0, 0, "Ann"),
    ]
    master = [
        row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
        row("Products", 2, "A", "Loaf", "Bread", 4.0, day("2023-01-01")),
        row("Products", 3, "B", "Bun", "Pastry", 1.5, day("2023-01-01")),
        row("Products", 4, "A", "Loaf", "Bread", 4.5, day("2024-03-15")),
        row("Reps", 1, "Rep Code", "Name", "Region"),
        row("Reps", 2, "R1", "Ann", "North"),
        row("Reps", 3, "R2", "Bo", "South"),
        row("Reps", 4, "R3", "Cy", "Central"),
    ]
    drops = [
        drop("incoming/BK-000001/2024-05.csv",
             b"Date,Invoice #,Customer,Product Code,Qty,Rep Code\r\n2024-05-02,I8,Y,A,2,R2\r\n"),
    ]
    return make_inputs(spark, tabs, master, drops)


@pytest.fixture(scope="module")
def pipe(spark):
    staging = new_run(f"{shared_folder(spark)}/tests/ten_lines")
    return SalesPipeline(ten_line_inputs(spark), staging=staging)


def by_month(df):
    return {r["month"]: r for r in df.collect()}


def test_summary_matches_hand_figures(pipe):
    got = by_month(pipe.summary)
    assert set(got) == {"2024-01", "2024-03", "2024-04", "2024-05"}
    jan, mar, apr, may = got["2024-01"], got["2024-03"], got["2024-04"], got["2024-05"]
    assert (jan.month_label, jan.revenue, jan.units, jan.invoices, jan.avg_invoice) == (
        "Jan 2024", D("65.00"), 25, 3, D("21.67"))
    assert (jan.north, jan.south, jan.central, jan.top_rep) == (
        D("46.00"), D("15.00"), D("4.00"), "Ann")
    assert (mar.revenue, mar.units, mar.invoices, mar.avg_invoice) == (
        D("38.00"), 10, 3, D("12.67"))
    assert (mar.north, mar.south, mar.central, mar.top_rep) == (
        D("8.00"), D("27.00"), D("3.00"), "Bo")
    assert (apr.revenue, apr.north, apr.south, apr.central) == (
        D("3.00"), D("3.00"), D("0.00"), D("0.00"))
    assert (may.revenue, may.units, may.south, may.top_rep) == (D("9.00"), 2, D("9.00"), "Bo")


def test_repeat_is_flagged_not_dropped(pipe):
    flags = {(r.source, r.source_row): r.is_repeat_paste for r in pipe.flagged.collect()}
    assert len(flags) == 10
    assert [k for k, v in flags.items() if v] == [("Raw - 2024-03", 5)]


def test_sale_on_change_day_takes_new_price(pipe):
    prices = {(r.source, r.source_row): r.unit_price for r in pipe.fact.collect()}
    assert prices[("Raw - 2024-03", 2)] == D("4.00")
    assert prices[("Raw - 2024-03", 3)] == D("4.50")


def test_statuses_and_causes(pipe):
    statuses = by_month(pipe.statuses)
    assert {m: r.status for m, r in statuses.items()} == {
        "2024-01": "match", "2024-03": "explained", "2024-04": "unexplained", "2024-05": "new"}
    assert statuses["2024-03"].revenue_gap == D("-21.00")
    assert statuses["2024-03"].unexplained == D("0.00")
    assert statuses["2024-03"].n_differences == 4
    assert statuses["2024-04"].unexplained == D("-10.00")
    causes = {(r.month, r.kind): r for r in pipe.causes.collect()}
    assert set(causes) == {("2024-03", "repeated_paste"), ("2024-03", "stale_price")}
    repeat = causes[("2024-03", "repeated_paste")]
    assert repeat.revenue_effect == D("-24.00")
    assert repeat.summary == (
        "1 lines were pasted twice, adding 24.00 of revenue that never happened.")
    assert repeat.evidence == ["Raw - 2024-03, rows 5-5 repeat earlier lines exactly"]
    stale = causes[("2024-03", "stale_price")]
    assert stale.revenue_effect == D("3.00")
    assert stale.evidence == ["A Loaf: 6 sold at 4.00 instead of 4.50"]
    assert stale.summary.endswith("understating revenue by 3.00.")


def test_differing_cells(pipe):
    cells = {(r.month, r.measure): r for r in pipe.diffs.collect()}
    assert set(cells) == {("2024-03", m) for m in ("Revenue", "Units", "Avg Invoice", "South")} | {
        ("2024-04", "Revenue")}
    assert cells[("2024-03", "South")].delta == D("-21.00")


def test_replayed_summary_leaves_no_residual(pipe):
    statuses = pipe.replayed().statuses.collect()
    assert all(r.unexplained == 0 for r in statuses)
    assert {r.status for r in statuses} <= {"match", "explained", "new"}


def test_all_sixteen_checks_pass(pipe):
    gate = pipe.quality_gate().collect()
    assert len(gate) == 16
    assert all(r.failures == 0 and r.passed for r in gate), [r for r in gate if r.failures]


def test_the_old_rules_give_the_reported_march(pipe):
    # Every line at its first price, the repeat included: 8 + 24 + 3 + 24.
    assert tuple(by_month(pipe.legacy_summary)["2024-03"]) == (
        "BK-000001", "2024-03", "Mar 2024", D("59.00"), 16, 3, D("19.67"), D("8.00"), D("48.00"), D("3.00"), "Bo")


def test_lines_of_a_misnamed_export_belong_to_no_month(spark):
    text = b"Date,Invoice #,Customer,Product Code,Qty,Rep Code\n2024-05-02,I8,Y,A,2,R2\n"
    rows = SalesPipeline(make_inputs(spark, [], [], [drop("incoming/BK-1/may.csv", text)])).validation.rows
    (late,) = period_check(rows).collect()
    assert (late.source, late.source_row, late.month) == ("may.csv", 2, None) and line_normalize(rows).isEmpty()
