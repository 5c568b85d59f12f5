"""Properties of the jobs over the stored tables, checked against brute-force versions."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salesrecon.operators import summary, temporal
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.tables import Inputs, read_inputs

CENT = Decimal("0.01")


def staged(spark, inputs, name):
    return SalesPipeline(inputs, staging=new_run(f"{shared_folder(spark)}/tests/{name}"))


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return staged(spark, read_inputs(spark, str(data_dir / "sf0.001")), "small")


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return staged(spark, read_inputs(spark, str(data_dir / "odd")), "odd")


def brute_force_summary(fact_rows):
    """The ten measures per branch month, computed row by row in Python."""
    groups = defaultdict(list)
    for r in fact_rows:
        groups[(r.book, r.month)].append(r)
    out = {}
    for key, rows in groups.items():
        priced = [r.revenue for r in rows if r.revenue is not None]
        revenue = sum(priced, Decimal(0)) if priced else None
        invoices = len({r.invoice for r in rows if r.invoice is not None})
        regions = {}
        for name in ("North", "South", "Central"):
            vals = [r.revenue for r in rows if r.region == name and r.revenue is not None]
            regions[name] = sum(vals, Decimal(0)).quantize(CENT) if vals else Decimal("0.00")
        by_rep = defaultdict(list)
        for r in rows:
            if r.revenue is not None:
                by_rep[r.rep_name].append(r.revenue)
        ranked = sorted(((-sum(v), n is None, n or "") for n, v in by_rep.items()))
        top = None
        if ranked:
            best = ranked[0]
            top = None if best[1] else best[2]
        avg = None
        if invoices and revenue is not None:
            avg = (revenue / invoices).quantize(CENT, rounding=ROUND_HALF_UP)
        out[key] = (
            min(r.sale_date for r in rows).strftime("%b %Y"),
            None if revenue is None else revenue.quantize(CENT),
            sum(r.qty for r in rows),
            invoices,
            avg,
            regions["North"], regions["South"], regions["Central"],
            top,
        )
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_summary_equals_brute_force(which, request):
    pipe = request.getfixturevalue(which)
    expected = brute_force_summary(pipe.fact.collect())
    got = {
        (r.book, r.month): (r.month_label, r.revenue, r.units, r.invoices, r.avg_invoice,
                            r.north, r.south, r.central, r.top_rep)
        for r in pipe.summary.collect()
    }
    assert got == expected


def test_copies_of_stored_rows_count_once(odd):
    rows = odd.validation.rows.where(F.col("row_no").isNotNull())
    keys = rows.groupBy("book", "origin", "source", "row_no").count()
    assert keys.where(F.col("count") > 1).count() == 0
    lines = odd.lines
    assert lines.count() == lines.select("book", "source", "source_row").distinct().count()


def test_every_pasted_line_is_accounted_for(odd):
    flagged = odd.flagged.groupBy("book", "month").agg(
        F.count(F.lit(1)).alias("pasted"), F.count_if("is_repeat_paste").alias("repeats"))
    real = odd.real.groupBy("book", "month").count()
    joined = flagged.join(real, ["book", "month"], "left").where(
        F.col("pasted") != F.coalesce("count", F.lit(0)) + F.col("repeats"))
    assert joined.count() == 0


def test_first_copy_is_the_smallest_row(small):
    firsts = small.flagged.groupBy("book", "month", "line_key").agg(
        F.min("source_row").alias("first"),
        F.min_by("is_repeat_paste", "source_row").alias("first_flag"),
        F.count_if(~F.col("is_repeat_paste")).alias("kept"))
    assert firsts.where((F.col("kept") != 1) | F.col("first_flag")).count() == 0


def test_price_windows_never_overlap(small):
    assert temporal.window_overlaps(small.windows).count() == 0


def test_overlap_check_finds_overlapping_windows(spark):
    windows = spark.createDataFrame(
        [("A", 2, "2024-01-01", "2024-03-01"), ("A", 3, "2024-02-01", None),
         ("A", 4, "2024-03-01", "2024-03-01"), ("A", 5, "2024-03-01", "2024-04-01"),
         ("B", 6, "2024-01-01", "2024-02-01"), ("B", 7, "2024-02-01", None)],
        "product_code string, source_row int, effective_from string, effective_to string",
    ).select("product_code", "source_row", F.to_date("effective_from").alias("effective_from"),
             F.to_date("effective_to").alias("effective_to"))
    pairs = {(r.product_code, r.row_a, r.row_b)
             for r in temporal.window_overlaps(windows).collect()}
    # brute force over all pairs of non-empty windows
    rows = [r for r in windows.collect() if r.effective_to is None
            or r.effective_to > r.effective_from]
    far = __import__("datetime").date(9999, 1, 1)
    expected = {
        (a.product_code, min(a.source_row, b.source_row), max(a.source_row, b.source_row))
        for a in rows for b in rows
        if a.product_code == b.product_code and a.source_row < b.source_row
        and a.effective_from < (b.effective_to or far) and b.effective_from < (a.effective_to or far)
    }
    assert pairs == expected == {("A", 2, 3), ("A", 3, 5)}


def test_company_rollup_adds_up_branches(small):
    company = {r.month: r for r in summary.company_rollup(small.fact).collect()}
    branches = defaultdict(lambda: [Decimal(0), 0, 0, 0])
    for r in small.summary.collect():
        b = branches[r.month]
        b[0] += r.revenue or 0
        b[1] += r.units
        b[2] += r.invoices
        b[3] += 1
    for month, (revenue, units, invoices, books) in branches.items():
        c = company[month]
        assert (c.revenue, c.units, c.invoices, c.books) == (revenue, units, invoices, books)


def test_approx_invoice_count_is_close(small):
    exact = {r.month: r.n for r in small.fact.groupBy("month").agg(
        F.count_distinct("book", "invoice").alias("n")).collect()}
    for r in summary.approx_invoice_count(small.fact).collect():
        bound = 0.02 if exact[r.month] >= 1000 else 0.05
        assert abs(r.invoices_est - exact[r.month]) <= bound * exact[r.month]


def test_results_survive_repartition(spark, data_dir, small):
    inputs = read_inputs(spark, str(data_dir / "sf0.001"))
    shuffled = Inputs(inputs.tab_rows.repartition(7), inputs.master_rows.repartition(3),
                      inputs.drop_files.repartition(2))
    again = staged(spark, shuffled, "repartitioned")
    assert sorted(again.summary.collect()) == sorted(small.summary.collect())


def test_reconciliation_law_holds_to_the_cent(small):
    effects = {(r.book, r.month): r.e for r in small.causes.groupBy("book", "month").agg(
        F.sum("revenue_effect").alias("e")).collect()}
    for r in small.statuses.where(~F.col("is_new")).collect():
        assert r.revenue_gap == effects.get((r.book, r.month), 0) + r.unexplained


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_data_row_is_blank_rejected_or_accepted(which, request):
    v = request.getfixturevalue(which).validation
    clean = v.status.where(F.col("file_rule").isNull()).select("book", "origin", "source")
    data = v.rows.where(F.col("is_data")).join(clean, ["book", "origin", "source"], "left_semi")
    blank = data.where(F.col("is_blank")).count()
    rejected = v.row_rejects().count()
    accepted = v.lines_before_overlap().count()
    assert data.count() == blank + rejected + accepted
