"""Physical plan properties that matter at scale."""

import pytest

from salesrecon.plans.pipeline import SalesPipeline, build_fact
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.tables import read_inputs
from salesrecon.sources.workbook import workbook_tabs_scan

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    staging = new_run(f"{shared_folder(spark)}/tests/plans")
    return SalesPipeline(read_inputs(spark, str(data_dir / "sf0.001")), staging=staging)


def test_price_join_is_an_equi_join(pipe):
    plan = plan_of(build_fact(pipe.real, pipe.windows, pipe.reps))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_no_python_after_ingest(pipe):
    for df in (pipe.fact, pipe.summary, pipe.statuses, pipe.causes):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_raw_tab_scan_prunes_and_pushes_down(spark, data_dir):
    tab_rows = read_inputs(spark, str(data_dir / "sf0.001")).tab_rows
    plan = plan_of(workbook_tabs_scan(tab_rows))
    assert "StringStartsWith(sheet,Raw - )" in plan
    assert "saved_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_repeat_flags_use_an_aggregate_not_a_window(pipe):
    from salesrecon.operators import dedupe

    plan = plan_of(dedupe.flag_repeats(dedupe.line_fingerprint(pipe.lines)))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_invoices_are_counted_without_carrying_sums(pipe):
    from salesrecon.operators import summary

    for df in (summary.monthly_summary(pipe.fact), summary.company_rollup(pipe.fact)):
        by_invoice = [line for line in plan_of(df).split("\n") if "Aggregate(keys=" in line
                      and "invoice#" in line.split("functions=")[0]]
        assert by_invoice and not any("sum(" in line for line in by_invoice)


def test_summaries_are_computed_once(pipe):
    assert "Aggregate" not in plan_of(pipe.summary) + plan_of(pipe.legacy_summary)
