"""One line pasted thousands of times and one branch holding most lines stay correct when
adaptive execution splits the hot partition."""

import pytest
from pyspark.sql import functions as F

from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from tests.conftest import day, make_inputs, row

HEADER = ["Date", "Invoice #", "Customer", "Product Code", "Qty", "Rep Code"]
COPIES = 3000


@pytest.fixture
def skew_split(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_repeat_group(spark, skew_split):
    tabs = [row("Raw - 2024-03", 1, *HEADER)]
    tabs += [row("Raw - 2024-03", n, day("2024-03-02"), "I1", "X", "A", 2, "R1")
             for n in range(2, COPIES + 2)]
    tabs += [row("Raw - 2024-03", n, day("2024-03-03"), f"I{n}", "Y", "A", 1, "R1")
             for n in range(COPIES + 2, COPIES + 102)]
    master = [
        row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
        row("Products", 2, "A", "Loaf", "Bread", 4.0, day("2023-01-01")),
        row("Reps", 1, "Rep Code", "Name", "Region"),
        row("Reps", 2, "R1", "Ann", "North"),
    ]
    pipe = SalesPipeline(make_inputs(spark, tabs, master, []),
                         staging=new_run(f"{shared_folder(spark)}/tests/hot"))
    flags = pipe.flagged.groupBy("is_repeat_paste").count().collect()
    assert {r.is_repeat_paste: r["count"] for r in flags} == {False: 101, True: COPIES - 1}
    first = pipe.flagged.where(~F.col("is_repeat_paste") & (F.col("invoice") == "I1")).collect()
    assert [r.source_row for r in first] == [2]
    (summary,) = pipe.summary.collect()
    assert (summary.revenue, summary.units, summary.invoices) == (408, 102, 101)
    (cause,) = pipe.repeat_causes.collect()
    assert (cause.lines, cause.first_row, cause.last_row) == (COPIES - 1, 3, COPIES + 1)
