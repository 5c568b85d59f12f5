"""The per-rule views form one chain: each rule sees exactly the rows passing the previous."""

import pytest

from salesrecon.operators import validate
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.tables import read_inputs

KEY = ("book", "source", "source_row")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    staging = new_run(f"{shared_folder(spark)}/tests/views")
    pipe = SalesPipeline(read_inputs(spark, str(data_dir / "sf0.01")), staging=staging)
    return pipe.validation.rows


def keys(df):
    return {tuple(r[k] for k in KEY) for r in df.collect()}


def test_chain(rows):
    nonblank = keys(validate.blank_row_filter(rows))
    short = keys(validate.row_width_check(rows))
    dates = {tuple(r[k] for k in KEY): r.ok for r in validate.date_coerce(rows).collect()}
    qtys = {tuple(r[k] for k in KEY): r.ok for r in validate.whole_quantity_check(rows).collect()}
    off_month = keys(validate.period_check(rows))
    normal = keys(validate.line_normalize(rows))
    assert short <= nonblank
    assert set(dates) == nonblank - short
    assert set(qtys) == {k for k, ok in dates.items() if ok}
    passing_qty = {k for k, ok in qtys.items() if ok}
    assert off_month <= passing_qty
    assert normal == passing_qty - off_month
    assert len(nonblank) == len(validate.blank_row_filter(rows).collect())
