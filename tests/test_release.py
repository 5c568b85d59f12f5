"""Publishing month by month, resent exports and missing ones, on rows made up for these tests."""

from datetime import timedelta

import pytest

from salesrecon.operators.validate import delivery_gaps
from salesrecon.plans.pipeline import SalesPipeline
from tests.conftest import SAVED, day, drop, make_inputs, row

HEAD = "Date,Invoice #,Customer,Product Code,Qty,Rep Code"
MASTER = [row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
          row("Products", 2, "CK-7", "Cake", "Cakes", 3, day("2023-01-01")),
          row("Reps", 1, "Rep Code", "Name", "Region"), row("Reps", 2, "R1", "Kim", "North"),
          row("Reps", 3, "R2", "Lou", "East"), row("Reps", 4, "R3", "Mia", "South"), row("Reps", 5, "R3", "Mia", "South")]


def export(book, month, *orders, hour=0, name=None):
    lines = [HEAD, *[f"{month}-0{k},K-{k},Anker,{product},{qty},{rep}"
                     for k, (product, qty, rep) in enumerate(orders, 1)]]
    path, _, size, content = drop(f"incoming/{book}/{name or month}.csv", "\n".join(lines).encode())
    return path, SAVED + timedelta(hours=hour), size, content


@pytest.fixture(scope="module")
def files():
    return [export("B1", "2023-01", ("CK-7", 2, "R1")), export("B1", "2023-02", ("CK-7", 1, "R2"), ("XX-1", 1, "R2")),
            export("B1", "2023-05", ("CK-7", 4, "R3")), export("B2", "2023-03"),
            export("B2", "2023-04", ("CK-7", 5, "R1"), name="april"), export("B3", "2023-09"),
            export("B4", "2023-05", ("CK-7", 1, "R1"), name="2023-13")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_months_without_a_line_are_missing_or_unusable(spark, files):
    pipe = SalesPipeline(make_inputs(spark, [], MASTER, files))
    assert rows(delivery_gaps(pipe.validation.status, pipe.lines)) == [
        ("B1", "2023-03", "missing", 0), ("B1", "2023-04", "missing", 0), ("B2", "2023-03", "unusable", 1),
        ("B2", "2023-04", "missing", 0), ("B2", "2023-05", "missing", 0)]
    nothing = SalesPipeline(make_inputs(spark, [], MASTER, files[3:4]))
    assert delivery_gaps(nothing.validation.status, nothing.lines).isEmpty()
