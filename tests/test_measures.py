"""Monthly measures of a fact whose figures were added up by hand. The sales are made up."""

from datetime import date
from decimal import Decimal as D

import pytest

from salesrecon.operators import summary
from salesrecon.operators.validate import drop_name_check, empty_drop_check, row_provenance
from salesrecon.plans.pipeline import SalesPipeline
from tests.conftest import drop, make_inputs

FACT = "book string, month string, sale_date date, invoice string, qty int, rep_code string, " \
       "rep_name string, region string, revenue decimal(18,2)"


@pytest.fixture(scope="module")
def fact(spark):
    jan, feb = date(2024, 1, 9), date(2024, 2, 3)
    return spark.createDataFrame([
        ("B1", "2024-01", jan, "I1", 2, "R1", "Kim", "North", D("10.00")),
        ("B1", "2024-01", jan, "I1", 1, "R2", "Kim", "South", D("5.01")),
        ("B1", "2024-01", jan, "I2", -1, "R3", "Lou", "East", D("12.00")),
        ("B1", "2024-01", jan, None, 4, None, None, None, None),
        ("B1", "2024-02", feb, "I3", 3, "R9", None, "North", None)], FACT)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_measures_by_hand(spark, fact):
    zero = D("0.00")
    assert rows(summary.monthly_totals(fact)) == [
        ("B1", "2024-01", "Jan 2024", D("27.01"), 6), ("B1", "2024-02", "Feb 2024", None, 3)]
    assert rows(summary.invoice_stats(fact)) == [("B1", "2024-01", 2, D("13.51")), ("B1", "2024-02", 1, None)]
    assert rows(summary.region_pivot(fact)) == [
        ("B1", "2024-01", D("10.00"), D("5.01"), zero), ("B1", "2024-02", zero, zero, zero)]
    assert rows(summary.top_rep(fact)) == [("B1", "2024-01", "Kim"), ("B1", "2024-02", None)]
    names = spark.createDataFrame([("R3", "Lou B."), ("R1", "Kim A.")], "rep_code string, rep_name string")
    assert rows(summary.top_rep_by_code(fact, names)) == [("B1", "2024-01", "R3", "Lou B.")]
    assert rows(summary.monthly_summary(fact)) == [
        ("B1", "2024-01", "Jan 2024", D("27.01"), 6, 2, D("13.51"), D("10.00"), D("5.01"), zero, "Kim"),
        ("B1", "2024-02", "Feb 2024", None, 3, 1, None, zero, zero, zero, None)]


def test_views_of_files(spark):
    inputs = make_inputs(spark, [], [], [
        drop("incoming/B1/2024-01.csv", b"Date\n\n2024-01-02,I1\n"), drop("incoming/B1/jan.csv", b"Date\nx"),
        drop("incoming/B1/2024-02.csv", b""), drop("incoming/B1/old.csv", b""), drop("incoming/B1/note.txt", b"")])
    assert rows(drop_name_check(inputs.drop_files)) == [("B1", "jan.csv"), ("B1", "old.csv")]
    assert rows(empty_drop_check(inputs.drop_files)) == [("B1", "2024-02.csv")]
    assert rows(row_provenance(SalesPipeline(inputs).validation.rows)) == [("B1", "2024-01", "2024-01.csv", 3, 2)]
