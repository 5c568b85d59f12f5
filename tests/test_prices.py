"""Price windows from an appended, unordered price log, and the price in force."""

from datetime import date
from decimal import Decimal as D

from salesrecon.operators import temporal
from salesrecon.sources.workbook import workbook_lookup_scan
from tests.conftest import day, row


def test_windows_and_price_in_force(spark):
    master = [
        row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
        row("Products", 2, "A", "Loaf", "Bread", 4.0, day("2023-01-01")),
        row("Products", 3, "A ", "Loaf", "Bread", 5.0, day("2024-06-15")),
        row("Products", 4, "A", "Loaf", "Bread", 4.5, day("2024-03-01")),
        row("Products", 5, "A", "Loaf", "Bread", 4.75, "2024-03-01"),
        row("Products", 6, "B", "Bun", "Pastry", "tbc", day("2024-01-01")),
        row("Products", 7, "B", "Bun", "Pastry", 1.5, "20240101"),
        row("Products", 8, "B", "Bun", "Pastry", 1.25, "2024-02-01 08:00"),
    ]
    lookup = workbook_lookup_scan(spark.createDataFrame(
        master, "workbook string, sheet string, row_no int, kinds string, "
        "cells array<string>, saved_at timestamp"))
    products = temporal.stage_products(lookup)
    windows = {r.source_row: (r.product_code, r.effective_from, r.effective_to)
               for r in temporal.validity_windows(products).collect()}
    assert windows == {
        2: ("A", date(2023, 1, 1), date(2024, 3, 1)),
        4: ("A", date(2024, 3, 1), date(2024, 3, 1)),
        5: ("A", date(2024, 3, 1), date(2024, 6, 15)),
        3: ("A", date(2024, 6, 15), None),
        8: ("B", date(2024, 2, 1), None),
    }
    sales = spark.createDataFrame(
        [(1, "A", date(2022, 12, 31)), (2, "A", date(2024, 2, 29)), (3, "A", date(2024, 3, 1)),
         (4, "A", date(2024, 6, 15)), (5, "B", date(2024, 1, 15)), (6, "a", date(2024, 3, 1))],
        "id int, product_code string, sale_date date",
    )
    priced = {r.id: r.unit_price
              for r in temporal.join_in_force(sales, temporal.validity_windows(products)).collect()}
    assert priced == {1: None, 2: D("4.00"), 3: D("4.75"), 4: D("5.00"), 5: None, 6: None}
    first = {r.product_code: (r.legacy_price, r.legacy_row)
             for r in temporal.first_match(products).collect()}
    assert first == {"A": (D("4.00"), 2), "B": (D("1.25"), 8)}
    assert temporal.window_overlaps(temporal.validity_windows(products)).count() == 0
