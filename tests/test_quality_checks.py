"""Every data check on rows that break it. The rows are made up for these tests."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from salesrecon.operators import quality
from salesrecon.operators.summary import approx_invoice_count

FACT = "book string, month string, source string, source_row int, product_code string, " \
       "rep_code string, qty int, revenue decimal(18,2)"


def fact(spark):
    return spark.createDataFrame([
        ("B1", "2024-01", "t", 2, "P1", "R1", 2, D("10.00")),
        ("B1", "2024-01", "t", 3, "P9", "R1", 1, None),
        ("B1", "2024-02", "t", 2, "P1", "R8", 1, D("5.00")),
        ("B1", "2024-02", "t", 2, "P1", "R8", 1, D("5.00")),
        ("B2", "2024-01", "t", 2, None, None, 1, D("1.00"))], FACT)


def sold(spark):
    return quality.sold_figures(fact(spark).selectExpr("*", "product_code AS line_key", "revenue AS unit_price", "'North' AS region"))


def reps(spark):
    return spark.createDataFrame(
        [("R1", "North"), ("R1", "East"), ("R2", None), (None, "north "), (None, "South")],
        "rep_code string, region string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_nulls_are_counted_per_column(spark):
    got = quality.null_counts(fact(spark), "fact", ["revenue", "product_code", "qty"])
    assert rows(got) == [("fact", "product_code", 1), ("fact", "qty", 0), ("fact", "revenue", 1)]


def test_nulls_are_counted_from_monthly_figures(spark):
    columns = ["line_key", "unit_price", "region"]
    assert rows(quality.monthly_null_counts(sold(spark), "f", columns)) == [
        ("f", "line_key", 1), ("f", "region", 0), ("f", "unit_price", 1)]
    assert {r.failures for r in quality.monthly_null_counts(sold(spark).limit(0), "f", columns).collect()} == {0}


def test_repeated_values(spark):
    assert rows(quality.repeated_values(reps(spark), "reps", ["rep_code"])) == [("reps", "rep_code", "R1", 2)]
    got = quality.repeated_values(fact(spark), "fact", ["book", "month"])
    assert rows(got) == [("fact", "book, month", "B1, 2024-01", 2), ("fact", "book, month", "B1, 2024-02", 2)]


def test_children_without_parents(spark):
    got = quality.missing_parents(fact(spark), "rep_code", reps(spark), "rep_code", "rep")
    assert rows(got) == [("B1", "t", 2, "rep", "R8")] * 2
    products = spark.createDataFrame([("P1",), (None,)], "code string")
    got = quality.missing_parents(fact(spark), "product_code", products, "code", "product")
    assert rows(got) == [("B1", "t", 3, "product", "P9")]


def test_unaccepted_regions(spark):
    got = quality.unaccepted_values(reps(spark), "region", quality.ACCEPTED_REGIONS)
    assert rows(got) == [("R1", "East"), (None, "north ")]


def test_lines_that_are_neither_kept_nor_repeats(spark):
    pasted = spark.createDataFrame([("B1", "2024-01", False), ("B1", "2024-01", False), ("B1", "2024-02", False),
                                    ("B1", "2024-02", True), ("B3", "2024-01", False)],
                                   "book string, month string, is_repeat_paste boolean")
    assert rows(quality.line_accounting(quality.pasted_figures(pasted.selectExpr("*", "'k' AS line_key", "'P1' AS product_code")), sold(spark))) == [
        ("B1", "2024-02", 2, 1, 2), ("B3", "2024-01", 1, 0, 0)]


def test_summary_totals_that_do_not_add_up(spark):
    money = "decimal(18,2)"
    summary = spark.createDataFrame([
        ("B1", "2024-01", D("10.00"), 3, D("10.00"), D("0.00"), D("0.00")),
        ("B1", "2024-02", D("9.00"), 2, D("9.00"), D("0.00"), D("0.00")),
        ("B2", "2024-01", D("1.00"), 1, D("0.00"), D("0.50"), D("0.00"))],
        f"book string, month string, revenue {money}, units long, north {money}, south {money}, central {money}")
    assert rows(quality.summary_totals(summary, sold(spark))) == [
        ("B1", "2024-02", D("9.00"), D("10.00"), D("9.00")), ("B2", "2024-01", D("1.00"), D("1.00"), D("0.50"))]


def test_one_failure_fails_every_row_of_the_gate(spark):
    counts = spark.createDataFrame([("a", "t", None, 0), ("b", "t", "c", 1)],
                                   "check string, table string, column string, failures long")
    assert {r.passed for r in quality.gate(counts).collect()} == {False}
    assert {r.passed for r in quality.gate(counts.where("failures = 0")).collect()} == {True}


def test_invoice_estimates_stay_within_their_bounds(spark):
    sizes = {"2024-01": 300, "2024-02": 5_000, "2024-03": 400_000}
    lines = None
    for month, n in sizes.items():
        part = spark.range(2 * n).select(F.lit(month).alias("month"), F.lit("B").alias("book"),
                                         (F.col("id") % n).cast("string").alias("invoice"))
        lines = part if lines is None else lines.union(part)
    for r in approx_invoice_count(lines).collect():
        n = sizes[r.month]
        assert r.lines == 2 * n and abs(r.invoices_est - n) <= n * (0.02 if n >= 1000 else 0.05)
