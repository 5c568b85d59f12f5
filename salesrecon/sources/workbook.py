"""Workbook cell rows: branch Raw tabs, head-office Products and Reps, and Summary tabs.

Workbooks arrive as cell rows, one row per stored spreadsheet row with its cached values as
text and a string of cell kinds. Rows equal in ``(workbook, sheet, row_no)`` are copies of one
stored row, so every reader keeps one of them with ``distinct()``: a hash aggregation keyed on
the whole row, which collapses copies before the shuffle and needs no sort, where keeping the
first of each key would hold the cell arrays in a sorted aggregation buffer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.functions import cell, iso_date, kind, month_label, strip_space

# Sheet names of the monthly export tabs, with the month captured.
RAW_TAB = r"^Raw - (\d{4}-\d{2})$"
# The export's six columns, in order and case, as row 1 of a Raw tab or a CSV drop.
EXPORT_HEADER = ["Date", "Invoice #", "Customer", "Product Code", "Qty", "Rep Code"]
# The hand-kept Summary tab's header row.
SUMMARY_HEADER = [
    "Month",
    "Revenue",
    "Units",
    "Invoices",
    "Avg Invoice",
    "North",
    "South",
    "Central",
    "Top Rep",
]
SUMMARY_MEASURES = SUMMARY_HEADER[1:]
KEY = ["workbook", "sheet", "row_no"]


def book_id(workbook: Column) -> Column:
    """Book id: the workbook file name without folder and ``.xlsx``."""
    return F.regexp_extract(workbook, r"([^/]+?)(?:\.xlsx)?$", 1)


def workbook_tabs_scan(tab_rows: DataFrame, unique: bool = True) -> DataFrame:
    """Every stored row of every ``Raw - yyyy-MM`` tab, header and blank rows included.

    Columns past the sixth are the old workbook's formula columns and are dropped; shorter
    rows stay short. Returns ``book, month, source, source_row, kinds, cells``. With
    ``unique=False`` copies of a stored row are left for the caller to remove.
    """
    rows = tab_rows.where(
        F.col("sheet").startswith("Raw - ") & F.col("sheet").rlike(RAW_TAB)
    ).select(*KEY, "kinds", "cells")
    return (
        (rows.distinct() if unique else rows)
        .select(
            book_id(F.col("workbook")).alias("book"),
            F.regexp_extract("sheet", RAW_TAB, 1).alias("month"),
            F.col("sheet").alias("source"),
            F.col("row_no").alias("source_row"),
            F.substring("kinds", 1, 6).alias("kinds"),
            F.slice("cells", 1, 6).alias("cells"),
        )
    )


def _not_empty(cells: Column) -> Column:
    return F.exists(cells, lambda c: c.isNotNull() & (c != ""))


def _cell_date(cells: Column, kinds: Column, position: int) -> Column:
    """A date cell's date, or text whose first ten characters are ``yyyy-MM-dd``."""
    head = F.substring(strip_space(cell(cells, position)), 1, 10)
    return F.when(kind(kinds, position) == "d", F.try_to_date(head)).otherwise(
        F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso_date(head))
    )


def _cell_price(cells: Column, position: int) -> Column:
    return strip_space(cell(cells, position)).try_cast("decimal(10,2)")


def workbook_lookup_scan(master_rows: DataFrame) -> DataFrame:
    """Head-office Products and Reps rows from row 2, read by position.

    Products give kind ``product`` with code, name, category, ``unit_price`` and
    ``effective_from``; a price or date that does not read is NULL. Reps give kind ``rep``
    with code, name and region. Codes are stripped of white space; other text stays as
    typed. Wholly empty rows are skipped and duplicated rows are kept.
    """
    rows = (
        master_rows.where(F.col("sheet").isin("Products", "Reps") & (F.col("row_no") >= 2))
        .select(*KEY, "kinds", "cells")
        .distinct()
        .where(_not_empty(F.col("cells")))
    )
    is_product = F.col("sheet") == "Products"
    cells, kinds = F.col("cells"), F.col("kinds")
    return rows.select(
        F.when(is_product, "product").otherwise("rep").alias("kind"),
        strip_space(cell(cells, 1)).alias("code"),
        cell(cells, 2).alias("name"),
        F.when(is_product, cell(cells, 3)).alias("category"),
        F.when(is_product, _cell_price(cells, 4)).alias("unit_price"),
        F.when(is_product, _cell_date(cells, kinds, 5)).alias("effective_from"),
        F.when(~is_product, cell(cells, 3)).alias("region"),
        F.col("row_no").alias("source_row"),
    )


def _summary_rows(tab_rows: DataFrame) -> DataFrame:
    return (
        tab_rows.where(F.col("sheet") == "Summary")
        .select(*KEY, "kinds", "cells")
        .distinct()
        .withColumn("book", book_id(F.col("workbook")))
    )


def _summary_header_rows(rows: DataFrame) -> DataFrame:
    is_header = F.slice("cells", 1, len(SUMMARY_HEADER)) == F.array(
        *[F.lit(h) for h in SUMMARY_HEADER]
    )
    return rows.groupBy("book").agg(
        F.min(F.when(is_header, F.col("row_no"))).alias("header_row")
    )


def reported_summary_scan(tab_rows: DataFrame) -> DataFrame:
    """Each branch's Summary tab as ``book, label, measure, num, text``.

    The header is the first row whose first nine cells equal the Summary header exactly.
    Later rows with a non-empty first cell are kept, labelled by that cell (a date cell shown
    as ``MMM yyyy``); when a label repeats, the last row wins. ``num`` is the exact value of
    a number cell and ``text`` the value of a text cell; both are NULL for an empty or
    missing cell. A workbook without a header row gives no rows.
    """
    rows = _summary_rows(tab_rows)
    headers = _summary_header_rows(rows).where(F.col("header_row").isNotNull())
    first = cell(F.col("cells"), 1)
    label = F.when(
        kind(F.col("kinds"), 1) == "d", month_label(F.try_to_date(F.substring(first, 1, 10)))
    ).otherwise(first)
    body = (
        rows.join(headers, "book")
        .where((F.col("row_no") > F.col("header_row")) & first.isNotNull() & (first != ""))
        .withColumn("label", label)
        .groupBy("book", "label")
        .agg(F.max_by(F.struct("kinds", "cells"), F.col("row_no")).alias("last"))
    )
    measures = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.when(
                    kind(F.col("last.kinds"), i) == "n",
                    cell(F.col("last.cells"), i).try_cast("decimal(28,8)"),
                ).alias("num"),
                F.when(kind(F.col("last.kinds"), i) == "s", cell(F.col("last.cells"), i)).alias(
                    "text"
                ),
            )
            for i, name in enumerate(SUMMARY_HEADER, start=1)
            if i > 1
        ]
    )
    return body.select("book", "label", F.inline(measures))


def summary_rejects(tab_rows: DataFrame) -> DataFrame:
    """One reject per workbook whose Summary tab has no header row (or no Summary tab).

    Returns the reject columns ``book, source, source_row, rule, message``.
    """
    books = tab_rows.select(book_id(F.col("workbook")).alias("book")).distinct()
    headers = _summary_header_rows(_summary_rows(tab_rows))
    missing = books.join(headers, "book", "left").where(F.col("header_row").isNull())
    return missing.select(
        "book",
        F.lit("Summary").alias("source"),
        F.lit(None).cast("int").alias("source_row"),
        F.lit("summary_header").alias("rule"),
        F.concat(
            F.col("book"),
            F.lit(": no Summary header row " + ", ".join(SUMMARY_HEADER) + " found"),
        ).alias("message"),
    )
