"""Validation of export lines from workbook tabs and CSV drops.

Every problem becomes a row of ``rejects`` naming where to fix it, instead of stopping at the
first. File rules come first and only the first failing one counts: ``name``, ``encoding``,
``csv``, ``empty`` (drops) and ``header`` (both). A source failing a file rule gets no row
rules. Row rules apply to every non-blank data row, again first failing only: ``width``,
``date``, ``qty``, ``period``. Last, ``overlap`` refuses every source of a branch month that
more than one source delivers. A line is accepted when it has no reject and its source none.

Plan shape: all rules are column expressions evaluated where the rows are read. The only
aggregations are per source and per branch month, so their results are one row per source;
Spark broadcasts them back onto the lines when they are small and otherwise joins them with
adaptive skew handling, so a source holding a third of all lines is split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.functions import blank_to_null, cell, iso_date, plain_number, strip_space, whole_number
from salesrecon.operators.dedupe import without_copies
from salesrecon.sources.drops import DROP_NAME, drop_records
from salesrecon.sources.workbook import EXPORT_HEADER, workbook_lookup_scan, workbook_tabs_scan

LINE_COLUMNS = [
    "book",
    "month",
    "source",
    "source_row",
    "sale_date",
    "invoice",
    "customer",
    "product_code",
    "qty",
    "rep_code",
]
REJECT_COLUMNS = ["book", "source", "source_row", "rule", "message"]
# Largest table of refused sources broadcast to every task (about 100 bytes a row).
BROADCAST_ROWS = 200_000
SOURCE_KEY = ["book", "origin", "source"]


def _drop_rule(month: Column, encoding: Column, csv_error: Column, n_records: Column) -> Column:
    return (
        F.when(month.isNull(), "name")
        .when(encoding.isNull(), "encoding")
        .when(csv_error.isNotNull(), "csv")
        .when(n_records == 0, "empty")
    )


def export_rows(tab_rows: DataFrame, drop_files: DataFrame,
                materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Raw-tab rows and drop records in one shape.

    Columns: ``book, readable, well_named, origin ('tab'|'drop'), source, month, row_no,
    kinds, cells, pre_rule, pre_message``. ``pre_rule`` is a drop's first failing rule among name, encoding, csv and
    empty; each drop also has one status row with ``row_no`` NULL so that files without
    records are still seen. Copies of a stored tab row appear once.
    """
    tabs = workbook_tabs_scan(tab_rows, unique=False).select(
        "book",
        F.lit(True).alias("readable"),
        F.lit(True).alias("well_named"),
        F.lit("tab").alias("origin"),
        "source",
        "month",
        F.col("source_row").alias("row_no"),
        "kinds",
        "cells",
        F.lit(None).cast("string").alias("pre_rule"),
        F.lit(None).cast("string").alias("pre_message"),
    )
    drops = drop_records(drop_files)
    rule = _drop_rule(F.col("month"), F.col("encoding"), F.col("csv_error"), F.col("n_records"))
    message = (
        F.when(rule == "name", F.lit(": rename this file after its month, for example 2024-07.csv, and send it again"))
        .when(rule == "encoding", F.lit(": the characters in this file cannot be read; export it again as CSV UTF-8"))
        .when(rule == "csv", F.concat(F.lit(": this file breaks off or is damaged ("), F.col("csv_error"),
                                      F.lit(")")))
        .when(rule == "empty", F.lit(": nothing was exported; run the month's export again"))
    )
    drop_rows = drops.select(
        "book",
        (F.col("encoding").isNotNull() & F.col("csv_error").isNull()).alias("readable"),
        F.col("month").isNotNull().alias("well_named"),
        F.lit("drop").alias("origin"),
        F.col("file").alias("source"),
        "month",
        F.col("record_no").alias("row_no"),
        F.lit(None).cast("string").alias("kinds"),
        "cells",
        rule.alias("pre_rule"),
        F.concat(F.col("book"), F.lit("/"), F.col("file"), message).alias("pre_message"),
    )
    if materialize:  # the result is stored, so tab rows need no shuffle unless they have copies
        return without_copies(tabs, ["book", "source"], "row_no", materialize).unionByName(drop_rows.distinct())
    # One hash aggregation removes copies of stored tab rows; drops have unique paths and
    # pass through it too, so every later branch of a plan reuses this one shuffle and the
    # files are parsed once.
    return tabs.unionByName(drop_rows).distinct()


def _where(source: Column, row: Column) -> Column:
    return F.concat(F.col("book"), F.lit("/"), source, F.lit(" row "), row.cast("string"))


def annotate_rows(rows: DataFrame) -> DataFrame:
    """Add each row's rule results and its normalized line fields.

    Replaces ``cells`` and ``kinds`` with ``is_data`` (a row below the header),
    ``is_blank`` (no cell holds text),
    ``n_cells``, ``sale_date``, ``qty``, ``period_ok``, ``row_rule`` and ``row_message``
    (first failing row rule), the four stripped text fields, and for row 1 ``header_ok`` and
    ``header_text``.

    Built in three projections so each parsed value is computed once: Spark keeps
    projections apart when merging them would evaluate a non-trivial expression twice.
    """
    cells = F.col("cells")
    parsed = rows.select(
        "*",
        (F.col("row_no") > 1).alias("is_data"),
        (~F.exists(cells, lambda c: c.isNotNull() & (c != ""))).alias("is_blank"),
        F.size(cells).alias("n_cells"),
        iso_date(strip_space(cell(cells, 1))).alias("sale_date"),
        whole_number(strip_space(cell(cells, 5))).alias("qty"),
        plain_number(strip_space(cell(cells, 5))).alias("quantity"),
        *[
            blank_to_null(strip_space(cell(cells, i))).alias(name)
            for i, name in ((2, "invoice"), (3, "customer"), (4, "product_code"), (6, "rep_code"))
        ],
    )
    period_ok = F.coalesce(
        F.date_format("sale_date", "yyyy-MM") == F.col("month"), F.lit(False)
    )
    ruled = parsed.select(
        "*",
        period_ok.alias("period_ok"),
        F.when(F.col("n_cells") < 6, "width")
        .when(F.col("sale_date").isNull(), "date")
        .when(F.col("qty").isNull(), "qty")
        .when(~period_ok, "period")
        .alias("row_rule"),
    )
    rule = F.col("row_rule")
    where = _where(F.col("source"), F.col("row_no"))
    message = (
        F.when(rule == "width", F.concat(
            where, F.lit(": only "), F.col("n_cells").cast("string"),
            F.lit(" of the 6 cells are there; fill in the rest of the row")))
        .when(rule == "date", F.concat(
            where, F.lit(": write the sale's date as year-month-day; found '"),
            F.coalesce(cell(cells, 1), F.lit("")), F.lit("'")))
        .when(rule == "qty", F.concat(
            where, F.lit(": write the quantity in whole pieces; found '"),
            F.coalesce(cell(cells, 5), F.lit("")), F.lit("'")))
        .when(rule == "period", F.concat(
            where, F.lit(": "), F.col("sale_date").cast("string"), F.lit(" belongs to another month than "),
            F.coalesce(F.col("month"), F.lit("this file"))))
    )
    header = F.transform(
        F.slice(cells, 1, len(EXPORT_HEADER)), lambda c: strip_space(F.coalesce(c, F.lit("")))
    )
    first = F.col("row_no") == 1
    # The raw cells are not needed once parsed, so they are not carried (or staged) further.
    return ruled.select(
        *[c for c in ruled.columns if c not in ("cells", "kinds")],
        message.alias("row_message"),
        F.when(first, header == F.array(*[F.lit(h) for h in EXPORT_HEADER])).alias("header_ok"),
        F.when(first, F.array_join(cells, ", ", "")).alias("header_text"),
    )


def source_status(rows: DataFrame) -> DataFrame:
    """One row per source: its first failing file rule (``file_rule``) and message, the
    header row's text (``got``) and whether any line passes the row rules (``has_line``).

    The aggregation keeps only flags in its buffers (the drop rule is constant per file and
    grouped on), so Spark runs it as a hash aggregation combined before the shuffle.
    """
    status = rows.groupBy(*SOURCE_KEY, "month", "pre_rule", "pre_message").agg(
        F.max(F.when(F.col("row_no") == 1, F.col("header_ok"))).alias("header_ok"),
        F.max(
            F.col("is_data") & ~F.col("is_blank") & F.col("row_rule").isNull()
        ).alias("has_line"),
    )
    headers = rows.where(F.col("row_no") == 1).select(
        *SOURCE_KEY, F.col("header_text").alias("got")
    )
    status = status.join(headers, SOURCE_KEY, "left")
    header_failed = ~F.coalesce(F.col("header_ok"), F.lit(False))
    file_rule = F.coalesce(F.col("pre_rule"), F.when(header_failed, "header"))
    header_message = F.concat(
        F.col("book"),
        F.lit("/"),
        F.col("source"),
        F.lit(": the first row must name the columns " + ", ".join(EXPORT_HEADER)
              + "; it holds "),
        F.coalesce(F.col("got"), F.lit("nothing")),
    )
    return status.select(
        *SOURCE_KEY,
        "month",
        "got",
        F.coalesce(F.col("has_line"), F.lit(False)).alias("has_line"),
        file_rule.alias("file_rule"),
        F.when(F.col("pre_rule").isNotNull(), F.col("pre_message"))
        .when(file_rule == "header", header_message)
        .alias("file_message"),
    )


def month_overlaps(status: DataFrame) -> DataFrame:
    """Branch months delivered by more than one source that passes the file rules and has
    at least one valid line: ``book, month, n_sources, sources`` (sorted)."""
    return (
        status.where(F.col("file_rule").isNull() & F.col("has_line"))
        .groupBy("book", "month")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_sources"),
            F.sort_array(F.collect_list("source")).alias("sources"),
        )
        .where(F.col("n_sources") > 1)
    )


def delivery_gaps(status: DataFrame, accepted: DataFrame) -> DataFrame:
    """Branch months without an accepted line: ``book, month, state, sources``.

    Months are expected from a book's earliest source to the latest month in which any book has
    an accepted line. ``state`` is ``missing`` without a source and ``unusable`` with some. A drop
    whose name is no calendar month is no source.
    """
    sources = status.where(F.col("month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$")).groupBy(
        "book", "month").agg(F.count_distinct("origin", "source").alias("sources"))
    first_day = lambda month: F.to_date(F.concat(month, F.lit("-01")))
    last = accepted.agg(F.max("month")).scalar()
    books = sources.groupBy("book").agg(F.min("month").alias("first")).withColumn("last", last)
    months = F.when(F.col("first") <= F.col("last"), F.sequence(
        first_day(F.col("first")), first_day(F.col("last")), F.expr("interval 1 month")))
    expected = books.select("book", F.explode(months).alias("day")).select(
        "book", F.date_format("day", "yyyy-MM").alias("month"))
    return expected.join(accepted.select("book", "month").distinct(), ["book", "month"], "left_anti").join(
        sources, ["book", "month"], "left").select(
        "book", "month", F.when(F.col("sources").isNull(), "missing").otherwise("unusable").alias("state"),
        F.coalesce("sources", F.lit(0)).cast("long").alias("sources"))


def source_verdicts(status: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Per source, the rule that refuses it whole (``source_rule``), overlap included."""
    joined = status.join(overlaps, ["book", "month"], "left")
    in_overlap = F.col("file_rule").isNull() & F.col("has_line") & F.col("n_sources").isNotNull()
    return joined.select(
        *SOURCE_KEY,
        "month",
        "file_rule",
        "file_message",
        F.coalesce(F.col("file_rule"), F.when(in_overlap, "overlap")).alias("source_rule"),
        F.when(
            in_overlap,
            F.concat(
                F.col("book"), F.lit(": "), F.col("month"), F.lit(" arrives in more than one source ("),
                F.array_join(F.col("sources"), ", "), F.lit(")"),
            ),
        ).alias("overlap_message"),
    )


def _line_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("is_data") & ~F.col("is_blank"))


def refused_sources(verdicts: DataFrame) -> DataFrame:
    """The sources refused whole, with their rules. Of two files with one path, the sound one counts."""
    sound = verdicts.where(F.col("source_rule").isNull()).select(*SOURCE_KEY)
    return verdicts.where(F.col("source_rule").isNotNull()).select(
        *SOURCE_KEY, "file_rule", "source_rule").join(sound, SOURCE_KEY, "left_anti")


class Validation:
    """All validation results of one set of inputs, as lazy DataFrames.

    The annotated rows feed both the per-source verdicts and the lines, so a plan reads
    them in two branches. ``materialize`` (for example a write to a staging table) stores
    them once so the input is read, parsed and shuffled once.
    """

    def __init__(self, tab_rows: DataFrame, drop_files: DataFrame, master_rows: DataFrame,
                 materialize: Callable[[DataFrame, str], DataFrame] | None = None):
        rows = annotate_rows(export_rows(tab_rows, drop_files, materialize))
        self.rows = materialize(rows, "rows") if materialize else rows
        self.status = source_status(self.rows)
        self.overlaps = month_overlaps(self.status)
        verdicts = source_verdicts(self.status, self.overlaps)
        self.verdicts = materialize(verdicts, "verdicts") if materialize else verdicts
        self.refused = refused_sources(self.verdicts)
        if materialize:
            # Few sources are refused, so these are stored, counted, and broadcast onto the lines
            # when the count is under the limit; above it the join shuffles both sides.
            self.refused = materialize(self.refused, "refused")
            if self.refused.count() <= BROADCAST_ROWS:
                self.refused = F.broadcast(self.refused)
        self.master_rows = master_rows

    @staticmethod
    def line_schema() -> str:
        """DDL of an accepted line."""
        return (
            "book string, month string, source string, source_row int, sale_date date, "
            "invoice string, customer string, product_code string, qty int, rep_code string"
        )

    def _judged_lines(self) -> DataFrame:
        return _line_rows(self.rows).join(self.refused, SOURCE_KEY, "left")

    def accepted_lines(self) -> DataFrame:
        """Lines with no reject whose source has none: the typed nine-column line plus
        ``book``."""
        return (
            self._judged_lines()
            .where(F.col("row_rule").isNull() & F.col("source_rule").isNull())
            .select(*[F.col("row_no").alias(c) if c == "source_row" else c for c in LINE_COLUMNS])
        )

    def lines_before_overlap(self) -> DataFrame:
        """Accepted lines as if the overlap rule did not exist."""
        return (
            self._judged_lines()
            .where(F.col("row_rule").isNull() & F.col("file_rule").isNull())
            .select(*[F.col("row_no").alias(c) if c == "source_row" else c for c in LINE_COLUMNS])
        )

    def file_rejects(self) -> DataFrame:
        none = F.lit(None).cast("int")
        failed = self.verdicts.where(F.col("file_rule").isNotNull()).select(
            "book", "source", none.alias("source_row"), F.col("file_rule").alias("rule"),
            F.col("file_message").alias("message"),
        )
        overlap = self.verdicts.where(F.col("source_rule") == "overlap").select(
            "book", "source", none.alias("source_row"), F.lit("overlap").alias("rule"),
            F.col("overlap_message").alias("message"),
        )
        return failed.unionByName(overlap)

    def row_rejects(self) -> DataFrame:
        return (
            self._judged_lines()
            .where(F.col("row_rule").isNotNull() & F.col("file_rule").isNull())
            .select(
                "book", "source", F.col("row_no").alias("source_row"),
                F.col("row_rule").alias("rule"), F.col("row_message").alias("message"),
            )
        )

    def refused_lines(self) -> DataFrame:
        """The lines behind ``row_rejects``, with their rule and what their cells say. ``quantity`` is
        the number in the Qty cell, whole or not."""
        return (
            self._judged_lines()
            .where(F.col("row_rule").isNotNull() & F.col("file_rule").isNull())
            .select(*[F.col("row_no").alias(c) if c == "source_row" else c for c in LINE_COLUMNS],
                    "quantity", F.col("row_rule").alias("rule"))
        )

    def misdated_lines(self) -> DataFrame:
        """Lines refused only because they are dated outside the month of their source. Sources that
        are refused whole have none."""
        return (
            self._judged_lines()
            .where((F.col("row_rule") == "period") & F.col("source_rule").isNull())
            .select(*[F.col("row_no").alias(c) if c == "source_row" else c for c in LINE_COLUMNS])
        )

    def head_office_rejects(self) -> DataFrame:
        products = workbook_lookup_scan(self.master_rows).where(F.col("kind") == "product")
        where = F.concat(F.lit("Products row "), F.col("source_row").cast("string"))
        price = products.where(F.col("unit_price").isNull()).select(
            F.lit("price").alias("rule"),
            F.concat(where, F.lit(": unit price does not read as a number")).alias("message"),
            "source_row",
        )
        date = products.where(F.col("effective_from").isNull()).select(
            F.lit("date").alias("rule"),
            F.concat(where, F.lit(": effective date is not YYYY-MM-DD")).alias("message"),
            "source_row",
        )
        return price.unionByName(date).select(
            F.lit(None).cast("string").alias("book"),
            F.lit("Products").alias("source"),
            "source_row",
            "rule",
            "message",
        )

    def rejects(self) -> DataFrame:
        """Every problem: ``book, source, source_row, rule, message``."""
        return (
            self.file_rejects()
            .unionByName(self.row_rejects())
            .unionByName(self.head_office_rejects())
        )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Per book and rule: reject count, distinct sources and the first reject in source
    order (source ascending, then row with file-level rejects first)."""
    order = F.struct(
        F.col("source"), F.col("source_row").isNotNull().alias("has_row"), F.col("source_row")
    )
    return rejects.groupBy("book", "rule").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("source").alias("sources"),
        F.min(order).alias("first"),
    ).select(
        "book", "rule", "rejects", "sources",
        F.col("first.source").alias("first_source"),
        F.col("first.source_row").alias("first_row"),
    )


def first_reject(rejects: DataFrame) -> DataFrame:
    """The single first reject in source order (book, source, then row with file-level
    rejects first), for strict loads that stop at the first problem."""
    order = F.struct(
        F.col("book"), F.col("source"), F.col("source_row").isNotNull().alias("has_row"),
        F.col("source_row"), F.col("rule"), F.col("message"),
    )
    return rejects.agg(F.min(order).alias("first")).where(F.col("first").isNotNull()).select(
        "first.book", "first.source", "first.source_row", "first.rule", "first.message"
    )


# Each rule's own view, for the people fixing the inputs. They follow the rule chain over
# every readable source, whatever the file-level verdict.


def _data_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("is_data") & F.col("readable") & ~F.col("is_blank"))


def blank_row_filter(rows: DataFrame) -> DataFrame:
    """Data rows that are not wholly empty, with their row numbers unchanged."""
    return _data_rows(rows).select("book", "source", F.col("row_no").alias("source_row"))


def row_width_check(rows: DataFrame) -> DataFrame:
    """Non-empty data rows with fewer than six cells."""
    return _data_rows(rows).where(F.col("n_cells") < 6).select(
        "book", "source", F.col("row_no").alias("source_row"), F.col("n_cells").cast("int"))


def _wide(rows: DataFrame) -> DataFrame:
    return _data_rows(rows).where(F.col("n_cells") >= 6)


def date_coerce(rows: DataFrame) -> DataFrame:
    """The Date cell of every row passing the width rule, as a date, with ``ok``."""
    return _wide(rows).select(
        "book", "source", F.col("row_no").alias("source_row"), "sale_date",
        F.col("sale_date").isNotNull().alias("ok"))


def whole_quantity_check(rows: DataFrame) -> DataFrame:
    """The Qty cell of every row passing the date rule, as an integer, with ``ok``."""
    return _wide(rows).where(F.col("sale_date").isNotNull()).select(
        "book", "source", F.col("row_no").alias("source_row"), "qty",
        F.col("qty").isNotNull().alias("ok"))


def _dated(rows: DataFrame) -> DataFrame:
    return _wide(rows).where(F.col("sale_date").isNotNull() & F.col("qty").isNotNull())


def period_check(rows: DataFrame) -> DataFrame:
    """Rows dated outside the month named by their tab or file."""
    return _dated(rows).where(~F.col("period_ok")).select(
        "book", "source", F.col("row_no").alias("source_row"), "sale_date", "month")


def line_normalize(rows: DataFrame) -> DataFrame:
    """Every row passing all four row rules, in the typed nine-column form."""
    return _dated(rows).where(F.col("period_ok")).select(
        *[F.col("row_no").alias(c) if c == "source_row" else c for c in LINE_COLUMNS])


def row_provenance(rows: DataFrame) -> DataFrame:
    """Every non-empty data row of a Raw tab or well-named readable drop with its origin:
    ``book, month, source, source_row, n_cells``."""
    return _data_rows(rows).where(F.col("well_named")).select(
        "book", "month", "source", F.col("row_no").alias("source_row"),
        F.col("n_cells").cast("int"))


def header_check(status: DataFrame) -> DataFrame:
    """Sources passing the earlier file rules whose row 1 is not the export header."""
    return status.where(F.col("file_rule") == "header").select("book", "source", "got")


def drop_name_check(drop_files: DataFrame) -> DataFrame:
    """``.csv`` drops not named ``yyyy-MM.csv``: ``book, file``. Needs no parsing."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return drop_files.where(F.col("path").endswith(".csv") & ~name.rlike(DROP_NAME)).select(
        F.regexp_extract("path", r"([^/]+)/[^/]*$", 1).alias("book"), name.alias("file"))


def empty_drop_check(drop_files: DataFrame) -> DataFrame:
    """Well-named, decodable drops holding no CSV record: ``book, file``."""
    return drop_records(drop_files).where(
        F.col("record_no").isNull() & F.col("month").isNotNull()
        & F.col("encoding").isNotNull() & (F.col("n_records") == 0)
    ).select("book", "file")
