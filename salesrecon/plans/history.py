"""The branch summaries as they were known at any time.

An export holds from its arrival until the next copy of it arrives. A branch month is known while
exactly one of its exports has accepted lines. So each copy of an export is validated and summed up once,
and a month's history is the order in which its copies count, not a recomputation for each date.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.operators.summary import KEYS, SUMMARY_COLUMNS
from salesrecon.operators.validate import LINE_COLUMNS, Validation
from salesrecon.plans.incremental import delivered_files
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import write_table
from salesrecon.sources.drops import DROP_NAME
from salesrecon.sources.tables import Inputs
from salesrecon.sources.workbook import RAW_TAB, book_id

MEASURES = [c for c in SUMMARY_COLUMNS if c not in KEYS]


def _copy(book: Column, source: Column, version: Column) -> Column:
    """Names one copy of an export, as the book that its lines are summed up under."""
    return F.concat_ws("|", book, source, version)


def export_copies(tab_rows: DataFrame, deliveries: Sequence[DataFrame]) -> DataFrame:
    """``book, month, copy, since, until`` of every copy of an export that is named after a month.

    Tabs arrive when their workbook is saved, files when they are modified. ``until`` is when the next
    copy of the same export arrives. Of copies that arrive together the one of the last delivery counts.
    """
    tabs = tab_rows.where(F.col("sheet").rlike(RAW_TAB)).groupBy(
        book_id(F.col("workbook")).alias("book"), F.col("sheet").alias("source")).agg(
        F.max("saved_at").cast("timestamp_ntz").alias("since")).select(
        "book", "source", F.regexp_extract("source", RAW_TAB, 1).alias("month"), F.lit("").alias("version"), "since")
    files = delivered_files(deliveries).where(F.col("source").rlike(DROP_NAME)).select(
        "book", "source", F.regexp_extract("source", DROP_NAME, 1).alias("month"), "version",
        F.col("modified_at").cast("timestamp_ntz").alias("since")).distinct()
    following = Window.partitionBy("book", "source").orderBy("version")
    return tabs.unionByName(files).withColumn("until", F.lead("since").over(following)).where(
        F.col("until").isNull() | (F.col("until") > F.col("since"))).select(
        "book", "month", _copy(F.col("book"), F.col("source"), F.col("version")).alias("copy"), "since", "until")


def copy_lines(inputs: Inputs, deliveries: Sequence[DataFrame], staging: str) -> DataFrame:
    """The valid lines of every copy of an export, with the copy as their ``book``."""
    # A folder of its own for each version keeps copies of one file apart during validation.
    files = delivered_files(deliveries).select(
        F.concat(F.lit("incoming/"), "book", F.lit("|"), "version", F.lit("/"), "source").alias("path"),
        "modified_at", "length", "content")
    lines = Validation(inputs.tab_rows, files, inputs.master_rows,
                       materialize=lambda df, name: write_table(df, f"{staging}/{name}")).lines_before_overlap()
    tab = F.col("source").rlike(RAW_TAB)
    version = F.when(tab, "").otherwise(F.substring_index("book", "|", -1))
    book = F.when(tab, F.col("book")).otherwise(
        F.expr("left(book, length(book) - length(substring_index(book, '|', -1)) - 1)"))
    return lines.withColumn("book", _copy(book, F.col("source"), version)).select(*LINE_COLUMNS)


def summary_history(inputs: Inputs, deliveries: Sequence[DataFrame], staging: str) -> DataFrame:
    """``book, month, known_from, known_to`` and the summary's measures, for each longest time in which a
    branch month's summary was the same. ``known_to`` is the first moment after it, NULL if it still holds.

    ``deliveries`` are tables of export files; their order decides between equally old copies.
    """
    lines = write_table(copy_lines(inputs, deliveries, staging), f"{staging}/lines")
    summed = write_table(SalesPipeline(inputs, lines=lines, staging=staging).summary.select(
        F.col("book").alias("copy"), F.struct(*MEASURES).alias("values")), f"{staging}/summed")
    copies = write_table(export_copies(inputs.tab_rows, deliveries).join(summed, "copy", "left"), f"{staging}/copies")
    moments = copies.select(*KEYS, F.col("since").alias("at")).distinct()
    holding = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    # Only months with one delivered export are known.
    known = moments.join(copies, list(KEYS)).where(holding).groupBy(*KEYS, "at").agg(
        F.when(F.count("values") == 1, F.max("values")).alias("values"))
    order = Window.partitionBy(*KEYS).orderBy("at")
    changed = F.coalesce(~F.col("values").eqNullSafe(F.lag("values").over(order)), F.lit(True))
    states = known.select("*", F.lead("at").over(order).alias("next"), changed.cast("int").alias("changed"))
    return states.withColumn("state", F.sum("changed").over(order)).where(F.col("values").isNotNull()).groupBy(
        *KEYS, "state").agg(F.min("at").alias("known_from"), F.max_by("next", "at").alias("known_to"),
                            F.first("values").alias("values")).select(*KEYS, "known_from", "known_to", "values.*")


def summary_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The monthly summary as it was known at ``moment``, a local time without zone."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (at < F.col("known_to")))).select(
        *SUMMARY_COLUMNS)
