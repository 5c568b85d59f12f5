"""Sales pasted into another month's export: which of them are missing where they belong."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.functions import money
from salesrecon.operators.dedupe import line_fingerprint
from salesrecon.operators.temporal import join_in_force


def misfiled_lines(misdated: DataFrame, accepted: DataFrame, windows: DataFrame) -> DataFrame:
    """What became of each line dated outside the month of its source: ``book, source, source_row,
    filed_month, sale_month, invoice, product_code, qty, revenue, state``.

    ``misdated`` are such lines, and ``accepted`` the accepted ones with their ``line_key``. A line is
    ``present`` if its book has an equal accepted one. Otherwise the first of equal misdated lines is
    ``lost`` and the others are ``repeated``, so that the revenue of lost lines is what the
    books lack. ``revenue`` is NULL without a price in force on the sale date.

    The first of equal lines comes from an aggregate, which combines copies before the shuffle.
    """
    lines = line_fingerprint(misdated)
    place = F.struct("month", "source", "source_row")
    firsts = lines.groupBy("book", "line_key").agg(F.min(place).alias("first"))
    # The sale date is part of the key, so an equal accepted line stands in the month of the sale.
    there = accepted.select("book", "line_key").join(
        firsts.select("book", "line_key"), ["book", "line_key"], "left_semi").distinct()
    judged = firsts.join(there.withColumn("there", F.lit(True)), ["book", "line_key"], "left")
    state = (
        F.when(F.col("there"), "present")
        .when(place == F.col("first"), "lost")
        .otherwise("repeated")
    )
    return join_in_force(lines.join(judged, ["book", "line_key"]), windows, columns=("unit_price",)).select(
        "book", "source", "source_row", F.col("month").alias("filed_month"),
        F.date_format("sale_date", "yyyy-MM").alias("sale_month"), "invoice", "product_code", "qty",
        money(F.col("qty") * F.col("unit_price")).alias("revenue"), state.alias("state"))
