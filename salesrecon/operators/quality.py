"""Data-quality checks over the staged and published tables, and the publishing gate.

Each check returns its violating rows and passes when there are none. The gate counts all
sixteen in one small table; publishing happens only when every count is zero.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCEPTED_REGIONS = ["North", "South", "Central"]


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``table, column, failures``: NULL count of each column, one pass over ``df``."""
    return _failures(df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), table, columns)


def monthly_null_counts(figures: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """As ``null_counts``, from the ``figures`` per branch month that ``pasted_figures`` and
    ``sold_figures`` give."""
    totals = [F.coalesce(F.sum(f"no_{c}"), F.lit(0)).alias(c) for c in columns]
    return _failures(figures.agg(*totals), table, columns)


def _failures(counts: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table"),
                        F.lit(c).alias("column"),
                        F.col(c).cast("long").alias("failures"),
                    )
                    for c in columns
                ]
            )
        )
    )


def repeated_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``table, column, value, occurrences`` for each value of ``columns`` (taken together)
    occurring more than once; NULL values are ignored."""
    columns = list(columns)
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    value: Column = (
        F.col(columns[0]).cast("string")
        if len(columns) == 1
        else F.concat_ws(", ", *[F.col(c).cast("string") for c in columns])
    )
    return (
        df.where(present)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table"),
            F.lit(", ".join(columns)).alias("column"),
            value.alias("value"),
            "occurrences",
        )
    )


def missing_parents(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str, relation: str
) -> DataFrame:
    """Child rows whose non-NULL ``key`` equals no ``parent_key`` (exact text):
    ``book, source, source_row, relation, value``."""
    parent_keys = parents.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return (
        children.where(F.col(key).isNotNull())
        .join(parent_keys, key, "left_anti")
        .select(
            "book", "source", "source_row", F.lit(relation).alias("relation"),
            F.col(key).alias("value"),
        )
    )


def code_suggestions(missing: DataFrame, known: DataFrame) -> DataFrame:
    """The known codes within one edit of each unknown one: ``relation, code, suggestion, edits, lines``.

    ``missing`` are rows of ``missing_parents`` and ``known`` is ``relation, code``. A to Z count as a to z.
    Codes one edit apart share the text that is left when each loses at most one character, so they
    are joined on those texts and then compared. A code without any stands once, with NULLs.
    """
    plain = F.translate("code", ascii_uppercase, ascii_lowercase)
    known = known.where(F.col("code").isNotNull()).distinct()
    unknown = missing.groupBy("relation", F.col("value").alias("code")).agg(F.count(F.lit(1)).alias("lines"))

    def cut(codes: DataFrame, name: str) -> DataFrame:
        codes = codes.select("relation", F.col("code").alias(name), plain.alias("plain"))
        k, size = F.col("k"), F.length("plain")
        left = F.concat(F.substring("plain", F.lit(1), k - 1), F.substring("plain", k + 1, size))
        return codes.withColumn("k", F.explode(F.sequence(F.lit(0), size))).select(
            "relation", name, F.col("plain").alias(f"{name}_plain"),
            F.when(k == 0, F.col("plain")).otherwise(left).alias("left"))

    # A pasted note in place of a code is longer than any code and needs no looking up.
    longest = known.agg(F.max(F.length("code"))).scalar()
    near = cut(unknown.where(F.length("code") <= longest + 1), "code").join(
        cut(known, "suggestion"), ["relation", "left"]).select(
        "relation", "code", "suggestion",
        F.levenshtein("code_plain", "suggestion_plain").alias("edits")).where("edits < 2").distinct()
    return unknown.join(near, ["relation", "code"], "left").select(
        "relation", "code", "suggestion", "edits", "lines")


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not exactly one of ``accepted``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))


def _missing(*columns: str) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in columns]


def pasted_figures(flagged: DataFrame) -> DataFrame:
    """What the checks need of the flagged lines, per branch month: ``pasted`` lines, ``repeats`` and
    lines without a key or product."""
    return flagged.groupBy("book", "month").agg(
        F.count(F.lit(1)).alias("pasted"), F.count_if("is_repeat_paste").alias("repeats"),
        *_missing("line_key", "product_code"))


def sold_figures(fact: DataFrame) -> DataFrame:
    """What the checks need of the fact, per branch month: ``kept`` rows, ``line_revenue``,
    ``line_units`` and rows without a key, price or region."""
    return fact.groupBy("book", "month").agg(
        F.count(F.lit(1)).alias("kept"),
        F.round(F.sum("revenue"), 2).cast("decimal(18,2)").alias("line_revenue"),
        F.sum("qty").cast("long").alias("line_units"),
        *_missing("line_key", "unit_price", "region"))


def line_accounting(pasted: DataFrame, sold: DataFrame) -> DataFrame:
    """Branch months where pasted lines differ from kept fact rows plus flagged repeats, from
    ``pasted_figures`` and ``sold_figures``: ``book, month, pasted, repeats, kept``. Join fan-out from a
    duplicated rep shows here."""
    return (
        pasted.join(sold.select("book", "month", "kept"), ["book", "month"], "left")
        .select("book", "month", "pasted", "repeats",
                F.coalesce("kept", F.lit(0)).cast("long").alias("kept"))
        .where(F.col("pasted") != F.col("kept") + F.col("repeats"))
    )


def summary_totals(summary: DataFrame, sold: DataFrame) -> DataFrame:
    """Branch months whose summary revenue or units differ from the fact's (``sold_figures``), or whose
    three regions do not add up to revenue; NULL equals only NULL.
    ``book, month, revenue, line_revenue, regions_total``."""
    lines = sold.select("book", "month", "line_revenue", "line_units")
    regions = F.round(F.col("north") + F.col("south") + F.col("central"), 2).cast("decimal(18,2)")
    joined = summary.join(lines, ["book", "month"]).withColumn("regions_total", regions)
    bad = (
        ~F.col("revenue").eqNullSafe(F.col("line_revenue"))
        | ~F.col("units").eqNullSafe(F.col("line_units"))
        | ~F.col("regions_total").eqNullSafe(F.col("revenue"))
    )
    return joined.where(bad).select("book", "month", "revenue", "line_revenue", "regions_total")


def gate(counts: DataFrame) -> DataFrame:
    """Add ``passed``: true on every row only when every check's failures is zero.

    ``counts`` has one row per check (sixteen), so one window over all of it is bounded.
    """
    total = F.sum("failures").over(Window.partitionBy())
    return counts.select(
        "check", "table", "column", "failures",
        (F.coalesce(total, F.lit(0)) == 0).alias("passed"),
    )
