"""Monthly summaries of the sales fact, per branch and company-wide.

Every measure is an aggregate over ``(book, month)``: Spark combines them on the map side,
so a branch or month holding a large share of all lines costs no more than its partial
sums. Distinct invoice counts use Spark's two-step distinct aggregation, also combined
before each shuffle. It is kept apart from the sums, which it would shuffle once for each invoice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.functions import half_up_ratio, month_label, round_money

# The three regions the Summary tab has a column for, with their column names.
REGIONS = {"North": "north", "South": "south", "Central": "central"}
SUMMARY_COLUMNS = [
    "book",
    "month",
    "month_label",
    "revenue",
    "units",
    "invoices",
    "avg_invoice",
    "north",
    "south",
    "central",
    "top_rep",
]
KEYS = ("book", "month")


def _measured(lines: DataFrame, keys: Sequence[str] = KEYS, revenue: str = "revenue") -> DataFrame:
    """First day, sums and distinct invoices per key, not yet rounded."""
    sums = lines.groupBy(*keys).agg(
        F.min("sale_date").alias("_first_day"),
        F.sum(revenue).alias("_revenue"),
        F.sum("qty").cast("long").alias("units"),
        *[
            F.sum(F.when(F.col("region") == name, F.col(revenue))).alias(f"_{col}")
            for name, col in REGIONS.items()
        ],
    )
    invoices = lines.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count_distinct("invoice").alias("invoices"))
    return sums.join(invoices, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def _finish(aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregated.select(
        *keys,
        month_label(F.col("_first_day")).alias("month_label"),
        round_money(F.col("_revenue")).alias("revenue"),
        "units",
        "invoices",
        half_up_ratio("_revenue", "invoices").alias("avg_invoice"),
        *[
            F.coalesce(round_money(F.col(f"_{col}")), F.lit(0).cast("decimal(18,2)")).alias(col)
            for col in REGIONS.values()
        ],
    )


def monthly_totals(fact: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Revenue to the cent (NULL when no line is priced), units over all lines, and the
    label of the earliest sale date."""
    agg = fact.groupBy(*keys).agg(
        F.min("sale_date").alias("_first_day"),
        F.sum("revenue").alias("_revenue"),
        F.sum("qty").cast("long").alias("units"),
    )
    return agg.select(
        *keys,
        month_label(F.col("_first_day")).alias("month_label"),
        round_money(F.col("_revenue")).alias("revenue"),
        "units",
    )


def invoice_stats(fact: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Exact distinct invoice count and the average invoice, half-up to the cent."""
    agg = fact.groupBy(*keys).agg(
        F.count_distinct("invoice").alias("invoices"), F.sum("revenue").alias("_revenue")
    )
    return agg.select(*keys, "invoices", half_up_ratio("_revenue", "invoices").alias("avg_invoice"))


def region_pivot(fact: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Revenue of lines whose region is exactly North, South or Central, one column each,
    0.00 when none; other regions count nowhere."""
    agg = fact.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("region") == name, F.col("revenue"))).alias(f"_{col}")
            for name, col in REGIONS.items()
        ]
    )
    return agg.select(
        *keys,
        *[
            F.coalesce(round_money(F.col(f"_{col}")), F.lit(0).cast("decimal(18,2)")).alias(col)
            for col in REGIONS.values()
        ],
    )


def rep_revenue(fact: DataFrame, keys: Sequence[str] = KEYS, name: str = "rep_name",
                revenue: str = "revenue") -> DataFrame:
    """Exact revenue per key and rep name; reps sharing a name merge and NULL names form
    one group."""
    return fact.groupBy(*keys, name).agg(
        F.sum(revenue).cast("decimal(18,2)").alias("rep_revenue")
    )


def top_by(grouped: DataFrame, keys: Sequence[str], name: str, value: str) -> DataFrame:
    """Per key, the ``name`` with the largest non-NULL ``value``; ties go to the name first
    in binary order and a NULL name ranks last. Keys with no value give NULL."""
    rank = F.when(
        F.col(value).isNotNull(),
        F.struct(-F.col(value), F.col(name).isNull(), F.col(name)),
    )
    return grouped.groupBy(*keys).agg(F.min_by(F.col(name), rank).alias("top"))


def top_rep(fact: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The rep name with the most revenue per branch month."""
    return top_by(rep_revenue(fact, keys), keys, "rep_name", "rep_revenue").withColumnRenamed(
        "top", "top_rep"
    )


def top_rep_by_code(fact: DataFrame, first_reps: DataFrame, keys: Sequence[str] = KEYS,
                    revenue: str = "revenue") -> DataFrame:
    """The old workbook's rule: revenue summed per rep code (NULL codes left out), the
    largest sum wins with ties to the smaller code, named from the code's first Reps row."""
    by_code = (
        fact.where(F.col("rep_code").isNotNull())
        .groupBy(*keys, "rep_code")
        .agg(F.sum(revenue).alias("_by_code"))
    )
    top = (
        top_by(by_code, keys, "rep_code", "_by_code")
        .where(F.col("top").isNotNull())
        .withColumnRenamed("top", "top_rep_code")
    )
    names = first_reps.select(F.col("rep_code").alias("top_rep_code"),
                              F.col("rep_name").alias("top_rep"))
    return top.join(names, "top_rep_code", "left").select(*keys, "top_rep_code", "top_rep")


def monthly_summary(fact: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The Summary tab rebuilt: one ten-measure row per branch month.

    The top rep is aggregated separately and joined month to month, after both sides are
    one row per key.
    """
    measures = _finish(_measured(fact, keys), keys)
    return measures.join(top_rep(fact, keys), list(keys), "left").select(*SUMMARY_COLUMNS)


def legacy_summary(priced: DataFrame, first_reps: DataFrame) -> DataFrame:
    """The same ten measures by the old workbook's rules, from every pasted line priced at
    its product's first price (``legacy_revenue``), repeats counted, with each line's rep
    taken from the first Reps row of its code and the top rep chosen by code."""
    lines = priced.join(first_reps, "rep_code", "left")
    measures = _finish(_measured(lines, revenue="legacy_revenue"), KEYS)
    top = top_rep_by_code(lines, first_reps, KEYS, revenue="legacy_revenue")
    return measures.join(top.drop("top_rep_code"), list(KEYS), "left").select(*SUMMARY_COLUMNS)


def company_rollup(fact: DataFrame) -> DataFrame:
    """One company-wide row per month, rolled up from branch-month partial sums.

    Invoices are distinct per ``(book, invoice)``, so the company count is the sum of the
    branch counts and no month-wide distinct aggregation is needed.
    """
    month = _measured(fact).groupBy("month").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum("_revenue").alias("_revenue"),
        F.sum("units").alias("units"),
        F.sum("invoices").alias("invoices"),
        *[F.sum(f"_{col}").alias(f"_{col}") for col in REGIONS.values()],
    )
    return month.select(
        "month",
        "books",
        round_money(F.col("_revenue")).alias("revenue"),
        "units",
        "invoices",
        half_up_ratio("_revenue", "invoices").alias("avg_invoice"),
        *[
            F.coalesce(round_money(F.col(f"_{col}")), F.lit(0).cast("decimal(18,2)")).alias(col)
            for col in REGIONS.values()
        ],
    )


def approx_invoice_count(fact: DataFrame, log_buckets: int = 16) -> DataFrame:
    """Per month, distinct ``(book, invoice)`` pairs estimated with HyperLogLog sketches
    merged across tasks (no distinct shuffle), and the exact line count.

    With 2^16 buckets the relative error is near 0.4% (one standard deviation).
    """
    pair = F.when(F.col("invoice").isNotNull(), F.concat_ws("\u0000", "book", "invoice"))
    return fact.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, log_buckets)).alias("invoices_est"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_breakdown(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue by every subset of month, region, rep and category:
    ``level, month, region, rep_name, category, lines, units, revenue``.

    ``level`` names the subset, ``all`` for the grand total, which tells a subtotal's NULL from that of
    lines without the value. Lines are summed by all four first, so that only those sums are copied to
    the sixteen levels.
    """
    by = ["month", "region", "rep_name", "category"]
    finest = fact.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"),
                                   F.sum("revenue").alias("revenue"))
    level = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, c) for c in by])
    return finest.cube(*by).agg(
        level.alias("level"), F.sum("lines").alias("lines"), F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *by,
             "lines", "units", "revenue")


#: Size of the invoice sketches: their ranks are off by about 0.1 % (one standard deviation).
SKETCH_SIZE = 2048


def invoice_sketches(fact: DataFrame) -> DataFrame:
    """``book, month, invoices, sketch``: how many invoices have a value, and a quantile sketch of the
    values in cents. Sketches of any months and books can be merged."""
    values = fact.where(F.col("invoice").isNotNull()).groupBy(*KEYS, "invoice").agg(
        F.sum("revenue").alias("value")).where(F.col("value").isNotNull())
    return values.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("invoices"), F.kll_sketch_agg_bigint(
        (F.col("value") * 100).cast("long"), SKETCH_SIZE).alias("sketch"))


def invoice_spread(sketches: DataFrame) -> DataFrame:
    """Median and 90th percentile of invoice values: ``book, period, invoices, median, p90``.

    ``period`` is a month or a year, and ``book`` NULL for all books. Everything comes from the monthly
    sketches of ``invoice_sketches``.
    """
    year = F.substring("month", 1, 4)
    groups = F.array(*[F.struct(book.alias("of"), period.alias("period"))
                       for book in (F.col("book"), F.lit(None).cast("string")) for period in (F.col("month"), year)])
    merged = sketches.select("invoices", "sketch", F.inline(groups)).groupBy("of", "period").agg(
        F.sum("invoices").alias("invoices"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    at = lambda rank: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast("decimal(20,0)") / 100) \
        .cast("decimal(18,2)")
    return merged.select(F.col("of").alias("book"), "period", "invoices", at(0.5).alias("median"), at(0.9).alias("p90"))
