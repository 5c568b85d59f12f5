"""Versioned prices: validity windows, the price in force on a date, and first prices.

The head-office price log is appended to: each later row holds for its code from its date.
A line is priced at the window containing its sale date; the old workbook instead took the
first price of each code for every sale, which is what reconciliation has to replay.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stage_products(lookup: DataFrame) -> DataFrame:
    """Product price rows whose price and date both read, under model names."""
    return lookup.where(
        (F.col("kind") == "product")
        & F.col("unit_price").isNotNull()
        & F.col("effective_from").isNotNull()
    ).select(
        F.col("code").alias("product_code"),
        F.col("name").alias("product_name"),
        "category",
        "unit_price",
        "effective_from",
        "source_row",
    )


def stage_reps(lookup: DataFrame) -> DataFrame:
    """Rep rows under model names; duplicated codes stay."""
    return lookup.where(F.col("kind") == "rep").select(
        F.col("code").alias("rep_code"),
        F.col("name").alias("rep_name"),
        "region",
        "source_row",
    )


def validity_windows(
    versions: DataFrame, key: str = "product_code", start: str = "effective_from"
) -> DataFrame:
    """Add ``effective_to``: the next version's start in ``(start, source_row)`` order, NULL
    for the last. Windows are half-open; of two versions starting the same day the earlier
    row gets an empty window and the later one is in force."""
    ordered = Window.partitionBy(key).orderBy(F.col(start), F.col("source_row"))
    return versions.withColumn("effective_to", F.lead(start).over(ordered))


def _bin(date: Column, days: int) -> Column:
    return F.floor(F.unix_date(date) / days)


def in_bins(windows: DataFrame, days: int, last_bin: Column) -> DataFrame:
    """``windows`` once for each stretch of ``days`` days that they touch, numbered ``bin``.

    ``last_bin`` is the stretch in which the last of all windows starts. Nothing changes after it, so
    it stands for all later ones too. Empty windows have no row.
    """
    live = windows.where(F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from")))
    end = F.least(_bin(F.date_sub("effective_to", 1), days), last_bin)
    return live.withColumn("bin", F.explode(F.sequence(_bin(F.col("effective_from"), days), end)))


def join_in_force(
    facts: DataFrame,
    windows: DataFrame,
    key: str = "product_code",
    at: str = "sale_date",
    columns: tuple[str, ...] = ("product_name", "category", "unit_price"),
    days: int = 32,
) -> DataFrame:
    """Left range join: each fact gets the window of its key containing ``at``, or NULLs.

    The windows are cut into bins of ``days`` days and joined on key and bin, with the range as a
    residual condition. So a fact meets only the versions of its own few weeks, however long its
    key's history is. Spark broadcasts the bins when they are small and otherwise sorts both sides
    by key and bin; never a nested loop.
    """
    last_bin = windows.agg(F.max(_bin(F.col("effective_from"), days))).scalar()
    w = in_bins(windows, days, last_bin).select(
        F.col(key).alias("_w_key"),
        F.col("bin").alias("_w_bin"),
        F.col("effective_from").alias("_w_from"),
        F.col("effective_to").alias("_w_to"),
        *[F.col(c).alias(f"_w_{c}") for c in columns],
    )
    cond = (
        (F.col(key) == F.col("_w_key"))
        & (F.col("_bin") == F.col("_w_bin"))
        & (F.col(at) >= F.col("_w_from"))
        & (F.col("_w_to").isNull() | (F.col(at) < F.col("_w_to")))
    )
    joined = facts.withColumn("_bin", F.least(_bin(F.col(at), days), last_bin)).join(w, cond, "left")
    return joined.select(
        *facts.columns, *[F.col(f"_w_{c}").alias(c) for c in columns]
    )


def first_match(versions: DataFrame, key: str = "product_code",
                order: tuple[str, ...] = ("effective_from", "source_row")) -> DataFrame:
    """Each key's first version by ``order``: ``key, legacy_price, legacy_row``.

    An aggregate, not a window, so a key with many versions is combined on the map side.
    """
    rank = F.struct(*[F.col(c) for c in order])
    return versions.groupBy(key).agg(
        F.min_by(F.struct("unit_price", "source_row"), rank).alias("_first")
    ).select(
        key,
        F.col("_first.unit_price").alias("legacy_price"),
        F.col("_first.source_row").alias("legacy_row"),
    )


def first_rep_rows(reps: DataFrame) -> DataFrame:
    """The first Reps row (smallest row number) per code: ``rep_code, rep_name, region``."""
    return reps.groupBy("rep_code").agg(
        F.min_by(F.struct("rep_name", "region"), F.col("source_row")).alias("_first")
    ).select("rep_code", "_first.rep_name", "_first.region")


def window_overlaps(windows: DataFrame, key: str = "product_code") -> DataFrame:
    """Pairs of non-empty windows of one key that share at least one day:
    ``key, row_a, row_b`` with the smaller source row first. Empty when the windows come
    from ``validity_windows``.

    Output-sensitive: windows are numbered per key by start; for each window the number of
    windows starting before its end is a running count, and only the positions between are
    joined, so the work grows with the overlaps found rather than with all pairs of a key.
    """
    live = windows.where(
        F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from"))
    ).select(key, "source_row", "effective_from", "effective_to")
    by_start = Window.partitionBy(key).orderBy("effective_from", "source_row")
    numbered = live.withColumn("pos", F.row_number().over(by_start))
    # Events: every start (kind 1) and every end (kind 0, sorted before starts of the
    # same day because the windows are half-open); a running count of starts at an end
    # event is the number of windows starting before that end.
    starts = numbered.select(key, F.col("effective_from").alias("at"), F.lit(1).alias("kind"),
                             F.lit(None).cast("int").alias("pos"))
    ends = numbered.where(F.col("effective_to").isNotNull()).select(
        key, F.col("effective_to").alias("at"), F.lit(0).alias("kind"), "pos")
    running = Window.partitionBy(key).orderBy("at", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reach = (
        starts.unionByName(ends)
        .withColumn("started", F.sum("kind").over(running))
        .where(F.col("kind") == 0)
        .select(key, "pos", F.col("started").alias("last_pos"))
    )
    counts = numbered.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    spans = (
        numbered.join(reach, [key, "pos"], "left")
        .join(counts, key)
        .select(key, "pos", "source_row", F.coalesce("last_pos", "n").cast("int").alias("last_pos"))
        .where(F.col("last_pos") > F.col("pos"))
        .select(key, F.col("source_row").alias("row_x"),
                F.explode(F.sequence(F.col("pos") + 1, F.col("last_pos"))).alias("pos"))
    )
    other = numbered.select(key, "pos", F.col("source_row").alias("row_y"))
    return spans.join(other, [key, "pos"]).select(
        key,
        F.least("row_x", "row_y").alias("row_a"),
        F.greatest("row_x", "row_y").alias("row_b"),
    )
