"""Content keys and paste-repeat flags.

A line pasted twice into one month's tab is a paste error: invoice lines are unique in the
order system. Repeats are flagged, never dropped, so every pasted line stays accounted for.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.functions import round_money

# Fields of a line's content key, in key order.
FINGERPRINT_FIELDS = ["invoice", "product_code", "qty", "sale_date", "customer", "rep_code"]


def fingerprint(*fields: Column) -> Column:
    """Lower-case hex MD5 of the fields' text joined by ``|``; a NULL field is skipped with
    its separator. Dates print as ``yyyy-MM-dd`` and integers as plain digits."""
    return F.md5(F.concat_ws("|", *[f.cast("string") for f in fields]))


def line_fingerprint(lines: DataFrame) -> DataFrame:
    """Add ``line_key``, equal exactly when the pasted content is equal. Origin (book,
    month, source, row) is not part of it."""
    return lines.withColumn("line_key", fingerprint(*[F.col(c) for c in FINGERPRINT_FIELDS]))


# Most groups that are told to all tasks, at about 60 bytes each.
BROADCAST_GROUPS = 1_000_000
# Groups that any number of repeated keys is told in.
KEY_SLOTS = 1_000_000


def split_groups(rows: DataFrame, chosen: DataFrame, inside: Column,
                 materialize: Callable[[DataFrame, str], DataFrame], name: str) -> tuple[DataFrame | None, DataFrame]:
    """``rows`` outside and inside the ``chosen`` groups, without shuffling them.

    ``chosen`` has a row of hashes for each group, and ``inside`` tells whether a row belongs to one. They are
    stored and counted; if there are too many for every task, all rows count as inside.
    """
    chosen = materialize(chosen, name)
    if chosen.count() > BROADCAST_GROUPS:
        return None, rows
    return rows.join(F.broadcast(chosen), inside, "left_anti"), rows.join(F.broadcast(chosen), inside, "left_semi")


def _bit(number: Column) -> Column:
    """A 64-bit number with one bit set, which ``number`` names."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int"))


def split_repeated(rows: DataFrame, key: str | Sequence[str], materialize: Callable[[DataFrame, str], DataFrame],
                   name: str) -> tuple[DataFrame | None, DataFrame]:
    """``rows`` whose ``key`` no other row has, and all others. Only hashes of the keys are shuffled.

    Each repeated hash sets two bits of its slot, so what all tasks are told stays small however many keys
    are repeated. Rows that only find both of their bits set by other keys are among the others.
    """
    hashed = F.xxhash64(*([key] if isinstance(key, str) else key))
    slot = lambda h: F.pmod(h, F.lit(KEY_SLOTS))
    bits = lambda h: _bit(F.shiftright(h, 58)).bitwiseOR(_bit(F.shiftright(h, 52)))
    repeated = rows.groupBy(hashed.alias("_key")).count().where("count > 1").groupBy(
        slot(F.col("_key")).alias("_slot")).agg(F.bit_or(bits(F.col("_key"))).alias("_bits"))
    inside = (slot(hashed) == F.col("_slot")) & (F.col("_bits").bitwiseAND(bits(hashed)) == bits(hashed))
    return split_groups(rows, repeated, inside, materialize, name)


def without_copies(rows: DataFrame, source: Sequence[str], number: str,
                   materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``rows`` without equal copies, as ``distinct()`` gives them.

    ``number`` is the row's number in its ``source``. Each stretch of 64 numbers keeps one bit per number,
    so a stretch with more rows than bits holds copies, and only such stretches are shuffled whole.
    """
    stretch = F.floor(F.col(number) / 64)
    seen = rows.groupBy(*source, stretch.alias("_stretch")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bit_or(_bit(F.col(number))).alias("_bits"))
    copied = seen.where(F.col("_rows") > F.coalesce(F.bit_count("_bits"), F.lit(0))).select(
        F.xxhash64(*source, "_stretch").alias("_group")).distinct()
    single, several = split_groups(rows, copied, F.xxhash64(*source, stretch) == F.col("_group"), materialize,
                                   "copied-stretches")
    return several.distinct() if single is None else single.unionByName(several.distinct())


def flag_repeats(
    lines: DataFrame,
    group: Sequence[str] = ("book", "month"),
    key: str = "line_key",
    order: str = "source_row",
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Add ``is_repeat_paste``: within ``group``, every line sharing ``key`` except the one
    with the smallest ``order`` is a repeat. All lines are kept. ``copied_row`` is that smallest
    ``order``, on all copies.

    The first copy is found by aggregating the minimum order per key, which combines on the
    map side, and joined back. A window partitioned by the key would send every copy of a
    heavily repeated line to one task; the join instead lets adaptive execution split such a
    key over several tasks, or broadcast the per-key minimum when it is small.

    Most lines have no repeat. With ``materialize`` (a write to a staging table) hashes of the lines are
    counted first, and only lines that may be repeated are shuffled whole.
    """
    group = list(group)
    once = None
    if materialize:
        once, lines = split_repeated(lines.dropna(subset=[*group, key]), [*group, key], materialize, "repeated-lines")
    firsts = lines.groupBy(*group, key).agg(F.min(order).alias("copied_row"))
    flagged = (
        lines.join(firsts, [*group, key])
        .withColumn("is_repeat_paste", F.col(order) != F.col("copied_row"))
    )
    if once is None:
        return flagged
    return flagged.unionByName(once.select("*", F.col(order).alias("copied_row"), F.lit(False).alias("is_repeat_paste")))


def real_lines(flagged: DataFrame) -> DataFrame:
    """The first copy of each line: the real sales."""
    return flagged.where(~F.col("is_repeat_paste")).drop("is_repeat_paste", "copied_row")


def pasted_blocks(flagged: DataFrame, first_prices: DataFrame, rows: int = 100_000) -> DataFrame:
    """Each unbroken block of repeats in a source, with its rows and what it did to the old revenue:
    ``book, month, source, first_row, last_row, lines, copied_first, copied_last, revenue_effect``.

    A block ends at the next line that is no repeat; blank and refused rows do not end it. So its
    repeats are those behind the same last real line. That line is looked for in stretches of ``rows``
    rows, so that a long source is spread over many tasks, and in the stretches before if a stretch
    has none.
    """
    place = ["book", "month", "source"]
    real = F.when(~F.col("is_repeat_paste"), F.col("source_row"))
    lines = flagged.select(*place, "source_row", "is_repeat_paste", "copied_row", "product_code", "qty",
                           F.floor(F.col("source_row") / rows).alias("stretch"))
    before = Window.partitionBy(*place).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lines.groupBy(*place, "stretch").agg(F.max(real).alias("real")).select(
        *place, "stretch", F.max("real").over(before).alias("earlier_real"))
    own = Window.partitionBy(*place, "stretch").orderBy("source_row")
    repeats = lines.withColumn("own_real", F.max(real).over(own)).where("is_repeat_paste")
    value = F.col("qty") * F.coalesce("legacy_price", F.lit(0).cast("decimal(10,2)"))
    return (
        repeats.join(earlier, [*place, "stretch"])
        .join(first_prices.select("product_code", "legacy_price"), "product_code", "left")
        .groupBy(*place, F.coalesce("own_real", "earlier_real").alias("behind"))
        .agg(F.min("source_row").alias("first_row"), F.max("source_row").alias("last_row"),
             F.count(F.lit(1)).alias("lines"), F.min("copied_row").alias("copied_first"),
             F.max("copied_row").alias("copied_last"), round_money(-F.sum(value)).alias("revenue_effect"))
        .drop("behind")
    )
