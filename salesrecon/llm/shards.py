"""Stable shards for documents by jump consistent hashing.

A key's shard depends only on the key and the number of shards; no table of shards is kept.
When shards are appended, a key either stays or moves to a new shard, and only the share of
keys that the new shards need moves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.llm.shared import staged

UNROLLED = 64


def _jumps(key: Column, shards: int, steps: int, state: Column) -> Column:
    """Follow the key's jumps until one leaves the shards, for at most ``steps`` jumps.

    The state is (the shard it stands on, the next one it jumps to). From shard b the key jumps
    to the integer part of (b + 1) / r, where r in (0, 1] is a random number that only the key
    and b decide.
    """

    def jump(s: Column, _: Column) -> Column:
        at = s["next"]
        r = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) * F.lit(2.0**-53)
        to = F.least(F.floor((at + 1) / r), F.lit(2.0**40)).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), to.alias("next"))).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, jump)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key, and its shard if there were one more, as a
    struct ``shard, grown_shard``. NULL is a key like any other.

    A key makes about ln(``shards``) jumps. Rare keys with more than ``UNROLLED`` jumps go on
    until they end.
    """
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    end = _jumps(key, shards, min(shards, UNROLLED), start)
    if shards > UNROLLED:
        end = F.when(end["next"] < shards, _jumps(key, shards, shards, end)).otherwise(end)
    grown = F.when(end["next"] == shards, F.lit(shards)).otherwise(end["shard"])
    return F.struct(end["shard"].cast("int").alias("shard"), grown.cast("int").alias("grown_shard"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every document to a shard by its ``doc_id`` and number it there.

    Returns all columns of ``docs`` with ``shard``, ``slot`` (0, 1, ... without gaps in each shard) and
    ``grown_shard`` (the shard if there were one more). Columns that already have these names hold an
    earlier assignment and are replaced. Repeated rows share a shard and get slots of their own.

    A shard is numbered in the parts in which the documents were read, and each part starts
    where the earlier ones end, so no task numbers a whole shard.
    """
    placed = staged(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        jump_hash(F.col("doc_id"), shards).alias("to"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    ).select("doc", "to.shard", "to.grown_shard", "part", "row"), "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("row")
    numbered = placed.withColumn("nth", F.row_number().over(within) - 1)
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    return numbered.join(starts, ["shard", "part"]).select(
        *[F.col(f"doc.`{c}`") for c in kept], "shard",
        (F.col("first") + F.col("nth")).cast("long").alias("slot"), "grown_shard")
