"""Finding benchmark items inside documents.

An item counts as leaked when a window of the document, as many words long as the item, has a
weighted shingle similarity of at least 0.8 with it. Shingles are runs of five words, and weigh
as many as they have characters.

Windows are compared by 64-bit SimHash fingerprints of their words. A leaked item's window
differs from it in a word or two, which turns about five bits. All fingerprints within
``RADIUS`` bits are found through an index of 16 blocks of 4 bits: with at most 15 bits turned,
one block is unchanged. Pairs found so are then compared exactly.

Only windows that share a shingle with some item are fingerprinted. The others have similarity
0, so nothing is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import SHINGLE_WORDS, plain_words, small_side, staged

RADIUS = 15
BLOCKS = 16


def simhash(words: str) -> Column:
    """The 64-bit SimHash of an array column of words: bit b is set if more than half of the
    words have it set in their hash."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (print, b) -> print | shiftleft(cast(
        aggregate(transform({words}, w -> xxhash64(w)), 0,
                  (n, h) -> n + cast(shiftright(h, b) & 1L as int)) * 2 > size({words})
        as bigint), b))""")


def print_blocks(fingerprint: str) -> Column:
    """A fingerprint's 16 blocks of 4 bits, each joined with its number in one integer."""
    return F.expr(f"""transform(sequence(0, {BLOCKS - 1}),
        b -> b * 16 + cast(shiftright({fingerprint}, b * 4) & 15L as int))""")


def word_shingles(words: str) -> Column:
    """The distinct runs of five words in an array column; all words if there are fewer."""
    return F.expr(f"""array_distinct(transform(
        sequence(1, greatest(size({words}) - {SHINGLE_WORDS - 1}, 1)),
        i -> array_join(slice({words}, i, {SHINGLE_WORDS}), ' ')))""")


def shingle_similarity(a: str, b: str) -> Column:
    """Characters in shared shingles as a share of those in all shingles of both."""
    size = "aggregate({}, 0, (n, s) -> n + length(s))"
    return F.expr(size.format(f"array_intersect({a}, {b})") + " / " +
                  size.format(f"array_union({a}, {b})"))


def _anchors(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Where documents share ``width`` consecutive words with an item: the window that lines up
    with the item there. Of consecutive shared places only the first is given."""
    hashed = lambda at: F.xxhash64(*[F.get("words", at + k) for k in range(width)])
    before = F.when(F.col("at") > 0, F.xxhash64(F.get("words", F.col("at") - 1)))
    places = lambda df, *keep: df.select(*keep, "words", F.posexplode("words").alias("at", "_w")
                                         ).where(F.col("at") <= F.size("words") - width).select(
        *keep, "at", F.size("words").alias("n"), hashed(F.col("at")).alias("shingle"),
        before.alias("before"))
    own = staged(places(items, "item_id").select(
        "shingle", F.col("at").alias("item_at"), F.col("n").alias("item_n"),
        F.col("before").alias("item_before")).distinct(), "item-shingles")
    found = places(docs, "doc_id", "text_hash").join(small_side(own), "shingle").where(
        F.coalesce(F.col("before") != F.col("item_before"), F.lit(True)))
    last = F.greatest(F.col("n") - F.col("item_n"), F.lit(0))
    return found.select("doc_id", "text_hash", F.greatest(F.least(
        F.col("at") - F.col("item_at"), last), F.lit(0)).alias("start"), "item_n").distinct()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, text_hash, item_id, start_word,
    similarity``, with the best window for each document and item.

    Items without words match nothing, and items of fewer than five words are one shingle.
    Items and documents with NULL texts are left out. Repeated rows give one result.
    """
    known = staged(benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
                   .where(F.size("words") > 0), "items")
    read = lambda df: df.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("words"))
    # At most five widths: items shorter than a shingle have their own.
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = sorted(r[0] for r in known.select(width).distinct().collect())
    starts = None
    for w in widths:
        part = _anchors(read(docs), known.where(width == w), w)
        starts = part if starts is None else starts.unionByName(part)
    if starts is None:
        return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(
            known.select("item_id"), F.lit(False)).select(
            "*", F.lit(0).alias("start_word"), F.lit(0.0).alias("similarity"))
    starts = staged(starts, "windows").withColumnsRenamed(
        {"doc_id": "in_doc", "text_hash": "in_text"})
    texts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        small_side(starts.select("in_doc", "in_text").distinct()),
        F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")),
        "left_semi").dropDuplicates(["doc_id", "text_hash"])
    split = texts.select("doc_id", "text_hash", plain_words(F.col("text")).alias("words"))
    windows = split.join(
        starts, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text"))
    ).select("doc_id", "text_hash", F.col("start").alias("start_word"),
             F.slice("words", F.col("start") + 1, F.col("item_n")).alias("words"))
    printed = lambda df: df.withColumn("print", simhash("words")).withColumn(
        "shingles", word_shingles("words")).drop("words")
    windows = staged(printed(windows).withColumn("window", F.monotonically_increasing_id()),
                     "fingerprints")
    items = staged(printed(known).withColumn("item", F.monotonically_increasing_id()),
                   "item-fingerprints")
    blocks = lambda df, *keep: df.select(*keep, "print", F.explode(print_blocks("print"))
                                         .alias("block"))
    near = blocks(windows, "window").join(
        small_side(blocks(items, "item").withColumnRenamed("print", "item_print")), "block").where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    ).select("window", "item").distinct()
    pairs = near.join(windows, "window").join(
        small_side(items.select("item", "item_id", F.col("shingles").alias("item_shingles"))), "item")
    best = pairs.select("doc_id", "text_hash", "item_id", "start_word", shingle_similarity(
        "shingles", "item_shingles").alias("similarity")).where(F.col("similarity") >= threshold)
    return best.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min_by("start_word", F.struct(-F.col("similarity"), "start_word")).alias("start_word"),
        F.max("similarity").alias("similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = staged(benchmark_leaks(docs, benchmark, threshold).select(
        F.col("doc_id").alias("leak_doc"), F.col("text_hash").alias("leak_text")).distinct(), "leaks")
    return docs.join(small_side(leaks), docs["doc_id"].eqNullSafe(leaks["leak_doc"]) & (
        F.xxhash64(docs["text"]) == leaks["leak_text"]), "left_anti")
