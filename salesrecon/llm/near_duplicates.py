"""Near-duplicate documents by ProbMinHash signatures.

A document is a set of five-word shingles, each weighing as often as it occurs. Every shingle
sends arrivals at random times, at a rate equal to its weight and drawn from its own hash, to
random registers. A register keeps the shingle that arrives first. Two documents agree in a
register with the probability Jaccard similarity of their shingles. A document's arrivals stop
as soon as none can come before those kept.

Texts that agree in a whole band of registers are candidates. Their signatures estimate the
similarity, and pairs near enough are compared exactly by weighted Jaccard similarity. Linked
texts, directly or through others, form one class.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import SHINGLE_WORDS, plain_words, small_side, staged

BANDS, BAND_ROWS = 24, 4
REGISTERS = BANDS * BAND_ROWS
#: An estimate's standard error at similarity 0.8 is 0.04; pairs four errors below are out.
SLACK = 0.16
BATCH_DOCS = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct shingles of several documents as (document, 48-bit shingle, weight).

    ``words`` are the word hashes of all documents, ``ends`` the places where documents begin
    and, last, end. Each has at least five words (shorter ones are padded).
    """
    n = len(words) - SHINGLE_WORDS + 1
    hashed = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
    doc = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
    inside = doc[:n] == doc[SHINGLE_WORDS - 1:]
    keys = (doc[:n][inside] << np.uint64(48)) | (mix(hashed[inside]) >> np.uint64(16))
    keys, weight = np.unique(keys, return_counts=True)
    return ((keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1),
            weight.astype(np.float64))


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """ProbMinHash registers (documents x ``REGISTERS``, 32-bit) of weighted shingles."""
    first = np.full(n_docs * REGISTERS, np.inf)
    kept = np.zeros(n_docs * REGISTERS, np.uint64)
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        drawn = mix(shingle + np.uint64(step) * np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log((drawn >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        register = doc * REGISTERS + (mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        kept[register[won]] = shingle[won]
        late = first.reshape(n_docs, REGISTERS).max(axis=1)
        going = time < late[doc]
        doc, shingle, weight, time = doc[going], shingle[going], weight[going], time[going]
    return mix(kept).astype(np.uint32).reshape(n_docs, REGISTERS)


def _word_hashes(docs: DataFrame) -> DataFrame:
    """``row`` and the hashes of its words, padded with zeros to at least one shingle."""
    words = docs.select("row", plain_words(F.col("text")).alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    pad = F.array_repeat(F.lit(0).cast("long"), SHINGLE_WORDS - F.size("words"))
    return words.select("row", F.when(F.size("words") >= SHINGLE_WORDS, hashes)
                        .otherwise(F.concat(hashes, pad)).alias("words"))


def _by_batch(batches: Iterator[pa.RecordBatch]):
    """Rows, word hashes and document bounds of a few documents at a time."""
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH_DOCS):
            batch = whole.slice(at, BATCH_DOCS)
            words = batch[1].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = batch[1].offsets.to_numpy()
            yield batch[0], words, ends - ends[0]


def text_signatures(docs: DataFrame) -> DataFrame:
    """``row``, a 128-bit ``key`` of its words, its ``signature`` and its ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "key", "signature", "bands"]
        for row, words, ends in _by_batch(batches):
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(
                ends[:-1], np.diff(ends)).astype(np.uint64)
            parts = [np.add.reduceat(mix(words + (place + np.uint64(salt)) * np.uint64(
                0x9E3779B97F4A7C15)), ends[:-1]) for salt in (1, 2**40)]
            keys = np.stack(parts, axis=1)
            signed = signatures(*weighted_shingles(words, ends), len(row))
            band = np.zeros((len(row), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + signed[:, k::BAND_ROWS])
            yield pa.RecordBatch.from_arrays([
                row, pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.array([s.tobytes() for s in signed], pa.binary()),
                pa.array(list(band.view(np.int64)), pa.list_(pa.int64()))], names)

    return _word_hashes(docs).mapInArrow(
        sign, "row long, key binary, signature binary, bands array<long>")


def text_shingles(docs: DataFrame) -> DataFrame:
    """``row``, its sorted ``shingles`` and their ``weights``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, ends in _by_batch(batches):
            doc, own, weight = weighted_shingles(words, ends)
            cut = np.searchsorted(doc, np.arange(len(row) + 1))
            spans = list(zip(cut[:-1], cut[1:]))
            yield pa.RecordBatch.from_arrays([
                row, pa.array([own[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([weight[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary())],
                ["row", "shingles", "weights"])

    return _word_hashes(docs).mapInArrow(shingle, "row long, shingles binary, weights binary")


def weighted_jaccard(a: bytes, a_weights: bytes, b: bytes, b_weights: bytes) -> float:
    """Shared weight over total weight of two sorted shingle sets."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    v, w = np.frombuffer(a_weights, np.uint32), np.frombuffer(b_weights, np.uint32)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(v[i], w[j]).sum(dtype=np.int64)
    return float(shared / (v.sum(dtype=np.int64) + w.sum(dtype=np.int64) - shared))


def candidates_of(i: int, band: int, classes: np.ndarray, met: np.ndarray, signed: np.ndarray,
                  least: float) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a bucket that text ``i`` has to be compared with, most similar first, and
    their estimates: those ``met`` there, of other classes, with an estimate of at least
    ``least``, if the bucket's band is the first one in which both agree."""
    same = signed == signed[i]
    alike = same.mean(axis=1)
    at = np.flatnonzero(met & (classes != classes[i]) & (alike >= least))
    at = at[same[at].reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band]
    return at[np.argsort(-alike[at], kind="stable")], alike


def _buckets(texts: DataFrame, classes: DataFrame, askers: DataFrame, bucket_rows: int,
             across: bool) -> DataFrame:
    """Texts by the buckets in which an asking text meets one of another class: ``bucket, block,
    band, row, class, asks, met, signature``. Asking texts are compared with those that are met.

    Of buckets that hold the same texts, that of the first band is kept. A bucket of over
    ``bucket_rows`` texts is dealt into blocks of about that size, and texts meet inside them.
    ``across`` blocks, each pair of blocks makes a block of its own, in which the first one's
    texts ask and the second one's are met, so none holds more than two. Texts of the bucket's
    largest class are linked already: they have separate blocks, which do not meet each other.
    """
    entries = texts.join(classes, "row").join(
        askers.select("row", F.lit(True).alias("asks")), "row", "left").select(
        "row", "class", F.coalesce("asks", F.lit(False)).alias("asks"),
        F.posexplode("bands").alias("band", "bucket"))
    sizes = entries.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"),
        F.max("asks").alias("asked"), F.bit_xor(F.xxhash64("row")).alias("h1"),
        F.bit_xor(F.xxhash64("row", F.lit(1))).alias("h2")).where("low != high and asked")
    sizes = sizes.groupBy("n", "h1", "h2").agg(
        F.min(F.struct("band", "bucket")).alias("first")).select(
        "first.bucket", F.ceil(F.col("n") / bucket_rows).alias("blocks"))
    entries = entries.join(sizes, "bucket")
    if across:
        counts = entries.where("blocks > 1").groupBy("bucket", "class").agg(
            F.count(F.lit(1)).alias("n"))
        blocks = lambda n: F.ceil(n / bucket_rows)
        dealt = counts.groupBy("bucket").agg(
            F.max_by("class", F.struct("n", "class")).alias("largest"),
            blocks(F.sum("n") - F.max("n")).alias("others"), blocks(F.max("n")).alias("linked"))
        linked, every = F.col("class") == F.col("largest"), F.col("others") + F.col("linked")
        own = F.when(linked, F.col("others") + F.pmod(F.xxhash64("row"), F.col("linked"))).otherwise(
            F.pmod(F.xxhash64("row"), F.col("others")))
        partners = F.sequence(F.lit(0).cast("long"), F.when(linked, F.col("others")).otherwise(every) - 1)
        first, second = F.least("own", "partner"), F.greatest("own", "partner")
        entries = entries.join(dealt, "bucket").select(
            "*", own.alias("own"), F.explode(partners).alias("partner")).withColumns({
                "block": first * every + second, "asks": F.col("own") == first,
                "met": F.col("own") == second})
    else:
        entries = entries.withColumns({
            "block": F.pmod(F.xxhash64("row"), F.col("blocks")), "met": F.lit(True)})
    return entries.join(texts.select("row", "signature"), "row").select(
        "bucket", "block", "band", "row", "class", "asks", "met", "signature")


def _each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each bucket's block, from batches sorted by bucket and block."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        if held is None or not len(held[0]):
            continue
        starts = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
        edges = [0, *starts.tolist(), *([len(held[0])] if batch is None else [])]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a + 1:
                yield [x[a:b] for x in held]
        held = [x[edges[-1]:] for x in held]


def nearest_candidates(buckets: DataFrame, least: float, most: int) -> DataFrame:
    """Each asking text's ``most`` nearest candidates in each bucket: ``row, other``, and ``more``
    if there are others."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, band, row, group, asks, met, signature in _each_bucket(batches):
            signed = np.frombuffer(b"".join(signature), np.uint32).reshape(-1, REGISTERS)
            found = []
            for i in np.flatnonzero(asks):
                at, _ = candidates_of(i, band[0], group, met, signed, least)
                found += [(row[i], row[j], len(at) > most) for j in at[:most]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["row", "other", "more"])

    return buckets.repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(
        nearest, "row long, other long, more boolean")


def links_in_buckets(buckets: DataFrame, docs: DataFrame, least: float, threshold: float) -> DataFrame:
    """Links (``a, b``) between asking texts and all their candidates, compared exactly where
    they meet. One link to each class is enough."""
    rows = buckets.select("row").distinct()
    sets = text_shingles(docs.join(small_side(rows), "row", "left_semi"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, band, row, group, asks, met, signature, shingles, weights in _each_bucket(batches):
            signed = np.frombuffer(b"".join(signature), np.uint32).reshape(-1, REGISTERS)
            found = []
            for i in np.flatnonzero(asks):
                linked = set()
                for j in candidates_of(i, band[0], group, met, signed, least)[0]:
                    if group[j] not in linked and weighted_jaccard(
                            shingles[i], weights[i], shingles[j], weights[j]) >= threshold:
                        linked.add(group[j])
                        found.append((row[i], row[j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])

    full = buckets.join(sets, "row").select(*buckets.columns, "shingles", "weights")
    return full.repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(
        link, "a long, b long")


def linked_pairs(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a, b``) whose texts have at least the threshold's exact similarity."""
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    sets = staged(text_shingles(docs.join(small_side(rows), "row", "left_semi")), "shingles")
    side = lambda k: sets.toDF(k, f"{k}_shingles", f"{k}_weights")
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            alike = [weighted_jaccard(*x) >= threshold for x in zip(
                f["a_shingles"], f["a_weights"], f["b_shingles"], f["b_weights"])]
            yield f.loc[alike, ["a", "b"]]

    return both.mapInPandas(verify, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked row: ``row, class`` with the smallest row as class.

    Each round hangs every row under the smallest row next to it, first for larger neighbours,
    then for smaller ones, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain.
    """
    edges, seen = links.select("a", "b").distinct(), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
        large = staged(large.where("a != b").distinct(), "stars")
        low = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(low, "b")
        edges = staged(small.select(F.col("m").alias("a"), "b").union(
            small.where("a != m").select("m", "a")).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("b").alias("row"), F.col("a").alias("class")).union(
        edges.select(F.col("a").alias("row"), F.col("a").alias("class"))).distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8,
                           bucket_rows: int = 4096) -> DataFrame:
    """The near-duplicate class of every row: ``row, class, is_first``.

    ``docs`` has a unique ``row`` and a ``text``. Texts with the same words in the same order
    are copies; one stands for them in the comparisons. Texts without words (or NULL) are copies
    of each other. ``class`` is a row of the class, and ``is_first`` marks its smallest row.

    Each text is first compared with its few nearest candidates, which joins most classes. Texts
    with more candidates are then compared with all that are still in other classes, so that no
    link is missed that the bands show.
    """
    signed = staged(text_signatures(docs), "signatures")
    # Stored first, so that Spark can split the join for a text that very many documents copy.
    copies = staged(signed.groupBy("key").agg(F.min("row").alias("text_row")), "firsts")
    members = staged(signed.select("row", "key").join(copies, "key").select("row", "text_row"), "copies")
    texts = staged(signed.drop("key").join(
        members.where("row = text_row").select("row"), "row", "left_semi"), "texts")
    classes = texts.select("row", F.col("row").alias("class"))
    least, links = threshold - SLACK, None

    def linked(new: DataFrame) -> DataFrame:
        nonlocal links
        new = staged(new, "links")
        if new.isEmpty():
            return classes
        links = new if links is None else links.union(new)
        return staged(texts.select("row").join(connected(links), "row", "left").select(
            "row", F.coalesce("class", "row").alias("class")), "classes")

    near = staged(nearest_candidates(_buckets(texts, classes, classes, bucket_rows, False), least, 4),
                  "candidates")
    pairs = near.select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b"))
    classes = linked(linked_pairs(docs, pairs.distinct(), threshold))
    askers = near.where("more").select("row").distinct()
    if not askers.isEmpty():
        rest = staged(_buckets(texts, classes, askers, bucket_rows, False), "buckets")
        classes = linked(links_in_buckets(rest, docs, least, threshold))
    if not texts.select(F.explode("bands").alias("bucket")).groupBy("bucket").count().where(
            F.col("count") > bucket_rows).isEmpty():
        rest = staged(_buckets(texts, classes, classes, bucket_rows, True), "buckets-across")
        classes = linked(links_in_buckets(rest, docs, least, threshold))
    found = members.join(classes.withColumnRenamed("row", "text_row"), "text_row")
    return found.select("row", "class", (F.col("row") == F.col("class")).alias("is_first"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a unique ``row`` for each."""
    return staged(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, all columns kept."""
    rows = numbered(docs.select(F.struct("*").alias("doc")))
    classes = near_duplicate_classes(rows.select("row", F.col("doc.text").alias("text")), threshold)
    dropped = staged(classes.where(~F.col("is_first")).select("row"), "dropped")
    return rows.join(small_side(dropped), "row", "left_anti").select("doc.*")
