"""Shards follow the key law, and slots have no gaps."""

import struct
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from salesrecon.llm.queries import document_shards
from salesrecon.llm.shards import jump_hash, shard_documents
from tests.llm.conftest import DOCS


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    for n in (1, 7, 63, 64, 65, 300):
        rows = keys.select(jump_hash(F.col("id"), n).alias("a"), jump_hash(F.col("id"), n + 1).alias("b")).collect()
        assert all(0 <= r.a.shard < n for r in rows)
        assert all(r.a.grown_shard == r.b.shard for r in rows)
        assert all(r.b.shard in (r.a.shard, n) for r in rows)
        moved = sum(r.a.shard != r.b.shard for r in rows)
        assert abs(moved - len(rows) / (n + 1)) < 5 * (len(rows) / (n + 1)) ** 0.5 + 1
        largest = max(Counter(r.a.shard for r in rows).values())
        assert largest < len(rows) / n + 6 * (len(rows) / n) ** 0.5 + 1


def shard_by_hand(key, shards):
    """Jump consistent hashing in plain Python, with XXH64 of key and bucket as random numbers."""
    shard, to = -1, 0
    while to < shards:
        shard = to
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        r = ((xxhash.xxh64_intdigest(struct.pack("<q", shard), seed) >> 11) + 1) / 2**53
        to = min(int((shard + 1) / r), 2**40)
    return shard


def test_shards_equal_a_plain_version(spark):
    for n in (1, 24, 200):
        rows = spark.range(-500, 1500).select("id", jump_hash(F.col("id"), n).alias("to")).collect()
        assert [r.to.shard for r in rows] == [shard_by_hand(r.id, n) for r in rows]


def test_documents_stay_whole_and_slots_have_no_gaps(documents):
    got = shard_documents(documents, 24)
    assert got.columns == documents.columns + ["shard", "slot", "grown_shard"]
    rows = got.collect()
    assert Counter(tuple(r)[:-3] for r in rows) == Counter(map(tuple, documents.collect()))
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_sizes_and_checksums(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "key")


def test_null_and_repeated_keys_share_a_shard(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None), (5, ""), (5, "")], DOCS)
    clash = docs.withColumn("shard", F.lit("old")).withColumn("part", F.lit(1)).withColumn("a.b", F.lit(2))
    got = shard_documents(clash, 24)
    assert got.columns == ["doc_id", "text", "part", "a.b", "shard", "slot", "grown_shard"]
    rows = got.collect()
    by_key = {k: [r for r in rows if r.doc_id == k] for k in (None, 5)}
    for own in by_key.values():
        assert len({r.shard for r in own}) == 1
        assert len({r.slot for r in own}) == 2
        assert all((r.part, r["a.b"]) == (1, 2) for r in own)
    assert shard_documents(docs.limit(0), 24).count() == 0
