"""Benchmark leaks, near duplicates and nearest vectors against comparing everything."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesrecon.llm.decontaminate import benchmark_leaks, without_leaks
from salesrecon.llm.near_duplicates import (
    _buckets, connected, near_duplicate_classes, numbered, without_near_duplicates)
from salesrecon.llm.neighbours import nearest_vectors
from tests.llm.conftest import DOCS

GAP = re.compile(r"[\x00-\x2f\x3a-\x60\x7b-\xbf\u2000-\u206f\u3000-\u303f]+")


def words(text):
    return [w for w in GAP.split((text or "").lower()) if w]


def shingles(w):
    return [" ".join(w[i:i + 5]) for i in range(max(len(w) - 4, 1))]


def made_up_text(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def leaks_by_hand(docs, items):
    found = set()
    for doc_id, text in docs:
        d = words(text)
        for item_id, item in items:
            q = words(item)
            if not q or not d:
                continue
            a = set(shingles(q))
            for i in range(max(len(d) - len(q), 0) + 1):
                b = set(shingles(d[i:i + len(q)]))
                size = lambda s: sum(map(len, s))
                if size(a & b) / size(a | b) >= 0.8:
                    found.add((doc_id, item_id))
    return found


def test_leaks_equal_comparing_every_window(spark):
    rng = random.Random(1)
    items = [(k, " ".join(made_up_text(rng, rng.randrange(15, 60)))) for k in range(25)]
    items += [(90, "one two"), (91, ""), (92, None), (93, items[0][1].upper())]
    docs = []
    for k in range(150):
        text = made_up_text(rng, rng.randrange(0, 200))
        if k % 2:
            own = words(items[rng.randrange(25)][1])
            for _ in range(k % 3):
                own[rng.choice([0, 1, len(own) - 1, rng.randrange(len(own))])] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = own
        docs.append((k, ", ".join(text)))
    docs += [(200, None), (201, "say one two three"), (202, items[3][1]), (202, items[3][1]), (None, items[4][1])]
    d, b = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_leaks(d, b)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == leaks_by_hand(docs, items)
    leaked = {k for k, _ in leaks_by_hand(docs, items)}
    extra = d.withColumn("text_hash", F.lit(1)).withColumn("item_id", F.lit("x"))
    clean = without_leaks(extra, b)
    assert clean.columns == extra.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(k for k, _ in docs if k not in leaked)
    assert benchmark_leaks(d.limit(0), b).count() == benchmark_leaks(d, b.limit(0)).count() == 0


def classes_by_hand(rows, threshold=0.8):
    """Classes from comparing every pair of texts."""
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append(Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))))
    at = list(range(len(rows)))

    def top(i):
        while at[i] != i:
            i = at[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = sum((sets[i] & sets[j]).values())
            if shared / (sum(sets[i].values()) + sum(sets[j].values()) - shared) >= threshold:
                at[top(i)] = top(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(rows[i][0])
    return sorted(sorted(g) for g in groups.values())


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_classes_equal_comparing_every_pair(spark, bucket_rows):
    rng = random.Random(2)
    docs = [(0, None), (1, ""), (2, "!"), (3, "one two"), (4, "One, two"), (5, "one two three four")]
    for base in range(12):
        text = made_up_text(rng, rng.randrange(40, 300))
        for copy in range(rng.choice([1, 2, 5, 40])):
            own = list(text)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"edit{copy}"
            docs.append((len(docs), " ".join(own)))
    rows = spark.createDataFrame(docs, DOCS).withColumnRenamed("doc_id", "row")
    got = {}
    for r in near_duplicate_classes(rows, bucket_rows=bucket_rows).collect():
        got.setdefault(r["class"], []).append(r.row)
        assert r.is_first == (r.row == r["class"])
    assert sorted(sorted(g) for g in got.values()) == classes_by_hand(docs)
    assert all(k == min(g) for k, g in got.items())


@pytest.mark.parametrize("linked", [0, 150])
def test_large_buckets_meet_in_pairs_of_blocks(spark, linked):
    n, bucket_rows = 300, 20
    texts = spark.range(n).select(F.col("id").alias("row"), F.array(F.lit(7).cast("long")).alias("bands"),
                                  F.lit(b"").alias("signature"))
    classes = texts.select("row", F.when(F.col("row") < linked, 0).otherwise(F.col("row")).alias("class"))
    blocks = {}
    for r in _buckets(texts, classes, classes, bucket_rows, True).collect():
        blocks.setdefault(r.block, []).append(r)
    assert max(map(len, blocks.values())) <= 4 * bucket_rows  # two blocks, unevenly dealt
    met = Counter(frozenset((a.row, b.row)) for own in blocks.values() for a in own if a.asks
                  for b in own if b.met and a["class"] != b["class"])
    assert met.keys() == {frozenset((a, b)) for a in range(n) for b in range(max(a + 1, linked), n)}
    # Inside a block both texts ask; pairs across blocks meet once.
    assert max(met.values()) <= 2


def test_stored_documents_keep_one_of_each_class(documents):
    rows = documents.select("doc_id", "text").collect()
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert all(len(ids & set(g)) == 1 for g in classes_by_hand(rows))


def test_an_input_column_named_row_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 70), (2, "a b c d e f", 70), (3, "g", 90)], DOCS + ", row long")
    assert sorted(r["row"] for r in without_near_duplicates(docs).collect()) == [70, 90]


def test_no_documents_no_classes(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_classes(numbered(none)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected(links.union(spark.createDataFrame([(900, 901)], "a long, b long"))).collect()
    assert sorted(got) == sorted([(k, 0) for k in range(201)] + [(900, 900), (901, 900)])


def nearest_by_hand(rows, queries, k=5):
    ids = np.array([i for i, _ in rows])
    v = np.array([x for _, x in rows], np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    out = {}
    for q in queries:
        s = v @ v[list(ids).index(q)]
        out[q] = [int(ids[i]) for i in np.lexsort((ids, -s.round(12))) if ids[i] != q][:k]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall_of_nearest_vectors(spark, data_dir, folder):
    vectors = spark.read.parquet(str(data_dir / folder / "embeddings.parquet"))
    got = {}
    for r in sorted(nearest_vectors(vectors, F.col("vec_id") % 50 == 0, block_rows=700).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(got[r.query_id])
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    wanted = nearest_by_hand(rows, [i for i, _ in rows if i % 50 == 0])
    hits = sum(len(set(got[q]) & set(w)) for q, w in wanted.items())
    assert got.keys() == wanted.keys() and hits >= 0.95 * 5 * len(wanted)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(50, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (7, [1.0, 1.0]), (4, [0.0, 0.0]),
            (5, None), (6, [nan, 1.0]), (8, [inf, 0.0]), (9, [None, 1.0]), (None, [1.0, 0.0]), (10, []),
            (100, [0.0, 0.0])]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = sorted(nearest_vectors(v, F.col("vec_id") % 50 == 0).collect())
    assert [tuple(r)[:3] for r in got] == [(50, 1, 2), (50, 2, 3), (50, 3, 7)]
    assert got[0].score == 1.0
    assert nearest_vectors(v.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("n", [2, 6, 8, 203])
def test_every_query_gets_five_or_all(spark, n):
    # Tight clusters on opposite sides: the queries' own cluster is smaller than five.
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(2, 64))
    rows = [(k, (centres[int(k % 50 != 0 and k > 2)] + 0.01 * rng.normal(size=64)).tolist()) for k in range(n)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block_rows in (3 if n < 10 else 50, 10_000):
        got = {}
        for r in nearest_vectors(vectors, F.col("vec_id") % 50 == 0, block_rows=block_rows).collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert got.keys() == {k for k in range(n) if k % 50 == 0}
        assert all(len(set(found) - {q}) == min(5, n - 1) for q, found in got.items())
