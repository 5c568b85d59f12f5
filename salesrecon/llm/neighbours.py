"""Nearest neighbours of embeddings by multi-index hashing.

Vectors become binary codes: a learned rotation turns their principal components so that the
signs lose as little as possible, and each sign is a bit. A code is split into bytes, and each
byte has an index of its own. Codes within ``8 * (radius + 1) - 1`` bits of a 64-bit query
differ by at most ``radius`` bits in some byte, so probing every byte's index for all values
that near retrieves every one of them. The retrieved vectors are ranked by their exact cosine.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import staged

MAX_BITS = 64


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection of unit vectors whose signs are their codes (iterative
    quantization)."""
    centre = sample.mean(axis=0)
    moved = sample - centre
    _, _, axes = np.linalg.svd(moved, full_matrices=False)
    axes = axes[:MAX_BITS].T
    flat = moved @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = u @ v
    return centre, axes @ turn


def codes(unit: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One row of code bytes for each unit vector."""
    return np.packbits((unit - centre) @ projection > 0, axis=1)


def search_block(queries: pd.DataFrame, block: pd.DataFrame, centre: np.ndarray,
                 projection: np.ndarray, radius: int, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of one block: ``query_id, vec_id, score``.

    A query that retrieves fewer than ``k`` is probed with ever larger radii, until it has ``k`` or all
    of the block.
    """
    rows = lambda f: np.stack(f["vector"].to_numpy()).astype(np.float64)
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(block):
        vectors, asked = rows(block), rows(queries)
        ids = block["vec_id"].to_numpy()
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        code = codes(vectors / lengths[:, None], centre, projection)
        order = np.argsort(code, axis=0, kind="stable")
        starts = [np.searchsorted(code[order[:, b], b], np.arange(257)) for b in range(code.shape[1])]
        near = [np.array([x for x in range(256) if x.bit_count() <= r]) for r in range(9)]
        for query_id, q in zip(queries["vec_id"], asked):
            length = np.sqrt((q * q).sum())
            own, others = codes(q[None] / length, centre, projection)[0], ids != query_id
            for values in near[radius:]:
                hit = np.zeros(len(ids), bool)
                for b, byte in enumerate(own):
                    for value in values ^ int(byte):
                        hit[order[starts[b][value]:starts[b][value + 1], b]] = True
                at = np.flatnonzero(hit & others)
                if len(at) >= min(k, others.sum()):
                    break
            score = (vectors[at] * q).sum(axis=1) / (lengths[at] * length)
            best = np.lexsort((ids[at], -score))[:k]
            found["query_id"] += [query_id] * len(best)
            found["vec_id"] += ids[at][best].tolist()
            found["score"] += score[best].tolist()
    return pd.DataFrame(found)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, radius: int = 2,
                    sample_rows: int = 10_000, block_rows: int = 10_000,
                    query_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine: ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows to search for.
    Rows with a NULL id, and vectors that are NULL, zero, or hold a NULL or non-finite component
    take no part, nor do those of another length than most vectors have. A row is no neighbour of
    a query with the same ``vec_id``. Other columns are ignored.

    The rotation is learned from at most ``sample_rows`` vectors; every vector is indexed. The
    vectors are dealt into blocks by a hash, each with its index, and batches of queries visit
    every block, so a value that many vectors share is spread over all blocks. Each block gives
    every query ``k`` vectors or all it has, so a query has fewer than ``k`` only if there are no more.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = vectors.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    ).select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    good = staged(good, "vectors")
    sizes = good.groupBy(F.size("vector").alias("n"), "asks").count().collect()
    if not sizes:
        return good.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score"))
    by_length = {}
    for r in sizes:
        by_length[r["n"]] = by_length.get(r["n"], 0) + r["count"]
    length = max(by_length, key=lambda n: (by_length[n], n))
    good = good.where(F.size("vector") == length)
    n_queries = sum(r["count"] for r in sizes if r["asks"] and r["n"] == length)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
    unit = np.stack(sample["vector"].to_numpy())
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    centre, projection = learn_rotation(unit)
    blocks, batches = -(-by_length[length] // block_rows), max(1, -(-n_queries // query_rows))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = good.select("vec_id", "vector", own(blocks).alias("block"), each(batches).alias("batch"))
    asked = good.where("asks").select("vec_id", "vector", own(batches).alias("batch"),
                                      each(blocks).alias("block"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return search_block(queries, block, centre, projection, radius, k)

    found = asked.groupBy("block", "batch").cogroup(index.groupBy("block", "batch")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("s"), "vec_id", "score"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select(
        "query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score")
