"""Runs of words that repeat with a fixed period, and texts without the repetitions.

A text is split wherever a word occurs too rarely to be part of a run, and each segment again by
its own counts until nothing changes. Most texts are used up by then. The segments that are left are
compared with themselves at each lag. Each text is handled on its own, so nothing is shuffled.
"""

from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
#: Text handed to Spark at once, in bytes; an Arrow column holds 2 GB at most.
BATCH_BYTES = 16 << 20


def dense_segments(words: np.ndarray, min_length: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """Longest stretches ``start, end`` in which every word occurs ``min_periods`` times or more.

    A run holds each of its words that often, so it lies within one of them.
    """
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < min_length:
            continue
        _, own, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[own] < min_periods)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate(([-1], rare, [end - start]))
        for k in np.flatnonzero(np.diff(edges) > min_length):
            todo.append((start + int(edges[k]) + 1, start + int(edges[k + 1])))


def lag_scan(words: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Runs ``start, length, period`` of one segment.

    At lag q a run is a stretch of equal words at least ``need`` long, which holds a whole block
    of half that size. So only blocks are compared, by sums that identify their words, and what
    agrees is extended word by word. A block inside a run whose period divides q belongs to it.
    """
    n, plain = len(words), words.tolist()
    powers = np.ones(n + 1, np.uint64)
    powers[1:] = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    sums[1:] = np.cumsum((words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F) * powers[:n])
    found: dict[int, tuple[list[int], list[int]]] = {}  # period: starts and ends, ascending
    for q in range(1, n // min_periods + 1):
        need = max(min_length, min_periods * q) - q
        block = (need + 1) // 2
        at = np.arange(0, n - q - block + 1, block)
        same = (sums[at + block] - sums[at]) * powers[q] == sums[at + q + block] - sums[at + q]
        done, shorter = 0, [found[p] for p in found if q % p == 0]
        for i in at[same].tolist():
            if i < done:
                continue
            if any((k := bisect_right(starts, i)) and i + q <= ends[k - 1] for starts, ends in shorter):
                continue
            a, b = i, i
            while a > 0 and plain[a - 1] == plain[a - 1 + q]:
                a -= 1
            while b + q < n and plain[b] == plain[b + q]:
                b += 1
            done = b
            if b - a >= need:
                starts, ends = found.setdefault(q, ([], []))
                starts.append(a)
                ends.append(b + q)
    return [(a, b - a, q) for q, (starts, ends) in found.items() for a, b in zip(starts, ends)]


def find_runs(words: list[bytes], min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """All runs ``start, length, period`` of a text, by start, then period."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    return sorted((a + start, length, q) for a, b in dense_segments(ids, min_length, min_periods)
                  for start, length, q in lag_scan(ids[a:b], min_length, min_periods))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that repeat a run's first period, joined by single spaces."""
    kept, done = [], 0
    for start, length, q in sorted(runs, key=lambda r: r[0] + r[2]):
        kept += words[done:start + q]
        done = max(done, start + length)
    return b" ".join(kept + words[done:])


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``docs`` with their periodic runs, and the text without the repetitions.

    Words are what ASCII white space parts; a NULL text has none. A run is a stretch of words with
    smallest period q, at least ``min_length`` and ``min_periods`` times q long (at least 2 periods),
    that its neighbours do not continue. ``runs`` lists ``start, length, period`` by start, then
    period. ``strongest`` is the run with the most periods (ties: first start, then shortest
    period), NULL without runs. ``text`` loses each word that stands behind the first q words of a
    run; the others are joined by single spaces. These two columns replace columns of that name,
    all others are kept, and repeated rows give the same.
    """
    others = [c for c in docs.columns if c not in ("text", "runs", "strongest")]
    kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    named = lambda run: dict(zip(("start", "length", "period"), run))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, columns = 0, 0, ([], [], [])
            for k, text in enumerate(batch.column("text"), 1):
                words = (text.as_py() or b"").split()
                runs = find_runs(words, min_length, min_periods)
                best = min(runs, key=lambda r: (Fraction(-r[1], r[2]), r[0], r[2])) if runs else None
                columns[0].append(_collapsed(words, runs))
                columns[1].append([named(r) for r in runs])
                columns[2].append(best and named(best))
                held += len(columns[0][-1])
                if held >= BATCH_BYTES or k == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc").slice(first, k - first), pa.array(columns[0], pa.binary()),
                         pa.array(columns[1], pa.list_(kind)), pa.array(columns[2], kind)],
                        ["doc", "text", "runs", "strongest"])
                    first, held, columns = k, 0, ([], [], [])

    doc = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("doc"), F.col("text").cast("binary"))
    found = doc.mapInArrow(collapse, StructType([doc.schema["doc"]]).add("text", BinaryType())
                           .add("runs", ArrayType(RUN)).add("strongest", RUN))
    return found.select(*[F.col("text").cast("string") if c == "text" else F.col("doc")[c].alias(c)
                          for c in docs.columns if c in (*others, "text")], "runs", "strongest")
