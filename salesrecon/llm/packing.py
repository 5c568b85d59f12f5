"""Packing documents into training sequences, with a proof of how few sequences suffice.

Documents are encoded and cut into pieces no longer than a sequence. Pieces are dealt into
groups that each fit one task, and every group is packed by best-fit decreasing. Dual-feasible
functions give a lower bound on the number of sequences that a group needs. A group that meets
its bound is certified and keeps its sequences, except one that is more than half empty. The
others have a gap: they give the pieces of their unfilled sequences into a pool, which is dealt
anew and packed again, until one group is left.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import staged
from salesrecon.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, row long, " \
         "sequence long, offset long, certified boolean, room long"
#: Ids handed to Spark at once, in bytes; an Arrow column holds 2 GB at most.
BATCH_BYTES = 16 << 20


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``size`` ids.

    ``ids`` holds a piece's ids as little-endian 32-bit integers.

    Only documents longer than ``size`` are cut; all their pieces but the first have exactly
    ``size`` ids. A NULL text is an empty document: one piece holding ``end_id``.
    """

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                edges = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    own = ids[4 * a:4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(own), own))
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def least_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences of ``size`` that hold pieces of these lengths.

    The largest of the total length and the classic dual-feasible functions: for a threshold
    t up to half a sequence, pieces over ``size - t`` count as whole sequences, pieces under t
    as nothing, and the others as they are.
    """
    counts = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    total = np.cumsum(counts * np.arange(size + 1))
    number = np.cumsum(counts)
    t = np.arange(0, size // 2 + 1)
    whole = number[size] - number[size - t]
    middle = total[size - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    return int(np.max(whole + -(-middle // size)))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's free room."""
    order = np.argsort(-lengths, kind="stable")
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # the distinct rooms of open sequences, ascending
    open_by_room: dict[int, list[int]] = {}
    free: list[int] = []
    for i in order.tolist():
        n = int(lengths[i])
        k = bisect_left(rooms, n)
        if k == len(rooms):
            s, room = len(free), size
            free.append(size)
        else:
            room = rooms[k]
            s = open_by_room[room].pop()
            if not open_by_room[room]:
                del rooms[k]
        where[i], offset[i] = s, size - room
        free[s] = rest = room - n
        if rest:
            own = open_by_room.setdefault(rest, [])
            if not own:
                insort(rooms, rest)
            own.append(s)
    return where, offset, np.array(free, np.int64)


def _pack_groups(pieces: DataFrame, groups: int, size: int, turn: int) -> DataFrame:
    """Deal pieces evenly into ``groups`` and pack each; certified when it meets its bound.

    A sequence's number is made of the turn (up to 7), its group and its place there, so no two
    sequences share one. That leaves room for 2**35 groups of 2**25 sequences.
    """

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", kind="stable").reset_index(drop=True)
        lengths = frame["length"].to_numpy(np.int64)
        where, offset, free = best_fit(lengths, size)
        frame["sequence"] = (turn << 60) + (int(key[0]) << 25) + where
        frame["offset"] = offset
        frame["certified"] = len(free) == least_sequences(lengths, size)
        frame["room"] = free[where]
        return frame[[c.split()[0] for c in PACKED.split(", ")]]

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", F.lit(f"round{turn}")), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
                   group_pieces: int = 200_000, max_rounds: int = 8) -> DataFrame:
    """Pack every document into sequences of at most ``size`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, ids``. A sequence is the ids of its pieces in the order of ``offset``. The ids are
    stored once and move once, when they join their places at the end. Only ``doc_id`` and ``text`` of
    ``docs`` are read. ``group_pieces`` is the number of pieces that one task packs, about 50 bytes
    each. Repeated rows are packed as documents of their own. Each exchange packs only pieces
    of unfilled sequences, and each has at most half as many groups as the one before it, so
    the last one packs what is left in one go if it fits ``group_pieces``.
    """
    stored = staged(token_pieces(docs, tokenizer, end_id, size)
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")
    pieces = stored.drop("ids")
    full = pieces.where(F.col("length") == size).select(
        "*", (-1 - F.col("row")).alias("sequence"), F.lit(0).cast("long")
        .alias("offset"))
    columns = full.columns
    rest, kept = pieces.where(F.col("length") < size), [full]
    groups = 0
    for k in range(max_rounds):
        needed = -(-rest.count() // group_pieces)
        groups = max(needed, 1) if k == 0 else max(needed, groups // 2, 1)
        packed = staged(_pack_groups(rest, groups, size, k), f"round{k}")
        closed = (F.col("room") == 0) | F.col("certified") & (F.col("room") <= size // 2)
        if groups == 1 or k == max_rounds - 1 or packed.where(~closed).isEmpty():
            kept.append(packed.select(columns))
            break
        kept.append(packed.where(closed).select(columns))
        rest = packed.where(~closed).select(pieces.columns)
    result = kept[0]
    for part in kept[1:]:
        result = result.unionByName(part)
    places = result.select("row", "doc_id", "piece", "start", "length", "ids_crc32",
                           F.col("sequence").alias("sequence_id"), "offset")
    # Merged at every size: a plan that changes with the number of pieces would be hard to budget.
    return stored.select("row", "ids").join(places.hint("merge"), "row").select(
        *places.columns[1:], "ids")
