"""Token ids stored as shuffled planes: compact, and readable chunk by chunk.

A document's ids follow each other without gaps, documents in ``doc_id`` order. They are cut
into chunks of a fixed number of ids. A chunk is transposed, so that the first plane holds the
lowest byte (or bit) of every id, the next plane the next, and so on. Planes of high bytes are
almost constant and compress to nearly nothing. Each plane is compressed with zstandard.

Chunks are stored in segments, one Parquet row each: whole documents of about
``SEGMENT_IDS`` ids, the ids and lengths of the documents, the planes' bytes, and the chunk
index, which gives each chunk's number of ids and the size of each of its planes. A segment is
read on its own, a chunk without unpacking those before it.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrecon.llm.tokens import encoder

CHUNK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
SEGMENT = (
    "part int, segment int, part_start long, n_ids long, doc_ids array<long>, "
    "doc_lengths array<long>, chunks array<struct<n_ids: int, plane_sizes: array<int>>>, "
    "planes binary"
)


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """An array of unsigned 32-bit ids as 4 byte planes or 32 bit planes, lowest first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [octets[:, k].tobytes() for k in range(4)]
    flags = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(flags[:, k], bitorder="little").tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`to_planes` took apart."""
    if len(planes) == 4:
        octets = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        flags = [np.unpackbits(np.frombuffer(p, np.uint8), count=n_ids, bitorder="little")
                 for p in planes]
        octets = np.packbits(np.stack(flags, axis=1), axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").reshape(-1)


def pack_chunks(ids: np.ndarray, bits: bool, level: int = 3) -> tuple[list[dict], bytes]:
    """Chunk index and compressed planes of a segment's ids."""
    import zstandard

    press = zstandard.ZstdCompressor(level=level)
    index, body = [], []
    for at in range(0, len(ids), CHUNK_IDS):
        chunk = ids[at:at + CHUNK_IDS]
        planes = [press.compress(p) for p in to_planes(chunk, bits)]
        index.append({"n_ids": len(chunk), "plane_sizes": [len(p) for p in planes]})
        body += planes
    return index, b"".join(body)


def read_chunk(index: list[dict], body: bytes, number: int) -> np.ndarray:
    """The ids of one chunk of a segment, found by the chunk index."""
    import zstandard

    at = sum(sum(c["plane_sizes"]) for c in index[:number])
    planes, unpack = [], zstandard.ZstdDecompressor()
    for size in index[number]["plane_sizes"]:
        planes.append(unpack.decompress(body[at:at + size]))
        at += size
    return from_planes(planes, index[number]["n_ids"])


def write_token_planes(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       bits: bool = False) -> None:
    """Encode every text, append ``end_id`` to each, and store the ids at ``path``.

    Documents are stored in ascending ``doc_id`` order, NULL first; rows with the same
    ``doc_id`` follow in the order of their texts, NULL texts first. A NULL text is an empty
    document. An empty table gives no segments. Only ``doc_id`` and ``text`` are read.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()),
            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_lengths", pa.list_(pa.int64())),
            ("chunks", pa.list_(pa.struct([("n_ids", pa.int32()),
                                           ("plane_sizes", pa.list_(pa.int32()))]))),
            ("planes", pa.binary())])
        part, number, start = TaskContext.get().partitionId(), 0, 0
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        doc_ids, lengths, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            chunks, planes = pack_chunks(np.frombuffer(b"".join(held), "<u4"), bits)
            row = {"part": part, "segment": number, "part_start": start, "n_ids": size,
                   "doc_ids": doc_ids, "doc_lengths": lengths, "chunks": chunks,
                   "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = encode(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                held.append(ids)
                size += lengths[-1]
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, start = number + 1, start + size
                    doc_ids, lengths, held, size = [], [], [], 0
        if doc_ids:
            yield segment()

    # Texts are ordered by a hash, as Spark samples what it ranges by on the driver.
    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, SEGMENT).write.parquet(path))


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids stored before it), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers) and ``ids`` (those
    bytes). Segments are read independently of each other."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = b"".join(read_chunk(row["chunks"], row["planes"], k).tobytes()
                               for k in range(len(row["chunks"])))
                ends = np.cumsum([0, *row["doc_lengths"]])
                own = [ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["base"] + row["part_start"] + ends[:-1], pa.int64()),
                    pa.array(row["doc_lengths"], pa.int64()),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    stored = spark.read.schema(SEGMENT).parquet(path)
    # One row for each part that wrote: their number is that of the writing tasks.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(bases), "part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
