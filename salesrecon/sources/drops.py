"""Monthly CSV exports delivered as files.

A drop is one ``yyyy-MM.csv`` file in the folder ``incoming/<book>/``. Spark's CSV source
numbers no records and refuses Windows-1252, so each file is decoded and split into records
by one small Python function per file inside ``mapInPandas``: the work is spread over the
cluster by file, and everything after it is Spark SQL.
"""

import csv
import io
import itertools
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The per-file functions below run in executor Python workers. Shipping them by value means
# the workers need only the standard library and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A drop's name names its month.
DROP_NAME = r"^(\d{4}-\d{2})\.csv$"

# Records that a task hands to Spark at a time.
CHUNK_RECORDS = 5000

_PARSED_SCHEMA = (
    "path string, encoding string, chars long, csv_error string, n_records int, "
    "record_no int, cells array<string>"
)
_ENCODING_SCHEMA = "path string, encoding string, chars long"


def decode_drop(data: bytes) -> tuple[str | None, str | None]:
    """``(encoding, text)`` of a file's bytes, or ``(None, None)`` when undecodable.

    UTF-8 comes first, with a leading byte-order mark allowed and dropped; otherwise
    Windows-1252, where bytes 0x81, 0x8D, 0x8F, 0x90 and 0x9D do not map. The text is not
    case-folded or normalized.
    """
    try:
        text = data.decode("utf-8")
        return "utf-8", text[1:] if text.startswith("\ufeff") else text
    except UnicodeDecodeError:
        pass
    try:
        return "cp1252", data.decode("cp1252")
    except UnicodeDecodeError:
        return None, None


def split_records(text: str) -> Iterator[list[str]]:
    """CSV records: comma separated, double-quote quoting, quoted line breaks kept inside a
    record, LF or CRLF line ends. A blank line is a record with no fields. A field may be as
    long as the file; the limit is lifted here because this runs in the worker's process."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""))


def _file_rows(path: str, content: bytes | None) -> Iterator[tuple]:
    """A file's status row and then its records, in the columns of the parsed schema. The
    records are read twice, first to count them, so that none has to be kept."""
    encoding, text = decode_drop(bytes(content) if content is not None else b"")
    if text is None:
        yield path, None, None, None, None, None, None
        return
    try:
        n_records = sum(1 for _ in split_records(text))
    except csv.Error as error:
        yield path, encoding, len(text), str(error), None, None, None
        return
    yield path, encoding, len(text), None, n_records, None, None
    for number, record in enumerate(split_records(text), start=1):
        yield path, encoding, len(text), None, n_records, number, record


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in _PARSED_SCHEMA.split(", ")]
    rows = (row for files in batches for path, content in zip(files["path"], files["content"])
            for row in _file_rows(path, content))
    while chunk := list(itertools.islice(rows, CHUNK_RECORDS)):
        yield pd.DataFrame(chunk, columns=names)


def _book(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)


def _file(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _csv_only(drop_files: DataFrame) -> DataFrame:
    return drop_files.where(F.col("path").endswith(".csv"))


def csv_files(drop_files: DataFrame) -> DataFrame:
    """The ``.csv`` drops with their ``book`` and ``source``, the file name."""
    return _csv_only(drop_files).select(
        "*", _book(F.col("path")).alias("book"), _file(F.col("path")).alias("source"))


def drop_records(drop_files: DataFrame) -> DataFrame:
    """Decode and split every ``.csv`` drop; other files are not drops.

    Returns one status row per file (``record_no`` NULL) plus one row per CSV record, all
    carrying the file's ``book, file, month, encoding, chars, csv_error, n_records``.
    ``encoding`` is NULL for undecodable files and ``csv_error`` is set for unparsable ones.
    ``month`` is NULL unless the name is ``yyyy-MM.csv``.
    """
    parsed = _csv_only(drop_files).select("path", "content").mapInPandas(
        _parse_files, _PARSED_SCHEMA
    )
    return parsed.select(
        _book(F.col("path")).alias("book"),
        _file(F.col("path")).alias("file"),
        F.when(_file(F.col("path")).rlike(DROP_NAME), F.regexp_extract(
            _file(F.col("path")), DROP_NAME, 1
        )).alias("month"),
        "path",
        "encoding",
        "chars",
        "csv_error",
        "n_records",
        "record_no",
        "cells",
    )


def csv_drop_scan(drop_files: DataFrame) -> DataFrame:
    """One row per record of every decodable, parsable ``.csv`` drop, header and blank
    records included: ``book, file, month, record_no, cells``. Zero-byte files give no
    rows."""
    return drop_records(drop_files).where(F.col("record_no").isNotNull()).select(
        "book", "file", "month", "record_no", "cells"
    )


def _encode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        rows = []
        for path, content in zip(files["path"], files["content"]):
            encoding, text = decode_drop(bytes(content) if content is not None else b"")
            rows.append((path, encoding, None if text is None else len(text)))
        yield pd.DataFrame(rows, columns=["path", "encoding", "chars"])


def drop_encodings(drop_files: DataFrame) -> DataFrame:
    """Each ``.csv`` drop's encoding: ``path, encoding, ok, chars``.

    ``encoding`` is ``utf-8`` or ``cp1252``; NULL with ``ok`` false when neither decodes.
    ``chars`` counts decoded characters without the byte-order mark.
    """
    return (
        _csv_only(drop_files)
        .select("path", "content")
        .mapInPandas(_encode_files, _ENCODING_SCHEMA)
        .select("path", "encoding", F.col("encoding").isNotNull().alias("ok"), "chars")
    )


def latest_files(drop_files: DataFrame, resent: DataFrame | None = None) -> DataFrame:
    """Of all files with one path, the one modified last; on a tie, the one in ``resent``.

    Only paths, times and hashes are shuffled to find it. Equal copies may all stay: validation
    reads their rows once.
    """
    files = drop_files.withColumn("resent", F.lit(False))
    if resent is not None:
        files = files.unionByName(resent.withColumn("resent", F.lit(True)))
    files = files.withColumn("copy", F.struct("modified_at", "resent", F.xxhash64("content").alias("hash")))
    last = files.groupBy("path").agg(F.max("copy").alias("last"))
    return files.join(last, "path").where(F.col("copy").eqNullSafe(F.col("last"))).select(
        *drop_files.columns)


def drop_sources(drop_files: DataFrame) -> DataFrame:
    """``book, source, month, modified_at`` of every ``.csv`` drop; ``month`` is NULL unless the
    name is ``yyyy-MM.csv``."""
    name = _file(F.col("path"))
    return _csv_only(drop_files).select(
        _book(F.col("path")).alias("book"), name.alias("source"),
        F.when(name.rlike(DROP_NAME), F.regexp_extract(name, DROP_NAME, 1)).alias("month"),
        "modified_at").distinct()


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Export files under ``folder`` (for example ``.../incoming``) as drop rows.

    Uses Spark's binary file source; ``path`` keeps the last two parts, ``<book>/<name>``,
    below ``incoming/`` so books are named by their folder.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.concat(F.lit("incoming/"), F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)).alias(
            "path"
        ),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )
