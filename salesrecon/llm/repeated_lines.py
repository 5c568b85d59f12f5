"""Dropping boilerplate: lines that stand in many documents.

Lines are compared by their key: white space stripped at both ends and A to Z lower-cased. A key
travels as a 128-bit hash. Counting the documents of each key combines before the shuffle, and
the few keys over the threshold are stored before they meet the lines, so that Spark broadcasts
them while they are small and otherwise splits a line that stands in very many documents over
several tasks.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import staged

SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order; a NULL or empty text is one empty line."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(SPACE)))


def _hashes(name: str, *values: Column) -> list[Column]:
    """Two independent 64-bit hashes of the values, as ``<name>1`` and ``<name>2``."""
    return [F.xxhash64(F.lit(k), *values).alias(f"{name}{k}") for k in (1, 2)]


def repeated_keys(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """Hashes ``key1, key2`` of the line keys of at least ``min_chars`` characters that stand in
    at least ``min_documents`` documents. Every row counts as a document of its own."""
    keys = docs.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(*_hashes("key", F.col("key"))).groupBy(
        "key1", "key2").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_documents).select("key1", "key2")


def without_repeated_lines(docs: DataFrame, min_documents: int = 10,
                           min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_documents`` documents.

    Keys shorter than ``min_chars`` characters never count, so empty lines stay. The other lines
    keep their order and are joined by a line break; a text that loses all lines becomes empty,
    and so does a NULL text. ``n_lines`` (before dropping) and ``n_dropped`` are added and replace
    columns of that name. All other columns are kept. Repeated rows lose the same lines.
    """
    repeated = staged(repeated_keys(docs, min_documents, min_chars), "repeated-lines")
    row = _hashes("row", F.col("doc_id"), F.col("text"))
    lines = docs.select(*row, F.posexplode(line_keys(F.col("text"))).alias("at", "key")).where(
        F.length("key") >= min_chars).select("row1", "row2", "at", *_hashes("key", F.col("key")))
    dropped = lines.join(repeated, ["key1", "key2"]).groupBy("row1", "row2").agg(
        F.collect_set("at").alias("dropped"))
    # The lines are split below the join and put together above it, so each text is split once.
    split = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), *row,
                        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    joined = split.join(dropped, ["row1", "row2"], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get(F.col("lines"), at)), "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c)
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
