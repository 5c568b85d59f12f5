"""Prepare a document corpus for training, in stages that each keep what the next one needs.

Toxic documents go, one document of each near-duplicate class stays, documents that hold a
benchmark item go, secrets are replaced by their kind, and what is left is packed into training
sequences. Each stage takes ``(spark, docs, folder)``; ``folder`` holds the labels and the
benchmark. Its result is written and read again before the next one starts, so a stopped run
loses one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from salesrecon.llm.decontaminate import without_leaks
from salesrecon.llm.near_duplicates import without_near_duplicates
from salesrecon.llm.packing import pack_documents
from salesrecon.llm.queries import tokenizer_file
from salesrecon.llm.secret_scan import redact_secrets
from salesrecon.llm.shared import staged
from salesrecon.llm.toxicity import without_toxic
from salesrecon.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected toxicity grade is below one half."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in the text replaced by their kind."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their ids and their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces with their ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
