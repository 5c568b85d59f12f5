"""One job per corpus operator: each takes ``(spark, folder)`` and reads the folder's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.llm import bitplanes, decontaminate, licenses, near_duplicates, neighbours
from salesrecon.llm import packing, repeated_lines, secret_scan, shards, toxicity
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents' token ids as byte planes and read them back: each document's place,
    number of ids and their checksum."""
    path = f"{new_run(f'{shared_folder(spark)}/corpus')}/token-planes"
    bitplanes.write_token_planes(read_table(spark, folder, "documents"), path,
                                 tokenizer_file("word_bpe_49k.json"), end_id=2)
    return bitplanes.read_token_planes(spark, path).drop("ids")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all documents to 24 shards by a stable hash of their id: each one's size (UTF-8 bytes of
    its text and 8), checksum and place. Key and shard count alone decide, which ``law`` says."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return shards.shard_documents(read_table(spark, folder, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens: each piece's place and the
    checksum of its ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), end_id=0).drop("ids")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, by kind and place."""
    return secret_scan.secrets_report(read_table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select("doc_id", "item_id", "start_word", "similarity")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the ``doc_id`` that stands for its near-duplicate class."""
    docs = near_duplicates.numbered(read_table(spark, folder, "documents").select("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(docs)
    named = docs.select("row", "doc_id").join(classes, "row")
    firsts = named.where("is_first").select("class", F.col("doc_id").alias("class_id"))
    return named.join(firsts, "class").select("doc_id", "class_id", "is_first")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_grades(docs, read_table(spark, folder, "labels"))
    return toxicity.grade_toxicity(docs, model).select(
        "doc_id", "severity", (F.col("severity") >= 0.5).alias("is_toxic"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_vectors(
        read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has, how many of them stand in ten documents or more, and the
    checksum of the text without those."""
    kept = repeated_lines.without_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
