"""Load the stored input tables from a folder of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = ("tab_rows", "master_rows", "drop_files")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The three inputs of a month-end run.

    ``tab_rows``: one row per stored row of every branch workbook (``workbook, sheet, row_no,
    kinds, cells, saved_at``). ``master_rows``: the same for the head-office workbook with the
    Products and Reps tabs. ``drop_files``: one row per delivered export file (``path,
    modified_at, length, content``).
    """

    tab_rows: DataFrame
    master_rows: DataFrame
    drop_files: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The three inputs stored side by side in ``folder``."""
    return Inputs(
        tab_rows=read_table(spark, folder, "tab_rows"),
        master_rows=read_table(spark, folder, "master_rows"),
        drop_files=read_table(spark, folder, "drop_files"),
    )


def input_version(spark: SparkSession, folder: str) -> tuple[int, int]:
    """``(files, hash)`` identifying the current files of the three inputs in ``folder``:
    their paths, sizes and modification times. A listing only; no content is read."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in INPUT_TABLES]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    )
    row = listing.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)
