"""Helpers that several corpus operators use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder

# ASCII characters other than digits and letters, and the common Unicode punctuation blocks.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]+"
SHINGLE_WORDS = 5


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps read the stored rows, so nothing is computed twice, the lineage is cut and a
    lost executor costs only its running tasks. Texts and token ids take about a third less room with
    this compression than with Spark's usual one.
    """
    folder = f"{new_run(f'{shared_folder(df.sparkSession)}/corpus')}/{name}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcasting if a count proves it has at most ``max_rows`` rows.

    ``df`` should be stored and narrow: it is counted. A larger one is returned unmarked, and
    Spark joins it by shuffling both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def plain_words(text: Column) -> Column:
    """Lower-cased words of a text in order; none for NULL."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(parts, "")
