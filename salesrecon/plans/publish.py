"""Run folders and publishing.

Each run writes every table to a new folder ``<root>/runs/<run_id>``. A run becomes current
only when its id is appended to ``<root>/_published``, which Spark commits as one file; so
readers never see a half-written run, a failed or stopped run is simply never current, and
rerunning is always safe.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most parts, usually months, whose files a task keeps open at once. A task with more sorts its rows by part.
OPEN_PARTS = 200


def new_run(root: str) -> str:
    """A fresh, time-ordered run folder under ``root``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Make ``run`` the current run of ``root``."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").text(
        f"{root.rstrip('/')}/_published"
    )


def current_run(spark: SparkSession, root: str) -> str | None:
    """The latest published run of ``root``, or None."""
    markers = f"{root.rstrip('/')}/_published"
    try:
        row = spark.read.text(markers).agg(F.max("value")).first()
    except AnalysisException:  # no run published yet
        return None
    return row[0] if row else None


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current run of ``root``, as its last successful run stored it."""
    run = current_run(spark, root)
    if run is None:
        raise LookupError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{run}/{name}")


@contextmanager
def _open_parts(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write partitioned tables in the order in which their rows come. Sorting them by part
    first would spill whole rows to disk when a task has many."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder of a new run) and read it back.

    ``mode="errorifexists"`` refuses to replace a table, for folders written once."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        with _open_parts(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
