"""Session helpers: the shared folder jobs write to, and a local session for development."""

import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``, shared by all executors.

    Jobs write their tables under it and cut long lineages there. A local session without
    the setting gets a fresh temporary folder, so tests and notebooks run unchanged; a
    cluster session without it is refused, since a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":  # local-cluster has executors of its own
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="salesrecon-")
    sc.setCheckpointDir(folder)
    return folder


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs: adaptive execution with skew
    splitting, UTC session time, Arrow batches for the file readers, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("salesrecon")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
