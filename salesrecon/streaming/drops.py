"""Ingest monthly drops as a stream of arriving files, and keep every branch month up to date.

Two streams run one after the other or side by side. The first takes in files that land in a folder,
as exports (``binaryFile``) or as drop rows in Parquet. ``DropStream.process`` validates each
micro-batch and stores its rejects, its file list, the ``lines`` that pass the file and row rules, and
its ``arrivals``: one row per file with the number of these lines.

The second reads the arrivals and keeps, in Spark's state store, which exports each branch month has and
which batch brought them. The lines stay in storage, so that the state takes little memory. Of all copies
of a file the one modified last counts. A month that more than one export has lines for is refused whole.
Whenever an export changes a month, only that month's repeat flags and summary are computed and stored
anew, from the stored lines of the batch that brought the export that counts. So a batch costs what it
brings, however much has arrived before.

Readers take what was stored last for each month. Results depend neither on arrival order nor on
batch boundaries, and a batch that is replayed after a restart leaves exactly what one run leaves.
"""

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesrecon.operators.summary import SUMMARY_COLUMNS
from salesrecon.operators.validate import BROADCAST_ROWS, LINE_COLUMNS, REJECT_COLUMNS, Validation
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import write_table
from salesrecon.sources.drops import drop_sources, latest_files
from salesrecon.sources.tables import Inputs

# The state function runs in executor Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DROP_SCHEMA = "path string, modified_at timestamp, length long, content binary"
CELL_SCHEMA = (
    "workbook string, sheet string, row_no int, kinds string, cells array<string>, "
    "saved_at timestamp"
)

FILES = "book string, source string, month string, modified_at timestamp, batch int"
REJECTS = "book string, source string, source_row int, rule string, message string, batch int"
FLAG_COLUMNS = ["book", "month", "source", "source_row", "line_key", "is_repeat_paste"]
FLAGS = ("book string, month string, source string, source_row int, line_key string, "
         "is_repeat_paste boolean, batch int")
LINES = Validation.line_schema() + ", batch int"
ARRIVALS = "book string, month string, source string, version string, lines long, batch int"
# The one export of a branch month that counts and the batch that brought it, or NULL.
MONTH = "book string, month string, source string, arrived int"
MONTHS = MONTH + ", batch int"


def read_drop_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Drop rows arriving in ``landing``: Parquet files of drop rows, or (``binaryFile``)
    the export files themselves under ``<book>/<name>`` folders."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "binaryFile":
        files = (
            reader.format("binaryFile")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .option("recursiveFileLookup", "true")
            .load(landing)
        )
        return files.select(
            F.concat(F.lit("incoming/"), F.regexp_extract("path", r"([^/]+/[^/]+)$", 1))
            .alias("path"),
            F.col("modificationTime").alias("modified_at"),
            "length",
            "content",
        )
    return reader.schema(DROP_SCHEMA).parquet(landing)


def month_export(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take exports of one branch month into its state; gives the export whose lines are accepted."""
    exports = json.loads(state.get[0]) if state.exists else {}
    for frame in arrivals:
        for source, version, lines, batch in zip(frame["source"], frame["version"], frame["lines"], frame["batch"]):
            if source not in exports or version >= exports[source][0]:
                exports[source] = (version, int(lines), int(batch))
    state.update((json.dumps(exports),))
    delivered = [(source, batch) for source, (_, lines, batch) in exports.items() if lines]
    source, batch = delivered[0] if len(delivered) == 1 else (None, None)
    yield pd.DataFrame({"book": [key[0]], "month": [key[1]], "source": [source], "arrived": [batch]})


class DropStream:
    """Drop ingest, repeat flags and branch summaries under ``out``.

    ``tab_rows`` and ``master_rows`` are the branch workbooks and the head-office rows, read
    as fixed tables; without them only ingest and flags are kept.
    """

    def __init__(self, spark: SparkSession, out: str, tab_rows: DataFrame | None = None,
                 master_rows: DataFrame | None = None):
        self.spark = spark
        self.out = out.rstrip("/")
        self.with_summary = tab_rows is not None and master_rows is not None
        none = spark.createDataFrame([], CELL_SCHEMA)
        self.tab_rows = none if tab_rows is None else tab_rows
        self.master_rows = none if master_rows is None else master_rows

    # storage layout
    def _path(self, table: str, batch: int | None = None) -> str:
        return f"{self.out}/{table}" + (f"/batch={batch}" if batch is not None else "")

    def _read(self, table: str, schema: str) -> DataFrame:
        """All batches of a stored table; no rows before the first batch."""
        try:
            return self.spark.read.schema(schema).parquet(self._path(table))
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame([], schema)

    def _staging(self, name: str) -> Callable[[DataFrame, str], DataFrame]:
        return lambda df, table: write_table(df, f"{self.out}/work/{name}/{table}")

    # running
    def start(self, drops: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in the ``drops`` that have landed; ``checkpoint`` is where Spark keeps its progress, so
        a restarted query resumes after the last committed batch."""
        return (
            drops.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def follow(self) -> StreamingQuery:
        """Bring flags and summaries up to date with all files taken in so far. For long histories
        let the session keep state in RocksDB (``spark.sql.streaming.stateStore.providerClass``)."""
        if self._read("prepared", "id long").isEmpty():
            self._prepare_workbook_lines()
        months = (
            self.spark.readStream.schema(ARRIVALS).parquet(self._path("arrivals"))
            .groupBy("book", "month")
            .applyInPandasWithState(month_export, MONTH, "exports string", "update", GroupStateTimeout.NoTimeout)
        )
        return (
            months.writeStream.outputMode("update").foreachBatch(self.store_months)
            .option("checkpointLocation", f"{self.out}/progress")
            .trigger(availableNow=True)
            .start()
        )

    def _prepare_workbook_lines(self) -> None:
        """The workbook tabs as the first arrivals. The marker comes last, so that a preparation that
        was stopped is made again."""
        empty = self.spark.createDataFrame([], DROP_SCHEMA)
        v = Validation(self.tab_rows, empty, self.master_rows, materialize=self._staging("workbooks"))
        lines = write_table(v.lines_before_overlap(), self._path("lines", -1))
        tabs = lines.select("book", "source", "month", F.lit(None).cast("timestamp").alias("modified_at")).distinct()
        write_table(self._arrivals(tabs, lines, -1), self._path("arrivals", -1))
        write_table(self.spark.range(1), self._path("prepared"))

    def _arrivals(self, files: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
        """One row per export named after a month, with its number of lines; later versions sort last."""
        content = lines.groupBy("book", "source").agg(F.count(F.lit(1)).alias("lines"))
        version = F.concat_ws(" ", F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(f"{batch_id:012}"))
        return files.where(F.col("month").isNotNull()).join(content, ["book", "source"], "left").select(
            "book", "month", "source", version.alias("version"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch of arrived drop files."""
        empty = self.spark.createDataFrame([], CELL_SCHEMA)
        batch = latest_files(batch)
        v = Validation(empty, batch, self.master_rows, materialize=self._staging(f"batch={batch_id}"))
        rejects = v.file_rejects().where(F.col("rule") != "overlap").unionByName(v.row_rejects())
        write_table(rejects, self._path("rejects", batch_id))
        files = write_table(drop_sources(batch), self._path("files", batch_id))
        lines = write_table(v.lines_before_overlap(), self._path("lines", batch_id))
        write_table(self._arrivals(files, lines, batch_id), self._path("arrivals", batch_id))

    def store_months(self, months: DataFrame, batch_id: int) -> None:
        """Store the flags and summaries of the branch months that have changed."""
        months = write_table(months, self._path("months", batch_id))
        arrived = [row["arrived"] for row in months.select("arrived").distinct().collect()]
        inputs = Inputs(self.tab_rows, self.master_rows, self.spark.createDataFrame([], DROP_SCHEMA))
        # A replayed batch stages its lines in a folder of its own.
        pipe = SalesPipeline(inputs, lines=self._lines(months, arrived), staging=f"{self.out}/work/months={batch_id}")
        write_table(pipe.flagged.select(*FLAG_COLUMNS), self._path("flags", batch_id))
        if self.with_summary:
            write_table(pipe.summary.select(*SUMMARY_COLUMNS), self._path("summary", batch_id))

    # results
    def _lines(self, months: DataFrame, arrived: list[int] | None = None) -> DataFrame:
        """The lines of the exports that count in ``months``; only the batches ``arrived`` are read."""
        lines = self._read("lines", LINES)
        if arrived is not None:
            lines = lines.where(F.col("batch").isin([batch for batch in arrived if batch is not None]))
        exports = months.select("book", "month", "source", F.col("arrived").alias("batch"))
        # Stored exports look smaller than they are in memory, so they are counted.
        exports = F.broadcast(exports) if exports.count() <= BROADCAST_ROWS else exports.hint("merge")
        return lines.join(exports, ["book", "month", "source", "batch"], "left_semi").select(*LINE_COLUMNS)

    def _latest(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` that were stored last for their branch month."""
        last = self._read("months", MONTHS).groupBy("book", "month").agg(F.max("batch").alias("batch"))
        return df.join(last, ["book", "month", "batch"], "left_semi")

    def accepted_lines(self) -> DataFrame:
        """Accepted lines of the drops."""
        return self._lines(self._latest(self._read("months", MONTHS))).where(F.col("source").endswith(".csv"))

    def rejects(self) -> DataFrame:
        """Rejects of every file that counts."""
        copies = self._read("files", FILES).groupBy("book", "source").agg(
            F.max(F.struct("modified_at", "batch")).alias("last"))
        return self._read("rejects", REJECTS).join(
            copies.select("book", "source", F.col("last.batch").alias("batch")),
            ["book", "source", "batch"], "left_semi").select(*REJECT_COLUMNS)

    def repeat_flags(self) -> DataFrame:
        """``book, month, source, source_row, line_key, is_repeat_paste`` of the drops' accepted lines."""
        return self._latest(self._read("flags", FLAGS)).where(F.col("source").endswith(".csv")).select(*FLAG_COLUMNS)

    def summaries(self) -> DataFrame:
        """The summary of every branch month, workbooks included."""
        summary = self.spark.read.parquet(self._path("summary"))
        return self._latest(summary).select(*SUMMARY_COLUMNS)
