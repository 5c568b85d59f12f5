"""Taking in only the exports that changed since the last load.

A ``LineStore`` keeps what a full load would give: the accepted lines and the rejects of all
exports, and beside them which version of each export they come from. A load lists the exports
(names, times and sizes, not their content), compares the versions with the stored ones, and
validates only exports of branch months in which something changed. All exports of such a month are
read, since one that arrives or goes can also refuse or free the others.

Lines and rejects are stored by month. A load writes the months in which rows differ and refers to
the older runs for all others. It counts only once it is published at its end, so a load that was
stopped is simply repeated.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.operators.validate import LINE_COLUMNS, REJECT_COLUMNS, Validation
from salesrecon.plans.publish import current_run, new_run, publish, write_table
from salesrecon.sources.drops import DROP_NAME, csv_files
from salesrecon.sources.workbook import RAW_TAB, book_id

SOURCES = "book string, source string, unit string, version string"
PARTS = "table string, part string, run string"
TABLES = {"lines": (LINE_COLUMNS, Validation.line_schema()),
          "rejects": (REJECT_COLUMNS, "book string, source string, source_row int, rule string, message string")}
#: Where the rows of exports without a month in their name are stored.
NO_MONTH = "none"


def _month(source: Column) -> Column:
    """The month that an export is named after, or an empty text."""
    return F.coalesce(F.nullif(F.regexp_extract(source, RAW_TAB, 1), F.lit("")),
                      F.regexp_extract(source, DROP_NAME, 1))


def _unit(source: Column) -> Column:
    """What is validated together in a book: the exports of one month, or one misnamed export."""
    return F.coalesce(F.nullif(_month(source), F.lit("")), source)


def _tabs(tab_rows: DataFrame) -> DataFrame:
    return tab_rows.where(F.col("sheet").rlike(RAW_TAB)).withColumn("book", book_id(F.col("workbook"))) \
        .withColumn("source", F.col("sheet"))


def delivered_files(deliveries: Sequence[DataFrame]) -> DataFrame:
    """The files of all deliveries with their ``version``, which grows with the time of change and
    then with the delivery."""
    every = [csv_files(files).withColumn("version", F.concat_ws(
        " ", F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(f"{k:04}"), "length"))
        for k, files in enumerate(deliveries)]
    return reduce(DataFrame.unionByName, every)


def export_sources(tab_rows: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """``book, source, unit, version`` of every export that counts.

    A tab's version is when its workbook was saved. Of all files with one path the one modified last
    counts, on a tie that of the later delivery. File contents and cells are not read.
    """
    tabs = _tabs(tab_rows).groupBy("book", "source").agg(F.max("saved_at").cast("string").alias("version"))
    files = delivered_files(deliveries).groupBy("book", "source").agg(F.max("version").alias("version"))
    return tabs.unionByName(files).select("book", "source", _unit(F.col("source")).alias("unit"), "version")


def changed_units(before: DataFrame, now: DataFrame) -> DataFrame:
    """``book, unit`` of the exports that only one side has, or has in another version."""
    columns = ["book", "source", "unit", "version"]
    return before.select(*columns).unionByName(now.select(*columns)).groupBy(*columns).count().where(
        "count = 1").select("book", "unit").distinct()


def exports_of(units: DataFrame, sources: DataFrame, tab_rows: DataFrame, *deliveries: DataFrame
               ) -> tuple[DataFrame, DataFrame]:
    """The tab rows and files of all exports in ``sources`` that belong to ``units``."""
    wanted = sources.join(units, ["book", "unit"], "left_semi")
    tabs = _tabs(tab_rows).join(wanted, ["book", "source"], "left_semi").select(*tab_rows.columns)
    files = delivered_files(deliveries).join(wanted, ["book", "source", "version"], "left_semi")
    return tabs, files.select("path", "modified_at", "length", "content")


class LineStore:
    """Accepted lines and rejects of all exports under ``root``. One load runs at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def lines(self) -> DataFrame:
        """The accepted lines as they are now."""
        return self._stored("lines")

    def rejects(self) -> DataFrame:
        """The rejects of all exports that count."""
        return self._stored("rejects")

    def parts(self) -> dict[tuple[str, str], str]:
        """The run that stored each month of each table: ``(table, month)`` to run folder. There are as
        many as calendar months."""
        run = current_run(self.spark, self.root)
        rows = self.spark.read.schema(PARTS).parquet(f"{run}/parts").collect() if run else []
        return {(r["table"], r["part"]): r["run"] for r in rows}

    def _stored(self, table: str, months: set[str] | None = None) -> DataFrame:
        columns, schema = TABLES[table]
        paths = [f"{run}/{table}/part={part}" for (name, part), run in sorted(self.parts().items())
                 if name == table and (months is None or part in months)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*columns)

    def load(self, tab_rows: DataFrame, *deliveries: DataFrame) -> DataFrame:
        """Bring the store up to date with all exports that there are now; returns the lines that this
        adds or removes, with ``change``.

        ``deliveries`` are tables of export files; a file in a later one replaces an equally old one of
        the same path. Exports that are no longer there are withdrawn.
        """
        run, last = new_run(self.root), current_run(self.spark, self.root)
        sources = write_table(export_sources(tab_rows, *deliveries), f"{run}/sources")
        before = self.spark.read.schema(SOURCES).parquet(f"{last}/sources") if last \
            else self.spark.createDataFrame([], SOURCES)
        units = write_table(changed_units(before, sources), f"{run}.staging/units")
        tabs, files = exports_of(units, sources, tab_rows, *deliveries)
        if last is None:
            tabs = tab_rows  # all are new, so their rows need no looking up
        found = Validation(tabs, files, self.spark.createDataFrame([], tab_rows.schema),
                           materialize=lambda df, name: write_table(df, f"{run}.staging/{name}"))
        parts = self.parts()
        changes = self._replace("lines", found.accepted_lines(), units, run, parts)
        self._replace("rejects", found.file_rejects().unionByName(found.row_rejects()), units, run, parts)
        write_table(self.spark.createDataFrame([(*k, v) for k, v in parts.items()], PARTS).coalesce(1),
                    f"{run}/parts")
        publish(self.spark, self.root, run)
        return changes.select("change", *LINE_COLUMNS)

    def _replace(self, table: str, rows: DataFrame, units: DataFrame, run: str,
                 parts: dict[tuple[str, str], str]) -> DataFrame:
        """Replace the rows of ``units`` by ``rows`` in the months where that changes something, enter
        those months into ``parts``, and return the rows added and removed."""
        columns, _ = TABLES[table]
        part = F.coalesce(F.nullif(_month(F.col("source")), F.lit("")), F.lit(NO_MONTH)).alias("part")
        months = {r[0] for r in units.select(F.when(F.col("unit").rlike(r"^\d{4}-\d{2}$"), F.col("unit"))
                                             .otherwise(NO_MONTH)).distinct().collect()}
        if not any(name == table and month in months for name, month in parts):
            # Nothing is stored that the rows could replace, so all are new and are written once.
            written = write_table(rows.select(*columns, part), f"{run}/{table}", ["part"])
            parts.update({(table, r[0]): run for r in written.select("part").distinct().collect()})
            return written.select(F.lit("added").alias("change"), *columns)
        stored = self._stored(table, months).withColumn("unit", _unit(F.col("source")))
        replaced = stored.join(units, ["book", "unit"], "left_semi").select(*columns, F.lit(-1).alias("n"))
        new = write_table(rows.select(*columns), f"{run}.staging/{table}")
        net = replaced.unionByName(new.withColumn("n", F.lit(1))).groupBy(*columns).agg(F.sum("n").alias("n"))
        changes = write_table(net.where("n != 0").select(
            F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), *columns, part),
            f"{run}/{table}_changes")
        changed = [r[0] for r in changes.select("part").distinct().collect()]
        kept = stored.join(units, ["book", "unit"], "left_anti").select(*columns)
        whole = kept.unionByName(new).select(*columns, part).where(F.col("part").isin(changed))
        written = write_table(whole, f"{run}/{table}", ["part"])
        for name in changed:
            parts.pop((table, name), None)
        parts.update({(table, r[0]): run for r in written.select("part").distinct().collect()})
        return changes
