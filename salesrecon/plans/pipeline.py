"""The sales pipeline: raw lines to tested marts to reconciliation, as one lazy plan.

``SalesPipeline`` wires the operators together over one set of inputs. Each attribute is a
DataFrame built on first use; nothing runs until a sink or the caller asks for rows, and
Catalyst plans each requested result as a whole, pruning what it does not need.
"""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.operators import dedupe, quality, reconcile, temporal, unexplained
from salesrecon.operators import summary as summaries
from salesrecon.operators.validate import Validation
from salesrecon.plans.publish import write_table
from salesrecon.sources.tables import Inputs
from salesrecon.sources.workbook import reported_summary_scan, workbook_lookup_scan

FACT_COLUMNS = [
    "line_key",
    "book",
    "month",
    "sale_date",
    "invoice",
    "customer",
    "product_code",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "revenue",
    "rep_code",
    "rep_name",
    "region",
    "source",
    "source_row",
]


def build_fact(real: DataFrame, windows: DataFrame, reps: DataFrame) -> DataFrame:
    """Real lines priced in force, with rep name and region and ``revenue = qty * price``.

    A rep listed twice doubles that rep's lines, which the line-accounting and uniqueness
    checks then report.
    """
    priced = temporal.join_in_force(real, windows)
    with_reps = priced.join(reps.select("rep_code", "rep_name", "region"), "rep_code", "left")
    return with_reps.withColumn(
        "revenue", (F.col("qty") * F.col("unit_price")).cast("decimal(18,2)")
    ).select(*FACT_COLUMNS)


class SalesPipeline:
    """All derived tables of one set of inputs.

    ``lines`` may be replaced by a stored raw-lines table and ``fact`` and ``summary`` by
    stored marts (see ``salesrecon.plans.close``), so downstream steps read them back
    instead of recomputing.
    """

    def __init__(self, inputs: Inputs, lines: DataFrame | None = None,
                 fact: DataFrame | None = None, summary: DataFrame | None = None,
                 reported: DataFrame | None = None, staging: str | None = None):
        self.inputs = inputs
        self.staging = staging
        if lines is not None:
            self.__dict__["lines"] = lines
        if fact is not None:
            self.__dict__["fact"] = fact
        if summary is not None:
            self.__dict__["summary"] = summary
        if reported is not None:
            self.__dict__["reported"] = reported

    # ingest
    @cached_property
    def validation(self) -> Validation:
        return Validation(self.inputs.tab_rows, self.inputs.drop_files, self.inputs.master_rows,
                          materialize=self._stage if self.staging else None)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """With a ``staging`` folder, store ``df`` there as Parquet and read it back, so the
        several branches reading it share one computation and prune its columns."""
        if self.staging is None:
            return df
        # A folder of its own for each attempt: a failed write doesn't block the next one.
        return write_table(df, f"{self.staging}/{name}-{uuid.uuid4().hex[:8]}", mode="errorifexists")

    def _stage_lines(self, df: DataFrame, name: str) -> DataFrame:
        """As ``_stage``, but the content keys, which take most of the room, are made anew on reading."""
        if self.staging is None:
            return df
        return dedupe.line_fingerprint(self._stage(df.drop("line_key"), name)).select(*df.columns)

    @cached_property
    def lines(self) -> DataFrame:
        return self.validation.accepted_lines()

    # dimensions
    @cached_property
    def lookup(self) -> DataFrame:
        return workbook_lookup_scan(self.inputs.master_rows)

    @cached_property
    def products(self) -> DataFrame:
        return temporal.stage_products(self.lookup)

    @cached_property
    def reps(self) -> DataFrame:
        return temporal.stage_reps(self.lookup)

    @cached_property
    def windows(self) -> DataFrame:
        return temporal.validity_windows(self.products)

    @cached_property
    def first_prices(self) -> DataFrame:
        return temporal.first_match(self.products)

    @cached_property
    def first_reps(self) -> DataFrame:
        return temporal.first_rep_rows(self.reps)

    # staging and marts
    @cached_property
    def keyed(self) -> DataFrame:
        return dedupe.line_fingerprint(self.lines)

    @cached_property
    def flagged(self) -> DataFrame:
        flags = dedupe.flag_repeats(self.keyed, materialize=self._stage if self.staging else None)
        return self._stage_lines(flags, "flagged")

    @cached_property
    def real(self) -> DataFrame:
        return dedupe.real_lines(self.flagged)

    @cached_property
    def fact(self) -> DataFrame:
        return self._stage_lines(build_fact(self.real, self.windows, self.reps), "fact")

    @cached_property
    def summary(self) -> DataFrame:
        return self._stage(summaries.monthly_summary(self.fact), "summary")

    # quality
    @cached_property
    def pasted_figures(self) -> DataFrame:
        return self._stage(quality.pasted_figures(self.flagged), "pasted-figures")

    @cached_property
    def sold_figures(self) -> DataFrame:
        return self._stage(quality.sold_figures(self.fact), "sold-figures")

    def check_counts(self) -> DataFrame:
        """Failure counts of all sixteen checks: ``check, table, column, failures``."""
        not_null = (
            quality.monthly_null_counts(self.pasted_figures, "flag_repeats", ["line_key", "product_code"])
            .unionByName(quality.null_counts(self.windows, "price_windows", ["unit_price"]))
            .unionByName(quality.null_counts(self.reps, "stage_dimensions", ["rep_code"]))
            .unionByName(quality.monthly_null_counts(self.sold_figures, "sales_fact",
                                                     ["line_key", "unit_price", "region"]))
            .unionByName(quality.null_counts(self.summary, "monthly_summary", ["month"]))
            .select(F.lit("check_not_null").alias("check"), "table", "column", "failures")
        )
        unique = self.check_unique().groupBy("table", "column").agg(
            F.count(F.lit(1)).alias("failures"))
        unique_all = _with_zero(unique, [("stage_dimensions", "rep_code"), ("sales_fact", "line_key"),
                                         ("monthly_summary", "book, month")], "check_unique")
        rel = self.check_relationships().groupBy("relation").agg(
            F.count(F.lit(1)).alias("failures")
        ).select(F.lit("flag_repeats").alias("table"),
                 F.concat(F.col("relation"), F.lit("_code")).alias("column"), "failures")
        rel_all = _with_zero(rel, [("flag_repeats", "product_code"), ("flag_repeats", "rep_code")],
                             "check_relationships")
        singles = [
            ("check_accepted_values", "stage_dimensions", "region", self.check_accepted_values()),
            ("check_line_accounting", "sales_fact", None, self.check_line_accounting()),
            ("check_summary_totals", "monthly_summary", None, self.check_summary_totals()),
        ]
        rows = not_null.unionByName(unique_all).unionByName(rel_all)
        for check, table, column, violations in singles:
            rows = rows.unionByName(violations.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(check).alias("check"), F.lit(table).alias("table"),
                F.lit(column).cast("string").alias("column"), "failures"))
        return rows

    def quality_gate(self) -> DataFrame:
        return quality.gate(self.check_counts())

    def check_not_null(self) -> DataFrame:
        return self.check_counts().where(F.col("check") == "check_not_null").select(
            "table", "column", "failures")

    @cached_property
    def doubled(self) -> DataFrame:
        """All lines of the fact that share their content key with another one, and maybe a few more."""
        if self.staging is None:
            return self.fact
        return dedupe.split_repeated(self.fact, "line_key", self._stage, "doubled-keys")[1]

    def check_unique(self) -> DataFrame:
        return (
            quality.repeated_values(self.reps, "stage_dimensions", ["rep_code"])
            .unionByName(quality.repeated_values(self.doubled, "sales_fact", ["line_key"]))
            .unionByName(quality.repeated_values(self.summary, "monthly_summary",
                                                 ["book", "month"]))
        )

    def check_relationships(self) -> DataFrame:
        return quality.missing_parents(
            self.flagged, "product_code", self.windows, "product_code", "product"
        ).unionByName(quality.missing_parents(self.flagged, "rep_code", self.reps, "rep_code", "rep"))

    def check_accepted_values(self) -> DataFrame:
        return quality.unaccepted_values(self.reps, "region", quality.ACCEPTED_REGIONS).select(
            "source_row", "rep_code", "region")

    def check_line_accounting(self) -> DataFrame:
        return quality.line_accounting(self.pasted_figures, self.sold_figures)

    def check_summary_totals(self) -> DataFrame:
        return quality.summary_totals(self.summary, self.sold_figures)

    # reconciliation
    @cached_property
    def reported(self) -> DataFrame:
        return reported_summary_scan(self.inputs.tab_rows)

    @cached_property
    def aligned(self) -> DataFrame:
        return reconcile.period_align(self.summary, self.reported)

    @cached_property
    def diffs(self) -> DataFrame:
        return self._stage(reconcile.summary_diff(self.summary, self.reported, self.aligned),
                           "diffs")

    @cached_property
    def gaps(self) -> DataFrame:
        return reconcile.revenue_gap(self.diffs, self.aligned)

    @cached_property
    def legacy_priced(self) -> DataFrame:
        return reconcile.price_at_first(self.flagged, self.first_prices)

    @cached_property
    def repeat_causes(self) -> DataFrame:
        return reconcile.repeat_causes(self.legacy_priced)

    @cached_property
    def stale_detail(self) -> DataFrame:
        return reconcile.stale_price_detail(self.fact, self.first_prices)

    @cached_property
    def stale_causes(self) -> DataFrame:
        return reconcile.stale_price_causes(self.stale_detail)

    @cached_property
    def causes(self) -> DataFrame:
        return self._stage(
            reconcile.explain_causes(self.repeat_causes, self.stale_causes, self.gaps), "causes")

    @cached_property
    def statuses(self) -> DataFrame:
        return self._stage(reconcile.month_status(self.aligned, self.gaps, self.causes),
                           "statuses")

    @cached_property
    def unexplained_causes(self) -> DataFrame:
        return self._stage(unexplained.unexplained_causes(
            self.statuses, self.reported, self.validation.refused_lines(), self.flagged, self.fact,
            self.first_prices, self.reps), "unexplained")

    @cached_property
    def legacy_summary(self) -> DataFrame:
        return self._stage(summaries.legacy_summary(self.legacy_priced, self.first_reps), "legacy-summary")

    def replayed(self) -> "SalesPipeline":
        """The same pipeline with the old rules' replay standing in for the reported
        Summary: every gap must then be fully explained. Everything built so far is shared;
        only the comparison with the reported figures is redone, once per pipeline."""
        if "_replayed" in self.__dict__:
            return self.__dict__["_replayed"]
        replay = reconcile.replayed_as_reported(self.legacy_summary)
        self.summary, self.stale_detail  # build (and stage) what both pipelines share first
        staging = None if self.staging is None else f"{self.staging}/replay"
        other = SalesPipeline(self.inputs, staging=staging)
        other.__dict__.update(
            {k: v for k, v in self.__dict__.items() if k not in _REPORTED_DEPENDENT}
        )
        other.staging = staging
        other.__dict__["reported"] = replay
        self.__dict__["_replayed"] = other
        return other


# Results that depend on the reported Summary.
_REPORTED_DEPENDENT = {"reported", "aligned", "diffs", "gaps", "causes", "statuses",
                       "unexplained_causes", "_replayed"}


def _with_zero(counts: DataFrame, expected: list[tuple[str, str]], check: str) -> DataFrame:
    """Counts for every expected ``(table, column)``, 0 where no row failed."""
    spark = counts.sparkSession
    frame = spark.createDataFrame(expected, "table string, column string")
    return frame.join(counts, ["table", "column"], "left").select(
        F.lit(check).alias("check"), "table", "column",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )
