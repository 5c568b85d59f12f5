"""One job per result, each taking a Spark session and the folder holding the inputs.

Every job reads ``tab_rows``, ``master_rows`` and ``drop_files`` from the folder (see
``salesrecon.sources.tables``) and returns a DataFrame; the jobs that publish write into a
new run under the session's shared folder first. Column names and order are those listed in
each job's docstring.
"""

from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.operators import report as reports
from salesrecon.operators import summary as summaries
from salesrecon.operators import dedupe, misfiled, quality, reconcile, temporal, unexplained, validate
from salesrecon.plans import close, history, release
from salesrecon.plans.incremental import LineStore
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run, publish, published_table, write_table
from salesrecon.session import shared_folder
from salesrecon.sources import drops, tables, workbook


# Pipelines of recent input versions in this process, reused by later jobs in the session.
_PIPELINES: OrderedDict[tuple[str, str, int, int], SalesPipeline] = OrderedDict()
_KEEP = 4


def _pipe(spark: SparkSession, folder: str) -> SalesPipeline:
    """The pipeline over the inputs in ``folder``, staging its shared intermediates (the
    annotated rows, the flagged lines and the fact) under a new folder of the session's
    shared folder.

    Jobs over the same, unchanged inputs in one session share one pipeline, so the
    intermediates are built once for all of them. The inputs are identified by a hash of
    their files' paths, sizes and modification times, computed by Spark.
    """
    key = (spark.sparkContext.applicationId, folder, *tables.input_version(spark, folder))
    pipe = _PIPELINES.get(key)
    if pipe is None:
        staging = new_run(_root(spark, "staging"))
        pipe = SalesPipeline(tables.read_inputs(spark, folder), staging=staging)
        _PIPELINES[key] = pipe
        while len(_PIPELINES) > _KEEP:
            _PIPELINES.popitem(last=False)
    _PIPELINES.move_to_end(key)
    return pipe


def _root(spark: SparkSession, job: str) -> str:
    return f"{shared_folder(spark)}/salesrecon/{job}"


# Sources


def workbook_tabs_scan(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, source, source_row, kinds, cells of every Raw tab row."""
    return workbook.workbook_tabs_scan(tables.read_table(spark, folder, "tab_rows"))


def workbook_lookup_scan(spark: SparkSession, folder: str) -> DataFrame:
    """kind, code, name, category, unit_price, effective_from, region, source_row."""
    return workbook.workbook_lookup_scan(tables.read_table(spark, folder, "master_rows"))


def csv_drop_scan(spark: SparkSession, folder: str) -> DataFrame:
    """book, file, month, record_no, cells of every CSV drop record."""
    return drops.csv_drop_scan(tables.read_table(spark, folder, "drop_files"))


def csv_encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """path, encoding, ok, chars of every CSV drop."""
    return drops.drop_encodings(tables.read_table(spark, folder, "drop_files"))


def row_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, source, source_row, n_cells of every non-empty data row."""
    return validate.row_provenance(_pipe(spark, folder).validation.rows)


def reported_summary_scan(spark: SparkSession, folder: str) -> DataFrame:
    """book, label, measure, num, text of every branch's Summary tab. Workbooks whose tab cannot be
    read are stored as rejects of a new run."""
    tab_rows = tables.read_table(spark, folder, "tab_rows")
    root = _root(spark, "reported_summary_scan")
    run = new_run(root)
    write_table(workbook.summary_rejects(tab_rows), f"{run}/summary_rejects")
    publish(spark, root, run)
    return workbook.reported_summary_scan(tab_rows)


def summary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, rule, message of every workbook whose Summary tab has no
    header row, so the branch can fix the tab that reconciliation could not read."""
    return workbook.summary_rejects(tables.read_table(spark, folder, "tab_rows"))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines from tabs and drops before the overlap rule, duplicates kept."""
    return _pipe(spark, folder).validation.lines_before_overlap()


# Validation


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, rule, message of every problem found."""
    return _pipe(spark, folder).validation.rejects()


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """book, rule, rejects, sources, first_source, first_row."""
    return validate.reject_summary(_pipe(spark, folder).validation.rejects())


def drop_name_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, file of CSV drops not named yyyy-MM.csv."""
    return validate.drop_name_check(tables.read_table(spark, folder, "drop_files"))


def empty_drop_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, file of well-named drops holding no record."""
    return validate.empty_drop_check(tables.read_table(spark, folder, "drop_files"))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, got of sources whose row 1 is not the export header."""
    return validate.header_check(_pipe(spark, folder).validation.status)


def blank_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row of non-empty data rows."""
    return validate.blank_row_filter(_pipe(spark, folder).validation.rows)


def row_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, n_cells of rows with fewer than six cells."""
    return validate.row_width_check(_pipe(spark, folder).validation.rows)


def date_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, sale_date, ok."""
    return validate.date_coerce(_pipe(spark, folder).validation.rows)


def whole_quantity_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, qty, ok."""
    return validate.whole_quantity_check(_pipe(spark, folder).validation.rows)


def period_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, sale_date, month of off-month lines."""
    return validate.period_check(_pipe(spark, folder).validation.rows)


def month_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, n_sources, sources of months delivered twice."""
    return _pipe(spark, folder).validation.overlaps


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, state, sources of branch months whose export is missing or unusable."""
    pipe = _pipe(spark, folder)
    return validate.delivery_gaps(pipe.validation.status, pipe.lines)


def line_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The typed nine-column line of every row passing the row rules."""
    return validate.line_normalize(_pipe(spark, folder).validation.rows)


def raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load accepted lines and rejects into a new published run; returns the stored lines
    (book, month, source, source_row, sale_date, invoice, customer, product_code, qty,
    rep_code)."""
    root = _root(spark, "raw_load")
    run = new_run(root)
    loaded = close.load_raw(tables.read_inputs(spark, folder), run)
    publish(spark, root, run)
    return loaded.lines.select(*validate.LINE_COLUMNS)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """change, then the columns of an accepted line: the lines that the exports in ``resent_drops``
    add and remove when they are taken in after a load of all others."""
    inputs = tables.read_inputs(spark, folder)
    store = LineStore(spark, new_run(_root(spark, "incremental_load")))
    store.load(inputs.tab_rows, inputs.drop_files)
    return store.load(inputs.tab_rows, inputs.drop_files, tables.read_table(spark, folder, "resent_drops"))


# Staging


def stage_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """kind, product_code, product_name, category, unit_price, effective_from, rep_code,
    rep_name, region, source_row."""
    pipe = _pipe(spark, folder)
    none = F.lit(None)
    products = pipe.products.select(
        F.lit("product").alias("kind"), "product_code", "product_name", "category",
        "unit_price", "effective_from", none.cast("string").alias("rep_code"),
        none.cast("string").alias("rep_name"), none.cast("string").alias("region"),
        "source_row",
    )
    reps = pipe.reps.select(
        F.lit("rep").alias("kind"), none.cast("string").alias("product_code"),
        none.cast("string").alias("product_name"), none.cast("string").alias("category"),
        none.cast("decimal(10,2)").alias("unit_price"), none.cast("date").alias("effective_from"),
        "rep_code", "rep_name", "region", "source_row",
    )
    return products.unionByName(reps)


def line_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, line_key of every accepted line."""
    return _pipe(spark, folder).keyed.select("book", "source", "source_row", "line_key")


def flag_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines with line_key and is_repeat_paste."""
    return _pipe(spark, folder).flagged.select(
        *validate.LINE_COLUMNS, "line_key", "is_repeat_paste")


def pasted_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, source, first_row, last_row, lines, copied_first, copied_last, revenue_effect of
    each block of lines that was pasted twice."""
    pipe = _pipe(spark, folder)
    return dedupe.pasted_blocks(pipe.flagged, pipe.first_prices)


def real_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first copy of every line, with line_key."""
    return _pipe(spark, folder).real.select(*validate.LINE_COLUMNS, "line_key")


def price_windows(spark: SparkSession, folder: str) -> DataFrame:
    """product_code, source_row, product_name, category, unit_price, effective_from,
    effective_to."""
    return _pipe(spark, folder).windows.select(
        "product_code", "source_row", "product_name", "category", "unit_price",
        "effective_from", "effective_to")


def price_window_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """product_code, row_a, row_b of price windows in force on one day."""
    return temporal.window_overlaps(_pipe(spark, folder).windows)


def price_in_force_join(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, product_code, sale_date, product_name, category,
    unit_price of every real line."""
    pipe = _pipe(spark, folder)
    return temporal.join_in_force(pipe.real, pipe.windows).select(
        "book", "source", "source_row", "product_code", "sale_date", "product_name",
        "category", "unit_price")


def rep_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, rep_code, rep_name, region of every real line."""
    pipe = _pipe(spark, folder)
    return pipe.real.join(pipe.reps.select("rep_code", "rep_name", "region"), "rep_code",
                          "left").select("book", "source", "source_row", "rep_code",
                                         "rep_name", "region")


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen-column fact of real lines priced in force."""
    return _pipe(spark, folder).fact


def first_price(spark: SparkSession, folder: str) -> DataFrame:
    """product_code, legacy_price, legacy_row."""
    return _pipe(spark, folder).first_prices


def first_match_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, source, source_row, product_code, qty, is_repeat_paste, legacy_price,
    legacy_revenue of every pasted line with a priced product."""
    return _pipe(spark, folder).legacy_priced.select(
        "book", "month", "source", "source_row", "product_code", "qty", "is_repeat_paste",
        "legacy_price", "legacy_revenue")


# Quality


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """table, column, failures of the eight filled columns."""
    return _pipe(spark, folder).check_not_null()


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """table, column, value, occurrences of repeated unique values."""
    return _pipe(spark, folder).check_unique()


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, relation, value of unknown products and reps."""
    return _pipe(spark, folder).check_relationships()


def code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """relation, code, suggestion, edits, lines: the known codes nearest to each unknown one."""
    pipe = _pipe(spark, folder)
    known = pipe.windows.select(F.lit("product").alias("relation"), F.col("product_code").alias("code")).unionByName(
        pipe.reps.select(F.lit("rep").alias("relation"), F.col("rep_code").alias("code")))
    return quality.code_suggestions(pipe.check_relationships(), known)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """source_row, rep_code, region of reps outside North, South and Central."""
    return _pipe(spark, folder).check_accepted_values()


def check_line_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, pasted, repeats, kept where lines are not accounted for."""
    return _pipe(spark, folder).check_line_accounting()


def check_summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, revenue, line_revenue, regions_total where totals disagree."""
    return _pipe(spark, folder).check_summary_totals()


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """check, table, column, failures, passed; stored with the marts, which are published
    only when every check passes."""
    root = _root(spark, "quality_gate")
    run = new_run(root)
    pipe = _pipe(spark, folder)
    marts = close.build_marts(tables.read_inputs(spark, folder), pipe.lines, run, pipe.flagged)
    if marts.passed:
        publish(spark, root, run)
    return marts.checks


def replay_zero_residual_check(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, revenue_gap, unexplained, status of months the decomposition misses
    when the old rules' replay stands in for the reported Summary."""
    statuses = _pipe(spark, folder).replayed().statuses
    return statuses.where(
        (F.col("status") == "unexplained") | (F.col("unexplained") != 0)
    ).select("book", "month", "revenue_gap", "unexplained", "status")


# Marts


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, month_label, revenue, units."""
    return summaries.monthly_totals(_pipe(spark, folder).fact)


def invoice_stats(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, invoices, avg_invoice."""
    return summaries.invoice_stats(_pipe(spark, folder).fact)


def region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, north, south, central."""
    return summaries.region_pivot(_pipe(spark, folder).fact)


def rep_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, rep_name, rep_revenue."""
    return summaries.rep_revenue(_pipe(spark, folder).fact)


def top_rep(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, top_rep."""
    return summaries.top_rep(_pipe(spark, folder).fact)


def top_rep_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, top_rep_code, top_rep."""
    pipe = _pipe(spark, folder)
    return summaries.top_rep_by_code(pipe.fact, pipe.first_reps)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-measure summary per branch month."""
    return _pipe(spark, folder).summary


def legacy_summary_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The ten measures per branch month by the old workbook's rules."""
    return _pipe(spark, folder).legacy_summary


def company_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """month, books, revenue, units, invoices, avg_invoice, north, south, central."""
    return summaries.company_rollup(_pipe(spark, folder).fact)


def approx_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    """month, invoices_est, lines."""
    return summaries.approx_invoice_count(_pipe(spark, folder).fact)


def revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """level, month, region, rep_name, category, lines, units, revenue at all sixteen levels."""
    return summaries.revenue_breakdown(_pipe(spark, folder).fact)


def invoice_spread(spark: SparkSession, folder: str) -> DataFrame:
    """book, period, invoices, median, p90 by month and year, for each branch and for all; the
    monthly sketches behind them are stored as a new run."""
    root = _root(spark, "invoice_spread")
    run = new_run(root)
    sketches = write_table(summaries.invoice_sketches(_pipe(spark, folder).fact), f"{run}/sketches")
    publish(spark, root, run)
    return summaries.invoice_spread(sketches)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store fact, summary and check results in a new run, published only when every
    check passes; returns the stored summary."""
    root = _root(spark, "marts")
    run = new_run(root)
    pipe = _pipe(spark, folder)
    marts = close.build_marts(tables.read_inputs(spark, folder), pipe.lines, run, pipe.flagged)
    if marts.passed:
        publish(spark, root, run)
    return marts.summary


def release_months(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, unpriced, unplaced, doubled, released; publishes the released months' fact
    and summary where ``build_marts`` does."""
    pipe = _pipe(spark, folder)
    return release.release_months(spark, pipe.fact, pipe.summary, _root(spark, "marts"))


def published_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The published monthly summary, after releasing the months without faults and then trying
    to publish all of them."""
    release_months(spark, folder)
    build_marts(spark, folder)
    return published_table(spark, _root(spark, "marts"), "summary")


def restate_months(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, change, revenue_before, revenue_now, revenue_change, units_before, units_now
    of the branch months that the exports in ``resent_drops`` change."""
    return release.restate_months(
        spark, tables.read_inputs(spark, folder), _pipe(spark, folder).summary,
        tables.read_table(spark, folder, "resent_drops"), _root(spark, "restated"))


def summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, known_from, known_to, then the measures of the monthly summary: every state that each
    branch month has had, stored as a new run."""
    inputs = tables.read_inputs(spark, folder)
    root = _root(spark, "summary_history")
    run = new_run(root)
    states = history.summary_history(inputs, [inputs.drop_files, tables.read_table(spark, folder, "resent_drops")],
                                     f"{run}.staging")
    stored = write_table(states, f"{run}/summary_history")
    publish(spark, root, run)
    return stored


def marts_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """The summary as read back from storage after building the marts."""
    return build_marts(spark, folder)


# Reconciliation


def period_align_join(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, label, is_new."""
    return _pipe(spark, folder).aligned


def summary_diff(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, label, measure, workbook_num, workbook_text, pipeline_num,
    pipeline_text, delta of every differing Summary cell."""
    return _pipe(spark, folder).diffs


def revenue_gap(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, revenue_gap, n_differences of compared months."""
    return _pipe(spark, folder).gaps


def repeat_cause(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, lines, repeat_revenue, revenue_effect, first_row, last_row, source."""
    return _pipe(spark, folder).repeat_causes


def stale_price_detail(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, product_code, product_name, legacy_price, unit_price, qty, effect."""
    return _pipe(spark, folder).stale_detail


def stale_price_cause(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, revenue_effect, products, evidence."""
    return _pipe(spark, folder).stale_causes


def explain_causes(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, kind, ord, revenue_effect, summary, evidence."""
    return _pipe(spark, folder).causes


def month_status(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, label, is_new, n_differences, revenue_gap, unexplained, status."""
    return _pipe(spark, folder).statuses


def unexplained_causes(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, unexplained, refused, miscased, unpriced, doubled, rest."""
    return _pipe(spark, folder).unexplained_causes


def unexplained_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, invoice, second_invoice, kind, rest: invoices whose value fits the rest."""
    pipe = _pipe(spark, folder)
    return unexplained.unexplained_invoices(pipe.unexplained_causes, pipe.legacy_priced)


def measure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, measure, gap, repeat_effect, price_effect, unexplained of each differing figure."""
    pipe = _pipe(spark, folder)
    return reconcile.measure_causes(pipe.diffs, pipe.flagged, pipe.fact, pipe.first_prices, pipe.first_reps)


def cutover_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """book, compared, matched, explained, traced, open_months, open_gap, clean_months, last_open:
    whether a branch's old workbook can go."""
    pipe = _pipe(spark, folder)
    return unexplained.cutover_readiness(pipe.statuses, pipe.unexplained_causes)


def misfiled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """book, source, source_row, filed_month, sale_month, invoice, product_code, qty, revenue, state
    of each sale pasted into another month's export."""
    pipe = _pipe(spark, folder)
    return misfiled.misfiled_lines(pipe.validation.misdated_lines(), pipe.keyed, pipe.windows)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """book, label, reported_revenue of reported months not recomputed."""
    pipe = _pipe(spark, folder)
    return reconcile.missing_months(pipe.summary, pipe.reported)


def reconciliation_headline(spark: SparkSession, folder: str) -> DataFrame:
    """overstated, understated, months_matched, months."""
    pipe = _pipe(spark, folder)
    return reconcile.headline(pipe.causes, pipe.statuses)


def reconcile_books(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the marts, then store differences, causes and month checks; returns
    the month checks."""
    inputs = tables.read_inputs(spark, folder)
    root = _root(spark, "reconcile_books")
    run = new_run(root)
    pipe = _pipe(spark, folder)
    marts = close.build_marts(inputs, pipe.lines, run, pipe.flagged)
    result = close.reconcile_books(inputs, pipe.lines, marts.fact, marts.summary, run, marts.flagged)
    if marts.passed:
        publish(spark, root, run)
    return result.month_checks


# Reports


def checks_report(spark: SparkSession, folder: str) -> DataFrame:
    """book, month, label, status, revenue_before, revenue_now, change, why; also written
    as a formula-safe CSV with a header row."""
    pipe = _pipe(spark, folder)
    root = _root(spark, "checks_report")
    run = new_run(root)
    report = write_table(reports.checks_report(pipe.statuses, pipe.diffs, pipe.causes),
                         f"{run}/checks_report")
    reports.write_csv_report(report, f"{run}/checks.csv", ["book", "month"])
    publish(spark, root, run)
    return report


def formula_safe_export(spark: SparkSession, folder: str) -> DataFrame:
    """The checks report exactly as exported to CSV: every text that starts with ``=``
    (a branch's typed formula, a hand-typed label) gets a leading quote, so a spreadsheet
    opening the file shows it as text instead of running it."""
    pipe = _pipe(spark, folder)
    return reports.formula_safe_frame(
        reports.checks_report(pipe.statuses, pipe.diffs, pipe.causes))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt Summary under the business's headings, also written as CSV."""
    pipe = _pipe(spark, folder)
    root = _root(spark, "summary_report")
    run = new_run(root)
    report = write_table(reports.summary_report(pipe.summary), f"{run}/summary_report")
    reports.write_csv_report(report, f"{run}/summary.csv", ["Book", "_month"])
    publish(spark, root, run)
    return report.drop("_month")


def ordered_output(spark: SparkSession, folder: str) -> DataFrame:
    """pos, book, month, evidence: the checks report's months in order, each with its
    sorted stale-price evidence."""
    pipe = _pipe(spark, folder)
    return reports.ordered_evidence(pipe.statuses, pipe.causes)


def monthly_close(spark: SparkSession, folder: str) -> DataFrame:
    """The month-end run into a new run folder; returns the checks report, also of a run that
    its data checks keep from being published."""
    return close.monthly_close(spark, tables.read_inputs(spark, folder),
                               _root(spark, "monthly_close"), require_checks=False)


def company_checks_report(spark: SparkSession, folder: str) -> DataFrame:
    """month, books, n_new, n_match, n_explained, n_unexplained, revenue_gap, repeat_effect,
    price_effect, unexplained: the checks report over all branches."""
    pipe = _pipe(spark, folder)
    return reports.company_checks_report(pipe.statuses, pipe.causes)
