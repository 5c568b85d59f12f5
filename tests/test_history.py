"""Summaries as known at a date against a run on what had arrived by then. All exports are made up."""

from datetime import timedelta

from salesrecon.operators.summary import SUMMARY_COLUMNS
from salesrecon.plans.history import summary_as_of, summary_history
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run, write_table
from salesrecon.session import shared_folder
from salesrecon.sources.drops import latest_files
from salesrecon.sources.tables import Inputs
from tests.conftest import DROP_SCHEMA, SAVED, TAB_SCHEMA, day, row
from tests.test_incremental import export, rows, tab

MASTER = [row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
          row("Products", 2, "CK-7", "Cake", "Cakes", 3, day("2023-01-01"))]


def test_every_moment_equals_a_run_on_what_had_arrived(spark):
    tabs = tab("2023-01", 1, 2, hours=4) + tab("2023-02", 5, book="B|2")
    first = [export("2023-01.csv", 4), export("2023-02.csv", 1, hours=1), export("2023-03.csv", 1, 1, hours=2),
             export("march.csv", 3)]
    # Sent again: empty, which frees the workbook's month; an older draft; equal figures; at the same time.
    again = [export("2023-01.csv", hours=6), export("2023-02.csv", 9, hours=-3), export("2023-02.csv", 1, hours=5),
             export("2023-02.csv", 2, hours=7), export("2023-03.csv", 8, hours=2)]
    tab_rows, master = (spark.createDataFrame(r, TAB_SCHEMA) for r in (tabs, MASTER))
    files = [spark.createDataFrame(f, DROP_SCHEMA) for f in (first, again)]
    run = new_run(f"{shared_folder(spark)}/tests/history")
    history = write_table(summary_history(Inputs(tab_rows, master, files[0]), files, f"{run}.staging"), f"{run}/history")
    hour = lambda t: (t - SAVED) // timedelta(hours=1)
    assert sorted((r.book, r.month, hour(r.known_from), r.known_to and hour(r.known_to), r.units) for r in history.collect()) == [
        ("B1", "2023-01", 0, 4, 4), ("B1", "2023-01", 6, None, 3), ("B1", "2023-02", -3, 1, 9), ("B1", "2023-02", 1, 7, 1),
        ("B1", "2023-02", 7, None, 2), ("B1", "2023-03", 2, None, 8), ("B|2", "2023-02", 0, None, 5)]
    for hours in (0, 5, 8):
        at = SAVED + timedelta(hours=hours)
        had = Inputs(tab_rows.where(tab_rows.saved_at <= at), master,
                     latest_files(*[f.where(f.modified_at <= at) for f in files]))
        assert rows(summary_as_of(history, at)) == rows(SalesPipeline(had).summary.select(*SUMMARY_COLUMNS))
