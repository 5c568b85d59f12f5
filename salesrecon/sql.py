"""SQL statements stating what some jobs return, kept beside their code as ``.sql`` files.

They read the input tables as views named ``tab_rows`` and ``master_rows`` and serve as an
independent check of the Spark jobs (for example in DuckDB).
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent
STATEMENTS = {
    "workbook_tabs_scan": _HERE / "sources" / "workbook_tabs_scan.sql",
    "price_windows": _HERE / "operators" / "price_windows.sql",
    "first_price": _HERE / "operators" / "first_price.sql",
    "check_accepted_values": _HERE / "operators" / "check_accepted_values.sql",
}


def statement(name: str) -> str:
    """The SQL text of one job."""
    return STATEMENTS[name].read_text()
