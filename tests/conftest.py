import os
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from salesrecon.session import shared_folder
from salesrecon.sources.tables import Inputs

TAB_SCHEMA = "workbook string, sheet string, row_no int, kinds string, cells array<string>, saved_at timestamp"
DROP_SCHEMA = "path string, modified_at timestamp, length long, content binary"
SAVED = datetime(2025, 1, 6, 9, 0, 0)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesrecon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    shared_folder(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def row(sheet, row_no, *cells, workbook="ledgers/BK-000001.xlsx"):
    """A stored workbook row; kinds: d for yyyy-MM-dd text, n for numbers, s otherwise."""
    kinds = ""
    for c in cells:
        if c is None:
            kinds += "-"
        elif isinstance(c, (int, float)):
            kinds += "n"
        elif len(c) == 19 and c[4] == "-" and c[13] == ":":
            kinds += "d"
        else:
            kinds += "s"
    text = [None if c is None else (str(c) if not isinstance(c, float) else f"{c:g}") for c in cells]
    return (workbook, sheet, row_no, kinds, text, SAVED)


def day(text):
    """A date cell as the workbook stores it."""
    return f"{text} 00:00:00"


def drop(path, content: bytes):
    return (path, SAVED, len(content), bytearray(content))


def make_inputs(spark, tabs, master, drops) -> Inputs:
    return Inputs(
        tab_rows=spark.createDataFrame(tabs, TAB_SCHEMA),
        master_rows=spark.createDataFrame(master, TAB_SCHEMA),
        drop_files=spark.createDataFrame(drops, DROP_SCHEMA),
    )
