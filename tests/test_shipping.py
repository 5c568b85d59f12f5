"""The per-file decoder runs in executor Python workers that cannot import this package."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent

PROGRAM = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from salesrecon.sources.drops import csv_drop_scan
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .getOrCreate())
rows = spark.createDataFrame(
    [("incoming/BK-1/2024-07.csv", bytearray(b"Date,Qty\\n2024-07-01,2\\n"))],
    "path string, content binary")
print("records", csv_drop_scan(rows).count())
spark.stop()
"""


def test_decoder_runs_where_the_package_is_not_importable():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory(prefix="run-") as cwd:
        result = subprocess.run(
            [sys.executable, "-c", PROGRAM.format(repo=str(REPO))],
            cwd=cwd, env=env, capture_output=True, text=True, timeout=300,
        )
    assert "records 2" in result.stdout, result.stderr[-2000:]
