"""Storing tables by month."""

import time
from glob import glob

import pandas as pd

from salesrecon.plans.publish import write_table


def test_months_are_written_as_their_rows_come(spark, tmp_path):
    path = str(tmp_path / "sales")

    def halves(_):  # made-up sales; the second half waits for the files of the first
        half = pd.DataFrame({"month": ["2024-01", "2024-02"] * 50_000, "qty": range(100_000)})
        yield half
        end = time.monotonic() + 30
        while not glob(f"{path}/**/month=*/*.parquet", recursive=True):
            if time.monotonic() > end:
                raise TimeoutError("rows are held back until all have come")
            time.sleep(0.1)
        yield half

    limit = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    sales = spark.range(0, 1, 1, 1).mapInPandas(halves, "month string, qty long")
    stored = write_table(sales, path, ["month"])
    assert {r["month"]: r["count"] for r in stored.groupBy("month").count().collect()} == {
        "2024-01": 100_000, "2024-02": 100_000}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == limit
