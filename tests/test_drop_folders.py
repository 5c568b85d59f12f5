"""Export files read from a folder, in batch and as a stream.

The export contents are made up for these tests.
"""

from pathlib import Path

from salesrecon.operators.validate import Validation
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.drops import read_drop_folder
from salesrecon.streaming import DropStream, read_drop_stream
from salesrecon.streaming.drops import CELL_SCHEMA

HEADER = "Date,Invoice #,Customer,Product Code,Qty,Rep Code\n"


def write_exports(root: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_folder_of_exports_reads_as_drops(spark):
    root = new_run(f"{shared_folder(spark)}/tests/incoming")
    write_exports(local(root), {
        "BK-000001/2024-07.csv": HEADER + "2024-07-02,I1,Cafe,A,2,R1\n2024-07-03,I2,Deli,A,1,R1\n",
        "BK-000002/2024-07.csv": HEADER + "2024-07-09,I3,Cafe,A,x,R1\n",
    })
    drops = read_drop_folder(spark, root)
    assert sorted(r.path for r in drops.collect()) == [
        "incoming/BK-000001/2024-07.csv", "incoming/BK-000002/2024-07.csv"]
    empty = spark.createDataFrame([], CELL_SCHEMA)
    v = Validation(empty, drops, empty)
    assert sorted((r.book, r.source_row) for r in v.accepted_lines().collect()) == [
        ("BK-000001", 2), ("BK-000001", 3)]
    assert [(r.book, r.rule) for r in v.rejects().collect()] == [("BK-000002", "qty")]


def test_exports_landing_as_a_stream(spark):
    root = new_run(f"{shared_folder(spark)}/tests/landing")
    landing, out, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    write_exports(local(landing), {
        "BK-000001/2024-07.csv": HEADER + "2024-07-02,I1,Cafe,A,2,R1\n2024-07-02,I1,Cafe,A,2,R1\n",
    })
    stream = DropStream(spark, out)
    stream.start(read_drop_stream(spark, landing, fmt="binaryFile"), checkpoint).awaitTermination()
    write_exports(local(landing), {"BK-000001/2024-08.csv": HEADER + "2024-08-01,I9,Deli,A,1,R1\n"})
    stream.start(read_drop_stream(spark, landing, fmt="binaryFile"), checkpoint).awaitTermination()
    stream.follow().awaitTermination()
    lines = sorted((r.month, r.source_row) for r in stream.accepted_lines().collect())
    assert lines == [("2024-07", 2), ("2024-07", 3), ("2024-08", 2)]
    flags = {(r.month, r.source_row): r.is_repeat_paste for r in stream.repeat_flags().collect()}
    assert flags == {("2024-07", 2): False, ("2024-07", 3): True, ("2024-08", 2): False}
