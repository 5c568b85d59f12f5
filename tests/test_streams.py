"""Files that arrive as a stream, again or corrected. All exports are made up for these tests."""

from datetime import timedelta

import pandas as pd
import pytest

from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.streaming import DropStream
from salesrecon.streaming.drops import month_export
from tests.conftest import DROP_SCHEMA, SAVED, TAB_SCHEMA, day, row

HEAD = "Date,Invoice #,Customer,Product Code,Qty,Rep Code"
FULL = [HEAD, "2023-11-04,K-1,Anker,CK-7,2,R1", "2023-11-05,K-2,Anker,CK-7,1,R1", "2023-11-05,K-2,Anker,CK-7,1,R1"]
MASTER = [row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"),
          row("Products", 2, "CK-7", "Cake", "Cakes", 3, day("2023-01-01")),
          row("Reps", 1, "Rep Code", "Name", "Region"), row("Reps", 2, "R1", "Kim", "North")]


def batch(spark, *files):
    return spark.createDataFrame([
        (f"incoming/{book}/{name}", SAVED + timedelta(hours=hour), 1, bytearray("\n".join(lines).encode()))
        for book, name, hour, lines in files], DROP_SCHEMA)


@pytest.fixture
def stream(spark):
    tabs = [row("Raw - 2023-10", 1, *HEAD.split(",")),
            row("Raw - 2023-10", 2, day("2023-10-02"), "K-0", "Anker", "CK-7", "5", "R1", workbook="ledgers/B2.xlsx"),
            row("Raw - 2023-10", 1, *HEAD.split(","), workbook="ledgers/B2.xlsx")]
    s = DropStream(spark, new_run(f"{shared_folder(spark)}/tests/streams"),
                   spark.createDataFrame(tabs, TAB_SCHEMA), spark.createDataFrame(MASTER, TAB_SCHEMA))
    return s


def state(stream):
    stream.follow().awaitTermination()
    return (sorted((r.book, r.source_row) for r in stream.accepted_lines().collect()),
            sorted((r.book, r.source_row, r.rule) for r in stream.rejects().collect()),
            sorted((r.source_row, r.is_repeat_paste) for r in stream.repeat_flags().collect()),
            sorted((r.book, r.month, r.units) for r in stream.summaries().collect()))


def test_nothing_has_arrived(stream):
    assert state(stream) == ([], [], [], [("B2", "2023-10", 5)])


def test_a_shorter_correction_replaces_the_file(spark, stream):
    stream.process(batch(spark, ("B1", "2023-11.csv", 1, [*FULL, "2023-11-06,K-3,Anker,CK-7,half,R1"])), 0)
    lines = [("B1", 2), ("B1", 3), ("B1", 4)]
    assert state(stream) == (lines, [("B1", 5, "qty")], [(2, False), (3, False), (4, True)],
                             [("B1", "2023-11", 3), ("B2", "2023-10", 5)])
    stream.process(batch(spark, ("B1", "2023-11.csv", 2, FULL[:2])), 1)
    short = ([("B1", 2)], [], [(2, False)], [("B1", "2023-11", 2), ("B2", "2023-10", 5)])
    assert state(stream) == short
    # An older draft that arrives late changes nothing, nor does a batch that is replayed.
    for _ in range(2):
        stream.process(batch(spark, ("B1", "2023-11.csv", 0, FULL)), 2)
        assert state(stream) == short
    stream.process(batch(spark, ("B1", "2023-11.csv", 3, FULL[:1]), ("B1", "2023-11.csv", 1, FULL)), 3)
    assert state(stream) == ([], [], [], [("B2", "2023-10", 5)])


def test_a_first_batch_without_valid_lines(spark, stream):
    stream.process(batch(spark, ("B1", "november.csv", 1, FULL)), 0)
    assert state(stream) == ([], [("B1", None, "name")], [], [("B2", "2023-10", 5)])


def test_a_stopped_preparation_is_made_again(spark, stream, monkeypatch):
    again = DropStream(spark, new_run(f"{shared_folder(spark)}/tests/streams"), stream.tab_rows, stream.master_rows)
    monkeypatch.setattr(spark, "range", lambda _: 1 / 0)  # the last step
    with pytest.raises(ZeroDivisionError):
        again.follow()
    monkeypatch.undo()
    landing = new_run(f"{shared_folder(spark)}/tests/landing")
    batch(spark, ("B1", "2023-11.csv", 1, FULL)).write.parquet(landing)
    drops = spark.readStream.schema(DROP_SCHEMA).parquet(landing)
    again.start(drops, f"{landing}-progress").awaitTermination()
    assert state(again)[3] == [("B1", "2023-11", 3), ("B2", "2023-10", 5)]


class KeptState:
    """The part of Spark's group state that the function uses."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_state_keeps_no_lines():
    """The state names exports and their batches, however many lines they have."""
    state = KeptState()

    def take(source, version, lines, batch):
        frame = pd.DataFrame({"source": [source], "version": [version], "lines": [lines], "batch": [batch]})
        (month,) = month_export(("B1", "2024-01"), iter([frame]), state)
        return month["source"][0], month["arrived"][0]

    assert take("2024-01.csv", "2024-02-01 0", 1_000_000, 0) == ("2024-01.csv", 0)
    assert take("Raw - 2024-01", "-1", 5, -1) == (None, None)
    assert take("2024-01.csv", "2024-02-02 1", 0, 1) == ("Raw - 2024-01", -1)
    assert len(state.get[0]) < 200
