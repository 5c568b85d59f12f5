"""Incremental loads against full loads of the same exports, all made up for these tests."""

import random
from datetime import timedelta

import pytest

from salesrecon.operators.validate import LINE_COLUMNS, REJECT_COLUMNS
from salesrecon.plans.incremental import LineStore
from salesrecon.plans.pipeline import SalesPipeline
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from salesrecon.sources.drops import latest_files
from salesrecon.sources.tables import Inputs
from tests.conftest import DROP_SCHEMA, SAVED, TAB_SCHEMA, day, row

HEAD = "Date,Invoice #,Customer,Product Code,Qty,Rep Code"


def tab(month, *quantities, book="B1", hours=0):
    rows = [row(f"Raw - {month}", 1, *HEAD.split(","), workbook=f"ledgers/{book}.xlsx")]
    rows += [row(f"Raw - {month}", k, day(f"{month}-02"), f"K-{k}", "Anker", "CK-7", str(q), None,
                 workbook=f"ledgers/{book}.xlsx") for k, q in enumerate(quantities, 2)]
    return [(*r[:-1], SAVED + timedelta(hours=hours)) for r in rows]


def export(name, *quantities, book="B1", hours=0):
    text = "\n".join([HEAD, *[f"{name[:7]}-03,K-{k},,CK-7,{q}," for k, q in enumerate(quantities, 2)]])
    return (f"incoming/{book}/{name}", SAVED + timedelta(hours=hours), len(text), bytearray(text.encode()))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def load(spark):
    """Loads exports into a store, and compares it and the changes with a full load."""
    store = LineStore(spark, new_run(f"{shared_folder(spark)}/tests/incremental"))

    def step(tabs, drops, resent=()):
        before = rows(store.lines())
        tab_rows = spark.createDataFrame(tabs, TAB_SCHEMA)
        files = [spark.createDataFrame(f, DROP_SCHEMA) for f in (drops, resent)]
        changes = rows(store.load(tab_rows, *files))
        full = SalesPipeline(Inputs(tab_rows, spark.createDataFrame([], TAB_SCHEMA), latest_files(*files)))
        now = rows(full.lines.select(*LINE_COLUMNS))
        assert rows(store.lines()) == now
        assert rows(store.rejects()) == rows(full.validation.rejects().select(*REJECT_COLUMNS))
        assert changes == sorted([("removed", *r) for r in set(before) - set(now)]
                                 + [("added", *r) for r in set(now) - set(before)], key=repr)
        return changes

    step.store = store
    return step


def test_added_changed_and_withdrawn_exports(load):
    tabs = tab("2023-01", 1, 2, "half") + tab("2023-02", 4, book="B2")
    drops = [export("2023-02.csv", 5, 6), export("2023-03.csv", 7, book="B2"), export("march.csv", 8)]
    assert len(load(tabs, drops)) == 6
    first = load.store.parts()
    assert load(tabs, drops) == [] and load.store.parts() == first
    # One quantity is corrected, and an identical copy arrives: one month of lines is written.
    assert len(load(tabs, drops, [export("2023-02.csv", 5, 9, hours=1), export("2023-03.csv", 7, book="B2", hours=2)])) == 2
    second = load.store.parts()
    assert {k for k in second if second[k] != first[k]} == {("lines", "2023-02")}
    # An export overlaps with the workbook's month, is sent again empty, and is withdrawn.
    both = [*drops, export("2023-01.csv", 3)]
    assert [c[0] for c in load(tabs, both)] == ["added", "removed", "removed", "removed"]
    assert [c[0] for c in load(tabs, both, [export("2023-01.csv", hours=3)])] == ["added", "added"]
    assert load(tabs, drops) == []
    assert len(load(tab("2023-02", 4, book="B2", hours=5), drops[1:2])) == 4
    load([], [])
    assert load.store.parts() == {}


def test_a_stopped_load_is_repeated(load, monkeypatch):
    # Of two equally old copies that of the later delivery counts.
    load([], [export("2023-02.csv", 4)], [export("2023-02.csv", 5)])
    with monkeypatch.context() as m:
        m.setattr("salesrecon.plans.incremental.publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load([], [export("2023-02.csv", 6, hours=1)])
    assert [r.qty for r in load.store.lines().collect()] == [5]
    assert len(load([], [export("2023-02.csv", 6, hours=1)])) == 2


def test_any_order_of_deliveries_ends_alike(load):
    deal = random.Random(4)
    files = [export(f"2023-0{m}.csv", *deal.choices(range(9), k=deal.randint(0, 3)), book=b, hours=h)
             for m in (1, 2) for b in ("B1", "B2") for h in range(3)]
    deal.shuffle(files)
    for k in (5, 12):
        load(tab("2023-01", 1), files[:k])


def test_a_first_load_stores_each_line_once(spark):
    store = LineStore(spark, new_run(f"{shared_folder(spark)}/tests/incremental"))
    changes = store.load(spark.createDataFrame(tab("2023-01", 1, 2), TAB_SCHEMA),
                         spark.createDataFrame([export("2023-02.csv", 3)], DROP_SCHEMA))
    assert {c.change for c in changes.collect()} == {"added"}
    # What was added is read from the stored lines themselves, not from a second table.
    assert sorted(changes.inputFiles()) == sorted(store.lines().inputFiles())
