"""Removing copies and flagging repeats with stored intermediate tables, which shuffles only the groups
that have some, gives what the plain way gives. The rows are made up for these tests."""

from collections import Counter

import pytest

from salesrecon.operators import dedupe
from salesrecon.plans.publish import new_run, write_table
from salesrecon.session import shared_folder


@pytest.fixture
def materialize(spark):
    folder = new_run(f"{shared_folder(spark)}/tests/copies")
    return lambda df, name: write_table(df, f"{folder}/{name}")


def rows_of(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_copies_of_rows(spark, materialize, monkeypatch, most):
    monkeypatch.setattr(dedupe, "BROADCAST_GROUPS", most)
    rows = [("B1", "a", n, "x") for n in range(1, 200)] + [("B2", "a", n, "x") for n in range(1, 70)]
    rows += [("B1", "a", 130, "x"), ("B1", "a", 130, "y"), ("B2", "a", 64, "x"), (None, "a", 1, "x"),
             (None, "a", 1, "x"), ("B3", "a", None, "x"), ("B3", "a", None, "x"), ("B3", "a", -1, "x")]
    table = spark.createDataFrame(rows, "book string, source string, row_no int, cell string")
    single = dedupe.without_copies(table, ["book", "source"], "row_no", materialize)
    assert rows_of(single) == rows_of(table.distinct())


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_repeats_by_month(spark, materialize, monkeypatch, most):
    monkeypatch.setattr(dedupe, "BROADCAST_GROUPS", most)
    rows = [("B1", m, n, f"k{n % 7 if m == '2024-02' else n}") for m in ("2024-01", "2024-02") for n in range(20)]
    rows += [("B2", "2024-02", 5, "k1"), ("B2", None, 6, "k1")]
    lines = spark.createDataFrame(rows, "book string, month string, source_row int, line_key string")
    flagged = dedupe.flag_repeats(lines, materialize=materialize)
    assert rows_of(flagged) == rows_of(dedupe.flag_repeats(lines))
    assert flagged.where("is_repeat_paste").count() == 13


@pytest.fixture
def apart(monkeypatch):
    """How many rows each split keeps together with others, so that they are shuffled whole."""
    counts, split = [], dedupe.split_groups

    def counted(*args):
        once, several = split(*args)
        counts.append(several.count())
        return once, several

    monkeypatch.setattr(dedupe, "split_groups", counted)
    return counts


def test_only_repeated_lines_are_shuffled(spark, materialize, apart):
    rows = [("B1", "2024-01", n, f"k{n}") for n in range(1000)] + [("B1", "2024-01", 1000, "k5")]
    lines = spark.createDataFrame(rows, "book string, month string, source_row int, line_key string")
    flagged = dedupe.flag_repeats(lines, materialize=materialize)
    assert [r.source_row for r in flagged.where("is_repeat_paste").collect()] == [1000]
    assert flagged.count() == 1001
    assert 2 <= apart[0] < 20


def test_rows_with_a_key_of_their_own(spark, materialize):
    rows = [(f"k{n}", n) for n in range(50)] + [("k7", 50), (None, 51), (None, 52)]
    once, several = dedupe.split_repeated(spark.createDataFrame(rows, "key string, n int"), "key", materialize, "keys")
    assert sorted(r.n for r in several.collect()) == [7, 50, 51, 52]
    assert sorted(r.n for r in once.collect()) == [n for n in range(50) if n != 7]


def test_many_repeated_keys_do_not_make_all_rows_be_shuffled(spark, materialize, monkeypatch):
    monkeypatch.setattr(dedupe, "BROADCAST_GROUPS", 100)
    monkeypatch.setattr(dedupe, "KEY_SLOTS", 100)
    rows = [(f"k{n}", n) for n in range(3000)] + [(f"k{n}", 3000 + n) for n in range(150)]
    once, several = dedupe.split_repeated(spark.createDataFrame(rows, "key string, n int"), "key", materialize, "keys")
    together = {r.n for r in several.collect()}
    assert {*range(150), *range(3000, 3150)} <= together and len(together) < 600
    assert once.count() == 3150 - len(together)
