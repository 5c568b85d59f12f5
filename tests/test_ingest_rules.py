"""What branches get wrong in their exports, one case for each rule.

All exports here are made up for these tests. Each case spoils one thing in an export that is
otherwise fine, and says which rule must catch it and in which row.
"""

import pytest
from pyspark.sql import functions as F

from salesrecon.functions import iso_date, strip_space, whole_number
from salesrecon.operators.validate import Validation, first_reject, reject_summary
from salesrecon.sources.drops import csv_drop_scan, drop_encodings
from tests.conftest import day, drop, make_inputs, row

COLUMNS = "Date,Invoice #,Customer,Product Code,Qty,Rep Code"
ORDERS = ["2023-11-04,K-310,Müller & Søn,CK-7,12,R20", "2023-11-19,K-311,,CK-7,-3,",
          "2023-11-30,K-312,Zum Anker,ck-8,1,R21"]


def export(*rows, header=COLUMNS, line_end="\n"):
    return line_end.join([header, *rows, ""])


def validated(spark, drops=(), tabs=(), master=()):
    inputs = make_inputs(spark, list(tabs), list(master), list(drops))
    return Validation(inputs.tab_rows, inputs.drop_files, inputs.master_rows)


# name: (file name, its bytes, rule that refuses something, row it names)
FAULTS = {
    "copy of a download": ("2023-11 (2).csv", export(*ORDERS).encode(), "name", None),
    "month in words": ("nov2023.csv", export(*ORDERS).encode(), "name", None),
    "no bytes": ("2023-11.csv", b"", "empty", None),
    "only a byte-order mark": ("2023-11.csv", b"\xef\xbb\xbf", "empty", None),
    "bytes of no known encoding": ("2023-11.csv", export(*ORDERS).encode() + b"\x9d\xff", "encoding", None),
    "columns swapped": ("2023-11.csv", export(*ORDERS, header="Invoice #," + COLUMNS[:4]).encode(), "header", None),
    "row cut to four cells": ("2023-11.csv", export(*ORDERS, "2023-11-30,K-313,Anker,CK-7").encode(), "width", 5),
    "day first": ("2023-11.csv", export("19.11.2023,K-1,Anker,CK-7,1,R20", *ORDERS).encode(), "date", 2),
    "half a cake": ("2023-11.csv", export(*ORDERS[:1], "2023-11-05,K-2,Anker,CK-7,0.5,R20").encode(), "qty", 3),
    "late line": ("2023-11.csv", export(*ORDERS, "", "2023-10-31,K-3,Anker,CK-7,1,R20").encode(), "period", 6),
}


@pytest.fixture(scope="module")
def faults(spark):
    files = [drop(f"incoming/BK-{k:06}/{name}", content)
             for k, (name, content, _, _) in enumerate(FAULTS.values())]
    found = {}
    for r in validated(spark, files).rejects().collect():
        found.setdefault(r.book, []).append(r)
    return found


@pytest.mark.parametrize("case", FAULTS)
def test_a_fault_is_refused_once_and_located(faults, case):
    name, _, rule, line = FAULTS[case]
    (reject,) = faults[f"BK-{list(FAULTS).index(case):06}"]
    assert (reject.source, reject.rule, reject.source_row) == (name, rule, line)
    assert reject.message.startswith(f"{reject.book}/{name}")


@pytest.mark.parametrize("encode", [
    lambda t: t.encode(), lambda t: b"\xef\xbb\xbf" + t.encode(), lambda t: t.encode("cp1252"),
    lambda t: t.replace("\n", "\r\n").encode()], ids=["utf-8", "marked", "cp1252", "crlf"])
def test_good_exports_load_however_saved(spark, encode):
    v = validated(spark, [drop("incoming/BK-000001/2023-11.csv", encode(export(*ORDERS)))])
    lines = sorted((r.source_row, r.customer, r.product_code, r.qty, r.rep_code)
                   for r in v.accepted_lines().collect())
    assert lines == [(2, "Müller & Søn", "CK-7", 12, "R20"), (3, None, "CK-7", -3, None),
                     (4, "Zum Anker", "ck-8", 1, "R21")]
    assert v.rejects().isEmpty()


def test_a_note_of_a_megabyte_loses_nothing(spark):
    note = "ring twice\n" * 100_000
    content = export(f'{ORDERS[0]},"{note}"', *ORDERS[1:], header=COLUMNS + ",Notes").encode()
    file = drop("incoming/BK-000001/2023-11.csv", content)
    v = validated(spark, [file])
    assert sorted(r.source_row for r in v.accepted_lines().collect()) == [2, 3, 4]
    records = csv_drop_scan(make_inputs(spark, [], [], [file]).drop_files)
    assert records.where("record_no = 2").select(F.length(F.get("cells", F.lit(6)))).first()[0] == len(note)


def test_many_records_are_numbered_through(spark):
    rows = [ORDERS[0]] * 12_000
    file = drop("incoming/BK-000001/2023-11.csv", export(*rows).encode())
    got = csv_drop_scan(make_inputs(spark, [], [], [file]).drop_files).agg(
        F.count("*"), F.count_distinct("record_no"), F.max("record_no")).first()
    assert tuple(got) == (12_001,) * 3


def test_only_exports_are_read_for_their_encoding(spark):
    files = make_inputs(spark, [], [], [
        drop("incoming/BK-000001/readme.txt", b"hello"),
        drop("incoming/BK-000001/2023-11.csv", "é".encode("cp1252")),
        drop("incoming/BK-000001/2023-12.csv", b"\x8d")]).drop_files
    got = sorted((r.path[-11:], r.encoding, r.ok) for r in drop_encodings(files).collect())
    assert got == [("2023-11.csv", "cp1252", True), ("2023-12.csv", None, False)]


def test_a_month_sent_twice_is_refused_whole(spark):
    head = COLUMNS.split(",")
    tab = [row("Raw - 2023-11", 1, *head),
           row("Raw - 2023-11", 7, day("2023-11-02"), "K-1", "\tAnker ", "CK-7", "4.0", "R20"),
           row("Raw - 2023-09", 1, *head),
           row("Raw - 2023-09", 2, None, "", None, None, None, None),
           row("Raw - 2023-09", 9, day("2023-09-02"), "K-0", "\tAnker ", "CK-7", "4.0", "R20")]
    price = row("Products", 4, "CK-7", "Cake", "Cakes", "ask", day("2023-01-01"))
    v = validated(spark, [drop("incoming/BK-000001/2023-11.csv", export(*ORDERS).encode())], tab,
                  [row("Products", 1, "Code", "Name", "Category", "Unit Price", "Effective From"), price])
    (line,) = v.accepted_lines().collect()
    assert (line.source, line.source_row, line.customer, line.qty) == ("Raw - 2023-09", 9, "Anker", 4)
    (both,) = v.overlaps.collect()
    assert (both.month, both.sources) == ("2023-11", ["2023-11.csv", "Raw - 2023-11"])
    counts = {(r.book, r.rule): r.rejects for r in reject_summary(v.rejects()).collect()}
    assert counts == {("BK-000001", "overlap"): 2, (None, "price"): 1}
    assert first_reject(v.rejects()).first().source == "Products"


NUMBERS = {
    "12": 12, "12.000": 12, "-0": 0, "+4": 4, "3e2": 300, "2500e-2": 25, ".0": 0, "5.": 5, "0e-9": 0,
    "2.00000000000000000001": None, "1e-400": None, "25e-1": None, "1e400": None, "2147483648": None,
    "-2147483648": -2147483648, ".": None, "e5": None, "dozen": None, "1,5": None, "0x1f": None, "": None,
}
DAYS = {
    "2023-11-04": "2023-11-04", "2023-11-04 18:05:00": "2023-11-04", "20231104": "2023-11-04",
    "2023-02-29": None, "04/11/2023": None, "2023-11": None, "yesterday": None, "": None,
}


@pytest.mark.parametrize("read, cases", [
    (whole_number, NUMBERS), (lambda c: iso_date(c).cast("string"), DAYS)], ids=["quantities", "dates"])
def test_cells_are_read_strictly(spark, read, cases):
    table = spark.createDataFrame([(t,) for t in [*cases, None]], "t string")
    got = {r.t: r.v for r in table.select("t", read(strip_space(F.col("t"))).alias("v")).collect()}
    assert got == {**cases, None: None}
