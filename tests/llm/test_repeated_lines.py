"""Boilerplate removal against a plain Python version, on rows made up for these tests."""

from collections import Counter

from salesrecon.llm.repeated_lines import without_repeated_lines
from tests.llm.conftest import DOCS

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain(texts, min_documents, min_chars=1):
    texts = [t or "" for t in texts]
    seen = Counter(k for t in texts for k in {key(line) for line in t.split("\n")})
    gone = {k for k, n in seen.items() if n >= min_documents and len(k) >= min_chars}
    return [("\n".join(line for line in t.split("\n") if key(line) not in gone), t.count("\n") + 1,
             sum(key(line) in gone for line in t.split("\n"))) for t in texts]


TEXTS = [None, "", "\n\n", "Menu\nfresh bread", "  MENU\t\nrolls\nmenu", "menu\n\x0bÄpfel\n", "menu", "äpfel\nÄpfel\nmenu\r",
         " menu", "one\n" * 3000 + "menu\nlast", "x" * 200_000 + "\nmenu"]


def test_lines_of_many_documents_go(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), DOCS)
    for limits in ((2, 1), (4, 1), (4, 5), (1, 1)):
        got = without_repeated_lines(docs, *limits).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in got] == plain(TEXTS, *limits)


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "a\nb", "x", 7)] * 3 + [(None, "b\nc", None, 8), (None, "c", "y", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key1 string, n_lines int")
    got = without_repeated_lines(docs, 3)
    assert got.columns == ["doc_id", "text", "key1", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, "", "x", 2, 2)] * 3 + [(None, "c", None, 2, 1), (None, "c", "y", 1, 0)], key=repr)


def test_stored_documents(documents):
    rows = documents.select("doc_id", "text").collect()
    wanted = Counter((r.doc_id, *p) for r, p in zip(rows, plain([r.text for r in rows], 10)))
    assert Counter(map(tuple, without_repeated_lines(documents.select("doc_id", "text")).collect())) == wanted


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], DOCS)).isEmpty()
