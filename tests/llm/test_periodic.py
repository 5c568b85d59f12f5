"""Periodic runs against comparing a text with itself word by word, on texts made up for these tests."""

import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from salesrecon.llm.periodic import collapse_runs, find_runs
from tests.llm.conftest import DOCS


def plain_runs(words, min_length=6, min_periods=4):
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_length, min_periods * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 9)), max_size=8))
def test_runs_of_repetitive_texts(parts):
    words = [w for block, times in parts for w in block * times]
    assert find_runs(words) == plain_runs(words)
    assert find_runs(words, 4, 2) == plain_runs(words, 4, 2)


def test_long_texts_take_no_long_time():
    deal = random.Random(3)
    few = deal.choices("abcdefgh", k=60_000)
    assert find_runs(few) == find_runs(few + ["end"])
    assert find_runs(["a", "b"] * 200_000) == [(0, 400_000, 2)]
    rare = ["b" if deal.random() < 0.01 else "a" for _ in range(4000)]
    assert find_runs(rare) == plain_runs(rare)


def test_documents_keep_their_columns(spark):
    texts = [None, "", " ", "a b " * 5 + "c", "x\x1cy " * 7 + "Ä Ä Ä", "la la la la la la\tla\nend end", "no run here"]
    rows = [(k, t, k * 2, "own") for k, t in enumerate(texts)] + [(None, "go " * 6, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a column` int, doc string")
    got = collapse_runs(docs).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "a column", "doc", "runs", "strongest"}
    for row, (doc_id, text, number, own) in zip(sorted(got, key=repr), sorted(rows, key=repr)):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert tuple(row)[:4] == (doc_id, collapsed(words, runs), number, own)
        assert [tuple(r) for r in row.runs] == runs and (row.strongest and tuple(row.strongest)) == best


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], DOCS)).isEmpty()
