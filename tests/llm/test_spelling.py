"""Spelling forms against comparing every two words, on words made up for these tests."""

import random

import pytest

from salesrecon.llm.shared import staged
from salesrecon.llm.spelling import near_words, spelling_forms, word_counts
from tests.llm.conftest import DOCS

WORDS = "word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


@pytest.fixture(scope="module")
def counts():
    """Words over few letters, so that many are near, equal in letters or both."""
    deal = random.Random(5)
    words = {"".join(deal.choices("abé", k=deal.randint(5, 9))) for _ in range(700)}
    return {w: deal.choice([3, 3, 6, 12, 30, 100, 1000]) for w in sorted(words)} | {"aaaaa": 3, "aaaaaa": 6}


def test_every_near_pair_is_found_once(spark, counts):
    pairs = [tuple(r) for r in near_words(spark.createDataFrame(list(counts.items()), WORDS)).select("word", "other").collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in counts for b in counts if a < b and one_edit(a, b)}


def test_forms_and_roots(spark, counts):
    words = spark.createDataFrame([*counts.items(), (None, 50), ("aaab", 90), ("bbbba", 2)], WORDS)
    assert sorted(map(tuple, spelling_forms(words).collect())) == plain_forms(counts)


def test_chains_are_followed_to_the_end(spark):
    chain = {"b" * k + "a" * (30 - k): 3 * 2 ** k for k in range(31)}
    rows = spelling_forms(spark.createDataFrame(list(chain.items()), WORDS)).collect()
    assert {r.root for r in rows} == {"b" * 30}


def test_words_of_texts(spark):
    texts = [None, "", "Crème-BRÛLÉE, crème 2x", "ÉÉ éé\nX"]
    got = word_counts(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert dict(map(tuple, got.collect())) == {"crème": 2, "brÛlÉe": 1, "x": 2, "ÉÉ": 1, "éé": 1}
    assert spelling_forms(got).isEmpty()


def test_signatures_are_not_gathered_in_the_driver(spark):
    words = staged(spark.createDataFrame([("bread", 9), ("braed", 3), ("bred", 2)], WORDS), "words")
    plan = near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
