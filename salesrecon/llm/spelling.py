"""Grouping spelling variants: words one edit apart, and the usual form of each.

A word's letters are a set of (letter, occurrence) pairs, a binary vector. One inserted, deleted or
replaced letter moves that vector by a Hamming distance of at most two. With every pair a part of
its own, the signatures that enumerate the parts left out come down to the word's letters and its
letters without one of them: two near words always share one of these. An edit also leaves the
first or the last half of a word as it is, which is hashed into the signature and keeps apart words
of equal letters in another order. Words are joined on equal signatures, then compared exactly.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import staged

#: What parts words: everything but Latin letters without and with accents.
BETWEEN_WORDS = r"[^a-zÀ-ÿ]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all texts, A to Z lower-cased. NULL has none."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select(F.explode(F.split(lower, BETWEEN_WORDS)).alias("word")).where(
        "word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def signatures(words: DataFrame) -> DataFrame:
    """``signature, side, word, n``: for each word the signatures of all its letters and of its
    letters without one of them, each with the half that an edit may leave as it is."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    cut = words.select("word", "n", letters.alias("letters"),
                       F.explode(F.sequence(F.lit(0), F.length("word"))).alias("k"))
    at = lambda k: F.substring("letters", k, F.lit(1))
    k = F.col("k")
    rest = F.when(k == 0, F.col("letters")).otherwise(
        F.concat(F.substring("letters", F.lit(1), k - 1), F.substring("letters", k + 1, F.length("letters"))))
    cut = cut.where((k < 2) | (at(k) != at(k - 1))).select("word", "n", rest.alias("rest"))
    size = F.length("rest")
    half = F.floor(size / 2).cast("int")
    first = F.substring("word", F.lit(1), half)
    last = F.substring("word", F.length("word") - (size - half) + 1, size - half)
    return cut.select("word", "n", F.posexplode(F.array(
        F.xxhash64(F.lit(0), first, "rest"), F.xxhash64(F.lit(1), last, "rest"))).alias("side", "signature"))


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by exactly one inserted, deleted or replaced character, once:
    ``word, n, other, other_n`` with ``word`` before ``other``.

    Both sides are shuffled. Each word has about fifteen signatures, which the size of the stored
    words doesn't show, so Spark would take them for a small table and gather them in the driver.
    """
    signed = signatures(words)
    other = signed.select("signature", "side", F.col("word").alias("other"), F.col("n").alias("other_n"))
    a, b = F.length("word"), F.length("other")
    half = F.floor((F.least(a, b) - (a == b).cast("int")) / 2).cast("int")
    start = lambda c: F.substring(c, F.lit(1), half)
    # Two words that share both halves meet twice; the first meeting counts.
    once = (F.col("side") == 0) | (start("word") != start("other"))
    return signed.join(other.hint("merge"), ["signature", "side"]).where(
        (F.col("word") < F.col("other")) & once & (F.levenshtein("word", "other", 1) == 1)
    ).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of words with a form: the form's form and so on, to the last. Each pass
    doubles the way followed."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_forms(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of each word of ``words`` (``word, n``; words once each).

    Only words of at least ``min_chars`` characters and ``min_count`` occurrences take part. Near
    words differ by exactly one edit. A word's ``form`` is its most frequent near word, ties going to
    the first in code-point order, if that is at least ``ratio`` (over 1) times as frequent, else NULL.
    ``root`` is the last form reached from the word, or the word itself. Returns ``word, form, root,
    n, n_near, form_n``. A NULL word takes no part.
    """
    words = staged(words.where((F.length("word") >= min_chars) & (F.col("n") >= min_count))
                   .select("word", F.col("n").cast("long").alias("n")), "words")
    sides: list[Column] = [F.struct(F.col(a).alias("word"), F.col(an).alias("n"), (-F.col(bn)).alias("less"),
                                    F.col(b).alias("near"))
                           for a, an, b, bn in (("word", "n", "other", "other_n"), ("other", "other_n", "word", "n"))]
    near = staged(near_words(words).select(F.inline(F.array(*sides))).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "near")).alias("best")), "near")
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                        F.when(usual, -F.col("best.less")).alias("form_n"))
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return words.join(forms.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
