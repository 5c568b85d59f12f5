"""Toxicity grades by cumulative-link ordinal regression.

Grades are ordered: 0 is harmless, higher ones are worse. The probability that a document's
grade is at most k is the logistic function of a threshold for k less the document's score. All
thresholds share one weight for each feature. Features say which words, and which beginnings
of words, a text has; beginnings cover inflected and disguised forms.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import plain_words, staged

BEGINNINGS = (4, 5, 6)
MAX_FEATURES = 1000


@dataclass(frozen=True)
class GradeModel:
    """Weights of feature hashes, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def text_features(text: Column) -> Column:
    """Distinct hashes of a text's words and of their first letters."""
    words = F.array_distinct(plain_words(text))
    starts = [F.transform(F.array_distinct(F.transform(
        F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.substring(w, 1, n))),
        lambda w, n=n: F.xxhash64(w, F.lit(n))) for n in BEGINNINGS]
    return F.concat(F.transform(words, lambda w: F.xxhash64(w)), *starts)


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, n_features: int, grade: np.ndarray,
                rounds: int = 1500, ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood (Adam over all rows), from the features
    that documents have, as pairs (``doc``, ``feature``)."""
    n, top = len(grade), max(int(grade.max(initial=0)), 1)
    shares = np.clip([(grade <= k).mean() if n else 0.5 for k in range(top)], 1e-3, 1 - 1e-3)
    start = np.log(shares / (1 - shares))
    # The first threshold, then the logarithms of the steps to the next ones.
    values = np.concatenate([np.zeros(n_features), start[:1],
                             np.log(np.maximum(np.diff(start), 1e-2))])
    m, v = np.zeros_like(values), np.zeros_like(values)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def thresholds() -> np.ndarray:
        return values[n_features] + np.concatenate([[0], np.cumsum(np.exp(values[n_features + 1:]))])

    for t in range(1, rounds + 1 if n else 1):
        cuts = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        score = np.bincount(doc, values[feature], n)
        upper, lower = logistic(cuts[grade + 1] - score), logistic(cuts[grade] - score)
        p = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / p, lower * (1 - lower) / p
        slope = np.zeros_like(values)
        slope[:n_features] = np.bincount(feature, (up - low)[doc], n_features) / n
        slope[:n_features] += ridge * values[:n_features]
        by_cut = (np.bincount(grade, -up, top + 1)[:top] + np.bincount(grade, low, top + 1)[1:]) / n
        after = np.cumsum(by_cut[::-1])[::-1]
        slope[n_features] = after[0]
        slope[n_features + 1:] = after[1:] * np.exp(values[n_features + 1:])
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        values = values - 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-9)
    return values[:n_features], thresholds()


def train_grades(docs: DataFrame, labels: DataFrame, grade: str = "toxic",
                 max_rows: int = 8000) -> GradeModel:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and whole-number grades from 0; rows with a NULL in either are
    left out. At most ``max_rows`` labelled rows are used, chosen by a hash of ``doc_id``; this
    bounds what the fit holds in memory. Of their features, those that differ most in grade are
    weighted, ``MAX_FEATURES`` at most. Without labels every document gets the same grade.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(grade).isNotNull()).select(
        F.col("doc_id").alias("labelled"), F.col(grade).cast("int").alias("grade")
    ).orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows)
    rows = staged(docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled")
    ).select("grade", text_features(F.col("text")).alias("features")), "labelled")
    mean, spread = rows.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if not spread:
        return GradeModel(np.empty(0, np.int64), np.empty(0), np.array([20.0]))
    # How far the grades of the texts with a feature are from the mean, in standard errors.
    telling = F.abs(F.sum(F.col("grade") - mean)) / (spread * F.sqrt(F.count(F.lit(1))))
    best = rows.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(
        telling.alias("telling"), F.count(F.lit(1)).alias("seen")).where(
        "telling >= 4 and seen >= 3").orderBy(F.desc("telling"), "feature").limit(MAX_FEATURES)
    hashes = np.sort(np.array([r["feature"] for r in best.collect()], np.int64))
    held = rows.select("grade", F.array_intersect("features", literal(hashes, "bigint")).alias("held")).toPandas()
    doc = np.repeat(np.arange(len(held)), held["held"].str.len())
    feature = np.searchsorted(hashes, np.concatenate([np.empty(0, np.int64), *held["held"]]))
    weights, thresholds = fit_ordinal(doc, feature, len(hashes), held["grade"].to_numpy(np.int64))
    return GradeModel(hashes, weights, thresholds)


def literal(values: np.ndarray, kind: str) -> Column:
    """An array column that holds the same numbers in every row."""
    return F.expr(f"from_json('{values.tolist()}', 'array<{kind}>')")


def severity(text: Column, model: GradeModel) -> Column:
    """A text's expected grade, from 0 to the highest one.

    A NULL or empty text has no features and gets the grade that the thresholds alone give.
    """
    score = F.lit(0.0)
    if len(model.features):
        known, weights = literal(model.features, "bigint"), literal(model.weights, "double")
        score = F.aggregate(
            F.array_intersect(text_features(text), known), score,
            lambda s, h: s + F.get(weights, (F.array_position(known, h) - 1).cast("int")))
    grade = lambda s: sum(1 / (1 + F.exp(F.lit(float(t)) - s)) for t in model.thresholds)
    # The score is bound once, however many thresholds use it.
    return F.get(F.transform(F.array(score), grade), F.lit(0))


def grade_toxicity(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with its texts' ``severity``, which replaces a column of that name. Repeated rows
    get equal grades."""
    return docs.withColumn("severity", severity(F.col("text"), model))


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those whose expected severity is ``least`` or more."""
    return docs.where(severity(F.col("text"), train_grades(docs, labels)) < least)
