"""The ordinal model on held-out documents and on made-up graded ones."""

import random

import numpy as np
from pyspark.sql import functions as F

from salesrecon.llm.toxicity import fit_ordinal, grade_toxicity, train_grades, without_toxic
from tests.llm.conftest import DOCS


def test_held_out_documents(spark, data_dir):
    read = lambda t: spark.read.parquet(str(data_dir / "sf0.1" / f"{t}.parquet"))
    docs, labels = read("documents"), read("labels")
    model = train_grades(docs, labels.where("doc_id % 3 != 0"))
    held = grade_toxicity(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    n = {(r.toxic, r.found): r["count"] for r in held.groupBy(
        "toxic", (F.col("severity") >= 0.5).alias("found")).count().collect()}
    caught, missed = n.get((1, True), 0), n.get((1, False), 0)
    # Some stored labels say "toxic" of texts without a harmful word, so not all can be caught.
    assert caught / (caught + missed) >= 0.85
    assert n.get((0, True), 0) <= 0.005 * n[(0, False)]


def test_severity_grows_with_the_grade(spark):
    # Made-up words: "bad", "worse" and "worst" stand for insults of growing strength.
    rng, rows = random.Random(3), []
    for k in range(900):
        grade = k % 4
        words = [f"w{rng.randrange(300)}" for _ in range(30)] + ["", "bad", "worse", "worst"][grade:grade + 1]
        rows.append((k, " ".join(words), grade))
    table = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = train_grades(table, table)
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    means = [r[1] for r in grade_toxicity(table, model).groupBy("toxic").agg(F.avg("severity")).orderBy("toxic").collect()]
    assert np.abs(np.array(means) - [0, 1, 2, 3]).max() < 0.35


def test_slopes_match_the_likelihood():
    # With one feature and two grades the model is logistic regression with a known answer.
    grade = np.array([0] * 30 + [1] * 10 + [0] * 10 + [1] * 30)
    doc = np.arange(40, 80)
    weights, thresholds = fit_ordinal(doc, np.zeros(40, int), 1, grade, rounds=3000, ridge=0)
    assert abs(thresholds[0] - np.log(3)) < 0.02 and abs(weights[0] - 2 * np.log(3)) < 0.03


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (None, "x"), (2, ""), (2, "")], DOCS).withColumn("severity", F.lit("s"))
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert grade_toxicity(docs, train_grades(docs, labels)).count() == 4
    kept = without_toxic(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == 4
    assert {r.severity for r in kept.collect()} == {"s"}
    assert without_toxic(docs.limit(0), labels).count() == 0
