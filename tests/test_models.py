"""Splits, tuning, metrics, saving and scoring of the classifiers."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F
from privlake.operators import features as ft
from privlake.operators import models as md


def test_metrics_on_fixed_predictions(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    acc = md.accuracy_table(df).first()
    assert (acc.accuracy, acc.result) == (75.0, "75.0")
    assert md.weighted_f1_table(df).first().f1 == pytest.approx(0.7667, abs=1e-4)
    assert sorted(map(tuple, md.confusion_counts(df).collect())) == [(0.0, 0.0, 2), (0.0, 1.0, 1), (1.0, 1.0, 1)]
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    assert md.weighted_f1_table(df).first().f1 == pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(df))


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(20000).select(F.col("id").alias("k"))
    a = df.select("k", md.split_part(["k"]).alias("p"))
    b = df.repartition(7).select("k", md.split_part(["k"]).alias("p"))
    rows = dict(map(tuple, a.collect()))
    assert rows == dict(map(tuple, b.collect()))
    share = sum(p == "train" for p in rows.values()) / len(rows)
    assert abs(share - 0.7) < 0.01


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up reviews: positives use only 'good'/'film', negatives 'bad'/'terrible'.
    rnd = random.Random(5)
    rows = []
    for i in range(200):
        words = ["good", "film"] if i % 2 == 0 else ["bad", "terrible"]
        rows.append((i, [rnd.choice(words) for _ in range(6)], float(i % 2)))
    df = spark.createDataFrame(rows, "review_id long, tokens array<string>, label double")
    return ft.hashed_term_counts(df)


def test_separable_set_is_learned(spark, separable, tmp_path):
    train, test = md.train_test(separable, ["review_id"])
    cv = md.tune_logistic_regression(train, ["review_id"])
    pred = cv.transform(test)
    assert md.accuracy_table(pred).first().accuracy >= 95.0
    summary = md.cv_summary(cv)
    assert [s[0] for s in summary] == [10, 15, 20] and sum(s[2] for s in summary) == 1
    assert all(0.0 <= s[1] <= 1.0 for s in summary)
    path = str(tmp_path / "model")
    cv.write().overwrite().save(path)
    cv.write().overwrite().save(path)
    again = CrossValidatorModel.load(path).transform(test).select("review_id", "prediction")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pred.select("review_id", "prediction").collect()))
    probs = pred.select(F.aggregate(md.vector_to_array_col("probability"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r.s - 1.0) < 1e-6 for r in probs.collect())
    rows = md.coefficient_rows(md.best_model(cv))
    assert len(rows) == 251 and {f for _, f, _ in rows} == set(range(-1, 250))


def test_generic_tuning_with_other_estimator(spark, separable):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.tuning import ParamGridBuilder

    nb = NaiveBayes(featuresCol="features", labelCol="label")
    grid = ParamGridBuilder().addGrid(nb.smoothing, [0.5, 1.0]).build()
    train, test = md.train_test(separable, ["review_id"])
    cv = md.tune(nb, grid, train, ["review_id"])
    assert len(cv.avgMetrics) == 2
    assert md.accuracy_table(cv.transform(test)).first().accuracy >= 95.0
