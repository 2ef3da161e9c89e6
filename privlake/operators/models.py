"""Training and evaluation of the review classifiers with Spark ML.

Splits and cross-validation folds come from a seeded hash of each row's key
rather than ``randomSplit``: the assignment of a row never depends on how the
data happens to be partitioned, so reruns and restarts see the same parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlake.functions.formatting import truncate_score

SPLIT_SEED = 11
TRAIN_FRACTION = 0.7
MAX_ITER_GRID = (10, 15, 20)
NUM_FOLDS = 2
_RESOLUTION = 1_000_000


def unit_hash(keys: Sequence[str], seed: int) -> Column:
    """A value in [0, 1) from a seeded 64-bit hash of the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def split_part(keys: Sequence[str], seed: int = SPLIT_SEED,
               train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' for about ``train_fraction`` of the rows, else 'test'.

    Rows equal on the keys always land in the same part."""
    return F.when(unit_hash(keys, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test(df: DataFrame, keys: Sequence[str], seed: int = SPLIT_SEED,
               train_fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    part = split_part(keys, seed, train_fraction)
    return df.where(part == "train"), df.where(part == "test")


def with_folds(df: DataFrame, keys: Sequence[str], num_folds: int = NUM_FOLDS,
               seed: int = SPLIT_SEED, fold_col: str = "fold") -> DataFrame:
    """Add a fold number in [0, num_folds) from a hash independent of the split."""
    h = F.xxhash64(F.lit(seed * 7919 + 1), *[F.col(k) for k in keys])
    return df.withColumn(fold_col, F.pmod(h, F.lit(num_folds)).cast("int"))


def logistic_regression(features_col: str = "features", label_col: str = "label",
                        **params) -> LogisticRegression:
    """Default settings: no regularisation, intercept, standardisation,
    threshold 0.5, binomial for two labels else multinomial."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, **params)


def weighted_f1_evaluator(label_col: str = "label") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label_col, metricName="f1")


@dataclass(frozen=True)
class TuningSettings:
    max_iters: tuple[int, ...] = MAX_ITER_GRID
    num_folds: int = NUM_FOLDS
    seed: int = SPLIT_SEED
    parallelism: int = 3


def tune(estimator, grid, train: DataFrame, keys: Sequence[str], label_col: str = "label",
         settings: TuningSettings = TuningSettings(), evaluator=None) -> CrossValidatorModel:
    """k-fold search of any estimator over a parameter grid (weighted F1 by
    default), refitting the winner on all of ``train``.  Folds come from a
    seeded hash of ``keys``; ties go to the earlier grid entry."""
    folded = with_folds(train, keys, settings.num_folds, settings.seed)
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid,
                        evaluator=evaluator or weighted_f1_evaluator(label_col), numFolds=settings.num_folds,
                        foldCol="fold", parallelism=settings.parallelism, seed=settings.seed)
    return cv.fit(folded)


def tune_logistic_regression(train: DataFrame, keys: Sequence[str], features_col: str = "features",
                             label_col: str = "label",
                             settings: TuningSettings = TuningSettings()) -> CrossValidatorModel:
    """Choose ``maxIter`` among ``settings.max_iters`` by k-fold weighted F1."""
    lr = logistic_regression(features_col, label_col)
    grid = ParamGridBuilder().addGrid(lr.maxIter, list(settings.max_iters)).build()
    return tune(lr, grid, train, keys, label_col, settings)


def default_classifiers(settings: TuningSettings = TuningSettings()) -> dict[str, Callable]:
    """Functions of (training rows, keys) that fit one classifier each, by name."""
    return {
        "LogisticRegression": lambda train, keys: tune_logistic_regression(train, keys, settings=settings),
        "NaiveBayes": lambda train, keys: NaiveBayes(modelType="multinomial").fit(train),
        "RandomForestClassifier": lambda train, keys: RandomForestClassifier(seed=settings.seed).fit(train),
    }


def cv_summary(model: CrossValidatorModel) -> list[tuple[int, float, bool]]:
    """(max_iter, average metric, chosen) per candidate of a fitted search."""
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    out = []
    for i, (pm, m) in enumerate(zip(model.getEstimatorParamMaps(), metrics)):
        max_iter = next(v for p, v in pm.items() if p.name == "maxIter")
        out.append((int(max_iter), float(m), i == best))
    return out


def vector_to_array_col(col: str) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def best_model(model) -> LogisticRegressionModel:
    return model.bestModel if isinstance(model, CrossValidatorModel) else model


def coefficient_rows(model: LogisticRegressionModel) -> list[tuple[int, int, float]]:
    """(class_index, feature, weight) for the coefficient matrix plus the
    intercept of each class as feature -1.  A binomial model has one row of
    coefficients, class_index 0."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for c in range(matrix.shape[0]):
        rows += [(c, j, float(w)) for j, w in enumerate(matrix[c])]
        rows.append((c, -1, float(intercepts[c])))
    return rows


# ---------------------------------------------------------------- metrics

def confusion_counts(pred: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    return pred.groupBy(label_col, prediction_col).agg(F.count(F.lit(1)).alias("n_rows"))


def accuracy(label_col: str = "label", prediction_col: str = "prediction") -> Column:
    """Percent of rows predicted correctly, from whole counts: 29 of 100 is 29.0."""
    return F.lit(100.0) * F.count_if(F.col(label_col) == F.col(prediction_col)) / F.count(F.lit(1))


def accuracy_table(pred: DataFrame, label_col: str = "label",
                   prediction_col: str = "prediction") -> DataFrame:
    """One row: accuracy in percent and its five-character report text."""
    acc = pred.agg(accuracy(label_col, prediction_col).alias("accuracy"))
    return acc.select("accuracy", truncate_score("accuracy").alias("result"))


def weighted_f1_table(pred: DataFrame, label_col: str = "label",
                      prediction_col: str = "prediction") -> DataFrame:
    """One row: per-class F1 weighted by true class frequency.

    Computed from the (label, prediction) count table, whose size depends
    only on the number of classes.
    """
    cm = confusion_counts(pred, label_col, prediction_col)
    actual = cm.groupBy(F.col(label_col).alias("c")).agg(F.sum("n_rows").alias("n_actual"))
    predicted = cm.groupBy(F.col(prediction_col).alias("c")).agg(F.sum("n_rows").alias("n_pred"))
    hits = cm.where(F.col(label_col) == F.col(prediction_col)).select(
        F.col(label_col).alias("c"), F.col("n_rows").alias("tp"))
    per = actual.join(predicted, "c", "left").join(hits, "c", "left").fillna(0, ["n_pred", "tp"])
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.col("tp") / F.col("n_actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per.agg((F.sum(F.col("n_actual") * f1) / F.sum("n_actual")).alias("f1"))
