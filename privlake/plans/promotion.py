"""Which saved review model serves, and when a retrained one takes its place.

A registry folder holds one entry for each promotion, and the newest entry names
the model in use.  Entries are only added and every model has a folder of its
own, so a run that stops at any point leaves the serving model as it was."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from privlake.functions.timecols import utc_timestamp_literal
from privlake.plans import sentiment
from privlake.session import new_work_dir, read_table
from privlake.sources import lake as lake_src

log = logging.getLogger("privlake.promotion")

ENTRY_SCHEMA = "number long, trained_before string, model_path string, labels_path string"


def serving_model(spark: SparkSession, registry: str) -> Row | None:
    """The registry's newest entry, or None before the first promotion."""
    if not lake_src.exists(spark, registry):
        return None
    return spark.read.schema(ENTRY_SCHEMA).parquet(registry).orderBy(F.desc("number")).first()


def promote(spark: SparkSession, registry: str, model: Row) -> None:
    """Make ``model`` (``trained_before``, ``model_path``, ``labels_path``) the serving one."""
    current = serving_model(spark, registry)
    entry = (current.number + 1 if current else 1, model.trained_before, model.model_path, model.labels_path)
    spark.createDataFrame([entry], ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(registry)
    log.info("serving model is now %s", model.model_path)


def train(reviews: DataFrame, trained_before: str, models_root: str) -> Row:
    """Tune and save a model on the reviews that landed before a date (UTC)."""
    folder = f"{models_root}/{trained_before}-{uuid4().hex[:8]}"
    model_path, labels_path = sentiment.save_history_model(reviews, folder, trained_before)
    return Row(trained_before=trained_before, model_path=model_path, labels_path=labels_path)


def judge(reviews: DataFrame, model: Row) -> Row:
    """``n_judged`` labelled reviews, of which the saved model gets ``n_correct`` right."""
    predicted = sentiment.predict_sentiment(reviews, model.model_path, model.labels_path)
    return predicted.agg(F.count(F.lit(1)).alias("n_judged"),
                         F.count_if(F.col("sentiment_predicted") == F.col("sentiment")).alias("n_correct")).first()


def retrain(spark: SparkSession, reviews: DataFrame, registry: str, models_root: str, trained_before: str) -> DataFrame:
    """Train a candidate on reviews landed before a date, judge it and the
    serving model on the reviews that neither has seen, and promote it if it gets
    more of them right.  The first model of a registry is promoted in any case.

    One row per model: accuracy in percent, NULL without unseen reviews, and
    whether the model serves from now on."""
    current = serving_model(spark, registry)
    candidate = train(reviews, trained_before, models_root)
    models = {"current": current, "candidate": candidate} if current else {"candidate": candidate}
    unseen = sentiment.unseen_reviews(reviews, max(m.trained_before for m in models.values()))
    scores = {name: judge(unseen, model) for name, model in models.items()}
    promoted = current is None or scores["candidate"].n_correct > scores["current"].n_correct
    if promoted:
        promote(spark, registry, candidate)
    rows = [spark.range(1).select(
        F.lit(name).alias("model"), utc_timestamp_literal(models[name].trained_before).alias("trained_before"),
        F.lit(score.n_judged).cast("long").alias("n_judged"), F.lit(score.n_correct).cast("long").alias("n_correct"),
        F.try_divide(F.lit(100.0 * score.n_correct), F.lit(score.n_judged)).alias("accuracy"),
        F.lit((name == "candidate") == promoted).alias("serving")) for name, score in scores.items()]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def retrain_and_promote(spark: SparkSession, root: str) -> DataFrame:
    """A model of January's reviews serves; one that knows February's too competes with it."""
    reviews = read_table(spark, root, "film_reviews")
    base = new_work_dir(spark, "promotion")
    promote(spark, f"{base}/serving", train(reviews, "2026-02-01", f"{base}/models"))
    return retrain(spark, reviews, f"{base}/serving", f"{base}/models", "2026-03-01")
