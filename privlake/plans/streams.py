"""Streaming jobs run over the landed tables until everything that has
arrived is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privlake.plans import sentiment
from privlake.plans.monitoring import QUARTER
from privlake.session import new_work_dir, read_table, stream_source
from privlake.streaming import alarm, freshness, ingest, live_sentiment


def continuous_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed reviews streamed into the raw zone, partitioned by landed date."""
    base = new_work_dir(spark, "ingest")
    return ingest.ingest_available(spark, stream_source(root, "film_reviews"), f"{base}/raw/film_reviews",
                                   f"{base}/_checkpoints/ingest")


def streaming_failure_alarm(spark: SparkSession, root: str) -> DataFrame:
    """The failure alarm after a streaming run over all monitoring points."""
    base = new_work_dir(spark, "alarm-stream")
    return alarm.evaluate_available(spark, stream_source(root, "metric_points"), f"{base}/state",
                                    f"{base}/_checkpoints/failure_alarm", start=QUARTER[0], end=QUARTER[1])


def streaming_freshness_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Days without new objects per bucket, after a streaming run over all
    monitoring points; the end of the points closes every day."""
    state = f"{new_work_dir(spark, 'freshness-stream')}/state"
    freshness.start_freshness_stream(spark, stream_source(root, "metric_points"), state, f"{state}-checkpoint",
                                     *QUARTER).awaitTermination()
    return freshness.closed_alarms(spark, state, *QUARTER)


def live_sentiment_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sentiment per hour of the reviews landed since March 2026, by
    the model trained on earlier ones."""
    base = new_work_dir(spark, "live-sentiment")
    model_path, labels_path = sentiment.save_history_model(read_table(spark, root, "film_reviews"), base)
    live_sentiment.start_live_counts(spark, stream_source(root, "film_reviews"), f"{base}/counts", f"{base}/_checkpoints/live",
                                     model_path, labels_path, sentiment.NEW_REVIEWS_FROM).awaitTermination()
    return live_sentiment.current_counts(spark, f"{base}/counts")


RAW_INGEST_SQL = "SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date FROM film_reviews"
