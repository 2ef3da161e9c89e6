"""Hourly counts of predicted sentiment, kept up to date as reviews arrive.

A saved model scores each micro-batch.  A review delivered again with the same
landing time counts once; as reviews may arrive arbitrarily late, the stream
keeps the keys of all it has counted, spread over its state partitions.  The
hourly counts are small (one row an hour): each batch adds its own to those that
the batch before it left and stores them under its number, so a batch replayed
after a restart counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions.timecols import period_start, utc_timestamp_literal
from privlake.plans.sentiment import predict_sentiment
from privlake.sources.lake import exists, list_folders
from privlake.streaming.ingest import FILM_REVIEWS_SCHEMA

COUNTS_SCHEMA = "hour_start timestamp, n_reviews long, n_positive long, n_negative long"
COUNTS = ("n_reviews", "n_positive", "n_negative")


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Scored reviews per UTC hour of landing, by predicted sentiment."""
    are = lambda label: F.count_if(F.coalesce(F.col("sentiment_predicted") == label, F.lit(False)))
    return (scored.groupBy(period_start("landed_at", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), are("positive").alias("n_positive"),
                 are("negative").alias("n_negative")))


def start_live_counts(spark: SparkSession, source: str, counts_root: str, checkpoint: str, model_path: str,
                      labels_path: str, since: str, run_once: bool = True, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None):
    """Score reviews landed at or after ``since`` from the files arriving in ``source``."""
    reader = spark.readStream.schema(FILM_REVIEWS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = (reader.parquet(source).select("review_id", "landed_at", "review")
                .where(F.col("review").isNotNull() & (F.col("landed_at") >= utc_timestamp_literal(since)))
                .dropDuplicates(["review_id", "landed_at"]))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        counts = hourly_counts(predict_sentiment(batch, model_path, labels_path))
        if batch_id:
            before = batch.sparkSession.read.schema(COUNTS_SCHEMA).parquet(f"{counts_root}/{batch_id - 1}")
            counts = before.unionByName(counts).groupBy("hour_start").agg(*(F.sum(c).alias(c) for c in COUNTS))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{counts_root}/{batch_id}")

    writer = arriving.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The hourly counts after the newest finished batch."""
    done = [int(n) for n in list_folders(spark, counts_root) if exists(spark, f"{counts_root}/{n}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_root}/{max(done)}")
