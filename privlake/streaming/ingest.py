"""Continuous ingest of landed review files into the raw zone.

A file-source stream with a declared schema (arriving files are never
inferred) appends Parquet partitioned by ``landed_date``.  The checkpoint and
the file sink's commit log make the ingest exactly-once: a stop at any point
followed by a restart neither loses nor repeats rows.  ``run_once`` processes
whatever has arrived and stops (``trigger(availableNow=True)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from privlake.functions.timecols import utc_date

FILM_REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])


def start_ingest(spark: SparkSession, source: str, raw_path: str, checkpoint: str,
                 run_once: bool = True, max_files_per_trigger: int | None = None,
                 schema: T.StructType = FILM_REVIEWS_SCHEMA, file_glob: str | None = None):
    """Stream the files arriving in folder ``source`` (optionally only names
    matching ``file_glob``) into ``raw_path``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).withColumn("landed_date", utc_date("landed_at"))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .partitionBy("landed_date").option("path", raw_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, source: str, raw_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process everything that has arrived, then return the raw-zone table."""
    query = start_ingest(spark, source, raw_path, checkpoint, True, max_files_per_trigger,
                         file_glob=file_glob)
    query.awaitTermination()
    return spark.read.parquet(raw_path)
