"""Keyed merges into a stored Parquet table.

The table is laid out in hash buckets of its key (``bucket=<n>`` folders) and
only ever grows: a merge reads the buckets that the delivery touches, drops
delivered rows that do not beat the stored row of their key, and appends the
rest.  Stored files are left as they are, and merging a delivery again writes
nothing.  Readers take the newest row of each key; ``compact`` writes the table
anew with only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.operators.quality import latest_per_key
from privlake.sources.lake import exists

BUCKET_COL = "bucket"


def key_bucket(keys: Sequence[str], num_buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(num_buckets)).cast("int")


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The newest row of each key of a merged table."""
    return latest_per_key(spark.read.parquet(table_path).drop(BUCKET_COL), list(keys), list(order))


def merge_latest(spark: SparkSession, table_path: str, delivery: DataFrame, keys: Sequence[str],
                 order: Sequence[str], num_buckets: int = 64) -> DataFrame:
    """Upsert ``delivery`` into the table at ``table_path``; returns its newest
    rows.  A row wins only with a greater version tuple ``order``.  A table is
    made by the first delivery that has rows."""
    incoming = (latest_per_key(delivery, list(keys), list(order))
                .withColumn(BUCKET_COL, key_bucket(keys, num_buckets)).persist())
    try:
        winners = incoming
        if exists(spark, table_path):
            touched = incoming.select(BUCKET_COL).distinct()
            stored = (spark.read.parquet(table_path).join(F.broadcast(touched), BUCKET_COL, "left_semi")
                      .groupBy(*keys).agg(F.max(F.struct(*order)).alias("stored_version")))
            winners = (incoming.join(stored, list(keys), "left")
                       .where(F.col("stored_version").isNull() | (F.struct(*order) > F.col("stored_version")))
                       .select(*incoming.columns))
        if not winners.isEmpty():
            (winners.hint("rebalance", BUCKET_COL).write.mode("append").partitionBy(BUCKET_COL).parquet(table_path))
    finally:
        incoming.unpersist()
    if not exists(spark, table_path):
        return spark.createDataFrame([], delivery.schema)
    return read_latest(spark, table_path, keys, order)


def compact(spark: SparkSession, table_path: str, out_path: str, keys: Sequence[str], order: Sequence[str],
            num_buckets: int = 64) -> None:
    """Write a merged table's newest rows to a new place, in the same layout."""
    (read_latest(spark, table_path, keys, order).withColumn(BUCKET_COL, key_bucket(keys, num_buckets))
     .hint("rebalance", BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(out_path))
