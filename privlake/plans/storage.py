"""Storage reports over the object inventory ``lake_objects`` (bucket,
object_key, version_id, is_latest, size_bytes, last_modified, storage_class,
etag, inventory_date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions.timecols import utc_date
from privlake.operators import retention as rt
from privlake.session import read_table
from privlake.sources.files import list_files

# The bucket holding the lake's zones.
LAKE_BUCKET = "acme-lake-zone"
ARRIVALS_START = dt.date(2026, 1, 1)
ARRIVALS_DAYS = 90


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_objects")


def retention_plan(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle action of every current object in the lake bucket."""
    return rt.retention_plan(inventory(spark, root), LAKE_BUCKET)


def folder_retention(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Lifecycle action of every file that a lake folder really holds, from a
    listing of the folder alone.  Nothing is moved or deleted."""
    return rt.file_retention(list_files(spark, folder), as_of)


def retention_summary(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per lifecycle action."""
    return (rt.retention_plan(inventory(spark, root), LAKE_BUCKET)
            .groupBy("action").agg(F.count(F.lit(1)).alias("n_objects"),
                                   F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def storage_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Current objects and bytes per bucket, zone and storage class."""
    df = inventory(spark, root).where(F.col("is_latest")).dropDuplicates(["version_id"])
    return (df.groupBy("bucket", rt.zone_of(F.col("object_key")).alias("zone"), "storage_class")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def raw_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    """New raw-zone objects per UTC day; a day with none is an alarm."""
    objs = (inventory(spark, root)
            .where((F.col("bucket") == LAKE_BUCKET) & F.col("is_latest")
                   & F.col("object_key").startswith("raw/"))
            .dropDuplicates(["version_id"]))
    per_day = objs.groupBy(utc_date("last_modified").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(ARRIVALS_DAYS).select(
        F.date_add(F.lit(ARRIVALS_START), F.col("id").cast("int")).alias("day"))
    joined = days.join(per_day, "day", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select("day", n.alias("n_objects"),
                         F.when(n == 0, "ALARM").otherwise("OK").alias("state"))


_DUCK_CURRENT = """(SELECT DISTINCT ON (object_key, version_id) * FROM lake_objects
                    WHERE bucket = 'acme-lake-zone' AND is_latest)"""
_DUCK_AGE = "(inventory_date - CAST(timezone('UTC', last_modified) AS DATE))::INT"
_DUCK_ACTION = f"""CASE WHEN starts_with(object_key, 'raw/') THEN
         CASE WHEN {_DUCK_AGE} >= 365 THEN 'expire' WHEN {_DUCK_AGE} >= 90 THEN 'archive' ELSE 'keep' END
       WHEN starts_with(object_key, 'processed/') THEN CASE WHEN {_DUCK_AGE} >= 60 THEN 'infrequent' ELSE 'keep' END
       WHEN starts_with(object_key, 'logs/') THEN CASE WHEN {_DUCK_AGE} >= 30 THEN 'expire' ELSE 'keep' END
       ELSE 'keep' END"""

RETENTION_PLAN_SQL = f"""
SELECT object_key, version_id, size_bytes, {_DUCK_AGE} AS age_days, {_DUCK_ACTION} AS action
FROM {_DUCK_CURRENT}
"""

RETENTION_SUMMARY_SQL = f"""
SELECT action, count(*)::BIGINT AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT size_bytes, {_DUCK_ACTION} AS action FROM {_DUCK_CURRENT}) GROUP BY action
"""

STORAGE_BY_ZONE_SQL = """
SELECT bucket, regexp_extract(object_key, '^([^/]*/)', 1) AS zone, storage_class,
       count(*)::BIGINT AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT DISTINCT ON (version_id) * FROM lake_objects WHERE is_latest) GROUP BY ALL
"""

RAW_ARRIVALS_DAILY_SQL = """
WITH d AS (SELECT (DATE '2026-01-01' + k::INT) AS day FROM range(90) t(k)),
o AS (SELECT CAST(timezone('UTC', last_modified) AS DATE) AS day, count(*) AS n
      FROM (SELECT DISTINCT ON (version_id) * FROM lake_objects
            WHERE bucket = 'acme-lake-zone' AND is_latest AND starts_with(object_key, 'raw/'))
      GROUP BY 1)
SELECT d.day, coalesce(o.n, 0)::BIGINT AS n_objects,
       CASE WHEN coalesce(o.n, 0) = 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM d LEFT JOIN o ON o.day = d.day
"""
