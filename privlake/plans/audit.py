"""The lake's audit trail from ``access_events`` (event_id, event_time,
principal_id, event_category, operation, read_only, bucket, object_key,
source_ip, status_code, error_code, delivered_at).  Re-delivered events share
an event_id and are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions.timecols import utc_date
from privlake.plans.storage import LAKE_BUCKET
from privlake.session import read_table

AUDIT_COLUMNS = ("event_id", "event_time", "principal_id", "event_category", "operation",
                 "bucket", "object_key", "read_only", "status_code")


def access_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_events")


def audited(bucket: str = LAKE_BUCKET) -> Column:
    """Management events anywhere, plus data events on the lake bucket."""
    return (F.col("event_category") == "management") | (
        (F.col("event_category") == "data") & (F.col("bucket") == bucket))


def audit_trail(events: DataFrame, bucket: str = LAKE_BUCKET) -> DataFrame:
    return events.where(audited(bucket)).dropDuplicates(["event_id"])


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every read and write on the lake bucket plus all management events."""
    return audit_trail(access_events(spark, root)).select(*AUDIT_COLUMNS)


def principal_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Audited events, reads, writes and denied calls per caller and UTC day."""
    ev = audit_trail(access_events(spark, root))
    return (ev.groupBy("principal_id", utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("read_only")).alias("n_reads"),
                 F.count_if(~F.col("read_only")).alias("n_writes"),
                 F.count_if(F.col("status_code") == 403).alias("n_denied")))


_DUCK_AUDITED = """(SELECT DISTINCT ON (event_id) * FROM access_events
   WHERE event_category = 'management' OR (event_category = 'data' AND bucket = 'acme-lake-zone'))"""

ACCESS_AUDIT_SQL = f"SELECT {', '.join(AUDIT_COLUMNS)} FROM {_DUCK_AUDITED}"

PRINCIPAL_DAILY_ACTIVITY_SQL = f"""
SELECT principal_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE read_only)::BIGINT AS n_reads,
       count(*) FILTER (WHERE NOT read_only)::BIGINT AS n_writes,
       count(*) FILTER (WHERE status_code = 403)::BIGINT AS n_denied
FROM {_DUCK_AUDITED} GROUP BY ALL
"""
