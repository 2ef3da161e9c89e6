"""The job-failure alarm evaluated continuously as monitoring points arrive.

Points stream in arrival order.  Repeated deliveries are dropped by streaming
deduplication over the whole point, with a watermark of six days on ``ts``
(points may be that late; the dedup state is bounded by it).  Each micro-batch
adds its counts and sums to the totals of the months it touches and writes those
months' totals anew, as a version numbered by the batch.  A batch reads the
versions that the batch before it left, so it reads each touched month once,
however many batches came before, and a batch replayed after a restart starts
from the same totals and is never counted twice.  Changed periods also go to the
alarm table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlake.operators import alarms as al
from privlake.sources.lake import exists

METRIC_POINTS_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
LATENESS = "6 days"
KEYS = ["dimension", "period_us"]


def period_month(period_us: str = "period_us"):
    """yyyyMM of the UTC date a period starts on."""
    day = F.lit(86_400_000_000)
    d = F.date_from_unix_date(((F.col(period_us) - F.pmod(F.col(period_us), day)) / day).cast("int"))
    return F.year(d) * 100 + F.month(d)


TOTALS_SCHEMA = "dimension string, period_us long, n_points long, total double"
VERSIONS_SCHEMA = "period_month int, version long, batch_id long"


def write_updates(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumns({"period_month": period_month(), "batch_id": F.lit(batch_id)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period_month", "batch_id").parquet(path))


def stored_versions(spark: SparkSession, state_root: str, batch_id: int) -> dict[int, int]:
    """Which batch wrote the newest totals of each month, as of a batch."""
    if batch_id < 0:
        return {}
    rows = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{state_root}/versions/{batch_id}").collect()
    return {r.period_month: r.version for r in rows}


def stored_totals(spark: SparkSession, state_root: str, versions: dict[int, int]) -> DataFrame:
    """The stored totals of the given months, each in its version."""
    parts = [f"{state_root}/totals/{version}/period_month={month}" for month, version in sorted(versions.items())]
    if not parts:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(*parts)


def add_to_totals(session: SparkSession, state_root: str, delta: DataFrame, batch_id: int) -> dict[int, int]:
    """Add a batch's counts and sums per period to the totals of the months it
    touches.  Returns which batch wrote the newest totals of each month."""
    months = [r[0] for r in delta.select(period_month()).distinct().collect()]
    versions = stored_versions(session, state_root, batch_id - 1)
    stored = stored_totals(session, state_root, {m: v for m, v in versions.items() if m in months})
    totals = (stored.unionByName(delta).groupBy(*KEYS)
              .agg(F.sum("n_points").alias("n_points"), F.sum("total").alias("total")))
    (totals.withColumn("period_month", period_month()).write.mode("overwrite")
     .partitionBy("period_month").parquet(f"{state_root}/totals/{batch_id}"))
    return versions | dict.fromkeys(months, batch_id)


def finish_batch(session: SparkSession, state_root: str, versions: dict[int, int], batch_id: int) -> None:
    """Record the totals' versions: the last step of a batch."""
    rows = [(month, version, batch_id) for month, version in sorted(versions.items())]
    (session.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("overwrite")
     .parquet(f"{state_root}/versions/{batch_id}"))


def start_alarm_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                       rule: al.AlarmRule = al.FAILED_TASKS, start: dt.datetime | None = None,
                       end: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                       run_once: bool = True, file_glob: str | None = None):
    """Start the stream; ``start`` and ``end`` limit the points, if given."""
    reader = spark.readStream.schema(METRIC_POINTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    points = reader.parquet(source)
    valid = al.in_range(points.where((F.col("metric") == rule.metric) & F.col("value").isNotNull()
                                     & ~F.isnan("value")), start, end)
    unique = valid.withWatermark("ts", LATENESS).dropDuplicates(
        ["ts", "metric", "dimension", "value", "unit", "received_at"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        delta = (al.with_period(batch, rule.period_seconds).groupBy(*KEYS)
                 .agg(F.count(F.lit(1)).alias("n_points"), F.sum("value").alias("total"))
                 .persist())
        try:
            versions = add_to_totals(session, state_root, delta, batch_id)
            if touched := {m: v for m, v in versions.items() if v == batch_id}:
                written = stored_totals(session, state_root, touched)
                state = F.when(rule.breached(F.col("total")), "ALARM").otherwise("OK")
                write_updates(written.join(delta, KEYS, "left_semi").withColumn("state", state),
                             f"{state_root}/alarm_updates", batch_id)
            finish_batch(session, state_root, versions, batch_id)
        finally:
            delta.unpersist()

    writer = unique.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alarms(spark: SparkSession, state_root: str, rule: al.AlarmRule = al.FAILED_TASKS) -> DataFrame:
    """Periods in alarm now, by the newest totals of every month."""
    newest = {}
    if exists(spark, f"{state_root}/versions"):
        written = spark.read.schema(VERSIONS_SCHEMA).option("recursiveFileLookup", True).parquet(f"{state_root}/versions")
        newest = {r[0]: r[1] for r in written.groupBy("period_month").agg(F.max("version")).collect()}
    totals = stored_totals(spark, state_root, newest)
    return al.as_timestamp(totals.where(rule.breached(F.col("total")))).select(
        "dimension", "period_start", "n_points", "total")


def evaluate_available(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None,
                       start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Process every point that has arrived in folder ``source``, then return
    the periods in alarm."""
    query = start_alarm_stream(spark, source, state_root, checkpoint, start=start, end=end,
                               max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)
    query.awaitTermination()
    return current_alarms(spark, state_root)
