"""The no-new-data alarm evaluated as monitoring points arrive.

A day that brings nothing also brings no row, so the stream keeps a clock: the
arrival times of all points, whatever their metric, and, while it runs
continuously, ticks of the wall clock.  Once the clock has passed the end of a
day, every bucket without a value on it is in alarm; nobody waits for that
bucket's next point.

Points count on the day of their ``ts``, however late they come.  Repeats are
dropped by streaming deduplication without a watermark; it keeps one key for
each point of this one metric.  Totals per day are versioned by batch, as for the
job-failure alarm, so a batch replayed after a restart counts once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions.timecols import MICROS_PER_SECOND
from privlake.operators import alarms as al
from privlake.sources.lake import exists, list_folders
from privlake.streaming import alarm as totals

BUCKETS_SCHEMA = "dimension string, told_us long"


def wall_clock(spark: SparkSession) -> DataFrame:
    """A stream that ticks once a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("clock"))


def _buckets(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame:
    """Buckets seen up to a batch, and the time up to which their silent days were told."""
    if batch_id < 0:
        return spark.createDataFrame([], BUCKETS_SCHEMA)
    return spark.read.schema(BUCKETS_SCHEMA).parquet(f"{state_root}/buckets/{batch_id}")


def _with_average(periods: DataFrame, stored: DataFrame) -> DataFrame:
    """The periods with their points and average; none and NULL for a silent one."""
    return periods.join(stored, totals.KEYS, "left").select(
        *totals.KEYS, F.coalesce("n_points", F.lit(0)).alias("n_points"),
        F.when(F.col("n_points") > 0, F.col("total") / F.col("n_points")).alias("average"))


def start_freshness_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str, start: dt.datetime,
                           end: dt.datetime | None = None, rule: al.AlarmRule = al.NO_NEW_OBJECTS,
                           clock: DataFrame | None = None, max_files_per_trigger: int | None = None,
                           run_once: bool = True, file_glob: str | None = None):
    """Start the stream over the points arriving in folder ``source``, for days
    from ``start`` (a day's first moment) to ``end``, if given.

    Changed days go to ``alarm_updates`` under ``state_root``, with their state.
    ``clock`` is a stream with a timestamp column ``clock``; if not given, a
    continuous run uses the wall clock and a single run the points' arrival only."""
    reader = spark.readStream.schema(totals.METRIC_POINTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    points = reader.parquet(source)
    counted = al.with_period(points.where(F.col("metric") == rule.metric).dropDuplicates(), rule.period_seconds)
    rows = (counted.select("dimension", "period_us", F.nanvl("value", F.lit(None)).alias("value"))
            .unionByName(points.select(F.col("received_at").alias("clock")), allowMissingColumns=True))
    if clock is None and not run_once:
        clock = wall_clock(spark)
    if clock is not None:
        rows = rows.unionByName(clock.select("clock"), allowMissingColumns=True)
    step = rule.period_seconds * MICROS_PER_SECOND
    first, last = (None if t is None else int(t.timestamp()) * MICROS_PER_SECOND for t in (start, end))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        summed = (batch.groupBy(*totals.KEYS)
                  .agg(F.count("value").alias("n_points"), F.sum("value").alias("total"),
                       F.unix_micros(F.max("clock")).alias("clock_us")).persist())
        try:
            delta = summed.where(F.col("period_us").isNotNull()).drop("clock_us")
            versions = totals.add_to_totals(session, state_root, delta, batch_id)
            before = _buckets(session, state_root, batch_id - 1)
            now = summed.agg(F.max("clock_us")).first()[0] or first
            told = before.agg(F.max("told_us")).first()[0] or first
            closed = max(now - now % step if last is None else min(now - now % step, last), told)
            buckets = (before.unionByName(delta.select("dimension", F.lit(first).alias("told_us")))
                       .groupBy("dimension").agg(F.max("told_us").alias("told_us")))
            passed = buckets.where(F.col("told_us") < closed).select("dimension", F.explode(
                F.sequence("told_us", F.lit(closed - step), F.lit(step))).alias("period_us"))
            changed = delta.select(*totals.KEYS).unionByName(passed).distinct().where(F.col("period_us") >= first)
            if last is not None:
                changed = changed.where(F.col("period_us") < last)
            months = {r[0] for r in changed.select(totals.period_month()).distinct().collect()}
            stored = totals.stored_totals(session, state_root, {m: v for m, v in versions.items() if m in months})
            silent = F.col("average").isNull() & (F.col("period_us") < closed)
            state = F.when(silent | rule.breached(F.col("average")), "ALARM").otherwise("OK")
            if months:
                totals.write_updates(_with_average(changed, stored).withColumn("state", state),
                                     f"{state_root}/alarm_updates", batch_id)
            (buckets.withColumn("told_us", F.lit(closed)).coalesce(1).write.mode("overwrite")
             .parquet(f"{state_root}/buckets/{batch_id}"))
            totals.finish_batch(session, state_root, versions, batch_id)
        finally:
            summed.unpersist()

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def told_alarms(spark: SparkSession, state_root: str) -> DataFrame:
    """Days in alarm by the newest entry of each in the alarm table."""
    updates = spark.read.parquet(f"{state_root}/alarm_updates")
    newest = updates.groupBy(*totals.KEYS).agg(
        F.max_by(F.struct("n_points", "average", "state"), "batch_id").alias("newest")).select(*totals.KEYS, "newest.*")
    return al.as_timestamp(newest.where("state = 'ALARM'")).select("dimension", "period_start", "n_points", "average")


def closed_alarms(spark: SparkSession, state_root: str, start: dt.datetime, end: dt.datetime,
                  rule: al.AlarmRule = al.NO_NEW_OBJECTS) -> DataFrame:
    """Days in alarm between ``start`` and ``end`` once no more points are
    expected for them, so that every day counts as over."""
    done = [int(n) for n in list_folders(spark, f"{state_root}/versions")] if exists(spark, state_root) else []
    newest = max(done, default=-1)
    grid = al.period_grid(_buckets(spark, state_root, newest), rule.period_seconds, start, end)
    stored = totals.stored_totals(spark, state_root, totals.stored_versions(spark, state_root, newest))
    low = F.col("average").isNull() | rule.breached(F.col("average"))
    return al.as_timestamp(_with_average(grid, stored).where(low)).select(
        "dimension", "period_start", "n_points", "average")
