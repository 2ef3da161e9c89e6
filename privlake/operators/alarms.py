"""Metric alarms over fixed, epoch-aligned periods.

A rule is ``(statistic, period, comparison, threshold, missing-data policy)``.
Points are grouped by ``(dimension, period_start)`` with partial aggregation,
so a hot dimension costs one partial row per task and period, never all of its
points in one task.  Periods without data produce no aggregate row; rules that
treat missing data as breaching get an explicit period grid generated per
dimension with ``sequence`` (no join against a cross product).
"""

from __future__ import annotations

import datetime as dt
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privlake.functions.timecols import MICROS_PER_SECOND, utc_timestamp_literal

_OPS = {">=": operator.ge, ">": operator.gt, "<=": operator.le, "<": operator.lt}


@dataclass(frozen=True)
class AlarmRule:
    """A threshold rule evaluated per dimension and period."""

    metric: str
    statistic: str          # "sum" or "average"
    period_seconds: int
    comparison: str         # ">=", ">", "<=", "<"
    threshold: float
    missing_is_breach: bool = False

    def breached(self, value: Column) -> Column:
        return _OPS[self.comparison](value, F.lit(self.threshold))


# Alarm rules of the lake's monitoring: failed tasks summed over 5 minutes,
# daily average object count (no data alarms), pending nodes averaged over
# 10 minutes.
FAILED_TASKS = AlarmRule("failed_tasks", "sum", 300, ">=", 1.0)
NO_NEW_OBJECTS = AlarmRule("object_count", "average", 86_400, "<=", 0.0, missing_is_breach=True)
CLUSTER_BACKLOG = AlarmRule("pending_nodes", "average", 600, ">=", 2.0)


def _micros(value: dt.datetime) -> int:
    return int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond


def valid_points(points: DataFrame, metric: str | None = None) -> DataFrame:
    """Distinct points with a usable value (not NULL, not NaN)."""
    df = points if metric is None else points.where(F.col("metric") == metric)
    df = df.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return df.dropDuplicates()


def with_period(df: DataFrame, seconds: int, ts: str = "ts") -> DataFrame:
    """Add ``period_us``: the epoch-aligned period start in microseconds."""
    step = seconds * MICROS_PER_SECOND
    m = F.unix_micros(F.col(ts))
    return df.withColumn("period_us", m - F.pmod(m, F.lit(step)))


def in_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None,
             ts: str = "ts") -> DataFrame:
    if start is not None:
        df = df.where(F.col(ts) >= utc_timestamp_literal(start))
    if end is not None:
        df = df.where(F.col(ts) < utc_timestamp_literal(end))
    return df


def period_stats(points: DataFrame, seconds: int, keys=("dimension",),
                 start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """count/sum/avg/min/max of ``value`` per key and period (periods with data)."""
    df = with_period(in_range(points, start, end), seconds)
    return (df.groupBy(*keys, "period_us")
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum("value").alias("total"),
                 F.avg("value").alias("average"), F.min("value").alias("minimum"),
                 F.max("value").alias("maximum")))


def _stat_col(rule: AlarmRule) -> str:
    return {"sum": "total", "average": "average"}[rule.statistic]


def breaching_periods(points: DataFrame, rule: AlarmRule,
                      start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Periods with data that breach a rule whose missing data is not a breach."""
    stats = period_stats(valid_points(points, rule.metric), rule.period_seconds, ("dimension",), start, end)
    return stats.where(rule.breached(F.col(_stat_col(rule))))


def period_grid(dimensions: DataFrame, seconds: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every (dimension, period_us) between ``start`` and ``end`` (exclusive)."""
    step = seconds * MICROS_PER_SECOND
    first, stop = _micros(start), _micros(end)
    first -= first % step
    n = (stop - first + step - 1) // step
    offsets = dimensions.select("dimension", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    return offsets.select("dimension", (F.lit(first) + F.col("k").cast("long") * F.lit(step)).alias("period_us"))


def period_states(points: DataFrame, rule: AlarmRule, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """State of every period of every dimension that has points of the metric.

    Periods without valid points are ``ALARM`` when the rule treats missing
    data as breaching, else ``OK``.
    """
    dims = points.where(F.col("metric") == rule.metric).select("dimension").distinct()
    stats = period_stats(valid_points(points, rule.metric), rule.period_seconds, ("dimension",), start, end)
    grid = period_grid(dims, rule.period_seconds, start, end)
    joined = grid.join(stats, ["dimension", "period_us"], "left")
    value = F.col(_stat_col(rule))
    state = (F.when(value.isNull(), F.lit("ALARM" if rule.missing_is_breach else "OK"))
             .when(rule.breached(value), F.lit("ALARM")).otherwise(F.lit("OK")))
    return joined.select("dimension", "period_us",
                         F.coalesce(F.col("n_points"), F.lit(0)).alias("n_points"),
                         "total", "average", state.alias("state"))


def state_changes(breaching: DataFrame, seconds: int, end: dt.datetime | None = None) -> DataFrame:
    """Notifications of a rule whose missing data is OK: ``ALARM`` at the first
    period of each run of breaching periods and ``OK`` at the period after it.

    Only breaching periods are examined; a run ends when the next breaching
    period is not adjacent.  No recovery is told of at ``end`` or later.  The window per dimension holds at most one row
    per period of the evaluated range.
    """
    step = seconds * MICROS_PER_SECOND
    w = Window.partitionBy("dimension").orderBy("period_us")
    marked = breaching.select(
        "dimension", "period_us",
        F.lag("period_us").over(w).alias("prev_us"),
        F.lead("period_us").over(w).alias("next_us"))
    starts = marked.where(F.col("prev_us").isNull() | (F.col("prev_us") != F.col("period_us") - step)) \
        .select("dimension", F.col("period_us"), F.lit("ALARM").alias("new_state"))
    stops = marked.where(F.col("next_us").isNull() | (F.col("next_us") != F.col("period_us") + step)) \
        .select("dimension", (F.col("period_us") + step).alias("period_us"), F.lit("OK").alias("new_state"))
    if end is not None:
        stops = stops.where(F.col("period_us") < F.lit(_micros(end)))
    return starts.unionByName(stops)


def as_timestamp(df: DataFrame, column: str = "period_us", name: str = "period_start") -> DataFrame:
    return df.withColumn(name, F.timestamp_micros(F.col(column))).drop(column)
