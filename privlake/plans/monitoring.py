"""Monitoring of the lake's jobs and clusters from ``metric_points``
(ts, metric, dimension, value, unit, received_at): alarms, the dashboard
roll-up and arrival-lateness figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions.timecols import seconds_between, utc_date
from privlake.operators import alarms as al
from privlake.operators import quality
from privlake.session import read_table


#: The quarter that the alarm reports evaluate.
QUARTER = (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))


def metric_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_points")


def failure_alarm(spark: SparkSession, root: str) -> DataFrame:
    """5-minute periods whose summed failed tasks reach 1, per job."""
    hot = al.breaching_periods(metric_points(spark, root), al.FAILED_TASKS, *QUARTER)
    return al.as_timestamp(hot).select("dimension", "period_start", "n_points", "total")


def backlog_alarm(spark: SparkSession, root: str) -> DataFrame:
    """10-minute periods whose average pending nodes reach 2, per cluster."""
    hot = al.breaching_periods(metric_points(spark, root), al.CLUSTER_BACKLOG, *QUARTER)
    return al.as_timestamp(hot).select("dimension", "period_start", "n_points", "average")


def freshness_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Daily state of the no-new-data alarm per bucket; a day without data alarms."""
    states = al.period_states(metric_points(spark, root), al.NO_NEW_OBJECTS, *QUARTER)
    return al.as_timestamp(states).select("dimension", "period_start", "n_points", "average", "state")


def alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    """When each job's failure alarm fires and recovers."""
    hot = al.breaching_periods(metric_points(spark, root), al.FAILED_TASKS, *QUARTER)
    changes = al.state_changes(hot, al.FAILED_TASKS.period_seconds, QUARTER[1])
    return al.as_timestamp(changes).select("dimension", "period_start", "new_state")


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """5-minute count, sum, mean, minimum and maximum per metric and dimension."""
    stats = al.period_stats(al.valid_points(metric_points(spark, root)), 300, ("metric", "dimension"))
    return al.as_timestamp(stats).select("metric", "dimension", "period_start", "n_points",
                                         "total", "average", "minimum", "maximum")


RULES = {"failure": al.FAILED_TASKS, "backlog": al.CLUSTER_BACKLOG, "freshness": al.NO_NEW_OBJECTS}


def alarm_state_history(spark: SparkSession, root: str) -> DataFrame:
    """State of every period of each alarm rule and dimension over the
    evaluated quarter, periods without data included (the dashboard strip).

    The grid is generated per dimension, so it grows with dimensions x periods
    of the range, not with the points."""
    pts = metric_points(spark, root)
    parts = []
    for name, rule in RULES.items():
        states = al.period_states(pts, rule, *QUARTER)
        value = F.col("total") if rule.statistic == "sum" else F.col("average")
        parts.append(al.as_timestamp(states).select(
            F.lit(name).alias("rule"), "dimension", "period_start", "n_points",
            value.alias("value"), "state"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LATE_AFTER_SECONDS = 900


def late_metric_points(spark: SparkSession, root: str) -> DataFrame:
    """Late arrival of points per metric, dimension and UTC day of ts."""
    pts = metric_points(spark, root).dropDuplicates()
    delay = seconds_between("received_at", "ts")
    return (pts.select("metric", "dimension", utc_date("ts").alias("day"), delay.alias("delay"))
            .groupBy("metric", "dimension", "day")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("n_late"),
                 F.floor(F.max("delay")).cast("bigint").alias("max_delay_s")))


def complete_points(spark: SparkSession, root: str) -> DataFrame:
    """Points with no NULL in any column and no NaN value."""
    return quality.drop_null_rows(metric_points(spark, root))


# ---------------------------------------------------------------- DuckDB forms

_VALID = "value IS NOT NULL AND NOT isnan(value)"
_RANGE = "ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'"


def _duck_period(seconds: int) -> str:
    p = seconds * 1_000_000
    return f"(epoch_us(ts) - ((epoch_us(ts) % {p}) + {p}) % {p})"


FAILURE_ALARM_SQL = f"""
SELECT dimension, make_timestamp(pu) AS period_start, count(*)::BIGINT AS n_points, sum(value) AS total
FROM (SELECT DISTINCT * FROM metric_points WHERE metric = 'failed_tasks' AND {_VALID} AND {_RANGE}) p,
     LATERAL (SELECT {_duck_period(300)} AS pu)
GROUP BY dimension, pu HAVING sum(value) >= 1
"""

BACKLOG_ALARM_SQL = f"""
SELECT dimension, make_timestamp(pu) AS period_start, count(*)::BIGINT AS n_points, avg(value) AS average
FROM (SELECT DISTINCT * FROM metric_points WHERE metric = 'pending_nodes' AND {_VALID} AND {_RANGE}) p,
     LATERAL (SELECT {_duck_period(600)} AS pu)
GROUP BY dimension, pu HAVING avg(value) >= 2
"""

FRESHNESS_ALARM_SQL = f"""
WITH dims AS (SELECT DISTINCT dimension FROM metric_points WHERE metric = 'object_count'),
days AS (SELECT epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') + k * 86400000000 AS pu FROM range(90) t(k)),
agg AS (SELECT dimension, {_duck_period(86400)} AS pu, count(*) AS n, avg(value) AS a
        FROM (SELECT DISTINCT * FROM metric_points WHERE metric = 'object_count' AND {_VALID} AND {_RANGE})
        GROUP BY ALL)
SELECT d.dimension, make_timestamp(days.pu) AS period_start, coalesce(agg.n, 0)::BIGINT AS n_points,
       agg.a AS average, CASE WHEN agg.a IS NULL OR agg.a <= 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM dims d CROSS JOIN days LEFT JOIN agg ON agg.dimension = d.dimension AND agg.pu = days.pu
"""

SILENT_DAYS_SQL = f"""
SELECT dimension, period_start, n_points, average FROM ({FRESHNESS_ALARM_SQL}) WHERE state = 'ALARM'
"""

ALARM_TRANSITIONS_SQL = f"""
WITH dims AS (SELECT DISTINCT dimension FROM metric_points WHERE metric = 'failed_tasks'),
periods AS (SELECT epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') + k * 300000000 AS pu FROM range(25920) t(k)),
agg AS (SELECT dimension, {_duck_period(300)} AS pu, sum(value) AS s
        FROM (SELECT DISTINCT * FROM metric_points WHERE metric = 'failed_tasks' AND {_VALID} AND {_RANGE})
        GROUP BY ALL),
st AS (SELECT d.dimension, p.pu, CASE WHEN agg.s >= 1 THEN 'ALARM' ELSE 'OK' END AS state
       FROM dims d CROSS JOIN periods p LEFT JOIN agg ON agg.dimension = d.dimension AND agg.pu = p.pu),
ch AS (SELECT *, coalesce(lag(state) OVER (PARTITION BY dimension ORDER BY pu), 'OK') AS prev FROM st)
SELECT dimension, make_timestamp(pu) AS period_start, state AS new_state FROM ch WHERE state <> prev
"""

METRIC_ROLLUP_SQL = f"""
SELECT metric, dimension, make_timestamp(pu) AS period_start, count(*)::BIGINT AS n_points,
       sum(value) AS total, avg(value) AS average, min(value) AS minimum, max(value) AS maximum
FROM (SELECT DISTINCT * FROM metric_points WHERE {_VALID}) p, LATERAL (SELECT {_duck_period(300)} AS pu)
GROUP BY metric, dimension, pu
"""

LATE_METRIC_POINTS_SQL = """
SELECT metric, dimension, CAST(timezone('UTC', ts) AS DATE) AS day, count(*)::BIGINT AS n_points,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 900)::BIGINT AS n_late,
       floor(max((epoch_us(received_at) - epoch_us(ts)) / 1e6))::BIGINT AS max_delay_s
FROM (SELECT DISTINCT * FROM metric_points) GROUP BY ALL
"""

COMPLETE_POINTS_SQL = """
SELECT * FROM metric_points
WHERE ts IS NOT NULL AND metric IS NOT NULL AND dimension IS NOT NULL AND value IS NOT NULL
  AND NOT isnan(value) AND unit IS NOT NULL AND received_at IS NOT NULL
"""


def _duck_states(name: str, metric: str, seconds: int, stat: str, cond: str, missing: str) -> str:
    n = (90 * 86400) // seconds
    return f"""
SELECT '{name}' AS rule, d.dimension, make_timestamp(g.pu) AS period_start, coalesce(a.n, 0)::BIGINT AS n_points,
       a.v AS value, CASE WHEN a.v IS NULL THEN '{missing}' WHEN a.v {cond} THEN 'ALARM' ELSE 'OK' END AS state
FROM (SELECT DISTINCT dimension FROM metric_points WHERE metric = '{metric}') d
CROSS JOIN (SELECT epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') + k * {seconds * 1_000_000} AS pu FROM range({n}) t(k)) g
LEFT JOIN (SELECT dimension, {_duck_period(seconds)} AS pu, count(*) AS n, {stat}(value) AS v
           FROM (SELECT DISTINCT * FROM metric_points WHERE metric = '{metric}' AND {_VALID} AND {_RANGE})
           GROUP BY ALL) a ON a.dimension = d.dimension AND a.pu = g.pu"""


ALARM_STATE_HISTORY_SQL = " UNION ALL ".join([
    _duck_states("failure", "failed_tasks", 300, "sum", ">= 1", "OK"),
    _duck_states("backlog", "pending_nodes", 600, "avg", ">= 2", "OK"),
    _duck_states("freshness", "object_count", 86400, "avg", "<= 0", "ALARM"),
])
