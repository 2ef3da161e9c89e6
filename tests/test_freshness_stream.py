"""The streaming no-new-data alarm: late points, restarts and silent days."""

from __future__ import annotations

import datetime as dt

from privlake.operators import alarms as al
from privlake.streaming import alarm, freshness

START, END = (dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (1, 8))


def _point(day, bucket, value, arrives=None, metric="object_count"):
    ts = dt.datetime(2026, 1, day, 5)
    return (ts, metric, bucket, value, "n", dt.datetime(2026, 1, arrives or day, 6))


def _deliver(spark, folder, rows, schema=alarm.METRIC_POINTS_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def _run(spark, base, clock=None):
    freshness.start_freshness_stream(spark, f"{base}/landing", f"{base}/state", f"{base}/checkpoint", START, END,
                                     clock=clock).awaitTermination()
    return {(r.dimension, r.period_start.day): r.n_points for r in freshness.told_alarms(spark, f"{base}/state").collect()}


def test_alarms_follow_the_points_and_end_as_the_batch_job_finds_them(spark, tmp_path):
    deliveries = [
        [_point(2, "a", 3.0), _point(2, "a", 3.0), _point(2, "b", 0.0), _point(3, "c", None), _point(3, "a", float("nan"))],
        [_point(5, "j", 1.0, metric="failed_tasks"), _point(2, "a", 3.0)],
        [_point(1, "a", 4.0, arrives=6), _point(2, "b", 2.0, arrives=6), _point(6, "d", -1.0)],
    ]
    told = []
    for rows in deliveries:
        _deliver(spark, tmp_path / "landing", rows)
        told.append(_run(spark, tmp_path))
    assert told[0] == {("a", 1): 0, ("b", 1): 0, ("b", 2): 1, ("c", 1): 0, ("c", 2): 0}
    # A point of another metric moves the clock: days 3 and 4 were silent.
    assert told[1] == told[0] | {(bucket, day): 0 for bucket in "abc" for day in (3, 4)}
    # Late points end the alarms of their days; a new bucket was silent before.
    expected = told[1] | {(bucket, 5): 0 for bucket in "abcd"} | {("d", day): 0 for day in range(1, 5)} | {("d", 6): 1}
    assert told[2] == {k: n for k, n in expected.items() if k not in {("a", 1), ("b", 2)}}

    points = spark.createDataFrame(sum(deliveries, []), alarm.METRIC_POINTS_SCHEMA)
    batch = al.as_timestamp(al.period_states(points, al.NO_NEW_OBJECTS, START, END).where("state = 'ALARM'"))
    closed = freshness.closed_alarms(spark, f"{tmp_path}/state", START, END)
    assert sorted(map(tuple, closed.collect()), key=repr) == sorted(
        map(tuple, batch.select("dimension", "period_start", "n_points", "average").collect()), key=repr)


def test_a_silent_day_alarms_without_any_new_point(spark, tmp_path):
    _deliver(spark, tmp_path / "landing", [_point(1, "a", 3.0)])
    _deliver(spark, tmp_path / "clock", [(dt.datetime(2026, 1, 1, 7),)], "clock timestamp")
    clock = spark.readStream.schema("clock timestamp").parquet(f"{tmp_path}/clock")
    assert _run(spark, tmp_path, clock) == {}
    _deliver(spark, tmp_path / "clock", [(dt.datetime(2026, 1, 3, 0, 1),)], "clock timestamp")
    assert _run(spark, tmp_path, clock) == {("a", 2): 0}
