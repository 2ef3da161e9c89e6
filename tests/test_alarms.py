"""Alarm rules at their thresholds, with missing data, and their transitions."""

from __future__ import annotations

import datetime as dt

from privlake.operators import alarms as al

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "ts timestamp, metric string, dimension string, value double, unit string, received_at timestamp"


def _points(spark, rows):
    data = [(T0 + dt.timedelta(seconds=s), m, d, v, "n", T0 + dt.timedelta(seconds=s)) for s, m, d, v in rows]
    return spark.createDataFrame(data, SCHEMA)


def _ts(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def test_sum_rule_threshold_and_dedup(spark):
    pts = _points(spark, [(10, "failed_tasks", "j", 0.0), (310, "failed_tasks", "j", 1.0),
                          (310, "failed_tasks", "j", 1.0), (620, "failed_tasks", "j", 0.5),
                          (630, "failed_tasks", "j", float("nan")), (640, "failed_tasks", "j", None),
                          (650, "failed_tasks", "j", 0.5)])
    hot = al.as_timestamp(al.breaching_periods(pts, al.FAILED_TASKS)).collect()
    assert sorted((r.period_start, r.n_points, r.total) for r in hot) == [(_ts(300), 1, 1.0), (_ts(600), 2, 1.0)]


def test_average_rules(spark):
    pts = _points(spark, [(0, "pending_nodes", "c", 1.0), (60, "pending_nodes", "c", 2.0),
                          (600, "pending_nodes", "c", 2.0), (1200, "pending_nodes", "c", 1.5)])
    hot = al.as_timestamp(al.breaching_periods(pts, al.CLUSTER_BACKLOG)).collect()
    assert [(r.period_start, r.average) for r in hot] == [(_ts(600), 2.0)]


def test_missing_data_is_breaching_for_freshness(spark):
    pts = _points(spark, [(3600, "object_count", "b", 0.5), (86400 + 60, "object_count", "b", 0.0)])
    states = al.as_timestamp(al.period_states(pts, al.NO_NEW_OBJECTS, T0, T0 + dt.timedelta(days=3)))
    got = sorted((r.period_start, r.n_points, r.state) for r in states.collect())
    assert got == [(_ts(0), 1, "OK"), (_ts(86400), 1, "ALARM"), (_ts(2 * 86400), 0, "ALARM")]


def test_transitions(spark):
    pts = _points(spark, [(0, "failed_tasks", "j", 1.0), (300, "failed_tasks", "j", 2.0),
                          (900, "failed_tasks", "j", 1.0), (1500, "failed_tasks", "j", 0.0)])
    hot = al.breaching_periods(pts, al.FAILED_TASKS, T0, T0 + dt.timedelta(seconds=1200))
    got = al.as_timestamp(al.state_changes(hot, 300, T0 + dt.timedelta(seconds=1200))).collect()
    assert sorted((r.period_start, r.new_state) for r in got) == [
        (_ts(0), "ALARM"), (_ts(600), "OK"), (_ts(900), "ALARM")]


def test_period_start_ignores_session_zone(spark):
    pts = _points(spark, [(301, "failed_tasks", "j", 1.0)])
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        micros = al.breaching_periods(pts, al.FAILED_TASKS).select("period_us").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int((T0 + dt.timedelta(seconds=300)).timestamp()) * 1_000_000


def _python_alarm(rows, seconds, stat, threshold):
    import math
    from collections import defaultdict

    groups = defaultdict(list)
    for r in set(rows):
        ts, metric, dim, value = r[0], r[1], r[2], r[3]
        if metric != "failed_tasks" or value is None or math.isnan(value):
            continue
        start = int(ts.timestamp()) // seconds * seconds
        groups[(dim, start)].append(value)
    out = {}
    for key, vals in groups.items():
        v = sum(vals) if stat == "sum" else sum(vals) / len(vals)
        if v >= threshold:
            out[key] = (len(vals), round(v, 9))
    return out


def test_sum_alarm_matches_brute_force(spark):
    import random

    # Made-up monitoring points: repeats, NULL and NaN values, two dimensions.
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        ts = T0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        value = rnd.choice([0.0, 0.0, 0.25, 0.5, 1.0, None, float("nan")])
        rows.append((ts, "failed_tasks", rnd.choice(["a", "b"]), value, "n", ts))
    rows += rows[:50]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.dimension, int(r.period_start.replace(tzinfo=dt.timezone.utc).timestamp())):
           (r.n_points, round(r.total, 9))
           for r in al.as_timestamp(al.breaching_periods(df, al.FAILED_TASKS)).collect()}
    assert got == _python_alarm(rows, 300, "sum", 1.0)


def test_transitions_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    n_periods = 60
    hot = sorted({(d, rnd.randrange(n_periods)) for d in "xy" for _ in range(25)})
    df = spark.createDataFrame([(d, int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + p * 300_000_000)
                                for d, p in hot], "dimension string, period_us long")
    end = T0.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=300 * n_periods)
    got = sorted((r.dimension, r.period_start, r.new_state)
                 for r in al.as_timestamp(al.state_changes(df, 300, end)).collect())
    expected = []
    for d in "xy":
        state = "OK"
        for p in range(n_periods):
            new = "ALARM" if (d, p) in set(hot) else "OK"
            if new != state:
                expected.append((d, _ts(300 * p), new))
            state = new
    assert got == sorted(expected)
