"""Streaming ingest and the streaming failure alarm across restarts."""

from __future__ import annotations

import datetime as dt

from privlake.operators import alarms as al
from privlake.plans import streams
from privlake.streaming import alarm, ingest

T0 = dt.datetime(2026, 1, 1, 0, 0)


def _write_files(spark, rows, schema, folder, n_files):
    for i in range(n_files):
        part = rows[i::n_files]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{i}")


def _arrive(staged, landing, i):
    """Copy staged file ``i`` into the landing folder, as an upload would."""
    import glob
    import shutil

    landing.mkdir(parents=True, exist_ok=True)
    (part,) = glob.glob(f"{staged}/f{i}/part-*.parquet")
    shutil.copy(part, landing / f"arrival-{i}.parquet")


def test_ingest_reads_tables_of_one_file_and_of_many(spark, tmp_path):
    """A file beside the table isn't part of it."""
    rows = [(i, 1, 1, f"text {i}", "positive", T0, T0, "f") for i in range(6)]
    _write_files(spark, rows, ingest.FILM_REVIEWS_SCHEMA, str(tmp_path / "staged"), 2)
    _arrive(tmp_path / "staged", tmp_path / "many" / "film_reviews.parquet", 0)
    _arrive(tmp_path / "staged", tmp_path / "many" / "film_reviews.parquet", 1)
    _arrive(tmp_path / "staged", tmp_path / "one", 0)
    (tmp_path / "one" / "arrival-0.parquet").rename(tmp_path / "one" / "film_reviews.parquet")
    _arrive(tmp_path / "staged", tmp_path / "one", 1)
    assert sorted(r.review_id for r in streams.continuous_ingest(spark, str(tmp_path / "many")).collect()) == list(range(6))
    assert sorted(r.review_id for r in streams.continuous_ingest(spark, str(tmp_path / "one")).collect()) == [0, 2, 4]


def test_ingest_survives_restart(spark, tmp_path):
    schema = ingest.FILM_REVIEWS_SCHEMA
    rows = [(i, 1, 1, f"text {i}", "positive", T0, T0 + dt.timedelta(days=i % 3), "f") for i in range(30)]
    rows += rows[:3]
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    _write_files(spark, rows, schema, str(staged), 3)
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _arrive(staged, landing, 0)
    first = ingest.ingest_available(spark, str(landing), raw, ckpt).count()
    _arrive(staged, landing, 1)
    _arrive(staged, landing, 2)
    q = ingest.start_ingest(spark, str(landing), raw, ckpt, True, max_files_per_trigger=1)
    q.awaitTermination()
    out = ingest.ingest_available(spark, str(landing), raw, ckpt)
    assert first == len(rows[0::3])
    assert sorted(r.review_id for r in out.collect()) == sorted(r[0] for r in rows)
    assert {r.landed_date for r in out.select("landed_date").collect()} == {
        (T0 + dt.timedelta(days=d)).date() for d in range(3)}


def test_streaming_alarm_equals_batch(spark, tmp_path):
    schema = alarm.METRIC_POINTS_SCHEMA
    rows = []
    for i in range(60):
        ts = T0 + dt.timedelta(seconds=37 * i)
        rows.append((ts, "failed_tasks", f"j{i % 2}", float(i % 3) / 2, "n", ts + dt.timedelta(minutes=1)))
    first_delivery = rows[:40] + rows[5:15]
    second_delivery = rows[40:] + rows[10:20] + [(T0 - dt.timedelta(days=1), "failed_tasks", "j0", 5.0, "n", T0)]
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    spark.createDataFrame(first_delivery, schema).coalesce(1).write.parquet(str(staged / "f0"))
    spark.createDataFrame(second_delivery, schema).coalesce(1).write.parquet(str(staged / "f1"))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    _arrive(staged, landing, 0)
    alarm.evaluate_available(spark, str(landing), state, ckpt)
    _arrive(staged, landing, 1)
    alarm.evaluate_available(spark, str(landing), state, ckpt)
    again = alarm.evaluate_available(spark, str(landing), state, ckpt)
    streamed = sorted(map(tuple, again.collect()))
    everything = spark.createDataFrame(first_delivery + second_delivery, schema)
    batch = al.as_timestamp(al.breaching_periods(everything, al.FAILED_TASKS))
    expected = sorted(map(tuple, batch.select("dimension", "period_start", "n_points", "total").collect()))
    assert streamed == expected and expected
    updates = spark.read.parquet(f"{state}/alarm_updates")
    batches = {r.batch_id for r in updates.select("batch_id").distinct().collect()}
    assert 0 in batches and len(batches) >= 2


def test_streaming_alarm_without_points_of_its_metric_and_in_any_year(spark, tmp_path):
    """A first file without failed tasks is no error, later dates are not
    ignored, and stored totals of untouched months stay as they are."""
    schema = alarm.METRIC_POINTS_SCHEMA
    later = dt.datetime(2027, 5, 3, 12, 0)
    deliveries = [[(T0, "object_count", "b", 3.0, "n", T0)],
                  [(T0, "failed_tasks", "j", 2.0, "n", T0)],
                  [(later, "failed_tasks", "j", 1.0, "n", later)]]
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    found = []
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(staged / f"f{i}"))
        _arrive(staged, landing, i)
        found.append(sorted(r.period_start for r in alarm.evaluate_available(spark, str(landing), state, ckpt).collect()))
    assert found == [[], [T0], [T0, later]]
    months = [p.name for p in (tmp_path / "state" / "totals").rglob("period_month=*")]
    assert sorted(months) == ["period_month=202601", "period_month=202705"]
