"""Retention, schema history, merges, zone jobs and catalog discovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from privlake.operators import merge, retention
from privlake.plans import lake

INV = dt.date(2026, 4, 1)


def test_retention_edges(spark):
    rows = []
    for prefix, ages in (("raw/", (89, 90, 364, 365)), ("processed/", (59, 60)), ("logs/", (29, 30)),
                         ("Raw/", (400,)), ("curated/", (999,))):
        for a in ages:
            mod = dt.datetime.combine(INV - dt.timedelta(days=a), dt.time(23, 59))
            rows.append(("b", f"{prefix}k{a}", f"v{prefix}{a}", True, 0, mod, "standard", "e", INV))
    df = spark.createDataFrame(rows, "bucket string, object_key string, version_id string, is_latest boolean, "
                                     "size_bytes long, last_modified timestamp, storage_class string, "
                                     "etag string, inventory_date date")
    got = {r.object_key: (r.age_days, r.action) for r in retention.retention_plan(df.union(df)).collect()}
    assert got == {
        "raw/k89": (89, "keep"), "raw/k90": (90, "archive"), "raw/k364": (364, "archive"),
        "raw/k365": (365, "expire"), "processed/k59": (59, "keep"), "processed/k60": (60, "infrequent"),
        "logs/k29": (29, "keep"), "logs/k30": (30, "expire"), "Raw/k400": (400, "keep"),
        "curated/k999": (999, "keep")}


def _crawls(spark, rows):
    return spark.createDataFrame(
        [(c, dt.datetime(2026, 1, c), z, t, col, typ, o, False) for c, z, t, col, typ, o in rows],
        "crawl_id long, crawled_at timestamp, zone string, table_name string, column_name string, "
        "data_type string, ordinal int, is_partition_key boolean")


def test_merge_keeps_newest_and_is_idempotent(spark, tmp_path):
    schema = "person_id long, name string, updated_at timestamp, change_seq long"
    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([(1, "old", t, 1), (2, "b", t, 2)], schema)
    late = spark.createDataFrame([(1, "older-late", t - dt.timedelta(days=1), 9), (1, "new", t, 3),
                                  (3, "c", t, 4)], schema)
    table = str(tmp_path / "table")
    files = []
    for d in (first, late, late):
        out = merge.merge_latest(spark, table, d, ["person_id"], ["updated_at", "change_seq"], num_buckets=4)
        files.append({p: p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("*.parquet")})
    got = {r.person_id: r.name for r in out.collect()}
    assert got == {1: "new", 2: "b", 3: "c"}
    assert out.count() == 3
    assert files[0].items() <= files[1].items() and files[1] == files[2]
    empty = merge.merge_latest(spark, str(tmp_path / "none"), first.limit(0), ["person_id"], ["updated_at", "change_seq"])
    assert empty.schema == first.schema and empty.isEmpty()
    merge.compact(spark, table, str(tmp_path / "compact"), ["person_id"], ["updated_at", "change_seq"], 4)
    assert spark.read.parquet(str(tmp_path / "compact")).count() == 3


def test_date_partitions_prune(spark, tmp_path):
    t = dt.datetime(2026, 1, 2, 23, 30)
    ev = spark.createDataFrame([("e1", t), ("e2", t + dt.timedelta(hours=1)), ("e2", t + dt.timedelta(hours=1))],
                               "event_id string, event_time timestamp")
    out = str(tmp_path / "by_day")
    lake.write_by_event_date(ev, out)
    lake.write_by_event_date(ev.repartition(8), out)
    assert len(list((tmp_path / "by_day").rglob("*.parquet"))) == 2
    back = spark.read.parquet(out)
    assert sorted((r.year, r.month, r.day) for r in back.collect()) == [(2026, 1, 2), (2026, 1, 3), (2026, 1, 3)]
    q = back.where((F.col("year") == 2026) & (F.col("month") == 1) & (F.col("day") == 3))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert q.count() == 2
    read = {r[0] for r in q.select(F.col("_metadata.file_path")).distinct().collect()}
    assert read and all("/year=2026/month=1/day=3/" in f for f in read)


def test_processed_to_curated_needs_upstream(spark, tmp_path):
    import pytest

    with pytest.raises(lake.UpstreamNotReady):
        lake.processed_to_curated(spark, str(tmp_path / "missing"), str(tmp_path / "curated"))
