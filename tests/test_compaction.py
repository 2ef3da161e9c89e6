"""Merging the small files of a folder that a stream fills."""

from __future__ import annotations

import datetime as dt
import math
import random
import shutil
from collections import Counter, defaultdict

from privlake.sources import compaction
from privlake.streaming import ingest

T0 = dt.datetime(2026, 1, 1, 23, 30)


def _deliver(spark, base, number, rows):
    spark.createDataFrame(rows, ingest.FILM_REVIEWS_SCHEMA).repartition(2).write.parquet(f"{base}/landing/{number}")
    ingest.start_ingest(spark, f"{base}/landing/*", f"{base}/raw", f"{base}/checkpoint").awaitTermination()


def _reviews(numbers, days):
    return [(i, None, i, f"text {i}", "positive", T0, T0 + dt.timedelta(days=i % days), None) for i in numbers]


def _rows(spark, base):
    return Counter(map(tuple, compaction.read_once(spark, f"{base}/raw", f"{base}/merged").drop("landed_date").collect()))


def _files(spark, base):
    found = defaultdict(set)
    for r in compaction.live_files(spark, f"{base}/raw", f"{base}/merged").collect():
        found[r.folder].add(r.path)
    return found


def test_readers_see_every_row_once_before_during_and_after_merges(spark, tmp_path):
    base, raw, merged = str(tmp_path), f"{tmp_path}/raw", f"{tmp_path}/merged"
    first = _reviews(range(12), 3)
    _deliver(spark, base, 0, first + first[:2])
    _deliver(spark, base, 1, _reviews(range(12, 18), 3))
    everything = Counter(first + first[:2] + _reviews(range(12, 18), 3))
    assert _rows(spark, base) == everything
    assert compaction.merge_small_files(spark, raw, merged) > 3
    assert _rows(spark, base) == everything
    once = _files(spark, base)
    assert [len(paths) for paths in once.values()] == [1, 1, 1]
    assert compaction.merge_small_files(spark, raw, merged) == 0 and _files(spark, base) == once

    (run,) = (tmp_path / "merged").iterdir()
    shutil.copytree(run / "data", tmp_path / "merged" / "run=stopped" / "data")
    assert _rows(spark, base) == everything

    late = _reviews([18], 3)
    _deliver(spark, base, 2, late)
    everything.update(late)
    assert _rows(spark, base) == everything
    assert compaction.merge_small_files(spark, raw, merged) == 2
    assert _rows(spark, base) == everything
    again = _files(spark, base)
    assert sorted(folder for folder in once if again[folder] != once[folder]) == ["/landed_date=2026-01-01"]


def test_large_folders_keep_several_files(spark, tmp_path):
    base = str(tmp_path)
    for number in range(3):
        _deliver(spark, base, number, _reviews(range(number * 400, number * 400 + 400), 1))
    rows = _rows(spark, base)
    compaction.merge_small_files(spark, f"{base}/raw", f"{base}/merged", file_bytes=8_000)
    live = compaction.live_files(spark, f"{base}/raw", f"{base}/merged").collect()
    assert 1 < len(live) <= math.ceil(sum(f.length for f in live) / 8_000)
    assert _rows(spark, base) == rows


def test_fewest_smallest_files_are_chosen(spark):
    rng = random.Random(3)
    files = [(f"f{i}", f"/day={i % 20}", rng.choice([0, 1, 5, 30, 60, 99, 100, 140])) for i in range(150)]
    chosen = defaultdict(dict)
    for r in compaction.files_to_merge(spark.createDataFrame(files, "path string, folder string, length long"), 100).collect():
        chosen[r.folder][r.path] = r.n_parts
    for folder in {f[1] for f in files}:
        held = sorted((length, path) for path, day, length in files if day == folder)
        allowed = max(1, math.ceil(sum(length for length, _ in held) / 100))
        expected = {}
        if len(held) > allowed:
            for taken in range(1, len(held) + 1):
                parts = max(1, math.ceil(sum(length for length, _ in held[:taken]) / 100))
                if len(held) - taken + parts <= allowed:
                    expected = {path: parts for _, path in held[:taken]}
                    break
        assert chosen[folder] == expected
