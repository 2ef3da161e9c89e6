"""Listing a folder tree and planning retention from the listing alone."""

from __future__ import annotations

import datetime as dt
import os

from privlake.plans import storage
from privlake.sources.files import list_files

FILES = {"raw/reviews/a b.parquet": 5, "raw/reviews/_SUCCESS": 0, "raw/.hidden/deep/er/x": 1, "Raw/ação%20.csv": 7,
         "logs/day=1/.crc": 2, "top": 3}


def _make(folder):
    for age, (key, size) in enumerate(FILES.items()):
        path = folder / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)
        stamp = dt.datetime(2026, 4, 2, 12, tzinfo=dt.timezone.utc) - dt.timedelta(days=100 * age)
        os.utime(path, (stamp.timestamp(), stamp.timestamp()))
    (folder / "empty" / "folder").mkdir(parents=True)


def test_every_file_is_listed_once_with_its_own_name_and_size(spark, tmp_path):
    _make(tmp_path)
    rows = list_files(spark, f"{tmp_path}/").collect()
    assert sorted((r.object_key, r.size_bytes) for r in rows) == sorted(FILES.items())


def test_retention_follows_age_and_prefix_and_leaves_files_alone(spark, tmp_path):
    _make(tmp_path)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    plan = {r.object_key: (r.age_days, r.action) for r in
            storage.folder_retention(spark, str(tmp_path), dt.date(2026, 4, 2)).collect()}
    assert plan == {"raw/reviews/a b.parquet": (0, "keep"), "raw/reviews/_SUCCESS": (100, "archive"),
                    "raw/.hidden/deep/er/x": (200, "archive"), "Raw/ação%20.csv": (300, "keep"),
                    "logs/day=1/.crc": (400, "expire"), "top": (500, "keep")}
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")} == before


def test_an_empty_folder_has_no_files(spark, tmp_path):
    assert list_files(spark, str(tmp_path)).collect() == []
