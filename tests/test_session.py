"""Shared-folder resolution and per-run work folders."""

from __future__ import annotations

import os

from privlake import session


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = session.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and os.path.isdir(a) and os.path.isdir(b)


def test_checkpointed_rows_are_read_from_the_shared_folder(spark):
    rows = session.checkpointed(spark.range(5).selectExpr("id * 2 as twice"))
    assert [r.twice for r in rows.orderBy("twice").collect()] == [0, 2, 4, 6, 8]
    assert "Range" not in rows._jdf.queryExecution().toString()
