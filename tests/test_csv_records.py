"""CSV files read by several tasks against Python's own reader."""

from __future__ import annotations

import csv
import io
import random

import pytest

from privlake.plans.lake import csv_to_processed


def _ends_inside(line: str, inside: bool) -> bool:
    """The same, one character after another."""
    state = "quoted" if inside else "start"
    for sign in line:
        if state == "quoted":
            state = "quote" if sign == '"' else state
        elif state == "quote" and sign == '"':
            state = "quoted"
        elif sign == ",":
            state = "start"
        else:
            state = "quoted" if state == "start" and sign == '"' else "plain"
    return state == "quoted"


@pytest.fixture
def small_blocks(spark):
    """Blocks of about 2,000 bytes, so that records often lie across them."""
    keys = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_exports_without_folders_are_named_by_their_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text('review,sentiment\n"Good,\nfilm",positive\n,negative\n')
    written, counts = csv_to_processed(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    row = written.first()
    assert (row.review, row.sentiment) == ("goodfilm", "positive") and row.file_name.endswith("/a.csv")
    assert counts == {"rows_read": 2, "rows_dropped": 1, "rows_written": 1}
