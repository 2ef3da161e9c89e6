"""The processed review table, run by run, against a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest

from privlake.plans import incremental
from privlake.plans.lake import reviews_to_processed

SCHEMA = "review_id long, landed_at timestamp, review string, sentiment string"
DAY = dt.datetime(2026, 1, 1)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, hours=hour)


DELIVERIES = [
    [(1, _at(0), "One!", "positive"), (2, _at(0, 5), "two", "negative"), (3, _at(1), None, "positive"), (4, _at(2), "four", "positive")],
    # Review 1 moves to another day, 4 comes late with an older version, 2 is repeated.
    [(1, _at(3), "one again", "negative"), (4, _at(1), "older", "positive"), (2, _at(0, 5), "two", "negative"), (5, _at(2, 1), "five", "positive")],
    [(3, _at(4), None, None)],
    [(2, _at(5), "two moves, so that its day is empty", "positive")],
]


def _rows(table):
    return sorted((r.review_id, r.landed_at, r.review, r.sentiment, r.landed_date) for r in table.collect())


def test_runs_equal_a_full_rebuild(spark, tmp_path, monkeypatch):
    raw, table = str(tmp_path / "raw"), tmp_path / "processed"
    counts, kept = [], {}
    for number, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(raw)
        if number == 1:  # A run that stops before its log is finished.
            with monkeypatch.context() as stop:
                stop.setattr(incremental.log, "info", None)
                stop.setattr(spark, "createDataFrame", lambda *_: pytest.fail("stopped"))
                before = _rows(incremental.read_reviews(spark, str(table)))
                with pytest.raises(pytest.fail.Exception):
                    incremental.bring_up_to_date(spark, raw, str(table))
                assert _rows(incremental.read_reviews(spark, str(table))) == before
        counts.append(tuple(incremental.bring_up_to_date(spark, raw, str(table)).values()))
        whole, _ = reviews_to_processed(spark, spark.read.parquet(raw), str(tmp_path / f"whole{number}"))
        assert _rows(incremental.read_reviews(spark, str(table))) == _rows(whole)
        kept[number] = {p.name for p in table.rglob("*") if p.is_file()}
    assert counts == [(4, 3, 0, 3), (4, 1, 1, 4), (1, 0, 0, 4), (1, 0, 1, 4)]
    assert tuple(incremental.bring_up_to_date(spark, raw, str(table)).values()) == (0, 0, 0, 4)
    assert {p.name for p in table.rglob("*") if p.is_file()} == kept[3]
    # The last run wrote the new day alone; the old one is empty and gone.
    assert [p.name for p in (table / "data" / "run=4").glob("landed_date=*")] == ["landed_date=2026-01-06"]
