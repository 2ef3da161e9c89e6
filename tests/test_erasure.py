"""Erasure of persons: receipts, repeats and interrupted runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from privlake.operators import erasure


def _stored(spark, folder):
    people = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "person_id long, name string")
    reviews = spark.createDataFrame([(10, 1), (11, 2), (11, 2), (12, None), (13, 9)], "review_id long, reviewer_id long")
    paths = f"{folder}/people", f"{folder}/reviews"
    for path, rows in zip(paths, (people, reviews)):
        erasure.write_version(spark, path, rows)
    return paths


def _rows(spark, path):
    return sorted(map(tuple, erasure.read_current(spark, path).collect()), key=repr)


def test_erasure_removes_detaches_and_repeats(spark, tmp_path):
    people, reviews = _stored(spark, tmp_path)
    asked = spark.createDataFrame([(1,), (2,), (2,), (7,), (None,)], "person_id long")
    receipts = sorted(map(tuple, erasure.erase_persons(spark, people, reviews, asked).collect()))
    assert receipts == [(1, 2, 1, 0), (2, 1, 2, 0), (7, 0, 0, 0)]
    after = _rows(spark, people), _rows(spark, reviews)
    assert after == ([(3, "d"), (None, "e")], [(10, None), (11, None), (11, None), (12, None), (13, 9)])
    files = sorted(tmp_path.rglob("*.parquet"))
    assert spark.read.parquet(f"{people}/version=1").isEmpty() and spark.read.parquet(f"{reviews}/version=1").isEmpty()
    again = erasure.erase_persons(spark, people, reviews, asked).agg(F.sum(F.expr("n_versions + n_reviews + n_left")))
    assert again.first()[0] == 0
    assert (_rows(spark, people), _rows(spark, reviews)) == after and sorted(tmp_path.rglob("*.parquet")) == files


def test_unfinished_version_is_ignored_and_replaced(spark, tmp_path):
    """A run that stopped while writing leaves a version without its end mark."""
    people, reviews = _stored(spark, tmp_path)
    spark.createDataFrame([(3, "d")], "person_id long, name string").write.parquet(f"{people}/version=2")
    (tmp_path / "people" / "version=2" / "_SUCCESS").unlink()
    assert len(_rows(spark, people)) == 5
    erasure.erase_persons(spark, people, reviews, spark.createDataFrame([(1,)], "person_id long"))
    assert _rows(spark, people) == [(2, "c"), (3, "d"), (None, "e")]


def test_leftovers_of_a_stopped_erasure_are_emptied(spark, tmp_path):
    """A run stopped while it emptied version 1, which has lost its end mark."""
    people, reviews = _stored(spark, tmp_path)
    erasure.write_version(spark, people, erasure.read_current(spark, people).where("person_id = 3"))
    (tmp_path / "people" / "version=1" / "_SUCCESS").unlink()
    erasure.erase_persons(spark, people, reviews, spark.createDataFrame([(77,)], "person_id long"))
    assert spark.read.parquet(f"{people}/version=1").isEmpty() and _rows(spark, people) == [(3, "d")]
