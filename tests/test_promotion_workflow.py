"""Promotion of retrained models and the stages of the lake workflow; the reviews are made up for the tests."""

from __future__ import annotations

import datetime as dt


from privlake.plans import promotion, workflow

SCHEMA = "review_id long, landed_at timestamp, review string, sentiment string"
WORDS = {"positive": "wonderful brilliant charming", "negative": "dreadful boring clumsy"}


def landed(start, month, n=60, swapped=False):
    other = {"positive": "negative", "negative": "positive"}
    rows = []
    for i in range(n):
        label = ("positive", "negative")[i % 2]
        rows.append((start + i, dt.datetime(2026, month, 2), f"{WORDS[label]} film {i % 7}", other[label] if swapped else label))
    return rows


def test_better_candidate_takes_over_and_an_equal_one_does_not(spark, tmp_path):
    registry, models = str(tmp_path / "serving"), str(tmp_path / "models")
    assert promotion.serving_model(spark, registry) is None
    # In January the labels were swapped, so a model that only knows January is wrong later on.
    reviews = spark.createDataFrame(landed(0, 1, 40, swapped=True) + landed(100, 2, 200) + landed(400, 3)
                                    + landed(400, 3)[:5] + [(0, dt.datetime(2026, 3, 3), "seen", "positive")]
                                    + [(999, dt.datetime(2026, 3, 3), None, "positive")], SCHEMA)
    first = promotion.retrain(spark, reviews, registry, models, "2026-02-01").collect()
    assert [(r.model, r.serving) for r in first] == [("candidate", True)]
    old = promotion.serving_model(spark, registry)

    second = {r.model: r for r in promotion.retrain(spark, reviews, registry, models, "2026-03-01").collect()}
    assert {r.n_judged for r in second.values()} == {60}
    assert second["current"].accuracy < second["candidate"].accuracy == 100.0
    assert second["candidate"].serving and not second["current"].serving
    new = promotion.serving_model(spark, registry)
    assert new.trained_before == "2026-03-01" and new.model_path != old.model_path

    third = {r.model: r for r in promotion.retrain(spark, reviews, registry, models, "2026-04-01").collect()}
    assert third["current"].serving and not third["candidate"].serving
    assert {(r.n_judged, r.accuracy) for r in third.values()} == {(0, None)}
    assert promotion.serving_model(spark, registry) == new


def test_stages_are_tried_again_and_skipped_after_a_failure(caplog):
    calls = []

    def once_broken():
        calls.append("second")
        if len(calls) == 1:
            raise OSError("try again")

    def broken():
        raise OSError("disk is full")

    assert workflow.run_stages({"a": lambda: None, "b": once_broken, "c": broken, "d": broken, "e": broken}) == [
        ("a", "succeeded", 1), ("b", "succeeded", 2), ("c", "failed", 2), ("d", "skipped", 0), ("e", "skipped", 0)]
    assert caplog.text.count("OSError: disk is full") == 2


def test_failed_first_run_publishes_nothing(spark, tmp_path, monkeypatch):
    spark.createDataFrame(landed(0, 1, 4), SCHEMA).write.parquet(str(tmp_path / "reviews"))
    spark.createDataFrame([(1,)], "person_id long").write.parquet(str(tmp_path / "people"))

    def broken(*args, **kwargs):
        raise OSError("persons can't be written")

    monkeypatch.setattr(workflow.lake, "people_to_processed", broken)
    rows = workflow.run_lake_workflow(spark, str(tmp_path / "reviews"), str(tmp_path / "people"), None,
                                      str(tmp_path / "lake"), "first_run_").collect()
    assert [tuple(r) for r in rows] == [("raw", "succeeded", 1, 4), ("processed", "failed", 2, None),
                                        ("curated", "skipped", 0, None)]
