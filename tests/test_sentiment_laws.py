"""Laws of the model queries on real tables (sf0.01): complete disjoint
splits, probability vectors, argmax predictions, reload equality, label
mapping and result text."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from privlake.plans import reviews as rv
from privlake.plans import sentiment


@pytest.fixture(scope="module")
def kept_count(spark, sf001):
    return rv.kept_reviews(rv.reviews(spark, sf001)).count()


def test_split_covers_every_row_once(spark, sf001, kept_count):
    parts = Counter(r.part for r in sentiment.review_split(spark, sf001).collect())
    assert sum(parts.values()) == kept_count and set(parts) == {"train", "test"}
    assert abs(parts["train"] / kept_count - 0.7) <= 0.05


def test_predictions_are_argmax_of_probabilities(spark, sf001):
    rows = sentiment.held_out_predictions(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(sum(r.probability) - 1.0) < 1e-6
        assert len(r.raw) == len(r.probability)
        assert r.prediction == float(max(range(len(r.probability)), key=r.probability.__getitem__))


def test_reloaded_model_predicts_the_same(spark, sf001, kept_count):
    rows = sentiment.model_save_reload(spark, sf001).collect()
    assert len(rows) == kept_count
    assert all(r.prediction_saved == r.prediction_loaded for r in rows)


def test_cross_validation_choice(spark, sf001):
    rows = sentiment.cross_validation_summary(spark, sf001).collect()
    assert [r.max_iter for r in rows] == [10, 15, 20]
    best = max(rows, key=lambda r: (r.avg_f1, -r.max_iter))
    assert [r.chosen for r in rows] == [r is best for r in rows]


def test_coefficient_rows(spark, sf001):
    rows = sentiment.model_coefficients(spark, sf001).collect()
    per_class = Counter(r.class_index for r in rows)
    assert set(per_class.values()) == {251}
    assert all(r.weight == r.weight for r in rows)


def test_new_reviews_map_to_label_names(spark, sf001):
    rows = sentiment.score_new_reviews(spark, sf001).collect()
    assert rows
    mapping = {}
    for r in rows:
        assert mapping.setdefault(r.prediction, r.sentiment_predicted) == r.sentiment_predicted
    import datetime as dt

    from pyspark.sql import functions as F

    cut = dt.datetime(2026, 3, 1)
    expected = rv.reviews(spark, sf001).where(F.col("review").isNotNull() & (F.col("landed_at") >= F.lit(cut)))
    assert Counter((r.review_id, r.landed_at) for r in rows) == Counter(
        (r.review_id, r.landed_at) for r in expected.collect())


def test_train_and_evaluate_result_text(spark, sf001):
    r = sentiment.train_and_evaluate(spark, sf001).first()
    assert r.result == repr(r.accuracy)[:5] and 0.0 <= r.f1 <= 1.0


def test_saved_model_over_time(spark, sf001, tmp_path):
    """Hourly counts of a stream in several batches equal those of all rows at
    once, also when it is started again; weekly accuracy follows from its counts."""
    from privlake.functions.timecols import utc_timestamp_literal
    from privlake.session import read_table
    from privlake.streaming import live_sentiment

    reviews = read_table(spark, sf001, "film_reviews")
    saved = sentiment.save_history_model(reviews, str(tmp_path / "model"))
    landing = str(tmp_path / "landing")
    paths = landing, str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    for files in (3, 1):
        reviews.repartition(files).write.mode("append").parquet(landing)
        live_sentiment.start_live_counts(spark, *paths, *saved, "2026-03-01", max_files_per_trigger=2).awaitTermination()
    later = reviews.where(F.col("landed_at") >= utc_timestamp_literal("2026-03-01")).dropDuplicates(["review_id", "landed_at"])
    whole = live_sentiment.hourly_counts(sentiment.predict_sentiment(later, *saved))
    live = live_sentiment.current_counts(spark, paths[1])
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, whole.collect()))

    weeks = sentiment.accuracy_by_week(reviews, "2026-03-01", *saved).collect()
    assert weeks and all(w.week_start.weekday() == 0 and w.accuracy == 100.0 * w.n_correct / w.n_reviews for w in weeks)
