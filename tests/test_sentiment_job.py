"""The sentiment job as an application, and the results of its classifiers."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import NaiveBayesModel

from privlake.operators import models as md
from privlake.plans import sentiment

#: Made up for the tests.
GOOD, BAD = "a wonderful moving film {}", "a terrible boring film {}"


@pytest.fixture(scope="module")
def small():
    return sentiment.SentimentSettings(word2vec=sentiment.wv.SkipGramSettings(vector_size=4, min_count=1))


def _export(path, n=120):
    path.write_text("review,sentiment\n" + "".join(
        f'"{(GOOD if i % 2 else BAD).format("scene " * (i % 5))}",{"positive" if i % 2 else "negative"}\n'
        for i in range(n)))


def test_job_on_exports_with_two_columns(spark, tmp_path, small):
    _export(tmp_path / "reviews.csv")
    runs = [sentiment.sentiment_job(spark, str(tmp_path / "reviews.csv"), str(tmp_path / f"out{i}"), small, "csv").collect()
            for i in range(2)]
    assert [r.feature_set for r in runs[0]] == ["hashed_tf", "tf_idf", "word2vec"]
    assert all(r.n_train + r.n_test == 120 for r in runs[0])
    assert runs[0] == runs[1]
    assert runs[0][0].accuracy == 100.0 and runs[0][0].result == "100.0"


def test_job_gives_the_same_rows_twice(spark, sf001, tmp_path):
    """With default settings, on landed reviews in other files each time."""
    reviews = spark.read.parquet(f"{sf001}/film_reviews.parquet")
    found = []
    for files in (2, 5):
        reviews.repartition(files).write.parquet(str(tmp_path / f"in{files}"))
        found.append(sentiment.sentiment_job(spark, str(tmp_path / f"in{files}"), str(tmp_path / f"out{files}")).collect())
    assert found[0] == found[1]


def test_classifiers_share_a_split_and_reload(spark, tmp_path, small):
    rows = [(i, None, (GOOD if i % 2 else BAD).format(i), "positive" if i % 2 else "negative") for i in range(80)]
    reviews = spark.createDataFrame(rows, "review_id long, landed_at timestamp, review string, sentiment string")
    tokens, _ = sentiment.labelled_tokens(reviews)
    features = sentiment.ft.hashed_term_counts(tokens)
    fits = {k: v for k, v in md.default_classifiers().items() if k != "RandomForestClassifier"}
    found = sentiment.evaluate_classifiers(features, "hashed_tf", str(tmp_path), fits)
    assert [r["classifier"] for r in found] == ["LogisticRegression", "NaiveBayes"]
    assert len({(r["n_train"], r["n_test"]) for r in found}) == 1 and found[0]["n_train"] + found[0]["n_test"] == 80
    again = NaiveBayesModel.load(found[1]["model_path"])
    predicted = [sorted((r.review_id, r.prediction) for r in m.transform(features).select("review_id", "prediction").collect())
                 for m in (found[1]["model"], again)]
    assert predicted[0] == predicted[1]


def test_application_fails_with_an_exit_code(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("privlake.session.build_session", lambda *a, **k: spark)
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    with pytest.raises(SystemExit) as stopped:
        sentiment.main(["--input", str(tmp_path / "absent"), "--output", str(tmp_path / "out")])
    assert stopped.value.code == 1


def test_accuracy_comes_from_whole_counts(spark):
    rows = spark.range(100).selectExpr("1.0 label", "if(id < 29, 1.0, 0.0) prediction")
    assert tuple(md.accuracy_table(rows).first()) == (29.0, "29.0")
