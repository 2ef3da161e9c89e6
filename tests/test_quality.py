"""NULL profiles, drops, counts and key dedup."""

from __future__ import annotations

from privlake.operators import labels, quality


def test_null_profile_empty_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), "")], "x double, s string")
    assert quality.null_profile(df).count() == 0
    assert quality.null_profile(df.limit(0)).count() == 0
    assert quality.drop_null_rows(df).count() == 0


def test_class_balance_shows_missing_class(spark):
    df = spark.createDataFrame([("positive",), ("Positive",), ("negative ",)], "sentiment string")
    got = dict(map(tuple, quality.class_balance(df, "sentiment", ["positive", "negative"]).collect()))
    assert got == {"positive": 1, "negative": 0}


def test_label_rank_ties_alphabetical(spark):
    df = spark.createDataFrame([("positive",), ("negative",)], "sentiment string")
    got = {r.sentiment: r.label for r in labels.label_counts(df, "sentiment").collect()}
    assert got == {"negative": 0.0, "positive": 1.0}
    model = labels.fit_label_indexer(df)
    assert model.labels == ["negative", "positive"]


def test_latest_per_key_picks_greatest_order(spark):
    df = spark.createDataFrame([(1, 1, 5, "a"), (1, 2, 1, "b"), (1, 2, 3, "c"), (2, 0, 0, "d")],
                               "k int, t int, s int, v string")
    got = {r.k: r.v for r in quality.latest_per_key(df, ["k"], ["t", "s"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_latest_per_key_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randrange(20), rnd.randrange(5), i, f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, t int, s int, v string").repartition(7)
    expected = {}
    for k, t, s, v in rows:
        if k not in expected or (t, s) > expected[k][:2]:
            expected[k] = (t, s, v)
    got = {r.k: (r.t, r.s, r.v) for r in quality.latest_per_key(df, ["k"], ["t", "s"]).collect()}
    assert got == expected
