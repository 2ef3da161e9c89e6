"""Hashed term counts, TF-IDF, vocabulary, word vectors and min-max scaling."""

from __future__ import annotations

import math
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from privlake.operators import features as ft
from privlake.operators import word_vectors as wv
from privlake.plans import sentiment
from tests.murmur import bucket


def test_known_buckets(spark):
    expected = {"good": 168, "film": 3, "bad": 206, "movie": 189, "terrible": 182, "acting": 55}
    assert {t: bucket(t) for t in expected} == expected
    df = spark.createDataFrame([([t],) for t in expected], "tokens array<string>")
    got = ft.hashed_term_counts(df).select("tokens", ft.vector_to_map("features").alias("m")).collect()
    for r in got:
        assert r.m == {expected[r.tokens[0]]: 1.0}


def test_tf_idf_example(spark):
    df = spark.createDataFrame([(["good", "film"],), (["bad", "film"],), (["good", "good", "film"],)],
                               "tokens array<string>")
    tf = ft.hashed_term_counts(df, out_col="rawfeatures")
    model = ft.fit_idf(tf)
    rows = tf.select(ft.weighted_map(ft.vector_to_map("rawfeatures"), model).alias("m")).collect()
    assert [{k: round(v, 4) for k, v in r.m.items()} for r in rows] == [
        {168: 0.2877, 3: 0.0}, {206: 0.6931, 3: 0.0}, {168: 0.5754, 3: 0.0}]
    freq = {r.bucket: (r.doc_freq, round(r.idf, 4))
            for r in ft.bucket_doc_freq(tf.select(ft.vector_to_map("rawfeatures").alias("features"))).collect()}
    assert len(freq) == 250 and freq[3] == (3, 0.0) and freq[206] == (1, 0.6931) and freq[0] == (0, round(math.log(4), 4))


def test_empty_tokens_give_empty_map(spark):
    df = spark.createDataFrame([([],)], "tokens array<string>")
    assert ft.hashed_term_counts(df).select(ft.vector_to_map("features")).first()[0] == {}


def test_minmax_example(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0]), (3, None), (4, [1.0, None])],
                               "vec_id long, embedding array<double>")
    got = {r.vec_id: r.scaled for r in ft.scale_arrays(df, "embedding").collect()}
    assert got == {1: [0.0, 0.5], 2: [1.0, 0.5]}


def test_vocabulary_counts_repeats(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a", "a", "c", "a"],)], "tokens array<string>")
    assert {r.word: r.occurrences for r in ft.vocabulary(df, min_count=5).collect()} == {"a": 5}


def test_word2vec_average_counts_unknown_words(spark):
    rows = [(["good", "film"] * 5,), (["bad", "terrible"] * 5,), (["zzz"],), (["good", "zzz"],)]
    df = spark.createDataFrame(rows, "tokens array<string>")
    model = wv.fit_word_vectors(df, settings=wv.SkipGramSettings(vector_size=8, min_count=5))
    vecs = {r.word: [v * wv.UNIT for v in r.vector] for r in model.table.collect()}
    assert set(vecs) == {"good", "film", "bad", "terrible"}
    out = model.mean_vectors(df).select(vector_to_array("vector").alias("v")).collect()
    assert out[2].v == [0.0] * 8
    assert out[3].v == pytest.approx([x / 2 for x in vecs["good"]], rel=1e-5)


def test_word_vectors_do_not_depend_on_partitioning(spark, monkeypatch):
    """Also when the vectors are sent to the tasks in several slices."""
    draw = random.Random(4)
    rows = [(i, draw.choices("abcdefghij", k=draw.randint(0, 30))) for i in range(300)] + [(300, []), (301, None), (301, ["zz"])]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    settings = wv.SkipGramSettings(vector_size=6)
    found = []
    for parts, slice_words in ((1, 50), (7, 3)):
        monkeypatch.setattr(wv, "SLICE_WORDS", slice_words)
        model = wv.fit_word_vectors(df.repartition(parts), settings=settings)
        means = {(r.id, tuple(r.tokens or ())): r.v for r in model.mean_vectors(df.repartition(parts)).withColumn(
            "v", vector_to_array("vector")).collect()}
        found.append((sorted((r.word, tuple(r.vector)) for r in model.table.collect()), means))
    assert found[0] == found[1]
    vectors = {w: np.array(v) * wv.UNIT for w, v in found[0][0]}
    assert set(vectors) == set("abcdefghij") and found[0][1][301, ("zz",)] == [0.0] * 6
    for (_, tokens), mean in found[0][1].items():
        assert np.allclose(mean, sum((vectors.get(t, 0) for t in tokens), np.zeros(6)) / max(1, len(tokens)), atol=1e-9)


def test_copies_of_a_text_are_spread_over_groups_with_a_partition_each(spark):
    # Made up for the test: one text very often, others once.
    df = spark.range(4_000).select(F.when(F.col("id") < 3_200, F.array(F.lit("same"), F.lit("text")))
                                   .otherwise(F.array(F.col("id").cast("string"))).alias("tokens"))
    dealt = wv._dealt(df.repartition(3), "tokens", 8)
    found = (dealt.groupBy("group", F.spark_partition_id().alias("part"))
             .agg(F.count_if(F.size("tokens") == 2).alias("copies"), F.count("tokens").alias("n")).collect())
    assert len(found) == 8 == len({r.part for r in found}) and sum(r.n for r in found) == 4_000
    assert {r.copies for r in found} == {400}
    plan = dealt.groupBy("group").applyInArrow(lambda t: t, dealt.schema)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == dealt._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_skip_gram_brings_words_of_equal_surroundings_together():
    draw = np.random.default_rng(1)
    # Words 0 and 1 stand among 2 to 5, words 6 and 7 among 8 to 11.
    texts = [[int(draw.integers(2) + 6 * side), int(draw.integers(2, 6) + 6 * side)] * 3 for side in draw.integers(0, 2, 800)]
    words, owner = np.concatenate(texts), np.repeat(np.arange(800), 6)
    start = wv.start_vectors([str(i) for i in range(12)], 10, 1)
    vectors = wv.train_skip_gram(words, owner, start, wv.SkipGramSettings(vector_size=10, epochs=10))
    vectors -= vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert min(vectors[0] @ vectors[1], vectors[6] @ vectors[7]) > 0.8 and vectors[0] @ vectors[6] < 0


def test_training_time_and_memory_are_bounded_by_the_tokens_and_the_words():
    draw = np.random.default_rng(2)
    words, texts = np.minimum(draw.zipf(1.3, 60_000), 19_999), np.arange(60_000) // 60
    start, begin = wv.start_vectors([str(i) for i in range(20_000)], 250, 1), time.perf_counter()
    wv.train_skip_gram(words, texts, start, wv.SkipGramSettings())
    assert time.perf_counter() - begin < 2

    # Made up for the test: each word once.
    group = pa.table({"order": [1, 2], "tokens": [[f"w{i}" for i in range(10_000)], [f"v{i}" for i in range(10_000)]]})
    tracemalloc.start()
    wv._group_trainer(wv.SkipGramSettings(epochs=1))(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4.5 * start.nbytes


def test_mean_vectors_take_little_time_per_word(spark):
    draw = np.random.default_rng(3)
    words, units = [f"w{i}" for i in range(5_000)], draw.integers(-2 ** 20, 2 ** 20, (5_000, 250), np.int32)
    tokens = [[words[i] for i in row] for row in draw.integers(0, 5_000, (4_000, 80))]
    add = wv._vector_adder(wv._vector_table(pa.array(words), np.ones(5_000, int), units), 250, True).func
    rows, sums = pa.array(tokens), pa.nulls(4_000, pa.list_(pa.int64()))
    begin = time.process_time()
    means = add(rows, sums)
    assert time.process_time() - begin < 0.45
    expected = units[[int(w[1:]) for w in tokens[7]]].sum(axis=0, dtype=np.int64) * wv.UNIT / 80
    assert means[7].as_py() == expected.tolist()


@pytest.fixture(scope="module")
def hashed_sf001(spark, sf001):
    return sentiment.hashed_term_counts(spark, sf001).collect()


def test_hashing_matches_brute_force(spark, sf001, hashed_sf001):
    tokens, _ = sentiment.labelled_tokens(sentiment._reviews(spark, sf001))
    expected = Counter()
    for r in tokens.collect():
        counts = Counter(bucket(t) for t in r.tokens)
        expected[(r.review_id, tuple(sorted((k, float(v)) for k, v in counts.items())))] += 1
    got = Counter((r.review_id, tuple(sorted(r.features.items()))) for r in hashed_sf001)
    assert got == expected
    assert sum(got.values()) == tokens.count()


def test_word2vec_features_laws(spark, sf001):
    rows = sentiment.word2vec_features(spark, sf001).collect()
    assert all(len(r.features) == 250 and all(0.0 <= x <= 1.0 for x in r.features) for r in rows)
    again = sentiment.word2vec_features(spark, sf001).collect()
    assert Counter((r.review_id, tuple(r.features)) for r in rows) == Counter(
        (r.review_id, tuple(r.features)) for r in again)


def test_data_dir_is_set():
    assert os.environ.get("TEST_DATA_DIR")


def test_features_fitted_on_training_rows_only(spark):
    rows = [(i, f"2026-01-0{1 + i % 5}", "positive" if i % 2 else "negative", float(i % 2),
             (["good", "film"] if i % 2 else ["bad", "plot"]) * 3) for i in range(40)]
    tokens = spark.createDataFrame(rows, "review_id long, landed_at string, sentiment string, label double, "
                                         "tokens array<string>")
    settings = sentiment.SentimentSettings(fit_on_train_only=True,
                                           word2vec=wv.SkipGramSettings(vector_size=4, min_count=1))
    built = {n: b() for n, b in sentiment.feature_set_builders(tokens, settings).items()}
    assert all(df.count() == 40 for df in built.values())
    w2v = built["word2vec"].select(vector_to_array("features").alias("v")).collect()
    assert all(len(r.v) == 4 for r in w2v)
