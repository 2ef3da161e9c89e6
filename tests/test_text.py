"""Text cleaning, tokenising and stop-word removal."""

from __future__ import annotations

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from privlake.functions import text as tx

CLEANING_CASES = [
    ("Good.<br />Lost text<br />End", "goodend", ["goodend"]),
    ("A <b>bold</b> film", "a bboldb film", ["bboldb", "film"]),
    ("I don't like it, 2 stars!", "i dont like it stars", ["dont", "like", "stars"]),
    ("NOT good, good", "not good good", ["good", "good"]),
    ("Ação rápida", "ao rpida", ["ao", "rpida"]),
    ("123", "", []),
    ("  two  spaces  ", " two spaces ", ["two", "spaces"]),
    ("line one <i/>\nline <b>two/>", "line one line ", ["line", "one", "line"]),
    ("tag <br /> then\r<b>x/> y", "tag then y", ["tag", "y"]),
]


def test_stop_words_match_spark_default(spark):
    assert list(tx.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(tx.ENGLISH_STOP_WORDS) == 181


def test_cleaning_examples(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEANING_CASES] + [(None,)], "review string")
    out = df.select("review", tx.clean_text("review").alias("c"), tx.content_words("review").alias("w"))
    got = {r.review: (r.c, r.w) for r in out.collect()}
    for text, cleaned, words in CLEANING_CASES:
        assert got[text] == (cleaned, words), text
    assert got[None] == (None, None)


def test_strip_markup_is_per_line_and_greedy(spark):
    df = spark.createDataFrame([("a<x/>b<y/>c\nd<z/>e",), ("<b> alone",), ("x <p/>y",)], "t string")
    got = [r[0] for r in df.select(tx.strip_markup("t")).collect()]
    assert got == ["ac\nde", "<b> alone", "x y"]


def test_keep_letters_and_collapse(spark):
    df = spark.createDataFrame([("don't\tstop  now é",)], "t string")
    r = df.select(tx.keep_letters("t").alias("k"), tx.collapse_spaces("t").alias("c")).first()
    assert r.k == "dontstop  now "
    assert r.c == "don't\tstop now é"


def test_letters_are_kept_about_as_fast_as_spaces_are_collapsed(spark):
    df = spark.range(0, 30_000, 1, 4).select(F.concat(F.repeat(F.lit("It's good,  isn't it? "), 40), "id").alias("t")).persist()
    df.count()

    def least_time(column):
        times = []
        for _ in range(3):
            begin = time.perf_counter()
            df.agg(F.max(F.length(column))).collect()
            times.append(time.perf_counter() - begin)
        return min(times)

    kept, collapsed = least_time(tx.keep_letters("t")), least_time(tx.collapse_spaces("t"))
    df.unpersist()
    assert kept < 4 * collapsed


def test_lowercase_is_unicode(spark):
    texts = ["ÇÃO Ab", "İstanbul", "ΣΊΣΥΦΟΣ ΟΔΟΣ", "ǅ Ⅻ ẞ", "ＡＢＣ"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tx.lowercase("t")).collect()]
    assert got == [t.lower() for t in texts]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "film", "not", "film", "Good", "NOR"],)], "t array<string>")
    assert df.select(tx.remove_stop_words("t")).first()[0] == ["film", "film", "Good"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab <>/\n\r.,'9ÁZ", max_size=30), min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_letters_only(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(tx.clean_text("t").alias("c"))
    rows = once.select("c", tx.clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert set(r.c) <= set("abcdefghijklmnopqrstuvwxyz ")
        assert "  " not in r.c


def test_cleaning_plan_has_no_python(spark):
    df = spark.createDataFrame([("x",)], "t string").select(tx.content_words("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_tokenize_of_blank_is_empty(spark):
    df = spark.createDataFrame([("",), (" ",)], "t string")
    assert [r[0] for r in df.select(tx.tokenize("t")).collect()] == [[], []]
    assert df.select(F.size(tx.tokenize("t"))).collect()[0][0] == 0


def test_per_tag_stripping_keeps_text_between_tags(spark):
    df = spark.createDataFrame([("Good.<br />Lost text<br />End",)], "t string")
    r = df.select(tx.strip_markup("t").alias("greedy"), tx.strip_markup("t", per_tag=True).alias("tags")).first()
    assert (r.greedy, r.tags) == ("Good.End", "Good.Lost textEnd")
