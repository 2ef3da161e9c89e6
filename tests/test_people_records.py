"""Person histories, exports and group sizes, and title keywords, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from privlake.plans.history import STATE, periods
from privlake.plans.keywords import keywords
from privlake.plans.quality_reports import standing_out

PEOPLE = ("person_id long, full_name string, email string, cpf string, cnpj string, phone string, amount string, "
          "updated_at timestamp, change_seq long, source_system string")
REVIEWS = ("review_id long, title_id long, reviewer_id long, review string, sentiment string, posted_at timestamp, "
           "landed_at timestamp, source_file string")


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def version(person, name, at, seq, email=None):
    return person, name, email, None, None, None, None, day(at), seq, "crm"


def test_periods_end_where_the_next_begins(spark):
    feed = spark.createDataFrame([
        version(1, "A", 1, 1), version(1, "A", 2, 2), version(1, "B", 3, 3), version(1, "A", 4, 5),
        version(1, "lost", 4, 4), version(1, "A", 1, 1), version(2, None, 9, 6)], PEOPLE)
    rows = sorted((r.person_id, r.valid_from, r.valid_to, r.full_name, r.n_versions) for r in periods(feed).collect())
    assert rows == [(1, day(1), day(3), "A", 2), (1, day(3), day(4), "B", 1), (1, day(4), None, "A", 1),
                    (2, day(9), None, None, 1)]
    assert periods(feed.limit(0)).count() == 0
    assert set(STATE) < set(periods(feed).columns)


def test_keywords_prefer_words_of_few_titles_and_break_ties_by_word(spark):
    reviews = spark.createDataFrame([(1, "plot robot robot"), (1, "zebra apple"), (2, "plot"), (3, ""), (None, "ghost")],
                                    "title_id long, review string")
    got = [(r.title_id, r.position, r.word, r.n_uses, r.n_titles)
           for r in keywords(reviews, 3).orderBy("title_id", "position").collect()]
    assert got == [(1, 1, "robot", 2, 1), (1, 2, "apple", 1, 1), (1, 3, "zebra", 1, 1), (2, 1, "plot", 1, 2)]


def test_group_sizes_take_null_for_a_value_of_its_own(spark):
    masked = spark.createDataFrame([("a", None, "x"), ("a", None, "x"), ("a", "p", "x"), (None, "p", "y")],
                                   "cpf string, phone string, amount string")
    got = {r.combination: tuple(r)[1:] for r in standing_out(masked).collect()}
    assert len(got) == 7
    assert got["cpf"] == (4, 2, 1, 1, 3)
    assert got["phone"] == (4, 2, 0, 2, 2)
    assert got["cpf+phone+amount"] == (4, 3, 2, 1, 2)
    assert {tuple(r)[1:] for r in standing_out(masked.limit(0)).collect()} == {(0, 0, 0, None, None)}
