"""Profiling, cleaning and tokenising of landed review records.

Queries over ``film_reviews`` (review_id, title_id, reviewer_id, review,
sentiment, posted_at, landed_at, source_file).  Kept rows are those whose
review and sentiment are both non-NULL; repeated rows count each time.
Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their names, and is used by the test suite as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions import text as tx
from privlake.operators import labels, quality
from privlake.session import read_table, shared_root

REQUIRED = ("review", "sentiment")
CLASSES = ("positive", "negative")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "film_reviews")


def kept_reviews(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL review and sentiment (the feature job's null drop)."""
    return quality.drop_null_rows(df, REQUIRED)


# DuckDB forms of the cleaning steps ('.' in RE2 matches \r and U+0085, so
# the markup pattern spells out the line terminators).
DUCK_STRIP = r"regexp_replace({c}, '<[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]*/>', '', 'g')"
DUCK_LETTERS = "regexp_replace({c}, '[^A-Za-z ]+', '', 'g')"
DUCK_COLLAPSE = "regexp_replace({c}, ' +', ' ', 'g')"


def duck_clean(c: str) -> str:
    return "lower(" + DUCK_COLLAPSE.format(c=DUCK_LETTERS.format(c=DUCK_STRIP.format(c=c))) + ")"


DUCK_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in tx.ENGLISH_STOP_WORDS) + "]"


def duck_tokens(cleaned: str) -> str:
    return f"list_filter(string_split({cleaned}, ' '), lambda x: x <> '')"


def duck_content_words(c: str) -> str:
    return f"list_filter({duck_tokens(duck_clean(c))}, lambda x: NOT list_contains({DUCK_STOP_LIST}, x))"


# ---------------------------------------------------------------- counts

def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed and rows left after dropping NULL review or sentiment."""
    return quality.row_counts(reviews(spark, root), REQUIRED)


ROW_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE review IS NOT NULL AND sentiment IS NOT NULL)::BIGINT AS rows_kept
FROM film_reviews
"""


def unlabelled_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose label is NULL (blank or odd labels are not NULL)."""
    return quality.null_filter(reviews(spark, root), "sentiment").select(
        "review_id", "review", "source_file")


UNLABELLED_REVIEWS_SQL = """
SELECT review_id, review, source_file FROM film_reviews WHERE sentiment IS NULL
"""


def null_profiles(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share of every column holding NULLs, per input table."""
    return quality.null_profile(reviews(spark, root), "film_reviews").unionByName(
        quality.null_profile(read_table(spark, root, "people_raw"), "people_raw"))


def _duck_null_profile(table: str, columns: tuple[str, ...]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
             f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM {table}"
             for c in columns]
    return " UNION ALL ".join(parts)


NULL_PROFILES_SQL = "SELECT * FROM (" + _duck_null_profile(
    "film_reviews", ("review_id", "title_id", "reviewer_id", "review", "sentiment",
                     "posted_at", "landed_at", "source_file")) + " UNION ALL " + _duck_null_profile(
    "people_raw", ("person_id", "full_name", "email", "cpf", "cnpj", "phone", "amount",
                   "updated_at", "change_seq", "source_system")) + ") WHERE null_count > 0"


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match positive and negative counts after the null drop."""
    return quality.class_balance(kept_reviews(reviews(spark, root)), "sentiment", CLASSES)


CLASS_BALANCE_SQL = """
SELECT c.sentiment, count(r.sentiment)::BIGINT AS n_rows
FROM (VALUES ('positive'), ('negative')) c(sentiment)
LEFT JOIN (SELECT sentiment FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL) r
  ON r.sentiment = c.sentiment
GROUP BY c.sentiment
"""


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct class strings the classifier will see."""
    return quality.distinct_count(kept_reviews(reviews(spark, root)), "sentiment", "n_classes")


DISTINCT_LABELS_SQL = """
SELECT count(DISTINCT sentiment)::BIGINT AS n_classes
FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL
"""


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Each class string with its row count and numeric label."""
    return labels.label_counts(kept_reviews(reviews(spark, root)), "sentiment").select(
        "sentiment", "n_rows", "label")


LABEL_INDEX_SQL = """
SELECT sentiment, n_rows,
       (row_number() OVER (ORDER BY n_rows DESC, sentiment ASC) - 1)::DOUBLE AS label
FROM (SELECT sentiment, count(*)::BIGINT AS n_rows FROM film_reviews
      WHERE review IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment)
"""


def feature_job_metrics_rows(df: DataFrame) -> DataFrame:
    """The feature job's logged figures as (metric, value) rows, from one scan."""
    cols = df.columns
    kept = quality.complete(REQUIRED)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & (F.col("sentiment") == "positive")).alias("positive_rows"),
        F.count_if(kept & (F.col("sentiment") == "negative")).alias("negative_rows"),
        F.count_distinct(F.when(kept, F.col("sentiment"))).alias("distinct_classes"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                        F.lit(True).alias("keep"))
               for m in ("rows_read", "rows_kept", "positive_rows", "negative_rows",
                         "distinct_classes")]
    entries += [F.struct(F.lit(f"null_pct:{c}").alias("metric"),
                         (F.lit(100.0) * F.col(f"__n{i}") / F.col("rows_read")).alias("value"),
                         (F.col(f"__n{i}") > 0).alias("keep"))
                for i, c in enumerate(cols)]
    return (agg.select(F.explode(F.array(*entries)).alias("m"))
            .where("m.keep").select("m.metric", "m.value"))


def append_run_metrics(metrics: DataFrame, table_path: str, run_id: str, stage: str) -> DataFrame:
    """Append metric rows, stamped with run id, stage and time, to a table."""
    stamped = metrics.select(F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"),
                             F.current_timestamp().alias("logged_at"), "metric", "value")
    stamped.write.mode("append").parquet(table_path)
    return stamped


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the feature job as a table, also appended to the metrics table."""
    import uuid

    rows = feature_job_metrics_rows(reviews(spark, root)).cache()
    append_run_metrics(rows, f"{shared_root(spark)}/privlake/run_metrics",
                       uuid.uuid4().hex, "build_feature_sets")
    return rows


RUN_METRICS_SQL = """
WITH r AS (SELECT *, review IS NOT NULL AND sentiment IS NOT NULL AS kept FROM film_reviews),
n AS (SELECT count(*) AS rows_read,
             count(*) FILTER (WHERE kept) AS rows_kept,
             count(*) FILTER (WHERE kept AND sentiment = 'positive') AS positive_rows,
             count(*) FILTER (WHERE kept AND sentiment = 'negative') AS negative_rows,
             count(DISTINCT CASE WHEN kept THEN sentiment END) AS distinct_classes
      FROM r)
SELECT 'rows_read' AS metric, rows_read::DOUBLE AS value FROM n
UNION ALL SELECT 'rows_kept', rows_kept::DOUBLE FROM n
UNION ALL SELECT 'positive_rows', positive_rows::DOUBLE FROM n
UNION ALL SELECT 'negative_rows', negative_rows::DOUBLE FROM n
UNION ALL SELECT 'distinct_classes', distinct_classes::DOUBLE FROM n
UNION ALL SELECT 'null_pct:' || column_name, null_pct FROM (
""" + _duck_null_profile("film_reviews", ("review_id", "title_id", "reviewer_id", "review",
                                          "sentiment", "posted_at", "landed_at", "source_file")) + """
) WHERE null_count > 0
"""


# ---------------------------------------------------------------- text

def _per_row_text(spark: SparkSession, root: str, fn, name: str) -> DataFrame:
    return reviews(spark, root).select("review_id", fn(F.col("review")).alias(name))


def stripped_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review text with per-line markup deleted."""
    return _per_row_text(spark, root, tx.strip_markup, "stripped")


STRIPPED_REVIEWS_SQL = "SELECT review_id, " + DUCK_STRIP.format(c="review") + " AS stripped FROM film_reviews"


def letters_only_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review text with everything but ASCII letters and spaces deleted."""
    return _per_row_text(spark, root, tx.keep_letters, "letters")


LETTERS_ONLY_REVIEWS_SQL = "SELECT review_id, " + DUCK_LETTERS.format(c="review") + " AS letters FROM film_reviews"


def collapsed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review text with space runs collapsed to one space."""
    return _per_row_text(spark, root, tx.collapse_spaces, "collapsed")


COLLAPSED_REVIEWS_SQL = "SELECT review_id, " + DUCK_COLLAPSE.format(c="review") + " AS collapsed FROM film_reviews"


def lowered_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased review text."""
    return _per_row_text(spark, root, tx.lowercase, "lowered")


LOWERED_REVIEWS_SQL = "SELECT review_id, lower(review) AS lowered FROM film_reviews"


def cleaned_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review text after the full cleaning chain."""
    return _per_row_text(spark, root, tx.clean_text, "cleaned")


CLEANED_REVIEWS_SQL = "SELECT review_id, " + duck_clean("review") + " AS cleaned FROM film_reviews"


def review_words(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of the cleaned text of every review that has text."""
    df = reviews(spark, root).where(F.col("review").isNotNull())
    return df.select("review_id", tx.tokenize(tx.clean_text("review")).alias("words"))


REVIEW_WORDS_SQL = ("SELECT review_id, " + duck_tokens(duck_clean("review")) +
                    " AS words FROM film_reviews WHERE review IS NOT NULL")


def review_content_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every review with text, English stop words removed."""
    df = reviews(spark, root).where(F.col("review").isNotNull())
    return df.select("review_id", tx.content_words("review").alias("filtered"))


REVIEW_CONTENT_WORDS_SQL = ("SELECT review_id, " + duck_content_words("review") +
                            " AS filtered FROM film_reviews WHERE review IS NOT NULL")


def review_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """After cleaning, reviews and content words per class, with its label."""
    kept = kept_reviews(reviews(spark, root)).select(
        "sentiment", F.size(tx.content_words("review")).alias("n"))
    counted = labels.label_counts(kept, "sentiment", n_tokens=F.sum("n"))
    return counted.select("sentiment", "label", F.col("n_rows").alias("n_reviews"),
                          F.col("n_tokens").cast("bigint").alias("n_tokens"))


REVIEW_TOKEN_COUNTS_SQL = """
SELECT sentiment,
       (row_number() OVER (ORDER BY n_reviews DESC, sentiment ASC) - 1)::DOUBLE AS label,
       n_reviews, n_tokens
FROM (SELECT sentiment, count(*)::BIGINT AS n_reviews, sum(len(toks))::BIGINT AS n_tokens
      FROM (SELECT sentiment, """ + duck_content_words("review") + """ AS toks
            FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL)
      GROUP BY sentiment)
"""
