"""The words that set each title's reviews apart from those of other titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privlake.functions import text as tx
from privlake.plans.lake import REVIEWS_PROCESSED_SQL, reviews_to_processed
from privlake.plans.reviews import DUCK_STOP_LIST, duck_tokens
from privlake.session import checkpointed, new_work_dir, read_table

WORDS_PER_TITLE = 10


def keywords(reviews: DataFrame, per_title: int = WORDS_PER_TITLE) -> DataFrame:
    """The ``per_title`` highest-scoring words of each title's cleaned reviews.

    A word scores its uses in the title times ln((N + 1) / (n_titles + 1)), with N
    titles that have words and ``n_titles`` that use this one; ties go by word.
    Uses are summed in each task first, so a title with very many reviews costs
    one row for each of its words, and each task sends on only its best ones."""
    words = reviews.where("title_id is not null").select(
        "title_id", F.explode(tx.remove_stop_words(tx.tokenize("review"))).alias("word"))
    uses = checkpointed(words.groupBy("title_id", "word").agg(F.count(F.lit(1)).alias("n_uses")))
    n_titles = uses.select("title_id").distinct().count()
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_titles"))
    rarity = F.log(F.lit(n_titles + 1.0) / (F.col("n_titles") + 1))
    scored = uses.join(spread, "word").withColumn("score", F.round(F.col("n_uses") * rarity, 6))
    best = Window.partitionBy("title_id").orderBy(F.desc("score"), "word")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= per_title)
            .select("title_id", "position", "word", "n_uses", "n_titles", "score"))


def title_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords per title from processed reviews, written to the curated zone."""
    base = new_work_dir(spark, "lake")
    reviews, _ = reviews_to_processed(spark, read_table(spark, root, "film_reviews"), f"{base}/processed/film_reviews")
    out = f"{base}/curated/title_keywords"
    keywords(reviews).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


TITLE_KEYWORDS_SQL = f"""
WITH t AS (SELECT title_id, unnest(list_filter({duck_tokens('review')}, lambda x: NOT list_contains({DUCK_STOP_LIST}, x))) AS word
           FROM ({REVIEWS_PROCESSED_SQL}) WHERE title_id IS NOT NULL),
u AS (SELECT title_id, word, count(*)::BIGINT AS n_uses FROM t GROUP BY ALL),
w AS (SELECT word, count(*)::BIGINT AS n_titles FROM u GROUP BY word),
s AS (SELECT u.title_id, word, n_uses, n_titles,
             round(n_uses * ln(((SELECT count(DISTINCT title_id) FROM u) + 1.0) / (n_titles + 1)), 6) AS score
      FROM u JOIN w USING (word))
SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY score DESC, word)::INT AS position,
       word, n_uses, n_titles, score
FROM s QUALIFY position <= {WORDS_PER_TITLE}
"""
