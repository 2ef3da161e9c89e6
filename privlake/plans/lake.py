"""Jobs that move data through the lake's zones.

* ``raw/``       - data as landed;
* ``processed/`` - complete, deduplicated, cleaned and masked records;
* ``curated/``   - feature sets and models ready for use.

Each job reads one zone, writes the next (replacing earlier output) and
records its row counts; outputs are read back from storage, which also cuts
the lineage of later steps.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions import text as tx
from privlake.functions.timecols import utc_date
from privlake.operators import labels as lb
from privlake.operators import policy as pol
from privlake.operators import quality
from privlake.plans.reviews import REQUIRED
from privlake.session import checkpointed, new_work_dir, read_table
from privlake.sources import compaction
from privlake.sources import lake as lake_src
from privlake.sources.csv import read_review_csv

log = logging.getLogger("privlake.lake")

DEFAULT_PEOPLE_POLICY = "people_default"


def _log_counts(job: str, counts: dict) -> dict:
    for k, v in counts.items():
        log.info("%s: %s = %s", job, k, v)
    return counts


# ---------------------------------------------------------------- reviews

def reviews_to_processed(spark: SparkSession, landed: DataFrame, out_path: str) -> tuple[DataFrame, dict]:
    """Drop incomplete rows, keep the latest delivery per review_id, clean the
    text, add ``landed_date`` and write Parquet partitioned by it."""
    kept = quality.drop_null_rows(landed, REQUIRED)
    latest = quality.latest_per_key(kept, ["review_id"], ["landed_at"])
    out = latest.withColumns({"review": tx.clean_text("review"), "landed_date": utc_date("landed_at")})
    out.hint("rebalance", "landed_date").write.mode("overwrite").partitionBy("landed_date").parquet(out_path)
    written = spark.read.parquet(out_path)
    m = quality.row_counts(landed, REQUIRED).first()
    counts = {"rows_read": m["rows_in"], "dropped_nulls": m["rows_in"] - m["rows_kept"]}
    counts["rows_written"] = written.count()
    counts["repeats_removed"] = m["rows_kept"] - counts["rows_written"]
    return written, _log_counts("reviews_raw_to_processed", counts)


def reviews_raw_to_processed(spark: SparkSession, root: str) -> DataFrame:
    """Landed reviews moved into the processed zone."""
    out = f"{new_work_dir(spark, 'lake')}/processed/film_reviews"
    written, _ = reviews_to_processed(spark, read_table(spark, root, "film_reviews"), out)
    return written


def compact_reviews(spark: SparkSession, raw: str, merged: str) -> DataFrame:
    """Merge the small files that continuous ingestion left in the raw zone;
    rows and files of each landed date as readers see them."""
    def files_per_date(name: str) -> DataFrame:
        day = F.regexp_extract("folder", "landed_date=(.*)", 1).try_cast("date")
        return compaction.live_files(spark, raw, merged).groupBy(day.alias("landed_date")).agg(F.count("path").alias(name))

    before = checkpointed(files_per_date("n_files_before"))
    compaction.merge_small_files(spark, raw, merged)
    rows = compaction.read_once(spark, raw, merged).groupBy("landed_date").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(before, "landed_date").join(files_per_date("n_files_after"), "landed_date")


# ---------------------------------------------------------------- people

def people_to_processed(spark: SparkSession, feed: DataFrame, policy_table: DataFrame,
                        out_path: str, policy_name: str = DEFAULT_PEOPLE_POLICY) -> DataFrame:
    """Newest version per person, masked by ``policy_name`` before anything
    else touches the text, written to the processed zone."""
    latest = quality.latest_per_key(feed, ["person_id"], ["updated_at", "change_seq"])
    entries = pol.policy_entries(policy_table.where(F.col("policy_name") == policy_name))
    masked = pol.apply_mask_policy(latest, entries.get(policy_name, []), policy_name=policy_name)
    masked.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def people_raw_to_processed(spark: SparkSession, root: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'lake')}/processed/people"
    return people_to_processed(spark, read_table(spark, root, "people_raw"),
                               read_table(spark, root, "mask_policy"), out)


# ---------------------------------------------------------------- CSV exports

def csv_to_processed(spark: SparkSession, csv_path: str, out_path: str) -> tuple[DataFrame, dict]:
    """Parse headed review CSV exports (quoted line breaks allowed), drop
    incomplete records, clean the text and write Parquet."""
    parsed = read_review_csv(spark, csv_path, multi_line=True, with_source=True)
    if "file_name" not in parsed.columns:
        parsed = parsed.withColumn("file_name", F.col("source_path"))
    kept = quality.drop_null_rows(parsed, REQUIRED)
    out = kept.select(tx.clean_text("review").alias("review"), "sentiment", "file_name")
    out.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    rows_read = parsed.count()
    n_written = written.count()
    counts = {"rows_read": rows_read, "rows_dropped": rows_read - n_written, "rows_written": n_written}
    return written, _log_counts("csv_reviews_to_processed", counts)


# ---------------------------------------------------------------- curated

class UpstreamNotReady(RuntimeError):
    """The processed zone has no completed output to read."""


def processed_to_curated(spark: SparkSession, processed_path: str, curated_root: str) -> DataFrame:
    """Feature sets and tuned models from processed reviews into the curated zone.

    Refuses to run unless the processed output is complete (its ``_SUCCESS``
    marker exists)."""
    from privlake.plans import sentiment

    if not lake_src.exists(spark, f"{processed_path.rstrip('/')}/_SUCCESS"):
        raise UpstreamNotReady(f"no completed output in {processed_path}")
    processed = spark.read.parquet(processed_path)
    _, results = sentiment.build_feature_sets(spark, processed, f"{curated_root}/features",
                                              keys=("review_id",), model_root=f"{curated_root}/models")
    return sentiment.results_table(spark, results)


def raw_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """Raw reviews to processed, then processed to curated."""
    base = new_work_dir(spark, "lake")
    reviews_to_processed(spark, read_table(spark, root, "film_reviews"), f"{base}/processed/film_reviews")
    return processed_to_curated(spark, f"{base}/processed/film_reviews", f"{base}/curated")


def reviews_with_authors(reviews: DataFrame, people: DataFrame) -> DataFrame:
    """Processed reviews with their authors' masked name, amount and source;
    these are NULL for a review without a known author."""
    authors = people.select(F.col("person_id").alias("reviewer_id"), F.col("full_name").alias("author_name"),
                            F.col("amount").alias("author_amount"), F.col("source_system").alias("author_source"))
    return reviews.join(authors, "reviewer_id", "left").select(
        "review_id", "title_id", "reviewer_id", "review", "sentiment", "posted_at",
        "author_name", "author_amount", "author_source")


def curated_reviews_with_authors(spark: SparkSession, root: str) -> DataFrame:
    """The review table that analysts read: both feeds through the processed
    zone, joined there and written to the curated zone by posting date."""
    base = new_work_dir(spark, "lake")
    reviews, _ = reviews_to_processed(spark, read_table(spark, root, "film_reviews"), f"{base}/processed/film_reviews")
    people = people_to_processed(spark, read_table(spark, root, "people_raw"), read_table(spark, root, "mask_policy"),
                                 f"{base}/processed/people")
    out = f"{base}/curated/reviews_with_authors"
    write_by_event_date(reviews_with_authors(reviews, people), out, "posted_at")
    return spark.read.parquet(out).drop("year", "month", "day")


# ---------------------------------------------------------------- sinks

def write_by_event_date(events: DataFrame, out_path: str, ts_col: str = "event_time") -> None:
    """year=/month=/day= folders of the UTC date of ``ts_col``, replacing earlier output."""
    d = utc_date(ts_col)
    (events.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})
     .hint("rebalance", "year", "month", "day")
     .write.mode("overwrite").partitionBy("year", "month", "day").parquet(out_path))


def date_partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """Audit events laid out by event date, read back and counted per folder."""
    out = f"{new_work_dir(spark, 'lake')}/processed/access_events_by_day"
    write_by_event_date(read_table(spark, root, "access_events"), out)
    return (spark.read.parquet(out).groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def partitioned_label_sink(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews written twice by label (the second write replaces the
    first) and read back with the label from the folders."""
    kept = quality.drop_null_rows(read_table(spark, root, "film_reviews"), REQUIRED)
    indexer = lb.fit_label_indexer(kept, "sentiment", "label")
    labelled = indexer.transform(kept).select("review_id", "review", "sentiment", "label")
    out = f"{new_work_dir(spark, 'lake')}/processed/labelled_reviews"
    for _ in range(2):
        labelled.write.mode("overwrite").partitionBy("label").parquet(out)
    back = spark.read.parquet(out)
    return back.select("review_id", "review", "sentiment", F.col("label").cast("double"))


def register_zone_tables(spark: SparkSession, zone_roots: dict[str, str]) -> DataFrame:
    """Discover and register every dataset folder of the given zones."""
    return lake_src.discover_tables(spark, zone_roots)


DAILY_LAKE_CALLS_SQL = """
SELECT date_from_unix_date(CAST(floor(unix_micros(event_time) / 86400000000) AS INT)) AS event_date,
       operation,
       count(*) AS n_events,
       count(DISTINCT principal_id) AS n_principals,
       count_if(status_code = 403) AS n_denied
FROM (SELECT DISTINCT * FROM {table} WHERE event_category = 'data' AND bucket = '{bucket}')
GROUP BY 1, 2
"""


def daily_lake_calls(spark: SparkSession, table: str, bucket: str = "acme-lake-zone") -> DataFrame:
    """Plain SQL over a catalogued table: daily data calls on the lake bucket per operation."""
    return spark.sql(DAILY_LAKE_CALLS_SQL.format(table=table, bucket=bucket))


# ---------------------------------------------------------------- DuckDB forms

def _duck_reviews_processed() -> str:
    from privlake.plans.reviews import duck_clean

    return f"""
SELECT review_id, title_id, reviewer_id, {duck_clean('review')} AS review, sentiment, posted_at, landed_at,
       source_file, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date
FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC) = 1
"""


def _duck_people_processed() -> str:
    from privlake.plans.people import DUCK_MASKS, DUCK_NEWEST

    masked = {"full_name": "nome", "email": "email", "cpf": "cpf", "cnpj": "cnpj", "phone": "telefone",
              "amount": "financeiro"}
    cols = ["person_id"] + [f"{DUCK_MASKS[k](c)} AS {c}" for c, k in masked.items()] + [
        "updated_at", "change_seq", "source_system"]
    return f"SELECT {', '.join(cols)} FROM {DUCK_NEWEST}"


REVIEWS_PROCESSED_SQL = _duck_reviews_processed()
PEOPLE_PROCESSED_SQL = _duck_people_processed()

REVIEWS_WITH_AUTHORS_SQL = f"""
SELECT r.review_id, r.title_id, r.reviewer_id, r.review, r.sentiment, r.posted_at,
       p.full_name AS author_name, p.amount AS author_amount, p.source_system AS author_source
FROM ({REVIEWS_PROCESSED_SQL}) r LEFT JOIN ({PEOPLE_PROCESSED_SQL}) p ON r.reviewer_id = p.person_id
"""

EVENTS_BY_DAY_SQL = """
SELECT year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, count(*)::BIGINT AS n_rows
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS d FROM access_events) GROUP BY ALL
"""

LABELLED_REVIEWS_SQL = """
WITH k AS (SELECT * FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL),
r AS (SELECT sentiment, (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::DOUBLE AS label
      FROM k GROUP BY sentiment)
SELECT k.review_id, k.review, k.sentiment, r.label FROM k JOIN r USING (sentiment)
"""
