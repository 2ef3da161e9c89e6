"""Data-quality reports of the landing feed and privacy checks of the
processed zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions.masking import AMOUNT_BANDS, TOP_BAND
from privlake.functions.timecols import seconds_between, utc_date
from privlake.plans import lake
from privlake.session import new_work_dir, read_table

LATE_LANDING_SECONDS = 86_400
CLASSES = ("positive", "negative")


def landing_quality(landed: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, exact repeats, re-sent ids, NULL texts and
    labels, labels outside the two classes, and rows landing over a day late.

    A re-sent id is a review_id delivered again with a later ``landed_at``
    than its first delivery.  First deliveries come from a partial aggregate
    joined back on review_id, so a hot id is reduced per task and its join
    partition can be split by adaptive skew handling.
    """
    first = landed.groupBy("review_id").agg(F.min("landed_at").alias("__first"))
    rows = landed.join(first, "review_id", "left").withColumn("day", utc_date("landed_at"))
    distinct_rows = (rows.dropDuplicates([c for c in landed.columns])
                     .groupBy("day").agg(F.count(F.lit(1)).alias("n_distinct")))
    s = F.col("sentiment")
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("landed_at") > F.col("__first"), F.col("review_id"))).alias("n_resent_ids"),
        F.count_if(F.col("review").isNull()).alias("n_null_review"),
        F.count_if(s.isNull()).alias("n_null_sentiment"),
        F.count_if(s.isNotNull() & ~s.isin(*CLASSES)).alias("n_odd_labels"),
        F.count_if(seconds_between("landed_at", "posted_at") > LATE_LANDING_SECONDS).alias("n_late"))
    joined = per_day.join(distinct_rows, "day")
    return joined.select("day", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
                         "n_resent_ids", "n_null_review", "n_null_sentiment", "n_odd_labels", "n_late")


def landing_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality figures of the landed review feed."""
    return landing_quality(read_table(spark, root, "film_reviews"))


LANDING_FEED_QUALITY_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS day,
                  min(landed_at) OVER (PARTITION BY review_id) AS first_at FROM film_reviews),
d AS (SELECT day, count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (first_at) FROM r) GROUP BY day)
SELECT r.day, count(*)::BIGINT AS n_rows, (count(*) - any_value(d.n_distinct))::BIGINT AS n_exact_repeats,
       count(DISTINCT CASE WHEN landed_at > first_at THEN review_id END)::BIGINT AS n_resent_ids,
       count(*) FILTER (WHERE review IS NULL)::BIGINT AS n_null_review,
       count(*) FILTER (WHERE sentiment IS NULL)::BIGINT AS n_null_sentiment,
       count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positive', 'negative'))::BIGINT
         AS n_odd_labels,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(posted_at)) / 1e6 > 86400)::BIGINT AS n_late
FROM r JOIN d USING (day) GROUP BY r.day
"""

def label_shares(landed: DataFrame) -> DataFrame:
    """Per UTC landing day, kept rows (review and label present) and the
    exact-match counts and share of each of the two classes."""
    kept = landed.where(F.col("review").isNotNull() & F.col("sentiment").isNotNull())
    s = F.col("sentiment")
    daily = kept.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.count_if(s == "positive").alias("n_positive"),
        F.count_if(s == "negative").alias("n_negative"))
    return daily.withColumn("positive_share", F.col("n_positive") / F.col("n_kept"))


def label_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Class shares of kept reviews per landing day, to watch label drift."""
    return label_shares(read_table(spark, root, "film_reviews"))


LABEL_SHARE_DAILY_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*)::BIGINT AS n_kept,
       count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS n_negative,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1
"""


def masked_shapes() -> dict[str, Column]:
    """Masked shapes per personal column; any other non-NULL value counts as clear."""
    return {
        "full_name": F.col("full_name").rlike("^ID_[0-9a-f]{8}$"),
        "email": F.col("email").rlike("^[0-9a-f]{64}$"),
        "cpf": F.col("cpf").rlike(r"^\*\*\*\.\*\*\*\.[0-9]{3}-\*\*$"),
        "cnpj": ~F.col("cnpj").rlike(r"\p{Nd}"),
        "phone": F.col("phone").rlike(r"^\([0-9]{2}\) \*{3,4}-[0-9]{4}$") | ~F.col("phone").rlike(r"\p{Nd}"),
        "amount": F.col("amount").isin(*[label for _, label in AMOUNT_BANDS], TOP_BAND),
    }


def privacy_audit(processed: DataFrame) -> DataFrame:
    """Per personal column: non-NULL values and values not in a masked shape."""
    shapes = masked_shapes()
    present = [c for c in shapes if c in processed.columns]
    agg = processed.agg(*[x for c in present for x in (
        F.count(F.col(c)).alias(f"{c}__n"),
        F.count_if(F.col(c).isNotNull() & ~shapes[c]).alias(f"{c}__clear"))])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_values"),
                 F.col(f"{c}__clear").alias("n_clear")) for c in present])).alias("r")).select("r.*")


def processed_privacy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Mask the person feed into the processed zone, then audit what was written."""
    out = f"{new_work_dir(spark, 'lake')}/processed/people"
    written = lake.people_to_processed(spark, read_table(spark, root, "people_raw"),
                                       read_table(spark, root, "mask_policy"), out)
    return privacy_audit(written)


READABLE_COLUMNS = ("cpf", "phone", "amount")


def standing_out(masked: DataFrame, columns=READABLE_COLUMNS) -> DataFrame:
    """For each combination of ``columns``, how many persons share their masked
    values with nobody else, and the sizes of the groups that share them.

    NULL agrees with NULL only.  All combinations come from one pass, counted in
    each task before the shuffle.  Without persons the counts are 0 and the group
    sizes NULL."""
    n = len(columns)
    names = {mask: "+".join(c for i, c in enumerate(columns) if not mask >> (n - 1 - i) & 1) for mask in range(2 ** n - 1)}
    combinations = masked.sparkSession.createDataFrame(list(names.items()), "mask long, combination string")
    groups = masked.cube(*columns).agg(F.grouping_id().alias("mask"), F.count(F.lit(1)).alias("size"))
    size = F.col("size")
    sizes = groups.groupBy("mask").agg(F.sum(size).alias("n_persons"), F.count(size).alias("n_groups"),
                                       F.count_if(size == 1).alias("n_unique"), F.min(size).alias("smallest_group"),
                                       F.max(size).alias("largest_group"))
    return combinations.join(sizes, "mask", "left").drop("mask").fillna(0, ["n_persons", "n_groups", "n_unique"])


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    """Persons of the processed zone who stand out by what their masks leave readable."""
    return standing_out(lake.people_raw_to_processed(spark, root))


REIDENTIFICATION_RISK_SQL = f"""
WITH p AS ({lake.PEOPLE_PROCESSED_SQL}),
g AS (SELECT concat_ws('+', CASE WHEN grouping(cpf) = 0 THEN 'cpf' END, CASE WHEN grouping(phone) = 0 THEN 'phone' END,
                       CASE WHEN grouping(amount) = 0 THEN 'amount' END) AS combination, count(*) AS size
      FROM p GROUP BY CUBE (cpf, phone, amount))
SELECT combination, sum(size)::BIGINT AS n_persons, count(*)::BIGINT AS n_groups,
       count(*) FILTER (WHERE size = 1)::BIGINT AS n_unique, min(size)::BIGINT AS smallest_group,
       max(size)::BIGINT AS largest_group
FROM g WHERE combination <> '' GROUP BY combination
"""
