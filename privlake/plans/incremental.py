"""The processed review table, brought up to date run by run.

``data/run=<n>/landed_date=<day>`` holds the days that run n wrote.  Its log,
``runs/run=<n>``, names the files it read and, written last, the run that holds
each day from then on.  Readers follow the newest finished log, so they see a
whole table at any time; a run that stops leaves no log and is simply done again.
Folders that later runs replaced stay for readers that still use them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.functions import text as tx
from privlake.functions.timecols import utc_date
from privlake.operators import quality
from privlake.plans.reviews import REQUIRED
from privlake.session import checkpointed
from privlake.sources.lake import exists, list_folders

log = logging.getLogger("privlake.incremental")


def _finished(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the finished runs, oldest first."""
    if not exists(spark, f"{table}/runs"):
        return []
    numbers = (int(name.removeprefix("run=")) for name in list_folders(spark, f"{table}/runs"))
    return sorted(n for n in numbers if exists(spark, f"{table}/runs/run={n}/days/_SUCCESS"))


def _days(spark: SparkSession, table: str) -> list[tuple]:
    """Day, run that holds it and number of rows, by the newest finished run."""
    runs = _finished(spark, table)
    return [tuple(r) for r in spark.read.parquet(f"{table}/runs/run={runs[-1]}/days").collect()] if runs else []


def _read_days(spark: SparkSession, table: str, days: list[tuple]) -> DataFrame | None:
    paths = [f"{table}/data/run={run}/landed_date={day}" for day, run, _ in days]
    return spark.read.option("basePath", f"{table}/data").parquet(*paths).drop("run") if paths else None


def read_reviews(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as the newest finished run left it; None if it has no rows."""
    return _read_days(spark, table, _days(spark, table))


def new_files(spark: SparkSession, raw: str, table: str) -> list[str]:
    """Files of the raw folder that no finished run has read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(raw).select("path"))
    if runs := _finished(spark, table):
        found = found.join(spark.read.parquet(*(f"{table}/runs/run={n}/files" for n in runs)), "path", "left_anti")
    return [r.path for r in found.collect()]


def bring_up_to_date(spark: SparkSession, raw: str, table: str) -> dict[str, int]:
    """One run: clean the reviews of new files and put them in the table, where
    the latest delivery of each review counts.  Only days that gain or lose a
    row are written anew.  Returns ``n_read``, ``n_added``, ``n_replaced`` and
    ``n_total``; without new files, nothing is written."""
    days, files = _days(spark, table), new_files(spark, raw, table)
    if not files:
        return {"n_read": 0, "n_added": 0, "n_replaced": 0, "n_total": sum(n for _, _, n in days)}
    run = max(_finished(spark, table), default=0) + 1
    landed = spark.read.parquet(*files)
    latest = quality.latest_per_key(quality.drop_null_rows(landed, REQUIRED), ["review_id"], ["landed_at"])
    latest = latest.withColumns({"review": tx.clean_text("review"), "landed_date": utc_date("landed_at")})
    stored = _read_days(spark, table, days)
    if stored is None:
        changes = latest.withColumn("old_date", F.lit(None).cast("date"))
    else:
        held = stored.select("review_id", F.col("landed_at").alias("held_at"), F.col("landed_date").alias("old_date"))
        changes = (latest.join(held, "review_id", "left")
                   .where(F.col("held_at").isNull() | (F.col("landed_at") > F.col("held_at"))).drop("held_at"))
    changes = checkpointed(changes)
    touched = {r[0] for r in changes.select(F.explode(F.array("landed_date", "old_date"))).where("col is not null").distinct().collect()}
    rows = changes.drop("old_date")
    if before := _read_days(spark, table, [d for d in days if d[0] in touched]):
        rows = rows.unionByName(before.join(changes.select("review_id"), "review_id", "left_anti"), allowMissingColumns=True)
    data = f"{table}/data/run={run}"
    rows.hint("rebalance", "landed_date").write.mode("overwrite").partitionBy("landed_date").parquet(data)

    written = [] if not touched or rows.isEmpty() else [
        (r.landed_date, run, r["count"]) for r in spark.read.parquet(data).groupBy("landed_date").count().collect()]
    days = [d for d in days if d[0] not in touched] + written
    entry = f"{table}/runs/run={run}"
    spark.createDataFrame([(f,) for f in files], "path string").write.mode("overwrite").parquet(f"{entry}/files")
    spark.createDataFrame(days, "day date, run int, n long").coalesce(1).write.mode("overwrite").parquet(f"{entry}/days")
    replaced = changes.where("old_date is not null").count()
    counts = {"n_read": landed.count(), "n_added": changes.count() - replaced, "n_replaced": replaced,
              "n_total": sum(n for _, _, n in days)}
    log.info("run %d on %s: %s", run, table, counts)
    return counts
