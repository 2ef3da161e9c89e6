"""The daily lake workflow: catalogue raw data, clean and mask it, curate it.

Every run writes to folders of its own and publishes them in the catalog once a
stage has written all of its tables.  A stage that fails therefore leaves the
tables that readers see as they were."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from privlake.plans import lake
from privlake.sources import catalog

log = logging.getLogger("privlake.workflow")

REVIEW_TABLES = {"raw": "raw_reviews", "processed": "processed_reviews", "curated": "curated_reviews_with_authors"}


def run_stages(stages: Mapping[str, Callable[[], None]], max_attempts: int = 2) -> list[tuple[str, str, int]]:
    """Run stages in order; (stage, status, attempts) of each.

    A stage that fails ``max_attempts`` times has failed, and those after it are
    skipped.  Every failure is logged with its cause."""
    outcome: list[tuple[str, str, int]] = []
    for name, stage in stages.items():
        if outcome and outcome[-1][1] != "succeeded":
            outcome.append((name, "skipped", 0))
            continue
        status, attempts = "failed", 0
        while status == "failed" and attempts < max_attempts:
            attempts += 1
            try:
                stage()
                status = "succeeded"
            except Exception:
                log.exception("stage %s failed (attempt %d of %d)", name, attempts, max_attempts)
        outcome.append((name, status, attempts))
    return outcome


def _publish(spark: SparkSession, folders: Mapping[str, str], parts: Mapping[str, tuple[str, ...]]) -> None:
    for name, folder in folders.items():
        fields = spark.read.parquet(folder).schema.fields
        by = parts.get(name, ())
        catalog.publish(spark, name, [f for f in fields if f.name not in by], [f for f in fields if f.name in by], folder)


def run_lake_workflow(spark: SparkSession, raw_reviews: str, raw_people: str, policy_table: DataFrame, lake_root: str,
                      prefix: str = "lake_") -> DataFrame:
    """Run the workflow on two raw folders; tables get ``prefix`` before their names.

    One row per stage: ``status``, ``attempts``, and ``n_reviews``, the rows in
    the zone's review table afterwards (NULL while there is none)."""
    run = uuid4().hex[:12]
    processed, curated = f"{lake_root}/processed/{run}", f"{lake_root}/curated/{run}"

    def publish(folders: dict[str, str], **parts: tuple[str, ...]) -> None:
        _publish(spark, {prefix + name: folder for name, folder in folders.items()},
                 {prefix + name: by for name, by in parts.items()})

    def register_raw() -> None:
        publish({"raw_reviews": raw_reviews, "raw_people": raw_people})

    def process() -> None:
        lake.reviews_to_processed(spark, spark.table(f"{prefix}raw_reviews"), f"{processed}/reviews")
        lake.people_to_processed(spark, spark.table(f"{prefix}raw_people"), policy_table, f"{processed}/people")
        publish({"processed_reviews": f"{processed}/reviews", "processed_people": f"{processed}/people"},
                processed_reviews=("landed_date",))

    def curate() -> None:
        results = lake.processed_to_curated(spark, f"{processed}/reviews", curated)
        results.write.mode("overwrite").parquet(f"{curated}/model_results")
        authored = lake.reviews_with_authors(spark.table(f"{prefix}processed_reviews"),
                                             spark.table(f"{prefix}processed_people"))
        lake.write_by_event_date(authored, f"{curated}/reviews_with_authors", "posted_at")
        publish({"curated_model_results": f"{curated}/model_results",
                 "curated_reviews_with_authors": f"{curated}/reviews_with_authors"},
                curated_reviews_with_authors=("year", "month", "day"))

    outcome = run_stages({"raw": register_raw, "processed": process, "curated": curate})
    tables = {stage: prefix + name for stage, name in REVIEW_TABLES.items()}
    rows = [(stage, status, attempts,
             spark.table(tables[stage]).count() if spark.catalog.tableExists(tables[stage]) else None)
            for stage, status, attempts in outcome]
    return spark.createDataFrame(rows, "stage string, status string, attempts int, n_reviews long")
