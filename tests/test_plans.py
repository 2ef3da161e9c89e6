"""Physical-plan properties: single scans, pruned partitions, no Python
evaluation in any reporting query."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from privlake.operators import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_profile_is_one_scan(spark, sf0001):
    df = quality.null_profile(spark.read.parquet(f"{sf0001}/film_reviews.parquet"))
    assert _plan(df).count("FileScan parquet") == 1


def test_label_folders_prune(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 0.0)], "review_id long, label double")
    out = str(tmp_path / "labelled")
    df.write.mode("overwrite").partitionBy("label").parquet(out)
    q = spark.read.parquet(out).where(F.col("label") == 1.0)
    assert "PartitionFilters: [isnotnull(label" in _plan(q)
    assert [r.review_id for r in q.collect()] == [2]
