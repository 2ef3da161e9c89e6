"""Lifecycle planning for lake objects: an action per object from its age and
key prefix.  The result is a plan only; nothing is moved or deleted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlake.functions.timecols import utc_date

# Lifecycle rules of the lake bucket: key prefix (case-sensitive) and its
# (minimum age in days, action) steps, oldest first.  Keys under no prefix
# are kept.
LIFECYCLE_RULES: tuple[tuple[str, tuple[tuple[int, str], ...]], ...] = (
    ("raw/", ((365, "expire"), (90, "archive"))),
    ("processed/", ((60, "infrequent"),)),
    ("logs/", ((30, "expire"),)),
)
KEEP = "keep"


def lifecycle_action(key: Column, age_days: Column,
                     rules: Sequence[tuple[str, Sequence[tuple[int, str]]]] = LIFECYCLE_RULES) -> Column:
    expr = None
    for prefix, steps in rules:
        inner = None
        for min_age, action in steps:
            inner = (F.when(age_days >= min_age, F.lit(action)) if inner is None
                     else inner.when(age_days >= min_age, F.lit(action)))
        inner = inner.otherwise(F.lit(KEEP))
        cond = key.startswith(prefix)
        expr = F.when(cond, inner) if expr is None else expr.when(cond, inner)
    return expr.otherwise(F.lit(KEEP)) if expr is not None else F.lit(KEEP)


def current_objects(inventory: DataFrame, bucket: str | None = None) -> DataFrame:
    """Latest versions, each (object_key, version_id) once, optionally of one bucket."""
    df = inventory.where(F.col("is_latest"))
    if bucket is not None:
        df = df.where(F.col("bucket") == bucket)
    return df.dropDuplicates(["object_key", "version_id"])


def retention_plan(inventory: DataFrame, bucket: str | None = None,
                   rules=LIFECYCLE_RULES) -> DataFrame:
    """(object_key, version_id, size_bytes, age_days, action) per current object.

    Age is the inventory date minus the UTC date of the last modification.
    Empty objects, folder markers and '_'/'.' names are planned like others.
    """
    df = current_objects(inventory, bucket)
    age = F.datediff(F.col("inventory_date"), utc_date("last_modified")).cast("int")
    return df.select("object_key", "version_id", "size_bytes", age.alias("age_days")) \
        .withColumn("action", lifecycle_action(F.col("object_key"), F.col("age_days"), rules))


def file_retention(files: DataFrame, as_of: dt.date, rules=LIFECYCLE_RULES) -> DataFrame:
    """(object_key, size_bytes, age_days, action) of listed files (object_key,
    size_bytes, modified_at) on the day ``as_of``."""
    age = F.datediff(F.lit(as_of), utc_date("modified_at")).cast("int")
    return (files.select("object_key", "size_bytes", age.alias("age_days"))
            .withColumn("action", lifecycle_action(F.col("object_key"), F.col("age_days"), rules)))


def zone_of(key: Column) -> Column:
    """Key up to and including its first '/', or '' without one."""
    return F.regexp_extract(key, "^([^/]*/)", 1)
