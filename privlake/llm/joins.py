"""Joins of rows to their groups when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one in so many rows.  There are fewer
#: large groups than this, so they can be broadcast at any input size.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str = "size") -> DataFrame:
    """The rows that have a group, with its columns; ``groups`` has one row for
    each ``key`` and counts its rows in ``size``.  Null keys are equal.

    Large groups are broadcast, so that their rows stay where they are; the rows
    of the others are shuffled by key.  Both tables are read twice."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    groups = groups.withColumnRenamed(key, "group_key")
    same = rows[key].eqNullSafe(F.col("group_key"))
    large = F.broadcast(groups.where(F.col(size) * LARGE > total))
    near = rows.join(large, same)
    far = (rows.join(F.broadcast(large.select("group_key")), same, "left_anti")
           .join(groups.where(F.col(size) * LARGE <= total), same))
    return near.unionByName(far).drop("group_key")
