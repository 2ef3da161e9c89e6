"""Erasure of persons from stored tables.

A stored table is a folder of numbered versions, ``version=<n>``; readers take
the newest finished one.  An erasure writes the next version and only then
empties the earlier ones, so the persons' data is gone from storage at the end
and a run that stops at any point can be started again: until the new version is
finished the old one is whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.session import checkpointed
from privlake.sources.lake import exists, list_folders


def _numbers(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all versions, unfinished ones too, oldest first."""
    return sorted(int(n.removeprefix("version=")) for n in list_folders(spark, table) if n.startswith("version="))


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the finished versions, oldest first."""
    return [n for n in _numbers(spark, table) if exists(spark, f"{table}/version={n}/_SUCCESS")]


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a stored table."""
    return spark.read.parquet(f"{table}/version={_versions(spark, table)[-1]}")


def write_version(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Store ``rows`` as the table's next version."""
    number = max(_versions(spark, table), default=0) + 1
    rows.write.mode("overwrite").parquet(f"{table}/version={number}")


def empty_earlier_versions(spark: SparkSession, table: str) -> None:
    """Replace the rows of all versions before the newest finished one by none.
    A run that stopped while it did so leaves files without an end mark behind;
    these are emptied too."""
    newest = _versions(spark, table)[-1]
    schema = read_current(spark, table).schema
    for path in (f"{table}/version={n}" for n in _numbers(spark, table) if n < newest):
        if not exists(spark, f"{path}/_SUCCESS") or not spark.read.schema(schema).parquet(path).isEmpty():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def erase_persons(spark: SparkSession, people: str, reviews: str, persons: DataFrame) -> DataFrame:
    """Delete the people rows of each ``person_id`` in ``persons`` and set
    ``reviewer_id`` to NULL in their reviews.

    Returns a receipt per person: ``n_versions`` people rows deleted,
    ``n_reviews`` reviews detached, and ``n_left``, rows that still name the
    person when both tables are read again.  A table that names none of them is
    not written.  The persons' ids are read several times: pass stored rows, not
    ones derived from the tables that change here."""
    persons = persons.where("person_id is not null").select("person_id").distinct()
    named = lambda table, key: (read_current(spark, table).select(F.col(key).alias("person_id"))
                                .join(persons, "person_id", "left_semi").groupBy("person_id").count())
    counts = {}
    for table, key in ((people, "person_id"), (reviews, "reviewer_id")):
        counts[table] = checkpointed(named(table, key))
        if not counts[table].isEmpty():
            rows = read_current(spark, table)
            if table == people:
                kept = rows.join(persons, "person_id", "left_anti")
            else:
                erased = persons.select(F.col("person_id").alias("erased_id"))
                kept = (rows.join(erased, F.col(key) == F.col("erased_id"), "left")
                        .withColumn(key, F.when(F.col("erased_id").isNull(), F.col(key))))
            write_version(spark, table, kept.select(*rows.columns))
        empty_earlier_versions(spark, table)
    left = named(people, "person_id").unionAll(named(reviews, "reviewer_id")).groupBy("person_id").agg(F.sum("count").alias("left"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (persons.join(counts[people].withColumnRenamed("count", "versions"), "person_id", "left")
            .join(counts[reviews].withColumnRenamed("count", "reviews"), "person_id", "left")
            .join(left, "person_id", "left")
            .select("person_id", count("versions").alias("n_versions"), count("reviews").alias("n_reviews"),
                    count("left").alias("n_left")))
