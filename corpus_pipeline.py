"""The document pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read again,
so a lost executor never sets back more than one stage.  All stages but the last
return the columns of ``documents``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from privlake.llm import bpe, packing, personal_data, quality_classifier, quality_rules, simhash
from privlake.session import new_work_dir, read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  The score is marked
    as not repeatable to keep Spark from computing it twice."""
    trees = quality_classifier.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    score = quality_classifier.quality_score(trees).asNondeterministic()
    return docs.where(score("text") >= quality_classifier.KEEP_FROM)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or a learned one."""
    rules = quality_rules.fit_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.first_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact_documents(docs, personal_data.fit_selector(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training sequences, counted in tokens of the rank
    file in ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, bpe.read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
