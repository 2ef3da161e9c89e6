"""Document quality scores from boosted trees over text statistics.

Trees are trained on a bounded sample of labelled documents and then score
every whole text.  Defined results: a null or empty text has all statistics
zero and is scored like any other; equal texts get equal scores; an empty table
gives an empty result; without labels of both classes the score is the
labels' smoothed share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.boosting import Trees, fit_trees
from privlake.llm.labelled import fold, training_rows
from privlake.llm.texts import byte_blocks, repeats_by_row, span_hashes, spans
from privlake.session import read_table

#: Labelled documents that the trees are trained on, about.
TRAINING_ROWS = 8000

#: A document with at least this chance of good quality is kept.
KEEP_FROM = 0.3

#: Byte classes whose shares are statistics: what each class holds.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
                b"\t\r\x0b\x0c", b".,", b"!?", b"'\"()-:;/", b"#*$%&|<>", b"@[]\\^_`{}~+=", bytes(range(128, 256)))


def _class_of_byte() -> np.ndarray:
    table = np.full(256, len(BYTE_CLASSES), np.uint8)
    for number, members in enumerate(BYTE_CLASSES):
        table[list(members)] = number
    return table


_CLASS = _class_of_byte()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics per text: sizes, shares of byte classes, word
    lengths, and the shares of words and lines that repeat earlier ones."""
    found = [np.zeros((0, len(BYTE_CLASSES) + 7))]
    for data, offsets in byte_blocks(texts):
        n, size = len(offsets) - 1, np.maximum(1, np.diff(offsets))
        kinds = _CLASS[data]
        row = np.repeat(np.arange(n), np.diff(offsets))
        width = len(BYTE_CLASSES) + 1
        shares = np.bincount(row * width + kinds, minlength=n * width).reshape(n, width) / size[:, None]
        starts, ends, owner = spans((kinds < 3) | (kinds > 5), offsets)
        words = np.bincount(owner, minlength=n)
        hashed = span_hashes(data, starts, ends)
        beside = owner[1:][(hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])]
        line_starts, line_ends, line_owner = spans(data != 10, offsets)
        lines = np.bincount(line_owner, minlength=n)
        found.append(np.column_stack([
            np.log1p(np.diff(offsets)), np.log1p(words), np.bincount(owner, ends - starts, n) / np.maximum(1, words),
            repeats_by_row(hashed, owner, n) / np.maximum(1, words),
            np.bincount(beside, minlength=n) / np.maximum(1, words),
            repeats_by_row(span_hashes(data, line_starts, line_ends), line_owner, n) / np.maximum(1, lines),
            shares]))
    return np.concatenate(found)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Train on about ``rows`` documents with ``quality`` labels."""

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    known = (training_rows(documents, labels, "quality", rows)
             .select("doc_id", "label", statistics("text").alias("statistics")).toPandas()
             .sort_values(["doc_id", "label"]))
    if known.empty:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.stack(known["statistics"]), known["label"].to_numpy(float))


def quality_score(trees: Trees):
    """A function of a text column: the chance of good quality."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(trees.probability(text_statistics(texts)))

    return score


def score_quality(documents: DataFrame, trees: Trees, score: str = "score") -> DataFrame:
    """The documents with their quality score as a further column."""
    return documents.withColumn(score, quality_score(trees)("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = read_table(spark, root, "documents")
    trees = fit_quality(documents, read_table(spark, root, "labels"))
    return (score_quality(documents.select("doc_id", "text"), trees)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))
