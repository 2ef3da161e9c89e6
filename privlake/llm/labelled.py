"""Labelled training rows for the learned operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fold sizes and training samples count rows in these shares of a hash.
_SHARES = 1 << 20


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def sampled_ids(ids: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the rows of a table with ``doc_id``, picked by a hash
    of the id, so that equal tables give equal samples; all, if there are fewer."""
    share = min(1.0, rows / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)) < F.lit(int(share * _SHARES)))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled
    documents outside fold 0.  The chosen ids number about ``rows`` at any
    input size, so they are broadcast and no text is shuffled."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != 0))
    known = sampled_ids(known.select("doc_id", F.col(label).cast("int").alias("label")), rows)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
