"""Label indexing: map class strings to numbers, most frequent first."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_counts(df: DataFrame, label_col: str, **extra_aggs) -> DataFrame:
    """Rows per distinct class string with its rank as ``label``.

    Classes compare exactly (case and spaces matter).  The rank orders by row
    count descending, then by string ascending, and starts at 0.0.  The
    ranking window runs over the aggregated classes only (one row per class),
    never over the input rows.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_rows"),
                                       *[v.alias(k) for k, v in extra_aggs.items()])
    order = Window.orderBy(F.col("n_rows").desc(), F.col(label_col).asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def fit_label_indexer(df: DataFrame, input_col: str = "sentiment",
                      output_col: str = "label") -> StringIndexerModel:
    """A fitted StringIndexer with frequency-descending, then alphabetical, order.

    Only the class strings reach the driver; counting runs distributed.
    """
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc").fit(df)
