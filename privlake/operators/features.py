"""Text features for the sentiment models, built with Spark ML stages.

* hashed term counts - ``HashingTF`` (MurmurHash3 x86_32, seed 42, of each
  term's UTF-8 bytes, non-negative modulo the bucket count);
* TF-IDF             - ``IDF`` with ``ln((N + 1) / (df + 1))`` weights, no
  normalisation;
* word vectors       - see ``word_vectors``; then ``MinMaxScaler`` to [0, 1].

Vectors convert to ``map<int,double>`` (non-zero buckets only) or
``array<double>`` with JVM-side expressions for tabular output.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, IDFModel, MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privlake.functions.columns import as_column

NUM_BUCKETS = 250
W2V_MIN_COUNT = 5


def hashed_term_counts(df: DataFrame, tokens_col: str = "tokens", out_col: str = "features",
                       num_features: int = NUM_BUCKETS) -> DataFrame:
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=num_features).transform(df)


def vector_to_map(vec: Column | str) -> Column:
    """Sparse ``map<int,double>`` of the non-zero entries of a vector."""
    arr = vector_to_array(as_column(vec))
    entries = F.transform(arr, lambda x, i: F.struct(i.alias("k"), x.alias("v")))
    kept = F.filter(entries, lambda e: e["v"] != 0.0)
    return F.map_from_entries(kept)


def fit_idf(df: DataFrame, tf_col: str = "rawfeatures", out_col: str = "features") -> IDFModel:
    """Document frequencies are counted distributed (one tree aggregate)."""
    return IDF(inputCol=tf_col, outputCol=out_col, minDocFreq=0).fit(df)


def weighted_map(tf_map: Column | str, idf_model: IDFModel) -> Column:
    """Multiply each term-count entry by its bucket's IDF weight.

    The weight vector has one entry per bucket (a fixed, small size), so it is
    inlined as a literal array; zero weights of buckets present are kept.
    """
    weights = F.array(*[F.lit(float(w)) for w in idf_model.idf.toArray()])
    return F.transform_values(as_column(tf_map), lambda k, v: v * weights[k])


def bucket_doc_freq(tf_maps: DataFrame, map_col: str = "features",
                    num_features: int = NUM_BUCKETS) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket, from hashed count maps.

    Each row contributes its non-zero buckets plus a marker bucket -1, so a
    single partially-aggregated count yields both the document frequencies
    and the document total.  All buckets appear, unused ones with doc_freq 0.
    """
    keys = F.array_union(F.map_keys(F.col(map_col)), F.array(F.lit(-1)))
    counts = (tf_maps.select(F.explode(keys).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    spark = tf_maps.sparkSession
    buckets = spark.range(-1, num_features).select(F.col("id").cast("int").alias("bucket"))
    filled = buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("doc_freq"))
    # The window spans the bucket table only (num_features + 1 rows).
    n_docs = F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(Window.partitionBy())
    return (filled.withColumn("n_docs", n_docs).where(F.col("bucket") >= 0)
            .select("bucket", "doc_freq", F.log((F.col("n_docs") + 1) / (F.col("doc_freq") + 1)).alias("idf")))


def vocabulary(df: DataFrame, tokens_col: str = "tokens", min_count: int = W2V_MIN_COUNT) -> DataFrame:
    """Words occurring at least ``min_count`` times over all token lists."""
    return (df.select(F.explode(tokens_col).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= min_count))


def minmax_scaled(df: DataFrame, in_col: str, out_col: str) -> DataFrame:
    """Rescale every vector position to [0, 1] over all rows; a constant
    position becomes 0.5.  Minimum and maximum come from one distributed
    summary pass."""
    model = MinMaxScaler(inputCol=in_col, outputCol=out_col).fit(df)
    return model.transform(df)


def scale_arrays(df: DataFrame, array_col: str, out_col: str = "scaled") -> DataFrame:
    """Min-max scale a numeric array column (rows with a NULL array or a NULL
    element are left out)."""
    usable = df.where(F.col(array_col).isNotNull()
                      & F.forall(array_col, lambda x: x.isNotNull()))
    vec = usable.withColumn("__vec", array_to_vector(F.col(array_col).cast("array<double>")))
    scaled = minmax_scaled(vec, "__vec", "__scaled")
    return scaled.withColumn(out_col, vector_to_array("__scaled")).drop("__vec", "__scaled")
