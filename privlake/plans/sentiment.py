"""The sentiment job: feature sets from landed reviews, tuned classifiers,
evaluation, saved models and scoring of new reviews.

Flow of ``sentiment_job``:

1. keep rows with a review and a label; log counts and the NULL profile;
2. index labels (most frequent class is 0.0), clean and tokenise the text,
   drop stop words - one persisted token table feeds every feature stage;
3. write the hashed-TF, TF-IDF and Word2Vec sets, partitioned by label;
4. per set: hash-split 70/30, tune logistic regression (maxIter 10/15/20,
   2-fold weighted F1), save the tuned model, report held-out accuracy.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlake.functions import text as tx
from privlake.functions.formatting import truncate_score
from privlake.functions.timecols import utc_date, utc_timestamp_literal
from privlake.operators import features as ft
from privlake.operators import labels as lb
from privlake.operators import models as md
from privlake.operators import word_vectors as wv
from privlake.plans.reviews import append_run_metrics, feature_job_metrics_rows, kept_reviews
from privlake.session import new_work_dir, read_table, run_concurrently
from privlake.sources.csv import read_review_csv

log = logging.getLogger("privlake.sentiment")

REVIEW_KEYS = ("review_id", "landed_at")
CLASSIFIER = "LogisticRegression"
FEATURE_SETS = ("hashed_tf", "tf_idf", "word2vec")
NEW_REVIEWS_FROM = "2026-03-01"


@dataclass
class SentimentSettings:
    num_features: int = ft.NUM_BUCKETS
    word2vec: wv.SkipGramSettings = field(default_factory=wv.SkipGramSettings)
    tuning: md.TuningSettings = field(default_factory=md.TuningSettings)
    split_seed: int = md.SPLIT_SEED
    train_fraction: float = md.TRAIN_FRACTION
    # Fit IDF, Word2Vec and the scaler on the training part only, so that
    # held-out rows do not inform the features (the default fits on all rows).
    fit_on_train_only: bool = False


def _tokens():
    """Content words of a review; none for a NULL one, because Spark may compute
    features before it drops such rows."""
    return tx.content_words(F.coalesce("review", F.lit(""))).alias("tokens")


def kept_tokens(df: DataFrame, keys=REVIEW_KEYS) -> DataFrame:
    """Kept rows with content-word ``tokens`` (no label; no indexing job)."""
    kept = kept_reviews(df).select(*keys, "sentiment", "review")
    return kept.select(*keys, "sentiment", _tokens())


def labelled_tokens(df: DataFrame, indexer: StringIndexerModel | None = None,
                    keys=REVIEW_KEYS) -> tuple[DataFrame, StringIndexerModel]:
    """Kept rows with ``label`` and content-word ``tokens``."""
    kept = kept_reviews(df).select(*keys, "sentiment", "review")
    indexer = indexer or lb.fit_label_indexer(kept, "sentiment", "label")
    out = indexer.transform(kept).select(*keys, "sentiment", "label", _tokens())
    return out, indexer


def feature_set_builders(tokens: DataFrame, settings: SentimentSettings = SentimentSettings(),
                         keys=REVIEW_KEYS) -> dict:
    """Callables building each feature set over one token table.  IDF,
    Word2Vec and the scaler are fitted inside them - on all rows given, or
    on the training part with ``settings.fit_on_train_only`` - so independent
    sets can be built concurrently."""

    def fit_rows(df: DataFrame) -> DataFrame:
        if not settings.fit_on_train_only:
            return df
        return df.where(md.split_part(keys, settings.split_seed, settings.train_fraction) == "train")

    def hashed_tf() -> DataFrame:
        return ft.hashed_term_counts(tokens, "tokens", "features", settings.num_features)

    def tf_idf() -> DataFrame:
        tf = ft.hashed_term_counts(tokens, "tokens", "rawfeatures", settings.num_features)
        return ft.fit_idf(fit_rows(tf), "rawfeatures", "features").transform(tf)

    def word2vec() -> DataFrame:
        model = wv.fit_word_vectors(fit_rows(tokens), "tokens", settings.word2vec)
        vectors = model.mean_vectors(tokens, "tokens", "w2v")
        scaler = ft.MinMaxScaler(inputCol="w2v", outputCol="features").fit(fit_rows(vectors))
        return scaler.transform(vectors).select(*keys, "sentiment", "label", "features")

    return {"hashed_tf": hashed_tf, "tf_idf": tf_idf, "word2vec": word2vec}


def write_feature_set(df: DataFrame, path: str) -> None:
    """Parquet partitioned by label, replacing earlier output."""
    df.write.mode("overwrite").partitionBy("label").parquet(path)


def build_feature_sets(spark: SparkSession, reviews_df: DataFrame, out_root: str,
                       settings: SentimentSettings = SentimentSettings(), run_id: str | None = None,
                       keys=REVIEW_KEYS, model_root: str | None = None, classifiers: dict | None = None):
    """Profile, clean, tokenise and write the three feature sets under
    ``out_root``; returns their paths.  Logged figures are appended to
    ``out_root/run_metrics``.

    With ``model_root`` each set is also tuned, saved and evaluated right
    after it is written, and ``(paths, results)`` is returned; the three
    chains run concurrently so Word2Vec training overlaps the other sets.
    """
    run_id = run_id or uuid.uuid4().hex
    metrics = feature_job_metrics_rows(reviews_df).collect()
    for m in metrics:
        log.info("feature job %s: %s = %s", run_id, m.metric, m.value)
    append_run_metrics(spark.createDataFrame(metrics, "metric string, value double"),
                       f"{out_root}/run_metrics", run_id, "build_feature_sets")
    tokens, indexer = labelled_tokens(reviews_df, keys=keys)
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    indexer.write().overwrite().save(f"{out_root}/label_index")
    builders = feature_set_builders(tokens, settings, keys)

    def chain(name):
        def run():
            path = f"{out_root}/{name}"
            write_feature_set(builders[name](), path)
            log.info("feature job %s: wrote %s to %s", run_id, name, path)
            if model_root is None:
                return path, None
            return path, evaluate_classifiers(spark.read.parquet(path), name, model_root, classifiers, settings, keys)
        return run

    try:
        done = run_concurrently({name: chain(name) for name in FEATURE_SETS})
    finally:
        tokens.unpersist()
    paths = {name: done[name][0] for name in FEATURE_SETS}
    if model_root is None:
        return paths
    return paths, [result for name in FEATURE_SETS for result in done[name][1]]


def evaluate_classifiers(set_df: DataFrame, name: str, model_root: str, classifiers: dict | None = None,
                         settings: SentimentSettings = SentimentSettings(), keys=REVIEW_KEYS) -> list[dict]:
    """Split once, then fit, save as ``model_root/<classifier>_<name>`` and
    evaluate each classifier: functions of (training rows, keys) by name."""
    classifiers = classifiers or {CLASSIFIER: md.default_classifiers(settings.tuning)[CLASSIFIER]}
    train, test = md.train_test(set_df, keys, settings.split_seed, settings.train_fraction)
    train = train.select(*keys, "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        n_train = train.count()
        for classifier, fit in classifiers.items():
            model = fit(train, keys)
            path = f"{model_root}/{classifier}_{name}"
            model.write().overwrite().save(path)
            stats = model.transform(test).agg(F.count(F.lit(1)).alias("n_test"), md.accuracy().alias("accuracy")).first()
            log.info("%s on %s: accuracy %s (train %d, test %d)", classifier, name, stats.accuracy, n_train, stats.n_test)
            results.append({"feature_set": name, "classifier": classifier, "accuracy": stats.accuracy,
                            "n_train": n_train, "n_test": stats.n_test, "model_path": path, "model": model})
    finally:
        train.unpersist()
    return results


RESULT_SCHEMA = T.StructType([
    T.StructField("feature_set", T.StringType()), T.StructField("classifier", T.StringType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
])


def results_table(spark: SparkSession, results: list[dict]) -> DataFrame:
    """One row per (feature set, classifier), with the report text."""
    rows = [(r["feature_set"], r["classifier"], r["accuracy"], r["n_train"], r["n_test"]) for r in results]
    df = spark.createDataFrame(rows, RESULT_SCHEMA)
    return df.select("feature_set", "classifier", "accuracy", truncate_score("accuracy").alias("result"),
                     "n_train", "n_test")


def compare_models(spark: SparkSession, set_paths: dict[str, str], model_root: str, classifiers: dict | None = None,
                   settings: SentimentSettings = SentimentSettings(), keys=REVIEW_KEYS) -> DataFrame:
    """Fit, save and evaluate classifiers on each written feature set."""
    tasks = {name: (lambda n=name, p=p: evaluate_classifiers(spark.read.parquet(p), n, model_root, classifiers,
                                                             settings, keys))
             for name, p in set_paths.items()}
    done = run_concurrently(tasks)
    return results_table(spark, [result for name in set_paths for result in done[name]])


def read_reviews(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Landed reviews from Parquet, or from headed CSV exports with ``review``
    and ``sentiment`` only.  Exports have no ids: a hash of the record takes
    their place, so that a record is in the same part of every split."""
    if file_format == "parquet":
        return spark.read.parquet(path)
    return read_review_csv(spark, path).select(
        F.xxhash64("review", "sentiment").alias("review_id"), F.lit(None).cast("timestamp").alias("landed_at"),
        "review", "sentiment")


def sentiment_job(spark: SparkSession, input_path: str, output_root: str,
                  settings: SentimentSettings = SentimentSettings(), file_format: str = "parquet") -> DataFrame:
    """Feature sets and tuned models from landed reviews under ``output_root``;
    returns the comparison table."""
    log.info("sentiment job: reading %s", input_path)
    _, results = build_feature_sets(spark, read_reviews(spark, input_path, file_format), f"{output_root}/features",
                                    settings, model_root=f"{output_root}/output")
    return results_table(spark, results)


# ---------------------------------------------------------------- queries

def _reviews(spark, root):
    return read_table(spark, root, "film_reviews")


def feature_sets_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the three feature sets and return the hashed-TF set as maps."""
    out = new_work_dir(spark, "feature-sets")
    paths = build_feature_sets(spark, _reviews(spark, root), out)
    hashed = spark.read.parquet(paths["hashed_tf"])
    return hashed.select("review_id", "sentiment", "label", "tokens",
                         ft.vector_to_map("features").alias("features"))


def compare_models_query(spark: SparkSession, root: str) -> DataFrame:
    """Feature sets of the landed reviews, then one tuned model per set."""
    out = new_work_dir(spark, "compare-models")
    _, results = build_feature_sets(spark, _reviews(spark, root), f"{out}/features", model_root=f"{out}/output")
    return results_table(spark, results)


def compare_classifiers_query(spark: SparkSession, root: str) -> DataFrame:
    """Three kinds of classifier on each feature set, on the same split."""
    out = new_work_dir(spark, "compare-classifiers")
    _, results = build_feature_sets(spark, _reviews(spark, root), f"{out}/features", model_root=f"{out}/output",
                                    classifiers=md.default_classifiers())
    return results_table(spark, results)


def model_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """How much one more occurrence of each review word moves the saved
    hashed-TF model's log-odds from 'negative' to 'positive'."""
    out = new_work_dir(spark, "word-weights")
    tokens, indexer = labelled_tokens(_reviews(spark, root))
    hashed = ft.hashed_term_counts(tokens, "tokens", "features")
    (result,) = evaluate_classifiers(hashed, "hashed_tf", f"{out}/output")
    indexer.write().overwrite().save(f"{out}/output/label_index")
    return word_weights(tokens, result["model_path"], f"{out}/output/label_index")


def word_weights(tokens: DataFrame, model_path: str, labels_path: str) -> DataFrame:
    """``word``, ``bucket``, ``n_reviews`` and ``weight`` of every word of the
    token lists under a saved model; no weight where it lacks either label."""
    model = CrossValidatorModel.load(model_path).bestModel
    labels = StringIndexerModel.load(labels_path).labels
    matrix = model.coefficientMatrix.toArray()
    per_class = matrix if len(matrix) > 1 else [-matrix[0] / 2, matrix[0] / 2]
    known = "positive" in labels and "negative" in labels and len(labels) <= max(2, len(matrix))
    weights = ([float(w) for w in per_class[labels.index("positive")] - per_class[labels.index("negative")]]
               if known else [None] * matrix.shape[1])
    words = (tokens.select(F.explode(F.array_distinct("tokens")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews")))
    hashed = ft.hashed_term_counts(words.withColumn("one", F.array("word")), "one", "vector", matrix.shape[1])
    bucket = F.array_position(vector_to_array("vector"), F.lit(1.0)).cast("int") - 1
    return hashed.select("word", bucket.alias("bucket"), "n_reviews",
                         F.get(F.array(*(F.lit(w).cast("double") for w in weights)), bucket).alias("weight"))


def sentiment_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on the landed reviews, writing under a fresh output root."""
    from privlake.session import table_path

    return sentiment_job(spark, table_path(root, "film_reviews"), new_work_dir(spark, "sentiment"))


def hashed_tf_set(spark: SparkSession, root: str, settings: SentimentSettings = SentimentSettings()):
    tokens, indexer = labelled_tokens(_reviews(spark, root))
    return ft.hashed_term_counts(tokens, "tokens", "features", settings.num_features), indexer


def _unlabelled_hashed(spark: SparkSession, root: str) -> DataFrame:
    return ft.hashed_term_counts(kept_tokens(_reviews(spark, root)), "tokens", "features")


def hashed_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hashed term counts of every kept review as a bucket -> count map."""
    return _unlabelled_hashed(spark, root).select("review_id", ft.vector_to_map("features").alias("features"))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Term counts weighted by inverse document frequency over all kept reviews."""
    hashed = _unlabelled_hashed(spark, root)
    idf_model = ft.fit_idf(hashed, "features", "tfidf")
    return hashed.select("review_id", ft.weighted_map(ft.vector_to_map("features"), idf_model).alias("features"))


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and IDF weight of every bucket."""
    return ft.bucket_doc_freq(_unlabelled_hashed(spark, root).select(ft.vector_to_map("features").alias("features")))


def word2vec_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Content words seen at least 5 times, with their occurrence counts."""
    return ft.vocabulary(kept_tokens(_reviews(spark, root)), "tokens", ft.W2V_MIN_COUNT)


def word2vec_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled mean word vectors per kept review, the same in every run."""
    tokens, _ = labelled_tokens(_reviews(spark, root))
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    means = wv.fit_word_vectors(tokens).mean_vectors(tokens, "tokens", "w2v")
    scaled = ft.minmax_scaled(means, "w2v", "scaled")
    tokens.unpersist()
    return scaled.select("review_id", "label", vector_to_array("scaled").alias("features"))


def embedding_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Stored embedding vectors rescaled per position to [0, 1]."""
    emb = read_table(spark, root, "embeddings")
    return ft.scale_arrays(emb, "embedding", "scaled").select("vec_id", "scaled")


def review_split(spark: SparkSession, root: str) -> DataFrame:
    """70/30 train/test assignment (seed 11) of every kept review row."""
    kept = kept_reviews(_reviews(spark, root))
    return kept.select("review_id", "landed_at", md.split_part(REVIEW_KEYS).alias("part"))


def _tuned_hashed_tf(spark, root, settings: SentimentSettings = SentimentSettings()):
    """The hashed-TF set, its test part and the model tuned on the rest."""
    hashed, _ = hashed_tf_set(spark, root, settings)
    train, test = md.train_test(hashed, REVIEW_KEYS, settings.split_seed, settings.train_fraction)
    train = train.select(*REVIEW_KEYS, "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return hashed, test, md.tune_logistic_regression(train, REVIEW_KEYS, "features", "label", settings.tuning)
    finally:
        train.unpersist()


def default_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """A default logistic regression fitted on hashed counts of the training
    rows, scoring the test rows."""
    hashed, _ = hashed_tf_set(spark, root)
    train, test = md.train_test(hashed, REVIEW_KEYS)
    model = md.logistic_regression().fit(train.select("label", "features"))
    return model.transform(test).select("review_id", "label", "prediction",
                                        vector_to_array("probability").alias("probability"))


def cross_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average 2-fold weighted F1 of each maxIter candidate and the choice; the
    winner, refitted on all training rows, is saved."""
    _, _, cv = _tuned_hashed_tf(spark, root)
    cv.bestModel.write().overwrite().save(f"{new_work_dir(spark, 'cross-validate')}/output/{CLASSIFIER}_hashed_tf")
    return spark.createDataFrame(md.cv_summary(cv), "max_iter int, avg_f1 double, chosen boolean")


def held_out_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Raw scores, probabilities and predictions of the tuned model on test rows."""
    _, test, cv = _tuned_hashed_tf(spark, root)
    return cv.transform(test).select(
        "review_id", "label", vector_to_array("rawPrediction").alias("raw"),
        vector_to_array("probability").alias("probability"), "prediction")


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient matrix and intercepts of the tuned model as rows."""
    _, _, cv = _tuned_hashed_tf(spark, root)
    model = md.best_model(cv)
    rows = md.coefficient_rows(model)
    if model.numClasses > 2:
        rows = [(int(c), f, w) for c, f, w in rows]
    return spark.createDataFrame(rows, "class_index int, feature int, weight double")


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Tune, save and score one classifier on the hashed-TF set: one result row."""
    _, test, cv = _tuned_hashed_tf(spark, root)
    out = new_work_dir(spark, "train-and-evaluate")
    cv.write().overwrite().save(f"{out}/output/{CLASSIFIER}_hashed_tf")
    pred = cv.transform(test).select("label", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    acc = md.accuracy_table(pred).first()
    f1 = md.weighted_f1_table(pred).first()
    pred.unpersist()
    df = spark.createDataFrame([(CLASSIFIER, "hashed_tf", acc.accuracy, f1.f1)],
                               "classifier string, feature_set string, accuracy double, f1 double")
    return df.select("classifier", "feature_set", "accuracy", "f1", truncate_score("accuracy").alias("result"))


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Save the tuned model over an existing one, reload it, and predict every
    row with both the in-memory and the reloaded model."""
    hashed, _, cv = _tuned_hashed_tf(spark, root)
    path = f"{new_work_dir(spark, 'model-save')}/output/{CLASSIFIER}_hashed_tf"
    cv.write().overwrite().save(path)
    cv.write().overwrite().save(path)
    loaded = CrossValidatorModel.load(path).bestModel
    saved = md.best_model(cv).copy()
    saved.setPredictionCol("prediction_saved").setProbabilityCol("p_saved").setRawPredictionCol("r_saved")
    loaded.setPredictionCol("prediction_loaded").setProbabilityCol("p_loaded").setRawPredictionCol("r_loaded")
    scored = loaded.transform(saved.transform(hashed))
    return scored.select("review_id", "label", "prediction_saved", "prediction_loaded")


def predict_sentiment(reviews: DataFrame, model_path: str, labels_path: str,
                      settings: SentimentSettings = SentimentSettings()) -> DataFrame:
    """The reviews that have a text, with a saved model's ``prediction`` and the
    label it stands for, ``sentiment_predicted``.  Nothing is trained."""
    model = CrossValidatorModel.load(model_path).bestModel
    labels = StringIndexerModel.load(labels_path).labels
    tokens = reviews.where(F.col("review").isNotNull()).withColumn("tokens", _tokens())
    scored = model.transform(ft.hashed_term_counts(tokens, "tokens", "features", settings.num_features))
    named = IndexToString(inputCol="prediction", outputCol="sentiment_predicted", labels=labels).transform(scored)
    return named.select(*reviews.columns, "prediction", "sentiment_predicted")


def score_reviews(new_reviews: DataFrame, model_path: str, labels_path: str, predictions_path: str,
                  settings: SentimentSettings = SentimentSettings()) -> DataFrame:
    """Score reviews with a saved model and append the predictions to ``predictions_path``."""
    out = predict_sentiment(new_reviews.select("review_id", "landed_at", "review"), model_path, labels_path,
                            settings).drop("review")
    out.write.mode("append").parquet(predictions_path)
    return out


def save_history_model(reviews: DataFrame, out_root: str, before: str = NEW_REVIEWS_FROM) -> tuple[str, str]:
    """Tune and save the hashed-TF model on reviews landed before a date (UTC);
    the paths of the model and its labels."""
    tokens, indexer = labelled_tokens(reviews.where(F.col("landed_at") < utc_timestamp_literal(before)))
    hashed = ft.hashed_term_counts(tokens, "tokens", "features")
    (result,) = evaluate_classifiers(hashed, "hashed_tf", f"{out_root}/output")
    indexer.write().overwrite().save(f"{out_root}/output/label_index")
    return result["model_path"], f"{out_root}/output/label_index"


def score_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Train on reviews landed before March 2026, save, then score later ones."""
    df = _reviews(spark, root)
    out = new_work_dir(spark, "score-new")
    return score_reviews(df.where(F.col("landed_at") >= utc_timestamp_literal(NEW_REVIEWS_FROM)),
                         *save_history_model(df, out), f"{out}/curated/review_predictions")


def unseen_reviews(reviews: DataFrame, since: str) -> DataFrame:
    """Labelled reviews that first landed at or after ``since``.  Repeated
    deliveries with one landing time count once."""
    cut = utc_timestamp_literal(since)
    earlier = reviews.where(F.col("landed_at") < cut).select("review_id").distinct()
    return (reviews.where((F.col("landed_at") >= cut) & F.col("sentiment").isNotNull() & F.col("review").isNotNull())
            .select("review_id", "landed_at", "review", "sentiment")
            .dropDuplicates(["review_id", "landed_at"]).join(earlier, "review_id", "left_anti"))


def accuracy_by_week(reviews: DataFrame, since: str, model_path: str, labels_path: str) -> DataFrame:
    """A saved model's accuracy per landing week (``week_start``, a Monday in
    UTC) on the reviews that are unseen ``since`` a date."""
    right = F.count_if(F.col("sentiment_predicted") == F.col("sentiment"))
    return (predict_sentiment(unseen_reviews(reviews, since), model_path, labels_path)
            .groupBy(F.trunc(utc_date("landed_at"), "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), right.alias("n_correct"),
                 (100.0 * right / F.count(F.lit(1))).alias("accuracy")))


def model_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly accuracy, after training, of the model trained up to March 2026."""
    df = _reviews(spark, root)
    return accuracy_by_week(df, NEW_REVIEWS_FROM, *save_history_model(df, new_work_dir(spark, "model-drift")))


def main(argv: list[str] | None = None) -> int:
    """``spark-submit -m privlake.plans.sentiment --input <reviews parquet> --output <root>``.

    Logs progress and counts; on any failure logs the error, stops the
    session and exits non-zero.
    """
    import argparse
    import sys

    from privlake.session import build_session

    parser = argparse.ArgumentParser(description="Sentiment feature sets and tuned classifiers.")
    parser.add_argument("--input", required=True, help="landed reviews (Parquet file or folder)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet",
                        help="csv: headed exports with the columns review and sentiment")
    parser.add_argument("--output", required=True, help="output root for feature sets and models")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session("privlake-sentiment")
    try:
        results = sentiment_job(spark, args.input, args.output, file_format=args.format).collect()
        for r in results:
            log.info("result: %s", r.asDict())
        spark.stop()
        return 0
    except Exception:
        log.exception("sentiment job failed")
        spark.stop()
        sys.exit(1)


if __name__ == "__main__":
    main()
