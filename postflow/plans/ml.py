"""Text models: near-duplicate posts, a trained sentiment classifier, and topic clusters."""

from __future__ import annotations

import json
import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import normal_form, sentences, shingles, tokens
from postflow.operators.sentiment import Lexicon
from postflow.operators.similarity import similar_documents
from postflow.operators.snapshots import latest_rows
from postflow.plans import common
from postflow.plans.labels import majority, votes
from postflow.schema import SENTIMENT_LABELS
from postflow.session import checkpoint_root, reliable_checkpoint, run_dir

log = logging.getLogger(__name__)


# ----------------------------------------------------------- near duplicates

def near_duplicates(latest: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of post ids ``(post_a < post_b)`` whose latest texts have shingle similarity >= ``threshold``.

    Pairs whose texts have the same normal form are not reported.
    """
    # Filter on the token count, not on the shingles: a filter on the shingle
    # array would be pushed below the projection with the tokenizer inlined
    # into the shingle lambda, re-running it once per shingle.
    toks = latest.select(
        F.col("id").alias("post_id"), normal_form("text").alias("norm"), tokens("text").alias("__tok")
    ).where(F.size("__tok") >= 3)
    ids = toks.select("post_id", "norm", F.array_sort(shingles(F.col("__tok"))).alias("shingles"))
    # Used six times below: saved once with a reliable checkpoint instead of recomputed.
    ids = reliable_checkpoint(ids.withColumn("doc", F.xxhash64("shingles")))
    docs = ids.groupBy("doc").agg(F.first("shingles").alias("shingles"))
    forms = ids.select("doc", "norm").distinct()

    # Different documents that are alike, expanded to their post ids.
    doc_pairs = similar_documents(docs, threshold)
    ia = ids.select(F.col("doc").alias("doc_a"), F.col("post_id").alias("pa"))
    ib = ids.select(F.col("doc").alias("doc_b"), F.col("post_id").alias("pb"))
    across = doc_pairs.join(ia, "doc_a").join(ib, "doc_b").select("pa", "pb", "similarity")

    # One document written with different normal forms (e.g. punctuation only): similarity 1.
    fa = forms.select("doc", F.col("norm").alias("na"))
    fb = forms.select("doc", F.col("norm").alias("nb"))
    form_pairs = fa.join(fb, "doc").where(F.col("na") < F.col("nb"))
    na = ids.select("doc", F.col("norm").alias("na"), F.col("post_id").alias("pa"))
    nb = ids.select("doc", F.col("norm").alias("nb"), F.col("post_id").alias("pb"))
    within = form_pairs.join(na, ["doc", "na"]).join(nb, ["doc", "nb"]).select(
        "pa", "pb", F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(within)
    return both.select(
        F.least("pa", "pb").alias("post_a"), F.greatest("pa", "pb").alias("post_b"), "similarity"
    ).where(F.col("post_a") != F.col("post_b"))


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different posts whose latest texts are nearly the same (Jaccard of 3-shingles >= 0.8)."""
    checkpoint_root(spark)
    return near_duplicates(latest_rows(common.posts(spark, data_dir, text_heavy=True), ["text"]))


# ---------------------------------------------------------------- sentiment

def sentiment_features(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Text-only features: the lexicon class of the last sentence and of the whole text, one-hot.

    Token-level features overfit the few thousand labelled posts; the two
    lexicon views let the model learn how annotators weigh the last sentence
    against the rest of the post.
    """
    last = F.coalesce(F.try_element_at(sentences(text_col), F.lit(-1)), F.lit(""))
    scored = df.withColumn("__last_class", lexicon(last)).withColumn("__text_class", lexicon(F.coalesce(F.col(text_col), F.lit(""))))
    onehot = {f"last_{i}": (F.col("__last_class") == i).cast("double") for i in range(5)}
    onehot.update({f"text_{i}": (F.col("__text_class") == i).cast("double") for i in range(5)})
    return scored.withColumns(onehot).drop("__last_class", "__text_class")


FEATURE_COLUMNS = [f"last_{i}" for i in range(5)] + [f"text_{i}" for i in range(5)]


def sentiment_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.0,
                            labelCol="label_index", featuresCol="features")
    return Pipeline(stages=[assemble, lr])


def _label_index(c) -> F.Column:
    out = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SENTIMENT_LABELS))):
        out = F.when(c == name, F.lit(float(i))).otherwise(out)
    return out


def predicted_label(c) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in SENTIMENT_LABELS]), c.cast("int") + 1)


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids with a majority label and their latest non-NULL text."""
    m = majority(votes(common.post_labels(spark, data_dir))).where(F.col("label").isNotNull())
    posts = common.posts(spark, data_dir, text_heavy=True).join(m.select(F.col("post_id").alias("id")), "id", "left_semi")
    latest = latest_rows(posts, ["text"]).where(F.col("text").isNotNull())
    return latest.join(m.select(F.col("post_id").alias("id"), "label"), "id")


def train_sentiment(labelled: DataFrame, lexicon: Lexicon, model_path: str, test_modulus: int = 5):
    """Fit the classifier on ids not divisible by ``test_modulus``; save it; return (model, test predictions, accuracy).

    ``model_path`` must not exist yet; a saved model is never replaced.
    """
    feats = sentiment_features(labelled, lexicon).withColumn("label_index", _label_index(F.col("label")))
    train = feats.where(F.pmod(F.col("id"), F.lit(test_modulus)) != 0)
    test = feats.where(F.pmod(F.col("id"), F.lit(test_modulus)) == 0)
    model = sentiment_pipeline().fit(train)
    model.write().save(model_path)
    pred = model.transform(test).select(
        F.col("id").alias("post_id"), predicted_label(F.col("prediction")).alias("predicted"), "label"
    )
    acc = pred.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("a")).first()["a"]
    return model, pred, acc


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the human majority labels, save the model, and predict the held-out posts."""
    base = run_dir(spark, "sentiment_model")
    lexicon = common.lexicon(spark, data_dir)
    _, pred, acc = train_sentiment(labelled_posts(spark, data_dir), lexicon, f"{base}/model")
    spark.createDataFrame([(json.dumps({"test_accuracy": acc}),)], "value string").write.mode("errorifexists").text(
        f"{base}/metrics"
    )
    log.info("sentiment model test accuracy %.4f (saved to %s/model)", acc or 0.0, base)
    return pred.select("post_id", "predicted")


def predict_sentiment(posts: DataFrame, model: PipelineModel, lexicon: Lexicon) -> DataFrame:
    """Label posts (batch or streaming) with a trained model; every stage works row by row."""
    feats = sentiment_features(posts.select("id", "text"), lexicon)
    return model.transform(feats).select(
        F.col("id").alias("post_id"), predicted_label(F.col("prediction")).alias("predicted")
    )


def predict_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every posts row with a model trained on the human labels and loaded from its saved folder."""
    base = run_dir(spark, "sentiment_predict")
    lexicon = common.lexicon(spark, data_dir)
    train_sentiment(labelled_posts(spark, data_dir), lexicon, f"{base}/model")
    model = PipelineModel.load(f"{base}/model")
    return predict_sentiment(common.posts(spark, data_dir, text_heavy=True), model, lexicon)


# ------------------------------------------------------------------- topics

def topic_clusters(latest: DataFrame, k: int = 12, seed: int = 7, posts_per_task: int = 200_000) -> DataFrame:
    """K-means over L2-normalised TF-IDF vectors of each post's tokens.

    Tokens are hashed into 32,768 features, so each broadcast set of centres
    stays small however large the vocabulary grows.  A task holds about ``posts_per_task`` vectors at most.
    """
    tasks = math.ceil(latest.count() / posts_per_task)
    if tasks > latest.sparkSession.sparkContext.defaultParallelism:
        latest = latest.repartition(tasks, "id")
    docs = latest.select(F.col("id").alias("post_id"), tokens("text").alias("tokens")).where(F.size("tokens") > 0)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 15),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic", maxIter=15, initSteps=2),
    ])
    model = pipeline.fit(docs)
    return model.transform(docs).select("post_id", F.col("topic").cast("int"))


def post_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic cluster of every post id with text, from its latest snapshot."""
    return topic_clusters(latest_rows(common.posts(spark, data_dir, text_heavy=True), ["text"]))
