"""Jobs that measure the lexicon against human labels, train a classifier on
them, and use the trained classifier as the incremental scorer."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import sentiment_label, surrogate_key
from engagekit.operators import languages, learn, marts, scoring
from engagekit.plans.context import DEFAULT_NOW, Tables
from engagekit.plans.scoring import score_incrementally
from engagekit.sources.store import VersionedTable, new_run_dir
from engagekit.sources.tables import SCORE_SCHEMA

log = logging.getLogger(__name__)


def evaluate_lexicon_against_labels(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Confusion table of lexicon labels against human majority labels."""
    t = Tables(spark, tables_dir)
    human = learn.human_labels(t.labels)
    predicted = scoring.comment_sentiment(t.bronze, t.scorer, now, keys=human)
    return learn.confusion(human, predicted)


def label_agreement_by_annotator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each annotator's labels match the majority label."""
    t = Tables(spark, tables_dir)
    return learn.annotator_agreement(t.labels, t.table("annotators"))


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled comments outside the held-out split, save the model,
    and return its predictions on the held-out comments.

    The held-out accuracy and the lexicon's accuracy on the same rows are
    logged and written beside the model as ``metrics.json``."""
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "train_sentiment_classifier")
    examples = learn.labelled_examples(t.bronze, t.labels).checkpoint()
    model = learn.train(examples.where(~learn.is_test()), t.lexicon)
    model.write().overwrite().save(f"{run_dir}/model")
    test = examples.where(learn.is_test())
    predicted = learn.predict_labels(model, test, t.lexicon)
    out_path = f"{run_dir}/predictions"
    predicted.select("comment_key", "human_label", F.col("predicted_label").cast("string"),
                     F.col("lexicon_score")).write.parquet(out_path)
    result = spark.read.parquet(out_path)
    metrics = result.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_label") == F.col("human_label")).cast("double")).alias("accuracy"),
        F.avg((sentiment_label("lexicon_score") == F.col("human_label")).cast("double")).alias("lexicon_accuracy"),
    ).first().asDict()
    log.info("held-out accuracy %s", metrics)
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.text(f"{run_dir}/metrics.json")
    return result.select("comment_key", "human_label", "predicted_label")


def score_with_learned_model(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Incremental scoring run with a classifier trained on all human labels
    as the scorer; returns the updated cache."""
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "score_with_learned_model")
    model = learn.train(learn.labelled_examples(t.bronze, t.labels), t.lexicon)
    model.write().overwrite().save(f"{run_dir}/model")
    scorer = learn.LearnedScorer(model, t.lexicon)
    table = VersionedTable(spark, f"{run_dir}/score_cache", SCORE_SCHEMA)
    return score_incrementally(t.bronze, table, scorer, now, "mark", seed=t.earlier_scores)


def fill_missing_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of posts and Instagram comments that come without one, and of held-out posts for comparison.

    The model learns from the other captions with a stated language and is saved; the share of held-out
    posts it gets right is logged and written beside it as ``metrics.json``."""
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "fill_missing_languages")
    posts = marts.latest_posts(t.tt_posts, t.ig_posts).select(
        F.lit("post").alias("entity_type"), surrogate_key("platform", "post_id").alias("item_key"), "platform",
        F.col("post_description").alias("text"), languages.stated_language("language").alias("stated_language"))
    comments = marts.latest_comments(t.tt_comments.where(F.lit(False)), t.ig_comments).select(
        F.lit("comment"), "comment_key", "platform", "comment_text", F.lit(None).cast("string"))
    posts = posts.where(~scoring.is_blank("text")).checkpoint()
    stated, held_out = F.col("stated_language").isNotNull(), learn.is_test("item_key")
    model = languages.train(posts.where(stated & ~held_out).select("text", F.col("stated_language").alias("language")))
    model.write().overwrite().save(f"{run_dir}/model")
    asked = posts.where(~stated | held_out).union(comments).where(~scoring.is_blank("text"))
    found = languages.with_language(model, asked).drop("text").checkpoint()
    metrics = found.where(stated).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_language") == F.col("stated_language")).cast("double")).alias("accuracy")).first().asDict()
    log.info("held-out accuracy %s", metrics)
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.text(f"{run_dir}/metrics.json")
    return found
