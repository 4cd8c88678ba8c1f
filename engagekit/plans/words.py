"""Word-count jobs for the bar chart, the word cloud and per-label words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.text import with_word_tokens
from engagekit.operators import scoring, words
from engagekit.plans.context import Tables


def comment_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word tokens of every comment in the comment fact."""
    t = Tables(spark, tables_dir)
    return words.comment_tokens(t.comments, t.stop_words)


def _feed_tokens(t: Tables) -> DataFrame:
    """Tokens of the non-NULL texts of scored comments on feed posts, with labels."""
    texts = t.feed_scored.where(F.col("comment_text").isNotNull())
    return with_word_tokens(texts.select("comment_key", "comment_text", F.col("sentiment_label").alias("label")),
                            "comment_text", t.stop_words)


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every cleaned word in scored comments on feed posts."""
    return words.word_frequencies(_feed_tokens(Tables(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words (bar chart)."""
    return words.top_words(words.word_frequencies(_feed_tokens(Tables(spark, tables_dir))), k)


def word_cloud_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent cleaned words (word cloud)."""
    return words.top_words(words.word_frequencies(_feed_tokens(Tables(spark, tables_dir))), k)


def top_words_by_label(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words among comments of each label."""
    tokens = _feed_tokens(Tables(spark, tables_dir))
    return words.top_words_per(words.word_frequencies(tokens, ["label"]), "label", k)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate most frequent words over every comment delivery in bronze."""
    t = Tables(spark, tables_dir)
    texts = scoring.comment_versions(t.bronze).select("comment_text")
    return words.approx_top_words(with_word_tokens(texts, "comment_text", t.stop_words))
