"""Jobs that build the typed staging views, the gold tables and full scores.

Each job takes the Spark session and the folder holding the stored tables and
returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import marts, scoring
from engagekit.plans.context import DEFAULT_NOW, Tables


def stg_tiktok_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed TikTok post events."""
    return Tables(spark, tables_dir).tt_posts


def stg_tiktok_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed TikTok comment events."""
    return Tables(spark, tables_dir).tt_comments


def stg_instagram_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Instagram post events."""
    return Tables(spark, tables_dir).ig_posts


def stg_instagram_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Instagram comment events."""
    return Tables(spark, tables_dir).ig_comments


def fct_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post fact: latest version of each post with keys, day and counters."""
    return Tables(spark, tables_dir).posts


def fct_social_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment fact: latest version of each comment with its cached sentiment."""
    return Tables(spark, tables_dir).comments


def comment_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment summary per post and platform."""
    return Tables(spark, tables_dir).summary


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension from the most complete sighting of each user."""
    return Tables(spark, tables_dir).users


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension, 2024-01-01 to 2030-12-31."""
    return marts.dim_date(spark)


def comment_sentiment(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Full build of the score table with the lexicon scorer."""
    t = Tables(spark, tables_dir)
    return scoring.comment_sentiment(t.bronze, t.scorer, now)
