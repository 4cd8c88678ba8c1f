"""Lazily built DataFrames over one folder of stored tables.

A job asks for what it needs (``ctx.feed``, ``ctx.summary``...) and gets the
declared plan from bronze up; nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from engagekit.functions.sentiment import LexiconScorer
from engagekit.operators import marts, reports, staging
from engagekit.sources.store import path_exists
from engagekit.sources.tables import SCORE_SCHEMA, read_table, table_path

DEFAULT_NOW = "2025-07-12 00:00:00"


class Tables:
    """The stored tables in ``tables_dir`` and the layers derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # stored inputs
    @cached_property
    def bronze(self) -> DataFrame:
        return self.table("raw_social_events")

    @cached_property
    def cache(self) -> DataFrame:
        return self.table("score_cache")

    @cached_property
    def earlier_scores(self) -> DataFrame | None:
        """The score cache, or None before the first scoring run."""
        return self.cache if path_exists(self.spark, table_path(self.tables_dir, "score_cache")) else None

    @cached_property
    def landing(self) -> DataFrame:
        return self.table("landing_fetches")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("comment_labels")

    @cached_property
    def scorer(self) -> LexiconScorer:
        return LexiconScorer(self.lexicon)

    # staging
    @cached_property
    def tt_posts(self) -> DataFrame:
        return staging.stg_tiktok_posts(self.bronze)

    @cached_property
    def tt_comments(self) -> DataFrame:
        return staging.stg_tiktok_comments(self.bronze)

    @cached_property
    def ig_posts(self) -> DataFrame:
        return staging.stg_instagram_posts(self.bronze)

    @cached_property
    def ig_comments(self) -> DataFrame:
        return staging.stg_instagram_comments(self.bronze)

    # gold
    @cached_property
    def posts(self) -> DataFrame:
        return marts.fct_social_posts(self.tt_posts, self.ig_posts)

    @cached_property
    def comments(self) -> DataFrame:
        return marts.fct_social_comments(self.tt_comments, self.ig_comments, self.cache)

    @cached_property
    def unscored_comments(self) -> DataFrame:
        """The comment fact without its sentiment, for reports that need no score cache."""
        no_scores = self.spark.createDataFrame([], SCORE_SCHEMA)
        return marts.fct_social_comments(self.tt_comments, self.ig_comments, no_scores)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.comment_sentiment_summary(self.comments)

    @cached_property
    def users(self) -> DataFrame:
        return marts.dim_users(self.tt_posts, self.tt_comments, self.ig_posts, self.ig_comments)

    @cached_property
    def authors(self) -> DataFrame:
        """The users who wrote posts."""
        return marts.post_authors(self.tt_posts, self.tt_comments, self.ig_posts, self.ig_comments)

    @cached_property
    def dates(self) -> DataFrame:
        return marts.dim_date(self.spark)

    # report inputs
    @cached_property
    def feed(self) -> DataFrame:
        return reports.post_feed(self.posts, self.dates, self.authors)

    @cached_property
    def stored_feed(self) -> DataFrame:
        """The feed computed once, for reports that read it more than once."""
        return self.feed.checkpoint()

    @cached_property
    def feed_summary(self) -> DataFrame:
        """Summary rows of feed posts."""
        return reports.for_posts(self.summary, self.feed)

    @cached_property
    def feed_scored(self) -> DataFrame:
        """Scored comments of feed posts."""
        return reports.for_posts(reports.scored_comments(self.comments), self.feed)
