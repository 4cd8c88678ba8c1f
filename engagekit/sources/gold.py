"""Read the gold tables that ``refresh`` wrote, for reports served from gold.

Reports can run from bronze (every panel job does, so it always reflects
the log) or from the last gold refresh, which avoids re-parsing payloads:
``read_gold`` returns the three report inputs built on the stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import reports
from engagekit.sources.store import namespace


@dataclass
class GoldInputs:
    feed: DataFrame
    scored_comments: DataFrame
    summary: DataFrame


def gold_table(spark: SparkSession, root: str, name: str, env: str = "prod") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{namespace('gold', env)}/{name}")


def read_gold(spark: SparkSession, root: str, env: str = "prod") -> GoldInputs:
    """The post feed, the scored comments and the daily summary from gold."""
    def t(name):
        return gold_table(spark, root, name, env)
    feed = reports.post_feed(t("fct_social_posts"), t("dim_date"), t("dim_users"))
    summary = t("comment_sentiment_summary").select(
        "post_key", "platform", "comment_date", "total_comments", "scored_comments", "positive_count",
        "neutral_count", "negative_count", "positive_pct", "neutral_pct", "negative_pct", "avg_sentiment_score",
        "like_weighted_sentiment_score", "dominant_sentiment")
    return GoldInputs(feed, reports.scored_comments(t("fct_social_comments")), summary)
