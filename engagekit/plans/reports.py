"""Report jobs: the feed, its filters and the engagement and sentiment panels.

Panels read the feed (posts joined to the calendar and the user dimension)
and the daily sentiment summary restricted to feed posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import audience
from engagekit.operators import reports as r
from engagekit.plans.context import Tables


def post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with their calendar day, author handle and followers."""
    return Tables(spark, tables_dir).feed


def post_engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate of every feed post."""
    return r.post_engagement_rates(Tables(spark, tables_dir).feed)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date bounds and the platform and account choices of the filters."""
    return r.filter_options(Tables(spark, tables_dir).feed)


def _filtered(spark: SparkSession, tables_dir: str, preset: str, start: str | None = None,
              end: str | None = None, platforms: Sequence[str] | None = None,
              accounts: Sequence[str] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    feed = t.feed if preset == "custom" else t.stored_feed
    window = r.date_window(feed, preset, start, end)
    return r.filter_posts(feed, window, platforms, accounts)


def filter_posts_last_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed posts of the 31 dates ending at the newest post's date."""
    return _filtered(spark, tables_dir, "last_30_days").select("post_key", "date_day", "platform", "username")


def filter_posts_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed posts from 1 January of the newest post's year to its date."""
    return _filtered(spark, tables_dir, "year_to_date").select("post_key", "date_day", "platform", "username")


def filter_posts_custom(spark: SparkSession, tables_dir: str, start: str = "2024-08-01",
                        end: str = "2025-03-31", platforms: Sequence[str] | None = ("tiktok",),
                        accounts: Sequence[str] | None = ("sendok.lumba22",)) -> DataFrame:
    """Feed posts in a custom date range, platform list and account list."""
    return _filtered(spark, tables_dir, "custom", start, end, platforms, accounts).select(
        "post_key", "date_day", "platform", "username")


def comments_of_filtered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of the posts kept by the 'Last 30 Days' filter."""
    t = Tables(spark, tables_dir)
    kept = r.filter_posts(t.stored_feed, r.date_window(t.stored_feed, "last_30_days"))
    return r.for_posts(t.comments, kept).select("comment_key", "post_key", "created_at", "sentiment_label")


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals and the blended engagement rate."""
    return r.kpis(Tables(spark, tables_dir).feed)


def metric_trend(spark: SparkSession, tables_dir: str, metric: str = "like_count") -> DataFrame:
    """Daily trend per platform of a metric with the day's top post."""
    return r.metric_trend(Tables(spark, tables_dir).feed, metric)


def platform_split(spark: SparkSession, tables_dir: str, metric: str = "engagement_rate") -> DataFrame:
    """Split of a metric across platforms."""
    return r.platform_split(Tables(spark, tables_dir).feed, metric)


def engagement_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter points of likes against engagement rate."""
    return r.engagement_points(Tables(spark, tables_dir).feed)


def scored_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment facts that carry a sentiment label."""
    return r.scored_comments(Tables(spark, tables_dir).comments)


def sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall scored count and label shares over feed posts."""
    return r.sentiment_totals(Tables(spark, tables_dir).feed_summary)


def sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily label counts over feed posts."""
    return r.sentiment_trend(Tables(spark, tables_dir).feed_summary)


def platform_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean comment score per platform with its band."""
    return r.platform_sentiment(Tables(spark, tables_dir).feed_scored)


def post_dominant_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent daily dominant label per feed post."""
    return r.post_dominant_sentiment(Tables(spark, tables_dir).feed_summary)


def post_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and scored counts per feed post."""
    return r.post_sentiment_totals(Tables(spark, tables_dir).feed_summary)


def sentiment_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, the feed post with the most comments of that label."""
    t = Tables(spark, tables_dir)
    return r.sentiment_leaders(r.post_sentiment_totals(t.feed_summary), t.feed)


def _top_posts(spark: SparkSession, tables_dir: str, by: str, k: int) -> DataFrame:
    t = Tables(spark, tables_dir)
    return r.top_posts(t.stored_feed, t.comments, by, k)


def top_posts_by_likes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most liked feed posts, ranked."""
    return _top_posts(spark, tables_dir, "like_count", k)


def top_posts_by_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed feed posts, ranked (posts without views left out)."""
    return _top_posts(spark, tables_dir, "view_count", k)


def account_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: posts, likes, mean rate and comment sentiment mix."""
    t = Tables(spark, tables_dir)
    return r.account_engagement_summary(t.feed, r.post_sentiment_totals(t.feed_summary))


def commenter_leaderboard(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per posting account, its most active commenters."""
    t = Tables(spark, tables_dir)
    return r.commenter_leaderboard(t.comments, t.posts, t.users, k)


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment sentiment mix per platform and comment language."""
    from engagekit.operators import marts
    t = Tables(spark, tables_dir)
    return marts.sentiment_by_language(t.tt_comments, t.ig_comments, t.cache)


def engagement_by_posting_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed posts and mean engagement rate per platform and hour of posting."""
    from engagekit.functions.columns import surrogate_key
    from engagekit.operators import marts
    t = Tables(spark, tables_dir)
    times = marts.latest_posts(t.tt_posts, t.ig_posts).select(
        surrogate_key("platform", "post_id").alias("post_key"), "created_at")
    return r.engagement_by_posting_hour(t.feed, times)


def hashtag_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, likes and mean engagement rate per caption hashtag."""
    return r.hashtag_performance(Tables(spark, tables_dir).feed)


def commenter_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commenter: volume, sentiment shares and the account they comment on most."""
    t = Tables(spark, tables_dir)
    return r.commenter_sentiment_profile(t.comments, t.posts, t.users)


def post_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: mean comment sentiment on its first comment day against later days."""
    return r.post_sentiment_shift(Tables(spark, tables_dir).comments)


def platform_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts published, comments written and distinct commenters per platform and day."""
    t = Tables(spark, tables_dir)
    return r.platform_daily_activity(t.posts, t.comments)


def audience_overlap(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per account, the k others whose commenters overlap most with its own."""
    t = Tables(spark, tables_dir)
    return audience.audience_overlap(t.unscored_comments, t.posts, k)


def commenter_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, how many of the commenters won in a month come back in later months."""
    t = Tables(spark, tables_dir)
    return audience.commenter_retention(t.unscored_comments, t.posts)
