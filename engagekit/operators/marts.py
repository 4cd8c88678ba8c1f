"""Gold star schema: post and comment facts, daily sentiment summary, users and dates.

Facts keep the latest delivered version of each post or comment (counters
therefore reflect the newest scrape). Surrogate keys are MD5 hashes of
``platform-native_id``; they are unique within a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import pct_2dp, surrogate_key
from engagekit.operators.dedupe import keep_first

DEFAULT_CALENDAR_START = "2024-01-01"
DEFAULT_CALENDAR_END = "2030-12-31"

POST_FACT_COLUMNS = [
    "post_key", "author_user_key", "created_date_key", "native_post_id", "platform", "post_url",
    "post_description", "cover_image_url", "view_count", "like_count", "comment_count", "share_count",
    "favorite_count", "event_id", "ingested_at",
]


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def latest_posts(tt_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """Latest version of every post of both platforms (ties: more likes, then
    the smaller event id), with its staging columns."""
    shared = ["event_id", "post_id", "user_id", "platform", "post_url", "post_description",
              "created_at", "like_count", "comment_count", "ingested_at"]
    tt = tt_posts.select(*shared, _null("string").alias("cover_image_url"), "view_count", "share_count",
                         "favorite_count", "language")
    ig = ig_posts.select(*shared, "cover_image_url", _null("bigint").alias("view_count"),
                         _null("bigint").alias("share_count"), _null("bigint").alias("favorite_count"),
                         _null("string").alias("language"))
    return keep_first(
        tt.unionByName(ig), ["platform", "post_id"],
        [F.col("ingested_at").desc_nulls_last(), F.col("like_count").desc_nulls_last(),
         F.col("event_id").asc_nulls_last()])


def fct_social_posts(tt_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """Post fact over both platforms, one row per (platform, native post id)."""
    latest = latest_posts(tt_posts, ig_posts)
    return latest.select(
        surrogate_key("platform", "post_id").alias("post_key"),
        surrogate_key("platform", "user_id").alias("author_user_key"),
        F.to_date("created_at").alias("created_date_key"),
        F.col("post_id").alias("native_post_id"),
        "platform", "post_url", "post_description", "cover_image_url", "view_count", "like_count",
        "comment_count", "share_count", "favorite_count", "event_id", "ingested_at",
    )


def conform_comments(tt_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    """Both platforms' comment views in one shape. TikTok has no parent,
    pinned or liked-by-owner values in the fact (its reply id stays in staging);
    Instagram comments carry no language."""
    cols = ["comment_id", "post_id", "user_id", "author_username", "comment_text", "created_at",
            "comment_like_count", "reply_count"]
    tt = tt_comments.select(
        F.lit("tiktok").alias("platform"), *cols, _null("string").alias("parent_comment_id"),
        _null("boolean").alias("is_pinned"), _null("boolean").alias("is_liked_by_post_owner"), "language",
        "ingested_at")
    ig = ig_comments.select(
        F.lit("instagram").alias("platform"), *cols, "parent_comment_id", "is_pinned",
        "is_liked_by_post_owner", _null("string").alias("language"), "ingested_at")
    return tt.unionByName(ig).withColumn("comment_key", surrogate_key("platform", "comment_id"))


def latest_comments(tt_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    """Latest version of every comment, one row per comment key."""
    return keep_first(
        conform_comments(tt_comments, ig_comments), ["comment_key"],
        [F.col("ingested_at").desc_nulls_last(), F.col("comment_like_count").desc_nulls_last(),
         F.col("comment_text").asc_nulls_last()])


def fct_social_comments(tt_comments: DataFrame, ig_comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Comment fact with its cached sentiment; unscored comments are kept with NULLs."""
    latest = latest_comments(tt_comments, ig_comments)
    cached = scores.select("comment_key", "sentiment_score", "sentiment_label", "sentiment_strength",
                           F.col("scored_at").alias("sentiment_scored_at"))
    joined = latest.join(cached, "comment_key", "left")
    return joined.select(
        "comment_key",
        surrogate_key("platform", "post_id").alias("post_key"),
        surrogate_key("platform", "user_id").alias("commenter_user_key"),
        "platform",
        F.col("comment_id").alias("native_comment_id"),
        F.col("post_id").alias("native_post_id"),
        F.col("user_id").alias("commenter_id"),
        F.col("author_username").alias("commenter_username"),
        "comment_text", "created_at",
        F.col("comment_like_count").alias("like_count"),
        "reply_count", "parent_comment_id", "is_pinned", "is_liked_by_post_owner",
        "sentiment_score", "sentiment_label", "sentiment_strength", "sentiment_scored_at", "ingested_at",
    )


def sentiment_by_language(tt_comments: DataFrame, ig_comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Sentiment mix of the latest version of every comment per platform and
    comment language ('unknown' when the platform gives none), from the
    cached scores: comments, scored comments, label counts and mean score."""
    latest = latest_comments(tt_comments, ig_comments).select(
        "comment_key", "platform", F.coalesce(F.col("language"), F.lit("unknown")).alias("language"))
    joined = latest.join(scores.select("comment_key", "sentiment_score", "sentiment_label"), "comment_key", "left")
    label = F.col("sentiment_label")
    return joined.groupBy("platform", "language").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(label.isNotNull()).alias("scored_comments"),
        F.count_if(label == "positive").alias("positive_count"),
        F.count_if(label == "neutral").alias("neutral_count"),
        F.count_if(label == "negative").alias("negative_count"),
        F.round(F.avg(F.when(label.isNotNull(), F.col("sentiment_score"))), 4).alias("avg_sentiment_score"))


def comment_sentiment_summary(fct_comments: DataFrame) -> DataFrame:
    """Daily sentiment summary per (post, platform, comment day).

    One grouped aggregate; Spark computes it partially on the map side, so a
    viral post's comments collapse to one partial row per task before the
    shuffle."""
    label = F.col("sentiment_label")
    strength = F.col("sentiment_strength")
    scored = label.isNotNull()
    likes0 = F.coalesce(F.col("like_count"), F.lit(0))
    agg = (fct_comments.withColumn("comment_date", F.to_date("created_at"))
           .groupBy("post_key", "platform", "comment_date")
           .agg(F.count(F.lit(1)).alias("total_comments"),
                F.count_if(scored).alias("scored_comments"),
                F.count_if(label == "positive").alias("positive_count"),
                F.count_if(label == "neutral").alias("neutral_count"),
                F.count_if(label == "negative").alias("negative_count"),
                F.avg(F.when(scored, F.col("sentiment_score"))).alias("_avg"),
                F.sum(F.when(scored, F.col("sentiment_score") * likes0)).alias("_wnum"),
                F.sum(likes0).alias("_wden"),
                F.count_if(strength == "strong").alias("strong_sentiment_count"),
                F.count_if(strength == "moderate").alias("moderate_sentiment_count"),
                F.count_if(strength == "weak").alias("weak_sentiment_count"),
                F.sum("like_count").alias("total_comment_likes"),
                F.sum("reply_count").alias("total_replies")))
    pos, neu, neg = F.col("positive_count"), F.col("neutral_count"), F.col("negative_count")
    dominant = (F.when(F.col("scored_comments") == 0, "unscored")
                .when((pos >= neu) & (pos >= neg), "positive")
                .when((neg > pos) & (neg > neu), "negative")
                .otherwise("neutral"))
    return agg.select(
        "post_key", "platform", "comment_date", "total_comments", "scored_comments",
        (F.col("total_comments") - F.col("scored_comments")).alias("pending_score_count"),
        "positive_count", "neutral_count", "negative_count",
        pct_2dp("positive_count", "scored_comments").alias("positive_pct"),
        pct_2dp("neutral_count", "scored_comments").alias("neutral_pct"),
        pct_2dp("negative_count", "scored_comments").alias("negative_pct"),
        F.round("_avg", 4).alias("avg_sentiment_score"),
        F.round(F.try_divide(F.col("_wnum"), F.col("_wden").cast("double")), 4)
        .alias("like_weighted_sentiment_score"),
        "strong_sentiment_count", "moderate_sentiment_count", "weak_sentiment_count",
        "total_comment_likes", "total_replies",
        dominant.alias("dominant_sentiment"),
    )


def _sightings(df: DataFrame, platform: str, name: str, followers: str | None = None,
               total_posts: str | None = None, verified: str | None = None) -> DataFrame:
    return df.select(
        F.lit(platform).alias("platform"), F.col("user_id").alias("native_user_id"), F.col(name).alias("username"),
        (F.col(followers) if followers else _null("bigint")).alias("followers"),
        (F.col(total_posts) if total_posts else _null("bigint")).alias("total_posts"),
        (F.col(verified) if verified else _null("boolean")).alias("verified"),
        "ingested_at")


def author_sightings(tt_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """Every appearance of a user as post author, both platforms."""
    return (_sightings(tt_posts, "tiktok", "username", "author_followers", "author_total_videos")
            .unionByName(_sightings(ig_posts, "instagram", "author_username", "author_followers",
                                    "author_total_posts", "author_is_verified")))


def commenter_sightings(tt_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    """Every appearance of a user as commenter, both platforms; comments never tell followers."""
    return (_sightings(tt_comments, "tiktok", "author_username")
            .unionByName(_sightings(ig_comments, "instagram", "author_username", verified="author_is_verified")))


def user_sightings(tt_posts: DataFrame, tt_comments: DataFrame, ig_posts: DataFrame,
                   ig_comments: DataFrame) -> DataFrame:
    """Every appearance of a user as post author or commenter, both platforms."""
    return author_sightings(tt_posts, ig_posts).unionByName(commenter_sightings(tt_comments, ig_comments))


def _best_sightings(sightings: DataFrame) -> DataFrame:
    best = keep_first(
        sightings, ["platform", "native_user_id"],
        [F.col("followers").isNotNull().desc(), F.col("total_posts").isNotNull().desc(),
         F.col("verified").isNotNull().desc(), F.col("ingested_at").desc_nulls_last(),
         F.col("username").asc_nulls_last(), F.col("followers").desc_nulls_last()])
    return best.select(
        surrogate_key("platform", "native_user_id").alias("user_key"),
        "native_user_id", "username", "platform",
        F.col("followers").alias("author_followers"),
        F.col("total_posts").alias("author_total_posts"),
        F.col("verified").alias("author_is_verified"),
        F.col("ingested_at").alias("last_seen_at"),
    )


def dim_users(tt_posts: DataFrame, tt_comments: DataFrame, ig_posts: DataFrame,
              ig_comments: DataFrame) -> DataFrame:
    """One row per (platform, native user id): the most complete sighting,
    preferring known followers, then known post total, then known verified
    flag, then the newest."""
    return _best_sightings(user_sightings(tt_posts, tt_comments, ig_posts, ig_comments))


def post_authors(tt_posts: DataFrame, tt_comments: DataFrame, ig_posts: DataFrame,
                 ig_comments: DataFrame) -> DataFrame:
    """The rows of :func:`dim_users` that belong to post authors.

    A sighting with known followers always wins and comments never tell them,
    so comments, by far the larger part, are read only when some author's posts
    don't tell followers either (looked up when this is called)."""
    sightings = author_sightings(tt_posts, ig_posts)
    unclear = (sightings.groupBy("platform", "native_user_id").agg(F.max("followers").alias("followers"))
               .where(F.col("followers").isNull()))
    if not unclear.isEmpty():
        c, u = commenter_sightings(tt_comments, ig_comments).alias("c"), unclear.alias("u")
        same = (F.col("c.platform") == F.col("u.platform")) & F.col("c.native_user_id").eqNullSafe(
            F.col("u.native_user_id"))
        sightings = sightings.unionByName(c.join(u, same, "left_semi"))
    return _best_sightings(sightings)


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR_START,
             end: str = DEFAULT_CALENDAR_END) -> DataFrame:
    """Calendar: one row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )
