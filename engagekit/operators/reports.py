"""Report panels over the gold tables: feed, filters, engagement and sentiment.

Each panel is a function from DataFrames to a small DataFrame. Rankings and
per-group winners are computed with aggregates (``min_by`` / ``max_by``) or
global top-k, never by collecting groups; one-row parameters (date bounds,
ranking winners) are attached as broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import (preview_always_ellipsis, preview_if_longer, preview_one_line,
                                         ratio)
from engagekit.operators.marts import comment_sentiment_summary

LABELS = ("positive", "neutral", "negative")
COUNTER_METRICS = ("like_count", "view_count", "comment_count")
RATE_METRIC = "engagement_rate"


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


# --- feed and filters ----------------------------------------------------

def post_feed(posts: DataFrame, dates: DataFrame, users: DataFrame) -> DataFrame:
    """Posts joined to their creation day in the calendar and their author.

    ``users`` needs no more than the posts' authors. The calendar is bounded by
    its date range, so it is broadcast; the users are left to the planner."""
    cal = F.broadcast(dates.select("date_day"))
    with_day = posts.join(cal, posts["created_date_key"] == cal["date_day"], "inner")
    authors = users.select("user_key", "username", "author_followers")
    joined = with_day.join(authors, with_day["author_user_key"] == authors["user_key"], "inner")
    return joined.select(
        "post_key", "date_day", "platform", "username", "author_followers", "native_post_id", "post_url",
        "post_description", "cover_image_url", "view_count", "like_count", "comment_count", "share_count")


def engagement_rate() -> F.Column:
    """TikTok: (likes + comments + shares) / views * 100; other platforms:
    (likes + comments) / followers * 100; 0.0 unless the denominator is > 0."""
    tiktok = (_z("like_count") + _z("comment_count") + _z("share_count")) / _z("view_count") * 100.0
    other = (_z("like_count") + _z("comment_count")) / _z("author_followers") * 100.0
    return (F.when(F.col("platform") == "tiktok", F.when(_z("view_count") > 0, tiktok).otherwise(0.0))
            .otherwise(F.when(_z("author_followers") > 0, other).otherwise(0.0))).cast("double")


def with_engagement_rate(feed: DataFrame) -> DataFrame:
    return feed.withColumn(RATE_METRIC, engagement_rate())


def post_engagement_rates(feed: DataFrame) -> DataFrame:
    return with_engagement_rate(feed).select("post_key", "platform", RATE_METRIC)


def date_window(feed: DataFrame, preset: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row (lo, hi) of inclusive date bounds for a filter preset.

    ``all``: min..max of the feed; ``year_to_date``: 1 January of the newest
    post's year..newest; ``last_30_days``: newest - 30 days..newest (31
    dates); ``custom``: the given ``start``..``end``."""
    if preset == "custom":
        return feed.sparkSession.range(1).select(F.to_date(F.lit(start)).alias("lo"),
                                                 F.to_date(F.lit(end)).alias("hi"))
    bounds = feed.agg(F.min("date_day").alias("first"), F.max("date_day").alias("hi"))
    if preset == "all":
        lo = F.col("first")
    elif preset == "year_to_date":
        lo = F.trunc("hi", "year")
    elif preset == "last_30_days":
        lo = F.date_sub("hi", 30)
    else:
        raise ValueError(f"unknown date preset {preset!r}")
    return bounds.select(lo.alias("lo"), "hi")


def filter_posts(feed: DataFrame, window: DataFrame, platforms: Sequence[str] | None = None,
                 accounts: Sequence[str] | None = None) -> DataFrame:
    """Feed rows inside the window whose platform and username are listed.

    ``None`` means every non-NULL value; an empty list matches nothing. The
    one-row window is broadcast, so filtering adds no shuffle."""
    w = F.broadcast(window)
    kept = feed.join(w, (feed["date_day"] >= w["lo"]) & (feed["date_day"] <= w["hi"]), "inner").drop("lo", "hi")
    for column, values in (("platform", platforms), ("username", accounts)):
        if values is None:
            kept = kept.where(F.col(column).isNotNull())
        else:
            kept = kept.where(F.col(column).isin(list(values))) if values else kept.where(F.lit(False))
    return kept


def for_posts(rows: DataFrame, posts: DataFrame) -> DataFrame:
    """Rows (comments or summary rows) of the given posts only (a semi join,
    so repeated keys on the right never duplicate rows)."""
    return rows.join(posts.select("post_key"), "post_key", "left_semi")


def filter_options(feed: DataFrame) -> DataFrame:
    """Date bounds and the sorted distinct platforms and account handles."""
    return feed.agg(
        F.min("date_day").alias("min_date"), F.max("date_day").alias("max_date"),
        F.sort_array(F.collect_set("platform")).alias("platforms"),
        F.sort_array(F.collect_set("username")).alias("accounts"))


# --- engagement panels ---------------------------------------------------

def kpis(feed: DataFrame) -> DataFrame:
    """Totals and the blended rate: the unweighted mean of the TikTok ratio of
    sums (interactions per view) and the Instagram ratio of sums
    (interactions per follower, followers counted once per post); a side
    counts only when its denominator is positive."""
    tiktok = F.col("platform") == "tiktok"
    insta = F.col("platform") == "instagram"
    sums = feed.agg(
        F.coalesce(F.sum(_z("view_count")), F.lit(0)).alias("total_views"),
        F.coalesce(F.sum(_z("like_count")), F.lit(0)).alias("total_likes"),
        F.coalesce(F.sum(_z("comment_count")), F.lit(0)).alias("total_comments"),
        F.count(F.lit(1)).alias("post_count"),
        F.sum(F.when(tiktok, _z("like_count") + _z("comment_count") + _z("share_count"))).alias("_tt_num"),
        F.sum(F.when(tiktok, _z("view_count"))).alias("_tt_den"),
        F.sum(F.when(insta, _z("like_count") + _z("comment_count"))).alias("_ig_num"),
        F.sum(F.when(insta, _z("author_followers"))).alias("_ig_den"))
    tt = F.when(F.col("_tt_den") > 0, F.col("_tt_num") / F.col("_tt_den") * 100.0)
    ig = F.when(F.col("_ig_den") > 0, F.col("_ig_num") / F.col("_ig_den") * 100.0)
    parts = F.when(tt.isNotNull(), 1).otherwise(0) + F.when(ig.isNotNull(), 1).otherwise(0)
    blended = F.when(parts > 0, (F.coalesce(tt, F.lit(0.0)) + F.coalesce(ig, F.lit(0.0))) / parts).otherwise(0.0)
    return sums.select("total_views", "total_likes", "total_comments", "post_count",
                       blended.cast("double").alias("blended_engagement_rate"))


def _metric(feed: DataFrame, metric: str) -> tuple[DataFrame, F.Column]:
    if metric == RATE_METRIC:
        return with_engagement_rate(feed), F.col(RATE_METRIC)
    if metric not in COUNTER_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return feed, F.col(metric)


def metric_trend(feed: DataFrame, metric: str = "like_count") -> DataFrame:
    """Per day and platform: the metric summed over posts, post count, and the
    caption of the post with the largest metric (ties to the smallest key)."""
    df, m = _metric(feed, metric)
    top = F.min_by(F.struct(F.col("post_description").alias("text"), m.alias("m")),
                   F.struct(m.isNull(), -m, F.col("post_key")))
    agg = df.groupBy("date_day", "platform").agg(
        F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias("metric_value"),
        F.count(F.lit(1)).alias("post_count"),
        top.alias("_top"))
    top_post = F.when(F.col("_top.m").isNull(), F.lit("—")).otherwise(preview_always_ellipsis("_top.text", 60))
    return agg.select("date_day", "platform", "metric_value", "post_count", top_post.alias("top_post"))


def platform_split(feed: DataFrame, metric: str = RATE_METRIC) -> DataFrame:
    """Per platform: mean rate or summed counter, its share of the platform
    total, and the overall figure (mean of platform means for the rate,
    total for counters)."""
    df, m = _metric(feed, metric)
    if metric == RATE_METRIC:
        per = df.groupBy("platform").agg(F.avg(m).alias("metric_value"))
        overall = F.avg("metric_value").over(Window.partitionBy())
    else:
        per = df.groupBy("platform").agg(F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias("metric_value"))
        overall = F.sum("metric_value").over(Window.partitionBy())
    total = F.sum("metric_value").over(Window.partitionBy())
    # ``per`` has one row per platform, so the global window is tiny.
    return per.select("platform", "metric_value",
                      F.try_divide(F.col("metric_value") * 100.0, total).alias("share_pct"),
                      overall.cast("double").alias("overall_value"))


def engagement_points(feed: DataFrame) -> DataFrame:
    """Scatter points: likes against rate, with a caption preview and a bubble
    size from comments (at least 1)."""
    df = with_engagement_rate(feed)
    return df.select(
        "post_key", "like_count", RATE_METRIC, "platform", "username",
        preview_if_longer("post_description", 72).alias("preview"),
        F.when(F.col("comment_count") > 0, F.col("comment_count")).otherwise(F.lit(1)).cast("bigint")
        .alias("bubble_size"))


# --- sentiment panels ----------------------------------------------------

def scored_comments(fct_comments: DataFrame) -> DataFrame:
    """Comment facts that carry a sentiment label, with the panel fields."""
    return fct_comments.where(F.col("sentiment_label").isNotNull()).select(
        "comment_key", "post_key", "platform", "comment_text", "created_at",
        F.col("like_count").alias("comment_like_count"), "commenter_username", "sentiment_score",
        "sentiment_label", "sentiment_strength")


def sentiment_totals(summary: DataFrame) -> DataFrame:
    """Overall scored count and label shares (0.0 when nothing is scored)."""
    sums = summary.agg(
        F.coalesce(F.sum("scored_comments"), F.lit(0)).cast("bigint").alias("scored"),
        *[F.coalesce(F.sum(f"{lab}_count"), F.lit(0)).cast("bigint").alias(lab) for lab in LABELS])
    pct = [F.coalesce(ratio(F.col(lab) * 100, "scored"), F.lit(0.0)).alias(f"{lab}_pct") for lab in LABELS]
    return sums.select("scored", *LABELS, *pct)


def sentiment_trend(summary: DataFrame) -> DataFrame:
    """Label counts per comment day; days without comments are not filled."""
    return (summary.where(F.col("comment_date").isNotNull()).groupBy("comment_date")
            .agg(*[F.sum(f"{lab}_count").cast("bigint").alias(lab) for lab in LABELS]))


def platform_sentiment(scored: DataFrame) -> DataFrame:
    """Mean score per platform (3 places, half to even) and its band, taken
    from the unrounded mean."""
    per = scored.groupBy("platform").agg(F.avg("sentiment_score").alias("_mean"))
    m = F.col("_mean")
    band = F.when(m > 0.2, "positive").when(m < -0.2, "negative").otherwise("neutral")
    return per.select("platform", F.bround(m, 3).alias("avg_sentiment_score"), band.alias("band"))


def post_dominant_sentiment(summary: DataFrame) -> DataFrame:
    """The most frequent daily dominant label per post; ties go to the
    alphabetically first label."""
    return summary.groupBy("post_key").agg(
        F.mode("dominant_sentiment", deterministic=True).alias("dominant_sentiment"))


def post_sentiment_totals(summary: DataFrame) -> DataFrame:
    """Label and scored counts per post over all its comment days."""
    return summary.groupBy("post_key").agg(
        *[F.sum(f"{lab}_count").cast("bigint").alias(lab) for lab in LABELS],
        F.sum("scored_comments").cast("bigint").alias("scored"))


def sentiment_leaders(totals: DataFrame, feed: DataFrame) -> DataFrame:
    """Per label, the post with the most comments of that label (ties to the
    smallest post key; no row when the top count is 0), with its share of the
    post's scored comments and its details."""
    long = totals.select(
        "post_key", "scored",
        F.explode(F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("n")) for lab in LABELS]))
        .alias("e")).select("post_key", "scored", "e.label", F.col("e.n").alias("label_count"))
    winners = (long.where(F.col("label_count") > 0).groupBy("label")
               .agg(F.min_by(F.struct("post_key", "label_count", "scored"),
                             F.struct(-F.col("label_count"), F.col("post_key"))).alias("w"))
               .select("label", "w.post_key", "w.label_count", "w.scored"))
    details = feed.select("post_key", "platform", "post_url", "cover_image_url", "post_description")
    # At most one winner per label: a proven three-row broadcast.
    joined = details.join(F.broadcast(winners), "post_key", "inner")
    return joined.select(
        "label", "post_key", F.col("label_count").cast("bigint").alias("label_count"),
        ratio(F.col("label_count") * 100, "scored").alias("label_pct"),
        "platform", "post_url", "cover_image_url",
        preview_one_line("post_description", 150).alias("preview"))


def top_posts(feed: DataFrame, fct_comments: DataFrame, by: str = "like_count", k: int = 10) -> DataFrame:
    """The ``k`` posts with the largest ``by`` (NULLs left out, ties to the
    smallest post key), ranked, with dominant sentiment and a caption preview.

    Comments are cut to the ``k`` winners with a broadcast semi join before
    their daily summary and dominant label are computed, so only the
    winners' comments are aggregated."""
    top = (feed.where(F.col(by).isNotNull())
           .orderBy(F.col(by).desc(), F.col("post_key").asc()).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(by).desc(), F.col("post_key"))))
    winners = F.broadcast(ranked.select("post_key"))
    their_comments = fct_comments.join(winners, "post_key", "left_semi")
    labels = post_dominant_sentiment(comment_sentiment_summary(their_comments))
    joined = ranked.join(labels, "post_key", "left")
    return joined.select(
        F.col("rank").cast("int").alias("rank"), "post_key", "platform", "username", "like_count",
        _z("comment_count").cast("bigint").alias("comment_count"), "view_count",
        F.coalesce(F.col("dominant_sentiment"), F.lit("unscored")).alias("dominant_sentiment"),
        preview_one_line("post_description", 200).alias("preview")).orderBy("rank")


def account_engagement_summary(feed: DataFrame, post_totals: DataFrame) -> DataFrame:
    """Per (platform, account): posts, likes, mean rate and the sentiment mix
    of the comments on its posts."""
    df = with_engagement_rate(feed).where(F.col("username").isNotNull())
    joined = df.join(post_totals, "post_key", "left")
    agg = joined.groupBy("platform", "username").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(_z("like_count")), F.lit(0)).cast("bigint").alias("total_likes"),
        F.avg(RATE_METRIC).alias("mean_engagement_rate"),
        F.coalesce(F.sum("scored"), F.lit(0)).cast("bigint").alias("scored_comments"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint").alias("positive_comments"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative_comments"))
    return agg.withColumn("positive_share", ratio("positive_comments", "scored_comments"))


def commenter_leaderboard(fct_comments: DataFrame, fct_posts: DataFrame, users: DataFrame,
                          k: int = 5) -> DataFrame:
    """Per posting account, its ``k`` most active commenters on its posts.

    Comments are first counted per (post, commenter), so a viral post's
    comments shrink to one row per commenter before the join with posts."""
    per_post = (fct_comments.where(F.col("commenter_id").isNotNull())
                .groupBy("post_key", "commenter_user_key").agg(F.count(F.lit(1)).alias("n")))
    authored = per_post.join(fct_posts.select("post_key", "author_user_key"), "post_key", "inner")
    counts = (authored.where(F.col("commenter_user_key") != F.col("author_user_key"))
              .groupBy("author_user_key", "commenter_user_key").agg(F.sum("n").cast("bigint").alias("comments")))
    w = Window.partitionBy("author_user_key").orderBy(F.col("comments").desc(), F.col("commenter_user_key"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = users.select(F.col("user_key").alias("commenter_user_key"), F.col("username").alias("commenter_username"))
    return top.join(names, "commenter_user_key", "left").select(
        "author_user_key", F.col("rank").cast("int").alias("rank"), "commenter_user_key", "commenter_username",
        "comments")


def engagement_by_posting_hour(feed: DataFrame, post_times: DataFrame) -> DataFrame:
    """Per platform and hour of day (UTC) a post was created: feed posts and
    their mean engagement rate. ``post_times`` carries post_key and created_at."""
    df = with_engagement_rate(feed).join(post_times.select("post_key", "created_at"), "post_key", "inner")
    return (df.where(F.col("created_at").isNotNull())
            .groupBy("platform", F.hour("created_at").alias("posting_hour"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(RATE_METRIC).alias("mean_engagement_rate")))


# A hashtag: '#' followed by word characters (letters, digits, underscore).
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def hashtag_performance(feed: DataFrame) -> DataFrame:
    """Per lower-cased hashtag in feed captions: posts using it (each post
    once), their total likes and mean engagement rate. The aggregate is
    partial, so a tag on most posts collapses per task before the shuffle."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("post_description", F.lit(HASHTAG_PATTERN), 1),
                                        lambda t: F.lower(t)))
    df = with_engagement_rate(feed).select("like_count", RATE_METRIC, F.explode(tags).alias("hashtag"))
    return df.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(_z("like_count")), F.lit(0)).cast("bigint").alias("total_likes"),
        F.avg(RATE_METRIC).alias("mean_engagement_rate"))


def commenter_sentiment_profile(fct_comments: DataFrame, fct_posts: DataFrame, users: DataFrame) -> DataFrame:
    """Per commenter (non-NULL commenter id): comments written, how many are
    scored, the positive and negative shares of the scored ones, and the
    account they comment on most (ties to the smallest account key).

    Everything is a partial aggregate: comments are first counted per
    (commenter, post), so a very active commenter shrinks to one row per post
    before the join with posts."""
    label = F.col("sentiment_label")
    comments = fct_comments.where(F.col("commenter_id").isNotNull())
    per_post = comments.groupBy("platform", "commenter_user_key", "post_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(label.isNotNull()).alias("scored"),
        F.count_if(label == "positive").alias("positive"), F.count_if(label == "negative").alias("negative"))
    authored = per_post.join(fct_posts.select("post_key", "author_user_key"), "post_key", "left")
    per_account = authored.groupBy("platform", "commenter_user_key", "author_user_key").agg(
        F.sum("n").alias("n"), F.sum("scored").alias("scored"), F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"))
    top = F.min_by("author_user_key", F.struct(F.col("author_user_key").isNull(), -F.col("n"),
                                                 F.col("author_user_key")))
    profile = per_account.groupBy("platform", "commenter_user_key").agg(
        F.sum("n").cast("bigint").alias("comments"), F.sum("scored").cast("bigint").alias("scored_comments"),
        F.sum("positive").alias("_pos"), F.sum("negative").alias("_neg"), top.alias("top_account_key"))
    names = users.select(F.col("user_key").alias("commenter_user_key"), F.col("username").alias("commenter_username"))
    return profile.join(names, "commenter_user_key", "left").select(
        "platform", "commenter_user_key", "commenter_username", "comments", "scored_comments",
        ratio("_pos", "scored_comments").alias("positive_share"),
        ratio("_neg", "scored_comments").alias("negative_share"), "top_account_key")


def post_sentiment_shift(fct_comments: DataFrame) -> DataFrame:
    """Per post with scored comments on at least two days: the mean score on
    its first scored comment day, the mean over all later days, and the shift
    between them (later minus first), with the scored counts behind each.

    Scores are summed per (post, day) first, a partial aggregate, so the
    per-post window only sees one row per comment day."""
    scored = fct_comments.where(F.col("sentiment_label").isNotNull() & F.col("created_at").isNotNull())
    daily = scored.groupBy("post_key", F.to_date("created_at").alias("day")).agg(
        F.sum("sentiment_score").alias("s"), F.count(F.lit(1)).alias("n"))
    first_day = F.min("day").over(Window.partitionBy("post_key"))
    marked = daily.withColumn("_first", F.col("day") == first_day)
    per_post = marked.groupBy("post_key").agg(
        F.min("day").alias("first_day"),
        F.sum(F.when(F.col("_first"), F.col("s"))).alias("_fs"),
        F.sum(F.when(F.col("_first"), F.col("n"))).alias("first_day_scored"),
        F.sum(F.when(~F.col("_first"), F.col("s"))).alias("_ls"),
        F.sum(F.when(~F.col("_first"), F.col("n"))).alias("later_scored"))
    first_mean = F.col("_fs") / F.col("first_day_scored")
    later_mean = F.col("_ls") / F.col("later_scored")
    return per_post.where(F.col("later_scored") > 0).select(
        "post_key", "first_day", first_mean.alias("first_day_mean"), F.col("first_day_scored").cast("bigint"),
        later_mean.alias("later_mean"), F.col("later_scored").cast("bigint"),
        (later_mean - first_mean).alias("shift"))


def platform_daily_activity(fct_posts: DataFrame, fct_comments: DataFrame) -> DataFrame:
    """Per platform and calendar day: posts published, comments written and
    distinct commenters (by commenter id) that day; days with only posts or
    only comments appear too, with zeros."""
    posts = (fct_posts.where(F.col("created_date_key").isNotNull())
             .groupBy("platform", F.col("created_date_key").alias("day"))
             .agg(F.count(F.lit(1)).alias("posts")))
    comments = (fct_comments.where(F.col("created_at").isNotNull())
                .groupBy("platform", F.to_date("created_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("comments"),
                     F.count_distinct("commenter_id").alias("distinct_commenters")))
    joined = posts.join(comments, ["platform", "day"], "full_outer")
    return joined.select("platform", "day",
                         F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
                         F.coalesce(F.col("comments"), F.lit(0)).cast("bigint").alias("comments"),
                         F.coalesce(F.col("distinct_commenters"), F.lit(0)).cast("bigint").alias("distinct_commenters"))
