"""Hand-built posts and comments with fixed scores, and the figures every
panel must show for them. All accounts, ids and texts are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from engagekit.plans import gold, reports
from engagekit.sources.tables import BRONZE_SCHEMA, SCORE_SCHEMA

LOADED = dt.datetime(2025, 3, 1, 2, 0, 0)
DAY = {"2024-03-01": 1709251200, "2024-03-02": 1709337600, "2024-04-01": 1711929600, "2023-12-31": 1703980800}


def key(platform, native):
    return hashlib.md5(f"{platform}-{native}".encode()).hexdigest()


def tiktok_post(pid, day, views, likes, comments, shares):
    return {"id": pid, "desc": f"caption {pid}", "createTime": DAY[day], "author": {"id": "ua"},
            "stats": {"playCount": views, "diggCount": likes, "commentCount": comments, "shareCount": shares}}


def insta_post(pid, day, likes, comments):
    return {"id": pid, "shortcode": f"S{pid}", "caption": f"caption {pid}", "date": DAY[day],
            "edge_media_preview_like": {"count": likes}, "comments": comments,
            "iphone_struct": {"owner": {"pk": "ub", "username": "acct_b"}},
            "user": {"username": "acct_b", "edge_followed_by": {"count": 500}}}


def tiktok_comment(cid, day, text, likes, replies):
    return {"cid": cid, "aweme_id": "t1", "text": text, "create_time": DAY[day] + 3600, "digg_count": likes,
            "reply_comment_total": replies, "reply_id": "0", "user": {"uid": "uc", "unique_id": "fan"}}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    bronze = [
        ("tiktok_post_t1", "tiktok", "acct_a", "post", tiktok_post("t1", "2024-03-01", 1000, 100, 10, 10)),
        ("tiktok_post_t2", "tiktok", "acct_a", "post", tiktok_post("t2", "2024-03-01", 0, 5, 0, 0)),
        ("ig_post_i1", "instagram", "acct_b", "post", insta_post("i1", "2024-03-02", 40, 10)),
        ("ig_post_i2", "instagram", "acct_b", "post", insta_post("i2", "2024-04-01", 20, 5)),
        ("ig_post_i3", "instagram", "acct_b", "post", insta_post("i3", "2023-12-31", 999, 9)),
        ("tiktok_comment_c1", "tiktok", "fan", "comment", tiktok_comment("c1", "2024-03-01", "any", 10, 1)),
        ("tiktok_comment_c2", "tiktok", "fan", "comment", tiktok_comment("c2", "2024-03-01", "any", 5, 0)),
        ("tiktok_comment_c3", "tiktok", "fan", "comment", tiktok_comment("c3", "2024-03-01", "   ", 5, 0)),
        ("tiktok_comment_c4", "tiktok", "fan", "comment", tiktok_comment("c4", "2024-03-02", "any", 0, 0)),
        ("tiktok_comment_c5", "tiktok", "fan", "comment", tiktok_comment("c5", "2024-03-02", "any", None, 2)),
        ("ig_comment_c6", "instagram", "fan", "comment",
         {"id": "c6", "text": None, "created_at": DAY["2024-03-02"] + 60, "edge_liked_by": {"count": 3},
          "iphone_struct": {"media_id": "i1", "user": {"id": "ud", "username": "fan2"}}}),
    ]
    spark.createDataFrame([(e, p, u, k, json.dumps(v), LOADED) for e, p, u, k, v in bronze], BRONZE_SCHEMA) \
        .write.parquet(f"{root}/raw_social_events.parquet")
    scores = [("c1", 0.8, "positive", "strong"), ("c2", -0.6, "negative", "strong"),
              ("c4", 0.2, "neutral", "moderate"), ("c5", -0.3, "negative", "moderate")]
    spark.createDataFrame([(key("tiktok", c), "tiktok", "any", None, LOADED, s, lab, st, LOADED)
                           for c, s, lab, st in scores], SCORE_SCHEMA).write.parquet(f"{root}/score_cache.parquet")
    return root


def test_summary(spark, tables):
    rows = {(r.post_key, str(r.comment_date)): r for r in gold.comment_sentiment_summary(spark, tables).collect()}
    a = rows[(key("tiktok", "t1"), "2024-03-01")]
    assert (a.total_comments, a.scored_comments, a.pending_score_count) == (3, 2, 1)
    assert (a.positive_pct, a.neutral_pct, a.negative_pct) == (50.0, 0.0, 50.0)
    assert a.avg_sentiment_score == pytest.approx(0.1) and a.like_weighted_sentiment_score == pytest.approx(0.25)
    assert (a.total_comment_likes, a.total_replies, a.dominant_sentiment) == (20, 1, "positive")
    b = rows[(key("tiktok", "t1"), "2024-03-02")]
    assert (b.neutral_count, b.negative_count, b.dominant_sentiment) == (1, 1, "neutral")
    assert b.like_weighted_sentiment_score is None and b.total_comment_likes == 0
    c = rows[(key("instagram", "i1"), "2024-03-02")]
    assert (c.total_comments, c.scored_comments, c.dominant_sentiment) == (1, 0, "unscored")
    assert c.positive_pct is None and c.total_replies is None


def test_engagement_panels(spark, tables):
    k = reports.kpis(spark, tables).first()
    assert (k.total_views, k.total_likes, k.total_comments, k.post_count) == (1000, 165, 25, 4)
    assert k.blended_engagement_rate == pytest.approx(10.0)
    rates = {r.post_key: r.engagement_rate for r in reports.post_engagement_rates(spark, tables).collect()}
    assert rates[key("tiktok", "t1")] == pytest.approx(12.0) and rates[key("tiktok", "t2")] == 0.0
    assert rates[key("instagram", "i1")] == pytest.approx(10.0) and key("instagram", "i3") not in rates
    trend = {(str(r.date_day), r.platform): r for r in reports.metric_trend(spark, tables, "engagement_rate").collect()}
    day = trend[("2024-03-01", "tiktok")]
    assert (day.metric_value, day.post_count, day.top_post) == (pytest.approx(12.0), 2, "caption t1…")
    split = {r.platform: r for r in reports.platform_split(spark, tables).collect()}
    assert split["tiktok"].metric_value == pytest.approx(6.0) and split["instagram"].metric_value == pytest.approx(7.5)
    assert split["tiktok"].overall_value == pytest.approx(6.75)
    last30 = {r.post_key for r in reports.filter_posts_last_30_days(spark, tables).collect()}
    assert last30 == {key("instagram", "i1"), key("instagram", "i2")}


def test_sentiment_panels(spark, tables):
    t = reports.sentiment_totals(spark, tables).first()
    assert (t.scored, t.positive_pct, t.neutral_pct, t.negative_pct) == (4, 25.0, 25.0, 50.0)
    ps = {r.platform: (r.avg_sentiment_score, r.band) for r in reports.platform_sentiment(spark, tables).collect()}
    assert ps == {"tiktok": (0.025, "neutral")}
    dom = {r.post_key: r.dominant_sentiment for r in reports.post_dominant_sentiment(spark, tables).collect()}
    assert dom == {key("tiktok", "t1"): "neutral", key("instagram", "i1"): "unscored"}
    by_likes = [r.post_key for r in sorted(reports.top_posts_by_likes(spark, tables).collect(), key=lambda r: r.rank)]
    assert by_likes == [key("tiktok", "t1"), key("instagram", "i1"), key("instagram", "i2"), key("tiktok", "t2")]
    by_views = [r.post_key for r in sorted(reports.top_posts_by_views(spark, tables).collect(), key=lambda r: r.rank)]
    assert by_views == [key("tiktok", "t1"), key("tiktok", "t2")]
    leaders = {r.label: (r.post_key, r.label_pct) for r in reports.sentiment_leaders(spark, tables).collect()}
    assert leaders == {"positive": (key("tiktok", "t1"), 25.0), "neutral": (key("tiktok", "t1"), 25.0),
                       "negative": (key("tiktok", "t1"), 50.0)}


def test_results_do_not_depend_on_partitioning_or_zone(spark, tables):
    base = sorted(gold.fct_social_comments(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        again = sorted(gold.fct_social_comments(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == again
