"""Typed staging views over the bronze event log, one per platform and entity.

Each view reads one slice of bronze (a filter on ``platform`` and
``entity_type``, which prunes partitions of a partitioned bronze and row
groups of a single file), parses the JSON payload once into a variant and
reads typed fields by path. Missing paths and JSON nulls give NULL, numeric
strings are accepted for counters, ids come out as strings, and epoch seconds
become UTC wall-clock timestamps. Repeated bronze rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_to_ntz, json_bool, json_long, json_string, parse_payload

TIKTOK_POST_URL = "https://www.tiktok.com/@"
TIKTOK_VIDEO_PATH = "/video/"
INSTAGRAM_POST_URL = "https://www.instagram.com/p/"


def bronze_slice(bronze: DataFrame, platform: str, entity_type: str) -> DataFrame:
    """Rows of one platform and entity type."""
    return bronze.where((F.col("platform") == platform) & (F.col("entity_type") == entity_type))


def _parsed(bronze: DataFrame, platform: str, entity_type: str) -> DataFrame:
    return bronze_slice(bronze, platform, entity_type).select(
        "event_id", "username", "platform", "ingested_at", parse_payload("raw_payload").alias("v"))


def stg_tiktok_posts(bronze: DataFrame) -> DataFrame:
    v = F.col("v")
    post_id = json_string(v, "id")
    return _parsed(bronze, "tiktok", "post").select(
        "event_id",
        post_id.alias("post_id"),
        json_string(v, "author.id").alias("user_id"),
        "username",
        "platform",
        F.concat(F.lit(TIKTOK_POST_URL), F.col("username"), F.lit(TIKTOK_VIDEO_PATH), post_id).alias("post_url"),
        json_string(v, "desc").alias("post_description"),
        epoch_to_ntz(json_long(v, "createTime")).alias("created_at"),
        json_string(v, "textLanguage").alias("language"),
        json_long(v, "stats.playCount").alias("view_count"),
        json_long(v, "stats.diggCount").alias("like_count"),
        json_long(v, "stats.commentCount").alias("comment_count"),
        json_long(v, "stats.shareCount").alias("share_count"),
        json_long(v, "stats.collectCount").alias("favorite_count"),
        json_long(v, "authorStats.followerCount").alias("author_followers"),
        json_long(v, "authorStats.videoCount").alias("author_total_videos"),
        "ingested_at",
    )


def stg_tiktok_comments(bronze: DataFrame) -> DataFrame:
    v = F.col("v")
    return _parsed(bronze, "tiktok", "comment").select(
        json_string(v, "cid").alias("comment_id"),
        json_string(v, "aweme_id").alias("post_id"),
        json_string(v, "user.uid").alias("user_id"),
        json_string(v, "user.unique_id").alias("author_username"),
        json_string(v, "text").alias("comment_text"),
        json_string(v, "comment_language").alias("language"),
        epoch_to_ntz(json_long(v, "create_time")).alias("created_at"),
        json_long(v, "digg_count").alias("comment_like_count"),
        json_long(v, "reply_comment_total").alias("reply_count"),
        json_string(v, "reply_id").alias("parent_reply_id"),
        "ingested_at",
    )


def stg_instagram_posts(bronze: DataFrame) -> DataFrame:
    v = F.col("v")
    return _parsed(bronze, "instagram", "post").select(
        "event_id",
        json_string(v, "id").alias("post_id"),
        json_string(v, "iphone_struct.owner.pk").alias("user_id"),
        "username",
        "platform",
        F.concat(F.lit(INSTAGRAM_POST_URL), json_string(v, "shortcode")).alias("post_url"),
        json_string(v, "caption").alias("post_description"),
        epoch_to_ntz(json_long(v, "date")).alias("created_at"),
        json_string(v, "__typename").alias("post_type"),
        json_long(v, "iphone_struct.media_type").alias("media_type_code"),
        json_string(v, "iphone_struct.product_type").alias("product_type"),
        json_long(v, "iphone_struct.carousel_media_count").alias("carousel_slide_count"),
        json_bool(v, "iphone_struct.is_paid_partnership").alias("is_paid_partnership"),
        json_long(v, "edge_media_preview_like.count").alias("like_count"),
        json_long(v, "comments").alias("comment_count"),
        json_string(v, "iphone_struct.owner.username").alias("author_username"),
        json_string(v, "user.full_name").alias("author_full_name"),
        json_bool(v, "user.is_verified").alias("author_is_verified"),
        json_bool(v, "user.is_private").alias("author_is_private"),
        json_long(v, "user.edge_followed_by.count").alias("author_followers"),
        json_long(v, "user.edge_follow.count").alias("author_following"),
        json_long(v, "user.edge_owner_to_timeline_media.count").alias("author_total_posts"),
        json_string(v, "display_url").alias("cover_image_url"),
        json_long(v, "iphone_struct.original_width").alias("image_width"),
        json_long(v, "iphone_struct.original_height").alias("image_height"),
        "ingested_at",
    )


def stg_instagram_comments(bronze: DataFrame) -> DataFrame:
    v = F.col("v")
    return _parsed(bronze, "instagram", "comment").select(
        json_string(v, "id").alias("comment_id"),
        json_string(v, "iphone_struct.media_id").alias("post_id"),
        json_string(v, "iphone_struct.user.id").alias("user_id"),
        json_string(v, "iphone_struct.user.username").alias("author_username"),
        json_string(v, "text").alias("comment_text"),
        epoch_to_ntz(json_long(v, "created_at")).alias("created_at"),
        json_long(v, "edge_liked_by.count").alias("comment_like_count"),
        json_long(v, "iphone_struct.child_comment_count").alias("reply_count"),
        json_long(v, "iphone_struct.type").alias("comment_type"),
        json_string(v, "iphone_struct.parent_comment_id").alias("parent_comment_id"),
        json_bool(v, "iphone_struct.is_pinned").alias("is_pinned"),
        json_bool(v, "iphone_struct.is_liked_by_media_owner").alias("is_liked_by_post_owner"),
        json_bool(v, "iphone_struct.is_ranked_comment").alias("is_ranked_comment"),
        json_bool(v, "iphone_struct.is_edited").alias("is_edited"),
        json_string(v, "iphone_struct.user.full_name").alias("author_full_name"),
        json_bool(v, "iphone_struct.user.is_verified").alias("author_is_verified"),
        json_bool(v, "iphone_struct.user.is_private").alias("author_is_private"),
        "ingested_at",
    )
