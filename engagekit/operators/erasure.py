"""Which stored events and scores belong to users who must be erased.

An event is a user's own if any of its deliveries names them as author: the writer of
a post or comment, or the person a profile describes. Comments by others under such a
post are not theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import json_string, parse_payload, surrogate_key, usable_id
from engagekit.operators.ingest import ID_PATHS

# Where a payload names its author; profiles are told by their own id.
AUTHOR_PATHS = {
    ("tiktok", "post"): "author.id",
    ("tiktok", "comment"): "user.uid",
    ("instagram", "post"): "iphone_struct.owner.pk",
    ("instagram", "comment"): "iphone_struct.user.id",
}
USERS_SCHEMA = "platform string, native_user_id string"


def with_author(events: DataFrame) -> DataFrame:
    """``events`` (bronze rows) with ``native_user_id``, the author's id as text, and ``v``, the parsed payload."""
    v = F.col("v")
    authors = {key: json_string(v, path) for key, path in AUTHOR_PATHS.items()}
    authors |= {key: F.coalesce(*[usable_id(v, path) for path in paths])
                for key, paths in ID_PATHS.items() if key[1] == "user"}
    author = F.coalesce(*[F.when((F.col("platform") == platform) & (F.col("entity_type") == kind), found)
                          for (platform, kind), found in authors.items()])
    return events.withColumn("v", parse_payload("raw_payload")).withColumn("native_user_id", author)


def events_of(events: DataFrame, users: DataFrame) -> DataFrame:
    """(event_id, comment_key) of every event of ``users``; ``comment_key`` is NULL for posts and profiles."""
    v = F.col("v")
    comment_id = F.when(F.col("platform") == "tiktok", json_string(v, "cid")).otherwise(json_string(v, "id"))
    return with_author(events).join(users, ["platform", "native_user_id"], "left_semi").select(
        "event_id", F.when(F.col("entity_type") == "comment", surrogate_key("platform", comment_id)).alias("comment_key")).distinct()


def without_events_of(events: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``events`` that aren't by ``users``."""
    return with_author(events).join(users, ["platform", "native_user_id"], "left_anti").select(events.columns)
