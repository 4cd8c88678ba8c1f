"""How a post's counters moved, over everything that was ever seen of it.

The event log keeps an event as it was first loaded. Repeated deliveries and later
fetches carry newer figures, so both are read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import json_long, parse_payload, usable_id

COUNTERS = {"view_count": "views_gained", "like_count": "likes_gained", "comment_count": "comments_gained"}


def post_sightings(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Counters of every post each time it was delivered to bronze or found in a fetch (see ``landing_items``)."""
    v = F.col("v")
    delivered = bronze.where((F.col("entity_type") == "post") & F.col("platform").isin("tiktok", "instagram")).select(
        "platform", F.col("ingested_at").alias("seen_at"), parse_payload("raw_payload").alias("v"))
    fetched = items.where(F.col("item_kind") == "post").select("platform", F.col("landed_at").alias("seen_at"), "v")
    on_tiktok = F.col("platform") == "tiktok"
    return delivered.unionByName(fetched).select(
        "platform", usable_id(v, "id").alias("post_id"), "seen_at",
        F.when(on_tiktok, json_long(v, "stats.playCount")).alias("view_count"),
        F.when(on_tiktok, json_long(v, "stats.diggCount")).otherwise(json_long(v, "edge_media_preview_like.count")).alias("like_count"),
        F.when(on_tiktok, json_long(v, "stats.commentCount")).otherwise(json_long(v, "comments")).alias("comment_count"),
    ).where(F.col("post_id").isNotNull())


def counter_history(sightings: DataFrame) -> DataFrame:
    """One row per post and moment: its counters then, and what each gained since it was last known."""
    moments = sightings.groupBy("platform", "post_id", "seen_at").agg(*[F.max(c).alias(c) for c in COUNTERS])
    before = Window.partitionBy("platform", "post_id").orderBy("seen_at").rowsBetween(Window.unboundedPreceding, -1)
    gains = [(F.col(c) - F.last(c, ignorenulls=True).over(before)).alias(gained) for c, gained in COUNTERS.items()]
    return moments.select("platform", "post_id", "seen_at", *COUNTERS, *gains)
