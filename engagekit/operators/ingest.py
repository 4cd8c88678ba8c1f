"""From landed scrape results to bronze events.

A landed fetch holds one account's scrape as a JSON body
``{"posts": [...], "comments": [...], "user": {...}}``. The steps are:
validate fetches (bad ones are set aside with a reason), explode bodies into
one row per item with its position, attach the account profile to Instagram
posts, wrap items in the bronze envelope (event id from the native id,
platform, username, entity type), keep the first occurrence of each event id
in input order, and keep only ids bronze does not hold yet.

The body is read with a declared type (arrays of variants), so items keep
their exact JSON while id and username paths are read from the variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import json_string, ntz, usable_id
from engagekit.operators.dedupe import join_checked_small, keep_first, without_known_keys

SUPPORTED_PLATFORMS = ("tiktok", "instagram")
EVENT_PREFIX = {"tiktok": "tiktok", "instagram": "ig"}
# Native id path of each (platform, item kind); TikTok users fall back to user.id.
ID_PATHS = {
    ("tiktok", "user"): ("id", "user.id"),
    ("tiktok", "post"): ("id",),
    ("tiktok", "comment"): ("cid",),
    ("instagram", "user"): ("pk",),
    ("instagram", "post"): ("id",),
    ("instagram", "comment"): ("id",),
}
# Username lookup order per platform; Instagram user items read ``username``.
USERNAME_PATHS = {
    "tiktok": ("user.uniqueId", "uniqueId", "author.uniqueId", "user.unique_id"),
    "instagram": ("user.username", "iphone_struct.user.username"),
}
INSTAGRAM_USER_ITEM_USERNAME = "username"
UNKNOWN_USER = "unknown"
# Declared type of each body field; anything else in a body is ignored.
BODY_FIELDS = {"posts": "array<variant>", "comments": "array<variant>", "user": "variant"}
# Comment tags naming the post a comment was collected for.
PARENT_TAG = {"tiktok": "_related_post_id", "instagram": "_related_post_shortcode"}


def _object(v: Column) -> Column:
    """The variant as a map of its keys when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def parsed_fetches(landing: DataFrame) -> DataFrame:
    """Landing rows with the body parsed: ``body_v`` (variant or NULL), the
    item arrays and the profile object."""
    body = F.col("body_v")
    fields = [F.try_variant_get(body, f"$.{name}", type_).alias("profile" if name == "user" else name)
              for name, type_ in BODY_FIELDS.items()]
    return landing.withColumn("body_v", F.try_parse_json(F.col("body"))).select(
        "fetch_id", "platform", "target", "landed_at", "body_v", _object(body).isNotNull().alias("is_object"),
        *fields)


def _has_profile(profile: Column) -> Column:
    return F.coalesce(F.size(_object(profile)) > 0, F.lit(False))


def fetch_status(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for loadable fetches, else why the fetch is set aside."""
    no_items = ((F.coalesce(F.size("posts"), F.lit(0)) == 0) & (F.coalesce(F.size("comments"), F.lit(0)) == 0)
                & ~_has_profile(F.col("profile")))
    reason = (F.when(~F.col("platform").isin(*SUPPORTED_PLATFORMS) | F.col("platform").isNull(),
                     "unsupported_platform")
              .when(~F.col("is_object"), "unparsable_body")
              .when(no_items, "no_items"))
    return parsed.withColumn("reason", reason)


def quarantined(landing: DataFrame) -> DataFrame:
    """Fetches a load must set aside, with the reason."""
    status = fetch_status(parsed_fetches(landing))
    return status.where(F.col("reason").isNotNull()).select(
        "fetch_id", "platform", "target", "landed_at", "reason")


def landing_items(landing: DataFrame) -> DataFrame:
    """One row per user, post or comment item of every loadable fetch.

    Columns: fetch_id, platform, target, landed_at, item_kind, position, v
    (the item as a variant) and profile (the fetch's ``user`` object)."""
    parsed = parsed_fetches(landing).where(
        F.col("platform").isin(*SUPPORTED_PLATFORMS) & F.col("is_object"))
    base = ["fetch_id", "platform", "target", "landed_at", "profile"]
    users = parsed.where(_has_profile(F.col("profile"))).select(
        *base, F.lit("user").alias("item_kind"), F.lit(0).alias("position"), F.col("profile").alias("v"))
    posts = parsed.select(*base, F.lit("post").alias("item_kind"), F.posexplode("posts").alias("position", "v"))
    comments = parsed.select(*base, F.lit("comment").alias("item_kind"),
                             F.posexplode("comments").alias("position", "v"))
    return users.unionByName(posts).unionByName(comments).withColumn("position", F.col("position").cast("int"))


def with_profile_attached(items: DataFrame) -> DataFrame:
    """Instagram posts get the fetch's profile as their ``user`` key (replacing
    any existing one) when the fetch has a profile; ``payload`` is the item's
    JSON after that."""
    is_ig_post = (F.col("platform") == "instagram") & (F.col("item_kind") == "post")
    has_profile = _object(F.col("profile")).isNotNull()
    fields = _object(F.col("v"))
    attached = F.map_concat(F.map_filter(fields, lambda k, _: k != "user"),
                            F.create_map(F.lit("user"), F.col("profile")))
    replace = is_ig_post & has_profile & fields.isNotNull()
    df = items.withColumn("payload", F.when(replace, F.to_json(attached)).otherwise(F.to_json("v")))
    return df.withColumn("pv", F.when(replace, F.parse_json("payload")).otherwise(F.col("v")))


def _first_present(values: list[Column]) -> Column:
    cleaned = [F.when(c != "", c) for c in values]
    return F.coalesce(*cleaned) if len(cleaned) > 1 else cleaned[0]


def event_columns(platform: str, kind: str, pv: Column) -> tuple[Column, Column]:
    """(event id, username) expressions for one platform and item kind."""
    native = F.coalesce(*[usable_id(pv, p) for p in ID_PATHS[(platform, kind)]])
    event_id = F.concat(F.lit(f"{EVENT_PREFIX[platform]}_{kind}_"), native)
    if platform == "instagram" and kind == "user":
        paths = (INSTAGRAM_USER_ITEM_USERNAME,)
    else:
        paths = USERNAME_PATHS[platform]
    username = F.coalesce(_first_present([json_string(pv, p) for p in paths]), F.lit(UNKNOWN_USER))
    return event_id, username


def build_events(items: DataFrame) -> DataFrame:
    """Envelope every item; items without a usable native id are dropped.

    Adds event_id, username, entity_type and raw_payload (the item's JSON,
    with the profile attached to Instagram posts)."""
    df = with_profile_attached(items)
    pv = F.col("pv")
    event_id = username = None
    for (platform, kind) in ID_PATHS:
        cond = (F.col("platform") == platform) & (F.col("item_kind") == kind)
        eid, user = event_columns(platform, kind, pv)
        event_id = (F.when(cond, eid) if event_id is None else event_id.when(cond, eid))
        username = (F.when(cond, user) if username is None else username.when(cond, user))
    return (df.withColumn("event_id", event_id).withColumn("username", username)
            .withColumn("entity_type", F.col("item_kind")).withColumn("raw_payload", F.col("payload"))
            .where(F.col("event_id").isNotNull()))


def input_order() -> list[Column]:
    """Load order: landed_at, fetch_id, user before posts before comments, position."""
    kind_rank = (F.when(F.col("item_kind") == "user", 0).when(F.col("item_kind") == "post", 1).otherwise(2))
    return [F.col("landed_at").asc_nulls_last(), F.col("fetch_id").asc_nulls_last(), kind_rank,
            F.col("position").asc_nulls_last()]


def dedupe_batch(events: DataFrame) -> DataFrame:
    """The first occurrence of each event id in input order."""
    return keep_first(events, ["event_id"], input_order())


def unseen_events(batch: DataFrame, bronze: DataFrame) -> DataFrame:
    """Batch events whose id bronze does not hold yet (bronze is filtered by
    the batch's ids where it is read, not shuffled, when the batch is small).
    The batch is checkpointed first, so what it was parsed from is read once."""
    return without_known_keys(batch.checkpoint(), bronze, "event_id")


def new_bronze_rows(landing: DataFrame, bronze: DataFrame, now: str | Column) -> DataFrame:
    """The rows a load of ``landing`` appends to ``bronze``, stamped ``now``."""
    events = dedupe_batch(build_events(landing_items(landing)))
    stamp = ntz(now) if isinstance(now, str) else now
    return unseen_events(events, bronze).select(
        "event_id", "platform", "username", "entity_type", "raw_payload", stamp.alias("ingested_at"))


def attach_profile(items: DataFrame) -> DataFrame:
    """Instagram post items after profile attachment, with the author fields
    the staging view reads from the ``user`` key."""
    posts = items.where((F.col("platform") == "instagram") & (F.col("item_kind") == "post"))
    df = with_profile_attached(posts)
    pv = F.col("pv")
    return df.select(
        "fetch_id", "position",
        json_string(pv, "id").alias("post_id"),
        json_string(pv, "user.username").alias("author_username"),
        F.try_variant_get(pv, "$.user.edge_followed_by.count", "bigint").alias("author_followers"))


def _parent_key(platform: str, kind: str, v: Column) -> Column:
    if kind == "comment":
        return json_string(v, PARENT_TAG[platform])
    if platform == "tiktok":
        return usable_id(v, "id")
    shortcode = json_string(v, "shortcode")
    return F.when(shortcode != "", shortcode)


def link_comments(items: DataFrame) -> DataFrame:
    """Comments joined to the post of the same fetch they were collected for.

    Posts are first reduced to one row per (fetch, link key), the lowest
    position, so the join is many-to-one."""
    v = F.col("v")
    is_tt = F.col("platform") == "tiktok"
    posts = items.where(F.col("item_kind") == "post").select(
        "fetch_id", "platform",
        F.when(is_tt, _parent_key("tiktok", "post", v)).otherwise(_parent_key("instagram", "post", v)).alias("link"),
        F.struct("position", json_string(v, "id").alias("post_id")).alias("p"))
    first_posts = (posts.where(F.col("link").isNotNull()).groupBy("fetch_id", "platform", "link")
                   .agg(F.min("p").alias("p")))
    comments = items.where(F.col("item_kind") == "comment").select(
        "fetch_id", "platform", "position",
        F.when(is_tt, json_string(v, "cid")).otherwise(json_string(v, "id")).alias("comment_id"),
        F.when(is_tt, _parent_key("tiktok", "comment", v))
        .otherwise(_parent_key("instagram", "comment", v)).alias("link"))
    # One fetch may hold a viral post's thousands of comments under one link:
    # broadcasting the (small) post side keeps them from meeting in one task.
    joined = join_checked_small(comments, first_posts, ["fetch_id", "platform", "link"])
    return joined.select("fetch_id", "position", "platform", "comment_id", F.col("p.post_id").alias("post_id"))


def cap_per_parent(items: DataFrame, n: int = 10) -> DataFrame:
    """At most the first ``n`` posts per fetch and the first ``n`` comments per
    parent tag within a fetch (a missing tag is its own group); user items stay."""
    v = F.col("v")
    tag = F.when(F.col("platform") == "tiktok", json_string(v, PARENT_TAG["tiktok"])) \
        .otherwise(json_string(v, PARENT_TAG["instagram"]))
    users = items.where(F.col("item_kind") == "user")
    posts = items.where((F.col("item_kind") == "post") & (F.col("position") < n))
    comments = items.where(F.col("item_kind") == "comment").withColumn("_tag", tag)
    w = Window.partitionBy("fetch_id", "_tag").orderBy("position")
    capped = comments.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_tag", "_rank")
    return users.unionByName(posts).unionByName(capped)
