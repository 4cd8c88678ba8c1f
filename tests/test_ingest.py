"""Landing to bronze on small fetches built here (all ids and names are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from engagekit.operators import ingest
from engagekit.sources.tables import BRONZE_SCHEMA, LANDING_SCHEMA


def landing(spark, rows):
    return spark.createDataFrame(
        [(i, p, t, dt.datetime(2025, 7, 1, 0, 0, i), b if isinstance(b, str) else json.dumps(b))
         for i, p, t, b in rows], LANDING_SCHEMA)


def sample(spark):
    return landing(spark, [
        (1, "tiktok", "acct_a", {
            "user": {"id": "u1", "uniqueId": "acct_a"},
            "posts": [{"id": 7312345678901234567, "author": {"uniqueId": "acct_a"}, "stats": {"playCount": 3000000000}},
                      {"id": 0}, {"id": ""}, {"id": None}, {"id": "0"}],
            "comments": [{"cid": "c1", "_related_post_id": "7312345678901234567", "user": {"unique_id": ""}},
                         {"cid": "c1", "text": "second copy"},
                         {"cid": "c2", "_related_post_id": "0"}]}),
        (2, "instagram", "acct_b", {
            "user": {"pk": "9", "username": "acct_b", "edge_followed_by": {"count": 500}},
            "posts": [{"id": "p1", "shortcode": "SC1", "user": {"username": "stale"}},
                      {"id": "p2", "shortcode": ""}],
            "comments": [{"id": "k1", "_related_post_shortcode": "SC1"},
                         {"id": "k2", "_related_post_shortcode": ""}]}),
        (3, "facebook", "x", {"posts": [{"id": "f"}]}),
        (4, "tiktok", "y", '{"posts": [1, 2'),
        (5, "tiktok", "z", {"posts": [], "user": {}}),
    ])


def test_quarantine_reasons(spark):
    got = {r.fetch_id: r.reason for r in ingest.quarantined(sample(spark)).collect()}
    assert got == {3: "unsupported_platform", 4: "unparsable_body", 5: "no_items"}


def test_event_ids_and_usernames(spark):
    events = ingest.build_events(ingest.landing_items(sample(spark)))
    got = {(r.fetch_id, r.item_kind, r.position): (r.event_id, r.username) for r in events.collect()}
    assert got[(1, "post", 0)] == ("tiktok_post_7312345678901234567", "acct_a")
    assert all((1, "post", p) not in got for p in (1, 2, 3))
    assert got[(1, "post", 4)] == ("tiktok_post_0", "unknown")
    assert got[(1, "user", 0)] == ("tiktok_user_u1", "acct_a")
    assert got[(2, "user", 0)] == ("ig_user_9", "acct_b")
    # The Instagram post sees the fetch's profile as its user.
    assert got[(2, "post", 0)] == ("ig_post_p1", "acct_b")
    assert not any(k[0] in (3, 4, 5) for k in got)


def test_link_comments_and_cap(spark):
    items = ingest.landing_items(sample(spark))
    links = {(r.fetch_id, r.position): r.post_id for r in ingest.link_comments(items).collect()}
    # The string id "0" is usable, so c2 links to the post whose id is "0".
    assert links == {(1, 0): "7312345678901234567", (1, 2): "0", (2, 0): "p1"}
    many = landing(spark, [(1, "tiktok", "a", {
        "posts": [{"id": str(i)} for i in range(12)],
        "comments": [{"cid": str(i), "_related_post_id": "1"} for i in range(15)] + [{"cid": "x"}]})])
    capped = ingest.cap_per_parent(ingest.landing_items(many), 10)
    kinds = {k: n for k, n in capped.groupBy("item_kind").count().collect()}
    assert kinds == {"post": 10, "comment": 11}


def test_new_rows_skip_ids_already_in_bronze(spark):
    existing = spark.createDataFrame(
        [("tiktok_post_7312345678901234567", "tiktok", "acct_a", "post", "{}", dt.datetime(2025, 1, 1))],
        BRONZE_SCHEMA)
    rows = ingest.new_bronze_rows(sample(spark), existing, "2025-07-12 00:00:00")
    assert rows.where(F.col("event_id") == "tiktok_post_7312345678901234567").count() == 0
    assert rows.where(F.col("event_id") == "tiktok_post_0").count() == 1
