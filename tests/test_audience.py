"""Shared audiences by brute force, with very active commenters (made up for the tests)."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from engagekit.operators.audience import shared_commenters
from engagekit.plans.audits import post_counter_history


def test_pairs_of_active_commenters_are_split_and_counted_once(spark):
    audience = {(f"account {a:03}", f"person {p}") for p in range(40) for a in range(0, 90, 1 + p)}
    rows = spark.createDataFrame(sorted(audience), "author_user_key string, commenter_user_key string")
    expected = Counter(pair for p in {p for _, p in audience}
                       for pair in combinations(sorted(a for a, who in audience if who == p), 2))
    found = shared_commenters(rows, accounts_per_block=7).collect()
    assert len(found) == len(expected)
    assert {(r.account, r.other): r.shared for r in found} == expected


def test_gains_add_up_to_the_whole_change(spark, medium):
    history = post_counter_history(spark, medium)
    posts = history.groupBy("platform", "post_id").agg(
        F.sum("likes_gained").alias("gained"), F.min_by("like_count", F.when(F.col("like_count").isNotNull(), F.col("seen_at"))).alias("first"),
        F.max_by("like_count", F.when(F.col("like_count").isNotNull(), F.col("seen_at"))).alias("last"))
    moved = posts.where("gained IS NOT NULL").collect()
    assert moved and all(r.gained == r.last - r["first"] for r in moved)
