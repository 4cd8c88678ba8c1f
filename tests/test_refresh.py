"""Gold refresh, reading reports back from gold, and the end-to-end run."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from engagekit.operators.reports import scored_comments
from engagekit.plans.context import Tables
from engagekit.plans.refresh import build_gold, dashboard_extracts, end_to_end_refresh
from engagekit.sources.gold import read_gold
from engagekit.sources.tables import LANDING_SCHEMA


def test_reports_from_gold_equal_reports_from_bronze(spark, small, scratch):
    t = Tables(spark, small)
    counts = build_gold(spark, t.bronze, t.cache, scratch, env="dev")
    assert counts["dim_date"] == 2557
    gold = read_gold(spark, scratch, env="dev")
    assert sorted(gold.feed.collect()) == sorted(t.feed.collect())
    assert gold.summary.count() == counts["comment_sentiment_summary"]

    # From the stored tables, and from gold built on the way.
    for extracts in (dashboard_extracts(spark, small, scratch, env="dev"), dashboard_extracts(spark, small)):
        for name, expected in [("post_feed", t.feed), ("scored_comments", scored_comments(t.comments)),
                               ("comment_sentiment_summary", t.summary.select(gold.summary.columns))]:
            found = extracts.where(extracts["extract"] == name).select(f"{name}.*")
            assert found.columns == expected.columns
            assert Counter(found.collect()) == Counter(expected.collect())


def test_end_to_end_fails_without_usable_input(spark, scratch):
    import os
    os.makedirs(f"{scratch}/tables")
    # Made-up landing with one unsupported platform and one truncated body.
    spark.createDataFrame([(1, "myspace", "x", dt.datetime(2025, 7, 1), '{"posts": []}'),
                           (2, "tiktok", "y", dt.datetime(2025, 7, 1), '{"posts": [')], LANDING_SCHEMA) \
        .write.parquet(f"{scratch}/tables/landing_fetches.parquet")
    with pytest.raises(ValueError):
        end_to_end_refresh(spark, f"{scratch}/tables")


def test_follower_churn_alerts_flag_only_large_drops(spark):
    from engagekit.operators.audits import follower_churn_alerts
    # Made-up daily follower figures for two accounts.
    growth = spark.createDataFrame(
        [("tiktok", "u1", "a", dt.date(2025, 1, 1), 1000, 10, None, None),
         ("tiktok", "u1", "a", dt.date(2025, 1, 2), 900, 10, -100, 0),
         ("tiktok", "u1", "a", dt.date(2025, 1, 3), 880, 11, -20, 1),
         ("instagram", "u2", "b", dt.date(2025, 1, 2), 50, 3, 50, 1)],
        "platform string, native_user_id string, username string, day date, followers bigint, "
        "total_posts bigint, follower_change bigint, total_posts_change bigint")
    rows = follower_churn_alerts(growth, 0.05).collect()
    assert [(r.native_user_id, str(r.day), r.previous_followers) for r in rows] == [("u1", "2025-01-02", 1000)]
    assert rows[0].drop_share == pytest.approx(0.1)
