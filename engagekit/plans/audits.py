"""Audit and data-test jobs over bronze and gold, including approximate
aggregates for very large comment volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.functions.columns import surrogate_key
from engagekit.operators import audits, counters, ingest, marts, people, reports, threads
from engagekit.plans.context import Tables
from engagekit.plans.refresh import GOLD_TABLES, build_gold
from engagekit.sources.gold import gold_table
from engagekit.sources.store import new_run_dir


def bronze_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids unique and present, load time present."""
    return audits.bronze_quality_checks(Tables(spark, tables_dir).bronze)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered to bronze more than once."""
    return audits.duplicate_deliveries(Tables(spark, tables_dir).bronze)


def user_handle_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen under more than one handle."""
    t = Tables(spark, tables_dir)
    return audits.user_handle_changes(marts.user_sightings(t.tt_posts, t.tt_comments, t.ig_posts, t.ig_comments))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after writing comments reached bronze, per platform and band."""
    return audits.late_arrival_report(Tables(spark, tables_dir).bronze)


def account_daily_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and load day: followers and post total, with day-over-day change."""
    t = Tables(spark, tables_dir)
    return audits.account_daily_growth(t.tt_posts, t.ig_posts)


def account_follower_churn_alerts(spark: SparkSession, tables_dir: str, max_drop_share: float = 0.05) -> DataFrame:
    """Account-days losing more than a set share of followers since the previous day."""
    t = Tables(spark, tables_dir)
    return audits.follower_churn_alerts(audits.account_daily_growth(t.tt_posts, t.ig_posts), max_drop_share)


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root comment and depth of every comment's reply chain."""
    t = Tables(spark, tables_dir)
    nodes = threads.thread_nodes(t.tt_comments, t.ig_comments).drop("post_key")
    return threads.resolve_threads(nodes.checkpoint())


def post_reply_depth_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: comments at each reply depth and those under a missing parent."""
    t = Tables(spark, tables_dir)
    nodes = threads.thread_nodes(t.tt_comments, t.ig_comments).checkpoint()
    return threads.reply_depth_summary(threads.resolve_threads(nodes), nodes)


def comment_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: hours from posting to its first, median and last comment."""
    t = Tables(spark, tables_dir)
    posts = marts.latest_posts(t.tt_posts, t.ig_posts).select(
        surrogate_key("platform", "post_id").alias("post_key"), "created_at")
    return audits.comment_response_time(t.comments, posts)


def comment_burst_detection(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Hours in which a post drew more than three times its typical hourly comments."""
    return audits.comment_bursts(Tables(spark, tables_dir).comments, factor)


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenters per post."""
    return audits.approx_distinct_commenters(Tables(spark, tables_dir).comments)


def approx_engagement_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile engagement rate per platform."""
    return audits.approx_rate_quantiles(reports.post_engagement_rates(Tables(spark, tables_dir).feed))


def post_counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's views, likes and comments each time it was seen, with what they gained."""
    t = Tables(spark, tables_dir)
    return counters.counter_history(counters.post_sightings(t.bronze, ingest.landing_items(t.landing)))


def gold_quality_checks(spark: SparkSession, tables_dir: str, gold_root: str | None = None, env: str = "prod") -> DataFrame:
    """Keys, links, labels and totals of the stored gold tables; gold is built first when no ``gold_root`` is given."""
    if gold_root is None:
        t = Tables(spark, tables_dir)
        gold_root = new_run_dir(spark, "gold_quality_checks")
        build_gold(spark, t.bronze, t.cache, gold_root, env)
    return audits.gold_quality_checks({name: gold_table(spark, gold_root, name, env) for name in GOLD_TABLES})


def people_across_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of both platforms with the person behind them, told by shared handles."""
    t = Tables(spark, tables_dir)
    return people.people(t.users, marts.user_sightings(t.tt_posts, t.tt_comments, t.ig_posts, t.ig_comments))
