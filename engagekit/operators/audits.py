"""Data tests and audits over the bronze log and the star schema.

All are grouped aggregates that Spark computes partially before shuffling;
the delay median is found exactly with two small histograms instead of
sorting whole groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import sentiment_label, sentiment_strength
from engagekit.operators.dedupe import keep_first
from engagekit.operators.scoring import comment_versions

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def bronze_quality_checks(bronze: DataFrame) -> DataFrame:
    """Event ids unique and present, load time present: one row per check
    with the number of failing values and whether it passed."""
    per_id = bronze.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("ingested_at").isNull()).alias("null_times"))
    totals = per_id.agg(
        F.coalesce(F.count_if(F.col("event_id").isNotNull() & (F.col("n") > 1)), F.lit(0)).cast("bigint")
        .alias("event_id_unique"),
        F.coalesce(F.sum(F.when(F.col("event_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("event_id_not_null"),
        F.coalesce(F.sum("null_times"), F.lit(0)).cast("bigint").alias("ingested_at_not_null"))
    checks = ["event_id_unique", "event_id_not_null", "ingested_at_not_null"]
    long = totals.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failing"))
                                             for c in checks])).alias("c")).select("c.*")
    return long.withColumn("passed", F.col("failing") == 0)


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Events delivered more than once, with how many distinct payloads.

    Payloads are compared by their SHA-256 digest, so the distinct count
    shuffles 32-byte digests instead of whole JSON texts."""
    agg = bronze.groupBy("event_id").agg(
        F.min("platform").alias("platform"), F.min("entity_type").alias("entity_type"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.unhex(F.sha2("raw_payload", 256))).alias("distinct_payloads"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
    return agg.where(F.col("deliveries") > 1).select(
        "event_id", "platform", "entity_type", "deliveries", F.col("distinct_payloads").cast("bigint"),
        "first_ingested_at", "last_ingested_at")


def user_handle_changes(sightings: DataFrame) -> DataFrame:
    """Users seen under two or more handles, with each handle's first and last
    sighting and number of sightings."""
    valid = sightings.where(F.col("native_user_id").isNotNull() & F.col("username").isNotNull()
                            & (F.col("username") != ""))
    per_handle = valid.groupBy("platform", "native_user_id", "username").agg(
        F.min("ingested_at").alias("first_seen_at"), F.max("ingested_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("sightings"))
    # After aggregation a user has one row per handle, so this window is small.
    handles = F.count(F.lit(1)).over(Window.partitionBy("platform", "native_user_id"))
    return per_handle.withColumn("_handles", handles).where(F.col("_handles") >= 2).drop("_handles")


def account_daily_growth(tt_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """Per posting account and load day: the follower and post totals of the
    day's last sighting and their change since the account's previous day.

    Sightings are first reduced to one row per account and day (``max_by``
    on the load time, a partial aggregate), so the window that compares
    consecutive days holds one row per day an account was seen."""
    def shape(df: DataFrame, platform: str, name: str, total_posts: str) -> DataFrame:
        return df.select(F.lit(platform).alias("platform"), F.col("user_id").alias("native_user_id"),
                         F.col(name).alias("username"), F.col("author_followers").alias("followers"),
                         F.col(total_posts).alias("total_posts"), "ingested_at")
    sightings = (shape(tt_posts, "tiktok", "username", "author_total_videos")
                 .unionByName(shape(ig_posts, "instagram", "author_username", "author_total_posts"))
                 .where(F.col("native_user_id").isNotNull()))
    last = F.struct("ingested_at", "followers", "total_posts", "username")
    order = F.struct(F.col("ingested_at"), F.col("followers").isNotNull(), F.col("followers"),
                     F.col("total_posts"), F.col("username"))
    daily = (sightings.groupBy("platform", "native_user_id", F.to_date("ingested_at").alias("day"))
             .agg(F.max_by(last, order).alias("s"))
             .select("platform", "native_user_id", "day", "s.username", "s.followers", "s.total_posts"))
    w = Window.partitionBy("platform", "native_user_id").orderBy("day")
    return daily.select(
        "platform", "native_user_id", "username", "day", "followers", "total_posts",
        (F.col("followers") - F.lag("followers").over(w)).alias("follower_change"),
        (F.col("total_posts") - F.lag("total_posts").over(w)).alias("total_posts_change"))


def follower_churn_alerts(growth: DataFrame, max_drop_share: float = 0.05) -> DataFrame:
    """Account-days whose followers fell by more than ``max_drop_share`` of
    the previous day's count (rows of :func:`account_daily_growth`)."""
    previous = F.col("followers") - F.col("follower_change")
    drop_share = F.try_divide(-F.col("follower_change").cast("double"), previous.cast("double"))
    return (growth.where((F.col("follower_change") < 0) & (previous > 0))
            .withColumn("drop_share", drop_share)
            .where(F.col("drop_share") > max_drop_share)
            .select("platform", "native_user_id", "username", "day", previous.alias("previous_followers"),
                    "followers", "follower_change", "drop_share"))


def first_comment_deliveries(bronze: DataFrame) -> DataFrame:
    """Each comment event's first delivery (earliest load, then smallest payload)."""
    comments = bronze.where(F.col("entity_type") == "comment")
    return keep_first(comments, ["event_id"],
                      [F.col("ingested_at").asc_nulls_last(), F.col("raw_payload").asc_nulls_last()])


def _delay_band(delay: F.Column) -> F.Column:
    return (F.when(delay.isNull(), "unknown").when(delay < 0, "future")
            .when(delay < MICROS_PER_DAY, "under_1d").when(delay < 7 * MICROS_PER_DAY, "1d_7d")
            .when(delay < 30 * MICROS_PER_DAY, "7d_30d").otherwise("over_30d"))


def _kth_smallest(values: DataFrame, groups: list[str], value: str, k_col: str) -> DataFrame:
    """Exact k-th smallest ``value`` per group, where ``values`` carries the
    wanted rank ``k_col`` on every row, via a cumulative histogram."""
    hist = values.groupBy(*groups, value, k_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(w))
    hit = cum.where((F.col("_cum") >= F.col(k_col)) & (F.col("_cum") - F.col("_n") < F.col(k_col)))
    return hit.select(*groups, F.col(value).alias("kth"), (F.col(k_col) - (F.col("_cum") - F.col("_n"))).alias("_r"))


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Per platform and delay band: comments and the median load delay in hours.

    The median (the ceil(n/2)-th smallest delay) is exact: an hourly
    histogram locates the hour holding that rank, and an exact histogram of
    that hour alone finds the value, so no group is ever sorted whole."""
    firsts = first_comment_deliveries(bronze)
    versions = comment_versions(firsts)
    delay = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("ingested_at"))
    rows = versions.select("platform", delay.alias("delay_us")).withColumn("band", _delay_band(F.col("delay_us")))
    groups = ["platform", "band"]
    counts = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("comments"))
    known = rows.where(F.col("delay_us").isNotNull()).withColumn(
        "hour", F.floor(F.col("delay_us") / MICROS_PER_HOUR))
    wanted = counts.select(*groups, F.ceil(F.col("comments") / 2).cast("long").alias("k"))
    # Small: one row per (platform, band).
    with_k = known.join(F.broadcast(wanted), groups)
    hour = _kth_smallest(with_k, groups, "hour", "k").withColumnRenamed("kth", "hour")
    in_hour = with_k.join(F.broadcast(hour), groups + ["hour"]).drop("k").withColumnRenamed("_r", "k")
    median = _kth_smallest(in_hour, groups, "delay_us", "k").select(*groups, "kth")
    out = counts.join(median, groups, "left")
    return out.select("platform", "band", "comments",
                      (F.col("kth") / F.lit(float(MICROS_PER_HOUR))).alias("median_delay_hours"))


def comment_response_time(fct_comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post: how many hours after the post its comments were written
    (first, median = the ceil(n/2)-th smallest, last), over comments whose
    own time and whose post's time are known; ``posts`` carries post_key and
    created_at.

    The median uses the same two-histogram search as the arrival report, so a
    viral post's comments are never sorted in one task."""
    post_times = posts.select("post_key", F.col("created_at").alias("_posted_at"))
    delays = (fct_comments.select("post_key", "created_at").join(post_times, "post_key", "inner")
              .where(F.col("created_at").isNotNull() & F.col("_posted_at").isNotNull())
              .select("post_key", F.timestamp_diff("MICROSECOND", F.col("_posted_at"), F.col("created_at"))
                      .alias("delay_us")))
    groups = ["post_key"]
    stats = delays.groupBy(*groups).agg(F.count(F.lit(1)).alias("comments"), F.min("delay_us").alias("_first"),
                                        F.max("delay_us").alias("_last"))
    wanted = stats.select(*groups, F.ceil(F.col("comments") / 2).cast("long").alias("k"))
    with_k = delays.join(wanted, groups).withColumn("hour", F.floor(F.col("delay_us") / MICROS_PER_HOUR))
    hour = _kth_smallest(with_k, groups, "hour", "k").withColumnRenamed("kth", "hour")
    in_hour = with_k.join(hour, groups + ["hour"]).drop("k").withColumnRenamed("_r", "k")
    median = _kth_smallest(in_hour, groups, "delay_us", "k").select(*groups, "kth")
    hours = F.lit(float(MICROS_PER_HOUR))
    return stats.join(median, groups, "left").select(
        "post_key", "comments", (F.col("_first") / hours).alias("first_comment_hours"),
        (F.col("kth") / hours).alias("median_comment_hours"), (F.col("_last") / hours).alias("last_comment_hours"))


def comment_bursts(fct_comments: DataFrame, factor: float = 3.0) -> DataFrame:
    """Hours in which a post drew more than ``factor`` times its typical
    hourly comment volume (the ceil(n/2)-th smallest count over the n hours
    in which it got any comment).

    Comments are counted per (post, hour) first, a partial aggregate; the
    per-post window then ranks one row per active hour, which is bounded by
    the time a post stays active, not by how many comments it gets."""
    hourly = (fct_comments.where(F.col("created_at").isNotNull())
              .groupBy("post_key", F.date_trunc("hour", "created_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("comments")))
    per_post = Window.partitionBy("post_key")
    ranked = (hourly.withColumn("_n", F.count(F.lit(1)).over(per_post))
              .withColumn("_r", F.row_number().over(per_post.orderBy("comments", "hour_start"))))
    typical = (ranked.where(F.col("_r") == F.ceil(F.col("_n") / 2))
               .select("post_key", F.col("comments").alias("typical_hourly_comments")))
    return (hourly.join(typical, "post_key")
            .where(F.col("comments") > F.lit(factor) * F.col("typical_hourly_comments"))
            .select("post_key", "hour_start", "comments", "typical_hourly_comments",
                    (F.col("comments") / F.col("typical_hourly_comments")).alias("ratio")))


def approx_distinct_commenters(fct_comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct commenters per post, with the exact
    comment count.

    A sketch takes 13 KB however few comments a post has, so short rows are
    shuffled instead, and a task holds one sketch at a time: Spark aggregates
    sorted rows where a string is among the aggregates, as the largest id is
    here, and would otherwise keep the sketches of all posts in a hash map."""
    known = F.max("commenter_id").isNotNull()
    return fct_comments.select("post_key", "commenter_id").repartition("post_key").groupBy("post_key").agg(
        F.when(known, F.approx_count_distinct("commenter_id", rsd)).otherwise(0).cast("double").alias("est_commenters"),
        F.count(F.lit(1)).alias("comments"))


def approx_rate_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of engagement rate per platform."""
    agg = rates.groupBy("platform").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("engagement_rate", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("platform", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


GOLD_KEYS = {
    "fct_social_posts": ["post_key"], "fct_social_comments": ["comment_key"],
    "comment_sentiment_summary": ["post_key", "platform", "comment_date"], "dim_users": ["user_key"], "dim_date": ["date_day"],
}


def gold_quality_checks(gold: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, failing, passed) for the gold tables; every check has a row.

    Comments are counted per key before they meet another table, so a viral post is one row there."""
    posts, comments, users = gold["fct_social_posts"], gold["fct_social_comments"], gold["dim_users"]

    def unknown(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
        """Rows whose ``key`` is NULL or not in ``known``."""
        counted = rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        return counted.join(known.select(F.col(known_key).alias("key")), "key", "left_anti").agg(F.sum("n").alias("failing"))

    score = F.col("sentiment_score")
    fits = (F.col("sentiment_label").eqNullSafe(sentiment_label(score))
            & F.col("sentiment_strength").eqNullSafe(sentiment_strength(score)))
    stored = gold["comment_sentiment_summary"].groupBy("post_key").agg(F.sum("total_comments").alias("total"))
    counted = comments.groupBy("post_key").agg(F.count(F.lit(1)).alias("n"))
    checks = {(name, "key_unique"): gold[name].groupBy(*keys).count().where("count > 1").agg(F.count(F.lit(1)).alias("failing"))
              for name, keys in GOLD_KEYS.items()}
    checks |= {
        ("fct_social_posts", "date_known"): unknown(posts, "created_date_key", gold["dim_date"], "date_day"),
        ("fct_social_posts", "author_known"): unknown(posts, "author_user_key", users, "user_key"),
        ("fct_social_comments", "post_known"): unknown(comments, "post_key", posts, "post_key"),
        ("fct_social_comments", "commenter_known"): unknown(comments, "commenter_user_key", users, "user_key"),
        ("fct_social_comments", "label_fits_score"): comments.agg(F.count_if(score.isNotNull() & ~fits).alias("failing")),
        ("comment_sentiment_summary", "totals_agree"): stored.join(counted, "post_key", "full").agg(
            F.count_if(~F.col("total").eqNullSafe(F.col("n"))).alias("failing")),
    }
    failing = F.coalesce(F.col("failing"), F.lit(0))
    return reduce(DataFrame.unionByName, [
        found.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), failing.alias("failing"),
                     (failing == 0).alias("passed")) for (table, check), found in checks.items()])
