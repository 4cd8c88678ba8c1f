"""Who comments on whose posts: shared audiences and commenters who come back.

An account's audience is everyone who commented on its posts, apart from the account
itself and commenters without an id. How often somebody commented doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.dedupe import join_checked_small

# Accounts of one commenter that are paired in one task.
ACCOUNTS_PER_BLOCK = 1_000


def visits(comments: DataFrame, posts: DataFrame, *when: Column) -> DataFrame:
    """Distinct (author_user_key, commenter_user_key, *when): who commented on an account's posts.

    Comments are reduced to one row per post and commenter first, so a viral post doesn't
    bring all its comments to the join."""
    names = ["commenter_user_key", *[f"_when{n}" for n in range(len(when))]]
    known = comments.where(F.col("commenter_id").isNotNull()).select(
        "post_key", "commenter_user_key", *[c.alias(n) for c, n in zip(when, names[1:])]).distinct()
    return (known.join(posts.select("post_key", "author_user_key"), "post_key")
            .where(F.col("commenter_user_key") != F.col("author_user_key")).select("author_user_key", *names).distinct())


def shared_commenters(audience: DataFrame, accounts_per_block: int = ACCOUNTS_PER_BLOCK) -> DataFrame:
    """(account, other, shared) for accounts with commenters in common, each pair once with account < other.

    Pairs are made per commenter. The accounts of a very active one are dealt into blocks, and every
    two blocks meet in a group of their own, so that nobody's pairs all fall to one task."""
    accounts = F.count(F.lit(1))
    active = audience.groupBy("commenter_user_key").agg(F.ceil(accounts / accounts_per_block).alias("blocks")).where(
        F.col("blocks") > 1)
    dealt = join_checked_small(audience, active, ["commenter_user_key"], "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("author_user_key"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("commenter_user_key", F.col("author_user_key").alias("account"), own.alias("row"), every.alias("column"))
    right = dealt.select("commenter_user_key", F.col("author_user_key").alias("other"), own.alias("column"), every.alias("row"))
    return (left.join(right, ["commenter_user_key", "row", "column"]).where(F.col("account") < F.col("other"))
            .groupBy("account", "other").agg(F.count(F.lit(1)).alias("shared")))


def audience_overlap(comments: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """Per account, the ``k`` others whose audience overlaps most with its own: shared commenters / all of both."""
    audience = visits(comments, posts).checkpoint()
    sizes = audience.groupBy("author_user_key").agg(F.count(F.lit(1)).alias("audience"))
    pairs = shared_commenters(audience).checkpoint()
    both_ways = pairs.select(F.col("account").alias("author_user_key"), F.col("other").alias("other_user_key"), "shared").union(
        pairs.select("other", "account", "shared"))
    others = sizes.select(F.col("author_user_key").alias("other_user_key"), F.col("audience").alias("other_audience"))
    overlap = F.col("shared") / (F.col("audience") + F.col("other_audience") - F.col("shared"))
    closest = Window.partitionBy("author_user_key").orderBy(F.desc("overlap"), F.desc("shared"), "other_user_key")
    return (both_ways.join(sizes, "author_user_key").join(others, "other_user_key").withColumn("overlap", overlap)
            .withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
            .select("author_user_key", "rank", "other_user_key", "audience", "other_audience", "shared", "overlap"))


def commenter_retention(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per account and month in which commenters first came, how many of them commented in each month since."""
    month = F.trunc("created_at", "month")
    active = visits(comments.where(F.col("created_at").isNotNull()), posts, month)
    people = active.groupBy("author_user_key", "commenter_user_key").agg(
        F.min("_when0").alias("cohort_month"), F.collect_list("_when0").alias("months"))
    seen = people.select("author_user_key", "cohort_month", F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = seen.groupBy("author_user_key", "cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("commenters"))
    # Everyone of a cohort was there in its first month.
    size = F.max("commenters").over(Window.partitionBy("author_user_key", "cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "author_user_key", "cohort_month", "months_later", "cohort_size", "commenters",
        (F.col("commenters") / F.col("cohort_size")).alias("retention"))
