"""Reply threads: the top-level comment each comment's chain starts from.

Top-level comments are their own root and most comments are such, so only
replies are followed. Chains are resolved by pointer jumping: every unresolved
reply holds a pointer to an ancestor and the number of links to it; each round
replaces the pointer by the ancestor's own pointer (doubling the distance
covered) or, when the ancestor is resolved, takes its root. A thread of depth d
resolves in about log2(d) rounds of one join each, with no per-thread grouping,
so a huge thread is no harder than a small one. While any loop-free chain is
unresolved, every round resolves at least one reply (the unresolved one
nearest its root points at a resolved one), so a round that resolves
nothing leaves only chains that revisit a comment; those get no root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import surrogate_key
from engagekit.operators.dedupe import keep_first

# Comments a task joins at once. Ids compress so well that partitions planned by
# their shuffled size would hold many millions.
ROWS_PER_TASK = 500_000


def resolve_threads(nodes: DataFrame) -> DataFrame:
    """``nodes``: (comment_key, platform, native_comment_id, parent_id), one row
    per comment, parent_id NULL for top-level comments; stored rows are best, as
    they are read several times. Returns
    (comment_key, platform, native_comment_id, root_comment_id, depth, orphan)."""
    is_reply = F.col("parent_id").isNotNull()
    parts = nodes.count() // ROWS_PER_TASK + 1
    parents = nodes.select("platform", F.col("native_comment_id").alias("anc"), is_reply.alias("a_reply")).repartition(
        parts, "platform", "anc")
    replies = nodes.where(is_reply).select("comment_key", "platform", "native_comment_id", F.col("parent_id").alias("anc"))
    linked = replies.repartition(parts, "platform", "anc").join(parents, ["platform", "anc"], "left")
    # A reply to a top-level comment is resolved, and so is one whose parent is missing: it is its own root.
    orphan, done = F.col("a_reply").isNull(), ~F.coalesce(F.col("a_reply"), F.lit(False))
    state = linked.select(
        "comment_key", "platform", "native_comment_id",
        F.when(~done, F.col("anc")).alias("anc"),
        F.when(orphan, 0).otherwise(1).cast("long").alias("d"),
        F.when(orphan, F.col("native_comment_id")).when(done, F.col("anc")).alias("root"),
        F.when(orphan, 0).when(done, 1).cast("long").alias("depth"),
        F.when(done, orphan).alias("orphan"),
        done.alias("done")).checkpoint()

    n_pending = state.where(~F.col("done")).count()
    while n_pending:
        pending = state.where(~F.col("done")).repartition(parts, "platform", "anc")
        anc = state.select(
            "platform", F.col("native_comment_id").alias("anc"), F.col("anc").alias("a_anc"),
            F.col("d").alias("a_d"), F.col("root").alias("a_root"), F.col("depth").alias("a_depth"),
            F.col("orphan").alias("a_orphan"), F.col("done").alias("a_done")).repartition(parts, "platform", "anc")
        stepped = pending.join(anc, ["platform", "anc"], "left")
        resolved = F.coalesce(F.col("a_done"), F.lit(False))
        moved = stepped.select(
            "comment_key", "platform", "native_comment_id",
            F.when(resolved, F.lit(None)).otherwise(F.col("a_anc")).alias("anc"),
            F.when(resolved, F.col("d")).otherwise(F.col("d") + F.col("a_d")).alias("d"),
            F.when(resolved, F.col("a_root")).alias("root"),
            F.when(resolved, F.col("d") + F.col("a_depth")).alias("depth"),
            F.when(resolved, F.col("a_orphan")).alias("orphan"),
            resolved.alias("done"))
        state = state.where(F.col("done")).unionByName(moved).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == n_pending:
            break  # no progress: only looping chains remain
        n_pending = still

    top = nodes.where(~is_reply).select(
        "comment_key", "platform", "native_comment_id", F.col("native_comment_id").alias("root_comment_id"),
        F.lit(0).alias("depth"), F.lit(False).alias("orphan"))
    return top.unionByName(state.select(
        "comment_key", "platform", "native_comment_id",
        F.when(F.col("done"), F.col("root")).alias("root_comment_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.coalesce(F.when(F.col("done"), F.col("orphan")), F.lit(False)).alias("orphan")))


def thread_nodes(tt_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    """Latest version of each comment with its parent id: Instagram's parent
    comment id, TikTok's reply id unless it is '0'."""
    cols = ["comment_id", "post_id", "comment_text", "comment_like_count", "ingested_at"]
    tt = tt_comments.select(F.lit("tiktok").alias("platform"), *cols,
                            F.when(F.col("parent_reply_id") != "0", F.col("parent_reply_id")).alias("parent_id"))
    ig = ig_comments.select(F.lit("instagram").alias("platform"), *cols, F.col("parent_comment_id").alias("parent_id"))
    both = tt.unionByName(ig).withColumn("comment_key", surrogate_key("platform", "comment_id"))
    latest = keep_first(both, ["comment_key"],
                        [F.col("ingested_at").desc_nulls_last(), F.col("comment_like_count").desc_nulls_last(),
                         F.col("comment_text").asc_nulls_last()])
    return latest.select("comment_key", "platform", F.col("comment_id").alias("native_comment_id"), "parent_id",
                         surrogate_key("platform", "post_id").alias("post_key"))


def reply_depth_summary(resolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per post and reply depth: comments, and how many of them hang from a
    missing parent. Chains that loop have NULL depth and form their own row.

    ``nodes`` carries (comment_key, post_key); the join is one-to-one on the
    comment key, and the aggregate is partial, so a viral post's thread
    collapses per task before the shuffle."""
    joined = resolved.select("comment_key", "depth", "orphan").join(
        nodes.select("comment_key", "post_key"), "comment_key", "inner")
    return joined.groupBy("post_key", "depth").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("orphan")).alias("orphan_comments"))
