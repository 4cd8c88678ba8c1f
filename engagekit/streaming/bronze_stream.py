"""Running comment statistics over bronze read as a stream.

Each comment event counts once, by its first delivery (earliest load time,
then smallest payload), whatever order the files arrive in. A micro-batch keeps
the first delivery of each event within the batch and compares it with the one
that counts so far. New events add to the counts; where an earlier delivery turns
up late, the counted one is taken back and the earlier one added. The running
result is the sum of all partial counts.

The counted deliveries and the partial counts are kept in per-batch tables and
progress in the query checkpoint, so a restart neither loses nor double-counts
events. Nothing is dropped for lateness: a comment loaded months after it was
written still counts in its own hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_to_ntz, json_long, json_string, parse_payload, sentiment_label
from engagekit.functions.sentiment import LexiconScorer
from engagekit.functions.text import with_word_tokens
from engagekit.operators.dedupe import join_checked_small, keep_first
from engagekit.operators.scoring import is_blank
from engagekit.sources.store import new_run_dir
from engagekit.sources.tables import BRONZE_SCHEMA, read_table, table_path
from engagekit.streaming.state import BatchTable, run_available, table_stream


def comment_facts(rows: DataFrame) -> DataFrame:
    """Comment deliveries with platform, post id, text and creation time."""
    v = F.col("v")
    tt = F.col("platform") == "tiktok"
    created = F.when(tt, json_long(v, "create_time")).otherwise(json_long(v, "created_at"))
    return rows.withColumn("v", parse_payload("raw_payload")).select(
        "event_id", "platform", "ingested_at",
        F.when(tt, json_string(v, "aweme_id")).otherwise(json_string(v, "iphone_struct.media_id")).alias("post_id"),
        json_string(v, "text").alias("comment_text"),
        epoch_to_ntz(created).alias("created_at"))


def delivery_order() -> list[Column]:
    """The first delivery of an event is the one that counts."""
    return [F.col("ingested_at").asc_nulls_last(), F.col("raw_payload").asc_nulls_last()]


def changed_deliveries(firsts: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Deliveries to add to the counts and those to take back (None if there are none).

    ``firsts`` has one delivery per event; ``counted`` all that were ever counted, of which the first one of
    an event still is. Only ids and load times of ``counted`` are read, unless an earlier delivery turned up."""
    new_at = firsts.select("event_id", F.col("ingested_at").alias("new_at"))
    met = join_checked_small(counted.select("event_id", "ingested_at"), new_at, ["event_id"]).groupBy("event_id").agg(
        F.min("ingested_at").alias("counted_at"), F.first("new_at").alias("new_at")).checkpoint()
    unseen = firsts.join(met, "event_id", "left_anti")
    maybe_late = met.where(F.coalesce(F.col("new_at") <= F.col("counted_at"), F.lit(True))).select("event_id")
    if maybe_late.isEmpty():
        return unseen, None
    # Both deliveries of an event side by side: the first one is to count.
    old = keep_first(join_checked_small(counted, maybe_late, ["event_id"], "left_semi"), ["event_id"], delivery_order())
    new = firsts.join(maybe_late, "event_id", "left_semi")
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    replaced = keep_first(both, ["event_id"], [*delivery_order(), F.col("is_new")]).where("is_new").select("event_id").checkpoint()
    return (unseen.unionByName(new.join(replaced, "event_id", "left_semi")), old.join(replaced, "event_id", "left_semi"))


def bronze_stream_job(spark: SparkSession, bronze_path: str, state_dir: str,
                      partial: Callable[[DataFrame], DataFrame], partial_schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run ``partial`` over the first delivery of every comment event in the stream and return all partial rows so far.

    The last column of ``partial_schema`` is the count; it is negative in rows that take a delivery back."""
    counted = BatchTable(spark, f"{state_dir}/counted_events", BRONZE_SCHEMA)
    partials = BatchTable(spark, f"{state_dir}/partials", partial_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = keep_first(batch, ["event_id"], delivery_order()).persist()
        try:
            added, taken_back = changed_deliveries(firsts, counted.read(before=batch_id))
            counted.write(added, batch_id)
            counts = partial(comment_facts(added))
            if taken_back is not None:
                *keys, count = counts.columns
                counts = counts.unionByName(partial(comment_facts(taken_back)).select(*keys, (-F.col(count)).alias(count)))
            partials.write(counts, batch_id)
        finally:
            firsts.unpersist()

    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    comments = table_stream(reader, spark, bronze_path).where(F.col("entity_type") == "comment")
    run_available(comments.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint"))
    return partials.read()


def summed(parts: DataFrame, count: str) -> DataFrame:
    """The running counts: partial rows added up, without what was taken back altogether."""
    keys = [c for c in parts.columns if c != count]
    return parts.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count)).where(F.col(count) > 0)


def word_count_partial(stop_words: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def run(facts: DataFrame) -> DataFrame:
        tokens = with_word_tokens(facts.select("comment_text"), "comment_text", stop_words)
        return (tokens.select(F.explode("tokens").alias("word")).groupBy("word")
                .agg(F.count(F.lit(1)).alias("count")))
    return run


def sentiment_count_partial(lexicon: DataFrame) -> Callable[[DataFrame], DataFrame]:
    scorer = LexiconScorer(lexicon)

    def run(facts: DataFrame) -> DataFrame:
        scored = scorer(facts.where(~is_blank("comment_text")), "comment_text")
        return (scored.groupBy("platform", "post_id", sentiment_label("sentiment_score").alias("label"))
                .agg(F.count(F.lit(1)).alias("comments")))
    return run


def hourly_volume_partial(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("created_at").isNotNull())
            .groupBy("platform", "post_id", F.date_trunc("hour", "created_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("comments")))


def stream_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over comment events streamed from bronze."""
    state = state_dir or new_run_dir(spark, "stream_word_counts")
    return summed(bronze_stream_job(
        spark, table_path(tables_dir, "raw_social_events"), state,
        word_count_partial(read_table(spark, tables_dir, "stop_words")),
        "word string, count bigint", max_files_per_trigger), "count")


def stream_post_sentiment_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-post counts of comment sentiment labels."""
    state = state_dir or new_run_dir(spark, "stream_post_sentiment_counts")
    return summed(bronze_stream_job(
        spark, table_path(tables_dir, "raw_social_events"), state,
        sentiment_count_partial(read_table(spark, tables_dir, "sentiment_lexicon")),
        "platform string, post_id string, label string, comments bigint", max_files_per_trigger), "comments")


def stream_hourly_comment_volume(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Comments per post per hour of writing, late arrivals included."""
    state = state_dir or new_run_dir(spark, "stream_hourly_comment_volume")
    return summed(bronze_stream_job(
        spark, table_path(tables_dir, "raw_social_events"), state, hourly_volume_partial,
        "platform string, post_id string, hour_start timestamp_ntz, comments bigint", max_files_per_trigger), "comments")
