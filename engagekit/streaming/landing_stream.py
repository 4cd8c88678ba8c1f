"""Continuous load of landed fetches into bronze, with scoring of new comments.

Landing files are read as a file stream. Every micro-batch loads its fetches
like a batch load against bronze as it stands (the stored base plus the rows
earlier micro-batches appended), stamped with the batch's newest landing
time, then scores every comment key that has no cache row yet. State lives in
tables written per batch (see :mod:`engagekit.streaming.state`) and progress
in the query checkpoint, so a stop at any point resumes without loss or
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.sentiment import LexiconScorer
from engagekit.operators import ingest, scoring
from engagekit.sources.bronze import BRONZE_COLUMNS
from engagekit.sources.store import new_run_dir, path_exists
from engagekit.sources.tables import BRONZE_SCHEMA, LANDING_SCHEMA, SCORE_SCHEMA, read_table, table_path
from engagekit.streaming.state import BatchTable, run_available, table_stream

QUARANTINE_SCHEMA = "fetch_id bigint, platform string, target string, landed_at timestamp_ntz, reason string"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_stream_job(spark: SparkSession, landing_path: str, bronze_base: DataFrame,
                       cache_seed: DataFrame, lexicon: DataFrame, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over what is available and return the rows it added to bronze."""
    appended = BatchTable(spark, f"{state_dir}/bronze_appends", BRONZE_SCHEMA)
    scores = BatchTable(spark, f"{state_dir}/score_appends", SCORE_SCHEMA)
    quarantine = BatchTable(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA)
    scorer = LexiconScorer(lexicon)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load_and_score(batch, batch_id)
        finally:
            batch.unpersist()

    def load_and_score(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("landed_at").alias("t")).first()["t"]
        if newest is None:
            return
        now = newest.strftime("%Y-%m-%d %H:%M:%S.%f")
        quarantine.write(ingest.quarantined(batch), batch_id)
        bronze_before = _union([bronze_base.select(*BRONZE_COLUMNS), appended.read(before=batch_id)])
        appended.write(ingest.new_bronze_rows(batch, bronze_before, now), batch_id)

        bronze_now = _union([bronze_base.select(*BRONZE_COLUMNS), appended.read(before=batch_id + 1)])
        versions = scoring.comment_versions(bronze_now)
        if batch_id > 0:
            # Only keys this batch delivered can have become unscored.
            touched = scoring.comment_versions(appended.read_batch(batch_id)).select("comment_key").distinct()
            versions = versions.join(touched, "comment_key", "left_semi")
        cache = _union([cache_seed.select(*scoring.SCORE_COLUMNS), scores.read(before=batch_id)])
        latest = scoring.latest_versions(versions).where(~scoring.is_blank("comment_text"))
        unscored = latest.join(cache.select("comment_key"), "comment_key", "left_anti")
        scores.write(scoring.score_rows(unscored, scorer, now), batch_id)

    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = table_stream(reader, spark, landing_path)
    run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint"))
    return appended.read()


def stream_landing_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landing table into bronze and score new comments; returns
    the rows added to bronze."""
    state_dir = state_dir or new_run_dir(spark, "stream_landing_refresh")
    has_scores = path_exists(spark, table_path(tables_dir, "score_cache"))
    scores = read_table(spark, tables_dir, "score_cache") if has_scores else spark.createDataFrame([], SCORE_SCHEMA)
    return landing_stream_job(
        spark, table_path(tables_dir, "landing_fetches"),
        spark.read.schema(BRONZE_SCHEMA).parquet(table_path(tables_dir, "raw_social_events")),
        scores, read_table(spark, tables_dir, "sentiment_lexicon"),
        state_dir)
