"""Streaming jobs equal their batch counterparts and survive a restart.

The stored tables are split into several files here, in arrival order, so the
streams see several micro-batches; the second half arrives after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from engagekit.operators import ingest
from engagekit.operators.audits import first_comment_deliveries
from engagekit.plans.context import Tables
from engagekit.streaming.bronze_stream import (bronze_stream_job, comment_facts, hourly_volume_partial,
                                               stream_hourly_comment_volume, stream_post_sentiment_counts,
                                               stream_word_counts, word_count_partial)
from engagekit.streaming.landing_stream import landing_stream_job, stream_landing_refresh


def split_by(df, order_col, parts, out_dir):
    """Write ``df`` as ``parts`` files ordered by ``order_col``; returns their paths."""
    # Test-sized input: a single ordered window is fine here.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{out_dir}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(spark, src, dst_dir, name):
    """Copy the parquet file of folder ``src`` into ``dst_dir`` as ``name``."""
    import glob
    import shutil
    part = glob.glob(f"{src}/*.parquet")[0]
    shutil.copy(part, f"{dst_dir}/{name}")


def test_landing_stream_resumes_and_equals_batch(spark, small, scratch):
    import os
    t = Tables(spark, small)
    parts = split_by(t.landing, "landed_at", 3, f"{scratch}/split")
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    state = f"{scratch}/state"
    for i in (0, 1):
        move_files(spark, parts[i], incoming, f"f{i}.parquet")
    run = lambda: landing_stream_job(spark, incoming, t.bronze, t.cache, t.lexicon, state, 1)
    run()
    move_files(spark, parts[2], incoming, "f2.parquet")
    streamed = run()
    batch = ingest.new_bronze_rows(t.landing, t.bronze, "2025-07-12 00:00:00")
    cols = ["event_id", "platform", "username", "entity_type", "raw_payload"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert streamed.count() == streamed.select("event_id").distinct().count()
    # A rerun with nothing new adds nothing.
    assert run().count() == streamed.count()


def test_bronze_streams_resume_and_equal_batch(spark, small, scratch):
    import os
    t = Tables(spark, small)
    parts = split_by(t.bronze, "ingested_at", 3, f"{scratch}/split")
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    move_files(spark, parts[0], incoming, "b0.parquet")
    state = f"{scratch}/state"
    partial = word_count_partial(t.stop_words)
    bronze_stream_job(spark, incoming, state, partial, "word string, count bigint", 1)
    for i in (1, 2):
        move_files(spark, parts[i], incoming, f"b{i}.parquet")
    streamed = bronze_stream_job(spark, incoming, state, partial, "word string, count bigint", 1)
    got = dict(streamed.groupBy("word").agg(F.sum("count")).collect())
    expected = dict(partial(comment_facts(first_comment_deliveries(t.bronze))).collect())
    assert got == expected

    hourly_state = f"{scratch}/hourly"
    schema = "platform string, post_id string, hour_start timestamp_ntz, comments bigint"
    got_h = bronze_stream_job(spark, incoming, hourly_state, hourly_volume_partial, schema, 2)
    expected_h = hourly_volume_partial(comment_facts(first_comment_deliveries(t.bronze)))
    key = ["platform", "post_id", "hour_start"]
    assert sorted(got_h.groupBy(*key).agg(F.sum("comments")).collect()) == sorted(expected_h.collect())


def as_folders(spark, tables_dir, out_dir):
    """The same tables with the streamed ones stored as folders of shuffled files."""
    import os
    import shutil
    for name in ("stop_words", "sentiment_lexicon", "score_cache"):
        shutil.copy(f"{tables_dir}/{name}.parquet", f"{out_dir}/{name}.parquet")
    for name in ("raw_social_events", "landing_fetches"):
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        df.repartition(3, F.xxhash64(*df.columns)).write.parquet(f"{out_dir}/{name}.parquet")
        assert os.path.isdir(f"{out_dir}/{name}.parquet")
    return out_dir


@pytest.mark.parametrize("job", [stream_word_counts, stream_post_sentiment_counts, stream_hourly_comment_volume])
def test_streams_read_tables_stored_as_folders(spark, small, scratch, job):
    folders = as_folders(spark, small, scratch)
    rows = sorted(map(str, job(spark, small).collect()))
    assert rows and rows == sorted(map(str, job(spark, folders).collect()))


def test_landing_stream_reads_folders_and_continues(spark, small, scratch):
    import os
    os.makedirs(f"{scratch}/tables")
    folders = as_folders(spark, small, f"{scratch}/tables")
    ids = sorted(r.event_id for r in stream_landing_refresh(spark, small).collect())
    state = f"{scratch}/state"
    assert ids and ids == sorted(r.event_id for r in stream_landing_refresh(spark, folders, state).collect())
    assert ids == sorted(r.event_id for r in stream_landing_refresh(spark, folders, state).collect())
