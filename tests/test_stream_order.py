"""Streams give the same counts for files in any order and any number of micro-batches."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from engagekit.plans.context import Tables
from engagekit.streaming import bronze_stream
from engagekit.streaming.landing_stream import stream_landing_refresh

JOBS = ["stream_word_counts", "stream_post_sentiment_counts", "stream_hourly_comment_volume"]


@pytest.fixture(scope="module")
def dealt(spark, small, tmp_path_factory):
    """The tables with bronze in four files, the latest loads first, so that first deliveries come late."""
    folder = str(tmp_path_factory.mktemp("dealt"))
    for name in ("stop_words", "sentiment_lexicon"):
        shutil.copy(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    bronze = Tables(spark, small).bronze
    # Every tenth comment was delivered once more, a day earlier and with another text (made up for the test).
    repeated = bronze.where((F.col("entity_type") == "comment") & (F.crc32("event_id") % 10 == 0)).withColumns({
        "raw_payload": F.replace("raw_payload", F.lit('"text"'), F.lit('"text": "earlier words", "old"')),
        "ingested_at": F.col("ingested_at") - F.expr("INTERVAL 1 DAY")})
    rows = bronze.unionByName(repeated).orderBy(F.desc("ingested_at")).toPandas()
    for n in range(4):
        part = rows.iloc[n * len(rows) // 4:(n + 1) * len(rows) // 4]
        file = f"{folder}/part-{n}"
        spark.createDataFrame(part, bronze.schema).coalesce(1).write.parquet(file)
        (name,) = [f for f in os.listdir(file) if f.startswith("part-")]
        os.makedirs(f"{folder}/raw_social_events.parquet", exist_ok=True)
        shutil.copy(f"{file}/{name}", f"{folder}/raw_social_events.parquet/{n}.parquet")
        os.utime(f"{folder}/raw_social_events.parquet/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_counts_do_not_depend_on_the_batches(spark, dealt, job):
    run = getattr(bronze_stream, job)
    one_by_one, at_once = run(spark, dealt, max_files_per_trigger=1).collect(), run(spark, dealt).collect()
    assert sorted(one_by_one, key=str) == sorted(at_once, key=str)
    if job == "stream_word_counts":
        assert {r.word: r["count"] for r in at_once}["earlier"] > 10


def test_landing_stream_needs_no_score_cache(spark, small, scratch):
    for name in ("raw_social_events", "landing_fetches", "sentiment_lexicon"):
        shutil.copy(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert stream_landing_refresh(spark, scratch).count() == stream_landing_refresh(spark, small).count() > 0
