"""Jobs that build on what an earlier run left, and first runs that have nothing to build on."""

from __future__ import annotations

import shutil

from engagekit.plans import gold, scoring


def test_first_scoring_run_scores_every_comment(spark, small, scratch):
    for name in ("raw_social_events", "sentiment_lexicon"):
        shutil.copy(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    every = {r.comment_key for r in gold.comment_sentiment(spark, small).collect()}
    for job in (scoring.incremental_comment_scoring, scoring.upsert_missing_scores):
        assert {r.comment_key for r in job(spark, scratch).collect()} == every


def test_scoring_continues_from_the_cache_of_an_earlier_run(spark, small, scratch):
    first = scoring.upsert_missing_scores(spark, small, output_dir=scratch).collect()
    again = scoring.upsert_missing_scores(spark, small, "2025-08-01 00:00:00", output_dir=scratch).collect()
    assert sorted(first) == sorted(again)
