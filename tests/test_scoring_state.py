"""Incremental scoring against a versioned cache, on hand-built comments
(ids and texts are made up)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from engagekit.functions.sentiment import LexiconScorer
from engagekit.operators import scoring
from engagekit.plans.scoring import score_incrementally, switch_scorer
from engagekit.sources.store import VersionedTable
from engagekit.sources.tables import BRONZE_SCHEMA, SCORE_SCHEMA

LEXICON = [("good", 2, False), ("bad", -2, False), ("not", 0, True)]


def key(cid):
    return hashlib.md5(f"tiktok-{cid}".encode()).hexdigest()


def bronze_rows(spark, rows):
    return spark.createDataFrame(
        [(f"tiktok_comment_{cid}", "tiktok", "fan", "comment",
          json.dumps({"cid": cid, "text": text, "create_time": 1709251200}), dt.datetime(2025, 1, day))
         for cid, text, day in rows], BRONZE_SCHEMA)


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, valence int, is_negator boolean")


def test_no_cache_scores_everything_then_nothing_twice(spark, lexicon, scratch):
    bronze = bronze_rows(spark, [("a", "good", 1), ("b", "bad", 1), ("c", "   ", 1), ("a", "not good", 2)])
    table = VersionedTable(spark, f"{scratch}/cache", SCORE_SCHEMA)
    first = {r.comment_key: r for r in score_incrementally(bronze, table, LexiconScorer(lexicon),
                                                           "2025-02-01 00:00:00").collect()}
    assert set(first) == {key("a"), key("b")}
    assert first[key("a")].comment_text == "not good" and first[key("a")].sentiment_label == "negative"
    second = score_incrementally(bronze, table, LexiconScorer(lexicon), "2025-02-02 00:00:00")
    assert {r.comment_key: r.scored_at for r in second.collect()} == {k: r.scored_at for k, r in first.items()}
    assert table.versions() == [1, 2]


def test_mark_skips_late_rows_but_missing_strategy_catches_them(spark, lexicon, scratch):
    cache = spark.createDataFrame(
        [(key("a"), "tiktok", "good", None, dt.datetime(2025, 1, 5), 0.37, "positive", "moderate",
          dt.datetime(2025, 1, 6))], SCORE_SCHEMA)
    bronze = bronze_rows(spark, [("a", "good", 5), ("late", "bad", 3), ("new", "good", 7), ("a", "", 8)])
    table = VersionedTable(spark, f"{scratch}/mark", SCORE_SCHEMA)
    by_mark = {r.comment_key for r in score_incrementally(bronze, table, LexiconScorer(lexicon),
                                                          "2025-02-01 00:00:00", "mark", seed=cache).collect()}
    # The blank later version of "a" leaves its old score; "late" sits below the mark.
    assert by_mark == {key("a"), key("new")}
    missed = scoring.missed_by_high_water_mark(bronze, cache).collect()
    assert [r.comment_key for r in missed] == [key("late")]
    table2 = VersionedTable(spark, f"{scratch}/missing", SCORE_SCHEMA)
    by_key = score_incrementally(bronze, table2, LexiconScorer(lexicon), "2025-02-01 00:00:00", "missing",
                                 seed=cache)
    assert {r.comment_key for r in by_key.collect()} == {key("a"), key("late"), key("new")}
    again = score_incrementally(bronze, table2, LexiconScorer(lexicon), "2025-02-02 00:00:00", "missing")
    assert sorted(again.collect()) == sorted(by_key.collect())


def test_replayed_runs_equal_sequential_replay(spark, lexicon, scratch):
    rows = [("a", "good", 1), ("b", "bad", 1), ("a", "", 2), ("b", "not bad", 3), ("c", "good", 3),
            ("c", "  ", 4), ("d", None, 4)]
    bronze = bronze_rows(spark, rows)
    scorer = LexiconScorer(lexicon)
    table = VersionedTable(spark, f"{scratch}/seq", SCORE_SCHEMA)
    runs = sorted({r.ingested_at for r in bronze.select("ingested_at").distinct().collect()})
    for t in runs:
        result = score_incrementally(bronze.where(F.col("ingested_at") <= F.lit(t)), table, scorer, str(t))
    sequential = sorted((r.comment_key, r.comment_text, r.scored_at) for r in result.collect())
    at_once = scoring.cache_from_runs(scoring.replayed_run_scores(bronze, scorer))
    assert sorted((r.comment_key, r.comment_text, r.scored_at) for r in at_once.collect()) == sequential


def test_switching_the_scorer_twice_moves_no_label(spark, small, scratch):
    cache = spark.read.parquet(f"{small}/score_cache.parquet")
    first = switch_scorer(spark, small, output_dir=f"{scratch}/switch").collect()
    again = switch_scorer(spark, small, output_dir=f"{scratch}/switch").collect()
    assert sum(r.comments for r in first) == sum(r.comments for r in again) == cache.count()
    assert all(r.old_label == r.new_label and r.mean_score_change == 0 for r in again)
    table = VersionedTable(spark, f"{scratch}/switch/score_cache", SCORE_SCHEMA)
    oldest = table.read(min(table.versions()))
    columns = ["comment_key", "sentiment_score", "sentiment_label"]
    assert oldest.select(columns).exceptAll(cache.select(columns)).count() == 0
