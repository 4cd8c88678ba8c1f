"""Comment sentiment scoring: full builds and incremental upkeep of the score cache.

The order of operations keeps the scorer's work minimal: select candidate
versions (by high-water mark or by key), keep the latest version of each
comment, drop blank texts, and only then score. Dedupe runs before the blank
check, so a comment whose latest version is blank keeps its older score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import (epoch_to_ntz, json_long, json_string, ntz, parse_payload,
                                         sentiment_label, sentiment_strength, surrogate_key)
from engagekit.functions.sentiment import LexiconScorer, Scorer
from engagekit.operators.dedupe import join_checked_small, keep_first

EPOCH_START = "1970-01-01 00:00:00"

SCORE_COLUMNS = ["comment_key", "platform", "comment_text", "created_at", "ingested_at", "sentiment_score",
                 "sentiment_label", "sentiment_strength", "scored_at"]


def comment_versions(bronze: DataFrame) -> DataFrame:
    """Every delivered comment version in bronze with its key, text and times."""
    c = bronze.where(F.col("entity_type") == "comment").select(
        "platform", "ingested_at", "raw_payload", parse_payload("raw_payload").alias("v"))
    v = F.col("v")
    is_tiktok = F.col("platform") == "tiktok"
    native_id = F.when(is_tiktok, json_string(v, "cid")).otherwise(json_string(v, "id"))
    created = F.when(is_tiktok, json_long(v, "create_time")).otherwise(json_long(v, "created_at"))
    return c.select(
        surrogate_key("platform", native_id).alias("comment_key"),
        "platform",
        json_string(v, "text").alias("comment_text"),
        epoch_to_ntz(created).alias("created_at"),
        "ingested_at",
        "raw_payload",
    )


def is_blank(text: str) -> F.Column:
    """NULL, empty, or only U+0020 spaces (tabs and other white space count as text)."""
    return F.col(text).isNull() | (F.btrim(F.col(text), F.lit(" ")) == "")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Latest version per comment key; ties go to the smallest payload text."""
    return keep_first(versions, ["comment_key"],
                      [F.col("ingested_at").desc_nulls_last(), F.col("raw_payload").asc_nulls_last()])


def score_rows(rows: DataFrame, scorer: Scorer, now: str) -> DataFrame:
    """Score non-blank comment rows and bucket them into label and strength."""
    scored = scorer(rows.select("comment_key", "platform", "comment_text", "created_at", "ingested_at"),
                    "comment_text")
    s = F.col("sentiment_score")
    return scored.select(
        "comment_key", "platform", "comment_text", "created_at", "ingested_at",
        s.cast("double").alias("sentiment_score"),
        sentiment_label(s).alias("sentiment_label"),
        sentiment_strength(s).alias("sentiment_strength"),
        ntz(now).alias("scored_at"),
    )


def comment_sentiment(bronze: DataFrame, scorer: Scorer, now: str, keys: DataFrame | None = None) -> DataFrame:
    """Full build: latest version of every comment with non-blank text, scored.

    With ``keys`` (a frame of comment_key), only those comments are built:
    all their versions are kept before the latest is chosen, so the result
    equals the full build restricted to them, without scoring the rest."""
    versions = comment_versions(bronze)
    if keys is not None:
        versions = versions.join(keys.select("comment_key"), "comment_key", "left_semi")
    latest = latest_versions(versions)
    return score_rows(latest.where(~is_blank("comment_text")), scorer, now)


def label_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """How two scorings of the same cache differ: comments per old and new label, and their mean change of score."""
    before = old.select("comment_key", F.col("sentiment_label").alias("old_label"), F.col("sentiment_score").alias("_old"))
    after = new.select("comment_key", "platform", F.col("sentiment_label").alias("new_label"), "sentiment_score")
    return after.join(before, "comment_key").groupBy("platform", "old_label", "new_label").agg(
        F.count(F.lit(1)).alias("comments"), F.avg(F.col("sentiment_score") - F.col("_old")).alias("mean_score_change"))


def lexicon_coverage(bronze: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per platform and language, how many of the scored comments have a word that counts for their score.

    Instagram doesn't state a language; it is 'unknown' there and wherever it is missing."""
    latest = latest_versions(comment_versions(bronze)).where(~is_blank("comment_text"))
    stated = F.when(F.col("platform") == "tiktok", json_string(parse_payload("raw_payload"), "comment_language"))
    rows = latest.select("platform", "comment_text", stated.alias("language")).withColumn(
        "language", F.when(is_blank("language"), "unknown").otherwise(F.col("language")))
    return scorer.covers(rows).groupBy("platform", "language").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("covered").alias("covered_comments"),
        F.avg(F.col("covered").cast("int")).alias("coverage"))


def high_water_marks(cache: DataFrame) -> DataFrame:
    """Latest scored load time per platform."""
    return cache.groupBy("platform").agg(F.max("ingested_at").alias("mark_at"))


def with_marks(versions: DataFrame, cache: DataFrame | None) -> DataFrame:
    """Attach each row's platform mark, 1970-01-01 when the cache has none."""
    if cache is None:
        return versions.withColumn("mark_at", ntz(EPOCH_START))
    joined = join_checked_small(versions, high_water_marks(cache), ["platform"], "left")
    return joined.withColumn("mark_at", F.coalesce(F.col("mark_at"), ntz(EPOCH_START)))


def newer_than_scored(bronze: DataFrame, cache: DataFrame | None) -> DataFrame:
    """Comment versions loaded after their platform's mark; repeated rows stay."""
    marked = with_marks(comment_versions(bronze), cache)
    return marked.where(F.col("ingested_at") > F.col("mark_at"))


def upsert(cache: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """New rows replace cached rows with the same key; other cached rows stay."""
    new_rows = new_rows.select(*SCORE_COLUMNS)
    if cache is None:
        return new_rows
    kept = cache.select(*SCORE_COLUMNS).join(new_rows.select("comment_key"), "comment_key", "left_anti")
    return kept.unionByName(new_rows)


def new_scores_by_mark(bronze: DataFrame, cache: DataFrame | None, scorer: Scorer, now: str) -> DataFrame:
    """Rows an incremental run scores: latest candidate per key after the
    platform marks, non-blank."""
    candidates = newer_than_scored(bronze, cache).drop("mark_at")
    latest = latest_versions(candidates)
    return score_rows(latest.where(~is_blank("comment_text")), scorer, now)


def new_scores_by_key(bronze: DataFrame, cache: DataFrame | None, scorer: Scorer, now: str) -> DataFrame:
    """Rows the catch-up strategy scores: latest non-blank version per key
    with no cache row, or newer than its cache row (catches late rows)."""
    latest = latest_versions(comment_versions(bronze)).where(~is_blank("comment_text"))
    if cache is not None:
        cached = cache.select("comment_key", F.col("ingested_at").alias("_cached_at"))
        latest = (latest.join(cached, "comment_key", "left")
                  .where(F.col("_cached_at").isNull() | (F.col("_cached_at") < F.col("ingested_at")))
                  .drop("_cached_at"))
    return score_rows(latest, scorer, now)


def missed_by_high_water_mark(bronze: DataFrame, cache: DataFrame) -> DataFrame:
    """Non-blank latest versions at or below their platform mark with no cache
    row: comments the mark-based strategy will never score."""
    latest = latest_versions(comment_versions(bronze)).where(~is_blank("comment_text"))
    unscored = latest.join(cache.select("comment_key"), "comment_key", "left_anti")
    marked = with_marks(unscored, cache)
    return marked.where(F.col("ingested_at") <= F.col("mark_at")).select(
        "comment_key", "platform", "ingested_at", "mark_at")


def replayed_run_scores(bronze: DataFrame, scorer: Scorer) -> DataFrame:
    """Scores each replayed load run would add, for every run at once.

    Replaying runs in load order through mark-based scoring adds, at run
    ``t``, the first version (smallest payload) of each comment delivered at
    ``t`` when its text is non-blank, scored at ``t``. Computing that per
    (comment, run) in one pass avoids a sequential loop over runs."""
    per_run = keep_first(comment_versions(bronze), ["comment_key", "ingested_at"],
                         [F.col("raw_payload").asc_nulls_last()])
    rows = per_run.where(~is_blank("comment_text"))
    scored = scorer(rows.select("comment_key", "platform", "comment_text", "created_at", "ingested_at"),
                    "comment_text")
    s = F.col("sentiment_score")
    return scored.select(
        "comment_key", "platform", "comment_text", "created_at", "ingested_at",
        s.cast("double").alias("sentiment_score"), sentiment_label(s).alias("sentiment_label"),
        sentiment_strength(s).alias("sentiment_strength"), F.col("ingested_at").alias("scored_at"))


def cache_from_runs(run_scores: DataFrame) -> DataFrame:
    """The cache after the last run: each key's row from its latest run."""
    return keep_first(run_scores, ["comment_key"], [F.col("scored_at").desc_nulls_last()])
