"""Scoring jobs: candidate selection, audits and incremental cache upkeep.

The score cache is a versioned table: a run reads the newest version (the
stored cache seeds the first one), scores only what it must, and writes the
upserted cache as the next version. New scores are computed once, inside that
write; the returned DataFrame reads the written version back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.sentiment import Scorer
from engagekit.operators import scoring
from engagekit.plans.context import DEFAULT_NOW, Tables
from engagekit.sources.store import VersionedTable, new_run_dir
from engagekit.sources.tables import SCORE_SCHEMA


def newer_than_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment versions loaded after their platform's high-water mark."""
    t = Tables(spark, tables_dir)
    return scoring.newer_than_scored(t.bronze, t.cache).select("comment_key", "platform", "ingested_at", "mark_at")


def missed_by_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments the mark-based incremental scoring will never score."""
    t = Tables(spark, tables_dir)
    return scoring.missed_by_high_water_mark(t.bronze, t.cache)


def score_incrementally(bronze: DataFrame, cache_table: VersionedTable, scorer: Scorer, now: str,
                        strategy: str = "mark", seed: DataFrame | None = None) -> DataFrame:
    """One incremental scoring run against a versioned cache.

    ``strategy="mark"`` scores versions loaded after each platform's
    high-water mark; ``"missing"`` scores every key whose latest non-blank
    version has no cache row or a newer load time than its cache row. With no
    cache version and no ``seed``, every comment is scored."""
    current = cache_table.latest()
    if current is None:
        current = seed
    if strategy == "mark":
        new_rows = scoring.new_scores_by_mark(bronze, current, scorer, now)
    elif strategy == "missing":
        new_rows = scoring.new_scores_by_key(bronze, current, scorer, now)
    else:
        raise ValueError(f"unknown scoring strategy {strategy!r}")
    version = cache_table.write_next(scoring.upsert(current, new_rows))
    return cache_table.read(version)


def _run(spark: SparkSession, tables_dir: str, output_dir: str, strategy: str, now: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, f"{output_dir}/score_cache", SCORE_SCHEMA)
    return score_incrementally(t.bronze, table, t.scorer, now, strategy, seed=t.earlier_scores)


def incremental_comment_scoring(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                                output_dir: str | None = None) -> DataFrame:
    """Score comments loaded after each platform's mark and upsert them; every comment without a cache.

    A run with the ``output_dir`` of an earlier one continues from the cache it left."""
    return _run(spark, tables_dir, output_dir or new_run_dir(spark, "incremental_comment_scoring"), "mark", now)


def upsert_missing_scores(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                          output_dir: str | None = None) -> DataFrame:
    """Score every comment without a current cache row, catching late rows.

    A run with the ``output_dir`` of an earlier one continues from the cache it left."""
    return _run(spark, tables_dir, output_dir or new_run_dir(spark, "upsert_missing_scores"), "missing", now)


def backfill_scores_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the cache as if scoring had run after every bronze load.

    The scores each replayed run adds are computed for all runs at once and
    written as one table with a ``run`` column: version ``t`` of the cache is
    its rows with run <= t, resolved to the latest per key. Rows are sorted by
    run within files so a version read prunes row groups. The final cache is
    each key's row from its latest run."""
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "backfill_scores_by_run")
    runs_path = f"{run_dir}/score_cache_by_run"
    additions = scoring.replayed_run_scores(t.bronze, t.scorer).withColumn("run", F.col("scored_at"))
    additions.sortWithinPartitions("run").write.parquet(runs_path)
    by_run = spark.read.schema(f"{SCORE_SCHEMA}, run timestamp_ntz").parquet(runs_path)
    final_path = f"{run_dir}/score_cache"
    scoring.cache_from_runs(by_run.drop("run")).select(*scoring.SCORE_COLUMNS).write.parquet(final_path)
    return spark.read.schema(SCORE_SCHEMA).parquet(final_path)


def cache_as_of(spark: SparkSession, runs_path: str, run: str) -> DataFrame:
    """The score cache as the replayed run at load time ``run`` left it."""
    by_run = spark.read.schema(f"{SCORE_SCHEMA}, run timestamp_ntz").parquet(runs_path)
    return scoring.cache_from_runs(by_run.where(F.col("run") <= F.lit(run).cast("timestamp_ntz")).drop("run"))


def switch_scorer(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                  output_dir: str | None = None) -> DataFrame:
    """Score every cached comment anew, so that one scorer made all scores, and show how labels move.

    The new scores are the cache's next version; the one before stays readable. A run with the
    ``output_dir`` of an earlier one switches the cache that it left."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, f"{output_dir or new_run_dir(spark, 'switch_scorer')}/score_cache", SCORE_SCHEMA)
    old = table.latest()
    if old is None:
        old = table.read(table.write_next(t.cache.select(*scoring.SCORE_COLUMNS)))
    new = table.read(table.write_next(scoring.score_rows(old, t.scorer, now)))
    return scoring.label_moves(old, new)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of comments the lexicon has a word for, per platform and language."""
    t = Tables(spark, tables_dir)
    return scoring.lexicon_coverage(t.bronze, t.scorer)
