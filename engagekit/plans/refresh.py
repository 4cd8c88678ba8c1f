"""Pipeline jobs: rebuild the gold tables, and run landing to gold in one go.

Gold tables are replaced in full under the ``gold`` namespace (``gold_{env}``
outside prod). The comment fact is written before the summary, and the
summary reads the written fact, so the join with the score cache runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import ingest, marts, staging
from engagekit.plans.context import DEFAULT_NOW, Tables
from engagekit.plans.ingest import load_landing
from engagekit.plans.scoring import score_incrementally
from engagekit.sources.bronze import BronzeLog
from engagekit.sources.gold import read_gold
from engagekit.sources.store import VersionedTable, namespace, new_run_dir
from engagekit.sources.tables import SCORE_SCHEMA, table_path

GOLD_TABLES = ("fct_social_posts", "fct_social_comments", "comment_sentiment_summary", "dim_users", "dim_date")


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path``; returns the rows written."""
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get.get("rows", 0))


def build_gold(spark: SparkSession, bronze: DataFrame, scores: DataFrame, root: str,
               env: str = "prod") -> dict[str, int]:
    """Replace the five gold tables under ``root``; returns rows per table."""
    gold = f"{root}/{namespace('gold', env)}"
    tt_posts, tt_comments = staging.stg_tiktok_posts(bronze), staging.stg_tiktok_comments(bronze)
    ig_posts, ig_comments = staging.stg_instagram_posts(bronze), staging.stg_instagram_comments(bronze)
    counts = {}
    counts["fct_social_posts"] = write_counted(marts.fct_social_posts(tt_posts, ig_posts),
                                                f"{gold}/fct_social_posts")
    counts["fct_social_comments"] = write_counted(marts.fct_social_comments(tt_comments, ig_comments, scores),
                                                   f"{gold}/fct_social_comments")
    written_comments = spark.read.parquet(f"{gold}/fct_social_comments")
    counts["comment_sentiment_summary"] = write_counted(marts.comment_sentiment_summary(written_comments),
                                                         f"{gold}/comment_sentiment_summary")
    counts["dim_users"] = write_counted(marts.dim_users(tt_posts, tt_comments, ig_posts, ig_comments),
                                         f"{gold}/dim_users")
    counts["dim_date"] = write_counted(marts.dim_date(spark), f"{gold}/dim_date")
    return counts


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def refresh_gold(spark: SparkSession, tables_dir: str, env: str = "prod") -> DataFrame:
    """Rebuild the gold tables from bronze and the stored score cache."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "refresh_gold")
    return _counts_frame(spark, build_gold(spark, t.bronze, t.cache, root, env))


def dashboard_extracts(spark: SparkSession, tables_dir: str, gold_root: str | None = None,
                       env: str = "prod") -> DataFrame:
    """The three report inputs served from gold, in one frame.

    ``extract`` names the input a row belongs to; the column of that name holds the
    row and the other two are NULL. Gold is read from ``gold_root``, where an earlier
    refresh wrote it, and is built first when none is given.
    """
    if gold_root is None:
        t = Tables(spark, tables_dir)
        gold_root = new_run_dir(spark, "dashboard_extracts")
        build_gold(spark, t.bronze, t.cache, gold_root, env)
    gold = read_gold(spark, gold_root, env)

    def tagged(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("extract"), "post_key", F.struct(*df.columns).alias(name))

    return (tagged("post_feed", gold.feed)
            .unionByName(tagged("scored_comments", gold.scored_comments), allowMissingColumns=True)
            .unionByName(tagged("comment_sentiment_summary", gold.summary), allowMissingColumns=True))


def end_to_end_refresh(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                       env: str = "prod") -> DataFrame:
    """Landing to gold: load landing into bronze, score new comments, rebuild gold.

    Rejected fetches are quarantined; a platform whose fetches are all
    rejected does not stop the others, but a landing with no usable fetch at
    all fails before anything is written."""
    t = Tables(spark, tables_dir)
    usable = ingest.fetch_status(ingest.parsed_fetches(t.landing)).where(F.col("reason").isNull())
    if usable.limit(1).count() == 0:
        raise ValueError("no usable landed fetch: nothing to load")
    root = new_run_dir(spark, "end_to_end_refresh")
    bronze = BronzeLog(spark, [table_path(tables_dir, "raw_social_events")], f"{root}/raw_social_events_loads")
    load_landing(spark, t.landing, bronze, now, f"{root}/quarantine", "1")
    extended = bronze.read()
    cache_table = VersionedTable(spark, f"{root}/score_cache", SCORE_SCHEMA)
    cache = score_incrementally(extended, cache_table, t.scorer, now, "mark", seed=t.earlier_scores)
    counts = build_gold(spark, extended, cache, root, env)
    counts["raw_social_events"] = extended.count()
    counts["score_cache"] = cache.count()
    return _counts_frame(spark, counts)
