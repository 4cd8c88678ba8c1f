"""Gold tables kept up to date by replacing only the parts that a load touched.

Facts and the daily summary are stored by day, users by the start of their key. Which
version of a post, comment or user counts is the first one in a fixed order, so the stored
row and the newly loaded ones are enough to find it, and older bronze isn't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.sentiment import Scorer
from engagekit.operators import marts, staging
from engagekit.operators.dedupe import keep_first
from engagekit.plans.context import DEFAULT_NOW, Tables
from engagekit.plans.refresh import GOLD_TABLES
from engagekit.plans.warehouse import Warehouse
from engagekit.sources.parts import PartedTable
from engagekit.sources.store import new_run_dir
from engagekit.sources.tables import table_path

KEYS = {"fct_social_posts": ["post_key"], "fct_social_comments": ["comment_key"],
        "comment_sentiment_summary": ["post_key", "platform", "comment_date"], "dim_users": ["user_key"],
        "dim_date": ["date_day"]}
SCORE_FIELDS = ["sentiment_score", "sentiment_label", "sentiment_strength", "sentiment_scored_at"]


def part_of(table: str) -> Column:
    """The part a row of ``table`` is stored in."""
    if table == "dim_users":
        return F.substring("user_key", 1, 2)
    day = {"fct_social_posts": "created_date_key", "fct_social_comments": "created_at", "dim_date": F.lit("calendar"),
           "comment_sentiment_summary": "comment_date"}[table]
    return day if isinstance(day, Column) else F.coalesce(F.to_date(day).cast("string"), F.lit("undated"))


def newest_first(table: str) -> list[Column]:
    """Which of several versions of one row counts: the order in which the full build chooses."""
    if table == "dim_users":
        known = [F.col(c).isNotNull().desc() for c in ("author_followers", "author_total_posts", "author_is_verified")]
        return [*known, F.col("last_seen_at").desc_nulls_last(), F.col("username").asc_nulls_last(),
                F.col("author_followers").desc_nulls_last()]
    return [F.col("ingested_at").desc_nulls_last(), F.col("like_count").desc_nulls_last(),
            F.col("event_id" if table == "fct_social_posts" else "comment_text").asc_nulls_last()]


def differences(before: DataFrame, after: DataFrame, keys: list[str]) -> tuple[int, int, int]:
    """Rows added, removed and changed between two states of the same parts.

    Keys and rows are compared by 16-byte digests, so that texts and links aren't shuffled."""
    exact = {name: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for name in ("timestampFormat", "timestampNTZFormat")}

    def digest(columns: list[str]) -> Column:
        return F.unhex(F.md5(F.to_json(F.struct(*columns), exact)))

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(digest(keys).alias("key"), digest([c for c in df.columns if c not in keys]).alias(name))

    old, new = F.col("old"), F.col("new")
    return tuple(packed(before, "old").join(packed(after, "new"), "key", "full").agg(
        F.count_if(old.isNull()), F.count_if(new.isNull()), F.count_if(old != new)).first())


class PartedGold:
    """The five gold tables in parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, PartedTable] = {}

    def build(self, bronze: DataFrame, scores: DataFrame) -> None:
        """Store all tables anew."""
        built = self._facts(bronze, scores) | {"dim_date": marts.dim_date(self.spark)}
        for name in ("fct_social_posts", "fct_social_comments", "dim_users", "dim_date"):
            self._store(name, built[name])
        comments = self.tables["fct_social_comments"].read()
        self._store("comment_sentiment_summary", marts.comment_sentiment_summary(comments))

    @staticmethod
    def _facts(bronze: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
        tt_posts, tt_comments = staging.stg_tiktok_posts(bronze), staging.stg_tiktok_comments(bronze)
        ig_posts, ig_comments = staging.stg_instagram_posts(bronze), staging.stg_instagram_comments(bronze)
        return {"fct_social_posts": marts.fct_social_posts(tt_posts, ig_posts),
                "fct_social_comments": marts.fct_social_comments(tt_comments, ig_comments, scores),
                "dim_users": marts.dim_users(tt_posts, tt_comments, ig_posts, ig_comments)}

    def _store(self, name: str, rows: DataFrame) -> None:
        schema = ", ".join(f"`{column}` {kind}" for column, kind in rows.dtypes)
        self.tables[name] = PartedTable(self.spark, f"{self.root}/{name}", schema)
        self.tables[name].replace(rows.withColumn("part", part_of(name)))

    def update(self, loaded: DataFrame, rescored: DataFrame, scores: DataFrame) -> dict[str, tuple[int, int, int]]:
        """Bring in newly ``loaded`` bronze rows and comments whose score changed (``rescored``: comment_key).

        Returns the rows added, removed and changed per table."""
        changed = dict.fromkeys(GOLD_TABLES, (0, 0, 0))
        for name, new in self._facts(loaded, scores).items():
            table, (key,) = self.tables[name], KEYS[name]
            new = new.checkpoint()
            keys = new.select(key)
            if name == "fct_social_comments":
                keys = keys.union(rescored.select(key))
            stored = table.read()
            held = stored.join(keys.distinct(), key, "left_semi").select(part_of(name).alias("part"))
            parts = {r.part for r in held.union(new.select(part_of(name))).distinct().collect()}
            if not parts:
                continue
            before = table.read(parts)
            after = keep_first(before.unionByName(new), [key], newest_first(name))
            if name == "fct_social_comments":
                cached = scores.select(key, *SCORE_FIELDS[:3], F.col("scored_at").alias(SCORE_FIELDS[3]))
                after = after.drop(*SCORE_FIELDS).join(cached, key, "left").select(before.columns)
            # A newer version may belong to another day; both days are replaced.
            changed[name] = self._replaced(name, before, after, parts)
            if name == "fct_social_comments":
                summary = "comment_sentiment_summary"
                changed[summary] = self._replaced(summary, self.tables[summary].read(parts),
                                                  marts.comment_sentiment_summary(table.read(parts)), parts)
        return changed

    def _replaced(self, name: str, before: DataFrame, after: DataFrame, parts: set[str]) -> tuple[int, int, int]:
        self.tables[name].replace(after.withColumn("part", part_of(name)), parts)
        return differences(before, self.tables[name].read(parts), KEYS[name])  # ``before`` reads files that stay


def load_and_update(house: Warehouse, gold: PartedGold, landing: DataFrame, scorer: Scorer, now: str) -> DataFrame:
    """One load into ``house`` with scoring, after which only touched parts of ``gold`` are replaced; changes per table."""
    before = {name: table.read().count() for name, table in gold.tables.items()}
    loaded = house.load(landing, now).inserted
    rescored = house.score(scorer, now)
    changed = gold.update(loaded, rescored, house.scores())
    return house.spark.createDataFrame(
        [(name, before[name], gold.tables[name].read().count(), *changed[name]) for name in GOLD_TABLES],
        "table_name string, rows_before bigint, rows_after bigint, added_rows bigint, removed_rows bigint, changed_rows bigint")


def refresh_touched_gold(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Store gold, load the landed fetches and update only what they touched; changes per table."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "refresh_touched_gold")
    house = Warehouse(spark, root, [table_path(tables_dir, "raw_social_events")], t.earlier_scores)
    gold = PartedGold(spark, f"{root}/gold_parts")
    gold.build(house.bronze.read(), house.scores())
    return load_and_update(house, gold, t.landing, t.scorer, now)
