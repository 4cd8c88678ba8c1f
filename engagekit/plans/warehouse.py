"""A warehouse folder that runs build on: bronze, score cache, gold and the list of erased users.

Every refresh loads what has landed into bronze as the last run left it, scores the new
comments and rebuilds gold. Each step writes new files and finds out by itself what is
left to do, so a run that was stopped half-way is completed by running it again.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import ntz
from engagekit.functions.sentiment import Scorer
from engagekit.operators import erasure, ingest, scoring
from engagekit.plans.context import Tables
from engagekit.plans.ingest import LoadResult, load_landing
from engagekit.plans.refresh import build_gold, write_counted
from engagekit.sources.bronze import BronzeLog
from engagekit.sources.store import VersionedTable, new_run_dir
from engagekit.sources.tables import SCORE_SCHEMA, table_path

log = logging.getLogger(__name__)


class Warehouse:
    """The tables under ``root``; they start from ``bronze_paths`` and ``scores``, which stay as they are."""

    def __init__(self, spark: SparkSession, root: str, bronze_paths: Sequence[str] = (), scores: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BronzeLog(spark, bronze_paths, f"{self.root}/raw_social_events_loads")
        self.first_scores = scores
        self.score_versions = VersionedTable(spark, f"{self.root}/score_cache", SCORE_SCHEMA)
        self.erased_versions = VersionedTable(spark, f"{self.root}/erased_users", erasure.USERS_SCHEMA)

    def scores(self) -> DataFrame:
        """The score cache as the last run left it."""
        current = self.score_versions.latest()
        if current is None:
            current = self.first_scores
        return self.spark.createDataFrame([], SCORE_SCHEMA) if current is None else current

    def load(self, landing: DataFrame, now: str) -> LoadResult:
        """Append landed events that bronze lacks, but none by erased users."""
        return load_landing(self.spark, landing, self.bronze, now, f"{self.root}/quarantine", uuid.uuid4().hex,
                            erased_users=self.erased_versions.latest())

    def score(self, scorer: Scorer, now: str) -> DataFrame:
        """Score comments loaded since the last run and put them into the cache; returns their rows."""
        cache = self.scores()
        path = f"{self.root}/new_scores/{uuid.uuid4().hex}"
        count = write_counted(scoring.new_scores_by_mark(self.bronze.read(), cache, scorer, now), path)
        new = self.spark.read.schema(SCORE_SCHEMA).parquet(path)
        if count:
            self.score_versions.write_next(scoring.upsert(cache, new))
        return new

    def build_gold(self, env: str = "prod") -> dict[str, int]:
        """Replace the gold tables; returns the rows of each."""
        return build_gold(self.spark, self.bronze.read(), self.scores(), self.root, env)

    def erase(self, users: DataFrame) -> None:
        """Take all events and scores of ``users`` (platform, native_user_id) out, and keep later loads from bringing them back.

        Only loads that hold such events are written anew. What was replaced is logged, not deleted:
        removing old files is up to whoever owns the folder."""
        known = self.erased_versions.latest()
        users = users.select("platform", "native_user_id").distinct()
        if known is None or not users.exceptAll(known).isEmpty():
            self.erased_versions.write_next(users if known is None else users.union(known).distinct())
        events = erasure.events_of(self.bronze.read(), users).checkpoint()
        for old in self.bronze.rewrite_without(events.select("event_id").distinct()):
            log.info("replaced, to be removed: %s", old)
        keys = events.select("comment_key").where(F.col("comment_key").isNotNull())
        scores = self.scores()
        if not scores.join(keys, "comment_key", "left_semi").isEmpty():
            self.score_versions.write_next(scores.join(keys, "comment_key", "left_anti"))


def daily_refresh_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh an empty warehouse day by day, as if each day's fetches were loaded at the midnight after; one row per day.

    Run again with the same ``output_dir``, it goes on from the tables it left there."""
    t = Tables(spark, tables_dir)
    house = Warehouse(spark, output_dir or new_run_dir(spark, "daily_refresh_history"))
    day = F.to_date("landed_at").alias("day")
    rejected = {r["day"]: r["count"] for r in ingest.quarantined(t.landing).groupBy(day).count().collect()}
    runs = []
    for run in t.landing.groupBy(day).count().orderBy("day").collect():  # one row per calendar day
        start, end = str(run["day"]), str(run["day"] + timedelta(days=1))
        landed = t.landing.where((F.col("landed_at") >= ntz(start)) & (F.col("landed_at") < ntz(end)))
        inserted = house.load(landed, end).inserted_rows
        scored = house.score(t.scorer, end).count()
        gold = house.build_gold()
        runs.append((run["day"], run["count"], rejected.get(run["day"], 0), inserted, scored, house.bronze.read().count(),
                     house.scores().count(), gold["fct_social_posts"], gold["fct_social_comments"]))
    return spark.createDataFrame(runs, "run_date date, fetches bigint, rejected_fetches bigint, inserted_events bigint, "
                                       "comments_scored bigint, bronze_rows bigint, cache_rows bigint, post_rows bigint, "
                                       "comment_rows bigint")


# Users whose erasure the job below shows: the most active commenter and an author of posts.
SHOWN_ERASURES = (("tiktok", "6799999999999990001"), ("tiktok", "6900000000000000013"))


def erase_users(spark: SparkSession, tables_dir: str, users: Sequence[tuple[str, str]] = SHOWN_ERASURES,
                output_dir: str | None = None) -> DataFrame:
    """Erase ``users``, (platform, native id) pairs, from bronze, score cache and gold; rows of each table before and after."""
    t = Tables(spark, tables_dir)
    house = Warehouse(spark, output_dir or new_run_dir(spark, "erase_users"), [table_path(tables_dir, "raw_social_events")],
                      t.earlier_scores)

    def counts() -> dict[str, int]:
        return {"raw_social_events": house.bronze.read().count(), "score_cache": house.scores().count()} | house.build_gold()

    before = counts()
    house.erase(spark.createDataFrame(list(users), erasure.USERS_SCHEMA))
    after = counts()
    return spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                 "table_name string, rows_before bigint, rows_after bigint")
