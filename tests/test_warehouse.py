"""Runs that build on one warehouse folder, and users who stay erased from it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagekit.operators import ingest
from engagekit.operators.erasure import USERS_SCHEMA, with_author
from engagekit.plans.context import Tables
from engagekit.plans.warehouse import SHOWN_ERASURES, Warehouse, daily_refresh_history, erase_users
from engagekit.sources.gold import gold_table
from engagekit.sources.tables import table_path


@pytest.fixture(scope="module")
def history(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    return folder, daily_refresh_history(spark, small, folder).orderBy("run_date").collect()


def test_each_day_builds_on_the_one_before(spark, small, history):
    folder, runs = history
    landing = Tables(spark, small).landing
    assert {r.run_date: r.fetches for r in runs} == Counter(r.day for r in landing.select(F.to_date("landed_at").alias("day")).collect())
    assert sum(r.rejected_fetches for r in runs) == ingest.quarantined(landing).count()
    total = 0
    for r in runs:
        total += r.inserted_events
        assert r.bronze_rows == total and r.comments_scored <= r.inserted_events and r.cache_rows <= r.comment_rows
    at_once = {r.event_id for r in ingest.dedupe_batch(ingest.build_events(ingest.landing_items(landing))).collect()}
    stored = [r.event_id for r in Warehouse(spark, folder).bronze.read().collect()]
    assert len(stored) == len(set(stored)) and set(stored) == at_once


def test_finished_days_insert_and_score_nothing_again(spark, small, history):
    folder, runs = history
    again = daily_refresh_history(spark, small, folder).collect()
    assert all((r.inserted_events, r.comments_scored) == (0, 0) for r in again)
    assert {(r.bronze_rows, r.cache_rows, r.post_rows, r.comment_rows) for r in again} == {tuple(runs[-1])[5:]}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_erased_users_are_gone_and_stay_away(spark, small, scratch):
    t = Tables(spark, small)
    counts = {r.table_name: r for r in erase_users(spark, small, output_dir=scratch).collect()}
    house = Warehouse(spark, scratch, [table_path(small, "raw_social_events")], t.earlier_scores)
    users = spark.createDataFrame(list(SHOWN_ERASURES), USERS_SCHEMA)

    theirs = {r.event_id for r in with_author(t.bronze).join(users, ["platform", "native_user_id"]).collect()}
    assert theirs and rows(house.bronze.read()) == rows(t.bronze.where(~F.col("event_id").isin(*theirs)))
    assert counts["raw_social_events"].rows_before == t.bronze.count()
    assert counts["raw_social_events"].rows_after == house.bronze.read().count()
    assert counts["score_cache"].rows_after == house.scores().count() < counts["score_cache"].rows_before
    assert gold_table(spark, scratch, "dim_users").join(users, ["platform", "native_user_id"]).isEmpty()
    assert counts["dim_users"].rows_before - counts["dim_users"].rows_after == len(SHOWN_ERASURES)

    again = erase_users(spark, small, output_dir=scratch).collect()
    assert all(r.rows_before == r.rows_after == counts[r.table_name].rows_after for r in again)

    # Their deliveries land again, with those of somebody new.
    authors = with_author(ingest.build_events(ingest.landing_items(t.landing)).drop("v")).where(F.col("native_user_id").isNotNull())
    newcomer = authors.select("platform", "native_user_id").first()
    house.erase(spark.createDataFrame([tuple(newcomer)], USERS_SCHEMA))
    assert house.load(t.landing, "2025-07-12 00:00:00").inserted_rows > 0
    left = with_author(house.bronze.read()).select("platform", "native_user_id").distinct().collect()
    assert not {*SHOWN_ERASURES, tuple(newcomer)} & {tuple(r) for r in left}


def test_unknown_users_erase_nothing(spark, small, scratch):
    assert all(r.rows_before == r.rows_after for r in erase_users(spark, small, [("tiktok", "nobody")], scratch).collect())
