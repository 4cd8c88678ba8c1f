"""Gold updated in parts equals gold built anew, and leaves other parts alone."""

from __future__ import annotations

import pytest

from engagekit.plans.context import Tables
from engagekit.plans.refresh import GOLD_TABLES, build_gold
from engagekit.plans.touched import PartedGold, differences, load_and_update
from engagekit.plans.warehouse import Warehouse
from engagekit.sources.gold import gold_table
from engagekit.sources.tables import table_path


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_update_equals_a_full_build(spark, scratch, request, tables):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    house = Warehouse(spark, scratch, [table_path(folder, "raw_social_events")], t.earlier_scores)
    gold = PartedGold(spark, f"{scratch}/gold_parts")
    gold.build(house.bronze.read(), house.scores())
    changes = {r.table_name: r for r in load_and_update(house, gold, t.landing, t.scorer, "2025-07-12 00:00:00").collect()}

    build_gold(spark, house.bronze.read(), house.scores(), f"{scratch}/anew")
    for name in GOLD_TABLES:
        updated, anew = gold.tables[name].read(), gold_table(spark, f"{scratch}/anew", name)
        assert updated.exceptAll(anew).isEmpty() and anew.exceptAll(updated).isEmpty(), name
        r = changes[name]
        assert r.rows_after == r.rows_before + r.added_rows - r.removed_rows == updated.count()
    assert changes["fct_social_comments"].added_rows > 0 and changes["fct_social_comments"].changed_rows > 0
    posts = gold.tables["fct_social_posts"]
    assert len(posts.changes()) == 2 and sum("/00000001/" in f for f in posts.folders().values()) > 10

    again = load_and_update(house, gold, t.landing, t.scorer, "2025-07-13 00:00:00").collect()
    assert all((r.added_rows, r.removed_rows, r.changed_rows) == (0, 0, 0) for r in again)


def test_building_stores_each_row_once(spark, scratch, small, monkeypatch):
    t = Tables(spark, small)
    stored, store = [], type(t.bronze).checkpoint
    monkeypatch.setattr(type(t.bronze), "checkpoint", lambda df, *a: stored.append(df.columns) or store(df, *a))
    gold = PartedGold(spark, scratch)
    gold.build(t.bronze, t.cache)
    assert stored == []
    assert gold.tables["fct_social_posts"].read().count() == t.posts.count()


def test_differences_see_every_change(spark):
    schema = "k string, seen timestamp_ntz, a string, b string"
    rows = [("same", "2025-01-01 00:00:00.000001", None, "x"), ("time", "2025-01-01 00:00:00.000001", None, "x"),
            ("moved", None, None, "x"), ("gone", None, None, None)]
    now = [rows[0], ("time", "2025-01-01 00:00:00.000002", None, "x"), ("moved", None, "x", None), ("new", None, None, None),
           ("newer", None, None, None)]

    def table(rows):
        return spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string")).selectExpr(
            "k", "cast(seen as timestamp_ntz) seen", "a", "b")

    assert differences(table(rows), table(now), ["k"]) == (2, 1, 2)
