"""People behind accounts; names are made up for the tests."""

from __future__ import annotations

from engagekit.functions.columns import surrogate_key
from engagekit.operators.people import people
from engagekit.plans.audits import people_across_platforms


def test_users_linked_through_others_are_one_person(spark):
    chain = [("tiktok" if i % 2 else "instagram", f"u{i}", name) for i in range(12) for name in (f"H{i}", f"h{i + 1}")]
    alone = [("tiktok", "x", "Unknown"), ("tiktok", "y", "unknown"), ("tiktok", "z", None), ("tiktok", "w", "")]
    sightings = spark.createDataFrame(chain + alone + chain, "platform string, native_user_id string, username string")
    users = sightings.select(surrogate_key("platform", "native_user_id").alias("user_key"), "platform",
                             "native_user_id").distinct()
    rows = {r.native_user_id: r for r in people(users, sightings).collect()}
    linked = [rows[f"u{i}"] for i in range(12)]
    assert len(rows) == 16 and {r.person_key for r in linked} == {min(r.user_key for r in linked)}
    assert {(r.person_users, r.person_platforms) for r in linked} == {(12, 2)}
    assert all(rows[i].person_key == rows[i].user_key and rows[i].person_users == 1 for i in "xyzw")


def test_every_known_user_has_one_person(spark, small):
    rows = people_across_platforms(spark, small).collect()
    assert rows and len({r.user_key for r in rows}) == len(rows) and all(r.person_key <= r.user_key for r in rows)
