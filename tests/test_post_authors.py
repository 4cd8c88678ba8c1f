"""The feed's authors are the rows the user dimension has for them."""

from __future__ import annotations

import pytest

from engagekit.operators.marts import dim_users, post_authors


@pytest.mark.parametrize("followers", [7, None], ids=["followers known", "followers unknown"])
def test_authors_equal_their_rows_of_the_user_dimension(spark, followers):
    at = "cast('2025-01-0{}' as timestamp_ntz)".format
    tt_posts = spark.sql(f"""
        select * from values ('a', 'old', cast({followers or 'null'} as bigint), cast(null as bigint), {at(1)}),
                             (null, 'nobody', cast(null as bigint), cast(null as bigint), {at(1)})
        as t(user_id, username, author_followers, author_total_videos, ingested_at)""")
    tt_comments = spark.sql(f"""
        select * from values ('a', 'new', {at(2)}), ('b', 'reader', {at(2)}), (null, 'no one', {at(3)})
        as t(user_id, author_username, ingested_at)""")
    ig_posts = spark.sql(f"""
        select * from values ('a', 'other', 5L, 1L, true, {at(1)})
        as t(user_id, author_username, author_followers, author_total_posts, author_is_verified, ingested_at)""")
    ig_comments = spark.sql(f"""
        select * from values ('a', 'renamed', true, {at(4)}), ('c', 'guest', false, {at(4)})
        as t(user_id, author_username, author_is_verified, ingested_at)""")
    tables = tt_posts, tt_comments, ig_posts, ig_comments
    everyone = {tuple(r) for r in dim_users(*tables).collect()}
    authors = {tuple(r) for r in post_authors(*tables).collect()}
    assert authors == {r for r in everyone if r[1] in ("a", None)}
    assert {r[2] for r in authors} == {"old" if followers else "new", "no one", "other"}
