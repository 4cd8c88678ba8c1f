"""People behind user accounts: accounts that ever used the same handle, directly or through others."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import surrogate_key


def handles_used(sightings: DataFrame) -> DataFrame:
    """(user_key, handle): every handle of every user, A to Z in lower case; placeholders are no handles."""
    handle = F.translate("username", string.ascii_uppercase, string.ascii_lowercase)
    return sightings.where(F.col("native_user_id").isNotNull()).select(
        surrogate_key("platform", "native_user_id").alias("user_key"), handle.alias("handle")).where(
        ~F.col("handle").isin("", "unknown")).distinct()


def linked_users(links: DataFrame) -> DataFrame:
    """(user_key, person_key): the smallest user_key that each user reaches over shared handles.

    In each round a user takes the smallest key found among users of its handles, then that user's own finding,
    so long chains shorten quickly. It ends when nobody finds a smaller key."""
    links = links.checkpoint()
    found = links.select("user_key").distinct().withColumn("person_key", F.col("user_key")).checkpoint()
    moved = not found.isEmpty()
    while moved:
        by_handle = links.join(found, "user_key").groupBy("handle").agg(F.min("person_key").alias("person_key"))
        nearest = links.join(by_handle, "handle").groupBy("user_key").agg(F.min("person_key").alias("near"))
        further = found.select(F.col("user_key").alias("near"), F.col("person_key").alias("far"))
        after = nearest.join(further, "near").join(found, "user_key").select(
            "user_key", F.least("near", "far").alias("new_key"), "person_key").checkpoint()
        moved = not after.where(F.col("new_key") != F.col("person_key")).isEmpty()
        found = after.select("user_key", F.col("new_key").alias("person_key"))
    return found


def people(users: DataFrame, sightings: DataFrame) -> DataFrame:
    """Every user with its person, and that person's number of users and platforms."""
    known = users.where(F.col("native_user_id").isNotNull()).select("user_key", "platform", "native_user_id")
    rows = known.join(linked_users(handles_used(sightings)), "user_key", "left").withColumn(
        "person_key", F.coalesce("person_key", "user_key"))
    sizes = rows.groupBy("person_key").agg(F.count(F.lit(1)).alias("person_users"),
                                           F.count_distinct("platform").alias("person_platforms"))
    return rows.join(sizes, "person_key").select(
        "user_key", "platform", "native_user_id", "person_key", "person_users", "person_platforms")
