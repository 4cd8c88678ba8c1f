"""Vectors as dense blocks, so that each task compares one block of rows with one block of queries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is complete and finite and as long as most vectors are."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(F.col(vector).isNotNull() & ~bad & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return whole.filter(F.size(vector) == (lengths[0]["n"] if lengths else 0))


def packed(values: pd.Series, kind: type) -> np.ndarray:
    """A column of equally long byte strings as a matrix, one row each."""
    return np.frombuffer(b"".join(values), dtype=kind).reshape(len(values), -1)


def against_all(rows: DataFrame, queries: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                schema: str, rows_per_block: int = 8192, queries_per_block: int = 4096) -> DataFrame:
    """``compare(rows, queries)`` for every block of ``rows`` and every block of ``queries``; both have an ``id``.

    Blocks have a fixed size, so a task's memory doesn't grow with the tables.
    """
    row_blocks = max(1, -(-rows.count() // rows_per_block))
    query_blocks = max(1, -(-queries.count() // queries_per_block))
    left = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks))).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    right = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).withColumn(
        "row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))))
    empty = pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return compare(a, b) if len(a) and len(b) else empty

    return left.groupBy("row_block", "query_block").cogroup(
        right.groupBy("row_block", "query_block")).applyInPandas(run, schema)


def best(found: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows of each ``query_id`` in ``order``, with their ``rank`` from 1."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(
        F.col("rank") <= k)
