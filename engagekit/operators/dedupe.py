"""Keep the first row per key under a total order.

``row_number() == 1`` over a key window is planned with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key and a hot key (many deliveries of one event, or every NULL id in
one group) does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value: the first under ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Largest key set shipped to every task when filtering a big table by a small one.
MAX_BROADCAST_KEYS = 2_000_000


def without_known_keys(batch: DataFrame, known: DataFrame, key: str,
                       max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``batch`` whose ``key`` does not occur in ``known``.

    ``known`` is the large side (every id ever loaded). When the batch's keys
    are few enough (checked), they are broadcast and ``known`` is filtered to
    those keys where it is read, so the large side is never shuffled; the
    remaining anti join is between two small inputs. Larger batches fall
    back to a shuffled anti join."""
    keys = batch.select(key).where(F.col(key).isNotNull())
    if keys.count() <= max_broadcast_keys:
        seen = known.select(key).join(F.broadcast(keys), key, "left_semi")
        return batch.join(seen, key, "left_anti")
    return batch.join(known.select(key), key, "left_anti")


def join_checked_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                       max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its row count
    is within ``max_rows`` (checked first), so a hot key on the big side is
    never gathered into one shuffle partition; otherwise a shuffled join."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
