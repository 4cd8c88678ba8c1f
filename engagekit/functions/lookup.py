"""Word lists that token arrays are looked up in.

A short list becomes constants of the plan: it is spread over as many small maps
as it has words, and a word's hash says which map holds it, so a lookup needs no
shuffle. A longer list stays a table and is joined with the words that occur, which
gives every row a map of just its own entries. Both ways return the same values.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest list written into a plan.
MAX_CONSTANT_WORDS = 5_000

LookUp = Callable[[Column], Column]


class WordList:
    """A list of (word, value); of several values for one word the greatest counts."""

    def __init__(self, words: DataFrame, value_type: str):
        self.words = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.max("value").alias("value"))
        self.value_type = value_type

    @cached_property
    def _constant(self) -> LookUp | None:
        rows = self.words.select("word", F.to_json(F.struct("value")).alias("entry"), F.xxhash64("word").alias("hash")).limit(
            MAX_CONSTANT_WORDS + 1).collect()
        if len(rows) > MAX_CONSTANT_WORDS:
            return None
        size = max(1, len(rows))
        buckets: list[dict] = [{} for _ in range(size)]
        for row in rows:
            buckets[row["hash"] % size][row["word"]] = json.loads(row["entry"]).get("value")
        table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{self.value_type}>>")
        return lambda word: F.get(table, F.pmod(F.xxhash64(word), F.lit(size)).cast("int"))[word]

    def attached(self, df: DataFrame, tokens: str) -> tuple[DataFrame, LookUp]:
        """``df``, and a column function word -> value for the words of its ``tokens`` column, NULL for unknown ones.

        The returned frame may have the columns ``_list_key`` and ``_list_entries`` on top."""
        if self._constant is not None:
            return df, self._constant
        key = F.when(F.size(tokens) > 0, F.md5(F.array_join(tokens, " ")))
        keyed = df.withColumn("_list_key", key).checkpoint()  # read twice below
        entries = (keyed.where(F.col("_list_key").isNotNull()).select("_list_key", F.explode(tokens).alias("word")).distinct()
                   .join(self.words, "word").groupBy("_list_key")
                   .agg(F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias("_list_entries")))
        return keyed.join(entries, "_list_key", "left"), lambda word: F.col("_list_entries")[word]


HELPER_COLUMNS = ("_list_key", "_list_entries")
