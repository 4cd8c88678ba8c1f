"""Mixing document sources to target weights, in exact and repeatable shares.

A source's documents fall into blocks of about ``block_words`` words. A source
whose share exceeds its size is read whole one or more times, and the rest of its
share is drawn as whole blocks in a fixed random order; of the last block only
the documents that still fit are taken. A document with more than a hundredth of
its source's target is a block by itself, passed over where it doesn't fit, so that
the room it leaves goes to the blocks after it. The drawn blocks of all sources are then
dealt to output shards down a splitting tree: at every node a multivariate
hypergeometric draw fixes how many blocks of each source go left and right, as
if all blocks were shuffled together, without ever ordering them globally.

Defined results: sizes count words between ASCII white space, 0 for a NULL text;
a NULL source is the last source; rows of one doc_id are drawn alike; documents
without words are drawn when their block is and add nothing; an empty table gives
an empty mix. Everything depends only on ``seed`` and the rows, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.tables import free_name, read, sized_for_join


#: Words in an output shard, which one task shuffles, and blocks of a source: beyond that many, blocks grow instead.
SHARD_WORDS, MOST_BLOCKS = 4_000_000, 50_000


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """Target words per source from (source, words), one row per source.

    Weights repeat over the sources in code point order, NULL last. A source stops at
    ``limit`` times its words; what it leaves goes to the others by weight. The result is
    ``min(limit * words, level * weight)`` for the one level that spends the whole share.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    full = sizes.withColumn("weight", weight).withColumn("most", limit * F.col("words"))
    # Sources fill up in the order of most / weight. Once the first ones are full, the level
    # is what is left divided by the weight of the rest; it holds if the next one isn't full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("words").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = full.withColumn("level", left / rest)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return levels.withColumn("level", F.first(holds, ignorenulls=True).over(whole)).select(
        "source", "words", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (blocks per source) to ``shards``: a matrix of shards x sources with those sums.

    Every split gives each side its share of all blocks and draws which sources they are of.
    """
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    total = int(quotas.sum())
    left = rng.multivariate_hypergeometric(quotas, total * half // shards, method="marginals")
    return np.vstack([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def _dealt(quotas: pd.DataFrame, shards: int, seed: int) -> pd.DataFrame:
    """Which of each source's units, numbered from 1, go to which shard."""
    quotas = quotas.sort_values("source", na_position="last", kind="stable")
    dealt = split_quotas(quotas["drawn"].to_numpy(np.int64), shards, np.random.default_rng(seed))
    shard, source = np.nonzero(dealt)
    last = dealt.cumsum(axis=0)[shard, source]
    return pd.DataFrame({"source": quotas["source"].to_numpy()[source], "shard": shard,
                         "first": last - dealt[shard, source] + 1, "last": last})


def _with_room(blocks: pd.DataFrame) -> pd.DataFrame:
    """One source's blocks with the words left for each when its turn comes; single documents go in whole or not at all."""
    blocks = blocks.sort_values(["turn", "block"], kind="stable")
    left, room = float(blocks["rest"].iloc[0]), []
    for block, words in zip(blocks["block"], blocks["words"], strict=True):
        room.append(0.0 if block < 0 and words > left else left)
        left = max(left - min(words, room[-1]), 0.0)
    return blocks.assign(room=room)[["source", "block", "words", "passes", "room"]]


def _fitting(docs: pd.DataFrame) -> pd.DataFrame:
    """The documents of one block that fit into the words left for it, tried in random order."""
    docs = docs.sort_values(["order", "doc"], kind="stable")
    room, keep = docs["room"].iloc[0], []
    for words in docs["words"]:
        keep.append(words <= room)
        room -= words * keep[-1]
    return pd.DataFrame({"source": docs["source"].iloc[:1], "block": docs["block"].iloc[:1],
                         "fitting": [docs.loc[keep, "doc"].tolist()]})


def planned_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                block_words: int = 100_000, block_rows: int = 10_000, shards: int | None = None, seed: int = 17) -> DataFrame:
    """The key, source and size of every row with its source's words and target and where the mix takes it.

    ``shards`` has one output shard for each time the row is taken, and is empty for rows left out. Unless
    their number is given, it follows the data, with about ``SHARD_WORDS`` words each.
    """
    def order(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    sized = docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), word_count(text).alias("words"))
    totals = sized.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("rows")).checkpoint()
    if shards is None:
        shards = max(1, -(-int(share * (totals.agg(F.sum("words")).first()[0] or 0)) // SHARD_WORDS))
    targets = source_targets(totals.select("source", "words"), weights, share, limit).withColumnsRenamed(
        {"source": "of", "words": "source_words"})
    sources = (totals.select("source", "rows").join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")
               .withColumn("blocks", F.least(F.lit(MOST_BLOCKS), F.greatest(F.ceil(F.col("source_words") / block_words),
                                                                            F.ceil(F.col("rows") / block_rows))))
               .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_words")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_words")))
    placed = sized.join(sized_for_join(sources), F.col("source").eqNullSafe(F.col("of")))
    # Long documents have negative block numbers; all rows of such a document go there.
    is_long = (F.col("blocks") > 1) & (F.col("rest") > 0) & (
        F.col("words") > F.greatest(F.col("target") / 100, F.col("source_words") / 10_000))
    long = sized_for_join(placed.filter(is_long).select(
        F.col("source").alias("long_of"), F.col("doc").alias("long_doc"), F.lit(True).alias("long")).distinct())
    placed = (placed.join(long, F.col("source").eqNullSafe(F.col("long_of")) & F.col("doc").eqNullSafe(F.col("long_doc")),
                          "left")
              .withColumn("block", F.when(F.col("long"), -1 - order("doc").bitwiseAND(F.lit((1 << 62) - 1)))
                          .otherwise(F.pmod(order("doc"), "blocks"))).drop("long_of", "long_doc", "long"))

    # What is left of a source's target after whole passes is read from its blocks in random order.
    blocks = (placed.groupBy("source", "block").agg(F.sum("words").alias("words"), F.first("passes").alias("passes"),
                                                    F.first("rest").alias("rest"))
              .withColumn("turn", order("block")).groupBy("source").applyInPandas(
                  _with_room, "source string, block long, words long, passes long, room double")
              .withColumn("extra", (F.col("room") > 0).cast("int"))).checkpoint()
    last = sized_for_join(blocks.filter((F.col("room") > 0) & (F.col("room") < F.col("words")))
                          .select(F.col("source").alias("of"), F.col("block").alias("at"), "room"))
    fitting = (placed.select("source", "block", "doc", "words")
               .join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
               .groupBy("source", "block", "doc").agg(F.sum("words").alias("words"), F.first("room").alias("room"))
               .withColumn("order", order("doc", "block"))
               .groupBy("source", "block").applyInPandas(
                   _fitting, f"source string, block long, fitting array<{dict(sized.dtypes)['doc']}>"))

    # Each pass over a block is one unit; the splitting tree says how many of a source's go to which shard.
    ends = (blocks.groupBy("source").agg(F.sum(F.col("passes") + F.col("extra")).alias("drawn"))
            .groupBy().applyInPandas(lambda q: _dealt(q, shards, seed), "source string, shard int, first long, last long")
            .select(F.col("source").alias("of"), "shard", F.explode(F.sequence("first", "last")).alias("at")))
    turn = Window.partitionBy("source").orderBy(order("block", "pass"), "block", "pass")
    units = (blocks.filter(F.col("passes") + F.col("extra") > 0)
             .select("source", "block", F.explode(F.sequence(F.lit(1), (F.col("passes") + F.col("extra")).cast("int")))
                     .alias("pass"))
             .withColumn("place", F.row_number().over(turn))
             .join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
             .groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("units")))
    chosen = (units.join(fitting.withColumnsRenamed({"source": "of", "block": "at"}),
                         F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left")
              .select(F.col("source").alias("of"), F.col("block").alias("at"), F.col("units.shard").alias("dealt"),
                      "fitting"))
    left_out = F.col("fitting").isNotNull() & ~F.array_contains("fitting", F.col("doc"))
    taken = F.when(left_out, F.slice("dealt", 1, F.size("dealt") - 1)).otherwise(F.col("dealt"))
    return (placed.drop("of").join(sized_for_join(chosen), F.col("source").eqNullSafe(F.col("of"))
                                   & (F.col("block") == F.col("at")), "left")
            .select(F.col("doc").alias(key), F.col("source").alias(source), F.col("words").alias("size"),
                    F.col("source_words").alias("source_size"), "target",
                    F.coalesce(taken, F.array().cast("array<int>")).alias("shards")))


def mixed(docs: DataFrame, key: str = "doc_id", seed: int = 17, **plan) -> DataFrame:
    """The mix itself: every row as often as it is taken, a partition for each shard, in random order within it."""
    own, shard = free_name(docs, "_own"), free_name(docs, "_shard")
    taken = planned_mix(docs, key, seed=seed, **plan).filter(F.size("shards") > 0)
    taken = sized_for_join(taken.select(F.col(key).alias(own), F.col("shards").alias(shard)).dropDuplicates([own]))
    shards = (taken.agg(F.max(F.array_max(shard))).first()[0] or 0) + 1
    return (docs.join(taken, docs[key].eqNullSafe(F.col(own))).select(*docs.columns, F.explode(shard).alias(shard))
            .repartitionById(shards, F.col(shard)).sortWithinPartitions(F.xxhash64(F.lit(seed), key, shard), key)
            .select(docs.columns))


def weighted_document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    return planned_mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
