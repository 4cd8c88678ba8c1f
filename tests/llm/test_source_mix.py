"""The source mix against targets worked out step by step; the documents are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm import source_mix
from engagekit.llm.source_mix import mixed, planned_mix, source_targets, split_quotas

SCHEMA = "doc_id long, text string, source string, size string, shards int"


def poured(sizes, weights=(5, 2, 1), share=1.5, limit=2.0):
    """Share out, cap, and share out the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if target[s] > limit * sizes[s]]
        if not over:
            return full | target
        full |= {s: limit * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 50, "c": 900, None: 10},
                                   {"a": 0, "b": 7, "Z": 3, "é": 40, "c": 0}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, words long")
    assert {r.source: r.target for r in source_targets(rows).collect()} == pytest.approx(poured(sizes))


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([5, 0, 40, 13])
    dealt = split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 2


def documents(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3], "x", 1) for i in range(300)]
    return spark.createDataFrame([*rows, (900, None, "a", None, None), (901, "one two", None, None, None),
                                  (None, "no key", "b", None, None)], SCHEMA)


def test_taken_words_meet_the_targets(spark):
    found = planned_mix(documents(spark), block_words=100, shards=8)
    rows = found.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("source_size"),
                                       F.first("target").alias("target"), F.max(F.size("shards")).alias("most"),
                                       F.sum(F.col("size") * F.size("shards")).alias("taken")).collect()
    for r in rows:
        assert r["size"] == r["source_size"] and r["most"] <= 2 and r["target"] - 7 <= r["taken"] <= r["target"]
    again = planned_mix(documents(spark).repartition(5), block_words=100, shards=8)
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))


def test_a_very_long_document_leaves_its_room_to_others(spark):
    rows = [(1000 * k + i, "w " * (3000 if i == 0 else 30), f"site {k}", "x", 1) for k in range(24) for i in range(301)]
    found = planned_mix(spark.createDataFrame(rows, SCHEMA), weights=(1,), share=0.6, block_words=1000, shards=2)
    for r in found.groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"),
                                         F.first("target").alias("target")).collect():
        assert 0.98 * r.target <= r.taken <= r.target


def test_mix_has_each_row_as_often_as_planned(spark):
    docs = documents(spark)
    times = {r.doc_id: len(r.shards) for r in planned_mix(docs, block_words=100, shards=8).collect()}
    rows = mixed(docs, block_words=100, shards=8)
    assert rows.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in rows.groupBy("doc_id").count().collect()}
    assert counts == {d: n for d, n in times.items() if n}
    assert rows.rdd.getNumPartitions() <= 8


def test_number_of_shards_follows_the_words(spark, monkeypatch):
    docs = documents(spark)
    for words, shards in ((100, 19), (10_000, 1)):
        monkeypatch.setattr(source_mix, "SHARD_WORDS", words)
        dealt = planned_mix(docs, block_words=20).select(F.explode("shards")).distinct().count()
        assert shards - 2 <= dealt <= shards


def test_empty_table(spark):
    assert planned_mix(spark.createDataFrame([], SCHEMA)).collect() == []
