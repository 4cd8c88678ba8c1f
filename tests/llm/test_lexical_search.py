"""Ranked documents against scores computed one by one; the small texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from engagekit.llm import lexical_search
from engagekit.llm.lexical_search import benchmark_sources, ranked, shared_sums

DOCS = "doc_id long, text string, item long, score string"
ITEMS = "item_id long, text string, doc_id long"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def by_hand(docs, items, k=10):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    holding = Counter(t for _, c, _ in counted for t in c)
    total, length = len(counted), sum(n for *_, n in counted)
    queries = defaultdict(Counter)
    for i, text in {(i, text) for i, text, *_ in items}:
        queries[i] += Counter(terms(text))
    found = []
    for item, query in queries.items():
        scored = []
        for i, c, n in counted:
            m = 25 + 75 * n * total // length
            score = sum(times * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, times in query.items() if c[t])
            scored += [(-score, i is None, i)] if score > 0 else []
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return sorted(found, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("per_pass", [4096, 2])
def test_odd_rows(spark, monkeypatch, per_pass):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    docs = [(i, f"The word{i % 7} and Word{i % 3}, ünd the-rest {'long ' * (i % 5)}", 1, "x") for i in range(60)]
    docs += [(3, "again word1", None, None), (None, "word1 word2", None, None), (70, None, 1, None), (71, "", 1, None),
             (72, "!!! --", 1, None), (73, "very " * 200_000 + "long", 1, None)]
    items = [(1, "WORD1 word1 the rest", 5), (2, "ünd Ünd long the word1", 5), (3, None, None), (4, "?", None),
             (5, "nowhere", None), (None, "word2 the rest", None), (6, "word1", 1), (6, "word1", 2), (6, "long", 3), (7, "very", 1)]
    found = ranked(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows_of(found) == by_hand(docs, items)


def test_shared_sums_add_up_and_are_shared():
    rng = np.random.default_rng(7)
    common = set(range(10))
    items = [common | set(rng.integers(10, 60, 12).tolist()) for _ in range(40)] + [common, {3}]
    owner = np.repeat(np.arange(len(items)), [len(i) for i in items])
    sums = shared_sums(owner, np.concatenate([sorted(i) for i in items]), 60)
    made = [{i: 1} for i in range(60)]
    for left, right in sums.steps:
        made += [Counter(made[a]) + Counter(made[b]) for a, b in zip(left, right)]
    ends = [*sums.starts[1:], len(sums.parts)]
    assert [sum((Counter(made[p]) for p in sums.parts[a:b]), Counter()) for a, b in zip(sums.starts, ends)] == [Counter(i) for i in items]
    assert len(made) == sums.size
    assert sums.size - 60 + len(sums.parts) < 0.7 * len(owner)  # additions with sharing and without


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert ranked(docs, items.limit(0)).collect() == []
    assert ranked(docs.limit(0), items).collect() == []


def test_benchmark(spark, medium):
    def read(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{medium}/{name}.parquet").select(*columns).collect()]
    assert rows_of(benchmark_sources(spark, medium)) == by_hand(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
