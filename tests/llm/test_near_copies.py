"""The similarity join against all pairs of small documents made up for the tests."""

from __future__ import annotations

import random

import engagekit.llm.near_copies as near
from engagekit.llm.components import components

SCHEMA = "doc_id long, text string, node string, component string"


def by_hand(rows, words=5):
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def documents():
    rng, texts = random.Random(8), [None, "", "  ", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e"]
    passage = [f"p{i}" for i in range(60)]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 130]))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_join_equals_all_pairs(spark):
    rows = documents()
    df = spark.createDataFrame([(*r, "n", "c") for r in rows + rows[:9]], SCHEMA)
    found = near.near_copies(df).collect()
    assert len(found) == len(rows) + 9
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_hand(rows)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near, "PART_WEIGHT", 300)
    rows = documents()
    found = near.near_copies(spark.createDataFrame([(*r, "n", "c") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_hand(rows)


def test_empty_table(spark):
    assert near.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
