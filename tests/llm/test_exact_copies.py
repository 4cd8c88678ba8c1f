"""Exact copies against a dictionary of texts; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from engagekit.llm.exact_copies import document_copies, exact_copies

SCHEMA = "doc_id long, text string, keep_id string, run int"


def by_hand(rows, keep):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(i)
    pick = min if keep == "smallest" else max
    return sorted(((i, pick((x for x in ids if x is not None), default=None), len(ids), digest)
                   for digest, ids in groups.items() for i in ids), key=str)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_over_many_runs(spark, keep):
    rows = [(i, ["hot", "hot", None, "", "hot ", f"own {i}", f"pair {i // 14}", "é" * 50_000][i % 8], "x", i)
            for i in range(700)]
    rows += [(5, "own 5", None, None), (None, "hot", None, None), (None, "nobody's", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(70)  # three levels of runs
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")  # entries go on from batch to batch
    try:
        found = exact_copies(docs, keep=keep).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in found), key=str) == by_hand(rows, keep)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.digest for r in found}) == len({r.digest for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_texts_can_be_normalised_first(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([(1, "A b", None, 1), (2, "a B", None, 1), (3, "c", None, 1)], SCHEMA)
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_copies(docs, normalised=F.lower).collect()}
    assert found == {1: (1, True), 2: (1, False), 3: (3, True)}


def test_empty_table_and_unknown_choice(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).collect() == []
    with pytest.raises(ValueError):
        exact_copies(empty, keep="any")


def test_documents(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    found = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in document_copies(spark, small).collect()]
    assert sorted(found, key=str) == by_hand(rows, "largest")
