"""The manifest against a tree built in plain Python; the rows are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from engagekit.llm.manifest import document_manifest, manifest

SCHEMA = "doc_id long, source string, text string, path string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root and each leaf's sibling hashes (before, after), from the bottom up."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for n in run:
                beside = ("".join(nodes[m] for m in run if m < n), "".join(nodes[m] for m in run if m > n))
                for leaf in members[n]:
                    paths[leaf].append(beside)
        members = [[leaf for n in run for leaf in members[n]] for run in runs]
        nodes = [sha("".join(nodes[n] for n in run)) for run in runs]
    return nodes[0], paths


def by_hand(rows):
    """(id, leaf, subroot, root, path) of rows (id, source, leaf)."""
    groups = defaultdict(list)
    for i, source, leaf in rows:
        groups[source].append((i, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        seen, first, late = set(), [], []
        for i, leaf in sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
            (late if i is None or i in seen else first).append((i, leaf))
            seen.add(i)
        trees[source] = (first + late, *tree([leaf for _, leaf in first + late]))
    root, tops = tree([trees[s][1] for s in order])
    return sorted(((i, leaf, trees[s][1], root, path + top) for s, top in zip(order, tops)
                   for (i, leaf), path in zip(trees[s][0], trees[s][2])), key=str)


def found_in(df):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in df.collect()), key=str)


def test_trees_of_many_sizes_and_odd_rows(spark):
    rows = [(i * 977 - 9000, "big", f"text {i}", "p", i) for i in range(300)]
    rows += [(1 << (i % 62), f"s{i % 5}é", "é\n" * i, None, None) for i in range(40)]
    rows += [(7, None, None, None, None), (8, None, "", None, None), (None, None, "x", None, None)]
    rows += [(-9000, "big", "another text", None, None), (-9000, "big", "text 0", None, None), (None, "big", None, None, None)]
    rows += [(-(1 << 63), "ends", "a", None, 1), ((1 << 63) - 1, "ends", "b", None, 1), (0, "ends", "c", None, 1), (-1, "ends", "d", None, 1)]
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), ["doc_id", "source", "text"])
    assert found_in(found) == by_hand([(r[0], r[1], leaf_of(r[:3])) for r in rows])
    assert found.filter("NOT verified").isEmpty()


def test_changed_rows_fail(spark):
    rows = [(i, f"s{i % 3}", f"text {i}", None, i) for i in range(100)]
    found = manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text"],
                     received={"text": F.when(F.col("doc_id") == 42, "forged").otherwise(F.col("text"))}).collect()
    assert [r.doc_id for r in found if not r.verified] == [42]
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_single_row_and_empty_table(spark):
    one = manifest(spark.createDataFrame([(3, "a", "t", None, None)], SCHEMA), ["text"]).first()
    assert one.leaf == one.subroot == one.root == leaf_of(["t"]) and one.path == []
    assert manifest(spark.createDataFrame([], SCHEMA), ["text"]).collect() == []


def test_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").collect()
    expected = {i: (leaf, subroot, root, sha("".join(b + a for b, a in path))) for i, leaf, subroot, root, path in by_hand(
        [(r.doc_id, r.source, leaf_of([r.doc_id, r.source, r.lang, r.n_chars, r.text])) for r in docs])}
    found = document_manifest(spark, medium).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    lossy = {r.doc_id for r in docs if zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (r.text or "")}
    assert {r.doc_id for r in found if not r.verified} == lossy
