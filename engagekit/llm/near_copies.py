"""Similarity join of documents on word n-grams with signature trees.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams (shingles) reaches a threshold. The join runs in these steps:

1. Documents with the same set become one. Each distinct set gets a signature,
   a bitmap of its shingles, and a short sample of them for finding partners.
2. Documents that share a sampled shingle meet in a group. A signature tree over
   the group holds in each node the OR of the bitmaps below it and the range of
   their sizes; pairs of nodes are compared from the top, and a pair whose largest
   possible overlap is too small is dropped with everything below it.
3. What survives is joined into clusters, in which the full sets are compared, again
   down a signature tree. Documents that are already connected need no comparison.

The sample has the rarest-first prefix that any partner must hit, cut where the
chance to miss a partner is under 1e-13, about that of two 64-bit shingle hashes
being equal. Groups and clusters beyond a fixed weight are split into parts that
are compared pair by pair, so that no task has to hold them.

Defined results: NULL and empty texts and texts without words have no shingles and
are alone; texts with fewer words than ``words`` are one shingle; copies are linked
however many there are; rows with the same key are one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import components
from engagekit.llm.tables import read, sized_for_join, written
from engagekit.llm.words import shingles, text_slices, word_hashes

MISSED = 1e-13
LEAF = 32
#: Shingles in one part of a group; a task holds two parts.
PART_WEIGHT = 2_000_000


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, first = word_hashes(texts)
    return [shingles(hashes[a:b], words) for a, b in zip(first[:-1], first[1:], strict=True)]


def common_shingles(docs: DataFrame, words: int, most: int = 1 << 20) -> np.ndarray:
    """Shingles that occur in many documents, about ``most`` at the very most.

    Counts come from runs of documents and leave out what is rare in a run, so they are low
    estimates. They only decide in which order shingles are sampled, never what is linked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", 8 << 20):
                together = np.sort(np.concatenate([np.zeros(0, np.uint64), *_sets(batch["text"], words)]))
                edges = np.flatnonzero(np.append(True, together[1:] != together[:-1])) if len(together) else together
                counts = np.diff(np.append(edges, len(together))).astype(np.int64)
                often = counts >= 4
                values = together[edges[often]].view(np.int64) if len(together) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(values, 0), mask=np.append(np.zeros(len(values), bool), True)),
                     pa.array(np.append(counts[often], len(together)).astype(np.int64))], ["shingle", "on"])

    counts = docs.select("text").mapInArrow(run, "shingle long, on long").groupBy("shingle").agg(
        F.sum("on").alias("on")).checkpoint()
    total = counts.filter("shingle is null").agg(F.sum("on")).first()[0] or 0
    # No more than ``most`` shingles can each have this share of the total.
    found = counts.filter(F.col("shingle").isNotNull() & (F.col("on") >= max(64, total // most))).select("shingle")
    return np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def sampled(shingle_set: np.ndarray, common: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles under which a document looks for partners: rare ones first, each kind in hash order."""
    n = len(shingle_set)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, shingle_set), len(common) - 1)] == shingle_set
        shingle_set = np.concatenate([shingle_set[~known], shingle_set[known]])
        rare = n - int(known.sum())
    else:
        rare = n
    # A partner differs in at most this many shingles. Among the first k of both sets' rare
    # shingles together, all of them differ with a chance below (differing / rare) ** k.
    differing = n * (1 / threshold - 1)
    enough = n - math.ceil(threshold * n - 1e-9) + 1
    if rare > differing:
        enough = min(enough, math.ceil(math.log(MISSED) / math.log(differing / rare)))
    return shingle_set[:enough]


def signature(shingle_set: np.ndarray) -> bytes:
    """A bitmap of at least four bits per shingle; its length is a power of two, so longer ones can be folded."""
    bits = np.zeros(max(64, 1 << (4 * len(shingle_set) - 1).bit_length()), dtype=bool)
    bits[(shingle_set & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class SignatureTree:
    """Documents of similar length in leaves of ``LEAF``, with OR-combined bitmaps and size ranges above them."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray):
        order = np.argsort(sizes, kind="stable")
        self.rows, self.sizes, self.bitmaps = rows[order], sizes[order], bitmaps[order]
        # Shingles that share a bit with another one of their set can overlap unseen.
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        level = [(at, min(at + LEAF, len(rows))) for at in range(0, len(rows), LEAF)]
        self.nodes = {span: self._node(span, ()) for span in level}
        while len(level) > 1:
            pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
            level = [(p[0][0], p[-1][1]) for p in pairs]
            self.nodes |= {span: self._node(span, tuple(p)) for span, p in zip(level, pairs, strict=True) if len(p) > 1}
        self.root = level[0]

    def _node(self, span: tuple[int, int], below: tuple):
        a, b = span
        union = np.bitwise_or.reduce([self.nodes[c][0] for c in below] if below else self.bitmaps[a:b], axis=0)
        return union, self.sizes[a], self.sizes[b - 1], self.hidden[a:b].max(), below


def _traverse(left: SignatureTree, right: SignatureTree, threshold: float,
              visit: Callable[[np.ndarray, np.ndarray], None]) -> None:
    """Give ``visit`` all pairs of rows whose largest possible overlap is enough."""
    share = threshold / (1 + threshold)  # of both sizes, that the overlap of a linked pair reaches
    open_pairs = [(left.root, right.root)]
    while open_pairs:
        a, b = open_pairs.pop()
        union_a, low_a, high_a, hidden_a, below_a = left.nodes[a]
        union_b, low_b, high_b, hidden_b, below_b = right.nodes[b]
        if high_a < threshold * low_b or high_b < threshold * low_a:
            continue
        most = int(np.bitwise_count(union_a & union_b).sum()) + min(hidden_a, hidden_b)
        if most < share * (low_a + low_b) - 1e-6:
            continue
        if below_a or below_b:
            pairs = [(x, y) for x in below_a or (a,) for y in below_b or (b,)]
            open_pairs += pairs if left is not right else [p for p in pairs if p[0] <= p[1]]
            continue
        sa, sb = slice(*a), slice(*b)
        most = np.bitwise_count(left.bitmaps[sa, None] & right.bitmaps[None, sb]).sum(axis=2, dtype=np.int64)
        most += np.minimum(left.hidden[sa, None], right.hidden[None, sb])
        x, y = np.nonzero(most >= share * (left.sizes[sa, None] + right.sizes[None, sb]) - 1e-6)
        visit(left.rows[sa][x], right.rows[sb][y])


def linked(signatures: list[bytes], sizes: np.ndarray, threshold: float,
           check: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """For each document the first one it is connected with, by pairs that can reach the threshold and pass ``check``."""
    group = np.arange(len(sizes))

    def visit(x: np.ndarray, y: np.ndarray) -> None:
        for a, b in zip(x.tolist(), y.tolist(), strict=True):
            if group[a] != group[b] and (check is None or check(a, b)):
                low, high = sorted((group[a], group[b]))
                group[group == high] = low

    widths = np.array([len(s) for s in signatures])
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        own = np.frombuffer(b"".join(signatures[r] for r in rows), dtype=np.uint64).reshape(len(rows), -1)
        tree = SignatureTree(rows, sizes[rows], own)
        _traverse(tree, tree, threshold, visit)
        # Sets of similar size can have bitmaps of twice the length, which fold onto shorter ones.
        rows = np.flatnonzero(widths == 2 * width)
        if len(rows):
            longer = np.frombuffer(b"".join(signatures[r] for r in rows), dtype=np.uint64).reshape(len(rows), 2, -1)
            _traverse(tree, SignatureTree(rows, sizes[rows], longer[:, 0] | longer[:, 1]), threshold, visit)
    return group


def _in_parts(rows: DataFrame, weight: str) -> DataFrame:
    """Rows (group, node, ...) with a column ``part``: groups beyond PART_WEIGHT meet as pairs of parts."""
    parts = sized_for_join(rows.groupBy("group").agg(F.ceil(F.sum(weight) / PART_WEIGHT).cast("long").alias("parts"))
                           .filter("parts > 1"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                         lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    return rows.join(parts, "group", "left").withColumn(
        "part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(others))).drop("parts")


def _edges(nodes: np.ndarray, group: np.ndarray) -> pd.DataFrame:
    own = np.flatnonzero(group != np.arange(len(group)))
    return pd.DataFrame({"a": nodes[own], "b": nodes[group[own]]})


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                threshold: float = 0.8) -> DataFrame:
    """(key, n_shingles, component_id) for every row: documents connected by links share the smallest key."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    common = common_shingles(docs, words)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = _sets(batch["text"], words)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                     pa.array([sampled(s, common, threshold).view(np.int64) for s in sets], pa.list_(pa.int64())),
                     pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
                    ["id", "n", "same", "sample", "bitmap"])

    sketches = written(docs.mapInArrow(
        sketch, "id long, n long, same binary, sample array<long>, bitmap binary"), "near_copies_sketches")
    # Copies: one row per distinct set stands for all of them.
    classes = written(sketches.filter("n > 0").groupBy("same").agg(F.min("id").alias("node")), "near_copies_classes")
    distinct = sketches.join(classes, (sketches["same"] == classes["same"]) & (F.col("id") == F.col("node"))).select(
        "node", "n", "sample", "bitmap").dropDuplicates(["node"])

    # Groups of documents that share a sampled shingle; of groups with the same members one is enough.
    shared = written(distinct.select("node", F.explode("sample").alias("shingle")), "near_copies_samples")
    groups = (shared.groupBy("shingle").agg(F.count("*").alias("n"),
                                            F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
              .filter("n > 1").groupBy("n", "members").agg(F.min("shingle").alias("shingle")).select("shingle"))
    met = shared.join(groups, "shingle").select(F.col("shingle").alias("group"), "node").join(
        distinct.select("node", "n", "bitmap"), "node")

    def candidates(rows: pd.DataFrame) -> pd.DataFrame:
        return _edges(rows["node"].to_numpy(), linked(list(rows["bitmap"]), rows["n"].to_numpy(), threshold))

    clusters = components(_in_parts(written(met, "near_copies_groups"), "n").groupBy("group", "part").applyInPandas(
        candidates, "a long, b long"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = _sets(batch["text"], words)
                yield pa.RecordBatch.from_arrays(
                    [batch["group"], batch["node"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["group", "node", "n", "shingles"])

    def verified(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]

        def similar(a: int, b: int) -> bool:
            few, many = sorted((sets[a], sets[b]), key=len)
            both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
            return both >= threshold * (len(few) + len(many) - both) - 1e-9

        return _edges(rows["node"].to_numpy(), linked([signature(s) for s in sets], rows["n"].to_numpy(), threshold,
                                                      similar))

    texts = docs.join(sized_for_join(clusters), F.col("id") == F.col("node")).select(
        F.col("component").alias("group"), "node", "text").mapInArrow(
            full, "group long, node long, n long, shingles binary")
    links = _in_parts(written(texts, "near_copies_sets"), "n").groupBy("group", "part").applyInPandas(
        verified, "a long, b long")
    found = components(links)
    named = classes.join(found, "node", "left").select(
        F.col("same").alias("set"), F.coalesce("component", "node").alias("component_id"))
    return sketches.join(named, F.col("same") == F.col("set"), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return near_copies(read(spark, tables_dir, "documents"))
