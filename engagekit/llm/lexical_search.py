"""Ranked lexical search for many items at once, with what they share computed once.

A document's score for an item is a sum over the item's terms, so two items with terms
in common share a part of that sum. Pairs of terms that stand in several items become a
sum of their own, pairs of such sums again, until nothing is shared: a graph in which every
sum is made once per document and then serves all items above it. Documents are first
reduced to counts of the items' terms, so texts are read once per pass.

The weight of a term and the damping of its count follow Okapi BM25 in whole numbers, so
results don't depend on the order of additions.

Defined results: a term is a run of ASCII letters, digits and non-ASCII characters, A-Z as
a-z; terms are told apart by 64-bit hashes; texts of any length are read whole; NULL and
texts without a term are no documents and no items; rows that share an item's id are one
item with the terms of all their different texts; repeated documents are all ranked; ties
go to the smaller document id, and rows without one come last; empty tables give an empty
result. Only the named columns are read, so others can't clash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.tables import read, written
from engagekit.llm.words import text_bytes, text_slices, word_hashes

#: Items whose shared sums are found together; more items take more passes over the texts.
ITEMS_PER_PASS = 4096
#: How far apart two sums of an item may stand, commonest first, to be tried as a pair.
NEAR = 8
#: Numbers held at a time when documents are scored.
CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).max

_TERM_BYTES = np.full(256, ord(" "), dtype=np.uint8)
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _TERM_BYTES[_c] = _c
_TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_TERM_BYTES[128:] = np.arange(128, 256)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per term of every text, and where each text's terms start (n + 1 entries)."""
    data, offsets = text_bytes(texts)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data])]
    return word_hashes(pa.Array.from_buffers(pa.large_binary(), len(texts), buffers))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, starts = term_hashes(part["text"])
            owner = np.repeat(np.arange(len(part)), np.diff(starts))
            yield pa.RecordBatch.from_arrays([part["item"].take(pa.array(owner)), pa.array(hashes.view(np.int64))],
                                             ["item", "term"])


def _term_counts(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, and which of the sorted ``vocabulary`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, starts = term_hashes(part["text"])
                owner, hashes = np.repeat(np.arange(len(part)), np.diff(starts)), hashes.view(np.int64)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                cells, counts = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
                terms = pa.array(cells % len(vocabulary), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(np.diff(starts), pa.int64()), pa.ListArray.from_arrays(ends, terms),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc", "n", "terms", "counts"])
    return run


@dataclass
class SharedSums:
    """Items as sums: ``steps`` of (left, right) add up earlier sums; an item is what ``parts`` holds from its start on."""
    steps: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray
    size: int


def shared_sums(owner: np.ndarray, part: np.ndarray, size: int) -> SharedSums:
    """The graph for items given as rising ``owner`` numbers from 0, each with its different ``part`` numbers below ``size``."""
    steps = []
    while True:
        order = np.lexsort((part, -np.bincount(part, minlength=size)[part], owner))
        owner, part = owner[order], part[order]
        pairs = []
        for gap in range(1, min(NEAR, len(part) - 1) + 1):
            together = owner[:-gap] == owner[gap:]
            pairs.append(part[:-gap][together] * size + part[gap:][together])
        pairs, items = np.unique(np.concatenate(pairs) if pairs else np.zeros(0, dtype=np.int64), return_counts=True)
        partner, lefts = np.full(size, -1), []
        for pair in pairs[np.argsort(-items, kind="stable")][:np.count_nonzero(items > 1)]:
            left, right = divmod(int(pair), size)
            if partner[left] < 0 and partner[right] < 0:
                partner[left], partner[right] = right, left
                lefts.append(left)
        if not lefts:
            return SharedSums(steps, part, np.searchsorted(owner, np.arange(owner[-1] + 1 if len(owner) else 0)), size)
        lefts = np.array(lefts)
        steps.append((lefts, partner[lefts]))
        joined = (partner[part] >= 0) & np.isin(owner * size + partner[part], owner * size + part)
        new = np.full(size, -1)
        new[lefts] = size + np.arange(len(lefts))
        gone = joined & (new[part] < 0)
        part = np.where(joined, new[part], part)[~gone]
        owner, size = owner[~gone], size + len(lefts)


def _first_k(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[keep], score[keep], doc[keep]


def _best_documents(ids: pa.Array, sums: SharedSums, term: np.ndarray, times: np.ndarray, weights: np.ndarray,
                    documents: int, length: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's ``k`` best documents of every item; sum number i below len(term) is ``times[i]`` times ``term[i]``'s part."""
    width = max(16, CELLS // (sums.size + len(sums.parts)))

    def scores_of(part: pa.RecordBatch) -> np.ndarray:
        n, terms = part["n"].to_numpy(), part["terms"]
        doc = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
        tf, at = part["counts"].flatten().to_numpy(), terms.flatten().to_numpy()
        damped = 100 - 75 + 75 * n * documents // length
        of_term = np.zeros((len(weights), len(part)), dtype=np.int64)
        of_term[at, doc] = weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * damped[doc]))
        made = np.empty((sums.size, len(part)), dtype=np.int64)
        done = len(term)
        made[:done] = of_term[term] * times[:, None]
        for left, right in sums.steps:
            np.add(made[left], made[right], out=made[done:done + len(left)])
            done += len(left)
        return np.add.reduceat(made[sums.parts], sums.starts, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in batches:
            for at in range(0, len(batch), width):
                part = batch.slice(at, width)
                scores = scores_of(part)
                least = np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None] if len(part) > k else 1
                item, doc = np.nonzero(scores >= np.maximum(least, 1))
                found = item, scores[item, doc], part["doc"].fill_null(NO_ID).to_numpy()[doc]
                best = _first_k(*map(np.concatenate, zip(best, found)), k)
        item, score, doc = best
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc), pa.array(score)], ["item", "doc", "score"])
    return run


def _searched(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents by task for one pass of ``items`` (item, terms: term and times)."""
    rows = items.toArrow()
    entries = rows["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), np.diff(entries.offsets.to_numpy()))
    hashes, times = (entries.flatten().field(c).to_numpy() for c in ("term", "times"))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    counts = written(docs.mapInArrow(_term_counts(vocabulary), "doc long, n long, terms array<int>, counts array<long>"),
                     "lexical_search/counts")

    totals = counts.filter("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * int(df) + 1))) for df in holding])

    # A term that stands in an item twice counts twice, so its part of the sum is another one.
    kinds, part = np.unique(np.stack([term, times]), axis=1, return_inverse=True)
    sums = shared_sums(owner, part.reshape(-1), kinds.shape[1])
    best = _best_documents(rows["item"].combine_chunks(), sums, kinds[0], kinds[1], weights, totals.documents,
                           totals.length or 1, k)
    kind = items.schema["item"].dataType.simpleString()
    return counts.filter(F.size("terms") > 0).mapInArrow(best, f"item {kind}, doc long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
           item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: item, rank, id, score; only scores above 0 count."""
    texts = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text IS NOT NULL").distinct()
    kind = texts.schema["item"].dataType.simpleString()
    terms = texts.mapInArrow(_item_terms, f"item {kind}, term long").groupBy("item", "term").agg(F.count("*").alias("times"))
    wanted = written(terms.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("term", "times"))).alias("terms")),
                     "lexical_search/items")
    passes = -(-wanted.count() // ITEMS_PER_PASS)
    whole = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], f"item {kind}, doc long, score long")
    for n in range(passes):
        found = found.union(_searched(whole, wanted.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == n), k))
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k).select(
        F.col("item").alias(item), "rank", F.when(F.col("doc") != int(NO_ID), F.col("doc")).alias(id), "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by its words."""
    return ranked(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
