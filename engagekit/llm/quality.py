"""Document quality by gated-attention multiple-instance learning.

A document is a bag of passages, and its label doesn't say which of them made it
good or bad. Every passage is encoded from the shapes and repetitions of its
words; a gated attention layer, trained from document labels alone, weighs the
passages; the weighted mean representation is scored.

Defined results: every document gets a score, an empty or NULL one that of a bag
with one empty passage; texts of any length are read whole, passage by passage;
repeated rows are scored alike; labels that are NULL or not 0 or 1 don't train;
without labels of both kinds every score is the share of 1 (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import read
from engagekit.llm.words import text_slices, word_hashes, word_spans

PASSAGE_WORDS = 48
#: Kinds of a word's last byte: letter, digit, sentence end, pause, other ASCII sign, beyond ASCII.
_KINDS = np.full(256, 4, dtype=np.int64)
_KINDS[[*range(65, 91), *range(97, 123)]] = 0
_KINDS[48:58] = 1
_KINDS[[33, 46, 63]] = 2
_KINDS[[44, 58, 59]] = 3
_KINDS[128:] = 5
_SHAPES = 6 * 6 * 2 * 2 * 4
FEATURES = _SHAPES + 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of all texts, and where each text's passages start (n + 1 entries)."""
    data, starts, lengths, words_from = word_spans(texts)
    hashes, _ = word_hashes(texts)
    counts = np.diff(words_from)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(len(starts)) - np.repeat(words_from[:-1], counts)
    passage = np.repeat(first[:-1], counts) + place // PASSAGE_WORDS
    upper = (data - np.uint8(65)) < 26
    last, before = starts + lengths - 1, starts + np.maximum(lengths - 2, 0)
    shape = _KINDS[data[last]] * 6 + _KINDS[data[before]]
    shape = shape * 2 + upper[starts]
    shape = shape * 2 + upper[starts + np.minimum(1, lengths - 1)]
    shape = shape * 4 + np.digitize(lengths, [3, 6, 12])
    out = np.zeros((first[-1], FEATURES), dtype=np.float32)
    size = np.maximum(np.bincount(passage, minlength=first[-1]), 1)
    out[:, :_SHAPES] = np.bincount(passage * _SHAPES + shape, minlength=first[-1] * _SHAPES).reshape(-1, _SHAPES)
    for back in (1, 2):
        same = np.zeros(len(hashes))
        same[back:] = (hashes[back:] == hashes[:-back]) & (place[back:] >= back)
        out[:, _SHAPES + back - 1] = np.bincount(passage, same, minlength=first[-1])
    # Distinct words of each passage, from its sorted hashes.
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    out[:, -1] = np.bincount(passage[order], new, minlength=first[-1])
    return out / size[:, None].astype(np.float32), first


@dataclass
class AttentionModel:
    """Passage encoder ``code``, attention ``gate`` and ``look`` weighed by ``weigh``, and the scoring layer."""

    weights: dict[str, np.ndarray]
    share: float

    def parts(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        coded = np.tanh(x @ w["code"] + w["code_bias"])
        look, gate = np.tanh(coded @ w["look"]), 1 / (1 + np.exp(-coded @ w["gate"]))
        asked = (look * gate) @ w["weigh"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        raised = np.exp(asked - np.maximum.reduceat(asked, first[:-1])[bag])
        attention = raised / np.add.reduceat(raised, first[:-1])[bag]
        mean = np.add.reduceat(coded * attention[:, None], first[:-1])
        return {"coded": coded, "look": look, "gate": gate, "attention": attention, "mean": mean, "bag": bag,
                "score": 1 / (1 + np.exp(-(mean @ w["out"] + w["out_bias"])))}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(first) - 1, self.share)
        return self.parts(x, first)["score"]

    def gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, p = self.weights, self.parts(x, first)
        wrong = (p["score"] - labels) / len(labels)
        to_mean = wrong[:, None] * w["out"]
        inner = (to_mean[p["bag"]] * p["coded"]).sum(axis=1)
        to_asked = p["attention"] * (inner - np.add.reduceat(p["attention"] * inner, first[:-1])[p["bag"]])
        to_both = to_asked[:, None] * w["weigh"]
        to_look = to_both * p["gate"] * (1 - p["look"] ** 2)
        to_gate = to_both * p["look"] * p["gate"] * (1 - p["gate"])
        to_coded = to_mean[p["bag"]] * p["attention"][:, None] + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_input = to_coded * (1 - p["coded"] ** 2)
        return {"code": x.T @ to_input, "code_bias": to_input.sum(axis=0), "look": p["coded"].T @ to_look,
                "gate": p["coded"].T @ to_gate, "weigh": (p["look"] * p["gate"]).T @ to_asked,
                "out": p["mean"].T @ wrong, "out_bias": wrong.sum()}


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, width: int = 24, steps: int = 1500, batch: int = 128,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 3) -> AttentionModel:
    """Train on whole bags with Adam."""
    share = float(labels.mean()) if len(labels) else 0.5
    if not len(labels) or share in (0, 1):
        return AttentionModel({}, share)
    rng = np.random.default_rng(seed)
    shapes = {"code": (x.shape[1], width), "look": (width, width), "gate": (width, width), "weigh": (width,),
              "out": (width,)}
    model = AttentionModel({n: rng.normal(scale=s[0] ** -0.5, size=s) for n, s in shapes.items()}, share)
    model.weights |= {"code_bias": np.zeros(width), "out_bias": np.log(share / (1 - share))}
    slow, square = ({n: np.zeros_like(w) for n, w in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        bags = rng.choice(len(labels), min(batch, len(labels)), replace=False)
        rows = np.concatenate([np.arange(first[b], first[b + 1]) for b in bags])
        starts = np.concatenate([[0], np.cumsum(first[bags + 1] - first[bags])])
        for n, g in model.gradient(x[rows], starts, labels[bags]).items():
            g = g + decay * model.weights[n] * (n != "out_bias")
            slow[n] = 0.9 * slow[n] + 0.1 * g
            square[n] = 0.999 * square[n] + 0.001 * g ** 2
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            model.weights[n] = model.weights[n] - pace * (slow[n] / (1 - 0.9 ** step)) / (
                np.sqrt(square[n] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fitting(sizes: np.ndarray, marks: np.ndarray, room: int) -> np.ndarray:
    """Which documents of ``sizes`` passages train, so that they fill ``room`` passages at most.

    Each label first gets half of the room, then all that still fit follow; very long documents come after
    the others. Only documents that don't fit the room still free are left out.
    """
    keep = np.zeros(len(sizes), dtype=bool)
    order = np.argsort(sizes > room // 100, kind="stable")
    for mark in (0, 1, None):
        free = room // 2 if mark is not None else room - sizes[keep].sum()
        for at in order[~keep[order] & ((marks[order] == mark) | (mark is None))]:
            keep[at] = sizes[at] <= free
            free -= sizes[at] * keep[at]
    return keep


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_docs: int = 4000, max_passages: int = 30_000) -> AttentionModel:
    """Learn from at most ``max_docs`` labelled documents, picked by the hash of their key.

    Documents are whole; those that don't fit into ``max_passages`` are left out.
    """
    marked = labels.filter(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("mark"))
    marked = marked.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(max_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", 1 << 20):
                x, first = encode_passages(batch["text"])
                bags = [x[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["order"], batch["mark"], pa.array(bags, pa.binary())],
                                                 ["order", "mark", "bag"])

    found = (docs.select(key, F.col(text).alias("text")).join(F.broadcast(marked), key)
             .select(F.xxhash64(key).alias("order"), "mark", "text")
             .mapInArrow(run, "order long, mark int, bag binary").toPandas().sort_values("order", kind="stable"))
    sizes = found["bag"].map(len).to_numpy(np.int64) // (2 * FEATURES)
    keep = fitting(sizes, found["mark"].to_numpy(), max_passages)
    x = np.frombuffer(b"".join(found["bag"][keep]), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit(x, np.concatenate([[0], np.cumsum(sizes[keep])]), found["mark"][keep].to_numpy(float))


def scored(docs: DataFrame, model: AttentionModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text, 1 << 20):
                scores = pa.array(model.score(*encode_passages(batch[text])).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, f"{columns}, `{score}` double")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, set aside by the checksum of their key."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= 0.3).cast("int").alias("predicted"))
