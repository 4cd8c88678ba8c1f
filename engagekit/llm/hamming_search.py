"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation that moves vectors towards the corners of a cube (iterative
quantisation) turns each one into a binary code. Codes are cut into substrings of
16 bits, and each substring has its own index. Two codes within a radius differ
by at most radius / substrings bits in one substring at least, so probing every
index that far finds all codes within the radius; these are ranked by their
original vectors.

The rotations and the radius are learned on a bounded sample; every row is
indexed. Defined results: vectors that are NULL, zero, hold NULL or non-finite
components or differ in length from most take no part; a query never finds
itself; equal distances are ranked by id; where a block of rows has fewer than k
codes within the radius, its radius grows until it has them; repeated rows of one
id count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import read
from engagekit.llm.vector_blocks import against_all, best, packed, usable

BITS_SET = np.array([bin(i).count("1") for i in range(1 << 16)], dtype=np.uint8)


@dataclass
class BinaryCodes:
    """Rotations that make codes of 16-bit substrings, and the radius within which neighbours lie."""

    center: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as a matrix of substrings."""
        return np.packbits((vectors - self.center) @ self.rotations > 0, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, k: int, tables: int = 2, rounds: int = 30, recall: float = 0.98,
                seed: int = 5) -> BinaryCodes:
    """Fit ``tables`` rotations by iterative quantisation, and the radius that holds ``recall`` of the neighbours."""
    rng = np.random.default_rng(seed)
    center = sample.mean(axis=0)
    around = sample - center
    width = -(-sample.shape[1] // 16) * 16
    rotations = []
    for _ in range(tables):
        # Fewer components than bits: the rotation starts from directions of a wider random frame.
        frame = np.linalg.qr(rng.normal(size=(width, width)))[0][:sample.shape[1]]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(around.T @ np.sign(around @ frame), full_matrices=False)
            frame = left @ right
        rotations.append(frame)
    codes = BinaryCodes(center, np.concatenate(rotations, axis=1))
    asked = sample[:200]
    far = (asked ** 2).sum(axis=1)[:, None] + (sample ** 2).sum(axis=1) - 2 * asked @ sample.T
    near = np.argsort(far, axis=1)[:, 1:k + 1]
    own = codes.of(sample)
    apart = BITS_SET[own[:len(asked), None, :] ^ own[near]].sum(axis=2, dtype=np.int64)
    codes.radius = int(np.quantile(apart, recall)) if apart.size else 0
    return codes


def _probed(indexes: list[tuple[np.ndarray, np.ndarray, np.ndarray]], code: np.ndarray, radius: int,
            n: int) -> np.ndarray:
    """Rows that agree with ``code`` up to its share of ``radius`` in at least one substring."""
    found = np.zeros(n, dtype=bool)
    share, more = divmod(radius, len(indexes))
    for place, (values, counts, order) in enumerate(indexes):
        # Of r = s * share + more differing bits, one of the first ``more + 1`` substrings has at most
        # ``share``, or one of the others at most ``share - 1``.
        near = BITS_SET[values ^ code[place]] <= share - (place > more)
        found[order[np.repeat(near, counts)]] = True
    return np.flatnonzero(found)


def _searched(codes: BinaryCodes, k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        vectors, ids = packed(rows["packed"], np.float64), rows["id"].to_numpy()
        asked = packed(queries["packed"], np.float64)
        own, wanted = codes.of(vectors), codes.of(asked)
        indexes = []
        for part in own.T:
            order = np.argsort(part, kind="stable")
            indexes.append((*np.unique(part[order], return_counts=True), order))
        out = []
        for query, vector, code in zip(queries["id"], asked, wanted, strict=True):
            radius = codes.radius
            while True:
                near = _probed(indexes, code, radius, len(rows))
                near = near[BITS_SET[own[near] ^ code].sum(axis=1, dtype=np.int64) <= radius]
                near = near[ids[near] != query]
                if len(near) >= min(k, len(rows) - 1) or radius >= own.shape[1] * 16:
                    break
                radius += own.shape[1]
            far = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            first = np.argsort(far, kind="stable")[:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[near[first]], "score": far[first]}))
        return pd.concat(out, ignore_index=True)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    The codes are learned on at most ``sample_rows`` rows.
    """
    def packed_rows(df: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dense = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([v.tobytes() for v in dense], pa.binary())],
                                                 ["id", "packed"])

        whole = usable(df, vector).filter(F.exists(vector, lambda x: x != 0))
        return whole.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).dropDuplicates(
            ["id"]).mapInArrow(run, "id long, packed binary")

    rows = packed_rows(vectors)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key),
                           F.lit(0.0).alias("score")).limit(0)
    codes = learn_codes(packed(sample["packed"], np.float64), k)
    found = against_all(rows, packed_rows(queries), _searched(codes, k), "query_id long, id long, score double")
    return best(found, k, "score", "id").select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth embedding, over all embeddings."""
    embeddings = read(spark, tables_dir, "embeddings")
    return nearest(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))
