"""Exact search for the largest inner products with a vector-approximation file.

Every component is kept as one of 256 cells, an eighth of the vector's size. A
scan of the cells bounds each score from both sides; rows whose upper bound is
below the k-th best lower bound are out. Exact vectors are then read in the order
of their bounds: first the k most promising ones, then only those whose bound
still reaches the k-th score found, after which the result is certain.

Defined results: components are compared as floor(scale * x); vectors that are
NULL, hold NULL or non-finite components or differ in length from most take no
part; copies of a vector are searched once and each row returned; equal scores
are ranked by id; a query never finds itself; repeated rows of one id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.tables import read, written
from engagekit.llm.vector_blocks import against_all, best, packed, usable

CELLS = 256


def cell_edges(rows: DataFrame) -> np.ndarray:
    """Per component the CELLS + 1 edges of its cells: even steps within four deviations, open ends beyond."""
    spread = (rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.avg("x").alias("mean"),
                   F.stddev_pop("x").alias("deviation")).orderBy("at").collect())
    edges = [np.concatenate([[s.low], np.linspace(max(s.low, s.mean - 4 * s.deviation),
                                                  min(s.high, s.mean + 4 * s.deviation), CELLS - 1), [s.high]])
             for s in spread]
    return np.array(edges)


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def approximated(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """(id, cells): the approximation file, one byte per component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"])
            cells = np.stack([np.searchsorted(e[1:-1], x, side="right") for e, x in zip(edges, vectors.T, strict=True)])
            cells = np.ascontiguousarray(cells.T.astype(np.uint8))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([c.tobytes() for c in cells], pa.binary())],
                                             ["id", "cells"])

    return rows.select("id", "vector").mapInArrow(run, "id long, cells binary")


def _bounded(edges: np.ndarray, k: int):
    middles, halves = (edges[:, 1:] + edges[:, :-1]) / 2, (edges[:, 1:] - edges[:, :-1]) / 2
    components = np.arange(len(edges))

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        cells, wanted = packed(rows["cells"], np.uint8), packed(queries["packed"], np.int64).astype(float)
        middle = wanted @ middles[components, cells].T
        # The last term covers rounding of the products.
        slack = np.abs(wanted) @ halves[components, cells].T + np.abs(middle) * 1e-12 + 1
        lower, upper = middle - slack, middle + slack
        enough = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
        query, row = np.nonzero(upper >= enough[:, None])
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[query], "id": rows["id"].to_numpy()[row],
                             "lower": lower[query, row], "upper": upper[query, row]})

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                     vector: str = "embedding", scale: float = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner product for each row of ``queries``."""
    def scaled(df: DataFrame) -> DataFrame:
        return usable(df, vector).select(F.col(key).alias("id"), F.transform(
            vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")).dropDuplicates(["id"])

    # One row per distinct vector, with as many of its ids as a query can ask for.
    wanted = k + 1
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = written(scaled(vectors).withColumn("place", place).filter(F.col("place") <= wanted).groupBy("vector").agg(
        F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")), "exact_search_vectors")
    asked = scaled(queries).checkpoint()
    edges = cell_edges(rows)
    if not len(edges):
        return rows.select(F.lit(0).cast("long").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key),
                           F.lit(0).cast("long").alias("score")).limit(0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([v.tobytes() for v in _matrix(batch["vector"])], pa.binary())], ["id", "packed"])

    bounds = written(against_all(
        approximated(rows, edges), asked.mapInArrow(pack, "id long, packed binary"), _bounded(edges, wanted),
        "query_id long, id long, lower double, upper double"), "exact_search_bounds")
    enough = best(bounds, wanted, F.desc("lower"), "id").groupBy("query_id").agg(
        F.when(F.count("*") == wanted, F.min("lower")).otherwise(F.lit(float("-inf"))).alias("enough"))
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("upper"), "id")
    open_rows = (bounds.join(enough, "query_id").filter(F.col("upper") >= F.col("enough"))
                 .select("query_id", "id", "upper", F.row_number().over(by_bound).alias("turn")))

    def exact(pairs: DataFrame) -> DataFrame:
        products = F.zip_with("vector", "asked", lambda a, b: a * b)
        return (pairs.join(rows, "id").join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")),
                                            "query_id")
                .select("query_id", "ids", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b)
                        .alias("score")))

    first = exact(open_rows.filter(F.col("turn") <= wanted)).checkpoint()
    certain = first.groupBy("query_id").agg(F.min("score").alias("certain"))
    rest = exact(open_rows.filter(F.col("turn") > wanted).join(certain, "query_id")
                 .filter(F.col("upper") >= F.col("certain")))
    found = first.union(rest).select("query_id", F.explode("ids").alias(key), "score").filter(
        F.col("query_id") != F.col(key))
    return best(found, k, F.desc("score"), key).select("query_id", "rank", key, "score")


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products with every hundredth embedding, over all embeddings."""
    embeddings = read(spark, tables_dir, "embeddings")
    return largest_products(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))
