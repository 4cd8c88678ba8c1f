"""Both vector searches against brute force on random vectors with ties, copies and broken rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm.exact_search import largest_products
from engagekit.llm.hamming_search import nearest

SCHEMA = "vec_id long, embedding array<float>, id int, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[200:500] = x[7]  # copies
    x[600:620] = -x[600:601]
    return x


def table(spark, x):
    broken = [(9000, None), (9100, [None] * 24), (9200, [float("nan")] * 24), (9300, [float("inf")] * 24), (9400, [1.0]),
              (9500, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return spark.createDataFrame([(i, v, 1, "s") for i, v in rows + broken + rows[:3]], SCHEMA)


def found(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_largest_products_are_exact(spark, vectors):
    df = table(spark, vectors)
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    got = found(largest_products(df, df.filter("vec_id % 100 = 0")))
    assert set(got) == set(range(0, 1500, 100))
    for q, rows in got.items():
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:10]
        assert rows == [(i, scores[i]) for i in order]


def test_nearest_finds_most_neighbours_at_their_distance(spark, vectors):
    df = table(spark, np.vstack([vectors, np.zeros((1, 24), np.float32)]))
    got, hits = found(nearest(df, df.filter("vec_id % 100 = 0"))), []
    assert set(got) == set(range(0, 1500, 100))
    for q, rows in got.items():
        far = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:10]
        assert len(rows) == 10 and [s for _, s in rows] == pytest.approx([far[i] for i, _ in rows])
        assert rows == sorted(rows, key=lambda r: (r[1], r[0]))
        hits.append(len({i for i, _ in rows} & set(order)) / 10)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("search", [largest_products, nearest])
def test_few_and_no_rows(spark, vectors, search):
    df = table(spark, vectors[:4])
    assert [len(r) for r in found(search(df, df.filter("vec_id = 0"))).values()] == [3]
    assert search(df.limit(0), df.limit(0)).collect() == []
    assert search(df, df.filter(F.lit(False))).collect() == []
