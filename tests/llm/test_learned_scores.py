"""Quality and language models on held-out documents; small tables are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from engagekit.llm import language_model, quality

SCHEMA = "id long, text string, row string, score int"


def test_quality_on_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    found = quality.document_quality(spark, medium)
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) >= 0.9
    assert found.filter("score is null or score < 0 or score > 1").count() == 0


def test_attention_gradient_equals_differences():
    rng = np.random.default_rng(0)
    x, first, labels = rng.random((9, 5)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    model = quality.fit(x, first, labels, width=3, steps=1)

    def loss():
        p = model.score(x, first)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradient(x, first, labels).items():
        weight = np.atleast_1d(model.weights[name]).astype(float)
        at = tuple(0 for _ in weight.shape)
        sides = []
        for step in (1e-5, -1e-5):
            moved = weight.copy()
            moved[at] += step
            model.weights[name] = moved if np.ndim(gradient) else moved[0]
            sides.append(loss())
        model.weights[name] = weight if np.ndim(gradient) else weight[0]
        assert np.atleast_1d(gradient)[at] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-6), name


def test_a_very_long_document_does_not_end_the_training_sample(spark):
    texts = ["Good words, all of them. " * 20, "x9 # 7 " * 60]
    rows = [(i, texts[i % 2] * (200 if i < 4 else 1), "r", 1) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "id long, quality int")
    model = quality.train(docs, labels, key="id", max_passages=300)
    assert model.share == 0.5 and all((r.p > 0.5) == r.id % 2 for r in quality.scored(docs, model, score="p").collect())
    sizes, marks = np.array([400, 90, 3, 3, 200, 3]), np.array([0, 0, 0, 1, 1, 1])
    assert quality.fitting(sizes, marks, 300).tolist() == [False, True, True, True, True, True]


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, "r", 1), (2, "", "r", 1), (3, "word " * 999, "r", 1)], SCHEMA)
    none = spark.createDataFrame([], "id long, quality int")
    model = quality.train(docs, none, key="id")
    found = quality.scored(docs, model, score="score_")
    assert [r.score_ for r in found.collect()] == [0.5] * 3
    assert quality.scored(docs.limit(0), model, score="score_").collect() == []


def test_base_scores_equal_counting_and_the_model_beats_them(spark, medium):
    rows = language_model.document_likelihoods(spark, medium).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None]
             for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r.held_out for w in texts[r.doc_id])
    total, types = sum(counts.values()), len(counts)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def word_pairs(pairs: int, texts: int, seed: int) -> list[tuple[int, str]]:
    """Made-up texts in which every second word is fixed by the one before it."""
    rng = np.random.default_rng(seed)
    return [(i, " ".join(f"a{k} b{k * 7 % pairs}" for k in rng.integers(0, pairs, 50))) for i in range(texts)]


def test_words_fixed_by_the_word_before_are_foreseen(spark):
    pairs = 1000
    training = spark.createDataFrame(word_pairs(pairs, 2000, 1), "id long, text string")
    docs = spark.createDataFrame(word_pairs(pairs, 50, 2), "id long, text string")
    rows = language_model.scored(docs, training).collect()
    # Half of the words are drawn from all pairs (-3.0), the others follow from them (0).
    assert sum(r.score for r in rows) / sum(r.n_tokens for r in rows) > -1.9


def test_probabilities_of_all_next_words_sum_to_one(spark):
    training = spark.createDataFrame(word_pairs(300, 60, 3) + [(99, "once only")], "id long, text string")
    words = [r.w for r in training.selectExpr("explode(split(text, ' ')) AS w").distinct().collect()]
    start = "a1 b7 a2"
    asked = [(0, start)] + [(i, f"{start} {w}") for i, w in enumerate([*words, "unseen"], 1)]
    found = language_model.frequent_words(language_model.count_words(training))
    features = language_model.count_features(training, found).cache()
    classes = language_model.train_classes(features, found)
    model = language_model.train_words(features, found, classes)
    tokens = np.concatenate([language_model._tokens(pa.array([text]))[0][:-1] for _, text in asked[1:]])
    first = np.arange(len(asked)) * 4
    passage = language_model._passage(tokens, first, found)
    logs = language_model._passage(np.insert(tokens[:3], 3, language_model.END_WORD), np.array([0, 4]), found)
    chance, last = np.exp(model.log_probability(passage)[3::4]), passage.at[3::4]
    # Rare and unseen words share one class, so that one counts once.
    total = chance[last >= 0].sum() + chance[last < 0][0] + np.exp(model.log_probability(logs)[3])
    assert total == pytest.approx(1, abs=1e-4)


def test_texts_are_counted_where_they_lie(spark):
    training = spark.createDataFrame(word_pairs(300, 60, 3), "id long, text string")
    found = language_model.frequent_words(language_model.count_words(training))
    parts = 3 * spark.sparkContext.defaultParallelism
    spark.sparkContext.setJobGroup("counted features", "tasks follow the texts, not the cores")
    spread = language_model.count_features(training.repartition(parts), found).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("counted features")
              for s in tracker.getJobInfo(job).stageIds]
    assert sum(s.numTasks == parts for s in stages if s) >= 1
    together = {(r.name, r.at): np.frombuffer(r.sums) for r in
                language_model.count_features(training.coalesce(1), found).collect()}
    assert len(spread) == len(together)
    for r in spread:
        np.testing.assert_allclose(np.frombuffer(r.sums), together[r.name, r.at], rtol=1e-5)


def test_counts_sent_for_few_texts_are_few(spark):
    sizes = []
    for texts in (5, 50):
        training = spark.createDataFrame(word_pairs(1000, texts, 3), "id long, text string").coalesce(1)
        found = language_model.frequent_words(language_model.count_words(training))
        sizes.append(sum(len(r.sums) for r in language_model.feature_parts(training, found).collect()))
    assert 3 * sizes[0] < sizes[1] < 500_000


def test_likelihoods_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "r", 1), (1, "a b", "r", 1), (1, "a b", "r", 1), (2, "", "r", 1)], SCHEMA)
    docs = docs.select("id", "text")
    rows = language_model.scored(docs, docs).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3, 3] and all(r.score < 0 for r in rows)
    untrained = language_model.scored(docs, docs.filter(F.lit(False))).collect()
    assert len(untrained) == 4 and all(r.n_known == 0 and math.isfinite(r.score) for r in untrained)
    assert language_model.scored(docs.limit(0), docs.limit(0)).collect() == []
