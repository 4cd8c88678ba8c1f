"""Each stage of the corpus pipeline on documents made up for the tests, with missing and repeated keys."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from engagekit.llm.byte_pairs import BytePairCoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="site"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in texts], SCHEMA)


def story(i, words=60):
    return " ".join(f"w{i * 977 % 5000}x{n}" for n in range(words))


def test_rejected_documents_go(spark, tmp_path):
    texts = [(i, f"{story(i)}. And so it ended." if i % 2 else "!!! $$$ 123 " * 30) for i in range(200)] + [(None, story(7))]
    spark.createDataFrame([(i, i % 2, 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, texts)
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in texts if i is None or i % 2}


def test_boilerplate_goes_and_lengths_follow(spark):
    docs = documents(spark, [(i, f"Subscribe to our letter\n{story(i)}") for i in range(20)] + [(None, None)])
    found = corpus_pipeline.without_boilerplate(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in found} == {None: None, **{i: story(i) for i in range(20)}}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_one_of_each_group_and_key_stays(spark):
    texts = [(i, story(i)) for i in range(10)] + [(20, story(3) + " end"), (21, story(3)), (4, story(4)), (None, story(90)), (None, None)]
    kept = corpus_pipeline.one_of_each(spark, documents(spark, texts), "").collect()
    assert Counter(r.doc_id for r in kept) == Counter([*range(10), None, None])


def test_mix_keeps_rows_without_a_key(spark):
    docs = documents(spark, [(i, story(i)) for i in range(30)] + [(None, story(50))])
    found = Counter(r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert set(found.values()) <= {1, 2} and 40 <= sum(found.values()) <= 47 and None in found


def test_tokens_of_every_row(spark):
    coder, texts = BytePairCoder(tokenizer_file()), {1: "two words", 2: None, None: "é"}
    found = corpus_pipeline.as_tokens(spark, documents(spark, list(texts.items())), "").collect()
    assert {r.doc_id: coder.decode(np.array(r.ids, dtype=np.uint32)) for r in found} == {i: t or "" for i, t in texts.items()}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[1:]])
def test_empty_tables(spark, stage):
    assert stage(spark, documents(spark, []), "").collect() == []
