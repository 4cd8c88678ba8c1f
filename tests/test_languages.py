"""Languages told from letters, on held-out captions and on texts made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from engagekit.operators import languages
from engagekit.operators.scoring import is_blank
from engagekit.plans.context import Tables
from engagekit.plans.learn import fill_missing_languages


def test_held_out_captions_and_missing_languages(spark, medium):
    found = fill_missing_languages(spark, medium).collect()
    keys = [(r.entity_type, r.item_key) for r in found]
    stated = [r for r in found if r.stated_language]
    assert len(keys) == len(set(keys)) and all(r.predicted_language for r in found)
    assert all(r.entity_type == "post" and r.item_key[0] in "012" for r in stated)
    assert sum(r.predicted_language == r.stated_language for r in stated) >= 0.9 * len(stated)
    t = Tables(spark, medium)
    comments = t.unscored_comments.where((F.col("platform") == "instagram") & ~is_blank("comment_text"))
    assert {r.item_key for r in found if r.entity_type == "comment"} == {r.comment_key for r in comments.collect()}
    texts = defaultdict(set)
    told = {r.item_key: r.predicted_language for r in found}
    for r in comments.collect():
        texts[r.comment_text].add(told[r.comment_key])
    assert all(len(languages_of) == 1 for languages_of in texts.values())


def test_letters_tell_unseen_words(spark):
    captions = spark.createDataFrame([("the thing that they think", "en"), ("der Schnee, der schon schmilzt", "de")] * 3, "text string, language string")
    texts = spark.createDataFrame([("thorn @schnee",), ("Schnur https://the.example",), ("!!",)], "text string")
    found = languages.with_language(languages.train(captions), texts).collect()
    assert [r.predicted_language for r in found[:2]] == ["en", "de"] and found[2].predicted_language in ("en", "de")
    with pytest.raises(ValueError):
        languages.train(captions.limit(0))


def test_stated_language(spark):
    rows = spark.createDataFrame([("id",), (" en ",), ("un",), ("",), (None,)], "language string")
    assert [r[0] for r in rows.select(languages.stated_language("language")).collect()] == ["id", "en", None, None, None]
