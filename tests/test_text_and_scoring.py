"""Token cleaning and lexicon scoring on small hand-made texts (the comments,
handles and links below are made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from engagekit.functions.sentiment import LexiconScorer
from engagekit.functions.text import with_word_tokens

STOP = [("the", "en"), ("is", "en"), ("didn", "en"), ("tidak", "id")]
LEXICON = [("bagus", 2, False), ("good", 2, False), ("bad", -2, False), ("tidak", 0, True),
           ("not", 0, True), ("love", 3, False), ("worst", -4, False), ("didnt", 0, True), ("like", 1, False)]


def tokens_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    stops = spark.createDataFrame(STOP, "word string, lang string")
    rows = with_word_tokens(df, "text", stops).orderBy("id").collect()
    return [r.tokens for r in rows]


def test_cleaning_rules(spark):
    texts = [
        "Keren BANGET!!! @someone #fyp https://example.com/x 😀 mantap",
        "The café is great_stuff, 100%",
        "日本語です привет",
        "tidak bagus bagus",
        "I didn't like it",
        None,
        "tab\tsep nbsp www.shop.example/deal ok",
    ]
    assert tokens_of(spark, texts) == [
        ["keren", "banget", "mantap"],
        ["café", "great_stuff", "100"],
        ["привет"],
        ["bagus", "bagus"],
        ["like"],
        [],
        ["tab", "sep", "nbsp"],
    ]


def squash(s):
    return 0.0 if s == 0 else s / math.sqrt(s * s + 25)


@pytest.mark.parametrize("text,total", [
    ("bagus", 2), ("tidak bagus", -2), ("not bad at all", 2), ("LOVE love", 6), ("didn't like", -1),
    ("worst!!!good", -2), ("", 0), ("nothing here", 0), ("not not good", -2),
])
def test_lexicon_score(spark, text, total):
    lexicon = spark.createDataFrame(LEXICON, "word string, valence int, is_negator boolean")
    df = spark.createDataFrame([("k", text)], "comment_key string, comment_text string")
    score = LexiconScorer(lexicon)(df).first().sentiment_score
    assert score == pytest.approx(squash(total))


def test_every_bucket_reachable(spark):
    from engagekit.functions.columns import sentiment_label, sentiment_strength
    df = spark.createDataFrame([(squash(s),) for s in (1, 2, 4, -2, -4, 0)], "s double")
    got = [(r.l, r.st) for r in df.select(sentiment_label("s").alias("l"), sentiment_strength("s").alias("st")).collect()]
    assert got == [("neutral", "weak"), ("positive", "moderate"), ("positive", "strong"),
                   ("negative", "moderate"), ("negative", "strong"), ("neutral", "weak")]


def test_epoch_is_utc_whatever_the_session_zone(spark):
    from engagekit.functions.columns import epoch_to_ntz
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        got = spark.range(1).select(epoch_to_ntz(F.lit(1704067199)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "2023-12-31 23:59:59"


def test_results_do_not_depend_on_the_length_of_a_word_list(spark):
    lexicon = spark.createDataFrame(LEXICON, "word string, valence int, is_negator boolean")
    filler = spark.range(1_000_000).select(F.concat(F.lit("filler"), "id").alias("word"), F.lit(1).alias("valence"),
                                           F.lit(False).alias("is_negator"))
    texts = spark.createDataFrame([("good",), ("not good",), ("not good",), ("the worst, not bad",), ("nothing",), ("",), (None,)],
                                  "comment_text string")

    def rows(df):
        return sorted(df.collect(), key=str)

    scorer, long_scorer = LexiconScorer(lexicon), LexiconScorer(lexicon.union(filler))
    assert rows(scorer(texts)) == rows(long_scorer(texts))
    assert rows(scorer.covers(texts)) == rows(long_scorer.covers(texts))
    assert [r.covered for r in scorer.covers(texts.where("comment_text in ('good', 'nothing')")).collect()] == [True, False]
    stops = spark.createDataFrame(STOP, "word string, lang string")
    many = stops.union(filler.select("word", F.lit("en")))
    assert rows(with_word_tokens(texts, "comment_text", stops)) == rows(with_word_tokens(texts, "comment_text", many))
