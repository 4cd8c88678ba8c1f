"""The language of short texts, learned from captions whose language is stated.

Languages differ in which letters follow each other, so a text is described by the
runs of one to three letters of its words, with their starts and ends, and by the words
themselves. A naive Bayes model over hashed counts of these is fitted by Spark in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.sentiment import score_tokens
from engagekit.functions.text import HASHTAG_PATTERN, MENTION_PATTERN, URL_PATTERN

LETTERS = 3
HASH_FEATURES = 1 << 16
# What the platform writes where it can't tell.
UNDETERMINED = "un"


def stated_language(language: str | Column) -> Column:
    """The language where the platform states one, else NULL."""
    return F.when(~F.coalesce(F.btrim(language), F.lit("")).isin("", UNDETERMINED), F.btrim(language))


def letter_runs(text: str) -> Column:
    """Words of ``text`` and their runs of up to three letters, ``_`` marking a word's ends; links and names are left out."""
    prose = F.regexp_replace(F.col(text), "|".join((URL_PATTERN, MENTION_PATTERN, HASHTAG_PATTERN)), " ")
    words = F.filter(score_tokens(prose), lambda w: w != "")

    def runs(word: Column) -> Column:
        marked = F.concat(F.lit("_"), word, F.lit("_"))
        return F.transform(F.sequence(F.lit(1), F.length(marked)), lambda at: F.substring(marked, at, F.lit(LETTERS)))

    return F.coalesce(F.concat(words, F.flatten(F.transform(words, runs))), F.array().cast("array<string>"))


def train(captions: DataFrame) -> PipelineModel:
    """Fit a model to ``captions`` (text, language)."""
    if captions.isEmpty():
        raise ValueError("no captions with a stated language to learn from")
    labels = StringIndexer(inputCol="language", outputCol="_label", stringOrderType="alphabetAsc")
    counts = HashingTF(inputCol="_runs", outputCol="_counts", numFeatures=HASH_FEATURES)
    bayes = NaiveBayes(featuresCol="_counts", labelCol="_label", smoothing=0.1)
    return Pipeline(stages=[labels, counts, bayes]).fit(captions.withColumn("_runs", letter_runs("text")))


def with_language(model: PipelineModel, texts: DataFrame, out: str = "predicted_language") -> DataFrame:
    """``texts`` (text, ...) with the most likely language of each text."""
    indexer, counts, bayes = model.stages
    scored = bayes.transform(counts.transform(texts.withColumn("_runs", letter_runs("text"))))
    named = IndexToString(inputCol="prediction", outputCol=out, labels=indexer.labels).transform(scored)
    return named.select(*texts.columns, F.col(out).cast("string").alias(out))
