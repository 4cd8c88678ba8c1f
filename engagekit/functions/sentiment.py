"""Comment sentiment scoring.

The default scorer is a small valence lexicon in the spirit of Hutto and
Gilbert's VADER (ICWSM 2014): sum the integer valences of the words, flip the
valence of a word that directly follows a negator, and squash the sum ``s``
into [-1, 1] with ``s / sqrt(s*s + 25)``. It runs entirely as built-in array
expressions; a lexicon of ordinary length adds no shuffle to the plan, a very
long one is joined (see :mod:`engagekit.functions.lookup`).

A scorer is any callable ``scorer(df, text_col) -> df`` that adds a
``sentiment_score`` double in [-1, 1] for every row; see
``engagekit.operators.learn`` for a trained alternative.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import col_
from engagekit.functions.lookup import HELPER_COLUMNS, WordList

# Tokens for scoring: maximal runs of Unicode letters and digits.
SCORE_SPLIT_PATTERN = r"[^\p{L}\p{N}]+"
# Apostrophes are deleted first, so "didn't" scores as "didnt".
APOSTROPHES = "'’"
# Squashing constant of the score.
SQUASH = 25.0


class Scorer(Protocol):
    def __call__(self, df: DataFrame, text_col: str = "comment_text") -> DataFrame: ...


def score_tokens(text: str | Column) -> Column:
    """Lower-cased letter/digit runs of ``text`` after deleting apostrophes."""
    t = F.translate(F.lower(col_(text)), APOSTROPHES, "")
    return F.split(t, SCORE_SPLIT_PATTERN)


def lexicon_score(words: str | Column, entry: Callable[[Column], Column]) -> Column:
    """Score of the scoring tokens ``words`` (see :func:`score_tokens`); ``entry``
    gives a word's struct(valence, is_negator).

    ``words`` should be a column reference, not an expression: the lambda
    looks back one token, and an inline expression would be re-evaluated for
    every token."""
    words = col_(words)

    def signed(word, i):
        valence = F.coalesce(entry(word)["valence"], F.lit(0)).cast("bigint")
        after_negator = F.coalesce(
            F.when(i > 0, entry(F.get(words, i - 1))["is_negator"]), F.lit(False))
        return F.when(valence == 0, F.lit(0).cast("bigint")).when(after_negator, -valence).otherwise(valence)

    total = F.aggregate(F.transform(words, signed), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    s = total.cast("double")
    return F.when(s == 0, F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(SQUASH)))


class LexiconScorer:
    """Default scorer: valence lexicon with one-word negation."""

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon

    @cached_property
    def entries(self) -> WordList:
        return WordList(self.lexicon.select(
            F.lower("word").alias("word"),
            F.struct(F.col("valence").cast("int").alias("valence"),
                     F.coalesce(F.col("is_negator"), F.lit(False)).alias("is_negator")).alias("value")),
            "struct<valence:int,is_negator:boolean>")

    def __call__(self, df: DataFrame, text_col: str = "comment_text") -> DataFrame:
        words, entry = self.entries.attached(df.withColumn("_words", score_tokens(text_col)), "_words")
        return words.withColumn("sentiment_score", lexicon_score("_words", entry)).drop("_words", *HELPER_COLUMNS)

    def covers(self, df: DataFrame, text_col: str = "comment_text", out: str = "covered") -> DataFrame:
        """Add ``out``: whether the text has a word that counts for the score; a negator alone doesn't."""
        words, entry = self.entries.attached(df.withColumn("_words", score_tokens(text_col)), "_words")
        known = F.exists("_words", lambda w: F.coalesce(entry(w)["valence"], F.lit(0)) != 0)
        return words.withColumn(out, F.coalesce(known, F.lit(False))).drop("_words", *HELPER_COLUMNS)
