"""Word counts over comment texts: exact frequencies, top-k and a bounded
approximation for corpora too large to count exactly.

Tokens come from :func:`engagekit.functions.text.with_word_tokens`; counting
explodes them and aggregates by word, which Spark pre-aggregates per task, so
very common words collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.text import with_word_tokens


def comment_tokens(comments: DataFrame, stop_words: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """(comment_key, tokens): cleaned tokens in text order, repeats kept."""
    return with_word_tokens(comments.select("comment_key", text_col), text_col, stop_words).select(
        "comment_key", "tokens")


def word_frequencies(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of every word over the ``tokens`` arrays (optionally per ``by``)."""
    keys = list(by or [])
    words = tokens.select(*keys, F.explode("tokens").alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(freq: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words (ties by word), ranked from 1."""
    top = freq.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def top_words_per(freq: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most frequent words within each ``group`` value, ranked.

    ``row_number() <= k`` is planned with a partial per-task limit before the
    shuffle, so a group's long tail of words never reaches one task."""
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "count")


def approx_top_words(tokens: DataFrame, support: float = 0.0015, tracked: int = 10_000) -> DataFrame:
    """Approximate frequent words with bounded error.

    One frequent-items sketch of ``tracked`` words is kept per task and merged, so memory doesn't grow
    with the vocabulary. An estimate is never below a word's count and at most 3.5 / (4 / 3 * ``tracked``)
    of all N tokens above it. By default that is under 0.0003 N: every word with 0.0015 N occurrences is
    listed, and none with fewer than 0.0012 N."""
    most = int(1 / (support - 3.5 / (4 / 3 * tracked)))  # more words can't be that frequent
    counted = tokens.select(F.explode("tokens").alias("word")).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (counted.select("n", F.explode("top").alias("found")).where(F.col("found.count") >= F.lit(support) * F.col("n"))
            .select(F.col("found.item").alias("word"), F.col("found.count").alias("est_count")))
