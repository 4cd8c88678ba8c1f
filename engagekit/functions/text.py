"""Word tokens for word counts.

Cleaning mirrors what a reader of the word charts expects: URLs, mentions,
hashtags, emoji and punctuation are blanked out, the text is lower-cased and
split on white space, and short tokens and stop words are dropped.

The character classes are spelled out with Unicode properties so that the
JVM's regex engine agrees with the usual Unicode definitions of "word
character" and "white space".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import col_
from engagekit.functions.lookup import HELPER_COLUMNS, WordList

# Word characters: Unicode letters, digits and underscore.
WORD_CLASS = r"\p{L}\p{N}_"
# White space: Unicode separators, U+0009-U+000D, U+001C-U+001F and U+0085.
SPACE_CLASS = r"\p{Z}\t-\r\x{1C}-\x{1F}\x{85}"

# Blanked out in this order, each replaced with one space.
URL_PATTERN = rf"https?://[^{SPACE_CLASS}]+|www\.[^{SPACE_CLASS}]+"
MENTION_PATTERN = rf"@[{WORD_CLASS}]+"
HASHTAG_PATTERN = rf"#[{WORD_CLASS}]+"
# Emoji ranges U+24C2-U+1F251, U+1F300-U+1F64F, U+1F680-U+1FAFF; the first
# range also covers CJK and Hangul, which are therefore erased as well.
EMOJI_PATTERN = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+"
PUNCT_PATTERN = rf"[^{WORD_CLASS}{SPACE_CLASS}]"
SPLIT_PATTERN = rf"[{SPACE_CLASS}]+"

MIN_TOKEN_LENGTH = 3


def clean_tokens(text: str | Column) -> Column:
    """Cleaned, lower-cased tokens longer than two code points, in text order;
    an empty array for NULL text. Stop words are not removed here."""
    t = col_(text)
    for pattern in (URL_PATTERN, MENTION_PATTERN, HASHTAG_PATTERN, EMOJI_PATTERN, PUNCT_PATTERN):
        t = F.regexp_replace(t, pattern, " ")
    tokens = F.split(F.lower(t), SPLIT_PATTERN)
    kept = F.filter(tokens, lambda w: F.length(w) >= MIN_TOKEN_LENGTH)
    return F.coalesce(kept, F.array().cast("array<string>"))


def with_word_tokens(df: DataFrame, text_col: str, stop_words: DataFrame, out: str = "tokens") -> DataFrame:
    """Add ``out``: the cleaned tokens of ``text_col`` without stop words (any language)."""
    stopped = WordList(stop_words.select(F.lower("word").alias("word"), F.lit(True).alias("value")), "boolean")
    cleaned, stop = stopped.attached(df.withColumn(out, clean_tokens(text_col)), out)
    return cleaned.withColumn(out, F.filter(out, lambda w: stop(w).isNull())).drop(*HELPER_COLUMNS)
