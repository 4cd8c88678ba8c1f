"""Declared schemas of the stored tables and readers for them.

Every table is read with an explicit schema, never inferred, so a changed or
partial file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bronze event log: one row per loaded event; the payload is the item's JSON text.
BRONZE_SCHEMA = (
    "event_id string, platform string, username string, entity_type string, "
    "raw_payload string, ingested_at timestamp_ntz"
)

# Newly landed scrape results, one row per fetch of one account.
LANDING_SCHEMA = "fetch_id bigint, platform string, target string, landed_at timestamp_ntz, body string"

# Sentiment score cache kept between scoring runs, one row per comment.
SCORE_SCHEMA = (
    "comment_key string, platform string, comment_text string, created_at timestamp_ntz, "
    "ingested_at timestamp_ntz, sentiment_score double, sentiment_label string, "
    "sentiment_strength string, scored_at timestamp_ntz"
)

SCHEMAS = {
    "raw_social_events": BRONZE_SCHEMA,
    "landing_fetches": LANDING_SCHEMA,
    "score_cache": SCORE_SCHEMA,
    "comment_labels": (
        "label_id bigint, platform string, comment_id string, label string, "
        "annotator_id bigint, labeled_at timestamp_ntz"
    ),
    "annotators": "annotator_id bigint, handle string, native_lang string, joined_at timestamp_ntz",
    "sentiment_lexicon": "word string, valence int, is_negator boolean",
    "stop_words": "word string, lang string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table of kind ``name`` stored at an explicit path."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
