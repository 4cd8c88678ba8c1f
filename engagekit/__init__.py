"""Social-media engagement analytics on Spark.

Loads scraped TikTok and Instagram posts and comments into an insert-only
bronze event log, conforms them into a star schema (post and comment facts,
users and dates), scores comment sentiment incrementally with a pluggable
scorer, and answers reporting questions (engagement rates, trends, platform
splits, sentiment summaries, top posts, word counts) as DataFrame functions,
in batch or from a file stream.

Subpackages:

- ``functions``: column expressions (JSON paths, keys, time, previews, text
  cleaning, lexicon scoring).
- ``sources``: declared table schemas, the landing reader and storage helpers.
- ``operators``: DataFrame -> DataFrame building blocks (ingest, staging,
  marts, scoring, reports, words, audits).
- ``plans``: runnable jobs over a folder of tables, one per report or load.
- ``streaming``: Structured Streaming jobs over landing files and bronze.
"""

__version__ = "0.1.0"
