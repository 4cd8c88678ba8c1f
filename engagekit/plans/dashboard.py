"""The dashboard page: every panel for each preset time range, served from one build of gold.

Panels differ in their columns, so the page is one long table: a row per panel row and
measure. Words are counted per post once and then added up for each preset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from engagekit.functions.text import with_word_tokens
from engagekit.operators import reports, words
from engagekit.plans.context import Tables
from engagekit.plans.refresh import build_gold
from engagekit.sources.gold import gold_table, read_gold
from engagekit.sources.store import new_run_dir

PRESETS = {"All Time": "all", "Year to Date": "year_to_date", "Last 30 Days": "last_30_days"}
# Columns that tell the rows of a panel apart.
PANEL_KEYS = {
    "kpis": [], "metric_trend": ["date_day", "platform"], "platform_split": ["platform"], "sentiment_totals": [],
    "sentiment_trend": ["comment_date"], "platform_sentiment": ["platform"], "sentiment_leaders": ["label"],
    "engagement_points": ["post_key"], "word_cloud_words": ["rank"], "top_posts_by_likes": ["rank"],
}


def as_measures(panel: DataFrame, keys: list[str]) -> DataFrame:
    """(item, measure, number, text): one row per row of ``panel`` and column that isn't a key."""
    def measure(field) -> F.Column:
        value = F.col(field.name)
        number = value.cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        text = value if isinstance(field.dataType, StringType) else F.lit(None).cast("string")
        return F.struct(F.lit(field.name).alias("measure"), number.alias("number"), text.alias("text"))

    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    values = F.array(*[measure(f) for f in panel.schema.fields if f.name not in keys])
    return panel.select(item.alias("item"), F.inline(values))


def dashboard_page(spark: SparkSession, tables_dir: str, gold_root: str | None = None, metric: str = "like_count",
                   env: str = "prod") -> DataFrame:
    """Every panel for every preset; gold is read from ``gold_root``, or built first when none is given."""
    t = Tables(spark, tables_dir)
    if gold_root is None:
        gold_root = new_run_dir(spark, "dashboard_page")
        build_gold(spark, t.bronze, t.cache, gold_root, env)
    gold = read_gold(spark, gold_root, env)
    feed = gold.feed.checkpoint()
    comments = gold_table(spark, gold_root, "fct_social_comments", env)
    texts = reports.for_posts(gold.scored_comments, feed).select("post_key", "comment_text")
    counted = words.word_frequencies(with_word_tokens(texts, "comment_text", t.stop_words), ["post_key"]).checkpoint()

    page = []
    for preset, window in PRESETS.items():
        posts = reports.filter_posts(feed, reports.date_window(feed, window)).checkpoint()
        if posts.isEmpty():
            continue
        summary = reports.for_posts(gold.summary, posts).checkpoint()
        cloud = reports.for_posts(counted, posts).groupBy("word").agg(F.sum("count").alias("count"))
        panels = {
            "kpis": reports.kpis(posts),
            "metric_trend": reports.metric_trend(posts, metric),
            "platform_split": reports.platform_split(posts, metric),
            "sentiment_totals": reports.sentiment_totals(summary),
            "sentiment_trend": reports.sentiment_trend(summary),
            "platform_sentiment": reports.platform_sentiment(reports.for_posts(gold.scored_comments, posts)),
            "sentiment_leaders": reports.sentiment_leaders(reports.post_sentiment_totals(summary), posts),
            "engagement_points": reports.engagement_points(posts),
            "word_cloud_words": words.top_words(cloud, 100),
            "top_posts_by_likes": reports.top_posts(posts, comments, "like_count", 10),
        }
        page += [as_measures(panel, PANEL_KEYS[name]).select(F.lit(preset).alias("preset"), F.lit(name).alias("panel"), "*")
                 for name, panel in panels.items()]
    if not page:
        return spark.createDataFrame([], "preset string, panel string, item string, measure string, number double, text string")
    return reduce(DataFrame.unionByName, page)
