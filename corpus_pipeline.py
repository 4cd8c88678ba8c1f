"""From raw documents to training tokens, stage by stage.

Each stage reads what the one before it wrote and returns documents again; the
last one returns token ids. ``run`` applies all stages to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import byte_pairs, line_dedup, near_copies, quality, source_mix
from engagekit.llm.tables import free_name, read, sized_for_join, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, doesn't reject."""
    model = quality.train(docs, read(spark, tables_dir, "labels"))
    score = free_name(docs, "_score")
    return quality.scored(docs, model, score=score).filter(F.col(score) >= 0.3).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across their source."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each doc_id."""
    copies = near_copies.near_copies(docs).filter(F.col("component_id") != F.col("doc_id"))
    left = docs.join(sized_for_join(copies.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
    repeated = sized_for_join(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks, shuffled; some are taken twice."""
    return source_mix.mixed(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode(docs.select("doc_id", "text"), byte_pairs.tokenizer_file()).select("doc_id", "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near copies", one_of_each),
    ("source mix", mixed_sources),
    ("byte pairs", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is stored before the next one reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
