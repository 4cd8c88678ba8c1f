"""Training views of group conversations, one for every participant.

A conversation teaches a model to speak as any of its members: for each
participant the dialogue is rendered with that speaker as ``assistant``, every
other speaker as a named ``user``, and only the assistant's words are trained.

Defined results: messages follow their turn number, equal turns by speaker and
text, NULL turns last; a message delivered twice counts once; a NULL text is
empty; a NULL speaker is ``unknown``; system messages open no view of their own
and stay system messages; a conversation without a participant has no view.
a dialogue is one row however long it is; an empty table has no views; columns
that aren't named are never read, so their names can't clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import read


def perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", system: str = "system") -> DataFrame:
    """One row per conversation and participant.

    ``rendered`` is the dialogue; ``spans`` cuts it into runs of ``length`` characters, in
    order, whose ``train`` says whether the loss counts them.
    """
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("text")).distinct()
    speakers = (rows.filter(F.col("speaker") != system).select("conversation", F.col("speaker").alias("perspective"))
                .distinct().withColumnRenamed("conversation", "of"))
    own = F.col("speaker") == F.col("perspective")
    opening = (F.when(F.col("speaker") == system, F.lit("<|im_start|>system\n"))
               .when(own, F.lit("<|im_start|>assistant\n"))
               .otherwise(F.concat(F.lit("<|im_start|>user name="), "speaker", F.lit("\n"))))
    # The end mark belongs to the reply: a model has to learn where to stop.
    body, gap = F.concat("text", F.lit("<|im_end|>")), F.lit("\n")
    views = rows.join(speakers, F.col("conversation").eqNullSafe(F.col("of"))).select(
        "conversation", "perspective",
        F.struct(F.col("turn").isNull().alias("untimed"), "turn", "speaker", "text",
                 opening.alias("opening"), body.alias("body"), own.alias("train")).alias("message"))
    ordered = views.groupBy("conversation", "perspective").agg(
        F.array_sort(F.collect_list("message")).alias("messages"))
    return ordered.select(
        "conversation", "perspective",
        F.array_join(F.transform("messages", lambda m: F.concat(m["opening"], m["body"], gap)), "").alias("rendered"),
        F.flatten(F.transform("messages", lambda m: F.array(
            F.struct(F.length(m["opening"]).alias("length"), F.lit(False).alias("train")),
            F.struct(F.length(m["body"]).alias("length"), m["train"].alias("train")),
            F.struct(F.length(gap).alias("length"), F.lit(False).alias("train"))))).alias("spans"),
        F.size("messages").alias("n_messages"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return perspectives(read(spark, tables_dir, "conversations")).withColumnRenamed("conversation", "conv_id")
