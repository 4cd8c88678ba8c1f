"""Human sentiment labels, lexicon evaluation and a trained comment classifier.

The classifier is a Spark ML pipeline trained on human labels: features of
the text (the lexicon score and its label, and optionally which words the
text contains, hashed into a sparse vector) fed to multinomial logistic
regression. On the labelled data here, word features over-fit the few
thousand examples and lose accuracy against the lexicon, so by default the
model learns only how lexicon evidence maps to human judgments. As a scorer
it returns P(positive) - P(negative), a score in [-1, 1].
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import surrogate_key
from engagekit.functions.sentiment import SCORE_SPLIT_PATTERN, LexiconScorer
from engagekit.operators.dedupe import keep_first
from engagekit.operators.scoring import comment_versions, is_blank, latest_versions

HASH_FEATURES = 1 << 12


def human_labels(labels: DataFrame) -> DataFrame:
    """Majority human label per comment: labels trimmed and lower-cased, the
    most given value; ties go to 'neutral' when tied, else the first
    alphabetically. Adds the comment key."""
    norm = labels.select("platform", "comment_id",
                         F.lower(F.btrim(F.col("label"), F.lit(" "))).alias("label"))
    counts = norm.groupBy("platform", "comment_id", "label").agg(F.count(F.lit(1)).alias("n"))
    best = keep_first(counts, ["platform", "comment_id"],
                      [F.col("n").desc(), (F.col("label") == "neutral").desc(), F.col("label").asc()])
    return best.select(surrogate_key("platform", "comment_id").alias("comment_key"), "platform", "comment_id",
                       F.col("label").alias("human_label"))


def confusion(human: DataFrame, predicted: DataFrame) -> DataFrame:
    """(human_label, predicted_label, comments, share) over commonly keyed comments."""
    joined = human.join(predicted.select("comment_key", F.col("sentiment_label").alias("predicted_label")),
                        "comment_key", "inner")
    cells = joined.groupBy("human_label", "predicted_label").agg(F.count(F.lit(1)).alias("comments"))
    # At most nine cells, so the global window is tiny.
    total = F.sum("comments").over(Window.partitionBy())
    return cells.withColumn("share", F.col("comments") / total)


def labelled_examples(bronze: DataFrame, labels: DataFrame) -> DataFrame:
    """Comments with a human label and a non-blank latest text (only labelled
    comments' versions are deduplicated)."""
    human = human_labels(labels).select("comment_key", "human_label")
    versions = comment_versions(bronze).join(human.select("comment_key"), "comment_key", "left_semi")
    latest = latest_versions(versions).where(~is_blank("comment_text"))
    return latest.select("comment_key", "comment_text").join(human, "comment_key", "inner")


def is_test(comment_key: str = "comment_key") -> F.Column:
    """Held-out split: keys whose first hex digit is 0, 1 or 2."""
    return F.substring(F.col(comment_key), 1, 1).isin("0", "1", "2")


def classifier_pipeline(word_features: bool = False, reg: float = 0.01) -> Pipeline:
    lexicon_cols = ["lexicon_score", "lexicon_positive", "lexicon_negative"]
    stages = []
    if word_features:
        stages.append(RegexTokenizer(inputCol="comment_text", outputCol="_tokens", pattern=SCORE_SPLIT_PATTERN,
                                     gaps=True, toLowercase=True))
        stages.append(HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=HASH_FEATURES, binary=True))
        lexicon_cols = ["_words"] + lexicon_cols
    stages.append(VectorAssembler(inputCols=lexicon_cols, outputCol="_features"))
    stages.append(StringIndexer(inputCol="human_label", outputCol="_label", stringOrderType="alphabetAsc"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                                     regParam=reg, elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages)


def with_lexicon_feature(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    scored = LexiconScorer(lexicon)(df, "comment_text")
    s = F.col("sentiment_score")
    return scored.select(*df.columns, s.alias("lexicon_score"),
                         (s > 0.2).cast("double").alias("lexicon_positive"),
                         (s < -0.2).cast("double").alias("lexicon_negative"))


def train(examples: DataFrame, lexicon: DataFrame, word_features: bool = False) -> PipelineModel:
    """Fit the pipeline; the featurized examples are checkpointed first so the
    optimizer's passes do not recompute them."""
    return classifier_pipeline(word_features).fit(with_lexicon_feature(examples, lexicon).checkpoint())


def _labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[-2].labels)


def predict_labels(model: PipelineModel, df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``predicted_label``."""
    out = model.transform(with_lexicon_feature(df, lexicon))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=_labels_of(model))
    return to_label.transform(out)


class LearnedScorer:
    """A trained classifier as a scorer: P(positive) - P(negative)."""

    def __init__(self, model: PipelineModel, lexicon: DataFrame):
        self.model = model
        self.lexicon = lexicon
        labels = _labels_of(model)
        self.pos = labels.index("positive")
        self.neg = labels.index("negative")

    def __call__(self, df: DataFrame, text_col: str = "comment_text") -> DataFrame:
        cols = df.columns
        src = df if text_col == "comment_text" else df.withColumn("comment_text", F.col(text_col))
        out = self.model.transform(with_lexicon_feature(src, self.lexicon))
        p = vector_to_array(F.col("probability"))
        return out.select(*cols, (p[self.pos] - p[self.neg]).cast("double").alias("sentiment_score"))


def annotator_agreement(labels: DataFrame, annotators: DataFrame) -> DataFrame:
    """Per annotator: labels given and the share that match the comment's
    majority label (trimmed, lower-cased, ties as in :func:`human_labels`),
    with the annotator's handle and languages."""
    norm = labels.select("annotator_id", "platform", "comment_id",
                         F.lower(F.btrim(F.col("label"), F.lit(" "))).alias("label"))
    majority = human_labels(labels).select("platform", "comment_id", "human_label")
    joined = norm.join(majority, ["platform", "comment_id"], "inner")
    per = joined.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("label") == F.col("human_label")).alias("agreeing"))
    people = annotators.select("annotator_id", "handle", "native_lang")
    return per.join(people, "annotator_id", "left").select(
        "annotator_id", "handle", "native_lang", "labels", "agreeing",
        (F.col("agreeing") / F.col("labels")).alias("agreement"))
