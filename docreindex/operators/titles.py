"""Predicting a document's normalised job title from its skills.

Training data are documents that carry titles: the label is the first
normalised title (trimmed, lower-cased), the features are the document's
skill labels (trimmed, lower-cased) hashed into a fixed number of counters.  A
multinomial naive Bayes model is fitted with MLlib; documents are split into
training and held-out sets by a hash of their store id, so the split is
reproducible and needs no sampling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docreindex.functions.columns import empty_if_null


def skill_tokens(doc: Column) -> Column:
    labels = empty_if_null(F.transform(doc["allAttrs"]["skills"], lambda s: F.lower(F.trim(s["label"]))), "string")
    return F.filter(labels, lambda x: x.isNotNull() & (x != ""))


def first_title(doc: Column) -> Column:
    title = F.lower(F.trim(F.get(doc["allNormalizedJobTitles"], 0)))
    return F.when(title != "", title)


def title_examples(accounts: DataFrame, held_out_percent: int = 20) -> DataFrame:
    """``(_id, skills, title, held_out)`` per document with a body."""
    doc = F.col("esDocument")
    return accounts.filter(doc.isNotNull()).select(
        "_id", skill_tokens(doc).alias("skills"), first_title(doc).alias("title"),
        (F.pmod(F.xxhash64("_id"), F.lit(100)) < held_out_percent).alias("held_out"))


@dataclass
class TitleModel:
    model: PipelineModel
    held_out_accuracy: float | None
    majority_accuracy: float | None


def fit_title_model(examples: DataFrame, buckets: int = 1 << 14, smoothing: float = 1.0) -> TitleModel:
    train = examples.filter(F.col("title").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="title", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        # hashing keeps every skill and needs no vocabulary on the driver
        HashingTF(inputCol="skills", outputCol="features", numFeatures=buckets),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    test = examples.filter(F.col("title").isNotNull() & F.col("held_out"))
    scored = predict_titles(model, test, labels)
    stats = scored.agg(F.avg((F.col("predicted_title") == F.col("title")).cast("double")).alias("acc"),
                       F.count(F.lit(1)).alias("n")).first()
    top = train.groupBy("title").count().orderBy(F.desc("count"), "title").first()
    majority = None
    if top is not None and stats["n"]:
        majority = test.filter(F.col("title") == top["title"]).count() / stats["n"]
    return TitleModel(model, stats["acc"], majority)


def predict_titles(model: PipelineModel, examples: DataFrame, labels: list[str] | None = None) -> DataFrame:
    labels = labels or model.stages[0].labels
    to_title = IndexToString(inputCol="prediction", outputCol="predicted_title", labels=labels)
    return to_title.transform(model.transform(examples.withColumn("title", F.coalesce("title", F.lit(""))))
                              .drop("label")) \
        .withColumn("title", F.when(F.col("title") != "", F.col("title"))) \
        .select("_id", "title", "predicted_title", "held_out")
