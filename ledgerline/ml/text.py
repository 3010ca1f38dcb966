"""Billing-complaint text classifier: tokens, hashed term counts, L2 logistic regression.

Built from MLlib stages so fitting and scoring run distributed:
``Tokenizer`` (lower-case, split on each white-space character, trailing
empty tokens dropped), ``HashingTF`` (term counts folded into a fixed number of
buckets by a fixed hash) and ``LogisticRegression`` with an L2 penalty.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenizer(text: str = "text", out: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=text, outputCol=out)


def hashed_counts(tokens: str = "tokens", out: str = "features", features: int = 1000) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=features)


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``: the lower-cased text split at every white-space character."""
    return tokenizer(text, out).transform(df)


def hashed_term_counts(df: DataFrame, tokens: str = "tokens", features: int = 1000) -> DataFrame:
    """Add ``terms`` (token count) and ``buckets`` (used bucket -> count) for each row's tokens."""
    tf = hashed_counts(tokens, "_tf", features).transform(df)
    dense = vector_to_array(F.col("_tf"))
    buckets = F.map_filter(F.map_from_arrays(F.sequence(F.lit(0), F.lit(features - 1)), dense), lambda k, v: v != 0)
    return tf.withColumn("terms", F.size(tokens).cast("bigint")).withColumn("buckets", buckets).drop("_tf")


def text_classifier(features: int = 1000, max_iter: int = 10, reg: float = 0.01) -> Pipeline:
    """Tokenizer, hashed term counts and L2-regularised logistic regression as one pipeline."""
    return Pipeline(stages=[
        tokenizer("text", "tokens"),
        hashed_counts("tokens", "features", features),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                           elasticNetParam=0.0),
    ])


def fit_text_classifier(labelled: DataFrame, features: int = 1000, max_iter: int = 10,
                        reg: float = 0.01) -> PipelineModel:
    """Fit the classifier on rows with a label and a text."""
    rows = labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull())
    return text_classifier(features, max_iter, reg).fit(rows)


def score_text(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (array of class probabilities) and ``prediction`` to rows with a text."""
    scored = model.transform(df.where(F.col("text").isNotNull()))
    return scored.withColumn("probability", vector_to_array(F.col("probability"))).drop(
        "tokens", "features", "rawPrediction")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
