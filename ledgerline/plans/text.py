"""Customer-text jobs over ``text_labels``: tokens, hashed counts and the billing-complaint classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.ml.text import fit_text_classifier, hashed_term_counts, load_model, save_model, score_text, tokenize
from ledgerline.session import work_dir
from ledgerline.sources.topics import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_labels")


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every non-null text."""
    rows = _texts(spark, tables_dir).where(F.col("text").isNotNull()).select("id", "text")
    return tokenize(rows).select("id", "tokens")


def text_hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts folded into 1000 hash buckets per text."""
    tokens = text_tokens(spark, tables_dir)
    return hashed_term_counts(tokens, "tokens", 1000).select("id", "terms", "buckets")


def text_classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the classifier on all labelled texts, save it, and report each training row's fit."""
    labelled = _texts(spark, tables_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    model = fit_text_classifier(labelled)
    save_model(model, work_dir(spark, "text_classifier"))
    scored = score_text(model, labelled)
    p1 = F.get(F.col("probability"), 1)
    return scored.select("id", "label", p1.alias("probability"),
                         F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def text_classifier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score unlabelled texts with the saved model fitted on all labelled texts."""
    texts = _texts(spark, tables_dir)
    path = save_model(fit_text_classifier(texts), work_dir(spark, "text_classifier"))
    unlabelled = texts.where(F.col("label").isNull() & F.col("text").isNotNull()).select("id", "text")
    return score_text(load_model(path), unlabelled).select("id", "text", "probability", "prediction")


def text_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy: ids divisible by 5 are the test set, the rest train the model."""
    labelled = _texts(spark, tables_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    test = F.pmod(F.col("id"), F.lit(5)) == 0
    model = fit_text_classifier(labelled.where(~test))
    scored = score_text(model, labelled).withColumn("_test", test)
    correct = (F.col("prediction") == F.col("label")).cast("double")
    return scored.agg(F.count(F.when(~F.col("_test"), 1)).alias("train_rows"),
                      F.count(F.when(F.col("_test"), 1)).alias("test_rows"),
                      F.avg(F.when(F.col("_test"), correct)).alias("accuracy"))


# Reference SQL (DuckDB): split at each white-space character, trailing empty tokens dropped.
TEXT_TOKENS_SQL = r"""
WITH t AS (
  SELECT id, text, regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]') AS p FROM text_labels WHERE text IS NOT NULL),
k AS (SELECT id, text, p, list_max(list_transform(range(1, len(p) + 1), lambda i: CASE WHEN p[i] <> '' THEN i ELSE 0 END)) AS last
      FROM t)
SELECT id, CASE WHEN text = '' THEN [''] ELSE p[1:coalesce(last, 0)] END AS tokens FROM k
"""
