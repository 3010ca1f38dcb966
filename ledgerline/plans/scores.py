"""Score-line jobs over ``score_lines`` (``key score`` text lines) and log word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import split_literal
from ledgerline.operators.counts import word_count as count_words
from ledgerline.operators.ranking import top_k_array, top_k_rows
from ledgerline.session import work_dir
from ledgerline.sources.topics import read_table, stream_table
from ledgerline.streaming.runner import finish_reported, start_to_files


def two_field_lines(lines: DataFrame, column: str = "value", sep: str = " ",
                    names: tuple[str, str] = ("key", "score")) -> DataFrame:
    """Lines that split on ``sep`` into exactly two pieces (empty pieces count), named by position."""
    parts = lines.select(split_literal(column, sep).alias("_p"))
    return (parts.where(F.size("_p") == 2)
            .select(F.col("_p")[0].alias(names[0]), F.col("_p")[1].alias(names[1])))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every log line, split on single spaces, with their counts."""
    return count_words(read_table(spark, tables_dir, "log_lines").select("value"))


def score_two_field_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score lines with exactly two space-separated fields, as key and score text."""
    return two_field_lines(read_table(spark, tables_dir, "score_lines"))


def top3_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest scores per key as rows, comparing scores as text."""
    return top_k_rows(score_two_field_lines(spark, tables_dir), "key", "score", k=3)


def top3_score_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest scores per key as one descending list, comparing scores as text."""
    return top_k_array(score_two_field_lines(spark, tables_dir), "key", "score", k=3, name="scores")


def score_total_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, count of all-digit scores and their total, observed while the rows are written.

    The score lines are streamed once from the table folder; a named
    observation on the stream collects the totals of each micro-batch while
    the two-field rows are written, and the result adds them up.
    """
    run = work_dir(spark, "score_two_field_lines")
    lines = stream_table(spark, tables_dir, "score_lines", "value string")
    rows = two_field_lines(lines)
    digits = F.col("score").rlike(r"\A[0-9]+\z")
    observed = rows.observe(
        "score_totals",
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(digits, 1)).alias("scored"),
        F.coalesce(F.sum(F.when(digits, F.col("score").cast("decimal(38,0)"))), F.lit(0)).alias("total"),
    )
    progress = finish_reported(spark, lambda: start_to_files(observed, f"{run}/rows", f"{run}/checkpoint"))
    totals = [0, 0, 0]
    for report in progress:
        metrics = report.get("observedMetrics", {}).get("score_totals")
        if metrics:
            for i, name in enumerate(("lines", "scored", "total")):
                totals[i] += int(metrics[name])
    return spark.createDataFrame([tuple(totals)], "lines bigint, scored bigint, total bigint")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM log_lines) GROUP BY word
"""

SCORE_TWO_FIELD_LINES_SQL = """
SELECT p[1] AS key, p[2] AS score FROM (SELECT string_split(value, ' ') AS p FROM score_lines) WHERE len(p) = 2
"""

TOP3_SCORE_ROWS_SQL = """
WITH lines AS (""" + SCORE_TWO_FIELD_LINES_SQL + """),
ranked AS (SELECT key, score, row_number() OVER (PARTITION BY key ORDER BY score DESC) AS rank FROM lines)
SELECT key, CAST(rank AS INTEGER) AS rank, score FROM ranked WHERE rank <= 3
"""

TOP3_SCORE_LISTS_SQL = """
WITH top AS (""" + TOP3_SCORE_ROWS_SQL + """)
SELECT key, list(score ORDER BY score DESC) AS scores FROM top GROUP BY key
"""

SCORE_TOTAL_OBSERVED_SQL = """
WITH lines AS (""" + SCORE_TWO_FIELD_LINES_SQL + """)
SELECT count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(score, '[0-9]+')) AS scored,
       coalesce(sum(TRY_CAST(score AS HUGEINT)) FILTER (WHERE regexp_full_match(score, '[0-9]+')), 0) AS total
FROM lines
"""
