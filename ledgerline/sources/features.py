"""Numeric feature tables as text files: joined by commas, joined by semicolons under a header, or aligned by spaces.

Numbers are written so that reading gives the same doubles; ``?`` stands for a missing value. Every file ends with an
empty line. One reader takes all three forms: it only needs to know where a line's fields part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING = "?"


class Form(NamedTuple):
    """How a line is written and split; ``width`` pads each value to a column."""

    separator: str
    split_at: str
    header: bool = False
    width: int = 0


#: The longest double has 24 characters, so a space stands before each.
FORMS = {"comma": Form(",", ","), "semicolon": Form(";", ";", header=True), "aligned": Form("", r"\s+", width=25)}


def write_features(table: DataFrame, folder: str, form: str, columns: Sequence[str] | None = None) -> None:
    """Write ``columns`` (all by default) of ``table`` as doubles to text files in ``folder``.

    Null, NaN and infinite values are missing ones. Files are as many as the
    table has partitions.
    """
    columns, (separator, _, header, width) = list(columns or table.columns), FORMS[form]

    def text(name: str) -> Column:
        number = F.col(name).cast("double")
        written = F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number.cast("string")).otherwise(MISSING)
        return F.lpad(written, width, " ") if width else written

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = [pa.array([separator.join(columns)])] if header else []
        for lines in chain(first, (batch.column(0) for batch in batches), [pa.array([""])]):
            yield pa.RecordBatch.from_arrays([lines], names=["value"])

    table.select(F.concat_ws(separator, *map(text, columns)).alias("value")).mapInArrow(frame, "value string").write.text(folder)


def parse_features(lines: DataFrame, columns: Sequence[str], form: str, line: str = "value") -> DataFrame:
    """One row of doubles for each line that is neither empty nor the header.

    Fields that are missing, or aren't numbers, are null; further ones are ignored.
    """
    separator, split_at, header, _ = FORMS[form]
    text = F.trim(F.rtrim(F.col(line), F.lit("\r")))
    rows = lines.where((text != "") & (text != separator.join(columns) if header else F.lit(True)))
    fields = rows.select(F.split(text, split_at).alias("fields"))
    return fields.select(*[F.trim(F.get("fields", F.lit(i))).try_cast("double").alias(name) for i, name in enumerate(columns)])


def read_features(spark: SparkSession, folder: str, columns: Sequence[str], form: str) -> DataFrame:
    """The feature files of ``folder`` as a table of doubles."""
    return parse_features(spark.read.text(folder), columns, form)


def profile(table: DataFrame) -> DataFrame:
    """``column``, ``rows``, ``missing``, ``minimum``, ``maximum``, ``mean`` and population ``deviation`` of each column, in one pass."""
    figures = [F.struct(
        F.lit(c).alias("column"), F.count("*").alias("rows"), (F.count("*") - F.count(c)).alias("missing"), F.min(c).alias("minimum"),
        F.max(c).alias("maximum"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")) for c in table.columns]
    return table.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
