"""People-record jobs over ``people_lines`` (JSON Lines and comma-separated lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import one_value, parse_value, with_parsed
from ledgerline.sources.files import scan_delimited, schema_from_names
from ledgerline.sources.topics import read_table


def _lines(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_lines").where(F.col("fmt") == fmt).select("value")


def people_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-separated people lines as name and age text, by position."""
    return scan_delimited(_lines(spark, tables_dir, "csv"), schema_from_names("name age"))


def people_older_than_19(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose age text sorts after '19', selected by SQL over a registered view."""
    people_csv_scan(spark, tables_dir).createOrReplaceTempView("people")
    return spark.sql("SELECT name, age FROM people WHERE age > '19'")


def labelled_lines(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Render rows as ``Label:value`` pairs joined by ``, ``."""
    parts = []
    for i, (column, label) in enumerate(labels.items()):
        parts.append(F.lit(("" if i == 0 else ", ") + label + ":"))
        parts.append(F.col(column))
    return df.select(F.concat(*parts).alias("line"))


def people_labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selected person as a line ``Name:<name>, Age:<age>``."""
    return labelled_lines(people_older_than_19(spark, tables_dir), {"name": "Name", "age": "Age"})


def people_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People JSON lines as name text and integer age, with bad lines kept in ``corrupt``.

    Each line is parsed once into a VARIANT: age is kept only when it is a JSON
    integer (not quoted, not fractional).
    """
    lines = _lines(spark, tables_dir, "json")
    staged = with_parsed(lines, parse_value(F.col("value")), "_p").withColumn("_v", one_value(F.col("_p")))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    age = F.try_variant_get("_v", "$.age", "variant")
    return staged.select(
        F.when(is_object, F.try_variant_get("_v", "$.name", "string")).alias("name"),
        F.when(is_object & (F.schema_of_variant(age) == "BIGINT"),
               F.try_variant_get("_v", "$.age", "bigint")).alias("age"),
        F.when(~is_object, F.col("value")).alias("corrupt"),
    )


def people_json_dynamic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level field sets occur in the people JSON lines, and how often.

    No schema is declared: each line is parsed on its own; ``fields`` is its
    sorted field names joined by commas, null for lines that are not one JSON
    object.
    """
    lines = _lines(spark, tables_dir, "json")
    is_object = F.coalesce(F.schema_of_variant(one_value(parse_value(F.col("value")))).startswith("OBJECT"), F.lit(False))
    fields = F.when(is_object, F.array_join(F.array_sort(F.json_object_keys("value")), ","))
    return lines.groupBy(fields.alias("fields")).agg(F.count(F.lit(1)).alias("lines"))


PEOPLE_CSV_SCAN_SQL = """
SELECT p[1] AS name, p[2] AS age FROM (SELECT string_split(value, ',') AS p FROM people_lines WHERE fmt = 'csv')
"""

PEOPLE_OLDER_THAN_19_SQL = """
SELECT name, age FROM (""" + PEOPLE_CSV_SCAN_SQL + """) WHERE age > '19'
"""

PEOPLE_LABELLED_LINES_SQL = """
SELECT 'Name:' || name || ', Age:' || age AS line FROM (""" + PEOPLE_OLDER_THAN_19_SQL + """)
"""

PEOPLE_JSON_SCAN_SQL = """
WITH lines AS (
  SELECT value, coalesce(try(json_type(value)) = 'OBJECT', false) AS ok FROM people_lines WHERE fmt = 'json')
SELECT CASE WHEN ok THEN try(value ->> '$.name') END AS name,
       CASE WHEN ok AND try(json_type(value, '$.age')) IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(try(value ->> '$.age') AS BIGINT) END AS age,
       CASE WHEN NOT ok THEN value END AS corrupt
FROM lines
"""

PEOPLE_JSON_DYNAMIC_SQL = """
WITH lines AS (
  SELECT CASE WHEN coalesce(try(json_type(value)) = 'OBJECT', false)
              THEN array_to_string(list_sort(try(json_keys(value))), ',') END AS fields
  FROM people_lines WHERE fmt = 'json')
SELECT fields, count(*) AS lines FROM lines GROUP BY fields
"""
