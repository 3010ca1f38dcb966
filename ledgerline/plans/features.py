"""Feature tables for regression models, kept as text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir
from ledgerline.sources.features import FORMS, profile, read_features, write_features
from ledgerline.sources.topics import read_table

ORDER_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def feature_files_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines written as feature files in each form and loaded again, with the figures of each numeric column."""
    table, run = read_table(spark, tables_dir, "lineitem"), work_dir(spark, "feature_files")
    profiles = []
    for form in FORMS:
        write_features(table, f"{run}/{form}", form, ORDER_FEATURES)
        profiles.append(profile(read_features(spark, f"{run}/{form}", ORDER_FEATURES, form)).select(F.lit(form).alias("form"), "*"))
    return reduce(DataFrame.union, profiles)


FEATURE_FILES_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{form}' AS form, '{name}' AS "column", count(*) AS rows, count(*) - count(x) AS missing, min(x) AS minimum, max(x) AS maximum,
       avg(x) AS mean, stddev_pop(x) AS deviation
FROM (SELECT CASE WHEN isfinite(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) END AS x FROM lineitem)
""" for form in FORMS for name in ORDER_FEATURES)
