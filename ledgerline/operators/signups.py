"""Decoding sign-up notices from the sign-up topic.

Each record's value is a UTF-8 JSON object ``{mobile, name, created_time,
app_source}``; ``created_time`` is local text at UTC+08:00. Everything here is
a column projection, so it works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json import decode_json_messages, explode_json_objects
from ledgerline.functions.times import LOCAL_OFFSET, parse_local

SIGNUP_FIELDS = "mobile string, name string, created_time string, app_source string"


def decode_signups(records: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """One row per topic record: typed sign-up fields plus ``corrupt`` raw text.

    Columns: partition, offset, timestamp, mobile, name, created_time
    (instant, null unless exactly ``yyyy-MM-dd HH:mm:ss``), app_source (exactly
    as sent), corrupt (decoded text of records that are not one JSON object).
    """
    decoded = decode_json_messages(records, SIGNUP_FIELDS, keep=("partition", "offset", "timestamp"))
    return decoded.withColumn("created_time", parse_local(F.col("created_time"), offset))


def countable_signups(records: DataFrame) -> DataFrame:
    """Decoded sign-ups that carry a valid created_time (the rows window counts use)."""
    return decode_signups(records).where(F.col("created_time").isNotNull())


def decode_signup_arrays(records: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Payloads holding one JSON object or an array of them, one typed row per object.

    ``pos`` is the 0-based index in the array (0 for a lone object). Text that
    is not valid JSON, and array elements that are not objects, give no row.
    """
    rows = explode_json_objects(records, ["mobile", "name", "created_time", "app_source"])
    return rows.withColumn("created_time", parse_local(F.col("created_time"), offset))
