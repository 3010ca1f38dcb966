"""Member-table jobs: counts, time-sliced extracts, JSON publishing and daily text extracts.

``member`` is the database table of app users (27 columns, ``id`` primary
key). In production it is read over JDBC in parallel id slices
(``ledgerline.sources.jdbc.scan_jdbc``); the jobs take the loaded DataFrame
from ``member.parquet`` in a tables folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ledgerline.functions.text import join_fields, none_to_null, split_literal, strip_one_cr
from ledgerline.functions.times import LOCAL_OFFSET, format_local, instant_lit, local_day_number, parse_local
from ledgerline.operators.counts import bucket_count, field_value_count, group_count
from ledgerline.session import work_dir
from ledgerline.sources.topics import read_table

MEMBER_COLUMNS = ["id", "name", "password_digest", "mobile", "email", "created_time", "created_ip",
                  "last_login_time", "last_login_ip", "old_id", "weixin_open_id", "gender", "person_id",
                  "utm_source", "order_cnt", "bill_status", "console_remark", "updated_time", "app_source",
                  "is_get_authorize", "user_address_list", "bankNumber", "biz_event_status", "biz_event_time",
                  "biz_event_data", "invitation_code", "used_invitation_code"]

EXTRACT_COLUMNS = ["id", "mobile", "name", "gender", "app_source", "created_time"]

# Cutoffs of the incremental extract, local time at UTC+08:00.
EXTRACT_CUTOFFS = ["2025-06-01 00:00:00", "2025-09-01 00:00:00", "2025-12-01 00:00:00",
                   "2026-01-15 00:00:00", "2026-02-15 00:00:00"]


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member")


def member_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per app source (exact values; empty and null are groups of their own)."""
    return group_count(_members(spark, tables_dir).select("app_source"), "app_source")


def member_bucket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows per remainder of id divided by ten."""
    return bucket_count(_members(spark, tables_dir).select("id"), "id", 10)


def extract_since(df: DataFrame, ts: str, cutoffs: list[dt.datetime], name: str = "cutoff") -> DataFrame:
    """For each cutoff, the rows with ``ts >= cutoff``, in one pass over ``df``.

    Each row is paired with the cutoffs it meets (``explode`` of a filtered
    literal array), so the table is scanned once however many cutoffs there
    are; rows with a null ``ts`` meet none.
    """
    bounds = F.array(*[instant_lit(c) for c in cutoffs])
    met = F.filter(bounds, lambda c: c <= F.col(ts))
    # Rows older than every cutoff meet none; this bound reaches the scan and skips their row groups.
    recent = df.where(F.col(ts) >= instant_lit(min(cutoffs)))
    return recent.select(F.explode(met).alias(name), *df.columns)


def member_extract_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members created at or after each extract cutoff, with the $-joined lines written out."""
    members = _members(spark, tables_dir).select(*EXTRACT_COLUMNS)
    cutoffs = [dt.datetime.fromisoformat(c + LOCAL_OFFSET) for c in EXTRACT_CUTOFFS]
    rows = extract_since(members, "created_time", cutoffs)
    lines = rows.select(format_local("cutoff").alias("cutoff"),
                        join_fields([F.col(c) if c != "created_time" else format_local(c)
                                     for c in EXTRACT_COLUMNS], "$", "None").alias("value"))
    lines.write.mode("overwrite").partitionBy("cutoff").text(work_dir(spark, "member_extract_since"))
    return rows


def extract_recent(df: DataFrame, ts: str, as_of: dt.datetime, span: str = "5 minutes") -> DataFrame:
    """Rows with ``ts`` in ``[as_of - span, as_of)``; the filter reaches the scan."""
    end = instant_lit(as_of)
    return df.where((F.col(ts) >= end - F.expr(f"INTERVAL {span}")) & (F.col(ts) < end))


def member_extract_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member placed in its five-minute creation slice, as the periodic extract publishes them.

    All slices come from one pass: a slice is the tumbling window holding the
    row, and ``slice_end`` is the ``as_of`` of the run that extracts it. The
    slices are also written as JSON messages keyed by slice end.
    """
    members = _members(spark, tables_dir).select("id", "app_source", "created_time")
    rows = (members.where(F.col("created_time").isNotNull())
            .select(F.window("created_time", "5 minutes").end.alias("slice_end"), "id", "app_source",
                    "created_time"))
    messages = rows.select(format_local("slice_end").alias("key"),
                           F.to_json(F.struct("id", "app_source", format_local("created_time").alias("created_time")),
                                     {"ignoreNullFields": "false"}).alias("value"))
    messages.write.mode("overwrite").parquet(work_dir(spark, "member_extract_recent"))
    return rows


def member_json_messages(members: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Each member row as a message: key is the id, value one compact JSON object of all columns.

    Times are written as local text; nulls are written as ``null``.
    """
    fields = []
    for field in members.schema.fields:
        c = F.col(field.name)
        fields.append(format_local(c, offset).alias(field.name) if isinstance(field.dataType, TimestampType) else c)
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return members.select(F.col("id").cast("string").alias("key"), value.alias("value"))


def member_publish_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member row as one JSON message keyed by id, written to the member topic table.

    Messages are hash-partitioned by key, as a keyed topic producer places them.
    """
    messages = member_json_messages(_members(spark, tables_dir).select(*MEMBER_COLUMNS))
    topic = work_dir(spark, "member_topic")
    messages.repartition("key").write.parquet(topic)
    return spark.read.schema(messages.schema).parquet(topic)


def extract_lines(members: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Members with a created_time as ``$``-joined extract lines with their local day ``p_day_id``."""
    rows = members.where(F.col("created_time").isNotNull())
    fields = [F.col(c) if c != "created_time" else format_local(c, offset) for c in EXTRACT_COLUMNS]
    day = local_day_number("created_time", offset)
    return rows.select(day.alias("p_day_id"), join_fields(fields, "$", "None").alias("value"))


def day_extract_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write members as daily $-separated extract lines, one text folder per local creation day.

    Rows are gathered by day, and a large day is split among several tasks by
    its size. Dynamic partition overwrite replaces only the days being written.
    The lines returned come from the members, because a line break inside a
    name would split its line when read back.
    """
    lines = extract_lines(_members(spark, tables_dir).select(*EXTRACT_COLUMNS))
    (lines.hint("rebalance", "p_day_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("p_day_id").text(target or work_dir(spark, "day_extract")))
    return lines


def day_extract_field_counts(spark: SparkSession, tables_dir: str, day: int = 20260310) -> DataFrame:
    """Every field value of one day's extract with its count, across all positions."""
    lines = read_table(spark, tables_dir, "day_extract").where(F.col("p_day_id") == day)
    return field_value_count(lines.select("value"), "value", "$")


def parse_extract_lines(lines: DataFrame, offset: str = LOCAL_OFFSET) -> tuple[DataFrame, DataFrame]:
    """Split extract lines into (records, malformed lines).

    One trailing carriage return is removed; lines of exactly six fields become
    records, the text ``None`` becomes null, and created_time is parsed as
    local time.
    """
    parts = lines.select("p_day_id", "value", split_literal(strip_one_cr("value"), "$").alias("_p"))
    good = parts.where(F.size("_p") == 6)
    fields = [none_to_null(F.col("_p")[i]).alias(c) for i, c in enumerate(EXTRACT_COLUMNS[:-1])]
    records = good.select("p_day_id", *fields, parse_local(none_to_null(F.col("_p")[5]), offset).alias("created_time"))
    malformed = parts.where(F.size("_p") != 6).select("p_day_id", "value")
    return records, malformed


def day_extract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines as named, typed member fields; malformed lines go to a quarantine folder."""
    records, malformed = parse_extract_lines(read_table(spark, tables_dir, "day_extract"))
    malformed.write.mode("overwrite").parquet(work_dir(spark, "day_extract_quarantine"))
    return records


MEMBER_COUNT_BY_SOURCE_SQL = "SELECT app_source, count(*) AS count FROM member GROUP BY app_source"

MEMBER_BUCKET_COUNT_SQL = "SELECT CAST(id % 10 AS INTEGER) AS remainder, count(*) AS count FROM member GROUP BY 1"

MEMBER_EXTRACT_SINCE_SQL = """
SELECT c.cutoff, m.id, m.mobile, m.name, m.gender, m.app_source, m.created_time
FROM member m JOIN (VALUES (TIMESTAMPTZ '2025-06-01 00:00:00+08'), (TIMESTAMPTZ '2025-09-01 00:00:00+08'),
  (TIMESTAMPTZ '2025-12-01 00:00:00+08'), (TIMESTAMPTZ '2026-01-15 00:00:00+08'),
  (TIMESTAMPTZ '2026-02-15 00:00:00+08')) AS c(cutoff) ON m.created_time >= c.cutoff
"""

MEMBER_EXTRACT_RECENT_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, created_time) + INTERVAL 5 MINUTE AS slice_end, id, app_source, created_time
FROM member WHERE created_time IS NOT NULL
"""

DAY_EXTRACT_FIELD_COUNTS_SQL = """
SELECT field, count(*) AS count
FROM (SELECT unnest(string_split(value, '$')) AS field FROM day_extract WHERE p_day_id = 20260310) GROUP BY field
"""

DAY_EXTRACT_RECORDS_SQL = r"""
WITH parts AS (SELECT p_day_id, string_split(regexp_replace(value, '\r$', ''), '$') AS p FROM day_extract)
SELECT p_day_id, nullif(p[1], 'None') AS id, nullif(p[2], 'None') AS mobile, nullif(p[3], 'None') AS name,
       nullif(p[4], 'None') AS gender, nullif(p[5], 'None') AS app_source,
       CASE WHEN regexp_full_match(nullif(p[6], 'None'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(p[6], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS created_time
FROM parts WHERE len(p) = 6
"""

DAY_EXTRACT_WRITE_SQL = r"""
SELECT CAST(strftime(created_time + INTERVAL 8 HOUR, '%Y%m%d') AS INTEGER) AS p_day_id,
       coalesce(CAST(id AS VARCHAR), 'None') || '$' || coalesce(mobile, 'None') || '$' || coalesce(name, 'None') || '$'
       || coalesce(gender, 'None') || '$' || coalesce(app_source, 'None') || '$'
       || strftime(created_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS value
FROM member WHERE created_time IS NOT NULL
"""

MEMBER_PUBLISH_JSON_SQL = r"""
SELECT CAST(id AS VARCHAR) AS key,
       to_json({'id': id, 'name': name, 'password_digest': password_digest, 'mobile': mobile, 'email': email,
                'created_time': strftime(created_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S'),
                'created_ip': created_ip,
                'last_login_time': strftime(last_login_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S'),
                'last_login_ip': last_login_ip, 'old_id': old_id, 'weixin_open_id': weixin_open_id, 'gender': gender,
                'person_id': person_id, 'utm_source': utm_source, 'order_cnt': order_cnt, 'bill_status': bill_status,
                'console_remark': console_remark,
                'updated_time': strftime(updated_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S'),
                'app_source': app_source, 'is_get_authorize': is_get_authorize,
                'user_address_list': user_address_list, 'bankNumber': bankNumber, 'biz_event_status': biz_event_status,
                'biz_event_time': strftime(biz_event_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S'),
                'biz_event_data': biz_event_data, 'invitation_code': invitation_code,
                'used_invitation_code': used_invitation_code}) AS value
FROM member
"""
