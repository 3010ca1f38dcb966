"""Change-capture jobs over the binlog topic (``binlog_topic.parquet``) and the member snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.cdc import envelopes as env
from ledgerline.cdc.history import lost_changes, row_versions
from ledgerline.cdc.rows import MEMBER_IMAGE_TYPES, signup_row_images, typed_member_images
from ledgerline.cdc.state import change_log_writer, latest_state, state_from_change_log
from ledgerline.functions.times import local_date
from ledgerline.operators.counts import group_count
from ledgerline.session import work_dir
from ledgerline.sources.topics import (TOPIC_SCHEMA, read_table, read_topic_table, stream_table,
                                      table_path)
from ledgerline.streaming.runner import finish, start_each_batch, start_to_files
from ledgerline.streaming.windows import window_count

TOPIC = "binlog_topic"

# Which database/table names and statement kinds the change pipeline follows.
ALLOW_TABLES = r"acct_v3\..*"
DENY_TABLES = r".*\.member_device"
MEMBER_DATABASE = "acct_v3"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, table_path(tables_dir, TOPIC))


def binlog_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable change message as envelope fields and raw row-image arrays."""
    return env.decode_envelopes(_records(spark, tables_dir))


def binlog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable change records with the reason, also written to a quarantine table for replay."""
    bad = env.quarantine(_records(spark, tables_dir))
    folder = work_dir(spark, "binlog_quarantine")
    bad.write.parquet(folder)
    return spark.read.schema(bad.schema).parquet(folder)


def binlog_ddl_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change statements seen on the change stream, with their commit time."""
    return env.ddl_log(binlog_envelopes(spark, tables_dir))


def binlog_changes_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly messages and row images per database, table and change type."""
    return env.changes_per_hour(binlog_envelopes(spark, tables_dir))


def binlog_filter_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-change messages of allowed, not denied, database tables."""
    return env.filter_tables(binlog_envelopes(spark, tables_dir), ALLOW_TABLES, DENY_TABLES)


def binlog_routing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing key and target partition (of 16) for every row image of a row change."""
    return env.route(binlog_envelopes(spark, tables_dir), partitions=16)


def binlog_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before and after values of each changed column listed by UPDATE messages."""
    return env.column_changes(binlog_envelopes(spark, tables_dir))


def binlog_row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member row image with the eight columns the sign-up counter reads."""
    return signup_row_images(binlog_envelopes(spark, tables_dir))


def binlog_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member row images with all 27 columns typed by the types each message carries."""
    return typed_member_images(env.decode_envelopes(_records(spark, tables_dir), with_types=True))


def binlog_signups_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New members per minute and app source from INSERT images, streamed with a 2-minute watermark."""
    run = work_dir(spark, "binlog_signups_per_minute")
    records = stream_table(spark, tables_dir, TOPIC)
    inserts = (signup_row_images(env.decode_envelopes(records))
               .where((F.col("type") == "INSERT") & F.col("created_time").isNotNull())
               .select("created_time", "app_source"))
    counts = window_count(inserts, "created_time", "1 minute", keys=["app_source"], delay="2 minutes")
    finish(start_to_files(counts, f"{run}/counts", f"{run}/checkpoint", mode="append"))
    return spark.read.parquet(f"{run}/counts")


def binlog_capture_lag_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-to-capture delay of change messages per commit hour, database and table."""
    return env.capture_lag_per_hour(binlog_envelopes(spark, tables_dir))


def binlog_repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records whose exact payload was delivered more than once, with the first delivery."""
    return env.repeated_deliveries(_records(spark, tables_dir))


CHANGE_ORDER = ["es", "ts", "id_env", "pos"]


def member_changes(envelopes: DataFrame, snapshot_schema, database: str = MEMBER_DATABASE,
                   order: list[str] = CHANGE_ORDER, earlier: bool = False) -> DataFrame:
    """Typed member row images of one database, brought to the snapshot's column types.

    ``envelopes`` come from ``decode_envelopes(..., with_types=True)`` with the
    envelope id renamed ``id_env``; works on batch and streaming DataFrames.
    ``earlier`` adds the values that updates report as replaced.
    """
    changes = typed_member_images(envelopes.where(F.col("database") == database), keep=["es", "ts", "id_env"], earlier=earlier)

    def like_snapshot(prefix: str = "") -> list[Column]:
        return [F.col(prefix + f.name).try_cast(f.dataType).alias(f.name) for f in snapshot_schema.fields]

    before = ["old", F.struct(*like_snapshot("earlier.")).alias("earlier")] if earlier else []
    return changes.select(*like_snapshot(), "type", *order, *before)


def merged_members(snapshot: DataFrame, envelopes: DataFrame, database: str = MEMBER_DATABASE) -> DataFrame:
    """The member snapshot with the database's member changes merged in by id (batch form)."""
    return latest_state(snapshot, member_changes(envelopes, snapshot.schema, database), key="id", order=CHANGE_ORDER)


def member_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current member table: snapshot plus all later inserts, updates and deletes, merged by id.

    The change stream is consumed by a checkpointed stream that appends each
    micro-batch's last change per id; a restart resumes from the checkpoint and
    replayed batches overwrite their own output. The current table is the
    snapshot merged with all appended changes in commit order.
    """
    snapshot = read_table(spark, tables_dir, "member").select(*MEMBER_IMAGE_TYPES)
    run = work_dir(spark, "member_latest_state")
    records = stream_table(spark, tables_dir, TOPIC)

    def changes_of(batch: DataFrame) -> DataFrame:
        envelopes = env.decode_envelopes(batch, with_types=True).withColumnRenamed("id", "id_env")
        return member_changes(envelopes, snapshot.schema)

    log = f"{run}/changes"
    finish(start_each_batch(records, change_log_writer(log, "id", CHANGE_ORDER, changes_of), f"{run}/checkpoint"))
    schema = changes_of(spark.createDataFrame([], TOPIC_SCHEMA)).schema
    return state_from_change_log(snapshot, log, schema, "id", CHANGE_ORDER)


DELIVERY_ORDER = [*CHANGE_ORDER, "partition", "offset"]


def _snapshot_and_changes(spark: SparkSession, tables_dir: str, earlier: bool = False) -> tuple[DataFrame, DataFrame]:
    """The member snapshot and its changes; a message that was delivered more than once counts at its first delivery."""
    snapshot = read_table(spark, tables_dir, "member").select(*MEMBER_IMAGE_TYPES)
    first = F.min(F.struct("partition", "offset", "timestamp")).alias("first")
    records = _records(spark, tables_dir).groupBy("value").agg(first).select("value", "first.*")
    envelopes = env.decode_envelopes(records, with_types=True).withColumnRenamed("id", "id_env")
    return snapshot, member_changes(envelopes, snapshot.schema, order=DELIVERY_ORDER, earlier=earlier)


def member_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each member row, with the commit times between which it was valid."""
    return row_versions(*_snapshot_and_changes(spark, tables_dir), "id", DELIVERY_ORDER)


def member_lost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the change stream: member updates whose reported earlier values aren't those of the version before."""
    return lost_changes(*_snapshot_and_changes(spark, tables_dir, earlier=True), "id", DELIVERY_ORDER)


def member_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per sign-up week and week of login, beside the size of the whole sign-up week.

    Logins come from every version of a member's row, also of members deleted
    later. Weeks start on Monday, local time.
    """
    history = member_change_history(spark, tables_dir).where(F.col("created_time").isNotNull())
    weeks = history.select("id", F.trunc(local_date("created_time"), "week").alias("cohort_week"),
                           F.trunc(local_date("last_login_time"), "week").alias("login_week")).distinct()
    cohorts = weeks.groupBy("cohort_week").agg(F.count_distinct("id").alias("cohort_members"))
    active = weeks.where(F.col("login_week").isNotNull()).groupBy("cohort_week", "login_week").agg(
        F.count("*").alias("active_members"))
    return active.join(cohorts, "cohort_week").select("cohort_week", "login_week", "cohort_members", "active_members")


def member_profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members per (gender, bill_status) after merging the change stream."""
    state = member_latest_state(spark, tables_dir).select("gender", "bill_status")
    return group_count(state, ["gender", "bill_status"]).withColumnRenamed("count", "members")


# Reference SQL (DuckDB): decodable envelopes of the binlog topic.
_ENVELOPES_SQL = r"""
WITH texts AS (SELECT "partition", "offset", try(decode(value)) AS j FROM binlog_topic),
envelopes AS (
  SELECT "partition", "offset", TRY_CAST(try(j ->> '$.es') AS BIGINT) AS es, try(j ->> '$.database') AS database,
         try(j ->> '$.table') AS "table", try(j ->> '$.type') AS type,
         TRY_CAST(try(j ->> '$.isDdl') AS BOOLEAN) AS is_ddl, try(j ->> '$.sql') AS sql, try(j -> '$.data') AS data
  FROM texts WHERE coalesce(try(json_type(j)) = 'OBJECT', false))"""

BINLOG_DDL_LOG_SQL = _ENVELOPES_SQL + r"""
SELECT "partition", "offset", epoch_ms(es) AS committed_at, database, "table", type, sql
FROM envelopes WHERE is_ddl
"""

BINLOG_CHANGES_PER_HOUR_SQL = _ENVELOPES_SQL + r"""
SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(es)) AS hour_start, database, "table", type,
       count(*) AS messages, CAST(sum(coalesce(json_array_length(data), 0)) AS BIGINT) AS row_images
FROM envelopes GROUP BY 1, 2, 3, 4
"""

BINLOG_FILTER_TABLES_SQL = _ENVELOPES_SQL + r"""
SELECT "partition", "offset", database || '.' || "table" AS name, type, es
FROM envelopes
WHERE regexp_full_match(database || '.' || "table", 'acct_v3\..*')
  AND NOT regexp_full_match(database || '.' || "table", '.*\.member_device')
  AND type IN ('INSERT', 'UPDATE', 'DELETE') AND NOT coalesce(is_ddl, false)
"""

BINLOG_SIGNUPS_PER_MINUTE_SQL = _ENVELOPES_SQL + r""",
images AS (
  SELECT unnest(CAST(data AS JSON[])) AS img FROM envelopes
  WHERE "table" = 'member' AND type = 'INSERT'),
inserts AS (
  SELECT img ->> '$.app_source' AS app_source,
         CASE WHEN regexp_full_match(img ->> '$.created_time', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(img ->> '$.created_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS ts
  FROM images),
counts AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, app_source, count(*) AS n
  FROM inserts WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, app_source, n AS count
FROM counts
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(ts) FROM inserts) - INTERVAL 2 MINUTE
"""

BINLOG_REPEATED_DELIVERIES_SQL = r"""
WITH keyed AS (SELECT "partition", "offset", sha256(value) AS digest FROM binlog_topic WHERE value IS NOT NULL),
repeated AS (
  SELECT digest, count(*) AS copies, min({'partition': "partition", 'offset': "offset"}) AS first
  FROM keyed GROUP BY digest HAVING count(*) > 1)
SELECT k."partition", k."offset", k.digest, r.copies, r.first['partition'] AS first_partition,
       r.first['offset'] AS first_offset
FROM keyed k JOIN repeated r USING (digest)
"""

# Row images of member row changes (any database), one per element of data.
_MEMBER_IMAGES_SQL = r"""
WITH texts AS (SELECT "partition", "offset", try(decode(value)) AS j FROM binlog_topic),
envelopes AS (
  SELECT "partition", "offset", j FROM texts WHERE coalesce(try(json_type(j)) = 'OBJECT', false)),
changes AS (
  SELECT "partition", "offset", try(j ->> '$.type') AS type, TRY_CAST(try(j ->> '$.es') AS BIGINT) AS es,
         try(j -> '$.data') AS data, try(j -> '$.old') AS old, try(j ->> '$.table') AS "table",
         TRY_CAST(try(j ->> '$.isDdl') AS BOOLEAN) AS is_ddl
  FROM envelopes),
images AS (
  SELECT c.*, i AS pos, json_extract(data, '$[' || i || ']') AS img
  FROM changes c, range(0, CAST(coalesce(json_array_length(data), 0) AS BIGINT)) AS r(i))"""

BINLOG_ROW_IMAGES_SQL = _MEMBER_IMAGES_SQL + r"""
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, type, es,
       CASE WHEN regexp_full_match(img ->> '$.id', '[0-9]{1,20}') THEN TRY_CAST(img ->> '$.id' AS DECIMAL(20, 0)) END AS id,
       img ->> '$.mobile' AS mobile,
       CASE WHEN regexp_full_match(img ->> '$.created_time', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(img ->> '$.created_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS created_time,
       img ->> '$.gender' AS gender,
       CASE WHEN regexp_full_match(img ->> '$.person_id', '[0-9]{1,20}')
            THEN TRY_CAST(img ->> '$.person_id' AS DECIMAL(20, 0)) END AS person_id,
       img ->> '$.utm_source' AS utm_source,
       CASE WHEN regexp_full_match(img ->> '$.updated_time', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(img ->> '$.updated_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS updated_time,
       img ->> '$.app_source' AS app_source
FROM images
WHERE "table" = 'member' AND type IN ('INSERT', 'UPDATE', 'DELETE') AND NOT coalesce(is_ddl, false)
"""

BINLOG_COLUMN_CHANGES_SQL = _MEMBER_IMAGES_SQL + r""",
pairs AS (
  SELECT "partition", "offset", pos, "table", img, json_extract(old, '$[' || pos || ']') AS before_image
  FROM images WHERE type = 'UPDATE'),
columns AS (
  SELECT p.*, unnest(json_keys(before_image)) AS col FROM pairs p WHERE json_type(before_image) = 'OBJECT')
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, "table", img ->> '$.id' AS id, col AS "column",
       json_extract_string(before_image, '$."' || col || '"') AS before,
       json_extract_string(img, '$."' || col || '"') AS after
FROM columns
"""


def _typed_column_sql(column: str, target: str) -> str:
    """DuckDB expression typing one image value by the message's carried database type."""
    v = f"(img ->> '$.{column}')"
    t = f"lower(coalesce(types ->> '$.{column}', ''))"
    stamp = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"
    if target == "decimal":
        return (f"CASE WHEN starts_with({t}, 'bigint') AND regexp_full_match({v}, '[0-9]{{1,20}}') "
                f"THEN TRY_CAST({v} AS DECIMAL(20, 0)) END")
    if target == "int":
        return f"CASE WHEN regexp_matches({t}, '^(tiny|small|medium)?int|^int') THEN TRY_CAST({v} AS INTEGER) END"
    if target == "boolean":
        return f"CASE WHEN starts_with({t}, 'tinyint(1)') THEN CASE {v} WHEN '1' THEN true WHEN '0' THEN false END END"
    if target == "enum":
        quoted_label = "'''((?:[^'']|'''')*)'''"
        labels = f"regexp_extract_all(types ->> '$.{column}', {quoted_label}, 1)"
        position = f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,9}}') THEN CAST({v} AS INTEGER) END"
        return (f"CASE WHEN starts_with({t}, 'enum(') AND {position} >= 1 AND {position} <= len({labels}) "
                f"THEN {labels}[{position}] END")
    if target == "timestamp":
        return (f"CASE WHEN (starts_with({t}, 'datetime') OR starts_with({t}, 'timestamp')) "
                f"AND regexp_full_match({v}, {stamp}) "
                f"THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END")
    return v


_TYPED_COLUMNS_SQL = ",\n         ".join(f'{_typed_column_sql(c, t)} AS "{c}"' for c, t in MEMBER_IMAGE_TYPES.items())
_MEMBER_COLUMNS_SQL = ", ".join(f'"{c}"' for c in MEMBER_IMAGE_TYPES)
_SNAPSHOT_TYPES = {"decimal": "BIGINT", "string": "VARCHAR", "timestamp": "TIMESTAMPTZ", "int": "INTEGER",
                   "boolean": "BOOLEAN", "enum": "VARCHAR"}

# Reference SQL (DuckDB): member row images typed by the types each message carries.
_TYPED_IMAGES_SQL = _MEMBER_IMAGES_SQL.replace(
    """try(j ->> '$.table') AS "table",""",
    """try(j ->> '$.table') AS "table", try(j -> '$.mysqlType') AS types, try(j ->> '$.database') AS database,
         TRY_CAST(try(j ->> '$.ts') AS BIGINT) AS ts, TRY_CAST(try(j ->> '$.id') AS BIGINT) AS id_env,""") + f""",
typed AS (
  SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, type, database, es, ts, id_env,
         {_TYPED_COLUMNS_SQL}
  FROM images
  WHERE "table" = 'member' AND type IN ('INSERT', 'UPDATE', 'DELETE') AND NOT coalesce(is_ddl, false))"""

BINLOG_TYPED_ROWS_SQL = _TYPED_IMAGES_SQL + f"""
SELECT "partition", "offset", pos, type, {_MEMBER_COLUMNS_SQL} FROM typed
"""

_LATEST_COLUMNS_SQL = ", ".join(f'TRY_CAST("{c}" AS {_SNAPSHOT_TYPES[t]}) AS "{c}"' for c, t in MEMBER_IMAGE_TYPES.items())

MEMBER_LATEST_STATE_SQL = _TYPED_IMAGES_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TRY_CAST(id AS BIGINT)
                               ORDER BY es DESC NULLS LAST, ts DESC NULLS LAST, id_env DESC NULLS LAST,
                                        pos DESC) AS rn
  FROM typed WHERE database = 'acct_v3'),
latest AS (SELECT type, {_LATEST_COLUMNS_SQL} FROM ranked WHERE rn = 1)
SELECT {_MEMBER_COLUMNS_SQL} FROM member WHERE id NOT IN (SELECT id FROM latest WHERE id IS NOT NULL)
UNION ALL
SELECT {_MEMBER_COLUMNS_SQL} FROM latest WHERE type <> 'DELETE'
"""

MEMBER_PROFILE_COUNTS_SQL = ("WITH state AS (" + MEMBER_LATEST_STATE_SQL + ")\n"
                             "SELECT gender, bill_status, count(*) AS members FROM state GROUP BY 1, 2")

BINLOG_ENVELOPES_SQL = r"""
WITH texts AS (SELECT "partition", "offset", try(decode(value)) AS j FROM binlog_topic),
envelopes AS (SELECT "partition", "offset", j FROM texts WHERE coalesce(try(json_type(j)) = 'OBJECT', false))
SELECT "partition", "offset", TRY_CAST(j ->> '$.id' AS BIGINT) AS id, TRY_CAST(j ->> '$.es' AS BIGINT) AS es,
       TRY_CAST(j ->> '$.ts' AS BIGINT) AS ts, j ->> '$.database' AS database, j ->> '$.table' AS "table",
       j ->> '$.type' AS type, TRY_CAST(j ->> '$.isDdl' AS BOOLEAN) AS is_ddl, j ->> '$.sql' AS sql,
       CAST(j -> '$.data' AS MAP(VARCHAR, VARCHAR)[]) AS data, CAST(j -> '$.old' AS MAP(VARCHAR, VARCHAR)[]) AS old
FROM envelopes
"""
