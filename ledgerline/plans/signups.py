"""Sign-up topic jobs, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds ``signup_topic.parquet``: the delivered records of the
sign-up topic with Kafka's columns. Stream jobs read that folder as a file
stream from the start (the equivalent of subscribing from the earliest offset)
and run it to the end with ``availableNow``; each run gets its own checkpoint
and output folder under the session's checkpoint root, and returns the table
it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.signups import decode_signup_arrays, decode_signups
from ledgerline.session import work_dir
from ledgerline.sources.topics import read_topic_table, stream_table, table_path
from ledgerline.streaming.runner import finish, start_each_batch, start_to_files
from ledgerline.streaming.signups import (encode_window_counts, late_drops_by_batch, signups_per_window,
                                          undecodable_signups)
from ledgerline.functions.text import decode_utf8
from ledgerline.functions.times import local_date
from ledgerline.sinks.merge import KeyedMergeTable
from ledgerline.sinks.streams import decode_count_messages

TOPIC = "signup_topic"


def _signup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, TOPIC)


def _run_windowed(spark: SparkSession, tables_dir: str, name: str, size: str, slide: str | None,
                  publish: bool = False) -> DataFrame:
    """Append-mode windowed counts by source plus a quarantine of undecodable records.

    With ``publish``, every micro-batch's closed windows are also written as
    count-topic messages; both outputs of a batch go to folders named by its
    batch id, so a replayed batch overwrites its own output.
    """
    run = work_dir(spark, name)
    counts = signups_per_window(_signup_stream(spark, tables_dir), size=size, slide=slide, delay="2 minutes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/counts/batch_id={batch_id}")
        if publish:
            encode_window_counts(batch).write.mode("overwrite").parquet(f"{run}/count_topic/batch_id={batch_id}")

    q_counts = start_each_batch(counts, write_batch, f"{run}/checkpoints/counts")
    q_bad = start_to_files(undecodable_signups(_signup_stream(spark, tables_dir)), f"{run}/quarantine",
                           f"{run}/checkpoints/quarantine", mode="append")
    finish(q_counts, q_bad)
    return spark.read.schema(counts.schema).parquet(f"{run}/counts").select(*counts.columns)


def signups_per_minute_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per one-minute event-time window and app source (2-minute watermark, append).

    Each closed window is emitted once and also published as a count-topic
    message; undecodable records are written to a quarantine table beside the
    counts.
    """
    return _run_windowed(spark, tables_dir, "signups_per_minute_by_source", "1 minute", None, publish=True)


def signups_sliding_hourly_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per app source in one-hour windows sliding every 15 minutes (2-minute watermark)."""
    return _run_windowed(spark, tables_dir, "signups_sliding_hourly_by_source", "1 hour", "15 minutes")


def signups_per_five_minutes(spark: SparkSession, tables_dir: str,
                             trigger: dict | None = None) -> DataFrame:
    """New users per five-minute window over all sources, in update mode with a 10-minute watermark.

    Update mode re-emits a window whenever its count changes; each micro-batch's
    updates are merged by ``window_start`` so the table holds the last update
    of every window. Pass ``trigger={"processingTime": "5 minutes"}`` for a
    live topic; the default reads what is there and stops.
    """
    run = work_dir(spark, "signups_per_five_minutes")
    counts = signups_per_window(_signup_stream(spark, tables_dir), size="5 minutes", delay="10 minutes",
                                by_source=False)
    table = KeyedMergeTable(spark, f"{run}/table", keys=["window_start"])
    finish(start_each_batch(counts, table.merge_batch, f"{run}/checkpoint", mode="update", trigger=trigger))
    return table.read()


def _publish_counts(spark: SparkSession, tables_dir: str) -> str:
    """Write the count topic and return its folder.

    The messages are appended by the same exactly-once file stream that closes the windows.
    """
    run = work_dir(spark, "signup_count_messages")
    counts = signups_per_window(_signup_stream(spark, tables_dir))
    messages = encode_window_counts(counts)
    finish(start_to_files(messages, f"{run}/count_topic", f"{run}/checkpoint", mode="append"))
    return f"{run}/count_topic"


def signup_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts by source as count-topic messages (key, value), written to a topic table."""
    return spark.read.parquet(_publish_counts(spark, tables_dir))


def load_count_messages(messages: DataFrame, run_dir: str) -> DataFrame:
    """Merge a stream of count messages into a table with one row per window start and source.

    A window's count only grows, so its greatest count stands: neither the
    order of the messages nor repeats change the table.
    """
    table = KeyedMergeTable(messages.sparkSession, f"{run_dir}/table", keys=["window_start", "app_source"], order="count")
    finish(start_each_batch(decode_count_messages(messages), table.merge_batch, f"{run_dir}/checkpoint"))
    return table.read()


def signup_count_messages_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count topic's messages, loaded into a keyed table of typed counts."""
    topic = spark.readStream.schema("key string, value string").parquet(_publish_counts(spark, tables_dir))
    return load_count_messages(topic, work_dir(spark, "signup_count_messages_load"))


def signup_counts_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts by source kept in a table upserted by (window_start, app_source).

    Every micro-batch is merged by key; a replayed batch id replaces its own
    earlier write, so replays and restarts leave the table unchanged.
    """
    run = work_dir(spark, "signup_counts_to_database")
    counts = signups_per_window(_signup_stream(spark, tables_dir))
    table = KeyedMergeTable(spark, f"{run}/table", keys=["window_start", "app_source"])
    finish(start_each_batch(counts, table.merge_batch, f"{run}/checkpoint", mode="append"))
    return table.read()


def late_signups_dropped(spark: SparkSession, tables_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Per broker-hour micro-batch: records with a created_time and how many the watermark drops.

    Batch b is the b-th broker hour (UTC) holding such records; a record is
    dropped when its created_time is at or before the latest created_time of
    batches up to b-2 minus the delay, as the streaming late-row filter does.
    """
    rows = decode_signups(read_topic_table(spark, table_path(tables_dir, TOPIC))).where(
        F.col("created_time").isNotNull())
    batches = rows.select(F.window("timestamp", "1 hour").start.alias("batch_hour"), "created_time")
    return late_drops_by_batch(batches, delay)


def signup_records_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sign-up record decoded into typed fields, with the raw text of corrupt records.

    Records with corrupt text are also written to a quarantine table.
    """
    decoded = decode_signups(read_topic_table(spark, table_path(tables_dir, TOPIC)))
    run = work_dir(spark, "signup_records_parsed")
    (decoded.where(F.col("corrupt").isNotNull()).select("partition", "offset", "timestamp", "corrupt")
     .write.mode("overwrite").parquet(f"{run}/quarantine"))
    return decoded.select("partition", "offset", "mobile", "name", "created_time", "app_source", "corrupt")


def signup_record_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per JSON object of payloads holding an object or an array of them."""
    return decode_signup_arrays(read_topic_table(spark, table_path(tables_dir, TOPIC)))


def signup_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the sign-up topic with its partition, offset and payload text."""
    records = read_topic_table(spark, table_path(tables_dir, TOPIC))
    return records.select("partition", "offset", decode_utf8("value").alias("value_text"))


def signup_daily_distinct_mobiles_approx(spark: SparkSession, tables_dir: str,
                                         relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct mobile numbers per local sign-up day and app source.

    HyperLogLog++ sketches are built per partition and merged, so the state per
    group is fixed (about 12 KB at a relative error of 0.01) whatever the group
    size. The fine setting keeps register collisions rare, so even groups of a
    handful of numbers stay well inside 10% of their exact count.
    """
    decoded = decode_signups(read_topic_table(spark, table_path(tables_dir, TOPIC)))
    rows = decoded.where(F.col("created_time").isNotNull() & F.col("mobile").isNotNull())
    return (rows.groupBy(local_date("created_time").alias("day"), "app_source")
            .agg(F.approx_count_distinct("mobile", relative_error).cast("double").alias("distinct_mobiles")))


# Reference SQL (DuckDB) over the sign-up topic table: the countable sign-ups.
_COUNTABLE_SIGNUPS_SQL = r"""
WITH texts AS (
  SELECT decode(value) AS t FROM signup_topic WHERE value IS NOT NULL
), objects AS (
  SELECT t ->> '$.app_source' AS app_source, t ->> '$.created_time' AS ct
  FROM texts WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), countable AS (
  SELECT app_source, try_strptime(ct, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts
  FROM objects WHERE regexp_full_match(ct, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)"""

SIGNUPS_PER_MINUTE_BY_SOURCE_SQL = _COUNTABLE_SIGNUPS_SQL + r""",
counts AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, app_source, count(*) AS n
  FROM countable WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, app_source, n AS count
FROM counts
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(ts) FROM countable) - INTERVAL 2 MINUTE
"""

SIGNUPS_SLIDING_HOURLY_BY_SOURCE_SQL = _COUNTABLE_SIGNUPS_SQL + r""",
starts AS (
  SELECT app_source, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL (15 * k) MINUTE AS window_start
  FROM countable, range(0, 4) AS r(k) WHERE ts IS NOT NULL),
counts AS (SELECT window_start, app_source, count(*) AS n FROM starts GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, app_source, n AS count
FROM counts
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM countable) - INTERVAL 2 MINUTE
"""

SIGNUPS_PER_FIVE_MINUTES_SQL = _COUNTABLE_SIGNUPS_SQL + r"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, count(*) AS count
FROM countable WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SIGNUP_COUNT_MESSAGES_SQL = (
    "WITH per_minute AS (" + SIGNUPS_PER_MINUTE_BY_SOURCE_SQL + r""")
SELECT strftime(window_start + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS key,
       strftime(window_end + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') || ',' || coalesce(app_source, 'null')
         || ',' || CAST(count AS VARCHAR) AS value
FROM per_minute
""")

SIGNUP_TOPIC_RECORDS_SQL = r"""
SELECT "partition", "offset", decode(value) AS value_text FROM signup_topic
"""

LATE_SIGNUPS_DROPPED_SQL = r"""
WITH texts AS (SELECT "timestamp" AS bt, decode(value) AS t FROM signup_topic WHERE value IS NOT NULL),
objects AS (
  SELECT bt, t ->> '$.created_time' AS ct FROM texts WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
timed AS (
  SELECT date_trunc('hour', bt) AS batch_hour, try_strptime(ct, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts
  FROM objects WHERE regexp_full_match(ct, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
counted AS (SELECT * FROM timed WHERE ts IS NOT NULL),
hours AS (SELECT batch_hour, count(*) AS records, max(ts) AS latest FROM counted GROUP BY 1),
thresholds AS (
  SELECT batch_hour, records,
         max(latest) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 2 MINUTE AS th
  FROM hours)
SELECT t.batch_hour, t.records, count(*) FILTER (WHERE c.ts <= t.th) AS dropped
FROM thresholds t JOIN counted c USING (batch_hour) GROUP BY 1, 2
"""

SIGNUP_RECORDS_PARSED_SQL = r"""
WITH texts AS (SELECT "partition", "offset", try(decode(value)) AS t FROM signup_topic),
checked AS (SELECT *, coalesce(try(json_type(t)) = 'OBJECT', false) AS ok FROM texts)
SELECT "partition", "offset",
       CASE WHEN ok THEN try(t ->> '$.mobile') END AS mobile,
       CASE WHEN ok THEN try(t ->> '$.name') END AS name,
       CASE WHEN ok AND regexp_full_match(try(t ->> '$.created_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(try(t ->> '$.created_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS created_time,
       CASE WHEN ok THEN try(t ->> '$.app_source') END AS app_source,
       CASE WHEN t IS NOT NULL AND NOT ok THEN t END AS corrupt
FROM checked
"""

SIGNUP_RECORD_ARRAYS_SQL = r"""
WITH texts AS (SELECT "partition", "offset", try(decode(value)) AS t FROM signup_topic),
docs AS (SELECT "partition", "offset", t, try(json_type(t)) AS kind FROM texts),
elements AS (
  SELECT "partition", "offset", 0 AS pos, t AS e FROM docs WHERE kind = 'OBJECT'
  UNION ALL
  SELECT "partition", "offset", i AS pos, json_extract(t, '$[' || i || ']') AS e
  FROM docs, range(0, CAST(CASE WHEN kind = 'ARRAY' THEN json_array_length(t) ELSE 0 END AS BIGINT)) AS r(i)
  WHERE kind = 'ARRAY')
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, e ->> '$.mobile' AS mobile, e ->> '$.name' AS name,
       CASE WHEN regexp_full_match(e ->> '$.created_time', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(e ->> '$.created_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS created_time,
       e ->> '$.app_source' AS app_source
FROM elements WHERE json_type(e) = 'OBJECT'
"""


def signup_repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up records whose exact payload was delivered more than once, with the first delivery."""
    from ledgerline.cdc.envelopes import repeated_deliveries

    return repeated_deliveries(read_topic_table(spark, table_path(tables_dir, TOPIC)))


def signup_daily_by_normalized_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per local day and app source after trimming and lower-casing it, with the exact sources seen.

    ``source`` is the trimmed, lower-cased app source (null stays null);
    ``signups`` counts records with a valid created_time, repeats included;
    ``variants`` is how many distinct exact spellings fed the group.
    """
    rows = decode_signups(read_topic_table(spark, table_path(tables_dir, TOPIC))).where(
        F.col("created_time").isNotNull())
    return (rows.groupBy(local_date("created_time").alias("day"), F.lower(F.trim("app_source")).alias("source"))
            .agg(F.count(F.lit(1)).alias("signups"), F.countDistinct("app_source").alias("variants")))


SIGNUP_REPEATED_DELIVERIES_SQL = r"""
WITH keyed AS (SELECT "partition", "offset", sha256(value) AS digest FROM signup_topic WHERE value IS NOT NULL),
repeated AS (
  SELECT digest, count(*) AS copies, min({'partition': "partition", 'offset': "offset"}) AS first
  FROM keyed GROUP BY digest HAVING count(*) > 1)
SELECT k."partition", k."offset", k.digest, r.copies, r.first['partition'] AS first_partition,
       r.first['offset'] AS first_offset
FROM keyed k JOIN repeated r USING (digest)
"""

SIGNUP_DAILY_BY_NORMALIZED_SOURCE_SQL = _COUNTABLE_SIGNUPS_SQL + r"""
SELECT CAST(ts + INTERVAL 8 HOUR AS DATE) AS day, lower(trim(app_source)) AS source, count(*) AS signups,
       count(DISTINCT app_source) AS variants
FROM countable WHERE ts IS NOT NULL GROUP BY 1, 2
"""
