"""Sign-up decoding, windowed counts over several micro-batches, restarts and replay-safe merging."""

from __future__ import annotations

import datetime as dt
import json
import os


from ledgerline.operators.signups import decode_signup_arrays, decode_signups
from ledgerline.plans import signups as plans
from ledgerline.sinks.merge import KeyedMergeTable
from ledgerline.sources.topics import stream_table
from ledgerline.streaming.signups import encode_window_counts, signups_per_window
from tables import topic_rows, write, write_in_order


def _signup(ct, source="ios", **extra) -> bytes:
    # Made-up sign-up notice for the test.
    body = {"mobile": "13800000000", "name": "Test User", "created_time": ct, "app_source": source}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False).encode()


# Made up for the test: payloads broken on purpose (Python-printed dict, wrong time form, truncation,
# empty text, invalid UTF-8) next to a good one.
ODD_VALUES = [
    _signup("2026-03-02 08:00:10"),
    "{'mobile': '1', 'name': None}".encode(),               # Python-printed dict
    b'{"mobile": "1", "created_time": "2026-03-02T08:00:10"}',  # time with a T
    b'{"mobile": "1", "created_time": "2026-03-02 08:00:1',      # truncated
    None,
    b"",
    b'{"mobile": 42, "name": "\xe6\x9e\x97", "app_source": "iOS ", "channel": "x", "extra": {"a": 1}}',
    b"\xff\xfe not utf8",
]


def test_decode_signups_keeps_bad_records_visible(spark):
    rows = spark.createDataFrame(topic_rows(ODD_VALUES).to_pandas())
    got = {r["offset"]: r for r in decode_signups(rows).collect()}
    assert got[0]["created_time"] == dt.datetime(2026, 3, 2, 0, 0, 10) and got[0]["corrupt"] is None
    assert got[1]["corrupt"] == "{'mobile': '1', 'name': None}" and got[1]["mobile"] is None
    assert got[2]["created_time"] is None and got[2]["corrupt"] is None and got[2]["mobile"] == "1"
    assert got[3]["corrupt"] is not None
    assert got[4]["corrupt"] is None and got[4]["mobile"] is None
    assert got[5]["corrupt"] == ""
    assert got[6]["mobile"] == "42" and got[6]["name"] == "林" and got[6]["app_source"] == "iOS "
    assert got[7]["corrupt"] is not None and "�" in got[7]["corrupt"]


def test_decode_signup_arrays(spark):
    values = [
        b'[{"mobile": "a", "created_time": "2026-03-02 08:00:00"}, 5, null, {"mobile": "b"}, "x", {}]',
        b'{"mobile": "c"}',
        b"{'mobile': 'd'}",
        b"[]",
        None,
    ]
    rows = spark.createDataFrame(topic_rows(values).to_pandas())
    got = sorted((r["offset"], r["pos"], r["mobile"]) for r in decode_signup_arrays(rows).collect())
    assert got == [(0, 0, "a"), (0, 3, "b"), (0, 5, None), (1, 0, "c")]


def _at(minute, second=0):
    return f"2026-03-02 08:{minute:02d}:{second:02d}"


def test_merge_table_replays_change_nothing(spark, scratch):
    table = KeyedMergeTable(spark, f"{scratch}/t", ["k"])
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, n int")
    second = spark.createDataFrame([("a", 5), ("b", 7)], "k string, n int")
    table.merge_batch(first, 0)
    table.merge_batch(second, 1)
    once = sorted((tuple(r) for r in table.read().collect()), key=repr)
    table.merge_batch(second, 1)
    again = sorted((tuple(r) for r in table.read().collect()), key=repr)
    assert again == once == sorted([("a", 5), ("b", 7), (None, 2)], key=repr)


def test_count_messages_write_null_sources(spark):
    counts = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 1), None, 3),
         (dt.datetime(2026, 3, 2, 0, 1), dt.datetime(2026, 3, 2, 0, 2), "", 1),
         (dt.datetime(2026, 3, 2, 0, 2), dt.datetime(2026, 3, 2, 0, 3), "a,b", 2)],
        "window_start timestamp, window_end timestamp, app_source string, count bigint")
    got = sorted(tuple(r) for r in encode_window_counts(counts).collect())
    assert got == [("2026-03-02 08:00:00", "2026-03-02 08:01:00,null,3"),
                   ("2026-03-02 08:01:00", "2026-03-02 08:02:00,,1"),
                   ("2026-03-02 08:02:00", "2026-03-02 08:03:00,a,b,2")]


def test_late_drop_report_matches_the_stream_rule(spark, scratch):
    hour = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    values = [_signup(_at(30)), _signup(_at(31)), _signup(_at(5)), _signup(_at(27)), _signup(_at(28))]
    parts = [topic_rows(values[:2], start=hour), topic_rows(values[2:3], start=hour + dt.timedelta(hours=1)),
             topic_rows(values[3:], start=hour + dt.timedelta(hours=2))]
    import pyarrow as pa
    write(pa.concat_tables(parts), scratch, "signup_topic")
    got = [tuple(r) for r in plans.late_signups_dropped(spark, scratch).orderBy("batch_hour").collect()]
    # Batch 2 is checked against batch 0's latest time (08:31) minus 2 minutes: 08:27 and 08:28 are dropped.
    assert [(r[1], r[2]) for r in got] == [(2, 0), (1, 0), (2, 2)]


def test_distinct_mobiles_estimate_is_close(spark, scratch):
    values = [_signup(_at(i % 60), "ios", mobile=f"1{i % 500:010d}") for i in range(3000)]
    write(topic_rows(values), scratch, "signup_topic")
    got = plans.signup_daily_distinct_mobiles_approx(spark, scratch).collect()
    assert len(got) == 1 and abs(got[0]["distinct_mobiles"] - 500) <= 50


def test_watermark_drops_from_progress_match_the_batch_rule(spark, scratch):
    from ledgerline.streaming.signups import late_drops_by_batch, run_with_drop_report

    batches = [[_at(0, 10), _at(0, 50), _at(5, 0)], [_at(0, 20), _at(6, 0)], [_at(0, 30), _at(4, 30)], [_at(10, 0)]]
    folder = os.path.join(scratch, "topic")
    write_in_order([topic_rows([_signup(t) for t in b]) for b in batches], folder, "part")
    stream = stream_table(spark, folder, "*", max_files_per_trigger=1)
    counts = signups_per_window(stream, size="1 minute", delay="2 minutes", by_source=False)
    report = run_with_drop_report(counts, f"{scratch}/out", f"{scratch}/ck")
    streamed = [r["dropped"] for r in report.where("records > 0").orderBy("batch_id").collect()]
    assert streamed == [0, 0, 1, 0]

    stamped = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, b), dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") - dt.timedelta(hours=8))
         for b, times in enumerate(batches) for t in times], "batch_hour timestamp, created_time timestamp")
    batch_rule = [r["dropped"] for r in late_drops_by_batch(stamped).orderBy("batch_hour").collect()]
    assert batch_rule == streamed


def test_merge_table_compaction_keeps_the_state(spark, scratch):
    table = KeyedMergeTable(spark, f"{scratch}/t", ["k"])
    table.merge_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int"), 0)
    table.merge_batch(spark.createDataFrame([("a", 3)], "k string, n int"), 1)
    assert table.compact() == 1
    table.merge_batch(spark.createDataFrame([("b", 4), ("c", 5)], "k string, n int"), 2)
    table.merge_batch(spark.createDataFrame([("b", 4), ("c", 5)], "k string, n int"), 2)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 3), ("b", 4), ("c", 5)]


def test_distinct_mobiles_within_ten_percent_on_the_table(spark, sf01):
    from pyspark.sql import functions as F

    from ledgerline.functions.times import local_date
    from ledgerline.sources.topics import read_topic_table, table_path

    approx = plans.signup_daily_distinct_mobiles_approx(spark, sf01)
    rows = decode_signups(read_topic_table(spark, table_path(sf01, "signup_topic"))).where(
        F.col("created_time").isNotNull() & F.col("mobile").isNotNull())
    exact = rows.groupBy(local_date("created_time").alias("day"), "app_source").agg(
        F.countDistinct("mobile").alias("exact"))
    joined = approx.join(exact, (approx.day == exact.day) & approx.app_source.eqNullSafe(exact.app_source), "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("distinct_mobiles").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("distinct_mobiles") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.1


def test_text_after_an_object_is_corrupt(spark):
    # Made up for the test: an object followed by more text, and one with trailing white space.
    rows = spark.createDataFrame(topic_rows([b'{"mobile": "1"} junk', b'{"mobile": "2"}\n ']).to_pandas())
    got = {r["offset"]: (r["mobile"], r["corrupt"]) for r in decode_signups(rows).collect()}
    assert got == {0: (None, '{"mobile": "1"} junk'), 1: ("2", None)}
